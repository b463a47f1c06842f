"""Fingerprints of texts by a quartile bucket digest, and their likeness.

Byte triplets from a sliding window are hashed into buckets. The digest records for each
bucket in which quartile of all bucket counts it lies, and the text's length on a
logarithmic scale. Small edits move few counts across a quartile, so digests of
similar texts differ little; the difference is bounded and gives a likeness from 0 to 1.

Defined cases: a null text counts as empty; all empty texts share one digest; texts too
short for a triplet differ by length alone; repeated rows are digested each on its own; an
empty table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.textwindows import blocks
from tallyspark.operators.keys import sequence_keys
from tallyspark.session import scratch_root

BUCKETS = 256
SPREADS = ((0, 1, 2), (0, 1, 3), (0, 2, 4))  # places in the sliding window that make a triplet
LENGTH_STEPS = 8  # length codes for each doubling of the length
FAR = 1.25  # mean difference a bucket, of at most 3, between unrelated texts
_CODES = np.random.Generator(np.random.PCG64(7)).permuted(
    np.tile(np.arange(BUCKETS, dtype=np.uint8), (3 * len(SPREADS), 1)), axis=1).reshape(len(SPREADS), 3, BUCKETS)


def digests(texts: pa.Array) -> np.ndarray:
    """One row a text: a length code, then the quartile (0 to 3) of each bucket."""
    out = [np.zeros((0, BUCKETS + 1), np.uint8)]
    for block in blocks(texts, 1 << 18):
        n, data = len(block), block.data
        row = np.repeat(np.arange(n) * BUCKETS, np.diff(block.offsets))
        counts = np.zeros(n * BUCKETS, np.int64)
        for codes, places in zip(_CODES, SPREADS):
            width = places[-1] + 1
            m = len(data) - width + 1
            if m > 0:
                bucket = codes[0][data[:m]]
                for code, at in zip(codes[1:], places[1:]):
                    bucket = bucket ^ code[data[at: at + m]]
                whole = row[:m] == row[width - 1:]
                counts += np.bincount((row[:m] + bucket)[whole], minlength=n * BUCKETS)
        counts = counts.reshape(n, BUCKETS)
        quartiles = np.sort(counts, axis=1)[:, [BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
        length = np.minimum(255, np.round(LENGTH_STEPS * np.log2(np.diff(block.offsets) + 1)))
        quarter = sum((counts > quartiles[:, i: i + 1]).astype(np.uint8) for i in range(3))
        out.append(np.column_stack([length.astype(np.uint8), quarter]))
    return np.concatenate(out)


def as_text(digest: np.ndarray) -> pa.Array:
    """Digests as hexadecimal strings: two digits of length, then two bits a bucket."""
    bits = digest[:, 1:].reshape(len(digest), -1, 4) << np.array([6, 4, 2, 0], np.uint8)
    return pa.array([row.tobytes().hex() for row in np.column_stack([digest[:, 0], bits.sum(axis=2, dtype=np.uint8)])], pa.string())


def from_text(digest: pa.Array) -> np.ndarray:
    """The digests behind their hexadecimal strings."""
    rows = np.frombuffer(bytes.fromhex("".join(digest.to_pylist())), np.uint8).reshape(-1, BUCKETS // 4 + 1)
    quarters = rows[:, 1:, None] >> np.array([6, 4, 2, 0], np.uint8) & 3
    return np.column_stack([rows[:, :1], quarters.reshape(len(rows), BUCKETS)])


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """1 for equal digests, falling with the mean bucket difference and with the doublings in length, 0 at most."""
    a, b = a.astype(np.int16), b.astype(np.int16)
    apart = np.abs(a[:, 1:] - b[:, 1:]).mean(axis=1) / FAR
    return np.clip(1 - apart - np.abs(a[:, 0] - b[:, 0]) / LENGTH_STEPS / 8, 0, 1)


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0), as_text(digests(batch.column(1)))], names=["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, fingerprint string")


def followers(docs: DataFrame) -> DataFrame:
    """For each ``doc_id`` the next one in ascending order (after the last: the first), and its own ``n_chars``.

    Only ids and lengths are sorted, and no task or window holds them all.
    """
    scratch_root(docs.sparkSession)
    ids = docs.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).cast("bigint").alias("n_chars"))
    places = sequence_keys(ids, ["doc_id"], "place", -1, lambda df: df.checkpoint())
    total = F.lit(places.count())
    return places.select((F.pmod(F.col("place") + 1, total)).alias("place"), F.col("doc_id"), "n_chars").join(
        places.select("place", F.col("doc_id").alias("next_id")), "place").select("doc_id", "next_id", "n_chars")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Digest each text and an edited one, whose last quarter is replaced by the start of the next document.

    Texts are shuffled once by doc_id. The next document's start and digest follow in a second, smaller exchange.
    """
    docs = docs.select("doc_id", "text")
    pairs = followers(docs)
    cut = F.floor(F.col("n_chars") / 4)

    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_id, n_chars, head, text in (b.columns for b in batches):
            yield pa.record_batch([doc_id, n_chars, head, as_text(digests(text))],
                                  names=["doc_id", "n_chars", "head", "next_fingerprint"])

    # Both joins take ``docs`` unchanged, so Spark shuffles the texts once for the two of them.
    receivers = pairs.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("receiver"), "n_chars")
    nexts = docs.join(receivers, "doc_id").select(
        F.col("receiver").alias("doc_id"), "n_chars", F.coalesce(F.substring("text", F.lit(1), cut.cast("int")), F.lit("")).alias("head"), "text").mapInArrow(
        heads, "doc_id bigint, n_chars bigint, head string, next_fingerprint string")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_id, n_chars, text, edited, following in (b.columns for b in batches):
            own, changed = digests(text), digests(edited)
            yield pa.record_batch([
                doc_id, n_chars, edited, as_text(own), as_text(changed), pa.array(likeness(own, changed)),
                pa.array(likeness(own, from_text(following)))],
                names=["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    kept = F.substring("text", F.lit(1), (F.col("n_chars") - cut).cast("int"))
    return docs.join(nexts, "doc_id").select(
        "doc_id", "n_chars", "text", F.concat(F.coalesce(kept, F.lit("")), "head").alias("edited"), "next_fingerprint").mapInArrow(
        compare, "doc_id bigint, n_chars bigint, edited string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double")


def document_fingerprints(spark, root: str) -> DataFrame:
    """Fingerprints of every document under ``root`` and how they bear an edit of a quarter of the text."""
    found = edited_fingerprints(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
                        "edited_fingerprint", "near_edited", "near_next")
