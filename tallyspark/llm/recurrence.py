"""Where did each window of a corpus first occur? Exact answers without shuffling every window.

Texts are dealt into shards of bounded size by a hash of their id. Every window of codes
(words or bytes) is represented by an anchor, the smallest hash of its short grams, and
neighbouring windows share anchors, so one row for several windows goes over the network.
If an anchor always stands in the same surroundings, its first document answers for all its
windows at once. Only windows whose anchor stands in differing surroundings are
compared one by one.

A shard sends one row for an anchor or window, however often it holds it, so even a passage
found in every document brings no more rows to one task than there are shards.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.textwindows import Block, anchors, blocks, mix, powers, window_hashes

SHARD_BYTES = 8 << 20
NEVER = np.iinfo(np.int64).max
ANCHORS = "_shard bigint, key bigint, span bigint, first bigint, last bigint"
WINDOWS = "_shard bigint, key bigint, first bigint, last bigint"


@dataclass(frozen=True)
class Scheme:
    """Windows of ``window`` codes with anchors of ``gram`` codes; ``codes`` gives a block's codes and text bounds."""

    window: int
    gram: int
    codes: Callable[[Block], tuple[np.ndarray, np.ndarray]]


@dataclass
class Runs:
    """The windows of some texts: consecutive ones with one anchor form a run, and a run's codes its span.

    Text that repeats itself could share one anchor for long, so a run has no more windows than can hold one gram.
    """

    starts: np.ndarray  # first code of each window
    anchor: np.ndarray
    run: np.ndarray  # run of each window
    first: np.ndarray  # first window of each run
    span: np.ndarray  # hash of each run's codes
    text: np.ndarray  # text of each run


def runs(codes: np.ndarray, bounds: np.ndarray, scheme: Scheme) -> Runs:
    size = np.diff(bounds)
    starts, anchor, new = anchors(codes, np.repeat(bounds[1:], size), scheme.window, scheme.gram)
    place = np.arange(len(starts)) - np.maximum.accumulate(np.where(new, np.arange(len(starts)), 0))
    new |= place % (scheme.window - scheme.gram + 1) == 0
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts))[: len(first)] - 1
    up, down = powers(len(codes) + 1)
    sums = np.append(np.uint64(0), np.cumsum(codes * up[: len(codes)]))
    begin, end = starts[first], starts[last] + scheme.window
    span = mix((sums[end] - sums[begin]) * down[begin] + (end - begin).astype(np.uint64)) | np.uint64(1)
    return Runs(starts, anchor, np.cumsum(new) - 1, first, span, np.searchsorted(bounds, begin, side="right") - 1)


def deal(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Add ``_shard``, the number of the shard of about ``shard_bytes`` of text that a document belongs to."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return docs.withColumn("_shard", F.pmod(F.xxhash64("doc_id"), F.lit(max(1, -(-total // shard_bytes)))))


def _table(schema: str, *columns: np.ndarray) -> pa.Table:
    return pa.table({part.split()[0]: c.view(np.int64) for part, c in zip(schema.split(", "), columns)})


def _merged(key: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, ...]:
    """Order that groups equal keys, where each group starts, and its smallest and largest document."""
    order = np.argsort(key, kind="stable")
    start = np.flatnonzero(np.append(True, key[order][1:] != key[order][:-1])[: len(key)])
    if not len(start):
        return order, start, start, start
    return order, start, np.minimum.reduceat(doc[order], start), np.maximum.reduceat(doc[order], start)


def lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: int) -> np.ndarray:
    """The value of each wanted key, by binary search in the sorted ``keys``."""
    if not len(keys):
        return np.full(len(wanted), missing)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], missing)


def sorted_pairs(table: pa.Table, key: str, value: str) -> tuple[np.ndarray, np.ndarray]:
    keys, values = table[key].to_numpy(), table[value].to_numpy()
    order = np.argsort(keys.view(np.uint64))
    return keys[order].view(np.uint64), values[order]


def anchor_rows(docs: DataFrame, scheme: Scheme) -> DataFrame:
    """One row for each anchor in each shard: its span (0 if they differ), first and last document."""

    def collect(table: pa.Table) -> pa.Table:
        ids, key, span, doc = table["doc_id"].to_numpy(), [], [], []
        for block in blocks(table["text"]):
            r = runs(*scheme.codes(block), scheme)
            key.append(r.anchor[r.first])
            span.append(r.span)
            doc.append(ids[block.first + r.text])
        key, span, doc = np.concatenate(key), np.concatenate(span), np.concatenate(doc)
        order, start, first, last = _merged(key, doc)
        if not len(start):
            return _table(ANCHORS, *[np.zeros(0, np.int64)] * 5)
        span = span[order]
        same = np.minimum.reduceat(span, start) == np.maximum.reduceat(span, start)
        shard = np.full(len(start), table["_shard"][0].as_py())
        return _table(ANCHORS, shard, key[order][start], np.where(same, span[start], np.uint64(0)), first, last)

    return docs.select("doc_id", "text", "_shard").groupBy("_shard").applyInArrow(collect, ANCHORS)


def judged_anchors(rows: DataFrame) -> DataFrame:
    """For each shard its anchors that recur in other documents.

    ``first`` is the first document of all the anchor's windows, or null if they must be compared singly;
    ``copies`` counts the shards that hold the anchor.
    """
    same_key = Window.partitionBy("key")
    judged = rows.select(
        "_shard", "key", "last", F.min("first").over(same_key).alias("first"), F.max("last").over(same_key).alias("latest"),
        F.min("span").over(same_key).alias("low"), F.max("span").over(same_key).alias("high"),
        F.count("*").over(same_key).alias("copies"))
    settled = (F.col("low") == F.col("high")) & (F.col("low") != 0)
    return judged.where((F.col("first") < F.col("latest")) & (~settled | (F.col("first") < F.col("last")))).select(
        "_shard", "key", F.when(settled, F.col("first")).alias("first"), "copies")


def window_rows(docs: DataFrame, unsettled: DataFrame, scheme: Scheme) -> DataFrame:
    """For each shard, the windows with ``unsettled`` anchors that an earlier document has, with their first document."""

    def collect(table: pa.Table, wanted: pa.Table) -> pa.Table:
        none = _table(WINDOWS, *[np.zeros(0, np.int64)] * 4)
        if not len(table) or not len(wanted):
            return none
        ids, anchor = table["doc_id"].to_numpy(), np.sort(wanted["key"].to_numpy().view(np.uint64))
        key, doc = [], []
        for block in blocks(table["text"]):
            codes, bounds = scheme.codes(block)
            r = runs(codes, bounds, scheme)
            use = lookup(anchor, np.ones(len(anchor), np.int64), r.anchor, 0) == 1
            key.append(window_hashes(codes, scheme.window)[r.starts[use]])
            doc.append(ids[block.first + r.text[r.run[use]]])
        key, doc = np.concatenate(key), np.concatenate(doc)
        order, start, first, last = _merged(key, doc)
        return _table(WINDOWS, np.full(len(start), table["_shard"][0].as_py()), key[order][start], first, last) \
            if len(start) else none

    rows = docs.select("doc_id", "text", "_shard").groupBy("_shard").cogroup(
        unsettled.select("_shard", "key").groupBy("_shard")).applyInArrow(collect, WINDOWS)
    return rows.select("_shard", "key", F.min("first").over(Window.partitionBy("key")).alias("first"), "last").where(
        "first < last").select("_shard", "key", "first")


def first_documents(r: Runs, codes: np.ndarray, scheme: Scheme, settled: tuple[np.ndarray, np.ndarray],
                    single: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """First document of each window, from the answers for its anchor or for itself; NEVER if it has none."""
    first = lookup(*settled, r.anchor, NEVER)
    open_ = np.flatnonzero(first == NEVER)
    if len(open_) and len(single[0]):
        first[open_] = lookup(*single, window_hashes(codes, scheme.window)[r.starts[open_]], NEVER)
    return first


def covered(starts: np.ndarray, lengths: np.ndarray | int, size: int) -> np.ndarray:
    """Which of ``size`` codes lie in any of the given ranges."""
    change = np.bincount(starts, minlength=size + 1) - np.bincount(starts + lengths, minlength=size + 1)
    return np.cumsum(change[:size]) > 0
