"""Language identification by a small convolutional network over bytes.

The network reads fixed-length windows of byte classes. Filters of several widths
slide over a window, the largest response of each filter is kept, and a softmax layer
turns these into language probabilities. It is trained in numpy on a bounded sample of
labelled text. For prediction, a filter's response to every possible run of byte classes
is tabulated once, which gives the same numbers as sliding it and costs one lookup a byte.
Every window of a text counts, whatever its length.

Defined cases: null, empty and letterless texts are ``und`` with score 0; so is every
text if nothing was labelled; repeated rows are predicted each on its own; an empty
table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.textwindows import blocks, lowered, ragged

WIDTHS = (1, 2, 3)
FILTERS = 16
CLASSES = 64
WINDOW = 512
CLEAR_BYTES = 20
UNKNOWN = "und"

# Byte classes: white space and ASCII signs together, one class a letter, the bytes of longer characters spread out.
_CLASS = np.zeros(256, np.int64)
_CLASS[97:123] = np.arange(1, 27)
_CLASS[128:] = 27 + np.arange(128) % (CLASSES - 27)


@dataclass
class ByteNet:
    languages: list[str]
    filters: list[np.ndarray]  # for each width: (width, byte classes, filters)
    biases: np.ndarray
    dense: np.ndarray
    offsets: np.ndarray

    def responses(self) -> list[np.ndarray]:
        """Each filter's response to every run of byte classes of its width."""
        tables = []
        for i, weights in enumerate(self.filters):
            table = weights[0]
            for step in weights[1:]:
                table = (table[:, None, :] + step[None]).reshape(-1, FILTERS)
            tables.append(np.maximum(table + self.biases[i], 0).astype(np.float32))
        return tables

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.dense + self.offsets
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def _window_classes(texts: list[str], window: int) -> np.ndarray:
    """One window from the start of each text, filled up with blanks."""
    out = np.zeros((len(texts), window), np.int64)
    for row, text in zip(out, texts):
        data = lowered(np.frombuffer(text.encode()[:window], np.uint8))
        row[: len(data)] = _CLASS[data]
    return out


def train(texts: list[str], labels: list[str], steps: int = 500, batch: int = 64, rate: float = 0.01, seed: int = 1) -> ByteNet:
    """Fit the network by Adam on cross-entropy; gradients flow through the largest responses only."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    data, target = _window_classes(texts, WINDOW), np.searchsorted(languages, labels)
    by_language = [np.flatnonzero(target == i) for i in range(len(languages))]
    parts = [rng.normal(0, 0.3, (w, CLASSES, FILTERS)) for w in WIDTHS]
    parts += [np.zeros((len(WIDTHS), FILTERS)), rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))), np.zeros(len(languages))]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parts]
    column = np.arange(FILTERS)
    for step in range(1, steps + 1):
        rows = np.array([rng.choice(by_language[i]) for i in rng.integers(0, len(languages), batch)])
        x = data[rows]
        net = ByteNet(languages, parts[:-3], *parts[-3:])
        pooled, where = [], []
        for i, width in enumerate(WIDTHS):
            n = WINDOW - width + 1
            response = sum(parts[i][k][x[:, k: k + n]] for k in range(width)) + parts[-3][i]
            where.append(response.argmax(axis=1))
            pooled.append(np.maximum(response.max(axis=1), 0))
        flat = np.concatenate(pooled, axis=1)
        error = net.probabilities(flat)
        error[np.arange(batch), target[rows]] -= 1
        error /= batch
        back = (error @ parts[-2].T) * (flat > 0)
        grads = [np.zeros_like(p) for p in parts]
        grads[-2], grads[-1] = flat.T @ error + 1e-4 * parts[-2], error.sum(axis=0)
        for i, width in enumerate(WIDTHS):
            own = back[:, i * FILTERS: (i + 1) * FILTERS]
            grads[-3][i] = own.sum(axis=0)
            for k in range(width):
                np.add.at(grads[i][k], (np.take_along_axis(x, where[i] + k, axis=1), column), own)
        for p, g, (m, v) in zip(parts, grads, moments):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return ByteNet(languages, parts[:-3], *parts[-3:])


def fit(examples: DataFrame, per_language: int = 1500, languages: int = 200) -> ByteNet | None:
    """Train on about ``per_language`` texts of each of the most frequent ``languages``, one window each.

    ``examples`` has doc_id, text and a non-null lang; the sample follows from a hash of doc_id.
    """
    counts = examples.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(languages).collect()
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for r in counts for x in (r[0], min(1.0, per_language / r[1]))])
    place = lambda seed, size: F.pmod(F.xxhash64("doc_id", F.lit(seed)), size)
    start = place(2, F.greatest(F.length("text") - WINDOW, F.lit(0)) + 1) + 1
    sample = examples.where(place(1, F.lit(1_000_000)) < 1_000_000 * F.coalesce(F.try_element_at(share, "lang"), F.lit(0.0)))
    rows = sorted((r.doc_id, r.lang, r.text) for r in sample.select(
        "doc_id", "lang", F.col("text").substr(start.cast("int"), F.lit(WINDOW)).alias("text")).collect())
    return train([r[2] for r in rows], [r[1] for r in rows]) if rows else None


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def predict(docs: DataFrame, net: ByteNet | None) -> DataFrame:
    """Predicted language of every whole text and its mean probability over the text's windows.

    ``clarity`` is the mean probability of each window's own likeliest language, so it is high for a text in several languages.
    Short texts can be unclear in any language, so each text counts as if ``CLEAR_BYTES`` perfectly clear ones were added.
    """
    schema = "doc_id bigint, lang_pred string, score double, clarity double"
    if net is None:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(0.0).alias("clarity"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = net.responses()
        names = np.array([*net.languages, UNKNOWN], object)
        for batch in batches:
            best, score, clarity = [], [], []
            for block in blocks(batch.column(1), 1 << 16):
                size = np.diff(block.offsets)
                windows = np.maximum(1, -(-size // WINDOW))
                text = np.repeat(np.arange(len(block)), windows)
                kinds = np.append(_CLASS[lowered(block.data)], [0] * max(WIDTHS))
                start = block.offsets[text] + ragged(np.zeros(len(windows), np.int64), windows) * WINDOW
                run_of, pooled = kinds[: len(block.data) + 1], []
                for width, table in zip(WIDTHS, tables):
                    if width > 1:
                        run_of = run_of * CLASSES + kinds[width - 1: width + len(block.data)]
                    response = table[run_of]
                    for back in range(1, width):  # runs that reach into the next text don't count
                        response[np.maximum(block.offsets[1:] - back, 0)] = 0
                    pooled.append(np.maximum.reduceat(response, start, axis=0))
                chance = net.probabilities(np.concatenate(pooled, axis=1))
                first = np.cumsum(windows) - windows
                own = np.add.reduceat(chance.max(axis=1), first) / windows
                clarity.append((own * size + CLEAR_BYTES) / (size + CLEAR_BYTES))
                chance = np.add.reduceat(chance, first, axis=0) / windows[:, None]
                best.append(chance.argmax(axis=1))
                score.append(chance.max(axis=1))
            letters = batch.column(2).to_numpy(zero_copy_only=False)
            best = np.where(letters, np.concatenate(best), len(names) - 1)
            yield pa.record_batch([batch.column(0), pa.array(names[best], pa.string()),
                                   *[pa.array(np.where(letters, np.clip(np.concatenate(x), 0, 1), 0.0)) for x in (score, clarity)]],
                                  names=["doc_id", "lang_pred", "score", "clarity"])

    return docs.select("doc_id", "text", has_letter(F.col("text")).alias("letters")).mapInArrow(run, schema)


def least_clarity(examples: DataFrame, net: ByteNet) -> float:
    """The clarity below which a text is in none of the network's languages.

    It lies half-way between pure chance and the clarity that all but a hundredth of the labelled ``examples`` reach
    which the network gets right. They must not be among those that it was trained on; without any, the limit is 0.
    """
    right = predict(examples, net).join(examples.select("doc_id", F.col("lang").alias("lang_pred")), ["doc_id", "lang_pred"])
    usual = right.agg(F.percentile(F.round("clarity", 3), 0.01)).first()[0]  # rounded, so few values are kept
    return 0.0 if usual is None else (usual + 1 / len(net.languages)) / 2


def predicted_languages(spark, root: str) -> DataFrame:
    """Language of every document under ``root``, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    net = fit(docs.where("lang is not null and text is not null").where(~held_out))
    return predict(docs, net).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
