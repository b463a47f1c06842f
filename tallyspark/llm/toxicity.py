"""Toxicity by class-conditional Kneser-Ney language models.

One word model is fitted to toxic and one to ordinary labelled texts. Each interpolates
word pairs with single words by absolute discounting, and both fall back on one
distribution over the contexts of each word that the classes have in common, so
a rare expression seen in one class only is smoothed alike in both. Single words count
once for each distinct word before them, so copies of a text weigh no more than one. A
text's evidence is the difference of the two log-likelihoods per word, over the whole text
and, by single words, over its few most toxic ones, which lets an insult in a long text
stand out. A logistic scale fitted to labelled texts that the models have not seen turns the evidence
into a probability.

The models are fitted to a sample bounded in bytes and sent to every task; all texts are
scored whole.

Defined cases: null, empty and wordless texts get the score of no evidence; if one class has no
labelled text, every score is that class's share; repeated rows are scored each on its
own; an empty table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.textwindows import NOT_ALPHANUMERIC, Words, blocks, window_hashes, words

PAIR_DISCOUNT = 1.0  # pairs seen once are left to the single words
WORST = 3  # distinct words whose evidence counts on its own
SAMPLE_BYTES = 12 << 20  # text of each class that the models are fitted to
ROW_BYTES = 16  # what a text adds to the sample besides its own bytes


def _place(table: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Index of each code in a sorted table whose first entry stands for all others."""
    at = np.searchsorted(table[1:], codes) + 1
    at[at == len(table)] = 0
    at[table[at] != codes] = 0
    return at


@dataclass
class Models:
    """Sorted word and pair codes with the smoothed parts of both classes; row 0 stands for the unseen."""

    words: np.ndarray
    single: np.ndarray  # probability of each word, (words, 2)
    weight: np.ndarray  # share that each context leaves to single words, (words, 2)
    pairs: np.ndarray
    seen: np.ndarray  # discounted probability of each pair's second word, (pairs, 2)
    scale: np.ndarray  # logistic weights: constant, whole text, worst words

    def evidence(self, found: Words) -> np.ndarray:
        """Difference of log-likelihoods per word, over each whole text and its most toxic words."""
        n = len(found.codes)
        out = np.zeros((len(found.counts), 2))
        if not n:
            return out
        word = _place(self.words, found.codes)
        chance = self.single[word]
        alone = np.log(chance[:, 1] / chance[:, 0])
        if n > 1:
            inside = np.flatnonzero(np.arange(1, n) != found.last()[:-1])
            pair = _place(self.pairs, window_hashes(found.codes, 2)[inside])
            chance[inside + 1] = self.seen[pair] + self.weight[word[inside]] * chance[inside + 1]
        gain = np.log(chance[:, 1] / chance[:, 0])
        sums = np.append(0, np.cumsum(gain))
        some = found.counts > 0
        first, last = found.bounds[:-1][some], found.bounds[1:][some]
        out[some, 0] = (sums[last] - sums[first]) / (last - first)
        worst, rest = np.zeros(some.sum()), alone
        for _ in range(WORST):
            top = np.maximum(np.maximum.reduceat(rest, first), 0)
            worst += top / WORST
            rest[rest >= np.repeat(top, last - first)] = 0
        out[some, 1] = worst
        return out

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale[0] + evidence @ self.scale[1:], -30, 30)))


def _counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of all words, of the words before another, and of all pairs."""
    singles, befores, pairs = [], [], []
    for block in blocks(pa.array(texts, pa.large_string())):
        w = words(block, NOT_ALPHANUMERIC, lower=True)
        singles.append(w.codes)
        inside = np.flatnonzero(np.arange(1, len(w.codes)) != w.last()[:-1]) if len(w.codes) > 1 else np.zeros(0, int)
        befores.append(np.stack([w.codes[inside], w.codes[inside + 1]]))
        pairs.append(window_hashes(w.codes, 2)[inside])
    return np.concatenate(singles), np.concatenate(befores, axis=1), np.concatenate(pairs)


def _discounts(counts: np.ndarray) -> np.ndarray:
    """What Kneser-Ney takes off counts of 0, 1, 2 and more, from how many counts are 1, 2, 3 and 4."""
    n = np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)[:5] + 1.0
    y = n[1] / (n[1] + 2 * n[2])
    return np.clip([0, *(i - (i + 1) * y * n[i + 1] / n[i] for i in (1, 2, 3))], 0, [0, 0.98, 1.9, 2.9])


def fit_models(ordinary: list[str], toxic: list[str]) -> Models:
    """Kneser-Ney models of both classes on four fifths of the texts, and the logistic scale on the rest."""
    classes = [ordinary, toxic]
    counts = [_counts([t for i, t in enumerate(texts) if i % 5 or len(texts) < 5]) for texts in classes]
    table = np.append(np.uint64(0), np.unique(np.concatenate([c[0] for c in counts])))
    distinct = [np.unique(c[2], return_index=True, return_counts=True) for c in counts]
    ends = [_place(table, c[1][:, at]) for c, (_, at, _) in zip(counts, distinct)]
    contexts = [np.bincount(e[1], minlength=len(table)).astype(float) for e in ends]
    shared = 2 * np.minimum(*contexts) + 1  # contexts that both classes have, so neither class's own words leak into it
    shared /= shared.sum()
    single, weight = np.zeros((len(table), 2)), np.ones((len(table), 2))
    kept = []
    for i, own in enumerate(contexts):
        less = np.minimum(own, _discounts(own)[np.minimum(own, 3).astype(np.int64)])
        single[:, i] = (own - less + less.sum() * shared + shared) / (own.sum() + 1)
        codes, _, times = distinct[i]
        total = np.bincount(ends[i][0], times, minlength=len(table))
        taken = np.bincount(ends[i][0], np.minimum(times, PAIR_DISCOUNT), minlength=len(table))
        np.divide(taken, total, out=weight[:, i], where=total > 0)
        often = times > PAIR_DISCOUNT
        kept.append((codes[often], (times - PAIR_DISCOUNT)[often] / total[ends[i][0][often]]))
    pairs = np.append(np.uint64(0), np.unique(np.concatenate([codes for codes, _ in kept])))
    seen = np.zeros((len(pairs), 2))
    for i, (codes, chance) in enumerate(kept):
        seen[_place(pairs, codes), i] = chance
    models = Models(table, single, weight, pairs, seen, np.array([0.0, 1.0, 1.0]))
    held = [[t for i, t in enumerate(texts) if i % 5 == 0] for texts in classes]
    evidence = np.concatenate([models.evidence(words(b, NOT_ALPHANUMERIC, lower=True))
                               for texts in held for b in blocks(pa.array(texts, pa.large_string()))])
    models.scale = _logistic(evidence, np.repeat([0.0, 1.0], [len(h) for h in held]))
    return models


def _logistic(x: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Slightly regularised logistic regression by Newton steps, both classes weighing alike."""
    x = np.column_stack([np.ones(len(x)), x])
    share = np.where(target == 1, 0.5 / max(1, target.sum()), 0.5 / max(1, (1 - target).sum())) * len(x)
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (share * (target - p)) - 0.01 * weights
        bend = (x * (share * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(weights))
        weights += np.clip(np.linalg.solve(bend, slope), -5, 5)
    return weights


def fit(docs: DataFrame, labels: DataFrame | None = None, sample_bytes: int = SAMPLE_BYTES) -> Models | float:
    """Fit to about ``sample_bytes`` of text a class; each text counts ``ROW_BYTES`` besides, which bounds their number.

    ``labels`` has doc_id and toxic (0 or 1); without it ``docs`` has toxic itself. Only ids and sizes
    meet the labels, and the few ids drawn are then sent to the texts, which stay where they are.
    Returns the models, or the only class there is.
    """
    texts = docs.where("text != ''")
    sized = texts.withColumn("size", F.octet_length("text") + ROW_BYTES).drop("text")
    if labels is not None:
        sized = sized.select("doc_id", "size").join(labels.select("doc_id", "toxic"), "doc_id")
    sized = sized.where("toxic in (0, 1)")
    sizes = {r.toxic: r.size for r in sized.groupBy("toxic").agg(F.sum("size").alias("size")).collect()}
    if len(sizes) < 2:
        return float(next(iter(sizes), 0))
    share = F.when(F.col("toxic") == 1, min(1.0, sample_bytes / sizes[1])).otherwise(min(1.0, sample_bytes / sizes[0]))
    drawn = sized.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * share).select("doc_id", "toxic").distinct()
    sample = texts.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    rows = sorted((r.doc_id, r.toxic, r.text) for r in sample.select("doc_id", "toxic", "text").toLocalIterator())
    classes = [[r[2] for r in rows if r[1] == c] for c in (0, 1)]
    return fit_models(*classes) if all(classes) else float(bool(classes[1]))


def toxicity_scores(docs: DataFrame, models: Models | float) -> DataFrame:
    """Probability that each whole text is toxic, with the evidence per word of the text and of its worst words."""
    schema = "doc_id bigint, score double, text_evidence double, worst_evidence double"
    if isinstance(models, float):
        return docs.select("doc_id", F.lit(models).alias("score"), F.lit(0.0).alias("text_evidence"),
                           F.lit(0.0).alias("worst_evidence"))
    sent = docs.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sent.value.evidence(words(b, NOT_ALPHANUMERIC, lower=True)) for b in blocks(batch.column(1))]
            evidence = np.concatenate([np.zeros((0, 2)), *found])
            yield pa.record_batch([batch.column(0), pa.array(sent.value.score(evidence)), pa.array(evidence[:, 0]),
                                   pa.array(evidence[:, 1])],
                                  names=["doc_id", "score", "text_evidence", "worst_evidence"])

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def scored_documents(spark, root: str) -> DataFrame:
    """Toxicity of every document under ``root``, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic").where(~held_out)
    scores = toxicity_scores(docs, fit(docs, labels))
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))
