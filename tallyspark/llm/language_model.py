"""Log-bilinear language model over word classes, trained by noise-contrastive estimation.

The probability of a word is that of its class after the two classes before it, times the
word's share of its class. The most frequent words are classes of their own, and the
others are grouped by their last letters. The log-bilinear part predicts a class vector as
the sum of the context classes' vectors. Every batch of training text trains it against
noise classes, and the batches' parameters are averaged by their amount of text. One
batched matrix product over all contexts then gives normalised log-probabilities.

Word counts cover all training text. In every class a word never seen has the share of
one more count, so the probabilities of all next words, the unseen included, sum to 1.

Defined cases: a null or empty text is its end mark alone; with no training text every
token has probability 1; repeated rows count and are scored each on its own; an empty
table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm import recurrence as R
from tallyspark.llm.textwindows import Block, lowered, words

TOP = 192  # words that are classes of their own
ENDINGS = 63  # classes of other words
DIMENSIONS = 16
NOISE = 8
END = np.uint64(0x1F3D5B79)  # code of the mark that closes each text


def tokens(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of each text's words and its end mark, a number from each word's last bytes, and each text's range."""
    w = words(block, lower=True)
    data = lowered(block.data).astype(np.int64)
    ending = (data[w.ends - 1] * 31 + np.where(w.ends - w.starts > 1, data[w.ends - 2], 0)) % ENDINGS if len(data) else w.starts
    return np.insert(w.codes, w.bounds[1:], END), np.insert(ending, w.bounds[1:], 0), w.bounds + np.arange(len(w.bounds))


@dataclass
class Model:
    top: np.ndarray  # sorted codes of the most frequent words, which are the classes 1, 2, ...
    totals: np.ndarray  # tokens, distinct words and one unseen word of each class
    context: np.ndarray  # vectors of the classes two and one before, (2, class, dimension)
    target: np.ndarray
    bias: np.ndarray

    def classes(self, codes: np.ndarray, ending: np.ndarray) -> np.ndarray:
        """Class of each word; class 0 stands for the place before a text."""
        found = R.lookup(self.top, np.arange(1, len(self.top) + 1), codes, 0)
        return np.where(found > 0, found, TOP + 1 + ending)

    @cached_property
    def log_chances(self) -> np.ndarray:
        """Normalised log-probability of every class after every pair of classes."""
        n = len(self.bias)
        mixed = (self.context[0][:, None] + self.context[1][None]).reshape(n * n, DIMENSIONS)
        allowed = np.where(self.totals > 0, self.bias, -np.inf)
        out = np.empty((n * n, n), np.float32)
        for at in range(0, n * n, 4096):
            score = mixed[at: at + 4096] @ self.target.T + allowed
            score -= score.max(axis=1, keepdims=True)
            out[at: at + 4096] = score - np.log(np.exp(score).sum(axis=1, keepdims=True))
        return out


def contexts(classes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The classes two and one before each token, 0 before a text's start; every text has a token."""
    padded = np.append([0, 0], classes)
    two, one = padded[:-2].copy(), padded[1:-1].copy()
    first = bounds[:-1]
    one[first] = two[first] = 0
    two[first[np.diff(bounds) > 1] + 1] = 0
    return two, one


def train(model: Model, two: np.ndarray, one: np.ndarray, target: np.ndarray, rate: float = 0.05, batch: int = 256) -> None:
    """One pass of noise-contrastive estimation: tell each true class from ``NOISE`` classes drawn by frequency."""
    rng = np.random.default_rng(2)
    share = model.totals / model.totals.sum()
    sums, n, column = np.cumsum(share), len(share), np.arange(DIMENSIONS)
    log_noise = np.log(NOISE * np.maximum(share, 1e-12))
    by_class = lambda kind, x: np.bincount(
        (kind[:, None] * DIMENSIONS + column).ravel(), x.ravel(), minlength=n * DIMENSIONS).reshape(n, DIMENSIONS)
    steps = [np.full_like(p, 1e-4) for p in (model.context, model.target, model.bias)]
    for at in range(0, len(target), batch):
        a, b, true = two[at: at + batch], one[at: at + batch], target[at: at + batch]
        wrong = np.minimum(np.searchsorted(sums, rng.random((len(true), NOISE))), n - 1)
        seen = np.column_stack([true, wrong])
        mixed, place = model.context[0][a] + model.context[1][b], seen + n * np.arange(len(true))[:, None]
        score = (mixed @ model.target.T).ravel()[place] + (model.bias - log_noise)[seen]
        error = -1 / (1 + np.exp(-np.clip(score, -30, 30)))
        error[:, 0] += 1
        error /= len(true)
        errors = np.bincount(place.ravel(), error.ravel(), minlength=n * len(true)).reshape(-1, n)
        back = errors @ model.target
        gradients = [np.stack([by_class(a, back), by_class(b, back)]), errors.T @ mixed, errors.sum(axis=0)]
        for p, g, s in zip((model.context, model.target, model.bias), gradients, steps):
            s += g * g
            p += rate * g / np.sqrt(s)


def initial_model(examples: DataFrame) -> tuple[Model, int, int]:
    """A model that knows class frequencies only, with the numbers of training tokens and of distinct ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [tokens(block)[:2] for block in R.blocks(batch.column(0))]
            if parts:
                codes, ending = (np.concatenate(x) for x in zip(*parts))
                key, at, times = np.unique(codes, return_index=True, return_counts=True)
                yield pa.record_batch({"key": key.view(np.int64), "ending": ending[at], "times": times})

    # Words in one text of 50 on average are at most 50 times as many as a text has words.
    often = max(1, examples.count() // 50)
    rows = examples.select("text").mapInArrow(count, "key bigint, ending bigint, times bigint").groupBy("key", "ending").agg(
        F.sum("times").alias("times")).groupBy("ending").agg(
        F.sum("times").alias("tokens"), F.count("*").alias("words"),
        F.collect_list(F.when(F.col("times") >= often, F.struct("times", "key"))).alias("often")).collect()
    totals = np.zeros(TOP + 1 + ENDINGS)
    for r in rows:
        totals[TOP + 1 + r.ending] = r.tokens + r.words
    totals[TOP + 1:] += 1
    top = sorted(((w.times, w.key, r.ending) for r in rows for w in r.often), reverse=True)[:TOP]
    top.sort(key=lambda w: w[1] % 2 ** 64)
    for i, (times, _, ending) in enumerate(top):
        totals[i + 1] = times + 1
        totals[TOP + 1 + ending] -= times + 1
    rng, n = np.random.default_rng(0), len(totals)
    return Model(np.array([w[1] for w in top], np.int64).view(np.uint64), totals, rng.normal(0, 0.1, (2, n, DIMENSIONS)),
                 rng.normal(0, 0.1, (n, DIMENSIONS)), np.log(np.maximum(totals, 1e-9) / totals.sum())), \
        int(sum(r.tokens for r in rows)), int(sum(r.words for r in rows))


def trained(examples: DataFrame, model: Model) -> Model:
    """Train on every token of every batch of texts and average the parameters, weighted by tokens."""
    sent = examples.sparkSession.sparkContext.broadcast(model)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, parts = sent.value, [np.zeros((3, 0), np.int16)]
            own = Model(start.top, start.totals, start.context.copy(), start.target.copy(), start.bias.copy())
            for block in R.blocks(batch.column(0)):
                codes, ending, bounds = tokens(block)
                kind = own.classes(codes, ending)
                parts.append(np.stack([*contexts(kind, bounds), kind]).astype(np.int16))
            examples = np.concatenate(parts, axis=1)
            n = examples.shape[1]
            train(own, *examples[:, np.random.default_rng(1).permutation(n)])
            flat = np.concatenate([p.ravel() for p in (own.context, own.target, own.bias)])
            yield pa.record_batch({"at": np.arange(len(flat)), "value": flat * n, "weight": np.full(len(flat), float(n))})

    rows = examples.select("text").mapInArrow(fit, "at bigint, value double, weight double").groupBy("at").agg(
        (F.sum("value") / F.sum("weight")).alias("value")).orderBy("at").toPandas()
    shapes = [model.context.shape, model.target.shape, model.bias.shape]
    parts = np.split(rows["value"].to_numpy(), np.cumsum([np.prod(s) for s in shapes])[:-1])
    return Model(model.top, model.totals, *[p.reshape(s) for p, s in zip(parts, shapes)])


def word_counts(docs: DataFrame) -> DataFrame:
    """For each shard its distinct words, with their counts in all texts marked ``learn``.

    A shard sends a word once, so a frequent word gathers no more rows in one task than there are shards.
    """

    def count(table: pa.Table) -> pa.Table:
        learn, codes, use = table["learn"].to_numpy(), [], []
        for block in R.blocks(table["text"]):
            own, _, bounds = tokens(block)
            codes.append(own)
            use.append(np.repeat(learn[block.first: block.first + len(block)], np.diff(bounds)))
        key, which = np.unique(np.concatenate(codes), return_inverse=True)
        return pa.table({"_shard": np.full(len(key), table["_shard"][0].as_py()), "key": key.view(np.int64),
                         "own": np.bincount(which, np.concatenate(use), minlength=len(key)).astype(np.int64)})

    return docs.groupBy("_shard").applyInArrow(count, "_shard bigint, key bigint, own bigint").select(
        "_shard", "key", F.sum("own").over(Window.partitionBy("key")).alias("count"))


def language_model_scores(docs: DataFrame, shard_bytes: int = R.SHARD_BYTES) -> DataFrame:
    """Score every whole text by a model learned from the texts marked ``learn``.

    Returns doc_id, n_tokens, n_known (tokens seen in training), train_tokens, base_score (single tokens with
    add-one smoothing) and score, both log10 probabilities of the text.
    """
    docs = docs.select("doc_id", "text", "learn")
    examples = docs.where("learn")
    model, total, distinct = initial_model(examples)
    sent = docs.sparkSession.sparkContext.broadcast(trained(examples, model) if total else model)
    docs = R.deal(docs, shard_bytes)

    def score(table: pa.Table, notes: pa.Table) -> pa.Table:
        model, known, rows = sent.value, R.sorted_pairs(notes, "key", "count"), [np.zeros((4, 0))]
        for block in R.blocks(table["text"]):
            codes, ending, bounds = tokens(block)
            count, kind = R.lookup(*known, codes, 0), model.classes(codes, ending)
            two, one = contexts(kind, bounds)
            own = base = np.zeros(len(codes))
            if total:
                own = (model.log_chances[two * len(model.bias) + one, kind] + np.log((count + 1) / model.totals[kind])) / np.log(10)
                base = np.log10((count + 1) / (total + distinct + 1))
            rows.append(np.stack([np.diff(bounds), *(np.add.reduceat(x, bounds[:-1]) for x in ((count > 0).astype(float), base, own))]))
        n, seen, base, own = np.concatenate(rows, axis=1)
        return pa.table({"doc_id": table["doc_id"], "n_tokens": n.astype(np.int64), "n_known": seen.astype(np.int64),
                         "train_tokens": np.full(len(n), total), "base_score": base, "score": own})

    return docs.groupBy("_shard").cogroup(word_counts(docs).groupBy("_shard")).applyInArrow(
        score, "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")


def scored_texts(spark, root: str) -> DataFrame:
    """Scores of every document under ``root``; one in seven is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", (~held_out).alias("learn"))
    return language_model_scores(docs).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
