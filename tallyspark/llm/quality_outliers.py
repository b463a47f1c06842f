"""Quality rules: reject texts that repeat themselves, and texts unlike the others of their language and source.

Each text gives a few counts. Plain rules reject very short and repetitive texts. The counts, as rates on a
scale where ordinary texts spread evenly, also form a vector, and each language and source
has a robust centre and scatter: the minimum covariance determinant, which looks for the three quarters of the
texts with the smallest scatter, so that odd texts cannot hide by widening it. Texts far from the centre, by
Mahalanobis distance, are rejected.

The search starts from medians and from means. Each step keeps the texts nearest to the last estimate
and takes their mean and covariance, all as Spark aggregates over every text. A tolerated
spread (``SPREAD``) is added to every covariance, so the same formula serves sources with three texts or
with millions, and counts that hardly ever differ.

Defined cases: a null text counts as empty and fails the word limit; a null language or source counts as an empty one;
repeated rows are judged alike, each on its own; an empty table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.recurrence import covered
from tallyspark.llm.textwindows import BLANKS, Block, blocks, cut_words, window_hashes, words

REPEAT_WINDOW = 5
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
VECTOR = ["word_length", "symbols", "dup_lines", "repeats"]
SPREAD = [0.15, 0.1, 0.1, 0.1]  # deviation of each part of the vector that is tolerated everywhere
KEPT_SHARE = 0.75
STEPS = 4
SALTS = 64  # tasks that share the texts of one source when they meet its estimate
FAR = 25.0  # squared distance beyond which a text is rejected: five standard deviations
_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_PAIRS = list(combinations_with_replacement(range(len(VECTOR)), 2))


def _per_text(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.append(0, np.cumsum(marks, dtype=np.int64))
    return sums[offsets[1:]] - sums[offsets[:-1]]


def _repeats(text: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which codes occur twice or more in their text, and which of them have an equal one before them."""
    order = np.lexsort((codes, text))  # stable, so equal codes keep their order
    same = np.zeros(len(codes) + 1, bool)
    same[1:-1] = (codes[order][1:] == codes[order][:-1]) & (text[order][1:] == text[order][:-1])
    twice, later = np.zeros(len(codes), bool), np.zeros(len(codes), bool)
    twice[order], later[order] = same[1:] | same[:-1], same[:-1]
    return twice, later


def text_counts(block: Block) -> np.ndarray:
    """The ``COUNTS`` of every text in a block."""
    found = words(block)
    letters = ~BLANKS[block.data] & ((block.data & 0xC0) != 0x80)  # a code point counts by its first byte
    lines = cut_words(block.data, block.offsets, block.data != 10, np.zeros(len(block.data), bool))
    worded = np.searchsorted(found.starts, lines.ends) > np.searchsorted(found.starts, lines.starts)
    text = lines.text_of()[worded]
    dup = np.bincount(text, _repeats(text, lines.codes[worded])[1], minlength=len(block))
    starts = np.flatnonzero(np.arange(len(found.codes)) + REPEAT_WINDOW <= found.last())
    twice, _ = _repeats(found.text_of()[starts], window_hashes(found.codes, REPEAT_WINDOW)[starts])
    repeated = covered(starts[twice], REPEAT_WINDOW, len(found.codes))
    return np.column_stack([found.counts, _per_text(letters, block.offsets), _per_text(_SYMBOLS[block.data], block.offsets),
                            dup.astype(np.int64), _per_text(repeated, found.bounds)])


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = np.concatenate([np.zeros((0, len(COUNTS)), np.int64), *map(text_counts, blocks(batch["text"]))])
        yield pa.record_batch([*batch.columns[:3], *map(pa.array, counts.T)], names=["doc_id", "lang", "source", *COUNTS])


def statistics(docs: DataFrame) -> DataFrame:
    """The counts of every text, with its language and source ('' if null)."""
    side = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]
    return docs.select("doc_id", *side, "text").mapInArrow(
        _count_batches, "doc_id bigint, lang string, source string, " + ", ".join(f"{c} bigint" for c in COUNTS))


def base_failed() -> Column:
    """Fewer than ten words, or more than a fifth of them in repeated passages."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def _with_vectors(stats: DataFrame) -> DataFrame:
    """Add the vector: rates a word. Each text counts as if it had twenty ordinary words more, since short ones vary more."""
    size = F.col("n_words") + 20
    rate = lambda c: F.sqrt(F.col(c) / size)
    return stats.withColumns({"word_length": F.log2((F.col("word_chars") + 100) / size), "symbols": rate("n_symbols"),
                              "dup_lines": rate("n_dup_lines"), "repeats": rate("n_repeat_words")})


def _distance() -> Column:
    """Squared Mahalanobis distance of a vector from the estimate beside it."""
    off = [F.col(c) - F.col("centre")[i] for i, c in enumerate(VECTOR)]
    terms = [F.col("inverse")[k] * off[i] * off[j] * (1 if i == j else 2) for k, (i, j) in enumerate(_PAIRS)]
    return sum(terms[1:], terms[0])


def _invert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add the tolerated spread to each covariance, and give its inverse and log-determinant."""
    for rows in batches:
        scatter = np.zeros((len(rows), len(VECTOR), len(VECTOR)))
        for k, (i, j) in enumerate(_PAIRS):
            scatter[:, i, j] = scatter[:, j, i] = [c[k] for c in rows["scatter"]]
        scatter += np.diag(np.square(SPREAD))
        inverse = np.linalg.inv(scatter)
        yield rows[["lang", "source", "start", "centre"]].assign(
            inverse=[[float(m[i, j]) for i, j in _PAIRS] for m in inverse], size=np.linalg.slogdet(scatter)[1])


def _estimates(groups: DataFrame) -> DataFrame:
    """Inverse scatter of each group; rounded, so that the order of summation does not show."""
    round_ = lambda c: F.transform(c, lambda v: F.round(v, 9)).alias(c)
    return groups.select("lang", "source", "start", round_("centre"), round_("scatter")).mapInPandas(
        _invert, "lang string, source string, start int, centre array<double>, inverse array<double>, size double"
    ).checkpoint()


def _moments(rows: DataFrame) -> DataFrame:
    return rows.groupBy("lang", "source", "start").agg(
        F.array(*[F.avg(c) for c in VECTOR]).alias("centre"),
        F.array(*[F.covar_pop(VECTOR[i], VECTOR[j]) for i, j in _PAIRS]).alias("scatter"))


def _quantile(value: str | Column, share: float) -> Column:
    """Quantile of values rounded to hundredths, so that a group keeps few distinct ones however large it is."""
    return F.percentile(F.round(value, 2), share)


def _beside(rows: DataFrame, groups: DataFrame, key: list[str], how: str = "inner") -> DataFrame:
    """Put each group's row beside all its texts; salted, so that no task has to take a large source alone."""
    return rows.join(groups.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))), [*key, "salt"], how)


def robust_estimates(vectors: DataFrame, steps: int = STEPS) -> DataFrame:
    """Centre and inverse scatter of the most compact three quarters of each language and source."""
    group = ["lang", "source"]
    middle = vectors.groupBy(*group).agg(F.array(*[_quantile(c, 0.5) for c in VECTOR]).alias("centre"))
    none = F.array(*[F.lit(0.0)] * len(_PAIRS))
    found = _estimates(middle.select(*group, F.lit(0).alias("start"), "centre", none.alias("scatter")).unionByName(
        _moments(vectors.withColumn("start", F.lit(1)))))
    for _ in range(steps):
        near = _beside(vectors, found, group).withColumn("distance", F.log2(1 + _distance()))
        limit = near.groupBy(*group, "start").agg(_quantile("distance", KEPT_SHARE).alias("limit"))
        found = _estimates(_moments(_beside(near, limit, [*group, "start"]).where(F.round("distance", 2) <= F.col("limit"))))
    return found.groupBy(*group).agg(F.min_by(F.struct("centre", "inverse"), F.struct("size", "start")).alias("best")).select(
        *group, "best.*")


def judge_quality(docs: DataFrame, far: float = FAR) -> DataFrame:
    """Every text with its counts, ``base_failed``, its squared ``distance`` from others like it, and ``kept``."""
    salt = F.pmod(F.xxhash64("doc_id", *COUNTS), F.lit(SALTS)).cast("int")
    rows = _with_vectors(statistics(docs)).withColumn("salt", salt).checkpoint()
    judged = _beside(rows, robust_estimates(rows.where(~base_failed())), ["lang", "source"], "left")
    distance = F.coalesce(_distance(), F.lit(0.0))
    return judged.select("doc_id", "lang", "source", *COUNTS, base_failed().alias("base_failed"), distance.alias("distance"),
                         (~base_failed() & (distance <= far)).alias("kept"))


def judged_documents(spark, root: str) -> DataFrame:
    """Quality verdict on every document under ``root``."""
    return judge_quality(spark.read.parquet(f"{root}/documents.parquet")).select("doc_id", *COUNTS, "base_failed", "kept", "distance")
