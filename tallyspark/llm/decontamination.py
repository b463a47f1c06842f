"""Find benchmark passages in training text with an FM-index per shard of documents.

Each task indexes its shard of training text and searches every benchmark phrase in
it backwards: the phrase's last word gives a range of sorted suffixes, and each word
before it narrows the range by two ranks in a wavelet tree. Sampled suffix positions
then locate the occurrences, and overlapping ones are merged into removal spans.
Only stretches of words that all occur in the benchmark are indexed, as no phrase can
lie elsewhere. Documents are never shuffled, and a shard is a few of a task's documents, so memory does not grow with
them. The benchmark travels to all tasks whole, in blocks of ``ITEM_BLOCK`` bytes; it must fit into their memory.

Defined cases: null, empty and wordless texts have no words and are clean; null and
wordless items match nothing; an item shorter than a window is one phrase; repeated
rows are judged each on its own; an item without id marks words but is not listed;
an empty benchmark leaves every document clean; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.textwindows import NOT_ALPHANUMERIC, blocks, ragged, words

WINDOW = 13
ITEM_BLOCK = 8 << 20
SHARD_BYTES = 2 << 20  # text indexed at once; a longer document is one shard
SAMPLE_STEP = 8
FINDINGS = ("doc_id bigint, n_words bigint, n_hit bigint, items array<string>, "
            "spans array<struct<start:bigint,end:bigint>>")


@dataclass
class Phrases:
    """The distinct phrases of one block of benchmark items, as numbers into its sorted vocabulary."""

    items: list[str | None]
    vocabulary: np.ndarray
    by_length: dict[int, tuple[np.ndarray, np.ndarray]]  # length: phrases (one a row), and the item of each

    @property
    def shortest(self) -> int:
        return min(self.by_length, default=0)


def phrases(items: list[str | None], texts: list[str | None], window: int = WINDOW) -> Phrases:
    """Every run of ``window`` words of each item, or the whole item if it has fewer."""
    rows: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    found = []
    for block in blocks(pa.array(texts, pa.large_string())):
        w = words(block, NOT_ALPHANUMERIC, lower=True)
        found.append((w, block.first))
    vocabulary = np.unique(np.concatenate([w.codes for w, _ in found] or [np.zeros(0, np.uint64)]))
    for w, first in found:
        ids = np.searchsorted(vocabulary, w.codes) + 1
        for size in np.unique(np.minimum(w.counts, window)):
            if size:
                of = np.flatnonzero(np.minimum(w.counts, window) == size)
                runs = w.counts[of] - size + 1
                starts = ragged(w.bounds[of], runs)
                rows.setdefault(int(size), []).append(
                    (ids[starts[:, None] + np.arange(size)], first + np.repeat(of, runs)))
    return Phrases(items, vocabulary, {
        size: (np.concatenate([a for a, _ in parts]), np.concatenate([b for _, b in parts]))
        for size, parts in rows.items()})


class FMIndex:
    """Backward search over a sequence of numbers; 0 separates stretches and is never searched."""

    def __init__(self, text: np.ndarray):
        n, breaks = len(text), text == 0
        # Every separator sorts apart, so suffixes compare within their own stretch only.
        rank = np.where(breaks, np.cumsum(breaks) - 1, text + breaks.sum())
        step = 1
        while True:
            after = np.zeros(n, np.int64)
            after[:-step or None] = rank[step:] + 1
            _, rank = np.unique(rank * (max(n, int(rank.max()) + 1) + 2) + after, return_inverse=True)
            step *= 2
            if step >= n or rank.max() == n - 1:
                break
        suffixes = np.empty(n, np.int64)
        suffixes[rank] = np.arange(n)
        self.bwt = text[suffixes - 1]
        self.before = np.append(0, np.cumsum(np.bincount(text)))  # suffixes that start with a smaller number
        starts = np.append(True, breaks[:-1])
        self.sampled = np.where((suffixes % SAMPLE_STEP == 0) | starts[suffixes], suffixes, -1)
        self.levels = []  # wavelet tree, one level a bit from the highest: ones before each place, and all zeros
        rest = self.bwt
        for bit in range(int(text.max()).bit_length() - 1, -1, -1):
            ones = rest >> bit & 1
            self.levels.append((bit, np.append(0, np.cumsum(ones)), n - int(ones.sum())))
            rest = np.concatenate([rest[ones == 0], rest[ones == 1]])

    def rank(self, number: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often each number stands before a place of the transform."""
        low = np.zeros_like(place)
        for bit, ones, zeros in self.levels:
            one = (number >> bit & 1).astype(bool)
            low = np.where(one, zeros + ones[low], low - ones[low])
            place = np.where(one, zeros + ones[place], place - ones[place])
        return place - low

    def search(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of sorted suffixes that begin with each row of numbers."""
        top = len(self.before) - 1
        known = (rows < top).all(axis=1)
        last = np.where(known, rows[:, -1], 0)
        low, high = self.before[last], self.before[last + 1]
        high = np.where(known, high, low)
        for column in range(rows.shape[1] - 2, -1, -1):
            live = np.flatnonzero(high > low)
            number = rows[live, column]
            low[live] = self.before[number] + self.rank(number, low[live])
            high[live] = self.before[number] + self.rank(number, high[live])
        return low, high

    def locate(self, places: np.ndarray) -> np.ndarray:
        """Position in the sequence of each sorted suffix: step back to a sampled one and count the steps."""
        places, found, steps = places.copy(), np.full(len(places), -1), 0
        open_ = np.arange(len(places))
        while len(open_):
            position = self.sampled[places[open_]]
            found[open_[position >= 0]] = position[position >= 0] + steps
            open_ = open_[position < 0]
            number = self.bwt[places[open_]]
            places[open_] = self.before[number] + self.rank(number, places[open_])
            steps += 1
        return found


def occurrences(codes: np.ndarray, text_of: np.ndarray, wanted: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and item of every phrase occurrence among a shard's words."""
    none = np.zeros(0, np.int64)
    if not len(codes) or not wanted.by_length:
        return none, none, none
    number = np.minimum(np.searchsorted(wanted.vocabulary, codes), len(wanted.vocabulary) - 1)
    known = wanted.vocabulary[number] == codes
    cut = np.append(True, (text_of[1:] != text_of[:-1]) | ~known[1:] | ~known[:-1])
    starts = np.flatnonzero(cut)
    lengths = np.diff(np.append(starts, len(codes)))
    keep = known[starts] & (lengths >= wanted.shortest)
    starts, lengths = starts[keep], lengths[keep]
    if not len(starts):
        return none, none, none
    place = ragged(starts, lengths + 1)  # one more for the separator after each stretch
    text = number[np.minimum(place, len(codes) - 1)] + 1
    text[np.cumsum(lengths + 1) - 1] = 0
    index = FMIndex(text)
    out = []
    for size, (rows, items) in wanted.by_length.items():
        low, high = index.search(rows)
        at = place[index.locate(ragged(low, high - low))]
        out.append((at, np.full(len(at), size), np.repeat(items, high - low)))
    return tuple(np.concatenate(x) for x in zip(*out))


def item_blocks(benchmark: DataFrame, limit: int = ITEM_BLOCK) -> Iterator[Phrases]:
    """The benchmark's phrases, a bounded block of items at a time."""
    items, texts, size = [], [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        items.append(row[0])
        texts.append(row[1])
        size += len(row[1] or "")
        if size >= limit:
            yield phrases(items, texts)
            items, texts, size = [], [], 0
    if items:
        yield phrases(items, texts)


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words, words inside benchmark phrases, the items they belong to, and merged byte spans."""
    context = docs.sparkSession.sparkContext
    parts = [context.broadcast(block) for block in item_blocks(benchmark)]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(s.first, len(s)) for b in batches for s in blocks(b.column(1), SHARD_BYTES)):
            codes, text_of, begin, end = _shard_words(batch.column(1))
            change, pairs = np.zeros(len(codes) + 1, np.int64), set()
            for part in parts:
                items = part.value.items
                at, size, item = occurrences(codes, text_of, part.value)
                np.add.at(change, at, 1)
                np.add.at(change, at + size, -1)
                pairs.update((p // len(items), items[p % len(items)])
                             for p in np.unique(text_of[at] * len(items) + item).tolist())
            hit = np.cumsum(change[:-1]) > 0
            named = sorted((p for p in pairs if p[1] is not None), key=lambda p: p[0])
            n = batch.num_rows
            first = np.flatnonzero(hit & ~np.append(False, hit[:-1] & (text_of[1:] == text_of[:-1]))[: len(hit)])
            last = np.flatnonzero(hit & ~np.append(hit[1:] & (text_of[1:] == text_of[:-1]), False)[: len(hit)])
            spans = pa.StructArray.from_arrays([pa.array(begin[first]), pa.array(end[last])], ["start", "end"])
            bounds = lambda of: pa.array(np.searchsorted(of, np.arange(n + 1)), pa.int32())
            yield pa.record_batch([
                batch.column(0), pa.array(np.bincount(text_of, minlength=n)),
                pa.array(np.bincount(text_of[hit], minlength=n)),
                pa.ListArray.from_arrays(bounds(np.array([p[0] for p in named], np.int64)),
                                         pa.array([p[1] for p in named], pa.string())),
                pa.ListArray.from_arrays(bounds(text_of[first]), spans)],
                names=["doc_id", "n_words", "n_hit", "items", "spans"])

    return docs.select("doc_id", "text").mapInArrow(search, FINDINGS)


def _shard_words(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Hash, text, first byte and byte after the end of every word of a shard."""
    parts = [(np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)]
    for block in blocks(texts):
        w = words(block, NOT_ALPHANUMERIC, lower=True)
        text = w.text_of()
        parts.append((w.codes, block.first + text, w.starts - block.offsets[text], w.ends - block.offsets[text]))
    return tuple(np.concatenate(x) for x in zip(*parts))


def contaminated() -> Column:
    """A document is contaminated if at least a twentieth of its words lie in benchmark phrases."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def benchmark_overlap(spark, root: str) -> DataFrame:
    """Contamination of every document under ``root``; the items found are given as a count and a digest."""
    found = find_contamination(spark.read.parquet(f"{root}/documents.parquet"),
                               spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", F.sort_array("items")), 256).alias("items_sha256"),
        contaminated().alias("contaminated"), "spans")
