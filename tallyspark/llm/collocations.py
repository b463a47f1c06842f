"""Find phrases whose words belong together, from the counts in suffix trees of limited depth.

From every word of a text starts a suffix, cut off after ``DEPTH`` words or where the piece of
text ends. All suffixes that begin with the same words lie in one subtree, so the tree
of a whole corpus can be built in parts: first the frequencies of all first words are measured, then
first words are put together into parts of at most ``PART`` suffixes. First words too frequent for
one part are divided by their second word, and these by their third. Every part is built in a
task of its own from sorted suffixes, and a node's total is how often its phrase occurs.

A phrase scores by how much more often it occurs than its two halves would meet by chance; the
weakest cut into halves counts. Phrases that mostly occur inside a longer one are left out.

Defined cases: null and empty texts have no words; a null language counts as ``und``; repeated rows count
each time; ties in score go by frequency, then by the phrase's bytes; an empty table gives an empty
result; further columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.textwindows import Block, blocks, lowered, mix, ragged, words

DEPTH = 3  # words of the longest phrase
PART = 2_000_000  # suffixes built into subtrees at once
SLOTS = 1 << 14  # first words are measured together if they share a slot
BLOCK = 1 << 20
# Decimals keep the products exact, as they may pass 64 bits.
SCORE = "1000000 * cast(a as decimal(20)) * cast(a as decimal(20)) div (cast(l as decimal(20)) * cast(r as decimal(20)))"
_ENDS = np.zeros(256, bool)
_ENDS[list(b".,;:!?\n\x0b\x0c\r")] = True
_BREAKS = _ENDS.copy()
_BREAKS[list(b" \t")] = True
_DEALT = "part int, lang string, suffixes string, counts binary"
_NODES = "lang string, size int, phrase string, total bigint"


@dataclass
class Suffixes:
    """One suffix a word: where it starts, and for each further word its end and hash (0 beyond the piece's end)."""

    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    leads: np.ndarray  # whether the word is the first of its piece


def suffixes(block: Block) -> Suffixes:
    found = words(block, _BREAKS, lower=True)
    n = len(found.codes)
    piece = np.append(0, np.cumsum(_ENDS[block.data], dtype=np.int64))[found.starts] + found.text_of()
    code, end = np.zeros((n, DEPTH), np.uint64), np.repeat(found.ends[:, None], DEPTH, axis=1)
    for d in range(DEPTH):
        inside = np.flatnonzero(piece[d:] == piece[: n - d]) if d < n else np.zeros(0, int)
        code[inside, d] = found.codes[inside + d]
        end[inside, d:] = found.ends[inside + d, None]
    return Suffixes(found.starts, end, code, np.append(True, piece[1:] != piece[:-1])[:n])


def _by_language(table: pa.RecordBatch | pa.Table) -> Iterator[tuple[str, pa.Table]]:
    for lang in pc.unique(table["lang"]).to_pylist():
        yield lang, table.filter(pc.equal(table["lang"], lang))


def _prefix(lang: str, code: np.ndarray, depth: int) -> np.ndarray:
    """Hash of each suffix's first ``depth`` words and its language."""
    key = np.full(len(code), zlib.crc32(lang.encode()), np.uint64)
    for d in range(depth):
        key = mix(key * np.uint64(3) + code[:, d])
    return key


@dataclass
class Parts:
    """The part of each slot, for first words and for first pairs of words; -1 leaves a slot to the next level."""

    levels: list[np.ndarray]
    first: list[int]  # number of each level's first part
    rest: int  # parts for suffixes dealt by all their words

    def of(self, lang: str, code: np.ndarray) -> np.ndarray:
        part = np.full(len(code), -1)
        for depth, slots in enumerate(self.levels, 1):
            open_ = np.flatnonzero(part < 0)
            part[open_] = slots[(_prefix(lang, code[open_], depth) % np.uint64(SLOTS)).astype(np.int64)]
        open_ = np.flatnonzero(part < 0)
        part[open_] = self.first[-1] + (_prefix(lang, code[open_], DEPTH) % np.uint64(max(1, self.rest))).astype(np.int64)
        return part

    def whole_from(self, part: int) -> int:
        """The least depth at which a part's nodes have their whole total."""
        return 1 + sum(part >= first for first in self.first[1:])


def _measure(texts: DataFrame, parts: Parts, depth: int) -> np.ndarray:
    """How many suffixes without a part fall in each slot of the given depth."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for lang, table in _by_language(batch):
                for block in blocks(table["text"], BLOCK):
                    code = suffixes(block).code
                    if parts.levels:
                        code = code[parts.of(lang, code) >= parts.first[-1]]
                    sizes += np.bincount((_prefix(lang, code, depth) % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
        used = np.flatnonzero(sizes)
        yield pa.record_batch([pa.array(used), pa.array(sizes[used])], names=["slot", "n"])

    sizes = np.zeros(SLOTS, np.int64)
    for row in texts.mapInArrow(count, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).collect():
        sizes[row.slot] = row.n
    return sizes


def _filled(sizes: np.ndarray, first: int, limit: int) -> np.ndarray:
    """Put slots together, largest first, into parts of at most ``limit``; larger slots get none."""
    part, room = np.full(SLOTS, -1), []
    for slot in np.argsort(-sizes, kind="stable"):
        if sizes[slot] > limit or not sizes[slot]:
            continue
        if not room or sizes[slot] > room[-1]:
            room.append(limit)
        room[-1] -= sizes[slot]
        part[slot] = first + len(room) - 1
    return part


def plan_parts(texts: DataFrame, limit: int = PART) -> Parts:
    """Deal all first words, or first pairs of frequent words, into parts. The driver gets one figure a slot."""
    parts = Parts([], [0], 0)
    for depth in range(1, DEPTH):
        sizes = _measure(texts, parts, depth)
        slots = _filled(sizes, parts.first[-1], limit)
        parts.levels.append(slots)
        parts.first.append(max(parts.first[-1], int(slots.max()) + 1))
        left = int(sizes[sizes > limit].sum())
        if not left:
            break
        parts.rest = -(-left // limit)
    return parts


def _deal(texts: DataFrame, parts: Parts) -> DataFrame:
    """Send each suffix, once a block with its count, to its part; a row holds all that a block has for a part."""

    def rows(lang: str, block: Block) -> pa.RecordBatch:
        found = suffixes(block)
        part, key = parts.of(lang, found.code), _prefix(lang, found.code, DEPTH)
        order = np.lexsort((key, part))
        part, key = part[order], key[order]
        first = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (part[1:] != part[:-1]))[: len(key)])
        counts = np.diff(np.append(first, len(key))).astype(np.uint32)
        start, part = found.start[order[first]], part[first]
        size = found.end[order[first], -1] - start + 1
        text = np.append(lowered(block.data), np.uint8(0))[ragged(start, size)]
        ends = np.cumsum(size)
        text[ends - 1] = 10
        new = np.flatnonzero(np.append(True, part[1:] != part[:-1])[: len(part)])
        bounds = np.append(new, len(part)) if len(part) else np.zeros(1, int)
        cut = lambda data, at, kind: pa.Array.from_buffers(
            kind, len(new), [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])
        return pa.record_batch([pa.array(part[new], pa.int32()), pa.array([lang] * len(new), pa.string()),
                                cut(text, np.append(0, ends)[bounds], pa.string()), cut(counts, 4 * bounds, pa.binary())],
                               names=[c.split()[0] for c in _DEALT.split(", ")])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, table in _by_language(batch):
                for block in blocks(table["text"], BLOCK):
                    yield rows(lang, block)

    return texts.mapInArrow(deal, _DEALT)


def _grow(lang: str, table: pa.Table, whole_from: int, least: int) -> Iterator[tuple[str, int, str, int]]:
    """Build a language's subtrees in one part; gives the root's total, and nodes that are or may become frequent."""
    count = np.frombuffer(b"".join(table["counts"].to_pylist()), np.uint32).astype(np.int64)
    code, start, end, texts, at = [], [], [], [], 0
    for block in blocks(table["suffixes"], BLOCK):
        found = suffixes(block)
        code.append(found.code[found.leads])
        start.append(found.start[found.leads] + at)
        end.append(found.end[found.leads] + at)
        texts.append(block.data)
        at += len(block.data)
    code, start, end, text = np.concatenate(code), np.concatenate(start), np.concatenate(end), np.concatenate(texts)
    yield lang, 0, "", int(count.sum())
    order = np.lexsort(code.T[::-1])
    code, count = code[order], count[order]
    new = np.zeros(len(code), bool)
    new[:1] = True
    for d in range(DEPTH):
        new[1:] |= code[1:, d] != code[:-1, d]
        node = np.flatnonzero(new)
        total = np.add.reduceat(count, node)
        wanted = (code[node, d] != 0) & ((total >= least) | (d + 1 < whole_from))
        for i, n in zip(order[node[wanted]], total[wanted]):
            yield lang, d + 1, b" ".join(text[start[i]: end[i, d]].tobytes().split()).decode(), int(n)


def phrase_counts(docs: DataFrame, least: int = 10, part_size: int = PART) -> DataFrame:
    """Phrases of one to ``DEPTH`` words that occur at least ``least`` times in a language, and their totals.

    The row of size 0 has the number of all words of the language.
    """
    texts = docs.where("text != ''").select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    parts = plan_parts(texts, part_size)

    def grow(table: pa.Table) -> pa.Table:
        whole_from = parts.whole_from(table["part"][0].as_py())
        nodes = [node for lang, own in _by_language(table) for node in _grow(lang, own, whole_from, least)]
        return pa.table({c.split()[0]: [node[i] for node in nodes] for i, c in enumerate(_NODES.split(", "))},
                        pa.schema([("lang", pa.string()), ("size", pa.int32()), ("phrase", pa.string()), ("total", pa.int64())]))

    nodes = _deal(texts, parts).groupBy("part").applyInArrow(grow, _NODES)
    return nodes.groupBy("lang", "size", "phrase").agg(F.sum("total").alias("total")).where(
        (F.col("total") >= least) | (F.col("size") == 0))


def collocations(docs: DataFrame, least: int = 10, inside_percent: int = 50, top: int = 2000, part_size: int = PART) -> DataFrame:
    """The ``top`` phrases of each language by score, with their own and their halves' frequencies (a, l and r).

    A phrase goes if it lies in a longer one that has ``inside_percent`` of its occurrences or more.
    """
    counts = phrase_counts(docs, least, part_size).checkpoint()
    word = F.split("phrase", " ")
    phrases = counts.where("size > 1").select("lang", "size", "phrase", F.col("total").alias("a"), word.alias("word"))
    part = lambda first, size: F.array_join(F.slice("word", first, size), " ")
    halves = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("size")).alias("right"))
    for half, total in (("left", "l"), ("right", "r")):
        halves = halves.join(counts.where("size > 0").select("lang", F.col("phrase").alias(half), F.col("total").alias(total)),
                             ["lang", half])
    scored = halves.withColumn("score", F.expr(SCORE)).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    longer = phrases.where("size > 2").withColumn("start", F.explode(F.array(F.lit(1), F.lit(2)))).groupBy(
        "lang", F.array_join(F.slice("word", F.col("start"), F.col("size") - 1), " ").alias("phrase")).agg(F.max("a").alias("longest"))
    open_ = scored.join(longer, ["lang", "phrase"], "left").where(
        F.col("longest").isNull() | (100 * F.col("longest") < inside_percent * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("a").desc(), "phrase")
    best = open_.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    sizes = counts.where("size = 0").select("lang", F.col("total").alias("n"))
    return best.join(sizes, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r",
                                           "n", F.col("cut.score").alias("score"))


def document_phrases(spark, root: str) -> DataFrame:
    """Collocations of the whole ``documents`` table under ``root``."""
    return collocations(spark.read.parquet(f"{root}/documents.parquet"))
