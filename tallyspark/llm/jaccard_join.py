"""Link documents whose sets of word n-grams overlap, by signature trees.

Documents with equal sets are one document from the start, so copies cost nothing further on.

Two sets can only reach the wanted likeness if they share one of their first shingles in
a common order, so documents meet by those alone. The order puts shingles last that are
frequent; it decides the cost, never the result.

First, each document is compared with the earliest and the latest one among those that it meets.
This links nearly all near copies to their group at two comparisons each. Then what may still link
different groups is searched exhaustively: the documents that meet by a shingle are the leaves of a
tree whose nodes hold an OR-combined shingle bitmap and a range of set sizes, and a traversal of the
tree against itself drops each pair of nodes that lies within one group or whose greatest possible
overlap is too small. What remains is compared exactly.

Shingles by which the same documents meet are searched once, and the documents of a frequent one are
dealt into blocks, of which a task takes two at a time.

Defined cases: null, empty and blank texts have no shingles and link with nothing; a text
of fewer words than a shingle is one shingle by itself; equal texts are linked; rows that share an id
count as one document, with the links of all their texts; a row without an id belongs to the documents
with an equal set, if there are any; an empty table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm import recurrence as R
from tallyspark.llm.textwindows import Block, blocks, mix, powers, ragged, window_hashes, words
from tallyspark.operators.components import connected_components
from tallyspark.session import scratch_root

WORDS = 5
LIKENESS = 80  # percent of the union that the intersection must reach
FREQUENT = 50_000  # shingles at most that are put last for being frequent
BITS = 4096  # tells sets of up to some 5000 shingles apart
FAN_OUT = 16
NODE_PAIRS = 128  # pairs of tree nodes that are opened together, which bounds the memory of a search
BLOCK_NODES = 20_000  # documents with one shingle that a task holds in one block
COPIES = 16  # parts into which the copies of one text are split when they get their group
BROADCAST_ROWS = 500_000  # narrow rows that every executor may hold; longer lists are shuffled
NO_SHINGLES = np.zeros(0, np.uint64)
Batches = Iterator[pa.RecordBatch]


def shingle_sets(block: Block, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles, frequent ones last and otherwise by hash; and each text's range of them."""
    w = words(block, lower=True)
    n = len(w.codes)
    at = np.flatnonzero(np.arange(n) + WORDS <= w.last())
    short = np.flatnonzero((w.counts > 0) & (w.counts < WORDS))
    up, down = powers(n + 1)
    sums = np.append(np.uint64(0), np.cumsum(w.codes * up[:n]))
    first, last = w.bounds[short], w.bounds[short + 1]
    token = np.concatenate([window_hashes(w.codes, WORDS)[at] if len(at) else np.zeros(0, np.uint64),
                            mix((sums[last] - sums[first]) * down[first] + (last - first).astype(np.uint64))])
    text = np.concatenate([w.text_of()[at], short])
    late = R.lookup(frequent, np.ones(len(frequent), np.int64), token, 0)
    order = np.lexsort((token, late, text))
    token, text = token[order], text[order]
    new = np.append(True, (token[1:] != token[:-1]) | (text[1:] != text[:-1]))[: len(token)]
    return token[new], np.searchsorted(text[new], np.arange(len(block) + 1))


def _heads(bounds: np.ndarray) -> np.ndarray:
    """How many of its first shingles a set must show to meet every set that is like it."""
    size = np.diff(bounds)
    return np.where(size > 0, size - -(-LIKENESS * size // 100) + 1, 0)


def _sets(ids: pa.Array, texts: pa.Array, frequent: np.ndarray = NO_SHINGLES) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Ids, shingles and their bounds, for each block of texts."""
    for block in blocks(texts):
        yield ids[block.first: block.first + len(block)], *shingle_sets(block, frequent)


def _listed(rows: DataFrame) -> DataFrame:
    """A written list of ids, broadcast to the texts if it is short enough."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def described(docs: DataFrame) -> DataFrame:
    """For each document the hash and size of its set, and with ``times`` the shingles that recur in a batch of texts."""

    def describe(batches: Batches) -> Batches:
        for batch in batches:
            seen = [NO_SHINGLES]
            for ids, tokens, bounds in _sets(*batch.columns):
                sums = np.append(np.uint64(0), np.cumsum(mix(tokens)))
                size = np.diff(bounds)
                same = mix(sums[bounds[1:]] - sums[bounds[:-1]] + size.astype(np.uint64))
                seen.append(tokens)
                yield rows(ids, same, size, pa.nulls(len(ids), pa.int64()))
            token, times = np.unique(np.concatenate(seen), return_counts=True)
            often = times > 2
            none = pa.nulls(int(often.sum()), pa.int64())
            yield rows(none, token[often], none, times[often])

    def rows(ids, key: np.ndarray, size, times) -> pa.RecordBatch:
        return pa.record_batch([ids, key.view(np.int64), size, times], names=["doc_id", "same", "n_shingles", "times"])

    return docs.mapInArrow(describe, "doc_id bigint, same bigint, n_shingles bigint, times bigint")


def frequent_shingles(facts: DataFrame) -> np.ndarray:
    """The ``FREQUENT`` most frequent shingles among those that recur within batches."""
    found = facts.where("times is not null").groupBy("same").agg(F.sum("times").alias("times")).where("times >= 10")
    rows = found.orderBy(F.desc("times"), "same").limit(FREQUENT).select("same").toPandas()
    return np.sort(rows["same"].to_numpy(np.int64).view(np.uint64))


def meetings(docs: DataFrame, frequent) -> DataFrame:
    """Each document's first shingles that others have among theirs, with the earliest and latest document of each."""

    def first_shingles(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        key, doc, shown = [NO_SHINGLES], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for ids, tokens, bounds in _sets(*batch.columns, frequent.value):
            heads = _heads(bounds)
            key.append(tokens[ragged(bounds[:-1], heads)])
            doc.append(np.repeat(ids.to_numpy(), heads))
            shown.append(np.repeat(heads, heads))
        return np.concatenate(key), np.concatenate(doc), np.concatenate(shown)

    def ends(batches: Batches) -> Batches:
        for batch in batches:
            key, doc, _ = first_shingles(batch)
            order, start, low, high = R._merged(key, doc)
            yield pa.record_batch({"key": key[order][start].view(np.int64), "low": low, "high": high})

    def each(batches: Batches) -> Batches:
        for batch in batches:
            key, doc, shown = first_shingles(batch)
            yield pa.record_batch({"key": key.view(np.int64), "doc": doc, "shown": shown.astype(np.int32)})

    shared = docs.mapInArrow(ends, "key bigint, low bigint, high bigint").groupBy("key").agg(
        F.min("low").alias("low"), F.max("high").alias("high")).where("low < high")
    return docs.mapInArrow(each, "key bigint, doc bigint, shown int").join(shared, "key")


def likely_pairs(met: DataFrame) -> DataFrame:
    """Each document with the earliest and the latest one that most of its first shingles lead to, a quarter of them at least."""
    sides = met.select("doc", "shown", F.explode(F.array("low", "high")).alias("other"), (F.col("other") == F.col("low")).alias("early"))
    votes = sides.where("doc != other").groupBy("doc", "early", "other").agg(
        F.count("*").alias("count"), F.max("shown").alias("shown")).where("4 * count >= shown")
    best = votes.groupBy("doc", "early").agg(F.max_by("other", F.struct("count", "other")).alias("other"))
    return best.select(F.least("doc", "other").alias("a"), F.greatest("doc", "other").alias("b")).distinct()


def alike(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of the given pairs of documents (a, b) whose sets are truly alike."""

    def compare(batches: Batches) -> Batches:
        for batch in batches:
            keep = np.zeros(len(batch), bool)
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                sides = [[tokens[bounds[i]: bounds[i + 1]] for _, tokens, bounds in _sets(part["a"], part[side])
                          for i in range(len(bounds) - 1)] for side in ("a_text", "b_text")]
                for i, (x, y) in enumerate(zip(*sides)):
                    low, high = sorted((len(x), len(y)))
                    if low and 100 * low >= LIKENESS * high:
                        common = np.count_nonzero(R.lookup(x, np.ones(len(x), np.int64), y, 0))
                        keep[at + i] = 100 * common >= LIKENESS * (low + high - common)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    pairs = _listed(pairs.checkpoint())
    texts = lambda side: docs.select(F.col("doc_id").alias(side), F.col("text").alias(f"{side}_text")).join(pairs, side)
    return texts("a").join(texts("b"), ["a", "b"]).select("a", "b", "a_text", "b_text").mapInArrow(
        compare, "a bigint, b bigint")


def signatures(docs: DataFrame) -> DataFrame:
    """The leaf of each document: set size, shingle bitmap, and by how much the size exceeds the bits set."""

    def sign(batches: Batches) -> Batches:
        for batch in batches:
            for ids, tokens, bounds in _sets(*batch.columns):
                size = np.diff(bounds)
                bits = np.zeros((len(ids), BITS), bool)
                bits[np.repeat(np.arange(len(ids)), size), (tokens >> np.uint64(20)) % np.uint64(BITS)] = True
                packed = [row.tobytes() for row in np.packbits(bits, axis=1)]
                yield pa.record_batch([ids, size, size - bits.sum(axis=1), pa.array(packed, pa.binary())],
                                      names=["doc", "size", "slack", "bits"])

    return docs.mapInArrow(sign, "doc bigint, size bigint, slack bigint, bits binary")


def may_link(low, high, slack, bits, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether any documents of nodes ``a`` and ``b`` can be alike, by size and by greatest possible overlap."""
    ok = (100 * high[a] >= LIKENESS * low[b]) & (100 * high[b] >= LIKENESS * low[a])
    at = np.flatnonzero(ok)
    common = np.bitwise_count(bits[a[at]] & bits[b[at]]).sum(axis=1, dtype=np.int64)
    most = common + np.minimum(slack[a[at]], slack[b[at]])
    ok[at] = (100 + LIKENESS) * most >= LIKENESS * (low[a[at]] + low[b[at]])
    return ok


def tree_pairs(low: np.ndarray, high: np.ndarray, slack: np.ndarray, bits: np.ndarray,
               group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of leaves of different groups that may link, by traversing a tree of OR-combined nodes against itself from the root."""
    levels = [(low, high, slack, bits, group, group)]
    while len(levels[-1][0]) > 1:
        lo, hi, sl, bt, first, last = levels[-1]
        start = np.arange(0, len(lo), FAN_OUT)
        levels.append((np.minimum.reduceat(lo, start), np.maximum.reduceat(hi, start), np.maximum.reduceat(sl, start),
                       np.bitwise_or.reduceat(bt, start, axis=0), np.minimum.reduceat(first, start), np.maximum.reduceat(last, start)))
    root = np.zeros(1, np.int64)
    found, waiting = [np.zeros((2, 0), np.int64)], [(len(levels) - 1, root, root)]
    step = np.arange(FAN_OUT)
    while waiting:
        height, a, b = waiting.pop()
        if height == 0:
            found.append(np.stack([a, b])[:, a != b])
            continue
        if len(a) > NODE_PAIRS:
            waiting.append((height, a[NODE_PAIRS:], b[NODE_PAIRS:]))
            a, b = a[:NODE_PAIRS], b[:NODE_PAIRS]
        *level, first, last = levels[height - 1]
        n = len(first)
        a, b = (x.ravel() for x in np.broadcast_arrays(a[:, None, None] * FAN_OUT + step[:, None], b[:, None, None] * FAN_OUT + step))
        keep = (a <= b) & (a < n) & (b < n)
        a, b = a[keep], b[keep]
        keep = np.minimum(first[a], first[b]) < np.maximum(last[a], last[b])
        a, b = a[keep], b[keep]
        keep = may_link(*level, a, b)
        if keep.any():
            waiting.append((height - 1, a[keep], b[keep]))
    a, b = np.concatenate(found, axis=1)
    return a, b


def dealt(found: DataFrame) -> DataFrame:
    """The leaves of every tree, and the task that searches it.

    The documents of a frequent shingle stand in one tree for each two of its blocks. Such a tree has a task of its
    own, so a task's memory does not grow with the number of blocks; the trees of other shingles share tasks.
    """
    own = F.pmod(F.xxhash64("doc"), "blocks").alias("block")
    tasks = max(1, found.count() // BLOCK_NODES)
    return found.select("key", "doc", "group", "blocks", own, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("tree"), "doc", "group", "blocks").select(
        "tree", "doc", "group", F.when(F.col("blocks") > 1, F.col("tree")).otherwise(F.pmod("tree", F.lit(tasks))).alias("task"))


def open_pairs(met: DataFrame, groups: DataFrame, docs: DataFrame) -> DataFrame:
    """Pairs of documents of different groups that meet by a shingle and may link."""
    grouped = met.select("key", "doc").join(groups.withColumnRenamed("id", "doc"), "doc", "left").select(
        "key", "doc", F.coalesce("label", "doc").alias("group"))
    keys = grouped.groupBy("key").agg(
        F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("n"),
        F.bit_xor(F.xxhash64("doc")).alias("members")).where("low < high")
    once = keys.groupBy("members", "n", "low", "high").agg(F.min("key").alias("key")).select(
        "key", F.ceil(F.col("n") / BLOCK_NODES).alias("blocks"))
    found = grouped.join(once, "key").checkpoint()
    wanted = _listed(found.select(F.col("doc").alias("doc_id")).distinct().checkpoint())
    leaves = signatures(docs.join(wanted, "doc_id", "left_semi").select("doc_id", "text"))

    def search(table: pa.Table) -> pa.Table:
        tree, doc, group, size, slack = (table[c].to_numpy() for c in ("tree", "doc", "group", "size", "slack"))
        bits = np.frombuffer(b"".join(table["bits"].to_pylist()), np.uint64).reshape(-1, BITS // 64)
        order = np.lexsort((size, group, tree))
        start = np.flatnonzero(np.append(True, tree[order][1:] != tree[order][:-1]))
        pairs = [np.zeros((2, 0), np.int64)]
        for at, to in zip(start.tolist(), np.append(start[1:], len(order)).tolist()):
            own = order[at:to]
            if group[own[0]] != group[own[-1]]:
                a, b = tree_pairs(size[own], size[own], slack[own], bits[own], group[own])
                pairs.append(np.sort(np.stack([doc[own[a]], doc[own[b]]]), axis=0))
        a, b = np.unique(np.concatenate(pairs, axis=1), axis=1)
        return pa.table({"a": a, "b": b})

    return dealt(found).join(leaves, "doc").groupBy("task").applyInArrow(search, "a bigint, b bigint").distinct()


@contextmanager
def _shuffles_dropped(spark) -> Iterator[None]:
    """Let Spark delete each finished query's shuffle files, as its checkpoint takes their place."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def similar_groups(docs: DataFrame) -> DataFrame:
    """Per document: ``n_shingles`` and ``component_id``, the smallest id that links lead to."""
    scratch_root(docs.sparkSession)
    with _shuffles_dropped(docs.sparkSession):
        facts = described(docs.select("doc_id", "text")).checkpoint()
        sets = facts.where("times is null")
        labels = _labels(docs.select("doc_id", "text"), sets, frequent_shingles(facts))
    part = F.pmod(F.coalesce("doc_id", F.lit(0)), F.lit(COPIES)).alias("part")
    known = labels.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))))
    return sets.select("*", part).join(known, ["same", "part"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("label", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"))


def _labels(docs: DataFrame, sets: DataFrame, frequent: np.ndarray) -> DataFrame:
    """``label``, the smallest id of its group, for every set (``same``) that several documents have or that links with another."""
    filled = sets.where("n_shingles > 0")
    first = filled.groupBy("same").agg(F.min("doc_id").alias("id"), F.count("*").alias("n")).where("id is not null").checkpoint()
    copies = sets.select("doc_id").join(first.select(F.col("id").alias("doc_id")), "doc_id", "left_anti").distinct().checkpoint()
    texts = docs.where("doc_id is not null").join(_listed(copies), "doc_id", "left_anti")
    met = meetings(texts, docs.sparkSession.sparkContext.broadcast(frequent)).checkpoint()

    several = filled.groupBy("doc_id").agg(F.min("same").alias("low"), F.max("same").alias("high")).where("low < high").select("doc_id")
    one_id = filled.join(several, "doc_id").join(first, "same").select(F.col("id").alias("a"), F.col("doc_id").alias("b")).where("a < b")
    links = alike(likely_pairs(met), texts).union(one_id).checkpoint()
    more = alike(open_pairs(met, connected_components(links), texts), texts).checkpoint()
    groups = connected_components(links.union(more))
    return first.join(groups, "id", "left").where("n > 1 or label is not null").select("same", F.coalesce("label", "id").alias("label"))


def near_copies(spark, root: str) -> DataFrame:
    """Groups of near copies among all documents under ``root``."""
    return similar_groups(spark.read.parquet(f"{root}/documents.parquet"))
