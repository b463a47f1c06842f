"""Remove byte strings that occur earlier in the corpus, by sorted suffixes of many texts.

Recurring 100-byte windows are narrowed down by ``recurrence``. Where a passage recurs in
differing surroundings, its distinct stretches are gathered in blocks, and each block gets
a collection Burrows-Wheeler transform with its common prefix lengths. Both are built
column by column: every round puts one more symbol of each stretch, from its end to its
start, in its place among the suffixes so far. The columns lie in temporary
files that are read and written in sequence, so a task holds one at a time. Windows
shared by stretches then stand side by side with a common prefix of 100 or more.

An anchor with very many different surroundings is not gathered in a block; its windows
are compared one by one across the cluster instead.

Defined cases: a null text counts as empty; texts under 100 bytes stay whole; of
repeated rows with one id none precedes the other; an empty table gives an empty result;
further columns are ignored. What remains of a text may split a character, so it is binary.
"""

from __future__ import annotations

import tempfile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm import recurrence as R
from tallyspark.llm.textwindows import byte_codes, ragged, window_hashes

WIDTH = 100
BYTES = R.Scheme(WIDTH, 32, lambda block: (byte_codes(block.data), block.offsets))
BLOCK_STRETCHES = 2048  # stretches whose suffixes are sorted together; few enough for a processor's cache
MANY_SHARDS = 20_000  # shards holding an anchor from which its windows are compared one by one
STRETCHES = "_shard bigint, key bigint, span bigint, first bigint, last bigint, bytes binary"
ANSWERS = "_shard bigint, span bigint, at bigint, first bigint"


class _Column:
    """One value for each sorted suffix, kept in a temporary file that is read and written in sequence."""

    def __init__(self, values: np.ndarray):
        self.file, self.kind = tempfile.TemporaryFile(), values.dtype
        self.write(values)

    def write(self, values: np.ndarray) -> None:
        self.file.seek(0)
        values.tofile(self.file)
        self.file.flush()

    def read(self) -> np.ndarray:
        self.file.seek(0)
        return np.fromfile(self.file, self.kind)

    def insert(self, old: np.ndarray, places: np.ndarray, values: np.ndarray) -> None:
        """Write the ``old`` values with new ones put in so that they end up at ``places``."""
        kept = np.ones(len(old) + len(places), bool)
        kept[places] = False
        merged = np.empty(len(kept), self.kind)
        merged[kept], merged[places] = old, values
        self.write(merged)


def _range_minima(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Smallest of values[start] to values[end - 1] for each range, by tables of doubling width."""
    out, level = np.zeros(len(start), values.dtype), np.frexp(end - start)[1] - 1
    table, width = values, 1
    for k in range(int(level.max(initial=-1)) + 1):
        mine = level == k
        out[mine] = np.minimum(table[start[mine]], table[end[mine] - width])
        table, width = np.minimum(table[:-width], table[width:]) if len(table) > width else table, 2 * width
    return out


def _owners(symbols: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and length of each sorted suffix, by following every text from its end to its start through the finished transform."""
    rank = np.empty(len(symbols), np.int64)
    rank[np.argsort(symbols, kind="stable")] = np.arange(len(symbols))
    owner, size = np.empty(len(symbols), np.int32), np.empty(len(symbols), np.uint8)
    place = text = np.arange(texts)
    length = 0
    while len(text):
        owner[place], size[place] = text, length
        going = symbols[place] > 0
        place, text, length = rank[place[going]], text[going], length + 1
    return owner, size


def sorted_suffixes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort all suffixes of a collection of texts, none longer than 255 bytes.

    Returns each suffix's text, its length, and the bytes it shares with the suffix before it.
    """
    symbol = np.searchsorted(np.unique(data), np.arange(257)).astype(np.uint8) + np.uint8(1)  # 0 marks a text's start
    texts = np.arange(len(bounds) - 1)
    before = lambda text, length: np.where(
        bounds[text + 1] - length > bounds[text], symbol[data[np.maximum(bounds[text + 1] - length - 1, 0)]], 0).astype(np.uint8)
    transform, shared = _Column(before(texts, 0)), _Column(np.zeros(len(texts), np.uint8))
    place, text, length = texts, texts, 0
    while True:
        symbols = transform.read()
        length += 1
        going = symbols[place] > 0
        place, text = place[going], text[going]
        if not len(text):
            return *_owners(symbols, len(texts)), shared.read()
        # Symbol and place in one number, a short one if it can be: sorting these is faster than sorting places by symbol.
        kind, bits = (np.uint32, 24) if len(symbols) < 1 << 24 else (np.uint64, 40)
        order = symbols.astype(kind) << kind(bits) | np.arange(len(symbols), dtype=kind)
        own = order[place]
        order.sort()
        rank = np.searchsorted(order, own)
        order &= kind((1 << bits) - 1)
        target = len(texts) + rank - np.count_nonzero(symbols == 0)
        common = shared.read()
        previous = order[np.maximum(rank - 1, 0)].astype(np.int64)
        alike = (rank > 0) & (symbols[previous] == symbols[place])
        own = np.zeros(len(place), np.uint8)
        own[alike] = 1 + _range_minima(common, previous[alike] + 1, place[alike] + 1)
        following = order[np.minimum(rank + 1, len(order) - 1)].astype(np.int64)
        alike = (rank + 1 < len(order)) & (symbols[following] == symbols[place])
        next_own = 1 + _range_minima(common, place[alike] + 1, following[alike] + 1)
        shared.insert(common, target, own)
        common = shared.read()
        common[target[alike] + 1] = next_own
        shared.write(common)
        del common, order
        transform.insert(symbols, target, before(text, length))
        place = target


def _stretches(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The distinct stretches of each shard around the given anchors, with their bytes."""

    def collect(table: pa.Table, wanted: pa.Table) -> pa.Table:
        rows: dict[int, list] = {}
        if len(table) and len(wanted):
            ids, anchor = table["doc_id"].to_numpy(), np.sort(wanted["key"].to_numpy().view(np.uint64))
            for block in R.blocks(table["text"]):
                r = R.runs(*BYTES.codes(block), BYTES)
                last = np.append(r.first[1:], len(r.starts)) - 1
                raw = block.data.tobytes()
                use = np.flatnonzero(R.lookup(anchor, np.ones(len(anchor), np.int64), r.anchor[r.first], 0) == 1)
                for span, key, a, b, doc in zip(r.span[use].view(np.int64).tolist(), r.anchor[r.first[use]].view(np.int64).tolist(),
                                                r.starts[r.first[use]].tolist(), r.starts[last[use]].tolist(),
                                                ids[block.first + r.text[use]].tolist()):
                    if row := rows.get(span):
                        row[1], row[2] = min(row[1], doc), max(row[2], doc)
                    else:
                        rows[span] = [key, doc, doc, raw[a: b + WIDTH]]
        shard = [table["_shard"][0].as_py()] * len(rows) if rows else []
        key, first, last, raw = zip(*rows.values()) if rows else [()] * 4
        return pa.table([pa.array(shard, pa.int64()), pa.array(key, pa.int64()), pa.array(rows, pa.int64()),
                         pa.array(first, pa.int64()), pa.array(last, pa.int64()), pa.array(raw, pa.binary())],
                        names=["_shard", "key", "span", "first", "last", "bytes"])

    return docs.select("doc_id", "text", "_shard").groupBy("_shard").cogroup(
        mixed.select("_shard", "key").groupBy("_shard")).applyInArrow(collect, STRETCHES)


def compare_stretches(table: pa.Table) -> pa.Table:
    """First document of every window of the stretches, one row where it changes along a stretch."""
    span, which, back = np.unique(table["span"].to_numpy(), return_index=True, return_inverse=True)
    first = np.full(len(span), R.NEVER)
    np.minimum.at(first, back, table["first"].to_numpy())
    texts = table["bytes"].take(pa.array(which)).to_pylist()
    bounds = np.append(0, np.cumsum([len(t) for t in texts]))
    owner, size, shared = sorted_suffixes(np.frombuffer(b"".join(texts), np.uint8), bounds)
    begin = np.flatnonzero(np.append(True, shared[1:] < WIDTH))
    earliest = np.repeat(np.minimum.reduceat(first[owner], begin), np.diff(np.append(begin, len(owner))))
    whole = np.flatnonzero(size >= WIDTH)
    owner, at, earliest = owner[whole], np.diff(bounds)[owner[whole]] - size[whole], earliest[whole]
    order = np.lexsort((at, owner))
    owner, at, earliest = owner[order], at[order], earliest[order]
    change = np.append(True, (owner[1:] != owner[:-1]) | (earliest[1:] != earliest[:-1]))
    owner, at, earliest = owner[change], at[change], earliest[change]
    bound = np.searchsorted(owner, np.arange(len(span) + 1))
    rows = np.diff(bound)[back]
    pick = ragged(bound[back], rows)
    return pa.table({"_shard": np.repeat(table["_shard"].to_numpy(), rows), "span": np.repeat(span[back], rows),
                     "at": at[pick].astype(np.int64), "first": earliest[pick]})


def _span_answers(r: R.Runs, first: np.ndarray, span: np.ndarray, at: np.ndarray, value: np.ndarray) -> None:
    """Fill in ``first`` for the windows of runs whose span has answers; these are sorted by span and place."""
    if not len(span):
        return
    low, high = np.searchsorted(span, r.span), np.searchsorted(span, r.span, side="right")
    known = np.flatnonzero(high > low)
    size = np.diff(np.append(r.first, len(r.starts)))
    rows = (high - low)[known]
    pick = ragged(low[known], rows)
    start = at[pick]
    last = np.cumsum(rows) - 1
    end = np.append(start[1:], 0)
    end[last] = size[known]
    first[ragged(np.repeat(r.first[known], rows) + start, end - start)] = np.repeat(value[pick], end - start)


def _repeats_within(r: R.Runs, codes: np.ndarray) -> np.ndarray:
    """Windows that the same text has at an earlier place; only anchors that a text has twice can hold them."""
    anchor, text = r.anchor[r.first], r.text
    order = np.lexsort((anchor, text))
    same = (anchor[order][1:] == anchor[order][:-1]) & (text[order][1:] == text[order][:-1])
    twice = np.zeros(len(order), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    # A window that begins with its anchor while the next one has the same: the text repeats itself on the spot.
    begins = window_hashes(codes, BYTES.gram)[r.starts[:-1]] == r.anchor[:-1] if len(r.starts) > 1 else np.zeros(0, bool)
    again = np.flatnonzero(begins & (r.anchor[1:] == r.anchor[:-1]) & (r.starts[1:] == r.starts[:-1] + 1))
    twice[r.run[again]] = twice[r.run[again + 1]] = True
    at = np.flatnonzero(twice[r.run])
    key, text = window_hashes(codes, WIDTH)[r.starts[at]] if len(at) else np.zeros(0, np.uint64), r.text[r.run[at]]
    order = np.lexsort((at, key, text))
    later = np.append(False, (key[order][1:] == key[order][:-1]) & (text[order][1:] == text[order][:-1]))[: len(at)]
    out = np.zeros(len(r.starts), bool)
    out[at[order[later]]] = True
    return out


def remove_repeated_bytes(docs: DataFrame, shard_bytes: int = R.SHARD_BYTES, many_shards: int = MANY_SHARDS,
                          block_stretches: int = BLOCK_STRETCHES) -> DataFrame:
    """Each document's remaining bytes after removing all 100-byte strings that also start earlier.

    Earlier means in a document with a smaller id, or before in the same document. Returns doc_id, n_bytes,
    n_removed, n_spans (maximal removed runs) and ``kept``.
    """
    docs = R.deal(docs.select("doc_id", "text"), shard_bytes)
    judged = R.judged_anchors(R.anchor_rows(docs, BYTES))
    mixed = judged.where("first is null")
    stretches = _stretches(docs, mixed.where(F.col("copies") <= many_shards))
    blocks = max(1, docs.count() // block_stretches * 4)
    compared = stretches.groupBy(F.pmod(F.xxhash64("key"), F.lit(blocks))).applyInArrow(compare_stretches, ANSWERS)
    single = R.window_rows(docs, mixed.where(F.col("copies") > many_shards), BYTES)
    answers = judged.where("first is not null").select("_shard", "key", F.lit(0).cast("bigint").alias("at"), "first", F.lit(0).alias("kind")).unionByName(
        single.select("_shard", "key", F.lit(0).cast("bigint").alias("at"), "first", F.lit(1).alias("kind"))).unionByName(
        compared.select("_shard", F.col("span").alias("key"), "at", "first", F.lit(2).alias("kind")))

    def remove(table: pa.Table, known: pa.Table) -> pa.Table:
        kind = known["kind"].to_numpy()
        settled, single = (R.sorted_pairs(known.filter(pa.array(kind == k)), "key", "first") for k in (0, 1))
        spans = known.filter(pa.array(kind == 2))
        key, at, value = (spans[c].to_numpy() for c in ("key", "at", "first"))
        order = np.lexsort((at, key.view(np.uint64)))
        key, at, value = key[order].view(np.uint64), at[order], value[order]
        ids, rows = table["doc_id"].to_numpy(), []
        for block in R.blocks(table["text"]):
            codes, bounds = BYTES.codes(block)
            r = R.runs(codes, bounds, BYTES)
            first = R.first_documents(r, codes, BYTES, settled, single)
            _span_answers(r, first, key, at, value)
            old = (first < ids[block.first + r.text[r.run]]) | _repeats_within(r, codes)
            gone = R.covered(r.starts[old], WIDTH, len(codes))
            edge = np.append(False, gone[:-1])[: len(gone)]
            edge[bounds[:-1][bounds[:-1] < len(gone)]] = False
            n_gone, n_spans = (np.append(0, np.cumsum(x))[bounds] for x in (gone, gone & ~edge))
            kept, left = block.data[~gone].tobytes(), bounds - n_gone
            rows += zip(np.diff(bounds).tolist(), np.diff(n_gone).tolist(), np.diff(n_spans).tolist(),
                        [kept[a:b] for a, b in zip(left[:-1].tolist(), left[1:].tolist())])
        n_bytes, removed, n_spans, kept = zip(*rows) if rows else [()] * 4
        return pa.table([table["doc_id"], pa.array(n_bytes, pa.int64()), pa.array(removed, pa.int64()),
                         pa.array(n_spans, pa.int64()), pa.array(kept, pa.binary())],
                        names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.groupBy("_shard").cogroup(answers.groupBy("_shard")).applyInArrow(
        remove, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def repeated_bytes(spark, root: str) -> DataFrame:
    """What is left of every document under ``root``, as a digest of its remaining bytes."""
    kept = remove_repeated_bytes(spark.read.parquet(f"{root}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
