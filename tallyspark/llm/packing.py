"""Pack tokenised documents into fixed-length training sequences.

``token_pieces`` turns each text into token ids and cuts it into pieces that fit a
sequence. ``pack`` places the pieces by first-fit decreasing, run independently in
randomised groups of documents: a tournament tree over the open sequences' free
room finds the first one that a piece fits in a number of steps logarithmic in the
group's sequences. The pieces' lengths decide; ids are shuffled only if they are among the
columns given to ``pack``.

Defined cases: a null or empty text is one piece that holds the end id alone;
repeated rows are packed each on its own; an empty table gives an empty result;
further columns of the documents are ignored; a text of any length is processed whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.textwindows import BLANKS, Block, blocks, cut_words, lowered, ragged

PIECES = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
GROUP_ROWS = 8192  # documents packed together; larger groups pad less and hold more in one task
CACHED_UNITS = 1_000_000  # distinct text units whose ids a Python worker keeps

# Classes of bytes between which the tokenizer always splits. The apostrophe (as in 's) and the
# bar (as in special tokens) may join letters, so no cut is made beside them or beside non-ASCII.
_CLASS = np.zeros(256, np.uint8)
_CLASS[0x21:0x7F] = 1
_CLASS[[ord("'"), ord("|")]] = 0
_CLASS[0x30:0x3A] = 2
_CLASS[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = 3
_LATIN = "".join(chr(c) for c in range(0xDF, 0x100) if c != 0xF7)
_PLAIN = re.compile(f"[a-z{_LATIN}]+")


class UnitEncoder:
    """Token ids of text units, each distinct unit encoded once and then looked up by its hash.

    A unit is a stretch that the tokenizer never joins with its neighbours, so the
    ids of a text are those of its units in order.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        steps = self.tokenizer.pre_tokenizer
        self.bytes_as_text = {ord(c): steps.pre_tokenize_str(c)[0][0] for c in _LATIN}
        self.lower_case = self.tokenizer.encode("A", add_special_tokens=False).ids == \
            self.tokenizer.encode("a", add_special_tokens=False).ids
        self.clear()

    def clear(self) -> None:
        self.index: dict[int, int] = {}
        self.starts, self.lengths, self.pool = [np.zeros(0, np.int64)] * 2 + [np.zeros(0, np.uint32)]

    def encode(self, unit: str) -> list[int]:
        """Ids of one unit; a single word of plain letters goes straight to the merge model."""
        if self.lower_case and _PLAIN.fullmatch(word := unit.lower()):
            return [t.id for t in self.tokenizer.model.tokenize(word.translate(self.bytes_as_text))]
        return self.tokenizer.encode(unit, add_special_tokens=False).ids

    def learn(self, codes: list[int], units: list[str]) -> None:
        ids = [self.encode(u) for u in units]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        self.index.update(zip(codes, range(len(self.starts), len(self.starts) + len(codes))))
        self.starts = np.concatenate([self.starts, len(self.pool) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.pool = np.concatenate([self.pool, np.fromiter((i for x in ids for i in x), np.uint32, lengths.sum())])

    def block_ids(self, block: Block, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a block, each text closed by ``end_id``, and where each text's ids begin."""
        data = lowered(block.data) if self.lower_case and b"<|" not in block.data.tobytes() else block.data
        kind = _CLASS[data]
        edge = np.zeros(len(data), bool)
        edge[1:] = (kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0)
        units = cut_words(data, block.offsets, ~BLANKS[data], edge)
        which, distinct = pd.factorize(units.codes)
        seen_at = np.empty(len(distinct), np.int64)
        seen_at[which[::-1]] = np.arange(len(which))[::-1]
        codes = distinct.tolist()
        if len(self.index) > CACHED_UNITS:
            self.clear()
        new = [i for i, c in enumerate(codes) if c not in self.index]
        if new:
            raw = data.tobytes()
            at, to = units.starts[seen_at[new]].tolist(), units.ends[seen_at[new]].tolist()
            self.learn([codes[i] for i in new], [raw[a:b].decode() for a, b in zip(at, to)])
        entry = np.fromiter(map(self.index.__getitem__, codes), np.int64, len(codes))[which]
        lengths = self.lengths[entry]
        ids = self.pool[ragged(self.starts[entry], lengths)] if len(entry) else np.zeros(0, np.uint32)
        ends = np.append(0, np.cumsum(lengths))[units.bounds]
        ids = np.insert(ids, ends[1:], end_id)
        return ids.astype("<u4"), ends + np.arange(len(ends))


@lru_cache(maxsize=1)
def _encoder(path: str) -> UnitEncoder:
    return UnitEncoder(path)


def token_pieces(docs: DataFrame, tokenizer_file: str, length: int = 4096, end_id: int = 2) -> DataFrame:
    """Token ids of every whole text plus ``end_id``, cut into pieces of at most ``length``.

    ``ids`` holds little-endian unsigned 32-bit ids; ``start`` counts the document's ids before
    the piece and ``doc_tokens`` all of them. The tokenizer file must be readable on every executor.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        for batch in batches:
            keys = batch.column(0)
            for block in blocks(batch.column(1)):
                ids, bounds = encoder.block_ids(block, end_id)
                total = np.diff(bounds)
                parts = -(-total // length)
                text = np.repeat(np.arange(len(block)), parts)
                start = ragged(np.zeros(len(parts), np.int64), parts) * length
                size = np.minimum(length, total[text] - start)
                at = np.append(bounds[text] + start, bounds[-1]) * 4
                yield pa.record_batch([
                    keys.take(pa.array(block.first + text)), pa.array(start), pa.array(size), pa.array(total[text]),
                    pa.Array.from_buffers(pa.binary(), len(text), [
                        None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(ids)])],
                    names=["doc_id", "start", "length", "doc_tokens", "ids"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every item: longest first, each into the first bin with room.

    ``room[1]`` is the root of a tournament tree whose leaves are the bins' free room and whose
    inner nodes hold the larger of their children, so the leftmost bin with room is found by descent.
    """
    n = len(sizes)
    leaves = 1 << max(0, n - 1).bit_length()
    room = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(n, np.int64), np.zeros(n, np.int64)
    for item in np.argsort(-sizes, kind="stable").tolist():
        size, node = int(sizes[item]), 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            best = max(room[2 * node], room[2 * node + 1])
            if room[node] == best:
                break
            room[node] = best
    return bins, offsets


def pack(pieces: DataFrame, documents: int, length: int = 4096, seed: int = 17) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` that each is given.

    ``documents`` is the number of documents, from which the number of groups follows. The
    pieces of a group are packed in one task: about ``GROUP_ROWS`` remainders, as every full
    piece is a sequence by itself and needs no group.
    """
    groups = max(1, -(-documents // GROUP_ROWS))
    group = F.pmod(F.xxhash64("doc_id", "start", F.lit(seed)), F.lit(groups))
    full = F.col("length") == length
    columns = pieces.columns
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)

    def place(table: pa.Table) -> pa.Table:
        order = table.select(["doc_id", "start"]).to_pandas().sort_values(["doc_id", "start"], kind="stable").index
        table = table.take(pa.array(order.to_numpy()))
        sizes = table["length"].to_numpy()
        bins, offsets = first_fit_decreasing(sizes, length)
        first = table["_group"][0].as_py() << 32
        return table.select(columns).append_column("sequence_id", pa.array(first + bins)).append_column(
            "offset", pa.array(offsets))

    return pieces.withColumn("_group", F.when(full, F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups * 8)) + groups)
                             .otherwise(group)).groupBy("_group").applyInArrow(
        place, f"{schema}, sequence_id bigint, offset bigint")


def default_tokenizer() -> str:
    """``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Packing of the whole ``documents`` table under ``root``; each piece's ids as a checksum."""
    tokenizer_file = tokenizer_file or default_tokenizer()
    docs = spark.read.parquet(f"{root}/documents.parquet")
    pieces = token_pieces(docs, tokenizer_file).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return pack(pieces, docs.count())
