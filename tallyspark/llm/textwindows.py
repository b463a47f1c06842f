"""Vectorised word and n-gram hashing over Arrow batches of texts.

Texts are read as UTF-8 bytes. Every function works on a block of whole texts, so
the cost per byte is a handful of numpy passes and memory is bounded by the block,
which holds ``BLOCK_BYTES`` or one longer text.

Hashes are polynomial sums modulo 2**64 over random byte codes, followed by a
mixing step. They depend on content alone, so equal words, n-grams and byte
strings hash alike in every task and every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 5
_BYTE_CODES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}

# ASCII bytes that separate words: blanks and control white space, or everything but digits and letters.
BLANKS = np.zeros(256, bool)
BLANKS[[0x20, *range(0x09, 0x0E)]] = True
NOT_ALPHANUMERIC = np.zeros(256, bool)
NOT_ALPHANUMERIC[[*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, kept between calls."""
    if len(_powers["up"]) < n:
        size = 1 << int(n - 1).bit_length()
        for key, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[key] = np.cumprod(steps)
    return _powers["up"][:n], _powers["down"][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def window_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive codes; result i covers codes i to i + width - 1."""
    n = len(codes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    up, down = powers(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[:-1], out=sums[1:])
    return mix((sums[width:] - sums[:n]) * down[:n])


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of every run of ``width``, by doubling."""
    have, out = 1, values
    while have < width:
        step = min(have, width - have)
        out = np.minimum(out[: len(out) - step], out[step:])
        have += step
    return out


@dataclass
class Block:
    """Some whole texts: their bytes, and where each begins and ends in them."""

    first: int  # index of the first text within the batch
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def blocks(texts: pa.Array | pa.ChunkedArray, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column into blocks of whole texts; a null counts as an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
        texts = texts if isinstance(texts, pa.Array) else pa.concat_arrays(texts.chunks)
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        yield Block(at, data[offsets[at]: offsets[to]], offsets[at: to + 1] - offsets[at])
        at = to


@dataclass
class Words:
    """The words of a block in order: byte bounds, hashes, and each text's range of words."""

    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray  # text i has the words bounds[i] to bounds[i + 1] - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of(self) -> np.ndarray:
        """Index of the text that holds each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def last(self) -> np.ndarray:
        """For each word, the index just after the last word of its text."""
        return np.repeat(self.bounds[1:], self.counts)


def cut_words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray, edge: np.ndarray) -> Words:
    """Words are maximal runs of bytes marked ``inside``, cut before every byte marked ``edge`` and between texts."""
    n = len(data)
    edge = np.append(edge, True)
    edge[offsets] = True
    padded = np.zeros(n + 2, bool)
    padded[1:-1] = inside
    starts = np.flatnonzero(padded[1:] & (~padded[:-1] | edge))
    ends = np.flatnonzero(padded[:-1] & (~padded[1:] | edge))
    up, down = powers(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[:-1], out=sums[1:])
    return Words(starts, ends, mix((sums[ends] - sums[starts]) * down[starts]), np.searchsorted(starts, offsets))


def lowered(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z in lower case."""
    return _LOWER[data]


def byte_codes(data: np.ndarray) -> np.ndarray:
    """A random 64-bit code for each byte, for hashing runs of bytes."""
    return _BYTE_CODES[data]


def words(block: Block, separators: np.ndarray = BLANKS, lower: bool = False) -> Words:
    """Find and hash the words of a block: maximal runs of bytes that are no separators."""
    data = lowered(block.data) if lower else block.data
    return cut_words(data, block.offsets, ~separators[data], np.zeros(len(data), bool))


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices starts[0], starts[0] + 1, ... of every range, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def anchors(codes: np.ndarray, last: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Give every window of codes the smallest gram hash in it, its anchor.

    Equal windows have equal anchors wherever they stand, so a window can only recur
    if its anchor does. Neighbouring windows mostly share one, which leaves about
    2 / (window - gram + 2) anchors per code. ``last`` has, for each code, the index
    after the end of its text. Returns the windows' starts, their hashes' anchors,
    and a mark for those that begin a new run of one anchor.
    """
    at = np.flatnonzero(np.arange(len(codes)) + window <= last)
    if not len(at):
        return at, np.zeros(0, np.uint64), np.zeros(0, bool)
    anchor = sliding_min(window_hashes(codes, gram), window - gram + 1)[at]
    new = np.ones(len(at), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (at[1:] != at[:-1] + 1)
    return at, anchor, new
