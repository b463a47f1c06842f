"""Remove passages that an earlier document already has, found by repeated-phrase automata.

Recurring windows of words are first confirmed across the corpus (``recurrence``). Each
shard of documents then joins its confirmed windows into phrases, compiles them into
Aho-Corasick automata of bounded size, and streams all its documents through them to
locate every occurrence. A word goes if an occurrence covers it whose
words all stand, in windows of 13, in a document with a smaller id.

Words are maximal runs without ASCII white space. In the automata a word is three
symbols, which keeps the nodes few and each with few children.

Defined cases: a null text stays null and has no words; texts of fewer than 13 words stay
as they are; repeated rows with one id are judged alike and keep their first-seen words; an
empty table gives an empty result; further columns are passed on, and those named
n_words or n_removed are replaced.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm import recurrence as R
from tallyspark.llm.textwindows import words

PHRASE_WORDS = 150_000  # words of phrases in one automaton
CUT_EVERY = 8  # long phrases are cut at every so many anchors, at places that depend on the words alone


def _word_codes(block):
    found = words(block)
    return found.codes, found.bounds


WORDS = R.Scheme(13, 6, _word_codes)


class Symbols:
    """Writes words as three symbols each, from three alphabets, so that phrases only match whole words."""

    def __init__(self, vocabulary: np.ndarray):
        self.vocabulary = vocabulary
        self.base = int(np.ceil(np.cbrt(len(vocabulary) + 1)))

    def write(self, codes: np.ndarray) -> np.ndarray:
        number = R.lookup(self.vocabulary, np.arange(len(self.vocabulary)), codes, len(self.vocabulary))
        digits = np.stack([number // self.base ** 2, number // self.base % self.base, number % self.base], axis=1)
        return (digits + np.arange(3) * self.base + 0x10000).astype("<u4")

    @staticmethod
    def text(symbols: np.ndarray) -> str:
        return symbols.tobytes().decode("utf-32-le")


def _phrases(r: R.Runs, first: np.ndarray, doc: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join consecutive windows known from earlier documents: start, end and latest first document of each phrase."""
    old = np.flatnonzero(first < doc)
    if not len(old):
        return old, old, old
    cut = np.ones(len(old), bool)
    cut[1:] = (old[1:] != old[:-1] + 1) | (r.starts[old[1:]] != r.starts[old[:-1]] + 1) | (
        (r.run[old[1:]] != r.run[old[:-1]]) & (r.anchor[old[1:]] >> np.uint64(17) & np.uint64(CUT_EVERY - 1) == 0))
    begin = np.flatnonzero(cut)
    end = np.append(begin[1:], len(old)) - 1
    return r.starts[old[begin]], r.starts[old[end]] + window, np.maximum.reduceat(first[old], begin)


def _automata(found: list[tuple[np.ndarray, int]], symbols: Symbols):
    """Compile the phrases, about ``PHRASE_WORDS`` at a time."""
    at = 0
    while at < len(found):
        automaton, size = ahocorasick.Automaton(), 0
        while at < len(found) and size < PHRASE_WORDS:
            codes, after = found[at]
            automaton.add_word(symbols.text(symbols.write(codes)), (len(codes), after))
            size += len(codes)
            at += 1
        automaton.make_automaton()
        yield automaton


def _sweep(table: pa.Table, answers: pa.Table) -> tuple[list[int], list[int], list[str | None]]:
    """Words, removed words and remaining text of each document of a shard."""
    kind = answers["single"].to_numpy(zero_copy_only=False).astype(bool)
    settled, single = (R.sorted_pairs(answers.filter(pa.array(k)), "key", "first") for k in (~kind, kind))
    ids, parts, found = table["doc_id"].to_numpy(), [], {}
    for block in R.blocks(table["text"]):
        w = words(block)
        parts.append((block, w))
        r = R.runs(w.codes, w.bounds, WORDS)
        first = R.first_documents(r, w.codes, WORDS, settled, single)
        for a, b, after in zip(*_phrases(r, first, ids[block.first + r.text[r.run]], WORDS.window)):
            found.setdefault(w.codes[a:b].tobytes(), int(after))
    found = [(np.frombuffer(codes, np.uint64), after) for codes, after in found.items()]
    symbols = Symbols(np.unique(np.concatenate([np.zeros(0, np.uint64), *[codes for codes, _ in found]])))
    gone = [np.zeros(len(w.codes) + 1, np.int64) for _, w in parts]
    for automaton in _automata(found, symbols):
        for (block, w), change in zip(parts, gone):
            stream = symbols.write(w.codes)
            for i in np.flatnonzero(w.counts >= WORDS.window).tolist():
                doc, at = ids[block.first + i], w.bounds[i]
                for end, (length, after) in automaton.iter(symbols.text(stream[at: w.bounds[i + 1]])):
                    if after < doc:
                        end = at + end // 3 + 1
                        change[end - length] += 1
                        change[end] -= 1
    texts, counts, removed = table["text"].to_pylist(), [], []
    for (block, w), change in zip(parts, gone):
        out = np.cumsum(change[:-1]) > 0
        lost = np.diff(np.append(0, np.cumsum(out))[w.bounds])
        counts += w.counts.tolist()
        removed += lost.tolist()
        for i in np.flatnonzero(lost).tolist():
            kept = np.flatnonzero(~out[w.bounds[i]: w.bounds[i + 1]]).tolist()
            own = texts[block.first + i].encode().split()
            texts[block.first + i] = b" ".join([own[k] for k in kept]).decode()
    return counts, removed, texts


def remove_repeated_passages(docs: DataFrame, shard_bytes: int = R.SHARD_BYTES) -> DataFrame:
    """``docs`` without the words that windows of 13 find in earlier documents, plus ``n_words`` and ``n_removed``.

    A text that loses words has the remaining ones joined by single blanks; all others are unchanged.
    """
    docs = R.deal(docs.drop("n_words", "n_removed"), shard_bytes)
    columns = [c for c in docs.columns if c != "_shard"]
    judged = R.judged_anchors(R.anchor_rows(docs, WORDS))
    single = R.window_rows(docs, judged.where("first is null"), WORDS)
    answers = judged.where("first is not null").select("_shard", "key", "first", F.lit(False).alias("single")).unionByName(
        single.withColumn("single", F.lit(True)))

    def sweep(table: pa.Table, known: pa.Table) -> pa.Table:
        counts, removed, texts = _sweep(table, known)
        table = table.select(columns)
        table = table.set_column(columns.index("text"), "text", pa.array(texts, pa.string()))
        return table.append_column("n_words", pa.array(counts, pa.int64())).append_column(
            "n_removed", pa.array(removed, pa.int64()))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "_shard")
    return docs.groupBy("_shard").cogroup(answers.groupBy("_shard")).applyInArrow(
        sweep, f"{schema}, n_words bigint, n_removed bigint")


def repeated_passages(spark, root: str) -> DataFrame:
    """What is left of every document under ``root``, as a digest of its remaining words joined by single blanks."""
    kept = remove_repeated_passages(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    words_left = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words_left, 256).alias("kept_sha256"))
