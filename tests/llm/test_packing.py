import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark.llm import packing

# Made-up texts that stress the tokenizer: contractions, marks, special strings, odd blanks, long words.
TEXTS = ["It's o'clock, isn't it? 'Tis a.'s 42nd x9y 19@mail5.example.com", "", None, "  \n\t ", "Élan naïve ÜBER straße ñandú",
         "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|>", "é ≠ a b   c\x1cd ﬁne", "日本語 text 😀!! ½ ²",
         "word " * 9000, "x" * 5000, "same text", "same text", "ΑΣ ΣΑΣ İstanbul", "a|b|c don't|won't '''"]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_hold_the_ids_of_the_plain_tokenizer_and_sequences_have_no_gap(spark, tokenizer_file):
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(tokenizer_file)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id bigint, text string, length string")
    pieces = packing.token_pieces(docs, tokenizer_file)
    rows = packing.pack(pieces.withColumn("crc", F.crc32("ids")), len(TEXTS)).collect()
    for i, text in enumerate(TEXTS):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == ids
        assert [r.start for r in own] == list(range(0, len(ids), 4096))
        assert all(r.doc_tokens == len(ids) and r.crc == zlib.crc32(r.ids) for r in own)
    placed = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert placed.get(r.sequence_id, 0) == r.offset
        placed[r.sequence_id] = r.offset + r.length
    assert max(placed.values()) <= 4096


def test_first_fit_decreasing_equals_a_plain_search():
    sizes = np.random.default_rng(3).integers(1, 101, 300)
    bins, offsets = packing.first_fit_decreasing(sizes, 100)
    room = []
    for i in np.argsort(-sizes, kind="stable"):
        at = next((b for b, r in enumerate(room) if r >= sizes[i]), len(room))
        room += [100] * (at == len(room))
        assert (bins[i], offsets[i]) == (at, 100 - room[at])
        room[at] -= sizes[i]


def test_empty_table(spark, tokenizer_file):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert packing.pack(packing.token_pieces(docs, tokenizer_file), 0).count() == 0
