import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline as C
from tallyspark.llm import packing

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_each_step_takes_effect_and_clean_documents_stay(spark, tmp_path):
    words = lambda seed, n: " ".join(f"{'abcdefgh'[(i * i + seed * i + seed) % 8]}{(i * 7 + seed * 31) % 97}x{seed}" for i in range(n))
    passage = words(99, 70)
    texts = [words(1, 300), words(1, 300), words(2, 300) + " " + passage, words(3, 300) + " " + passage, "123 ?!", None,
             words(4, 40) + " " + words(50, 30), words(5, 300)]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, words(50, 30))], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = []
    for _, stage in C.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        kept.append({r.doc_id: r.text for r in docs.collect()})
    assert [sorted(k) for k in kept] == [[0, 1, 2, 3, 6, 7], [0, 2, 3, 6, 7], [0, 2, 3, 6, 7], [0, 2, 3, 7]]
    assert kept[-1] == {0: texts[0], 2: texts[2], 3: words(3, 300), 7: texts[7]}
    assert {r.doc_id for r in C.run(spark, str(tmp_path)).collect()} == {0, 2, 3, 7}


def test_without_labels_all_texts_with_letters_stay(spark, tmp_path):
    rows = [(1, "A clean text in plain words.", None, "s", 28), (2, "12 34 !", None, "s", 7), (3, None, None, "s", 0), (4, "été", None, "s", 3)]
    kept = C.keep_known_languages(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4]


def test_network_rejects_unclear_texts_and_keeps_clean_ones(spark, tmp_path):
    # Languages made up for this test, told apart by their letters; one text is in none of them, and one in two.
    rnd = random.Random(3)
    text = lambda letters, n=30: " ".join("".join(rnd.choice(letters) for _ in range(5)) for _ in range(n))
    kinds = ["abcdef", "ghijkl", "mnopqr", "stuvwx"]
    rows = [(i, text(kinds[i % 4]), "pqrs"[i % 4]) for i in range(5000)]
    rows += [(5000, text("yz"), None), (5001, text(kinds[0], 200) + text(kinds[1], 200), None)]
    docs = spark.createDataFrame([(i, t, lang, "s", len(t)) for i, t, lang in rows], SCHEMA)
    kept = {r.doc_id for r in C.keep_known_languages(spark, docs, str(tmp_path)).collect()}
    assert set(range(5002)) - kept == {5000}


def test_sequences_hold_the_ids_of_every_text(spark, tmp_path):
    texts = ["one two three", "word " * 5000, "", "another text", "one more"]
    docs = spark.createDataFrame([(min(i, 3), t, "en", "s", len(t)) for i, t in enumerate(texts)], SCHEMA)
    plain = Tokenizer.from_file(packing.default_tokenizer())
    rows = C.pack_sequences(spark, docs, str(tmp_path)).collect()
    found = {i: [] for i in range(4)}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert len(r.ids) == 4 * r.length
        found[r.doc_id].append(np.frombuffer(r.ids, "<u4").tolist())
    ids = [[*plain.encode(t, add_special_tokens=False).ids, 2] for t in texts]
    assert [sum(found[i], []) for i in range(3)] == ids[:3]
    assert sorted(found[3]) == sorted(ids[3:])  # two rows with one id


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert C.run(spark, str(tmp_path)).count() == 0
