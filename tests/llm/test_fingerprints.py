import os
import statistics

from tallyspark.llm import fingerprints as P


def test_edits_follow_the_next_document(spark):
    texts = {5: "abcdefgh", 7: None, 9: "xyé", 11: "", 40: "0123456789" * 900, -3: "0123456789" * 900, 41: "é" * 21}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id bigint, text string, head string").repartition(4)
    found = {r.doc_id: r for r in P.edited_fingerprints(docs).collect()}
    order = sorted(texts)
    for i, doc in enumerate(order):
        own, following = texts[doc] or "", texts[order[(i + 1) % len(order)]] or ""
        cut = len(own) // 4
        assert found[doc].edited == own[:len(own) - cut] + following[:cut]
        assert found[doc].n_chars == len(own) and 0 <= found[doc].near_next <= 1
    assert found[40].fingerprint == found[-3].fingerprint and found[7].fingerprint == found[11].fingerprint
    assert found[7].near_edited == 1
    assert P.edited_fingerprints(docs.limit(0)).count() == 0
    plain = {r.doc_id: r.fingerprint for r in P.fingerprints(docs).collect()}
    assert plain == {i: r.fingerprint for i, r in found.items()}


def test_edited_texts_are_nearer_than_other_texts(spark, data_dir):
    rows = P.document_fingerprints(spark, os.path.join(data_dir, "sf0.01")).where("n_chars > 400").collect()
    print(statistics.mean(r.near_edited for r in rows), statistics.mean(r.near_next for r in rows))
    assert sum(r.near_edited > r.near_next for r in rows) > 0.95 * len(rows)
