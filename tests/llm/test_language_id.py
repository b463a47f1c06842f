import os

from tallyspark.llm import language_id as L


def test_held_out_accuracy_and_odd_texts(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    rows = L.predicted_languages(spark, root).join(docs, "doc_id").where("held_out").collect()
    assert len(rows) > 200
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows(spark):
    train = spark.createDataFrame([(i, t, "x") for i, t in enumerate(["aaa bbb"] * 30 + ["zzz yyy"] * 30)], "doc_id bigint, text string, source string")
    net = L.fit(train.selectExpr("doc_id", "text", "if(text like 'a%', 'ab', 'yz') as lang"))
    texts = [None, "", "12 ?!", "a", "aaa " * 5000, "zzz yyy " * 9, "zzz yyy " * 9]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, score string")
    found = {r.doc_id: r for r in L.predict(docs, net).collect()}
    assert [found[i].lang_pred for i in range(7)] == ["und", "und", "und", "ab", "ab", "yz", "yz"]
    assert found[0].score == 0 and found[4].score > 0.9
    assert L.predict(docs.limit(0), net).count() == 0
    assert {r.lang_pred for r in L.predict(docs, L.fit(train.selectExpr("doc_id", "text", "'x' as lang").limit(0))).collect()} == {"und"}
