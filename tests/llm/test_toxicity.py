import os
import random

from tallyspark.llm import toxicity as T

SCHEMA = "doc_id bigint, text string, toxic int, score string"


def made_up(seed, insults):
    """Invented text; the insults are nonsense words made up for the test."""
    rnd = random.Random(seed)
    words = [rnd.choice("ba ce di fo gu".split()) + rnd.choice("ra ne li so tu".split()) for _ in range(60)]
    for _ in range(insults):
        words.insert(rnd.randrange(60), rnd.choice(["grobblax", "snivvort", "blurgh"]))
    return " ".join(words)


def test_held_out_texts_and_odd_rows(spark):
    rows = [(i, made_up(i, 3 * (i % 4 == 0)), int(i % 4 == 0), "x") for i in range(400)]
    models = T.fit(spark.createDataFrame(rows, SCHEMA))
    texts = {1000 + i: made_up(1000 + i, 3 * (i % 2)) for i in range(100)}
    odd = {1: None, 2: "", 3: "?!", 4: made_up(1, 0) * 500, 5: made_up(2, 3) + made_up(3, 0) * 300}
    docs = spark.createDataFrame([(i, t, None, "x") for i, t in (texts | odd).items()], SCHEMA)
    score = {r.doc_id: r.score for r in T.toxicity_scores(docs, models).collect()}
    assert all((score[i] >= 0.5) == bool(i % 2) for i in texts)
    assert score[1] == score[2] == score[3] < 0.5 and score[4] < 0.5 <= score[5]
    assert all(0 <= s <= 1 for s in score.values())
    assert T.toxicity_scores(docs.limit(0), models).count() == 0


def test_one_class_or_none(spark):
    docs = spark.createDataFrame([(1, "a b", 1, "x"), (2, None, 0, "x")], SCHEMA)
    assert {r.score for r in T.toxicity_scores(docs, T.fit(docs)).collect()} == {1.0}
    assert {r.score for r in T.toxicity_scores(docs, T.fit(docs.limit(0))).collect()} == {0.0}


def test_scores_of_a_folder(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic")
    rows = T.scored_documents(spark, root).join(labels, "doc_id").where("held_out").collect()
    assert sum(r.predicted == r.toxic for r in rows) > 0.95 * len(rows)
