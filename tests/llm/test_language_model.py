import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from tallyspark.llm import language_model as M
from tallyspark.llm import recurrence as R


def test_counts_and_base_score_equal_a_plain_count(spark):
    texts = {1: "The cat. the CAT\tsat", 2: None, 3: "", 4: "the É é cat." * 3, 5: "unseen words only", 6: "the " * 5000, 7: "The cat. the CAT\tsat"}
    rows = [(i, t, i != 5, "x") for i, t in texts.items()]
    found = M.language_model_scores(spark.createDataFrame(rows, "doc_id bigint, text string, learn boolean, score string"), 2000).collect()
    cut = lambda t: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None]
    counts = Counter(w for i, t in texts.items() if i != 5 for w in cut(t))
    total, distinct = sum(counts.values()), len(counts)
    assert len(found) == len(rows)
    for r in found:
        own = cut(texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own), rel_tol=1e-9)
        assert r.score < 0


def test_next_word_probabilities_sum_to_one(spark):
    docs = spark.createDataFrame([("a b c d e f a b c a b",)] * 30, "text string")
    model, total, distinct = M.initial_model(docs)
    model = M.trained(docs, model)
    assert (total, distinct) == (360, 7)
    assert np.allclose(np.exp(model.log_chances).sum(axis=1), 1, atol=1e-4)


def test_training_sees_every_token(spark):
    words = "a b c d e f g h i j k l m n o".split()  # with the end mark 16 tokens, each sure after the two before it
    docs = spark.createDataFrame([(" ".join(words),)] * 20_000, "text string")
    model = M.trained(docs, M.initial_model(docs)[0])
    codes, ending, bounds = M.tokens(next(iter(R.blocks(pa.array([" ".join(words)])))))
    kind = model.classes(codes, ending)
    two, one = M.contexts(kind, bounds)
    assert np.exp(model.log_chances[two * len(model.bias) + one, kind]).min() > 0.5


def test_held_out_texts_score_above_single_words(spark, data_dir):
    rows = [r for r in M.scored_texts(spark, os.path.join(data_dir, "sf0.1")).collect() if r.held_out]
    own, base, n = (sum(r[c] for r in rows) for c in ("score", "base_score", "n_tokens"))
    print(own / n, base / n)
    assert own > base


def test_no_training_text_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b", False)], "doc_id bigint, text string, learn boolean")
    assert tuple(M.language_model_scores(docs).first()) == (1, 3, 0, 0, 0.0, 0.0)
    assert M.language_model_scores(docs.limit(0)).count() == 0
