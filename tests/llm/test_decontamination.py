import random
import re

import numpy as np

from tallyspark.llm import decontamination as D


def plain(docs, items):
    """Direct search for every phrase in every document."""
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    out = {}
    for i, text in docs:
        words, hit, found = cut(text), set(), set()
        for name, item in items:
            phrase = cut(item)
            size = min(13, len(phrase))
            for a in range(len(phrase) - size + 1 if size else 0):
                for b in range(len(words) - size + 1):
                    if words[b:b + size] == phrase[a:a + size]:
                        hit |= set(range(b, b + size))
                        found.add(name)
        out[i] = (len(words), len(hit), sorted(str(x) for x in found if x is not None))
    return out


def test_equals_direct_search(spark):
    rnd = random.Random(5)
    text = lambda n: " ".join(rnd.choice(["a", "B", "cé", "d4", "e"]) for _ in range(n))
    items = [(i, text(rnd.randint(14, 30))) for i in range(6)] + [(6, "short phrase"), (7, None), (8, "?!"), (None, "no id"), (6, "d4 d4 d4 d4")]
    docs = [(i, text(rnd.randint(0, 40)) + ",  " + re.sub(" ", rnd.choice(["-", "\n"]), items[i % 6][1][rnd.randint(0, 9):]) + "." + text(9)) for i in range(40)]
    docs += [(40, None), (41, ""), (42, "Short... PHRASE"), (43, "--"), (44, docs[0][1]), (45, "no id"), (46, "zz " * 3000 + items[0][1])]
    found = D.find_contamination(spark.createDataFrame([(*d, "x") for d in docs], "doc_id bigint, text string, items string").repartition(3),
                                 spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, sorted(r["items"])) for r in found} == plain(docs, items)
    texts = {i: (t or "").encode() for i, t in docs}
    for r in found:
        inside = b" ".join(texts[r.doc_id][s.start:s.end] for s in r.spans)
        assert len(re.findall(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", inside)) == r.n_hit


def test_index_finds_and_locates_every_occurrence():
    rng = np.random.default_rng(1)
    text = np.append(rng.integers(0, 4, 400), 0)
    index = D.FMIndex(text)
    for size in (1, 2, 5):
        rows = rng.integers(1, 5, (50, size))
        low, high = index.search(rows)
        for row, a, b in zip(rows, low, high):
            expected = [i for i in range(len(text) - size + 1) if (text[i:i + size] == row).all()]
            assert sorted(index.locate(np.arange(a, b)).tolist()) == expected


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert D.find_contamination(none, items).count() == 0
    row = D.find_contamination(spark.createDataFrame([(1, "a b")], "doc_id bigint, text string"), items).first()
    assert (row.n_words, row.n_hit) == (2, 0)
