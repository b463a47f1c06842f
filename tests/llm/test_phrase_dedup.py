import hashlib
import random
import re

import pytest

from tallyspark.llm import phrase_dedup as P


def plain(rows):
    """Judge every window against all windows of documents with smaller ids."""
    cut = lambda t: re.findall(r"[^\x20\x09-\x0D]+", t or "")
    first = {}
    for i, t in rows:
        w = cut(t)
        for a in range(len(w) - 12):
            key = tuple(w[a:a + 13])
            first[key] = min(i, first.get(key, i))
    out = []
    for i, t in rows:
        w = cut(t)
        gone = {b for a in range(len(w) - 12) if first[tuple(w[a:a + 13])] < i for b in range(a, a + 13)}
        out.append((i, len(w), len(gone), " ".join(x for b, x in enumerate(w) if b not in gone)))
    return sorted(out)


@pytest.mark.parametrize("shard_bytes", [1 << 20, 3000])
def test_equals_direct_comparison(spark, shard_bytes):
    rnd = random.Random(11)
    text = lambda n: " ".join(rnd.choice("abcdefgh") + rnd.choice(["", "é", "x"]) for _ in range(n))
    shared = [text(n) for n in (12, 13, 14, 60, 200)]
    rows = []
    for i in range(120):
        parts = [text(rnd.randint(0, 30)) for _ in range(3)]
        parts.insert(1, rnd.choice(shared)[rnd.choice([0, 2, 9]):])
        rows.append((i * 7 - 50, rnd.choice([" ", "\n", "\t  "]).join(parts)))
    near = text(150).split()
    for i in range(40):  # near copies, each with one word changed
        rows.append((2000 - i, " ".join(near[:i * 3] + ["new"] + near[i * 3 + 1:])))
    rows += [(5000, None), (5001, ""), (5002, " \n"), (5003, rows[3][1]), (5004, rows[3][1]), (5005, text(1) * 3 + " z" * 400),
             (5006, "z " * 15), (5007, "a\x1cb\x85c " * 20)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id bigint, text string, first string, n_words int").repartition(3)
    found = P.remove_repeated_passages(docs, shard_bytes).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed, " ".join(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))) for r in found) == plain(rows)
    before = dict(rows)
    assert all(r.text == before[r.doc_id] for r in found if not r.n_removed)


def test_empty_table(spark):
    assert P.remove_repeated_passages(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_digest_of_the_remaining_words(spark, small_root):
    docs = spark.read.parquet(f"{small_root}/documents.parquet").select("doc_id", "text").collect()
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert sorted(map(tuple, P.repeated_passages(spark, small_root).collect())) == [
        (i, n, gone, digest(kept)) for i, n, gone, kept in plain([tuple(d) for d in docs])]
