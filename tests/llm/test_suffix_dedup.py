import random

import numpy as np
import pytest

from tallyspark.llm import suffix_dedup as S


def plain(rows):
    """Judge every 100-byte string against all that start earlier."""
    seen, out = set(), []
    for i, t in sorted(rows, key=lambda r: r[0]):
        raw, gone = (t or "").encode(), set()
        for a in range(len(raw) - 99):
            if raw[a:a + 100] in seen:
                gone |= set(range(a, a + 100))
            seen.add(raw[a:a + 100])
        spans = sum(b - 1 not in gone for b in gone)
        out.append((i, len(raw), len(gone), spans, bytes(x for b, x in enumerate(raw) if b not in gone)))
    return out


@pytest.mark.parametrize("shard_bytes, many_shards", [(1 << 20, 10), (4000, 10_000), (4000, 2)])
def test_equals_direct_comparison(spark, shard_bytes, many_shards):
    rnd = random.Random(4)
    text = lambda n: "".join(rnd.choice("abcdé \n") for _ in range(n))
    shared = [text(n) for n in (60, 99, 100, 130, 400)]
    rows = [(i * 3 - 30, text(rnd.randint(0, 90)) + rnd.choice(shared)[rnd.choice([0, 1, 7]):] + text(rnd.randint(0, 90))
             + rnd.choice(shared)) for i in range(90)]
    near = text(700)
    rows += [(3000 - i, near[:i * 20] + "#" + near[i * 20 + 1:]) for i in range(30)]
    rows += [(5000, None), (5001, ""), (5002, "x" * 900), (5003, "x" * 150 + "y"), (5004, "ab" * 300), (5005, rows[3][1] * 3),
             (5006, "\x00" * 120)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, kept string").repartition(3)
    found = S.remove_repeated_bytes(docs, shard_bytes, many_shards, 8).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == plain(rows)


def test_suffixes_of_a_collection():
    texts = [b"banana", b"ana", b"", b"nab", b"banana"]
    owner, size, shared = S.sorted_suffixes(np.frombuffer(b"".join(texts), np.uint8), np.append(0, np.cumsum([len(t) for t in texts])))
    found = [texts[o][len(texts[o]) - s:] for o, s in zip(owner, size)]
    assert found == sorted(t[i:] for t in texts for i in range(len(t) + 1))
    for a, b, n in zip(found, found[1:], shared[1:]):
        assert a[:n] == b[:n] and (n == min(len(a), len(b)) or a[n] != b[n])


def test_empty_table(spark):
    assert S.remove_repeated_bytes(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
