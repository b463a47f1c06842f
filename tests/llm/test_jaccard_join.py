import random
import re

import numpy as np
import pytest

from tallyspark.llm import jaccard_join as J


def plain(rows):
    """Compare all pairs and follow the links."""
    sets = {}
    for i, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[a:a + 5]) for a in range(len(w) - 4)} or ({tuple(w)} if w else set())
    label = {i: i for i in sets}
    for _ in range(len(sets)):
        before = dict(label)
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
        if before == label:
            break
    return sorted((i, len(s), label[i]) for i, s in sets.items())


@pytest.mark.parametrize("block_nodes", [J.BLOCK_NODES, 5])
def test_equals_all_pairs(spark, monkeypatch, block_nodes):
    monkeypatch.setattr(J, "BLOCK_NODES", block_nodes)
    rnd = random.Random(8)
    text = lambda n: [rnd.choice("abcdefghijklmnop") + rnd.choice("qrstuvwxyz") for _ in range(n)]
    line, rows = text(60), []
    for g in range(12):
        base = text(rnd.choice([6, 40, 100, 200]))
        for _ in range(rnd.choice([1, 2, 9])):
            own = list(base)
            for _ in range(rnd.randint(0, 1 + len(base) // 25)):  # some fall just short of the threshold
                own[rnd.randrange(len(own))] = "new"
            rows.append(" ".join(own))
    rows += [" ".join(text(15) + line + text(15)) for _ in range(20)]
    rows += [None, "", "  \n", "one two", "One  TWO", "one", rows[0], rows[0].upper(), "z " * 4000, "z " * 9]
    rnd.shuffle(rows)
    rows = [(i * 5 - 40, t) for i, t in enumerate(rows)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, label string").repartition(3)
    assert sorted(map(tuple, J.similar_groups(docs).collect())) == plain(rows)


def test_tree_keeps_every_pair_that_may_link():
    rng = np.random.default_rng(2)
    size = np.sort(rng.integers(20, 90, 200))
    bits = np.stack([np.packbits(rng.permutation(np.arange(J.BITS) < n)) for n in size]).view(np.uint64)
    bits[50:90] = bits[50]
    level = size, size, np.zeros(200, np.int64), bits
    a, b = np.triu_indices(200, 1)
    keep = J.may_link(*level, a, b)
    assert sorted(zip(*J.tree_pairs(*level, np.arange(200)))) == sorted(zip(a[keep], b[keep]))
    group = np.arange(200) // 30
    keep &= group[a] != group[b]
    assert sorted(zip(*J.tree_pairs(*level, group))) == sorted(zip(a[keep], b[keep]))


def test_search_compares_a_bounded_number_of_nodes_at_once(monkeypatch):
    most, plain_check = [], J.may_link
    monkeypatch.setattr(J, "may_link", lambda *level_and_pairs: most.append(len(level_and_pairs[-1])) or plain_check(*level_and_pairs))
    n = 600
    a, b = J.tree_pairs(np.full(n, 50), np.full(n, 50), np.zeros(n, np.int64), np.full((n, J.BITS // 64), 1, np.uint64) * np.uint64(2**64 - 1), np.arange(n))
    assert len(set(zip(a.tolist(), b.tolist()))) == len(a) == n * (n - 1) // 2
    assert max(most) <= J.NODE_PAIRS * J.FAN_OUT ** 2


def test_large_group_with_near_misses(spark):
    """A third of all rows are near copies of one template; others share most of it without being alike."""
    rnd = random.Random(3)
    base = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(180):
        own = list(base) if i % 3 < 2 else [f"x{rnd.random()}" for _ in range(40)]
        for at in rnd.sample(range(len(own)), 1 if i % 3 == 0 else rnd.choice([3, 6, 9])):
            own[at] = f"new{rnd.random()}"
        rows.append((i, " ".join(own)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    assert sorted(map(tuple, J.similar_groups(docs).collect())) == plain(rows)


def test_repeated_and_absent_ids(spark):
    one, two, three = ("a b c d e f g", "h i j k l m n", "o p q r s t u")
    rows = [(1, one), (5, one), (5, two), (7, two), (None, three), (9, three), (None, "alone"), (3, None), (4, None)]
    got = J.similar_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in got) == [
        (0, 1, 0), (0, 3, 9), (1, 3, 1), (3, 0, 3), (4, 0, 4), (5, 3, 1), (5, 3, 1), (7, 3, 1), (9, 3, 9)]


def test_empty_table(spark):
    assert J.similar_groups(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_tasks_stay_small_when_many_documents_share_a_shingle(spark, monkeypatch):
    monkeypatch.setattr(J, "BLOCK_NODES", 10)
    found = spark.range(200).selectExpr("7L AS key", "id AS doc", "id AS group", "20L AS blocks")
    dealt = J.dealt(found).collect()
    tasks, trees = {}, {}
    for r in dealt:
        tasks[r.task] = tasks.get(r.task, 0) + 1
        trees.setdefault(r.tree, set()).add(r.doc)
    assert max(tasks.values()) < 6 * J.BLOCK_NODES
    met = {(a, b) for docs in trees.values() for a in docs for b in docs}
    assert len(met) == 200 * 200
