import random
import re
from collections import Counter

import pytest

from tallyspark.llm import collocations as C

SCHEMA = "doc_id bigint, text string, lang string, total string, word int"


def plainly(rows, least, top):
    """The same phrases, counted one by one."""
    counts, words = {}, Counter()
    for text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            own.update(tuple(found[i: i + k]) for k in (1, 2, 3) for i in range(len(found) - k + 1))
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in often.items():
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in often.items()):
                continue
            score, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, text.decode(), -a, left, right, words[lang], -score)
                for i, (score, a, text, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def made_up(seed, n):
    rnd = random.Random(seed)
    vocabulary = ["a", "A", "b", "é", "É", "new", "york", "New York city", "of the", "x-y", "\x00", "\xa0"]
    return "".join(rnd.choice(vocabulary) + rnd.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", "\x0b"]) for _ in range(n))


@pytest.mark.parametrize("part_size, top", [(2_000_000, 2000), (900, 2000), (40, 7)])
def test_matches_a_plain_count(spark, part_size, top):
    rows = [(made_up(i, i % 60), [None, "en", "de", "a language with a long name"][i % 4]) for i in range(200)]
    rows += [(None, "en"), ("", "en"), ("?!", "fr"), ("a b " * 3000, "en"), ("z" * 50000, "de"), ("same words again", "de")] + [("same words again", "de")] * 12
    docs = spark.createDataFrame([(i, *r, "clash", 1) for i, r in enumerate(rows)], SCHEMA)
    found = C.collocations(docs, least=10, top=top, part_size=part_size)
    assert sorted(map(tuple, found.collect())) == plainly(rows, 10, top)


def test_empty_table(spark):
    assert C.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_score_is_exact_for_large_counts(spark):
    a, left, right = 10**13 + 7, 10**13 + 9, 2 * 10**13 + 1
    row = spark.createDataFrame([(a, left, right)], "a bigint, l bigint, r bigint").selectExpr(C.SCORE).first()
    assert row[0] == 1000000 * a * a // (left * right)
