import random
import re

from tallyspark.llm import quality_outliers as Q

SCHEMA = "doc_id bigint, text string, lang string, source string, distance string"


def plainly(text):
    """The counts of one text, window by window and line by line."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i: i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def prose(seed, n):
    """Invented text; line breaks and a full stop now and then."""
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choice("abdeghiklmnorstu") for _ in range(rnd.randrange(2, 9))) + rnd.choice(["", "", "", ".\n"])
                    for _ in range(n))


def test_counts_match_a_plain_version(spark):
    rnd = random.Random(8)
    parts = ["a", "b", "é", "𝒳", " ", " ", "\n", "\n", "\t", "\x0b", " ", "|", "#", "a b c d e", "a b c d e f", "\r\n"]
    texts = ["".join(rnd.choice(parts) for _ in range(rnd.randrange(60))) for _ in range(300)]
    texts += [None, "", "\n\n", "one\n one\none", "x " * 3000, "y" * 100000]
    docs = spark.createDataFrame([(i, t, None, "s", "clash") for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: tuple(r[c] for c in Q.COUNTS) for r in Q.statistics(docs).collect()}
    assert found == {i: plainly(t) for i, t in enumerate(texts)}


def test_odd_texts_go_and_ordinary_ones_stay(spark):
    # A fifth of one source is made-up junk, which would pass if it could widen the source's scatter.
    junk = lambda i: re.sub(r"(\w+)", r"\1$$%", prose(i, 80))
    rows = [(i, junk(i) if i % 5 == 0 else prose(i, 20 + i), "en", "big") for i in range(300)]
    rows += [(1000, prose(1, 90), None, None), (1001, prose(2, 4000), "en", "small"), (1002, junk(3), "en", "small"),
             (1003, prose(4, 9), "en", "big"), (1004, None, "en", "big"), (1005, prose(5, 100) + " one two three four five" * 20, "en", "big"),
             (1, prose(1, 21), "en", "big")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    judged = Q.judge_quality(docs).collect()
    assert len(judged) == len(rows)
    assert {r.doc_id for r in judged if r.base_failed} == {1003, 1004, 1005}
    rejected = {r.doc_id for r in judged if not r.kept and not r.base_failed}
    assert rejected - {1002} == set(range(0, 300, 5))
    assert Q.judge_quality(docs.limit(0)).count() == 0
