import hashlib
import random
import re

from tallyspark.llm import fill_in_middle as M

SCHEMA = "doc_id bigint, text string, n int, form string"


def plainly(doc_id, text):
    """The same rearrangement, unit by unit."""
    text = text or ""
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i: i + 8], 16) for i in range(0, 32, 8)]
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    n = len(units)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return doc_id, n, "plain", None, None, text, text
    spm = f"<S>{suffix}<P>{prefix}<M>{middle}"
    form, output = ("spm", spm) if h[3] % 100 < 80 else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")
    return doc_id, n, form, len(prefix), len(middle), output, text


def test_matches_a_plain_version_and_gives_the_text_back(spark):
    rnd = random.Random(4)
    pieces = ["a", "été", "𝒳y", " ", "  ", "\n", "\t\x0b", " ", "\x00", "<", ">", "<P", "S>", "M", ".", " "]
    rows = [(i, "".join(rnd.choice(pieces) for _ in range(rnd.randrange(40)))) for i in range(400)]
    rows += [(500, None), (501, ""), (502, " \n "), (503, "has <S> a mark"), (504, "word " * 60000), (505, "x" * 200000),
             (None, "no id at all"), (1, "a second row with one id"), (506, "twice the same"), (506, "twice the same")]
    docs = spark.createDataFrame([(i, t, 7, "clash") for i, t in rows], SCHEMA)
    moved = M.fill_in_middle(docs).withColumn("again", M.restored("output", "form"))
    found = [(r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.again) for r in moved.collect()]
    assert sorted(found, key=repr) == sorted((plainly(*r) for r in rows), key=repr)
    assert {r[2] for r in found} == {"plain", "psm", "spm"}
    assert M.fill_in_middle(docs.limit(0)).count() == 0


def test_shares_are_parameters(spark):
    docs = spark.createDataFrame([(i, "some words to move", 0, "") for i in range(50)], SCHEMA)
    forms = lambda **k: {r.form for r in M.fill_in_middle(docs, **k).collect()}
    assert forms(percent=100, spm_percent=0) == {"psm"} and forms(percent=100, spm_percent=100) == {"spm"}
    assert forms(percent=0) == {"plain"}
