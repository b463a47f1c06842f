"""Rearrange texts so that a model learns to fill in a missing middle.

A text is cut into units, each a word with the blanks before it (blanks at the very end are a
unit too). One match of "any number of units" over the whole text keeps the end of every
repetition, so the number of units and both cuts come from one list, without a search for each unit.
The text then becomes prefix, middle and suffix, marked and put in one of two orders:

* psm: prefix, suffix, middle
* spm: suffix, prefix, middle

All choices follow from a hash of the seed and the document's id, so a repeated run gives the same rows.

Defined cases: a null text counts as empty; empty texts, and texts that hold a mark themselves, stay
plain; a null id is hashed like an empty one; repeated rows are rearranged alike; an empty table gives
an empty result; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
UNITS = regex.compile(r"([\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++)*+")
_CUTS = "doc_id bigint, text string, first bigint, second bigint, n bigint, prefix_chars bigint, middle_chars bigint"


def cuts(text: str, first: int, second: int) -> tuple[int, int, int]:
    """Number of units, and the characters before and between two cuts drawn from all places around units."""
    ends = [0, *UNITS.fullmatch(text).ends(1)]
    a, b = sorted((ends[first % len(ends)], ends[second % len(ends)]))
    return len(ends) - 1, a, b - a


def _cut_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        drawn = zip(batch["text"], batch["first"].to_pylist(), batch["second"].to_pylist())
        found = [cuts(text.as_py(), first, second) for text, first, second in drawn]
        columns = [pa.array([row[i] for row in found], pa.int64()) for i in range(3)]
        yield pa.record_batch([*batch.columns, *columns], names=[c.split()[0] for c in _CUTS.split(", ")])


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, spm_percent: int = 80) -> DataFrame:
    """Every text with its ``form`` (plain, psm or spm) and the rearranged ``output``.

    ``percent`` of the texts are rearranged, and ``spm_percent`` of these start with the suffix. ``n`` counts
    units; ``prefix_chars`` and ``middle_chars`` are null if the text stays plain.
    """
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("bigint") for i in range(4)]
    text = F.coalesce("text", F.lit(""))
    cut = docs.select("doc_id", text.alias("text"), draw[0].alias("first"), draw[1].alias("second")).mapInArrow(
        _cut_batches, _CUTS)
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked |= F.contains("text", F.lit(mark))
    form = F.when((F.col("text") == "") | marked | (draw[2] % 100 >= percent), "plain").when(
        draw[3] % 100 < spm_percent, "spm").otherwise("psm")
    before, after = F.col("prefix_chars"), F.col("prefix_chars") + F.col("middle_chars")
    prefix = F.concat(F.lit(PREFIX), F.substring("text", F.lit(1), before))
    middle = F.concat(F.lit(MIDDLE), F.substring("text", before + 1, F.col("middle_chars")))
    suffix = F.concat(F.lit(SUFFIX), F.substring("text", after + 1, F.length("text")))
    moved = F.col("form") != "plain"
    return cut.withColumn("form", form).select(
        "doc_id", "text", "n", "form", F.when(moved, before).alias("prefix_chars"),
        F.when(moved, F.col("middle_chars")).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle)).when(
            F.col("form") == "spm", F.concat(suffix, prefix, middle)).otherwise(F.col("text")).alias("output"))


def restored(output: str | Column, form: str | Column) -> Column:
    """The original text, rebuilt from the rearranged one and its form."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    part = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)))
    return F.when(form == "psm", F.concat(part[1], part[3], part[2])).when(
        form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output)


def rearranged_documents(spark, root: str) -> DataFrame:
    """Every document under ``root`` rearranged, with digests of the result and of the text rebuilt from it."""
    moved = fill_in_middle(spark.read.parquet(f"{root}/documents.parquet"))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restored("output", "form"), 256).alias("restored_sha256"))
