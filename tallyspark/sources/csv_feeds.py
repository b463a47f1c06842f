"""Feed files as they land: headed UTF-8 CSV under ``<entity>/<entity>_<stamp>.csv``.

Spark cuts large files into blocks, and a value may hold line breaks, so neither a line's record nor its
number shows in the line alone. Both follow from counts before it: a line starts a record if
the quotes before it in the file are even in number. Each block counts its quotes and the records that
start in it, for either case; sums over a file's blocks then give every block its place. No task holds more than one
block of lines, and only the lines of records with line breaks meet across blocks.

Values are matched to columns by the names in each file's header. Text stays exactly as written:
padding, quotes and line breaks included. Quotes belong around a value, doubled inside it; a quote that is never
closed makes the rest of its file one record. Empty lines are no records.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.operators.contract import REQUIRED_COLUMNS
from tallyspark.session import written
from tallyspark.sources.feeds import ENTITIES, FEED_COLUMNS, LINEAGE_COLUMNS

# A landed file, or a folder of that name (also as the value of a partition) in which Spark wrote it.
FILE_NAME = r"(customers|products|sales)/(?:file=)?(\1_([0-9]{8}_[0-9]{6})\.csv)(?:/[^/]*)?$"
_PARSING = {"quote": '"', "escape": '"', "multiLine": "true", "lineSep": "\n", "nullValue": "", "emptyValue": ""}
_WRITING = {"header": True, "quoteAll": True, "escape": '"', "emptyValue": "", "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False}


def list_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files under ``folder`` whose name ends with ``.csv`` in any case, with size and modification time."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
             .select("path", "length", "modificationTime"))
    return files.where(F.lower("path").endswith(".csv")).select(
        "path", F.col("length").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("last_modified"))


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    """Physical lines with their file, block and order, and the quotes before them in the block."""
    lines = spark.read.options(lineSep="\n", recursiveFileLookup="true", pathGlobFilter="*.[cC][sS][vV]").text(folder).select(
        "value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        F.monotonically_increasing_id().alias("at"))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    before = Window.partitionBy("path", "block").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    return lines.where(F.col("path").rlike(FILE_NAME)).withColumn("quotes", quotes).withColumn(
        "before", F.coalesce(F.sum("quotes").over(before), F.lit(0)))


def _starts(open_quotes: Column) -> Column:
    """Whether a line starts a record, given the number of quotes before it."""
    return (open_quotes % 2 == 0) & ~F.col("value").isin("", "\r")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of every feed file: its place in the file (the header's is 1) and its text."""
    lines = _lines(spark, folder)
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("path", "block").agg(
        F.sum("quotes").alias("own"), F.count_if(_starts(F.col("before"))).alias("even"),
        F.count_if(_starts(F.col("before") + 1)).alias("odd"))
    blocks = blocks.withColumn("opened", F.coalesce(F.sum("own").over(earlier), F.lit(0))).withColumn(
        "starts", F.when(F.col("opened") % 2 == 0, F.col("even")).otherwise(F.col("odd"))).select(
        "path", "block", "opened", F.coalesce(F.sum("starts").over(earlier), F.lit(0)).alias("first"))
    so_far = Window.partitionBy("path", "block").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    starts = _starts(F.col("opened") + F.col("before"))
    numbered = lines.join(blocks, ["path", "block"]).withColumn("starts", starts).withColumn(
        "record_no", F.col("first") + F.sum(F.col("starts").cast("bigint")).over(so_far))
    whole = F.col("starts") & (F.col("quotes") % 2 == 0)
    inside = ~F.col("starts") & ((F.col("opened") + F.col("before")) % 2 == 1)
    parts = numbered.where(~whole & (F.col("starts") | inside)).groupBy("path", "landed_at", "record_no").agg(
        F.array_sort(F.collect_list(F.struct("block", "at", "value"))).alias("parts"))
    joined = parts.select("path", "landed_at", "record_no", F.array_join("parts.value", "\n").alias("record"))
    records = numbered.where(whole).select("path", "landed_at", "record_no", F.col("value").alias("record")).unionByName(joined)
    part = lambda i: F.regexp_extract("path", FILE_NAME, i)
    return records.select(
        part(1).alias("entity"), part(3).alias("batch_ts"), F.concat(part(1), F.lit("/"), part(2)).alias("source_file"),
        "landed_at", "record_no", F.regexp_replace("record", "\r\\z", "").alias("record"))


def _fields(record: str, width: int) -> Column:
    """A record's values as text, '' where there is none."""
    row = F.from_csv(record, ", ".join(f"c{i} string" for i in range(width)), _PARSING)
    return F.array(*[F.coalesce(row[f"c{i}"], F.lit("")) for i in range(width)])


def _headers(records: DataFrame) -> tuple[DataFrame, int]:
    """Column names of every file, and the number of values in the widest header."""
    headers = records.where("record_no = 1")
    width = headers.agg(F.max(F.length("record") - F.length(F.replace("record", F.lit(","), F.lit(""))))).first()[0]
    width = 1 + (width or 0)
    return headers.select("entity", "batch_ts", "source_file", F.array_remove(_fields("record", width), "").alias("names"),
                          _fields("record", width).alias("places")), width


def header_findings(records: DataFrame) -> DataFrame:
    """Per file: declared columns that it lacks, columns that it has besides, whether it is refused, records accepted.

    A file without a required column is refused as a whole. Names must match exactly, in any order.
    """
    headers, _ = _headers(records)
    by_entity = lambda columns: reduce(lambda rest, e: F.when(F.col("entity") == e, F.array(*map(F.lit, columns[e]))).otherwise(rest),
                                       ENTITIES, F.array().cast("array<string>"))
    counts = records.groupBy("source_file").agg((F.count("*") - 1).alias("records"))
    refused = F.size(F.array_except(by_entity(REQUIRED_COLUMNS), "names")) > 0
    return headers.join(counts, "source_file").select(
        "entity", "batch_ts", "source_file", F.array_except(by_entity(FEED_COLUMNS), "names").alias("missing_columns"),
        F.array_except("names", by_entity(FEED_COLUMNS)).alias("undeclared_columns"), refused.alias("refused"),
        F.when(refused, 0).otherwise(F.col("records")).cast("bigint").alias("records_accepted"))


def named_fields(records: DataFrame, entity: str) -> DataFrame:
    """Every data record of an entity with ``fields``, the values of the declared columns in feed order.

    Empty values are '', those of a column that the file lacks are null, and undeclared columns are dropped.
    """
    headers, width = _headers(records.where(F.col("entity") == entity))
    data = records.where((F.col("entity") == entity) & (F.col("record_no") > 1)).withColumn("values", _fields("record", width))
    place = lambda c: F.array_position("places", c)
    value = lambda c: F.when(place(c) > 0, F.get("values", (place(c) - 1).cast("int")))
    return data.join(headers.select("source_file", "places"), "source_file").select(
        "batch_ts", "source_file", "record_no", "landed_at", F.array(*map(value, FEED_COLUMNS[entity])).alias("fields"))


def accepted_feeds(records: DataFrame, findings: DataFrame) -> dict[str, DataFrame]:
    """The three feeds as tables, without refused files; a batch that misses one is incomplete and does not load."""
    kept = findings.where("not refused").select("source_file")
    feeds = {}
    for entity in ENTITIES:
        lines = named_fields(records, entity).join(kept, "source_file", "left_semi").withColumnRenamed("record_no", "line_no")
        feeds[entity] = lines.select(*LINEAGE_COLUMNS, *[
            F.nullif(F.col("fields")[i], F.lit("")).alias(c) for i, c in enumerate(FEED_COLUMNS[entity])])
    return feeds


def read_landed(spark: SparkSession, folder: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """The feeds that landed under ``folder``, and what was found in the files' headers.

    Records are written to the scratch folder once, as both results and all feeds start from them.
    """
    write = written(spark, "landed")
    records = write(read_records(spark, folder))
    findings = write(header_findings(records))
    return accepted_feeds(records, findings), findings


def write_feed_csv(lines: DataFrame, folder: str, entity: str) -> None:
    """Write lines as one CSV file per batch, in line order, as ``read_landed`` reads them.

    All columns but the lineage are written, under their names. One task writes each file.
    """
    name = F.concat(F.lit(f"{entity}_"), "batch_ts", F.lit(".csv"))
    (lines.withColumn("file", name).repartition("file").sortWithinPartitions("file", "line_no")
     .drop(*LINEAGE_COLUMNS).write.mode("append").partitionBy("file").options(**_WRITING).csv(f"{folder}/{entity}"))
