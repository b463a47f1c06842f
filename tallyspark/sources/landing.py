"""The object-store listing: files waiting in the landing bucket, batch stamps and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.sources.feeds import landing_objects

RAW_BUCKET = "raw-data"
# An entity file of a batch: <entity>/<entity>_<yyyyMMdd_HHmmss>.csv, case-sensitive.
BATCH_OBJECT_PATTERN = r"^(customers|products|sales)/(customers|products|sales)_([0-9]{8}_[0-9]{6})\.csv$"


def file_inventory(objects: DataFrame, bucket: str = RAW_BUCKET) -> DataFrame:
    """Objects of ``bucket`` whose name ends with ``.csv`` in any letter case."""
    return objects.where((F.col("bucket") == bucket) & F.lower("object_name").endswith(".csv")).select(
        "object_name", "size_bytes", F.col("last_modified").cast("timestamp_ntz").alias("last_modified"))


def batch_objects(objects: DataFrame, bucket: str = RAW_BUCKET) -> DataFrame:
    """Entity files of ``bucket`` that follow the batch naming pattern, with entity and stamp."""
    e1 = F.regexp_extract("object_name", BATCH_OBJECT_PATTERN, 1)
    e2 = F.regexp_extract("object_name", BATCH_OBJECT_PATTERN, 2)
    stamp = F.regexp_extract("object_name", BATCH_OBJECT_PATTERN, 3)
    return objects.where((F.col("bucket") == bucket) & F.col("object_name").rlike(BATCH_OBJECT_PATTERN)).select(
        e1.alias("entity"), e2.alias("_e2"), stamp.alias("batch_ts"), "object_name",
        F.col("last_modified").cast("timestamp_ntz").alias("last_modified"),
    ).where(F.col("entity") == F.col("_e2")).drop("_e2")


def complete_stamps(objects: DataFrame, bucket: str = RAW_BUCKET) -> DataFrame:
    """One row per stamp that has all three entity files, with the file names and the latest arrival."""
    files = batch_objects(objects, bucket)
    g = files.groupBy("batch_ts").agg(
        F.min(F.when(F.col("entity") == "customers", F.col("object_name"))).alias("customers_file"),
        F.min(F.when(F.col("entity") == "products", F.col("object_name"))).alias("products_file"),
        F.min(F.when(F.col("entity") == "sales", F.col("object_name"))).alias("sales_file"),
        F.max("last_modified").alias("landed_at"),
    )
    return g.where(F.col("customers_file").isNotNull() & F.col("products_file").isNotNull()
                   & F.col("sales_file").isNotNull())


def next_complete_batch(objects: DataFrame, bucket: str = RAW_BUCKET) -> DataFrame:
    """The oldest complete stamp with its three files; no row when none is complete (the run is skipped)."""
    return complete_stamps(objects, bucket).orderBy("batch_ts").limit(1).select(
        "batch_ts", "customers_file", "products_file", "sales_file")


def pending_batches(objects: DataFrame, bucket: str = RAW_BUCKET) -> DataFrame:
    """Every complete stamp still in the landing bucket, oldest first, with its queue position."""
    stamps = complete_stamps(objects, bucket)
    # One row per waiting batch: the unpartitioned window ranks the queue, not the data.
    position = F.row_number().over(Window.orderBy("batch_ts")).cast("int")
    return stamps.select("batch_ts", position.alias("position"), "landed_at")


def latest_report(objects: DataFrame) -> DataFrame:
    """The report object whose name sorts last (ties between buckets: the smaller bucket name)."""
    reports = objects.where(F.col("object_name").startswith("reports/") & F.col("object_name").endswith(".json"))
    return reports.orderBy(F.col("object_name").desc(), F.col("bucket").asc()).limit(1).select(
        "object_name", "bucket", "size_bytes", F.col("last_modified").cast("timestamp_ntz").alias("last_modified"))


def file_inventory_job(spark: SparkSession, root: str) -> DataFrame:
    """CSV files waiting in the raw landing bucket."""
    return file_inventory(landing_objects(spark, root))


def next_complete_batch_job(spark: SparkSession, root: str) -> DataFrame:
    """The next batch the loader should take."""
    return next_complete_batch(landing_objects(spark, root))


def pending_batches_job(spark: SparkSession, root: str) -> DataFrame:
    """The loader's work queue."""
    return pending_batches(landing_objects(spark, root))


def latest_report_job(spark: SparkSession, root: str) -> DataFrame:
    """The most recent quality report object."""
    return latest_report(landing_objects(spark, root))


# DuckDB statements stating the same results over the listing table, used to test the jobs above.
_BATCH_FILES_SQL = r"""
WITH f AS (
    SELECT regexp_extract(object_name, '^(customers|products|sales)/(customers|products|sales)_([0-9]{8}_[0-9]{6})\.csv$', 1) AS e1,
           regexp_extract(object_name, '^(customers|products|sales)/(customers|products|sales)_([0-9]{8}_[0-9]{6})\.csv$', 2) AS e2,
           regexp_extract(object_name, '^(customers|products|sales)/(customers|products|sales)_([0-9]{8}_[0-9]{6})\.csv$', 3) AS stamp,
           object_name, last_modified
    FROM landing_objects
    WHERE bucket = 'raw-data'
      AND regexp_matches(object_name, '^(customers|products|sales)/(customers|products|sales)_([0-9]{8}_[0-9]{6})\.csv$')
), g AS (
    SELECT stamp AS batch_ts,
           min(CASE WHEN e1 = 'customers' THEN object_name END) AS customers_file,
           min(CASE WHEN e1 = 'products' THEN object_name END) AS products_file,
           min(CASE WHEN e1 = 'sales' THEN object_name END) AS sales_file,
           max(last_modified) AS landed_at
    FROM f WHERE e1 = e2 GROUP BY stamp
), complete AS (
    SELECT * FROM g WHERE customers_file IS NOT NULL AND products_file IS NOT NULL AND sales_file IS NOT NULL
)
"""

FILE_INVENTORY_SQL = """
SELECT object_name, size_bytes, last_modified
FROM landing_objects
WHERE bucket = 'raw-data' AND lower(object_name) LIKE '%.csv'
"""

NEXT_COMPLETE_BATCH_SQL = _BATCH_FILES_SQL + """
SELECT batch_ts, customers_file, products_file, sales_file FROM complete ORDER BY batch_ts LIMIT 1
"""

PENDING_BATCHES_SQL = _BATCH_FILES_SQL + """
SELECT batch_ts, CAST(row_number() OVER (ORDER BY batch_ts) AS INTEGER) AS position, landed_at FROM complete
"""

LATEST_REPORT_SQL = """
SELECT object_name, bucket, size_bytes, last_modified
FROM landing_objects
WHERE starts_with(object_name, 'reports/') AND ends_with(object_name, '.json')
ORDER BY object_name DESC, bucket ASC
LIMIT 1
"""
