"""The three raw feeds and the operational tables, read from a folder of Parquet tables.

A feed row is one CSV data line with its lineage (``batch_ts``, ``source_file``,
``line_no``, ``landed_at``); every data value is still text. A line can be
delivered twice with identical content, so every job reads the feeds through
:func:`feed_lines`, which keeps one row per ``(source_file, line_no)``.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from tallyspark.session import settle_repeats, written

LINEAGE_COLUMNS = ["batch_ts", "source_file", "line_no", "landed_at"]

# Data columns of each feed, in file order.
FEED_COLUMNS = {
    "customers": ["customer_id", "first_name", "last_name", "email", "phone", "address", "city", "state",
                  "country", "zip_code", "date_of_birth", "registration_date", "row_hash"],
    "products": ["product_id", "product_name", "category", "sub_category", "brand", "unit_price", "cost_price",
                 "supplier", "stock_quantity", "row_hash"],
    "sales": ["sale_id", "customer_id", "product_id", "product_name", "category", "quantity", "unit_price",
              "total_amount", "discount_percent", "sale_date", "payment_method", "store_location", "row_hash"],
}

FEED_TABLES = {"customers": "customer_feed", "products": "product_feed", "sales": "sale_feed"}
ENTITIES = ("customers", "products", "sales")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def feed_lines(spark: SparkSession, root: str, entity: str, cut: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Distinct lines of one feed: duplicates of a ``(source_file, line_no)`` are dropped.

    Copies are identical, lineage included, so a distinct over all columns is exact. Only lines whose place
    recurs take part in it; they are written with ``cut``, and all others are read from the feed itself.
    """
    df = read_table(spark, root, FEED_TABLES[entity]).select(*LINEAGE_COLUMNS, *FEED_COLUMNS[entity])
    return settle_repeats(df, ["source_file", "line_no"], lambda lines: cut(lines.distinct()), cut)


_LINES_MEMO: dict[tuple, dict[str, DataFrame]] = {}


def all_feed_lines(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Distinct lines of the three feeds. Repeated lines are looked for once per session, however many jobs follow."""
    key = (spark.sparkContext.applicationId, id(spark), root.rstrip("/"))
    if key not in _LINES_MEMO:
        cut = written(spark, "feed-lines")
        with ThreadPoolExecutor(len(ENTITIES)) as pool:
            _LINES_MEMO[key] = dict(zip(ENTITIES, pool.map(lambda e: feed_lines(spark, root, e, cut), ENTITIES)))
    return _LINES_MEMO[key]


def complete_batches(feeds: dict[str, DataFrame]) -> DataFrame:
    """Batch stamps with at least one line in each of the three feeds (one row per stamp)."""
    stamps = None
    for entity in ENTITIES:
        s = feeds[entity].select("batch_ts").distinct()
        stamps = s if stamps is None else stamps.join(s, "batch_ts", "inner")
    return stamps


def run_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "run_log")


def row_reviews(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "row_reviews")


def landing_objects(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landing_objects")
