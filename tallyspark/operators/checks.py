"""Warehouse checks. Each returns its observed values and a ``passed`` flag, one row per subject."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.dates import hours_between, stamp_time
from tallyspark.session import AS_OF


def scd2_current_rows(customer_history: DataFrame, product_history: DataFrame) -> DataFrame:
    """Per dimension: business keys, keys with more than one current row, passed when none."""
    out = None
    for name, dim, key in (("customers", customer_history, "customer_id"),
                           ("products", product_history, "product_id")):
        per_key = dim.groupBy(key).agg(F.count_if("is_current").alias("_current"))
        row = per_key.agg(
            F.count(F.lit(1)).alias("keys_checked"), F.count_if(F.col("_current") > 1).alias("bad_keys")
        ).select(F.lit(name).alias("dimension"), "keys_checked", "bad_keys", (F.col("bad_keys") == 0).alias("passed"))
        out = row if out is None else out.unionByName(row)
    return out


def fact_links(fact: DataFrame, customer_history: DataFrame, product_history: DataFrame) -> DataFrame:
    """Per link: fact rows, NULL links and links to a missing (id, version); NULL links do not fail."""
    out = None
    for name, dim, key, version in (("customer", customer_history, "customer_id", "customer_version"),
                                    ("product", product_history, "product_id", "product_version")):
        versions = dim.select(key, F.col("version").alias(version)).distinct()
        orphans = fact.where(F.col(key).isNotNull()).join(versions, [key, version], "left_anti").agg(
            F.count(F.lit(1)).alias("orphan_links"))
        totals = fact.agg(F.count(F.lit(1)).alias("fact_rows"), F.count_if(F.col(key).isNull()).alias("null_links"))
        row = totals.crossJoin(orphans).select(
            F.lit(name).alias("link"), "fact_rows", "null_links", "orphan_links",
            (F.col("orphan_links") == 0).alias("passed"))
        out = row if out is None else out.unionByName(row)
    return out


def freshness(fact: DataFrame, customer_history: DataFrame, as_of: dt.datetime = AS_OF,
              max_hours: float = 48) -> DataFrame:
    """Newest load time of the fact and the customer dimension against the as-of time."""
    as_of_lit = F.expr(f"TIMESTAMP_NTZ '{as_of.isoformat(sep=' ')}'")
    f = fact.agg(F.max(stamp_time("batch_ts")).alias("newest")).select(F.lit("fact_sales").alias("table_name"),
                                                                       "newest")
    c = customer_history.agg(F.max("effective_date").alias("newest")).select(
        F.lit("customer_history").alias("table_name"), "newest")
    both = f.unionByName(c)
    age = hours_between(as_of_lit, F.col("newest"))
    return both.select("table_name", "newest", age.alias("age_hours"),
                       (F.col("newest").isNotNull() & (age <= max_hours)).alias("passed"))


def custom(spark, check_name: str, sql: str, expected: str) -> DataFrame:
    """A custom check: the first cell of ``sql``'s result, as text ('NULL' when there is no row), against ``expected``."""
    first = spark.sql(sql).limit(1)
    cell = first.select(F.coalesce(F.col(first.columns[0]).cast("string"), F.lit("NULL")).alias("actual_result"),
                        F.lit(0).alias("_o"))
    none = spark.createDataFrame([("NULL", 1)], "actual_result string, _o int")
    value = cell.unionByName(none).agg(F.min_by("actual_result", "_o").alias("actual_result"))
    return value.select(F.lit(check_name).alias("check_name"), F.lit(expected).alias("expected_result"),
                        "actual_result", (F.col("actual_result") == F.lit(expected)).alias("is_passed"))
