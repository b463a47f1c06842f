"""Column profiles of feed files, as the quality report shows them.

All data columns of a feed are unpivoted into (file, column, value) rows and
profiled with one aggregate per (file, column); distinct counts are exact by
default or HyperLogLog estimates for very large files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.numbers import NUMBER_PATTERN
from tallyspark.functions.text import trim_ws
from tallyspark.sources.feeds import ENTITIES, FEED_COLUMNS

# Texts that count as missing when profiling.
MISSING_TEXTS = ["", "None"]


def profile_columns(feeds: dict[str, DataFrame], approx_rsd: float | None = None) -> DataFrame:
    out = None
    for entity in ENTITIES:
        cols = FEED_COLUMNS[entity]
        long = feeds[entity].select(
            "source_file",
            F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])),
        )
        present = F.col("value").isNotNull() & ~F.col("value").isin(MISSING_TEXTS)
        t = trim_ws("value")
        numeric = F.when(present & t.rlike(NUMBER_PATTERN), t.try_cast("double"))
        length = F.when(present, F.length("value"))
        distinct = (F.approx_count_distinct(F.when(present, F.col("value")), approx_rsd) if approx_rsd
                    else F.count_distinct(F.when(present, F.col("value"))))
        g = long.groupBy("source_file", "column_name").agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(present).alias("non_null_count"),
            distinct.cast("bigint").alias("unique_count"),
            F.count(numeric).alias("_numeric"),
            F.min(numeric).alias("_min"), F.max(numeric).alias("_max"), F.avg(numeric).alias("_mean"),
            F.min(length).alias("_minlen"), F.max(length).alias("_maxlen"), F.avg(length).alias("_avglen"),
        )
        is_num = F.col("_numeric") > 0

        def share(c):
            return F.round(F.col(c) * F.lit(100) / F.col("lines"), 2).cast("decimal(5,2)")

        g = g.select(
            F.lit(entity).alias("entity"), "source_file", "column_name", "lines", "non_null_count",
            (F.col("lines") - F.col("non_null_count")).alias("null_count"),
            "unique_count",
            is_num.alias("_is_num"), "_min", "_max", "_mean", "_minlen", "_maxlen", "_avglen",
        ).select(
            "entity", "source_file", "column_name", "lines", "non_null_count", "null_count",
            share("null_count").alias("null_pct"), "unique_count", share("unique_count").alias("uniqueness_pct"),
            F.when(F.col("_is_num"), F.round("_min", 4)).alias("min_value"),
            F.when(F.col("_is_num"), F.round("_max", 4)).alias("max_value"),
            F.when(F.col("_is_num"), F.round("_mean", 4)).alias("mean_value"),
            F.when(~F.col("_is_num"), F.col("_minlen")).cast("int").alias("min_length"),
            F.when(~F.col("_is_num"), F.col("_maxlen")).cast("int").alias("max_length"),
            F.when(~F.col("_is_num"), F.round("_avglen", 1)).alias("avg_length"),
        )
        out = g if out is None else out.unionByName(g)
    return out


def _profile_sql() -> str:
    trim = r"regexp_replace(value, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')"
    number = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
    aliases = {"customers": ("c", "customer_feed"), "products": ("p", "product_feed"), "sales": ("s", "sale_feed")}
    ctes = ", ".join(f"{a} AS (SELECT DISTINCT ON (source_file, line_no) * FROM {t})" for a, t in aliases.values())
    long = "\nUNION ALL\n".join(
        f"SELECT '{e}' AS entity, source_file, '{c}' AS column_name, {c} AS value FROM {aliases[e][0]}"
        for e in ENTITIES for c in FEED_COLUMNS[e])
    present = "(value IS NOT NULL AND value NOT IN ('', 'None'))"
    return f"""
WITH {ctes},
long AS (
{long}
), typed AS (
    SELECT entity, source_file, column_name, value, {present} AS present,
           CASE WHEN {present} AND regexp_full_match({trim}, {number}) THEN TRY_CAST({trim} AS DOUBLE) END AS num,
           CASE WHEN {present} THEN length(value) END AS len
    FROM long
), agg AS (
    SELECT entity, source_file, column_name, count(*) AS lines, count(*) FILTER (WHERE present) AS non_null_count,
           count(DISTINCT CASE WHEN present THEN value END) AS unique_count, count(num) AS n_num,
           min(num) AS min_num, max(num) AS max_num, avg(num) AS avg_num,
           min(len) AS min_len, max(len) AS max_len, avg(len) AS avg_len
    FROM typed GROUP BY ALL
)
SELECT entity, source_file, column_name, lines, non_null_count, lines - non_null_count AS null_count,
       CAST(round(100.0 * (lines - non_null_count) / lines, 2) AS DECIMAL(5,2)) AS null_pct,
       unique_count, CAST(round(100.0 * unique_count / lines, 2) AS DECIMAL(5,2)) AS uniqueness_pct,
       CASE WHEN n_num > 0 THEN round(min_num, 4) END AS min_value,
       CASE WHEN n_num > 0 THEN round(max_num, 4) END AS max_value,
       CASE WHEN n_num > 0 THEN round(avg_num, 4) END AS mean_value,
       CASE WHEN n_num = 0 THEN CAST(min_len AS INTEGER) END AS min_length,
       CASE WHEN n_num = 0 THEN CAST(max_len AS INTEGER) END AS max_length,
       CASE WHEN n_num = 0 THEN round(avg_len, 1) END AS avg_length
FROM agg
"""


# DuckDB statement of the exact profile over the feed tables, used to test :func:`profile_columns`.
PROFILE_COLUMNS_SQL = _profile_sql()
