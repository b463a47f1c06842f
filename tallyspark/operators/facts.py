"""Idempotent sales fact: first loaded copy of each sale, with its money measures."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.text import md5_pipe
from tallyspark.session import settle_repeats


def first_copies(lines: DataFrame, key: str, order_cols: list[str], cut: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """One row per ``key``: the line that sorts first by ``order_cols``.

    Lines whose key is theirs alone stay in place. For the others, ``min`` of a struct whose
    leading fields are the order columns is a plain aggregate with a map-side combine, so a sale
    sent in many batches is reduced before the shuffle instead of being sorted in one task.
    """
    payload = [c for c in lines.columns if c != key and c not in order_cols]

    def first(copies: DataFrame) -> DataFrame:
        least = copies.groupBy(key).agg(F.min(F.struct(*order_cols, *payload)).alias("_first"))
        return least.select(key, *[F.col(f"_first.{c}").alias(c) for c in order_cols + payload])

    return settle_repeats(lines, [key], first, cut)


def measures(df: DataFrame) -> DataFrame:
    """Typed fact measures: NULL discount is 0; discount rounded half up to cents; net = total - discount."""
    pct = F.coalesce(F.col("discount_percent"), F.lit(0)).cast("decimal(5,2)")
    discount = F.round(F.col("total_amount") * pct / F.lit(100), 2).cast("decimal(12,2)")
    return (
        df.withColumn("discount_percent", pct)
        .withColumn("discount_amount", discount)
        .withColumn("net_amount", (F.col("total_amount") - F.col("discount_amount")).cast("decimal(12,2)"))
        .withColumn("date_key", F.date_format("sale_date", "yyyyMMdd").cast("int"))
    )


# Fields of the sale change hash, in order: ids, quantity as an integer, total with two decimals,
# and the sale time with a six-digit fraction only when the fraction is not zero.
SALE_HASH_FIELDS = [
    "sale_id",
    "customer_id",
    "product_id",
    "CAST(quantity AS STRING)",
    "CAST(CAST(total_amount AS decimal(12,2)) AS STRING)",
    "CASE WHEN date_format(sale_date, 'SSSSSS') = '000000' THEN date_format(sale_date, 'yyyy-MM-dd HH:mm:ss') "
    "ELSE date_format(sale_date, 'yyyy-MM-dd HH:mm:ss.SSSSSS') END",
]


def sale_row_hash() -> Column:
    """Supplied hash when present, else the MD5 of the six key fields of the sale."""
    return F.coalesce(F.col("row_hash"), md5_pipe(*SALE_HASH_FIELDS))
