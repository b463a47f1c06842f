"""Which products are bought together: pairs in the baskets of the sales fact, with support and lift.

A basket holds the distinct products that one customer bought on one day. Only products in enough baskets can form a
pair that is frequent enough, so rare ones are dropped before any pair is made. A wholesale customer's basket can still
hold thousands of products; its pairs are made in blocks: the products of a basket are dealt into groups, and each two
groups of it meet in a row of their own, so no task makes all pairs of one basket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.plans.warehouse import warehouse
from tallyspark.session import written

GROUP = 64  # products of a basket in a group; at most GROUP * GROUP pairs come from one row


def basket_pairs(fact: DataFrame, min_support: float = 0.0001, group: int = GROUP) -> DataFrame:
    """Pairs of products in at least ``min_support`` of all baskets: their number, support and lift.

    Sales without a linked customer or product are left out. Buying a product again on the same day changes nothing.
    """
    write = written(fact.sparkSession, "baskets")
    items = write(fact.where("customer_id IS NOT NULL AND product_id IS NOT NULL AND sale_date IS NOT NULL").select(
        "customer_id", F.to_date("sale_date").alias("day"), "product_id").distinct())
    baskets = items.agg(F.count_distinct("customer_id", "day")).first()[0]
    enough = F.col("n") / F.lit(float(max(baskets, 1))) >= min_support
    products = write(items.groupBy("product_id").agg(F.count("*").alias("n")).where(enough))
    # A basket's size sets its number of groups; each group then meets itself and those after it.
    kept = items.join(products.select("product_id"), "product_id", "left_semi")
    sizes = kept.groupBy("customer_id", "day").agg(F.ceil(F.count("*") / group).alias("groups")).where("groups > 0")
    dealt = kept.join(sizes, ["customer_id", "day"]).withColumn("own", F.pmod(F.xxhash64("product_id"), F.col("groups")))
    met = dealt.select("customer_id", "day", "own", "product_id", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("groups") - 1)).alias("other"))
    block = met.groupBy("customer_id", "day", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")).agg(
        F.collect_list(F.when(F.col("own") <= F.col("other"), F.col("product_id"))).alias("left"),
        F.collect_list(F.when(F.col("own") >= F.col("other"), F.col("product_id"))).alias("right"))
    first = block.select(F.explode("left").alias("one"), "low", "high", "right")
    both = first.select("one", "low", "high", F.explode("right").alias("two")).where(
        (F.col("low") < F.col("high")) | (F.col("one") < F.col("two")))
    pairs = both.groupBy(F.least("one", "two").alias("product_a"), F.greatest("one", "two").alias("product_b")).agg(
        F.count("*").alias("n")).where(enough)
    share = lambda side: products.select(F.col("product_id").alias(f"product_{side}"), (F.col("n") / F.lit(float(max(baskets, 1)))).alias(f"share_{side}"))
    support = F.col("n") / F.lit(float(max(baskets, 1)))
    return pairs.join(share("a"), "product_a").join(share("b"), "product_b").select(
        "product_a", "product_b", F.col("n").alias("pair_baskets"), support.alias("support"),
        (support / (F.col("share_a") * F.col("share_b"))).alias("lift"))


def basket_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    """Products bought together, over the sales loaded from the feeds under ``root``."""
    return basket_pairs(warehouse(spark, root).fact_sales)
