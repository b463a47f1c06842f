"""Planning models over the star schema: customers to win back, stock to reorder, and revenue after corrections."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.operators import facts
from tallyspark.plans.views import money, msum
from tallyspark.plans.warehouse import Warehouse, warehouse
from tallyspark.session import AS_OF


def customer_churn_risk(wh: Warehouse, today: dt.date = AS_OF.date()) -> DataFrame:
    """Customers who have stayed away for longer than the median gap between their purchase days.

    Sales are reduced to one row per customer and day first, so the window holds at most one row a day
    for any customer. A customer with a single purchase day has no usual gap and is left out.
    """
    days = wh.fact_sales.where("customer_id is not null").groupBy(
        "customer_id", F.to_date("sale_date").alias("day")).agg(F.sum("net_amount").alias("net"))
    gap = F.date_diff("day", F.lag("day").over(Window.partitionBy("customer_id").orderBy("day")))
    habits = days.withColumn("gap", gap).groupBy("customer_id").agg(
        F.count("day").alias("purchase_days"),
        F.max("day").alias("last_purchase_date"),
        F.date_diff(F.lit(today), F.max("day")).alias("days_since_last"),
        F.median("gap").cast("double").alias("usual_gap_days"),
        msum("net").alias("lifetime_value"))
    people = wh.customer_history.where("is_current").select("customer_id", "full_name", "email")
    return habits.where("days_since_last > usual_gap_days").join(people, "customer_id", "left").select(
        "customer_id", "full_name", "email", "purchase_days", "last_purchase_date", "days_since_last", "usual_gap_days",
        "lifetime_value")


def stock_cover(wh: Warehouse, today: dt.date = AS_OF.date(), days: int = 30) -> DataFrame:
    """How long each current product's stock lasts at the sales of the last ``days`` days, and what to reorder."""
    day = F.to_date("sale_date")
    sold = wh.fact_sales.where("product_id is not null").where(
        day.between(F.lit(today - dt.timedelta(days - 1)), F.lit(today))).groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("sold"))
    units, stock = F.coalesce("sold", F.lit(0).cast("bigint")), F.col("stock_quantity")
    return wh.product_history.where("is_current").join(sold, "product_id", "left").select(
        "product_id", "product_name", "stock_quantity", units.alias(f"units_sold_{days}d"),
        F.when(units > 0, stock.cast("double") * days / units).alias("days_left"),
        F.when(stock.isNotNull(), F.greatest(units - stock, F.lit(0))).cast("bigint").alias("reorder_units"))


def revenue_restatement(wh: Warehouse) -> DataFrame:
    """Monthly revenue by the first copy of each sale, as loaded, beside revenue by its last valid copy."""
    payload = ["sale_date", "quantity", "unit_price", "total_amount", "discount_percent"]
    last = wh.gated["sales"].where("is_valid").join(wh.loaded.select("batch_ts"), "batch_ts").groupBy("sale_id").agg(
        F.max(F.struct("batch_ts", "line_no", *payload)).alias("copy")).select("sale_id", *[f"copy.{c}" for c in payload])

    def monthly(sales: DataFrame, kind: str) -> DataFrame:
        return sales.groupBy(F.trunc("sale_date", "month").alias("sale_month")).agg(
            F.count(F.lit(1)).alias(f"{kind}_sales"), msum("net_amount").alias(f"{kind}_net"))

    both = monthly(wh.fact_sales, "reported").join(monthly(facts.measures(last), "corrected"), "sale_month", "full").fillna(
        0, ["reported_sales", "corrected_sales"])
    reported, corrected = (money(F.coalesce(f"{kind}_net", F.lit(0))) for kind in ("reported", "corrected"))
    return both.select("sale_month", "reported_sales", "corrected_sales", reported.alias("reported_net"),
                       corrected.alias("corrected_net"), money(corrected - reported).alias("net_change"))


def customer_churn_risk_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_churn_risk(warehouse(spark, root))


def stock_cover_job(spark: SparkSession, root: str) -> DataFrame:
    return stock_cover(warehouse(spark, root))


def revenue_restatement_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue_restatement(warehouse(spark, root))
