"""Thirty-day linear forecast of daily orders and revenue.

Daily actuals are aggregated once; the regression runs over at most
``lookback_days`` + 1 daily rows, so the only unpartitioned window (the day
index) and the one-row parameter join stay tiny however large the fact is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.plans.warehouse import Warehouse, warehouse
from tallyspark.session import AS_OF


def daily_actuals(wh: Warehouse) -> DataFrame:
    """Per sale day with sales: orders and net revenue (as a double)."""
    return wh.fact_sales.groupBy(F.to_date("sale_date").alias("day")).agg(
        F.count("sale_id").alias("orders"), F.sum("net_amount").cast("double").alias("revenue"))


def forecast_30d(wh: Warehouse, as_of: dt.datetime = AS_OF, lookback_days: int = 120, horizon: int = 30,
                 band: float = 1.96) -> DataFrame:
    today = as_of.date()
    start = today - dt.timedelta(days=lookback_days)
    hist = daily_actuals(wh).where(F.col("day") >= F.lit(start))
    hist = hist.withColumn("x", F.row_number().over(Window.orderBy("day")).cast("double"))
    params = hist.agg(
        F.max("x").alias("max_x"),
        F.regr_slope("orders", "x").alias("o_slope"), F.regr_intercept("orders", "x").alias("o_icpt"),
        F.avg("orders").alias("o_mean"), F.stddev_samp("orders").alias("o_sd"),
        F.regr_slope("revenue", "x").alias("r_slope"), F.regr_intercept("revenue", "x").alias("r_icpt"),
        F.avg("revenue").alias("r_mean"), F.stddev_samp("revenue").alias("r_sd"),
    )
    p = params.select(
        F.coalesce("max_x", F.lit(0.0)).alias("max_x"),
        F.coalesce("o_slope", F.lit(0.0)).alias("o_slope"),
        F.coalesce("o_icpt", "o_mean", F.lit(0.0)).alias("o_icpt"),
        F.coalesce("o_sd", F.lit(0.0)).alias("o_sd"),
        F.coalesce("r_slope", F.lit(0.0)).alias("r_slope"),
        F.coalesce("r_icpt", "r_mean", F.lit(0.0)).alias("r_icpt"),
        F.coalesce("r_sd", F.lit(0.0)).alias("r_sd"),
    )
    steps = p.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("k"))
    x = F.col("max_x") + F.col("k")
    yo = F.col("o_icpt") + F.col("o_slope") * x
    yr = F.col("r_icpt") + F.col("r_slope") * x
    zero = F.lit(0.0)

    def orders_at(y):
        return F.round(F.greatest(zero, y), 0).cast("int")

    def revenue_at(y):
        return F.round(F.greatest(zero, y), 2)

    return steps.select(
        F.date_add(F.lit(today), F.col("k")).alias("forecast_date"),
        orders_at(yo).alias("projected_orders"),
        revenue_at(yr).alias("projected_revenue"),
        orders_at(yo - F.lit(band) * F.col("o_sd")).alias("projected_orders_lower"),
        orders_at(yo + F.lit(band) * F.col("o_sd")).alias("projected_orders_upper"),
        revenue_at(yr - F.lit(band) * F.col("r_sd")).alias("projected_revenue_lower"),
        revenue_at(yr + F.lit(band) * F.col("r_sd")).alias("projected_revenue_upper"),
    )


def actual_vs_forecast(wh: Warehouse, as_of: dt.datetime = AS_OF, actual_days: int = 30) -> DataFrame:
    since = as_of.date() - dt.timedelta(days=actual_days)
    actual = daily_actuals(wh).where(F.col("day") >= F.lit(since)).select(
        F.col("day").alias("metric_date"), F.lit("actual").alias("series_type"),
        F.col("orders").cast("bigint").alias("orders_count"), F.col("revenue").alias("revenue_amount"))
    fc = forecast_30d(wh, as_of).select(
        F.col("forecast_date").alias("metric_date"), F.lit("forecast").alias("series_type"),
        F.col("projected_orders").cast("bigint").alias("orders_count"),
        F.col("projected_revenue").alias("revenue_amount"))
    return actual.unionByName(fc)


def forecast_summary(wh: Warehouse, as_of: dt.datetime = AS_OF, actual_days: int = 30) -> DataFrame:
    since = as_of.date() - dt.timedelta(days=actual_days)
    base = daily_actuals(wh).where(F.col("day") >= F.lit(since)).agg(
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("baseline_revenue_30d"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("baseline_orders_30d"))
    fc = forecast_30d(wh, as_of).agg(
        F.sum("projected_revenue").alias("forecast_revenue_30d"),
        F.sum("projected_orders").cast("bigint").alias("forecast_orders_30d"))

    def delta(f, b):
        return F.when(F.col(b) != 0, F.round((F.col(f) - F.col(b)) / F.col(b) * 100, 2).cast("double"))

    # Both sides are single global aggregates: a one-row by one-row join.
    return base.crossJoin(fc).select(
        F.lit(as_of.date()).alias("as_of_date"),
        "baseline_revenue_30d", "forecast_revenue_30d", "baseline_orders_30d", "forecast_orders_30d",
        delta("forecast_revenue_30d", "baseline_revenue_30d").alias("revenue_delta_pct_vs_last_30d"),
        delta("forecast_orders_30d", "baseline_orders_30d").alias("orders_delta_pct_vs_last_30d"),
        F.round(F.col("forecast_revenue_30d") / 30, 2).alias("avg_daily_forecast_revenue"),
        F.round(F.col("forecast_orders_30d") / 30, 2).cast("double").alias("avg_daily_forecast_orders"),
    )


def revenue_orders_forecast_30d_job(spark: SparkSession, root: str) -> DataFrame:
    """Thirty-day forecast of daily orders and revenue from the warehouse under ``root``."""
    return forecast_30d(warehouse(spark, root))


def revenue_orders_actual_vs_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    """Last 31 days of actuals followed by the 30 forecast days."""
    return actual_vs_forecast(warehouse(spark, root))


def revenue_orders_forecast_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """One-row comparison of the forecast with the last 31 actual days."""
    return forecast_summary(warehouse(spark, root))
