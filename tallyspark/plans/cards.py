"""Dashboard cards: filtered, re-aggregated and ordered reads of the analytic models.

Every filter is optional; a list filter takes a value or a list. Date filters are
inclusive and apply to the period start. Top-k cards break ties on the grain's
key so their rows are stable.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.plans import forecast, views
from tallyspark.plans.warehouse import Warehouse, warehouse


def _in(c: str, values) -> Column | None:
    if values is None:
        return None
    if isinstance(values, str) or not isinstance(values, Iterable):
        values = [values]
    return F.col(c).isin(list(values))


def _filter(df: DataFrame, *conds: Column | None) -> DataFrame:
    for cond in conds:
        if cond is not None:
            df = df.where(cond)
    return df


def _dates(c: str, date_from: dt.date | None, date_to: dt.date | None) -> list[Column | None]:
    return [F.col(c) >= F.lit(date_from) if date_from else None, F.col(c) <= F.lit(date_to) if date_to else None]


def revenue_margin_trend(wh: Warehouse, date_from=None, date_to=None, category=None) -> DataFrame:
    rows = _filter(views.revenue_profit_trends(wh), *_dates("period_month", date_from, date_to),
                   _in("category", category))
    return rows.groupBy("period_month").agg(
        views.msum("net_revenue").alias("net_revenue"), views.msum("gross_profit").alias("gross_profit"),
        F.avg(F.col("gross_margin_pct").cast("double")).alias("gross_margin_pct"),
    ).orderBy("period_month")


def revenue_by_state(wh: Warehouse, state=None) -> DataFrame:
    rows = _filter(views.geo_performance(wh), _in("state", state))
    return rows.groupBy("state").agg(
        views.msum("net_revenue").alias("net_revenue"), F.sum("total_orders").cast("bigint").alias("total_orders"),
        F.avg(F.col("repeat_customer_rate_pct").cast("double")).alias("repeat_customer_rate_pct"),
    ).orderBy(F.col("net_revenue").desc(), F.col("state").asc_nulls_first())


def _grain_rows(wh: Warehouse, date_from, date_to, time_grain, category) -> DataFrame:
    return _filter(views.revenue_sales_time_grains(wh), *_dates("period_start", date_from, date_to),
                   F.col("time_grain") == time_grain if time_grain else None,
                   F.col("category") == category if category is not None else None)


def _scalar(wh: Warehouse, measure: str, out: str, type_: str, date_from=None, date_to=None,
            time_grain: str = "month", category=None) -> DataFrame:
    rows = _grain_rows(wh, date_from, date_to, time_grain, category)
    return rows.agg(F.coalesce(F.sum(measure), F.lit(0)).cast(type_).alias(out))


def revenue_kpi(wh: Warehouse, **filters) -> DataFrame:
    return _scalar(wh, "net_revenue", "total_revenue", "decimal(20,2)", **filters)


def sales_kpi(wh: Warehouse, **filters) -> DataFrame:
    return _scalar(wh, "total_sales", "total_sales", "bigint", **filters)


def units_kpi(wh: Warehouse, **filters) -> DataFrame:
    return _scalar(wh, "total_units_sold", "total_units_sold", "bigint", **filters)


def gross_profit_kpi(wh: Warehouse, **filters) -> DataFrame:
    return _scalar(wh, "gross_profit", "total_gross_profit", "decimal(20,2)", **filters)


def _grain_measures() -> list[Column]:
    return [
        F.sum("total_sales").cast("bigint").alias("total_sales"),
        F.sum("total_units_sold").cast("bigint").alias("total_units_sold"),
        views.msum("net_revenue").alias("net_revenue"),
        views.msum("gross_profit").alias("gross_profit"),
        F.avg(F.col("gross_margin_pct").cast("double")).alias("gross_margin_pct"),
    ]


def trend_by_grain(wh: Warehouse, date_from=None, date_to=None, time_grain=None, category=None) -> DataFrame:
    rows = _grain_rows(wh, date_from, date_to, time_grain, category)
    return rows.groupBy("period_start", "time_grain").agg(*_grain_measures()).orderBy("period_start", "time_grain")


def category_by_grain(wh: Warehouse, date_from=None, date_to=None, time_grain=None, category=None) -> DataFrame:
    rows = _grain_rows(wh, date_from, date_to, time_grain, category)
    return rows.groupBy("time_grain", "category").agg(*_grain_measures()).orderBy(
        F.col("net_revenue").desc(), "time_grain", "category")


def discount_report(wh: Warehouse, date_from=None, date_to=None) -> DataFrame:
    rows = _filter(views.discount_effectiveness(wh), *_dates("period_month", date_from, date_to))
    return rows.orderBy("period_month", "discount_band")


def payment_report(wh: Warehouse, date_from=None, date_to=None, payment_method=None) -> DataFrame:
    rows = _filter(views.payment_mix(wh), *_dates("period_month", date_from, date_to),
                   _in("payment_method", payment_method))
    return rows.orderBy("period_month", F.col("net_revenue").desc(), F.col("payment_method").asc_nulls_first())


def ltv_leaderboard(wh: Warehouse, state=None, segment=None, top: int = 100) -> DataFrame:
    rows = _filter(views.customer_ltv(wh), _in("state", state), _in("value_segment", segment))
    return rows.orderBy(F.col("lifetime_value").desc(), "customer_id").limit(top).select(
        "customer_id", "full_name", "state", "value_segment", "total_orders", "lifetime_value", "avg_order_value",
        "recency_days")


def cohort_matrix(wh: Warehouse) -> DataFrame:
    return views.customer_retention_cohorts(wh).orderBy("cohort_month", "cohort_age_months")


def segment_distribution(wh: Warehouse) -> DataFrame:
    return views.customer_ltv(wh).groupBy("value_segment").agg(
        F.count(F.lit(1)).alias("customers"), views.msum("lifetime_value").alias("total_value"),
        views.mean_double("lifetime_value").alias("avg_value"),
    ).orderBy(F.col("total_value").desc(), "value_segment")


def repeat_rate_by_geo(wh: Warehouse, state=None, top: int = 100) -> DataFrame:
    rows = _filter(views.geo_performance(wh), _in("state", state))
    return rows.orderBy(F.col("repeat_customer_rate_pct").desc(), F.col("state").asc_nulls_first(),
                        F.col("city").asc_nulls_first()).limit(top).select(
        "state", "city", "total_orders", "net_revenue", "repeat_customer_rate_pct")


def product_leaderboard(wh: Warehouse, category=None, top: int = 100) -> DataFrame:
    rows = _filter(views.product_performance(wh), _in("category", category))
    return rows.orderBy(F.col("net_revenue").desc(), "product_id").limit(top).select(
        "product_id", "product_name", "category", "brand", "total_orders", "units_sold", "net_revenue",
        "gross_profit")


def inventory_risk(wh: Warehouse, category=None, top: int = 150) -> DataFrame:
    rows = _filter(views.inventory_health(wh), _in("category", category))
    return rows.orderBy(F.col("stock_quantity").asc_nulls_last(), F.col("inventory_cost_value").desc_nulls_first(),
                        "product_id").limit(top).select(
        "product_id", "product_name", "category", "stock_quantity", "stock_risk_band", "inventory_cost_value",
        "inventory_sales_value")


def category_demand(wh: Warehouse, date_from=None, date_to=None, category=None) -> DataFrame:
    rows = _filter(views.revenue_profit_trends(wh), *_dates("period_month", date_from, date_to),
                   _in("category", category))
    return rows.groupBy("period_month", "category").agg(
        F.sum("total_units").cast("bigint").alias("total_units"), views.msum("net_revenue").alias("net_revenue"),
    ).orderBy("period_month", F.col("net_revenue").desc(), "category")


def revenue_forecast(wh: Warehouse) -> DataFrame:
    return forecast.forecast_30d(wh).select(
        "forecast_date", "projected_revenue", "projected_revenue_lower", "projected_revenue_upper"
    ).orderBy("forecast_date")


def orders_forecast(wh: Warehouse) -> DataFrame:
    return forecast.forecast_30d(wh).select(
        "forecast_date", "projected_orders", "projected_orders_lower", "projected_orders_upper"
    ).orderBy("forecast_date")


def forecast_bridge(wh: Warehouse) -> DataFrame:
    return forecast.actual_vs_forecast(wh).orderBy("metric_date", "series_type")


def kpi_snapshot(wh: Warehouse) -> DataFrame:
    return views.executive_kpis(wh)


def _job(card):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return card(warehouse(spark, root))

    run.__name__ = f"{card.__name__}_job"
    run.__doc__ = f"Dashboard card {card.__name__} with no filters set, over the warehouse under ``root``."
    return run


revenue_margin_trend_job = _job(revenue_margin_trend)
revenue_by_state_job = _job(revenue_by_state)
revenue_kpi_job = _job(revenue_kpi)
sales_kpi_job = _job(sales_kpi)
units_kpi_job = _job(units_kpi)
gross_profit_kpi_job = _job(gross_profit_kpi)
trend_by_grain_job = _job(trend_by_grain)
category_by_grain_job = _job(category_by_grain)
discount_report_job = _job(discount_report)
payment_report_job = _job(payment_report)
ltv_leaderboard_job = _job(ltv_leaderboard)
cohort_matrix_job = _job(cohort_matrix)
segment_distribution_job = _job(segment_distribution)
repeat_rate_by_geo_job = _job(repeat_rate_by_geo)
product_leaderboard_job = _job(product_leaderboard)
inventory_risk_job = _job(inventory_risk)
category_demand_job = _job(category_demand)
revenue_forecast_job = _job(revenue_forecast)
orders_forecast_job = _job(orders_forecast)
forecast_bridge_job = _job(forecast_bridge)
kpi_snapshot_job = _job(kpi_snapshot)
