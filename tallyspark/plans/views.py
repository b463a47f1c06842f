"""Analytic models over the star schema.

Each model is a function of a :class:`~tallyspark.plans.warehouse.Warehouse`
returning a DataFrame. Sales measures are pre-aggregated at the grain of the
dimension key before a dimension is joined, so joins see one row per key and
a hot customer or product is reduced map-side. The fact holds one row per
``sale_id``, so order counts are plain counts of ``sale_id``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.bands import discount_band, stock_risk_band, value_segment
from tallyspark.functions.dates import day_name, month_name
from tallyspark.plans.warehouse import Warehouse, warehouse
from tallyspark.session import AS_OF


def money(c: Column) -> Column:
    return c.cast("decimal(20,2)")


def msum(name: str) -> Column:
    return money(F.sum(name))


def pct(numer: Column, denom: Column, scale: int = 2, type_: str = "decimal(10,2)") -> Column:
    """round(100 x numer / denom) half up, multiplying before dividing so the quotient keeps its places."""
    return F.round(numer * F.lit(100) / denom, scale).try_cast(type_)


def mean_double(name: str) -> Column:
    """Unrounded mean of a decimal column as a double (no intermediate rounding)."""
    return F.sum(name).cast("double") / F.count(name).cast("double")


def orders() -> Column:
    return F.count("sale_id")


def customer_keys() -> Column:
    """Distinct non-NULL (customer_id, customer_version) pairs."""
    return F.count_distinct("customer_id", "customer_version")


def _fact(wh: Warehouse) -> DataFrame:
    return wh.fact_sales.withColumn("sale_day", F.to_date("sale_date"))


def _linked_products(wh: Warehouse) -> DataFrame:
    """Fact rows with category and cost of their linked product version ('Unknown' when NULL or unlinked)."""
    ph = wh.product_history.select(
        "product_id", F.col("version").alias("product_version"), "category", "cost_price")
    return (
        _fact(wh).join(ph, ["product_id", "product_version"], "left")
        .withColumn("category", F.coalesce("category", F.lit("Unknown")))
        .withColumn("line_cost", F.coalesce(F.col("quantity") * F.col("cost_price"), F.lit(0)))
    )


def daily_sales_summary(wh: Warehouse) -> DataFrame:
    f = _fact(wh)
    daily = f.groupBy("sale_day").agg(
        orders().alias("total_orders"),
        customer_keys().alias("unique_customers"),
        F.sum("quantity").cast("bigint").alias("total_units_sold"),
        msum("total_amount").alias("gross_sales"),
        msum("discount_amount").alias("total_discounts"),
        msum("net_amount").alias("net_sales"),
        mean_double("net_amount").alias("avg_order_value"),
    )
    d = F.col("sale_day")
    return daily.select(
        d.alias("full_date"), F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        month_name(d).alias("month_name"), day_name(d).alias("day_name"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        "total_orders", "unique_customers", "total_units_sold", "gross_sales", "total_discounts", "net_sales",
        "avg_order_value",
    )


def sales_by_category(wh: Warehouse) -> DataFrame:
    current = wh.product_history.where("is_current").select(
        "product_id", F.col("version").alias("product_version"), "category", "sub_category", "cost_price")
    f = _fact(wh).join(current, ["product_id", "product_version"], "inner")
    g = f.groupBy("category", "sub_category", F.year("sale_day").alias("year"), F.month("sale_day").alias("month"))
    out = g.agg(
        orders().alias("total_orders"),
        F.sum("quantity").cast("bigint").alias("total_units_sold"),
        msum("net_amount").alias("net_sales"),
        mean_double("net_amount").alias("avg_order_value"),
        money(F.sum(F.col("quantity") * F.col("cost_price"))).alias("total_cost"),
    )
    return out.select(
        "category", "sub_category", "year", "month",
        month_name(F.make_date("year", "month", F.lit(1))).alias("month_name"),
        "total_orders", "total_units_sold", "net_sales", "avg_order_value", "total_cost",
        money(F.col("net_sales") - F.col("total_cost")).alias("gross_profit"),
    )


def _per_customer_version(wh: Warehouse) -> DataFrame:
    return (
        _fact(wh).where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "customer_version")
        .agg(orders().alias("orders"), F.sum("net_amount").alias("net"), F.count("net_amount").alias("n_net"),
             F.min("sale_day").alias("first_day"), F.max("sale_day").alias("last_day"))
    )


def customer_segments(wh: Warehouse) -> DataFrame:
    current = wh.customer_history.where("is_current").select(
        "customer_id", F.col("version").alias("customer_version"), "full_name", "city", "state", "country",
        "age_group")
    agg = _per_customer_version(wh).join(current, ["customer_id", "customer_version"], "inner")
    return agg.select(
        "customer_id", "full_name", "city", "state", "country", "age_group",
        F.col("orders").alias("total_orders"),
        money(F.col("net")).alias("total_spent"),
        (F.col("net").cast("double") / F.col("n_net").cast("double")).alias("avg_order_value"),
        F.col("first_day").alias("first_purchase_date"),
        F.col("last_day").alias("last_purchase_date"),
        value_segment(F.col("net")).alias("customer_segment"),
    )


def top_products(wh: Warehouse) -> DataFrame:
    current = wh.product_history.where("is_current").select(
        "product_id", F.col("version").alias("product_version"), "product_name", "category", "brand", "cost_price",
        "profit_margin", "stock_quantity", "stock_status")
    per = _fact(wh).where(F.col("product_id").isNotNull()).groupBy("product_id", "product_version").agg(
        orders().alias("times_ordered"),
        F.sum("quantity").cast("bigint").alias("total_units_sold"),
        msum("net_amount").alias("total_revenue"),
        mean_double("unit_price").alias("avg_selling_price"),
    )
    return per.join(current, ["product_id", "product_version"], "inner").select(
        "product_id", "product_name", "category", "brand", "times_ordered", "total_units_sold", "total_revenue",
        "avg_selling_price", "cost_price", "profit_margin", "stock_quantity", "stock_status",
    )


def monthly_trends(wh: Warehouse) -> DataFrame:
    f = _fact(wh)
    m = f.groupBy(F.year("sale_day").alias("year"), F.month("sale_day").alias("month")).agg(
        orders().alias("total_orders"),
        customer_keys().alias("unique_customers"),
        msum("net_amount").alias("net_sales"),
        F.sum("quantity").cast("bigint").alias("units_sold"),
        mean_double("net_amount").alias("avg_order_value"),
    )
    # An unpartitioned window over one row per month: bounded by the number of months.
    prev = F.lag("net_sales").over(Window.orderBy("year", "month"))
    m = m.withColumn("prev_month_sales", prev)
    growth = F.when(
        F.col("prev_month_sales") > 0,
        F.round((F.col("net_sales") - F.col("prev_month_sales")) * 100 / F.col("prev_month_sales"), 2),
    ).try_cast("decimal(10,2)")
    return m.select(
        "year", "month", month_name(F.make_date("year", "month", F.lit(1))).alias("month_name"),
        "total_orders", "unique_customers", "net_sales", "units_sold", "avg_order_value", "prev_month_sales",
        growth.alias("mom_growth_pct"),
    )


def executive_kpis(wh: Warehouse, as_of: dt.datetime = AS_OF) -> DataFrame:
    today = F.lit(as_of.date())
    f = _fact(wh)

    def since(unit: str) -> Column:
        return F.coalesce(money(F.sum(F.when(F.col("sale_day") >= F.trunc(today, unit), F.col("net_amount")))),
                          F.lit(0).cast("decimal(20,2)"))

    k = f.agg(
        orders().alias("lifetime_orders"),
        customer_keys().alias("lifetime_customers"),
        F.coalesce(msum("net_amount"), F.lit(0).cast("decimal(20,2)")).alias("lifetime_revenue"),
        since("month").alias("revenue_mtd"),
        since("quarter").alias("revenue_qtd"),
        since("year").alias("revenue_ytd"),
    )
    aov = F.when(F.col("lifetime_orders") > 0,
                 F.round(F.col("lifetime_revenue") / F.col("lifetime_orders"), 2)).otherwise(F.lit(0))
    return k.select(
        today.alias("as_of_date"), "lifetime_orders", "lifetime_customers", "lifetime_revenue",
        money(aov).alias("lifetime_aov"), "revenue_mtd", "revenue_qtd", "revenue_ytd",
    )


def revenue_profit_trends(wh: Warehouse) -> DataFrame:
    f = _linked_products(wh).withColumn("period_month", F.trunc("sale_day", "month"))
    g = f.groupBy("period_month", "category").agg(
        orders().alias("total_orders"),
        customer_keys().alias("unique_customers"),
        F.sum("quantity").cast("bigint").alias("total_units"),
        msum("net_amount").alias("net_revenue"),
        money(F.sum("line_cost")).alias("cogs"),
    )
    gp = money(F.col("net_revenue") - F.col("cogs"))
    return g.select(
        "period_month", F.year("period_month").alias("year"), F.month("period_month").alias("month"),
        F.date_format("period_month", "MMM").alias("month_short"), "category", "total_orders", "unique_customers",
        "total_units", "net_revenue", "cogs", gp.alias("gross_profit"),
        F.when(F.col("net_revenue") == 0, F.lit(0).cast("decimal(10,2)"))
        .otherwise(pct(gp, F.col("net_revenue"))).alias("gross_margin_pct"),
    )


GRAINS = ["day", "week", "month", "quarter", "year"]


def revenue_sales_time_grains(wh: Warehouse) -> DataFrame:
    """Aggregate by (day, category) once, then roll the daily rows up to the five grains.

    Order counts add up across days only because ``sale_id`` is unique in the fact.
    """
    daily = _linked_products(wh).groupBy("sale_day", "category").agg(
        orders().alias("total_sales"),
        F.sum("quantity").cast("bigint").alias("total_units_sold"),
        F.sum("net_amount").alias("net"),
        F.sum("line_cost").alias("cost"),
    )
    d = F.col("sale_day")
    grains = F.array(
        F.struct(F.lit("day").alias("g"), d.alias("p")),
        F.struct(F.lit("week").alias("g"), F.date_trunc("week", d).cast("date").alias("p")),
        F.struct(F.lit("month").alias("g"), F.trunc(d, "month").alias("p")),
        F.struct(F.lit("quarter").alias("g"), F.trunc(d, "quarter").alias("p")),
        F.struct(F.lit("year").alias("g"), F.trunc(d, "year").alias("p")),
    )
    exploded = daily.select("*", F.inline(grains))
    rolled = exploded.groupBy(F.col("g").alias("time_grain"), F.col("p").alias("period_start"), "category").agg(
        F.sum("total_sales").cast("bigint").alias("total_sales"),
        F.sum("total_units_sold").cast("bigint").alias("total_units_sold"),
        money(F.sum("net")).alias("net_revenue"),
        F.sum("cost").alias("cost"),
    )
    p = F.col("period_start")
    label = (
        F.when(F.col("time_grain") == "day", F.date_format(p, "yyyy-MM-dd"))
        .when(F.col("time_grain") == "week",
              F.concat(F.extract(F.lit("YEAROFWEEK"), p).cast("string"), F.lit("-W"),
                       F.lpad(F.weekofyear(p).cast("string"), 2, "0")))
        .when(F.col("time_grain") == "month", F.date_format(p, "yyyy-MM"))
        .when(F.col("time_grain") == "quarter", F.concat(F.year(p).cast("string"), F.lit("-Q"),
                                                          F.quarter(p).cast("string")))
        .otherwise(F.year(p).cast("string"))
    )
    gp = money(F.col("net_revenue") - F.col("cost"))
    return rolled.select(
        "time_grain", "period_start", label.alias("period_label"), "category", "total_sales", "total_units_sold",
        "net_revenue", gp.alias("gross_profit"),
        F.when(F.col("net_revenue") == 0, F.lit(0).cast("decimal(10,2)"))
        .otherwise(pct(gp, F.col("net_revenue"))).alias("gross_margin_pct"),
    )


def customer_ltv(wh: Warehouse, as_of: dt.datetime = AS_OF) -> DataFrame:
    current = wh.customer_history.where("is_current").select(
        "customer_id", "full_name", "city", "state", "country", "age_group")
    per = _per_customer_version(wh).groupBy("customer_id").agg(
        F.sum("orders").alias("orders"), F.sum("net").alias("net"),
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
    j = current.join(per, "customer_id", "left")
    total = F.coalesce(F.col("orders"), F.lit(0)).cast("bigint")
    ltv = F.coalesce(money(F.col("net")), F.lit(0).cast("decimal(20,2)"))
    return j.select(
        "customer_id", "full_name", "city", "state", "country", "age_group",
        total.alias("total_orders"),
        ltv.alias("lifetime_value"),
        money(F.when(total > 0, F.round(ltv / total, 2)).otherwise(F.lit(0))).alias("avg_order_value"),
        F.col("first_day").alias("first_order_date"),
        F.col("last_day").alias("last_order_date"),
        F.datediff(F.lit(as_of.date()), F.col("last_day")).alias("recency_days"),
        value_segment(ltv).alias("value_segment"),
    )


def customer_retention_cohorts(wh: Warehouse) -> DataFrame:
    active = (
        _fact(wh).where(F.col("customer_id").isNotNull())
        .select("customer_id", F.trunc("sale_day", "month").alias("activity_month")).distinct()
    )
    cohorts = active.groupBy("customer_id").agg(F.min("activity_month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_customers"))
    cells = active.join(cohorts, "customer_id").groupBy("cohort_month", "activity_month").agg(
        F.count(F.lit(1)).alias("active_customers"))
    j = cells.join(sizes, "cohort_month")
    age = (F.year("activity_month") - F.year("cohort_month")) * 12 + F.month("activity_month") - F.month(
        "cohort_month")
    return j.select(
        "cohort_month", "activity_month", "cohort_customers", "active_customers",
        pct(F.col("active_customers"), F.col("cohort_customers"), 2, "decimal(6,2)").alias("retention_pct"),
        age.cast("int").alias("cohort_age_months"),
    )


def product_performance(wh: Warehouse) -> DataFrame:
    current = wh.product_history.where("is_current").select(
        "product_id", "product_name", "category", "sub_category", "brand", "stock_quantity", "stock_status")
    ph = wh.product_history.select("product_id", F.col("version").alias("product_version"), "cost_price")
    per_version = _fact(wh).where(F.col("product_id").isNotNull()).groupBy("product_id", "product_version").agg(
        orders().alias("orders"), F.sum("quantity").alias("units"), F.sum("net_amount").alias("net"),
        F.sum("unit_price").alias("price_sum"), F.count("unit_price").alias("price_n"))
    per = per_version.join(ph, ["product_id", "product_version"], "left").groupBy("product_id").agg(
        F.sum("orders").alias("orders"), F.sum("units").alias("units"), F.sum("net").alias("net"),
        F.sum("price_sum").alias("price_sum"), F.sum("price_n").alias("price_n"),
        F.sum(F.col("units") * F.col("cost_price")).alias("cogs"))
    j = current.join(per, "product_id", "left")
    zero = F.lit(0).cast("decimal(20,2)")
    net = F.coalesce(money(F.col("net")), zero)
    cogs = F.coalesce(money(F.col("cogs")), zero)
    avg_price = F.when(F.col("price_n") > 0, F.round(F.col("price_sum") / F.col("price_n"), 2))
    return j.select(
        "product_id", "product_name", "category", "sub_category", "brand",
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units_sold"),
        net.alias("net_revenue"),
        F.coalesce(money(avg_price), zero).alias("avg_selling_price"),
        cogs.alias("cogs"),
        money(net - cogs).alias("gross_profit"),
        "stock_quantity", "stock_status",
    )


def inventory_health(wh: Warehouse) -> DataFrame:
    cur = wh.product_history.where("is_current")
    return cur.select(
        "product_id", "product_name", "category", "brand", "stock_quantity", "unit_price", "cost_price",
        money(F.round(F.col("stock_quantity") * F.col("cost_price"), 2)).alias("inventory_cost_value"),
        money(F.round(F.col("stock_quantity") * F.col("unit_price"), 2)).alias("inventory_sales_value"),
        stock_risk_band("stock_quantity").alias("stock_risk_band"),
    )


def discount_effectiveness(wh: Warehouse) -> DataFrame:
    f = _fact(wh)
    g = f.groupBy(F.trunc("sale_day", "month").alias("period_month"),
                  discount_band("discount_percent").alias("discount_band")).agg(
        orders().alias("total_orders"), msum("net_amount").alias("net_revenue"),
        msum("discount_amount").alias("discount_amount"))
    return g.select(
        "period_month", "discount_band", "total_orders", "net_revenue", "discount_amount",
        money(F.round(F.col("net_revenue") / F.col("total_orders"), 2)).alias("avg_order_value"),
    )


def payment_mix(wh: Warehouse) -> DataFrame:
    f = _fact(wh)
    return f.groupBy(F.trunc("sale_day", "month").alias("period_month"), "payment_method").agg(
        orders().alias("total_orders"), msum("net_amount").alias("net_revenue"))


def geo_performance(wh: Warehouse) -> DataFrame:
    ch = wh.customer_history.select("customer_id", F.col("version").alias("customer_version"), "state", "city")
    per = _per_customer_version(wh).join(ch, ["customer_id", "customer_version"], "inner")
    g = per.groupBy("state", "city").agg(
        F.sum("orders").cast("bigint").alias("total_orders"),
        F.count(F.lit(1)).alias("active_customers"),
        msum("net").alias("net_revenue"),
        F.count_if(F.col("orders") > 1).alias("repeaters"),
    )
    return g.select(
        "state", "city", "total_orders", "active_customers", "net_revenue",
        money(F.round(F.col("net_revenue") / F.col("total_orders"), 2)).alias("avg_order_value"),
        pct(F.col("repeaters"), F.col("active_customers"), 2, "decimal(6,2)").alias("repeat_customer_rate_pct"),
    )


def approx_monthly_customers(wh: Warehouse, rsd: float = 0.01) -> DataFrame:
    """Distinct buying customers per month estimated with HyperLogLog++ (relative error ``rsd``)."""
    f = _fact(wh)
    return f.groupBy(F.year("sale_day").alias("year"), F.month("sale_day").alias("month")).agg(
        orders().alias("total_orders"),
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("approx_customers"),
    )


def _job(view, **kw):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return view(warehouse(spark, root), **kw)

    run.__name__ = f"{view.__name__}_job"
    run.__doc__ = f"{view.__name__} over the warehouse built from the feeds under ``root``."
    return run


daily_sales_summary_job = _job(daily_sales_summary)
sales_by_category_job = _job(sales_by_category)
customer_segments_job = _job(customer_segments)
top_products_job = _job(top_products)
monthly_trends_job = _job(monthly_trends)
executive_kpis_job = _job(executive_kpis)
revenue_profit_trends_job = _job(revenue_profit_trends)
revenue_sales_time_grains_job = _job(revenue_sales_time_grains)
customer_ltv_job = _job(customer_ltv)
customer_retention_cohorts_job = _job(customer_retention_cohorts)
product_performance_job = _job(product_performance)
inventory_health_job = _job(inventory_health)
discount_effectiveness_job = _job(discount_effectiveness)
payment_mix_job = _job(payment_mix)
geo_performance_job = _job(geo_performance)
approx_monthly_customers_job = _job(approx_monthly_customers)


MODELS = {
    "daily_sales_summary": daily_sales_summary, "sales_by_category": sales_by_category,
    "customer_segments": customer_segments, "top_products": top_products, "monthly_trends": monthly_trends,
    "executive_kpis": executive_kpis, "revenue_profit_trends": revenue_profit_trends,
    "revenue_sales_time_grains": revenue_sales_time_grains, "customer_ltv": customer_ltv,
    "customer_retention_cohorts": customer_retention_cohorts, "product_performance": product_performance,
    "inventory_health": inventory_health, "discount_effectiveness": discount_effectiveness,
    "payment_mix": payment_mix, "geo_performance": geo_performance,
}


def register_views(wh: Warehouse) -> list[str]:
    """Publish the warehouse tables and every model as temporary views for SQL users (idempotent)."""
    wh.fact_sales.createOrReplaceTempView("fact_sales")
    wh.customer_history.createOrReplaceTempView("customer_history")
    wh.product_history.createOrReplaceTempView("product_history")
    for name, model in MODELS.items():
        model(wh).createOrReplaceTempView(name)
    return ["fact_sales", "customer_history", "product_history", *MODELS]
