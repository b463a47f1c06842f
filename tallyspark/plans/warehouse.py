"""The star schema after loading every complete, non-halted batch.

Batch-by-batch loading is expressed set-wise: the contract gate runs over all
lines at once, the batch verdicts pick the loaded batches, the type-2 histories
follow from each key's appearances in batch order, and the fact keeps the first
copy of each sale and links it to the versions open after its batch.

``batch_order`` lets a caller apply batches in another order than their stamp
(the streaming loader applies them in the order they became ready).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.bands import age_group, stock_status
from tallyspark.functions.text import md5_pipe
from tallyspark.operators import contract, facts, scd2
from tallyspark.session import AS_OF, written
from tallyspark.sources.feeds import all_feed_lines

CUSTOMER_ATTRS = ["first_name", "last_name", "email", "phone", "address", "city", "state", "country", "zip_code",
                  "date_of_birth", "registration_date"]
PRODUCT_ATTRS = ["product_name", "category", "sub_category", "brand", "unit_price", "cost_price", "supplier",
                 "stock_quantity"]
FACT_SCHEMA = ("sale_id string, batch_ts string, customer_id string, customer_version int, product_id string, product_version int, "
               "sale_date timestamp_ntz, date_key int, quantity int, unit_price decimal(12,2), total_amount decimal(12,2), "
               "discount_percent decimal(5,2), discount_amount decimal(12,2), net_amount decimal(12,2), payment_method string, "
               "store_location string")
FACT_COLUMNS = [column.split()[0] for column in FACT_SCHEMA.split(", ")]
CUSTOMER_HISTORY_COLUMNS = ["customer_id", "version", "effective_date", "expiration_date", "is_current", "row_hash",
                            "first_name", "last_name", "full_name", "email", "phone", "address", "city", "state",
                            "country", "zip_code", "date_of_birth", "registration_date", "age_group"]
PRODUCT_HISTORY_COLUMNS = ["product_id", "version", "effective_date", "expiration_date", "is_current", "row_hash",
                           "product_name", "category", "sub_category", "brand", "unit_price", "cost_price",
                           "supplier", "stock_quantity", "profit_margin", "stock_status"]


@dataclass
class Warehouse:
    gated: dict[str, DataFrame]
    decision: DataFrame
    loaded: DataFrame
    customer_history: DataFrame
    product_history: DataFrame
    fact_sales: DataFrame


def customer_hash() -> Column:
    """Supplied change hash, else the digest of the fields whose change opens a new version."""
    return F.coalesce("row_hash", md5_pipe("customer_id", "first_name", "last_name", "email", "phone", "city", "state", "country"))


def product_hash() -> Column:
    return F.coalesce("row_hash", md5_pipe("product_id", "product_name", "category", "brand", "unit_price", "cost_price"))


def customer_appearances(valid_lines: DataFrame) -> DataFrame:
    return valid_lines.select("customer_id", "batch_ts", "batch_order", customer_hash().alias("row_hash"), *CUSTOMER_ATTRS)


def product_appearances(valid_lines: DataFrame) -> DataFrame:
    return valid_lines.select("product_id", "batch_ts", "batch_order", product_hash().alias("row_hash"), *PRODUCT_ATTRS)


def customer_history_derived(h: DataFrame) -> DataFrame:
    """Derived customer attributes of each version: full name and age group at the version's start."""
    return h.withColumn("full_name", F.concat_ws(" ", "first_name", "last_name")).withColumn(
        "age_group", age_group("date_of_birth", "effective_date"))


def product_history_derived(h: DataFrame) -> DataFrame:
    """Derived product attributes of each version: margin percent and stock status."""
    margin = F.when(
        F.col("unit_price") > 0,
        F.round((F.col("unit_price") - F.col("cost_price")) * 100 / F.col("unit_price"), 2),
    ).otherwise(F.lit(0))
    return h.withColumn("profit_margin", margin.cast("decimal(5,2)")).withColumn(
        "stock_status", stock_status("stock_quantity"))


def customer_history(appearances: DataFrame) -> DataFrame:
    return customer_history_derived(scd2.history(appearances, "customer_id", "batch_order"))


def product_history(appearances: DataFrame) -> DataFrame:
    return product_history_derived(scd2.history(appearances, "product_id", "batch_order"))


def link(fact: DataFrame, versions: DataFrame, key: str, version_col: str) -> DataFrame:
    """Replace ``key`` with the id of the version open after the fact row's batch, plus its version number.

    ``sold_<key>`` keeps the row's own id, also where there is no version to link.
    """
    at = scd2.version_at(fact, versions.select(key, "batch_order", "version"), key, "batch_order")
    return (
        at.withColumn(f"sold_{key}", F.col(key))
        .withColumn(key, F.when(F.col("version").isNotNull(), F.col(key)))
        .withColumnRenamed("version", version_col)
    )


def first_sales(valid_sales: DataFrame, cut: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """First loaded copy per sale_id (by batch order, then line)."""
    cols = ["sale_id", "batch_ts", "batch_order", "source_file", "line_no", "customer_id", "product_id",
            "sale_date", "quantity", "unit_price", "total_amount", "discount_percent", "payment_method",
            "store_location", "row_hash"]
    return facts.first_copies(valid_sales.select(*cols), "sale_id", ["batch_order", "line_no"], cut)


def linked_sales(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Fact rows of ``sales``: linked to the open dimension versions, with their measures."""
    linked = link(sales, customers, "customer_id", "customer_version")
    return facts.measures(link(linked, products, "product_id", "product_version"))


def together(*stages: Callable[[], object]) -> list:
    """Run independent stages as concurrent Spark jobs (the scheduler interleaves their tasks)."""
    with ThreadPoolExecutor(len(stages)) as pool:
        return [f.result() for f in [pool.submit(stage) for stage in stages]]


class GatedWarehouse(Warehouse):
    """A warehouse whose histories and fact are derived from gated lines when they are first asked for."""

    def __init__(self, gated: dict[str, DataFrame], decision: DataFrame, loaded: DataFrame,
                 cut: Callable[[DataFrame], DataFrame]):
        self.gated, self.decision, self.loaded, self._cut = gated, decision, loaded, cut

    def _valid(self, entity: str) -> DataFrame:
        return self.gated[entity].where("is_valid").join(self.loaded, "batch_ts")

    @cached_property
    def customer_history(self) -> DataFrame:
        return self._cut(customer_history(customer_appearances(self._valid("customers"))))

    @cached_property
    def product_history(self) -> DataFrame:
        return self._cut(product_history(product_appearances(self._valid("products"))))

    @cached_property
    def fact_sales(self) -> DataFrame:
        customers, products = together(lambda: self.customer_history, lambda: self.product_history)
        return self._cut(linked_sales(first_sales(self._valid("sales"), self._cut), customers, products))


def build(feeds: dict[str, DataFrame], as_of: dt.datetime = AS_OF, batch_order: DataFrame | None = None,
          cut: Callable[[DataFrame], DataFrame] | None = None) -> Warehouse:
    """Gate every line; the loaded star schema follows from the lines that passed.

    ``cut`` is applied at each stage boundary. By default each stage is written once
    to the shared scratch folder and read back, so later stages neither recompute
    the gates nor carry their lineage; ``lambda df: df`` keeps one lazy plan.
    """
    if cut is None:
        cut = written(feeds["sales"].sparkSession)
    c, p = together(lambda: cut(contract.customers(feeds["customers"], as_of, cut=cut)),
                     lambda: cut(contract.products(feeds["products"], cut=cut)))
    s = cut(contract.sales(feeds["sales"], c.select("batch_ts", "customer_id"), p.select("batch_ts", "product_id"),
                           as_of, cut=cut))
    gated = {"customers": c, "products": p, "sales": s}
    decision = cut(contract.gate_decision(gated, gated))
    loaded = contract.loaded_batches(decision)
    if batch_order is None:
        loaded = loaded.withColumn("batch_order", F.col("batch_ts"))
    else:
        loaded = loaded.join(batch_order.select("batch_ts", "batch_order"), "batch_ts")
    return GatedWarehouse(gated, decision, loaded, cut)


def dim_date(spark: SparkSession, start, end) -> DataFrame:
    """Calendar from ``start`` to ``end`` (dates): one row per day with calendar parts and fiscal periods.

    ``date_key`` is yyyyMMdd; ``week`` is the ISO week; ``day_of_week`` has Sunday = 0; the fiscal year
    starts in July and is named for the year it ends in. Holidays are not marked.
    """
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("full_date"))
    d = F.col("full_date")
    fiscal_month = (F.month(d) + 5) % 12 + 1
    return days.select(
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_key"), d,
        F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"), F.weekofyear(d).alias("week"),
        F.dayofmonth(d).alias("day_of_month"), (F.dayofweek(d) - 1).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"), F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        F.lit(False).alias("is_holiday"),
        (F.year(d) + F.when(F.month(d) >= 7, 1).otherwise(0)).alias("fiscal_year"),
        ((fiscal_month - 1) / 3 + 1).cast("int").alias("fiscal_quarter"),
    )


def widened_calendar(spark: SparkSession, days: DataFrame, previous: DataFrame | None = None, first_year: int = 2020,
                     last_year: int = 2030) -> DataFrame:
    """The calendar over the default years, the days from ``first`` to ``last`` in ``days``, and those it had before."""
    spans = days.select("first", "last")
    if previous is not None:
        spans = spans.unionByName(previous.agg(F.min("full_date").alias("first"), F.max("full_date").alias("last")))
    span = spans.agg(F.min("first").alias("first"), F.max("last").alias("last")).first()
    default = dt.date(first_year, 1, 1), dt.date(last_year, 12, 31)
    return dim_date(spark, min(default[0], span["first"] or default[0]), max(default[1], span["last"] or default[1]))


def calendar_for(wh: Warehouse) -> DataFrame:
    """The calendar that covers every sale date of the fact."""
    days = wh.fact_sales.agg(F.min(F.to_date("sale_date")).alias("first"), F.max(F.to_date("sale_date")).alias("last"))
    return widened_calendar(wh.fact_sales.sparkSession, days)


def dim_date_job(spark: SparkSession, root: str) -> DataFrame:
    """Calendar dimension covering 2020-2030 and every sale date loaded from the feeds under ``root``."""
    return calendar_for(warehouse(spark, root))


_MEMO: dict[tuple, Warehouse] = {}


def _session_key(spark: SparkSession, root: str) -> tuple:
    return (spark.sparkContext.applicationId, id(spark), root.rstrip("/"))


def warehouse(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> Warehouse:
    """The warehouse built from the feeds under ``root``, materialised once per session."""
    key = _session_key(spark, root) + (as_of,)
    if key not in _MEMO:
        feeds = all_feed_lines(spark, root)
        _MEMO[key] = build(feeds, as_of)
    return _MEMO[key]
