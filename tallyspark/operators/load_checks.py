"""Checks that follow every load: 25 over the lines a batch staged, and 23 over the warehouse as the batch left it.

Only rows that the load added are looked at. A check finds a number in them, such as how many ids are malformed. Numbers
of warehouse checks add to what earlier loads had found, so their results hold for whole tables
although old rows are not read again; uniqueness and links are looked up for new keys only.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.text import UUID_ANY_PATTERN, lit_sql
from tallyspark.operators.contract import EMAIL_PATTERN

FRESH_HOURS = 48
FILLED_PERCENT = 95


@dataclass(frozen=True)
class Check:
    """What is found in a table's new rows (an aggregate, or None if ``run`` looks it up), and what it should be."""

    table: str
    name: str
    kind: str
    found: str | None
    expected: str = "= 0"
    adds: bool = False


def _count(condition: str) -> str:
    return f"count_if({condition})"


def _not_uuid(column: str) -> str:
    return _count(f"{column} IS NOT NULL AND NOT {column} RLIKE {lit_sql(UUID_ANY_PATTERN)}")


def _staging_checks() -> list[Check]:
    out = []
    for entity, one in (("customers", "customer"), ("products", "product"), ("sales", "sale")):
        table = f"staging_{entity}"
        out += [Check(table, f"{table}_filled", "row_count", "count(*)", ">= 1"),
                Check(table, f"staged_{one}_id_present", "null_check", _count("source_id IS NULL")),
                Check(table, f"staged_{one}_id_form", "uuid_format", _not_uuid("source_id")),
                Check(table, f"staged_{one}_id_once", "uniqueness", "count(source_id) - count(DISTINCT source_id)")]
        if entity == "sales":
            for parent in ("customer", "product"):
                out += [Check(table, f"staged_sale_{parent}_form", "uuid_format", _not_uuid(f"{parent}_id")),
                        Check(table, f"staged_sale_{parent}_known", "referential_integrity", None)]
            out += [Check(table, f"staged_sale_{c}_above_0", "value_range", _count(f"{c} <= 0")) for c in ("total_amount", "quantity")]
        else:
            out.append(Check(table, f"staged_{one}_hash_filled", "completeness", "100 * count(row_hash) / count(*)",
                             f">= {FILLED_PERCENT}"))
    return out + [
        Check("staging_products", "staged_product_price_above_0", "value_range", _count("unit_price <= 0")),
        Check("staging_products", "staged_product_price_fits", "schema_compliance", _count("unit_price > 9999999999.99")),
        Check("staging_products", "staged_product_name_fits", "schema_compliance", _count("length(product_name) > 255")),
        Check("staging_customers", "staged_customer_email_fits", "schema_compliance", _count("length(email) > 255")),
        Check("staging_customers", "staged_customer_email_form", "format", _count(f"NOT email RLIKE {lit_sql(EMAIL_PATTERN)}"))]


def _warehouse_checks() -> list[Check]:
    out = []
    for table, key in (("customer_history", "customer_id"), ("product_history", "product_id"), ("fact_sales", "sale_id")):
        filled = "count(*)" if table == "fact_sales" else _count("version = 1")
        out += [Check(table, f"{table}_filled", "row_count", filled, ">= 1", adds=True),
                Check(table, f"{table}_id_present", "null_check", _count(f"{key} IS NULL"), adds=True),
                Check(table, f"{table}_id_form", "uuid_format", _not_uuid(key), adds=True)]
    looked_up = [("customer_history", "one_current", "scd2_integrity"), ("product_history", "one_current", "scd2_integrity"),
                 ("customer_history", "key_once", "uniqueness"), ("fact_sales", "id_once", "uniqueness"),
                 *[("fact_sales", f"{parent}_known", "referential_integrity") for parent in ("customer", "product", "date")]]
    out += [Check(table, f"{table}_{what}", kind, None, adds=True) for table, what, kind in looked_up]
    return out + [
        Check("fact_sales", "fact_sales_net_not_negative", "value_range", _count("net_amount < 0"), adds=True),
        Check("fact_sales", "fact_sales_discount_0_to_100", "value_range", _count("discount_percent NOT BETWEEN 0 AND 100"), adds=True),
        Check("product_history", "product_history_price_0_to_100000", "value_range", _count("unit_price NOT BETWEEN 0 AND 100000"), adds=True),
        Check("product_history", "product_history_margin_above_minus_50", "value_range", _count("is_current AND profit_margin < -50"), adds=True),
        Check("dim_date", "dim_date_a_year_or_more", "row_count", None, ">= 365"),
        Check("customer_history", "customer_history_fresh", "freshness", None, f"<= {FRESH_HOURS}"),
        Check("fact_sales", "fact_sales_fresh", "freshness", None, f"<= {FRESH_HOURS}")]


STAGING_CHECKS, WAREHOUSE_CHECKS = _staging_checks(), _warehouse_checks()


def _number(value: str) -> str:
    return f"cast({value} AS decimal(20,2))"


def _measured(rows: DataFrame, table: str) -> DataFrame:
    """What the checks of ``table`` find in the rows of each batch, in one aggregate."""
    pairs = [f"named_struct('check_name', '{c.name}', 'found', {_number(c.found)})"
             for c in (*STAGING_CHECKS, *WAREHOUSE_CHECKS) if c.table == table and c.found]
    return rows.groupBy("batch_ts").agg(F.expr(f"array({', '.join(pairs)})").alias("found")).selectExpr("batch_ts", "inline(found)")


def _counted(rows: DataFrame, name: str) -> DataFrame:
    return rows.groupBy("batch_ts").agg(F.lit(name).alias("check_name"), F.expr(_number("count(*)")).alias("found"))


def _repeated(new: DataFrame, whole: DataFrame, key: str, name: str) -> DataFrame:
    """Keys of new rows that several rows of the whole table have, at the batch of the latest new one."""
    keys = new.groupBy(key).agg(F.max("batch_ts").alias("batch_ts"))
    times = whole.select(key).join(keys.select(key), key, "left_semi").groupBy(key).count().where("count > 1")
    return _counted(keys.join(times, key, "left_semi"), name)


def _added(history: DataFrame, batches: DataFrame) -> DataFrame:
    return history.withColumn("batch_ts", F.col("opened_batch_ts")).join(batches.select("batch_ts"), "batch_ts", "left_semi")


def run(batches: DataFrame, staged: dict[str, DataFrame], fact: DataFrame, all_sale_ids: DataFrame, customers: DataFrame,
        products: DataFrame, calendar: DataFrame, loaded_at: dt.datetime, checked_at: dt.datetime,
        earlier: DataFrame | None = None) -> DataFrame:
    """One row per batch and check, with expected and actual result.

    ``batches`` (batch_ts, batch_order) were loaded together: ``staged`` are their lines by entity and ``fact`` their new
    rows; the sale ids, histories and calendar are those of the whole warehouse. ``earlier`` is the log of earlier loads.
    """
    sales, found = staged["sales"], [_measured(rows, f"staging_{entity}") for entity, rows in staged.items()]
    for entity, parent in (("customers", "customer"), ("products", "product")):
        known = staged[entity].select("batch_ts", F.col("source_id").alias(f"{parent}_id")).distinct()
        orphans = sales.where(F.col(f"{parent}_id").isNotNull()).join(known, ["batch_ts", f"{parent}_id"], "left_anti")
        found.append(_counted(orphans, f"staged_sale_{parent}_known"))
    new = {"customer": _added(customers, batches), "product": _added(products, batches)}
    found += [_measured(fact, "fact_sales"), _repeated(fact, all_sale_ids, "sale_id", "fact_sales_id_once"),
              _repeated(new["customer"], customers, "customer_key", "customer_history_key_once"),
              _counted(fact.where("date_key IS NOT NULL").join(calendar.select("date_key"), "date_key", "left_anti"), "fact_sales_date_known")]
    for parent, history in (("customer", customers), ("product", products)):
        key, version = f"{parent}_id", f"{parent}_version"
        links = fact.where(F.col(version).isNotNull())
        versions = history.select(key, F.col("version").alias(version))
        found += [_measured(new[parent], f"{parent}_history"),
                  _repeated(new[parent], history.where("is_current"), key, f"{parent}_history_one_current"),
                  _counted(links.join(versions, [key, version], "left_anti"), f"fact_sales_{parent}_known")]
    hours = round((checked_at - loaded_at).total_seconds() / 3600, 2)
    for name, value in (("customer_history_fresh", hours), ("fact_sales_fresh", hours), ("dim_date_a_year_or_more", calendar.count())):
        found.append(batches.select("batch_ts", F.lit(name).alias("check_name"), F.expr(_number(str(value))).alias("found")))

    checks = ", ".join(
        f"named_struct('suite', '{suite}', 'check_name', '{c.name}', 'table_name', '{c.table}', 'check_type', '{c.kind}', "
        f"'expected_result', '{c.expected}', 'adds', {str(c.adds).lower()})"
        for suite, own in (("staging", STAGING_CHECKS), ("warehouse", WAREHOUSE_CHECKS)) for c in own)
    rows = batches.selectExpr("batch_ts", "batch_order", f"inline(array({checks}))").join(
        reduce(DataFrame.unionByName, found), ["batch_ts", "check_name"], "left").fillna(0, ["found"])
    so_far = Window.partitionBy("check_name").orderBy("batch_order").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("found").over(so_far)
    if earlier is not None:
        before = earlier.groupBy("check_name").agg(F.max_by("actual_result", F.struct("run_id", "batch_order")).alias("before"))
        rows = rows.join(before, "check_name", "left")
        total += F.coalesce("before", F.lit(0))
    rows = rows.withColumn("actual_result", F.when(F.col("adds"), total).otherwise(F.col("found")).cast("decimal(20,2)"))
    passed = reduce(lambda rest, e: F.when(F.col("expected_result") == e, F.expr(f"actual_result {e}")).otherwise(rest),
                    sorted({c.expected for c in (*STAGING_CHECKS, *WAREHOUSE_CHECKS)}), F.lit(False))
    return rows.select("batch_ts", "batch_order", "suite", "check_name", "table_name", "check_type", "expected_result",
                       "actual_result", passed.alias("is_passed"))


def pass_rates(results: DataFrame) -> DataFrame:
    """Checks run, checks passed and pass rate per batch for each suite, and for both together as suite ``all``."""
    both = results.withColumn("suite", F.explode(F.array("suite", F.lit("all"))))
    return both.groupBy("batch_ts", "suite").agg(F.count("*").alias("checks_run"), F.count_if("is_passed").alias("checks_passed")).withColumn(
        "pass_rate", F.round(100 * F.col("checks_passed") / F.col("checks_run"), 2))
