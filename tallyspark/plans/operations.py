"""Operational reports: gate outputs, audit trails, review queues, run history and late data."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.dates import hours_between, stamp_date, stamp_time
from tallyspark.functions.text import canonical_uuid
from tallyspark.operators import checks, contract, facts, profile, rules
from tallyspark.plans import load
from tallyspark.plans.warehouse import (CUSTOMER_HISTORY_COLUMNS, FACT_COLUMNS, PRODUCT_HISTORY_COLUMNS, Warehouse,
                                        warehouse)
from tallyspark.session import AS_OF
from tallyspark.sources.feeds import ENTITIES, FEED_COLUMNS, all_feed_lines, row_reviews, run_log

# ---------------------------------------------------------------- identifiers


def canonical_ids(feeds: dict[str, DataFrame]) -> DataFrame:
    """Every distinct raw id text of the feeds with its canonical UUID, or NULL and invalid."""
    raw = None
    for entity, column in (("customers", "customer_id"), ("products", "product_id"), ("sales", "sale_id"),
                           ("sales", "customer_id"), ("sales", "product_id")):
        r = feeds[entity].select(F.col(column).alias("raw_id")).where(F.col("raw_id").isNotNull())
        raw = r if raw is None else raw.unionByName(r)
    ids = raw.distinct()
    canon = canonical_uuid("raw_id")
    return ids.select("raw_id", canon.alias("canonical_id"), canon.isNotNull().alias("is_valid"))


# ---------------------------------------------------------------- contract gate outputs


def rejected_lines(wh: Warehouse) -> DataFrame:
    """Rejected lines of complete batches (halted ones included), all entities, with reasons and raw text."""
    complete = wh.decision.select("batch_ts").distinct()
    out = None
    for entity in ENTITIES:
        g = wh.gated[entity]
        raw = F.struct(*[F.col(f"raw_{c}").alias(c) for c in FEED_COLUMNS[entity]])
        r = g.where(~F.col("is_valid")).join(complete, "batch_ts", "inner").select(
            F.lit(entity).alias("entity"), "batch_ts", "source_file", "line_no",
            F.to_json(raw, {"ignoreNullFields": "false"}).alias("source_data"),
            "rejection_reasons", "violated_rules")
        out = r if out is None else out.unionByName(r)
    return out


def latest_reviews(reviews: DataFrame) -> DataFrame:
    """The latest review of each (entity, source_file, line_no): latest time, then larger review id."""
    latest = reviews.groupBy("entity", "source_file", "line_no").agg(
        F.max_by(F.struct("reviewed_by", "reviewed_at", "resolution"), F.struct("reviewed_at", "review_id")).alias("r"))
    return latest.select("entity", "source_file", "line_no", F.col("r.reviewed_by").alias("last_reviewed_by"),
                         F.col("r.reviewed_at").alias("last_reviewed_at"), F.col("r.resolution").alias("resolution"))


def review_queue(wh: Warehouse, reviews: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    lines = rejected_lines(wh).select("entity", "batch_ts", "source_file", "line_no")
    j = lines.join(latest_reviews(reviews), ["entity", "source_file", "line_no"], "left")
    return j.where(F.col("resolution").isNull()).select(
        "entity", "batch_ts", "source_file", "line_no", "last_reviewed_by",
        F.col("last_reviewed_at").cast("timestamp_ntz").alias("last_reviewed_at"),
        F.datediff(F.lit(as_of.date()), stamp_date("batch_ts")).alias("waiting_days"))


def pre_load_rejection_summary(wh: Warehouse, reviews: DataFrame) -> DataFrame:
    lines = rejected_lines(wh).select("entity", "batch_ts", "source_file", "line_no")
    j = lines.join(latest_reviews(reviews), ["entity", "source_file", "line_no"], "left")
    reviewed = F.col("resolution").isNotNull()
    return j.groupBy(stamp_date("batch_ts").alias("rejection_date"), "entity").agg(
        F.count(F.lit(1)).alias("rejected_rows"), F.count_if(~reviewed).alias("pending_review"),
        F.count_if(reviewed).alias("reviewed_rows"))


def rejection_report(wh: Warehouse, reviews: DataFrame, top: int = 180) -> DataFrame:
    return pre_load_rejection_summary(wh, reviews).orderBy(F.col("rejection_date").desc(), "entity").limit(top)


def sale_row_hash(wh: Warehouse) -> DataFrame:
    """Change hash of each valid sale line: the supplied hash when present, else the key-field digest."""
    valid = wh.gated["sales"].where("is_valid")
    return valid.select("source_file", "line_no", "sale_id", facts.sale_row_hash().alias("row_hash"),
                        F.col("row_hash").isNotNull().alias("supplied"))


def ignored_corrections(wh: Warehouse) -> DataFrame:
    """Valid lines of loaded batches that lost first-copy-wins, flagging those whose values differ."""
    lines = facts.measures(wh.gated["sales"].where("is_valid").join(wh.loaded, "batch_ts"))
    cols = ["quantity", "unit_price", "total_amount", "discount_percent", "sale_date", "payment_method",
            "store_location"]
    fact = wh.fact_sales.select("sale_id", F.col("batch_ts").alias("loaded_batch_ts"),
                                F.col("source_file").alias("_f_file"), F.col("line_no").alias("_f_line"),
                                *[F.col(c).alias(f"_f_{c}") for c in cols])
    j = lines.join(fact, "sale_id", "inner").where(
        (F.col("source_file") != F.col("_f_file")) | (F.col("line_no") != F.col("_f_line")))
    differs = None
    for c in cols:
        d = ~F.col(c).eqNullSafe(F.col(f"_f_{c}"))
        differs = d if differs is None else differs | d
    return j.select("sale_id", "batch_ts", "source_file", "line_no", "loaded_batch_ts", differs.alias("differs"))


def late_sales(wh: Warehouse, days: int = 7) -> DataFrame:
    f = wh.fact_sales.withColumn("_bt", stamp_time("batch_ts"))
    late = f.where(F.timestamp_diff("MICROSECOND", F.col("sale_date"), F.col("_bt")) > days * 86_400_000_000)
    g = late.groupBy("batch_ts").agg(
        F.count(F.lit(1)).alias("late_sales"), F.sum("net_amount").cast("decimal(20,2)").alias("late_net"),
        F.min("sale_date").alias("oldest_sale_date"), F.first("_bt").alias("_bt"))
    delay = F.floor(F.timestamp_diff("MICROSECOND", F.col("oldest_sale_date"), F.col("_bt")) / 86_400_000_000).cast(
        "int")
    return g.select("batch_ts", "late_sales", "late_net", "oldest_sale_date", delay.alias("max_delay_days"))


def late_arrivals(feeds: dict[str, DataFrame], hours: float = 6) -> DataFrame:
    out = None
    for entity in ENTITIES:
        files = feeds[entity].groupBy("source_file", "batch_ts").agg(
            F.max("landed_at").alias("landed_at"), F.count_distinct("line_no").alias("lines"))
        delay = hours_between(F.col("landed_at").cast("timestamp_ntz"), stamp_time("batch_ts"))
        r = files.select(F.lit(entity).alias("entity"), "source_file", "batch_ts",
                         F.col("landed_at").cast("timestamp_ntz").alias("landed_at"), delay.alias("delay_hours"),
                         "lines").where(F.col("delay_hours") > hours)
        out = r if out is None else out.unionByName(r)
    return out


def contract_warnings(wh: Warehouse) -> DataFrame:
    """Doubtful values of lines that the contract gate accepts, in complete batches."""
    complete = wh.decision.select("batch_ts").distinct()
    return reduce(DataFrame.unionByName, [contract.doubtful_values(wh.gated[e], e) for e in ENTITIES]).join(
        complete, "batch_ts", "left_semi").select("entity", "batch_ts", "source_file", "line_no", "column_name", "rule", "value")


# ---------------------------------------------------------------- run history

RUN_COLUMNS = ["run_id", "job_name", "dag_id", "run_date", "status", "records_processed", "records_inserted",
               "records_updated", "records_rejected", "execution_time_seconds", "error_message"]


def run_health(runs: DataFrame) -> DataFrame:
    return runs.select(*RUN_COLUMNS).withColumn("run_date", F.col("run_date").cast("timestamp_ntz")).orderBy(
        F.col("run_date").desc(), F.col("run_id").desc())


def latest_runs(runs: DataFrame, top: int = 100, with_errors: bool = True) -> DataFrame:
    cols = ["run_id", "run_date", "job_name", "status", "records_inserted", "records_updated", "records_rejected",
            "execution_time_seconds"] + (["error_message"] if with_errors else [])
    return run_health(runs).limit(top).select(*cols)


# ---------------------------------------------------------------- jobs


def canonical_ids_job(spark: SparkSession, root: str) -> DataFrame:
    """Raw id texts of the feeds mapped to canonical UUIDs."""
    return canonical_ids(all_feed_lines(spark, root))


def _split_job(entity: str):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return contract.split(warehouse(spark, root).gated[entity], entity)

    run.__name__ = f"contract_split_{entity}_job"
    run.__doc__ = f"Contract gate verdict for every {entity} line of the feeds under ``root``."
    return run


contract_split_customers_job = _split_job("customers")
contract_split_products_job = _split_job("products")
contract_split_sales_job = _split_job("sales")


def contract_gate_job(spark: SparkSession, root: str) -> DataFrame:
    """Gate decision per complete batch and entity, as the load recorded it."""
    return load.committed(spark, load.loaded(spark, root), "validation_runs").drop("run_id")


def customer_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 customer dimension after loading every batch."""
    return load.latest_snapshot(spark, load.loaded(spark, root), "customer_history").select(*CUSTOMER_HISTORY_COLUMNS)


def product_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 product dimension after loading every batch."""
    return load.latest_snapshot(spark, load.loaded(spark, root), "product_history").select(*PRODUCT_HISTORY_COLUMNS)


def fact_sales_job(spark: SparkSession, root: str) -> DataFrame:
    """Idempotent sales fact after loading every batch."""
    return load.fact_table(spark, load.loaded(spark, root)).select(*FACT_COLUMNS)


def rejection_log_job(spark: SparkSession, root: str) -> DataFrame:
    """Audit rows that the load appended, one per rejected line."""
    return load.committed(spark, load.loaded(spark, root), "rejections").select(
        "entity", "batch_ts", "source_file", "line_no", "source_data", "rejection_reasons", "violated_rules")


def review_queue_job(spark: SparkSession, root: str) -> DataFrame:
    """Rejected lines still waiting for a review decision."""
    return review_queue(warehouse(spark, root), row_reviews(spark, root))


def pre_load_rejection_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Rejections per day and entity, pending versus reviewed."""
    return pre_load_rejection_summary(warehouse(spark, root), row_reviews(spark, root))


def rejection_report_job(spark: SparkSession, root: str) -> DataFrame:
    """The latest 180 rows of the rejection summary."""
    return rejection_report(warehouse(spark, root), row_reviews(spark, root))


def sale_row_hash_job(spark: SparkSession, root: str) -> DataFrame:
    """Change hash of every valid sale line."""
    return sale_row_hash(warehouse(spark, root))


def ignored_corrections_job(spark: SparkSession, root: str) -> DataFrame:
    """Sale lines skipped because their sale was already loaded."""
    return ignored_corrections(warehouse(spark, root))


def late_sales_job(spark: SparkSession, root: str) -> DataFrame:
    """Loaded sales more than a week older than their batch, per batch."""
    return late_sales(warehouse(spark, root))


def late_arrivals_job(spark: SparkSession, root: str) -> DataFrame:
    """Feed files that landed more than six hours after their stamp."""
    return late_arrivals(all_feed_lines(spark, root))


def contract_violations_job(spark: SparkSession, root: str) -> DataFrame:
    """Contract-gate rule counts per batch and entity."""
    return contract.broken_rules(warehouse(spark, root).gated)


def contract_warnings_job(spark: SparkSession, root: str) -> DataFrame:
    """Accepted values that break a pattern, list, length or date-range rule."""
    return contract_warnings(warehouse(spark, root))


def run_health_job(spark: SparkSession, root: str) -> DataFrame:
    """Every logged run, newest first."""
    return run_health(run_log(spark, root))


def run_status_job(spark: SparkSession, root: str) -> DataFrame:
    """The 50 most recent runs without error text."""
    return latest_runs(run_log(spark, root), 50, with_errors=False)


def latest_runs_job(spark: SparkSession, root: str) -> DataFrame:
    """The 100 most recent runs with error text."""
    return latest_runs(run_log(spark, root), 100, with_errors=True)


def rule_unique_job(spark: SparkSession, root: str) -> DataFrame:
    """Rules-gate uniqueness failures, every copy included."""
    return rules.repeated_values(all_feed_lines(spark, root))


def rule_referential_job(spark: SparkSession, root: str) -> DataFrame:
    """Rules-gate parent failures of sale lines."""
    return rules.missing_parents(all_feed_lines(spark, root))


def rule_completeness_job(spark: SparkSession, root: str) -> DataFrame:
    """Rules-gate completeness per file and key column."""
    return rules.completeness(all_feed_lines(spark, root))


def profile_columns_job(spark: SparkSession, root: str) -> DataFrame:
    """Exact column profile of every feed file."""
    return profile.profile_columns(all_feed_lines(spark, root))


def profile_columns_approx_job(spark: SparkSession, root: str) -> DataFrame:
    """Column profile with estimated distinct counts."""
    return profile.profile_columns(all_feed_lines(spark, root), approx_rsd=0.02)


def check_scd2_job(spark: SparkSession, root: str) -> DataFrame:
    """At most one current row per business key in both dimensions."""
    wh = warehouse(spark, root)
    return checks.scd2_current_rows(wh.customer_history, wh.product_history)


def check_referential_job(spark: SparkSession, root: str) -> DataFrame:
    """Fact links to customers and products."""
    wh = warehouse(spark, root)
    return checks.fact_links(wh.fact_sales, wh.customer_history, wh.product_history)


def check_freshness_job(spark: SparkSession, root: str) -> DataFrame:
    """Newest loads of the fact and the customer dimension within 48 hours."""
    wh = warehouse(spark, root)
    return checks.freshness(wh.fact_sales, wh.customer_history)


__all__ = [name for name in dir() if name.endswith("_job")]


# DuckDB statements stating the same results over the given tables, used to test the jobs above.
_EDGE_SPACE_RE2 = r"'^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$'"

CANONICAL_IDS_SQL = f"""
WITH raw AS (
    SELECT customer_id AS raw_id FROM customer_feed
    UNION SELECT product_id FROM product_feed
    UNION SELECT sale_id FROM sale_feed
    UNION SELECT customer_id FROM sale_feed
    UNION SELECT product_id FROM sale_feed
), t AS (
    SELECT raw_id, lower(regexp_replace(raw_id, {_EDGE_SPACE_RE2}, '', 'g')) AS t FROM raw WHERE raw_id IS NOT NULL
), u AS (
    SELECT raw_id, CASE WHEN length(t) >= 2 AND starts_with(t, '{{') AND ends_with(t, '}}') THEN t[2:-2]
                        WHEN starts_with(t, 'urn:uuid:') THEN t[10:] ELSE t END AS u FROM t
), d AS (
    SELECT raw_id, CASE WHEN regexp_full_match(u, '[0-9a-f]{{32}}')
                        THEN u[1:8] || '-' || u[9:12] || '-' || u[13:16] || '-' || u[17:20] || '-' || u[21:32]
                        ELSE u END AS d FROM u
)
SELECT raw_id,
       CASE WHEN regexp_full_match(d, '[0-9a-f]{{8}}-[0-9a-f]{{4}}-4[0-9a-f]{{3}}-[89ab][0-9a-f]{{3}}-[0-9a-f]{{12}}') THEN d END
           AS canonical_id,
       regexp_full_match(d, '[0-9a-f]{{8}}-[0-9a-f]{{4}}-4[0-9a-f]{{3}}-[89ab][0-9a-f]{{3}}-[0-9a-f]{{12}}') AS is_valid
FROM d
"""

_RUN_COLUMNS_SQL = ("run_id, job_name, dag_id, run_date, status, records_processed, records_inserted, "
                    "records_updated, records_rejected, execution_time_seconds, error_message")

RUN_HEALTH_SQL = f"SELECT {_RUN_COLUMNS_SQL} FROM run_log ORDER BY run_date DESC, run_id DESC"

RUN_STATUS_SQL = """
SELECT run_id, run_date, job_name, status, records_inserted, records_updated, records_rejected, execution_time_seconds
FROM run_log ORDER BY run_date DESC, run_id DESC LIMIT 50
"""

LATEST_RUNS_SQL = """
SELECT run_id, run_date, job_name, status, records_inserted, records_updated, records_rejected, execution_time_seconds,
       error_message
FROM run_log ORDER BY run_date DESC, run_id DESC LIMIT 100
"""

LATE_ARRIVALS_SQL = """
WITH files AS (
    SELECT 'customers' AS entity, source_file, batch_ts, max(landed_at) AS landed_at, count(DISTINCT line_no) AS lines
    FROM customer_feed GROUP BY ALL
    UNION ALL
    SELECT 'products', source_file, batch_ts, max(landed_at), count(DISTINCT line_no) FROM product_feed GROUP BY ALL
    UNION ALL
    SELECT 'sales', source_file, batch_ts, max(landed_at), count(DISTINCT line_no) FROM sale_feed GROUP BY ALL
), d AS (
    SELECT *, (epoch_us(landed_at) - epoch_us(strptime(batch_ts, '%Y%m%d_%H%M%S'))) / 3600000000.0 AS delay_hours
    FROM files
)
SELECT entity, source_file, batch_ts, landed_at, delay_hours, lines FROM d WHERE delay_hours > 6
"""
