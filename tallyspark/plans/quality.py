"""Quality jobs: the rules gate with its outputs, its daily trend, the quarantine and the flow census."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.dates import stamp_date
from tallyspark.operators import rules_gate
from tallyspark.plans import views
from tallyspark.plans.operations import latest_reviews
from tallyspark.plans.warehouse import Warehouse, calendar_for, warehouse
from tallyspark.session import AS_OF, scratch_root
from tallyspark.sources.feeds import ENTITIES, FEED_COLUMNS, all_feed_lines, landing_objects, row_reviews


def ingestion_gate(spark: SparkSession, feeds: dict[str, DataFrame], out: str | None = None,
                   as_of: dt.datetime = AS_OF, all_or_nothing: bool = False) -> DataFrame:
    """Run the rules gate on every batch; write clean CSV files, quarantine rows and a JSON report under ``out``.

    Returns one row per (batch, entity) with counts, pass rate, halt decision and the batch verdict. With
    ``all_or_nothing`` a batch's clean lines are released only if none of its entities halts.
    """
    lines = rules_gate.gate(feeds, as_of)
    if out:
        # The evaluated lines feed the verdict, both routes and the report: write them once and read back.
        for entity in ENTITIES:
            lines[entity].write.parquet(f"{out}/evaluated/{entity}")
        lines = {e: spark.read.parquet(f"{out}/evaluated/{e}") for e in ENTITIES}
    decision = rules_gate.summary(feeds, lines)
    if all_or_nothing:
        decision = rules_gate.held_back(decision)
    if out:
        decision.write.parquet(f"{out}/verdicts")
        decision = spark.read.parquet(f"{out}/verdicts")
        for entity in ENTITIES:
            routed = rules_gate.route(lines[entity], decision, entity, all_or_nothing)
            clean = routed.where("route = 'clean'").select("batch_ts", *FEED_COLUMNS[entity])
            clean.write.mode("append").partitionBy("batch_ts").option("header", True).option("escape", '"').csv(
                f"{out}/raw/{entity}")
            held = routed.where("route = 'quarantine'").select(
                "batch_ts", "source_file", "line_no", *FEED_COLUMNS[entity],
                F.to_json(F.transform("violations", lambda v: v["rule"])).alias("_quarantine_reasons"))
            held.write.mode("append").partitionBy("batch_ts").option("header", True).option("escape", '"').csv(
                f"{out}/quarantine/{entity}")
        rollup = rules_gate.violation_rollup(feeds, lines)
        report = decision.join(
            rollup.groupBy("batch_ts", "entity").agg(F.collect_list(F.struct(
                "rule_name", "rule_type", "severity", "violation_count", "sample_value")).alias("violations_by_rule")),
            ["batch_ts", "entity"], "left")
        report.groupBy("batch_ts").agg(F.first("overall_status").alias("overall_status"), F.collect_list(F.struct(
            *[c for c in report.columns if c not in ("batch_ts", "overall_status")])).alias("entities")).write.mode(
            "append").json(f"{out}/reports")
    return decision


def dq_trends(gate_summary: DataFrame) -> DataFrame:
    """Per validation date (the batch stamp's day) and entity: runs, mean pass rate, rows, quarantined, halts."""
    return gate_summary.groupBy(stamp_date("batch_ts").alias("validation_date"), "entity").agg(
        F.count(F.lit(1)).alias("validation_runs"),
        F.round(F.avg("pass_rate"), 2).alias("avg_pass_rate"),
        F.sum("total_rows").alias("total_rows_processed"),
        F.sum("quarantined_rows").alias("total_quarantined"),
        F.count_if("batch_halted").alias("batches_halted"),
    )


def quarantine_summary(spark: SparkSession, feeds: dict[str, DataFrame], reviews: DataFrame,
                       as_of: dt.datetime = AS_OF) -> DataFrame:
    """Per entity (always three rows): quarantined lines by review state, and first and last quarantine time."""
    lines = rules_gate.gate(feeds, as_of)
    decision = rules_gate.summary(feeds, lines)
    held = None
    for entity in ENTITIES:
        r = rules_gate.route(lines[entity], decision, entity).where("route = 'quarantine'").select(
            F.lit(entity).alias("entity"), "source_file", "line_no",
            F.col("landed_at").cast("timestamp_ntz").alias("quarantined_at"))
        held = r if held is None else held.unionByName(r)
    state = F.lower(F.col("resolution"))
    j = held.join(latest_reviews(reviews), ["entity", "source_file", "line_no"], "left")
    g = j.groupBy("entity").agg(
        F.count(F.lit(1)).alias("total_quarantined"),
        F.count_if(state.isNull()).alias("pending_review"),
        F.count_if(state == "fixed").alias("fixed"),
        F.count_if(state == "discarded").alias("discarded"),
        F.min("quarantined_at").alias("earliest"), F.max("quarantined_at").alias("latest"))
    names = spark.createDataFrame([(e,) for e in ENTITIES], "entity string")
    zero = F.lit(0).cast("bigint")
    return names.join(g, "entity", "left").select(
        "entity", *[F.coalesce(F.col(c), zero).alias(c) for c in ("total_quarantined", "pending_review", "fixed",
                                                                   "discarded")], "earliest", "latest")


def flow_validation(spark: SparkSession, wh: Warehouse, objects: DataFrame) -> DataFrame:
    """Census of the data flow: staging column presence, row counts per layer, current dimension rows, source files."""
    rows = []
    required = {"customers": ["customer_id", "email", "batch_ts", "source_file"],
                "products": ["product_id", "unit_price", "batch_ts", "source_file"],
                "sales": ["sale_id", "customer_id", "product_id", "total_amount", "batch_ts", "source_file"]}
    for entity in ENTITIES:
        staged = wh.gated[entity].where("is_valid").join(wh.loaded, "batch_ts")
        missing = [c for c in required[entity] if c not in staged.columns]
        rows.append(staged.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit("staging").alias("layer"), F.lit(f"staging_{entity}").alias("object_name"), "row_count",
            F.lit(", ".join(missing) or None).cast("string").alias("detail"),
            F.when(F.lit(bool(missing)), "FAIL").when(F.col("row_count") > 0, "OK").otherwise("EMPTY").alias(
                "status")))
    tables = {"fact_sales": wh.fact_sales, "customer_history": wh.customer_history,
              "product_history": wh.product_history, "dim_date": calendar_for(wh)}
    for name, df in tables.items():
        rows.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit("warehouse").alias("layer"), F.lit(name).alias("object_name"), "row_count",
            F.lit(None).cast("string").alias("detail"),
            F.when(F.col("row_count") > 0, "OK").otherwise("EMPTY").alias("status")))
    for name, df in (("customer_history", wh.customer_history), ("product_history", wh.product_history)):
        rows.append(df.where("is_current").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit("current_dimension").alias("layer"), F.lit(name).alias("object_name"), "row_count",
            F.lit(None).cast("string").alias("detail"),
            F.when(F.col("row_count") > 0, "OK").otherwise("EMPTY").alias("status")))
    for name, df in (("daily_sales_summary", views.daily_sales_summary(wh)),
                     ("customer_segments", views.customer_segments(wh)), ("top_products", views.top_products(wh)),
                     ("monthly_trends", views.monthly_trends(wh)), ("sales_by_category", views.sales_by_category(wh))):
        rows.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit("view").alias("layer"), F.lit(name).alias("object_name"), "row_count",
            F.lit(None).cast("string").alias("detail"),
            F.when(F.col("row_count") > 0, "OK").otherwise("EMPTY").alias("status")))
    csvs = objects.where((F.col("bucket") == "raw-data") & F.lower("object_name").endswith(".csv"))
    rows.append(csvs.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("source").alias("layer"), F.lit("raw-data csv files").alias("object_name"), "row_count",
        F.lit(None).cast("string").alias("detail"),
        F.when(F.col("row_count") > 0, "OK").otherwise("WARN").alias("status")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def ingestion_gate_job(spark: SparkSession, root: str) -> DataFrame:
    """Rules gate verdict per batch and entity; clean files, quarantine and reports go to a fresh scratch folder."""
    out = f"{scratch_root(spark).rstrip('/')}/ingestion-gate-{uuid.uuid4().hex}"
    return ingestion_gate(spark, all_feed_lines(spark, root), out)


def all_or_nothing_publish_job(spark: SparkSession, root: str) -> DataFrame:
    """As :func:`ingestion_gate_job`, but a batch's clean files are released only if none of its entities halts."""
    out = f"{scratch_root(spark).rstrip('/')}/publish-{uuid.uuid4().hex}"
    return ingestion_gate(spark, all_feed_lines(spark, root), out, all_or_nothing=True)


def batch_rule_verdicts_job(spark: SparkSession, root: str) -> DataFrame:
    """Per batch and entity: number of lines, whether their absence halts, and columns filled too sparsely."""
    return rules_gate.batch_rule_verdicts(all_feed_lines(spark, root))


def dq_trends_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily rules-gate trend per entity."""
    feeds = all_feed_lines(spark, root)
    return dq_trends(ingestion_gate(spark, feeds))


def dq_trend_report_job(spark: SparkSession, root: str) -> DataFrame:
    """The latest 180 (validation date, entity) rows of the rules-gate trend."""
    return dq_trends_job(spark, root).orderBy(F.col("validation_date").desc(), "entity").limit(180)


def quarantine_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined lines per entity by review state."""
    return quarantine_summary(spark, all_feed_lines(spark, root), row_reviews(spark, root))


def flow_validation_job(spark: SparkSession, root: str) -> DataFrame:
    """Census of staging, warehouse, views and landing files."""
    return flow_validation(spark, warehouse(spark, root), landing_objects(spark, root))


def rule_violation_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    """Per batch, entity and rule of the rules gate: type, severity, count and first sample value."""
    feeds = all_feed_lines(spark, root)
    return rules_gate.violation_rollup(feeds, rules_gate.gate(feeds))
