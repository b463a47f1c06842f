"""Incremental batch loader with a ledger written last.

Each run takes all complete batches not yet in the ledger, or the oldest
``max_batches`` of them. Its steps treat them as one set: every run rewrites the
dimensions, so few large runs cost much less than many small ones. A run writes, in
this order: rejection audit rows, one validation row per batch and entity, a JSON
report, the staged valid lines, a new snapshot of both type-2 dimensions, the new fact rows, the check results,
one run-log row per step, and finally one ledger row per batch.

Every write goes to a folder named by the run's id and nothing is ever deleted:
readers follow the ledger and only see the outputs of runs whose ledger rows
were written. A run stopped at any point leaves folders no reader looks at, and
the next run processes the same batches again from their start.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.functions.dates import stamp_time
from tallyspark.operators import contract, facts, keys, load_checks, scd2
from tallyspark.plans import warehouse as W
from tallyspark.session import AS_OF, scratch_root
from tallyspark.sources.feeds import ENTITIES, FEED_COLUMNS, all_feed_lines, complete_batches

LEDGER_SCHEMA = T.StructType([
    T.StructField("batch_ts", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("customers_inserted", T.LongType()), T.StructField("customers_updated", T.LongType()),
    T.StructField("products_inserted", T.LongType()), T.StructField("products_updated", T.LongType()),
    T.StructField("sales_loaded", T.LongType()), T.StructField("sales_rejected", T.LongType()),
    T.StructField("batch_order", T.StringType()), T.StructField("run_id", T.LongType()),
])
LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]


class LoadInterrupted(RuntimeError):
    """Raised when a load is told to stop before a step (used to exercise restarts)."""


@dataclass
class Store:
    """Folder layout of a loaded warehouse under ``root``."""

    root: str

    def path(self, table: str, run_id: int) -> str:
        return f"{self.root.rstrip('/')}/{table}/run_id={run_id}"

    def table(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"


class RunLog:
    """Steps of one run: when each began, how long it took, and how many records each batch had in it.

    The log is written with the run's tables. If a step fails, it is written at once, with the error's text.
    """

    SCHEMA = ("batch_ts string, step string, status string, records bigint, started_at timestamp_ntz, "
              "seconds decimal(10,2), error_message string")

    def __init__(self, spark: SparkSession, path: str, batches: list[str]):
        self.spark, self.path, self.batches, self.rows = spark, path, batches, []

    @contextmanager
    def step(self, name: str) -> Iterator[dict[str, int]]:
        """Time a step; the caller puts the records of each batch that takes part into the dictionary."""
        records, began, clock = {}, utc_now(), time.perf_counter()
        seconds = lambda: Decimal(f"{time.perf_counter() - clock:.2f}")
        try:
            yield records
        except Exception as exc:
            error = f"{type(exc).__name__}: {exc}"
            self.rows += [(b, name, "failed", None, began, seconds(), error) for b in self.batches]
            self.write()
            raise
        self.rows += [(b, name, "success", n, began, seconds(), None) for b, n in records.items()]

    def write(self) -> None:
        self.spark.createDataFrame(self.rows, self.SCHEMA).write.mode("append").parquet(self.path)


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.UTC).replace(tzinfo=None)


def _read(spark: SparkSession, path: str, schema: str | None = None, kind: str = "parquet") -> DataFrame | None:
    try:
        reader = spark.read.option("basePath", path)
        return (reader.schema(schema) if schema else reader).format(kind).load(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def ledger(spark: SparkSession, store: Store) -> DataFrame:
    """Committed batches: one row per batch (the first run that committed it)."""
    df = _read(spark, store.table("ledger"))
    if df is None:
        return spark.createDataFrame([], LEDGER_SCHEMA)
    first = Window.partitionBy("batch_ts").orderBy("committed_at")
    return df.withColumn("_n", F.row_number().over(first)).where("_n = 1").select(*LEDGER_COLUMNS)


def committed(spark: SparkSession, store: Store, table: str) -> DataFrame | None:
    """Rows of ``table`` written by runs that committed at least one ledger row."""
    commits = _read(spark, store.table("ledger"))
    df = None if commits is None else _read(spark, store.table(table))
    return None if df is None else df.join(commits.select("run_id").distinct(), "run_id", "left_semi")


def latest_snapshot(spark: SparkSession, store: Store, table: str) -> DataFrame | None:
    """The dimension snapshot of the last committed run that wrote one."""
    commits = _read(spark, store.table("ledger"))
    df = None if commits is None else _read(spark, store.table(table))
    if df is None:
        return None
    runs = commits.groupBy("run_id").agg(F.max("committed_at").alias("_last"))
    with_snap = df.select("run_id").distinct().join(runs, "run_id")
    last = with_snap.orderBy(F.col("_last").desc()).limit(1)
    return df.join(last.select("run_id"), "run_id", "left_semi").drop("run_id")


def merge_history(previous: DataFrame | None, appearances: DataFrame, key: str) -> DataFrame:
    """Apply new appearances to a dimension history.

    All versions of the previous history take part as appearances of their key. A new line with
    the hash of the version valid at its batch changes nothing; a different hash closes that version
    and opens the next version number. A late batch's version ends where the version that follows
    it begins, so no other version is lost, reopened or overlapped. Versions open at ``opens_at``
    if the appearances carry it, else at the time of their batch stamp.
    """
    if "opens_at" not in appearances.columns:
        appearances = appearances.withColumn("opens_at", stamp_time("batch_ts"))
    attrs = [c for c in appearances.columns if c not in (key, "batch_ts", "batch_order", "row_hash", "opens_at")]
    union = appearances.withColumn("_old", F.lit(0)).withColumn("version", F.lit(None).cast("int"))
    if previous is not None:
        union = previous.select(
            key, F.col("opened_batch_ts").alias("batch_ts"), "batch_order", "row_hash", *attrs,
            F.col("effective_date").alias("opens_at"), F.lit(1).alias("_old"), "version").unionByName(union)
    by_key = Window.partitionBy(key).orderBy("batch_order", F.col("_old").desc())
    kept = union.withColumn("_prev", F.lag("row_hash").over(by_key)).where(
        (F.col("_old") == 1) | F.col("_prev").isNull() | (F.col("_prev") != F.col("row_hash"))).drop("_prev")
    kept = (
        kept.withColumn("_base", F.coalesce(F.max("version").over(Window.partitionBy(key)), F.lit(0)))
        .withColumn("_rank", F.sum(1 - F.col("_old")).over(by_key.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("version", F.when(F.col("_old") == 1, F.col("version"))
                    .otherwise(F.col("_base") + F.col("_rank")).cast("int"))
        .withColumn("_next", F.lead("opens_at").over(by_key))
    )
    new_versions = kept.where("_old = 0").select(
        key, "version", F.col("opens_at").alias("effective_date"),
        F.coalesce("_next", F.lit(scd2.OPEN_END).cast("timestamp_ntz")).alias("expiration_date"),
        F.col("_next").isNull().alias("is_current"), "row_hash", *attrs,
        F.col("batch_ts").alias("opened_batch_ts"), "batch_order")
    if previous is None:
        return new_versions
    closed = kept.where("_old = 1 AND _next IS NOT NULL").select(key, "version", F.col("_next").alias("_end"))
    return previous.join(closed, [key, "version"], "left").withColumn(
        "expiration_date", F.coalesce("_end", "expiration_date")).withColumn(
        "is_current", F.col("is_current") & F.col("_end").isNull()).drop("_end").unionByName(
        new_versions, allowMissingColumns=True)


def _with_keys(df: DataFrame, previous: DataFrame | None, key_col: str, order: list[str],
               cut: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Surrogate keys for rows that lack one: previous maximum + position in ``order``."""
    start = 0
    if previous is not None and key_col in previous.columns:
        start = previous.agg(F.max(key_col)).first()[0] or 0
    if key_col not in df.columns:
        df = df.withColumn(key_col, F.lit(None).cast("bigint"))
    fresh = df.where(F.col(key_col).isNull())
    ranked = keys.sequence_keys(fresh, order, key_col, start, cut)
    return df.where(F.col(key_col).isNotNull()).unionByName(ranked)


def time_lit(time: dt.datetime) -> Column:
    return F.expr(f"TIMESTAMP_NTZ '{time.isoformat(sep=' ')}'")


def _write(df: DataFrame, path: str) -> DataFrame:
    """Append ``df`` under ``path``; the table as written. An empty one stays readable with its own schema."""
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _per_batch(rows: DataFrame, batches: list[str], stamp: str = "batch_ts") -> dict[str, int]:
    """How many of the rows each batch has; ``stamp`` is the expression that names a row's batch."""
    found = dict(rows.groupBy(F.expr(stamp).alias("batch")).count().collect())  # one row a batch
    return {b: found.get(b, 0) for b in batches}


def run_once(spark: SparkSession, feeds: dict[str, DataFrame], store: Store, as_of: dt.datetime = AS_OF,
             max_batches: int | None = None, batch_order: DataFrame | None = None,
             stop_before: str | None = None) -> int:
    """Load the next pending complete batches; returns how many batches were committed (0 when none)."""
    run_id, loaded_at = time.time_ns(), utc_now()

    def checkpoint(step: str) -> None:
        if stop_before == step:
            raise LoadInterrupted(step)

    done = ledger(spark, store).select("batch_ts")
    pending = complete_batches(feeds).join(done, "batch_ts", "left_anti")
    if batch_order is None:
        pending = pending.withColumn("batch_order", F.col("batch_ts"))
    else:
        pending = pending.join(batch_order, "batch_ts")
    chosen = [tuple(r) for r in pending.select("batch_ts", "batch_order").orderBy("batch_order", "batch_ts").collect()][:max_batches]
    if not chosen:
        return 0
    stamps = [b for b, _ in chosen]
    order = spark.createDataFrame(chosen, "batch_ts string, batch_order string")
    batch = {e: feeds[e].where(F.col("batch_ts").isin(stamps)) for e in ENTITIES}
    log = RunLog(spark, store.path("run_log", run_id), stamps)

    cut = W.written(spark, f"load-{run_id}")
    with log.step("validate_before_load") as records:
        gc, gp = W.together(lambda: cut(contract.customers(batch["customers"], as_of, cut=cut)),
                            lambda: cut(contract.products(batch["products"], cut=cut)))
        gs = cut(contract.sales(batch["sales"], gc.select("batch_ts", "customer_id"),
                                gp.select("batch_ts", "product_id"), as_of, cut=cut))
        gated = {"customers": gc, "products": gp, "sales": gs}
        decision = cut(contract.gate_decision(gated, gated))
        verdicts = decision.collect()  # three rows a batch
        for row in verdicts:
            records[row.batch_ts] = records.get(row.batch_ts, 0) + row.total_lines
        checkpoint("audit")
        W.together(*_audit_writes(gated, decision, store, run_id, loaded_at))
    loaded = sorted({r.batch_ts for r in verdicts if r.batch_status != "HALT"})
    in_run = F.broadcast(order.where(F.col("batch_ts").isin(loaded)))  # one row a batch; the lines stay in place
    # The first run writes all tables, empty ones too, so that readers find them even if every batch has halted.
    due = loaded or latest_snapshot(spark, store, "dim_date") is None
    counts = _load(spark, store, run_id, log, {e: gated[e].where("is_valid").join(in_run, "batch_ts") for e in ENTITIES},
                   in_run, loaded, loaded_at, cut, checkpoint) if due else [{}] * 5

    checkpoint("ledger")
    log.write()
    rejected = {r.batch_ts: r.rejected_lines for r in verdicts if r.entity == "sales"}
    rows = [(b, "LOADED" if b in loaded else "HALTED", *[c.get(b, 0) for c in (*counts, rejected)], o, utc_now()) for b, o in chosen]
    spark.createDataFrame(rows, T.StructType([*LEDGER_SCHEMA.fields[:-1], T.StructField("committed_at", T.TimestampNTZType())])
                          ).coalesce(1).write.mode("append").parquet(store.path("ledger", run_id))
    return len(chosen)


def _load(spark: SparkSession, store: Store, run_id: int, log: RunLog, valid: dict[str, DataFrame], in_run: DataFrame,
          loaded: list[str], loaded_at: dt.datetime, cut: Callable, checkpoint: Callable[[str], None]) -> list[dict[str, int]]:
    """Stage the valid lines of the batches ``loaded``, update both dimensions and the fact, and check the result.

    Returns for each batch the customer versions opened and closed, the product versions opened and closed, and new sales.
    """
    checkpoint("staging")
    with log.step("load_to_staging") as records:
        staged = dict(zip(ENTITIES, W.together(*[
            lambda e=e: _write(_staging_lines(valid[e], e, loaded_at), store.path(f"staging_{e}", run_id)) for e in ENTITIES])))
        records.update(_per_batch(reduce(DataFrame.unionByName, [lines.select("batch_ts") for lines in staged.values()]), loaded))

    checkpoint("dimensions")

    def transform(table: str, key: str, surrogate: str, appearances: DataFrame, derived: Callable) -> tuple[DataFrame, dict, dict]:
        with log.step(f"transform_{table.split('_')[0]}s") as records:
            previous = latest_snapshot(spark, store, table)
            history = derived(merge_history(previous, appearances, key))
            history = _with_keys(history, previous, surrogate, ["batch_order", key, "version"], cut)
            history = _write(history, store.path(table, run_id))
            records.update(_per_batch(history, loaded, "opened_batch_ts"))
            return history, dict(records), _per_batch(history, loaded, "date_format(expiration_date, 'yyyyMMdd_HHmmss')")

    (ch, c_new, c_closed), (ph, p_new, p_closed) = W.together(
        lambda: transform("customer_history", "customer_id", "customer_key", W.customer_appearances(valid["customers"]),
                          W.customer_history_derived),
        lambda: transform("product_history", "product_id", "product_key", W.product_appearances(valid["products"]),
                          W.product_history_derived))

    checkpoint("fact")
    with log.step("transform_sales") as records:
        known = committed(spark, store, "fact_sales")
        new_lines = valid["sales"]
        if known is not None:
            # Probe the loaded keys with the run's keys: the fact is scanned for one column and only the few
            # keys seen before come back.
            seen = known.select("sale_id").join(new_lines.select("sale_id").distinct(), "sale_id", "left_semi")
            new_lines = new_lines.join(seen, "sale_id", "left_anti")
        # Keys come first: their sort reads its input twice, and would link every sale twice.
        keyed = _with_keys(W.first_sales(new_lines, cut), known, "sale_key", ["batch_order", "line_no"], cut)
        fact = _write(W.linked_sales(keyed, ch, ph), store.path("fact_sales", run_id))
        sales_loaded = _per_batch(fact, loaded)
        records.update(sales_loaded)
        days = fact.agg(F.min(F.to_date("sale_date")).alias("first"), F.max(F.to_date("sale_date")).alias("last"))
        calendar = _write(W.widened_calendar(spark, days, latest_snapshot(spark, store, "dim_date")), store.path("dim_date", run_id))

    checkpoint("checks")
    with log.step("run_quality_checks") as records:
        sale_ids = fact.select("sale_id") if known is None else known.select("sale_id").unionByName(fact.select("sale_id"))
        results = cut(load_checks.run(in_run, staged, fact, sale_ids, ch, ph, calendar, loaded_at, utc_now(),
                                      committed(spark, store, "checks")))
        results.write.mode("append").parquet(store.path("checks", run_id))
        load_checks.pass_rates(results).write.mode("append").parquet(store.path("check_rates", run_id))
        records.update({r.batch_ts: r["count"] for r in results.groupBy("batch_ts").count().collect()})
    return [c_new, c_closed, p_new, p_closed, sales_loaded]


def _audit_writes(gated: dict[str, DataFrame], decision: DataFrame, store: Store, run_id: int, loaded_at: dt.datetime) -> list[Callable]:
    """Writers of the rejected lines, verdicts, broken rules and reports; each entity has a folder, so none shares a commit."""

    def rejections(entity: str) -> None:
        raw = F.struct(*[F.col(f"raw_{c}").alias(c) for c in FEED_COLUMNS[entity]])
        gated[entity].where(~F.col("is_valid")).select(
            "batch_ts", "source_file", "line_no",
            F.to_json(raw, {"ignoreNullFields": "false"}).alias("source_data"), "rejection_reasons",
            "violated_rules", time_lit(loaded_at).alias("rejected_at"),
        ).write.mode("append").parquet(f"{store.path('rejections', run_id)}/entity={entity}")

    def reports() -> None:
        report = contract.report(gated, decision)
        report.groupBy("batch_ts", "batch_status").agg(F.collect_list(F.struct(
            *[c for c in report.columns if c not in ("batch_ts", "batch_status")])).alias("entities")).write.mode(
            "append").json(store.path("reports", run_id))

    return [*[lambda e=e: rejections(e) for e in ENTITIES], reports,
            lambda: decision.write.mode("append").parquet(store.path("validation_runs", run_id)),
            lambda: contract.broken_rules(gated).write.mode("append").parquet(store.path("broken_rules", run_id))]


def _staging_lines(valid: DataFrame, entity: str, loaded_at: dt.datetime) -> DataFrame:
    """Typed values of valid lines with their source, change hash (worked out where none was supplied) and load time."""
    hashed = {"customers": W.customer_hash, "products": W.product_hash, "sales": facts.sale_row_hash}[entity]()
    dropped = [c for c in valid.columns if c.startswith("raw_")] + ["violated_rules", "rejection_reasons", "is_valid"]
    lines = valid.withColumn("row_hash", hashed).drop(*dropped)
    return lines.withColumnRenamed(contract.KEY_COLUMN[entity], "source_id").withColumn(
        "loaded_at", time_lit(loaded_at))


def load_all(spark: SparkSession, feeds: dict[str, DataFrame], store: Store, as_of: dt.datetime = AS_OF,
             max_batches: int | None = None, batch_order: DataFrame | None = None) -> DataFrame:
    """Run until no complete batch is pending; returns the ledger."""
    while run_once(spark, feeds, store, as_of, max_batches, batch_order):
        pass
    return ledger(spark, store)


def warehouse_tables(spark: SparkSession, store: Store) -> dict[str, DataFrame]:
    """The committed customer and product histories and the fact."""
    return {
        "customer_history": latest_snapshot(spark, store, "customer_history"),
        "product_history": latest_snapshot(spark, store, "product_history"),
        "fact_sales": fact_table(spark, store),
        "dim_date": latest_snapshot(spark, store, "dim_date"),
    }


def staged_lines(spark: SparkSession, store: Store, entity: str) -> DataFrame | None:
    """Staged lines of loaded batches, one copy of each batch however often it was started."""
    return committed(spark, store, f"staging_{entity}")


def fact_table(spark: SparkSession, store: Store) -> DataFrame:
    """The committed sales fact; an empty table if no batch brought a sale."""
    fact = committed(spark, store, "fact_sales")
    return spark.createDataFrame([], W.FACT_SCHEMA) if fact is None else fact.drop("run_id")


def run_history(spark: SparkSession, store: Store) -> DataFrame:
    """Every step of every run with its times; ``outcome`` is the batch's, and null for a run that did not end."""
    outcome = ledger(spark, store).select("run_id", "batch_ts", F.col("status").alias("outcome"))
    return _read(spark, store.table("run_log")).join(outcome, ["run_id", "batch_ts"], "left")


REPORT_SCHEMA = ("batch_ts string, batch_status string, entities array<struct<entity string, total_rows bigint, valid_rows bigint, "
                 "rejected_rows bigint, total_violations bigint, details array<struct<line_no bigint, column_name string, severity string>>>>, run_id bigint")


def stored_reports(spark: SparkSession, store: Store) -> DataFrame:
    """The contract gate's reports as stored, one row per batch and entity."""
    reports = _read(spark, store.table("reports"), REPORT_SCHEMA, "json")
    runs = ledger(spark, store).select("run_id", "batch_ts")
    return reports.join(runs, ["run_id", "batch_ts"], "left_semi").select("batch_ts", F.inline("entities"))


_STORES: dict[tuple, Store] = {}


def loaded(spark: SparkSession, root: str) -> Store:
    """The warehouse into which the feeds under ``root`` are loaded, on its first use in a session."""
    key = (spark.sparkContext.applicationId, id(spark), root.rstrip("/"))
    if key not in _STORES:
        store = Store(f"{scratch_root(spark).rstrip('/')}/loaded-{uuid.uuid4().hex}")
        load_all(spark, all_feed_lines(spark, root), store)
        _STORES[key] = store
    return _STORES[key]


def batch_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Load every complete batch of the feeds under ``root`` into a fresh warehouse folder; the batch ledger."""
    store = Store(f"{scratch_root(spark).rstrip('/')}/batch-load-{uuid.uuid4().hex}")
    return load_all(spark, all_feed_lines(spark, root), store).select(*LEDGER_COLUMNS[:8])


def load_restart_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the first batch, stop inside the next run before its fact is written, then resume to the end.

    The interrupted run's folders are never read: its batch is processed again from its start.
    """
    store = Store(f"{scratch_root(spark).rstrip('/')}/restart-load-{uuid.uuid4().hex}")
    feeds = all_feed_lines(spark, root)
    run_once(spark, feeds, store, max_batches=1)
    try:
        run_once(spark, feeds, store, max_batches=1, stop_before="fact")
    except LoadInterrupted:
        pass
    return load_all(spark, feeds, store).select("batch_ts", "status")


def load_ledger_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Steps of the load of the feeds under ``root``: batch, run, records, start and duration, from the loader's own log."""
    return run_history(spark, loaded(spark, root)).where("outcome IS NOT NULL").select(
        "batch_ts", "step", "run_id", "outcome", "records", "started_at", "seconds")


def load_check_log_job(spark: SparkSession, root: str) -> DataFrame:
    """Per loaded batch: how many checks ran and failed, and what the checks that lines can fail have found."""
    found = lambda name: F.max(F.when(F.col("check_name") == name, F.col("actual_result"))).cast("bigint")
    return committed(spark, loaded(spark, root), "checks").groupBy("batch_ts").agg(
        F.count("*").cast("int").alias("checks_run"), F.count_if(~F.col("is_passed")).cast("int").alias("checks_failed"),
        found("staged_customer_email_form").alias("invalid_emails"), found("staged_sale_customer_known").alias("sales_without_customer"),
        found("staged_sale_product_known").alias("sales_without_product"))


def quality_check_suite_job(spark: SparkSession, root: str) -> DataFrame:
    """Every check of every loaded batch with its results, then the pass rate of each suite and of both (``all``)."""
    store = loaded(spark, root)
    checks = committed(spark, store, "checks").select(
        "batch_ts", "suite", "check_name", "table_name", "check_type", "expected_result",
        F.col("actual_result").cast("string").alias("actual_result"), "is_passed")
    rates = committed(spark, store, "check_rates").select(
        "batch_ts", "suite", F.lit("pass_rate").alias("check_name"), F.lit(None).cast("string").alias("table_name"),
        F.lit("summary").alias("check_type"), F.lit("= 100").alias("expected_result"),
        F.col("pass_rate").cast("string").alias("actual_result"), (F.col("checks_run") == F.col("checks_passed")).alias("is_passed"))
    return checks.unionByName(rates)


def contract_report_job(spark: SparkSession, root: str) -> DataFrame:
    """The stored report of the contract gate: totals and the first violations per batch and entity."""
    return stored_reports(spark, loaded(spark, root))
