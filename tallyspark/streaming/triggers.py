"""Structured Streaming over the landing area: batch completion and continuous fact loading.

Both streams are built from built-in stateful operators only, which keep per stamp
what has arrived of it. The ``foreachBatch`` sinks are idempotent (readers keep the first epoch that wrote a
stamp, and the loader skips batches already in its ledger), so a restart from
the checkpoint neither loses nor repeats a stamp or a sale.
"""

from __future__ import annotations

import datetime as dt
import operator
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyspark.plans import load as L
from tallyspark.plans.warehouse import FACT_COLUMNS
from tallyspark.session import AS_OF, scratch_root, settle_repeats, written
from tallyspark.sources.feeds import FEED_TABLES, landing_objects
from tallyspark.sources.landing import batch_objects

ENTITY_FILES = 3


def completed_stamps(listing: DataFrame) -> DataFrame:
    """Per stamp of the raw bucket: distinct entity files seen so far and the latest arrival (streaming-safe)."""
    files = batch_objects(listing).dropDuplicates(["batch_ts", "entity"])
    return files.groupBy("batch_ts").agg(
        F.count(F.lit(1)).cast("int").alias("files"), F.max("last_modified").alias("completed_at"))


def start_batch_trigger(listing: DataFrame, sink: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Write each stamp once, when its last entity file arrives, under ``sink`` (one folder per epoch)."""
    def emit(df: DataFrame, epoch_id: int) -> None:
        df.where(F.col("files") == ENTITY_FILES).withColumn("epoch_id", F.lit(epoch_id)).write.mode(
            "append").parquet(f"{sink}/epoch={epoch_id}")

    return (completed_stamps(listing).writeStream.outputMode("update").foreachBatch(emit)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def fired_stamps(spark: SparkSession, sink: str) -> DataFrame:
    """The stamps written by the trigger, each once (the first epoch that wrote it wins)."""
    df = spark.read.schema("batch_ts string, files int, completed_at timestamp_ntz, epoch_id int").parquet(
        f"{sink}/epoch=*")
    first = Window.partitionBy("batch_ts").orderBy("epoch_id")
    return df.withColumn("_n", F.row_number().over(first)).where("_n = 1").select("batch_ts", "completed_at",
                                                                                 "files")


def _arrivals(streams: dict[str, DataFrame]) -> DataFrame:
    """Per batch: how many of the three feeds have landed so far, and the latest landing time."""
    lines = reduce(DataFrame.unionByName, [s.select(F.lit(e).alias("entity"), "batch_ts", "landed_at") for e, s in streams.items()])
    landed = lines.groupBy("batch_ts").agg(
        *[F.max((F.col("entity") == e).cast("int")).alias(e) for e in streams], F.max("landed_at").alias("ready_at"))
    return landed.select("batch_ts", reduce(operator.add, [F.col(e) for e in streams]).alias("entities"), "ready_at")


def start_fact_stream(spark: SparkSession, folders: dict[str, str], store: L.Store, checkpoint: str,
                      as_of: dt.datetime = AS_OF, schemas: dict | None = None, **trigger) -> StreamingQuery:
    """Load batches as they become ready (all three feed files landed), in ready order.

    ``folders`` are the landing folders of the three feeds, read as streams to see
    arrivals and, in each epoch, read again as tables from which the loader takes the
    lines of each ready batch. Each epoch records the batches that became ready in it,
    then runs the loader over every ready batch not yet in the ledger, ordered by
    (ready time, stamp).
    """
    schemas = schemas or {e: spark.read.parquet(p).schema for e, p in folders.items()}
    streams = {e: spark.readStream.schema(schemas[e]).parquet(p) for e, p in folders.items()}
    ready_path = f"{store.table('ready')}"

    def load_ready(df: DataFrame, epoch_id: int) -> None:
        marks = df.where(F.col("entities") == 3).select("batch_ts", "ready_at").withColumn(
            "epoch_id", F.lit(epoch_id))
        marks.write.mode("append").parquet(f"{ready_path}/epoch={epoch_id}")
        ready = spark.read.schema(marks.schema).parquet(f"{ready_path}/epoch=*")
        first = Window.partitionBy("batch_ts").orderBy("epoch_id")
        order = ready.withColumn("_n", F.row_number().over(first)).where("_n = 1").select(
            "batch_ts", F.concat(F.date_format("ready_at", "yyyy-MM-dd HH:mm:ss.SSSSSS"), F.lit("|"),
                                 F.col("batch_ts")).alias("batch_order"))
        due = [r.batch_ts for r in order.join(L.ledger(spark, store), "batch_ts", "left_anti").collect()]  # one row a batch
        if due:
            place, cut = ["batch_ts", "source_file", "line_no"], written(spark, "stream-lines")
            feeds = {e: settle_repeats(spark.read.schema(schemas[e]).parquet(p).where(F.col("batch_ts").isin(due)), place,
                                       lambda lines: cut(lines.dropDuplicates(place)), cut) for e, p in folders.items()}
            L.load_all(spark, feeds, store, as_of, batch_order=order)

    return (_arrivals(streams).writeStream.outputMode("update").foreachBatch(load_ready)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def _run_folder(spark: SparkSession, name: str) -> str:
    return f"{scratch_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def _table_pattern(root: str, table: str) -> str:
    """A table's path as a pattern: a stream takes a single file only by a pattern, which fits a folder too."""
    return f"{root.rstrip('/')}/{{{table}}}.parquet"


def streaming_batch_trigger_job(spark: SparkSession, root: str) -> DataFrame:
    """Read the landing listing under ``root`` as a stream; each stamp once, when its third file has arrived."""
    base = _run_folder(spark, "batch-trigger")
    listing = spark.readStream.schema(landing_objects(spark, root).schema).parquet(_table_pattern(root, "landing_objects"))
    start_batch_trigger(listing, f"{base}/fired", f"{base}/checkpoint").awaitTermination()
    return fired_stamps(spark, f"{base}/fired")


def streaming_fact_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Read the three feeds under ``root`` as streams and load each batch in the order it became ready; the fact."""
    base = _run_folder(spark, "fact-stream")
    folders = {e: _table_pattern(root, table) for e, table in FEED_TABLES.items()}
    store = L.Store(f"{base}/warehouse")
    start_fact_stream(spark, folders, store, f"{base}/checkpoint").awaitTermination()
    return L.warehouse_tables(spark, store)["fact_sales"].select(*FACT_COLUMNS)
