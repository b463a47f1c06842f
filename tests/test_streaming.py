"""Streaming over the landing area: each stamp and each sale once, also after a restart."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F
from test_warehouse import B1, B2, B3, feeds

from tallyspark.plans import load as L
from tallyspark.plans import warehouse as W
from tallyspark.sources.feeds import FEED_TABLES
from tallyspark.streaming import triggers

DAY = dt.datetime(2025, 1, 1)


def test_stamp_fires_once_when_its_third_file_lands(spark):
    base = tempfile.mkdtemp(prefix="trigger-")
    schema = "object_name string, bucket string, size_bytes bigint, last_modified timestamp_ntz, etag string"

    def land(*files):
        spark.createDataFrame([(f"{e}/{e}_{b}.csv", "raw-data", 9, DAY + dt.timedelta(hours=h), "t") for e, b, h in files],
                              schema).write.mode("append").parquet(f"{base}/landing_objects.parquet")
        listing = spark.readStream.schema(schema).parquet(f"{base}/landing_objects.parquet")
        triggers.start_batch_trigger(listing, f"{base}/fired", f"{base}/checkpoint").awaitTermination()
        return sorted(tuple(r) for r in triggers.fired_stamps(spark, f"{base}/fired").collect())

    assert land(("customers", B1, 1), ("sales", B1, 2), ("sales", B2, 3)) == []
    first = [(B1, DAY + dt.timedelta(hours=4), 3)]
    assert land(("products", B1, 4)) == first
    assert land(("customers", B2, 5)) == first
    job = triggers.streaming_batch_trigger_job(spark, base)
    assert sorted(tuple(r) for r in job.collect()) == first


def test_fact_follows_the_order_in_which_batches_become_ready(spark):
    root = tempfile.mkdtemp(prefix="fact-stream-")
    hours = F.when(F.col("batch_ts") == B1, 9).when(F.col("batch_ts") == B2, 1).otherwise(5)  # the first batch lands last
    made = {e: df.withColumn("landed_at", F.lit(DAY) + F.make_dt_interval(hours=hours)).withColumn(
        "landed_at", F.col("landed_at").cast("timestamp_ntz")) for e, df in feeds(spark).items()}
    for e, table in FEED_TABLES.items():
        made[e].union(made[e].limit(1)).coalesce(1).write.parquet(f"{root}/{table}.parquet")
    order = spark.createDataFrame([(B2, "1"), (B3, "2"), (B1, "3")], "batch_ts string, batch_order string")
    want = W.build(made, batch_order=order).fact_sales.select(*W.FACT_COLUMNS)
    got = triggers.streaming_fact_load_job(spark, root)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0

    folders = {e: f"{root}/{table}.parquet" for e, table in FEED_TABLES.items()}
    store = L.Store(f"{root}/warehouse")
    for _ in range(2):  # the second start finds its checkpoint and loads nothing again
        triggers.start_fact_stream(spark, folders, store, f"{root}/checkpoint").awaitTermination()
        assert L.warehouse_tables(spark, store)["fact_sales"].count() == want.count()
