"""Session helpers: a tuned local session and the shared scratch location."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Reference time for "now", "future" and "today" in every job unless a caller passes another.
AS_OF = dt.datetime(2026, 6, 30, 23, 59, 59)

_SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tallyspark",
                  checkpoint_dir: str | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume: UTC, adaptive execution, no UI."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(_SESSION_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``. Only a local-mode session
    without that setting gets a fresh private folder, so that tests and
    notebooks work out of the box; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="tallyspark-")
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


def written(spark: SparkSession, name: str = "warehouse") -> Callable[[DataFrame], DataFrame]:
    """A stage cut that writes each stage as Parquet under a fresh folder of the shared scratch root.

    One job per stage; the read-back gets Parquet statistics and column pruning, and
    a lost executor only costs the tasks of the stage being written.
    """
    folder = f"{scratch_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    counter = iter(range(1_000_000))

    def cut(df: DataFrame) -> DataFrame:
        path = f"{folder}/stage{next(counter):02d}"
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
        return spark.read.parquet(path)

    return cut


BROADCAST_ROWS = 300_000  # narrow rows that every executor may hold


def listed(rows: DataFrame) -> DataFrame:
    """A written list of keys, sent whole to every executor if it is short, so that the wide rows it is joined to stay in place."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


BROADCAST_MARKS = 2_000_000  # hashes that every executor may hold


def settle_repeats(rows: DataFrame, columns: list[str], settle: Callable[[DataFrame], DataFrame],
                   cut: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``settle`` applied to the rows that share their values of ``columns`` with others; all other rows stay as they are.

    Only hashes of these columns are shuffled to find such rows. Rows with equal hashes are settled too, so ``settle``
    has to keep a row that is alone. If most rows are repeated, it gets all of them.
    """
    mark = F.xxhash64(*columns)
    marks = cut(rows.select(mark.alias("_mark")).groupBy("_mark").count().where("count > 1").select("_mark"))
    if marks.count() > BROADCAST_MARKS:
        return settle(rows)
    marked = rows.withColumn("_mark", mark)
    part = lambda how: marked.join(F.broadcast(marks), "_mark", how).drop("_mark")
    return part("left_anti").unionByName(settle(part("left_semi")))
