"""Type-2 history of a dimension from the lines of every loaded batch.

Applying batches one by one has a closed form: for each business key, walk its
appearances in batch order; a version opens at the first appearance and at
every appearance whose change hash differs from the previous one (the open
version's hash is always that of the latest appearance), and it closes when the
next version opens. Two windows partitioned by the business key compute this in
one sort: each key appears at most once per batch, so a window partition holds
at most one row per batch, however hot the key is in the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.dates import stamp_time
from tallyspark.session import BROADCAST_ROWS

# Expiration of a version that is still open.
OPEN_END = "9999-12-31 23:59:59"


def history(appearances: DataFrame, key: str, order_col: str = "batch_ts") -> DataFrame:
    """Versions of a dimension.

    ``appearances`` has one row per (key, batch) with ``batch_ts``, ``row_hash``, the
    attribute columns and ``order_col`` (the order in which batches are applied).
    Returns one row per version with ``version``, ``effective_date``,
    ``expiration_date``, ``is_current``, ``opened_batch_ts`` and the attributes of
    the line that opened it.
    """
    by_key = Window.partitionBy(key).orderBy(order_col)
    changes = (
        appearances.withColumn("_prev_hash", F.lag("row_hash").over(by_key))
        .where(F.col("_prev_hash").isNull() | (F.col("_prev_hash") != F.col("row_hash")))
        .drop("_prev_hash")
    )
    versions = (
        changes.withColumn("version", F.row_number().over(by_key).cast("int"))
        .withColumn("effective_date", stamp_time("batch_ts"))
        .withColumn("_next_open", F.lead(stamp_time("batch_ts")).over(by_key))
        .withColumn("_has_next", F.lead(F.lit(True)).over(by_key))
    )
    return (
        versions.withColumn(
            "expiration_date",
            F.when(F.col("_has_next"), F.col("_next_open")).otherwise(F.lit(OPEN_END).cast("timestamp_ntz")),
        )
        .withColumn("is_current", F.col("_has_next").isNull())
        .withColumnRenamed("batch_ts", "opened_batch_ts")
        .drop("_next_open", "_has_next")
    )


def version_at(rows: DataFrame, versions: DataFrame, key: str, order_col: str = "batch_order") -> DataFrame:
    """``rows`` with ``version``, the version of their ``key`` that was open after their batch was applied.

    Both inputs carry ``key`` and ``order_col``; ``versions`` also ``version``. Each key has its versions in one list,
    at most one per batch, so rows are joined by their key alone. A short list of versions is sent to the rows.
    The list is searched by halving, as it grows with the number of batches.
    """
    opened = versions.groupBy(key).agg(F.array_sort(F.collect_list(F.struct(order_col, "version"))).alias("_opened")).withColumn(
        "_steps", F.expr("transform(sequence(length(bin(size(_opened))) - 1, 0, -1), i -> shiftleft(1, i))"))
    if versions.count() <= BROADCAST_ROWS:
        opened = F.broadcast(opened)
    count = f"aggregate(_steps, 0, (n, step) -> IF(try_element_at(_opened, n + step).{order_col} <= {order_col}, n + step, n))"
    return rows.join(opened, key, "left").withColumn(
        "version", F.expr(f"try_element_at(_opened, nullif({count}, 0)).version")).drop("_opened", "_steps")
