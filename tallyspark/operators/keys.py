"""Dense surrogate keys assigned in a sort order, without funnelling rows through one task.

A ``row_number`` over an unpartitioned window would move every row to a single
task. Instead the rows are range-sorted across partitions, each row takes its
position inside its partition, and each partition takes the count of the rows in
the partitions before it. Only one row per partition (the counts) is gathered.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id keeps the partition index above these bits and the row's
# position within its partition below them.
_ROW_BITS = 33


def sequence_keys(df: DataFrame, order: list[str], key_col: str, start: int,
                  cut: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``df`` with ``key_col`` = ``start`` + 1, 2, ... following ``order``.

    ``cut`` materialises the sorted rows once, so the partition counts and the
    positions come from the same sort.
    """
    placed = cut(df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_id")))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows")).select(
        "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    position = F.col("_id") - F.shiftleft(F.col("_part").cast("bigint"), _ROW_BITS)
    # One row per partition of the sort, so the offsets are bounded by the partition count.
    return placed.join(F.broadcast(offsets), "_part").withColumn(
        key_col, F.lit(start) + F.col("_offset") + position + 1).drop("_part", "_id", "_offset")
