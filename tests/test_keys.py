from pyspark.sql import functions as F

from tallyspark.operators.keys import sequence_keys
from tallyspark.plans.warehouse import written


def test_sequence_keys_follow_order_across_partitions(spark):
    # Rows spread over many partitions, with repeated batch values and a null line number.
    rows = [(f"b{i % 7}", None if i == 13 else (i * 37) % 1000) for i in range(500)]
    df = spark.createDataFrame(rows, "batch string, line int").repartition(11)
    keyed = sequence_keys(df, ["batch", "line"], "k", 40, written(spark, "keys-test"))
    got = keyed.orderBy("k").collect()
    assert [r["k"] for r in got] == list(range(41, 541))
    expected = sorted(rows, key=lambda r: (r[0], -1 if r[1] is None else r[1]))
    assert [(r["batch"], r["line"]) for r in got] == expected


def test_sequence_keys_on_empty_input(spark):
    df = spark.range(0).select(F.col("id").cast("string").alias("batch"))
    keyed = sequence_keys(df, ["batch"], "k", 5, written(spark, "keys-test"))
    assert keyed.columns == ["batch", "k"]
    assert keyed.count() == 0
