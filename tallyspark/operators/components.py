"""Connected components of a large graph, with joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.session import scratch_root


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``label``, the smallest id reachable from it, for every id in ``links`` (columns a, b).

    Each round takes the smallest label among an id's neighbours and then that label's own label,
    so labels travel in doubling steps. Rounds are cut by checkpoints in the shared folder.
    """
    scratch_root(links.sparkSession)
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy("a").agg(F.min("b").alias("label")).select(
        F.col("a").alias("id"), F.least("a", "label").alias("label")).checkpoint()
    while True:
        near = both.join(labels, both.b == labels.id).groupBy("a").agg(F.min("label").alias("near"))
        low = labels.join(near, labels.id == near.a).select("id", "label", F.least("label", "near").alias("low"))
        of_label = labels.select(F.col("id").alias("low"), F.col("label").alias("jump"))
        moved = low.join(of_label, "low").select("id", F.least("low", "jump").alias("new"), "label").checkpoint()
        labels = moved.select("id", F.col("new").alias("label"))
        if moved.where("new != label").isEmpty():
            return labels
