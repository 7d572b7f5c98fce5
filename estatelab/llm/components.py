"""Connected components of a link table, by label propagation with shortcuts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelab.session import cut_lineage


def _without_estimate(df: DataFrame) -> DataFrame:
    """``df`` with its size unknown: the estimate's digits double with each round and would fill the memory."""
    session = df.sparkSession
    return DataFrame(session._jsparkSession.createDataFrame(df._jdf.toJavaRDD(), df._jdf.schema()), session)


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """One row per linked id: id and component, the smallest id it can reach.

    Each round gives every id the smallest label among its neighbours' and
    its own, then the label of that label, so long chains shrink fast.
    Labels are aggregated before they move, so an id with very many links
    costs one row per task.  Rounds are cut off from each other with
    checkpoints in the cluster's shared folder; nothing but a count reaches
    the driver.
    """
    both = links.select(F.col(a).alias("id"), F.col(b).alias("other")).where("id != other")
    edges = cut_lineage(both.union(both.select("other", "id")).distinct())
    labels = edges.groupBy("id").agg(F.min("other").alias("m")).select("id", F.least("id", "m").alias("component"))
    labels = cut_lineage(labels)
    while True:
        seen = (
            edges.join(labels.select(F.col("id").alias("other"), "component"), "other")
            .groupBy("id")
            .agg(F.min("component").alias("near"))
        )
        lower = labels.join(seen, "id").select("id", "component", F.least("component", "near").alias("next"))
        roots = labels.select(F.col("id").alias("next"), F.col("component").alias("root"))
        new = lower.join(roots, "next", "left").select(
            "id", F.least("next", "root").alias("component"), (F.col("component") != F.least("next", "root")).alias("moved")
        )
        new = _without_estimate(cut_lineage(new))
        if new.where("moved").isEmpty():
            return new.select("id", "component")
        labels = new.select("id", "component")
