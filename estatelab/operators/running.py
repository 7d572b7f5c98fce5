"""Running totals and ranks over groups of any size, spread over tasks.

A window puts all rows of a group into one task.  Here rows are sorted across
the cluster first, so a large group covers several tasks; each task adds up its
own stretch and starts from the sum of the stretches before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelab.operators.joins import checked_broadcast
from estatelab.session import cut_lineage


def running_total(df: DataFrame, group: str, order: Sequence[Column], amount: Column, name: str) -> DataFrame:
    """``df`` with ``name``, the sum of ``amount`` over the group's rows up to and including this one.

    ``order`` must tell all rows of a group apart.  ``group`` is not null.
    """
    amounts = df.withColumn("_amount", amount)
    # stored once, so that every later step sees the same stretches
    placed = cut_lineage(amounts.repartitionByRange(F.col(group), *order).withColumn("_stretch", F.spark_partition_id()))
    stretches = placed.groupBy(group, "_stretch").agg(F.sum("_amount").alias("_total"))
    earlier = Window.partitionBy(group).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = stretches.select(group, "_stretch", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start"))
    here = Window.partitionBy(group, "_stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        placed.withColumn("_here", F.sum("_amount").over(here))
        .join(checked_broadcast(starts), [group, "_stretch"])
        .withColumn(name, F.col("_start") + F.col("_here"))
        .drop("_amount", "_stretch", "_here", "_start")
    )
