"""How the target relates to each column: medians, means, shares and ranks per level.

All functions take one row per record.  Each unpivots the columns it
studies to (feature, value, target) rows, so one scan serves every column.
Medians are exact and need bounded memory, also for a level that holds a third
of all rows; ranks of a column with very many levels are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelab.operators.columns import long_values
from estatelab.operators.quantiles import aggregate_with_median
from estatelab.operators.running import running_total

# the target travels beside the unpivoted columns under its own name, so a
# column list that includes the target itself stays unambiguous
TARGET = "_target"


def _with_target(df: DataFrame, target: str) -> DataFrame:
    return df.withColumn(TARGET, F.col(target))


def median_by_value(df: DataFrame, cols: Sequence[str], target: str, value_type: str) -> DataFrame:
    """feature, value, n, median_target per non-null value of each column."""
    long = long_values(_with_target(df, target), cols, ids=[TARGET], cast=value_type)
    rows = long.where(F.col("value").isNotNull())
    return aggregate_with_median(rows, ["feature", "value"], TARGET, "median_target", [F.count(F.lit(1)).alias("n")])


def median_by_missingness(df: DataFrame, cols: Sequence[str], target: str, min_missing: int = 2) -> DataFrame:
    """feature, is_missing, n, median_target for columns with at least ``min_missing`` nulls.

    The null counts that pick the columns come from the same grouped rows.
    """
    flags = df.select(F.col(target).alias(TARGET), *[F.col(c).isNull().alias(c) for c in cols])
    rows = flags.unpivot([TARGET], list(cols), "feature", "is_missing")
    grouped = aggregate_with_median(rows, ["feature", "is_missing"], TARGET, "median_target", [F.count(F.lit(1)).alias("n")])
    missing = F.sum(F.when(F.col("is_missing"), F.col("n")).otherwise(0)).over(Window.partitionBy("feature"))
    return grouped.withColumn("_missing", missing).where(F.col("_missing") >= min_missing).drop("_missing")


def level_target_stats(df: DataFrame, cols: Sequence[str], target: str) -> DataFrame:
    """feature, value, n_rows, n_target, sum_target, mean_target per level, nulls included.

    ``n_target`` counts rows with a non-null target; the null level is kept
    so callers can count all rows of a column without another pass.
    """
    long = long_values(_with_target(df, target), cols, ids=[TARGET], cast="string")
    return long.groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.col(TARGET)).alias("n_target"),
        F.sum(F.col(TARGET).cast("double")).alias("sum_target"),
        F.avg(F.col(TARGET).cast("double")).alias("mean_target"),
    )


def category_share(df: DataFrame, cols: Sequence[str], target: str) -> DataFrame:
    """feature, value, n, share: rows with the level and a target, over all rows."""
    stats = level_target_stats(df, cols, target)
    totals = stats.groupBy("feature").agg(F.sum("n_rows").alias("_total"))
    return (
        stats.join(F.broadcast(totals), "feature")
        .where(F.col("value").isNotNull())
        .select("feature", "value", F.col("n_target").alias("n"), (F.col("n_target") / F.col("_total")).alias("share"))
    )


def category_target_mean(df: DataFrame, cols: Sequence[str], target: str) -> DataFrame:
    """feature, value, n, mean_target per non-null level."""
    stats = level_target_stats(df, cols, target)
    return stats.where(F.col("value").isNotNull()).select(
        "feature", "value", F.col("n_rows").alias("n"), "mean_target"
    )


def rank_by_mean(means: DataFrame, mean_col: str = "mean_target", digits: int = 10) -> DataFrame:
    """feature, value, rank: levels ordered by mean (rounded), ties by value, from 0.

    Levels, not records, are sorted, and those of one column over several tasks.
    """
    order = [F.round(F.col(mean_col), digits).asc_nulls_last(), F.col("value").asc()]
    ranked = running_total(means.select("feature", "value", mean_col), "feature", order, F.lit(1), "place")
    return ranked.select("feature", "value", (F.col("place") - 1).cast("int").alias("rank"))
