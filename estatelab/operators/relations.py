"""Long tables that put each column beside the target or the row key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelab.operators.columns import long_values


def age_at_anchor(df: DataFrame, cols: Sequence[str], anchor: str, key: str, target: str) -> DataFrame:
    """key, feature, age = anchor - year, target; rows with a null year are left out."""
    ages = df.select(key, F.col(target).alias("_target"), *[(F.col(anchor) - F.col(c)).alias(c) for c in cols])
    return (
        long_values(ages, cols, ids=[key, "_target"], cast="int", value="age")
        .where(F.col("age").isNotNull())
        .select(key, "feature", "age", F.col("_target").alias(target))
    )


def log_pairs(df: DataFrame, cols: Sequence[str], key: str, target: str) -> DataFrame:
    """key, feature, log_x, log_y = ln(column), ln(target) for non-null values."""
    logs = df.select(key, F.log(F.col(target).cast("double")).alias("log_y"), *[F.log(F.col(c).cast("double")).alias(c) for c in cols])
    return (
        long_values(logs, cols, ids=[key, "log_y"], value="log_x")
        .where(F.col("log_x").isNotNull())
        .select(key, "feature", "log_x", "log_y")
    )


def value_by_key(df: DataFrame, cols: Sequence[str], key: str) -> DataFrame:
    """key, feature, value (double) for every non-null value."""
    return long_values(df, cols, ids=[key]).where(F.col("value").isNotNull()).select(key, "feature", "value")
