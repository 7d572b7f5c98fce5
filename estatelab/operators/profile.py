"""Column profiles of a wide table: missing values, levels, skewness, zeros, shape.

Functions taking ``clean`` expect one row per record (see
``sources.tables.clean_sales``); functions taking ``raw`` compute
aggregates that copies of a row cannot change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelab.functions.stats import percent, sample_skewness, skew_band
from estatelab.operators.columns import (
    DISCRETE_BELOW,
    TEMPORAL_MARKERS,
    level_counts,
    numeric_columns,
    per_column,
    string_columns,
)
from estatelab.sources.tables import table_path


def _null_count(c: str):
    return F.count_if(F.col(c).isNull())


def missing_counts(clean: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """feature, n_missing for every column with at least one null."""
    cols = list(cols or clean.columns)
    return per_column(clean, cols, n_missing=_null_count).where(F.col("n_missing") > 0)


def missing_percent(clean: DataFrame, min_missing: int = 2, cols: Sequence[str] | None = None) -> DataFrame:
    """feature, role, n_missing, pct for columns with at least ``min_missing`` nulls.

    role is 'categorical' for string columns and 'numeric' otherwise; pct is
    100 x n_missing / rows, rounded half-to-even to 4 decimals.
    """
    cols = list(cols or clean.columns)
    strings = string_columns(clean)
    stats = per_column(clean, cols, n_missing=_null_count, n_rows=lambda c: F.count(F.lit(1)))
    return stats.where(F.col("n_missing") >= min_missing).select(
        "feature",
        F.when(F.col("feature").isin(strings), "categorical").otherwise("numeric").alias("role"),
        "n_missing",
        percent(F.col("n_missing"), F.col("n_rows")).alias("pct"),
    )


def role_expr(df: DataFrame, key: str, discrete_below: int = DISCRETE_BELOW):
    """Column expression assigning a role from 'feature' and 'n_levels'."""
    strings = string_columns(df)
    temporal = [c for c in numeric_columns(df, exclude=[key]) if any(m in c for m in TEMPORAL_MARKERS)]
    feature = F.col("feature")
    return (
        F.when(feature.isin(strings), "categorical")
        .when(feature == key, "key")
        .when(feature.isin(temporal), "temporal")
        .when(F.col("n_levels") < discrete_below, "discrete")
        .otherwise("continuous")
    )


def profiled_columns(df: DataFrame, exclude: Sequence[str]) -> list[str]:
    """String and numeric columns, in table order, minus ``exclude``."""
    keep = set(string_columns(df)) | set(numeric_columns(df))
    return [c for c in df.columns if c in keep and c not in set(exclude)]


def column_cardinality(raw: DataFrame, cols: Sequence[str]) -> DataFrame:
    """feature, n_levels: distinct values, null counted as one level."""
    return level_counts(raw, cols)


def column_roles(raw: DataFrame, cols: Sequence[str], key: str = "Id") -> DataFrame:
    """feature, role, n_levels for each column, roles from names, types and levels."""
    return level_counts(raw, cols).select("feature", role_expr(raw, key).alias("role"), "n_levels")


def numeric_skewness(clean: DataFrame, cols: Sequence[str]) -> DataFrame:
    """feature, skew (bias-corrected, 2 decimals half-to-even), band."""
    stats = per_column(clean, cols, skew=lambda c: sample_skewness(F.col(c).cast("double")))
    skew = F.bround(F.col("skew"), 2)
    return stats.select("feature", skew.alias("skew"), skew_band(skew).alias("band"))


def zero_counts(clean: DataFrame, cols: Sequence[str]) -> DataFrame:
    """feature, n_zero, has_zero; nulls are not zeros."""
    stats = per_column(clean, cols, n_zero=lambda c: F.count_if(F.col(c) == 0))
    return stats.select("feature", "n_zero", (F.col("n_zero") > 0).alias("has_zero"))


def profile_report(raw: DataFrame, clean: DataFrame, cols: Sequence[str], key: str = "Id") -> DataFrame:
    """One row per column: role, n_missing, pct_missing, n_levels, skew, has_zero.

    Two scans: level counts on the raw rows, and one aggregation of the
    per-record statistics on the clean rows; the per-column results (one
    row per column each) are joined.
    """
    numeric = set(numeric_columns(clean))

    def skew(c):
        if c in numeric:
            return sample_skewness(F.col(c).cast("double"))
        return F.lit(None).cast("double")

    def has_zero(c):
        if c in numeric:
            return F.bool_or(F.col(c) == 0)
        return F.lit(None).cast("boolean")

    stats = per_column(
        clean,
        cols,
        n_missing=_null_count,
        n_rows=lambda c: F.count(F.lit(1)),
        skew=skew,
        has_zero=has_zero,
    )
    levels = level_counts(raw, cols)
    return stats.join(levels, "feature").select(
        "feature",
        role_expr(clean, key).alias("role"),
        "n_missing",
        percent(F.col("n_missing"), F.col("n_rows")).alias("pct_missing"),
        "n_levels",
        F.bround(F.col("skew"), 2).alias("skew"),
        "has_zero",
    )


def table_shapes(spark: SparkSession, data_dir: str, names: Sequence[str]) -> DataFrame:
    """table_name, n_rows (all stored rows), n_cols, one row per table.

    Each count is answered from Parquet footers and the union runs as one job.
    """
    parts = []
    for name in names:
        df = spark.read.parquet(table_path(data_dir, name))
        parts.append(
            df.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).cast("int").alias("n_cols")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preview(df: DataFrame, key: str = "Id", n: int = 5) -> DataFrame:
    """The ``n`` records with the smallest keys, one row per key, columns unchanged.

    Only the key column is de-duplicated and ranked; the full rows are then
    fetched for those ``n`` keys through a broadcast of at most ``n`` rows.
    """
    first_keys = df.select(key).where(F.col(key).isNotNull()).distinct().orderBy(key).limit(n)
    rows = df.join(F.broadcast(first_keys), key, "left_semi")
    # copies are identical except that NaN != NaN, so de-duplicate on the key
    return rows.dropDuplicates([key]).orderBy(key).select(*df.columns)

