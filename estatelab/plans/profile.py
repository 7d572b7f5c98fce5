"""Profiling jobs over the sale records of a data folder.

Each job reads ``house_sales`` from ``data_dir`` and returns a DataFrame;
nothing is collected except the small per-column role decisions some
jobs need before they can build their plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelab.operators import profile, targets
from estatelab.operators.columns import (
    columns_with_role,
    numeric_columns,
    numeric_roles,
    string_columns,
    temporal_columns,
)
from estatelab.session import new_output_dir
from estatelab.sources.tables import (
    ARRIVAL_COL,
    CLASS_LABELS,
    FEATURE_LINES,
    FLOWER_LINES,
    PENDING,
    REMARKS,
    SALE_KEY,
    SALE_TARGET,
    SALES,
    clean_sales,
    distinct_wide_rows,
    normalise_missing,
    read_table,
)

PROJECT_TABLES = (SALES, PENDING, REMARKS, FEATURE_LINES, FLOWER_LINES, CLASS_LABELS)


def _sales(spark: SparkSession, data_dir: str, cols=None) -> tuple[DataFrame, DataFrame]:
    """Raw rows, and one row per sale of the key plus ``cols`` (all when None)."""
    raw = read_table(spark, data_dir, SALES)
    if callable(cols):
        cols = cols(raw)
    return raw, clean_sales(raw, cols)


def _categories_and_target(raw: DataFrame) -> list[str]:
    return [*string_columns(raw), SALE_TARGET]


def _profiled(df: DataFrame) -> list[str]:
    return profile.profiled_columns(df, exclude=[ARRIVAL_COL])


def load_sales_clean(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the sale records with NaN as null and one row per sale; return the written table."""
    clean = distinct_wide_rows(normalise_missing(read_table(spark, data_dir, SALES)))
    out = out or new_output_dir(spark, "sales_clean")
    clean.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of each of the project's stored tables."""
    return profile.table_shapes(spark, data_dir, PROJECT_TABLES)


def preview_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five sales with the smallest keys, values as stored."""
    return profile.preview(read_table(spark, data_dir, SALES), SALE_KEY, 5)


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    _, clean = _sales(spark, data_dir, _profiled)
    return profile.missing_counts(clean)


def missing_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    _, clean = _sales(spark, data_dir, _profiled)
    return profile.missing_percent(clean, min_missing=2)


def column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    raw, _ = _sales(spark, data_dir)
    return profile.column_cardinality(raw, _profiled(raw))


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    raw, _ = _sales(spark, data_dir)
    return profile.column_roles(raw, _profiled(raw), SALE_KEY)


def numeric_skewness(spark: SparkSession, data_dir: str) -> DataFrame:
    _, clean = _sales(spark, data_dir, numeric_columns)
    return profile.numeric_skewness(clean, numeric_columns(clean))


def zero_free_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    _, clean = _sales(spark, data_dir, numeric_columns)
    return profile.zero_counts(clean, numeric_columns(clean, exclude=[SALE_KEY]))


def house_profile_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Profile every column and write the profile table; return the written table."""
    raw, clean = _sales(spark, data_dir, _profiled)
    report = profile.profile_report(raw, clean, _profiled(raw), SALE_KEY)
    out = out or new_output_dir(spark, "house_profile")
    report.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def target_median_by_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median price where a column is missing and where it is not, for columns with 2 or more missing values.

    Copies are removed from marks of what is present, not from the values
    themselves, and only once: the marks are stored for the passes that follow.
    """
    raw, _ = _sales(spark, data_dir)
    values = normalise_missing(raw).select(_profiled(raw))
    # a column has no more missing values without copies than with them
    gaps = [r["feature"] for r in profile.missing_counts(values).where("n_missing > 1").collect()]
    marks = [F.when(F.col(c).isNotNull(), True).alias(c) for c in gaps if c not in (SALE_KEY, SALE_TARGET)]
    # rows that share a key but differ in any column stay apart; the hash passes over nulls, so their places are hashed too
    row = F.xxhash64(*values.columns, *[F.col(c).isNull() for c in values.columns]).alias("_row")
    marked = values.select(SALE_KEY, SALE_TARGET, *marks, row)
    out = new_output_dir(spark, "missing_marks")
    clean_sales(marked).drop("_row").write.parquet(out)
    return targets.median_by_missingness(spark.read.parquet(out), gaps or [SALE_TARGET], SALE_TARGET, min_missing=2)


def target_median_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    _, clean = _sales(spark, data_dir, lambda raw: [*temporal_columns(raw, SALE_KEY), SALE_TARGET])
    return targets.median_by_value(clean, temporal_columns(clean, SALE_KEY), SALE_TARGET, "bigint")


def target_median_by_discrete(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, SALES)
    discrete = columns_with_role(numeric_roles(raw, SALE_KEY), "discrete")
    clean = clean_sales(raw, [*discrete, SALE_TARGET])
    return targets.median_by_value(clean, discrete, SALE_TARGET, "double")


def target_median_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    _, clean = _sales(spark, data_dir, _categories_and_target)
    return targets.median_by_value(clean, string_columns(clean), SALE_TARGET, "string")


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    _, clean = _sales(spark, data_dir, _categories_and_target)
    return targets.category_share(clean, string_columns(clean), SALE_TARGET)


def category_target_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    _, clean = _sales(spark, data_dir, _categories_and_target)
    return targets.category_target_mean(clean, string_columns(clean), SALE_TARGET)


def rank_categories_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    _, clean = _sales(spark, data_dir, _categories_and_target)
    return targets.rank_by_mean(targets.category_target_mean(clean, string_columns(clean), SALE_TARGET))
