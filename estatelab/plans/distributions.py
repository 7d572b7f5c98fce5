"""Distribution and relationship jobs over the sale records of a data folder.

Continuous columns (and the zero-free subset that may be logged) are found
first with a small role pass over the raw rows; the main plan then runs on
one row per sale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelab.operators import distributions as dist
from estatelab.operators import relations
from estatelab.operators.columns import columns_with_role, non_temporal_numeric, numeric_roles, per_column
from estatelab.sources.tables import SALE_KEY, SALE_TARGET, SALES, clean_sales, read_table

AGE_COLUMNS = ("YearBuilt", "YearRemodAdd", "GarageYrBlt")
SALE_YEAR = "YrSold"


def continuous_columns(raw: DataFrame) -> list[str]:
    return columns_with_role(numeric_roles(raw, SALE_KEY), "continuous")


def positive_columns(raw: DataFrame, cols: list[str]) -> list[str]:
    """Columns whose every non-null value is above 0 (safe to log)."""
    if not cols:
        return []
    mins = per_column(raw, cols, vmin=lambda c: F.min(F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))))
    low = {r["feature"] for r in mins.collect() if r["vmin"] is not None and r["vmin"] <= 0}
    return [c for c in cols if c not in low]


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SALES)


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    cols = continuous_columns(raw)
    return dist.equal_width_histogram(clean_sales(raw, cols), cols, bins=25)


def auto_bin_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    cols = continuous_columns(raw)
    return dist.auto_bin_histogram(clean_sales(raw, cols), cols)


def numeric_density(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    cols = continuous_columns(raw)
    return dist.kernel_density(clean_sales(raw, cols), cols, points=200)


def _log_set(raw: DataFrame) -> list[str]:
    return positive_columns(raw, continuous_columns(raw))


def log_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    cols = _log_set(raw)
    return dist.log_box_stats(clean_sales(raw, cols), cols)


def log_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    cols = _log_set(raw)
    return dist.log_outliers(clean_sales(raw, cols), cols, SALE_KEY)


def log_log_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    cols = [c for c in _log_set(raw) if c != SALE_TARGET]
    return relations.log_pairs(clean_sales(raw, [*cols, SALE_TARGET]), cols, SALE_KEY, SALE_TARGET)


def age_vs_price(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_sales(_raw(spark, data_dir), [*AGE_COLUMNS, SALE_YEAR, SALE_TARGET])
    return relations.age_at_anchor(clean, AGE_COLUMNS, SALE_YEAR, SALE_KEY, SALE_TARGET)


def value_by_row(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    cols = non_temporal_numeric(raw, exclude=[SALE_KEY])
    return relations.value_by_key(clean_sales(raw, cols), cols, SALE_KEY)
