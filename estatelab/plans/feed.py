"""Feed-monitoring jobs over the sale records of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatelab.operators import feed
from estatelab.operators.profile import profiled_columns
from estatelab.sources.tables import ARRIVAL_COL, SALE_TARGET, SALES, clean_sales, read_table

YEAR, MONTH, NEIGHBORHOOD = "YrSold", "MoSold", "Neighborhood"


def sales_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_sales(read_table(spark, data_dir, SALES), [YEAR, MONTH, ARRIVAL_COL])
    return feed.arrival_delay(clean, YEAR, MONTH, ARRIVAL_COL)


def monthly_sale_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_sales(read_table(spark, data_dir, SALES), [YEAR, MONTH, SALE_TARGET])
    return feed.monthly_prices(clean, YEAR, MONTH, SALE_TARGET)


def median_price_by_neighborhood_year(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_sales(read_table(spark, data_dir, SALES), [NEIGHBORHOOD, YEAR, SALE_TARGET])
    return feed.median_price_by(clean, NEIGHBORHOOD, YEAR, SALE_TARGET)


def missingness_by_sale_year(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, SALES)
    cols = profiled_columns(raw, exclude=[])
    return feed.missing_by_year(clean_sales(raw, cols), [c for c in cols], YEAR)


def approximate_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_sales(read_table(spark, data_dir, SALES), [NEIGHBORHOOD, SALE_TARGET])
    return feed.approximate_quartiles(clean, NEIGHBORHOOD, SALE_TARGET)


def approximate_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, SALES)
    return feed.approximate_levels(raw, profiled_columns(raw, exclude=[ARRIVAL_COL]))
