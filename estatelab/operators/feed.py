"""Monitoring the sale feed: arrival delays, monthly prices, missing-value drift,
and approximate summaries for inputs too large for exact ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelab.functions.stats import percent
from estatelab.operators.columns import approx_level_counts
from estatelab.operators.quantiles import aggregate_with_median

SECONDS_PER_DAY = 86400


def month_start(year: str, month: str):
    """First instant of the month in UTC, as a timestamp."""
    return F.make_timestamp(F.col(year), F.col(month), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


def arrival_delay(df: DataFrame, year: str, month: str, arrived: str) -> DataFrame:
    """yr_sold, mo_sold, n_sales, median_delay_days, max_delay_days, last_arrival per sale month.

    delay_days = whole days from the month start to the arrival, rounded down.
    """
    seconds = F.unix_seconds(F.col(arrived)) - F.unix_seconds(month_start(year, month))
    delays = df.select(
        F.col(year).alias("yr_sold"), F.col(month).alias("mo_sold"), F.col(arrived).alias("arrived"),
        F.floor(seconds / SECONDS_PER_DAY).cast("long").alias("delay"),
    )
    others = [
        F.count(F.lit(1)).alias("n_sales"), F.max("delay").alias("max_delay_days"), F.max("arrived").alias("last_arrival"),
    ]
    found = aggregate_with_median(delays, ["yr_sold", "mo_sold"], "delay", "median_delay_days", others)
    return found.select("yr_sold", "mo_sold", "n_sales", "median_delay_days", "max_delay_days", "last_arrival")


def monthly_prices(df: DataFrame, year: str, month: str, price: str) -> DataFrame:
    """yr_sold, mo_sold, n, median_price, mean_price per sale month."""
    prices = df.select(F.col(year).alias("yr_sold"), F.col(month).alias("mo_sold"), F.col(price).alias("price"))
    others = [F.count(F.lit(1)).alias("n"), F.avg(F.col("price").cast("double")).alias("mean_price")]
    found = aggregate_with_median(prices, ["yr_sold", "mo_sold"], "price", "median_price", others)
    return found.select("yr_sold", "mo_sold", "n", "median_price", "mean_price")


def median_price_by(df: DataFrame, group: str, year: str, price: str) -> DataFrame:
    """neighborhood, yr_sold, n, median_price per group value and year."""
    prices = df.select(F.col(group).alias("neighborhood"), F.col(year).alias("yr_sold"), F.col(price).alias("price"))
    counts = [F.count(F.lit(1)).alias("n")]
    return aggregate_with_median(prices, ["neighborhood", "yr_sold"], "price", "median_price", counts)


def missing_by_year(df: DataFrame, cols: Sequence[str], year: str) -> DataFrame:
    """feature, yr_sold, n_sales, n_missing, pct for columns with any null overall.

    One aggregation per year gives every column's null count; the columns
    without nulls are then dropped using the per-column totals of those
    (few) rows, so no separate pass is needed.
    """
    per_year = df.groupBy(F.col(year).alias("yr_sold")).agg(
        F.count(F.lit(1)).alias("n_sales"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in cols],
    )
    long = per_year.unpivot(["yr_sold", "n_sales"], list(cols), "feature", "n_missing")
    total = F.sum("n_missing").over(Window.partitionBy("feature"))
    return (
        long.withColumn("_total", total)
        .where(F.col("_total") > 0)
        .select("feature", "yr_sold", "n_sales", "n_missing", percent(F.col("n_missing"), F.col("n_sales")).alias("pct"))
    )


def approximate_quartiles(df: DataFrame, group: str, value: str, accuracy: int = 10_000) -> DataFrame:
    """neighborhood, n, q25, q50, q75 with rank error at most n / accuracy.

    ``percentile_approx`` keeps a bounded sketch per group, so a group
    holding a third of all rows costs the same memory as a small one.
    """
    q = F.percentile_approx(F.col(value).cast("double"), [0.25, 0.5, 0.75], accuracy)
    return df.groupBy(F.col(group).alias("neighborhood")).agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "neighborhood", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75")
    )


def approximate_levels(df: DataFrame, cols: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """feature, approx_levels: HyperLogLog++ distinct counts of non-null values.

    One pass over the rows; only fixed-size sketches are shuffled.  ``rsd``
    0.01 keeps the error well inside 5%.  NaN counts as null.
    """
    return approx_level_counts(df, cols, rsd)
