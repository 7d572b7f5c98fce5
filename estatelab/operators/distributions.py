"""Distribution tables of numeric columns: the data behind histograms, density
curves and box plots, plus the rows beyond the whiskers.

Per-column statistics (n, min, max, quartiles) are computed as one row per
column and broadcast back to the long (feature, value) rows.  Their size is
bounded by the number of columns, never by the data.  Bin grids are
generated by Spark from those statistics, so empty bins appear without a
driver loop.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelab.functions.stats import SQRT_TWO_PI
from estatelab.operators.columns import long_values
from estatelab.operators.quantiles import exact_quantiles
from estatelab.session import cut_lineage

# exp(-z^2/2) is exactly 0.0 in double precision once z exceeds about 38.6,
# so kernel terms farther than this many bandwidths add nothing and are skipped.
KERNEL_REACH = 40.0
# Values within a cell this many bandwidths wide are summed as one series around its centre.
# Up to KERNEL_REACH bandwidths away, the terms left out stay below 1e-11 of the sum.
CELL_WIDTH = 0.1
SERIES_TERMS = 20


def _long(df: DataFrame, cols: Sequence[str], ids: Sequence[str] = ()) -> DataFrame:
    return long_values(df, cols, ids=ids).where(F.col("value").isNotNull())


def _bounds(long: DataFrame) -> DataFrame:
    return long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("vmin"), F.max("value").alias("vmax")
    )


def _bin_counts(long: DataFrame, edges: DataFrame) -> DataFrame:
    """Count values per bin and add the empty bins of each column's grid.

    ``edges`` holds feature, lo0, width, k (one row per column).
    """
    b = F.broadcast(edges)
    binned = long.join(b, "feature").select(
        "feature",
        F.least(F.col("k"), F.floor((F.col("value") - F.col("lo0")) / F.col("width")) + 1).cast("int").alias("bin"),
    )
    counts = binned.groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = edges.select("feature", "lo0", "width", F.explode(F.sequence(F.lit(1), F.col("k").cast("int"))).alias("bin"))
    return grid.join(counts, ["feature", "bin"], "left").select(
        "feature",
        "bin",
        (F.col("lo0") + (F.col("bin") - 1) * F.col("width")).alias("lo"),
        (F.col("lo0") + F.col("bin") * F.col("width")).alias("hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def equal_width_histogram(df: DataFrame, cols: Sequence[str], bins: int = 25) -> DataFrame:
    """feature, bin, lo, hi, n: ``bins`` equal bins from min to max, max in the last.

    A constant column v spans v - 0.5 to v + 0.5.  Nulls are ignored.
    """
    long = _long(df, cols)
    bounds = _bounds(long)
    const = F.col("vmin") == F.col("vmax")
    lo0 = F.when(const, F.col("vmin") - 0.5).otherwise(F.col("vmin"))
    hi0 = F.when(const, F.col("vmax") + 0.5).otherwise(F.col("vmax"))
    edges = bounds.select("feature", lo0.alias("lo0"), ((hi0 - lo0) / bins).alias("width"), F.lit(bins).alias("k"))
    return _bin_counts(long, edges)


def auto_bin_histogram(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """feature, bin, lo, hi, n with the bin width chosen per column.

    width = min(Sturges, Freedman-Diaconis) when the latter is positive,
    else Sturges; k = max(1, ceil(range / width)); a constant column gets
    one bin over v - 0.5 to v + 0.5.  Quartiles are exact.
    """
    long = _long(df, cols)
    stats = exact_quantiles(long, [0.25, 0.75])
    n = F.col("n").cast("double")
    r = F.col("vmax") - F.col("vmin")
    sturges = r / (F.log2(n) + 1)
    fd = 2 * (F.col("q")[1] - F.col("q")[0]) * F.pow(n, -1.0 / 3.0)
    width = F.when(fd > 0, F.least(sturges, fd)).otherwise(sturges)
    const = r == 0
    k = F.when(const, F.lit(1)).otherwise(F.greatest(F.lit(1), F.ceil(r / width))).cast("int")
    lo0 = F.when(const, F.col("vmin") - 0.5).otherwise(F.col("vmin"))
    edges = stats.select(
        "feature",
        lo0.alias("lo0"),
        F.when(const, F.lit(1.0)).otherwise(r / k).alias("width"),
        k.alias("k"),
    )
    return _bin_counts(long, edges)


def kernel_density(df: DataFrame, cols: Sequence[str], points: int = 200) -> DataFrame:
    """feature, point, x, density: Gaussian KDE on ``points`` evenly spaced x.

    Bandwidth h = sample standard deviation x n^(-1/5).  A fast Gauss
    transform: with the distances a of a grid point and b of a value from the
    centre of a cell, in bandwidths, the kernel exp(-(a - b)^2 / 2) is
    exp(-a^2 / 2) times a power series in a, whose coefficients exp(-b^2 / 2)
    b^k / k! one aggregation adds up for all values of the cell.  Only cells meet
    grid points, so the rows are read once and never copied.  Columns with fewer
    than 2 distinct values are skipped.
    """
    long = _long(df, cols)
    stats = long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp("value").alias("s"),
        F.min("value").alias("vmin"),
        F.max("value").alias("vmax"),
    ).where(F.col("vmin") < F.col("vmax"))
    stats = stats.select(
        "feature",
        "n",
        "vmin",
        "vmax",
        (F.col("s") * F.pow(F.col("n").cast("double"), -0.2)).alias("h"),
        ((F.col("vmax") - F.col("vmin")) / (points - 1)).alias("step"),
    )
    stats = cut_lineage(stats)
    cell = F.floor((F.col("value") - F.col("vmin")) / (CELL_WIDTH * F.col("h")))
    placed = long.join(F.broadcast(stats), "feature").withColumn("cell", cell)
    centre = F.col("vmin") + (F.col("cell") + 0.5) * CELL_WIDTH * F.col("h")
    placed = placed.withColumn("b", (F.col("value") - centre) / F.col("h")).withColumn("t", F.exp(-0.5 * F.col("b") * F.col("b")))
    powers = accumulate(range(1, SERIES_TERMS), lambda power, _: power * F.col("b"), initial=F.col("t"))
    series = [(F.sum(power) / math.factorial(k)).alias(f"m{k}") for k, power in enumerate(powers)]
    moments = placed.groupBy("feature", "cell").agg(*series)
    cells = moments.join(F.broadcast(stats.select("feature", "h", "vmin", "step")), "feature").withColumn("centre", centre)
    reach = F.lit(KERNEL_REACH) * F.col("h")
    first = F.greatest(F.lit(0), F.ceil((F.col("centre") - reach - F.col("vmin")) / F.col("step"))).cast("int")
    last = F.least(F.lit(points - 1), F.floor((F.col("centre") + reach - F.col("vmin")) / F.col("step"))).cast("int")
    near = cells.withColumns({"j0": first, "j1": last}).where("j0 <= j1").withColumn("j", F.explode(F.sequence("j0", "j1")))
    near = near.withColumn("a", (F.col("j") * F.col("step") + F.col("vmin") - F.col("centre")) / F.col("h"))
    total = F.col(f"m{SERIES_TERMS - 1}")
    for k in reversed(range(SERIES_TERMS - 1)):
        total = total * F.col("a") + F.col(f"m{k}")
    sums = near.groupBy("feature", "j").agg(F.sum(F.exp(-0.5 * F.col("a") * F.col("a")) * total).alias("k_sum"))
    grid = stats.select("feature", "n", "h", "vmin", "vmax", "step", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("j"))
    gx = F.when(F.col("j") == points - 1, F.col("vmax")).otherwise(F.col("j") * F.col("step") + F.col("vmin"))
    return grid.join(sums, ["feature", "j"], "left").select(
        "feature",
        (F.col("j") + 1).cast("int").alias("point"),
        gx.alias("x"),
        (F.coalesce(F.col("k_sum"), F.lit(0.0)) / (F.col("n") * F.col("h") * F.lit(SQRT_TWO_PI))).alias("density"),
    )


def log_box_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """feature, n, q1, median, q3, lo, hi of ln(x) per column.

    Quartiles interpolate linearly between order statistics.  Whiskers end
    at the most extreme log value within 1.5 IQR of the box, never inside it.
    """
    long = _long(df, cols).withColumn("value", F.log(F.col("value")))
    quart = exact_quantiles(long, [0.25, 0.5, 0.75]).select(
        "feature", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3")
    )
    iqr = F.col("q3") - F.col("q1")
    fences = quart.select(
        "feature", "n", "q1", "median", "q3",
        (F.col("q1") - 1.5 * iqr).alias("lo_fence"), (F.col("q3") + 1.5 * iqr).alias("hi_fence"),
    )
    whiskers = (
        long.join(F.broadcast(fences.select("feature", "lo_fence", "hi_fence")), "feature")
        .groupBy("feature")
        .agg(
            F.min(F.when(F.col("value") >= F.col("lo_fence"), F.col("value"))).alias("w_lo"),
            F.max(F.when(F.col("value") <= F.col("hi_fence"), F.col("value"))).alias("w_hi"),
        )
    )
    return fences.join(whiskers, "feature").select(
        "feature", "n", "q1", "median", "q3",
        F.least(F.col("w_lo"), F.col("q1")).alias("lo"),
        F.greatest(F.col("w_hi"), F.col("q3")).alias("hi"),
    )


def log_outliers(df: DataFrame, cols: Sequence[str], key: str, box: DataFrame | None = None) -> DataFrame:
    """key, feature, value, log_value for values whose log lies beyond the whiskers."""
    box = box if box is not None else log_box_stats(df, cols)
    long = _long(df, cols, ids=[key])
    return (
        long.join(F.broadcast(box.select("feature", "lo", "hi")), "feature")
        .withColumn("log_value", F.log(F.col("value")))
        .where((F.col("log_value") < F.col("lo")) | (F.col("log_value") > F.col("hi")))
        .select(key, "feature", "value", "log_value")
    )
