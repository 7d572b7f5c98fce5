"""Statistical column expressions used inside aggregations."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def sample_skewness(col: Column) -> Column:
    """Bias-corrected sample skewness G1 of the non-null values (aggregate).

    ``F.skewness`` gives the population form g1 = m3 / m2^1.5; G1 multiplies
    it by sqrt(n(n-1)) / (n-2).  Null for fewer than 3 values, 0 for a
    constant column (g1 is undefined there, but no asymmetry exists).
    """
    n = F.count(col).cast("double")
    g1 = F.skewness(col)
    corrected = g1 * F.sqrt(n * (n - 1)) / (n - 2)
    return (
        F.when(n < 3, F.lit(None).cast("double"))
        .when(F.min(col) == F.max(col), F.lit(0.0))
        .otherwise(corrected)
    )


def skew_band(skew: Column) -> Column:
    """'high' above 1 in magnitude, 'moderate' from 0.5 to 1, else 'symmetric'."""
    mag = F.abs(skew)
    return (
        F.when(skew.isNull(), F.lit(None).cast("string"))
        .when(mag > 1, F.lit("high"))
        .when(mag >= 0.5, F.lit("moderate"))
        .otherwise(F.lit("symmetric"))
    )


def percent(part: Column, whole: Column, digits: int = 4) -> Column:
    """100 x part / whole, rounded half-to-even."""
    return F.bround(F.try_divide(part.cast("double") * 100.0, whole.cast("double")), digits)


SQRT_TWO_PI = math.sqrt(2.0 * math.pi)
