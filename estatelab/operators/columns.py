"""Column roles and the long (feature, value) form used by the profilers.

Every profiler works on all columns of a wide table in one aggregation:
either one row of per-column aggregates turned into one row per column,
or the table unpivoted to (feature, value) rows and grouped, so the number
of scans never grows with the number of columns.

Roles follow the analysis notebook the library re-implements:

* categorical - string columns;
* key - the row key (``Id``);
* temporal - numeric, name contains ``Yr`` or ``Year`` (case-sensitive);
* discrete - other numeric columns with fewer than 25 distinct values,
  a missing value counting as one;
* continuous - every remaining numeric column, the target included.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StringType

from estatelab.functions.numbers import nan_to_null

TEMPORAL_MARKERS = ("Yr", "Year")
DISCRETE_BELOW = 25
# Linear counting inside approx_count_distinct cannot report more than 25
# for 24 or fewer distinct values, so an estimate above this is certainly
# 25 or more; only columns at or below it need an exact distinct count.
SURELY_MANY_LEVELS = 30


def string_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name not in skip]


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in skip]


def is_temporal(name: str, markers: Sequence[str] = TEMPORAL_MARKERS) -> bool:
    return any(m in name for m in markers)


def temporal_columns(df: DataFrame, key: str = "Id", markers: Sequence[str] = TEMPORAL_MARKERS) -> list[str]:
    return [c for c in numeric_columns(df, exclude=[key]) if is_temporal(c, markers)]


def non_temporal_numeric(df: DataFrame, exclude: Iterable[str] = ("Id",)) -> list[str]:
    """Numeric columns that may be discrete or continuous."""
    return [c for c in numeric_columns(df, exclude=exclude) if not is_temporal(c)]


def per_column(df: DataFrame, cols: Sequence[str], **stats: Callable[[str], Column]) -> DataFrame:
    """One aggregation over ``df``; returns one row per column: feature, then each stat.

    ``stats`` maps an output name to a function building the aggregate for a
    column name; every column's aggregate must have the same type.
    """
    if not cols:
        raise ValueError("per_column needs at least one column")
    rows = [
        F.struct(F.lit(c).alias("feature"), *[fn(c).alias(name) for name, fn in stats.items()])
        for c in cols
    ]
    return df.agg(F.array(*rows).alias("_cols")).select(F.inline("_cols"))


def long_values(
    df: DataFrame,
    cols: Sequence[str],
    ids: Sequence[str] = (),
    cast: str = "double",
    value: str = "value",
) -> DataFrame:
    """Unpivot ``cols`` (cast to one type) into (ids..., feature, value) rows."""
    return df.select(*ids, *cols).unpivot(
        list(ids), [F.col(c).cast(cast).alias(c) for c in cols], "feature", value
    )


def long_mixed(df: DataFrame, cols: Sequence[str], ids: Sequence[str] = ()) -> DataFrame:
    """Unpivot columns of any type to (ids..., feature, num, str).

    Fractional numbers land in ``num`` (as double, NaN as null), whole numbers
    and strings in ``str``, where large keys keep every digit; the other slot
    is null.  A null value has both slots null.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    values = []
    for c in cols:
        if isinstance(types[c], (StringType, IntegralType)):
            v = F.struct(F.lit(None).cast("double").alias("num"), F.col(c).cast("string").alias("str"))
        else:
            v = F.struct(nan_to_null(F.col(c).cast("double")).alias("num"), F.lit(None).cast("string").alias("str"))
        values.append(v.alias(c))
    long = df.select(*ids, *cols).unpivot(list(ids), values, "feature", "_v")
    return long.select(*ids, "feature", F.col("_v.num").alias("num"), F.col("_v.str").alias("str"))


def level_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Exact number of distinct values per column, null counted as one level.

    Copies of a row do not change distinct values, so ``df`` may hold them.
    Partial aggregation keeps one row per distinct value and partition
    before the shuffle.
    """
    return (
        long_mixed(df, cols)
        .distinct()
        .groupBy("feature")
        .agg(F.count(F.lit(1)).alias("n_levels"))
    )


def approx_level_counts(df: DataFrame, cols: Sequence[str], rsd: float = 0.05) -> DataFrame:
    """feature, approx_levels: HyperLogLog++ estimate of distinct non-null values.

    Grouping the long form keeps one sketch per column (a wide aggregate
    would hold every column's registers in one buffer row); partial
    aggregation sends one sketch per column and task through the shuffle.
    """
    long = long_mixed(df, cols)
    value = F.when(F.col("num").isNotNull() | F.col("str").isNotNull(), F.struct("num", "str"))
    return long.groupBy("feature").agg(F.approx_count_distinct(value, rsd).cast("long").alias("approx_levels"))


def numeric_roles(
    df: DataFrame,
    key: str = "Id",
    discrete_below: int = DISCRETE_BELOW,
    exclude: Iterable[str] = (),
) -> dict[str, str]:
    """Role of every numeric column: key, temporal, discrete or continuous.

    Runs on raw rows (copies change no role).  One pass estimates distinct
    counts; only columns that may have few levels get an exact count, so
    the shuffle carries at most a few dozen values per column.
    """
    skip = set(exclude)
    cols = [c for c in numeric_columns(df) if c not in skip]
    roles: dict[str, str] = {}
    check = []
    for c in cols:
        if c == key:
            roles[c] = "key"
        elif is_temporal(c):
            roles[c] = "temporal"
        else:
            check.append(c)
    if check:
        approx = {r["feature"]: r["approx_levels"] for r in approx_level_counts(df, check).collect()}
        unsure = [c for c in check if approx.get(c, 0) <= SURELY_MANY_LEVELS]
        exact = {}
        if unsure:
            exact = {r["feature"]: r["n_levels"] for r in level_counts(df, unsure).collect()}
        for c in check:
            levels = exact.get(c, discrete_below)
            roles[c] = "discrete" if levels < discrete_below else "continuous"
    return {c: roles[c] for c in cols}


def columns_with_role(roles: dict[str, str], role: str) -> list[str]:
    return [c for c, r in roles.items() if r == role]
