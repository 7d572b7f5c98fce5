"""Exact quantiles of columns and groups without holding one in memory.

A bounded sketch brackets each quantile first.  One pass then counts the
values outside the brackets as a whole and those inside one by one, so only
a small part of the distinct values is ever sorted, and that sort is spread
over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelab.operators.joins import checked_broadcast
from estatelab.operators.running import running_total
from estatelab.session import cut_lineage

# The sketch misses a rank by at most n / SKETCH_ACCURACY; brackets reach MARGIN x n ranks to both sides.
SKETCH_ACCURACY = 10_000
MARGIN = 0.001
# Below this many values a margin is only a few ranks wide, so every value is counted by itself.
SMALL_COLUMN = 10_000
# A group of at most this many values may be sorted in one aggregation buffer.
BUFFERED_VALUES = 500_000


def exact_quantiles(long: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """feature, n, vmin, vmax and q (one double per probability) from (feature, value) rows.

    Quantiles interpolate linearly between the two nearest order statistics.
    Null values are ignored; features without any value are left out.  A
    feature may be a struct of several group columns.
    """
    values = long.select("feature", F.col("value").cast("double").alias("value")).where(F.col("value").isNotNull())
    reach = [min(1.0, max(0.0, p + side)) for p in probabilities for side in (-MARGIN, MARGIN)]
    stats = cut_lineage(values.groupBy("feature").agg(
        F.count("value").alias("n"),
        F.min("value").alias("vmin"),
        F.max("value").alias("vmax"),
        F.percentile_approx("value", reach, SKETCH_ACCURACY).alias("cuts"),
    ))
    cuts = F.col("cuts")
    region, inside = F.lit(0), F.col("n") <= SMALL_COLUMN
    for i in range(0, len(reach), 2):
        region = region + (F.col("value") >= cuts[i]).cast("int") + (F.col("value") > cuts[i + 1]).cast("int")
        inside = inside | F.col("value").between(cuts[i], cuts[i + 1])
    counted = (
        values.join(checked_broadcast(stats.select("feature", "n", "cuts")), "feature")
        .select("feature", "value", region.alias("region"), F.when(inside, F.col("value")).alias("exact"))
        .groupBy("feature", "region", "exact")
        .agg(F.count("value").alias("c"), F.min("value").alias("at"))
    )
    ranked = running_total(counted, "feature", [F.col("at")], F.col("c"), "upto")
    ranked = ranked.join(checked_broadcast(stats.select("feature", "n")), "feature")

    def at_rank(rank):
        here = (F.col("upto") > rank) & (F.col("upto") - F.col("c") <= rank)
        return F.max(F.when(here, F.coalesce("exact", F.raise_error("a quantile lies outside its bracket").cast("double"))))

    picked, quantiles = [], []
    for i, p in enumerate(probabilities):
        place = F.lit(float(p)) * (F.col("n") - 1)
        picked += [at_rank(F.floor(place)).alias(f"low{i}"), at_rank(F.ceil(place)).alias(f"high{i}")]
        low, high = F.col(f"low{i}"), F.col(f"high{i}")
        between = (F.ceil(place) - place) * low + (place - F.floor(place)) * high
        quantiles.append(F.when(low == high, low).otherwise(between))
    found = ranked.groupBy("feature").agg(*picked)
    return stats.join(found, "feature").select("feature", "n", "vmin", "vmax", F.array(*quantiles).alias("q"))


def _order_keys(values: np.ndarray) -> np.ndarray:
    """64-bit integers in the order of the doubles, NaN last."""
    bits = np.where(np.isnan(values), np.nan, values + 0.0).view(np.int64)
    return np.where(bits < 0, bits ^ np.int64(2**63 - 1), bits)


def _from_order_key(key: int) -> float:
    bits = np.array([key], np.int64)
    return float(np.where(bits < 0, bits ^ np.int64(2**63 - 1), bits).view(np.float64)[0])


def exact_medians(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Median of each numeric column, the mean of the two middle values for an even count; None without values.

    Values are counted by their leading 16 bits first, then those that share
    these with a middle value by 32 bits, and at last the few left one by one.
    A column is done as soon as all values counted with its middle ones are
    equal, so whole numbers of ordinary size never need the last pass.
    """
    medians: dict[str, float | None] = dict.fromkeys(cols)
    values = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)])
    # per column: the leading bits of both middle values, and their places among the values that share them
    middle: dict[int, list[tuple[int, int]]] = {}
    left = list(range(len(cols)))
    before = None
    for shift in (48, 32, 0):
        if not left:
            break
        wanted = {i: np.unique([bits for bits, _ in middle[i]]) for i in left if i in middle}

        def run(batches: Iterator[pa.RecordBatch], shift=shift, before=before, wanted=wanted, left=left) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                parts = []
                for i in left:
                    keys = _order_keys(batch.column(f"c{i}").drop_null().to_numpy(zero_copy_only=False))
                    if before is not None:
                        keys = keys[np.isin(keys >> before, wanted[i])]
                    keys.sort()
                    bits, first, n = np.unique(keys >> shift, return_index=True, return_counts=True)
                    parts.append((np.full(len(bits), i), bits, n, keys[first], keys[first + n - 1]))
                columns = [np.concatenate(x) for x in zip(*parts, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], names=["at", "bits", "n", "low", "high"])

        counts = (
            values.select(*[f"c{i}" for i in left])
            .mapInArrow(run, "at long, bits long, n long, low long, high long")
            .groupBy("at", "bits")
            .agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"))
        )
        table: dict[int, list[tuple[int, int, int, int]]] = {}
        for at, *row in counts.collect():
            table.setdefault(at, []).append(tuple(row))
        left = []
        for i, rows in table.items():
            bits, n, low, high = np.array(sorted(rows), np.int64).T
            if before is None:
                total = int(n.sum())
                places = [(None, (total - 1) // 2), (None, total // 2)]
            else:
                places = middle[i]
            middle[i], found = [], []
            for prefix, place in places:
                inside = np.flatnonzero(np.full(len(bits), True) if prefix is None else bits >> (before - shift) == prefix)
                upto = np.cumsum(n[inside])
                k = int(np.searchsorted(upto, place, side="right"))
                at = inside[k]
                middle[i].append((int(bits[at]), place - int(upto[k] - n[at])))
                found.append(at)
            if np.array_equal(low[found], high[found]):
                lower, upper = (_from_order_key(int(key)) for key in low[found])
                medians[cols[i]] = lower if lower == upper else 0.5 * lower + 0.5 * upper
            else:
                left.append(i)
        before = shift
    return medians


def aggregate_with_median(
    df: DataFrame, by: Sequence[str], value: str, name: str, others: Sequence[Column]
) -> DataFrame:
    """One row per group: ``by``, the aggregates ``others``, and the exact median of ``value`` as ``name``.

    Groups of up to ``BUFFERED_VALUES`` rows sort their values in one buffer;
    larger ones get theirs from brackets, whatever share of the rows they hold.
    A group without any value has a null median.
    """
    key = F.struct(*by)
    rows = df.groupBy(*by).agg(F.count(value).alias("_n")).where(F.col("_n") > BUFFERED_VALUES)
    large = cut_lineage(rows.select(key.alias("_large")))
    if large.isEmpty():
        return df.groupBy(*by).agg(*others, F.median(value).cast("double").alias(name))
    marked = df.join(checked_broadcast(large), key == F.col("_large"), "left")
    small = F.when(F.col("_large").isNull(), F.col(value))
    grouped = marked.groupBy(*by).agg(*others, F.median(small).cast("double").alias("_median"))
    long = marked.where(F.col("_large").isNotNull()).select(F.col("_large").alias("feature"), F.col(value).alias("value"))
    found = exact_quantiles(long, [0.5]).select(F.col("feature").alias("_of"), F.col("q")[0].alias("_exact"))
    return grouped.join(checked_broadcast(found), key == F.col("_of"), "left").select(
        *[c for c in grouped.columns if c != "_median"], F.coalesce("_exact", "_median").alias(name)
    )
