import numpy as np
import pytest
from pyspark.sql import functions as F

from estatelab.operators import quantiles, running, targets
from estatelab.operators.running import running_total


@pytest.fixture()
def stretches(spark, monkeypatch):
    """Rows per task of the sorted table behind a running total, with tiny tasks left as they are."""
    sizes = []

    def stored(df, store=running.cut_lineage):
        placed = store(df)
        sizes.extend(r["count"] for r in placed.groupBy("_stretch").count().collect())
        return placed

    monkeypatch.setattr(running, "cut_lineage", stored)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield sizes
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_totals_continue_from_task_to_task(spark, stretches):
    rows = [("hot", i, i % 5) for i in range(3000)] + [("two", i, 1) for i in range(2)] + [("one", 7, 3)]
    df = spark.createDataFrame(rows, "g string, at long, c long").repartition(9)
    found = {(r["g"], r["at"]): r["upto"] for r in running_total(df, "g", [F.col("at").asc()], F.col("c"), "upto").collect()}
    sums = np.cumsum([i % 5 for i in range(3000)])
    assert len(stretches) > 4
    assert found == {("hot", i): sums[i] for i in range(3000)} | {("two", 0): 1, ("two", 1): 2, ("one", 7): 3}


def test_ranks_of_a_nearly_unique_column_spread_over_tasks(spark, stretches):
    levels = spark.range(20_000).select(
        F.lit("note").alias("feature"), F.col("id").cast("string").alias("value"), (F.col("id") % 100).alias("mean_target")
    )
    ranked = targets.rank_by_mean(levels)
    order = sorted(range(20_000), key=lambda i: (i % 100, str(i)))
    found = {int(r["value"]): r["rank"] for r in ranked.collect()}
    assert max(stretches) < 5000
    assert found == {i: place for place, i in enumerate(order)}


@pytest.mark.parametrize("buffered", [0, 60, 10**6])
def test_group_medians_equal_numpy_with_any_buffer(spark, monkeypatch, buffered):
    monkeypatch.setattr(quantiles, "BUFFERED_VALUES", buffered)
    monkeypatch.setattr(quantiles, "SMALL_COLUMN", 50)
    rng = np.random.default_rng(5)
    groups = {("a", 1): 40_001, ("a", None): 500, (None, 1): 61, ("b", 2): 60, ("b", 3): 1, ("none", 0): 0}
    rows, want = [], {}
    for key, n in groups.items():
        values = rng.lognormal(12, 1, n).round(int(rng.integers(0, 3)))
        rows += [(*key, float(v)) for v in values] + [(*key, None)] * 2
        want[key] = (n + 2, float(np.median(values)) if n else None)
    df = spark.createDataFrame(rows, "x string, y int, price double").repartition(6)
    found = quantiles.aggregate_with_median(df, ["x", "y"], "price", "m", [F.count(F.lit(1)).alias("n")])
    assert found.columns in (["x", "y", "n", "m"],)
    assert {(r["x"], r["y"]): (r["n"], r["m"]) for r in found.collect()} == want
