import math

import numpy as np
import pytest

from estatelab.operators import distributions as dist


def test_histogram_puts_max_in_last_bin(spark):
    df = spark.createDataFrame([(0.0,), (10.0,), (None,)], "x double")
    rows = dist.equal_width_histogram(df, ["x"], 25).orderBy("bin").collect()
    assert len(rows) == 25
    assert rows[0]["n"] == 1 and rows[24]["n"] == 1 and sum(r["n"] for r in rows) == 2
    assert rows[24]["hi"] == pytest.approx(10.0)


def test_constant_column_histogram(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    rows = dist.equal_width_histogram(df, ["x"], 25).orderBy("bin").collect()
    assert rows[0]["lo"] == pytest.approx(2.5) and rows[24]["hi"] == pytest.approx(3.5)
    assert sum(r["n"] for r in rows) == 2


def test_log_box_stats_and_outliers(spark):
    values = [math.exp(v) for v in (1, 2, 3, 10)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "Id long, x double")
    box = dist.log_box_stats(df, ["x"]).first()
    assert (box["q1"], box["median"], box["q3"]) == pytest.approx((1.75, 2.5, 4.75))
    assert (box["lo"], box["hi"]) == pytest.approx((1.0, 4.75))
    out = dist.log_outliers(df, ["x"], "Id").collect()
    assert [(r["Id"], round(r["log_value"], 9)) for r in out] == [(3, 10.0)]


def test_kernel_density_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    values = np.round(rng.lognormal(3, 0.8, 400), 1)
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    rows = dist.kernel_density(df, ["x"], 200).orderBy("point").collect()
    n, s = len(values), values.std(ddof=1)
    h = s * n ** -0.2
    grid = np.linspace(values.min(), values.max(), 200)
    expected = np.exp(-0.5 * ((grid[:, None] - values[None, :]) / h) ** 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
    assert [r["x"] for r in rows] == pytest.approx(list(grid))
    assert [r["density"] for r in rows] == pytest.approx(list(expected), rel=1e-9, abs=1e-300)


def test_auto_bins_cover_all_values(spark):
    rng = np.random.default_rng(5)
    values = rng.normal(50, 10, 500)
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    rows = dist.auto_bin_histogram(df, ["x"]).orderBy("bin").collect()
    q1, q3 = np.percentile(values, [25, 75])
    r = values.max() - values.min()
    width = min(r / (math.log2(500) + 1), 2 * (q3 - q1) * 500 ** (-1 / 3))
    assert len(rows) == math.ceil(r / width)
    assert sum(x["n"] for x in rows) == 500


def test_density_of_a_long_tail_keeps_its_smallest_values(spark):
    rng = np.random.default_rng(6)
    values = np.concatenate([rng.normal(0, 1, 3000), [45.0, 45.0, 300.0], np.full(500, 2.5)])
    df = spark.createDataFrame([(float(v),) for v in values], "x double").repartition(4)
    h = values.std(ddof=1) * len(values) ** -0.2
    grid = np.linspace(values.min(), values.max(), 200)
    expected = np.exp(-0.5 * ((grid[:, None] - values[None]) / h) ** 2).sum(1) / (len(values) * h * np.sqrt(2 * np.pi))
    assert expected.min() < 1e-100
    rows = dist.kernel_density(df, ["x"], 200).orderBy("point").collect()
    assert [r["density"] for r in rows] == pytest.approx(list(expected), rel=1e-9, abs=1e-300)
