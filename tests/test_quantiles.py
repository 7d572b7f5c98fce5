import numpy as np
import pytest

from estatelab.operators.quantiles import SMALL_COLUMN, exact_quantiles

PROBABILITIES = [0.0, 0.25, 0.5, 0.9, 1.0]


def quantiles_of(spark, columns):
    rows = [(name, None if v is None else float(v)) for name, values in columns.items() for v in values]
    found = exact_quantiles(spark.createDataFrame(rows, "feature string, value double").repartition(5), PROBABILITIES)
    return {r["feature"]: r for r in found.collect()}


def test_large_columns_match_a_full_sort(spark):
    rng = np.random.default_rng(11)
    n = 2 * SMALL_COLUMN + 3
    columns = {
        "continuous": rng.lognormal(10, 2, n),
        "few_levels": rng.integers(0, 4, n),
        "one_hot_value": np.where(rng.random(n) < 0.6, 7.0, rng.normal(0, 50, n)),
        "constant": np.full(n, 3.0),
    }
    found = quantiles_of(spark, columns)
    for name, values in columns.items():
        assert found[name]["n"] == n
        assert found[name]["q"] == pytest.approx(list(np.quantile(values, PROBABILITIES)), rel=1e-12)


def test_every_small_size(spark):
    columns = {str(n): np.arange(n) ** 2 for n in range(1, 14)}
    found = quantiles_of(spark, columns)
    for name, values in columns.items():
        assert found[name]["q"] == pytest.approx(list(np.quantile(values, PROBABILITIES)))


def test_nulls_are_ignored(spark):
    found = quantiles_of(spark, {"x": [None, 1, 3], "empty": [None, None]})
    assert set(found) == {"x"} and found["x"]["n"] == 2 and found["x"]["q"][2] == 2.0
