"""Jobs compared with figures that pandas and numpy compute from the same tables."""

import hashlib
import os

import numpy as np
import pandas as pd
import pytest

from estatelab.plans import distributions, feed, flowers, lines, preparation


@pytest.fixture(scope="module")
def sales(small_dir):
    return pd.read_parquet(os.path.join(small_dir, "house_sales.parquet")).drop_duplicates("Id")


@pytest.fixture(scope="module")
def numbers(sales):
    """Numeric columns that are neither key nor year."""
    names = [c for c in sales.select_dtypes("number") if c != "Id" and "Yr" not in c and "Year" not in c]
    return sales.set_index("Id")[names].astype(float)


@pytest.fixture(scope="module")
def parsed(spark, small_dir):
    """Features, labels and 32-bit key hashes of the parsed lines."""
    table = lines.parse_feature_lines(spark, small_dir).toPandas().sort_values("line_id")
    digests = [hashlib.md5(f"{i}:11".encode()).hexdigest()[:8] for i in table["line_id"]]
    hashes = np.array([int(d, 16) for d in digests])
    return np.stack(table["features"]), table["label"].to_numpy(float), hashes


def _least_squares(x, y):
    return np.linalg.lstsq(np.column_stack([np.ones(len(x)), x]), y, rcond=None)[0]


def test_values_by_row(spark, small_dir, numbers):
    found = distributions.value_by_row(spark, small_dir).toPandas().set_index(["Id", "feature"])["value"]
    expected = numbers.stack().dropna()
    assert len(found) == len(expected)
    assert found.sort_index().tolist() == expected.sort_index().tolist()


def test_log_log_pairs(spark, small_dir, numbers):
    found = distributions.log_log_pairs(spark, small_dir).toPandas().set_index(["Id", "feature"]).sort_index()
    continuous = [c for c in numbers if numbers[c].nunique(dropna=False) >= 25 and not (numbers[c] <= 0).any()]
    expected = np.log(numbers[[c for c in continuous if c != "SalePrice"]]).stack().dropna().sort_index()
    assert found.index.tolist() == expected.index.tolist()
    np.testing.assert_allclose(found["log_x"], expected, rtol=1e-12)
    prices = np.log(numbers["SalePrice"])
    np.testing.assert_allclose(found["log_y"], prices.loc[found.index.get_level_values(0)], rtol=1e-12)


def test_approximate_quartiles_stay_within_their_rank_error(spark, small_dir, sales):
    groups = sales.groupby("Neighborhood")["SalePrice"]
    found = feed.approximate_price_quantiles(spark, small_dir).collect()
    assert {r["neighborhood"]: r["n"] for r in found} == groups.size().to_dict()
    for r in found:
        prices = np.sort(groups.get_group(r["neighborhood"]).to_numpy())
        for share, value in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            low, high = np.searchsorted(prices, value, "left") + 1, np.searchsorted(prices, value, "right")
            assert low <= high, "a quartile is one of the prices"
            wanted = share * len(prices)
            assert max(low - wanted, wanted - high) <= 0.01 * len(prices) + 1


def test_approximate_levels_stay_within_five_percent(spark, small_dir, sales):
    exact = sales.drop(columns="recorded_at").nunique()
    found = {r["feature"]: r["approx_levels"] for r in feed.approximate_column_cardinality(spark, small_dir).collect()}
    assert set(found) == set(exact.index)
    assert all(abs(found[c] - n) <= 0.05 * n for c, n in exact.items())


def test_threshold_rule_accuracy(spark, small_dir):
    rows = lines.parse_flower_lines(spark, small_dir).toPandas()
    rule = np.digitize(rows["f2"], [2.5, 4.8])
    found = flowers.multiclass_accuracy(spark, small_dir).first()
    hits = int((rule == rows["label_id"]).sum())
    assert (found["n"], found["n_correct"]) == (len(rows), hits)
    assert found["accuracy"] == pytest.approx(hits / len(rows))


def test_residuals_and_validation_of_the_prepared_sales(spark, small_dir, sales):
    found = preparation.residuals_by_neighborhood(spark, small_dir).toPandas().set_index("neighborhood")
    assert found["n"].to_dict() == sales.groupby("Neighborhood").size().to_dict()
    # least squares with an intercept leaves residuals that add up to nothing
    assert (found["n"] * found["mean_residual"]).sum() == pytest.approx(0, abs=1e-5)
    assert (found["rmse"] >= found["mean_residual"].abs() - 1e-12).all()
    report = preparation.prepare_validation_report(spark, small_dir).toPandas().set_index("feature")
    assert (report["n_null"] == 0).all() and (report["min_value"] == 0).all()
    flags = report["flag_sum"].dropna()
    assert len(flags) and all(n == sales[name.removesuffix("NaN")].isna().sum() for name, n in flags.items())
