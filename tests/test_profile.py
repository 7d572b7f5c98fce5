import pytest
from pyspark.sql import functions as F

from estatelab.operators import profile, targets
from estatelab.operators.columns import level_counts, numeric_roles
from estatelab.plans import profile as jobs


@pytest.fixture()
def table(spark):
    # made-up sales: 24 distinct values in "few", the same plus a null in "few_null",
    # a constant, a year column, text levels differing only by case or spaces
    rows = []
    for i in range(60):
        rows.append((i, i % 24, (i % 24) if i != 5 else None, 1, 2000 + i % 3,
                     ["Millbrook", "millbrook", "Millbrook ", None][i % 4], 100 + i * 10))
    return spark.createDataFrame(
        rows, "Id long, few int, few_null int, const int, YrSold int, Town string, SalePrice long"
    )


def test_roles_count_null_as_a_level(table):
    roles = numeric_roles(table, "Id")
    assert roles == {"Id": "key", "few": "discrete", "few_null": "continuous", "const": "discrete",
                     "YrSold": "temporal", "SalePrice": "continuous"}
    levels = {r["feature"]: r["n_levels"] for r in level_counts(table, ["Town", "few_null"]).collect()}
    assert levels == {"Town": 4, "few_null": 25}


def test_profile_report(table):
    cols = table.columns
    report = {r["feature"]: r for r in profile.profile_report(table, table, cols, "Id").collect()}
    assert report["const"]["skew"] == 0.0 and report["const"]["has_zero"] is False
    assert report["Town"]["role"] == "categorical" and report["Town"]["skew"] is None
    assert report["Town"]["n_missing"] == 15 and report["Town"]["pct_missing"] == 25.0
    assert report["few"]["has_zero"] is True


def test_missing_percent_skips_single_nulls(table):
    rows = {r["feature"]: r for r in profile.missing_percent(table, 2).collect()}
    assert set(rows) == {"Town"}
    assert rows["Town"]["role"] == "categorical"


def test_target_medians_and_ranks(spark):
    df = spark.createDataFrame([("a", 5.0), ("b", 1.0), ("b", 3.0), ("c", 5.0), (None, 7.0)], "k string, y double")
    med = {r["value"]: r["median_target"] for r in targets.median_by_value(df, ["k"], "y", "string").collect()}
    assert med == {"a": 5.0, "b": 2.0, "c": 5.0}
    ranks = {r["value"]: r["rank"] for r in targets.rank_by_mean(targets.category_target_mean(df, ["k"], "y")).collect()}
    assert ranks == {"b": 0, "a": 1, "c": 2}
    share = {r["value"]: r["share"] for r in targets.category_share(df, ["k"], "y").collect()}
    assert share["b"] == pytest.approx(2 / 5)


def test_median_by_missingness(spark):
    df = spark.createDataFrame([(1, 1.0), (None, 2.0), (None, 3.0), (4, 10.0)], "x int, y double")
    rows = {r["is_missing"]: (r["n"], r["median_target"]) for r in targets.median_by_missingness(df, ["x"], "y").collect()}
    assert rows == {True: (2, 2.5), False: (2, 5.5)}


def test_medians_by_missingness_of_odd_sales(spark, scratch):
    # made-up sales: a copy, rows that share a key or have none but differ, NaN, a lone null, a column without gaps
    nan = float("nan")
    rows = [(1, 5.0, "a", 0, 10), (1, 5.0, "a", 0, 10), (2, nan, None, 0, 20), (2, nan, None, 1, 20), (2, None, "b", 1, 70),
            (None, None, "c", 0, 30), (None, None, "c", 1, 30), (None, None, "c", 1, 30), (4, 1.0, "d", 0, None), (5, 2.0, "e", 0, 90)]
    schema = "Id long, size double, kind string, full int, SalePrice long"
    sales = spark.createDataFrame(rows, schema)
    sales.write.parquet(scratch + "/some/house_sales.parquet")
    found = jobs.target_median_by_missingness(spark, scratch + "/some")
    assert {tuple(r) for r in found.collect()} == {
        ("Id", True, 2, 30.0), ("Id", False, 6, 20.0), ("size", True, 5, 30.0), ("size", False, 3, 50.0),
        ("kind", True, 2, 20.0), ("kind", False, 6, 30.0),
    }
    # values of columns without gaps are not carried along
    assert "full" not in found._jdf.queryExecution().optimizedPlan().toString()
    sales.where("Id in (1, 5)").write.parquet(scratch + "/whole/house_sales.parquet")
    assert jobs.target_median_by_missingness(spark, scratch + "/whole").collect() == []
    sales.limit(0).write.parquet(scratch + "/none/house_sales.parquet")
    assert jobs.target_median_by_missingness(spark, scratch + "/none").collect() == []


def test_preview_takes_smallest_distinct_keys(spark):
    rows = [(k, float("nan") if k == 3 else 1.0) for k in [9, 3, 3, 1, 7, 2, 2, 8]]
    df = spark.createDataFrame(rows, "Id long, x double")
    got = [r["Id"] for r in profile.preview(df, "Id", 5).collect()]
    assert got == [1, 2, 3, 7, 8]
