import math

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from estatelab.operators import prepare as P


def test_median_imputer_uses_exact_median(spark):
    df = spark.createDataFrame([(1, 1), (2, 2), (3, 3), (4, 10), (5, None)], "Id long, x int")
    model = P.MedianImputer(inputCols=["x"], minMissing=1).fit(df)
    assert model.getOrDefault(model.medians) == {"x": 2.5}
    assert model.transform(df).where("Id = 5").first()["x"] == 2.5


def test_fill_and_flag_need_two_nulls(spark):
    df = spark.createDataFrame([(1, None, None), (2, None, 1.0), (3, "a", None), (4, "b", 2.0)], "Id long, s string, x double")
    one = spark.createDataFrame([(1, None), (2, "a")], "Id long, s string")
    assert P.CategoryFiller(inputCols=["s"]).fit(df).transform(df).where("Id = 1").first()["s"] == "Missing"
    assert P.CategoryFiller(inputCols=["s"]).fit(one).transform(one).where("Id = 1").first()["s"] is None
    flagged = P.MissingFlagger(inputCols=["x"]).fit(df).transform(df)
    assert [r["xNaN"] for r in flagged.orderBy("Id").collect()] == [1, 0, 1, 0]


def test_rare_grouping_keeps_levels_strictly_above_one_percent(spark):
    rows = [("a", 1.0)] * 97 + [("b", 1.0)] * 2 + [("c", 1.0)]
    df = spark.createDataFrame(rows, "k string, y double")
    grouped = P.RareGrouper(inputCols=["k"], targetCol="y").fit(df).transform(df)
    assert {r["k"] for r in grouped.collect()} == {"a", "b", "Rare_var"}
    assert grouped.where("k = 'Rare_var'").count() == 1


def test_rank_encoder_orders_by_mean_then_value(spark):
    df = spark.createDataFrame([("a", 5.0), ("b", 1.0), ("b", 3.0), ("c", 5.0)], "k string, y double")
    model = P.RankEncoder(inputCols=["k"], targetCol="y").fit(df)
    assert model.getOrDefault(model.ranks) == {"k": {"b": 0, "a": 1, "c": 2}}
    unseen = spark.createDataFrame([("zzz", 0.0)], "k string, y double")
    assert model.transform(unseen).first()["k"] == 1


def test_rare_levels_and_ranks_from_one_aggregation(spark):
    rows = [("a", "x", 5.0)] * 60 + [("b", None, 1.0)] * 60 + [("c", "Rare_var", 5.0)] * 60
    rows += [("d", "y", 9.0), (None, "z", 0.5), ("e", "x", None), ("Rare_var", "x", 2.0)]
    df = spark.createDataFrame(rows, "k string, m string, y double")
    both = P.RareRankEncoder(inputCols=["k", "m"], targetCol="y").fit(df)
    grouper = P.RareGrouper(inputCols=["k", "m"], targetCol="y").fit(df)
    encoder = P.RankEncoder(inputCols=["k", "m"], targetCol="y").fit(grouper.transform(df))
    assert both.stages[0].getOrDefault("kept") == grouper.getOrDefault("kept")
    assert both.stages[1].getOrDefault("ranks") == encoder.getOrDefault("ranks") == {
        "k": {"b": 0, "Rare_var": 1, "a": 2, "c": 3}, "m": {"Rare_var": 0, "x": 1},
    }
    assert both.stages[1].getOrDefault("unseen") == encoder.getOrDefault("unseen")
    assert both.transform(df).collect() == encoder.transform(grouper.transform(df)).collect()


def test_range_scaler(spark):
    df = spark.createDataFrame([(1, 7, None), (2, 7, 1.0), (3, 7, 2.0), (10, 7, 3.0)], "x int, c int, n double")
    out = P.RangeScaler(inputCols=["x", "c", "n"]).fit(df).transform(df).collect()
    assert [r["x"] for r in out] == pytest.approx([0, 1 / 9, 2 / 9, 1])
    assert [r["c"] for r in out] == [0.0] * 4
    assert out[0]["n"] is None


def test_pipeline_round_trip(spark, scratch):
    df = spark.createDataFrame(
        [(i, ["x", "y", None][i % 3], float(i % 7) if i % 5 else None, 2000 + i % 9, 1990 + i % 11, 100.0 + i) for i in range(50)],
        "Id long, s string, v double, YrSold int, YearBuilt int, SalePrice double",
    )
    pipe = Pipeline(stages=[
        P.CategoryFiller(inputCols=["s"]),
        P.MissingFlagger(inputCols=["v", "YearBuilt"]),
        P.MedianImputer(inputCols=["v", "YearBuilt"], minMissing=1),
        P.YearsToAge(inputCols=["YearBuilt"], anchorCol="YrSold"),
        P.LogTransformer(inputCols=["SalePrice"]),
        P.RareGrouper(inputCols=["s"], targetCol="SalePrice"),
        P.RankEncoder(inputCols=["s"], targetCol="SalePrice"),
        P.RangeScaler(excludeCols=["Id", "SalePrice"]),
        P.ColumnOrder(inputCols=["s", "v", "YrSold", "YearBuilt"], leadCols=["Id", "SalePrice"]),
    ])
    model = pipe.fit(df)
    model.write().overwrite().save(scratch + "/prep")
    again = PipelineModel.load(scratch + "/prep")
    a = model.transform(df).orderBy("Id").collect()
    b = again.transform(df).orderBy("Id").collect()
    assert a == b
    assert a[0].asDict().keys() == {"Id", "SalePrice", "s", "v", "YrSold", "YearBuilt", "vNaN"}
    assert all(0.0 <= r["s"] <= 1.0 for r in a)
    assert a[0]["SalePrice"] == pytest.approx(math.log(100.0))
    # rows still to be priced have no target and still transform
    assert again.transform(df.drop("SalePrice")).count() == 50
