import math
import os

import pytest
from pyspark.ml.regression import LinearRegression

from estatelab.plans import flowers, remarks, spellings


def test_spellings_are_united(spark):
    values = ["Elm", "Elm", "elm", " Elm", "Oak", "oak", None, "É", "E"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "Id long, place string")
    strays = spellings.stray_spellings(df, ["place"])
    assert {tuple(r) for r in strays.collect()} == {
        ("place", "elm", "Elm", 1), ("place", " Elm", "Elm", 1), ("place", "oak", "Oak", 1)
    }
    united = spellings.with_canonical_spellings(df, strays)
    assert [r["place"] for r in united.orderBy("Id").collect()] == ["Elm"] * 4 + ["Oak"] * 2 + [None, "É", "E"]
    assert spellings.stray_spellings(united, ["place"]).isEmpty()


def test_words_and_prices(spark, scratch):
    sales = [(1, 100), (1, 100), (2, 200), (3, 0), (4, 400), (5, 500)]
    said = [(1, 1, "a a b"), (2, 2, "a"), (3, 3, "b"), (4, 9, "b"), (5, None, "b"), (6, 4, "  "), (7, 1, "a")]
    spark.createDataFrame(sales, "Id long, SalePrice long").write.parquet(os.path.join(scratch, "house_sales.parquet"))
    spark.createDataFrame(said, "remark_id long, Id long, value string").write.parquet(
        os.path.join(scratch, "listing_remarks.parquet")
    )
    got = {r["word"]: tuple(r)[1:] for r in remarks.remark_words_vs_price(spark, scratch).collect()}
    assert got["a"] == (2, pytest.approx((math.log(100) + math.log(200)) / 2), None)
    assert got["b"] == (1, pytest.approx(math.log(100)), pytest.approx(math.log(200))) and len(got) == 2


def test_confusions_agree_with_the_accuracy(spark, small_dir):
    rows = flowers.flower_confusion_matrix(spark, small_dir).collect()
    summary = flowers.flower_classification(spark, small_dir).first()
    right = sum(r["n"] for r in rows if r["true_label"] == r["predicted_label"])
    assert len(rows) == 9 and sum(r["n"] for r in rows) == summary["n_test"]
    assert right / summary["n_test"] == pytest.approx(summary["accuracy"]) and summary["accuracy"] >= 0.85
