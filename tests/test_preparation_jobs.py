import os

import pytest
from pyspark.sql import functions as F

from estatelab.operators.columns import level_counts
from estatelab.plans import preparation
from estatelab.sources.tables import PENDING, SALES, read_table


def _folder(spark, source, folder, share):
    """A data folder with a part of the sales and all pending listings of ``source``."""
    sales = read_table(spark, source, SALES).where(F.col("Id") % share != 1)
    sales.write.parquet(os.path.join(folder, f"{SALES}.parquet"))
    read_table(spark, source, PENDING).write.parquet(os.path.join(folder, f"{PENDING}.parquet"))
    return folder


def _total(df):
    return df.agg(F.sum("predicted_log_price")).first()[0]


def test_folders_and_changed_sales_keep_their_own_preparation(spark, small_dir, scratch):
    other = _folder(spark, small_dir, os.path.join(scratch, "other"), 3)
    first = preparation.score_pending_sales(spark, small_dir)
    total = _total(first)
    second = preparation.score_pending_sales(spark, other)
    assert _total(second) != pytest.approx(total, abs=1e-6)
    assert _total(preparation.score_pending_sales(spark, small_dir)) == pytest.approx(total, rel=1e-9)
    assert _total(first) == total
    # more sales arrive in the folder: the next scoring fits again
    more = read_table(spark, small_dir, SALES).where(F.col("Id") % 3 == 1)
    more.write.mode("append").parquet(os.path.join(other, f"{SALES}.parquet"))
    assert _total(preparation.score_pending_sales(spark, other)) == pytest.approx(total, rel=1e-6)


def test_listings_with_missing_numbers_get_finite_prices(spark, small_dir):
    prep_path, model_path, names = preparation.fit_price_model(spark, small_dir)
    fitted = preparation.PipelineModel.load(prep_path)
    model = preparation.M.load_model("linear", model_path)
    listings = read_table(spark, small_dir, PENDING).drop("recorded_at").limit(1)
    numbers = [c for c in preparation._numeric_features(listings)]
    holes = [listings.withColumn(c, F.lit(None).cast(listings.schema[c].dataType)) for c in numbers]
    holes.append(listings.withColumn("LotArea", F.lit(0).cast("long")))
    table = holes[0]
    for h in holes[1:]:
        table = table.union(h)
    scored = preparation.score_listings(table, fitted, model, names).collect()
    assert len(scored) == len(holes)
    assert all(r["predicted_price"] is not None and 0 < r["predicted_price"] < float("inf") for r in scored)


def test_large_keys_count_apart(spark):
    df = spark.createDataFrame([(2**53 + i, 0.5) for i in range(3)], "Id long, x double")
    assert {r["feature"]: r["n_levels"] for r in level_counts(df, ["Id", "x"]).collect()} == {"Id": 3, "x": 1}
