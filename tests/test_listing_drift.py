import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from estatelab.plans import listing_drift, preparation
from estatelab.sources.tables import clean_sales, read_table


def test_drift_figures_follow_from_the_tables(spark, small_dir):
    found = {r["feature"]: r for r in listing_drift.pending_listing_drift(spark, small_dir).collect()}
    prepared = preparation.saved_preparation(spark, small_dir)
    assert set(found) == set(prepared.columns) - {"Id", "SalePrice"}
    for r in found.values():
        assert r["sales_min"] == 0 and r["sales_max"] in (0.0, 1.0)
        assert (r["share_outside"] == 0) == (r["pending_min"] >= 0 and r["pending_max"] <= r["sales_max"])
    # plain recomputation of a logged size, an age and a flag
    sold, listed = (
        duckdb.sql(f"SELECT DISTINCT Id, LotArea, LotFrontage, YrSold - YearBuilt age FROM '{small_dir}/{t}.parquet'").df()
        for t in ("house_sales", "pending_sales")
    )
    for name, values in {
        "LotArea": [np.log(t["LotArea"]) for t in (sold, listed)],
        "YearBuilt": [t["age"] for t in (sold, listed)],
        "LotFrontageNaN": [t["LotFrontage"].isna().astype(float) for t in (sold, listed)],
    }.items():
        low, high = values[0].min(), values[0].max()
        scaled = (values[1] - low) / (high - low)
        row = found[name]
        assert [row["pending_mean"], row["pending_min"], row["pending_max"]] == pytest.approx([scaled.mean(), scaled.min(), scaled.max()])
        assert row["share_outside"] == pytest.approx(((values[1] < low) | (values[1] > high)).mean())


def test_odd_listings_against_the_saved_preparation(spark, small_dir):
    folder = preparation.preparation_folder(spark, small_dir)
    fitted = preparation.PipelineModel.load(folder + "/preparation")
    prepared = preparation.read_prepared(spark, folder)
    listings = clean_sales(read_table(spark, small_dir, "pending_sales")).drop("recorded_at")
    # made-up listings: no size at all, a size of 0, and a year far beyond all sales
    one = listings.orderBy("Id").limit(1)
    far = one.withColumn("LotArea", F.lit(0).cast("long")).withColumn("YrSold", F.lit(2050)).withColumn("GrLivArea", F.lit(None).cast("long"))
    found = {r["feature"]: r for r in listing_drift.compare_with_fitted(prepared, far, fitted).collect()}
    sales = clean_sales(read_table(spark, small_dir, "house_sales"), ["LotArea", "GrLivArea"]).toPandas()
    for name in ("LotArea", "GrLivArea"):
        logs = np.log(sales[name])
        expected = (np.log(sales[name].median()) - logs.min()) / (logs.max() - logs.min())
        assert found[name]["pending_mean"] == pytest.approx(expected) and found[name]["share_outside"] == 0
    assert found["YrSold"]["share_outside"] == 1 and found["YrSold"]["pending_max"] > 1
    none = listing_drift.compare_with_fitted(prepared, listings.where("Id < 0"), fitted).first()
    assert none["pending_mean"] is None and none["sales_min"] == 0
