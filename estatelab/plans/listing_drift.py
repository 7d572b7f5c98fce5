"""Whether new listings still look like the sales that the saved preparation was fitted on."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelab.operators.columns import per_column
from estatelab.operators.prepare import RangeScalerModel
from estatelab.plans import preparation as P
from estatelab.sources.tables import ARRIVAL_COL, PENDING, clean_sales, read_table


def compare_with_fitted(prepared: DataFrame, listings: DataFrame, fitted: PipelineModel) -> DataFrame:
    """feature, mean, minimum and maximum of the prepared sales and listings, and share_outside.

    ``share_outside`` is the share of listings beyond the sales' range, judged
    before scaling.  Listings are scaled by the sales' bounds without clipping;
    a feature that is constant in the sales becomes its difference from that
    constant.  Without listings, their figures are null.
    """
    at = next(i for i, stage in enumerate(fitted.stages) if isinstance(stage, RangeScalerModel))
    scaler = fitted.stages[at]
    bounds = scaler.getOrDefault(scaler.bounds)
    features = [c for c in prepared.columns if c in bounds]
    unscaled = PipelineModel(fitted.stages[:at]).transform(listings)

    def scaled(c):
        low, high = bounds[c]
        return (F.col(c).cast("double") - F.lit(low)) / F.lit(high - low if high > low else 1.0)

    def outside(c):
        low, high = bounds[c]
        return ((F.col(c) < F.lit(low)) | (F.col(c) > F.lit(high))).cast("double")

    figures = {"mean": F.avg, "min": F.min, "max": F.max}
    sales = per_column(prepared, features, **{f"sales_{k}": lambda c, f=f: f(F.col(c)) for k, f in figures.items()})
    pending = per_column(
        unscaled, features, **{f"pending_{k}": lambda c, f=f: f(scaled(c)) for k, f in figures.items()},
        share_outside=lambda c: F.avg(outside(c)),
    )
    return sales.join(pending, "feature")


def pending_listing_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each prepared feature of the pending listings beside that of the sales; nothing is fitted on listings."""
    folder = P.preparation_folder(spark, data_dir)
    listings = clean_sales(read_table(spark, data_dir, PENDING)).drop(ARRIVAL_COL)
    return compare_with_fitted(P.read_prepared(spark, folder), listings, PipelineModel.load(folder + "/preparation"))
