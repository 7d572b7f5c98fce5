"""Score pending listings as they arrive with the saved preparation and price model.

The preparation and model are loaded once before the query starts and
applied as column expressions inside each batch; nothing is refitted.
Re-sent listings are dropped by key (state in the checkpoint) and the
Parquet file sink appends each batch exactly once.
"""

from __future__ import annotations

import hashlib

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from estatelab.operators import models as M
from estatelab.plans.preparation import fit_price_model, score_listings
from estatelab.sources.tables import ARRIVAL_COL, PENDING
from estatelab.streaming.ingest import distinct_sales_stream
from estatelab.streaming.sources import run_to_end, stream_dir, table_stream


def start_scoring(stream: DataFrame, preparation: PipelineModel, model, names, table: str, checkpoint: str, available_now: bool = True):
    listings = distinct_sales_stream(stream).drop(ARRIVAL_COL)
    writer = (
        score_listings(listings, preparation, model, names)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(table)


def stream_score_arrivals(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Fit and save the preparation and model on the sales, then score the pending stream."""
    prep_path, model_path, names = fit_price_model(spark, data_dir)
    preparation = PipelineModel.load(prep_path)
    model = M.load_model("linear", model_path)
    # predictions of another model never share a table
    version = hashlib.sha256(model_path.encode()).hexdigest()[:16]
    out = out or stream_dir(spark, f"score_arrivals-{version}", data_dir, PENDING)
    run_to_end(start_scoring(table_stream(spark, data_dir, PENDING), preparation, model, names, out + "/table", out + "/checkpoint"))
    return spark.read.parquet(out + "/table")
