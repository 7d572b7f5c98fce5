"""Running sales count, price total and maximum per sale month and neighbourhood.

Re-sent copies are dropped by key before aggregating (both steps keep
state in the checkpoint).  Aggregation is keyed by the sale month, not
the arrival time, so a record arriving years late still updates its own
month; no watermark drops it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelab.sources.tables import SALE_TARGET, SALES
from estatelab.streaming.ingest import distinct_sales_stream
from estatelab.streaming.sources import run_to_end, stream_dir, table_stream


def monthly_neighborhood_prices(sales: DataFrame) -> DataFrame:
    """yr_sold, mo_sold, neighborhood, n_sales, total_price, max_price (batch or stream)."""
    return sales.groupBy(
        F.col("YrSold").alias("yr_sold"), F.col("MoSold").alias("mo_sold"), F.col("Neighborhood").alias("neighborhood")
    ).agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.sum(SALE_TARGET).cast("long").alias("total_price"),
        F.max(SALE_TARGET).cast("long").alias("max_price"),
    )


def start_monthly_prices(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    def replace_table(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    writer = (
        monthly_neighborhood_prices(distinct_sales_stream(stream))
        .writeStream.outputMode("complete")
        .foreachBatch(replace_table)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_monthly_neighborhood_prices(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    out = out or stream_dir(spark, "monthly_prices", data_dir, SALES)
    run_to_end(start_monthly_prices(table_stream(spark, data_dir, SALES), out + "/table", out + "/checkpoint"))
    return spark.read.parquet(out + "/table")
