"""Ingest sale records from a stream into a de-duplicated, append-only sales table.

NaN becomes null on entry; a record whose key was seen before (a re-sent
copy) is dropped by streaming de-duplication, whose state of seen keys lives
in the checkpoint.  No watermark is set, because a record may arrive any
time after its sale month and must never be dropped for lateness.  The
Parquet file sink commits each batch atomically through its log, so a
restart neither loses nor repeats a sale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatelab.sources.tables import SALE_KEY, SALES, normalise_missing
from estatelab.streaming.sources import run_to_end, stream_dir, table_stream


def distinct_sales_stream(stream: DataFrame, key: str = SALE_KEY) -> DataFrame:
    """Streaming rows with NaN as null, first arrival of each key only."""
    return normalise_missing(stream).dropDuplicates([key])


def start_ingest(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True, key: str = SALE_KEY):
    """Start the ingest query appending new distinct sales to the Parquet folder ``table``."""
    writer = (
        distinct_sales_stream(stream, key)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(table)


def sales_stream_ingest(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Run the ingest over everything available in ``data_dir`` and return the sales table."""
    out = out or stream_dir(spark, "sales_ingest", data_dir, SALES)
    run_to_end(start_ingest(table_stream(spark, data_dir, SALES), out + "/table", out + "/checkpoint"))
    return spark.read.parquet(out + "/table")
