"""Running token counts over remark lines arriving as a stream.

The counts are streaming aggregation state kept in the checkpoint; after
each batch the complete table is written over the previous one, so
re-running a batch after a failure rewrites the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelab.functions.tokens import line_tokens
from estatelab.sources.tables import REMARKS
from estatelab.streaming.sources import run_to_end, stream_dir, table_stream


def running_word_counts(lines: DataFrame, col: str = "value") -> DataFrame:
    return (
        lines.select(F.explode(line_tokens(F.col(col))).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def start_word_counts(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Start the counting query; ``table`` always holds the complete counts."""

    def replace_table(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    writer = (
        running_word_counts(lines)
        .writeStream.outputMode("complete")
        .foreachBatch(replace_table)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_remark_word_count(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    out = out or stream_dir(spark, "remark_words", data_dir, REMARKS)
    run_to_end(start_word_counts(table_stream(spark, data_dir, REMARKS), out + "/counts", out + "/checkpoint"))
    return spark.read.parquet(out + "/counts")
