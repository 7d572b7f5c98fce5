"""Tables, word counts and parsed records straight from text files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelab.operators.columns import level_counts
from estatelab.operators.joins import checked_broadcast
from estatelab.operators.text import word_count
from estatelab.session import cut_lineage, many_columns, new_output_dir
from estatelab.sources import lines as L
from estatelab.sources.csv_tables import column_types, read_csv_tables, typed


def _yield_of(kind: str, lines: DataFrame, classified: DataFrame) -> DataFrame:
    """One row per file: its lines, and how many of them were parsed and rejected."""
    found = classified.groupBy("source_file").agg(
        F.count_if(F.col("status") == "ok").alias("ok"), F.count_if(F.col("status") != "ok").alias("bad")
    )
    counts = lines.groupBy("source_file").agg(F.count("*").alias("n_lines"))
    return counts.join(found, "source_file", "left").select(
        F.lit(kind).alias("kind"), "source_file", "n_lines",
        F.coalesce("ok", F.lit(0)).cast("long").alias("n_results"),
        F.coalesce("bad", F.lit(0)).cast("long").alias("n_rejected"),
    )


def text_file_intake(
    spark: SparkSession, remarks: str, training: str, measurements: str, labels: DataFrame, out: str | None = None
) -> DataFrame:
    """kind, source_file, n_lines, n_results, n_rejected of the text files at three paths (files or folders).

    Writes the word counts of the remark files, and the parsed and rejected
    lines of both kinds of record files.  All remark files count as one,
    named 'remarks'; its results are tokens.
    """
    out = out or new_output_dir(spark, "text_intake")
    said = L.read_lines(spark, remarks)
    word_count(said, "value").write.mode("overwrite").parquet(out + "/word_counts")
    words = spark.read.parquet(out + "/word_counts").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_results"))
    remark_row = said.agg(F.count("*").alias("n_lines")).join(F.broadcast(words)).select(
        F.lit("remarks").alias("kind"), F.lit("remarks").alias("source_file"), "n_lines", "n_results",
        F.lit(0).cast("long").alias("n_rejected"),
    )

    records = L.read_file_lines(spark, training)
    headers = records.groupBy("source_file").agg(F.min_by("value", "line_id").alias("header"))
    headed = records.join(checked_broadcast(headers), "source_file")
    L.classify_feature_lines(headed, F.col("header")).write.mode("overwrite").parquet(out + "/training")

    measured = L.read_file_lines(spark, measurements)
    L.classify_flower_lines(measured, labels).write.mode("overwrite").parquet(out + "/measurements")
    return (
        remark_row
        .union(_yield_of("training", records, spark.read.parquet(out + "/training")))
        .union(_yield_of("measurements", measured, spark.read.parquet(out + "/measurements")))
    )


def typed_csv_intake(spark: SparkSession, paths: Sequence[str], out: str | None = None) -> DataFrame:
    """column_name, type, n_missing, n_distinct of the CSV tables at ``paths`` (files or folders), united by column name.

    Writes the united table with the types found; missing values are not a
    distinct value.
    """
    out = out or new_output_dir(spark, "csv_intake")
    with many_columns(spark):
        return cut_lineage(_typed_intake(spark, paths, out))


def _typed_intake(spark: SparkSession, paths: Sequence[str], out: str) -> DataFrame:
    text = read_csv_tables(spark, paths)
    types, missing = column_types(text)
    typed(text, types).write.mode("overwrite").parquet(out)
    table = spark.read.parquet(out)
    # whole numbers keep every digit when values are compared
    exact = table.select(*[F.unix_micros(c).alias(c) if types[c] == "timestamp" else c for c in table.columns])
    columns = [(c, types[c], missing[c]) for c in table.columns]
    found = spark.createDataFrame(columns, "feature string, type string, n_missing long")
    return found.join(level_counts(exact, exact.columns), "feature", "left").select(
        F.col("feature").alias("column_name"),
        "type",
        "n_missing",
        (F.coalesce("n_levels", F.lit(0)) - (F.col("n_missing") > 0).cast("long")).alias("n_distinct"),
    )
