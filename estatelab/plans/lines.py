"""Jobs over the raw training-file lines and the labelled measurement lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelab.session import new_output_dir
from estatelab.sources import lines as L
from estatelab.sources.tables import CLASS_LABELS, FEATURE_LINES, FLOWER_LINES, read_table


def classified_feature_lines(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Classified training-file lines and the feature names of their header."""
    lines = read_table(spark, data_dir, FEATURE_LINES)
    header = L.first_line(lines)
    return L.classify_feature_lines(lines, header), L.feature_names(header)


def parsed_feature_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("status") == "ok").select("line_id", "features", "label")


def drop_header_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.drop_header_lines(read_table(spark, data_dir, FEATURE_LINES))


def parse_feature_lines(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """line_id, features, label of the well-formed lines; strict mode fails on any other line."""
    classified, _ = classified_feature_lines(spark, data_dir)
    if strict:
        L.require_no_rejects(classified, FEATURE_LINES)
    return parsed_feature_rows(classified)


def feature_line_rejects(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The rejected lines with their reason, as written beside the parsed rows."""
    return write_parsed_feature_lines(spark, data_dir, out)[1]


def write_parsed_feature_lines(spark: SparkSession, data_dir: str, out: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Parse once, write parsed rows and rejected lines side by side; return both as written."""
    classified, _ = classified_feature_lines(spark, data_dir)
    out = out or new_output_dir(spark, "feature_lines_parsed")
    classified.write.mode("overwrite").partitionBy("status").parquet(out + "/classified")
    written = spark.read.parquet(out + "/classified")
    return parsed_feature_rows(written), L.rejects(written)


def classified_flower_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, FLOWER_LINES)
    labels = read_table(spark, data_dir, CLASS_LABELS)
    return L.classify_flower_lines(lines, labels)


def parsed_flower_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("status") == "ok").select(
        "line_id", "f0", "f1", "f2", "f3", "label_name", "label_id"
    )


def parse_flower_lines(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """line_id, f0..f3, label_name, label_id of valid lines; strict mode fails on any other line."""
    classified = classified_flower_lines(spark, data_dir)
    if strict:
        L.require_no_rejects(classified, FLOWER_LINES)
    return parsed_flower_rows(classified)


def flower_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.rejects(classified_flower_lines(spark, data_dir))
