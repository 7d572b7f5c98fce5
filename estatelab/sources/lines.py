"""Raw text lines: header removal and parsing of comma-separated records.

A line table has columns (line_id, source_file, line_no, value).  Parsing
is a single projection over the lines: each line becomes a status with
either its parsed values or the reason it was rejected, so accepted and
rejected lines come from one pass and every line lands in exactly one of
the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelab.functions.numbers import field_value
from estatelab.operators.joins import checked_broadcast

LINE_COLUMNS = ("line_id", "source_file", "line_no", "value")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line of the files at ``path`` (column ``value``)."""
    return spark.read.text(path)


def read_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Line table of the files at ``path`` (a file or a folder); lines end at LF, CR or CRLF.

    ``source_file`` is the folder key of that name where files are stored by
    one, else the file's name.  ``line_id`` grows along each file; files are
    read in parts, so ``line_no`` is not known and null.
    """
    lines = spark.read.text(path)
    name = F.col("source_file").cast("string") if "source_file" in lines.columns else F.col("_metadata.file_name")
    # parts of a file by their place in it, then lines by their place in the part
    place = F.struct(F.col("_metadata.file_block_start").alias("part"), F.monotonically_increasing_id().alias("line"))
    return lines.select(place.alias("line_id"), name.alias("source_file"), F.lit(None).cast("int").alias("line_no"), "value")


def header_row(lines: DataFrame, order_col: str = "line_id") -> DataFrame:
    """One row: the value of the first line (smallest ``order_col``) as ``header``."""
    return lines.agg(F.min_by("value", order_col).alias("header"))


def drop_header_lines(lines: DataFrame, order_col: str = "line_id") -> DataFrame:
    """Every line whose value is not exactly the header; all columns unchanged."""
    header = F.broadcast(header_row(lines, order_col))
    return lines.join(header, F.col("value") == F.col("header"), "left_anti")


def _first_null_position(values: Column) -> Column:
    """1-based position of the first null in an array, 0 when there is none."""
    return F.array_position(F.transform(values, lambda v: v.isNull()), True).cast("int")


def first_line(lines: DataFrame, order_col: str = "line_id") -> str | None:
    """The header text: the value of the line with the smallest ``order_col``."""
    return header_row(lines, order_col).first()["header"]


def classify_feature_lines(lines: DataFrame, header: str | Column) -> DataFrame:
    """Header copies removed; adds status ('ok', 'field_count', 'not_a_number'), field, features, label.

    The record width is the header's comma-separated field count; one
    trailing carriage return is removed before splitting.  ``header`` may be a
    column, where lines come from files with headers of their own.  ``features`` holds
    all fields but the last as doubles and ``label`` the last one.
    """
    header = header if isinstance(header, Column) else F.lit(header)
    width = F.size(F.split(header, ",", -1))
    fields = F.split(F.regexp_replace(F.col("value"), "\r\\z", ""), ",", -1)
    numbers = F.transform(fields, field_value)
    bad = _first_null_position(numbers)
    status = (
        F.when(F.size(fields) != width, F.lit("field_count"))
        .when(bad > 0, F.lit("not_a_number"))
        .otherwise(F.lit("ok"))
    )
    return lines.where(F.col("value") != header).select(
        *LINE_COLUMNS,
        status.alias("status"),
        F.when(status == "not_a_number", bad).alias("field"),
        F.when(status == "ok", F.slice(numbers, 1, width - 1)).alias("features"),
        F.when(status == "ok", F.try_element_at(numbers, width)).alias("label"),
    )


def feature_names(header: str) -> list[str]:
    """Names of the feature fields: every header field but the last (the label)."""
    return header.split(",")[:-1]


def classify_flower_lines(lines: DataFrame, labels: DataFrame, n_measures: int = 4) -> DataFrame:
    """Non-empty lines with status ('ok', 'field_count', 'not_a_number', 'unknown_class').

    A valid line has ``n_measures`` numbers and a class name equal to a
    ``label_name`` of ``labels``; ``label_id`` comes from that dictionary,
    joined through a size-checked broadcast.
    """
    fields = F.split(F.col("value"), ",", -1)
    numbers = F.transform(F.slice(fields, 1, n_measures), field_value)
    bad = _first_null_position(numbers)
    parsed = lines.where(F.col("value") != "").select(
        *LINE_COLUMNS,
        F.size(fields).alias("_n"),
        numbers.alias("_nums"),
        bad.alias("_bad"),
        F.try_element_at(fields, F.lit(n_measures + 1)).alias("_class"),
    )
    dictionary = checked_broadcast(labels.select(F.col("label_name").alias("_class"), "label_id"))
    joined = parsed.join(dictionary, "_class", "left")
    status = (
        F.when(F.col("_n") != n_measures + 1, F.lit("field_count"))
        .when(F.col("_bad") > 0, F.lit("not_a_number"))
        .when(F.col("label_id").isNull(), F.lit("unknown_class"))
        .otherwise(F.lit("ok"))
    )
    field = F.when(status == "not_a_number", F.col("_bad")).when(status == "unknown_class", F.lit(n_measures + 1))
    ok = status == "ok"
    return joined.select(
        *LINE_COLUMNS,
        status.alias("status"),
        field.cast("int").alias("field"),
        *[F.when(ok, F.try_element_at(F.col("_nums"), F.lit(i + 1))).alias(f"f{i}") for i in range(n_measures)],
        F.when(ok, F.col("_class")).alias("label_name"),
        F.when(ok, F.col("label_id")).cast("int").alias("label_id"),
    )


def rejects(classified: DataFrame) -> DataFrame:
    """line_id, source_file, line_no, value, reason, field of the rejected lines."""
    return classified.where(F.col("status") != "ok").select(
        *LINE_COLUMNS, F.col("status").alias("reason"), F.col("field").cast("int").alias("field")
    )


class MalformedLinesError(ValueError):
    """Raised in strict mode when any line cannot be parsed."""


def require_no_rejects(classified: DataFrame, what: str) -> None:
    """Strict mode: fail when any line of ``classified`` was rejected."""
    bad = classified.where(F.col("status") != "ok").select("line_id", "status").limit(5).collect()
    if bad:
        shown = ", ".join(f"line {r['line_id']} ({r['status']})" for r in bad)
        raise MalformedLinesError(f"{what}: malformed lines, first ones: {shown}")
