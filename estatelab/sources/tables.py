"""Reading the sale tables and bringing them to one row per sale.

Raw sale records arrive with re-sent copies (same key, same values) and
with NaN in some double columns.  ``clean_sales`` turns NaN into null and
keeps one row per key.  Aggregates that copies cannot change (distinct
values, minimum, maximum, presence of nulls or zeros) run on the raw table
and skip the de-duplicating shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from estatelab.functions.numbers import nan_to_null
from estatelab.session import cut_lineage

SALES = "house_sales"
PENDING = "pending_sales"
REMARKS = "listing_remarks"
FEATURE_LINES = "feature_lines"
FLOWER_LINES = "flower_lines"
CLASS_LABELS = "class_labels"

SALE_KEY = "Id"
SALE_TARGET = "SalePrice"
ARRIVAL_COL = "recorded_at"
# So many repeated keys are sent to every task at most; with more, all rows are shuffled.
MAX_REPEATED_KEYS = 4_000_000


def table_path(data_dir: str, name: str) -> str:
    """Parquet location of table ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table as it is."""
    return spark.read.parquet(table_path(data_dir, name))


def table_files(spark: SparkSession, data_dir: str, name: str) -> dict[str, str]:
    """Size and modification time of every file of a table; a replaced file has others."""
    listed = spark.read.format("binaryFile").load(table_path(data_dir, name))
    state = F.concat_ws(" ", "length", F.unix_micros("modificationTime"))
    return {r["path"]: r["state"] for r in listed.select("path", state.alias("state")).collect()}


def normalise_missing(df: DataFrame) -> DataFrame:
    """NaN becomes null in every floating-point column; other columns are untouched."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (DoubleType, FloatType)):
            cols.append(nan_to_null(F.col(field.name), field.dataType.simpleString()).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def one_row_per_key(df: DataFrame, key: str = SALE_KEY, cols: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per key; rows sharing a key are identical copies.

    Only the key and ``cols`` are kept (all columns when ``cols`` is None).
    Because copies are identical, distinct rows of that projection are one
    row per key.  Projecting first lets the Parquet scan read just those
    columns, and the de-duplication stays a hash aggregation whose partial
    step drops copies before the shuffle.
    """
    if cols is not None:
        df = df.select(key, *[c for c in cols if c != key])
    return df.distinct()


def distinct_wide_rows(df: DataFrame, key: str = SALE_KEY) -> DataFrame:
    """``df.distinct()`` for wide rows whose keys seldom repeat.

    Equal rows share their key, so only the keys are shuffled first, and then
    the rows of those that occur more than once or are null.
    """
    counts = df.groupBy(key).agg(F.count("*").alias("_n"))
    repeated = cut_lineage(counts.where((F.col("_n") > 1) & F.col(key).isNotNull()).select(key))
    if repeated.count() > MAX_REPEATED_KEYS:
        return df.distinct()
    single = df.where(F.col(key).isNotNull()).join(F.broadcast(repeated), key, "left_anti")
    copies = df.join(F.broadcast(repeated), key, "left_semi").union(df.where(F.col(key).isNull()))
    return single.union(copies.distinct()).select(df.columns)


def clean_sales(df: DataFrame, cols: Sequence[str] | None = None, key: str = SALE_KEY) -> DataFrame:
    """NaN to null, then one row per sale, keeping the key and ``cols``."""
    return one_row_per_key(normalise_missing(df), key, cols)


def read_clean_sales(
    spark: SparkSession, data_dir: str, cols: Sequence[str] | None = None, name: str = SALES
) -> DataFrame:
    """The sale table of a data folder, NaN normalised and copies removed."""
    return clean_sales(read_table(spark, data_dir, name), cols)
