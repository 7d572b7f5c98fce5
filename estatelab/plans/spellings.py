"""Uniting category values that differ only in case or outer spaces."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelab.operators.columns import long_values, string_columns
from estatelab.operators.joins import checked_broadcast
from estatelab.session import cut_lineage, new_output_dir
from estatelab.sources.tables import SALES, one_row_per_key, read_table


def spelling_key(value: Column) -> Column:
    """Equal for all spellings of one level."""
    return F.lower(F.trim(value))


def stray_spellings(df: DataFrame, cols: list[str]) -> DataFrame:
    """feature, value, canonical, n: every value that is not its level's most frequent spelling."""
    values = long_values(df, cols, cast="string").where(F.col("value").isNotNull())
    counts = values.groupBy("feature", "value").agg(F.count("*").alias("n")).withColumn("_key", spelling_key(F.col("value")))
    levels = counts.groupBy("feature", "_key").agg(
        F.min_by("value", F.struct(-F.col("n"), F.col("value"))).alias("canonical"), F.count("*").alias("_spellings")
    )
    return (
        counts.join(levels.where("_spellings > 1"), ["feature", "_key"])
        .where("value != canonical")
        .select("feature", "value", "canonical", "n")
    )


def with_canonical_spellings(df: DataFrame, strays: DataFrame) -> DataFrame:
    """``df`` with every stray spelling replaced; nulls, other values and the column order stay."""
    columns = df.columns
    for name in [r["feature"] for r in strays.select("feature").distinct().collect()]:
        mapping = strays.where(F.col("feature") == name).select(F.col("value").alias(name), F.col("canonical").alias("_canonical"))
        df = df.join(checked_broadcast(mapping), name, "left")
        df = df.withColumn(name, F.coalesce("_canonical", name)).drop("_canonical")
    return df.select(columns)


def unify_category_spellings(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the sales, one row per key, with united spellings; return what was replaced."""
    out = out or new_output_dir(spark, "sales_united")
    sales = one_row_per_key(read_table(spark, data_dir, SALES))
    strays = cut_lineage(stray_spellings(sales, string_columns(sales)))
    with_canonical_spellings(sales, strays).write.mode("overwrite").parquet(out)
    return strays
