"""Jobs over the free-text listing remarks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelab.operators import text
from estatelab.session import cut_lineage
from estatelab.sources.tables import REMARKS, SALE_KEY, SALE_TARGET, SALES, one_row_per_key, read_table


def tokenize_remarks(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.tokenize(read_table(spark, data_dir, REMARKS), "value", ["remark_id", "Id"])


def remark_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.word_count(read_table(spark, data_dir, REMARKS), "value")


def top_remark_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.top_words(remark_word_count(spark, data_dir), 100)


def remark_words_vs_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """word, n_sales, mean_with, mean_without: mean logged price of the sales with and without each word.

    Only sales with a positive price and at least one token count, each once
    per word.
    """
    sales = one_row_per_key(read_table(spark, data_dir, SALES), cols=[SALE_TARGET]).where(F.col(SALE_TARGET) > 0)
    priced = sales.select(SALE_KEY, F.log(F.col(SALE_TARGET).cast("double")).alias("y"))
    used = cut_lineage(tokenize_remarks(spark, data_dir).select(SALE_KEY, "word").distinct().join(priced, SALE_KEY))
    base = used.select(SALE_KEY, "y").distinct().agg(F.count("*").alias("n"), F.sum("y").alias("y")).first()
    words = used.groupBy("word").agg(F.count("*").alias("n_sales"), F.sum("y").alias("_sum"))
    return words.select(
        "word", "n_sales", (F.col("_sum") / F.col("n_sales")).alias("mean_with"),
        F.try_divide(F.lit(base["y"]) - F.col("_sum"), F.lit(base["n"]) - F.col("n_sales")).alias("mean_without"),
    )
