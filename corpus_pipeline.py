"""From raw documents to training tokens: filter, remove repeats, decontaminate, encode.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps,
with the columns of ``documents``; the last one adds their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelab.llm import bpe, contamination, near_duplicates, quality_rules, queries, repeated_lines
from estatelab.session import new_output_dir
from estatelab.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the voting quality rules keep."""
    path = new_output_dir(spark, "corpus_pipeline", "signals")
    # written beside their documents, so that each text is examined once and never shuffled
    quality_rules.add_signals(docs.select(F.struct("*").alias("document")), "document.text").write.parquet(path)
    signals = spark.read.parquet(path)
    return quality_rules.judge(signals, quality_rules.fit_rules(signals)).where("kept").select("document.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without lines that an earlier document holds; documents of nothing else go."""
    cut = repeated_lines.remove_repeated_lines(docs)
    emptied = (F.col("n_removed_lines") > 0) & (F.trim("text") == "")
    n_chars = F.when(F.col("n_removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cut.where(~emptied).withColumn("n_chars", n_chars.cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    copies = near_duplicates.near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return contamination.remove_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with their tokens, and whether decoding gives the text back."""
    path = queries.tokenizer_file("byte_bpe_50k.json")
    encoded = bpe.encode_texts(docs, path, decoded_col="decoded_text")
    return encoded.select(
        *docs.columns,
        "token_ids",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        (F.col("decoded_text") == F.coalesce("text", F.lit(""))).alias("round_trip"),
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each result is written before the next stage reads it."""
    docs = read_table(spark, data_dir, "documents")
    folder = new_output_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
