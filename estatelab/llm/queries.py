"""Text-corpus jobs over a data folder: each ``job(spark, data_dir)`` returns a DataFrame.

Tokenizer files are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelab.llm import (
    bpe,
    contamination,
    fill_in_middle,
    fingerprints,
    near_duplicates,
    quality_rules,
    repeated_lines,
    site_quality,
    token_counts,
    vector_codes,
)
from estatelab.operators.joins import checked_broadcast
from estatelab.session import cut_lineage, output_dir
from estatelab.sources.tables import read_table

TOKEN_LIMIT = 2048


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again; counts and checksums of both sides."""
    path = tokenizer_file("byte_bpe_50k.json")
    encoded = bpe.encode_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"), path)
    decoded = bpe.decode_tokens(encoded.select("doc_id", "token_ids"), path)
    return decoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded_text").cast("binary"), 256).alias("decoded_sha256"),
    )


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share 85 % of their five-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"), percent=85)


def document_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality figures and verdict of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    signals = cut_lineage(quality_rules.add_signals(docs).drop("text"))
    return quality_rules.judge(signals, quality_rules.fit_rules(signals))


def site_informed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality and toxicity of every document, given its text, source and language."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    scored = site_quality.score_documents(docs, labels)
    return scored.withColumn("kept", (F.col("quality_probability") >= 0.5) & (F.col("toxic_probability") < 0.5))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document; each data folder has its own cache of counts."""
    docs = read_table(spark, data_dir, "documents")
    cache = output_dir(spark, "token_counts", hashlib.sha256(data_dir.encode()).hexdigest()[:16])
    # this tokenizer drops white space
    counts = token_counts.count_tokens(docs, tokenizer_file("word_bpe_49k.json"), cache, ignores_blanks=True)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, also with other numbers, names or units."""
    return contamination.find_contamination(*(read_table(spark, data_dir, name) for name in ("documents", "benchmark")))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, without three-line runs that occur earlier in the corpus."""
    return repeated_lines.remove_repeated_lines(read_table(spark, data_dir, "documents"))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as eight codebook entries, with its error and that of its label."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label")
    codebooks = vector_codes.train_codebooks(vectors, "vec_id", "embedding")
    coded = cut_lineage(vector_codes.encode_vectors(vectors, codebooks, "embedding").drop("embedding"))
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    numbers = ",".join(map(str, codebooks.ravel().tolist()))
    return coded.join(checked_broadcast(by_label), F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"),
    )


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle text and restored from it; checksums of both."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    formatted = fill_in_middle.fill_in_middle(docs).drop("text")
    return fill_in_middle.restore_texts(formatted).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2(F.col("fim_text").cast("binary"), 256).alias("output_sha256"),
        F.sha2(F.col("restored_text").cast("binary"), 256).alias("restored_sha256"),
    )


def similar_fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents whose SimHash fingerprints differ in two bits at most."""
    groups = fingerprints.fingerprint_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
