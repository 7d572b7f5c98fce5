"""Reproducible train/test splits keyed by a hash of the row key.

A seeded hash of the key decides each row, so sides never depend on
partitioning, row order or which executor ran the task, and a re-run after
a lost executor recomputes the same split.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelab.functions.hashing import key_hash, weighted_side

# leading hex digits of the md5 digest used to order keys for an exact split
EXACT_HASH_DIGITS = 15
# the ordering hash is cut into this many buckets by its leading bits
EXACT_BUCKETS = 1 << 16


def weighted_split(df: DataFrame, key: str, seed: int = 11, train_weight: float = 0.8) -> DataFrame:
    """``df`` plus a 'side' column ('train' or 'test') from the key hash."""
    return df.withColumn("side", weighted_side(F.col(key), seed, train_weight))


def exact_test_split(df: DataFrame, key: str, test_fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """key, side with exactly ceil(test_fraction x n) distinct keys on the 'test' side.

    Keys are ordered by a 60-bit hash of (key, seed), ties by key, and the
    smallest ones are the test side.  Counting keys per hash bucket finds
    the bucket holding the cut; only that bucket's keys are ranked, so no
    window ever spans the whole table.
    """
    keys = df.select(key).distinct().where(F.col(key).isNotNull())
    bucket_bits = EXACT_HASH_DIGITS * 4 - int(math.log2(EXACT_BUCKETS))
    hashed = keys.select(key, key_hash(F.col(key), seed, EXACT_HASH_DIGITS).alias("_h")).withColumn(
        "_b", F.shiftright(F.col("_h"), bucket_bits)
    )
    counts = hashed.groupBy("_b").agg(F.count(F.lit(1)).alias("_c")).collect()
    n = sum(r["_c"] for r in counts)
    n_test = math.ceil(test_fraction * n)
    below, cut_bucket, take = 0, None, 0
    for r in sorted(counts, key=lambda r: r["_b"]):
        if below + r["_c"] >= n_test:
            cut_bucket, take = r["_b"], n_test - below
            break
        below += r["_c"]
    if cut_bucket is None or n_test == 0:
        return hashed.select(key, F.lit("train").alias("side"))
    clear = hashed.where(F.col("_b") != cut_bucket).select(
        key, F.when(F.col("_b") < cut_bucket, "test").otherwise("train").alias("side")
    )
    order = Window.partitionBy("_b").orderBy("_h", key)
    edge = hashed.where(F.col("_b") == cut_bucket).select(
        key, F.when(F.row_number().over(order) <= take, "test").otherwise("train").alias("side")
    )
    return clear.unionByName(edge)
