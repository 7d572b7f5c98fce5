"""Tokens and word counts of text lines (see ``functions.tokens`` for the split rule)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelab.functions.tokens import line_tokens


def tokenize(df: DataFrame, col: str, ids: Sequence[str]) -> DataFrame:
    """ids..., pos (1-based), word: one row per token of each line."""
    return df.select(*ids, F.posexplode(line_tokens(F.col(col))).alias("pos", "word")).select(
        *ids, (F.col("pos") + 1).cast("int").alias("pos"), "word"
    )


def word_count(df: DataFrame, col: str) -> DataFrame:
    """word, n over all lines.

    A frequent word is counted by partial aggregation in every task before
    the shuffle, so a word holding a third of all tokens is one row per task.
    """
    return (
        df.select(F.explode(line_tokens(F.col(col))).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """rank, word, n of the ``k`` most frequent words, ties by word.

    The limit is taken per partition first (TakeOrderedAndProject); the
    rank window then sees at most ``k`` rows.
    """
    top = counts.orderBy(F.col("n").desc(), F.col("word").asc()).limit(k)
    order = Window.orderBy(F.col("n").desc(), F.col("word").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "word", "n")
