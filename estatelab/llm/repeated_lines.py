"""Removal of passages that repeat line for line anywhere in the corpus.

Every run of three consecutive non-blank lines is a window.  A window whose
three lines occur earlier in the corpus (by document id, then position) is a
repeat; the positions that repeats cover are merged and their lines removed.
The first occurrence always stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelab.llm.columns import BLANKS, bound, positions

WINDOW_LINES = 3


def line_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per window: id_col, start and end (line numbers from 0), and two hashes of its lines.

    The two 64-bit hashes together tell windows apart in corpora of any size.
    Blank lines are skipped and white space around a line is ignored.
    """
    lines = F.split(F.col(text_col), "\n", -1)
    numbered = F.transform(lines, lambda line, i: F.struct(i.alias("at"), F.btrim(line, F.lit(BLANKS)).alias("line")))
    filled = F.filter(numbered, lambda x: x["line"] != "")

    def windows(x):
        def window(i):
            run = [F.get(x, i + k) for k in range(WINDOW_LINES)]
            parts = [r["line"] for r in run]
            return F.struct(
                run[0]["at"].alias("start"),
                run[-1]["at"].alias("end"),
                F.xxhash64(*parts).alias("h1"),
                F.xxhash64(F.lit(1), *parts).alias("h2"),
            )

        return F.transform(positions(F.size(x) - (WINDOW_LINES - 1)), window)

    return docs.select(F.col(id_col), F.explode(bound(filled, windows)).alias("w")).select(id_col, "w.*")


def repeated_positions(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document with repeats: id_col and ``covered``, the line numbers that repeated windows cover.

    Lines that also belong to the first occurrence of a repeated window stay out.

    Windows are counted with partial aggregation, so a window held by a third
    of all documents is one row per task; the join back meets one row per hash.
    """
    windows = line_windows(docs, id_col, text_col)
    first = (
        windows.groupBy("h1", "h2")
        .agg(F.count("*").alias("n"), F.min(F.struct(id_col, "start")).alias("first"))
        .where("n > 1")
        .select("h1", "h2", F.col("first")[id_col].alias("_first_id"), F.col("first.start").alias("_first_start"))
    )
    is_first = (F.col(id_col) == F.col("_first_id")) & (F.col("start") == F.col("_first_start"))
    span = F.sequence("start", "end")
    spans = windows.join(first, ["h1", "h2"]).groupBy(id_col).agg(
        F.flatten(F.collect_list(F.when(~is_first, span))).alias("repeats"),
        F.flatten(F.collect_list(F.when(is_first, span))).alias("firsts"),
    )
    return spans.select(id_col, F.array_except("repeats", "firsts").alias("covered")).where(F.size("covered") > 0)


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the lines of repeated windows, plus n_lines and n_removed_lines.

    Documents with fewer than three non-blank lines, and null or empty texts,
    stay as they are.  A document made only of repeats ends up with an empty
    text.  Ids must be unique and not null; columns named n_lines or
    n_removed_lines are replaced, all others are kept.
    """
    kept_columns = [c for c in docs.columns if c not in ("n_lines", "n_removed_lines")]
    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.struct(*kept_columns).alias("row"))
    found = repeated_positions(plain.select("id", "text"), "id", "text")
    lines = F.split("text", "\n", -1)
    cut = bound(
        F.struct(lines.alias("lines"), "covered"),
        lambda d: F.array_join(
            F.transform(F.array_except(positions(F.size(d["lines"])), d["covered"]), lambda i: F.get(d["lines"], i)),
            "\n",
        ),
    )
    new_text = F.when(F.col("covered").isNull(), F.col("text")).otherwise(cut)
    return plain.join(found, "id", "left").select(
        *[new_text.alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in kept_columns],
        F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"),
        F.when(F.col("covered").isNull(), 0).otherwise(F.size("covered")).cast("long").alias("n_removed_lines"),
    )
