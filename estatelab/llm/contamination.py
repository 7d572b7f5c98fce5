"""Benchmark questions inside documents, also with other numbers, names or units.

Words are canonicalised to templates: numbers, capitalised words and units
become typed placeholders.  Five-word template windows of documents and
benchmark items meet in a hash join.  Windows that line up are kept when
they are literally equal, or when their slots are consistent: one value of the
item always stands for one value of the document.  An item counts as contained when such windows cover enough
of its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelab.llm.words import Words, mixed, split_words, text_chunks
from estatelab.session import cut_lineage

WINDOW_WORDS = 5
# A window with fewer plain words fits too many texts, so it must be equal word for word.
MIN_PLAIN_WORDS = 2
MIN_COVERED = 0.8
# Distinct template windows of the benchmark that are sent to every task to skip others early (8 bytes each).
MAX_SENT_WINDOWS = 2_000_000

UNITS = (
    "mm cm m km inch inches feet foot yard yards mile miles mg g kg gram grams pound pounds ounce ounces ton tons "
    "ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks "
    "month months year years cent cents dollar dollars euro euros percent degrees mph kmh"
).split()

WINDOW_SCHEMA = "id long, at int, n_words int, template long, slots array<long>"
_PLACEHOLDERS = mixed(np.array([1, 2, 3], np.uint64))


def _unit_hashes() -> np.ndarray:
    return np.sort(split_words(pa.array([" ".join(UNITS)])).hashes)


def canonical(column: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words of a column, their canonical hashes, and which of them are placeholders.

    A word that starts with a digit (after an optional sign or currency mark)
    is a number; one that starts with a capital letter is a name.
    """
    words = split_words(column)
    data = np.append(words.data, np.zeros(2, np.uint8))
    first, second = data[words.starts], data[words.starts + 1]
    digit = (first >= 48) & (first <= 57)
    signed = np.isin(first, np.frombuffer(b"$+-(#", np.uint8)) & (second >= 48) & (second <= 57)
    capital = (first >= 65) & (first <= 90) | (first == 0xC3) & (second >= 0x80) & (second <= 0x9E)
    units = _unit_hashes()
    unit = units[np.minimum(np.searchsorted(units, words.hashes), len(units) - 1)] == words.hashes
    kinds = np.select([digit | signed, capital, unit], [1, 2, 3], 0)
    return words, np.where(kinds > 0, _PLACEHOLDERS[kinds - 1], words.hashes), kinds > 0


def _windows_of(ids: np.ndarray, column: pa.Array, wanted: np.ndarray | None) -> pa.RecordBatch:
    words, templates, slot = canonical(column)
    counts = np.diff(words.first)
    n = max(len(templates) - WINDOW_WORDS + 1, 0)
    total = np.full(n, WINDOW_WORDS, np.uint64)
    plain = np.zeros(n, np.int8)
    for i in range(WINDOW_WORDS):
        total = mixed(total + templates[i : n + i])
        plain += ~slot[i : n + i]
    doc = np.repeat(np.arange(len(counts)), counts)
    literal = np.full(n, WINDOW_WORDS + 1, np.uint64)
    for i in range(WINDOW_WORDS):
        literal = mixed(literal + words.hashes[i : n + i])
    total = np.where(plain >= MIN_PLAIN_WORDS, total, literal)
    good = doc[:n] == doc[WINDOW_WORDS - 1 :][:n]
    if wanted is not None and len(wanted):
        good &= wanted[np.minimum(np.searchsorted(wanted, total), len(wanted) - 1)] == total
    elif wanted is not None:
        good[:] = False
    at = np.flatnonzero(good)
    values = np.where(slot, words.hashes, 0).view(np.int64)
    slots = values[at[:, None] + np.arange(WINDOW_WORDS)].ravel()
    return pa.RecordBatch.from_arrays(
        [
            pa.array(ids[doc[at]], pa.int64()),
            pa.array(at - words.first[doc[at]], pa.int32()),
            pa.array(counts[doc[at]], pa.int32()),
            pa.array(total[at].view(np.int64)),
            pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * WINDOW_WORDS, pa.int32()), pa.array(slots)),
        ],
        names=["id", "at", "n_words", "template", "slots"],
    )


def template_windows(df: DataFrame, id_col: str, text_col: str, wanted: np.ndarray | None = None) -> DataFrame:
    """Template windows of each text: id, at (first word, from 0), n_words, template, slots.

    ``slots`` holds a hash for each placeholder's own word and 0 for plain
    words.  ``wanted`` (sorted template hashes) leaves out all other windows.
    """
    shared = df.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            texts = batch.column("text")
            for low, high in text_chunks(texts):
                yield _windows_of(ids[low:high], texts.slice(low, high - low), shared.value)

    rows = df.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull())
    return rows.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, WINDOW_SCHEMA
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    min_covered: float = MIN_COVERED,
) -> DataFrame:
    """Pairs of documents and benchmark items they contain.

    Returns id_col, item_col, covered (share of the item's words inside
    consistent windows), first_word and last_word (where the item lies in
    the document, words from 0) and changed_slots (values that differ between
    the two).  Null and empty texts, rows without id, and items shorter than
    five words match nothing.  Repeated item ids count as one item when their
    texts agree.
    """
    items = cut_lineage(template_windows(benchmark, item_col, item_text_col).distinct())
    templates = items.select("template").distinct()
    wanted = None
    if templates.count() <= MAX_SENT_WINDOWS:
        wanted = np.sort(np.array([r[0] for r in templates.collect()], np.int64).view(np.uint64))
    found = template_windows(docs, id_col, text_col, wanted)
    sides = items.select(
        F.col("id").alias("_item"), F.col("at").alias("_item_at"), F.col("n_words").alias("_item_words"), "template",
        F.col("slots").alias("_item_slots"),
    )
    joined = found.join(sides, "template")
    pairs = F.filter(
        F.arrays_zip(F.col("_item_slots").alias("item"), F.col("slots").alias("doc")), lambda p: p["item"] != 0
    )
    aligned = (
        joined.withColumn("_pairs", pairs)
        .groupBy("id", "_item", "_item_words", (F.col("at") - F.col("_item_at")).alias("_shift"))
        .agg(F.collect_set(F.struct(F.col("_item_at").alias("at"), F.col("_pairs").alias("pairs"))).alias("_windows"))
        .withColumn("_all", F.array_distinct(F.flatten("_windows.pairs")))
    )

    def repeated(side: str):
        """Values of one side that stand for more than one value of the other."""
        values = F.array_sort(F.transform("_all", lambda p: p[side]))
        return F.array_distinct(F.filter(values, lambda v, i: (i > 0) & (F.get(values, i - 1) == v)))

    def fits(window):
        changed = F.exists(window["pairs"], lambda p: p["item"] != p["doc"])
        clash = F.exists(
            window["pairs"],
            lambda p: F.array_contains("_twice_item", p["item"]) | F.array_contains("_twice_doc", p["doc"]),
        )
        return ~changed | ~clash

    consistent = (
        aligned.withColumns({"_twice_item": repeated("item"), "_twice_doc": repeated("doc")})
        .withColumn("_windows", F.filter("_windows", fits))
        .where(F.size("_windows") > 0)
        .select(
            "id", "_item", "_item_words", "_shift", F.col("_windows.at").alias("_starts"),
            F.array_distinct(F.flatten("_windows.pairs")).alias("_pairs"),
        )
    )
    covered = F.flatten(F.transform("_starts", lambda s: F.sequence(s, s + WINDOW_WORDS - 1)))
    whole = (
        consistent.select(
            "id", "_item", "_item_words", "_shift", F.array_distinct(covered).alias("_covered"),
            F.size(F.filter("_pairs", lambda p: p["item"] != p["doc"])).alias("_changed"),
        )
        .groupBy("id", "_item", "_item_words")
        .agg(
            F.array_distinct(F.flatten(F.collect_list("_covered"))).alias("_covered"),
            F.min(F.col("_shift") + F.array_min("_covered")).alias("first_word"),
            F.max(F.col("_shift") + F.array_max("_covered")).alias("last_word"),
            F.sum("_changed").alias("changed_slots"),
        )
    )
    share = F.size("_covered") / F.col("_item_words")
    return whole.where(share >= min_covered).select(
        F.col("id").alias(id_col), F.col("_item").alias(item_col), share.alias("covered"),
        "first_word", "last_word", "changed_slots",
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; columns stay as they are."""
    found = find_contamination(docs, benchmark, id_col, **options).select(id_col).distinct()
    return docs.join(found, id_col, "left_anti").select(docs.columns)
