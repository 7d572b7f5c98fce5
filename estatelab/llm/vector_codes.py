"""Vectors compressed to one short code: a nearest codebook entry for each part.

Vectors become integers and are cut into equal parts.  Each part position has
its own codebook, refined by alternating between assigning every part to its
nearest entry and moving entries to the mean of their parts.  A round is one
scan of the vectors; tasks add up their parts, so only one sum per entry and
component reaches the driver, however many vectors there are.  Nearest entries
come from a tree that rules out most of a codebook by distance ranges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType

from estatelab.llm.arrow import add_columns
from estatelab.llm.near_neighbor_tree import build, nearest_entries

PARTS, ENTRIES, ROUNDS = 8, 16, 6
SCALE = 4096
# Sums of squares of larger components would overflow.
LARGEST = (1 << 27) / SCALE
SLICE_COMPONENTS = 1 << 20


def usable_vectors(vectors: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector can be cut into equal parts and holds only finite components below ``LARGEST``."""
    vector = F.col(vector_col)
    return vectors.where((F.size(vector) > 0) & (F.size(vector) % PARTS == 0) & F.forall(vector, lambda x: F.abs(x) < LARGEST))


def parts_of(vectors: pa.Array) -> np.ndarray:
    """Components as whole numbers, rounded down: part position, vector, component."""
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE).astype(np.int64)
    return values.reshape(len(vectors), PARTS, -1).transpose(1, 0, 2)


def part_sums(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """part, entry, component, n and total over all parts whose nearest entry it is."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [build(book) for book in codebooks]
        totals, counts = np.zeros_like(codebooks), np.zeros(codebooks.shape[:2], np.int64)
        for batch in batches:
            for i, part in enumerate(parts_of(batch.column(0))):
                nearest, _ = nearest_entries(trees[i], codebooks[i], part)
                np.add.at(totals[i], nearest, part)
                counts[i] += np.bincount(nearest, minlength=len(codebooks[i]))
        places = [x.ravel() for x in np.indices(totals.shape)]
        columns = [*places, np.broadcast_to(counts[:, :, None], totals.shape).ravel(), totals.ravel()]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], names=names)

    names = ["part", "entry", "component", "n", "total"]
    partial = vectors.mapInArrow(run, ", ".join(f"{name} long" for name in names))
    return partial.groupBy(*names[:3]).agg(F.sum("n").alias("n"), F.sum("total").alias("total"))


def train_codebooks(vectors: DataFrame, id_col: str, vector_col: str, rounds: int = ROUNDS) -> np.ndarray:
    """Whole-number codebooks: part position, entry, component.

    They start with the usable vectors of the ``ENTRIES`` smallest ids (rows
    without id last, equal ids by vector), and have fewer entries when there
    are fewer vectors.  An entry that no part is nearest to stays as it is.
    Only vectors as long as the first one take part.
    """
    usable = usable_vectors(vectors, vector_col).select(id_col, vector_col)
    order = [F.asc_nulls_last(id_col), F.col(vector_col)]
    start = usable.orderBy(*order).limit(1).collect()
    if not start:
        return np.zeros((PARTS, 0, 0), np.int64)
    alike = usable.where(F.size(vector_col) == len(start[0][1]))
    first = alike.orderBy(*order).limit(ENTRIES).select(vector_col).toArrow()
    codebooks = parts_of(first.column(0).combine_chunks()).copy()
    for _ in range(rounds):
        # one row per component of the codebooks
        for part, entry, component, n, total in part_sums(alike.select(vector_col), codebooks).where("n > 0").collect():
            codebooks[part, entry, component] = total // n
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray, vector_col: str) -> DataFrame:
    """The rows with a usable vector, with code (one byte per part) and error, the squared distance to the entries.

    Rows whose vector is null, holds null, non-finite or huge components, or
    differs in length from the codebooks are left out.  Columns called code and
    error are replaced.
    """
    length = codebooks.shape[0] * codebooks.shape[2]

    def make(values: pa.Array) -> list[pa.Array]:
        found = [nearest_entries(build(book), book, part) for book, part in zip(codebooks, parts_of(values), strict=True)]
        codes = np.stack([nearest for nearest, _ in found], axis=1).astype(np.uint8)
        return [pa.array([row.tobytes() for row in codes], pa.binary()), pa.array(sum(error for _, error in found), pa.int64())]

    usable = usable_vectors(vectors, vector_col).where(F.size(vector_col) == length)
    return add_columns(usable, vector_col, [("code", BinaryType()), ("error", LongType())], make, slice_bytes=SLICE_COMPONENTS)


def decode_vectors(coded: DataFrame, codebooks: np.ndarray, code_col: str = "code") -> DataFrame:
    """``coded`` with approximation, the vector that its code stands for."""

    def make(codes: pa.Array) -> list[pa.Array]:
        entries = np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(-1, PARTS)
        values = np.concatenate([book[entries[:, i]] for i, book in enumerate(codebooks)], axis=1) / SCALE
        return [pa.array(list(values), pa.list_(pa.float64()))]

    return add_columns(coded, code_col, [("approximation", ArrayType(DoubleType()))], make)
