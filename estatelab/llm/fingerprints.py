"""Documents with nearly equal SimHash fingerprints, found by exact comparison in tiles.

A fingerprint has 64 bits; each is the majority vote of that bit over the
hashes of the text's three-word shingles.  Texts are linked when few bits
differ.  Equal fingerprints are united first.  The others are cut into eight
blocks of one byte: with two differing bits at least six blocks agree, so every
pair worth comparing meets under one of the 28 choices of six blocks.  A choice
leaves 16 bits open, so no meeting place can hold more than 65,536
fingerprints, whatever the data.

Within a meeting place fingerprints are sorted by their number of ones and
compared tile by tile with exclusive-or and bit counts.  Tiles whose counts
differ by more than the radius are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from estatelab.llm.arrow import add_columns
from estatelab.llm.components import connected_components
from estatelab.session import cut_lineage

SHINGLE_WORDS = 3
SEED = 42
RADIUS = 2
BLOCKS = 8
TILE = 128
PIECE_BYTES = 1 << 20

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def word_runs(text: bytes) -> Iterator[list[bytes]]:
    """Words of a text in lists of bounded size; each list starts with the last words of the one before."""
    words: list[bytes] = []
    start = 0
    while start < len(text):
        end = min(start + PIECE_BYTES, len(text))
        while end < len(text) and not text[end : end + 1].isspace():
            end += 1
        words = words[1 - SHINGLE_WORDS :] + text[start:end].translate(_LOWER).split()
        start = end
        yield words


def fingerprint_of(text: bytes) -> int:
    """The fingerprint as a signed 64-bit integer; 0 without words."""
    ones, total, words = np.zeros(64, np.int64), 0, []
    for words in word_runs(text):
        shingles = [b" ".join(words[i : i + SHINGLE_WORDS]) for i in range(len(words) - SHINGLE_WORDS + 1)]
        if shingles:
            hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], "<u8")
            ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
            total += len(shingles)
    if total == 0 and words:
        return int(np.uint64(xxhash.xxh64_intdigest(b" ".join(words), SEED)).astype(np.int64))
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def add_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id_col and fingerprint of every document; texts are taken whole, A-Z as a-z."""

    def make(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([fingerprint_of(text) for text in texts.cast(pa.binary()).to_pylist()], pa.int64())]

    return add_columns(docs, text_col, [("fingerprint", LongType())], make, [id_col])


def tile_links(key: np.ndarray, value: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of similar fingerprints that share a key; a chain of links stands for all links of a group.

    Rows are sorted by key and then by number of ones.  Every tile is compared
    with itself and with the following tiles of its last key.
    """
    ones = np.bitwise_count(value)
    leader = np.arange(len(value))
    for low in range(0, len(value), TILE):
        for other in range(low, len(value), TILE):
            last = min(low + TILE, len(value)) - 1
            if other > low and (key[other] != key[last] or int(ones[other]) - int(ones[last]) > radius):
                break
            a, b = np.nonzero(np.bitwise_count(value[low : low + TILE, None] ^ value[None, other : other + TILE]) <= radius)
            unite(leader, a + low, b + other)
    member = np.flatnonzero(leader != np.arange(len(value)))
    return member, leader[member]


def unite(leader: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give all positions that the links a-b join, directly or through others, one leader."""
    while True:
        low, high = np.minimum(leader[a], leader[b]), np.maximum(leader[a], leader[b])
        apart = low != high
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(leader, high[apart], low[apart])
        while (leader[leader] != leader).any():
            leader[:] = leader[leader]


def similar_fingerprints(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints with at most ``radius`` differing bits.

    Only links that connect something new within their meeting place are
    returned, so their number grows with the fingerprints, not with the pairs.
    """
    masks = [sum(0xFF << (8 * block) for block in kept) for kept in combinations(range(BLOCKS), BLOCKS - radius)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    places = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in signed])
    spread = fingerprints.select("fingerprint", F.posexplode(places).alias("choice", "key"))
    together = spread.repartition("choice", "key").sortWithinPartitions("choice", "key", F.bit_count("fingerprint"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            new = [batch.column(c).to_numpy().astype(np.int64) for c in ("choice", "key", "fingerprint")]
            rows = [np.concatenate(pair) for pair in zip(waiting, new, strict=True)]
            choice, key, _ = rows
            border = np.flatnonzero((choice[1:] != choice[:-1]) | (key[1:] != key[:-1]))
            done = int(border[-1]) + 1 if len(border) else 0
            waiting = [x[done:] for x in rows]
            yield links(*[x[:done] for x in rows])
        yield links(*waiting)

    def links(choice: np.ndarray, key: np.ndarray, value: np.ndarray) -> pa.RecordBatch:
        change = (choice[1:] != choice[:-1]) | (key[1:] != key[:-1])
        group = np.concatenate([[0], np.cumsum(change)])[: len(key)]
        a, b = tile_links(group, value.view(np.uint64), radius)
        return pa.RecordBatch.from_arrays([pa.array(value[a]), pa.array(value[b])], names=["a", "b"])

    return together.mapInArrow(run, "a long, b long").distinct()


def fingerprint_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", radius: int = RADIUS
) -> DataFrame:
    """One row per document: id_col, fingerprint and component_id, the smallest id that links lead to.

    Documents are linked when their fingerprints differ in at most ``radius``
    of 64 bits.  Fewer than three words count as one shingle; null texts and
    texts without words have fingerprint 0 and are linked like any other.  Ids
    must be unique integers, not null.
    """
    marked = cut_lineage(add_fingerprints(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")), "id"))
    classes = cut_lineage(marked.groupBy("fingerprint").agg(F.min("id").alias("first")))
    groups = connected_components(similar_fingerprints(classes.select("fingerprint"), radius))
    labelled = classes.join(groups.withColumnRenamed("id", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    reached = labelled.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(reached, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")
