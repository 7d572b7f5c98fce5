"""Near-duplicate documents by MinHash with sequential Bayesian verification.

Documents are sets of five-word shingles.  Texts with equal sets are united
first.  MinHash signatures, cut into bands, bring similar documents next to
each other; their signatures are compared batch by batch, and a pair is
dropped as soon as the posterior probability that it is similar enough falls
below the chosen miss probability.  Survivors are verified on full shingle
sets, and links form components.

Large groups of near copies are never expanded into all pairs.  In each band
a document meets only the next few in signature order, and each document's most
promising pair is verified first; later steps only look at pairs that still lie
in different components.  Documents whose band keys hold more than could meet
are then compared by a prefix filter: two similar sets share one of their
rarest shingles.  It rules out no pair that is similar enough.  Neither do the
parities of shingle counts, which rule out most others before any text is
compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType

from estatelab.llm.arrow import add_columns
from estatelab.llm.components import connected_components
from estatelab.llm.words import mixed, shingle_hashes, split_words, text_chunks
from estatelab.operators.joins import checked_broadcast
from estatelab.session import cut_lineage

SHINGLE_WORDS = 5
BANDS, ROWS = 32, 6
SIGNATURE = BANDS * ROWS
BATCH = 32
MISS_PROBABILITY = 1e-4
NEIGHBOURS = 4
# Ids of documents to verify are broadcast up to this number (8 bytes each), and joined by a shuffle beyond.
BROADCAST_IDS = 2_000_000
# Shingles are ranked by how often their bucket occurs.
RARITY_BUCKETS = 1 << 18
# Shingles are counted in 64 times as many buckets; each document keeps the counts' parities.
PARITY_WORDS = 16

_rng = np.random.default_rng(7)
_XOR = _rng.integers(0, 1 << 63, SIGNATURE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_TIMES = _rng.integers(0, 1 << 63, SIGNATURE, dtype=np.uint64) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, A-Z taken as a-z."""
    words = split_words(texts, fold_case=True)
    for low, high in zip(words.first[:-1], words.first[1:], strict=True):
        yield np.unique(shingle_hashes(words.hashes[low:high], SHINGLE_WORDS))


def signature_of(shingles: np.ndarray) -> np.ndarray:
    """One 16-bit piece of the smallest hash value under each hash function."""
    lowest = np.full(SIGNATURE, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 2048):
        part = (shingles[i : i + 2048, None] ^ _XOR) * _TIMES
        np.minimum(lowest, part.min(axis=0), out=lowest)
    return (mixed(lowest) >> np.uint64(48)).astype("<u2")


def parities_of(shingles: np.ndarray) -> np.ndarray:
    """Whether each bucket holds an odd number of shingles, as bits."""
    counts = np.bincount((shingles >> np.uint64(40)).astype(np.int64) % (64 * PARITY_WORDS), minlength=64 * PARITY_WORDS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def parity_bound(a: str, b: str, percent: int) -> str:
    """SQL condition on two sketches that holds for all pairs sharing ``percent`` percent of their union.

    Parities differ at most as often as the sets do.
    """
    differing = " + ".join(f"bit_count({a}.parities[{i}] ^ {b}.parities[{i}])" for i in range(PARITY_WORDS))
    return f"{100 + percent} * ({differing}) <= {100 - percent} * ({a}.n_shingles + {b}.n_shingles)"


def sketch(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, n_shingles, content (digest of the shingle set), signature and parities; empty without words."""

    def make(texts: pa.Array) -> list[pa.Array]:
        sizes, contents, signatures, parities = [], [], [], []
        for shingles in shingle_sets(texts):
            sizes.append(len(shingles))
            contents.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else b"")
            signatures.append(signature_of(shingles).tobytes() if len(shingles) else b"")
            parities.append(parities_of(shingles) if len(shingles) else [])
        kinds = (pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64()))
        return [pa.array(x, kind) for x, kind in zip((sizes, contents, signatures, parities), kinds, strict=True)]

    new = [
        ("n_shingles", LongType()), ("content", BinaryType()), ("signature", BinaryType()), ("parities", ArrayType(LongType())),
    ]
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return add_columns(rows, "text", new, make, ["id"], 1 << 20)


@lru_cache(maxsize=8)
def needed_matches(threshold: float, miss_probability: float) -> tuple[int, ...]:
    """Matches needed after each batch for the pair to stay.

    The posterior of the similarity after m matches among n values is the
    beta distribution with a uniform prior.
    """
    grid = (np.arange(20_000) + 0.5) / 20_000
    out = []
    for n in range(BATCH, SIGNATURE + 1, BATCH):
        for m in range(n + 1):
            density = m * np.log(grid) + (n - m) * np.log1p(-grid)
            density = np.exp(density - density.max())
            if density[grid >= threshold].sum() / density.sum() >= miss_probability:
                out.append(m)
                break
    return tuple(out)


def surviving(a: np.ndarray, b: np.ndarray, threshold: float, miss_probability: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and matches of the signature pairs that no batch rules out."""
    rows = np.arange(len(a))
    matches = np.zeros(len(a), np.int32)
    for i, needed in enumerate(needed_matches(threshold, miss_probability)):
        part = slice(i * BATCH, (i + 1) * BATCH)
        matches = matches + (a[rows, part] == b[rows, part]).sum(axis=1)
        stay = matches >= needed
        rows, matches = rows[stay], matches[stay]
    return rows, matches


def band_entries(sketches: DataFrame) -> DataFrame:
    """One row per document and band: id, band key and the following band's key as order."""
    kind = ArrayType(LongType())

    def keys(signatures: pa.Array) -> list[pa.Array]:
        values = np.frombuffer(b"".join(signatures.to_pylist()), "<u2").reshape(-1, BANDS, ROWS).astype(np.uint64)
        total = np.broadcast_to(mixed(np.arange(1, BANDS + 1, dtype=np.uint64)), values.shape[:2])
        for i in range(ROWS):
            total = mixed(total + values[:, :, i])
        flat = pa.array(total.ravel().view(np.int64))
        return [pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * BANDS, pa.int32()), flat)]

    banded = add_columns(sketches, "signature", [("bands", kind)], keys, ["id"])
    entries = F.transform(
        "bands", lambda key, i: F.struct(key.alias("key"), F.get("bands", (i + 1) % BANDS).alias("order"))
    )
    return banded.select("id", F.explode(entries).alias("e")).select("id", "e.*")


def neighbours(entries: DataFrame) -> DataFrame:
    """Distinct pairs a < b that lie close together in a band.

    Entries are sorted across the cluster by band key and order, so a key
    with very many documents spreads over tasks.  Each entry meets the next
    ``NEIGHBOURS`` entries of its key.  A document that may have others of its
    key beyond those, or in the next task, also appears as a pair with itself.
    """
    reach = NEIGHBOURS + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail = None
        for batch in batches:
            key, ident = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("key", "id"))
            if not len(key):
                continue
            left = [ident[:reach] if tail is None else ident[:0]]
            right = list(left)
            if tail is not None:
                key, ident = (np.concatenate(x) for x in zip(tail, (key, ident), strict=True))
            for step in range(1, reach):
                near = np.flatnonzero(key[step:] == key[:-step])
                left.append(ident[near])
                right.append(ident[near + step])
            far = np.flatnonzero(key[reach:] == key[:-reach])
            for crowded in (ident[far], ident[far + reach]):
                left.append(crowded)
                right.append(crowded)
            left, right = np.concatenate(left), np.concatenate(right)
            pairs = np.unique(np.stack([np.minimum(left, right), np.maximum(left, right)], axis=1), axis=0)
            tail = (key[-reach:], ident[-reach:])
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])
        if tail is not None:
            yield pa.RecordBatch.from_arrays([pa.array(tail[1]), pa.array(tail[1])], names=["a", "b"])

    together = entries.repartitionByRange("key", "order").sortWithinPartitions("key", "order", "id")
    return together.mapInArrow(run, "a long, b long").distinct()


def promising(pairs: DataFrame, sketches: DataFrame, percent: int, miss_probability: float) -> DataFrame:
    """Pairs (a, b) that may share ``percent`` percent, with the matches of their signatures."""
    x, y = (
        sketches.select(F.col("id").alias(name), F.struct("n_shingles", "parities", "signature").alias(f"of_{name}")) for name in "ab"
    )
    joined = pairs.join(x, "a").join(y, "b").where(parity_bound("of_a", "of_b", percent))
    joined = joined.select("a", "b", F.col("of_a.signature").alias("sa"), F.col("of_b.signature").alias("sb"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u2").reshape(-1, SIGNATURE) for c in ("sa", "sb")
            )
            rows, matches = surviving(a, b, percent / 100, miss_probability)
            columns = [*[batch.column(c).take(pa.array(rows)) for c in ("a", "b")], pa.array(matches, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, names=["a", "b", "matches"])

    return joined.mapInArrow(run, "a long, b long, matches int")


def strongest(pairs: DataFrame) -> DataFrame:
    """The pair with most matches of every document."""
    sides = pairs.select(F.explode(F.array("a", "b")).alias("id"), F.struct("matches", "a", "b").alias("pair"))
    return sides.groupBy("id").agg(F.max("pair").alias("pair")).select("pair.a", "pair.b").distinct()


def verified(pairs: DataFrame, docs: DataFrame, id_col: str, text_col: str, percent: int) -> DataFrame:
    """The pairs whose full shingle sets share at least ``percent`` percent of their union."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias(id_col)).distinct()
    texts = docs.select(id_col, text_col).join(checked_broadcast(ids, BROADCAST_IDS), id_col, "left_semi")

    def make(values: pa.Array) -> list[pa.Array]:
        return [pa.array([s.view(np.int64) for s in shingle_sets(values)], pa.list_(pa.int64()))]

    sets = add_columns(texts, text_col, [("s", ArrayType(LongType()))], make, [id_col], 1 << 20)
    both = pairs.join(sets.toDF("a", "sa"), "a").join(sets.toDF("b", "sb"), "b")
    counted = both.select("a", "b", (F.size("sa") + F.size("sb")).alias("n"), F.size(F.array_intersect("sa", "sb")).alias("both"))
    return counted.where(100 * F.col("both") >= percent * (F.col("n") - F.col("both"))).select("a", "b")


def apart(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """The pairs (a, b) in different components, with these as ca and cb; ids without one are their own."""
    for side in "ab":
        known = components.select(F.col("id").alias(side), F.col("component").alias("c"))
        pairs = pairs.join(known, side, "left").withColumn(f"c{side}", F.coalesce("c", side)).drop("c")
    return pairs.where("ca != cb").select("a", "b", "ca", "cb")


def extended(
    components: DataFrame, pairs: DataFrame, docs: DataFrame, id_col: str, text_col: str, percent: int
) -> DataFrame:
    """``components`` united along those of the candidate pairs that hold on full shingle sets.

    Only pairs between components are compared, and many links between the same
    two components count as one.
    """
    open_pairs = cut_lineage(apart(pairs, components))
    links = apart(verified(open_pairs.select("a", "b"), docs, id_col, text_col, percent), components)
    known = components.select(F.col("id").alias("a"), F.col("component").alias("b"))
    return connected_components(known.union(links.select("ca", "cb").distinct()))


def prefix_pairs(texts: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components that may share ``percent`` percent of their shingles; none that do is left out.

    ``texts`` has id, component and text.  With all shingles in one order, rare
    ones first, similar sets have their first common shingle near the front,
    and enough shingles after it.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(RARITY_BUCKETS, np.int64)
        for batch in batches:
            for low, high in text_chunks(batch.column("text")):
                for shingles in shingle_sets(batch.column("text").slice(low, high - low)):
                    total += np.bincount((shingles % RARITY_BUCKETS).astype(np.int64), minlength=RARITY_BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counted = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(RARITY_BUCKETS, np.int64)
    for bucket, n in counted.collect():
        counts[bucket] = n
    shared = texts.sparkSession.sparkContext.broadcast(counts)

    def front(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, components = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "component"))
            for low, high in text_chunks(batch.column("text")):
                for i, shingles in enumerate(shingle_sets(batch.column("text").slice(low, high - low)), low):
                    n = len(shingles)
                    size = n - (percent * n + 99) // 100 + 1
                    rare = shingles[np.lexsort((shingles, shared.value[shingles % RARITY_BUCKETS]))][:size]
                    same = [np.full(len(rare), v, np.int64) for v in (ids[i], components[i])]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x) for x in (rare.view(np.int64), np.arange(len(rare)), *same)],
                        names=["shingle", "at", "id", "component"],
                    )

    fronts = cut_lineage(texts.mapInArrow(front, "shingle long, at long, id long, component long"))
    mixed_groups = fronts.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    fronts = fronts.join(mixed_groups.where("low < high").select("shingle"), "shingle", "left_semi")
    fronts = fronts.join(sketches.select("id", "n_shingles", "parities"), "id")
    a = fronts.where(f"{100 + percent} * (n_shingles - at) >= {2 * percent} * n_shingles").alias("a")
    similar = F.expr(
        "a.shingle = b.shingle and a.component != b.component"
        " and (a.n_shingles < b.n_shingles or a.n_shingles = b.n_shingles and a.id < b.id)"
        f" and 100 * a.n_shingles >= {percent} * b.n_shingles"
        f" and {100 + percent} * least(a.n_shingles - a.at, b.n_shingles - b.at) >= {percent} * (a.n_shingles + b.n_shingles)"
        f" and {parity_bound('a', 'b', percent)}"
    )
    pairs = a.join(fronts.alias("b"), similar)
    return pairs.select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")).distinct()


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    percent: int = 80,
    miss_probability: float = MISS_PROBABILITY,
) -> DataFrame:
    """One row per document: id_col, n_shingles, component_id and kept.

    Documents whose shingle sets share at least ``percent`` percent of their
    union are linked; component_id is the smallest id that links lead to, and
    the document with that id is kept.  Texts shorter than five words count
    as one shingle; null texts and texts without words are linked with
    nothing.  Ids must be unique integers, not null.
    """
    sketches = cut_lineage(sketch(docs, id_col, text_col))
    classes = cut_lineage(
        sketches.where("n_shingles > 0")
        .groupBy("content")
        .agg(F.min(F.struct("id", "n_shingles", "signature", "parities")).alias("r"))
        .select("content", "r.*")
    )
    met = cut_lineage(neighbours(band_entries(classes)))
    likely = cut_lineage(promising(met.where("a < b"), classes, percent, miss_probability))
    components = docs.sparkSession.createDataFrame([], "id long, component long")
    for pairs in (strongest(likely), likely):
        components = extended(components, pairs, docs, id_col, text_col, percent)
    crowded = met.where("a = b").select(F.col("a").alias("id")).join(components, "id", "left")
    crowded = checked_broadcast(cut_lineage(crowded.select("id", F.coalesce("component", "id").alias("component"))), BROADCAST_IDS)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).join(crowded, "id")
    components = extended(components, prefix_pairs(texts, classes, percent), docs, id_col, text_col, percent)
    reached = classes.select("content", "id").join(components, "id", "left")
    reached = reached.select("content", F.coalesce("component", "id").alias("component"))
    return (
        sketches.select("id", "n_shingles", "content")
        .join(reached, "content", "left")
        .select(
            F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"),
            (F.col("id") == F.coalesce("component", "id")).alias("kept"),
        )
    )
