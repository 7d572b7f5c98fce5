"""Words and word shingles of Arrow text columns as 64-bit hashes, computed with numpy.

A word is a maximal run of bytes outside space and U+0009..U+000D.  The
functions work on whole Arrow batches at once, straight on the UTF-8 buffer,
so tasks never build Python strings for single words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_rng = np.random.default_rng(20240611)
_BYTE_VALUES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_IS_BLANK = np.zeros(256, dtype=bool)
_IS_BLANK[[0x20, *range(0x09, 0x0E)]] = True


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(max(n - 1, 0), _BASE)]))


@dataclass
class Words:
    """Words of consecutive documents: document i owns words first[i] to first[i + 1]."""

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    text_offsets: np.ndarray


def text_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of ``column`` that hold about ``chunk_bytes`` of text each (one row at least)."""
    sizes = np.cumsum(np.concatenate([[0], np.nan_to_num(_byte_lengths(column))])).astype(np.int64)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(sizes, sizes[low] + chunk_bytes, "right")) - 1)
        yield low, high
        low = high


def _byte_lengths(column: pa.Array) -> np.ndarray:
    offsets = _offsets(column)
    return np.diff(offsets)


def _offsets(column: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    raw = column.buffers()[1]
    if raw is None or len(column) == 0:
        return np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(raw, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)


def split_words(column: pa.Array, fold_case: bool = False) -> Words:
    """Words of a string column without nulls; ``fold_case`` treats A-Z as a-z.

    ``starts`` and ``ends`` are byte positions counted from the first
    document's first byte, as are ``text_offsets`` (documents' first bytes).
    """
    offsets = _offsets(column)
    raw = column.buffers()[2]
    size = int(offsets[-1] - offsets[0])
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw is not None and size else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = ~_IS_BLANK[data]
    new_doc = np.zeros(size + 1, bool)
    new_doc[offsets] = True
    edge = np.ones(size + 1, bool)
    edge[1:-1] = ~inside[:-1] | new_doc[1:-1] if size > 1 else edge[1:-1]
    starts = np.flatnonzero(inside & edge[:-1])
    edge = np.ones(size + 1, bool)
    edge[1:-1] = ~inside[1:] | new_doc[1:-1] if size > 1 else edge[1:-1]
    ends = np.flatnonzero(inside & edge[1:]) + 1
    if len(starts):
        values = (_FOLDED_VALUES if fold_case else _BYTE_VALUES)[data]
        values[~inside] = 0
        lengths = np.diff(np.append(starts, size))
        place = np.arange(starts[0], size) - np.repeat(starts, lengths)
        place[~inside[starts[0] :]] = 0
        values = values[starts[0] :] * _powers(int((ends - starts).max()))[place]
        sums = np.add.reduceat(values, starts - starts[0])
        hashes = mixed(sums + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    else:
        hashes = np.zeros(0, np.uint64)
    return Words(data, hashes, starts, ends, np.searchsorted(starts, offsets), offsets)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every run of ``width`` consecutive words of one document.

    With fewer words the whole sequence counts as one shingle; without words
    there is none.
    """
    n = len(words)
    if n == 0:
        return np.zeros(0, np.uint64)
    width_here = min(width, n)
    factors = mixed(np.arange(1, width_here + 1, dtype=np.uint64))
    total = np.full(n - width_here + 1, width_here, np.uint64)
    for i, f in enumerate(factors):
        total += words[i : n - width_here + 1 + i] * (f | np.uint64(1))
        total = mixed(total)
    return total
