"""Fill-in-the-middle training texts by rotating blocks of a byte buffer in place.

A text is cut at two unit borders into prefix, middle and suffix.  A unit is a
word with the blanks before it; blanks at the end of the text are one more.
Sentinels go into a copy of the text, in front of the three segments, and the
segments change places by rotations: two neighbouring blocks swap when each is
reversed and then both together.  The same rotations, undone, give the text
back exactly.

=====  =====================================
form   text
=====  =====================================
plain  the text itself
psm    ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
spm    ``<S>`` suffix ``<P>`` prefix ``<M>`` middle
=====  =====================================
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType

from estatelab.llm.arrow import add_columns

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARK = len(PREFIX)

_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True


def reverse(block: np.ndarray) -> None:
    """Turn ``block`` around in place."""
    half = len(block) // 2
    if half:
        front = block[:half].copy()
        block[:half] = block[: -half - 1 : -1]
        block[-half:] = front[::-1]


def swap_blocks(buffer: bytearray, start: int, border: int) -> None:
    """Exchange ``buffer[start:border]`` with everything after it."""
    data = np.frombuffer(buffer, np.uint8)
    for low, high in ((start, border), (border, len(data)), (start, len(data))):
        reverse(data[low:high])


def unit_borders(text: bytes) -> np.ndarray:
    """Byte positions 0 and the end of every unit."""
    blank = _BLANK[np.frombuffer(text, np.uint8)]
    ends = np.flatnonzero(~blank & np.append(blank[1:], True)) + 1
    return np.concatenate([[0], ends, [len(text)] if len(text) and blank[-1] else []]).astype(np.int64)


def rearranged(text: bytes, first: int, second: int, form: str) -> bytearray:
    """``text`` cut at two byte positions, with sentinels, in the order of ``form``."""
    buffer = bytearray(text)
    for place, mark in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        buffer[place:place] = mark
    swap_blocks(buffer, first + MARK if form == "psm" else 0, second + 2 * MARK)
    return buffer


def restored(output: bytes, form: str) -> bytearray:
    """The text that ``rearranged`` got; a plain output comes back unchanged."""
    buffer = bytearray(output)
    if form == "plain":
        return buffer
    start = buffer.index(SUFFIX)
    swap_blocks(buffer, start, buffer.index(MIDDLE if form == "psm" else PREFIX))
    for mark in (SUFFIX, MIDDLE, PREFIX):
        place = buffer.index(mark)
        del buffer[place : place + MARK]
    return buffer


def _characters(text: np.ndarray) -> int:
    return int(np.count_nonzero((text & 0xC0) != 0x80))


def fill_in_middle(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 42,
    percent: int = 50,
    suffix_first_percent: int = 80,
) -> DataFrame:
    """``docs`` with n_units, form, prefix_chars, middle_chars and fim_text.

    Cuts and form come from a SHA-256 of seed and id, so a rerun or another
    partitioning gives the same rows.  ``percent`` of the texts are rearranged,
    ``suffix_first_percent`` of those with the suffix first.  Empty and null
    texts, and texts that hold a sentinel, stay plain; their segment lengths
    (in code points) are null, as are those of all plain rows, and a null text
    gives an empty fim_text.  Rows without id share the draws of an empty id.
    Columns of ``docs`` that carry a new column's name are replaced.
    """

    def one(ident: object, text: bytes) -> tuple[int, str, int | None, int | None, bytes]:
        digest = hashlib.sha256(f"{seed}:{'' if ident is None else ident}".encode()).digest()
        h1, h2, h3, h4 = (int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4))
        borders = unit_borders(text)
        n = len(borders) - 1
        if not text or h3 % 100 >= percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
            return n, "plain", None, None, text
        first, second = (int(borders[i]) for i in sorted((h1 % (n + 1), h2 % (n + 1))))
        form = "spm" if h4 % 100 < suffix_first_percent else "psm"
        data = np.frombuffer(text, np.uint8)
        return n, form, _characters(data[:first]), _characters(data[first:second]), bytes(rearranged(text, first, second, form))

    def make(texts: pa.Array, ids: pa.Array) -> list[pa.Array]:
        rows = map(one, ids.to_pylist(), texts.cast(pa.binary()).to_pylist())
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary())
        made = [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
        return [*made[:-1], made[-1].cast(pa.string())]

    new = [
        ("n_units", LongType()), ("form", StringType()), ("prefix_chars", LongType()), ("middle_chars", LongType()),
        ("fim_text", StringType()),
    ]
    return add_columns(docs, text_col, new, make, beside=[id_col])


def restore_texts(formatted: DataFrame, output_col: str = "fim_text", form_col: str = "form") -> DataFrame:
    """``formatted`` with restored_text, rebuilt from the output and its form alone."""

    def make(outputs: pa.Array, forms: pa.Array) -> list[pa.Array]:
        pairs = zip(outputs.cast(pa.binary()).to_pylist(), forms.to_pylist(), strict=True)
        return [pa.array([bytes(restored(*pair)) for pair in pairs], pa.binary()).cast(pa.string())]

    return add_columns(formatted, output_col, [("restored_text", StringType())], make, beside=[form_col])
