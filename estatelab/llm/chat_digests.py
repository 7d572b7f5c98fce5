"""Checksums of formatted conversations, read back from their windows."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from estatelab.llm.chat import read_window, unescape

DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, n_windows long"
)
_ARROW_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("n_turns", pa.int64()),
        ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()),
        ("formatted_chars", pa.int64()),
        ("n_windows", pa.int64()),
    ]
)


class _Digest:
    def __init__(self, conv_id: int):
        self.conv_id = conv_id
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = self.n_windows = 0

    def add(self, text: str, spans: list[dict], n_repeated: int) -> None:
        for role, said in read_window(text)[n_repeated:]:
            self.turns.update(f"{role}\n{said}\n".encode())
            self.n_turns += 1
        for span in spans:
            target = unescape(text[span["start"] : span["end"]])
            self.loss.update(target.encode())
            self.loss_chars += len(target)
        self.formatted_chars += len(text)
        self.n_windows += 1

    def row(self) -> dict:
        return {
            "conv_id": self.conv_id, "n_turns": self.n_turns, "turns_sha256": self.turns.hexdigest(),
            "loss_chars": self.loss_chars, "loss_sha256": self.loss.hexdigest(),
            "formatted_chars": self.formatted_chars, "n_windows": self.n_windows,
        }


def conversation_digests(windows: DataFrame) -> DataFrame:
    """One row per conversation: its turns and training targets, counted and hashed.

    ``windows`` comes straight from ``format_windows``, whose tasks hold whole
    conversations in window order.  turns_sha256 covers role, line break,
    text and line break of every turn once; loss_sha256 covers the text under
    the loss mask.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            columns = [batch.column(c).to_pylist() for c in ("conv_id", "text", "loss_spans", "n_repeated_turns")]
            for conv_id, text, spans, n_repeated in zip(*columns, strict=True):
                if current is None or current.conv_id != conv_id:
                    if current is not None:
                        done.append(current.row())
                    current = _Digest(conv_id)
                current.add(text, spans, n_repeated)
            if done:
                yield pa.RecordBatch.from_pylist(done, _ARROW_SCHEMA)
        if current is not None:
            yield pa.RecordBatch.from_pylist([current.row()], _ARROW_SCHEMA)

    return windows.mapInArrow(run, DIGEST_SCHEMA)
