"""Conversations as training windows that fit a token budget.

A window holds whole turns: the conversation's system turn, some repeated
history, and new turns.  Running sums of the turns' tokens decide where a
window ends.  Every assistant turn is a training target in exactly one
window; where it is repeated as history it is masked.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from estatelab.llm.bpe import encoder_of, read_vocabulary

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
# Tokens that the template adds to each turn: two marks, the role and two line breaks.
TEMPLATE_TOKENS = 5

_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
_LINE_ESCAPES = {"\\": "\\\\", "\n": "\\n"}


def escape(text: str) -> str:
    """Put one more backslash into everything that looks like the start of a control string."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """A role on one line, without control strings."""
    return escape(re.sub(r"[\\\n]", lambda m: _LINE_ESCAPES[m[0]], role))


def unescape_role(role: str) -> str:
    """Undo ``escape_role``."""
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


@dataclass
class _Turn:
    role: str
    text: str
    tokens: int


@dataclass
class _Conversation:
    """Turns of one conversation that a later window may still need."""

    conv_id: int
    budget: int
    history_tokens: int
    window: int = 0
    system: _Turn | None = None
    history: list[_Turn] = field(default_factory=list)
    new: list[_Turn] = field(default_factory=list)
    sum_tokens: int = 0

    def add(self, turn: _Turn) -> Iterator[dict]:
        """Take one turn; yields the window that it no longer fits into."""
        if self.new and self.sum_tokens + turn.tokens > self.budget:
            yield self.close()
        self.new.append(turn)
        self.sum_tokens += turn.tokens
        # history gives way to a turn that needs its room
        while self.history and self.sum_tokens > self.budget:
            self.sum_tokens -= self.history.pop(0).tokens

    def close(self) -> dict:
        """The window as it stands; its last turns become the history of the next one."""
        repeated = ([self.system] if self.system and self.window else []) + self.history
        text, spans = "", []
        parts, at = [], 0
        for i, turn in enumerate([*repeated, *self.new]):
            head = f"{TURN_START}{escape_role(turn.role)}\n"
            body = escape(turn.text)
            if i >= len(repeated) and turn.role == "assistant":
                spans.append({"start": at + len(head), "end": at + len(head) + len(body)})
            parts.append(f"{head}{body}{TURN_END}\n")
            at += len(parts[-1])
        text = "".join(parts)
        row = {
            "conv_id": self.conv_id, "window": self.window, "text": text, "loss_spans": spans,
            "n_repeated_turns": len(repeated), "n_tokens": self.sum_tokens,
        }
        if self.window == 0 and self.new[0].role == "system":
            self.system = self.new[0]
        kept, room = [], self.history_tokens
        for turn in reversed([*self.history, *self.new]):
            if turn is self.system or turn.tokens > room:
                break
            kept.insert(0, turn)
            room -= turn.tokens
        self.history, self.new, self.window = kept, [], self.window + 1
        self.sum_tokens = sum(t.tokens for t in kept) + (self.system.tokens if self.system else 0)
        return row


WINDOW_SCHEMA = (
    "conv_id long, window int, text string, loss_spans array<struct<start: int, end: int>>, "
    "n_repeated_turns int, n_tokens int"
)
_ARROW_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("window", pa.int32()),
        ("text", pa.string()),
        ("loss_spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
        ("n_repeated_turns", pa.int32()),
        ("n_tokens", pa.int32()),
    ]
)


def format_windows(
    turns: DataFrame, tokenizer_file: str, budget: int = 2048, history_tokens: int = 512, rows_per_batch: int = 500
) -> DataFrame:
    """Training windows of the conversations in ``turns`` (conv_id, turn, role, text).

    Returns conv_id, window (from 0), text (the formatted turns), loss_spans
    (code point ranges of ``text`` that are training targets),
    n_repeated_turns (leading turns that earlier windows already hold) and
    n_tokens.  Turns are never cut: a turn above the budget gets a window
    with nothing but the system turn beside it.  A null role or text counts
    as empty; turns that share a number are ordered by role and text; rows
    without conv_id belong to one conversation without id.  Other columns are
    ignored.

    A conversation streams through one task in turn order; the task holds the
    turns of one window and its history, however long the conversation is.
    """
    content = turns.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder_of(content.value).encode
        current, out = None, []
        for batch in batches:
            for conv_id, role, text in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "role", "text")], strict=True):
                if current is None or current.conv_id != conv_id:
                    if current is not None:
                        out.append(current.close())
                    current = _Conversation(conv_id, budget, history_tokens)
                out += current.add(_Turn(role, text, len(encode(text)) // 4 + TEMPLATE_TOKENS))
                if len(out) >= rows_per_batch:
                    yield pa.RecordBatch.from_pylist(out, _ARROW_SCHEMA)
                    out = []
        if current is not None:
            out.append(current.close())
        if out:
            yield pa.RecordBatch.from_pylist(out, _ARROW_SCHEMA)

    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")],
    )
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(run, StructType.fromDDL(WINDOW_SCHEMA))


def read_window(text: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted window."""
    return [(unescape_role(m[1]), unescape(m[2])) for m in _TURN.finditer(text)]
