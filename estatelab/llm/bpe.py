"""Byte-pair encoding and decoding of whole texts with a tokenization automaton.

The merge list is compiled into a deterministic automaton over tokens, one
merge gadget after another.  Its paths are exactly the token sequences that
the merges produce.  It starts with one state per byte and every arc
present.  The gadget for merge (a, b) removes the arc from a to b and adds a
state for the token ab: ab is entered from where a is entered, and is left
as b was left.  A pre-split word has one path through the automaton that
spells it; encoding follows that path from table to table, and decoding
emits the byte labels of the arcs.

Arcs copied by a gadget are kept as references (whose copy, and from which
merge on), so the compiled automaton takes a few tables as long as the
vocabulary, and is broadcast to the executors.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StringType

from estatelab.llm.arrow import add_columns

# Words of the split: English contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# Letters and digits that newer Unicode versions added; the tokenizers library counts them as other signs.
RECENT_CHARACTERS = regex.compile(
    "[\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c-\uab6d"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    "\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479\U0003d000-\U0003fc3f]"
)
FIRST_RECENT = "\u0558"
OTHER_SIGN = "\ue000"

# Words remembered by one worker, and arcs it has resolved.
REMEMBERED_WORDS = 400_000
REMEMBERED_ARCS = 1_000_000


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shifted = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(shifted)}


@dataclass
class Automaton:
    """Compiled merges; tokens are numbered as in the vocabulary file."""

    labels: list[bytes]
    left: np.ndarray
    right: np.ndarray
    born: np.ndarray
    removed: dict[int, int]
    specials: dict[str, int]
    shorter: dict[int, int] = field(default_factory=dict)
    arcs: dict[int, bool] = field(default_factory=dict)

    def has_arc(self, u: int, v: int) -> bool:
        """Whether token v may follow token u."""
        key = u << 32 | v
        known = self.arcs.get(key)
        if known is None:
            if len(self.arcs) >= REMEMBERED_ARCS:
                self.arcs.clear()
            known = self.arcs[key] = self._resolve(u, v)
        return known

    def _resolve(self, u: int, v: int) -> bool:
        """Follow the copies back to an arc between bytes, unless a gadget removed it on the way."""
        until = len(self.labels)
        while True:
            if self.removed.get(u << 32 | v, until) < until:
                return False
            born_u, born_v = self.born[u], self.born[v]
            if born_u < 0 and born_v < 0:
                return True
            if born_v > born_u:  # entered as its left part was, after that gadget's removal
                until, v = born_v + 1, self.left[v]
            else:  # left as its right part was, before that gadget's removal
                until, u = born_u, self.right[u]
                if born_u == born_v:
                    v = self.left[v]
            u, v = int(u), int(v)

    def encode_word(self, word: bytes) -> list[int]:
        """Tokens on the automaton's path that spells ``word``.

        Longest labels are tried first.  Each prefix has one path, so a
        position that led nowhere is never entered again.
        """
        steps, node_tokens, shorter, sizes, arcs = self.steps, self.node_tokens, self.shorter, self.sizes, self.arcs
        path: list[int] = []
        at, size, last, dead = 0, len(word), -1, set()
        while True:
            node = 0
            for b in memoryview(word)[at:]:
                deeper = steps.get(node << 8 | b)
                if deeper is None:
                    break
                node = deeper
            token = node_tokens[node]
            while True:
                while token >= 0:
                    end = at + sizes[token]
                    if end not in dead:
                        allowed = last < 0 or arcs.get(last << 32 | token)
                        if allowed is None:
                            allowed = self.has_arc(last, token)
                        if allowed:
                            break
                    token = shorter[token]
                if token >= 0:
                    break
                dead.add(at)
                token = path.pop()
                at -= sizes[token]
                last = path[-1] if path else -1
                token = shorter[token]
            path.append(token)
            if end == size:
                return path
            at, last = end, token

    def __post_init__(self) -> None:
        """Arrange the labels as a tree of bytes whose nodes know the longest label up to them."""
        self.steps: dict[int, int] = {}
        self.node_tokens: list[int] = [-1]
        self.sizes = [len(label) for label in self.labels]
        special = set(self.specials.values())
        for token in sorted(range(len(self.labels)), key=lambda t: len(self.labels[t])):
            if token in special:
                continue
            node = longest = 0
            for b in self.labels[token]:
                longest = self.node_tokens[node]
                node = self.steps.setdefault(node << 8 | b, len(self.node_tokens))
                if node == len(self.node_tokens):
                    self.node_tokens.append(longest)
            self.node_tokens[node] = token
            self.shorter[token] = longest


def compile_merges(vocab: dict[str, int], merges: list[tuple[str, str]], specials: dict[str, int]) -> Automaton:
    """Apply one merge gadget after another, in merge order."""
    symbols = byte_symbols()
    size = max([*vocab.values(), *specials.values()]) + 1
    labels = [b""] * size
    for text, token in vocab.items():
        if text not in specials:
            labels[token] = bytes(symbols[c] for c in text)
    for text, token in specials.items():
        labels[token] = text.encode()
    left, right = np.full(size, -1, np.int64), np.full(size, -1, np.int64)
    born = np.full(size, -1, np.int64)
    removed: dict[int, int] = {}
    for order, (a, b) in enumerate(merges):
        u, v, joined = vocab[a], vocab[b], vocab[a + b]
        if born[joined] >= 0:
            raise ValueError(f"two merges make the token {a + b!r}")
        removed[u << 32 | v] = order
        left[joined], right[joined], born[joined] = u, v, order
    return Automaton(labels, left, right, born, removed, specials)


def read_vocabulary(path: str) -> str:
    """The text of a tokenizer file, so that executors need no access to its path."""
    with open(path, encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=2)
def automaton_of(content: str) -> Automaton:
    """Compile the automaton of a byte-level BPE tokenizer file, once per process."""
    spec = json.loads(content)
    specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
    merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in spec["model"]["merges"]]
    return compile_merges(spec["model"]["vocab"], merges, specials)


def split_text(text: str) -> list[str]:
    """The words of the byte-level split, in order; together they are the text."""
    if not text.isascii() and max(text) >= FIRST_RECENT and RECENT_CHARACTERS.search(text):
        stand_in = RECENT_CHARACTERS.sub(OTHER_SIGN, text)
        return [text[m.start() : m.end()] for m in SPLIT_PATTERN.finditer(stand_in)]
    return SPLIT_PATTERN.findall(text)


class Encoder:
    """Encodes and decodes texts; remembers the packed tokens of words it has met."""

    def __init__(self, automaton: Automaton):
        self.automaton = automaton
        self.known: dict[str, bytes] = {}
        longest_first = sorted(automaton.specials, key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")")
        self.packed_specials = {t: np.uint32(i).tobytes() for t, i in automaton.specials.items()}

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        if not any(special in text for special in self.packed_specials):
            return self._encode_plain(text)
        return b"".join(
            self.packed_specials[part] if i % 2 else self._encode_plain(part)
            for i, part in enumerate(self.special.split(text))
        )

    def _encode_plain(self, text: str) -> bytes:
        words = split_text(text)
        known = self.known
        try:
            return b"".join([known[w] for w in words])
        except KeyError:
            pass
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        out = []
        for w in words:
            packed = known.get(w)
            if packed is None:
                packed = known[w] = np.array(self.automaton.encode_word(w.encode()), "<u4").tobytes()
            out.append(packed)
        return b"".join(out)

    def decode(self, packed: bytes) -> str:
        """The labels of the tokens, joined; bytes that are no UTF-8 become U+FFFD."""
        labels = self.automaton.labels
        return b"".join([labels[i] for i in np.frombuffer(packed, "<u4").tolist()]).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def encoder_of(content: str) -> Encoder:
    """One encoder per process and tokenizer."""
    return Encoder(automaton_of(content))


def encode_texts(
    df: DataFrame,
    tokenizer_file: str,
    text_col: str = "text",
    out_col: str = "token_ids",
    decoded_col: str | None = None,
) -> DataFrame:
    """Add the tokens of each whole text, packed as little-endian unsigned 32-bit integers.

    ``tokenizer_file`` is a byte-level BPE file of the tokenizers library,
    readable where this is called.  Strings of its special tokens become
    those tokens.  A null or empty text has no tokens (an empty value); an
    existing column ``out_col`` is replaced, all others are kept.

    ``decoded_col`` adds the text that the tokens decode to.  The worker that
    encoded it does so, so that only one worker per task holds an automaton.
    """
    content = df.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_file))

    def make(texts: pa.Array) -> list[pa.Array]:
        encoder = encoder_of(content.value)
        packed = [encoder.encode(t) for t in texts.to_pylist()]
        made = [pa.array(packed, pa.binary())]
        return made if decoded_col is None else [*made, pa.array([encoder.decode(t) for t in packed], pa.string())]

    new = [(out_col, BinaryType())] + [(decoded_col, StringType())] * (decoded_col is not None)
    return add_columns(df, text_col, new, make)


def decode_tokens(
    df: DataFrame, tokenizer_file: str, tokens_col: str = "token_ids", out_col: str = "decoded_text"
) -> DataFrame:
    """Add the text that packed tokens stand for; no tokens (or null) give an empty text.

    An existing column ``out_col`` is replaced, all others are kept.
    """
    content = df.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_file))

    def make(tokens: pa.Array) -> list[pa.Array]:
        decode = encoder_of(content.value).decode
        return [pa.array([decode(t) for t in tokens.to_pylist()], pa.string())]

    return add_columns(df, tokens_col, [(out_col, StringType())], make)
