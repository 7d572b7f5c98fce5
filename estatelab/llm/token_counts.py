"""Token counts of whole texts, with a cache of counts that later runs reuse.

A text's count is stored under two digests: one of its normalised content and
one of the tokenizer (its file and the library's version).  Counting joins the
corpus to the stored counts, encodes one copy of each text that has none yet,
and appends the new counts to the cache.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import pyarrow as pa
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from estatelab.llm.arrow import add_columns
from estatelab.llm.columns import BLANK_RUN, BLANKS
from estatelab.session import cut_lineage

CACHE_SCHEMA = "tokenizer string, content binary, n_tokens long"


# Words whose counts one worker remembers.
REMEMBERED_WORDS = 500_000


class _Counter:
    """Counts tokens with the tokenizers library.

    A tokenizer that drops white space encodes every blank-separated word by
    itself, so a text's count is the sum over its words, and each word is
    encoded once.
    """

    def __init__(self, content: str, by_word: bool):
        self.tokenizer = tokenizers.Tokenizer.from_str(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = by_word
        self.known: dict[str, int] = {}

    def _encoded(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def counts(self, texts: list[str]) -> list[int]:
        if not self.by_word:
            return self._encoded(texts)
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        known, split = self.known, [text.split(" ") for text in texts]
        new = list({w for words in split for w in words if w not in known})
        known.update(zip(new, self._encoded(new), strict=True))
        return [sum([known[w] for w in words]) for words in split]


@lru_cache(maxsize=2)
def _counter(content: str, by_word: bool) -> _Counter:
    return _Counter(content, by_word)


def tokenizer_version(content: str) -> str:
    """Digest of a tokenizer file's content and of the library version that reads it."""
    return hashlib.sha256(f"{tokenizers.__version__}\n{content}".encode()).hexdigest()


def normalised(text: Column, ignores_blanks: bool) -> Column:
    """The text as the cache sees it; null counts as empty.

    For tokenizers that drop white space, runs of blanks become one space,
    so re-wrapped copies share one count.  Otherwise the text stays as it is.
    """
    text = F.coalesce(text, F.lit(""))
    return F.btrim(F.regexp_replace(text, BLANK_RUN, " "), F.lit(BLANKS)) if ignores_blanks else text


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    cache_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    ignores_blanks: bool = False,
) -> DataFrame:
    """One row per document: id_col, n_bytes (UTF-8) and n_tokens of its whole text.

    ``tokenizer_file`` is a file of the tokenizers library; begin and end
    tokens are not added and nothing is cut.  ``cache_path`` is a folder on
    storage that driver and executors share; it is created when missing and
    only ever appended to.  Two runs that add the same text at once leave
    equal rows, which reading unites.  Null and empty texts have no tokens.
    Rows with a repeated or missing id are counted like any other.
    Set ``ignores_blanks`` only for tokenizers that drop white space.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        content = f.read()
    version = tokenizer_version(content)
    shared = spark.sparkContext.broadcast(content)
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("ignore").parquet(cache_path)

    def stored() -> DataFrame:
        rows = spark.read.schema(CACHE_SCHEMA).parquet(cache_path).where(F.col("tokenizer") == version)
        return rows.groupBy("tokenizer", "content").agg(F.min("n_tokens").alias("n_tokens"))

    digest = F.unhex(F.sha2(normalised(F.col(text_col), ignores_blanks), 256))
    texts = docs.select(
        F.col(id_col), F.lit(version).alias("tokenizer"), digest.alias("content"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
    )
    texts = cut_lineage(texts)
    misses = (
        texts.groupBy("tokenizer", "content")
        .agg(F.min(id_col).alias(id_col))
        .join(stored(), ["tokenizer", "content"], "left_anti")
    )
    # by content as well: several texts may share one id, or have none
    given = docs.select(F.col(id_col).alias("_id"), normalised(F.col(text_col), ignores_blanks).alias("_text"), digest.alias("_content"))
    to_encode = given.join(misses, F.col("_id").eqNullSafe(F.col(id_col)) & (F.col("_content") == F.col("content")))

    def lengths(values: pa.Array) -> list[pa.Array]:
        return [pa.array(_counter(shared.value, ignores_blanks).counts(values.to_pylist()), pa.int64())]

    counted = add_columns(to_encode, "_text", [("n_tokens", LongType())], lengths, ["tokenizer", "content"], 1 << 20)
    counted.write.mode("append").parquet(cache_path)
    return texts.join(stored(), ["tokenizer", "content"]).select(id_col, "n_bytes", "n_tokens")
