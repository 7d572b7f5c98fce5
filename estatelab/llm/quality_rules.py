"""Quality filtering by rules that vote, weighted by accuracies learned without labels.

Each rule looks at a document and votes for keeping it, votes against it, or
abstains.  Expectation-maximisation over the counts of vote patterns
estimates how often each rule is right about good and about poor documents,
and how common poor documents are.  A document's verdict is the posterior
probability that it is good, so one odd figure does not reject it unless the
rule behind that figure has proved reliable.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelab.llm.columns import BLANKS, bound, positions, words_of

WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# Where the estimates start: share of poor documents, and how often a rule that votes is right about poor and good ones.
START_POOR, START_HIT, START_SPARE = 0.1, 0.3, 0.999

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_capitals",
    "n_exclamations",
)


def _repeated_words(words: Column) -> Column:
    """Words inside five-word windows that the text holds twice or more."""

    def covered(ordered: Column) -> Column:
        return F.aggregate(
            ordered,
            F.struct(F.lit(0).alias("n"), F.lit(-WINDOW_WORDS).alias("last")),
            lambda a, p: F.struct(
                (a["n"] + F.least(F.lit(WINDOW_WORDS), p - a["last"])).alias("n"), p.alias("last")
            ),
            lambda a: a["n"],
        )

    def repeated(windows: Column) -> Column:
        def place(x: Column, i: Column) -> Column:
            same = (x["h"] == F.get(windows, i - 1)["h"]) | (x["h"] == F.get(windows, i + 1)["h"])
            return F.when(same, x["at"]).otherwise(F.lit(-1))

        return F.array_sort(F.filter(F.transform(windows, place), lambda p: p >= 0))

    def count(hashes: Column) -> Column:
        by_hash = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            bound(bound(by_hash, repeated), covered)
        )

    starts = positions(F.size(words) - (WINDOW_WORDS - 1))
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW_WORDS)]))
    return bound(hashes, count)


def _count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, characters, ""))


def add_signals(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the figures the rules look at (``SIGNALS``, all long), counted over the whole text.

    A null text counts as empty and gives zeros.  Columns that carry a
    signal's name are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    filled = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    by_word = bound(
        words_of(text),
        lambda w: F.struct(
            F.size(w).alias("n_words"),
            F.length(F.array_join(w, "")).alias("word_chars"),
            _repeated_words(w).alias("n_repeat_words"),
        ),
    )
    others = [c for c in docs.columns if c not in SIGNALS]
    counted = docs.select(
        *others,
        by_word.alias("_words"),
        _count_of(text, r"[#*$%&|<>]").alias("n_symbols"),
        bound(filled, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"),
        _count_of(text, r"\p{Lu}").alias("n_capitals"),
        _count_of(text, "!").alias("n_exclamations"),
    )
    return counted.select(
        *others,
        *[
            F.col(f"_words.{c}" if c in ("n_words", "word_chars", "n_repeat_words") else c)
            .cast("long")
            .alias(c)
            for c in SIGNALS
        ],
    )


def base_failed() -> Column:
    """Too short, or too large a share of the words repeated; such documents are never kept."""
    repeated = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    return (F.col("n_words") < MIN_WORDS) | repeated


def _by_share(part: str, whole: str, good: float, poor: float) -> Column:
    """1 when the share is at most ``good``, -1 when at least ``poor``, 0 between."""
    share = F.try_divide(F.col(part), F.col(whole))
    return F.when(share <= good, 1).when(share >= poor, -1).otherwise(0)


def votes() -> dict[str, Column]:
    """Each rule's vote: 1 keep, -1 reject, 0 abstain."""
    length = F.try_divide(F.col("word_chars"), F.col("n_words"))
    return {
        "symbols": _by_share("n_symbols", "n_words", 0.05, 0.2),
        "symbol_characters": _by_share("n_symbols", "word_chars", 0.01, 0.05),
        "capitals": _by_share("n_capitals", "word_chars", 0.15, 0.4),
        "exclamations": _by_share("n_exclamations", "n_words", 0.1, 0.3),
        "repeated_words": _by_share("n_repeat_words", "n_words", 0.05, 0.2),
        "repeated_lines": F.when(F.col("n_dup_lines") * 10 >= F.col("n_words"), -1).otherwise(0),
        "word_length": F.when(length.between(3, 12), 1).when(length.between(2, 25), 0).otherwise(-1),
    }


@dataclass(frozen=True)
class RuleModel:
    """Log-odds that a document is good: the prior, and each rule's part by vote (against, for)."""

    prior: float
    weights: tuple[tuple[float, float], ...]

    def probability(self) -> Column:
        """Posterior probability that the document is good, as a column over the signals."""
        total = F.lit(self.prior)
        for vote, (against, favour) in zip(votes().values(), self.weights, strict=True):
            total = total + F.when(vote > 0, favour).when(vote < 0, against).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def estimate(patterns: Sequence[tuple[Sequence[int], int]], rounds: int = 50) -> RuleModel:
    """Expectation-maximisation over (votes, number of documents) pairs.

    Starts from rules that rarely vote against good documents and each catch a
    part of the poor ones.  Pseudo-counts worth one percent of the documents
    keep every estimate off 0 and 1, and let the start decide about rules
    that hardly vote.
    """
    n_rules = len(votes())
    total = sum(n for _, n in patterns)
    extra = 1 + 0.01 * total
    poor, hit, spare = START_POOR, [START_HIT] * n_rules, [START_SPARE] * n_rules
    for _ in range(rounds if total else 0):
        sums = [[0.0, 0.0, 0.0, 0.0] for _ in range(n_rules)]
        poor_docs = 0.0
        for pattern, n in patterns:
            odds = math.log(poor / (1 - poor))
            for v, h, s in zip(pattern, hit, spare, strict=True):
                odds += math.log(h / (1 - s)) if v < 0 else math.log((1 - h) / s) if v > 0 else 0
            p = 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))
            poor_docs += n * p
            for v, x in zip(pattern, sums, strict=True):
                if v:
                    x[0] += n * p * (v < 0)
                    x[1] += n * p
                    x[2] += n * (1 - p) * (v > 0)
                    x[3] += n * (1 - p)
        poor = (poor_docs + START_POOR * extra) / (total + extra)
        hit = [(x[0] + START_HIT * extra) / (x[1] + extra) for x in sums]
        spare = [(x[2] + START_SPARE * extra) / (x[3] + extra) for x in sums]
    weights = tuple((math.log((1 - s) / h), math.log(s / (1 - h))) for h, s in zip(hit, spare, strict=True))
    return RuleModel(math.log((1 - poor) / poor), weights)


def fit_rules(signals: DataFrame) -> RuleModel:
    """Learn the rules' accuracies from the vote patterns of all documents that the base rules pass.

    Only the pattern counts reach the driver: at most three to the power of
    the number of rules.
    """
    columns = [v.alias(name) for name, v in votes().items()]
    rows = signals.where(~base_failed()).select(columns).groupBy(*votes()).count().collect()
    return estimate(sorted((tuple(r[:-1]), r[-1]) for r in rows))


def judge(signals: DataFrame, model: RuleModel, min_probability: float = 0.5) -> DataFrame:
    """Add base_failed, quality_probability and kept."""
    return signals.withColumns({"base_failed": base_failed(), "quality_probability": model.probability()}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality_probability") >= min_probability)
    )
