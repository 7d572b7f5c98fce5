"""Document quality from the text and from the site it comes from.

A logistic classifier over word features gives each document its own
evidence.  Its expected outcomes are summed by host, and by path within the
host.  Empirical Bayes then shrinks each site's rate toward its parent's: a
host with few documents toward the whole corpus, a sparse path toward its
host.  How strongly is estimated from the sites themselves: little where they
differ much, a lot where they are alike.  The site's rate is the prior that
the document's evidence updates.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

from estatelab.llm.arrow import add_columns
from estatelab.llm.words import mixed, split_words, text_chunks
from estatelab.operators.joins import checked_broadcast
from estatelab.session import cut_lineage

FEATURES = 1 << 18
# Features that the classifier uses for a target: those whose shares differ most between its classes.
USED_FEATURES = 4096
# Labelled documents that the classifier is fitted on at most; features are chosen over all labelled documents.
FIT_ROWS = 20_000
# Labels, and sites with their rates, are broadcast up to this number of rows.
BROADCAST_ROWS = 2_000_000
# Documents that a parent's rate is worth at least and at most, and where a single site or single documents tell nothing.
LEAST_STRENGTH, MOST_STRENGTH, UNKNOWN_STRENGTH = 1.0, 1e9, 20.0


def _features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Distinct features of each text: its words, their last two bytes, and whether a word follows itself."""
    words = split_words(texts, fold_case=False)
    data = np.append(np.zeros(1, np.uint8), words.data)
    endings = mixed(data[words.ends].astype(np.uint64) * np.uint64(256) + data[words.ends - 1] + np.uint64(1 << 20))
    names = (words.hashes % np.uint64(FEATURES)).astype(np.int64)
    endings = (endings % np.uint64(FEATURES)).astype(np.int64)
    for i, j in zip(words.first[:-1], words.first[1:], strict=True):
        echo = [0] if (words.hashes[i + 1 : j] == words.hashes[i : j - 1]).sum() * 4 > j - i else []
        yield np.unique(np.concatenate([names[i:j], endings[i:j], np.array(echo, np.int64)]))


def fit_logistic(rows: list[np.ndarray], truth: np.ndarray, n_features: int, penalty: float = 1e-4) -> np.ndarray:
    """Weights and (last) intercept of a logistic regression on sets of features, by gradient steps."""
    weights, n = np.zeros(n_features + 1), len(rows)
    weights[-1] = np.log((truth.sum() + 1) / (n - truth.sum() + 1))
    owner = np.repeat(np.arange(n), [len(r) for r in rows])
    flat = np.concatenate([np.zeros(0, np.int64), *rows]).astype(np.int64)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, 401 if n else 1):
        error = 1 / (1 + np.exp(-weights[-1] - np.bincount(owner, weights[flat], n))) - truth
        gradient = np.append(np.bincount(flat, error[owner], n_features) / n, error.mean())
        gradient[:-1] += penalty * weights[:-1]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        weights -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


def learn_weights(
    docs: DataFrame, labels: DataFrame, targets: Sequence[str], id_col: str, text_col: str
) -> tuple[np.ndarray, list[float], list[float]]:
    """Weight of every feature for each target, the intercepts, and the targets' overall rates.

    Features are chosen from counts over all labelled documents, summed in
    the tasks first; the driver gets at most ``FEATURES`` counts and
    ``FIT_ROWS`` sets of chosen features.
    """
    given = labels.select(id_col, *[F.col(t).cast("int").alias(t) for t in targets]).dropna()
    labelled = docs.select(id_col, text_col).join(checked_broadcast(given, BROADCAST_ROWS), id_col)
    fields = [f"n{i}" for i in range(1 + len(targets))]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(fields), FEATURES + 1), np.int64)
        for batch in batches:
            texts = batch.column(text_col).fill_null("")
            classes = np.stack([batch.column(t).to_numpy(zero_copy_only=False) > 0 for t in targets], axis=1)
            for low, high in text_chunks(texts):
                for features, positive in zip(_features(texts.slice(low, high - low)), classes[low:high], strict=True):
                    for row in (0, *(1 + np.flatnonzero(positive))):
                        totals[row, features] += 1
                        totals[row, FEATURES] += 1
        used = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), *[pa.array(t[used]) for t in totals]], names=["f", *fields])

    schema = ", ".join(f"{c} long" for c in ["f", *fields])
    counts = labelled.mapInArrow(count, schema).groupBy("f").agg(*[F.sum(c).alias(c) for c in fields])
    table = np.zeros((len(fields), FEATURES + 1))
    for row in counts.where(F.col("n0") >= 5).toLocalIterator():
        table[:, row["f"]] = row[1:]
    everything, n = table[0, :-1], max(table[0, -1], 1.0)
    chosen = np.zeros(FEATURES, bool)
    for positive in table[1:]:
        n1 = positive[-1]
        gap = np.abs(positive[:-1] / max(n1, 1) - (everything - positive[:-1]) / max(n - n1, 1))
        chosen[np.argsort(-gap / np.sqrt((everything + 1) / n))[:USED_FEATURES]] = True
    chosen &= everything > 0

    number = np.cumsum(chosen) - 1

    def keep_chosen(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([number[f[chosen[f]]] for f in _features(texts)], pa.list_(pa.int64()))]

    # ids are drawn first, so that no text is sorted; the second limit matters only where ids repeat
    order = F.xxhash64(id_col), F.col(id_col)
    drawn = F.broadcast(labelled.select(id_col).distinct().orderBy(*order).limit(FIT_ROWS))
    sample = labelled.join(drawn, id_col, "left_semi") if n > FIT_ROWS else labelled
    chosen_rows = add_columns(sample, text_col, [("_f", ArrayType(LongType()))], keep_chosen, [id_col, *targets])
    rows = chosen_rows.orderBy(*order).limit(FIT_ROWS).toPandas()
    fitted = [fit_logistic(list(rows["_f"]), rows[t].to_numpy() > 0, int(chosen.sum())) for t in targets]
    weights = np.zeros((FEATURES, len(targets)))
    weights[chosen] = np.stack([w[:-1] for w in fitted], axis=1)
    rates = [float((positive[-1] + 1) / (table[0, -1] + 2)) for positive in table[1:]]
    return weights, [float(w[-1]) for w in fitted], rates


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def site_strengths(rates: DataFrame, keys: Sequence[str], n_targets: int) -> list[float]:
    """How many documents the parent's rate is worth for sites named by ``keys``, per target.

    That is the variance of outcomes within sites over the variance of the
    sites' true rates within their parents.  ``rates`` holds _n documents per
    row, with the sums _p0, _p1, ... of their outcomes and _q0, _q1, ... of the
    outcomes' squares.  One row of sums reaches the driver.
    """
    each = range(n_targets)
    sums = [F.sum(c).alias(c) for c in ["_n", *[f"_p{i}" for i in each], *[f"_q{i}" for i in each]]]
    sites = rates.groupBy(*keys).agg(*sums)
    parents = sites.groupBy(*keys[:-1]).agg(
        *sums,
        F.count("*").alias("_sites"),
        F.sum(F.col("_n").cast("double") * F.col("_n")).alias("_nn"),
        *[F.sum(F.col(f"_p{i}") * F.col(f"_p{i}") / F.col("_n")).alias(f"_t{i}") for i in each],
    )
    row = parents.agg(
        F.sum("_n").alias("n"),
        F.sum("_sites").alias("sites"),
        F.count("*").alias("parents"),
        F.sum(F.col("_nn") / F.col("_n")).alias("nn"),
        *[F.sum(f"_q{i}").alias(f"q{i}") for i in each],
        *[F.sum(f"_t{i}").alias(f"t{i}") for i in each],
        *[F.sum(F.col(f"_p{i}") * F.col(f"_p{i}") / F.col("_n")).alias(f"u{i}") for i in each],
    ).first()
    if not row["n"] or row["n"] == row["sites"] or row["sites"] == row["parents"]:
        return [UNKNOWN_STRENGTH] * n_targets
    out = []
    for i in each:
        within = (row[f"q{i}"] - row[f"t{i}"]) / (row["n"] - row["sites"])
        between = row[f"t{i}"] - row[f"u{i}"] - (row["sites"] - row["parents"]) * within
        between /= row["n"] - row["nn"]
        out.append(min(max(within / between, LEAST_STRENGTH), MOST_STRENGTH) if between > 0 else MOST_STRENGTH)
    return out


def score_documents(
    docs: DataFrame,
    labels: DataFrame,
    targets: Sequence[str] = ("quality", "toxic"),
    site_levels: Sequence[str] = ("source", "lang"),
    id_col: str = "doc_id",
    text_col: str = "text",
    site_strength: float | None = None,
) -> DataFrame:
    """One row per document: id_col and <target>_probability for each target.

    ``labels`` holds id_col and a 0/1 column per target; rows with a null are
    ignored, and without labels every probability is one half.  ``site_levels``
    are columns of ``docs`` from host to path; a null is a site of its own.
    ``site_strength`` is how many documents a parent's rate is worth; without
    it, each level's is estimated.  A null or empty text gives no evidence, so
    its site decides.
    """
    spark = docs.sparkSession
    weights, intercepts, base = learn_weights(docs, labels, targets, id_col, text_col)
    shared = spark.sparkContext.broadcast(weights)

    def evidence(texts: pa.Array) -> list[pa.Array]:
        sums = [shared.value[f].sum(axis=0) for f in _features(texts)]
        odds = np.array(sums).reshape(-1, len(targets)) + intercepts - np.log(np.array(base) / (1 - np.array(base)))
        return [pa.array(column, pa.float64()) for column in odds.T]

    named = docs.select(id_col, text_col, *[F.col(c).cast("string").alias(f"_s{i}") for i, c in enumerate(site_levels)])
    sites = [f"_s{i}" for i in range(len(site_levels))]
    new = [(f"_e{i}", DoubleType()) for i in range(len(targets))]
    scored = add_columns(named, text_col, new, evidence, [id_col, *sites], 1 << 20)
    chance = [
        1 / (1 + F.exp(-(F.col(f"_e{i}") + float(np.log(r / (1 - r)))))) for i, r in enumerate(base)
    ]
    scored = cut_lineage(scored.withColumns({f"_p{i}": c for i, c in enumerate(chance)}))

    rates = scored.groupBy(*sites).agg(
        F.count("*").alias("_n"),
        *[F.sum(f"_p{i}").alias(f"_p{i}") for i in range(len(targets))],
        *[F.sum(F.col(f"_p{i}") * F.col(f"_p{i}")).alias(f"_q{i}") for i in range(len(targets))],
    )
    rates = cut_lineage(rates)
    levels = [sites[:level] for level in range(1, len(sites) + 1)]
    strengths = [
        site_strengths(rates, keys, len(targets)) if site_strength is None else [site_strength] * len(targets) for keys in levels
    ]
    for level, keys in enumerate(levels, 1):
        sums = rates.groupBy(*keys).agg(F.sum("_n").alias("n"), *[F.sum(f"_p{i}").alias(f"p{i}") for i in range(len(targets))])
        sums = sums.select(*[F.col(k).alias(f"k{k}") for k in keys], *[F.col(c).alias(f"{c}_{level}") for c in sums.columns[level:]])
        same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"k{k}")) for k in keys])
        rates = rates.join(sums, same).drop(*[f"k{k}" for k in keys])
    shrunk = []
    for i, base_rate in enumerate(base):
        rate = F.lit(base_rate)
        for level in range(1, len(sites) + 1):
            strength = strengths[level - 1][i]
            rate = (F.col(f"p{i}_{level}") + strength * rate) / (F.col(f"n_{level}") + strength)
        shrunk.append(_logit(rate).alias(f"_r{i}"))
    priors = rates.select(*[F.col(s).alias(f"k{s}") for s in sites], *shrunk)
    same = reduce(lambda a, b: a & b, [F.col(s).eqNullSafe(F.col(f"k{s}")) for s in sites])
    return scored.join(checked_broadcast(priors, BROADCAST_ROWS), same).select(
        id_col,
        *[(1 / (1 + F.exp(-(F.col(f"_e{i}") + F.col(f"_r{i}"))))).alias(f"{t}_probability") for i, t in enumerate(targets)],
    )
