"""Cleaning and encoding steps as ML pipeline stages.

Each step that learns something from the data is an ``Estimator`` whose
``fit`` runs one or two aggregations and keeps only small fitted state
(column lists, medians, kept levels, ranks, bounds) in JSON-friendly
params; its ``Model`` applies that state with column expressions, so it
works unchanged on batch and streaming DataFrames.  All stages save and
load with the default params reader and writer, so a fitted preparation
is one ``PipelineModel`` on disk.

Order matters and follows the original analysis: fill categories, flag
and impute numbers, turn years into ages, log skewed sizes and the
target, group rare levels, rank levels by mean target, then scale.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, PipelineModel, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from estatelab.operators.columns import per_column
from estatelab.operators.quantiles import exact_medians
from estatelab.operators.targets import level_target_stats
from estatelab.session import cut_lineage


def _param(name: str, doc: str, conv=TypeConverters.identity) -> Param:
    return Param(Params._dummy(), name, doc, typeConverter=conv)


def null_counts(df: DataFrame, cols: Sequence[str]) -> dict[str, int]:
    """Null count per column, one aggregation."""
    if not cols:
        return {}
    return {r["feature"]: r["n"] for r in per_column(df, cols, n=lambda c: F.count_if(F.col(c).isNull())).collect()}


class _Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    inputCols = _param("inputCols", "columns the step works on", TypeConverters.toListString)

    def _init(self, kwargs: dict, **defaults) -> None:
        self._setDefault(inputCols=[], **defaults)
        self._set(**{k: v for k, v in kwargs.items() if v is not None})

    def cols(self) -> list[str]:
        return list(self.getOrDefault(self.inputCols))

    def present(self, df: DataFrame) -> list[str]:
        return [c for c in self.cols() if c in df.columns]


class CategoryFillerModel(Model, _Stage):
    """Replaces nulls of the chosen string columns by a label."""

    label = _param("label", "replacement for missing categories", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCols=None, label=None):
        super().__init__()
        self._init(self._input_kwargs, label="Missing")

    def _transform(self, df: DataFrame) -> DataFrame:
        cols = self.present(df)
        return df.fillna(self.getOrDefault(self.label), subset=cols) if cols else df


class CategoryFiller(Estimator, _Stage):
    """Fills string columns that have at least ``minMissing`` nulls (a lone null is kept)."""

    minMissing = _param("minMissing", "fewest nulls that make a column filled", TypeConverters.toInt)
    label = _param("label", "replacement for missing categories", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCols=None, minMissing=None, label=None):
        super().__init__()
        self._init(self._input_kwargs, minMissing=2, label="Missing")

    def _fit(self, df: DataFrame) -> CategoryFillerModel:
        counts = null_counts(df, self.present(df))
        chosen = [c for c in self.present(df) if counts[c] >= self.getOrDefault(self.minMissing)]
        return CategoryFillerModel(inputCols=chosen, label=self.getOrDefault(self.label))


class MissingFlaggerModel(Model, _Stage):
    """Adds <name><suffix> = 1 where the column is null, else 0, before any filling."""

    suffix = _param("suffix", "suffix of the flag columns", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCols=None, suffix=None):
        super().__init__()
        self._init(self._input_kwargs, suffix="NaN")

    def flag_names(self) -> list[str]:
        return [c + self.getOrDefault(self.suffix) for c in self.cols()]

    def _transform(self, df: DataFrame) -> DataFrame:
        flags = {c + self.getOrDefault(self.suffix): F.col(c).isNull().cast("int") for c in self.present(df)}
        return df.withColumns(flags) if flags else df


class MissingFlagger(Estimator, _Stage):
    """Flags numeric columns that have at least ``minMissing`` nulls."""

    minMissing = _param("minMissing", "fewest nulls that make a column flagged", TypeConverters.toInt)
    suffix = _param("suffix", "suffix of the flag columns", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCols=None, minMissing=None, suffix=None):
        super().__init__()
        self._init(self._input_kwargs, minMissing=2, suffix="NaN")

    def _fit(self, df: DataFrame) -> MissingFlaggerModel:
        counts = null_counts(df, self.present(df))
        chosen = [c for c in self.present(df) if counts[c] >= self.getOrDefault(self.minMissing)]
        return MissingFlaggerModel(inputCols=chosen, suffix=self.getOrDefault(self.suffix))


class MedianImputerModel(Model, _Stage):
    """Casts the fitted columns to double and fills their nulls with the fitted median.

    In ``positiveCols`` zero and negative numbers are filled as well.
    """

    medians = _param("medians", "median per filled column")
    positiveCols = _param("positiveCols", "columns where only positive numbers count as present", TypeConverters.toListString)

    @keyword_only
    def __init__(self, *, inputCols=None, medians=None, positiveCols=None):
        super().__init__()
        self._init(self._input_kwargs, medians={}, positiveCols=[])

    def _transform(self, df: DataFrame) -> DataFrame:
        med, positive = self.getOrDefault(self.medians), self.getOrDefault(self.positiveCols)
        given = {c: F.when(F.col(c) > 0, F.col(c)) if c in positive else F.col(c) for c in self.present(df)}
        filled = {c: F.coalesce(x.cast("double"), F.lit(float(med[c]))) for c, x in given.items()}
        return df.withColumns(filled) if filled else df


class MedianImputer(Estimator, _Stage):
    """Exact median imputation of numeric columns with at least ``minMissing`` nulls.

    One pass counts nulls; the exact medians of the chosen columns take up to
    three more (the mean of the two middle values for an even count).
    ``positiveCols`` is handed to the model; medians include their zeros.
    """

    minMissing = _param("minMissing", "fewest nulls that make a column filled", TypeConverters.toInt)
    positiveCols = _param("positiveCols", "columns where only positive numbers count as present", TypeConverters.toListString)

    @keyword_only
    def __init__(self, *, inputCols=None, minMissing=None, positiveCols=None):
        super().__init__()
        self._init(self._input_kwargs, minMissing=2, positiveCols=[])

    def _fit(self, df: DataFrame) -> MedianImputerModel:
        least = self.getOrDefault(self.minMissing)
        if least <= 0:
            chosen = self.present(df)
        else:
            counts = null_counts(df, self.present(df))
            chosen = [c for c in self.present(df) if counts[c] >= least]
        return MedianImputerModel(inputCols=chosen, medians=exact_medians(df, chosen), positiveCols=self.getOrDefault(self.positiveCols))


class YearsToAge(Transformer, _Stage):
    """Replaces each year column by anchor - year (negative ages kept, nulls stay)."""

    anchorCol = _param("anchorCol", "year the ages are measured at", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCols=None, anchorCol=None):
        super().__init__()
        self._init(self._input_kwargs, anchorCol="YrSold")

    def _transform(self, df: DataFrame) -> DataFrame:
        anchor = F.col(self.getOrDefault(self.anchorCol))
        ages = {c: anchor - F.col(c) for c in self.present(df)}
        return df.withColumns(ages) if ages else df


class LogTransformer(Transformer, _Stage):
    """Natural log (not log1p) as double; zero, negative and null give null.

    Columns missing from the input (the target of rows still to be
    priced) are skipped.
    """

    @keyword_only
    def __init__(self, *, inputCols=None):
        super().__init__()
        self._init(self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        logs = {c: F.log(F.col(c).cast("double")) for c in self.present(df)}
        return df.withColumns(logs) if logs else df


class RareGrouperModel(Model, _Stage):
    """Keeps the fitted levels of each column; every other value, null included, becomes the label."""

    kept = _param("kept", "levels kept per column")
    label = _param("label", "label of grouped levels", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCols=None, kept=None, label=None):
        super().__init__()
        self._init(self._input_kwargs, kept={}, label="Rare_var")

    def _transform(self, df: DataFrame) -> DataFrame:
        kept = self.getOrDefault(self.kept)
        label = F.lit(self.getOrDefault(self.label))
        grouped = {
            c: (F.when(F.col(c).isin(kept[c]), F.col(c)).otherwise(label) if kept[c] else label)
            for c in self.present(df)
        }
        return df.withColumns(grouped) if grouped else df


class RareGrouper(Estimator, _Stage):
    """Levels whose share is at most ``minShare`` are grouped under one label.

    share = rows with the level and a non-null target / all rows.  A kept
    level has share above 1%, so at most 99 levels per column are kept and
    the fitted state stays small.
    """

    targetCol = _param("targetCol", "target whose presence counts", TypeConverters.toString)
    minShare = _param("minShare", "share a level must exceed to be kept", TypeConverters.toFloat)
    label = _param("label", "label of grouped levels", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCols=None, targetCol=None, minShare=None, label=None):
        super().__init__()
        self._init(self._input_kwargs, targetCol="SalePrice", minShare=0.01, label="Rare_var")

    def _fit(self, df: DataFrame) -> RareGrouperModel:
        cols = self.present(df)
        stats = level_target_stats(df, cols, self.getOrDefault(self.targetCol))
        totals = stats.groupBy("feature").agg(F.sum("n_rows").alias("_total"))
        share = F.col("n_target") / F.col("_total")
        rows = (
            stats.join(totals, "feature")
            .where(F.col("value").isNotNull() & (share > self.getOrDefault(self.minShare)))
            .select("feature", "value")
            .collect()
        )
        kept: dict[str, list[str]] = {c: [] for c in cols}
        for r in rows:
            kept[r["feature"]].append(r["value"])
        return RareGrouperModel(inputCols=cols, kept={c: sorted(v) for c, v in kept.items()}, label=self.getOrDefault(self.label))


class RankEncoderModel(Model, _Stage):
    """Replaces each level by its fitted rank; an unseen level takes the ``unseen`` rank.

    Ranks are ints, unless the unseen rank lies between two of them.
    """

    ranks = _param("ranks", "rank of each level per column")
    unseen = _param("unseen", "rank of a level not seen in fitting, per column")

    @keyword_only
    def __init__(self, *, inputCols=None, ranks=None, unseen=None):
        super().__init__()
        self._init(self._input_kwargs, ranks={}, unseen={})

    def _transform(self, df: DataFrame) -> DataFrame:
        ranks, unseen = self.getOrDefault(self.ranks), self.getOrDefault(self.unseen)
        coded = {}
        for c in self.present(df):
            pairs = [x for value, rank in sorted(ranks[c].items()) for x in (F.lit(value), F.lit(int(rank)))]
            lookup = F.try_element_at(F.create_map(*pairs), F.col(c)) if pairs else F.lit(None)
            coded[c] = F.coalesce(lookup.cast("int"), F.lit(int(unseen[c]) if unseen[c] == int(unseen[c]) else unseen[c]))
        return df.withColumns(coded) if coded else df


def unseen_ranks(ranks: dict[str, dict[str, int]], rare: str) -> dict[str, float]:
    """Per column, the rank of the rare label, or the middle rank where no level was rare."""
    return {c: r.get(rare, (len(r) - 1) / 2 if r else 0) for c, r in ranks.items()}


class RankEncoder(Estimator, _Stage):
    """Ranks the levels of each column by mean target, lowest first, from 0.

    Means are rounded to ``digits`` decimals and ties broken by the level in
    code-point order.  A level unseen in fitting takes the rank of
    ``rareLabel`` when that level was seen, else the middle rank.  Fitted
    state is one rank per level; use it after rare-level grouping so that
    stays small.
    """

    targetCol = _param("targetCol", "target whose mean orders the levels", TypeConverters.toString)
    digits = _param("digits", "decimals the means are rounded to", TypeConverters.toInt)
    rareLabel = _param("rareLabel", "level whose rank unseen levels take", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCols=None, targetCol=None, digits=None, rareLabel=None):
        super().__init__()
        self._init(self._input_kwargs, targetCol="SalePrice", digits=10, rareLabel="Rare_var")

    def _fit(self, df: DataFrame) -> RankEncoderModel:
        from estatelab.operators.targets import rank_by_mean

        cols = self.present(df)
        stats = level_target_stats(df, cols, self.getOrDefault(self.targetCol)).where(F.col("value").isNotNull())
        rows = rank_by_mean(stats, "mean_target", self.getOrDefault(self.digits)).collect()
        ranks: dict[str, dict[str, int]] = {c: {} for c in cols}
        for r in rows:
            ranks[r["feature"]][r["value"]] = r["rank"]
        return RankEncoderModel(inputCols=cols, ranks=ranks, unseen=unseen_ranks(ranks, self.getOrDefault(self.rareLabel)))


class RareRankEncoder(Estimator, _Stage):
    """``RareGrouper`` followed by ``RankEncoder``, both fitted from one aggregation.

    The target sums of rare levels add up to those of their common label, so
    the ranks need no second look at the rows.  At most 1 / ``minShare``
    levels per column are left to be ranked.
    """

    targetCol = _param("targetCol", "target whose presence counts and whose mean orders the levels", TypeConverters.toString)
    minShare = _param("minShare", "share a level must exceed to be kept", TypeConverters.toFloat)
    digits = _param("digits", "decimals the means are rounded to", TypeConverters.toInt)
    label = _param("label", "label of grouped levels", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCols=None, targetCol=None, minShare=None, digits=None, label=None):
        super().__init__()
        self._init(self._input_kwargs, targetCol="SalePrice", minShare=0.01, digits=10, label="Rare_var")

    def _fit(self, df: DataFrame) -> PipelineModel:
        cols, label = self.present(df), self.getOrDefault(self.label)
        # read twice below, for the totals and the levels
        stats = cut_lineage(level_target_stats(df, cols, self.getOrDefault(self.targetCol)))
        totals = stats.groupBy("feature").agg(F.sum("n_rows").alias("_total"))
        frequent = F.col("value").isNotNull() & (F.col("n_target") / F.col("_total") > self.getOrDefault(self.minShare))
        levels = (
            stats.join(totals, "feature")
            .withColumn("frequent", frequent)
            .groupBy("feature", F.when(F.col("frequent"), F.col("value")).otherwise(label).alias("value"))
            .agg(F.max("frequent").alias("frequent"), F.try_divide(F.sum("sum_target"), F.sum("n_target")).alias("mean"))
        )
        order = [F.round("mean", self.getOrDefault(self.digits)).asc_nulls_last(), F.col("value").asc()]
        place = F.row_number().over(Window.partitionBy("feature").orderBy(*order))
        kept: dict[str, list[str]] = {c: [] for c in cols}
        ranks: dict[str, dict[str, int]] = {c: {} for c in cols}
        for r in levels.withColumn("place", place).collect():
            ranks[r["feature"]][r["value"]] = r["place"] - 1
            if r["frequent"]:
                kept[r["feature"]].append(r["value"])
        grouper = RareGrouperModel(inputCols=cols, kept={c: sorted(v) for c, v in kept.items()}, label=label)
        return PipelineModel([grouper, RankEncoderModel(inputCols=cols, ranks=ranks, unseen=unseen_ranks(ranks, label))])


class RangeScalerModel(Model, _Stage):
    """(x - min) / (max - min) as double with fitted bounds; a constant column gives 0; no clipping."""

    bounds = _param("bounds", "[min, max] per column")

    @keyword_only
    def __init__(self, *, inputCols=None, bounds=None):
        super().__init__()
        self._init(self._input_kwargs, bounds={})

    def _transform(self, df: DataFrame) -> DataFrame:
        bounds = self.getOrDefault(self.bounds)
        scaled = {}
        for c in self.present(df):
            lo, hi = bounds[c]
            x = F.col(c).cast("double")
            if lo is None or hi is None or hi == lo:
                scaled[c] = F.when(x.isNotNull(), F.lit(0.0))
            else:
                scaled[c] = (x - F.lit(float(lo))) / F.lit(float(hi) - float(lo))
        return df.withColumns(scaled) if scaled else df


class RangeScaler(Estimator, _Stage):
    """Min-max scaling of ``inputCols``, or of every numeric column not in ``excludeCols``."""

    excludeCols = _param("excludeCols", "columns never scaled", TypeConverters.toListString)

    @keyword_only
    def __init__(self, *, inputCols=None, excludeCols=None):
        super().__init__()
        self._init(self._input_kwargs, excludeCols=[])

    def _fit(self, df: DataFrame) -> RangeScalerModel:
        cols = self.present(df)
        if not cols:
            skip = set(self.getOrDefault(self.excludeCols))
            cols = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in skip]
        rows = per_column(
            df, cols,
            lo=lambda c: F.min(F.col(c).cast("double")),
            hi=lambda c: F.max(F.col(c).cast("double")),
        ).collect()
        return RangeScalerModel(inputCols=cols, bounds={r["feature"]: [r["lo"], r["hi"]] for r in rows})


class ColumnOrder(Transformer, _Stage):
    """Selects lead columns, then ``inputCols`` as double, then flag columns, then ``keepCols``.

    Flag columns are those named <feature><flagSuffix>, in their current
    order.  Missing lead columns (no target when scoring) are skipped.
    """

    leadCols = _param("leadCols", "columns placed first, unchanged", TypeConverters.toListString)
    flagSuffix = _param("flagSuffix", "suffix of flag columns", TypeConverters.toString)
    keepCols = _param("keepCols", "extra columns carried at the end", TypeConverters.toListString)

    @keyword_only
    def __init__(self, *, inputCols=None, leadCols=None, flagSuffix=None, keepCols=None):
        super().__init__()
        self._init(self._input_kwargs, leadCols=[], flagSuffix="NaN", keepCols=[])

    def output_columns(self, columns: Sequence[str]) -> list[str]:
        feats = self.cols()
        suffix = self.getOrDefault(self.flagSuffix)
        flags = [c for c in columns if c.endswith(suffix) and c[: -len(suffix)] in feats]
        lead = [c for c in self.getOrDefault(self.leadCols) if c in columns]
        keep = [c for c in self.getOrDefault(self.keepCols) if c in columns]
        return lead + feats + flags + keep

    def _transform(self, df: DataFrame) -> DataFrame:
        lead = set(self.getOrDefault(self.leadCols)) | set(self.getOrDefault(self.keepCols))
        return df.select(
            *[F.col(c) if c in lead else F.col(c).cast("double").alias(c) for c in self.output_columns(df.columns)]
        )
