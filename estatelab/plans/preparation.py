"""Preparation, selection and scoring jobs over the sale records.

``prepare_training_table`` writes the de-duplicated sales, fits the
preparation pipeline on them, saves the fitted ``PipelineModel``, writes
the all-numeric training table as CSV and validates it.  Selection,
scoring and residual jobs start from those written outputs, so each reads
files rather than re-running the preparation lineage.
"""

from __future__ import annotations

import hashlib
import json

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from estatelab.operators import metrics
from estatelab.operators import models as M
from estatelab.operators import prepare as P
from estatelab.operators.columns import numeric_columns, per_column, string_columns
from estatelab.operators.lasso import lasso_path, product_sums
from estatelab.operators.split import exact_test_split as exact_split
from estatelab.operators.split import weighted_split as hash_split
from estatelab.published import publish, published
from estatelab.session import cut_lineage, many_columns, new_output_dir
from estatelab.sources.csv_tables import COMPACT
from estatelab.sources.tables import (
    ARRIVAL_COL,
    PENDING,
    SALE_KEY,
    SALE_TARGET,
    SALES,
    clean_sales,
    distinct_wide_rows,
    normalise_missing,
    one_row_per_key,
    read_table,
    table_files,
)

AGE_COLUMNS = ["YearBuilt", "YearRemodAdd", "GarageYrBlt"]
SALE_YEAR = "YrSold"
LOG_COLUMNS = ["LotFrontage", "LotArea", "FirstFlrSF", "GrLivArea", SALE_TARGET]
LASSO_ALPHA = 0.005
KEEP_THRESHOLD = 1e-5
# raw neighbourhood carried through the preparation for per-neighbourhood reports
GROUP_KEY = "group_key"
LOG_TARGET = "_log_target"


def _clean(spark: SparkSession, data_dir: str, cols=None) -> DataFrame:
    return clean_sales(read_table(spark, data_dir, SALES), cols)


def _numeric_features(df: DataFrame) -> list[str]:
    return numeric_columns(df, exclude=[SALE_KEY, SALE_TARGET])


# ---- single steps -----------------------------------------------------------


def fill_missing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """All columns, one row per sale; string columns with 2+ nulls get 'Missing' (NaN untouched)."""
    sales = one_row_per_key(read_table(spark, data_dir, SALES))
    nan_free = normalise_missing(sales)
    model = P.CategoryFiller(inputCols=string_columns(sales), minMissing=2).fit(nan_free)
    return model.transform(sales)


def missing_indicator_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = _clean(spark, data_dir)
    model = P.MissingFlagger(inputCols=_numeric_features(clean), minMissing=2).fit(clean)
    return model.transform(clean).select(SALE_KEY, *model.flag_names())


def impute_numeric_median(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = _clean(spark, data_dir)
    model = P.MedianImputer(inputCols=_numeric_features(clean), minMissing=2).fit(clean)
    return model.transform(clean).select(SALE_KEY, *model.cols())


def years_to_age(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = _clean(spark, data_dir, [SALE_YEAR, *AGE_COLUMNS])
    return P.YearsToAge(inputCols=AGE_COLUMNS, anchorCol=SALE_YEAR).transform(clean).select(SALE_KEY, SALE_YEAR, *AGE_COLUMNS)


def log_transform_skewed(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = _clean(spark, data_dir, LOG_COLUMNS)
    return P.LogTransformer(inputCols=LOG_COLUMNS).transform(clean).select(SALE_KEY, *LOG_COLUMNS)


def _grouped(clean: DataFrame, target: str) -> tuple[DataFrame, list[str]]:
    strings = string_columns(clean)
    model = P.RareGrouper(inputCols=strings, targetCol=target, minShare=0.01).fit(clean)
    return model.transform(clean), strings


def group_rare_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, SALES)
    clean = clean_sales(raw, [*string_columns(raw), SALE_TARGET])
    grouped, strings = _grouped(clean, SALE_TARGET)
    return grouped.select(SALE_KEY, *strings)


def encode_category_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, SALES)
    clean = clean_sales(raw, [*string_columns(raw), SALE_TARGET])
    grouped, strings = _grouped(clean, SALE_TARGET)
    logged = grouped.withColumn(LOG_TARGET, F.log(F.col(SALE_TARGET).cast("double")))
    model = P.RankEncoder(inputCols=strings, targetCol=LOG_TARGET).fit(logged)
    return model.transform(logged).select(SALE_KEY, *[F.col(c).cast("int").alias(c) for c in strings])


def min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = _clean(spark, data_dir)
    cols = _numeric_features(clean)
    model = P.RangeScaler(inputCols=cols).fit(clean)
    return model.transform(clean).select(SALE_KEY, *[F.col(c).cast("double").alias(c) for c in cols])


def weighted_split(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = read_table(spark, data_dir, SALES).select(SALE_KEY).distinct()
    return hash_split(keys, SALE_KEY, seed=11, train_weight=0.8)


def exact_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return exact_split(read_table(spark, data_dir, SALES), SALE_KEY, test_fraction=0.1, seed=0)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of the stand-in prediction 100 x GrLivArea against SalePrice."""
    clean = _clean(spark, data_dir, ["GrLivArea", SALE_TARGET])
    scored = clean.select((F.col("GrLivArea") * 100.0).alias("prediction"), F.col(SALE_TARGET).cast("double").alias("label"))
    return metrics.regression_metrics(scored)


# ---- the preparation pipeline ----------------------------------------------


def _missing_counts(clean: DataFrame) -> dict[str, int]:
    return P.null_counts(clean, string_columns(clean) + _numeric_features(clean))


def preparation_pipeline(df: DataFrame, nulls: dict[str, int] | None = None) -> Pipeline:
    """The full preparation for a clean sale table (recorded_at already dropped).

    One aggregation counts the nulls of every column, unless the caller has
    them; the filling, flagging and imputing stages are then built for the
    columns those counts pick, so the fit does not count nulls three times.
    """
    strings = string_columns(df)
    numbers = _numeric_features(df)
    features = [c for c in df.columns if c in set(strings) | set(numbers)]
    nulls = _missing_counts(df) if nulls is None else nulls
    return Pipeline(
        stages=[
            P.CategoryFillerModel(inputCols=[c for c in strings if nulls[c] >= 2], label="Missing"),
            P.MissingFlaggerModel(inputCols=[c for c in numbers if nulls[c] >= 2], suffix="NaN"),
            # medians of all numbers, since later listings may lack what every sale has
            # and a size of 0 has no logarithm
            P.MedianImputer(inputCols=numbers, minMissing=0, positiveCols=[c for c in LOG_COLUMNS if c != SALE_TARGET]),
            P.YearsToAge(inputCols=AGE_COLUMNS, anchorCol=SALE_YEAR),
            P.LogTransformer(inputCols=LOG_COLUMNS),
            P.RareRankEncoder(inputCols=strings, targetCol=SALE_TARGET, minShare=0.01, digits=10, label="Rare_var"),
            P.RangeScaler(excludeCols=[SALE_KEY, SALE_TARGET]),
            P.ColumnOrder(inputCols=features, leadCols=[SALE_KEY, SALE_TARGET], flagSuffix="NaN", keepCols=[GROUP_KEY]),
        ]
    )


def _prepared_schema(columns: list[str]) -> StructType:
    return StructType(
        [StructField(c, LongType() if c == SALE_KEY else DoubleType()) for c in columns if c != GROUP_KEY]
    )


class PreparationCheckError(AssertionError):
    """The prepared table broke one of its laws."""


def validation_report(prepared: DataFrame, raw_missing: dict[str, int], flag_suffix: str = "NaN") -> DataFrame:
    """feature, n_null, min_value, max_value, raw_missing, flag_sum per prepared column.

    ``raw_missing`` holds the nulls of every feature before the preparation.
    """
    cols = [c for c in prepared.columns if c not in (SALE_KEY, SALE_TARGET)]
    flagged = {c: c[: -len(flag_suffix)] for c in cols if c.endswith(flag_suffix) and c[: -len(flag_suffix)] in raw_missing}
    return per_column(
        prepared,
        cols,
        n_null=lambda c: F.count_if(F.col(c).isNull()),
        min_value=lambda c: F.min(F.col(c)),
        max_value=lambda c: F.max(F.col(c)),
        raw_missing=lambda c: F.lit(raw_missing[flagged.get(c, c)]).cast("long"),
        flag_sum=lambda c: F.sum(F.col(c)) if c in flagged else F.lit(None).cast("double"),
    )


def check_validation(report: DataFrame) -> None:
    """Raise when a law of the prepared table is broken."""
    broken = report.where(
        (F.col("n_null") != 0)
        | (F.col("min_value") != 0)
        | ~F.col("max_value").isin(0.0, 1.0)
        | (F.col("flag_sum").isNotNull() & (F.col("flag_sum") != F.col("raw_missing")))
    ).collect()
    if broken:
        raise PreparationCheckError("prepared table breaks its laws for: " + ", ".join(r["feature"] for r in broken))


# Part of every published name; raise it when saved preparations or models of older code no longer fit.
SAVED_FORMAT = 1


def _version(spark: SparkSession, data_dir: str, what: str) -> str:
    """Published name of what was learned from the current sale files; replaced or added files give another one."""
    state = json.dumps([data_dir.rstrip("/"), table_files(spark, data_dir, SALES)], sort_keys=True)
    return f"{what}-{SAVED_FORMAT}-{hashlib.sha256(state.encode()).hexdigest()[:24]}"


def _prepared_columns(spark: SparkSession, out: str) -> list[str]:
    return spark.read.parquet(out + "/columns").first()["names"]


def write_preparation(spark: SparkSession, data_dir: str, out: str) -> None:
    """Fit, save and apply the preparation below ``out``; write the table as CSV and validate it."""
    with many_columns(spark):
        _write_preparation(spark, data_dir, out)


def _write_preparation(spark: SparkSession, data_dir: str, out: str) -> None:
    clean = distinct_wide_rows(normalise_missing(read_table(spark, data_dir, SALES))).drop(ARRIVAL_COL)
    clean.write.mode("overwrite").parquet(out + "/clean")
    clean = spark.read.parquet(out + "/clean")
    missing = _missing_counts(clean)
    model = preparation_pipeline(clean, missing).fit(clean)
    model.write().overwrite().save(out + "/preparation")
    table = model.transform(clean)
    table.write.mode("overwrite").options(header=True, **COMPACT).csv(out + "/table")
    prepared = spark.read.csv(out + "/table", header=True, schema=_prepared_schema(table.columns))
    report = validation_report(prepared, missing)
    report.write.mode("overwrite").parquet(out + "/validation")
    check_validation(spark.read.parquet(out + "/validation"))
    spark.createDataFrame([(table.columns,)], "names array<string>").write.mode("overwrite").parquet(out + "/columns")


def preparation_folder(spark: SparkSession, data_dir: str, refit: bool = False) -> str:
    """Where the preparation of the current sales lies; it is fitted when no application has published one."""
    # taken before the sales are read: files that arrive during the fit belong to the next version
    version = _version(spark, data_dir, "preparation")
    out = None if refit else published(spark, version)
    if out is None:
        out = new_output_dir(spark, "prepared_sales")
        write_preparation(spark, data_dir, out)
        publish(spark, version, out)
    return out


def read_prepared(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.csv(out + "/table", header=True, schema=_prepared_schema(_prepared_columns(spark, out)))


def saved_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared table of ``data_dir``, reusing one that any application already wrote and validated."""
    return read_prepared(spark, preparation_folder(spark, data_dir))


def _newly_prepared(spark: SparkSession, data_dir: str, out: str | None) -> str:
    if out:
        write_preparation(spark, data_dir, out)
    return out or preparation_folder(spark, data_dir, refit=True)


def prepare_training_table(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Fit, save and apply the preparation; write the table as CSV; validate; return the written table."""
    return read_prepared(spark, _newly_prepared(spark, data_dir, out))


def prepare_validation_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The validation table written (and checked) by the preparation job."""
    return spark.read.parquet(_newly_prepared(spark, data_dir, out) + "/validation")


def _feature_names(prepared: DataFrame) -> list[str]:
    return [c for c in prepared.columns if c not in (SALE_KEY, SALE_TARGET, GROUP_KEY)]


def kept_features(prepared: DataFrame, solution: np.ndarray) -> list[tuple[str, float, bool]]:
    """(feature, coefficient, kept) of an L1 fit on all features of a prepared table."""
    weights = solution[1:].tolist()
    return [(name, w, abs(w) >= KEEP_THRESHOLD) for name, w in zip(_feature_names(prepared), weights, strict=True)]


def lasso_coefficients(prepared: DataFrame, alpha: float = LASSO_ALPHA) -> list[tuple[str, float, bool]]:
    """(feature, coefficient, kept) of the L1 fit of the logged price."""
    products = product_sums(prepared, [*_feature_names(prepared), SALE_TARGET])
    return kept_features(prepared, lasso_path(products, [alpha])[alpha])


def lasso_feature_selection(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """feature, coef, selected of the L1 fit at alpha 0.005; writes the selected table and the counts."""
    prepared = saved_preparation(spark, data_dir) if out is None else prepare_training_table(spark, data_dir, out)
    out = out or new_output_dir(spark, "selected_features")
    coefs = lasso_coefficients(prepared)
    names, kept = [n for n, _, _ in coefs], [n for n, _, keep in coefs if keep]
    prepared.select(SALE_KEY, SALE_TARGET, *kept).write.mode("overwrite").parquet(out + "/selected")
    spark.createDataFrame([(len(names), len(kept))], "n_features long, n_selected long").write.mode("overwrite").parquet(out + "/selection_counts")
    spark.createDataFrame(coefs, "feature string, coef double, selected boolean").write.mode("overwrite").parquet(out + "/lasso")
    return spark.read.parquet(out + "/lasso")


def fit_price_model(spark: SparkSession, data_dir: str, out: str | None = None) -> tuple[str, str, list[str]]:
    """Least squares on all prepared sales, saved; return (preparation path, model path, features).

    Without ``out``, a preparation and model that any application published for
    the current sales of ``data_dir`` are reused.
    """
    version = None if out else _version(spark, data_dir, "price_model")
    found = version and published(spark, version)
    if found:
        folder, model_path = json.loads(found)
    else:
        folder = _newly_prepared(spark, data_dir, out) if out else preparation_folder(spark, data_dir)
        prepared = read_prepared(spark, folder)
        model_path = out + "/price_model" if out else new_output_dir(spark, "price_models")
        rows = M.vectors_from_columns(prepared.withColumnRenamed(SALE_TARGET, "label"), _feature_names(prepared))
        with many_columns(spark):
            M.save_model(M.linear_regression().fit(rows), model_path)
        if version:
            publish(spark, version, json.dumps([folder, model_path]))
    names = [c for c in _prepared_columns(spark, folder) if c not in (SALE_KEY, SALE_TARGET, GROUP_KEY)]
    return folder + "/preparation", model_path, names


def score_listings(listings: DataFrame, preparation: PipelineModel, model, names: list[str]) -> DataFrame:
    """Id, predicted_log_price, predicted_price for listings (batch or stream)."""
    prepared = preparation.transform(listings)
    scored = model.transform(M.vectors_from_columns(prepared, names, handle_invalid="error"))
    return scored.select(
        SALE_KEY, F.col("prediction").alias("predicted_log_price"), F.exp("prediction").alias("predicted_price")
    )


def score_pending_sales(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Score the de-duplicated pending listings with the saved preparation and price model."""
    prep_path, model_path, names = fit_price_model(spark, data_dir, out)
    out = out or new_output_dir(spark, "scored_pending")
    preparation = PipelineModel.load(prep_path)
    model = M.load_model("linear", model_path)
    pending = clean_sales(read_table(spark, data_dir, PENDING)).drop(ARRIVAL_COL)
    score_listings(pending, preparation, model, names).write.mode("overwrite").parquet(out + "/scored_pending")
    return spark.read.parquet(out + "/scored_pending")


def residuals_by_neighborhood(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """neighborhood, n, mean_residual, rmse of the price model on the prepared sales."""
    prep_path, model_path, names = fit_price_model(spark, data_dir, out)
    clean = spark.read.parquet(prep_path.rsplit("/", 1)[0] + "/clean").withColumn(GROUP_KEY, F.col("Neighborhood"))
    prepared = PipelineModel.load(prep_path).transform(clean)
    scored = M.load_model("linear", model_path).transform(M.vectors_from_columns(prepared, names))
    residual = F.col(SALE_TARGET) - F.col("prediction")
    with many_columns(spark):
        return cut_lineage(scored.groupBy(F.col(GROUP_KEY).alias("neighborhood")).agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(residual).alias("mean_residual"),
            F.sqrt(F.avg(residual * residual)).alias("rmse"),
        ))
