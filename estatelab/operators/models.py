"""Model fitting, scoring, persistence and the reference gradient-descent fit.

Learners are MLlib estimators configured with the settings the original
jobs used.  Fitted models are saved with ``write().overwrite()`` and loaded
back for scoring; a reload check confirms the saved model predicts exactly
what the fitted one did.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    DecisionTreeRegressor,
    GBTRegressionModel,
    GBTRegressor,
    LinearRegression,
    LinearRegressionModel,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = "features"
LABEL = "label"
PREDICTION = "prediction"

MODEL_KINDS = ("linear", "tree", "forest", "boosted")
MODEL_CLASSES = {
    "linear": LinearRegressionModel,
    "tree": DecisionTreeRegressionModel,
    "forest": RandomForestRegressionModel,
    "boosted": GBTRegressionModel,
    "multiclass": LogisticRegressionModel,
}
# seed for learners whose original settings named none, so runs repeat
DEFAULT_SEED = 42


def vectors_from_array(df: DataFrame, array_col: str = "features") -> DataFrame:
    """Replace an array<double> column by an ML vector column of the same name."""
    return df.withColumn(FEATURES, array_to_vector(F.col(array_col)))


def vectors_from_columns(df: DataFrame, cols: Sequence[str], handle_invalid: str = "error") -> DataFrame:
    """Pack numeric columns, in order, into the 'features' vector."""
    return VectorAssembler(inputCols=list(cols), outputCol=FEATURES, handleInvalid=handle_invalid).transform(df)


def linear_regression(fit_intercept: bool = True) -> LinearRegression:
    """Least squares without penalty, solved exactly from the normal equations."""
    return LinearRegression(
        featuresCol=FEATURES, labelCol=LABEL, fitIntercept=fit_intercept, regParam=0.0, solver="normal"
    )


def decision_tree(max_depth: int = 5, max_bins: int = 32, seed: int = DEFAULT_SEED) -> DecisionTreeRegressor:
    return DecisionTreeRegressor(
        featuresCol=FEATURES, labelCol=LABEL, impurity="variance", maxDepth=max_depth, maxBins=max_bins, seed=seed
    )


def random_forest(num_trees: int = 3, max_depth: int = 4, max_bins: int = 32, seed: int = 12345) -> RandomForestRegressor:
    return RandomForestRegressor(
        featuresCol=FEATURES,
        labelCol=LABEL,
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=max_bins,
        impurity="variance",
        featureSubsetStrategy="onethird",
        seed=seed,
    )


def boosted_trees(iterations: int = 3, max_depth: int = 5, max_bins: int = 32, seed: int = DEFAULT_SEED) -> GBTRegressor:
    return GBTRegressor(
        featuresCol=FEATURES,
        labelCol=LABEL,
        lossType="squared",
        maxIter=iterations,
        maxDepth=max_depth,
        maxBins=max_bins,
        stepSize=0.1,
        seed=seed,
    )


def multiclass_logistic(max_iter: int = 100) -> LogisticRegression:
    """Multinomial logistic regression without intercept or penalty (L-BFGS)."""
    return LogisticRegression(
        featuresCol=FEATURES, labelCol=LABEL, family="multinomial", fitIntercept=False, regParam=0.0, maxIter=max_iter
    )


def regressor(kind: str):
    return {
        "linear": linear_regression,
        "tree": decision_tree,
        "forest": random_forest,
        "boosted": boosted_trees,
    }[kind]()


def save_model(model: Model, path: str) -> str:
    """Save ``model`` to ``path``, replacing what is there."""
    model.write().overwrite().save(path)
    return path


def load_model(kind: str, path: str) -> Model:
    return MODEL_CLASSES[kind].load(path)


class ReloadMismatchError(AssertionError):
    """A reloaded model predicted differently from the model that was saved."""


def check_reload(fitted: Model, reloaded: Model, rows: DataFrame) -> None:
    """Fail unless both models give identical predictions for every row of ``rows``.

    Both score the same rows side by side, so no join is needed.
    """
    outputs = [p for p in ("predictionCol", "rawPredictionCol", "probabilityCol") if reloaded.hasParam(p)]
    names = {reloaded.getParam(p): f"_reloaded_{p}" for p in outputs}
    both = reloaded.transform(fitted.transform(rows), names)
    if not both.where(~F.col(PREDICTION).eqNullSafe(F.col("_reloaded_predictionCol"))).isEmpty():
        raise ReloadMismatchError("reloaded model predictions differ from the fitted model's")


def run_model(estimator: Estimator, train: DataFrame, test: DataFrame, path: str) -> DataFrame:
    """Fit any learner on ``train``, save it to ``path``, reload it, check it, and score ``test`` with it."""
    fitted = estimator.fit(train)
    save_model(fitted, path)
    reloaded = type(fitted).load(path)
    check_reload(fitted, reloaded, test)
    return reloaded.transform(test)


def gram_statistics(df: DataFrame, n_features: int, features: str = "features", label: str = LABEL) -> tuple[int, np.ndarray, np.ndarray]:
    """n, X'X / n and X'y / n of an array<double> feature column, in one aggregation."""
    x = [F.col(features)[i] for i in range(n_features)]
    y = F.col(label)
    pairs = [(i, j) for i in range(n_features) for j in range(i, n_features)]
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(x[i] * x[j]).alias(f"g{i}_{j}") for i, j in pairs],
        *[F.sum(x[i] * y).alias(f"b{i}") for i in range(n_features)],
    ).first()
    n = row["n"]
    gram = np.zeros((n_features, n_features))
    for i, j in pairs:
        gram[i, j] = gram[j, i] = row[f"g{i}_{j}"] or 0.0
    xy = np.array([row[f"b{i}"] or 0.0 for i in range(n_features)])
    if n:
        gram, xy = gram / n, xy / n
    return n, gram, xy


def gradient_descent_weights(
    gram: np.ndarray, xy: np.ndarray, iterations: int = 100, step: float = 1e-8, tolerance: float = 1e-3
) -> np.ndarray:
    """Full-batch gradient descent on the mean squared error, without intercept.

    The gradient mean((w.x - y) x) equals G w - b with G = X'X / n and
    b = X'y / n, so every iteration reuses the statistics of one pass over
    the data.  Step t uses step / sqrt(t); from the second iteration on the
    loop stops once the update is smaller than ``tolerance`` times the
    weight norm (at least 1).
    """
    w = np.zeros(len(xy))
    for t in range(1, iterations + 1):
        new = w - (step / math.sqrt(t)) * (gram @ w - xy)
        if t > 1 and np.linalg.norm(new - w) < tolerance * max(np.linalg.norm(new), 1.0):
            return new
        w = new
    return w
