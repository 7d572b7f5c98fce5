import numpy as np
import pytest
from pyspark.sql import functions as F
from estatelab.operators import models as M


def test_reference_gradient_descent_example(spark):
    df = spark.createDataFrame([([1.0], 2.0), ([2.0], 4.0)], "features array<double>, label double")
    _, gram, xy = M.gram_statistics(df, 1)
    w = M.gradient_descent_weights(gram, xy)
    assert w[0] == pytest.approx(8.535534e-8, rel=1e-6)


def test_gradient_descent_matches_row_by_row_loop(spark):
    rng = np.random.default_rng(7)
    x = rng.uniform(0, 1, (300, 3))
    y = x @ np.array([1.0, -2.0, 0.5]) + 11
    df = spark.createDataFrame([(list(map(float, r)), float(v)) for r, v in zip(x, y)], "features array<double>, label double")
    _, gram, xy = M.gram_statistics(df, 3)
    ours = M.gradient_descent_weights(gram, xy, iterations=100, step=0.5)
    w = np.zeros(3)
    for t in range(1, 101):
        new = w - 0.5 / np.sqrt(t) * ((x @ w - y) @ x) / len(y)
        if t > 1 and np.linalg.norm(new - w) < 1e-3 * max(np.linalg.norm(new), 1):
            w = new
            break
        w = new
    assert ours == pytest.approx(w, rel=1e-9)


def _coordinate_descent(x, y, alpha, iters=20000):
    n, d = x.shape
    xm, ym = x.mean(0), y.mean()
    xc, yc = x - xm, y - ym
    w = np.zeros(d)
    sq = (xc ** 2).sum(0) / n
    for _ in range(iters):
        for j in range(d):
            if sq[j] == 0:
                continue
            r = yc - xc @ w + xc[:, j] * w[j]
            rho = (xc[:, j] @ r) / n
            w[j] = np.sign(rho) * max(abs(rho) - alpha, 0) / sq[j]
    return w


def test_lasso_matches_coordinate_descent(spark):
    rng = np.random.default_rng(11)
    x = rng.uniform(0, 1, (400, 5))
    x[:, 4] = 0.3
    y = 2 * x[:, 0] - 1 * x[:, 1] + 0.01 * x[:, 2] + rng.normal(0, 0.05, 400)
    df = spark.createDataFrame([(list(map(float, r)), float(v)) for r, v in zip(x, y)], "values array<double>, label double")
    rows = M.vectors_from_array(df, "values")
    fit = M.LinearRegression(featuresCol="features", labelCol="label", elasticNetParam=1.0, regParam=0.005,
                             standardization=False, fitIntercept=True, maxIter=1000, tol=1e-12).fit(rows)
    expected = _coordinate_descent(x, y, 0.005)
    assert list(fit.coefficients) == pytest.approx(list(expected), rel=1e-3, abs=1e-6)
    assert fit.coefficients[4] == 0.0


def test_saved_model_predicts_the_same(spark, scratch):
    rng = np.random.default_rng(2)
    x = rng.uniform(0, 1, (200, 2))
    df = spark.createDataFrame([(i, list(map(float, r)), float(r[0] * 3 + r[1])) for i, r in enumerate(x)], "line_id long, values array<double>, label double")
    rows = M.vectors_from_array(df, "values")
    for kind in M.MODEL_KINDS:
        fitted = M.regressor(kind).fit(rows)
        path = M.save_model(fitted, f"{scratch}/{kind}")
        M.check_reload(fitted, M.load_model(kind, path), rows)
