import numpy as np
import pytest

from estatelab.operators.lasso import lasso_path, mean_squared_error, product_sums

NAMES = ["a", "b", "c", "constant", "noise", "y"]


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(8)
    x = rng.random((400, 5))
    x[:, 2] = 0.9 * x[:, 0] + 0.1 * x[:, 2]
    x[:, 3] = 0.25
    y = 3 + 2 * x[:, 0] - x[:, 1] + rng.normal(0, 0.1, 400)
    return np.column_stack([x, y])


def test_products_from_many_tasks(spark, table):
    df = spark.createDataFrame(table.tolist(), ", ".join(f"{n} double" for n in NAMES)).repartition(7)
    whole = np.column_stack([np.ones(len(table)), table])
    assert product_sums(df, NAMES) == pytest.approx(whole.T @ whole)
    assert not product_sums(df.where("a < 0"), NAMES).any()


def test_solutions_are_optimal_for_every_penalty(table):
    whole = np.column_stack([np.ones(len(table)), table])
    x, y = table[:, :-1], table[:, -1]
    alphas = (0.0001, 0.001, 0.01, 0.1, 10.0)
    path = lasso_path(whole.T @ whole, alphas)
    for alpha in alphas:
        intercept, weights = path[alpha][0], path[alpha][1:]
        rest = y - intercept - x @ weights
        # the optimum's conditions: no mean left, and no column pulls harder than the penalty
        assert rest.mean() == pytest.approx(0, abs=1e-9)
        pull = (x - x.mean(0)).T @ rest / len(y)
        assert pull[weights != 0] == pytest.approx(alpha * np.sign(weights[weights != 0]), abs=1e-8)
        assert (np.abs(pull[weights == 0]) <= alpha + 1e-8).all()
        assert mean_squared_error(whole.T @ whole, path[alpha]) == pytest.approx((rest**2).mean())
    assert not path[10.0][1:].any() and path[0.0001][4] == 0


def test_no_rows():
    empty = np.zeros((4, 4))
    assert not lasso_path(empty, [0.01])[0.01].any()
    assert mean_squared_error(empty, np.zeros(3)) is None
