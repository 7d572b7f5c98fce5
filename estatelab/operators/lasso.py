"""L1-penalised least squares from sums of products.

All that the fit needs to know about the rows are the sums of products of every
pair of columns.  One pass adds them up inside the tasks; their number depends
on the columns alone.  Coordinate descent then solves any number of penalties on
the driver, each starting from the solution before.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_SWEEPS = 50_000
TOLERANCE = 1e-10


def product_sums(df: DataFrame, cols: Sequence[str]) -> np.ndarray:
    """Sums over all rows of the products of every two of: 1, then ``cols``.

    The first entry is the number of rows.  Columns must not hold nulls.
    """
    width = len(cols) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = np.column_stack([np.ones(len(batch)), *[c.to_numpy(zero_copy_only=False) for c in batch.columns]])
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width**2)), pa.array(total.ravel())], names=["at", "total"])

    values = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    sums = values.mapInArrow(run, "at long, total double").groupBy("at").agg(F.sum("total").alias("total"))
    out = np.zeros(width**2)
    for at, total in sums.collect():
        out[at] = total
    return out.reshape(width, width)


def lasso_path(products: np.ndarray, alphas: Sequence[float]) -> dict[float, np.ndarray]:
    """Intercept and weights per penalty, for the last column of ``products`` given the others.

    Minimises sum((y - b - x.w)^2) / (2n) + alpha * sum(|w|).  A constant
    column gets weight 0; without rows everything is 0.
    """
    n = max(products[0, 0], 1.0)
    means = products[0, 1:] / n
    covariance = products[1:, 1:] / n - np.outer(means, means)
    spread, with_target = covariance[:-1, :-1], covariance[:-1, -1]
    moving = np.flatnonzero(np.diag(spread) > 1e-12)
    weights = np.zeros(len(with_target))
    left = with_target.copy()  # covariance of each column with what is not explained yet
    found = {}
    for alpha in sorted(alphas, reverse=True):
        for _ in range(MAX_SWEEPS):
            largest = 0.0
            for j in moving:
                pull = left[j] + spread[j, j] * weights[j]
                new = np.sign(pull) * max(abs(pull) - alpha, 0.0) / spread[j, j]
                step = new - weights[j]
                if step:
                    left -= spread[j] * step
                    weights[j] = new
                    largest = max(largest, abs(step))
            if largest < TOLERANCE:
                break
        found[alpha] = np.concatenate([[means[-1] - means[:-1] @ weights], weights])
    return found


def mean_squared_error(products: np.ndarray, solution: np.ndarray) -> float | None:
    """Error of a solution on the rows behind ``products``; None without rows."""
    difference = np.append(solution, -1.0)
    return float(difference @ products @ difference / products[0, 0]) if products[0, 0] else None
