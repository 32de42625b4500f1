"""Principal axes of feature vectors, from one aggregate over all rows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class PrincipalAxes:
    mean: np.ndarray
    vectors: np.ndarray  # one row per axis, the one with most variance first
    shares: np.ndarray   # share of the variance along each axis

    def place(self, features: Column, axis: int) -> Column:
        """Where a vector lies along an axis. No two vectors are further apart there than they are."""
        weights = F.array(*[F.lit(float(v)) for v in self.vectors[axis]])
        centred = F.zip_with(features, F.array(*[F.lit(float(m)) for m in self.mean]), lambda x, m: x - m)
        return F.aggregate(F.zip_with(centred, weights, lambda x, v: x * v), F.lit(0.0), lambda acc, x: acc + x)


def principal_axes(rows: DataFrame, column: str) -> PrincipalAxes:
    """The principal axes of an array column; without rows there are none.

    Each axis is signed so that its largest-magnitude entry is positive.
    """
    first = rows.select(column).first()
    dims = len(first[0]) if first else 0
    f = F.col(column)
    sums = [F.sum(f[i]).alias(f"s{i}") for i in range(dims)]
    prods = [F.sum(f[i] * f[j]).alias(f"p{i}_{j}") for i in range(dims) for j in range(i, dims)]
    row = rows.agg(F.count(F.lit(1)).alias("n"), *sums, *prods).first()
    n = max(row["n"], 1)
    mean = np.array([row[f"s{i}"] / n for i in range(dims)])
    cov = np.zeros((dims, dims))
    for i in range(dims):
        for j in range(i, dims):
            cov[i, j] = cov[j, i] = row[f"p{i}_{j}"] / n - mean[i] * mean[j]
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    vectors = np.array([v if v[np.argmax(np.abs(v))] >= 0 else -v for v in vectors.T[order]])
    total = values.sum()
    return PrincipalAxes(mean, vectors, values[order] / total if total > 0 else np.zeros(dims))
