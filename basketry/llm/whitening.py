"""Whitening of embeddings: uncorrelated components of variance one.

Tasks sum the centred products of their vectors, so only a matrix as wide as a
vector reaches the driver. There Householder reflections make it tridiagonal,
bisection by Sturm counts finds the leading eigenvalues, and inverse iteration
their eigenvectors. All vectors are projected where they lie.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.staging import stage


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal d, off-diagonal e and orthogonal q with ``matrix`` = q T q', by Householder reflections."""
    a, n = matrix.astype(float).copy(), len(matrix)
    q = np.eye(n)
    for k in range(n - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length == 0:
            continue
        v /= length
        a[k + 1:, k:] -= 2 * np.outer(v, v @ a[k + 1:, k:])
        a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
        q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def _eigenvalues_below(d: np.ndarray, e: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Sturm count: for every x the number of eigenvalues smaller than x."""
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    pivot = d[0] - x
    count = (pivot < 0).astype(int)
    for k in range(1, len(d)):
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        pivot = d[k] - x - e[k - 1] ** 2 / pivot
        count += pivot < 0
    return count


def leading_eigenvalues(d: np.ndarray, e: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues of a tridiagonal matrix, falling, to the last bits of double precision."""
    radius = np.append(np.abs(e), 0) + np.append(0, np.abs(e))
    low, high = np.full(k, (d - radius).min()), np.full(k, (d + radius).max() * (1 + 1e-15) + 1e-300)
    wanted = len(d) - 1 - np.arange(k)  # so many eigenvalues are smaller
    while True:
        middle = low + (high - low) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        above = _eigenvalues_below(d, e, middle) <= wanted
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def _solve(d: np.ndarray, e: np.ndarray, shift: float, b: np.ndarray, least: float) -> np.ndarray:
    """x with (T - shift) x = b, by elimination with row exchanges; pivots of less than ``least`` are raised to it."""
    n = len(d)
    rows = np.zeros((n, 3))  # the upper triangle's three diagonals
    x, current = b.copy(), np.array([d[0] - shift, e[0] if n > 1 else 0.0, 0.0])
    for k in range(n - 1):
        below = np.array([e[k], d[k + 1] - shift, e[k + 1] if k + 2 < n else 0.0])
        if abs(below[0]) > abs(current[0]):
            current, below = below, current
            x[k], x[k + 1] = x[k + 1], x[k]
        if abs(current[0]) < least:
            current[0] = least
        factor = below[0] / current[0]
        rows[k] = current
        x[k + 1] -= factor * x[k]
        current = np.array([below[1] - factor * current[1], below[2] - factor * current[2], 0.0])
    rows[-1] = current if abs(current[0]) >= least else [least, 0, 0]
    for k in range(n - 1, -1, -1):
        x[k] -= rows[k, 1] * (x[k + 1] if k + 1 < n else 0) + rows[k, 2] * (x[k + 2] if k + 2 < n else 0)
        x[k] /= rows[k, 0]
    return x


def leading_components(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix, falling, and unit eigenvectors as columns.

    The largest entry of each vector is positive. Vectors of eigenvalues that
    lie close together are made orthogonal at every step of the iteration.
    """
    d, e, q = tridiagonal(matrix)
    values = leading_eigenvalues(d, e, k)
    scale = max(float(np.abs(values).max(initial=0)), float(np.abs(d).max(initial=0))) or 1.0
    draw, vectors = np.random.default_rng(7), np.zeros((len(d), k))
    for i, value in enumerate(values):
        cluster = [j for j in range(i) if abs(values[j] - value) <= 1e-3 * scale]
        x = draw.normal(size=len(d))
        for _ in range(5):
            x = _solve(d, e, value, x / np.linalg.norm(x), np.finfo(float).eps * scale)
            for _ in range(2):
                x -= vectors[:, cluster] @ (vectors[:, cluster].T @ x)
        vectors[:, i] = x / np.linalg.norm(x)
    vectors = q @ vectors
    return values, vectors * np.sign(vectors[np.abs(vectors).argmax(0), np.arange(k)])


def _summed(parts: DataFrame, name: str) -> np.ndarray:
    """The sum of the arrays of all tasks, as a matrix of the rows ``i``; it is as large as one task's."""
    def add(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"i": pdf.i[:1], "row": [np.stack(pdf.row.to_numpy()).sum(0)]})

    rows = stage(parts.groupBy("i").applyInPandas(add, parts.schema), name).collect()
    return np.array([r["row"] for r in sorted(rows, key=lambda r: r["i"])])


def _products(vectors: DataFrame, column: str, change) -> DataFrame:
    """(i, row): row i of the sum over each task's vectors of the products of their entries, after ``change``."""
    def run(batches):
        total = 0
        for pdf in batches:
            if len(pdf):
                x = change(np.stack(pdf[column].to_numpy()))
                total = total + x.T @ x
        if np.ndim(total):
            yield pd.DataFrame({"i": np.arange(len(total)), "row": list(total)})

    return vectors.select(column).mapInPandas(run, "i int, row array<double>")


def whitened_components(table: DataFrame, id: str = "vec_id", vector: str = "embedding", components: int = 8,
                        scale: int = 1024, offset: int = 100_000) -> DataFrame:
    """One row for each vector and component: its whitened value, and how much variance the component explains.

    Entries count as whole numbers floor(``scale`` * entry) + ``offset``.
    Columns: ``id``, component (from 1, largest variance first), n (vectors),
    deviation (exact sum of (n * x - sum of x)^2 over the dimensions, NULL where
    64 bits cannot hold it), whitened, explained, and identity_error, the
    largest departure of the result's covariance from the identity.

    Left out are vectors that are NULL or empty, that hold a NULL, infinite or
    undefined entry, or whose length isn't the commonest one (the longest of
    those). Repeated rows count each time. Components without variance don't
    exist: fewer than ``components`` come back, and none for a single vector or
    an empty table.
    """
    spark, entry = table.sparkSession, F.col("v")
    whole = F.transform(entry, lambda c: F.floor(c.cast("double") * scale).cast("long") + offset)
    sound = F.forall(entry, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(c))
    x = stage(table.select(F.col(id).alias("id"), F.col(vector).alias("v")).where(F.size("v") > 0).where(sound)
              .select("id", whole.alias("x")), "vectors")
    empty = spark.createDataFrame([], x.select(F.col("id").alias(id)).schema).selectExpr(
        id, "0 component", "0L n", "0L deviation", "0D whitened", "0D explained", "0D identity_error")
    size = x.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if size is None:
        return empty
    n, width = size["count"], size["size"]
    x = x.where(F.size("x") == width)

    def sums(batches):
        total = np.zeros(width, np.int64)
        for pdf in batches:
            if len(pdf):
                total += np.stack(pdf.x.to_numpy()).sum(0)
        yield pd.DataFrame({"i": np.arange(width), "total": total})

    s = x.select("x").mapInPandas(sums, "i int, total long").groupBy("i").agg(F.sum("total").alias("total")).orderBy("i").collect()
    s = np.array([r["total"] for r in s], np.int64)
    covariance = _summed(_products(x, "x", lambda v: (n * v - s) / n), "covariance") / n
    variance = float(np.trace(covariance))
    values, vectors = leading_components(covariance, min(components, width))
    there = values > 1e-12 * max(variance, 1e-300)
    values, vectors = values[there], vectors[:, there]
    if not len(values):
        return empty
    projection = vectors / np.sqrt(values)

    def project(rows: pd.Series) -> pd.DataFrame:
        centred = n * np.stack(rows.to_numpy()) - s
        exact = (centred.astype(float) ** 2).sum(1) < 2.0**62
        deviation = pd.array(np.where(exact, (np.where(exact[:, None], centred, 0) ** 2).sum(1), 0), dtype="Int64")
        deviation[~exact] = pd.NA
        return pd.DataFrame({"deviation": deviation, "whitened": list(centred / n @ projection)})

    found = stage(x.select("id", F.pandas_udf(project, "deviation long, whitened array<double>")("x").alias("p"))
                  .select("id", "p.*"), "whitened")
    identity = _summed(_products(found, "whitened", lambda v: v), "whitened-covariance") / n
    explained = F.element_at(F.array(*[F.lit(float(v) / variance) for v in values]), F.col("component"))
    return (found.select(F.col("id").alias(id), "deviation", F.posexplode("whitened").alias("component", "whitened"))
            .withColumn("component", F.col("component") + 1)
            .select(id, "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", explained.alias("explained"),
                    F.lit(float(np.abs(identity - np.eye(len(values))).max())).alias("identity_error")))
