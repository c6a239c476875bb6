"""Whitening of embeddings: uncorrelated components of equal spread, the widest first.

Spark sums up the covariance, which is as large as a vector has dimensions squared. Its eigenvectors are
first found in single precision, which is quick, and then corrected by multiplying matrices in double
precision (Ogita and Aishima), where each round doubles the number of right digits. Eigenvalues too near to
each other for that are solved anew within the few dimensions that they span.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from contrail.llm.tables import settled

REFINEMENTS = 12
#: Components whose share of the spread is less than this are noise of rounding and left out.
LEAST_SHARE = 1e-12
#: Vectors multiplied at once.
TOGETHER = 4096


def refine(matrix: np.ndarray, vectors: np.ndarray, nearest: float) -> tuple[np.ndarray, np.ndarray]:
    """One correction of approximate eigenvectors (columns); returns eigenvalues and new eigenvectors.

    Those with eigenvalues less than `nearest` apart are only made orthogonal to each other.
    """
    missing = np.eye(len(matrix)) - vectors.T @ vectors
    product = vectors.T @ matrix @ vectors
    product = (product + product.T) / 2  # so that rounding can't turn two vectors unequally
    values = np.diag(product) / (1 - np.diag(missing))
    spread = 2 * (np.linalg.norm(product - np.diag(values), 2) + np.linalg.norm(matrix, 2) * np.linalg.norm(missing, 2))
    gaps = values[None, :] - values[:, None]
    apart = np.abs(gaps) > max(spread, nearest)
    correction = np.where(apart, (product + values[None, :] * missing) / np.where(apart, gaps, 1), missing / 2)
    return values, vectors + vectors @ correction


def _solve_clusters(matrix: np.ndarray, values: np.ndarray, vectors: np.ndarray, nearest: float) -> np.ndarray:
    """Turn eigenvectors within each group of eigenvalues less than `nearest` apart to where they belong."""
    order = np.argsort(-values)
    vectors = vectors[:, order]
    ends = [*(np.flatnonzero(np.diff(-values[order]) > nearest) + 1), len(values)]
    for start, end in zip([0, *ends], ends):
        if end - start > 1:
            own, _ = np.linalg.qr(vectors[:, start:end])
            middle = values[order[start:end]].mean()
            small = own.T @ (matrix @ own - middle * own)  # without the common part, whose rounding would hide the rest
            vectors[:, start:end] = own @ np.linalg.eigh((small + small.T) / 2)[1][:, ::-1]
    return vectors


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and unit eigenvectors as columns, in double precision."""
    size = np.abs(matrix).max(initial=0.0)
    if not size:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    scaled = matrix / size
    vectors = np.linalg.eigh(scaled.astype(np.float32))[1].astype(np.float64)
    precision = np.finfo(np.float32).eps * len(matrix) * np.linalg.norm(scaled, 2)
    before = np.inf
    for _ in range(REFINEMENTS):
        values, vectors = refine(scaled, vectors, precision)
        vectors = _solve_clusters(scaled, values, vectors, precision)
        _, vectors = refine(scaled, vectors, precision)
        product = vectors.T @ scaled @ vectors
        left = np.abs(product - np.diag(np.diag(product))).max() + np.abs(vectors.T @ vectors - np.eye(len(vectors))).max()
        if left >= before / 2:  # as good as double precision gets
            break
        before = left
    vectors /= np.linalg.norm(vectors, axis=0)
    values = np.einsum("ij,ij->j", vectors, scaled @ vectors) * size
    order = np.argsort(-values)
    return values[order], vectors[:, order]


def _matrix(column: pa.Array) -> np.ndarray:
    """An array column without nulls as rows of numbers."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.empty((0, 0))


def moments(vectors: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of rows in `vector`, their sum, and the covariance about their mean."""
    numbered = vectors.select(F.posexplode("vector").alias("at", "value"))
    sums = numbered.groupBy("at").agg(F.count("*").alias("n"), F.sum("value").alias("total")).orderBy("at").collect()
    if not sums:
        return 0, np.empty(0), np.empty((0, 0))
    count, total = sums[0]["n"], np.array([r["total"] for r in sums])
    mean = total / count

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((len(mean), len(mean)))
        for batch in batches:
            for start in range(0, len(batch), TOGETHER):
                centred = _matrix(batch["vector"].slice(start, TOGETHER)) - mean
                products += centred.T @ centred
        at = np.arange(len(mean), dtype=np.int32)
        columns = [pa.array(np.repeat(at, len(mean))), pa.array(np.tile(at, len(mean))), pa.array(products.ravel())]
        yield pa.RecordBatch.from_arrays(columns, names=["a", "b", "product"])

    found = vectors.select("vector").mapInArrow(multiply, "a int, b int, product double")
    summed = found.groupBy("a", "b").agg(F.sum("product").alias("product")).toPandas()
    products = np.zeros((len(mean), len(mean)))
    products[summed["a"], summed["b"]] = summed["product"]
    return count, total, products / count


@dataclass(frozen=True)
class Whitening:
    """What whitening needs to know of the vectors that it was fitted to."""

    count: int
    total: np.ndarray
    #: One row per component: multiplied with a centred vector it gives the whitened value.
    projection: np.ndarray
    #: Share of the whole spread that each component explains.
    explained: np.ndarray

    def of(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.total / max(self.count, 1)) @ self.projection.T


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector is neither null nor empty and holds finite numbers only."""
    bad = F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col(column).isNotNull() & (F.size(column) > 0) & ~bad)


def fit_whitening(vectors: DataFrame, components: int | None = None) -> Whitening:
    """Fit to `vector`, arrays of one length without nulls, each different one once.

    Only the widest `components` are kept (null: all). There are fewer if the vectors span fewer dimensions,
    and none if all are equal or there is no row.
    """
    count, total, covariance = moments(vectors.select("vector").distinct())
    if not count or not covariance.trace() > 0:
        return Whitening(count, total, np.empty((0, len(total))), np.empty(0))
    values, axes = eigenvectors(covariance)
    share = values / covariance.trace()
    kept = np.flatnonzero(share > LEAST_SHARE)[:components]
    return Whitening(count, total, (axes[:, kept] / np.sqrt(values[kept])).T, share[kept])


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """`vectors` with `whitened`, an array with a value per component; null for a null `vector`.

    Repeated rows are kept. A column `whitened` is replaced.
    """

    @F.arrow_udf("array<double>")
    def project(column: pa.Array) -> pa.Array:
        present = column.is_valid().to_numpy(zero_copy_only=False)
        values = fitted.of(_matrix(column.drop_null())) if present.any() else np.empty(0)
        ends = np.cumsum(np.concatenate(([0], present))) * len(fitted.projection)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.ravel()), mask=pa.array(~present))

    return vectors.withColumn("whitened", project("vector"))


def identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """Largest difference between the covariance of the whitened fit vectors and the identity."""
    whitened = whiten(vectors.select("vector").distinct(), fitted).select(F.col("whitened").alias("vector"))
    _, _, covariance = moments(whitened)
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0.0))


def _squared_deviation(fitted: Whitening):
    """Exact squared length of n x - S for whole-number vectors; null where it doesn't fit a long."""

    @F.pandas_udf("long")
    def deviation(column: pd.Series) -> pd.Series:
        total = fitted.total.astype(np.int64)
        rows = np.stack(column.to_numpy()) if len(column) else np.empty((0, len(total)), np.int64)
        largest = fitted.count * int(np.abs(rows).max(initial=0)) + int(np.abs(total).max(initial=0))
        exact = np.int64 if largest**2 * len(total) < 2**63 else object
        found = ((rows.astype(exact) * fitted.count - total.astype(exact)) ** 2).sum(axis=1)
        return pd.Series([int(x) if x < 2**63 else None for x in found], dtype="Int64")

    return deviation("vector")


def embedding_whitening(spark: SparkSession, source_dir: str, components: int = 4, steps: int = 256) -> DataFrame:
    """The widest components of all embeddings, taken in whole steps of 1/256."""
    rows = usable(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * steps).cast("long"))
    rows = settled(rows.select("vec_id", whole.alias("vector")), "whole-embeddings")
    different = settled(rows.select("vector").distinct(), "different-embeddings")
    fitted = fit_whitening(different, components)
    found = whiten(rows.withColumn("deviation", _squared_deviation(fitted)), fitted)
    explained = F.array(*[F.lit(float(x)) for x in fitted.explained]).cast("array<double>")
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fitted.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        explained[F.col("place")].alias("explained"),
        F.lit(identity_error(different, fitted)).alias("identity_error"),
    )
