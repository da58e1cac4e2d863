"""Statistical return factors from a truncated SVD of the symbol-by-date daily return matrix.

The matrix stays distributed on the executors, one row per symbol. Only basis vectors over the
dates are broadcast and collected, and their length is bounded by the number of trading days.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.operators.closes import return_matrix

# Number of vectors added to the Krylov basis in each iteration.
_BLOCK_SIZE = 64
_TOLERANCE = 1e-4

# Eigenvalues below this fraction of the largest are floating-point noise beyond the matrix's rank.
_NOISE_FLOOR = 1e-12


class Factors(NamedTuple):
    """Fitted factors: unit column `vectors` indexed by epoch `days`.

    `strengths` holds the corresponding squared singular values.
    """

    days: np.ndarray
    vectors: np.ndarray
    strengths: np.ndarray


def fit(series: DataFrame, n_factors: int = 3, max_iter: int = 40) -> Factors:
    """Fit the factors to materialized `return_series` output using block Krylov iteration.

    Raises `ArithmeticError` if the factors do not converge within `max_iter` iterations.
    """
    days = np.sort(
        series.selectExpr("explode(days) as day").distinct().toArrow()["day"].to_numpy()
    )
    if len(days) < n_factors:
        return Factors(days, np.zeros((len(days), n_factors)), np.zeros(n_factors))

    basis = gram_basis = np.empty((len(days), 0))
    block = np.random.default_rng(0).normal(size=(len(days), _BLOCK_SIZE))
    for _ in range(max_iter):
        new_basis = np.linalg.qr(np.hstack([basis, block]))[0][:, basis.shape[1] :]
        block = _multiply_by_gram_matrix(series, days, new_basis)
        basis = np.hstack([basis, new_basis])
        gram_basis = np.hstack([gram_basis, block])
        eigvals, eigvecs = np.linalg.eigh(basis.T @ gram_basis)
        eigvals = eigvals[::-1][:n_factors]
        eigvecs = eigvecs[:, ::-1][:, :n_factors]
        vectors = basis @ eigvecs
        noise_floor = _NOISE_FLOOR * max(eigvals[0], 1e-12)
        residual_norms = np.linalg.norm(
            gram_basis @ eigvecs - vectors * eigvals, axis=0
        )
        if np.all(residual_norms <= _TOLERANCE * eigvals + noise_floor):
            break
    else:
        raise ArithmeticError(f"the factors did not converge in {max_iter} passes")

    # Signs are arbitrary; make each factor's largest-magnitude entry positive for reproducibility.
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(n_factors)])
    return Factors(days, vectors * signs, np.where(eigvals > noise_floor, eigvals, 0.0))


def compute_loadings(series: DataFrame, factors: Factors) -> DataFrame:
    """Compute each symbol's loadings by projecting its centered returns onto the factors."""
    days = factors.days
    vectors = factors.vectors * (factors.strengths > 0)
    loading_cols = [f"loading_{i}" for i in range(1, vectors.shape[1] + 1)]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_returns = pc.list_value_length(batch["days"]).cast(pa.int64())
            columns = [
                batch["symbol"],
                n_returns,
                *(_centered_returns(batch, days) @ vectors).T,
            ]
            yield pa.record_batch(columns, names=["symbol", "n_returns", *loading_cols])

    loading_schema = ", ".join(f"{name} double" for name in loading_cols)
    return series.mapInArrow(
        project, f"symbol string, n_returns bigint, {loading_schema}"
    )


def factor_series(spark: SparkSession, factors: Factors) -> DataFrame:
    """Return the factors as a DataFrame with one row per `trade_date`."""
    dates = pa.array(factors.days, pa.int32()).cast(pa.date32())
    factor_cols = {
        f"factor_{i}": vector for i, vector in enumerate(factors.vectors.T, 1)
    }
    return spark.createDataFrame(pa.table({"trade_date": dates, **factor_cols}))


def _centered_returns(batch: pa.RecordBatch, days: np.ndarray) -> np.ndarray:
    returns = return_matrix(batch, days)
    return np.nan_to_num(returns - np.nanmean(returns, axis=1, keepdims=True))


def _multiply_by_gram_matrix(
    series: DataFrame, days: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute X'X @ `basis` for the centered returns X, pre-aggregating within each partition."""
    broadcast_basis = series.sparkSession.sparkContext.broadcast(basis)

    def partial_product(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrices = (_centered_returns(batch, days) for batch in batches)
        product = sum(
            matrix.T @ (matrix @ broadcast_basis.value) for matrix in matrices
        )
        if isinstance(product, np.ndarray):
            yield pa.record_batch({"day": days, "part": list(product)})

    vector_sum = vector_to_array(Summarizer.sum(array_to_vector(F.col("part")))).alias(
        "total"
    )
    partials = series.mapInArrow(partial_product, "day int, part array<double>")
    totals = partials.groupBy("day").agg(vector_sum).toArrow().sort_by("day")
    broadcast_basis.unpersist()
    return pc.list_flatten(totals["total"]).to_numpy().reshape(basis.shape)
