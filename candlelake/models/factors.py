"""Common factors of symbol returns, by principal component analysis of their covariance.

The leading eigenvectors are found by a restarted block Krylov method, which needs only the product
of the covariance C with a basis V. For the symbols-by-buckets return matrix X, that product is
X(X^T V) minus a mean correction. C is never materialized, so each iteration is linear in the number
of returns. Returns and vectors stay on the executors, partitioned by symbol and week; each
iteration collects only the vectors' fixed-size Gram matrix to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, count, explode, lit, pmod, when

from candlelake.operators.series import BLOCK
from candlelake.operators.tiles import TILE_SYMBOLS, dense_returns, weekly_returns
from candlelake.schema import DOUBLE, INT, STRING, build_schema
from candlelake.session import materialize
from candlelake.sources.datasets import create_literal_df

LOADING_SCHEMA = build_schema(
    symbol=STRING, factor_no=INT, explained_share=DOUBLE, loading=DOUBLE
)

# Each iteration retains the leading Ritz vectors and adds the residuals of the top NEW_VECTORS.
KEPT_VECTORS, NEW_VECTORS = 48, 16
TOLERANCE = 1e-4
MAX_PASSES = 200

# Relative to the largest value, anything below this is floating-point noise.
_EPSILON = 1e-10

_BLOCK_SCHEMA = f"tile int, {BLOCK} long, traded array<string>, returns binary"
_VECTOR_SCHEMA = (
    "tile int, symbols array<string>, vectors binary, products array<double>"
)


def compute_return_factors(
    archive: DataFrame, max_factors: int = 3, tile_symbols: int = TILE_SYMBOLS
) -> DataFrame:
    """Compute each symbol's loadings on the leading factors and their explained variance ratios.

    Missing five-minute returns are treated as zero. A factor's loadings form a unit vector with a
    non-negative sum.
    """
    if max_factors > NEW_VECTORS:
        raise ValueError(f"At most {NEW_VECTORS} factors can be extracted")
    returns = weekly_returns(archive)
    bucket_count = returns.select(BLOCK, explode("slot")).distinct().count()
    return_stats = _compute_return_stats(returns, bucket_count)
    symbol_count, trace = return_stats.agg(count("*"), F.sum("variance")).first()
    if not trace:
        return create_literal_df(archive.sparkSession, LOADING_SCHEMA)

    tile = pmod(F.hash("symbol"), lit(math.ceil(symbol_count / tile_symbols)))
    by_tile_and_week = returns.withColumn("tile", tile).groupBy("tile", BLOCK)
    blocks = materialize(by_tile_and_week.applyInPandas(_pack_block, _BLOCK_SCHEMA))
    vectors = (
        return_stats.withColumn("tile", tile)
        .groupBy("tile")
        .applyInPandas(_init_basis, _VECTOR_SCHEMA)
    )
    gram = _inner_products(vectors)
    coeffs = np.eye(len(gram), KEPT_VECTORS + NEW_VECTORS)
    for _ in range(MAX_PASSES):
        vectors = materialize(
            _multiply_by_covariance(
                blocks, vectors, coeffs, gram[-2] @ coeffs, bucket_count
            )
        )
        gram = _inner_products(vectors)
        eigenvalues, ritz_coeffs, residual_coeffs = _rayleigh_ritz(gram)
        factor_count = min(max_factors, int((eigenvalues > _EPSILON * trace).sum()))
        residual_norms = np.sqrt(
            np.abs(np.diag(residual_coeffs.T @ gram @ residual_coeffs))
        )
        if (residual_norms <= TOLERANCE * eigenvalues)[:factor_count].all():
            return _compute_loadings(
                vectors,
                ritz_coeffs[:, :factor_count],
                eigenvalues[:factor_count] / trace,
            )
        coeffs = np.hstack(
            [ritz_coeffs[:, :KEPT_VECTORS], residual_coeffs[:, :NEW_VECTORS]]
        )
    raise RuntimeError(f"The factors did not converge in {MAX_PASSES} passes")


def _compute_return_stats(returns: DataFrame, bucket_count: int) -> DataFrame:
    """Compute the ``total`` and ``variance`` of each symbol's returns."""

    def power_sum(power: int) -> Column:
        return F.sum(aggregate("log_return", lit(0.0), lambda acc, x: acc + x**power))

    centred_sum_sq = power_sum(2) - power_sum(1) ** 2 / max(bucket_count, 1)
    variance = when(
        centred_sum_sq > 1e-14 * power_sum(2), centred_sum_sq / max(bucket_count - 1, 1)
    )
    return returns.groupBy("symbol").agg(
        power_sum(1).alias("total"), variance.alias("variance")
    )


def _pack_block(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    symbols, returns, _ = dense_returns(rows)
    return pd.DataFrame([(*key, symbols, returns.tobytes())])


def _pack_vector_row(
    tile: int, symbols: list[str], *columns: np.ndarray
) -> pd.DataFrame:
    """Pack a tile's slice of [V, CV, return totals, ones] and its Gram matrix into one row."""
    matrix = np.column_stack([*columns, np.ones(len(symbols))])
    return pd.DataFrame(
        [(tile, symbols, matrix.tobytes(), (matrix.T @ matrix).ravel())]
    )


def _init_basis(key: tuple, totals: pd.DataFrame) -> pd.DataFrame:
    sorted_totals = totals.sort_values("symbol")
    basis = np.random.default_rng(key).standard_normal(
        (len(sorted_totals), KEPT_VECTORS + NEW_VECTORS)
    )
    return _pack_vector_row(
        key[0], list(sorted_totals["symbol"]), basis, 0 * basis, sorted_totals["total"]
    )


def _inner_products(vectors: DataFrame) -> np.ndarray:
    flat_gram = (
        vectors.agg(Summarizer.sum(array_to_vector("products"))).first()[0].toArray()
    )
    return flat_gram.reshape(math.isqrt(len(flat_gram)), -1)


def _multiply_by_covariance(
    blocks: DataFrame,
    vectors: DataFrame,
    coeffs: np.ndarray,
    basis_totals: np.ndarray,
    bucket_count: int,
) -> DataFrame:
    """Compute the next basis V = ``vectors @ coeffs`` and its product CV, packed by tile.

    ``basis_totals`` holds the column sums of X^T V.
    """

    def iter_operands(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for block in (block for batch in batches for block in batch.itertuples()):
            matrix = np.frombuffer(block.vectors).reshape(-1, len(coeffs))
            returns = np.frombuffer(block.returns).reshape(len(block.traded), -1)
            yield block, matrix, np.searchsorted(block.symbols, block.traded), returns

    def score_week(
        key: tuple, batches: Iterator[pd.DataFrame]
    ) -> Iterator[pd.DataFrame]:
        scores = sum(
            x.T @ (matrix[indices] @ coeffs)
            for _, matrix, indices, x in iter_operands(batches)
        )
        yield pd.DataFrame([(*key, scores.tobytes())])

    def project_tile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cov_product = None
        for block, matrix, indices, x in iter_operands(batches):
            if cov_product is None:
                cov_product = -np.outer(matrix[:, -2], basis_totals) / bucket_count
            cov_product[indices] += x @ np.frombuffer(block.scores).reshape(
                x.shape[1], -1
            )
        cov_product /= max(bucket_count - 1, 1)
        yield _pack_vector_row(
            block.tile, block.symbols, matrix @ coeffs, cov_product, matrix[:, -2]
        )

    joined = blocks.join(vectors.drop("products"), "tile")
    weekly_scores = joined.groupBy(BLOCK).applyInPandas(
        score_week, f"{BLOCK} long, scores binary"
    )
    return (
        joined.join(weekly_scores, BLOCK)
        .groupBy("tile")
        .applyInPandas(project_tile, _VECTOR_SCHEMA)
    )


def _rayleigh_ritz(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run the Rayleigh-Ritz step on the Gram matrix of the columns from ``_pack_vector_row``.

    Returns estimated eigenvalues in descending order, and the coefficients that combine those
    columns into the estimated eigenvectors and their residuals.
    """
    basis_size = len(gram) // 2 - 1
    basis_gram = gram[:basis_size, :basis_size]
    projected_cov = gram[:basis_size, basis_size:-2]
    norms = np.sqrt(np.where(np.diag(basis_gram) > 0, np.diag(basis_gram), np.inf))
    gram_eigenvalues, gram_eigenvectors = np.linalg.eigh(
        basis_gram / np.outer(norms, norms)
    )
    is_independent = gram_eigenvalues > _EPSILON * gram_eigenvalues.max()
    orthonormal = (
        gram_eigenvectors[:, is_independent]
        / np.sqrt(gram_eigenvalues[is_independent])
        / norms[:, None]
    )

    eigenvalues, rotation = np.linalg.eigh(
        orthonormal.T @ (projected_cov + projected_cov.T) @ orthonormal / 2
    )
    eigenvalues = eigenvalues[::-1]
    coeffs = (orthonormal @ rotation)[:, ::-1]
    coeffs = coeffs * np.where(gram[-1, :basis_size] @ coeffs < 0, -1, 1)
    padding = np.zeros((2, len(eigenvalues)))
    return (
        eigenvalues,
        np.vstack([coeffs, 0 * coeffs, padding]),
        np.vstack([-coeffs * eigenvalues, coeffs, padding]),
    )


def _compute_loadings(
    vectors: DataFrame, coeffs: np.ndarray, variance_ratios: np.ndarray
) -> DataFrame:
    def unpack_loadings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for tile in (tile for batch in batches for tile in batch.itertuples()):
            loadings = np.frombuffer(tile.vectors).reshape(-1, len(coeffs)) @ coeffs
            for index, variance_ratio in enumerate(variance_ratios):
                columns = (tile.symbols, index + 1, variance_ratio, loadings[:, index])
                yield pd.DataFrame(dict(zip(LOADING_SCHEMA.names, columns)))

    return vectors.select("symbols", "vectors").mapInPandas(
        unpack_loadings, LOADING_SCHEMA
    )
