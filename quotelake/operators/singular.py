"""Leading right singular vectors of a tall matrix of any width, computed by block Davidson iteration.

These are eigenvectors of the Gram matrix, which is never materialized. Each pass over the rows multiplies
it by a small block of search directions, and the residuals of the best estimates form the next block.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators.vectors import to_matrix

_BLOCK_SIZE = 32
_MAX_BASIS_BLOCKS = 6
_TOLERANCE = 1e-12
_MAX_ITERATIONS = 500


def leading_singular_vectors(df: DataFrame, n_features: int, k: int) -> np.ndarray:
    """Return up to `k` right singular vectors as rows, in descending order of singular value.

    `df` must have a `vector` column of arrays of length `n_features`.
    """
    if not n_features:
        return np.zeros((0, 0))
    block_size = min(n_features, max(_BLOCK_SIZE, 2 * k))
    basis = gram_basis = np.zeros((n_features, 0))
    residuals = np.random.default_rng(0).normal(size=(n_features, block_size))
    for _ in range(_MAX_ITERATIONS):
        directions = np.linalg.qr(np.hstack([basis, residuals])).Q[:, basis.shape[1] :]
        basis = np.hstack([basis, directions])
        gram_basis = np.hstack([gram_basis, _multiply_by_gram(df, directions)])
        eigvals, eigvecs = np.linalg.eigh(basis.T @ gram_basis)
        top_idx = np.argsort(-eigvals)[: _MAX_BASIS_BLOCKS * block_size]
        eigvals = eigvals[top_idx]
        basis = basis @ eigvecs[:, top_idx]
        gram_basis = gram_basis @ eigvecs[:, top_idx]
        residuals = (gram_basis - basis * eigvals)[:, :block_size]
        if (
            basis.shape[1] == n_features
            or np.linalg.norm(residuals[:, :k]) <= _TOLERANCE * eigvals[0]
        ):
            return basis[:, :k].T
    raise ArithmeticError(
        f"the singular vectors have not settled after {_MAX_ITERATIONS} passes"
    )


def _multiply_by_gram(df: DataFrame, directions: np.ndarray) -> np.ndarray:
    def compute_partial_product(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros(directions.shape)
        for matrix in (to_matrix(batch["vector"]) for batch in batches if len(batch)):
            product += matrix.T @ (matrix @ directions)
        yield pa.record_batch(
            {"entry": np.arange(product.size), "value": product.ravel()}
        )

    partial_products = df.select("vector").mapInArrow(
        compute_partial_product, "entry bigint, value double"
    )
    entries = (
        partial_products.groupBy("entry")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("entry")
    )
    return entries["value"].to_numpy().reshape(directions.shape)
