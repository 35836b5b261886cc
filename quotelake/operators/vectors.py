"""Daily return vectors per coin, and conversions between Arrow list arrays and NumPy matrices."""

from collections.abc import Iterable, Iterator
from datetime import date
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, exists, explode, size, struct

from quotelake.operators.series import daily_returns
from quotelake.workspace import materialize

_MAX_VALUES_PER_BATCH = 1 << 20


class ReturnProfiles(NamedTuple):
    """A DataFrame of `coin` and `vector`, and the date corresponding to each vector index."""

    vectors: DataFrame
    days: list[date]


def build_return_profiles(quotes: DataFrame, min_returns: int = 10) -> ReturnProfiles:
    """Build a vector per coin with at least `min_returns` daily returns, not all zero. Missing days are zero-filled."""
    coins = (
        daily_returns(quotes)
        .groupBy("coin")
        .agg(collect_list(struct("quote_day", "log_return")).alias("returns"))
    )
    coins = materialize(
        coins.filter(
            (size("returns") >= min_returns)
            & exists("returns.log_return", lambda r: r != 0)
        )
    )
    days = sorted(
        day
        for (day,) in coins.select(explode("returns.quote_day")).distinct().collect()
    )
    date_index = np.array(days, dtype="datetime64[D]")
    coins_per_batch = 1 + _MAX_VALUES_PER_BATCH // (len(days) + 1)

    def densify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), coins_per_batch):
                symbols, return_days, returns = batch.slice(
                    start, coins_per_batch
                ).columns
                matrix = np.zeros((len(symbols), len(date_index)))
                column_indices = np.searchsorted(
                    date_index, return_days.flatten().to_numpy(zero_copy_only=False)
                )
                matrix[return_days.value_parent_indices(), column_indices] = (
                    returns.flatten()
                )
                yield pa.record_batch({"coin": symbols, "vector": from_matrix(matrix)})

    sparse_returns = coins.select("coin", "returns.quote_day", "returns.log_return")
    return ReturnProfiles(
        sparse_returns.mapInArrow(densify, "coin string, vector array<double>"), days
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """View a non-empty Arrow column of equal-length lists as a NumPy matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a NumPy matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
