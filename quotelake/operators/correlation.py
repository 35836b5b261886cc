"""Pearson correlations among a bounded set of coins, computed tile by tile.

Coins are hash-partitioned into blocks, and each pair of blocks forms one dense tile of the matrix.
A tile holds two blocks of hourly series, so its size depends on the time range rather than the data
volume, and no per-pair, per-hour rows are materialized.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    unix_seconds,
    xxhash64,
)

from quotelake.operators.tuning import repartition_by_cores

COINS_PER_BLOCK = 100
_CORRELATION_SCHEMA = "coin_a string, coin_b string, n_hours bigint, correlation double"


def correlation_matrix(
    returns: DataFrame,
    n_coins: int,
    min_hours: int,
    coins_per_block: int = COINS_PER_BLOCK,
) -> DataFrame:
    """Correlate the hourly returns of at most `n_coins` coins, using each pair's overlapping hours.

    Pairs are omitted if they overlap for fewer than `min_hours` or either coin's returns are constant.
    """
    n_blocks = max(1, math.ceil(n_coins / coins_per_block))
    replicated = returns.select(
        "coin",
        unix_seconds("hour_start").alias("hour"),
        "log_return",
        pmod(xxhash64("coin"), lit(n_blocks)).alias("block"),
        explode(sequence(lit(0), lit(n_blocks - 1))).alias("other"),
    )
    tiles = replicated.withColumns(
        {"row": least("block", "other"), "column": greatest("block", "other")}
    )

    def correlate(tile: pd.DataFrame) -> pd.DataFrame:
        return _correlate_tile(tile, min_hours)

    return (
        repartition_by_cores(tiles, "row", "column")
        .groupBy("row", "column")
        .applyInPandas(correlate, _CORRELATION_SCHEMA)
    )


def _correlate_tile(tile: pd.DataFrame, min_hours: int) -> pd.DataFrame:
    """Correlate the coins in the tile's row block with those in its column block, once per pair."""
    pivoted = tile.pivot(
        index=["coin", "block"], columns="hour", values="log_return"
    ).sort_index()
    series = pivoted.to_numpy()
    coins, blocks = (
        pivoted.index.get_level_values(level).to_numpy() for level in ("coin", "block")
    )
    n_hours = np.zeros((len(coins), len(coins)), dtype=np.int64)
    correlation = np.zeros(n_hours.shape)
    is_candidate = blocks == tile["column"].iloc[0]
    for coin_index in np.flatnonzero(blocks == tile["row"].iloc[0]):
        is_candidate[coin_index] = False
        has_return = ~np.isnan(series[coin_index])
        is_valid, counts, values = _pairwise_correlations(
            series[coin_index, has_return],
            series[np.ix_(is_candidate, has_return)],
            min_hours,
        )
        other_indices = np.flatnonzero(is_candidate)[is_valid]
        pairs = np.minimum(coin_index, other_indices), np.maximum(
            coin_index, other_indices
        )
        n_hours[pairs], correlation[pairs] = counts, values
    a, b = np.nonzero(n_hours)
    return pd.DataFrame(
        {
            "coin_a": coins[a],
            "coin_b": coins[b],
            "n_hours": n_hours[a, b],
            "correlation": correlation[a, b],
        }
    )


def _pairwise_correlations(
    series: np.ndarray, others: np.ndarray, min_hours: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Correlate a NaN-free `series` with each row of `others`, centring each pair over its overlapping hours."""
    overlap = ~np.isnan(others)
    pairs = np.stack([np.broadcast_to(series, others.shape), others])
    has_variance = pairs.max(axis=2, where=overlap, initial=-np.inf) > pairs.min(
        axis=2, where=overlap, initial=np.inf
    )
    is_valid = (overlap.sum(axis=1) >= min_hours) & has_variance.all(axis=0)
    pairs = pairs[:, is_valid]
    overlap = overlap[is_valid]
    x, y = np.where(
        overlap, pairs - pairs.mean(axis=2, where=overlap, keepdims=True), 0.0
    )
    correlation = (x * y).sum(axis=1) / np.sqrt(
        (x * x).sum(axis=1) * (y * y).sum(axis=1)
    )
    return is_valid, overlap.sum(axis=1), np.clip(correlation, -1.0, 1.0)
