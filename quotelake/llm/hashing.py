"""64-bit word and n-gram hashing, sliding-window minima, and fixed-size Bloom filters."""

from collections.abc import Sequence

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, getbit, lit, pmod, shiftright

from quotelake.workspace import materialize_as_parquet

# Odd multipliers with well-mixed bits, from the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_HALF_BITS = np.uint64(32)
_LOW_HALF_MASK = np.uint64(0xFFFFFFFF)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    values = (values ^ (values >> _HALF_BITS)) * _MIX_MULTIPLIER
    return (values ^ (values >> _HALF_BITS)) * _GOLDEN_GAMMA


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    """Return the 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def ngram_hashes(hashes: np.ndarray, length: int, stride: int = 1) -> np.ndarray:
    """Hash every n-gram of `length` values spaced `stride` apart in `hashes`."""
    num_ngrams = max(len(hashes) - (length - 1) * stride, 0)
    ngrams = mix64(hashes[:num_ngrams])
    for offset in range(stride, length * stride, stride):
        ngrams = mix64(ngrams + hashes[offset : offset + num_ngrams])
    return ngrams


def window_minima(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window, by upper 32 bits; ties go to the first."""
    keys = (hashes & ~_LOW_HALF_MASK) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        keys = np.minimum(keys[:-step], keys[step:])
        covered += step
    return (keys & _LOW_HALF_MASK).view(np.int64)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


class BloomFilter:
    """A broadcast Bloom filter of `2 ** size_bits` bits, built from a column of any number of hashes.

    False positives are possible, but false negatives are not.
    """

    def __init__(self, hashes: DataFrame, size_bits: int):
        bitmap = _build_bitmap(hashes, size_bits).toArrow()
        words = np.zeros(1 << (size_bits - 6), np.int64)
        words[bitmap["word"].to_numpy()] = bitmap["bits"].to_numpy()
        self._words = hashes.sparkSession.sparkContext.broadcast(words)

    def admits(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that the filter might contain."""
        words = self._words.value
        bit_indices = hashes.view(np.int64)
        return (
            words.take((bit_indices >> 6) & (len(words) - 1)) >> (bit_indices & 63) & 1
        ).astype(bool)


def split_by_bloom_filter(
    df: DataFrame, row_hash: Column, hashes: DataFrame, size_bits: int
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that would pass a `BloomFilter` of `hashes` and the rest, without a shuffle or Python UDF."""
    bitmap = broadcast(materialize_as_parquet(_build_bitmap(hashes, size_bits)))
    bit_index = _bit_index(row_hash, size_bits)
    is_set = (bitmap["word"] == shiftright(bit_index, 6)) & (
        getbit(bitmap["bits"], bit_index % 64) == 1
    )
    return df.join(bitmap, is_set, "semi"), df.join(bitmap, is_set, "anti")


def _bit_index(value: Column, size_bits: int) -> Column:
    return pmod(value, lit(1 << size_bits)).cast("int")


def _build_bitmap(hashes: DataFrame, size_bits: int) -> DataFrame:
    """Build a sparse bitmap with the `bits` of each nonzero 64-bit `word`; at most `2 ** size_bits / 64` rows."""
    bit_indices = hashes.select(_bit_index(hashes[0], size_bits).alias("slot"))
    bit_masks = bit_indices.selectExpr(
        "slot div 64 as word", "shiftleft(1L, slot % 64) as bit"
    )
    return bit_masks.groupBy("word").agg(bit_or("bit").alias("bits"))
