"""Suffix sampling and range partitioning for a sparse suffix array.

A **window** is any `min_length` consecutive bytes of a text. Its **anchor** (minimizer) is the short
substring with the smallest hash. The anchor depends only on the window's content, so identical windows
have the same anchor at the same offset, and adjacent windows usually share one. Only suffixes that
start at an anchor are sorted, about one in 85, and no repeated window is missed.
"""

import math
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode, xxhash64

from quotelake.llm.frames import (
    corpus_bytes,
    map_partitions,
    compute_task_count,
    text_bytes,
)
from quotelake.llm.hashing import BloomFilter, ngram_hashes, run_starts, window_minima
from quotelake.workspace import materialize_as_parquet

_WORD_BYTES = 8
_ANCHOR_WORDS = 4
_WINDOWS_PER_BATCH = 1 << 15
_TEXT_BYTES_PER_BUCKET = 12 << 20
_MAX_RANGES = 20_000
_SAMPLES_PER_RANGE = 50
_MIN_SAMPLE_BYTES = 1 << 20
_MIN_SAMPLE_FRACTION = 0.002
_HOT_SUBSTRING_THRESHOLD = 500
_MIN_HOT_SAMPLE_COUNT = 4
_MAX_HOT_SUBSTRINGS = 200_000
_SIEVE_BITS = 21


@dataclass(frozen=True)
class SuffixLayout:
    """Settings for sampling and bucketing suffixes. Only `min_length` affects which repeats are found.

    `crowded` is a Bloom filter of hot substrings, those shared by many texts. To limit skew, they become
    anchors only when a window has no alternative, so the text around a common passage isn't all sent to one bucket.
    Buckets are the ranges between `splitters`, each hash-partitioned into `parts` for a very large corpus.
    """

    min_length: int
    crowded: BloomFilter | None = None
    splitters: tuple[bytes, ...] = ()
    parts: int = 1

    def __post_init__(self):
        if self.min_length < _WORD_BYTES:
            raise ValueError(f"min_length must be at least {_WORD_BYTES}")

    @property
    def anchor_length(self) -> int:
        """The length of an anchor in bytes."""
        return _WORD_BYTES * min(
            _ANCHOR_WORDS, max(1, self.min_length // (2 * _WORD_BYTES))
        )

    @property
    def bucket_count(self) -> int:
        """The total number of buckets."""
        return (len(self.splitters) + 1) * self.parts

    def bucket(self, anchor: bytes) -> int:
        """Return the bucket ID for suffixes that start with `anchor`."""
        return (
            bisect_right(self.splitters, anchor) * self.parts
            + zlib.crc32(anchor) % self.parts
        )

    def suffixes(self, text: bytes) -> Iterator[tuple[bytes, bytes, int]]:
        """Yield the suffix, left context and byte offset of each anchor.

        The suffix and context are truncated to the windows that selected the anchor.
        """
        window_length = self.min_length
        for offset in range(0, len(text) - window_length + 1, _WINDOWS_PER_BATCH):
            chunk = text[offset : offset + _WINDOWS_PER_BATCH + window_length - 1]
            ranks = self.hashes(chunk)
            if self.crowded is not None:
                ranks = (ranks >> np.uint64(1)) | (
                    self.crowded.admits(ranks).astype(np.uint64) << np.uint64(63)
                )
            anchor_positions = window_minima(
                ranks, window_length - self.anchor_length + 1
            )
            starts = run_starts(anchor_positions).tolist()
            for position, start, next_start in zip(
                anchor_positions[starts].tolist(),
                starts,
                [*starts[1:], len(anchor_positions)],
            ):
                yield chunk[position : next_start - 1 + window_length], chunk[
                    start:position
                ], offset + position

    def hashes(self, text: bytes) -> np.ndarray:
        """Hash every substring of `anchor_length` bytes."""
        words = np.ndarray(
            max(len(text) - _WORD_BYTES + 1, 0), "<u8", text, strides=1
        ).copy()
        return ngram_hashes(words, self.anchor_length // _WORD_BYTES, _WORD_BYTES)


def plan_layout(docs: DataFrame, min_length: int) -> SuffixLayout:
    """Sample the texts to find hot substrings and range boundaries that balance the buckets."""
    layout = SuffixLayout(min_length)
    total_bytes = corpus_bytes(docs)
    fraction = min(
        1.0, max(_MIN_SAMPLE_FRACTION, _MIN_SAMPLE_BYTES / max(total_bytes, 1))
    )
    sample = materialize_as_parquet(
        docs.select(text_bytes().alias("text")).sample(fraction, seed=0).distinct()
    )
    layout = replace(
        layout,
        crowded=_build_hot_substring_filter(
            sample,
            layout,
            max(_MIN_HOT_SAMPLE_COUNT, _HOT_SUBSTRING_THRESHOLD * fraction),
        ),
    )
    num_buckets = compute_task_count(
        docs.sparkSession, total_bytes, _TEXT_BYTES_PER_BUCKET
    )
    num_ranges = min(num_buckets, _MAX_RANGES)
    return replace(
        layout,
        splitters=_compute_range_boundaries(sample, layout, num_ranges),
        parts=math.ceil(num_buckets / num_ranges),
    )


def _build_hot_substring_filter(
    sample: DataFrame, layout: SuffixLayout, min_count: float
) -> BloomFilter:
    def emit_distinct_hashes(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (text,) in rows:
            for offset in range(0, len(text), _WINDOWS_PER_BATCH):
                hashes = np.sort(
                    layout.hashes(text[offset : offset + _WINDOWS_PER_BATCH]).view(
                        np.int64
                    )
                )
                yield (hashes[run_starts(hashes)],)

    hashes = map_partitions(
        sample, emit_distinct_hashes, "hashes array<bigint>"
    ).select(explode("hashes").alias("hash"))
    hot_hashes = hashes.groupBy("hash").count().filter(col("count") >= min_count)
    return BloomFilter(
        hot_hashes.orderBy(desc("count"), "hash").limit(_MAX_HOT_SUBSTRINGS),
        _SIEVE_BITS,
    )


def _compute_range_boundaries(
    sample: DataFrame, layout: SuffixLayout, num_ranges: int
) -> tuple[bytes, ...]:
    def extract_anchors(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (suffix[: layout.anchor_length],)
            for (text,) in rows
            for suffix, _, _ in layout.suffixes(text)
        )

    randomized_anchors = (
        map_partitions(sample, extract_anchors, "anchor binary")
        .distinct()
        .orderBy(xxhash64("anchor"))
    )
    sorted_anchors = sorted(
        randomized_anchors.limit(num_ranges * _SAMPLES_PER_RANGE)
        .toArrow()["anchor"]
        .to_pylist()
    )
    return (
        tuple(
            sorted_anchors[len(sorted_anchors) * i // num_ranges]
            for i in range(1, num_ranges)
        )
        if sorted_anchors
        else ()
    )
