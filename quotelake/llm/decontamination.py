"""Detect benchmark contamination in training documents using winnowing.

Based on Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting"
(2003). In each window of words, the k-gram with the minimum hash is the fingerprint. A document and
a benchmark item that share a window also share its fingerprint, so the fingerprint join has no false
negatives. Each candidate is then extended word by word in both directions to rule out false positives.

A fixed-size Bloom filter prunes most of the corpus before the join. The benchmark can be any size: if it
is too large to broadcast, a salted join spreads frequently quoted passages across all tasks.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    sha2,
    size,
    sort_array,
    zip_with,
)

from quotelake.llm.frames import (
    join_results,
    document_key,
    filter_by_computed_columns,
    map_partitions,
    read_documents,
    scan_table,
    text_bytes,
    with_computed_columns,
)
from quotelake.llm.hashing import (
    BloomFilter,
    ngram_hashes,
    run_starts,
    window_minima,
    word_hashes,
)
from quotelake.llm.spans import total_span_length, merge_spans, spans_or_empty
from quotelake.operators.lookup import Lookup
from quotelake.workspace import materialize_as_parquet

WINDOW_WORDS = 10
_SIEVE_BITS = 27
_KGRAM_SCHEMA = "span int, fingerprint bigint, gram binary"
_BENCHMARK_SEED_SCHEMA = f"item_id string, needed int, {_KGRAM_SCHEMA}, item_before array<binary>, item_after array<binary>"
_TRAINING_SEED_SCHEMA = (
    "document struct<id: bigint, text_hash: bigint>, position bigint, length int, "
    f"{_KGRAM_SCHEMA}, before array<binary>, after array<binary>"
)
# Lowercase ASCII letters, keep digits and non-ASCII bytes, and map everything else to a space.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Add `leaks`, the word spans in each document that match a `benchmark` window, and the matching `item_ids`.

    Words are runs of ASCII letters, digits and non-ASCII characters; matching is case-insensitive for
    A-Z. A window is `window` consecutive words of an item (`item_id`, `text`), or the whole item if it is
    shorter. Null text and text without words never match. Each document is evaluated independently, regardless
    of its id. Rows sharing an `item_id` count as one item. An item with a null id contributes to `leaks` but
    not to `item_ids`. Existing columns with either name are overwritten.
    """
    leaks = merge_spans(
        _find_matching_spans(docs, benchmark, window),
        collect_set("item_id").alias("item_ids"),
    )
    leaks_by_document = leaks.groupBy("document").agg(
        sort_array(collect_list("span")).alias("leaks"),
        sort_array(array_distinct(flatten(collect_list("item_ids")))).alias("item_ids"),
    )
    item_ids = coalesce("item_ids", array().cast("array<string>"))
    return join_results(docs, document_key(), leaks_by_document).withColumns(
        {"leaks": spans_or_empty("leaks"), "item_ids": item_ids}
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents that match any `benchmark` window, leaving the columns unchanged."""

    def with_match_count(rows: DataFrame) -> DataFrame:
        return join_results(
            rows,
            document_key(),
            _find_matching_spans(rows, benchmark, window).groupBy("document").count(),
            sparse=True,
        )

    return filter_by_computed_columns(docs, with_match_count, "count is null")


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document match a ten-word benchmark window, and which items they match."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    # Count words first so the text column can be pruned before the leaks are joined back.
    docs_with_counts = with_computed_columns(
        docs, lambda text: (len(_words(text)),), "n_words bigint", text_bytes()
    )
    return find_contamination(
        docs_with_counts, scan_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        total_span_length(col("leaks")).alias("n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("leaks") > 0).alias("contaminated"),
    )


def _find_matching_spans(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> DataFrame:
    """Return the word spans (`start`..`end`) in each `document` that match windows of `item_id`. Spans may overlap."""
    items = benchmark.select(col("item_id").cast("string"), text_bytes())
    benchmark_seeds = Lookup.of(
        map_partitions(
            items, partial(_generate_benchmark_seeds, window), _BENCHMARK_SEED_SCHEMA
        ),
        "span",
        "fingerprint",
        "gram",
    )
    spans = [
        row.span for row in benchmark_seeds.table.select("span").distinct().collect()
    ]
    bloom_filter = BloomFilter(benchmark_seeds.table.select("fingerprint"), _SIEVE_BITS)
    texts = docs.select(document_key().alias("document"), text_bytes())
    training_seeds = map_partitions(
        texts,
        partial(_generate_training_seeds, window, spans, bloom_filter),
        _TRAINING_SEED_SCHEMA,
    )
    # A salted join reads its input twice and can't spread identical rows, so deduplicate and materialize first.
    return _extend_seed_matches(
        benchmark_seeds.join(
            training_seeds
            if benchmark_seeds.is_small
            else materialize_as_parquet(training_seeds.distinct())
        )
    )


def _words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _winnow(hashes: np.ndarray, span: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the k-gram length, and the positions and hashes of the fingerprints for windows of `span` words."""
    length = span - span // 3
    kgram_hashes = ngram_hashes(hashes, length)
    min_positions = window_minima(kgram_hashes, span - length + 1)
    positions = min_positions[run_starts(min_positions)]
    return length, positions, kgram_hashes[positions].view(np.int64)


def _get_kgram_context(
    words: list[bytes], position: int, length: int, window: int
) -> tuple:
    """Return a k-gram and the words before and after it that can share its window, nearest first."""
    before = words[max(position + length - window, 0) : position]
    return (
        b" ".join(words[position : position + length]),
        before[::-1],
        words[position + length : position + window],
    )


def _generate_benchmark_seeds(window: int, rows: Iterator[tuple]) -> Iterator[tuple]:
    for item_id, text in rows:
        if words := _words(text):
            # Round the span of short items down to a power of two to limit the number of passes per document.
            span = (
                window if len(words) >= window else 1 << (len(words).bit_length() - 1)
            )
            length, positions, fingerprints = _winnow(word_hashes(words), span)
            for position, fingerprint in zip(positions.tolist(), fingerprints.tolist()):
                context = _get_kgram_context(words, position, length, window)
                yield item_id, min(len(words), window), span, fingerprint, *context


def _generate_training_seeds(
    window: int, spans: Sequence[int], sieve: BloomFilter, rows: Iterator[tuple]
) -> Iterator[tuple]:
    for document, text in rows:
        words = _words(text)
        hashes = word_hashes(words)
        for span in spans:
            length, positions, fingerprints = _winnow(hashes, span)
            is_candidate = sieve.admits(fingerprints)
            for position, fingerprint in zip(
                positions[is_candidate].tolist(), fingerprints[is_candidate].tolist()
            ):
                yield document, position, length, span, fingerprint, *_get_kgram_context(
                    words, position, length, window
                )


def _extend_seed_matches(seed_matches: DataFrame) -> DataFrame:
    """Extend fingerprint matches in both directions and keep those that cover a full window."""
    start = col("position") - _common_prefix_length("before", "item_before")
    end = col("position") + col("length") + _common_prefix_length("after", "item_after")
    extended_matches = seed_matches.select(
        "document", "item_id", "needed", start.alias("start"), end.alias("end")
    )
    return extended_matches.filter(col("end") - col("start") >= col("needed")).drop(
        "needed"
    )


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    """Return the length of the common prefix of two word arrays."""
    is_equal = zip_with(left_col, right_col, lambda x, y: x.eqNullSafe(y))
    return array_position(array_append(is_equal, False), False) - 1
