"""Exact substring deduplication using a distributed suffix sort.

1. Each task sorts the anchored suffixes (see `suffixes`) of a few megabytes of text at a time, and
   shuffles them to their buckets as front-coded runs.
2. Each bucket merges its runs with a loser tree, which yields the suffixes in order together with
   the longest common prefix (LCP) of each adjacent pair. If there are so many buckets that runs would be
   tiny, they are first merged within ranges of buckets, and then split into narrower ranges.
3. Adjacent suffixes with the same anchor share a window wherever their matches to the right
   and to the left add up to the window length.

Matches are always decided by byte comparison; hashes are only used to select the anchors.
"""

import math
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    col,
    collect_list,
    concat_ws,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    zip_with,
)

from quotelake.llm.frames import (
    join_results,
    batch_by_size,
    document_key,
    group_sorted_rows,
    map_partitions,
    read_documents,
    text_bytes,
)
from quotelake.llm.sorted_runs import (
    CodedEntry,
    Entry,
    common_prefix_lengths,
    decode_run,
    encode_run,
    merge_runs,
)
from quotelake.llm.spans import total_span_length, merge_spans, spans_or_empty
from quotelake.llm.suffixes import SuffixLayout, plan_layout

MIN_LENGTH = 200
MAX_FAN_OUT = 4096
_RUN_SCHEMA = "task int, run binary, settled binary"
_RUN_BYTES = 32 << 20
_BYTES_PER_SUFFIX = 350
_NEIGHBOURS_PER_BATCH = 8192
# Sentinel location (document id, text hash, position) for a suffix that is kept only for others to match against.
_NO_NEIGHBOUR = (0, 0, -1)


def find_duplicate_spans(
    docs: DataFrame, min_length: int = MIN_LENGTH, fan_out: int = MAX_FAN_OUT
) -> DataFrame:
    """Add `repeats`: the maximal byte ranges of `text` covered by windows that also occur elsewhere.

    A window is `min_length` bytes of UTF-8 within one document. Its other occurrence may overlap it or
    be in any row, so every copy of a substring is flagged, as are duplicate rows, regardless of their ids.
    Shorter, empty and null texts have no duplicate spans. An existing `repeats` column is replaced. `fan_out`,
    the maximum number of runs that sorted suffixes are split into at once, doesn't affect the result.
    """
    layout = plan_layout(docs, min_length)
    texts = docs.select(
        document_key().alias("document"), text_bytes().alias("text")
    ).select("document.*", "text")
    first_width, *remaining_widths = _range_widths(layout.bucket_count, fan_out)
    # Sort the input so that a retried task emits exactly the same runs.
    runs = map_partitions(
        texts.sortWithinPartitions("id", "text_hash"),
        partial(_build_sorted_runs, layout, first_width),
        _RUN_SCHEMA,
    )
    for width in remaining_widths:
        runs = map_partitions(
            runs.repartitionById(layout.bucket_count, "task"),
            partial(_repartition_runs, layout, width),
            _RUN_SCHEMA,
        )
    by_bucket = runs.repartitionById(layout.bucket_count, "task")
    matches = map_partitions(
        by_bucket,
        partial(_find_partition_duplicates, layout),
        "id long, text_hash long, start long, end long",
    )
    spans = merge_spans(
        matches.select(struct("id", "text_hash").alias("document"), "start", "end")
    )
    spans_by_doc = spans.groupBy("document").agg(
        sort_array(collect_list("span")).alias("repeats")
    )
    return join_results(docs, document_key(), spans_by_doc).withColumn(
        "repeats", spans_or_empty("repeats")
    )


def remove_duplicate_spans(
    docs: DataFrame, min_length: int = MIN_LENGTH, fan_out: int = MAX_FAN_OUT
) -> DataFrame:
    """Add `repeats` as in `find_duplicate_spans`, and `kept`, the text with those spans removed.

    A span boundary can fall inside a multi-byte character, so `kept` is binary.
    """
    return find_duplicate_spans(docs, min_length, fan_out).withColumn(
        "kept", _remove_spans(text_bytes(), col("repeats"))
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicate spans of 200 bytes or more; report per-document removal counts and a digest of the rest."""
    return remove_duplicate_spans(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        octet_length(text_bytes()).cast("bigint").alias("n_bytes"),
        total_span_length(col("repeats")).alias("n_removed"),
        size("repeats").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _range_widths(num_buckets: int, fan_out: int) -> list[int]:
    """Return the number of buckets that one run spans in each shuffle; the last is 1."""
    num_levels = max(1, math.ceil(math.log(num_buckets, fan_out)))
    branching_factor = math.ceil(num_buckets ** (1 / num_levels))
    return [branching_factor**level for level in reversed(range(num_levels))]


def _build_sorted_runs(
    layout: SuffixLayout, width: int, rows: Iterator[tuple]
) -> Iterator[tuple]:
    """Sort suffixes into runs. Duplicates with identical context are resolved to spans locally and sent only once."""
    suffixes = (
        (suffix, left_context, (doc_id, text_hash, position))
        for doc_id, text_hash, text in rows
        for suffix, left_context, position in layout.suffixes(text)
    )
    entry_bytes = _BYTES_PER_SUFFIX + 2 * layout.min_length
    for batch in batch_by_size(suffixes, lambda _: entry_bytes, _RUN_BYTES):
        locations_by_context = defaultdict(list)
        entries = []
        resolved_spans = []
        for suffix, left_context, location in batch:
            locations_by_context[suffix, left_context].append(location)
        for suffix, left_context in sorted(locations_by_context):
            locations = locations_by_context[suffix, left_context]
            if len(locations) > 1:
                resolved_spans += [
                    (*key, position - len(left_context), position + len(suffix))
                    for *key, position in locations
                ]
                locations = [_NO_NEIGHBOUR]
            entries.append((suffix, left_context, locations[0]))
        yield from _split_into_runs(
            entries,
            np.array(_coalesce_spans(resolved_spans), "<i8").reshape(-1, 4),
            layout,
            width,
        )


def _repartition_runs(
    layout: SuffixLayout, width: int, rows: Iterator[tuple]
) -> Iterator[tuple]:
    for merged, resolved_spans in _merge_partition_runs(rows):
        yield from _split_into_runs(
            (entry[1:] for entry in merged), resolved_spans, layout, width
        )


def _split_into_runs(
    entries: Iterable[Entry],
    resolved_spans: np.ndarray,
    layout: SuffixLayout,
    width: int,
) -> Iterator[tuple]:
    """Yield one run per range of `width` buckets, hashed to a task in that range. Resolved spans are spread evenly."""
    runs = defaultdict(list)
    anchor_length = layout.anchor_length
    for entry in entries:
        runs[layout.bucket(entry[0][:anchor_length]) // width * width].append(entry)
    for (first_bucket, run), span_chunk in zip(
        runs.items(), np.array_split(resolved_spans, len(runs))
    ):
        encoded = encode_run(run)
        yield first_bucket + zlib.crc32(encoded) % min(
            width, layout.bucket_count - first_bucket
        ), encoded, span_chunk.tobytes()


def _merge_partition_runs(
    rows: Iterator[tuple],
) -> Iterator[tuple[Iterator[CodedEntry], np.ndarray]]:
    """Yield the merged, sorted entries of a task's runs with their resolved spans; nothing for an empty partition."""
    for _, task_rows in group_sorted_rows(rows, 1):
        runs, span_chunks = zip(*sorted(task_rows))
        yield merge_runs(list(map(decode_run, runs))), np.frombuffer(
            b"".join(span_chunks), "<i8"
        ).reshape(-1, 4)


def _coalesce_spans(spans: list[tuple]) -> list[list[int]]:
    merged = []
    for doc_id, text_hash, start, end in sorted(spans):
        if merged and merged[-1][:2] == [doc_id, text_hash] and start <= merged[-1][3]:
            merged[-1][3] = max(merged[-1][3], end)
        else:
            merged.append([doc_id, text_hash, start, end])
    return merged


def _find_partition_duplicates(
    layout: SuffixLayout, rows: Iterator[tuple]
) -> Iterator[tuple]:
    for merged, resolved_spans in _merge_partition_runs(rows):
        yield from (tuple(span.tolist()) for span in resolved_spans)
        for groups in batch_by_size(
            _group_by_anchor(merged, layout.anchor_length), len, _NEIGHBOURS_PER_BATCH
        ):
            yield from _find_shared_windows(
                [entry for group in groups for entry in group], layout
            )


def _group_by_anchor(
    entries: Iterable[CodedEntry], anchor_length: int
) -> Iterator[list[CodedEntry]]:
    group = []
    for entry in entries:
        if entry[0] < anchor_length:
            if len(group) > 1:
                yield group
            group = []
        group.append(entry)
    if len(group) > 1:
        yield group


def _find_shared_windows(
    entries: list[CodedEntry], layout: SuffixLayout
) -> Iterator[tuple]:
    """Return the span of each sorted suffix's duplicate windows, which is contiguous because all contain its anchor.

    For each `offset` from a window's start to the anchor, two suffixes have the same window if they match on
    `offset` bytes to the left and on the rest to the right. Matches on either side are adjacent in its sort order.
    """
    right_lcp, _, left_contexts, locations = zip(*entries)
    right_lcp = np.array(right_lcp)
    locations = np.array(locations, np.int64)
    num_entries = len(entries)
    reversed_contexts = [left_context[::-1] for left_context in left_contexts]
    left_order = sorted(range(num_entries), key=reversed_contexts.__getitem__)
    left_lcp = common_prefix_lengths([reversed_contexts[index] for index in left_order])
    left_rank = np.argsort(left_order)
    min_offset = np.full(num_entries, layout.min_length)
    max_offset = np.full(num_entries, -1)
    for offset in range(layout.min_length - layout.anchor_length + 1):
        is_group_start = right_lcp < layout.min_length - offset
        candidates = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        window_ids = (
            np.cumsum(is_group_start)[candidates] * (num_entries + 1)
            + np.cumsum(left_lcp < offset)[left_rank[candidates]]
        )
        order = np.argsort(window_ids, kind="stable")
        pair_starts = np.flatnonzero(window_ids[order[1:]] == window_ids[order[:-1]])
        duplicates = candidates[order[np.concatenate([pair_starts, pair_starts + 1])]]
        min_offset[duplicates], max_offset[duplicates] = (
            np.minimum(min_offset[duplicates], offset),
            offset,
        )
    positions = locations[:, 2]
    spans = np.column_stack(
        [
            locations[:, :2],
            positions - max_offset,
            positions - min_offset + layout.min_length,
        ]
    )
    return map(tuple, spans[(max_offset >= 0) & (positions >= 0)].tolist())


def _remove_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes outside `spans`. Casts between binary and string preserve the bytes."""
    starts = array_prepend(spans["end"], lit(0).cast("bigint"))
    ends = array_append(spans["start"], octet_length(data).cast("bigint"))

    def extract_segments(value: Column) -> Column:
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(value, start + 1, end - start).cast("string"),
        )

    # Pass `data` as a lambda argument so that it is evaluated once rather than per segment.
    return concat_ws("", transform(array(data), extract_segments)[0]).cast("binary")
