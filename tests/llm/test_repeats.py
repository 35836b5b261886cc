import hashlib
import random
from collections import Counter
from os.path import commonprefix
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotelake.llm import repeats
from quotelake.llm.repeats import (
    MAX_FAN_OUT,
    remove_duplicate_spans,
    suffix_array_dedup,
)
from quotelake.llm.sorted_runs import decode_run, encode_run, merge_runs
from quotelake.llm.suffixes import plan_layout
from tests import support
from tests.llm.corpus import (
    collect_and_check_passthrough,
    documents,
    make_edge_case_documents,
    spans_to_tuples,
    make_text,
    contiguous_ranges,
    with_conflicting_columns,
)
from tests.support import NO_BROADCASTS, assert_same_rows, read_table_rows

BYTE_STRINGS = st.lists(st.sampled_from(b"\x00a\xff"), max_size=6).map(bytes)


def brute_force_remove_repeats(texts, min_length):
    """Yield the removed byte ranges and the remaining bytes for each text."""
    texts = [(text or "").encode() for text in texts]
    window_hashes = [
        [
            hash(text[start : start + min_length])
            for start in range(len(text) - min_length + 1)
        ]
        for text in texts
    ]
    counts = Counter(
        window_hash for text_hashes in window_hashes for window_hash in text_hashes
    )
    for text, text_hashes in zip(texts, window_hashes):
        start_ranges = contiguous_ranges(
            {
                start
                for start, window_hash in enumerate(text_hashes)
                if counts[window_hash] > 1
            }
        )
        removed = {
            offset
            for start, end in start_ranges
            for offset in range(start, end - 1 + min_length)
        }
        yield contiguous_ranges(removed), bytes(
            byte for offset, byte in enumerate(text) if offset not in removed
        )


def test_suffix_array_dedup_matches_brute_force_on_sample(spark, sample_dir):
    docs = read_table_rows(sample_dir, "documents")
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": len(row["text"].encode()),
            "n_removed": len(row["text"].encode()) - len(remaining_bytes),
            "n_spans": len(spans),
            "kept_sha256": hashlib.sha256(remaining_bytes).hexdigest(),
        }
        for row, (spans, remaining_bytes) in zip(
            docs, brute_force_remove_repeats([row["text"] for row in docs], 200)
        )
    ]
    assert_same_rows(suffix_array_dedup(spark, sample_dir), expected)


@pytest.mark.parametrize(
    ("length", "fan_out"), [(16, MAX_FAN_OUT), (200, MAX_FAN_OUT), (200, 3)]
)
def test_deduplicates_edge_cases_and_spans_near_min_length_across_sorted_runs(
    spark, length, fan_out
):
    rng = random.Random(length)
    sources = [
        "".join(rng.choices(alphabet, k=5 * length))
        for alphabet in ("ab", "abcdé\x00", "éè", "abcdefgh") * 8
    ]

    def sample_passage():
        start = rng.randrange(4 * length)
        return rng.choice(sources)[
            start : start + length + rng.choice((-9, -1, 0, 1, 40, length))
        ]

    texts = [
        (
            doc_id,
            f"{sample_passage()}{make_text(doc_id, rng.randrange(9))}{sample_passage()}",
        )
        for doc_id in range(60)
    ]
    texts += [
        (100, "q" * length),
        (101, "r" * (length + 1)),
        (102, "yz" * length),
        *make_edge_case_documents(12_000),
    ]
    with support.settings(spark, NO_BROADCASTS), mock.patch.object(
        repeats, "_RUN_BYTES", 40_000
    ):
        rows = collect_and_check_passthrough(
            remove_duplicate_spans(
                with_conflicting_columns(documents(spark, texts), "repeats", "kept"),
                length,
                fan_out,
            )
        )
    assert len(rows) == len(texts)
    expected = brute_force_remove_repeats([row["text"] for row in rows], length)
    assert [(spans_to_tuples(row["repeats"]), row["kept"]) for row in rows] == list(
        expected
    )


def test_line_shared_by_all_documents_does_not_skew_anchors_or_buckets(spark):
    shared_line = make_text("everywhere", 20)
    texts = [
        f"{make_text(seed, 40)} {shared_line} {make_text(-seed - 0.5, 40)}"
        for seed in range(900)
    ]
    layout = plan_layout(documents(spark, enumerate(texts)), 200)
    anchor_counts = Counter(
        suffix[:32] for text in texts for suffix, _, _ in layout.suffixes(text.encode())
    )
    bucket_sizes = Counter(map(layout.bucket, anchor_counts.elements()))
    assert max(anchor_counts.values()) < len(texts) / 3
    assert len(bucket_sizes) == layout.bucket_count and max(
        bucket_sizes.values()
    ) < 2 * bucket_sizes.total() / len(bucket_sizes)


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_spans(documents(spark, [])).count() == 0


@settings(deadline=None)
@given(st.lists(st.lists(BYTE_STRINGS, min_size=1).map(sorted), min_size=1, max_size=9))
def test_encoded_runs_merge_in_sorted_order_with_common_prefix_lengths(runs):
    encoded_runs = [
        encode_run([(string, string[::-1], (-len(string), 2**62)) for string in run])
        for run in runs
    ]
    sorted_strings = sorted(string for run in runs for string in run)
    assert list(merge_runs(list(map(decode_run, encoded_runs)))) == [
        (
            len(commonprefix([previous, string])),
            string,
            string[::-1],
            [-len(string), 2**62],
        )
        for previous, string in zip([b"", *sorted_strings], sorted_strings)
    ]


def test_merge_skips_comparing_known_common_prefix():
    read_counts = Counter()

    class ReadCountingBytes(bytes):
        def __getitem__(self, index):
            read_counts[index == 0] += 1
            return super().__getitem__(index)

    def make_run(start):
        last_bytes = range(start, 200, 4)
        return (
            (
                50 * (last_byte > start),
                ReadCountingBytes(b"x" * 50 + bytes([last_byte])),
                b"",
                (),
            )
            for last_byte in last_bytes
        )

    assert [
        string[-1]
        for _, string, _, _ in merge_runs([make_run(start) for start in range(4)])
    ] == list(range(200))
    assert read_counts[True] == 2 * 3
