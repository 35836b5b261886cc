from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from quotelake.llm import frames
from quotelake.llm.frames import join_results
from quotelake.llm.hashing import split_by_bloom_filter
from tests.llm.corpus import (
    to_multiset,
    collect_and_check_passthrough,
    documents,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import NO_BROADCASTS, settings


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(10_000).select(
        "id", *(lit(name).alias(name) for name in ("word", "bits", "slot"))
    )
    member_hashes = spark.range(0, 10_000, 100).select(xxhash64("id"))
    candidate_ids, unmatched_ids = (
        [row.id for row in split_df.collect()]
        for split_df in split_by_bloom_filter(df, xxhash64("id"), member_hashes, 14)
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(10_000))
    assert set(candidate_ids) >= set(range(0, 10_000, 100))
    assert len(candidate_ids) < 250


def test_empty_bloom_filter_matches_no_rows(spark):
    candidates_df, unmatched_df = split_by_bloom_filter(
        spark.range(5), xxhash64("id"), spark.range(0), 14
    )
    assert (candidates_df.count(), unmatched_df.count()) == (0, 5)


@pytest.mark.parametrize("sieve_bits", [6, 26])
def test_sparse_join_is_correct_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, sieve_bits
):
    monkeypatch.setattr(frames, "_SIEVE_BITS", sieve_bits)
    rows = make_edge_case_documents(500)
    marked_ids = range(8_000, 10_000, 2)
    marks_df = spark.range(
        marked_ids.start, marked_ids.stop, marked_ids.step
    ).selectExpr("id", "-id as mark")
    with settings(spark, NO_BROADCASTS):
        actual = collect_and_check_passthrough(
            join_results(
                with_conflicting_columns(documents(spark, rows), "mark"),
                col("doc_id"),
                marks_df,
                sparse=True,
            )
        )
    expected = Counter(
        (doc_id, text, -doc_id if doc_id in marked_ids else None)
        for doc_id, text in rows
    )
    assert to_multiset(actual, "doc_id", "text", "mark") == expected
