import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotelake.llm.jaccard import (
    TILE_BYTES,
    drop_near_duplicates,
    group_near_duplicates,
    ngram_jaccard_join,
)
from quotelake.llm.parity_sketch import (
    JaccardSimilarity,
    symmetric_difference_lower_bounds,
)
from tests import support
from tests.llm.corpus import (
    to_multiset,
    collect_and_check_passthrough,
    connected_components,
    documents,
    least,
    make_edge_case_documents,
    make_text,
    count_text_shuffles,
    with_conflicting_columns,
)
from tests.support import NO_BROADCASTS, assert_same_rows, read_table_rows


def make_shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {tuple(words[start : start + 4]) for start in range(max(len(words) - 3, 1))}
        if words
        else set()
    )


def brute_force_similar_pairs(rows):
    def is_similar(left, right):
        if not left or 100 * min(len(left), len(right)) < 85 * max(
            len(left), len(right)
        ):
            return False
        n_common = len(left & right)
        return 100 * n_common >= 85 * (len(left) + len(right) - n_common)

    shingle_sets = [make_shingles(row["text"]) for row in rows]
    return [
        (i, j)
        for i, j in combinations(range(len(rows)), 2)
        if is_similar(shingle_sets[i], shingle_sets[j])
    ]


def numbered_words(prefix, count):
    return " ".join(f"{prefix}{i}" for i in range(count))


def test_sample_matches_brute_force(spark, sample_dir):
    docs = read_table_rows(sample_dir, "documents")
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_shingles": len(make_shingles(row["text"])),
            "component_id": min(docs[member]["doc_id"] for member in component),
        }
        for row, component in zip(
            docs, connected_components(len(docs), brute_force_similar_pairs(docs))
        )
    ]
    assert_same_rows(ngram_jaccard_join(spark, sample_dir), expected)


@pytest.mark.parametrize(
    ("tile_bytes", "joins"), [(TILE_BYTES, {}), (6_000, NO_BROADCASTS)]
)
def test_handles_near_threshold_clusters_and_edge_cases(spark, tile_bytes, joins):
    rng = random.Random(0)

    def mutate_text(text, n_edits):
        words = text.split()
        for pos in rng.sample(range(len(words)), n_edits):
            words[pos] = f"new{rng.random()}"
        return " ".join(words[rng.randrange(3) :])

    texts = [
        mutate_text(make_text(size, size), rng.randrange(4))
        for size in (12, 30, 65, 97, 140, 215)
        for _ in range(40)
    ]
    texts += [f"{make_text('header', 80)} {make_text(i, i % 16)}" for i in range(60)]
    texts += [
        " ".join(numbered_words("chain", 400).split()[start : start + 60])
        for start in range(0, 200, 4)
    ]
    # 17 of 20 shared shingles exactly meets the 85% threshold; 16 of 19 falls just below it.
    texts += [
        numbered_words(prefix, count + 3)
        for prefix, count in (("a", 17), ("a", 20), ("b", 16), ("b", 19))
    ]
    texts += [
        "One  two",
        "one\ttwo\n",
        "one two three",
        "É",
        "é",
        make_text("long", 8_000)[:-50],
        make_text("nameless", 59),
    ]
    docs = [
        *zip(rng.sample(range(len(texts)), len(texts)), texts),
        *make_edge_case_documents(8_000),
    ]
    with support.settings(spark, joins):
        input_df = with_conflicting_columns(
            documents(spark, docs), "component_id", "is_first"
        )
        rows = collect_and_check_passthrough(
            group_near_duplicates(
                input_df, JaccardSimilarity(4, 85), tile_bytes, count_links=True
            )
        )
    assert len(rows) == len(docs)
    edges = brute_force_similar_pairs(rows)
    assert [row["n_links"] for row in rows] == np.bincount(
        np.ravel(edges), minlength=len(rows)
    ).tolist()
    for row, component in zip(rows, connected_components(len(rows), edges)):
        assert row["component_id"] == least(
            rows[member]["doc_id"] for member in component
        )
        representatives = {
            (rows[member]["doc_id"], rows[member]["text"])
            for member in component
            if rows[member]["is_first"]
        }
        assert [doc_id for doc_id, _ in representatives] == [row["component_id"]]


def test_report_does_not_shuffle_text(spark, tmp_path):
    documents(spark, [(1, "a b"), (2, "A B")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    with support.settings(spark, NO_BROADCASTS):
        assert count_text_shuffles(ngram_jaccard_join(spark, str(tmp_path))) == 0


def test_deduplication_shuffles_text_once(spark):
    with support.settings(spark, NO_BROADCASTS):
        deduplicated = drop_near_duplicates(
            documents(spark, [(1, "a b"), (2, "A B"), (3, "c")])
        )
        assert count_text_shuffles(deduplicated) == 1
        assert_same_rows(
            deduplicated, [{"doc_id": 1, "text": "a b"}, {"doc_id": 3, "text": "c"}]
        )


def test_deduplicates_identical_rows_with_broadcast_disabled(spark):
    unique_rows = [(1, "a b"), (3, ""), (4, ""), (None, None), (None, "c")]
    with support.settings(spark, NO_BROADCASTS):
        docs = with_conflicting_columns(
            documents(spark, [*unique_rows, (2, "A B")] * 2 + [(5, "d")])
        )
        assert to_multiset(
            collect_and_check_passthrough(drop_near_duplicates(docs)), "doc_id", "text"
        ) == dict.fromkeys([*unique_rows, (5, "d")], 1)


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 400),
    st.integers(0, 40),
    st.integers(0, 40),
    st.sampled_from([50, 80, 85, 100]),
)
def test_sketches_bound_symmetric_difference_and_similar_sets_share_a_band(
    n_common, n_left_only, n_right_only, threshold_percent
):
    similarity = JaccardSimilarity(1, threshold_percent)
    left, right = (
        similarity.shingles(
            f"{numbered_words('both', n_common)} {numbered_words(prefix, count)}".encode()
        )
        for prefix, count in (("ours", n_left_only), ("theirs", n_right_only))
    )
    left_bands = dict(similarity.bands(len(left)))
    right_bands = dict(similarity.bands(len(right)))
    band = min(max(left_bands), max(right_bands))
    sketches = np.array([similarity.sketch(left, band), similarity.sketch(right, band)])
    assert (
        np.count_nonzero(sketches[0] != sketches[1])
        <= symmetric_difference_lower_bounds(sketches[0], sketches)[1]
        <= n_left_only + n_right_only
    )
    assert similarity.links(left, right) == (
        100 * n_common >= threshold_percent * (n_common + n_left_only + n_right_only)
    )
    if similarity.links(left, right):
        assert (
            n_left_only + n_right_only
            <= min(left_bands[band], right_bands[band])
            < sketches.shape[1]
        )
