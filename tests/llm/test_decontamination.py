import hashlib
import random
import re
from collections import Counter, defaultdict

from pyspark.sql.functions import spark_partition_id

from quotelake.llm.decontamination import (
    WINDOW_WORDS,
    _find_matching_spans,
    benchmark_decontamination,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import (
    to_multiset,
    collect_and_check_passthrough,
    documents,
    make_edge_case_documents,
    spans_to_tuples,
    make_text,
    contiguous_ranges,
    count_text_shuffles,
    with_conflicting_columns,
)
from tests.support import NO_BROADCASTS, assert_same_rows, settings, read_table_rows

ITEM_SCHEMA = "item_id bigint, text string"


def tokenize_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def make_brute_force_matcher(items):
    """Build a function that returns a text's matched word positions and the ids of the matching benchmark items."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            item_ids_by_ngram[words[start : start + 10]].add(item_id)
    ngram_lengths = set(map(len, item_ids_by_ngram))

    def find_matches(text):
        words = tokenize_words(text)
        matched_positions = set()
        item_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    item_ids |= item_ids_by_ngram[words[start : start + length]]
        return matched_positions, sorted(map(str, item_ids - {None}))

    return find_matches


def test_sample_matches_brute_force(spark, sample_dir):
    find_matches = make_brute_force_matcher(
        (row["item_id"], row["text"])
        for row in read_table_rows(sample_dir, "benchmark")
    )

    def build_expected_row(row):
        matched_positions, item_ids = find_matches(row["text"])
        return {
            "doc_id": row["doc_id"],
            "n_words": len(tokenize_words(row["text"])),
            "n_hit": len(matched_positions),
            "n_items": len(item_ids),
            "items_sha256": hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            "contaminated": bool(matched_positions),
        }

    expected = list(map(build_expected_row, read_table_rows(sample_dir, "documents")))
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(benchmark_decontamination(spark, sample_dir), expected)


def test_handles_short_repetitive_and_edge_case_inputs(spark):
    rng = random.Random(0)
    items = [
        (length, " ".join(f"w{length}x{pos}" for pos in range(length)))
        for length in range(16)
    ]
    items += [(20 + i, " ".join(rng.choices("ab", k=14))) for i in range(20)]
    items += [
        (50, "c " * 30),
        (51, None),
        (52, "?!"),
        (None, "nameless item"),
        (2, "second text"),
        items[12],
    ]
    items += [(53, make_text("long", 30_000)[-90:]), (54, "ÉCOLE")]

    def make_excerpt():
        words = (rng.choice(items)[1] or "").split()
        excerpt = words[
            rng.choice((0, 0, 1, 3)) : len(words) - rng.choice((0, 0, 1, 2))
        ]
        return rng.choice((" ", "_", ",\n")).join(
            rng.choice((word, word.upper())) for word in excerpt
        )

    texts = [
        (i, f"{make_excerpt()} {make_text(i, i % 3)} {make_excerpt()}")
        for i in range(400)
    ]
    texts += [
        (400, " ".join(rng.choices("ab", k=3_000))),
        (401, "c " * 500),
        (402, "école"),
        *make_edge_case_documents(),
    ]
    benchmark = with_conflicting_columns(
        spark.createDataFrame(items, ITEM_SCHEMA), "span"
    )
    with settings(spark, NO_BROADCASTS):
        rows = collect_and_check_passthrough(
            find_contamination(
                with_conflicting_columns(documents(spark, texts), "leaks", "item_ids"),
                benchmark,
            )
        )
    assert len(rows) == len(texts)
    find_matches = make_brute_force_matcher(items)
    for row in rows:
        matched_positions, item_ids = find_matches(row["text"])
        assert (spans_to_tuples(row["leaks"]), row["item_ids"]) == (
            contiguous_ranges(matched_positions),
            item_ids,
        )


def test_report_does_not_shuffle_text_with_broadcast_disabled(spark, sample_dir):
    with settings(spark, NO_BROADCASTS):
        assert count_text_shuffles(benchmark_decontamination(spark, sample_dir)) == 0


def test_drops_only_contaminated_rows(spark):
    items = [
        (1, make_text("one", 60)),
        (None, make_text("repeated", 60)),
        (2, make_text("nameless", 60)),
    ]
    find_matches = make_brute_force_matcher(items)
    rows = [*make_edge_case_documents(500), (9001, "")]
    with settings(spark, NO_BROADCASTS):
        docs = with_conflicting_columns(documents(spark, rows), "count")
        clean_rows = collect_and_check_passthrough(
            drop_contaminated(docs, spark.createDataFrame(items, ITEM_SCHEMA))
        )
    assert len(clean_rows) == len(rows) - 4
    assert to_multiset(clean_rows, "doc_id", "text", "count") == Counter(
        (*row, "count") for row in rows if not find_matches(row[1])[0]
    )


def test_passage_shared_by_all_documents_does_not_skew_partitions(spark):
    passage = make_text("quoted", WINDOW_WORDS)
    docs = documents(spark, [(i, f"{i} {passage}") for i in range(900)])
    with settings(spark, {**NO_BROADCASTS, "spark.sql.adaptive.enabled": "false"}):
        matches = _find_matching_spans(
            docs, spark.createDataFrame([(1, passage)], ITEM_SCHEMA), WINDOW_WORDS
        )
        rows_per_partition = Counter(
            partition_id
            for (partition_id,) in matches.select(spark_partition_id()).collect()
        )
    assert rows_per_partition.total() == 900
    assert max(rows_per_partition.values()) < 450


def test_handles_empty_tables(spark):
    assert (
        drop_contaminated(
            documents(spark, [(1, "a b")]), spark.createDataFrame([], ITEM_SCHEMA)
        ).count()
        == 1
    )
    assert (
        drop_contaminated(
            documents(spark, []), spark.createDataFrame([(1, "a b")], ITEM_SCHEMA)
        ).count()
        == 0
    )
