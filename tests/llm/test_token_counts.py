from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, lit, struct
from tokenizers import Tokenizer

from quotelake.llm.encoding import Encoder, default_tokenizer_path
from quotelake.llm.token_counts import count_tokens, edit_and_recount
from quotelake.llm.token_tree import TokenTree
from tests.llm.corpus import (
    to_multiset,
    collect_and_check_passthrough,
    documents,
    get_executed_plan,
    make_edge_case_documents,
    make_text,
    with_conflicting_columns,
)
from tests.support import collect_rows

EDITS_TYPE = "array<struct<start: bigint, end: bigint, replacement: string>>"
FRAGMENTS = [
    *" \n\t\xa0'.,1é中，😀",
    "  ",
    " the",
    "ing",
    "'l",
    "l",
    "<|endof",
    "text|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)


@pytest.fixture(scope="module")
def exact_count():
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def encoder(spark):
    return Encoder(spark)


@settings(deadline=None, max_examples=300)
@given(TEXTS, st.integers(1, 6), st.data())
def test_counts_stay_exact_over_successive_edits(
    encoder, exact_count, text, leaf_length, data
):
    tree = TokenTree.of(text, encoder, leaf_length)
    for _ in range(3):
        offsets = sorted(data.draw(st.lists(st.integers(0, len(text)), max_size=6)))
        edits = [
            (start, end, data.draw(TEXTS))
            for start, end in zip(offsets[::2], offsets[1::2])
        ]
        tree.apply(text, edits, encoder, leaf_length)
        for start, end, replacement in reversed(edits):
            text = text[:start] + replacement + text[end:]
        assert (tree.characters, tree.tokens) == (len(text), exact_count(text))
        tree = (
            TokenTree.from_bytes(tree.to_bytes()) if data.draw(st.booleans()) else tree
        )


def test_edit_inside_long_insertion_reencodes_few_characters(encoder):
    tree = TokenTree.of("a b", encoder, 96)
    inserted = make_text(0, 5_000)
    assert tree.apply("a b", [(2, 2, inserted)], encoder, 96) == len(inserted) + 3
    assert tree.apply(f"a {inserted}b", [(9_000, 9_001, "x")], encoder, 96) < 250


def test_counts_and_edits_edge_case_documents_without_shuffle(spark, exact_count):
    counted = count_tokens(
        with_conflicting_columns(
            documents(spark, make_edge_case_documents()),
            "n_tokens",
            "n_reencoded",
            "_edited",
        )
    )
    edits = array(struct(lit(1), lit(3), lit(" new"))).cast(EDITS_TYPE)
    edited = edit_and_recount(counted.withColumn("edits", edits))
    assert "Exchange" not in get_executed_plan(edited)
    texts = [
        (doc_id, f"{(text or '')[:1]} new{(text or '')[3:]}")
        for doc_id, text in make_edge_case_documents()
    ]
    expected = [(doc_id, text, exact_count(text)) for doc_id, text in texts]
    assert to_multiset(
        collect_and_check_passthrough(edited), "doc_id", "text", "n_tokens"
    ) == to_multiset(expected, 0, 1, 2)
    assert (
        edit_and_recount(
            count_tokens(documents(spark, [])).withColumn("edits", edits)
        ).count()
        == 0
    )


def test_handles_edge_case_edits_and_null_token_trees(spark, exact_count):
    cases = [
        (None, "one two"),
        ([], "one two"),
        ([None, (None, 2, "x"), (1, None, "x")], "one two"),
        ([(4, 99, "2"), (-5, 3, None)], " 2"),
        ([(0, 5, "A"), (2, 6, "B"), (3, 1, "C")], "ABCo"),
        ([(3, 3, "b"), (3, 3, "a")], "oneba two"),
    ]
    cases_df = spark.createDataFrame(
        [("one two", *case) for case in cases],
        f"text string, edits {EDITS_TYPE}, wanted string",
    )
    counted = count_tokens(cases_df.coalesce(1))
    rows = collect_rows(
        edit_and_recount(
            counted.union(counted.withColumn("token_tree", lit(None).cast("binary")))
        )
    )
    assert len(rows) == 2 * len(cases)
    assert all(
        (row["text"], row["n_tokens"]) == (row["wanted"], exact_count(row["wanted"]))
        for row in rows
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            documents(spark, []),
            str(Path(default_tokenizer_path()).with_name("word_bpe_49k.json")),
        )
