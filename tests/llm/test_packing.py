import bisect
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quotelake.llm.encoding import (
    TIKTOKEN_SAFE_RANGES,
    Encoder,
    split_at_token_boundaries,
    default_tokenizer_path,
)
from quotelake.llm.packing import (
    assemble_sequences,
    best_fit_packing,
    pack_pieces,
    tokenize_into_pieces,
)
from tests.llm.corpus import (
    to_multiset,
    collect_and_check_passthrough,
    documents,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import collect_rows, read_table_rows

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0'.,!1é中，😀ع",
    "  ",
    "the",
    "ing",
    "'ll",
    "s",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def exact_ids():
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(spark):
    return Encoder(spark)


def expected_chunks(rows, tokenize, capacity=2048):
    for doc_id, text in rows:
        token_ids = np.array([*tokenize(text), 0], "<u4")
        start = 0
        for chunk_index, length in enumerate(
            filter(
                None,
                [len(token_ids) % capacity] + [capacity] * (len(token_ids) // capacity),
            )
        ):
            yield doc_id, chunk_index, start, length, token_ids[
                start : start + length
            ].tobytes()
            start += length


def sequential_best_fit(lengths, capacity):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit_index = bisect.bisect_left(remaining_capacities, length)
        bisect.insort(
            remaining_capacities,
            (
                remaining_capacities.pop(best_fit_index)
                if best_fit_index < len(remaining_capacities)
                else capacity
            )
            - length,
        )
    return len(remaining_capacities)


def collect_and_check_sequences(rows, capacity):
    """Group rows by sequence in offset order, asserting that they are contiguous and fit within `capacity`."""
    sequences = defaultdict(list)
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert (
            row["offset"]
            == sequence_lengths[row["sequence_id"]]
            <= capacity - row["length"]
        )
        sequence_lengths[row["sequence_id"]] += row["length"]
        sequences[row["sequence_id"]].append(row)
    return sequences


def test_sample_packs_as_tightly_as_sequential_best_fit(spark, sample_dir, exact_ids):
    texts = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    rows = collect_rows(best_fit_packing(spark, sample_dir))
    expected = Counter(
        (*metadata, zlib.crc32(token_bytes))
        for *metadata, token_bytes in expected_chunks(texts, exact_ids)
    )
    assert (
        to_multiset(rows, "doc_id", "piece", "start", "length", "ids_crc32") == expected
    )
    assert (
        len(collect_and_check_sequences(rows, 2048))
        <= sequential_best_fit([row["length"] for row in rows], 2048) + 1
    )


def test_edge_case_documents_round_trip_through_packing(spark, exact_ids):
    chunks = tokenize_into_pieces(
        with_conflicting_columns(
            documents(spark, make_edge_case_documents()), "length", "ids"
        )
    )
    packed = pack_pieces(
        with_conflicting_columns(chunks, "sequence_id", "offset", "_piece_id", "size")
    )
    rows = collect_and_check_passthrough(packed)
    expected = Counter(expected_chunks(make_edge_case_documents(), exact_ids))
    assert to_multiset(rows, "doc_id", "piece", "start", "length", "ids") == expected
    sequences = collect_and_check_sequences(rows, 2048)
    assert {
        row["sequence_id"]: (row["ids"], row["doc_ids"])
        for row in collect_rows(assemble_sequences(packed))
    } == {
        sequence_id: (
            b"".join(row["ids"] for row in sequence_rows),
            [row["doc_id"] for row in sequence_rows],
        )
        for sequence_id, sequence_rows in sequences.items()
    }


def test_packs_by_best_fit_and_leaves_invalid_lengths_unassigned(spark):
    lengths = [70, 60, 55, 44, 39, 29, 100, None, 0, 101]
    rows = collect_rows(
        pack_pieces(
            spark.createDataFrame([(length,) for length in lengths], "length int"), 100
        )
    )
    sequences = collect_and_check_sequences(
        [row for row in rows if row["sequence_id"] is not None], 100
    )
    packed_lengths = sorted(
        [row["length"] for row in sequence_rows] for sequence_rows in sequences.values()
    )
    assert len(rows) == len(lengths) and packed_lengths == [
        [55, 44],
        [60, 39],
        [70, 29],
        [100],
    ]


def test_skewed_lengths_pack_as_tightly_as_sequential_best_fit(spark):
    lengths = [1] * 6_000 + random.Random(0).choices([40, 33, 30], k=300)
    rows = collect_rows(
        pack_pieces(
            spark.createDataFrame([(length,) for length in lengths], "length int"), 64
        )
    )
    assert len(rows) == len(lengths) and len(
        collect_and_check_sequences(rows, 64)
    ) == sequential_best_fit(lengths, 64)


def test_empty_input_produces_no_chunks(spark):
    assert pack_pieces(tokenize_into_pieces(documents(spark, []))).count() == 0


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=30).map("".join)
)
def test_fast_and_chunked_encoding_match_reference_tokenizer(encoder, exact_ids, text):
    assert encoder.ids(text) == exact_ids(text)
    assert [
        token
        for part in split_at_token_boundaries(text, 1)
        for token in encoder.ids(part)
    ] == exact_ids(text)


def test_tiktoken_matches_reference_tokenizer_on_safe_ranges(encoder, exact_ids):
    text = "".join(
        f"a{chr(code_point)}'s "
        for first, last in TIKTOKEN_SAFE_RANGES
        for code_point in range(first, last + 1)
    )
    assert encoder.encoder_for(text).__name__ == "encode_ordinary"
    assert encoder.ids(text) == exact_ids(text)


def test_other_tokenizer_types_are_used_directly(spark):
    path = str(Path(default_tokenizer_path()).with_name("word_bpe_49k.json"))
    expected = (
        Tokenizer.from_file(path).encode("Some  Words", add_special_tokens=False).ids
    )
    assert Encoder(spark, path).ids("Some  Words") == expected
