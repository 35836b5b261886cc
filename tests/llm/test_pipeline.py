"""The low-quality text and the credential in this module are synthetic test data."""

import numpy as np
import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, run
from quotelake.llm.encoding import default_tokenizer_path
from quotelake.workspace import materialize_as_parquet
from tests.llm.corpus import (
    to_multiset,
    collect_and_check_passthrough,
    documents,
    make_edge_case_documents,
    make_text,
    with_conflicting_columns,
)
from tests.support import collect_rows

QUESTION = make_text("question", 15)


def write_auxiliary_tables(spark, data_dir, labels):
    spark.createDataFrame(labels, "doc_id bigint, quality int").coalesce(
        1
    ).write.parquet(f"{data_dir}/labels.parquet")
    benchmark = spark.createDataFrame([(1, QUESTION)], "item_id bigint, text string")
    benchmark.coalesce(1).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def unlabelled_dir(spark, tmp_path_factory):
    return write_auxiliary_tables(spark, tmp_path_factory.mktemp("unlabelled"), [])


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    clean = {doc_id: make_text(doc_id, 150) for doc_id in range(60)}
    low_quality = {
        doc_id: make_text(doc_id, 150).upper().replace(" ", "!! ")
        for doc_id in range(100, 130)
    }
    injected = {
        200: clean[1],
        201: clean[2] + " postscript",
        202: f"{make_text(202, 100)} {QUESTION} {make_text(-1.5, 50)}",
        203: f"{make_text(203, 150)} password=correct-horse-battery",
    }
    docs = documents(spark, (clean | low_quality | injected).items()).withColumn(
        "n_chars", length("text")
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [
        (doc_id, int(doc_id in clean)) for doc_id in (*range(50), *range(100, 125))
    ]
    chunks = collect_rows(run(spark, write_auxiliary_tables(spark, tmp_path, labels)))
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    texts = {
        row["doc_id"]: tokenizer.decode(np.frombuffer(row["ids"], "<u4")[:-1].tolist())
        for row in chunks
    }
    assert texts == clean | {203: f"{make_text(203, 150)} password=[REDACTED]"}
    assert len({row["sequence_id"] for row in chunks}) <= len(chunks) / 3 + 1


def test_all_stages_preserve_edge_case_rows_and_input_columns(spark, unlabelled_dir):
    conflicting_columns = (
        "score",
        "predicted",
        "component_id",
        "is_first",
        "leaks",
        "secrets",
    )
    docs = with_conflicting_columns(
        documents(spark, [*make_edge_case_documents(5_000), (9001, "")]),
        *conflicting_columns,
    )
    docs = docs.withColumn("n_chars", length("text").cast("bigint"))
    expected, expected_dtypes = (
        to_multiset(
            collect_rows(docs), "doc_id", "text", "n_chars", *conflicting_columns
        ),
        docs.dtypes,
    )
    for name, stage in STAGES[:-1]:
        docs = materialize_as_parquet(stage(spark, docs, unlabelled_dir))
        if name == "ngram_jaccard_join":
            # This stage deduplicates identical rows and drops document 9009, a duplicate of 9008.
            expected = {row: 1 for row in expected if row[0] != 9009}
        assert (
            docs.dtypes == expected_dtypes
            and to_multiset(
                collect_and_check_passthrough(docs),
                "doc_id",
                "text",
                "n_chars",
                *conflicting_columns,
            )
            == expected
        )
    assert STAGES[-1][1](spark, docs, unlabelled_dir).filter(
        "piece = 0"
    ).count() == len(expected)


def test_all_stages_handle_empty_input(spark, unlabelled_dir):
    docs = documents(spark, [])
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, unlabelled_dir))
    assert docs.count() == 0
