import zlib

import numpy as np
import pytest
from pyspark.sql.functions import struct

from quotelake.llm.quality import (
    quality_classifier,
    score_quality,
    train_quality_model,
    training_labels,
)
from quotelake.llm.rule_ensemble import (
    RuleEnsemble,
    fit_rule_ensemble,
    fit_lasso_logistic,
)
from quotelake.llm.text_statistics import with_statistics
from tests.llm.corpus import (
    collect_and_check_passthrough,
    documents,
    get_executed_plan,
    make_edge_case_documents,
    make_text,
    with_conflicting_columns,
)
from tests.support import collect_rows, read_table_rows

LABEL_SCHEMA = "doc_id bigint, quality int"


def make_corrupted_text(seed):
    """Return synthetic text that is deliberately corrupted."""
    return make_text(seed, 40).upper().replace(" ", "### ")


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark,
        [(n, make_text(n, 40) if n % 3 else make_corrupted_text(n)) for n in range(90)]
        + make_edge_case_documents(100),
    )
    labels = [(n, int(n % 3 > 0)) for n in range(90)] + [
        (None, 1),
        (1, None),
        (2, 1),
        (777, 0),
        (9007, 0),
        (9007, 1),
    ]
    return train_quality_model(
        with_conflicting_columns(docs, "quality", "statistics"),
        spark.createDataFrame(labels, LABEL_SCHEMA),
    )


def test_classifier_beats_majority_baseline_on_held_out_documents(spark, sample_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(sample_dir, "labels")
    }
    rows = collect_rows(quality_classifier(spark, sample_dir))
    assert len(rows) == len(read_table_rows(sample_dir, "documents"))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in rows
    )
    assert all(
        0 < row["score"] < 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in rows
    )
    held_out = [
        (row["predicted"], labels[row["doc_id"]])
        for row in rows
        if row["held_out"] and row["doc_id"] in labels
    ]
    assert (
        sum(predicted != label for predicted, label in held_out)
        <= sum(label == 0 for _, label in held_out) / 2
    )
    training_ids = {
        row["doc_id"] for row in collect_rows(training_labels(spark, sample_dir))
    }
    assert training_ids and not training_ids & {
        row["doc_id"] for row in rows if row["held_out"]
    }


def test_scores_all_edge_case_rows_without_shuffle(spark, model):
    docs = documents(
        spark,
        [
            (1, make_text("new", 40)),
            (2, make_corrupted_text("new")),
            *make_edge_case_documents(),
        ],
    )
    scored = score_quality(
        with_conflicting_columns(docs, "score", "statistics", "predicted"), model
    )
    assert "Exchange" not in get_executed_plan(scored)
    rows = collect_and_check_passthrough(scored)
    by_id = {row["doc_id"]: row for row in rows}
    assert len(rows) == docs.count() and all(0 <= row["score"] <= 1 for row in rows)
    assert (by_id[1]["predicted"], by_id[2]["predicted"]) == (1, 0)
    assert by_id[9000]["score"] == by_id[9001]["score"] and not any(
        by_id[9000]["statistics"].values()
    )
    assert by_id[9008]["score"] == by_id[9009]["score"]


def test_model_without_labels_scores_one_half_and_handles_empty_input(spark):
    empty_model = train_quality_model(
        documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert (
        collect_rows(score_quality(documents(spark, [(1, "text")]), empty_model))[0][
            "score"
        ]
        == 0.5
    )
    assert score_quality(documents(spark, []), empty_model).count() == 0


def test_computes_statistics_for_short_text(spark):
    actual = collect_rows(
        with_statistics(documents(spark, [(1, "Él Él 42 #\nwords.\nwords.")]))
    )[0]["statistics"]
    expected = {
        "words_per_line": 2,
        "distinct_word_share": 4 / 6,
        "stutter_share": 2 / 6,
        "distinct_line_share": 2 / 3,
        "finished_line_share": 2 / 3,
        "upper_case_share": 2 / 14,
        "digit_share": 2 / 24,
        "symbol_share": 1 / 24,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_distinct_word_share_is_independent_of_text_length(spark):
    rows = collect_rows(
        with_statistics(
            documents(spark, [(1, make_text(1, 400)), (2, make_text(2, 100_000))])
        )
    )
    short_share, long_share = (row["statistics"]["distinct_word_share"] for row in rows)
    assert long_share == pytest.approx(short_share, abs=0.05)


def test_rule_ensemble_learns_conjunction_and_compiles_to_spark_expression(spark):
    features = dict(zip("abcd", np.random.default_rng(1).random((4, 2_000))))
    labels = ((features["a"] > 0.6) & (features["b"] <= 0.5)).astype(float)
    ensemble = fit_rule_ensemble(features, labels)
    assert len(ensemble.rules) < 25 and {
        condition.feature for condition in ensemble.rules[0].conditions
    } == {"a", "b"}
    assert RuleEnsemble.from_json(ensemble.to_json()) == ensemble and " if a " in str(
        ensemble
    )

    rule_masks = [
        np.all([condition.holds(features) for condition in rule.conditions], axis=0)
        for rule in ensemble.rules
    ]
    margin = ensemble.intercept + np.array(
        [rule.weight for rule in ensemble.rules]
    ) @ np.array(rule_masks)
    features_df = spark.createDataFrame(
        np.column_stack(list(features.values())).tolist(), list(features)
    )
    probabilities = (
        features_df.select(ensemble.probability(struct(*features)))
        .toArrow()
        .column(0)
        .to_numpy()
    )
    assert probabilities == pytest.approx(1 / (1 + np.exp(-margin)))
    assert np.mean((probabilities > 0.5) == labels) > 0.99


def test_lasso_weights_satisfy_optimality_conditions():
    rng = np.random.default_rng(2)
    design = np.column_stack([np.ones(3_000), rng.random((3_000, 20)) < 0.4])
    labels = (
        rng.random(3_000) < 1 / (1 + np.exp(1 - 3 * design[:, 1] + 2 * design[:, 2]))
    ).astype(float)
    weights = fit_lasso_logistic(design, labels, 0.02)
    gradient = (1 / (1 + np.exp(-design @ weights)) - labels) @ design / len(labels)
    assert np.flatnonzero(weights).tolist() == [0, 1, 2]
    assert (
        gradient[:3] == pytest.approx([0, -0.02, 0.02], abs=1e-3)
        and np.abs(gradient[3:]).max() < 0.02
    )
