"""Test the generic operators against brute-force results on random input with ties and one hot key."""

import random
import statistics
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, expr, lit, spark_partition_id

from quotelake.operators.asof import asof_join
from quotelake.operators.components import connected_components
from quotelake.operators.correlation import correlation_matrix
from quotelake.operators.kmeans import fit_centres
from quotelake.operators.lookup import Lookup
from quotelake.operators.medians import median_bounds
from quotelake.operators.messages import decode_messages, encode_quotes, parse_quotes
from quotelake.operators.neighbours import nearest_neighbours
from quotelake.operators.ordered import (
    with_running_aggregates,
    running_max,
    running_sum,
)
from quotelake.operators.paths import START_NODE, hop_counts
from quotelake.operators.smoothing import EwmaSpec, with_ewma
from quotelake.operators.top import top_n_per_group
from quotelake.schema import QUOTE_COLUMNS
from tests.support import (
    NO_BROADCASTS,
    assert_same_rows,
    at,
    make_df,
    make_message,
    quote,
    collect_rows,
    settings,
)

SMALL_BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}


@pytest.fixture
def dice():
    return random.Random(7)


def test_quotes_round_trip_through_encode_and_parse(spark):
    quotes = [
        quote(at(), coin_name='"\\\t\0é🦊', price=None, change_1h=""),
        dict.fromkeys(QUOTE_COLUMNS),
    ]
    assert_same_rows(
        parse_quotes(encode_quotes(make_df(spark, "raw_quotes", quotes))).select(
            *QUOTE_COLUMNS
        ),
        quotes,
    )


def test_extra_columns_are_encoded_in_iso_format(spark):
    quotes_df = make_df(spark, "raw_quotes", [quote(at())]).withColumns(
        {"at": lit(at(1e-6)), "on": lit(at().date())}
    )
    (row,) = collect_rows(encode_quotes(quotes_df, "symbol", ["at", "on"]))
    assert row["msg_key"] == b"AAA"
    assert row["msg_value"].endswith(
        b'"at":"2025-03-24T00:00:00.000001+00:00","on":"2025-03-24"}'
    )


def test_invalid_utf8_decodes_to_replacement_characters(spark):
    # The corrupt bytes are synthetic.
    messages_df = make_df(
        spark, "quote_messages", [make_message(0, b'{"Name": "a\xffb"}', key=b"\xfe")]
    )
    (row,) = collect_rows(decode_messages(parse_quotes(messages_df)))
    assert (row["coin_name"], row["msg_key"], row["msg_value"]) == (
        "a�b",
        "�",
        '{"Name": "a�b"}',
    )


@pytest.mark.parametrize("descending", [False, True])
def test_running_aggregates_match_single_window_per_key(spark, dice, descending):
    rows = [
        (
            dice.choice("aab"),
            dice.randint(-50, 50) ** 3,
            serial,
            dice.choice([None, serial]),
        )
        for serial in range(300)
    ]
    aggregates = {
        "total": running_sum("value"),
        "best_before": running_max("value", include_own_row=False),
    }
    actual_df = with_running_aggregates(
        spark.createDataFrame(
            rows, "key string, at bigint, serial bigint, value bigint"
        ),
        ["key"],
        ["at", "serial"],
        **{
            name: agg.backwards() if descending else agg
            for name, agg in aggregates.items()
        },
    )
    expected, values_by_key = [], defaultdict(list)
    for key, _, serial, value in sorted(rows, reverse=descending):
        previous_max = max(values_by_key[key], default=None)
        values_by_key[key] += [] if value is None else [value]
        expected.append(
            {
                "serial": serial,
                "total": sum(values_by_key[key]),
                "best_before": previous_max,
            }
        )
    assert_same_rows(actual_df.select("serial", "total", "best_before"), expected)


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_matches_nearest_event_within_tolerance(spark, dice, forward):
    def make_rows(count):
        return [
            (dice.choice("aab"), at(minutes=dice.randrange(300)), serial)
            for serial in range(count)
        ]

    rows, events = make_rows(200), make_rows(60)
    left_df, right_df = (
        spark.createDataFrame(side, "key string, time timestamp, serial bigint")
        for side in (rows, events)
    )
    actual_df = asof_join(left_df, right_df, ["key"], "time", 420, forward).selectExpr(
        "serial", "event.serial as event"
    )
    sign, select_nearest = (1, min) if forward else (-1, max)
    expected = []
    for key, timestamp, serial in rows:
        candidates = [
            event
            for event in events
            if event[0] == key
            and 0 <= sign * (event[1] - timestamp).total_seconds() <= 420
        ]
        expected.append(
            {
                "serial": serial,
                "event": select_nearest(candidates)[2] if candidates else None,
            }
        )
    assert_same_rows(actual_df, expected)


def test_median_bounds_are_exact(spark, dice):
    histogram = [
        (
            dice.randrange(40),
            dice.choice([-1, 1, 10**6]) * 10**6 + dice.randrange(9),
            dice.randint(1, 3),
        )
        for _ in range(200)
    ]
    groups = defaultdict(list)
    for key, value, count in histogram:
        groups[key] += [value] * count
    actual_df = median_bounds(
        spark.createDataFrame(histogram, "key bigint, x bigint, c bigint"),
        ["key"],
        "x",
        "c",
    )
    expected = [
        {
            "key": key,
            "n": len(values),
            "lower": statistics.median_low(values),
            "upper": statistics.median_high(values),
        }
        for key, values in groups.items()
    ]
    assert_same_rows(actual_df, expected)


def test_large_lookup_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(3_000).withColumn(
        "key", expr("if(id % 2 = 0, 0, nullif(id, 1))")
    )
    lookup_df = spark.range(0, 3_000, 3).selectExpr("id as key", "-id as value")
    with settings(spark, NO_BROADCASTS | {"spark.sql.adaptive.enabled": "false"}):
        joined = collect_rows(
            Lookup.of(lookup_df, "key")
            .join(skewed_df, "left")
            .withColumn("task", spark_partition_id())
        )
    assert len({row["task"] for row in joined if row["key"] == 0}) > 1
    assert_same_rows(
        skewed_df.join(lookup_df, "key", "left"),
        [{name: row[name] for name in ("key", "id", "value")} for row in joined],
    )


@pytest.mark.parametrize("edges_per_task", [20, 1_000])
def test_connected_components_of_long_chains_and_stars(spark, dice, edges_per_task):
    nodes = [f"n{i:03d}" for i in dice.sample(range(200), 200)]
    chain = nodes[:120]
    star = nodes[120:198]
    pair = nodes[198:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), node) for node in star),
        tuple(pair),
        tuple(pair[::-1]),
    ]
    with settings(spark, SMALL_BATCHES):
        actual_df = connected_components(
            spark.createDataFrame(edges, "a string, b string"), edges_per_task
        )
    expected = [
        {"node": node, "root": min(component)}
        for component in (chain, star, pair)
        for node in component
        if node != min(component)
    ]
    assert_same_rows(actual_df, expected)
    assert actual_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 10**6


@pytest.mark.parametrize("shape", ["chain with loops", "dense"])
def test_distributed_and_local_hop_counts_match(spark, dice, shape):
    edges = [
        (1, START_NODE, "0"),
        (1, START_NODE, "5"),
        (2, START_NODE, "0"),
        (3, "a", "b"),
    ]
    for node in range(40):
        offsets = range(-3, 7) if shape == "dense" else (1, dice.choice((-3, 0, 1, 2)))
        edges += [(1, str(node), str((node + offset) % 40)) for offset in offsets]
    edges = spark.createDataFrame(edges, "graph bigint, source string, target string")
    assert_same_rows(hop_counts(edges, local_limit=20), collect_rows(hop_counts(edges)))


def test_ewma_preserves_state_across_arrow_batches(spark, dice):
    rows = [
        (key, step, dice.random())
        for key, length in zip("abcd", (30, 1, 7, 12))
        for step in range(length)
    ]
    series_df = spark.createDataFrame(
        dice.sample(rows, len(rows)), "key string, step bigint, x double"
    )
    with settings(spark, SMALL_BATCHES):
        actual = collect_rows(
            with_ewma(
                series_df,
                "key",
                "step",
                [EwmaSpec("y", "x", 0.25), EwmaSpec("z", "y", 0.5)],
            )
        )
    expected = []
    for key, step, x in rows:
        y = 0.25 * x + 0.75 * expected[-1]["y"] if step else x
        expected.append(
            {
                "key": key,
                "step": step,
                "x": x,
                "y": y,
                "z": (y + expected[-1]["z"]) / 2 if step else y,
            }
        )
    assert_same_rows(actual, expected)


def test_blockwise_correlation_covers_each_pair_once(spark):
    rng = np.random.default_rng(3)
    wide_returns = pd.DataFrame(
        rng.normal(size=(24, 9)), columns=list("abcdefghi")
    ).mask(rng.random((24, 9)) < 0.3)
    wide_returns["steady"], wide_returns["offset"] = 0.1, wide_returns["a"] * 1e-3 + 100
    rows = [
        (coin, at(hours=hour), float(value))
        for (hour, coin), value in wide_returns.stack().items()
    ]
    returns_df = spark.createDataFrame(
        rows, "coin string, hour_start timestamp, log_return double"
    )
    correlations = wide_returns.drop(columns="steady").corr(min_periods=10).stack()
    expected = [
        {
            "coin_a": a,
            "coin_b": b,
            "n_hours": len(wide_returns[[a, b]].dropna()),
            "correlation": float(value),
        }
        for (a, b), value in correlations.items()
        if a < b
    ]
    assert_same_rows(
        correlation_matrix(returns_df, 11, min_hours=10, coins_per_block=2), expected
    )


def test_nearest_neighbours_meet_recall_target_with_skewed_cells(spark):
    vectors = np.random.default_rng(5).normal(size=(1_500, 12))
    vectors[1_000:] = vectors[0]
    rows = [(f"{i:04d}", vector.tolist()) for i, vector in enumerate(vectors)]
    actual = collect_rows(
        nearest_neighbours(
            spark.createDataFrame(rows, "coin string, vector array<double>"),
            5,
            shard_size=64,
        )
    )

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    exact_similarity = unit_vectors @ unit_vectors.T - 9 * np.eye(len(unit_vectors))
    pair_indices = tuple(
        zip(*((int(row["coin"]), int(row["neighbour"])) for row in actual))
    )
    assert len(set(zip(*pair_indices))) == len(actual) == 5 * len(vectors)
    assert np.allclose(
        [row["similarity"] for row in actual], exact_similarity[pair_indices], atol=1e-9
    )
    in_top_five = (
        exact_similarity[pair_indices]
        >= np.sort(exact_similarity, axis=1)[pair_indices[0], -5] - 1e-9
    )
    assert in_top_five[np.array(pair_indices[0]) < 1_000].mean() >= 0.85


def test_top_n_per_group_above_window_group_limit_threshold(spark):
    actual_df = top_n_per_group(
        spark.range(9_000).withColumn("key", col("id") < 5),
        ["key"],
        [desc("id")],
        1_200,
    )
    expected = [{"id": 4 - n, "key": True, "place": n + 1} for n in range(5)]
    assert_same_rows(
        actual_df,
        expected
        + [{"id": 8_999 - n, "key": False, "place": n + 1} for n in range(1_200)],
    )


def test_kmeans_recovers_centroids_with_many_features(spark):
    points = 3 * np.eye(6)[np.arange(600) % 4] + np.random.default_rng(1).normal(
        0, 0.3, (600, 6)
    )
    centroids = fit_centres(spark.createDataFrame(points.tolist(), list("abcdef")), 4)
    assert np.allclose(
        centroids,
        sorted(points[cluster::4].mean(axis=0).tolist() for cluster in range(4)),
    )
