"""Test the models against brute-force implementations, or against baselines on held-out days."""

import random
from datetime import UTC, datetime

import numpy as np
import pandas as pd
import pytest

from quotelake.functions.uuids import extract_uuid_timestamp
from quotelake.plans.models import anomalies, direction, profiles, segments, volatility
from quotelake.sources.documents import MODEL_FILE, REPORT_FILE, read_document
from quotelake.sources.tables import read_quotes
from tests.support import (
    append_to_table,
    assert_same_rows,
    at,
    make_df,
    quote,
    collect_rows,
    run_sql_with_definition,
)


def to_pandas(df):
    return pd.DataFrame(collect_rows(df))


def log_return_matrix(data_dir):
    closes = pd.DataFrame(
        run_sql_with_definition(
            data_dir,
            "closing_ticks",
            "SELECT coin, quote_day, dollars FROM closing_ticks",
        )
    )
    log_prices = np.log(
        closes.assign(day=pd.to_datetime(closes.quote_day)).pivot(
            index="day", columns="coin", values="dollars"
        )
    )
    return (log_prices - log_prices.shift(freq="D")).T


def profile_matrix(data_dir):
    returns = log_return_matrix(data_dir)
    return returns[
        (returns.count(axis=1) >= 10) & (returns.abs().sum(axis=1) > 0)
    ].fillna(0)


def roc_auc(scores, labels):
    n_positive = labels.sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (~labels).sum()
    )


@pytest.fixture(scope="module")
def long_dir(tmp_path_factory):
    """Build an archive with 2,001 days of returns and too many coins to resolve in a single pass over the days."""
    rng = np.random.default_rng(4)
    log_returns = rng.normal(0, 0.01, (40, 2_002)) + rng.normal(
        size=(40, 2)
    ) @ rng.normal(0, 0.01, (2, 2_002))
    prices = 1_000 * np.exp(log_returns.cumsum(axis=1))
    quotes = (
        quote(at(days=day), f"C{coin}", f"${price:.8f}", coin)
        for (coin, day), price in np.ndenumerate(prices)
    )
    return append_to_table(tmp_path_factory.mktemp("long"), "raw_quotes", quotes)


@pytest.fixture(params=["sample_dir", "awkward_dir", "long_dir"])
def archive_dir(request):
    return request.getfixturevalue(request.param)


def test_market_factors_match_svd(spark, archive_dir):
    matrix = profile_matrix(archive_dir)
    factors = np.linalg.svd(matrix.to_numpy())[2][:3]
    exposures = matrix.to_numpy() @ (
        factors.T * np.sign(factors[range(3), np.abs(factors).argmax(axis=1)])
    )
    actual = (
        to_pandas(profiles.market_factors(spark, archive_dir))
        .set_index("coin")
        .sort_index()
    )
    assert list(actual.index) == list(matrix.index)
    explained_ratios = (exposures**2).sum(axis=1) / (matrix**2).sum(axis=1)
    assert np.allclose(
        actual, np.column_stack([exposures, explained_ratios]), atol=1e-8
    )


def test_similar_coins(spark, archive_dir):
    matrix = profile_matrix(archive_dir)
    unit_vectors = matrix.div(np.linalg.norm(matrix, axis=1), axis=0)
    exact_similarity = unit_vectors @ unit_vectors.T - 9 * np.eye(len(unit_vectors))
    actual = to_pandas(profiles.approx_similar_coins(spark, archive_dir))
    actual = actual.sort_values(["coin", "similarity"], ascending=False)
    assert list(actual.place) == [1, 2, 3, 4, 5] * len(matrix)
    assert np.allclose(
        actual.similarity,
        [exact_similarity.at[pair] for pair in zip(actual.coin, actual.neighbour)],
        atol=1e-9,
    )
    assert (
        np.mean(
            actual.similarity
            >= [exact_similarity[coin].nlargest(5).min() - 1e-9 for coin in actual.coin]
        )
        >= 0.85
    )


def test_segments_are_compact_converged_and_deterministic(spark, any_dir):
    actual = to_pandas(segments.coin_segments(spark, any_dir))
    query = """SELECT coin, avg(ln(cap_value)) AS log_size, avg(ln(volume_value / cap_value)) AS log_turnover,
                         avg(ln(1 + abs(change_24h_value))) AS log_move
                  FROM ticks WHERE cap_value > 0 AND volume_value > 0 AND change_24h_value IS NOT NULL GROUP BY coin"""
    assert_same_rows(
        actual.drop(columns="segment").to_dict("records"),
        run_sql_with_definition(any_dir, "ticks", query),
    )
    assert_same_rows(segments.coin_segments(spark, any_dir), actual.to_dict("records"))
    assert set(actual.segment) == set(range(5))

    points = actual[list(segments.FEATURES)].to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def compute_squared_distances(labels):
        return (
            (
                points[:, None]
                - [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
            ** 2
        ).sum(axis=2)

    def compute_kmeans_inertia(seed):
        labels = np.random.default_rng(seed).integers(5, size=len(points))
        for _ in range(20):
            labels = compute_squared_distances(labels).argmin(axis=1)
        return compute_squared_distances(labels).min(axis=1).sum()

    squared_distances = compute_squared_distances(actual.segment.to_numpy())
    assert np.mean(squared_distances.argmin(axis=1) == actual.segment) >= 0.95
    assert squared_distances[
        range(len(squared_distances)), actual.segment
    ].sum() <= 1.1 * min(map(compute_kmeans_inertia, range(200)))


def test_segmentation_separates_near_duplicates_and_assigns_unseen_coins(
    spark, tmp_path
):
    def make_features_df(*sizes):
        return spark.createDataFrame(
            [(size, 1.0, 0.0) for size in sizes], list(segments.FEATURES)
        )

    train_df = make_features_df(1.0, 1.001, 1.002, 1.003, 900.0)
    segments.fit_segments(train_df, tmp_path)
    assert [
        row["segment"]
        for row in collect_rows(segments.assign_segments(train_df, tmp_path))
    ] == [0, 1, 2, 3, 4]
    assert [
        row["segment"]
        for row in collect_rows(
            segments.assign_segments(make_features_df(-5.0, 800.0), tmp_path)
        )
    ] == [0, 4]


def test_direction_beats_last_return_baseline_without_lookahead(
    spark, sample_dir, tmp_path
):
    quotes_df = read_quotes(spark, sample_dir)
    predictions = collect_rows(
        direction.backtest_direction(quotes_df, tmp_path / "all")
    )
    query = """SELECT own.coin, own.hour_start, later.log_return > 0 AS went_up, own.log_return
                  FROM hourly_returns own JOIN hourly_returns later
                    ON later.coin = own.coin AND later.hour_start = own.hour_start + INTERVAL 1 HOUR
                  WHERE own.hour_start >= '2025-03-26'"""
    expected = pd.DataFrame(
        run_sql_with_definition(sample_dir, "hourly_returns", query)
    )
    actual = pd.DataFrame(predictions)
    assert_same_rows(
        actual.iloc[:, :3].to_dict("records"), expected.iloc[:, :3].to_dict("records")
    )
    auc_scores = roc_auc(actual.up_probability, actual.went_up), roc_auc(
        expected.log_return, expected.went_up
    )
    assert auc_scores[0] > auc_scores[1]
    assert list(
        read_document(spark, tmp_path / "all", REPORT_FILE).values()
    ) == pytest.approx(auc_scores, abs=0.001)

    cutoff = datetime(2025, 3, 26, 12, tzinfo=UTC)
    truncated_backtest = direction.backtest_direction(
        quotes_df.where(extract_uuid_timestamp("uuid") < cutoff), tmp_path / "earlier"
    )
    joined = actual[actual.hour_start < cutoff - pd.Timedelta(hours=1)].merge(
        to_pandas(truncated_backtest), on=["coin", "hour_start"]
    )
    assert len(joined) == truncated_backtest.count() > 0
    assert np.allclose(joined.up_probability_x, joined.up_probability_y, atol=1e-6)


def test_volatility_beats_both_baselines_without_lookahead(spark, sample_dir, tmp_path):
    quotes_df = read_quotes(spark, sample_dir)
    actual = to_pandas(
        volatility.backtest_move_forecast(quotes_df, tmp_path / "all")
    ).sort_values(["quote_day", "coin"])
    abs_returns = log_return_matrix(sample_dir).abs().T
    examples = (
        pd.DataFrame(
            {
                "today": abs_returns.stack(),
                "next": abs_returns.shift(-1, freq="D").stack(),
            }
        )
        .dropna()
        .sort_index()
    )
    assert np.allclose(actual[["today_move", "next_move"]], examples.loc["2025-03-26":])
    forecasts = (
        actual.forecast_move,
        actual.today_move,
        examples.loc[:"2025-03-24", "next"].median(),
    )
    mae_scores = [(forecast - actual.next_move).abs().mean() for forecast in forecasts]
    assert mae_scores[0] < min(mae_scores[1:])
    assert list(
        read_document(spark, tmp_path / "all", REPORT_FILE).values()
    ) == pytest.approx(mae_scores, rel=0.01)

    cutoff = datetime(2025, 3, 28, tzinfo=UTC)
    truncated_backtest = to_pandas(
        volatility.backtest_move_forecast(
            quotes_df.where(extract_uuid_timestamp("uuid") < cutoff),
            tmp_path / "earlier",
        )
    )
    joined = actual.merge(truncated_backtest, on=["coin", "quote_day"])
    assert len(joined) == len(truncated_backtest) > 0
    assert np.allclose(joined.forecast_move_x, joined.forecast_move_y)


def test_models_fall_back_to_baselines_without_training_data(spark, tmp_path):
    timestamps = [at(days=day, hours=hour) for day in range(2, 6) for hour in range(3)]
    quotes_df = make_df(
        spark,
        "raw_quotes",
        [
            quote(timestamp, price=f"${i * i + 1}")
            for i, timestamp in enumerate(timestamps)
        ],
    )
    assert set(
        to_pandas(
            direction.backtest_direction(quotes_df, tmp_path / "a")
        ).up_probability
    ) == {0.5}
    forecasts = to_pandas(volatility.backtest_move_forecast(quotes_df, tmp_path / "b"))
    assert list(forecasts.forecast_move) == list(forecasts.today_move)
    assert read_document(spark, tmp_path / "b", MODEL_FILE)["weights"] == {}


def test_injected_faults_are_flagged_as_anomalies(spark, tmp_path):
    rng = random.Random(2)
    # Synthetic faults: multipliers for price, market cap, volume and rank, and the expected main cause.
    faults = {
        100: ((1, 1.4, 1, 1), "supply"),
        300: ((1, 1, 40, 1), "volume"),
        500: ((1, 1, 1, 30), "rank"),
        700: ((9, 9, 1, 1), "price"),
    }
    quotes = []
    for i in range(1_000):
        (price_factor, cap_factor, volume_factor, rank_factor), _ = faults.get(
            i, ((1, 1, 1, 1), None)
        )
        base_price = 10 ** (i % 3) * rng.lognormvariate(0, 0.1)
        amounts = {
            "market_cap": f"${base_price * cap_factor:.4f}M",
            "volume_24h": f"${rng.lognormvariate(9, 0.1) * volume_factor:.0f}",
        }
        quotes.append(
            quote(
                at(minutes=5 * i),
                f"C{i % 3}",
                f"${base_price * price_factor:.4f}",
                coin_rank=str(5 * rank_factor),
                **amounts,
            )
        )
    quotes.append(
        quote(at(1), "C0", "$1", market_cap="N/A", volume_24h="$0", coin_rank=None)
    )
    # Simulate stale data: one collector receives the same page three times. Two identical quotes may be a coincidence.
    stale_indices = (900, 903, 906)
    for i, source_index in (*((i, 900) for i in stale_indices), (805, 802)):
        quotes[i] = quotes[source_index] | {"uuid": quotes[i]["uuid"]}

    scores = collect_rows(
        anomalies.quote_anomaly_scores(
            spark, append_to_table(tmp_path, "raw_quotes", quotes * 2)
        )
    )
    assert len(scores) == len(quotes)
    flagged = {row["uuid"]: row["main_cause"] for row in scores if row["is_anomaly"]}
    expected_causes = {i: cause for i, (_, cause) in faults.items()} | dict.fromkeys(
        stale_indices, "stillness"
    )
    assert flagged == {quotes[i]["uuid"]: cause for i, cause in expected_causes.items()}


def test_single_daily_tick_is_compared_only_with_adjacent_days(spark):
    prices = {0: "$1", 1: "$50", 2: "$2", 20: "$900", 40: "$3"}
    quotes_df = make_df(
        spark,
        "raw_quotes",
        [quote(at(days=day), price=price) for day, price in prices.items()],
    )
    deviations = {
        row["quote_time"]: row["price"]
        for row in collect_rows(anomalies.tick_deviations(quotes_df))
    }
    assert (
        deviations[at(days=1)] == pytest.approx(np.log(25))
        and deviations[at(days=20)] == 0
    )
