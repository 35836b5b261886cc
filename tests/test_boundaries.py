"""Boundary-value tests for thresholds, checked against hand-computed results."""

from quotelake.plans.archive.faults import (
    check_reported_changes,
    find_gaps,
    find_price_outliers,
)
from quotelake.plans.prices.bars import weight_by_time
from quotelake.plans.prices.risk import find_max_drawdowns, find_volume_spikes
from quotelake.plans.prices.trailing import cross_rates, trailing_statistics
from quotelake.streaming.jumps import stream_price_jumps
from quotelake.streaming.prices import stream_swing_alerts
from tests.support import (
    append_to_table,
    at,
    make_df,
    make_message,
    quote,
    collect_rows,
)

MICROSECOND = 1e-6


def make_numbered_quotes(ticks):
    """Build numbered quotes from (coin, time, price) tuples with optional trailing (field, value) overrides."""
    return [
        quote(time, coin, price, serial, **dict(overrides))
        for serial, (coin, time, price, *overrides) in enumerate(ticks)
    ]


def archive(spark, *ticks):
    return make_df(spark, "raw_quotes", make_numbered_quotes(ticks))


def write_price_move_messages(data_dir, moves):
    """Write two quote messages per coin, with quote times one second apart."""
    ticks = [
        (coin, at(second), price)
        for coin, prices in moves.items()
        for second, price in enumerate(prices)
    ]
    return append_to_table(
        data_dir,
        "quote_messages",
        [
            make_message(*offset_and_quote)
            for offset_and_quote in enumerate(make_numbered_quotes(ticks))
        ],
    )


def collect_sorted_tuples(df, *columns):
    return sorted(tuple(row.values()) for row in collect_rows(df.select(*columns)))


def test_gap_requires_more_than_7200_seconds(spark):
    quotes = archive(
        spark,
        ("A", at(0), "$1"),
        ("A", at(7_200), "$2"),
        ("A", at(14_400 + MICROSECOND), "$3"),
    )
    assert collect_sorted_tuples(
        find_gaps(quotes), "gap_start", "gap_seconds", "price_after"
    ) == [(at(7_200), 7_200.000001, 3)]


def test_price_jump_requires_at_least_five_percent(spark, tmp_path):
    moves = {
        "up": ("$0.20", "$0.21"),
        "down": ("$0.20", "$0.19"),
        "vast": ("$1000000000T", "$1050000000T"),
        "nearly up": ("$0.20", "$0.209999999999"),
        "nearly down": ("$0.20", "$0.190000000001"),
        "nearly vast": ("$1000000000T", "$1049999999.999999999999T"),
    }
    assert collect_sorted_tuples(
        stream_price_jumps(spark, write_price_move_messages(tmp_path, moves)), "coin"
    ) == [("down",), ("up",), ("vast",)]


def test_swing_alert_requires_at_least_two_percent_of_low_price(spark, tmp_path):
    moves = {"swing": ("$0.51", "$0.50"), "nearly": ("$0.50", "$0.509999999999")}
    assert set(
        collect_sorted_tuples(
            stream_swing_alerts(spark, write_price_move_messages(tmp_path, moves)),
            "coin",
        )
    ) == {("swing",)}


def test_outlier_requires_more_than_two_percent_and_ten_median_deviations(spark):
    stable_prices = [100] * 5 + [102, 98, "102.000000000001", "97.999999999999"]
    volatile_prices = [99, 99, 100, 100, 100, 101, 101, 110, "89.999999999999"]
    ticks = [
        (coin, at(), f"${price}")
        for coin, prices in (("A", stable_prices), ("B", volatile_prices))
        for price in prices
    ]
    actual = collect_sorted_tuples(
        find_price_outliers(archive(spark, *ticks)), "coin", "price", "median_deviation"
    )
    assert actual == [
        ("A", 97.999999999999, 0),
        ("A", 102.000000000001, 0),
        ("B", 89.999999999999, 1),
    ]


def test_reported_change_uses_24_to_25_hour_baseline_and_two_point_tolerance(spark):
    cases = {
        "too young": (at(-MICROSECOND, hours=24), "$110", "10"),
        "too old": (at(MICROSECOND, hours=25), "$110", "10"),
        "low": (at(hours=24), "$110", "8"),
        "high": (at(hours=25), "$110", "12"),
        "too low": (at(hours=24), "$110", "7.999999999999"),
        "too high": (at(hours=25), "$110", "12.000000000001"),
        "vast": (at(hours=24), "$1020000000T", "0"),
        "vast and off": (at(hours=24), "$1020000000.000000000001T", "0"),
    }
    baseline_ticks = [
        (coin, at(), "$1000000000T" if "vast" in coin else "$100") for coin in cases
    ]
    ticks = [
        (coin, time, price, ("change_24h", change))
        for coin, (time, price, change) in cases.items()
    ]
    assert dict(
        collect_sorted_tuples(
            check_reported_changes(archive(spark, *baseline_ticks, *ticks)),
            "coin",
            "is_mismatch",
        )
    ) == {
        **dict.fromkeys(("low", "high", "vast"), False),
        **dict.fromkeys(("too low", "too high", "vast and off"), True),
    }


def test_trailing_24h_window_excludes_lower_bound_and_includes_ties(spark):
    ticks = [
        (at(), "$1"),
        (at(MICROSECOND), "$2"),
        (at(hours=24), "$3"),
        (at(hours=24), "$7"),
        (at(hours=49), "$5"),
    ]
    statistics_df = trailing_statistics(
        archive(spark, *(("A", *tick) for tick in ticks))
    )
    assert collect_sorted_tuples(
        statistics_df, "price", "n_ticks", "mean_price", "low_price", "high_price"
    ) == [
        (1, 1, 1, 1, 1),
        (2, 2, 1.5, 1, 2),
        (3, 3, 4, 2, 7),
        (5, 1, 5, 5, 5),
        (7, 3, 4, 2, 7),
    ]


def test_price_is_forward_filled_for_at_most_one_hour(spark):
    rank_override = ("coin_rank", "2")
    time_by_price = {
        "$1": at(-MICROSECOND),
        "$2": at(),
        "$3": at(3_600),
        "$5": at(3_600 + MICROSECOND),
    }
    quotes = archive(
        spark,
        ("LEAD", at(), "$4"),
        *(("B", time, price, rank_override) for price, time in time_by_price.items()),
    )
    rates = dict(
        collect_sorted_tuples(
            cross_rates(quotes).filter("coin = 'B'"), "quote_time", "cross_rate"
        )
    )
    assert rates == dict(zip(time_by_price.values(), (None, 0.5, 0.75, None)))
    weighted_df = weight_by_time(
        archive(spark, ("A", at(minutes=-30), "$1"), ("A", at(hours=5), "$4"))
    )
    assert collect_sorted_tuples(weighted_df, "covered_seconds", "weighted_price") == [
        (1_800, 1),
        (5_400, 3),
    ]


def test_volume_spike_requires_at_least_twice_the_median(spark):
    volumes = {
        "spike": ("$1", "$2", "$9", "$4"),
        "nearly": ("$1", "$2", "$9", "$3.999999999999"),
    }
    daily_volumes = [
        (coin, day, volume)
        for coin, coin_volumes in volumes.items()
        for day, volume in enumerate(coin_volumes)
    ]
    quotes = archive(
        spark,
        *(
            (coin, at(days=day), "$1", ("volume_24h", volume))
            for coin, day, volume in daily_volumes
        ),
    )
    assert collect_sorted_tuples(find_volume_spikes(quotes), "coin", "spike_ratio") == [
        ("spike", 2)
    ]


def test_drawdown_ends_when_price_recovers_to_peak(spark):
    prices = ("$8", "$8", "$2", "$7.999999999999", "$8", "$9", "$3")
    drawdowns_df = find_max_drawdowns(
        archive(spark, *(("A", at(step), price) for step, price in enumerate(prices)))
    )
    assert collect_sorted_tuples(
        drawdowns_df, "max_drawdown", "peak_time", "trough_time", "recovery_time"
    ) == [(0.75, at(0), at(2), at(4))]
