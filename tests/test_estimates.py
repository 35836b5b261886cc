"""Test that approximate reports stay within their stated error bounds of the exact results."""

import math
from collections import Counter, defaultdict
from datetime import date

import pytest

from quotelake.plans.archive.profiles import (
    approx_distinct_counts,
    estimate_distinct,
    write_daily_sketches,
)
from quotelake.plans.topic.contents import (
    approx_frequent_coins,
    estimate_frequent_coins,
)
from quotelake.plans.topic.delivery import approx_delivery_lag
from tests.support import at, make_df, quote, collect_rows, run_sql_with_definition


def test_distinct_counts(spark, any_dir):
    exact = run_sql_with_definition(
        any_dir,
        "archive",
        """SELECT coalesce(quote_day::VARCHAR, 'all') AS day, count(*) AS n_rows, count(DISTINCT uuid) AS quotes,
                  count(DISTINCT coin) AS coins, count(DISTINCT collector) AS collectors
           FROM archive WHERE quote_time IS NOT NULL GROUP BY ROLLUP (quote_day)""",
    )
    estimates = {
        row["quote_day"]: row
        for row in collect_rows(approx_distinct_counts(spark, any_dir))
    }
    assert {day: row["n_rows"] for day, row in estimates.items()} == {
        row["day"]: row["n_rows"] for row in exact
    }
    for row in exact:
        for name in ("quotes", "coins", "collectors"):
            assert estimates[row["day"]][f"approx_{name}"] == pytest.approx(
                row[name], rel=0.05, abs=2
            )


def test_stored_sketches_support_date_range_queries(spark, tmp_path):
    write_daily_sketches(
        make_df(
            spark,
            "raw_quotes",
            [quote(at(days=day), coin) for day, coin in enumerate("ABBC")],
        ),
        tmp_path,
    )
    (total,) = collect_rows(
        estimate_distinct(spark, tmp_path, date(2025, 3, 25), date(2025, 3, 26)).filter(
            "quote_day = 'all'"
        )
    )
    assert (total["n_rows"], total["approx_quotes"], total["approx_coins"]) == (2, 2, 1)


def test_delivery_lag(spark, any_dir):
    lags_by_hour = defaultdict(list)
    for row in run_sql_with_definition(
        any_dir,
        "messages",
        "SELECT sent_at, quote_time FROM messages WHERE quote_time IS NOT NULL",
    ):
        lags_by_hour[f"{row['sent_at']:%F %H}"].append(
            (row["sent_at"] - row["quote_time"]).total_seconds()
        )
    estimates = collect_rows(approx_delivery_lag(spark, any_dir))
    assert len(estimates) == len(lags_by_hour)
    for row in estimates:
        lags = sorted(lags_by_hour[f"{row['hour_start']:%F %H}"])
        assert (row["n_messages"], row["n_negative"], row["max_lag"]) == (
            len(lags),
            sum(x < 0 for x in lags),
            lags[-1],
        )
        for percentile in (50, 95, 99):
            low = math.floor((percentile - 0.5) / 100 * len(lags))
            high = math.ceil((percentile + 0.5) / 100 * len(lags))
            assert lags[max(low, 1) - 1] <= row[f"p{percentile}_lag"] <= lags[high - 1]


def test_frequent_coins(spark, any_dir):
    exact = Counter(
        row["coin"]
        for row in run_sql_with_definition(
            any_dir, "messages", "SELECT coin FROM messages"
        )
        if row["coin"]
    )
    estimates = {
        row["coin"]: row for row in collect_rows(approx_frequent_coins(spark, any_dir))
    }
    assert {
        coin for coin, count in exact.items() if count >= 0.01 * exact.total()
    } <= set(estimates)
    for coin, row in estimates.items():
        assert row["total_messages"] == exact.total() <= 200 * exact[coin]
        assert abs(row["approx_messages"] - exact[coin]) <= 0.002 * exact.total()


def test_frequent_coins_when_cardinality_exceeds_sketch_capacity(spark):
    symbol_expr = "CASE WHEN id % 100 = 0 THEN 'ONE' WHEN id % 250 = 1 THEN 'RARE' ELSE string(id) END"
    messages_df = spark.range(200_000).selectExpr(
        f"binary(to_json(named_struct('Symbol', {symbol_expr}))) AS msg_value"
    )
    (row,) = collect_rows(estimate_frequent_coins(messages_df))
    assert (row["coin"], row["approx_messages"]) == (
        "ONE",
        pytest.approx(2_000, abs=400),
    )
