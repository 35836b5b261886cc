"""Test that queries handle empty tables and the most extreme values the input formats allow."""

import pytest

from quotelake.queries import all_queries
from quotelake.sources.tables import SCHEMAS
from tests.support import (
    append_to_table,
    at,
    make_message,
    quote,
    collect_rows,
    uuid_to_datetime,
)

QUERIES = all_queries()
LARGEST = "$99,999,999,999,999.999999999999T"
SMALLEST = "$0.000000000001"
EARLIEST = "00000000-0000-1000-8000-000000000000"
LATEST = "ffffffff-ffff-1fff-bfff-ffffffffffff"
# Queries that use exact arithmetic on amounts or partition their output by day.
SENSITIVE_QUERIES = (
    "daily_bars",
    "history_merge",
    "max_drawdown",
    "price_outliers",
    "relative_strength",
    "reported_change_check",
    "stream_price_jumps",
    "stream_swing_alerts",
    "typed_quote_table",
    "volume_spikes",
)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table_name in SCHEMAS:
        append_to_table(data_dir, table_name, [])
    return str(data_dir)


@pytest.fixture(scope="module")
def extreme_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("extreme")
    quotes = [quote(at(), uuid=EARLIEST), quote(at(), uuid=LATEST)]
    for day in range(5):
        for step in range(9):
            price = LARGEST if (step == 4) == (day % 2 == 0) else SMALLEST
            overrides = {
                "volume_24h": LARGEST if day != 1 and day != 2 else SMALLEST,
                "change_24h": "-99999999999999.9",
            }
            quotes.append(
                quote(
                    at(days=day, minutes=40 * step),
                    price=price,
                    market_cap=price,
                    **overrides
                )
            )
    append_to_table(data_dir, "raw_quotes", quotes)
    append_to_table(data_dir, "history_rows", [])
    return append_to_table(
        data_dir,
        "quote_messages",
        [make_message(offset, fields) for offset, fields in enumerate(quotes)],
    )


@pytest.mark.parametrize("query", QUERIES)
def test_queries_handle_empty_tables(side_by_side, empty_dir, query):
    @side_by_side
    def check(spark, query):
        actual = [
            list(row.values()) for row in collect_rows(QUERIES[query](spark, empty_dir))
        ]
        assert actual == (
            [["all", 0, 0, 0, 0]] if query == "approx_distinct_counts" else []
        )


@pytest.mark.parametrize("query", SENSITIVE_QUERIES)
def test_extreme_values_do_not_overflow(side_by_side, extreme_dir, query):
    @side_by_side
    def check(spark, query):
        assert collect_rows(QUERIES[query](spark, extreme_dir))


def test_extreme_values_produce_hand_computed_results(spark, extreme_dir):
    def collect_sorted_column(query, column):
        return sorted(
            row[column] for row in collect_rows(QUERIES[query](spark, extreme_dir))
        )

    # Each day, the fifth of nine ticks is priced at the opposite extreme from the rest. The extremes alternate daily.
    assert collect_sorted_column("price_outliers", "quote_time") == [
        at(days=day, minutes=160) for day in range(5)
    ]
    assert collect_sorted_column("volume_spikes", "quote_day") == [at(days=3).date()]
    assert collect_sorted_column("reported_change_check", "is_mismatch") == [True] * 36
    assert collect_sorted_column("max_drawdown", "max_drawdown") == [1.0]
    jump_times = [
        at(days=day, minutes=minutes) for day in range(5) for minutes in (0, 160, 200)
    ]
    assert collect_sorted_column("stream_price_jumps", "quote_time") == [
        *jump_times,
        uuid_to_datetime(LATEST),
    ]
