"""Tests for column expressions. All IDs and strings, including the corrupt ones, are synthetic."""

import json
import random
import uuid
from datetime import UTC, datetime
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit, transform

from quotelake.functions import clock, json_text, uuids, values
from quotelake.operators.json_records import with_object_members, with_object_fields
from tests.support import at, collect_rows, uuid_to_datetime

few_examples = settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def evaluate(spark, expression, inputs, schema="x string"):
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return [
        row["y"]
        for row in collect_rows(
            spark.createDataFrame(rows, schema).select(expression.alias("y"))
        )
    ]


def assert_evaluates_to(spark, expression, cases, schema="x string"):
    assert dict(zip(cases, evaluate(spark, expression, cases, schema))) == cases


def test_uuid_extraction_accepts_only_valid_v1_formats(spark):
    example = "c232ab00-9414-11ec-b3c8-9f6bdeced846"
    timestamp = datetime(2022, 2, 22, 19, 22, 22, tzinfo=UTC)
    valid = [
        example,
        example.upper(),
        f"{{{example}}}",
        f"urn:uuid:{{{example}}}",
        example.replace("-", ""),
    ]
    invalid = [
        None,
        "",
        "N/A",
        example[:-1],
        f"{example}\n",
        f"{{{example}",
        example.replace("-11ec", "-41ec"),
    ]
    cases = dict.fromkeys(valid, timestamp) | dict.fromkeys(invalid)
    cases["13814000-1dd2-11b2-8000-000000000000"] = datetime(1970, 1, 1, tzinfo=UTC)
    cases["13813fff-1dd2-11b2-8000-000000000000"] = datetime(
        1969, 12, 31, 23, 59, 59, 999_999, UTC
    )
    cases["00000009-0000-1000-8000-000000000000"] = datetime(1582, 10, 15, tzinfo=UTC)
    assert_evaluates_to(spark, uuids.extract_uuid_timestamp("x"), cases)
    assert_evaluates_to(
        spark,
        uuids.extract_uuid_node("x"),
        dict.fromkeys(valid, "9f6bdeced846") | dict.fromkeys(invalid),
    )


def test_strict_uuid_timestamp_error_includes_invalid_id(spark):
    with pytest.raises(Exception, match="uuid holds no time: N/A"):
        evaluate(spark, uuids.extract_uuid_timestamp("x", strict=True), ["N/A"])


def test_generated_v1_uuids_are_unique_and_encode_timestamp(spark):
    positions = (0, 1, 16_383, 16_384, 163_839, 163_840, 163_841, 327_680, 2**31 - 1)
    rows = [
        (at(0.999999), source, pos)
        for source in (0, 1, -1, 1 << 48, (1 << 63) - 1)
        for pos in positions
    ]
    generated_ids = evaluate(
        spark,
        uuids.generate_uuid_v1("t", "s", "p"),
        rows,
        "t timestamp, s bigint, p int",
    )
    assert len(set(generated_ids)) == len(rows)
    assert {
        (uuid.UUID(s).version, str(uuid.UUID(s)) == s, uuid_to_datetime(s))
        for s in generated_ids
    } == {(1, True, at(0.999999))}


def test_timestamp_format_and_parse_ignore_session_timezone_and_dst_gap(spark):
    timestamp = datetime(2025, 3, 30, 0, 30, 59, 999_999, UTC)
    assert_evaluates_to(
        spark,
        clock.format_timestamp("x"),
        {timestamp: "2025-03-30 00:30:59", None: None},
        "x timestamp",
    )
    assert_evaluates_to(
        spark,
        clock.format_timestamp("x", "America/New_York"),
        {timestamp: "2025-03-29 20:30:59"},
        "x timestamp",
    )
    invalid = dict.fromkeys(
        [
            "2025-02-30 00:00:00",
            "2025-03-30 24:00:00",
            "2025-03-30",
            " 2025-03-30 00:30:59",
        ]
    )
    assert_evaluates_to(
        spark,
        clock.parse_utc_timestamp("x"),
        {"2025-03-30 00:30:59": timestamp.replace(microsecond=0)} | invalid,
    )


def test_replace_special_chars_emits_one_space_per_code_point(spark):
    cases = {
        "$1,204.50": " 1 204 50",
        "-$3.2T": "  3 2T",
        "N/A": "N A",
        "🔺é_\n1": "    1",
        "": "",
        None: None,
    }
    assert_evaluates_to(spark, values.replace_special_chars("x"), cases)


def test_parse_amount_returns_exact_decimal_or_null(spark):
    cases = {
        " $1,204.50 ": Decimal("1204.5"),
        "$1.75T": Decimal("1.75e12"),
        "$0.000000000001": Decimal("1e-12"),
        "$0.000000000001K": Decimal("1e-9"),
        "$99,999,999,999,999.999999999999T": Decimal(10**26 - 1),
        "$0": Decimal(0),
    }
    invalid = [
        "1",
        "$1,00",
        "$1.",
        "$.5",
        "$1b",
        "$1 K",
        "-$1",
        "$1\n",
        "$١",
        "$100,000,000,000,000",
        "$1E3",
    ]
    assert_evaluates_to(spark, values.parse_amount("x"), cases | dict.fromkeys(invalid))


def test_parses_sanitized_amounts(spark):
    market_cap_cases = {
        " 3 1B": Decimal("3.1e9"),
        " 1 204 50 ": Decimal("1204.5"),
        " 7": 7,
        " 1  2": None,
        "N A": None,
        " ": None,
    }
    assert_evaluates_to(
        spark,
        values.parse_sanitized_amount("x", suffix=True),
        market_cap_cases | {" 1" * 50_000: None},
    )
    assert_evaluates_to(
        spark,
        values.parse_sanitized_amount("x", fraction=False),
        {" 1 204 500": 1_204_500, " 3 1B": None},
    )


def test_threshold_comparison_is_exact_at_boundaries(spark):
    tiny, huge = Decimal("1e-12"), Decimal("1e25")
    cases = {
        (51 * tiny, 50 * tiny): True,
        (101 * tiny, 100 * tiny): False,
        (Decimal("1020000") - tiny, Decimal("1000000")): False,
        (Decimal("0.98"), Decimal(1)): True,
        (2 * huge, huge): True,
        (huge + 1, huge): False,
        (Decimal(102 * 10**19 - 1), Decimal(10**21)): False,
        (Decimal(102 * 10**19), Decimal(10**21)): True,
        (Decimal(98 * 10**23 + 1), huge): False,
        (Decimal(98 * 10**23), huge): True,
    }
    assert_evaluates_to(
        spark,
        values.differs_by_at_least("a", "b", 200),
        cases,
        f"a {values.DECIMAL_TYPE}, b {values.DECIMAL_TYPE}",
    )


def test_large_amounts_retain_full_precision(spark):
    meets_threshold = values.differs_by_at_least(
        values.parse_amount("x"), values.parse_amount(lit("$1000000000T")), 500
    )
    assert_evaluates_to(
        spark,
        meets_threshold,
        {"$1049999999.999999999999T": False, "$1050000000T": True},
    )
    difference = values.subtract_exact(
        values.parse_amount("x"), values.parse_amount(lit("$0.000000000001"))
    )
    assert_evaluates_to(
        spark, difference, {"$20000000000000T": Decimal(f"1{'9' * 25}.{'9' * 12}")}
    )


def test_compare_products_is_exact_at_any_magnitude(spark):
    rng, cases = random.Random(1), {}
    for _ in range(300):
        a, b = (
            rng.choice((1, -1)) * rng.randrange(10 ** rng.randint(1, 38) - 2)
            for _ in range(2)
        )
        c, d = rng.choice(
            [(b, a), (a + 1, b - 1), (a, b + 1), (a // 10**9, b), (-a, -b)]
        )
        cases[tuple(map(Decimal, (a, b, c, d)))] = (a * b > c * d) - (a * b < c * d)
        cases[tuple(map(Decimal, (a, a, a - 1, a + 1)))] = 1
    schema = ", ".join(f"{name} decimal(38,0)" for name in "abcd")
    assert_evaluates_to(
        spark, values.compare_products(*map(col, "abcd")), cases, schema
    )


def test_json_parsing_requires_single_complete_object(spark):
    cases = {
        '{"a": 1.50, "A": "x"}': {"a": "1.5"},
        ' {"a": "first", "a": {"b": [1, null]}} ': {"a": '{"b":[1,null]}'},
        "{}": {"a": None},
    }
    invalid = [
        None,
        "",
        "null",
        "[{}]",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": "1", "b": "',
    ]
    invalid += ['{"a":"1"},null]junk', '{"a":"1"},{"a":"2"}]', '{"a":"1"},null']
    input_df = spark.createDataFrame(
        [(text,) for text in (*cases, *invalid)], "x string"
    )
    parsed = collect_rows(with_object_fields(input_df, "x", {"a": "a"}))
    assert {row["x"]: {"a": row["a"]} for row in parsed if row["is_object"]} == cases
    assert [row["a"] for row in parsed if not row["is_object"]] == [None] * len(invalid)


json_values = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(),
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(st.text(), children, max_size=2),
    max_leaves=3,
)
JSON_TYPE_NAMES = {
    str: "string",
    bool: "boolean",
    int: "number",
    float: "number",
    list: "array",
    dict: "object",
}


@few_examples
@given(
    st.lists(
        st.dictionaries(st.text(), json_values, max_size=3), min_size=25, max_size=25
    )
)
def test_object_members_preserve_keys_and_json_types(spark, objects):
    json_strings = [
        *map(json.dumps, objects),
        r'{"a": 1, "b": "1", "a": "\\", "c": {"k": 1, "k": 2}, "d": "true"}',
    ]
    members_df = with_object_members(
        spark.createDataFrame([(text,) for text in json_strings], "x string"), "x"
    )
    key_type_pairs = transform(
        "members",
        lambda m: array(
            json_text.unmark_key(m.key), json_text.get_marked_json_type(m.value)
        ),
    )
    expected = [
        [
            [key, JSON_TYPE_NAMES.get(type(value), "null")]
            for key, value in json.loads(text).items()
        ]
        for text in json_strings
    ]
    assert [
        sorted(actual) for (actual,) in members_df.select(key_type_pairs).collect()
    ] == list(map(sorted, expected))
