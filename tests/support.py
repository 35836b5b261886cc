"""Test data builders and helpers for comparing results."""

import itertools
import json
import math
import uuid
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quotelake.operators.lookup import BROADCAST_LIMIT_SETTING
from quotelake.schema import QUOTE_KEYS
from quotelake.sources.files import Folder
from quotelake.sources.tables import SCHEMAS
from quotelake.specs import load_sql_spec, prepend_shared_definitions

START = datetime(2025, 3, 24, tzinfo=UTC)
UUID_EPOCH = datetime(1582, 10, 15, tzinfo=UTC)
# Disable broadcast joins so that every join uses the strategy it would use on large data.
NO_BROADCASTS = {
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ltz": pa.timestamp("us", "UTC"),
}


def at(seconds=0.0, **timedelta_kwargs):
    return START + timedelta(seconds=seconds, **timedelta_kwargs)


def make_uuid(time, serial=0, collector=1):
    timestamp_100ns = (time - UUID_EPOCH) // timedelta(microseconds=1) * 10
    fields = (
        timestamp_100ns & 0xFFFFFFFF,
        timestamp_100ns >> 32 & 0xFFFF,
        timestamp_100ns >> 48,
        serial >> 8 & 0x3F,
        serial & 0xFF,
        collector,
    )
    return str(uuid.UUID(fields=fields, version=1))


def uuid_to_datetime(uuid_str):
    return UUID_EPOCH + timedelta(microseconds=uuid.UUID(uuid_str).time // 10)


def quote(time, symbol="AAA", price="$1.00", serial=0, collector=1, **fields):
    defaults = {
        "coin_rank": "1",
        "coin_name": f"{symbol} coin",
        "symbol": symbol,
        "price": price,
        "market_cap": "$1.5B",
        "volume_24h": "$1,000",
        "change_1h": "0.10",
        "change_24h": "-1.25",
        "change_7d": "3.00",
        "uuid": make_uuid(time, serial, collector),
    }
    return defaults | fields


def make_record(fields):
    return {QUOTE_KEYS[name]: value for name, value in fields.items()}


def make_message(offset, value, partition=0, sent_at=START, key=b"1"):
    value = json.dumps(make_record(value)) if isinstance(value, dict) else value
    return {
        "partition_id": partition,
        "msg_offset": offset,
        "topic": "quotes",
        "msg_time": sent_at,
        "msg_key": key,
        "msg_value": value.encode() if isinstance(value, str) else value,
    }


def make_inbox_file(file_id, content, name=None, folder="inbox", modified_at=START):
    text = (
        json.dumps([make_record(fields) for fields in content], indent=4)
        if isinstance(content, list)
        else content
    )
    name = name or f"20250324_{file_id:06d}.json"
    return {
        "file_id": file_id,
        "folder": folder,
        "file_name": name,
        "modified_at": modified_at,
        "file_text": text,
    }


def make_listing_page(
    page_id, crawl_id, page_no, ranks, next_link=None, fetched=START, without_cap=0
):
    """Build a listing page with one row per rank, omitting the market cap from the first `without_cap` rows."""
    format_cell = '<td class="cmc-table__cell--sort-by__{}">{}'.format
    market_cap_cell = format_cell(
        "market-cap", '<span class="chpohi sc-11478e5d-0">$2.5B</span>'
    )
    rows = (
        f"<tr class=cmc-table-row>{format_cell('rank', f'<div>{rank}</div>')}{format_cell('symbol', '<div>A&quot;Ξ</div>')}"
        + market_cap_cell * (pos >= without_cap)
        for pos, rank in enumerate(ranks)
    )
    link = (
        ""
        if next_link is None
        else f'<ul><li class="pagination__item--next"><a href="{next_link}">Next</a></ul>'
    )
    return {
        "page_id": page_id,
        "crawl_id": crawl_id,
        "page_no": page_no,
        "url": f"https://site.example/list/?page={page_no}",
        "fetched_at": fetched,
        "html": f"<table>{''.join(rows)}</table>{link}",
    }


def make_arrow_table(table_name, rows):
    columns = (column.split() for column in SCHEMAS[table_name].split(", "))
    return pa.Table.from_pylist(
        list(rows), pa.schema({column: ARROW_TYPES[dtype] for column, dtype in columns})
    )


def make_df(spark, table_name, rows):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def append_to_table(data_dir, table_name, rows):
    """Append one Parquet file to a table in `data_dir`. A running stream picks it up as new input."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )
    return str(data_dir)


def read_table_rows(data_dir, table_name):
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def collect_rows(df):
    """Collect the rows of a DataFrame as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def count_rows_read(spark, action):
    """Run `action` and return the total rows read from files and caches, according to Spark's stage metrics."""
    context = spark.sparkContext._jsc.sc()

    def iter_stages():
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages_newest_first = (
            context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )
        while stages_newest_first.hasNext():
            yield stages_newest_first.next()

    baseline_stage_id = next(iter_stages()).stageId()
    action()
    new_stages = itertools.takewhile(
        lambda stage: stage.stageId() > baseline_stage_id, iter_stages()
    )
    return sum(stage.inputRecords() for stage in new_stages)


@contextmanager
def settings(spark, values):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@contextmanager
def stopping_at_commit(number, after):
    """Inject a failure just before commit `number` (1-based), or just after it if `after`, and expect the block to raise."""
    original_reveal = Folder.reveal
    commit_counter = itertools.count(1)

    def reveal_with_failure(folder, staged, name):
        should_fail = next(commit_counter) == number
        if after or not should_fail:
            original_reveal(folder, staged, name)
        if should_fail:
            raise ConnectionError("stopped by the test")

    with mock.patch.object(Folder, "reveal", reveal_with_failure), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def run_sql_spec(query, data_dir):
    """Run the SQL specification of `query` on the tables in `data_dir` and return the expected rows."""
    return _run_sql(load_sql_spec(query), data_dir)


def run_sql_with_definition(data_dir, definition_name, statement):
    """Run a statement that depends on one of the shared SQL definitions."""
    return _run_sql(
        prepend_shared_definitions(f"-- uses: {definition_name}\n{statement}"), data_dir
    )


def _run_sql(statement, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = connection.sql(statement)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(actual, expected):
    """Assert that a DataFrame or list of dicts matches `expected`, ignoring row order and floating-point rounding."""
    actual = actual if isinstance(actual, list) else collect_rows(actual)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        _normalize_and_sort(actual), _normalize_and_sort(expected)
    ):
        assert list(actual_row) == list(expected_row)
        assert all(
            _is_close(actual_row[name], expected_row[name]) for name in expected_row
        ), f"{actual_row} != {expected_row}"


def _normalize_and_sort(rows):
    def normalize_value(name, value):
        if isinstance(value, datetime):
            return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value
        return (
            json.loads(value)
            if name == "msg_value" and isinstance(value, str)
            else value
        )

    def sort_key(row):
        non_float_values = [
            str(value) for value in row.values() if not isinstance(value, float)
        ]
        return non_float_values, [
            value for value in row.values() if isinstance(value, float)
        ]

    return sorted(
        (
            {name: normalize_value(name, value) for name, value in row.items()}
            for row in rows
        ),
        key=sort_key,
    )


def _is_close(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-13)
    return actual == expected and type(actual) is type(expected)
