"""Tests for lake cataloging and maintenance using a real directory. The malformed lines are synthetic."""

import json

import pytest

from quotelake.plans.lake.catalog import (
    catalog_lake,
    register_lake,
    register_from_stored_schema,
)
from quotelake.plans.lake.upkeep import backfill_lake, compact_lake
from quotelake.sources.lake import LakeFolder, read_records
from quotelake.sources.stored import StoredTable
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    make_inbox_file,
    quote,
    collect_rows,
    make_uuid,
)


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "lake").mkdir()
    line = f'{{"Rank": 1, "Price": " 1 50", "uuid": "{make_uuid(at())}"}}\n'
    (tmp_path / "lake" / "first.json").write_text(
        f'{line}\n{line}{{"Rank": "cut\n[{{}}]\n'
    )
    return tmp_path / "lake"


def test_catalog_refresh_discovers_new_files_and_columns(spark, folder):
    catalog_lake(spark, LakeFolder(folder), "refreshed")
    assert spark.table("refreshed").dtypes == [
        ("Rank", "bigint"),
        ("Price", "string"),
        ("uuid", "string"),
    ]

    (folder / "second.json").write_text(
        '{"Rank": 2.5, "price": "low", "a`b.c\'": true, "Tags": ["x"], '
        '"${env:HOME}": [], "From": {"VOID": null, "a b": 1}}\n'
    )
    catalog_lake(spark, LakeFolder(folder), "refreshed")
    (new_row,) = collect_rows(spark.sql("SELECT * FROM refreshed WHERE Rank > 1"))
    assert new_row == {
        "Rank": 2.5,
        "Price": None,
        "uuid": None,
        "price_": "low",
        "a`b.c'": True,
        "Tags": ["x"],
        "${env:HOME}": [],
        "From": {"VOID": None, "a b": 1},
    }


def test_explicit_schema_overrides_inference(spark, folder):
    register_lake(
        spark, LakeFolder(folder), "explicit", "Rank int, `Market Cap` string"
    )
    assert (
        collect_rows(spark.table("explicit")) == [{"Rank": 1, "Market Cap": None}] * 2
    )


def test_compaction_quarantines_malformed_lines_and_is_idempotent(
    spark, folder, tmp_path
):
    first_run_rows = collect_rows(
        compact_lake(spark, LakeFolder(folder), tmp_path / "out")
    )
    assert_same_rows(
        compact_lake(spark, LakeFolder(folder), tmp_path / "out"), first_run_rows
    )
    assert [(row["price"], row["n_copies"]) for row in first_run_rows] == [(" 1 50", 2)]
    quarantined_rows = collect_rows(
        StoredTable(spark, tmp_path / "out" / "unreadable").read()
    )
    assert {row["line"] for row in quarantined_rows} == {'{"Rank": "cut', "[{}]"}
    assert [path.name for path in folder.iterdir()] == ["first.json"]


def test_backfill_is_idempotent_and_append_only(spark, folder):
    original_stat = (folder / "first.json").stat()
    files = [
        make_inbox_file(1, [quote(at()), quote(at(1), price="$2")]),
        make_inbox_file(2, [quote(at(2), price="$3")]),
    ]
    for n_files in (1, 2, 2):
        backfill_lake(
            make_df(spark, "inbox_files", files[:n_files]), LakeFolder(folder)
        )
    prices = sorted(
        row["price"] for row in collect_rows(read_records(spark, LakeFolder(folder)))
    )
    assert prices == [" 1 50", " 1 50", " 2", " 3"]
    assert (folder / "first.json").stat().st_mtime_ns == original_stat.st_mtime_ns
    assert spark.read.json(str(folder)).filter("uuid is not null").count() == 4


def test_new_session_registers_stored_schema_without_scanning(spark, folder, tmp_path):
    catalog_lake(spark, LakeFolder(folder), temporary=True, store=tmp_path / "catalog")
    (folder / "second.json").write_text('{"Rank": 7, "Unseen": 1}\n')
    new_session = spark.newSession()
    register_from_stored_schema(
        new_session, LakeFolder(folder), tmp_path / "catalog", "kept", temporary=True
    )
    assert new_session.table("kept").dtypes == [
        ("Rank", "bigint"),
        ("Price", "string"),
        ("uuid", "string"),
    ]
    assert collect_rows(new_session.sql("SELECT sum(Rank) AS total FROM kept")) == [
        {"total": 9}
    ]


def test_all_keys_of_wide_records_are_profiled_and_queryable(spark, folder):
    wide_record = {f"k{i}": i for i in range(10_001)}
    (folder / "wide.json").write_text(
        f"{json.dumps(wide_record | {'Inner': wide_record})}\n"
    )
    profile = collect_rows(
        catalog_lake(spark, LakeFolder(folder), "wide", temporary=True)
    )
    assert {row["column_name"] for row in profile} == {
        *wide_record,
        "Inner",
        "Rank",
        "Price",
        "uuid",
    }
    actual_df = spark.sql(
        "SELECT k1, all_keys['k9999'] AS last, `Inner`['k7'] AS nested FROM wide WHERE k0 = 0"
    )
    assert collect_rows(actual_df) == [{"k1": 1, "last": "9999", "nested": "7"}]
