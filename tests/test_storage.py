"""Test stored tables and the batch jobs that maintain them."""

from datetime import date
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from quotelake import workspace
from quotelake.plans.archive.typed import write_typed_quotes
from quotelake.plans.history.versions import close_history
from quotelake.plans.prices.bars import update_daily_bars
from quotelake.schema import HISTORY_KEYS
from quotelake.sources.stored import MicroBatchId, StoredTable
from quotelake.sources.tables import read_history
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    quote,
    collect_rows,
    stopping_at_commit,
)

MONDAY = date(2025, 3, 24)
TUESDAY = date(2025, 3, 25)


def make_changes_df(spark, *rows):
    return spark.createDataFrame(
        list(rows), "key string, quote_day date, value int, _withdrawn boolean"
    )


def values(df):
    return sorted((row["key"], row["value"]) for row in collect_rows(df))


def test_upserts_deletes_and_replays(spark, tmp_path):
    table = StoredTable(spark, tmp_path, ["key"], max_writes=2)
    table.add(
        make_changes_df(
            spark,
            ("a", MONDAY, 1, False),
            ("b", MONDAY, 1, False),
            ("c", None, 1, False),
        ),
        MicroBatchId("s", 0),
    )
    table.add(
        make_changes_df(spark, ("a", MONDAY, 2, False), ("b", MONDAY, None, True)),
        MicroBatchId("s", 1),
    )
    stale_table = StoredTable(spark, tmp_path)
    table.add(make_changes_df(spark, ("a", MONDAY, 9, False)), MicroBatchId("s", 1))
    assert values(table.read()) == [("a", 2), ("c", 1)]
    assert table.unused_folders() == []

    table.add(
        make_changes_df(spark, ("b", MONDAY, 3, False)),
        MicroBatchId("another stream", 0),
    )
    assert values(StoredTable(spark, tmp_path).read([MONDAY, TUESDAY])) == [
        ("a", 2),
        ("b", 3),
    ]
    assert values(table.read([None])) == [("c", 1)]
    assert len(table.unused_folders()) == 2
    assert values(stale_table.read()) == [("a", 2), ("c", 1)]
    with pytest.raises(FileExistsError, match="another writer"):
        stale_table.add(make_changes_df(spark, ("z", MONDAY, 0, False)))


def test_reopened_table_loads_latest_commit(spark, tmp_path):
    for batch_id in range(10):
        table = StoredTable(spark, tmp_path, max_writes=4)
        assert table.holds(MicroBatchId("s", batch_id - 1)) and not table.holds(
            MicroBatchId("s", batch_id)
        )
        table.add(
            spark.range(batch_id, batch_id + 1, numPartitions=1),
            MicroBatchId("s", batch_id),
        )
    assert sorted(
        row["id"] for row in collect_rows(StoredTable(spark, tmp_path).read())
    ) == list(range(10))


def test_rows_are_rewritten_once_per_tier_not_per_compaction(spark, tmp_path):
    table = StoredTable(spark, tmp_path, max_writes=2)
    for batch_id in range(30):
        table.add(
            spark.range(100 * batch_id, 100 * batch_id + 100, numPartitions=1),
            MicroBatchId("s", batch_id),
        )
    assert sorted(row["id"] for row in collect_rows(table.read())) == list(range(3_000))
    rows_written = sum(
        pq.read_metadata(path).num_rows for path in tmp_path.glob("write=*/*.parquet")
    )
    assert rows_written == 3_000 + 3_000 + 2_700 + 2_700
    assert len(table.read().inputFiles()) == 2


def test_tombstone_survives_compaction_of_newer_writes(spark, tmp_path):
    table = StoredTable(spark, tmp_path, ["key"], max_writes=1)
    table.replace(
        make_changes_df(spark, ("a", MONDAY, 1, False), ("b", MONDAY, 1, False))
    )
    table.add(
        make_changes_df(spark, ("a", MONDAY, None, True), ("b", MONDAY, 2, False))
    )
    table.add(make_changes_df(spark, ("b", MONDAY, 3, False)))
    assert len(table.unused_folders()) == 2 and values(table.read()) == [("b", 3)]


def test_temporary_tables_removes_only_tables_created_in_context(spark):
    def get_table_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file:")).parent

    persistent_dir = get_table_dir(workspace.materialize_as_parquet(spark.range(1)))
    with workspace.temporary_tables():
        temp_dir = get_table_dir(workspace.materialize_as_parquet(spark.range(1)))
        assert temp_dir.exists()
    assert persistent_dir.exists() and not temp_dir.exists()


def test_table_overwrite_is_atomic_and_idempotent(spark, tmp_path):
    untimed_quote = quote(at(), uuid="N/A")
    quotes_df = make_df(
        spark,
        "raw_quotes",
        [quote(at()), quote(at()), quote(at(days=1)), untimed_quote],
    )
    initial_rows = collect_rows(write_typed_quotes(quotes_df, tmp_path))
    initial_paths = set(tmp_path.rglob("*"))
    with stopping_at_commit(2, after=False):
        write_typed_quotes(quotes_df.limit(1), tmp_path)
    assert_same_rows(StoredTable(spark, tmp_path / "quotes").read(), initial_rows)
    assert_same_rows(write_typed_quotes(quotes_df, tmp_path), initial_rows)
    assert collect_rows(StoredTable(spark, tmp_path / "untimed").read()) == [
        untimed_quote
    ]
    assert {f"quote_day={MONDAY}", f"quote_day={TUESDAY}"} <= {
        path.name for path in initial_paths
    }
    assert initial_paths <= set(tmp_path.rglob("*"))


def test_late_quotes_overwrite_only_affected_daily_bar_partitions(spark, tmp_path):
    quotes = [quote(at(days=day), price=f"${day + 1}") for day in range(5)]
    update_daily_bars(make_df(spark, "raw_quotes", quotes), tmp_path / "bars")
    with_late_quote_df = make_df(
        spark, "raw_quotes", [*quotes, quote(at(days=2, hours=5), price="$30")]
    )
    updated_df = update_daily_bars(
        with_late_quote_df, tmp_path / "bars", late_days=[date(2025, 3, 26)]
    )
    assert_same_rows(
        updated_df,
        collect_rows(update_daily_bars(with_late_quote_df, tmp_path / "anew")),
    )
    assert len(list(tmp_path.glob("bars/*/quote_day=*"))) == 5 + 2


def test_close_history_is_idempotent(spark, awkward_dir, tmp_path):
    history_df = read_history(spark, awkward_dir)
    repaired_df = close_history(history_df, tmp_path)
    quarantined_rows = collect_rows(StoredTable(spark, tmp_path / "set_aside").read())
    assert repaired_df.columns == list(HISTORY_KEYS)
    assert quarantined_rows and all(
        row["start_date"] is None or (row["symbol"] or "").strip() in "N/A"
        for row in quarantined_rows
    )
    assert_same_rows(close_history(repaired_df, tmp_path), collect_rows(repaired_df))


def test_cluster_workspace_requires_shared_checkpoint_dir():
    spark = mock.Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    spark.conf.get.return_value = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(spark)
    spark.conf.get.return_value = "hdfs:///shared"
    workspace.get_shared_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")
