"""Tests for relaying and draining the inbox using real directories. The corrupt files are synthetic."""

import json
import os
import time
from pathlib import Path

import pytest

from quotelake.plans.inbox.drain import (
    drain_inbox,
    read_drained_records,
    read_rejected_files,
)
from quotelake.sources.files import resolve_task_folder
from quotelake.sources.inbox import InboxFolder, WorkingInbox
from quotelake.streaming.relay import start_relay
from tests.support import (
    at,
    make_df,
    make_inbox_file,
    quote,
    collect_rows,
    settings,
    stopping_at_commit,
)

FILES = {
    "a/20250324_000000.json": json.dumps(
        [{"Rank": 2, "Extra": [1.5, None]}, {"Name": "Đồng"}], ensure_ascii=False
    ).encode(),
    "a/copy of 100%.json": b'[{"Rank": " 1 "}]',
    "a/output.json": b"[][]",
    "b/c/cut.json": b'[{"Rank": "\xff',
    "b/lone.json": b'{"Rank": "1"}',
    "none.json": b"[]",
    "notes.txt": b'[{"Rank": "9"}]',
}
REJECTED = {
    "cut.json": ("malformed", FILES["b/c/cut.json"]),
    "lone.json": ("not_an_array", FILES["b/lone.json"]),
}
# The relay commits its file index first, then the messages, then the receipts.
PUBLICATION = 2


def fill(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return InboxFolder(folder)


def list_inbox_files(inbox):
    return [
        path
        for path in Path(inbox.path.removeprefix("file:")).rglob("*")
        if path.is_file()
    ]


def read_rejections(spark, store_dir):
    return {
        row["file_name"]: (row["reason"], row["content"])
        for row in collect_rows(read_rejected_files(spark, store_dir))
    }


@pytest.fixture
def working_inbox(spark):
    files = [
        make_inbox_file(1, [quote(at()), quote(at(1))]),
        make_inbox_file(2, "[{"),
        make_inbox_file(3, "[]", "output.json"),
    ]
    return WorkingInbox(make_df(spark, "inbox_files", files))


def test_object_store_config_propagates_to_tasks(spark):
    # The credentials and endpoint are fake; no connection is made.
    s3_config = {
        "access.key": "made-up-id",
        "secret.key": "shared",
        "bucket.quotes.secret.key": "made-up-key",
    }
    s3_config |= {
        "endpoint": "store.example:9000",
        "endpoint.region": "eu-west-1",
        "connection.ssl.enabled": "false",
    }
    with settings(
        spark, {f"fs.s3a.{name}": value for name, value in s3_config.items()}
    ):
        folder = resolve_task_folder(spark, "s3a://quotes/inbox/")
    task_options = (
        spark.sparkContext.parallelize([0], 1)
        .map(lambda _: folder.open().__reduce__()[1][0])
        .first()
    )
    option_names = ("access_key", "secret_key", "endpoint_override", "region", "scheme")
    assert [task_options[name] for name in option_names] == [
        "made-up-id",
        "made-up-key",
        "store.example:9000",
        "eu-west-1",
        "http",
    ]
    assert folder.root == "quotes/inbox" and "made-up-key" not in repr(folder)


def test_drain_removes_working_copies_only_after_commit(spark, tmp_path, working_inbox):
    with stopping_at_commit(1, after=False):
        drain_inbox(spark, working_inbox, tmp_path, clean_up=True)
    assert len(list_inbox_files(working_inbox)) == 3
    drain_inbox(spark, working_inbox, tmp_path, clean_up=True)
    assert len(list_inbox_files(working_inbox)) == 1
    assert read_drained_records(spark, tmp_path).count() == 2


def test_remove_reports_failures_and_continues(spark, working_inbox):
    (undeletable_path,) = (
        path for path in list_inbox_files(working_inbox) if path.name == "1.json"
    )
    undeletable_path.unlink()
    (undeletable_path / "now a folder").mkdir(parents=True)
    failures = collect_rows(
        working_inbox.remove(
            spark.createDataFrame([(1,), (2,), (99,)], "file_id bigint")
        )
    )
    assert [row["file_id"] for row in failures] == [1]
    assert len(list_inbox_files(working_inbox)) == 1


def test_second_drain_ingests_only_new_files(spark, tmp_path):
    inbox = fill(tmp_path / "inbox", FILES | {"empty.json": b""})
    store_dir = tmp_path / "store"
    drain_inbox(spark, inbox, store_dir)
    fill(tmp_path / "inbox", {"_later.json": b'[{"Rank": "7"}]'})
    report = {
        row["file_name"]: row
        for row in collect_rows(drain_inbox(spark, inbox, store_dir))
    }

    assert sorted(
        row["coin_rank"] or ""
        for row in collect_rows(read_drained_records(spark, store_dir))
    ) == ["", " 1 ", "2", "7"]
    assert read_rejections(spark, store_dir) == REJECTED | {
        "empty.json": ("empty", b"")
    }
    assert {name for name, row in report.items() if row["outcome"] == "ignored"} == {
        "output.json",
        "notes.txt",
    }
    assert report["cut.json"]["folder"] == "b/c"
