import pyarrow.parquet as pq
import pytest

from quotelake.cli import main
from quotelake.sources.stored import StoredTable
from tests.support import append_to_table, make_listing_page


@pytest.fixture
def spark(spark):
    """Yield the shared session, then restore its config so CLI settings do not leak into later tests."""
    original_conf = spark.conf.getAll
    yield spark
    for name, _ in spark.conf.getAll.items() - original_conf.items():
        if spark.conf.isModifiable(name):
            (
                spark.conf.set(name, original_conf[name])
                if name in original_conf
                else spark.conf.unset(name)
            )


def test_stages_read_upstream_output_directories(spark, tmp_path, capsys):
    data_dir = append_to_table(
        tmp_path / "data", "listing_pages", [make_listing_page(1, 1, 1, range(1, 9))]
    )
    inbox_arg = f"--inbox={tmp_path}/in box"
    lake_arg = f"--lake={tmp_path}/the lake"

    def make_stream_args(name):
        return [
            f"--topic-folder={tmp_path}/topic",
            f"--checkpoint={tmp_path}/checkpoints/{name}",
            "--drain",
        ]

    main(["snapshots", f"--data={data_dir}", inbox_arg, "--limit=3"])
    main(
        [
            "relay",
            inbox_arg,
            f"--output={tmp_path}/receipts",
            *make_stream_args("relay"),
        ]
    )
    main(["ingest", lake_arg, *make_stream_args("ingest")])
    main(["backfill", inbox_arg, lake_arg])
    main(
        [
            "sql",
            "SELECT `Rank`, `Market Cap` FROM quotes ORDER BY 1",
            lake_arg,
            f"--save={tmp_path}/answer",
        ]
    )
    assert pq.read_table(tmp_path / "answer").to_pydict() == {
        "Rank": ["1", "2", "3"],
        "Market Cap": [" 2 5B"] * 3,
    }

    main(["catalog", lake_arg, "--table=from_cli"])
    assert "Change (24h)" in capsys.readouterr().out
    assert spark.table("from_cli").count() == 3
    main(
        [
            "sql",
            "SELECT count(uuid) AS n FROM quotes",
            lake_arg,
            f"--save={tmp_path}/by_catalog",
        ]
    )
    assert pq.read_table(tmp_path / "by_catalog").to_pydict() == {"n": [3]}


def test_remaining_commands_dispatch_to_their_jobs(spark, tmp_path):
    data_arg = f"--data={tmp_path}"
    inbox_arg = f"--inbox={tmp_path}/chain/inbox"
    lake_arg = f"--lake={tmp_path}/chain/lake"
    append_to_table(tmp_path, "listing_pages", [make_listing_page(1, 1, 1, [1, 2])])
    append_to_table(tmp_path, "pages", [{"page_id": 1, "html": "<p>one<p>two"}])
    append_to_table(tmp_path, "history_rows", [])

    def run_and_count_rows(table, *command, is_stream=True):
        output_dir = tmp_path / f"output of {command[0]}"
        stream_args = [
            f"--topic-folder={tmp_path}/chain/topic",
            f"--checkpoint={tmp_path}/at/{command[0]}",
            "--drain",
        ]
        main([*command, f"--output={output_dir}", *(stream_args if is_stream else [])])
        return StoredTable(spark, output_dir / table).read().count()

    main(["chain", data_arg, f"--output={tmp_path}/chain"])
    main(
        [
            "extract",
            data_arg,
            "--rows=p",
            "--field=bold=b::text",
            f"--save={tmp_path}/rows",
        ]
    )
    assert pq.read_table(tmp_path / "rows").num_rows == 2
    assert run_and_count_rows("quarantine", "watch", "quarantine") == 2
    assert run_and_count_rows("history", "merge", data_arg) == 2
    assert run_and_count_rows("records", "confirm", inbox_arg) == 2
    assert run_and_count_rows("", "drain", inbox_arg, is_stream=False) == 1
    assert run_and_count_rows("quotes", "compact", lake_arg, is_stream=False) == 2
