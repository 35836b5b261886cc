"""Ingestion of inbox files into tables, with a status report for every file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quotelake.operators.snapshots import (
    build_file_receipts,
    explode_records,
    with_records,
)
from quotelake.sources.inbox import InboxFolder, WorkingInbox, require_own_inbox
from quotelake.sources.stored import StoredTable
from quotelake.sources.tables import read_table
from quotelake.workspace import new_shared_dir

# For a folder inbox, `file_id` is only a hash of the path and may collide across billions of files.
_FILE_ID_COLUMNS = ["file_id", "folder", "file_name"]


def drain_inbox(
    spark: SparkSession, inbox: InboxFolder, table_path: str, clean_up: bool = False
) -> DataFrame:
    """Ingest the records of new snapshots and the raw bytes of rejected files, and return each file's status.

    A file's records and receipt are committed atomically in one row, so an interrupted or repeated
    run never ingests a file twice. With `clean_up`, stored files are then deleted from the inbox;
    failed deletions are reported in `removal_error`.
    """
    require_own_inbox(inbox, clean_up)
    table = StoredTable(spark, table_path)
    listing = inbox.listing(spark)
    new_files = (
        listing.join(table.read(), _FILE_ID_COLUMNS, "anti")
        if table.exists
        else listing
    )
    table.add(build_file_receipts(with_records(inbox.read(new_files)), "records"))

    receipts = table.read().select(*_FILE_ID_COLUMNS, "outcome", "n_records")
    if clean_up:
        failures = inbox.remove(
            table.read().filter("outcome = 'consumed' or content is not null")
        )
        remaining = inbox.listing(spark).join(failures, "file_id", "left")
    else:
        remaining = listing.withColumn("error", lit(None).cast("string"))
    return (
        listing.select(*_FILE_ID_COLUMNS)
        .join(receipts, _FILE_ID_COLUMNS, "left")
        .join(
            remaining.selectExpr(
                *_FILE_ID_COLUMNS, "true as still_in_inbox", "error as removal_error"
            ),
            _FILE_ID_COLUMNS,
            "left",
        )
        .fillna({"outcome": "ignored", "n_records": 0, "still_in_inbox": False})
    )


def read_drained_records(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the quotes ingested by `drain_inbox`."""
    return explode_records(
        StoredTable(spark, table_path).read(), "file_id", "folder", "file_name"
    )


def read_rejected_files(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the files quarantined by `drain_inbox` or the relay, with their raw content and rejection reason."""
    rejected = (
        StoredTable(spark, table_path).read().filter(col("outcome") == "rejected")
    )
    return rejected.select("file_id", "folder", "file_name", "reason", "content")


def inbox_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain a working copy of the inbox and report the outcome for each file."""
    inbox = WorkingInbox(read_table(spark, data_dir, "inbox_files"))
    return drain_inbox(
        spark, inbox, new_shared_dir(spark, "drained"), clean_up=True
    ).drop("removal_error")
