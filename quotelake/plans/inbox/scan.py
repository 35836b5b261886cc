"""Read-only reports on snapshot files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, posexplode_outer, size, when

from quotelake.functions.uuids import is_uuid_v1
from quotelake.operators.lookup import Lookup
from quotelake.operators.messages import parse_quotes
from quotelake.operators.ordered import with_running_aggregates, running_sum
from quotelake.operators.snapshots import explode_records, with_records
from quotelake.schema import QUOTE_COLUMNS
from quotelake.sources.tables import read_messages, read_table
from quotelake.workspace import materialize


def scan_snapshots(files: DataFrame) -> DataFrame:
    """Return all snapshot records, numbered within each folder by file name and position.

    Offsets are computed on one narrow row per file, partitioned into file name ranges, so a folder
    of any size is distributed across many tasks.
    """
    parsed = materialize(
        with_records(files).filter(size("records") > 0).drop("file_text")
    )
    counts = parsed.select(
        "file_id", "folder", "file_name", size("records").alias("n_records")
    )
    start_offset = running_sum("n_records", include_own_row=False)
    offsets = with_running_aggregates(
        counts, ["folder"], ["file_name", "file_id"], sent_before=start_offset
    )
    with_offsets = Lookup.of(offsets.select("file_id", "sent_before"), "file_id").join(
        parsed, keys_like=counts
    )
    send_order = (col("sent_before") + col("pos") + 1).alias("send_order")
    records = explode_records(
        with_offsets, "file_id", "folder", "file_name", "sent_before"
    )
    return records.select(
        "file_id", "folder", "file_name", "pos", send_order, *QUOTE_COLUMNS
    )


def check_deliveries(files: DataFrame, messages: DataFrame) -> DataFrame:
    """Reconcile each snapshot with the topic, reporting its published record count and the position to resume from."""
    published = (
        parse_quotes(messages, ["uuid"])
        .filter(is_uuid_v1("uuid"))
        .select("uuid", lit(True).alias("is_sent"))
    )
    snapshots = with_records(files, ["uuid"]).filter(col("records").isNotNull())
    records = snapshots.select(
        "file_id", "file_name", posexplode_outer("records.uuid").alias("pos", "uuid")
    )
    counts = (
        Lookup.of(published.distinct(), "uuid")
        .join(records, "left")
        .groupBy("file_id", "file_name")
        .agg(
            count("pos").alias("n_records"),
            count(when(~is_uuid_v1("uuid"), col("pos"))).alias("n_untraceable"),
            count("is_sent").alias("n_published"),
            F.min(when(col("is_sent").isNull(), col("pos"))).alias("resume_pos"),
        )
    )
    status = (
        when(col("n_records") == 0, "empty")
        .when(col("n_published") == col("n_records"), "complete")
        .when(col("n_published") == 0, "pending")
        .otherwise("partial")
    )
    return counts.select(*counts.columns[:-1], status.alias("status"), "resume_pos")


def snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the inbox into a single table of quotes, numbered in send order."""
    return scan_snapshots(read_table(spark, data_dir, "inbox_files"))


def inbox_delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each snapshot was published to the topic fully, partially or not at all."""
    return check_deliveries(
        read_table(spark, data_dir, "inbox_files"), read_messages(spark, data_dir)
    )
