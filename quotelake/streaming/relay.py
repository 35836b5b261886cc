"""Publish inbox records to the quote topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quotelake.operators.messages import decode_messages, parse_quotes
from quotelake.operators.snapshots import (
    build_file_receipts,
    records_to_messages,
    with_records,
)
from quotelake.sources.inbox import FileSource, RecordedInbox, require_own_inbox
from quotelake.sources.stored import MicroBatchId, StoredTable
from quotelake.sources.topics import ParquetTopic, Topic
from quotelake.streaming.runner import (
    AVAILABLE_NOW,
    with_cached_batch,
    replay,
    start_foreach_batch,
)
from quotelake.workspace import new_shared_dir

POLL_INTERVAL = "2 seconds"


def start_relay(
    spark: SparkSession,
    inbox: FileSource,
    topic: Topic,
    receipts: str,
    checkpoint: str,
    interval: str | None = POLL_INTERVAL,
    clean_up: bool = False,
) -> StreamingQuery:
    """Publish every record in each new snapshot, keyed by coin rank.

    A file is recorded in the `receipts` table once all its records are published, and only then
    does `clean_up` remove it. Unreadable files are retained, recorded with an error and don't block others.
    Record order is preserved within each file; files are published in parallel.
    """
    require_own_inbox(inbox, clean_up)

    def publish_batch(files: DataFrame, batch_id: MicroBatchId) -> None:
        receipts_table = StoredTable(spark, receipts)
        if not receipts_table.holds(batch_id):
            topic.publish(records_to_messages(files), batch_id)
            receipts_table.add(build_file_receipts(files), batch_id)
        if clean_up:
            inbox.remove(files.filter("read_error is null"))

    def start_query(files: DataFrame) -> StreamingQuery:
        return start_foreach_batch(
            with_records(files, ["coin_rank"]),
            with_cached_batch(publish_batch),
            checkpoint,
            interval,
        )

    return inbox.watch(
        spark, checkpoint, start_query, follow=interval is not AVAILABLE_NOW
    )


def inbox_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay the inbox to an empty topic and return the messages with their source records."""
    topic = ParquetTopic(new_shared_dir(spark, "topic"))
    replay(spark, start_relay, RecordedInbox(data_dir), topic)
    messages = parse_quotes(
        decode_messages(topic.read(spark)), ["uuid", "symbol", "price"]
    )
    return messages.selectExpr(
        "partition_id as file_id",
        "int(msg_offset) as pos",
        "msg_key",
        "msg_value",
        "uuid",
        "symbol",
        "price",
    )
