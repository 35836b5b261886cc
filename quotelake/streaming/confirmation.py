"""Confirm that inbox records are published to the topic within a deadline.

A stream-stream join would need watermarks to emit unconfirmed records, and would match every
duplicate record with every resend. Instead, both sides are stored by their uuid timestamp, and each
micro-batch is as-of joined against the stored rows in the time ranges it covers.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from quotelake.functions.clock import MINUTE, seconds_between, to_utc_date
from quotelake.functions.uuids import extract_uuid_timestamp
from quotelake.operators.asof import asof_join
from quotelake.operators.lookup import Lookup
from quotelake.operators.messages import parse_quotes
from quotelake.operators.snapshots import explode_records, with_records
from quotelake.sources.inbox import FileSource, RecordedInbox
from quotelake.sources.stored import (
    SECOND,
    MicroBatchId,
    StoredTable,
    collect_distinct_days,
)
from quotelake.sources.topics import MessageSource, RecordedTopic
from quotelake.streaming.runner import (
    DEFAULT_INTERVAL,
    AVAILABLE_NOW,
    with_cached_batch,
    replay,
    start_foreach_batch,
)
from quotelake.streaming.surroundings import build_overlap_filter

_RECORD_COLUMNS = ("file_id", "pos", "uuid", "quote_day", "at")
_SEND_COLUMNS = ("uuid", "quote_day", "at")


def start_delivery_confirmation(
    spark: SparkSession,
    inbox: FileSource,
    topic: MessageSource,
    output: str,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
    deadline_seconds: int = 10 * MINUTE,
) -> StreamingQuery:
    """Upsert each timestamped record into `<output>/records` with its first matching message within the deadline.

    Either side may arrive first, with no limit on the lag between them.
    """

    def confirm_batch(batch_df: DataFrame, batch_id: MicroBatchId) -> None:
        records_table = StoredTable(
            spark, f"{output}/records", ["file_id", "pos", "uuid"]
        )
        sends_table = StoredTable(spark, f"{output}/sends")
        if sends_table.holds(batch_id):
            return
        batch_df = batch_df.filter("quote_day is not null")
        new_sends = batch_df.filter("file_id is null").select(*_SEND_COLUMNS)
        candidate_records = batch_df.filter("file_id is not null").selectExpr(
            *_RECORD_COLUMNS,
            "cast(null as timestamp_ltz) as confirmed_at",
            "true as is_new",
        )
        candidate_sends = new_sends
        if sends_table.exists:
            stored_records, stored_sends = _read_matching_uuids(
                batch_df, records_table, sends_table
            )
            candidate_records = candidate_records.unionByName(
                stored_records.selectExpr(
                    *_RECORD_COLUMNS, "confirmed_at", "false as is_new"
                )
            )
            candidate_sends = candidate_sends.unionByName(stored_sends)
        records_table.add(
            _with_epoch_second(
                _build_confirmations(
                    candidate_records, candidate_sends, deadline_seconds
                )
            ),
            batch_id,
        )
        sends_table.add(_with_epoch_second(new_sends), batch_id)

    def start_query(files: DataFrame) -> StreamingQuery:
        records = explode_records(
            with_records(files, ["uuid"]), "file_id", "modified_at"
        )
        messages = parse_quotes(topic.stream(spark), ["uuid"]).select(
            "uuid", col("msg_time").alias("at")
        )
        events = records.withColumnRenamed("modified_at", "at").unionByName(
            messages, allowMissingColumns=True
        )
        events_with_day = events.withColumn(
            "quote_day", to_utc_date(extract_uuid_timestamp("uuid"))
        )
        return start_foreach_batch(
            events_with_day, with_cached_batch(confirm_batch), checkpoint, interval
        )

    return inbox.watch(
        spark, checkpoint, start_query, follow=interval is not AVAILABLE_NOW
    )


def _with_epoch_second(df: DataFrame) -> DataFrame:
    return df.withColumn(SECOND, unix_seconds(extract_uuid_timestamp("uuid")))


def _read_matching_uuids(batch_df: DataFrame, *tables: StoredTable) -> list[DataFrame]:
    batch_keys = Lookup.of(
        _with_epoch_second(batch_df.select("uuid", "quote_day").distinct()),
        "uuid",
        "quote_day",
    )
    days = collect_distinct_days(batch_keys.table)
    overlap_filter = build_overlap_filter(batch_keys.table)
    return [
        table.read(
            days, narrow=lambda df: batch_keys.join(df.filter(overlap_filter), "semi")
        )
        for table in tables
    ]


def _build_confirmations(
    records: DataFrame, sends: DataFrame, deadline_seconds: int
) -> DataFrame:
    """Build upserts for new records, and for stored records that now have a first or earlier confirmation."""
    matched = asof_join(
        records,
        sends.select("uuid", "at").distinct(),
        ["uuid"],
        "at",
        deadline_seconds,
        forward=True,
    )
    return matched.filter("is_new or not event.at <=> confirmed_at").select(
        "file_id",
        "pos",
        "uuid",
        col("event").isNotNull().alias("is_confirmed"),
        col("event.at").alias("confirmed_at"),
        seconds_between("at", "event.at").alias("delay_seconds"),
        "at",
        "quote_day",
    )


def stream_delivery_confirm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each inbox record was published within ten minutes."""
    output = replay(
        spark,
        start_delivery_confirmation,
        RecordedInbox(data_dir),
        RecordedTopic(data_dir),
    )
    return StoredTable(spark, f"{output}/records").read().drop("at", "quote_day")
