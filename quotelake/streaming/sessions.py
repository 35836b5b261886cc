"""Sessionize messages by collector.

Spark's built-in session windows require a watermark and only emit closed sessions. This
implementation also exposes open sessions and lets arbitrarily late messages merge two sessions.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    count_if,
    explode,
    expr,
    lit,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from quotelake.functions.clock import MINUTE, period_number, seconds_between
from quotelake.functions.uuids import extract_uuid_node, extract_uuid_timestamp
from quotelake.functions.values import is_amount
from quotelake.operators.messages import parse_quotes
from quotelake.sources.stored import SECOND, TOMBSTONE_COLUMN, MicroBatchId, StoredTable
from quotelake.sources.topics import MessageSource, RecordedTopic
from quotelake.streaming.runner import DEFAULT_INTERVAL, replay, start_foreach_batch
from quotelake.streaming.surroundings import build_overlap_filter
from quotelake.workspace import materialize_as_parquet

SESSION_KEY = ("collector", "session_start")
_START_SECOND = "_first_second"


def start_collector_sessions(
    spark: SparkSession,
    topic: MessageSource,
    table: str,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
    max_pause_seconds: int = 10 * MINUTE,
) -> StreamingQuery:
    """Start a stream that upserts collector sessions into `table`, splitting on gaps over `max_pause_seconds`.

    Messages in the same time bucket of that length always share a session, so each bucket is
    pre-aggregated to one row before sorting. Only stored sessions near the batch's event times are read.
    """

    def upsert_sessions(events: DataFrame, batch_id: MicroBatchId) -> None:
        session_table = StoredTable(spark, table, SESSION_KEY)
        if session_table.holds(batch_id):
            return
        period = period_number("session_start", max_pause_seconds).alias("period")
        partial_sessions = (
            events.filter("collector is not null")
            .groupBy("collector", period)
            .agg(*_session_aggregates())
            .drop("period")
        )
        partial_sessions = partial_sessions.withColumn("is_new", lit(True))
        if session_table.exists:
            partial_sessions = materialize_as_parquet(partial_sessions)
            # Sessions only grow, so if an old version of a session passes the filter, its newer versions do too.
            overlap_filter = build_overlap_filter(
                _with_epoch_seconds(partial_sessions), _START_SECOND, max_pause_seconds
            )
            stored_sessions = session_table.read(
                narrow=lambda df: df.filter(overlap_filter).join(
                    partial_sessions, "collector", "semi"
                )
            )
            partial_sessions = partial_sessions.unionByName(
                stored_sessions.withColumn("is_new", lit(False))
            )
        session_table.add(
            _with_epoch_seconds(
                _compute_session_changes(partial_sessions, max_pause_seconds)
            ),
            batch_id,
        )

    events = parse_quotes(topic.stream(spark), ["uuid", "price"]).select(
        extract_uuid_node("uuid").alias("collector"),
        extract_uuid_timestamp("uuid").alias("session_start"),
        extract_uuid_timestamp("uuid").alias("session_end"),
        lit(1).alias("n_messages"),
        when(is_amount("price", above_zero=True), 0).otherwise(1).alias("n_unpriced"),
    )
    return start_foreach_batch(events, upsert_sessions, checkpoint, interval)


def _with_epoch_seconds(sessions: DataFrame) -> DataFrame:
    return sessions.withColumns(
        {
            _START_SECOND: unix_seconds("session_start"),
            SECOND: unix_seconds("session_end"),
        }
    )


def _session_aggregates() -> list[Column]:
    aggregates = {
        "session_start": F.min,
        "session_end": F.max,
        "n_messages": F.sum,
        "n_unpriced": F.sum,
    }
    return [aggregate(name).alias(name) for name, aggregate in aggregates.items()]


def _compute_session_changes(
    partial_sessions: DataFrame, max_pause_seconds: int
) -> DataFrame:
    """Merge new and stored sessions within the allowed gap, emitting tombstones for superseded session keys."""
    collector_window = Window.partitionBy("collector").orderBy(
        "session_start", "is_new"
    )
    max_previous_end = F.max("session_end").over(
        collector_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flags = partial_sessions.withColumn(
        "after_pause",
        seconds_between(max_previous_end, "session_start") > max_pause_seconds,
    )
    merged_sessions = (
        with_gap_flags.withColumn(
            "session", count_if("after_pause").over(collector_window)
        )
        .groupBy("collector", "session")
        .agg(
            *_session_aggregates(),
            F.max("is_new").alias("is_new"),
            expr("collect_list(if(is_new, null, session_start)) as stored_starts"),
        )
        .filter("is_new")
    )
    session_starts = merged_sessions.withColumn(
        "start", explode(array_union("stored_starts", array("session_start")))
    )
    return session_starts.select(
        "collector",
        col("start").alias("session_start"),
        "session_end",
        "n_messages",
        "n_unpriced",
        (col("start") != col("session_start")).alias(TOMBSTONE_COLUMN),
    )


def stream_collector_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the entire topic and return each collector's sessions."""
    return StoredTable(
        spark, replay(spark, start_collector_sessions, RecordedTopic(data_dir))
    ).read()
