"""Maintain the history table as an SCD Type 2 dimension, merged incrementally from the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit, unix_seconds, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from quotelake.functions.clock import parse_utc_timestamp
from quotelake.operators.cleaning import as_history_rows
from quotelake.operators.messages import parse_quotes
from quotelake.operators.versions import (
    VERSION_KEY,
    close_versions,
    dedup_sort_key,
    deduplicate_versions,
    start_slice,
)
from quotelake.sources.stored import MicroBatchId, StoredTable
from quotelake.sources.tables import read_history
from quotelake.sources.topics import MessageSource, RecordedTopic
from quotelake.streaming.runner import DEFAULT_INTERVAL, replay, start_foreach_batch
from quotelake.streaming.surroundings import SlicedSeries
from quotelake.workspace import materialize_as_parquet


def start_history_merge(
    spark: SparkSession,
    topic: MessageSource,
    history: DataFrame,
    output: str,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Initialize `<output>/history` from `history` on the first run, then merge the topic into it.

    A batch's new versions and updates to adjacent versions are committed atomically, so readers
    always see exactly one current row per coin.
    """

    def open_table() -> SlicedSeries:
        slice_start = zeroifnull(
            unix_seconds(parse_utc_timestamp(concat(start_slice(), lit("0:00"))))
        )
        return SlicedSeries(
            spark, f"{output}/history", start_slice(), slice_start, VERSION_KEY
        )

    def merge_batch(batch_df: DataFrame, batch_id: MicroBatchId) -> None:
        target = open_table()
        if not target.table.holds(batch_id):
            incoming_df = materialize_as_parquet(_prepare_versions(batch_df, "topic"))
            target.add(
                materialize_as_parquet(
                    _compute_upserts(target.around(incoming_df), incoming_df)
                ),
                batch_id,
            )

    if not (target := open_table()).table.exists:
        target.add(
            materialize_as_parquet(close_versions(_prepare_versions(history, "table")))
        )
    return start_foreach_batch(
        as_history_rows(parse_quotes(topic.stream(spark))),
        merge_batch,
        checkpoint,
        interval,
    )


def _prepare_versions(history: DataFrame, origin: str) -> DataFrame:
    day = col("start_date").substr(1, len("yyyy-MM-dd")).try_cast("date")
    return deduplicate_versions(history).withColumns(
        {"origin": lit(origin), "quote_day": day}
    )


def _compute_upserts(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Compute the rows to upsert from the incoming versions and their adjacent stored versions.

    The successor of the last stored version in each range is not loaded. A new version can only
    move an end date earlier, so only earlier end dates are treated as updates.
    """
    sort_key = dedup_sort_key(
        (col("origin") == "topic").alias("_is_streamed"), col("origin")
    )
    is_stored = col("is_current").isNotNull()
    merged_df = (
        stored_df.unionByName(incoming_df, allowMissingColumns=True)
        .groupBy(*VERSION_KEY, "quote_day")
        .agg(
            F.min(sort_key).alias("_copy"),
            (~F.min(sort_key).eqNullSafe(F.min(when(is_stored, sort_key)))).alias(
                "_differs"
            ),
            F.min(when(col("is_current") == "N", col("end_date"))).alias("_stored_end"),
        )
    )
    versions = close_versions(merged_df.select("*", "_copy.*").drop("_copy"))
    ends_earlier = expr(
        "is_current = 'N' and (_stored_end is null or end_date < _stored_end)"
    )
    return versions.filter(col("_differs") | ends_earlier).select(*stored_df.columns)


def history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the whole topic into a working copy of the history table, and return its versions."""
    output = replay(
        spark,
        start_history_merge,
        RecordedTopic(data_dir),
        read_history(spark, data_dir),
    )
    versions = StoredTable(spark, f"{output}/history").read()
    return versions.select(
        "coin", "uuid", "start_date", "price", "end_date", "is_current", "origin"
    )
