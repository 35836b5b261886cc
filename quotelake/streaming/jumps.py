"""Alerts for price jumps between consecutive ticks, updated when ticks arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from quotelake.functions.clock import MINUTE, period_number
from quotelake.functions.values import differs_by_at_least, ratio
from quotelake.operators.messages import parse_quotes
from quotelake.operators.ordered import with_running_aggregates, running_max
from quotelake.operators.ticks import TICK_ORDER, by_day, select_typed_ticks
from quotelake.sources.stored import TOMBSTONE_COLUMN, MicroBatchId, StoredTable
from quotelake.sources.topics import MessageSource, RecordedTopic
from quotelake.streaming.runner import DEFAULT_INTERVAL, replay, start_foreach_batch
from quotelake.streaming.surroundings import SlicedSeries
from quotelake.workspace import materialize_as_parquet

# Deduplicating on these columns is safe: a duplicate follows a tick with the same price, so it can't alert.
_TICK_COLUMNS = ("coin", "quote_day", *TICK_ORDER)
_ALERT_KEY = ("coin", "uuid", "exact_price")
_SLICE_SECONDS = 5 * MINUTE


def start_price_jumps(
    spark: SparkSession,
    topic: MessageSource,
    output: str,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
    basis_points: int = 500,
) -> StreamingQuery:
    """Maintain `<output>/alerts` with ticks whose price moved at least `basis_points` from the previous tick.

    All ticks are stored in `<output>/ticks`, which is committed last so that a replayed batch
    identifies the same ticks as new.
    """

    def update_alerts(batch_df: DataFrame, batch_id: MicroBatchId) -> None:
        slice_index = period_number("quote_time", _SLICE_SECONDS)
        tick_history = SlicedSeries(
            spark, f"{output}/ticks", slice_index, slice_index * _SLICE_SECONDS
        )
        if tick_history.table.holds(batch_id):
            return
        ticks = materialize_as_parquet(
            batch_df.distinct().withColumn("is_new", lit(True))
        )
        if tick_history.table.exists:
            combined_ticks = ticks.unionByName(
                tick_history.around(ticks).withColumn("is_new", lit(False))
            )
            ticks = materialize_as_parquet(
                combined_ticks.groupBy(*_TICK_COLUMNS).agg(
                    F.min("is_new").alias("is_new")
                )
            )
        StoredTable(spark, f"{output}/alerts", _ALERT_KEY).add(
            _compute_alert_changes(ticks, basis_points), batch_id
        )
        tick_history.add(ticks.filter("is_new").select(*_TICK_COLUMNS), batch_id)

    ticks = select_typed_ticks(
        parse_quotes(topic.stream(spark), ["uuid", "symbol", "price"])
    ).select("*", by_day())
    return start_foreach_batch(ticks, update_alerts, checkpoint, interval)


def _compute_alert_changes(ticks: DataFrame, basis_points: int) -> DataFrame:
    """Check new ticks and their successors for jumps, emitting tombstones to retract stale successor alerts."""
    previous_tick = running_max(struct(*TICK_ORDER, "is_new"), include_own_row=False)
    ticks_with_previous = with_running_aggregates(
        ticks, ["coin"], TICK_ORDER, before=previous_tick
    )
    candidates = ticks_with_previous.filter("is_new or before.is_new").withColumn(
        "is_jump", differs_by_at_least("price", "before.price", basis_points)
    )
    return candidates.filter("is_jump or not is_new").select(
        "coin",
        "uuid",
        "quote_time",
        col("price").cast("double"),
        col("before.quote_time").alias("previous_time"),
        col("before.price").cast("double").alias("previous_price"),
        (ratio("price", "before.price") - 1).alias("jump"),
        col("price").alias("exact_price"),
        "quote_day",
        (~col("is_jump")).alias(TOMBSTONE_COLUMN),
    )


def stream_price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the whole topic and return the active alerts for price jumps of five percent or more."""
    output = replay(spark, start_price_jumps, RecordedTopic(data_dir))
    return (
        StoredTable(spark, f"{output}/alerts").read().drop("exact_price", "quote_day")
    )
