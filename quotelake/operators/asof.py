"""As-of joins: match each row to the nearest earlier or later event, without a range join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, unix_micros, when, xxhash64

from quotelake.functions.clock import MICROS_PER_SECOND
from quotelake.operators.ordered import (
    SLICE_COLUMN,
    with_running_aggregates,
    running_max,
    running_min,
)


def fill_nearest_event(
    timeline: DataFrame,
    keys: Sequence[str],
    time_column: str,
    within_seconds: int,
    forward: bool = False,
) -> DataFrame:
    """Fill the struct column `event` in rows where it is null, and return only those rows.

    Each row gets the nearest event with the same `keys` at or before its timestamp, or at or after
    it if `forward` is set. Ties resolve to the greatest event, or the least if `forward` is set.
    The result is null if no event is within `within_seconds`.
    """
    is_event = col("event").isNotNull()
    timestamped_event = when(is_event, struct(col(time_column).alias("time"), "event"))
    # On equal timestamps, events must come first in the scan direction.
    # The hash allows rows with the same timestamp to be spread over several slices.
    order = [
        time_column,
        is_event if forward else ~is_event,
        xxhash64(*timeline.columns),
    ]
    nearest = (
        running_min(timestamped_event).backwards()
        if forward
        else running_max(timestamped_event)
    )
    with_nearest = with_running_aggregates(timeline, keys, order, _nearest=nearest)
    gap_micros = F.abs(unix_micros(time_column) - unix_micros("_nearest.time"))
    matched_event = when(
        gap_micros <= within_seconds * MICROS_PER_SECOND, col("_nearest.event")
    )
    return (
        with_nearest.filter(~is_event)
        .withColumn("event", matched_event)
        .drop("_nearest", SLICE_COLUMN)
    )


def asof_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_column: str,
    within_seconds: int,
    forward: bool = False,
) -> DataFrame:
    """Add the struct column `event` to `df`, holding the nearest row of `events` without its join keys."""
    payload = struct(*(name for name in events.columns if name not in keys))
    timeline = df.unionByName(
        events.select(*keys, time_column, payload.alias("event")),
        allowMissingColumns=True,
    )
    return fill_nearest_event(timeline, keys, time_column, within_seconds, forward)
