"""Look up the stored rows adjacent to a micro-batch, at a cost that doesn't grow with history.

A late row must be inserted between its coin's previous and next rows, which may be days apart.
One index records the days on which a coin has rows, and another the time slices within those days.
Only the time ranges of the slices adjacent to the batch are then read from the table itself.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit

from quotelake.functions.clock import HOUR
from quotelake.operators.lookup import Lookup
from quotelake.sources.stored import (
    DAY_COLUMN,
    SECOND,
    MicroBatchId,
    StoredTable,
    collect_distinct_days,
)
from quotelake.workspace import materialize_as_parquet

_MAX_PERIODS = 32


def build_overlap_filter(
    df: DataFrame, start_col: str = SECOND, margin_seconds: int = 0
) -> Column:
    """Build a pushdown predicate matching at least the stored rows within `margin_seconds` of any row in `df`.

    On both sides, a row spans the interval from `start_col` to `_second`, in epoch seconds.
    """
    hourly_bounds = sorted(
        df.groupBy(floor(col(start_col) / HOUR))
        .agg(F.min(start_col), F.max(SECOND))
        .collect()
    )
    # Split ranges only at the largest gaps to keep the predicate small.
    indices_by_gap = sorted(
        range(1, len(hourly_bounds)),
        key=lambda i: hourly_bounds[i - 1][2] - hourly_bounds[i][1],
    )
    split_points = sorted({0, *indices_by_gap[: _MAX_PERIODS - 1], len(hourly_bounds)})
    time_ranges = (
        (hourly_bounds[start][1], max(bounds[2] for bounds in hourly_bounds[start:end]))
        for start, end in zip(split_points, split_points[1:])
    )
    predicates = [
        f"{SECOND} >= {low - margin_seconds}L and {start_col} <= {high + margin_seconds}L"
        for low, high in time_ranges
    ]
    return expr(" or ".join(predicates) or "false")


class SlicedSeries:
    """A time series table at `path`, organized by `coin` and `quote_day`, with sidecar day and slice indexes.

    `slices` must increase monotonically with row order. `slice_start` is a slice's start time in epoch seconds.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        slices: Column,
        slice_start: Column,
        keys: Sequence[str] = (),
    ):
        self.table = StoredTable(spark, path, keys)
        self._days = StoredTable(spark, f"{path}_days")
        self._index = StoredTable(spark, f"{path}_slices")
        self._slices = slices
        self._slice_start = slice_start

    def around(self, df: DataFrame) -> DataFrame:
        """Return the stored rows in the slices of `df` and in the nearest non-empty slice on either side."""
        affected_slices = materialize_as_parquet(self._slices_of(df))
        nearby_days = _with_adjacent_entries(
            _distinct_coin_days(affected_slices), self._days.read(), "day"
        )
        # Rows without a valid day can sort anywhere, so they require a full index scan.
        stored_slices = self._index.read(
            {None, *collect_distinct_days(nearby_days, "day")}
            if None not in collect_distinct_days(affected_slices)
            else None
        )
        nearby_slices = Lookup.of(
            _with_adjacent_entries(affected_slices, stored_slices, "slice"),
            "coin",
            "slice",
        )
        overlap_filter = build_overlap_filter(
            nearby_slices.table.withColumnRenamed("start", SECOND)
        )
        return self.table.read(
            collect_distinct_days(nearby_slices.table),
            lambda stored: nearby_slices.join(
                stored.filter(overlap_filter).withColumn("slice", self._slices), "semi"
            ),
        )

    def add(self, df: DataFrame, batch_id: MicroBatchId | None = None) -> None:
        """Write `df`, updating the indexes first: any entries left by an interrupted batch belong to that same batch."""
        slices = materialize_as_parquet(self._slices_of(df))
        new_days = (
            _distinct_coin_days(slices).subtract(self._days.read())
            if self._days.exists
            else _distinct_coin_days(slices)
        )
        self._days.add(new_days, batch_id)
        self._index.add(slices, batch_id)
        self.table.add(df.withColumn(SECOND, self._slice_start), batch_id)

    def _slices_of(self, df: DataFrame) -> DataFrame:
        return df.select(
            "coin",
            DAY_COLUMN,
            self._slices.alias("slice"),
            self._slice_start.alias("start"),
        ).distinct()


def _distinct_coin_days(slices: DataFrame) -> DataFrame:
    return slices.select("coin", col(DAY_COLUMN).alias("day")).distinct()


def _with_adjacent_entries(
    affected_entries: DataFrame, stored_entries: DataFrame, order_col: str
) -> DataFrame:
    """Return the affected index entries plus the previous and next stored entries for the same coin."""
    candidates = stored_entries.join(affected_entries, "coin", "semi").withColumn(
        "is_touched", lit(False)
    )
    entries = affected_entries.withColumn("is_touched", lit(True)).unionByName(
        candidates
    )
    entries = entries.groupBy(*affected_entries.columns).agg(
        F.max("is_touched").alias("is_touched")
    )
    is_near = F.max("is_touched").over(
        Window.partitionBy("coin").orderBy(order_col).rowsBetween(-1, 1)
    )
    return (
        entries.withColumn("is_near", is_near)
        .filter("is_near")
        .select(*affected_entries.columns)
    )
