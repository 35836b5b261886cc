"""Skew-tolerant running aggregates that avoid sending all rows of a key to one task.

A window partitioned by coin would sort all of that coin's rows on one core, and one coin may account
for a third of the data, even within a minute. Rows are therefore range-partitioned into slices of
roughly equal size, and windows run within each slice. A key's aggregate from earlier slices is
prepended as a carry row, computed by a window over the per-slice totals.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    floor,
    lit,
    log1p,
    signum,
    spark_partition_id,
)

from quotelake.functions import ColumnOrName, as_column
from quotelake.functions.values import SCALE_FACTOR
from quotelake.session import parallelism
from quotelake.workspace import materialize_as_parquet

SLICE_COLUMN = "_slice"
# Slice boundaries are estimated by sampling. Using several slices per task evens out the sampling error.
_SLICES_PER_TASK = 2


@dataclass(frozen=True)
class Running:
    """A running aggregate over preceding or following rows. Including the current row also includes its ties."""

    value: Column
    aggregate: Callable[[Column], Column]
    include_own_row: bool
    if_empty: int | None = None
    is_backwards: bool = False

    def backwards(self) -> "Running":
        """Return the same aggregate with the sort order reversed."""
        return replace(self, is_backwards=not self.is_backwards)


def running_sum(value: ColumnOrName, include_own_row: bool = True) -> Running:
    """Define a running sum that is 0 for an empty frame."""
    return Running(as_column(value), F.sum, include_own_row, if_empty=0)


def running_max(value: ColumnOrName, include_own_row: bool = True) -> Running:
    """Define a running maximum. For a struct that starts with the sort key, this gives the latest value."""
    return Running(as_column(value), F.max, include_own_row)


def running_min(value: ColumnOrName, include_own_row: bool = True) -> Running:
    """Define a running minimum. Run backwards on a struct that starts with the sort key, this gives the next value."""
    return Running(as_column(value), F.min, include_own_row)


def magnitude_slice(value: ColumnOrName, resolution: int) -> Column:
    """Map a number to an order-preserving log-scale bucket with a relative width of `1 / resolution`."""
    scaled = as_column(value).cast("double") * SCALE_FACTOR
    return coalesce(floor(signum(scaled) * log1p(F.abs(scaled)) * resolution), lit(0))


def with_range_slices(rows: DataFrame, *order: ColumnOrName) -> DataFrame:
    """Add `_slice` by range-partitioning on `order` into slices of roughly equal size, keeping ties together.

    The result is materialized so that the boundaries stay fixed and `rows` is not recomputed on each use.
    """
    n_slices = _SLICES_PER_TASK * parallelism(rows.sparkSession)
    return materialize_as_parquet(
        rows.repartitionByRange(n_slices, *order).withColumn(
            SLICE_COLUMN, spark_partition_id()
        )
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    **aggregates: Running
) -> DataFrame:
    """Add `_slice` and a column for each of `aggregates`, partitioned by `keys` and sorted by `order`.

    Downstream operations on `keys` and `_slice` need no further shuffle.
    """

    def aggregate_over_window(
        name: str,
        partition_by: Sequence[str],
        order_by: Sequence[Column],
        include_own_row: bool,
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        frame = (
            window
            if include_own_row
            else window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return aggregates[name].aggregate(col(name)).over(frame)

    def build_sort_order(
        spec: Running, columns: Sequence[ColumnOrName]
    ) -> list[Column]:
        return list(map(desc if spec.is_backwards else asc, columns))

    sliced = with_range_slices(rows, *keys, *order).withColumns(
        {name: spec.value for name, spec in aggregates.items()}
    )
    slice_totals = (
        spec.aggregate(col(name)).alias(name) for name, spec in aggregates.items()
    )
    carry_columns = {
        name: aggregate_over_window(
            name, keys, build_sort_order(spec, [SLICE_COLUMN]), False
        )
        for name, spec in aggregates.items()
    }
    carry_rows = (
        sliced.groupBy(SLICE_COLUMN, *keys)
        .agg(*slice_totals)
        .withColumns(carry_columns)
        .dropna("all", subset=list(aggregates))
    )
    with_carry_rows = sliced.unionByName(
        carry_rows.withColumn("_is_carry", lit(True)), allowMissingColumns=True
    )
    running_columns = {
        name: aggregate_over_window(
            name,
            [SLICE_COLUMN, *keys],
            [desc("_is_carry"), *build_sort_order(spec, order)],
            spec.include_own_row,
        )
        for name, spec in aggregates.items()
    }
    aggregated = with_carry_rows.repartitionById(
        parallelism(rows.sparkSession), SLICE_COLUMN
    ).withColumns(running_columns)
    output_columns = (
        coalesce(name, lit(spec.if_empty)).alias(name)
        for name, spec in aggregates.items()
    )
    return aggregated.filter("_is_carry is null").select(
        *rows.columns, SLICE_COLUMN, *output_columns
    )
