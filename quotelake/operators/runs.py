"""Detect runs (gaps and islands): maximal sequences of consecutive ticks with the same values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, max_by, min_by, struct

from quotelake.operators.ordered import SLICE_COLUMN, with_range_slices


def with_run_numbers(
    ticks: DataFrame, keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Add `run_no`, numbering each key's runs of equal `value_columns` from 1. The comparison is null-safe.

    Runs are detected within each slice, then merged across slice boundaries.
    """
    slice_keys = [*keys, SLICE_COLUMN]
    sliced = with_range_slices(ticks, *keys, "quote_time", "uuid").withColumn(
        "_value", struct(*value_columns)
    )
    slice_window = Window.partitionBy(*slice_keys).orderBy("quote_time", "uuid")
    starts_run = ~col("_value").eqNullSafe(lag("_value").over(slice_window))
    numbered = sliced.withColumn("_starts", starts_run.cast("int")).withColumn(
        "_piece", F.sum("_starts").over(slice_window)
    )

    slice_summaries = numbered.groupBy(*slice_keys).agg(
        min_by("_value", "_piece").alias("_first"),
        max_by("_value", "_piece").alias("_last"),
        F.max("_piece").alias("_pieces"),
    )
    key_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    continues_run = col("_first").eqNullSafe(lag("_last").over(key_window))
    offsets = slice_summaries.withColumn(
        "_new", col("_pieces") - continues_run.cast("int")
    ).select(
        *slice_keys, (F.sum("_new").over(key_window) - col("_pieces")).alias("_offset")
    )

    run_no = (col("_offset") + col("_piece")).alias("run_no")
    return numbered.join(offsets.hint("merge"), slice_keys).select(
        *ticks.columns, run_no
    )


def tick_runs(
    ticks: DataFrame, keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Return one row per run with its keys, values, `run_no`, `first_uuid`, `run_start`, `run_end` and `n_ticks`."""
    numbered = with_run_numbers(
        ticks.select(*keys, *value_columns, "quote_time", "uuid"), keys, value_columns
    )
    return numbered.groupBy(*keys, *value_columns, "run_no").agg(
        F.min(struct("quote_time", "uuid"))["uuid"].alias("first_uuid"),
        F.min("quote_time").alias("run_start"),
        F.max("quote_time").alias("run_end"),
        count("*").alias("n_ticks"),
    )
