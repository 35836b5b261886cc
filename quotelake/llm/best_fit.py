"""Bulk-synchronous best-fit-decreasing bin packing.

Each superstep range-sorts the pending pieces together with the gaps (free space) of the open
sequences, largest first. In that order, gaps are pushed onto a stack and each piece pops the top
one: its successor, the tightest gap not claimed by an earlier piece. The stack is never
materialized. Its depth is a prefix sum that each task resumes from a summary of the preceding
partitions, and a piece is matched to the most recent gap at its depth. The largest unmatched pieces
open new sequences, the gaps are updated, and the remaining pieces carry over to the next superstep.

The number of supersteps depends on the spread of the piece sizes, not on the number of pieces.
"""

import math
from collections import Counter
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    isnull,
    lag,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from quotelake.workspace import materialize_as_parquet


@dataclass(frozen=True)
class _SweepSummary:
    """Cross-partition statistics shared by all tasks in a superstep."""

    starts: list[dict]
    lowest_level: int
    widest_gap: int
    unmatched: Counter


def pack_best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each piece. Requires a unique `id` and a `size` from 1 to `capacity`."""
    state = pieces.selectExpr(
        "bigint(id) as id", "bigint(size) as size", "true as is_piece"
    )
    placements = [state.selectExpr("id", "0L as sequence_id", "0L as offset").limit(0)]
    next_sequence_id = 0
    while summary := _summarise_partitions(
        ranked_df := _range_partition_and_rank(state)
    ):
        pieces_per_sequence, num_new_sequences = _plan_new_sequences(summary, capacity)
        matched_df = _open_sequences(
            _match_pieces_to_gaps(ranked_df, summary),
            capacity,
            next_sequence_id,
            pieces_per_sequence,
            num_new_sequences,
        )
        updated_df = materialize_as_parquet(_update_gaps(matched_df, capacity))
        placements.append(
            updated_df.filter("is_piece and sequence_id is not null").select(
                "id", "sequence_id", "offset"
            )
        )
        next_sequence_id += num_new_sequences
        if summary.unmatched.total() <= pieces_per_sequence * num_new_sequences:
            break
        pending_pieces = updated_df.filter("sequence_id is null").select(
            "id", "size", "is_piece"
        )
        usable_gaps = updated_df.filter(col("gap") >= min(summary.unmatched))
        state = pending_pieces.union(
            usable_gaps.selectExpr("sequence_id", "gap", "false")
        )
    return reduce(DataFrame.union, placements)


def _range_partition_and_rank(state: DataFrame) -> DataFrame:
    """Range-partition and sort the rows, adding an increasing `rank` that is consecutive within each `part`."""
    sort_keys = (desc("size"), "is_piece", "id")
    sorted_df = state.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return materialize_as_parquet(
        sorted_df.withColumns(
            {"part": spark_partition_id(), "rank": monotonically_increasing_id()}
        )
    )


def _summarise_partitions(ranked_df: DataFrame) -> _SweepSummary | None:
    """Compute the initial stack depth of each run of equal rows (at most two per size plus one per partition)."""
    runs = ranked_df.groupBy("part", "size", "is_piece").agg(
        F.min("rank").alias("first"), F.count("*").alias("rows")
    )
    runs = sorted(runs.toArrow().to_pylist(), key=lambda run: run["first"])
    if not runs:
        return None
    max_piece_size = max(run["size"] for run in runs if run["is_piece"])
    depth = 0
    min_depth = 0
    levels = []
    unmatched = Counter()
    for run in runs:
        # A gap that fits the largest piece several times is pushed onto the stack that many times.
        run |= {
            "depth": depth,
            "step": -1 if run["is_piece"] else max(1, run["size"] // max_piece_size),
        }
        depth += run["step"] * run["rows"]
        if run["is_piece"]:
            levels.append(depth)
        if depth < min_depth:
            unmatched[run["size"]] += min_depth - depth
            min_depth = depth
    widest_gap = max((run["size"] for run in runs if not run["is_piece"]), default=0)
    return _SweepSummary(runs, min(levels), widest_gap, unmatched)


def _match_pieces_to_gaps(ranked_df: DataFrame, summary: _SweepSummary) -> DataFrame:
    """Add the `sequence_id` and its remaining capacity (`room`) to every gap and every matched piece."""
    run_starts = broadcast(
        ranked_df.sparkSession.createDataFrame(pa.Table.from_pylist(summary.starts))
    )
    depth_before = col("depth") + col("step") * (col("rank") - col("first"))
    top_level = when(col("is_piece"), depth_before - 1).otherwise(
        depth_before + col("step") - 1
    )
    levels = sequence(
        least(top_level, greatest(depth_before, lit(summary.lowest_level))), top_level
    )
    exploded_df = ranked_df.join(run_starts, ["part", "size", "is_piece"]).select(
        "id",
        "size",
        "is_piece",
        "rank",
        top_level.alias("top"),
        explode(levels).alias("level"),
    )
    current_gap = when(
        ~col("is_piece"),
        struct(col("id").alias("sequence_id"), col("size").alias("room")),
    )
    gap = coalesce(
        current_gap, lag(current_gap).over(Window.partitionBy("level").orderBy("rank"))
    )
    return (
        exploded_df.withColumn("gap", gap)
        .filter("level = top")
        .select("id", "size", "is_piece", "level", "gap.*")
    )


def _plan_new_sequences(summary: _SweepSummary, capacity: int) -> tuple[int, int]:
    """Return how many of the largest unmatched pieces go into each new sequence, and how many sequences to open.

    Capacity is added only for pieces that cannot fit in the gaps left after the sweep. Large pieces are
    handled one size class at a time (halves, thirds, ...), so that smaller ones remain to fill the leftover
    gaps. Small pieces waste little space, so their size classes can be progressively wider.
    """
    pieces_per_sequence = capacity // max(summary.unmatched, default=capacity)
    last_size_class = max(pieces_per_sequence, pieces_per_sequence**2 // 3)
    sequences_needed = sum(
        Fraction(count, capacity // size)
        for size, count in summary.unmatched.items()
        if 2 * size > summary.widest_gap and capacity // size <= last_size_class
    )
    return pieces_per_sequence, math.ceil(sequences_needed)


def _open_sequences(
    matched_df: DataFrame,
    capacity: int,
    first_id: int,
    pieces_per_sequence: int,
    num_sequences: int,
) -> DataFrame:
    # Each unmatched piece sets a new minimum stack depth, so its level gives its rank among unmatched pieces.
    sequence_index = expr(f"(-1 - level) div {pieces_per_sequence}")
    in_new_sequence = isnull("sequence_id") & (sequence_index < num_sequences)
    return matched_df.withColumns(
        {
            "sequence_id": when(in_new_sequence, first_id + sequence_index).otherwise(
                col("sequence_id")
            ),
            "room": when(in_new_sequence, capacity).otherwise(col("room")),
        }
    )


def _update_gaps(matched_df: DataFrame, capacity: int) -> DataFrame:
    """Assign offsets to each sequence's new pieces and record the remaining `gap` on its last row."""
    unmatched_id = when(isnull("sequence_id"), col("id"))
    sequence_window = Window.partitionBy("sequence_id", "waits_alone").orderBy(
        "is_piece", desc("size"), "id"
    )
    cumulative_size = F.sum(when(col("is_piece"), col("size")).otherwise(0)).over(
        sequence_window
    )
    packed_df = matched_df.withColumn("waits_alone", unmatched_id).withColumns(
        {
            "left": col("room") - cumulative_size,
            "next": lead("id").over(sequence_window),
        }
    )
    offset = (capacity - col("left") - col("size")).alias("offset")
    gap = when(isnull("next"), col("left")).alias("gap")
    return packed_df.select("id", "size", "is_piece", "sequence_id", offset, gap)
