"""Utilities for spans, the half-open intervals [`start`, `end`) within documents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, coalesce, col, count_if, lit, struct

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def merge_spans(spans: DataFrame, *aggregates: Column) -> DataFrame:
    """Merge overlapping or adjacent spans per `document` and compute `aggregates` for each merged `span`."""
    window = Window.partitionBy("document").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_spans = spans.distinct().withColumn(
        "opens", coalesce(col("start") > previous_max_end, lit(True))
    )
    islands = flagged_spans.withColumn("island", count_if("opens").over(window))
    span = struct(
        F.min("start").cast("bigint").alias("start"),
        F.max("end").cast("bigint").alias("end"),
    )
    return islands.groupBy("document", "island").agg(span.alias("span"), *aggregates)


def spans_or_empty(column_name: str) -> Column:
    """Return the named spans column, replacing null with an empty array."""
    return coalesce(column_name, array().cast(SPANS_TYPE))


def total_span_length(spans: Column) -> Column:
    """Return the total length of an array of disjoint spans."""
    return aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )
