"""Exact medians for groups of any size.

Spark's built-in `median` collects all of a group's distinct values in one task's memory, as doubles.
This module counts values per magnitude bucket and sorts only the buckets that contain the median.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from quotelake.operators.ordered import magnitude_slice


def median_bounds(
    histogram: DataFrame, keys: Sequence[str], value_column: str, count_column: str
) -> DataFrame:
    """Find the two middle values of each group from a histogram of value counts.

    Returns the keys, the group size `n`, and the middle values `lower` and `upper` in their original
    type. They are equal if `n` is odd, and the median is their mean.
    """
    bucketed = histogram.withColumn(
        "_band", magnitude_slice(value_column, resolution=5_000)
    )
    group_window = Window.partitionBy(*keys)
    bucket_counts = (
        bucketed.groupBy(*keys, "_band")
        .agg(F.sum(count_column).alias("_size"))
        .select(
            "*",
            (F.sum("_size").over(group_window.orderBy("_band")) - col("_size")).alias(
                "_before"
            ),
            F.sum("_size").over(group_window).alias("n"),
        )
    )
    median_buckets = bucket_counts.filter(
        "2 * _before <= n and 2 * (_before + _size) >= n"
    )
    bucket_window = Window.partitionBy(*keys, "_band").orderBy(value_column)
    cumulative = bucketed.join(
        median_buckets.hint("merge"), [*keys, "_band"]
    ).withColumn(
        "_beyond_half",
        2 * (col("_before") + F.sum(count_column).over(bucket_window)) - col("n"),
    )

    def min_value_where(condition: Column) -> Column:
        return F.min(when(condition, col(value_column)))

    return cumulative.groupBy(*keys).agg(
        F.max("n").alias("n"),
        min_value_where(col("_beyond_half") >= 0).alias("lower"),
        min_value_where(col("_beyond_half") > 0).alias("upper"),
    )
