"""Performance tuning helpers for query plans dominated by string parsing."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, struct

from quotelake.session import parallelism


def prevent_filter_pushdown(df: DataFrame, *columns: str) -> DataFrame:
    """Prevent downstream filters from re-evaluating the expressions behind `columns`.

    Spark pushes a filter below a projection by copying the projected expressions into it. It
    doesn't push one through a generator, so the columns are passed through a one-row `inline`.
    """
    other_columns = [name for name in df.columns if name not in columns]
    return df.select(*other_columns, inline(array(struct(*columns))))


def is_underpartitioned(df: DataFrame) -> bool:
    """Return whether a scan has so few partitions that at least half of the cores would be idle."""
    return (
        2 * df.rdd.getNumPartitions() <= df.sparkSession.sparkContext.defaultParallelism
    )


def repartition_by_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition `df` by `keys` into one partition per core."""
    return df.repartition(parallelism(df.sparkSession), *keys)
