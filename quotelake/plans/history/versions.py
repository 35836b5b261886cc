"""History table repair and point-in-time queries."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    explode,
    lead,
    lit,
    size,
    struct,
    unix_seconds,
)

from quotelake.functions.clock import parse_utc_timestamp
from quotelake.functions.values import label
from quotelake.operators.tuning import prevent_filter_pushdown
from quotelake.operators.versions import (
    close_versions,
    deduplicate_versions,
    has_version_key,
)
from quotelake.schema import HISTORY_KEYS
from quotelake.sources.stored import StoredTable
from quotelake.sources.tables import read_history
from quotelake.workspace import new_shared_dir

REPORT_INSTANTS = tuple(
    datetime(2025, 3, 25, tzinfo=UTC) + timedelta(days=day) for day in range(8)
)


def close_history(history: DataFrame, output_dir: str) -> DataFrame:
    """Deduplicate and end-date the versions in `history`, write them to `<output_dir>/history` and return that table.

    Rows missing a coin, a start date or a uuid are quarantined unchanged in `<output_dir>/set_aside`.
    """
    spark = history.sparkSession
    StoredTable(spark, f"{output_dir}/set_aside").replace(
        history.filter(~has_version_key())
    )
    table = StoredTable(spark, f"{output_dir}/history")
    table.replace(close_versions(deduplicate_versions(history)).select(*HISTORY_KEYS))
    return table.read()


def versions_as_of(history: DataFrame, instants: Sequence[datetime]) -> DataFrame:
    """Return each coin's latest version as of each of `instants`, which must be timezone-aware.

    Each row is assigned only to the first instant at or after its start, and the latest row per coin
    and instant is kept. That row is then forward-filled until the next instant that has its own row.
    """
    as_of_times = array(*map(lit, sorted(set(instants)))).cast("array<timestamp_ltz>")
    versions = history.filter(has_version_key()).withColumn(
        "start", parse_utc_timestamp("start_date")
    )
    versions = prevent_filter_pushdown(versions, "start").filter(
        col("start") <= array_max(as_of_times)
    )
    first_index = size(F.filter(as_of_times, lambda ts: ts < col("start")))
    latest = versions.groupBy(
        label("symbol").alias("coin"), first_index.alias("first")
    ).agg(F.max(struct("start", "uuid", "price", "coin_rank")).alias("row"))
    next_index = lead("first", default=len(set(instants))).over(
        Window.partitionBy("coin").orderBy("first")
    )
    forward_filled = latest.withColumn(
        "held", F.slice(as_of_times, col("first") + 1, next_index - col("first"))
    )
    age = unix_seconds("as_of") - unix_seconds("row.start")
    return forward_filled.withColumn("as_of", explode("held")).select(
        "as_of",
        "coin",
        "row.uuid",
        "row.coin_rank",
        "row.price",
        age.alias("age_seconds"),
    )


def history_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a history table whose rows were never end-dated, leaving one current version per coin."""
    repaired = close_history(
        read_history(spark, data_dir), new_shared_dir(spark, "history")
    )
    return repaired.select(
        label("symbol").alias("coin"),
        "uuid",
        "start_date",
        "price",
        "end_date",
        "is_current",
    )


def history_as_of(
    spark: SparkSession, data_dir: str, instants: Sequence[datetime] = REPORT_INSTANTS
) -> DataFrame:
    """Return the listing as of each of `instants`, with the age of each coin's version."""
    return versions_as_of(read_history(spark, data_dir), instants)
