"""Spark session configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# A Python task uses several times its batch size in memory, and on some kernels it can stall if its
# output for one batch overflows the socket buffer.
SMALL_ARROW_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}

_DEFAULTS = {
    **SMALL_ARROW_BATCHES,
    "spark.ui.enabled": "false",
    # Streams run for months, so let Spark clean up the checkpoints of completed batches.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Quotes compress well and are costly per row, so even a small shuffle benefits from several tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with defaults tuned for these jobs; `settings` take precedence.

    The jobs also run on any other session. Only `limit_arrow_batch_size` makes a lasting config change.
    """
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_DEFAULTS, **(settings or {})})
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def parallelism(spark: SparkSession) -> int:
    """Return the task count needed to use all cores. A cluster may scale up, so its size is only a lower bound."""
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the byte size of Arrow batches sent to Python workers, unless the user has configured it.

    DataFrames are evaluated lazily, so the setting must remain in effect after this call.
    """
    for name, value in SMALL_ARROW_BATCHES.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` that the user has not already configured."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
