"""Shared helpers for starting streaming queries."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quotelake.session import SMALL_ARROW_BATCHES, default_settings, parallelism
from quotelake.sources.stored import MicroBatchId, StoredTable
from quotelake.workspace import new_shared_dir, temporary_tables

AVAILABLE_NOW = None
DEFAULT_INTERVAL = "30 seconds"

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"


def start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start `writer`. The query captures its config at startup, so the session config is restored afterwards."""
    settings = {
        **SMALL_ARROW_BATCHES,
        # State is unbounded without a watermark, so keep it on disk and checkpoint it incrementally.
        f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
        f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
        # Spark would otherwise launch one listing task per file in a batch.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            parallelism(spark)
        ),
        # Each shuffle partition has its own state store, and the count can't change once checkpointed.
        "spark.sql.shuffle.partitions": str(parallelism(spark)),
    }
    trigger = (
        {"availableNow": True}
        if interval is AVAILABLE_NOW
        else {"processingTime": interval}
    )
    with default_settings(spark, settings):
        return (
            writer.option("checkpointLocation", str(checkpoint))
            .trigger(**trigger)
            .start()
        )


def start_foreach_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, MicroBatchId], None],
    checkpoint: str,
    interval: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Pass each micro-batch to `handler`, which must be idempotent because the last batch may be replayed."""
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        with temporary_tables():
            handler(
                batch_df,
                MicroBatchId(
                    spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
                    batch_number,
                ),
            )

    return start(
        spark,
        stream_df.writeStream.outputMode(mode).foreachBatch(process_batch),
        checkpoint,
        interval,
    )


def with_cached_batch(
    handler: Callable[[DataFrame, MicroBatchId], None],
) -> Callable[[DataFrame, MicroBatchId], None]:
    """Wrap `handler` to cache each batch, so the source is read and parsed once across multiple actions."""

    def process_cached_batch(batch_df: DataFrame, batch_id: MicroBatchId) -> None:
        try:
            handler(batch_df.persist(), batch_id)
        finally:
            batch_df.unpersist()

    return process_cached_batch


def start_upserts(
    aggregates: DataFrame,
    path: str,
    keys: Sequence[str],
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Upsert a streaming aggregation into the table at `path`, writing only the groups that change."""

    def upsert_batch(batch_df: DataFrame, batch_id: MicroBatchId) -> None:
        table = StoredTable(aggregates.sparkSession, path, keys)
        if table.holds(batch_id):
            advance_state(batch_df)
        table.add(batch_df, batch_id)

    return start_foreach_batch(
        aggregates, upsert_batch, checkpoint, interval, mode="update"
    )


def advance_state(batch_df: DataFrame) -> None:
    """Run an already committed batch through the noop sink. Spark only saves state for batches that execute."""
    batch_df.write.format("noop").mode("append").save()


def replay(
    spark: SparkSession, start_job: Callable[..., StreamingQuery], *inputs
) -> str:
    """Run a job over all of its `inputs` in a new shared directory and return the output path."""
    work_dir = new_shared_dir(spark, "replay")
    start_job(
        spark, *inputs, f"{work_dir}/output", f"{work_dir}/checkpoint", AVAILABLE_NOW
    ).awaitTermination()
    return f"{work_dir}/output"
