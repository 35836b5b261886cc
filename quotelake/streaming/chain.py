"""End-to-end pipeline: extract snapshots from pages, publish them, ingest them into the lake and query it with SQL."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators.extraction import ROW_LIMIT
from quotelake.plans.lake.catalog import DEFAULT_TABLE, query_lake
from quotelake.plans.pages.snapshots import write_snapshots
from quotelake.schema import LAKE_KEYS, from_stored_names
from quotelake.sources.inbox import InboxFolder
from quotelake.sources.lake import LakeFolder
from quotelake.sources.tables import read_table
from quotelake.sources.topics import ParquetTopic, Topic, WithoutResends
from quotelake.streaming.ingest import start_lake_ingest
from quotelake.streaming.relay import start_relay
from quotelake.streaming.runner import AVAILABLE_NOW
from quotelake.workspace import new_shared_dir


def run_pipeline(
    pages: DataFrame, root: str, topic: Topic | None = None, limit: int = ROW_LIMIT
) -> DataFrame:
    """Load the rows extracted from `pages` into the lake at `<root>/lake` and return its contents via SQL.

    The inbox, checkpoints and default topic are also stored under `root`. Each stage is
    idempotent, so repeating the call resumes a run that was interrupted at any point.
    """
    spark = pages.sparkSession
    topic = topic or ParquetTopic(f"{root}/topic")
    inbox = InboxFolder(f"{root}/inbox")
    lake = LakeFolder(f"{root}/lake")
    write_snapshots(pages, inbox.path, limit)
    start_relay(
        spark,
        inbox,
        topic,
        f"{root}/receipts",
        f"{root}/checkpoints/relay",
        AVAILABLE_NOW,
    ).awaitTermination()
    # Every extracted row has a unique uuid, so identical messages are always resends and safe to deduplicate.
    source = WithoutResends(topic) if topic.repeats_replayed_batches else topic
    start_lake_ingest(
        spark, source, lake.path, f"{root}/checkpoints/ingest", AVAILABLE_NOW
    ).awaitTermination()
    return from_stored_names(
        query_lake(spark, lake, f"SELECT * FROM {DEFAULT_TABLE}"), LAKE_KEYS
    )


def pages_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the listing pages, starting from an empty inbox, topic and lake."""
    return run_pipeline(
        read_table(spark, data_dir, "listing_pages"), new_shared_dir(spark, "chain")
    )
