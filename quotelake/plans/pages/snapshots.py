"""Convert stored listing pages to snapshot files, as the collector does."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    lit,
    split,
    struct,
    to_json,
    transform,
    translate,
)

from quotelake.functions.clock import format_timestamp
from quotelake.functions.uuids import generate_uuid_v1
from quotelake.operators.extraction import (
    LISTING,
    ROW_LIMIT,
    Layout,
    limit_rows_per_crawl,
    parse_pages,
)
from quotelake.operators.snapshots import explode_records, with_records
from quotelake.schema import MISSING, QUOTE_COLUMNS, QUOTE_KEYS
from quotelake.sources.files import write_named_files
from quotelake.sources.inbox import SNAPSHOT_SUFFIX, InboxFolder
from quotelake.sources.tables import read_table
from quotelake.workspace import materialize, new_shared_dir


def write_snapshots(
    pages: DataFrame,
    snapshot_dir: str,
    limit: int = ROW_LIMIT,
    layout: Layout = LISTING,
) -> DataFrame:
    """Write each crawl's first `limit` rows as one JSON array per page, and return the next-page links.

    Paths follow `yyyyMMdd/HHmm/yyyyMMdd_HHmmss_<crawl>_<page>.json`, using the UTC fetch time.
    The IDs prevent collisions between pages fetched in the same second. File names and contents
    are deterministic, so reruns are idempotent.
    """
    if limit < 1:
        raise ValueError("the row limit must be at least 1")
    parsed = parse_pages(
        pages, layout, "page_id", "crawl_id", "page_no", "url", "fetched_at"
    )
    parsed = materialize(parsed.withColumn("rows", F.slice("rows", 1, limit)))
    write_named_files(
        _build_snapshot_files(limit_rows_per_crawl(parsed, limit), layout), snapshot_dir
    )
    return parsed.filter(col("next_url").isNotNull()).select(
        "page_id", "crawl_id", "url", "next_url"
    )


def _build_snapshot_files(parsed: DataFrame, layout: Layout) -> DataFrame:
    def build_record(row: Column, pos: Column) -> Column:
        fields = (
            coalesce(row[index], lit(MISSING)).alias(QUOTE_KEYS[name])
            for index, name in enumerate(layout.fields)
        )
        return struct(
            *fields, generate_uuid_v1("fetched_at", "page_id", pos).alias("uuid")
        )

    timestamp = translate(format_timestamp("fetched_at"), " -:", "_")
    relative_path = format_string(
        f"%s/%s/%s_%d_%d{SNAPSHOT_SUFFIX}",
        timestamp.substr(1, 8),
        timestamp.substr(10, 4),
        timestamp,
        "crawl_id",
        "page_id",
    )
    return parsed.select(
        relative_path.alias("location"),
        to_json(transform("rows", build_record)).alias("content"),
    )


def read_snapshots(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Read the records that `write_snapshots` wrote to `snapshot_dir`."""
    inbox = InboxFolder(snapshot_dir)
    records = explode_records(
        with_records(inbox.read(inbox.listing(spark))), "file_name"
    )
    day, time, crawl_id, page_id = (
        split("file_name", "[_.]")[index] for index in range(4)
    )
    return records.select(
        crawl_id.cast("bigint").alias("crawl_id"),
        page_id.cast("bigint").alias("page_id"),
        "pos",
        concat(day, lit("_"), time, lit(SNAPSHOT_SUFFIX)).alias("snapshot_name"),
        *QUOTE_COLUMNS,
    )


def listing_to_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert listing pages to snapshot files and a next-page link table, and return the snapshot records."""
    output_dir = new_shared_dir(spark, "collected")
    next_links = write_snapshots(
        read_table(spark, data_dir, "listing_pages"), f"{output_dir}/snapshots"
    )
    next_links.write.parquet(f"{output_dir}/next_links")
    return read_snapshots(spark, f"{output_dir}/snapshots")
