"""Lake maintenance: compaction, and backfill of missing records from the inbox."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, min_by, struct, when

from quotelake.functions.clock import to_utc_date
from quotelake.functions.uuids import is_uuid_v1, extract_uuid_timestamp
from quotelake.operators.cleaning import as_lake_rows
from quotelake.operators.snapshots import explode_records, with_records
from quotelake.schema import LAKE_KEYS, LISTING_COLUMNS, QUOTE_COLUMNS
from quotelake.sources.lake import (
    Lake,
    LakeArchive,
    LakeFolder,
    parse_lines,
    read_lines,
    read_records,
)
from quotelake.sources.stored import StoredTable
from quotelake.sources.tables import read_table
from quotelake.workspace import materialize, new_shared_dir


def compact_lake(spark: SparkSession, lake: Lake, output_dir: str) -> DataFrame:
    """Write the lake's deduplicated quotes by day to `<output_dir>/quotes`, and return that table.

    Malformed lines are quarantined in `<output_dir>/unreadable`. The lake itself is not modified. The day is
    derived from the uuid, because some writers stored `dates` in their local time zone.
    """
    lines = parse_lines(
        read_lines(spark, lake).filter(col("line").rlike(r"\S")), QUOTE_COLUMNS
    )
    malformed_line = when(~col("is_object"), col("line")).alias("line")
    deduplicated = materialize(
        lines.groupBy(*QUOTE_COLUMNS, malformed_line).agg(count("*").alias("n_copies"))
    )

    StoredTable(spark, f"{output_dir}/unreadable").replace(
        deduplicated.filter("line is not null").select("line", "n_copies")
    )
    table = StoredTable(spark, f"{output_dir}/quotes")
    quote_day = to_utc_date(extract_uuid_timestamp("uuid")).alias("quote_day")
    table.replace(
        deduplicated.filter("line is null").select(
            *QUOTE_COLUMNS, quote_day, "n_copies"
        )
    )
    return table.read()


def backfill_lake(inbox_files: DataFrame, lake: LakeFolder) -> None:
    """Clean and append the first inbox record for each version 1 uuid that is missing from `lake`.

    Idempotent: every run recomputes the missing uuids, so an interrupted run is safe to retry.
    """
    records = explode_records(with_records(inbox_files), "file_id").filter(
        is_uuid_v1("uuid")
    )
    first_records = records.groupBy("uuid").agg(
        min_by(struct(*LISTING_COLUMNS), struct("file_id", "pos")).alias("quote")
    )
    existing_uuids = read_records(inbox_files.sparkSession, lake, ["uuid"]).distinct()
    lake.backfill(
        as_lake_rows(
            first_records.join(existing_uuids.hint("merge"), "uuid", "anti").select(
                "uuid", "quote.*"
            )
        )
    )


def lake_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the lake's small JSON files into a few large, deduplicated Parquet files by day."""
    return compact_lake(
        spark, LakeArchive(data_dir), new_shared_dir(spark, "compacted")
    )


def lake_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the inbox into a working copy of the lake, and return its records with their origin."""
    lake = LakeArchive(data_dir).restore(spark, new_shared_dir(spark, "lake"))
    backfill_lake(read_table(spark, data_dir, "inbox_files"), lake)
    origin = when(col("is_backfilled"), "inbox").otherwise("lake")
    return (
        parse_lines(read_lines(spark, lake))
        .filter("is_object")
        .select(*LAKE_KEYS, origin.alias("origin"))
    )
