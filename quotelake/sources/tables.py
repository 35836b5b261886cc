"""Readers for the Parquet tables in a data directory, each a file or directory named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from quotelake.operators.tuning import is_underpartitioned, repartition_by_cores
from quotelake.schema import LISTING_COLUMNS

_QUOTE_SCHEMA = ", ".join(f"{name} string" for name in ("uuid", *LISTING_COLUMNS))

SCHEMAS = {
    "raw_quotes": _QUOTE_SCHEMA,
    "quote_messages": (
        "partition_id bigint, msg_offset bigint, topic string, msg_time timestamp_ltz, msg_key binary, msg_value binary"
    ),
    "inbox_files": "file_id bigint, folder string, file_name string, modified_at timestamp_ltz, file_text string",
    "lake_files": "file_id bigint, file_name string, written_at timestamp_ltz, is_committed boolean, file_text string",
    "history_rows": (
        f"{_QUOTE_SCHEMA}, quote_dates string, quote_hours string, start_date string, end_date string, is_current string"
    ),
    "listing_pages": "page_id bigint, crawl_id bigint, page_no int, url string, fetched_at timestamp_ltz, html string",
    "pages": "page_id bigint, url string, html string",
}

FILES_PER_BATCH = 1_000
# By default, Spark silently skips files more than a week older than the newest file it has seen.
_UNLIMITED_FILE_AGE = "100000000d"

_REPARTITION_KEYS = {
    "raw_quotes": "uuid",
    "quote_messages": "msg_offset",
    "inbox_files": "file_id",
    "lake_files": "file_id",
    "listing_pages": "page_id",
    "pages": "page_id",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table `name`."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with enough partitions to parse its text columns in parallel.

    A table with few input splits is repartitioned first, or one core would do all the parsing. Tables
    large enough to saturate the cluster are not shuffled.
    """
    scan_df = scan_table(spark, data_dir, name)
    return _repartition_if_small(scan_df, scan_df, name)


def file_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int = FILES_PER_BATCH
) -> DataStreamReader:
    """Return a stream reader that processes every new file once, regardless of its modification time."""
    return spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_UNLIMITED_FILE_AGE
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Replay a table as a stream, `files_per_batch` files at a time."""
    reader = file_stream_reader(spark, SCHEMAS[name], files_per_batch)
    # File streams require a directory or a glob. This glob also matches single-file tables.
    stream_df = reader.parquet(table_path(data_dir, f"{{{name}}}"))
    return _repartition_if_small(stream_df, scan_table(spark, data_dir, name), name)


def read_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of scraped quotes."""
    return read_table(spark, data_dir, "raw_quotes")


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quote topic's message log."""
    return read_table(spark, data_dir, "quote_messages")


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the history table, renaming its date and time columns to match the lake schema."""
    return read_table(spark, data_dir, "history_rows").withColumnsRenamed(
        {"quote_dates": "dates", "quote_hours": "hours"}
    )


def _repartition_if_small(df: DataFrame, scan_df: DataFrame, name: str) -> DataFrame:
    return (
        repartition_by_cores(df, _REPARTITION_KEYS[name])
        if name in _REPARTITION_KEYS and is_underpartitioned(scan_df)
        else df
    )
