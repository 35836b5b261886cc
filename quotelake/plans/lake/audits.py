"""Audits of existing lake data, used to decide when to compact and whether `dates` is reliable."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    lit,
    octet_length,
    posexplode_outer,
    split,
    unix_seconds,
    when,
    zeroifnull,
)

from quotelake.functions.clock import parse_utc_timestamp, to_utc_date
from quotelake.functions.uuids import extract_uuid_timestamp
from quotelake.operators.ticks import by_day
from quotelake.operators.tuning import prevent_filter_pushdown
from quotelake.sources.lake import LakeArchive, parse_lines, read_records
from quotelake.sources.tables import read_table


def profile_files(files: DataFrame) -> DataFrame:
    """Aggregate file counts, file sizes and readable/unreadable line counts by write date and commit status."""
    lines = files.select(
        to_utc_date("written_at").alias("written_day"),
        "is_committed",
        zeroifnull(octet_length("file_text")).alias("file_bytes"),
        posexplode_outer(split("file_text", "\n")).alias("line_no", "line"),
    )
    # Count each file once, on its first line. A file with null text explodes to one row with a null `line_no`.
    file_size = when(zeroifnull("line_no") == 0, col("file_bytes").cast("bigint"))
    return (
        parse_lines(lines, ["uuid"])
        .groupBy("written_day", "is_committed")
        .agg(
            count(file_size).alias("n_files"),
            count_if(file_size == 0).alias("n_empty_files"),
            F.sum(file_size).alias("total_bytes"),
            F.max(file_size).alias("largest_bytes"),
            count_if("is_object").alias("n_records"),
            count_if(~col("is_object") & col("line").rlike(r"\S")).alias(
                "n_unreadable"
            ),
        )
    )


def audit_stored_times(records: DataFrame) -> DataFrame:
    """Count records by day and by offset in seconds (stored time minus the uuid's UTC timestamp).

    Records written in a local time zone show that zone's UTC offset. Missing or invalid times give a null offset.
    """
    timestamped = prevent_filter_pushdown(
        records.withColumn("quote_time", extract_uuid_timestamp("uuid")), "quote_time"
    )
    stored_time = parse_utc_timestamp(concat("dates", lit(" "), "hours"))
    return (
        timestamped.filter("quote_time is not null")
        .groupBy(
            by_day(),
            (unix_seconds(stored_time) - unix_seconds("quote_time")).alias(
                "offset_seconds"
            ),
        )
        .agg(
            count("*").alias("n_records"),
            count_if(col("dates") != to_utc_date("quote_time").cast("string")).alias(
                "n_on_wrong_day"
            ),
        )
    )


def lake_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lake's file fragmentation and corruption per day."""
    return profile_files(read_table(spark, data_dir, "lake_files"))


def lake_time_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect records stored in a non-UTC time zone, which queries on `dates` can assign to the wrong day."""
    return audit_stored_times(
        read_records(spark, LakeArchive(data_dir), ["uuid", "dates", "hours"])
    )
