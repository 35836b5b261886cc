"""The typed archive: timestamps extracted from uuids and exact numeric values parsed from strings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotelake.functions.uuids import (
    is_uuid_v1,
    extract_uuid_node,
    extract_uuid_timestamp,
)
from quotelake.operators.cleaning import with_date_time
from quotelake.operators.ticks import by_day, parse_quote_fields
from quotelake.operators.tuning import prevent_filter_pushdown
from quotelake.schema import AMOUNT_COLUMNS, CHANGE_COLUMNS, LISTING_COLUMNS
from quotelake.sources.stored import StoredTable
from quotelake.sources.tables import read_quotes
from quotelake.workspace import new_shared_dir


def to_local_times(quotes: DataFrame, zone: str, strict: bool = False) -> DataFrame:
    """Return each distinct uuid's timestamp and collector, with its local date and time in `zone`.

    A uuid without a timestamp yields nulls, or fails the query if `strict` is set.
    """
    localized = with_date_time(quotes.select("uuid").distinct(), zone, strict)
    return localized.select(
        "uuid",
        "quote_time",
        extract_uuid_node("uuid").alias("collector"),
        "dates",
        "hours",
    )


def write_typed_quotes(quotes: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite `<output_dir>/quotes` with deduplicated, typed quotes organized by day, and return that table.

    Quotes without a timestamp are written unchanged to `<output_dir>/untimed`.
    """
    spark = quotes.sparkSession
    StoredTable(spark, f"{output_dir}/untimed").replace(
        quotes.filter(~is_uuid_v1("uuid"))
    )
    timestamped = quotes.distinct().withColumn(
        "quote_time", extract_uuid_timestamp("uuid")
    )
    timestamped = prevent_filter_pushdown(timestamped, "quote_time").filter(
        "quote_time is not null"
    )
    typed = parse_quote_fields(timestamped, *LISTING_COLUMNS).select(
        "uuid",
        "quote_time",
        by_day(),
        col("symbol").alias("coin"),
        "coin_name",
        "coin_rank",
        *AMOUNT_COLUMNS,
        *CHANGE_COLUMNS,
    )
    table = StoredTable(spark, f"{output_dir}/quotes")
    table.replace(typed)
    return table.read()


def quote_local_times(
    spark: SparkSession, data_dir: str, zone: str = "+07:00", strict: bool = False
) -> DataFrame:
    """Extract each quote's scrape time and collector, and convert the time to `zone`."""
    return to_local_times(read_quotes(spark, data_dir), zone, strict)


def typed_quote_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed quote table, with exact numeric values where the lake has cleaned strings."""
    return write_typed_quotes(
        read_quotes(spark, data_dir), new_shared_dir(spark, "typed")
    )
