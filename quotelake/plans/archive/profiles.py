"""Daily data profiling of the whole archive."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    zeroifnull,
)

from quotelake.functions.clock import to_utc_date
from quotelake.functions.uuids import extract_uuid_node, extract_uuid_timestamp
from quotelake.functions.values import DOUBLE_TYPE, parse_quote_field, label
from quotelake.operators.tuning import prevent_filter_pushdown
from quotelake.schema import LISTING_COLUMNS
from quotelake.sources.stored import StoredTable
from quotelake.sources.tables import read_quotes
from quotelake.workspace import new_shared_dir

# 2^14 registers give a sketch of at most 16 KB with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
_DISTINCT_METRICS = ("quotes", "coins", "collectors")


def profile_fields(quotes: DataFrame) -> DataFrame:
    """Count the values that are null, marked as missing, unparseable and valid, per day and field.

    All fields are aggregated in a single pass and then unpivoted into rows.
    """

    def build_quality_counts(name: str) -> Column:
        n_non_null = count(name)
        n_populated = count(label(name))
        n_valid = count(parse_quote_field(name, DOUBLE_TYPE))
        return struct(
            lit(name).alias("field_name"),
            count("*").alias("n_rows"),
            (count("*") - n_non_null).alias("n_null"),
            (n_non_null - n_populated).alias("n_missing"),
            (n_populated - n_valid).alias("n_unreadable"),
            n_valid.alias("n_valid"),
        )

    day = coalesce(
        to_utc_date(extract_uuid_timestamp("uuid")).cast("string"), lit("unknown")
    ).alias("quote_day")
    daily_counts = quotes.groupBy(day).agg(
        array(*map(build_quality_counts, LISTING_COLUMNS)).alias("fields")
    )
    return daily_counts.select("quote_day", inline("fields"))


def write_daily_sketches(quotes: DataFrame, path: str) -> None:
    """Write each day's row count and HyperLogLog sketches of its quotes, coins and collectors."""
    sketch_inputs = quotes.select(
        to_utc_date(extract_uuid_timestamp("uuid")).alias("quote_day"),
        col("uuid").alias("quotes"),
        label("symbol").alias("coins"),
        extract_uuid_node("uuid").alias("collectors"),
    )
    grouped = (
        prevent_filter_pushdown(sketch_inputs, "quote_day")
        .filter("quote_day is not null")
        .groupBy("quote_day")
    )
    sketches = (
        hll_sketch_agg(name, _HLL_LG_CONFIG_K).alias(name) for name in _DISTINCT_METRICS
    )
    summaries = grouped.agg(count("*").alias("n_rows"), *sketches).withColumnRenamed(
        "quote_day", "day"
    )
    StoredTable(quotes.sparkSession, path).replace(summaries)


def estimate_distinct(
    spark: SparkSession, path: str, start: date = date.min, end: date = date.max
) -> DataFrame:
    """Estimate daily and overall distinct counts from `start` to `end` inclusive, using only the stored sketches."""
    summaries = (
        StoredTable(spark, path)
        .read()
        .filter(col("day").between(start.isoformat(), end.isoformat()))
    )
    estimates = [
        zeroifnull(hll_sketch_estimate(hll_union_agg(name))).alias(f"approx_{name}")
        for name in _DISTINCT_METRICS
    ]
    counts = [zeroifnull(F.sum("n_rows")).alias("n_rows"), *estimates]
    daily_counts = summaries.groupBy(col("day").cast("string").alias("quote_day")).agg(
        *counts
    )
    return daily_counts.unionByName(
        summaries.agg(lit("all").alias("quote_day"), *counts)
    )


def field_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily data quality counts for each scraped field."""
    return profile_fields(read_quotes(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct quotes, coins and collectors per day and overall, using stored sketches."""
    path = new_shared_dir(spark, "sketches")
    write_daily_sketches(read_quotes(spark, data_dir), path)
    return estimate_distinct(spark, path)
