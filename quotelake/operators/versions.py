"""Coin versions in the history table, a type 2 slowly changing dimension (SCD2)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, left, lit, struct, when

from quotelake.functions.values import label
from quotelake.operators.ordered import (
    SLICE_COLUMN,
    with_running_aggregates,
    running_min,
)
from quotelake.schema import LAKE_KEYS, OPEN_END_DATE

VERSION_KEY = ("coin", "start_date", "uuid")
VERSION_FIELDS = (
    "price",
    *(name for name in LAKE_KEYS if name not in ("price", "uuid")),
)

_TEN_MINUTE_PREFIX_LENGTH = len("yyyy-MM-dd HH:m")


def has_version_key() -> Column:
    """Return true for history rows that have a coin, a start date and a uuid."""
    return (
        label("symbol").isNotNull()
        & col("start_date").isNotNull()
        & col("uuid").isNotNull()
    )


def start_slice() -> Column:
    """Return the ten-minute bucket of `start_date` as a string prefix, preserving sort order even for invalid dates."""
    return coalesce(left("start_date", lit(_TEN_MINUTE_PREFIX_LENGTH)), lit(""))


def dedup_sort_key(*leading_keys: Column) -> Column:
    """Build a struct of a row's fields whose minimum identifies the duplicate to keep.

    Sorts by `leading_keys`, then by the price string with nulls last.
    """
    return struct(
        *leading_keys, col("price").isNull().alias("_unpriced"), *VERSION_FIELDS
    )


def deduplicate_versions(history: DataFrame) -> DataFrame:
    """Deduplicate history rows on `VERSION_KEY`, keeping the fields of the first row by `dedup_sort_key`."""
    versions = history.filter(has_version_key()).withColumn("coin", label("symbol"))
    deduplicated = versions.groupBy(*VERSION_KEY).agg(
        F.min(dedup_sort_key()).alias("_copy")
    )
    return deduplicated.select(*VERSION_KEY, "_copy.*").drop("_unpriced")


def close_versions(versions: DataFrame) -> DataFrame:
    """Set `end_date` and `is_current` so that each version ends when the coin's next version starts."""
    next_start = running_min("start_date", include_own_row=False).backwards()
    with_next_start = with_running_aggregates(
        versions, ["coin"], ["start_date", "uuid"], _next=next_start
    )
    is_current = when(col("_next").isNull(), "Y").otherwise("N")
    end_date = coalesce("_next", lit(OPEN_END_DATE))
    return with_next_start.withColumns(
        {"end_date": end_date, "is_current": is_current}
    ).drop("_next", SLICE_COLUMN)
