"""Quote column names for each pipeline stage and their mappings to stored field names."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

# Column name -> key in snapshot files, messages, the lake and the history database.
QUOTE_KEYS = {
    "coin_rank": "Rank",
    "coin_name": "Name",
    "symbol": "Symbol",
    "price": "Price",
    "market_cap": "Market Cap",
    "volume_24h": "Volume",
    "change_1h": "Change (1h)",
    "change_24h": "Change (24h)",
    "change_7d": "Change (7d)",
    "uuid": "uuid",
}
LAKE_KEYS = {**QUOTE_KEYS, "dates": "dates", "hours": "hours"}
HISTORY_KEYS = {
    **LAKE_KEYS,
    "start_date": "StartDate",
    "end_date": "EndDate",
    "is_current": "is_current",
}

QUOTE_COLUMNS = tuple(QUOTE_KEYS)
LISTING_COLUMNS = tuple(name for name in QUOTE_KEYS if name != "uuid")
AMOUNT_COLUMNS = ("price", "market_cap", "volume_24h")
CHANGE_COLUMNS = ("change_1h", "change_24h", "change_7d")

# Placeholder that collectors write when a field is missing from the page.
MISSING = "N/A"

# Sentinel end date for a history row that is still current.
OPEN_END_DATE = " "


def extend_schema(df: DataFrame, extra_columns_ddl: str) -> StructType:
    """Return the schema of `df` with the columns in `extra_columns_ddl` appended."""
    return StructType([*df.schema, *StructType.fromDDL(extra_columns_ddl)])


def to_stored_names(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select the columns in `column_mapping`, in order, and rename them to their stored names."""
    return df.select(*(col(name).alias(key) for name, key in column_mapping.items()))


def from_stored_names(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Rename stored columns to their internal names; the inverse of `to_stored_names`."""
    return df.select(*(col(key).alias(name) for name, key in column_mapping.items()))
