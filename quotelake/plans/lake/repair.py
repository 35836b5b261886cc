"""Recovery of numeric amounts from the lake's sanitized strings, and reconciliation with the history table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, when

from quotelake.functions.values import parse_sanitized_amount
from quotelake.schema import AMOUNT_COLUMNS, QUOTE_COLUMNS
from quotelake.sources.lake import LakeArchive, read_records
from quotelake.sources.tables import read_history


def recover_amounts(records: DataFrame) -> DataFrame:
    """Parse the three sanitized amounts as exact numbers. Volumes are integers; only market caps have suffixes."""
    return records.withColumns(
        {
            "price": parse_sanitized_amount("price"),
            "market_cap": parse_sanitized_amount("market_cap", suffix=True),
            "volume_24h": parse_sanitized_amount("volume_24h", fraction=False),
        }
    )


def reconcile_stores(lake_records: DataFrame, history: DataFrame) -> DataFrame:
    """Return the uuids that differ between the lake and the history table, with the type of mismatch.

    Both sources are unioned and counted, first per distinct version of a quote and then per uuid. Avoiding
    a join lets partial aggregation collapse duplicates before the shuffle.
    """
    combined = lake_records.select(
        *QUOTE_COLUMNS, lit(True).alias("in_lake")
    ).unionByName(history.select(*QUOTE_COLUMNS, lit(False).alias("in_lake")))
    version_counts = (
        combined.filter("uuid is not null")
        .groupBy(*QUOTE_COLUMNS)
        .agg(
            count_if("in_lake").alias("n_lake"),
            count_if(~col("in_lake")).alias("n_history"),
        )
    )
    uuid_counts = version_counts.groupBy("uuid").agg(
        F.sum("n_lake").alias("lake_copies"),
        F.sum("n_history").alias("history_copies"),
        expr("any(n_lake = 0 or n_history = 0)").alias("has_lone_variant"),
    )
    finding = (
        when(col("history_copies") == 0, "lake_only")
        .when(col("lake_copies") == 0, "history_only")
        .when(col("has_lone_variant"), "values_differ")
        .when(col("lake_copies") != col("history_copies"), "copies_differ")
    )
    return uuid_counts.select(
        "uuid", finding.alias("finding"), "lake_copies", "history_copies"
    ).filter("finding is not null")


def lake_amount_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover numeric price, market cap and volume from the sanitized strings in the lake."""
    return recover_amounts(
        read_records(spark, LakeArchive(data_dir), ["uuid", "symbol", *AMOUNT_COLUMNS])
    )


def lake_history_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List quotes that are missing from the lake or the history table, or differ in values or duplicate count."""
    records = read_records(spark, LakeArchive(data_dir), QUOTE_COLUMNS)
    return reconcile_stores(records, read_history(spark, data_dir))
