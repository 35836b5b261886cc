"""Entity resolution for coins across symbol and name changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, max_by, struct

from quotelake.functions.uuids import extract_uuid_timestamp
from quotelake.functions.values import label
from quotelake.operators.components import connected_components
from quotelake.operators.lookup import Lookup
from quotelake.operators.tuning import prevent_filter_pushdown
from quotelake.sources.tables import read_quotes
from quotelake.workspace import materialize


def group_by_shared_names(quotes: DataFrame) -> DataFrame:
    """Group symbols that are transitively connected by shared coin names.

    Each symbol is linked only to the lexicographically smallest symbol for each of its names, so the
    number of edges grows linearly rather than quadratically when many symbols share a name.
    """
    observations = quotes.select(
        "uuid",
        label("symbol").alias("coin"),
        label("coin_name").alias("name"),
        extract_uuid_timestamp("uuid").alias("time"),
    )
    observations = prevent_filter_pushdown(observations, "coin", "time").filter(
        "coin is not null and time is not null"
    )
    aliases = materialize(
        observations.groupBy("coin", "name").agg(
            F.min("time").alias("first_seen"),
            F.max(struct("time", "uuid")).alias("last"),
        )
    )
    coin_names = aliases.filter("name is not null").select("coin", "name")
    shared_names = (
        coin_names.groupBy("name")
        .agg(F.min("coin").alias("hub"), count("*").alias("n_coins"))
        .filter("n_coins > 1")
    )
    components = connected_components(
        Lookup.of(shared_names, "name").join(coin_names).select("coin", "hub")
    )

    coins = (
        aliases.groupBy("coin")
        .agg(F.min("first_seen").alias("first_seen"), F.max("last").alias("last"))
        .join(components.withColumnRenamed("node", "coin"), "coin", "left")
        .withColumn("group_id", coalesce("root", "coin"))
    )
    groups = coins.groupBy("group_id").agg(
        count("*").alias("group_size"), max_by("coin", "last").alias("current_coin")
    )
    return (
        Lookup.of(groups, "group_id")
        .join(coins)
        .selectExpr(
            "coin",
            "group_id",
            "group_size",
            "current_coin",
            "first_seen",
            "last.time as last_seen",
        )
    )


def coin_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link all symbols a coin has used, so that its history can be tracked across renames."""
    return group_by_shared_names(read_quotes(spark, data_dir))
