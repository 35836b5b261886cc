"""Co-movement of hourly coin returns: correlations, clusters and market beta."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    desc,
    explode,
    var_pop,
)

from quotelake.functions.values import label
from quotelake.operators.components import connected_components
from quotelake.operators.correlation import correlation_matrix
from quotelake.operators.lookup import Lookup
from quotelake.operators.series import hourly_returns
from quotelake.operators.ticks import latest_market_caps
from quotelake.sources.tables import read_quotes
from quotelake.workspace import materialize

MIN_HOURS = 10
_MIN_MARKET_VARIANCE = 1e-12


def _largest_coins(quotes: DataFrame, n_coins: int) -> Lookup:
    market_caps = latest_market_caps(quotes, period=None)
    return Lookup.of(
        market_caps.orderBy(desc("market_cap"), "coin").limit(n_coins).select("coin"),
        "coin",
    )


def _correlate_coins(
    quotes: DataFrame, coins: Lookup, n_coins: int, min_hours: int
) -> DataFrame:
    """Correlate the hourly returns of `coins`, filtering out other coins' quotes before parsing or shuffling."""
    filtered_quotes = coins.join(quotes.withColumn("coin", label("symbol")), "semi")
    return correlation_matrix(hourly_returns(filtered_quotes), n_coins, min_hours)


def correlate_largest(
    quotes: DataFrame, n_coins: int = 100, min_hours: int = MIN_HOURS
) -> DataFrame:
    """Compute the Pearson correlation of each pair of the `n_coins` largest coins over their overlapping hours."""
    return _correlate_coins(quotes, _largest_coins(quotes, n_coins), n_coins, min_hours)


def cluster_largest(
    quotes: DataFrame,
    n_coins: int = 500,
    threshold: float = 0.8,
    min_hours: int = MIN_HOURS,
) -> DataFrame:
    """Cluster the `n_coins` largest coins into connected components, with edges where correlation >= `threshold`."""
    coins = _largest_coins(quotes, n_coins)
    correlated_pairs = _correlate_coins(quotes, coins, n_coins, min_hours).filter(
        col("correlation") >= threshold
    )
    edges = materialize(correlated_pairs.select("coin_a", "coin_b"))
    degrees = (
        edges.select(explode(array("coin_a", "coin_b")).alias("coin"))
        .groupBy("coin")
        .count()
    )
    components = connected_components(edges).withColumnRenamed("node", "coin")
    members = coins.table.join(components, "coin", "left").join(degrees, "coin", "left")
    # A cluster has at most `n_coins` members, so each window partition is small.
    return members.withColumn("cluster_id", coalesce("root", "coin")).selectExpr(
        "coin",
        "cluster_id",
        "count(*) over (partition by cluster_id) as cluster_size",
        "coalesce(count, 0) as n_links",
    )


def regress_on_market(quotes: DataFrame, min_hours: int = MIN_HOURS) -> DataFrame:
    """Regress each coin's hourly return on the mean return of all other coins.

    The leave-one-out mean is derived from the hourly total minus the coin's own return, which avoids a self-join.
    """
    returns = materialize(hourly_returns(quotes))
    hourly_totals = returns.groupBy("hour_start").agg(
        F.sum("log_return").alias("total"), count("*").alias("n_coins")
    )
    observations = (
        Lookup.of(hourly_totals.filter("n_coins > 1"), "hour_start")
        .join(returns)
        .selectExpr(
            "coin",
            "log_return as own",
            "(total - log_return) / (n_coins - 1) as market",
        )
    )
    moments = observations.groupBy("coin").agg(
        count("*").alias("n_hours"),
        *(avg(name).alias(f"mean_{name}") for name in ("own", "market")),
        *(var_pop(name).alias(f"var_{name}") for name in ("own", "market")),
        covar_pop("own", "market").alias("covariance"),
        (F.min("own") < F.max("own")).alias("varies"),
    )
    return moments.filter(
        (col("n_hours") >= min_hours) & (col("var_market") > _MIN_MARKET_VARIANCE)
    ).selectExpr(
        "coin",
        "n_hours",
        "covariance / var_market as beta",
        "mean_own - covariance / var_market * mean_market as alpha",
        "if(varies, try_divide(covariance * covariance, var_own * var_market), null) as r_squared",
    )


def return_correlations(
    spark: SparkSession, data_dir: str, n_coins: int = 100
) -> DataFrame:
    """Compute the correlation matrix of hourly returns for the largest coins."""
    return correlate_largest(read_quotes(spark, data_dir), n_coins)


def correlation_clusters(
    spark: SparkSession, data_dir: str, n_coins: int = 500
) -> DataFrame:
    """Find clusters of highly correlated large coins, within which there is no diversification benefit."""
    return cluster_largest(read_quotes(spark, data_dir), n_coins)


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each coin's beta against the rest of the market."""
    return regress_on_market(read_quotes(spark, data_dir))
