"""Data quality checks on scraped prices: outages, stale pages and misread values."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lag,
    least,
    lit,
    struct,
    when,
)

from quotelake.functions.clock import (
    DAY,
    HOUR,
    period_number,
    seconds_between,
    add_seconds,
)
from quotelake.functions.uuids import extract_uuid_node
from quotelake.functions.values import (
    DOUBLE_TYPE,
    SCALE_FACTOR,
    parse_amount,
    compare_products,
    subtract_exact,
    is_percent,
    percent,
    to_unscaled,
    weighted_sum,
)
from quotelake.operators.asof import fill_nearest_event
from quotelake.operators.lookup import Lookup
from quotelake.operators.medians import median_bounds
from quotelake.operators.runs import tick_runs
from quotelake.operators.ticks import (
    TICK_ORDER,
    by_day,
    distinct_ticks,
    select_typed_ticks,
    select_raw_ticks,
)
from quotelake.sources.tables import read_quotes
from quotelake.workspace import materialize


def find_gaps(quotes: DataFrame, min_seconds: int = 2 * HOUR) -> DataFrame:
    """Find gaps longer than `min_seconds` between consecutive ticks of a coin.

    No such gap fits inside a time bucket of that length, so only each bucket's first and last tick are needed.
    """
    tick = struct(*TICK_ORDER)
    buckets = (
        select_typed_ticks(quotes, number_type=DOUBLE_TYPE)
        .groupBy("coin", period_number("quote_time", min_seconds).alias("period"))
        .agg(F.min(tick).alias("first"), F.max(tick).alias("last"))
    )
    with_previous = buckets.withColumn(
        "before", lag("last").over(Window.partitionBy("coin").orderBy("period"))
    )
    return with_previous.select(
        "coin",
        col("before.quote_time").alias("gap_start"),
        col("first.quote_time").alias("gap_end"),
        seconds_between("before.quote_time", "first.quote_time").alias("gap_seconds"),
        col("before.price").alias("price_before"),
        col("first.price").alias("price_after"),
    ).filter(col("gap_seconds") > min_seconds)


def find_frozen_runs(quotes: DataFrame, min_ticks: int = 3) -> DataFrame:
    """Find runs of at least `min_ticks` ticks with unchanged price and volume, per collector and coin."""
    ticks = distinct_ticks(quotes, "volume_24h").withColumn(
        "collector", coalesce(extract_uuid_node("uuid"), lit(""))
    )
    runs = tick_runs(ticks, ["collector", "coin"], ["price", "volume_24h"]).filter(
        col("n_ticks") >= min_ticks
    )
    return runs.select(
        "collector",
        "coin",
        "first_uuid",
        "run_start",
        "run_end",
        "n_ticks",
        col("price").cast("double"),
    )


def find_price_outliers(
    quotes: DataFrame, min_ticks: int = 5, n_mads: int = 10, min_percent: int = 2
) -> DataFrame:
    """Find price outliers per coin and day using the median absolute deviation (MAD).

    An outlier differs from the median by more than both `n_mads` MADs and `min_percent` percent.
    The median is the midpoint of two prices and may need an extra decimal place. Deviations are
    therefore measured from the nearer of the two, and half the gap is added only in the final comparison.
    """
    keys = ["coin", "quote_day"]
    ticks = materialize(distinct_ticks(quotes).select("*", by_day()))
    price_counts = materialize(ticks.groupBy(*keys, "price").count())

    medians = median_bounds(price_counts, keys, "price", "count").filter(
        col("n") >= min_ticks
    )
    medians = Lookup.of(
        medians.selectExpr(*keys, "lower as low", "upper as high"), *keys
    )
    deviation = subtract_exact(greatest("price", "low"), least("price", "high"))
    deviations = medians.join(price_counts).withColumn("beyond", deviation)
    mad_bounds = Lookup.of(
        median_bounds(deviations, [*keys, "low", "high"], "beyond", "count"), *keys
    )

    def is_outlier(sign: int) -> Column:
        deviation_x2 = [(2 * sign, "price"), (-sign, "low"), (-sign, "high")]
        mad_x2 = [(1, "lower"), (1, "upper"), (1, "high"), (-1, "low")]
        excess_deviation = weighted_sum(
            *deviation_x2, *((-n_mads * weight, name) for weight, name in mad_x2)
        )
        percent_x2 = [(100 * weight, name) for weight, name in deviation_x2]
        return (excess_deviation > 0) & (
            weighted_sum(*percent_x2, (-min_percent, "low"), (-min_percent, "high")) > 0
        )

    # A cheap double-precision prefilter lets nearly all ticks skip the exact check.
    candidates = mad_bounds.join(ticks).filter(
        f"abs(2 * double(price) / (double(low) + high) - 1) > {min_percent / 200}"
    )
    return candidates.filter(is_outlier(1) | is_outlier(-1)).select(
        "uuid",
        "coin",
        "quote_time",
        col("price").cast(DOUBLE_TYPE),
        expr("(double(low) + high) / 2").alias("median_price"),
        ((expr("double(lower) + upper") + subtract_exact("high", "low")) / 2).alias(
            "median_deviation"
        ),
    )


def check_reported_changes(quotes: DataFrame, tolerance_points: int = 2) -> DataFrame:
    """Compare each reported 24-hour change with the change since the coin's latest tick 24 to 25 hours earlier.

    For the as-of join, each tick appears in the timeline twice: at its own timestamp as a candidate
    base tick, and shifted back one day to look up its own base tick.
    """
    is_base = col("is_base")
    timeline = (
        select_raw_ticks(quotes, "change_24h")
        .distinct()
        .withColumn("is_base", explode(lit([True, False])))
        .filter(is_base | is_percent("change_24h"))
        .withColumn(
            "at",
            when(is_base, col("quote_time")).otherwise(add_seconds("quote_time", -DAY)),
        )
        .withColumn("event", when(is_base, struct("uuid", "price")))
    )
    matched = fill_nearest_event(timeline, ["coin"], "at", within_seconds=HOUR).filter(
        "event is not null"
    )
    unscaled = matched.withColumn(
        "base", to_unscaled(parse_amount("event.price"))
    ).withColumns(
        {
            "move": to_unscaled(parse_amount("price")) - col("base"),
            "change_24h": percent("change_24h"),
        }
    )
    computed = 100 * col("move").cast(DOUBLE_TYPE) / col("base").cast(DOUBLE_TYPE)
    reported = col("change_24h").cast(DOUBLE_TYPE)
    is_mismatch = (_compare_to_reported_change(tolerance_points) > 0) | (
        _compare_to_reported_change(-tolerance_points) < 0
    )
    return unscaled.select(
        "uuid",
        "coin",
        "quote_time",
        col("event.uuid").alias("base_uuid"),
        reported.alias("reported_change"),
        computed.alias("computed_change"),
        is_mismatch.alias("is_mismatch"),
    )


def _compare_to_reported_change(offset_points: int) -> Column:
    """Compare the computed change with the reported change plus `offset_points`, both multiplied by the base price."""
    bound = to_unscaled("change_24h") + offset_points * SCALE_FACTOR
    return compare_products(col("move"), lit(100 * SCALE_FACTOR), col("base"), bound)


def quote_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the outages in which a coin had no valid quote for over two hours."""
    return find_gaps(read_quotes(spark, data_dir))


def frozen_quote_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find collectors that were served stale pages."""
    return find_frozen_runs(read_quotes(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers among each coin's daily prices that are likely scraping errors."""
    return find_price_outliers(read_quotes(spark, data_dir))


def reported_change_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the site's 24-hour changes against the prices that were collected a day earlier."""
    return check_reported_changes(read_quotes(spark, data_dir))
