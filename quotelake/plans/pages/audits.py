"""Data quality checks for the collectors: selector drift and crawl completeness."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    expr,
    flatten,
    lag,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
)

from quotelake.functions.clock import to_utc_date
from quotelake.functions.values import rank
from quotelake.operators.extraction import (
    LISTING,
    PAGE_ORDER,
    ROW_LIMIT,
    extract_rows,
    limit_rows_per_crawl,
    parse_pages,
)
from quotelake.operators.lookup import Lookup
from quotelake.schema import LISTING_COLUMNS, MISSING
from quotelake.sources.tables import read_table
from quotelake.workspace import materialize


def measure_selector_drift(
    pages: DataFrame, tolerance: Fraction = Fraction(1, 5)
) -> DataFrame:
    """Compute the share of rows with no selector match per day and field, flagging increases above `tolerance`."""
    rows = extract_rows(
        pages.withColumn("fetch_day", to_utc_date("fetched_at")), LISTING, "fetch_day"
    )
    daily_counts = rows.groupBy("fetch_day").agg(
        count("*").alias("n_rows"),
        *(count_if(col(name) == MISSING).alias(name) for name in LISTING_COLUMNS)
    )
    field_counts = daily_counts.unpivot(
        ["fetch_day", "n_rows"], list(LISTING_COLUMNS), "field_name", "n_missing"
    )

    field_window = Window.partitionBy("field_name").orderBy("fetch_day")
    missing_share = col("n_missing") / col("n_rows")
    # Cross-multiply the counts to compare shares exactly, since 0.8 - 0.6 exceeds 0.2 in floating point.
    missing, total = (
        col(name).cast("decimal(18,0)") for name in ("n_missing", "n_rows")
    )
    prev_missing = lag(missing).over(field_window)
    prev_total = lag(total).over(field_window)
    scaled_increase = missing * prev_total - prev_missing * total
    has_drifted = (
        scaled_increase * tolerance.denominator
        > total * prev_total * tolerance.numerator
    )
    return field_counts.select(
        "fetch_day",
        "field_name",
        "n_rows",
        "n_missing",
        missing_share.alias("missing_share"),
        lag(missing_share).over(field_window).alias("previous_share"),
        coalesce(has_drifted, lit(False)).alias("has_drifted"),
    )


def audit_crawls(pages: DataFrame, limit: int = ROW_LIMIT) -> DataFrame:
    """Report ranks 1 to `limit` missing from each crawl's retained rows, and count empty and unnecessary fetches."""
    parsed = parse_pages(
        pages, LISTING.only("coin_rank"), "crawl_id", *PAGE_ORDER, "fetched_at"
    )
    parsed = materialize(
        parsed.withColumns({"n_rows": size("rows"), "rows": F.slice("rows", 1, limit)})
    )

    ranks = transform(flatten(collect_list("rows")), lambda row: rank(row[0]))
    missing_ranks = array_except(sequence(lit(1), lit(limit)), ranks)
    last_required_page = when(F.sum(size("rows")) == limit, F.max(struct(*PAGE_ORDER)))
    crawl_coverage = (
        limit_rows_per_crawl(parsed, limit)
        .groupBy("crawl_id")
        .agg(
            array_join(missing_ranks.cast("array<string>"), ",").alias("missing_ranks"),
            last_required_page["page_no"].alias("last_no"),
            last_required_page["page_id"].alias("last_id"),
        )
    )
    all_ranks = ",".join(map(str, range(1, limit + 1)))
    return (
        Lookup.of(crawl_coverage, "crawl_id")
        .join(parsed.drop("rows"), "left")
        .groupBy("crawl_id")
        .agg(
            F.min("fetched_at").alias("started_at"),
            count("*").alias("n_fetches"),
            count_distinct("page_no").alias("n_page_numbers"),
            count_if(col("n_rows") == 0).alias("n_blank"),
            F.sum("n_rows").alias("n_rows"),
            coalesce(F.max("missing_ranks"), lit(all_ranks)).alias("missing_ranks"),
            expr(
                "count_if(page_no > last_no or page_no = last_no and page_id > last_id)"
            ).alias("n_needless"),
        )
    )


def selector_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect site layout changes from a spike in the share of rows with no selector match."""
    return measure_selector_drift(read_table(spark, data_dir, "listing_pages"))


def crawl_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each crawl captured ranks 1 to 20 and how many fetches were wasted."""
    return audit_crawls(read_table(spark, data_dir, "listing_pages"))
