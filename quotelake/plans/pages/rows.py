"""Row extraction from stored pages."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.functions.uuids import generate_uuid_v1
from quotelake.operators.extraction import (
    LISTING,
    Layout,
    extract_rows,
    limit_rows_per_crawl,
    explode_page_rows,
    parse_pages,
)
from quotelake.sources.tables import read_table

NAVIGATION = Layout(
    "nav li", {"label": "a::text", "href": "a::attr(href)", "badge": "span.badge::text"}
)


def listing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all rows from the listing pages, including those beyond the collectors' row limit."""
    return extract_rows(
        read_table(spark, data_dir, "listing_pages"), LISTING, "page_id", "crawl_id"
    )


def first_n_per_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 rows across each crawl's pages, matching the collectors' row limit."""
    parsed = parse_pages(
        read_table(spark, data_dir, "listing_pages"),
        LISTING,
        "crawl_id",
        "page_no",
        "page_id",
    )
    return explode_page_rows(
        limit_rows_per_crawl(parsed), LISTING, "crawl_id", "page_id"
    )


def uuid1_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate each listing row's UUIDv1, which traces a quote in the lake back to its source page."""
    rows = extract_rows(
        read_table(spark, data_dir, "listing_pages"),
        LISTING.only("symbol"),
        "page_id",
        "fetched_at",
    )
    return rows.withColumn("uuid", generate_uuid_v1("fetched_at", "page_id", "pos"))


def custom_selector_extract(
    spark: SparkSession, data_dir: str, layout: Layout = NAVIGATION
) -> DataFrame:
    """Extract records from any site's pages using the selectors in `layout` (navigation entries by default)."""
    return extract_rows(read_table(spark, data_dir, "pages"), layout, "page_id")
