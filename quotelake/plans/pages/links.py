"""Analysis of next-page links between the stored pages of a crawl. No pages are fetched."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, substring_index, when

from quotelake.operators.extraction import LISTING, Layout, parse_pages
from quotelake.operators.lookup import Lookup
from quotelake.operators.paths import LOCAL_LIMIT, START_NODE, hop_counts
from quotelake.sources.tables import read_table
from quotelake.workspace import materialize

_LINK_ONLY_LAYOUT = Layout(next_link=LISTING.next_link)


def _strip_fragment(url_col: str) -> Column:
    """Remove the URL fragment, since it only identifies a location within the same page."""
    return substring_index(url_col, "#", 1)


def find_next_links(pages: DataFrame) -> DataFrame:
    """Return each page's absolute next-page URL and whether its target is stored in the same crawl."""
    stored_urls = pages.select(
        "crawl_id", _strip_fragment("url").alias("target"), lit(True).alias("is_stored")
    ).distinct()
    links = parse_pages(pages, _LINK_ONLY_LAYOUT, "page_id", "crawl_id", "url").filter(
        col("next_url").isNotNull()
    )
    targets = materialize(
        links.drop("rows").withColumn("target", _strip_fragment("next_url"))
    )
    joined = Lookup.of(stored_urls, "crawl_id", "target").join(targets, "left")
    return joined.select(
        "page_id",
        "crawl_id",
        "url",
        "next_url",
        col("is_stored").isNotNull().alias("is_stored"),
    )


def follow_links(pages: DataFrame, local_limit: int = LOCAL_LIMIT) -> DataFrame:
    """Compute each page's hop count from the start of its crawl and classify its next-page link.

    A link points to every page stored under its target URL. The traversal therefore uses URLs as
    nodes, so that refetches of a page don't multiply its edges.
    """
    first_pages = Lookup.of(
        pages.groupBy("crawl_id").agg(F.min("page_no").alias("first_no")), "crawl_id"
    )
    parsed = parse_pages(
        pages, _LINK_ONLY_LAYOUT, "page_id", "crawl_id", "page_no", "url"
    )
    page_links = materialize(
        first_pages.join(parsed, keys_like=pages).select(
            "page_id",
            col("crawl_id").alias("graph"),
            (col("page_no") == col("first_no")).alias("is_start"),
            _strip_fragment("url").alias("node"),
            _strip_fragment("next_url").alias("target"),
        )
    )
    source = when(col("is_start"), START_NODE).otherwise(col("node"))
    edges = page_links.filter("target is not null").withColumn("source", source)
    nodes = page_links.groupBy("graph", "node").agg(
        F.max("is_start").alias("has_start")
    )
    node_lookup = Lookup.of(
        nodes.join(hop_counts(edges, local_limit), ["graph", "node"], "left"),
        "graph",
        "node",
    )

    page_hops = node_lookup.join(page_links).selectExpr(
        "page_id", "graph", "if(is_start, 0, hops) as own", "target as node"
    )
    link_state = (
        when(col("node").isNull(), "none")
        .when(col("has_start").isNull(), "dangling")
        .when(expr("if(has_start, 0, hops) <= own"), "back")
        .otherwise("onward")
    )
    return node_lookup.join(page_hops, "left").select(
        "page_id",
        col("graph").alias("crawl_id"),
        col("own").alias("hops"),
        link_state.alias("link_state"),
    )


def next_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing page's next-page link and whether the crawl contains its target."""
    return find_next_links(read_table(spark, data_dir, "listing_pages"))


def crawl_link_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traverse each crawl's next-page links to find broken links, unreachable pages and cycles."""
    return follow_links(read_table(spark, data_dir, "listing_pages"))
