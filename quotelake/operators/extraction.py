"""Extract records from stored HTML pages. Pages are parsed in one Arrow pass; the rest uses Spark expressions."""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field, replace

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, posexplode, size

from quotelake.functions.markup import SelectorMatcher
from quotelake.functions.urls import resolve_link
from quotelake.operators.top import top_n_per_group
from quotelake.schema import MISSING, extend_schema
from quotelake.session import limit_arrow_batch_size

ROW_LIMIT = 20
PAGE_ORDER = ("page_no", "page_id")


@dataclass(frozen=True)
class Layout:
    """CSS selectors for a site's rows, the fields within a row, and the next-page link."""

    rows: str | None = None
    fields: Mapping[str, str] = field(default_factory=dict)
    next_link: str | None = None

    def only(self, *fields: str) -> "Layout":
        """Return a copy with only `fields` and no next-page link, which is cheaper to match."""
        return replace(
            self, fields={name: self.fields[name] for name in fields}, next_link=None
        )


# Selectors for the coin listing page.
LISTING = Layout(
    rows="tr.cmc-table-row",
    fields={
        "coin_rank": "td.cmc-table__cell--sort-by__rank div::text",
        "coin_name": "td.cmc-table__cell--sort-by__name a.cmc-link::text",
        "symbol": "td.cmc-table__cell--sort-by__symbol div::text",
        "price": "td.cmc-table__cell--sort-by__price span::text",
        "market_cap": "td.cmc-table__cell--sort-by__market-cap span.sc-11478e5d-0.chpohi::text",
        "volume_24h": "td.cmc-table__cell--sort-by__volume-24-h a.cmc-link::text",
        "change_1h": "td.cmc-table__cell--sort-by__percent-change-1-h div::text",
        "change_24h": "td.cmc-table__cell--sort-by__percent-change-24-h div::text",
        "change_7d": "td.cmc-table__cell--sort-by__percent-change-7-d div::text",
    },
    next_link="li.pagination__item--next a::attr(href)",
)


def parse_pages(pages: DataFrame, layout: Layout, *page_columns: str) -> DataFrame:
    """Parse each page and return `page_columns`, `rows` (arrays of field strings) and `next_url`."""
    limit_arrow_batch_size(pages.sparkSession)
    matcher = SelectorMatcher(
        layout.rows,
        list(layout.fields.values()),
        [layout.next_link] if layout.next_link else [],
    )

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, next_urls = [], []
            for base_url, html in zip(batch["_base"], batch["_html"]):
                page_rows, page_fields = matcher.match(html.as_py())
                rows.append(page_rows)
                next_urls.append(
                    resolve_link(base_url.as_py(), page_fields[0])
                    if any(page_fields)
                    else None
                )
            parsed_columns = [
                pa.array(rows, pa.list_(pa.list_(pa.string()))),
                pa.array(next_urls, pa.string()),
            ]
            yield pa.record_batch(
                [*batch.columns[:-2], *parsed_columns],
                [*page_columns, "rows", "next_url"],
            )

    base_url = coalesce("url", lit("")) if layout.next_link else lit("")
    schema = extend_schema(
        pages.select(*page_columns), "rows array<array<string>>, next_url string"
    )
    inputs = pages.select(
        *page_columns, base_url.alias("_base"), make_valid_utf8("html").alias("_html")
    )
    return inputs.mapInArrow(parse_batches, schema)


def explode_page_rows(
    parsed_pages: DataFrame, layout: Layout, *page_columns: str
) -> DataFrame:
    """Explode parsed pages into rows of `page_columns`, zero-based `pos` and the fields (`N/A` if unmatched)."""
    fields = (
        coalesce(col("_row")[index], lit(MISSING)).alias(name)
        for index, name in enumerate(layout.fields)
    )
    return parsed_pages.select(
        *page_columns, posexplode("rows").alias("pos", "_row")
    ).select(*page_columns, "pos", *fields)


def extract_rows(pages: DataFrame, layout: Layout, *page_columns: str) -> DataFrame:
    """Extract every row of every page."""
    return explode_page_rows(
        parse_pages(pages, layout.only(*layout.fields), *page_columns),
        layout,
        *page_columns
    )


def limit_rows_per_crawl(parsed_pages: DataFrame, limit: int = ROW_LIMIT) -> DataFrame:
    """Truncate parsed pages to the first `limit` rows of each crawl, dropping pages left empty.

    Those rows fall within a crawl's first `limit` non-empty pages, so the running count covers only those pages.
    """
    non_empty_pages = parsed_pages.filter(size("rows") > 0).withColumn(
        "rows", F.slice("rows", 1, limit)
    )
    first_pages = top_n_per_group(non_empty_pages, ["crawl_id"], PAGE_ORDER, limit)
    crawl_window = Window.partitionBy("crawl_id").orderBy(*PAGE_ORDER)
    remaining_limit = limit - (F.sum(size("rows")).over(crawl_window) - size("rows"))
    pages_within_limit = first_pages.withColumn("_room", remaining_limit).filter(
        "_room > 0"
    )
    return pages_within_limit.withColumn(
        "rows", F.slice("rows", 1, col("_room").cast("int"))
    ).drop("place", "_room")
