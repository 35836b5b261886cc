"""Test the page jobs against a brute-force reference implementation built on the standard library's HTML parser."""

import json
import re
from collections import Counter, defaultdict
from fractions import Fraction
from html.parser import HTMLParser
from urllib.parse import urldefrag, urljoin

import pytest

from quotelake.operators.extraction import LISTING
from quotelake.plans.pages import audits, links, rows, snapshots
from quotelake.schema import AMOUNT_COLUMNS, LISTING_COLUMNS, QUOTE_KEYS
from quotelake.sources.tables import read_table
from quotelake.streaming.chain import pages_to_lake
from tests.support import (
    append_to_table,
    assert_same_rows,
    at,
    make_df,
    make_listing_page,
    collect_rows,
    read_table_rows,
    uuid_to_datetime,
)


class Tree(HTMLParser):
    """Parse HTML into element and text nodes in document order, each stored as its path from the root."""

    def __init__(self, html):
        super().__init__()
        self.open, self.nodes = [], []
        self.feed(html or "")
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag in ("tr", "td", "li"):
            self.handle_endtag(tag)
        element = {"tag": tag, "attrs": dict(attrs), "inside": []}
        self.add(element)
        if tag not in ("img", "br", "meta"):
            self.open.append(element)

    def handle_endtag(self, tag):
        tags = [element["tag"] for element in self.open]
        if tag in tags:
            del self.open[-1 - tags[::-1].index(tag) :]

    def handle_data(self, data):
        self.add(data)

    def add(self, node):
        self.nodes.append([*self.open, node])
        for depth, element in enumerate(self.open, start=1):
            element["inside"].append(self.nodes[-1][depth:])


def matches_selector(path, selector):
    def matches_step(node, step):
        tag, *classes = step.split(".")
        return (
            isinstance(node, dict)
            and node["tag"] == tag
            and {*classes} <= {*node["attrs"].get("class", "").split()}
        )

    *ancestor_steps, last_step = selector.split()
    ancestors = iter(path[:-1])
    return (
        bool(path)
        and matches_step(path[-1], last_step)
        and all(
            any(matches_step(node, step) for node in ancestors)
            for step in ancestor_steps
        )
    )


def select(paths, field, default="N/A"):
    selector, pseudo_element = field.split("::")
    if pseudo_element == "text":
        return next(
            (
                p[-1]
                for p in paths
                if isinstance(p[-1], str) and matches_selector(p[:-1], selector)
            ),
            default,
        )
    return next(
        (
            p[-1]["attrs"]["href"]
            for p in paths
            if matches_selector(p, selector) and "href" in p[-1]["attrs"]
        ),
        default,
    )


def brute_force_parse_pages(pages, layout):
    for page in pages:
        nodes = Tree(page["html"]).nodes
        row_subtrees = [
            path[-1]["inside"] for path in nodes if matches_selector(path, layout.rows)
        ]
        link = layout.next_link and select(nodes, layout.next_link, None)
        extracted = [
            {name: select(subtree, field) for name, field in layout.fields.items()}
            for subtree in row_subtrees
        ]
        yield page | {
            "rows": extracted,
            "next_url": urljoin(page["url"], link) if link else None,
        }


def make_edge_case_pages():
    missing_cap_pages = [
        make_listing_page(
            day, 90 + day, 1, range(5), fetched=at(days=day), without_cap=day
        )
        for day in (3, 4)
    ]
    linked_pages = [
        make_listing_page(100 + page_no, 3, page_no, [page_no], f"?page={page_no + 1}")
        for page_no in range(2, 25)
        if page_no != 20
    ]
    return [
        make_listing_page(12, 1, 1, range(1, 16), "?page=2#rows"),
        make_listing_page(11, 1, 2, range(14, 30), "../list/?page=3"),
        make_listing_page(10, 1, 2, [], "?page=4"),
        make_listing_page(13, 1, 3, [1], "?page=1"),
        make_listing_page(14, 1, 4, [], "?page=4"),
        make_listing_page(15, 1, 9, [], "?page=2")
        | {"url": "https://site.example/list/?page=1#again"},
        make_listing_page(-5, 2, 1, [" 2 ", "#3", "04"], ""),
        make_listing_page(1 << 60, -4, 1, []) | {"html": None},
        make_listing_page(99, 3, 5, [], "?page=9"),
        *linked_pages,
        *missing_cap_pages,
    ]


@pytest.fixture(scope="module", params=["sample", "odd"])
def data_dir(request, sample_dir, tmp_path_factory):
    if request.param == "sample":
        return sample_dir
    return append_to_table(
        tmp_path_factory.mktemp("pages"), "listing_pages", make_edge_case_pages()
    )


@pytest.fixture(scope="module")
def crawls(data_dir):
    """Return each crawl's parsed pages in order, with their row offset (`before`) and rows within the limit (`kept`)."""
    by_crawl = defaultdict(list)
    pages = sorted(
        read_table_rows(data_dir, "listing_pages"),
        key=lambda page: (page["page_no"], page["page_id"]),
    )
    for page in brute_force_parse_pages(pages, LISTING):
        row_offset = sum(
            len(prev_page["rows"]) for prev_page in by_crawl[page["crawl_id"]]
        )
        by_crawl[page["crawl_id"]].append(
            page
            | {"before": row_offset, "kept": page["rows"][: max(0, 20 - row_offset)]}
        )
    return list(by_crawl.values())


def flatten_crawls(crawls, rows_key):
    return [
        (page, pos, row)
        for crawl in crawls
        for page in crawl
        for pos, row in enumerate(page[rows_key])
    ]


def ids(page, *names):
    return {name: page[name] for name in names}


def find_next_pages(page, crawl):
    return [
        other
        for other in crawl
        if page["next_url"]
        and urldefrag(other["url"])[0] == urldefrag(page["next_url"])[0]
    ]


def test_listing_rows(spark, data_dir, crawls):
    expected = [
        ids(page, "page_id", "crawl_id") | {"pos": pos} | row
        for page, pos, row in flatten_crawls(crawls, "rows")
    ]
    assert_same_rows(rows.listing_rows(spark, data_dir), expected)


def test_first_n_per_crawl(spark, data_dir, crawls):
    expected = [
        ids(page, "crawl_id", "page_id") | {"pos": pos} | row
        for page, pos, row in flatten_crawls(crawls, "kept")
    ]
    assert_same_rows(rows.first_n_per_crawl(spark, data_dir), expected)


def test_each_row_gets_unique_uuid_encoding_fetch_time(spark, data_dir, crawls):
    actual = collect_rows(rows.uuid1_stamp(spark, data_dir))
    assert len({row["uuid"] for row in actual}) == len(flatten_crawls(crawls, "rows"))
    assert all(uuid_to_datetime(row["uuid"]) == row["fetched_at"] for row in actual)


def test_custom_selectors(spark, sample_dir):
    pages = [
        list(
            brute_force_parse_pages(
                read_table_rows(sample_dir, "pages"), rows.NAVIGATION
            )
        )
    ]
    expected = [
        ids(page, "page_id") | {"pos": pos} | row
        for page, pos, row in flatten_crawls(pages, "rows")
    ]
    assert_same_rows(rows.custom_selector_extract(spark, sample_dir), expected)


def test_snapshots_contain_rows_within_crawl_limit(spark, data_dir, crawls):
    actual = collect_rows(snapshots.listing_to_snapshots(spark, data_dir))
    assert len({row["uuid"] for row in actual}) == len(actual)
    expected = [
        ids(page, "crawl_id", "page_id")
        | {
            "pos": pos,
            "snapshot_name": f"{page['fetched_at']:%Y%m%d_%H%M%S}.json",
            **row,
            "uuid": page["fetched_at"],
        }
        for page, pos, row in flatten_crawls(crawls, "kept")
    ]
    assert_same_rows(
        [row | {"uuid": uuid_to_datetime(row["uuid"])} for row in actual], expected
    )


def test_rerun_writes_only_missing_snapshots(spark, tmp_path):
    pages = [
        make_listing_page(1, 1, 1, [1, 2], "?page=2"),
        make_listing_page(2, 1, 2, [3, 4]),
        make_listing_page(3, 1, 3, [5]),
    ]
    snapshots.write_snapshots(
        make_df(spark, "listing_pages", pages[:1]), tmp_path, limit=3
    )
    (first_snapshot,) = tmp_path.rglob("*.json")
    written_at = first_snapshot.stat().st_mtime_ns
    next_links = snapshots.write_snapshots(
        make_df(spark, "listing_pages", pages), tmp_path, limit=3
    )

    files = [
        json.loads(path.read_text())
        for path in sorted(tmp_path.rglob("*"))
        if path.is_file()
    ]
    assert [[record["Rank"] for record in records] for records in files] == [
        ["1", "2"],
        ["3"],
    ]
    assert list(files[0][0]) == list(QUOTE_KEYS.values())
    assert first_snapshot.stat().st_mtime_ns == written_at
    assert [row["next_url"] for row in collect_rows(next_links)] == [pages[1]["url"]]


def test_pipeline_delivers_rows_within_crawl_limit_exactly_once(
    spark, data_dir, crawls
):
    actual = collect_rows(pages_to_lake(spark, data_dir))
    assert len({row["uuid"] for row in actual}) == len(actual)
    expected = [
        row
        | {name: re.sub(r"(?a)[\W_]", " ", row[name]) for name in AMOUNT_COLUMNS}
        | {
            "uuid": page["fetched_at"],
            "dates": f"{page['fetched_at']:%F}",
            "hours": f"{page['fetched_at']:%T}",
        }
        for page, _, row in flatten_crawls(crawls, "kept")
    ]
    assert_same_rows(
        [row | {"uuid": uuid_to_datetime(row["uuid"])} for row in actual], expected
    )


def test_next_links(spark, data_dir, crawls):
    expected = [
        ids(page, "page_id", "crawl_id", "url", "next_url")
        | {"is_stored": bool(find_next_pages(page, crawl))}
        for crawl in crawls
        for page in crawl
        if page["next_url"]
    ]
    assert_same_rows(links.next_page_links(spark, data_dir), expected)


def expected_chains(crawls):
    for crawl in crawls:
        hops, level = {}, 0
        frontier = [page for page in crawl if page["page_no"] == crawl[0]["page_no"]]
        while frontier:
            hops |= {page["page_id"]: level for page in frontier}
            neighbors = {
                other["page_id"]: other
                for page in frontier
                for other in find_next_pages(page, crawl)
            }
            frontier, level = [
                page for page_id, page in neighbors.items() if page_id not in hops
            ], level + 1
        for page in crawl:
            page_hops, next_pages = hops.get(page["page_id"]), find_next_pages(
                page, crawl
            )
            is_back_link = page_hops is not None and any(
                hops[other["page_id"]] <= page_hops for other in next_pages
            )
            state = (
                "none"
                if not page["next_url"]
                else (
                    "dangling"
                    if not next_pages
                    else "back" if is_back_link else "onward"
                )
            )
            yield ids(page, "page_id", "crawl_id") | {
                "hops": page_hops,
                "link_state": state,
            }


def test_link_chains(spark, data_dir, crawls):
    assert_same_rows(
        links.crawl_link_chains(spark, data_dir), list(expected_chains(crawls))
    )


@pytest.mark.parametrize("data_dir", ["odd"], indirect=True)
def test_link_chains_for_crawls_exceeding_local_limit(spark, data_dir, crawls):
    actual_df = links.follow_links(
        read_table(spark, data_dir, "listing_pages"), local_limit=10
    )
    assert_same_rows(actual_df, list(expected_chains(crawls)))


def test_selector_drift(spark, data_dir, crawls):
    totals, missing = Counter(), Counter()
    for page, _, row in flatten_crawls(crawls, "rows"):
        totals[page["fetched_at"].date()] += 1
        missing.update(
            (page["fetched_at"].date(), name) for name in row if row[name] == "N/A"
        )
    expected = []
    for name in LISTING_COLUMNS:
        prev_share = None
        for day, total in sorted(totals.items()):
            share = Fraction(missing[day, name], total)
            counts = {
                "fetch_day": day,
                "field_name": name,
                "n_rows": total,
                "n_missing": missing[day, name],
            }
            shares = {
                "missing_share": float(share),
                "previous_share": None if prev_share is None else float(prev_share),
            }
            expected.append(
                counts
                | shares
                | {
                    "has_drifted": prev_share is not None
                    and share - prev_share > Fraction(1, 5)
                }
            )
            prev_share = share
    assert_same_rows(audits.selector_drift(spark, data_dir), expected)


def test_crawl_completeness(spark, data_dir, crawls):
    expected = []
    for crawl in crawls:
        raw_ranks = [row["coin_rank"] for page in crawl for row in page["kept"]]
        ranks = {
            int(text) for text in raw_ranks if re.fullmatch(" *[0-9]{1,9} *", text)
        }
        expected.append(
            {
                "crawl_id": crawl[0]["crawl_id"],
                "started_at": min(page["fetched_at"] for page in crawl),
                "n_fetches": len(crawl),
                "n_page_numbers": len({page["page_no"] for page in crawl}),
                "n_blank": sum(not page["rows"] for page in crawl),
                "n_rows": sum(len(page["rows"]) for page in crawl),
                "missing_ranks": ",".join(
                    str(rank) for rank in range(1, 21) if rank not in ranks
                ),
                "n_needless": sum(page["before"] >= 20 for page in crawl),
            }
        )
    assert_same_rows(audits.crawl_completeness(spark, data_dir), expected)
