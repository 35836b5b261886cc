"""Test that Python tasks receive small Arrow batches regardless of partition size. All pages are synthetic."""

import pytest
from pyspark.sql.functions import col, concat, expr, lpad, when

from quotelake.operators.extraction import LISTING, extract_rows
from quotelake.operators.paths import START_NODE, hop_counts
from quotelake.plans.pages.links import find_next_links
from quotelake.sources.files import write_named_files
from quotelake.streaming.chain import run_pipeline
from tests.support import make_df, make_listing_page

MAX_BATCH_BYTES = 2 << 20


@pytest.fixture
def watched(spark, monkeypatch):
    """Return a session with Spark's default batch sizes in which `mapInArrow` fails on oversized multi-row batches."""
    df_class = type(spark.range(0))
    original_map_in_arrow = df_class.mapInArrow

    def check_batch_size(batch):
        if batch.slice(0, len(batch) - 1).nbytes > MAX_BATCH_BYTES:
            raise MemoryError(f"a batch of {batch.nbytes} bytes")
        return batch

    def map_with_size_check(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(df_class, "mapInArrow", map_with_size_check)
    return spark.newSession()


@pytest.fixture
def long_pages(watched):
    """Return 20 linked pages in one partition, each padded so its row comes last. One exceeds `MAX_BATCH_BYTES`."""
    pages = [
        make_listing_page(page_no, 1, page_no, [page_no], f"?page={page_no + 1}")
        for page_no in range(1, 21)
    ]
    padding = expr("repeat(' ', if(page_id = 10, 3000000, 300000))")
    return (
        make_df(watched, "listing_pages", pages)
        .coalesce(1)
        .withColumn("html", concat(padding, "html"))
    )


def test_pipeline_ingests_large_pages_in_small_batches(long_pages, tmp_path):
    assert sorted(
        int(row.coin_rank) for row in run_pipeline(long_pages, tmp_path).collect()
    ) == list(range(1, 21))


def test_lazy_row_extraction_uses_small_batches(long_pages):
    actual_df = extract_rows(long_pages, LISTING.only("coin_rank"), "page_id")
    assert sorted(map(tuple, actual_df.collect())) == [
        (page_no, 0, str(page_no)) for page_no in range(1, 21)
    ]


def test_write_named_files_uses_small_batches(watched, tmp_path):
    num_files = 40 * watched.sparkContext.defaultParallelism
    files_df = watched.range(num_files).selectExpr(
        "string(id) as location", "lpad(id, 100000, ' ') as content"
    )
    assert write_named_files(files_df, tmp_path) == num_files
    assert all(
        (tmp_path / str(file_id)).read_text() == str(file_id).rjust(100_000)
        for file_id in range(num_files)
    )


def test_graph_traversal_uses_small_batches(watched):
    def pad_node_id(node_id):
        return lpad(node_id.cast("string"), 1_000, "0")

    step = col("id") % 100
    edges_df = watched.range(10_000).select(
        expr("id div 100 as graph"),
        when(step == 0, START_NODE).otherwise(pad_node_id(step)).alias("source"),
        pad_node_id(step + 1).alias("target"),
    )
    actual = hop_counts(edges_df).selectExpr("graph", "int(node)", "hops").collect()
    assert sorted(map(tuple, actual)) == [
        (graph, hops, hops) for graph in range(100) for hops in range(1, 101)
    ]


def test_find_next_links_uses_small_batches(long_pages):
    actual = find_next_links(long_pages).select("page_id", "is_stored").collect()
    assert sorted(map(tuple, actual)) == [
        (page_no, page_no < 20) for page_no in range(1, 21)
    ]
