"""Test the physical plan properties that the jobs rely on to scale."""

import contextlib
import io
import re
from collections import Counter
from unittest import mock

import pytest
from pyspark.sql.functions import spark_partition_id

from quotelake.operators import ordered
from quotelake.operators.extraction import LISTING, limit_rows_per_crawl, parse_pages
from quotelake.operators.lookup import Lookup
from quotelake.operators.snapshots import records_to_messages, with_records
from quotelake.operators.ticks import by_day, latest_ticks
from quotelake.plans.archive import faults
from quotelake.plans.history.spells import find_rank_spells
from quotelake.plans.prices import bars, risk, trailing
from quotelake.sources.tables import scan_table
from tests.support import at, make_df, quote, collect_rows, settings


def explain_plan(df):
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
        with contextlib.redirect_stdout(io.StringIO()) as output:
            df.explain()
    return output.getvalue()


def test_relay_needs_no_shuffle(spark, sample_dir):
    files_df = with_records(scan_table(spark, sample_dir, "inbox_files"), ["coin_rank"])
    assert "Exchange" not in explain_plan(records_to_messages(files_df))


def test_latest_ticks_prunes_columns_and_partially_aggregates_before_single_shuffle(
    spark, sample_dir
):
    plan = explain_plan(
        latest_ticks(scan_table(spark, sample_dir, "raw_quotes"), by_day())
    )
    assert "ReadSchema: struct<uuid:string,symbol:string,price:string>" in plan
    _, pre_shuffle_plan = plan.split("Exchange")
    assert "partial_max" in pre_shuffle_plan


def test_crawl_limit_is_pushed_below_shuffle(spark, sample_dir):
    parsed_df = parse_pages(
        scan_table(spark, sample_dir, "listing_pages"),
        LISTING,
        "crawl_id",
        "page_no",
        "page_id",
    )
    _, pre_shuffle_plan = explain_plan(limit_rows_per_crawl(parsed_df)).split(
        "Exchange"
    )
    assert re.search("WindowGroupLimit.*Partial", pre_shuffle_plan)


def test_lookup_is_broadcast_only_within_size_threshold(spark):
    lookup = Lookup.of(
        spark.range(10).selectExpr("id", "repeat('x', 1000) as text"), "id"
    )
    assert "BroadcastHashJoin" in explain_plan(lookup.join(spark.range(5)))
    with settings(spark, {"spark.quotelake.broadcastBytes": "10000"}):
        assert "Broadcast" not in explain_plan(lookup.join(spark.range(5)))


@pytest.mark.parametrize(
    "job",
    [
        bars.weight_by_time,
        faults.check_reported_changes,
        faults.find_frozen_runs,
        find_rank_spells,
        risk.find_max_drawdowns,
        trailing.cross_rates,
        trailing.trailing_statistics,
    ],
)
def test_tick_windows_are_partitioned_by_slice(spark, sample_dir, job):
    plan = explain_plan(job(scan_table(spark, sample_dir, "raw_quotes")))
    windows = re.findall(
        r"Window \[.*\], \[([^]]*)\], \[([^]]*)\]$", plan, re.MULTILINE
    )
    tick_partition_specs = [
        partition
        for partition, order in windows
        if re.search(r"quote_time|\bat#", order)
    ]
    assert tick_partition_specs and all(
        "slice" in partition for partition in tick_partition_specs
    )
    assert not re.search("Cartesian|NestedLoop|Broadcast", plan)


@pytest.mark.parametrize(
    "job",
    [
        bars.weight_by_time,
        risk.find_max_drawdowns,
        trailing.cross_rates,
        trailing.trailing_statistics,
    ],
)
def test_archive_is_scanned_once(spark, sample_dir, job):
    quotes_df = scan_table(spark, sample_dir, "raw_quotes")
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    assert collect_rows(job(quotes_df.mapInArrow(count_rows, quotes_df.schema)))
    assert rows_scanned.value == quotes_df.count()


@pytest.mark.parametrize("job", [trailing.trailing_statistics, trailing.cross_rates])
@pytest.mark.parametrize(("count", "seconds_apart"), [(1_500, 60), (20_000, 0.003)])
def test_skewed_coin_is_balanced_across_partitions_even_within_one_minute(
    spark, job, count, seconds_apart
):
    skewed_quotes = [
        quote(at(step * seconds_apart), coin_rank="2") for step in range(count)
    ]
    quotes_df = make_df(spark, "raw_quotes", [quote(at(-1), "LEADER"), *skewed_quotes])
    with mock.patch.object(ordered, "parallelism", return_value=8):
        actual = collect_rows(
            job(quotes_df)
            .filter("coin != 'LEADER'")
            .withColumn("task", spark_partition_id())
        )
    assert (
        len(actual) == count
        and max(Counter(row["task"] for row in actual).values()) < count / 4
    )
