"""All URLs and labels in this module are synthetic test data."""

import numpy as np
import pytest

from quotelake.llm.reputation import estimate_site_bad_rates
from quotelake.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from tests.llm.corpus import (
    to_multiset,
    collect_and_check_passthrough,
    get_executed_plan,
    with_conflicting_columns,
)
from tests.support import NO_BROADCASTS, collect_rows, settings

OUTCOME_SCHEMA = "url string, is_bad boolean"
SITE_COUNTS_SCHEMA = "site string, pages bigint, bad bigint"
RULES = [
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
]


def pages(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string").coalesce(1)


def make_outcomes(host, n_bad, n_good):
    return [(f"http://{host}/page", True)] * n_bad + [
        (f"http://{host}/page", False)
    ] * n_good


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = [
        (
            "https://A.Example.COM/en/x?q=/y#z",
            "a.example.com",
            "/en/x",
            "example.com/en/",
            BLOCK,
        ),
        *[
            (
                "http://m.www.example.com/en/",
                "m.www.example.com",
                "/en/",
                "www.example.com/en/",
                ALLOW,
            )
        ]
        * 2,
        ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", ALLOW),
        ("http://example.com?to=/en/", "example.com", "", None, ALLOW),
        ("http://me@example.com:80/en/", "me@example.com:80", "/en/", None, ALLOW),
        ("?a=x://É\n.com/b://c", "É\n.com", "/b://c", "com/", ALLOW),
        ("http://com/" + "p" * 200_000, "com", "/" + "p" * 200_000, "com/", ALLOW),
        ("file:///en/", "", "/en/", None, BLOCK),
        *[(url, "", "", None, BLOCK) for url in ("example.com/en/", "", None)],
    ]
    pages_df = with_conflicting_columns(
        pages(spark, [case[0] for case in cases]),
        "host",
        "rule",
        "verdict",
        "site",
        "bad_rate",
    )
    classified_df = classify_urls(
        pages_df,
        spark.createDataFrame([], OUTCOME_SCHEMA),
        [*RULES, UrlRule(BLOCK, "com")],
    )
    assert "Python" not in get_executed_plan(classified_df)
    assert to_multiset(
        collect_and_check_passthrough(classified_df),
        "url",
        "host",
        "path",
        "rule",
        "verdict",
    ) == to_multiset(cases, *range(5))


def test_reputation_is_pooled_only_within_registered_domain(spark):
    outcomes = [
        row
        for n in range(8)
        for row in make_outcomes(f"h{n}.spam.co.uk", 17 + n % 3, 3 - n % 3)
    ]
    outcomes += [
        row
        for n in range(24)
        for row in make_outcomes(f"h{n}.fine{n % 6}.co.uk", n % 3, 20)
    ]
    outcomes += [
        *make_outcomes("unlucky.fine0.co.uk", 1, 0),
        *make_outcomes("rogue.fine1.co.uk", 300, 5),
        *make_outcomes("x.com", 99, 0),
    ]
    outcomes += [
        *make_outcomes("10.0.0.1", 99, 0),
        (None, True),
        ("http://unlucky.fine0.co.uk/", None),
    ]
    expected = {
        "h0.spam.co.uk": BLOCK,
        "user@UNSEEN.spam.co.uk.:8080": BLOCK,
        "rogue.fine1.co.uk": BLOCK,
        "10.0.0.1": BLOCK,
        "unlucky.fine0.co.uk": ALLOW,
        "unseen.fine2.co.uk": ALLOW,
        "stranger.co.uk": ALLOW,
        "stranger.org": ALLOW,
        "x.com": ALLOW,
    }
    with settings(spark, NO_BROADCASTS):
        pages_df = pages(spark, [f"http://{host}/" for host in expected])
        rows = collect_rows(
            classify_urls(
                pages_df, spark.createDataFrame(outcomes, OUTCOME_SCHEMA), RULES
            )
        )
    assert {row["url"][7:-1]: row["verdict"] for row in rows} == expected


def test_shrinkage_beats_raw_rates_and_lower_bound_has_nominal_coverage(spark):
    rng = np.random.default_rng(0)
    domain_rates = rng.beta(3, 5, 100).repeat(20)
    true_rates = rng.beta(30 * domain_rates, 30 * (1 - domain_rates))
    page_counts = rng.integers(1, 25, 2_000)
    bad_counts = rng.binomial(page_counts, true_rates)
    sites = [f"h{n}.d{n // 20}.org" for n in range(2_000)]
    counts_df = spark.createDataFrame(
        list(zip(sites, page_counts.tolist(), bad_counts.tolist())), SITE_COUNTS_SCHEMA
    )
    estimates = {
        row["site"]: (row["bad_rate"], row["bad_rate_low"])
        for row in collect_rows(estimate_site_bad_rates(counts_df))
    }
    means, lower_bounds = np.array([estimates[site] for site in sites]).T
    assert (
        np.mean((means - true_rates) ** 2)
        < np.mean((bad_counts / page_counts - true_rates) ** 2) / 3
    )
    assert np.mean(lower_bounds <= true_rates) == pytest.approx(0.95, abs=0.04)


def test_empty_input_returns_no_rows(spark):
    assert (
        classify_urls(
            pages(spark, []), spark.createDataFrame([], OUTCOME_SCHEMA)
        ).count()
        == 0
    )
