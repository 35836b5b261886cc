"""Allowing or blocking pages by their address: by rule where one fits, else by the host's `reputation`.

Everything here is a column expression, an aggregation or a join, so no row passes through Python.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    regexp_extract,
    struct,
    translate,
    when,
)

from quotelake.llm.frames import join_results
from quotelake.llm.reputation import (
    COMPOUND_SUFFIXES,
    CONFIDENCE,
    estimate_site_bad_rates,
    normalize_host,
)

ALLOW, BLOCK = "allow", "block"
MAX_BAD_RATE = 0.3


@dataclass(frozen=True)
class UrlRule:
    """A `verdict` for a lower-case `host` and all its subdomains, on the paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """Host and path together, such as `example.com/en/`."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Whether the rule applies."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def extract_host(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, with A-Z in lower case; else empty."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; empty without a host part."""
    return _extract_url_part(url, 2)


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = MAX_BAD_RATE,
    confidence: float = CONFIDENCE,
    compound_suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Add or replace, for every row with a `url`, its `host`, `path`, `rule`, `bad_rate`, `bad_rate_low` and `verdict`.

    The rule with the longest name decides, and of equally long ones the first. Without a rule, a page is
    blocked if its host's rate of bad pages exceeds `max_bad_rate` with this `confidence`, going by
    `outcomes`, the labelled pages (`url`, `is_bad`).

    Every outcome counts, repeated ones too, unless its label is null or it has no host. Without outcomes
    no host is bad. A url that is null or lacks `://` has an empty host and path and no reputation, and is blocked.
    """
    site = normalize_host(extract_host(col("url"))).alias("site")
    is_bad = col("is_bad").cast("boolean")
    labelled = outcomes.groupBy(site).agg(
        count(is_bad).alias("pages"), count_if(is_bad).alias("bad")
    )
    unlabelled = pages.select(site, lit(0).alias("pages"), lit(0).alias("bad"))
    ratings = estimate_site_bad_rates(
        labelled.union(unlabelled).filter("site != ''"), confidence, compound_suffixes
    )

    parsed = pages.withColumns(
        {"host": extract_host(col("url")), "path": extract_path(col("url"))}
    )
    ruled = parsed.withColumn(
        "rule", _match_longest_rule(col("host"), col("path"), rules)
    )
    by_reputation = when(col("bad_rate_low") <= max_bad_rate, ALLOW).otherwise(BLOCK)
    return join_results(ruled, normalize_host(col("host")), ratings).withColumns(
        {
            "rule": col("rule")["name"],
            "verdict": coalesce(col("rule")["verdict"], by_reputation),
        }
    )


def _extract_url_part(url: Column, number: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), "://([^/?#]*)([^?#]*)", number)


def _match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    outcomes = [
        when(
            rule.fits(host, path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return coalesce(*outcomes, lit(None).cast("struct<name: string, verdict: string>"))
