"""Empirical Bayes estimation of host reputation from pages labelled good or bad.

A host's bad-page rate has a beta prior centred on the rate of its registered domain. The domain's prior is
centred on the rate of its public suffix, and the suffix's on the global rate. Prior strength is estimated
per level from the variance between siblings. As a result, one bad page doesn't dominate a host's estimate,
and an unseen host falls back to the rate of related hosts.

Uses only native column expressions and aggregations, so no rows are serialized to Python.
"""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    lit,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    try_divide,
    when,
    zeroifnull,
)

from quotelake.operators.lookup import Lookup
from quotelake.workspace import materialize_as_parquet

# Common multi-label public suffixes. Pass the full Public Suffix List where accuracy matters.
COMPOUND_SUFFIXES = tuple(
    "ac.jp ac.uk co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn com.mx com.tr com.tw "
    "edu.au gov.uk net.au org.au org.uk blogspot.com github.io".split()
)
CONFIDENCE = 0.95

_LEVELS = ("web", "suffix", "domain", "site")
_MAX_SUFFIX_LABELS = 5
_MIN_STRENGTH = 2.0
_DEFAULT_STRENGTH = 10.0
_MAX_STRENGTH = 200.0


def normalize_host(host: Column) -> Column:
    """Strip the user info, port and trailing dot from a host."""
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")


def estimate_site_bad_rates(
    counts: DataFrame,
    confidence: float = CONFIDENCE,
    compound_suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Estimate the bad-page rate per `site` from its `pages` and `bad` counts; a site may have several rows or no pages.

    Returns `site`, its posterior `bad_rate`, and `bad_rate_low`, the Wilson lower bound on the posterior counts,
    which the true rate exceeds with approximately this `confidence`. An IP address is treated as its own domain.
    Without any labels, every rate is 0.
    """
    totals = counts.groupBy("site").agg(
        F.sum("pages").alias("site_pages"), F.sum("bad").alias("site_bad")
    )
    sites = materialize_as_parquet(_with_ancestors(totals, compound_suffixes))
    site_stats = sites
    children = sites
    prior_strengths = {}
    for depth in (3, 2, 1):
        parent_level, child_level = _LEVELS[depth - 1 : depth + 1]
        parent_stats = Lookup.of(
            _aggregate_by_parent(children, _LEVELS[:depth], child_level),
            *_LEVELS[:depth],
        )
        prior_strengths[child_level] = _estimate_prior_strength(
            parent_stats.table, parent_level
        )
        site_stats = parent_stats.join(site_stats).drop(
            "siblings", "squares", "scatter"
        )
        children = parent_stats.table

    # Base each prior on siblings only (leave-one-out), or a site's own pages would be counted at every level.
    prior_mean = zeroifnull(try_divide("web_bad", "web_pages"))
    for level, child_level in zip(_LEVELS[1:], _LEVELS[2:]):
        bad, pages = (
            col(f"{level}_{name}") - col(f"{child_level}_{name}")
            for name in ("bad", "pages")
        )
        prior_mean = (bad + prior_strengths[level] * prior_mean) / (
            pages + prior_strengths[level]
        )
    effective_sample_size = col("site_pages") + prior_strengths["site"]
    site_stats = site_stats.withColumn(
        "bad_rate",
        (col("site_bad") + prior_strengths["site"] * prior_mean)
        / effective_sample_size,
    )
    lower_bound = _wilson_lower_bound(
        col("bad_rate"), effective_sample_size, NormalDist().inv_cdf(confidence)
    )
    return site_stats.select("site", "bad_rate", lower_bound.alias("bad_rate_low"))


def _with_ancestors(sites: DataFrame, compound_suffixes: Sequence[str]) -> DataFrame:
    def get_last_labels(num_labels: int) -> Column:
        return substring_index("site", ".", -num_labels)

    def build_ancestors(suffix: Column, domain: Column) -> Column:
        return struct(
            lit("").alias("web"), suffix.alias("suffix"), domain.alias("domain")
        )

    ancestors = when(
        col("site").rlike(r"^(\[.*|[0-9.]*)\z"), build_ancestors(lit(""), col("site"))
    )
    for n in range(_MAX_SUFFIX_LABELS, 1, -1):
        ancestors = ancestors.when(
            get_last_labels(n).isin(*compound_suffixes),
            build_ancestors(get_last_labels(n), get_last_labels(n + 1)),
        )
    enriched = sites.withColumn(
        "ancestors",
        ancestors.otherwise(build_ancestors(get_last_labels(1), get_last_labels(2))),
    )
    return enriched.select("ancestors.*", *sites.columns)


def _aggregate_by_parent(
    children: DataFrame, ancestor_cols: Sequence[str], child_level: str
) -> DataFrame:
    """Compute each parent's totals and the sums needed to estimate the variance between its children."""
    pages = col(f"{child_level}_pages").cast("double")
    bad = col(f"{child_level}_bad").cast("double")
    return children.groupBy(*ancestor_cols).agg(
        F.sum(pages).alias(f"{ancestor_cols[-1]}_pages"),
        F.sum(bad).alias(f"{ancestor_cols[-1]}_bad"),
        count_if(pages > 0).alias("siblings"),
        F.sum(pages * pages).alias("squares"),
        F.sum(try_divide(bad * bad, pages)).alias("scatter"),
    )


def _estimate_prior_strength(parent_stats: DataFrame, parent_level: str) -> float:
    """Estimate the strength of the parent-level prior, as a pseudo-count of pages, by the method of moments.

    In a beta-binomial model, Pearson's chi-squared statistic exceeds its degrees of freedom in proportion to
    `1 / (strength + 1)`.
    """
    pages = col(f"{parent_level}_pages")
    bad = col(f"{parent_level}_bad")
    dof = col("siblings") - 1
    chi_squared = (col("scatter") - bad * bad / pages) / (
        bad / pages * (1 - bad / pages)
    )
    informative_parents = parent_stats.filter((dof > 0) & (bad > 0) & (bad < pages))
    excess, max_excess = informative_parents.agg(
        F.sum(chi_squared - dof), F.sum(pages - col("squares") / pages - dof)
    ).first()
    if not max_excess:
        return _DEFAULT_STRENGTH
    strength = max_excess / excess - 1 if excess > 0 else _MAX_STRENGTH
    # Round so that floating-point summation order doesn't affect the result.
    return round(min(max(strength, _MIN_STRENGTH), _MAX_STRENGTH), 6)


def _wilson_lower_bound(rate: Column, sample_size: Column, z: float) -> Column:
    margin = z * sqrt(
        rate * (1 - rate) / sample_size + z * z / (4 * sample_size * sample_size)
    )
    return greatest(
        (rate + z * z / (2 * sample_size) - margin) / (1 + z * z / sample_size),
        lit(0.0),
    )
