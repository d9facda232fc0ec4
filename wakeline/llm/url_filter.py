"""URL filtering by rules and host reputation, using only built-in DataFrame functions."""

import string
from collections.abc import Sequence
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.frames import unwrap_columns, wrap_columns
from wakeline.operators.joins import lookup_join
from wakeline.sources.scratch import materialize

# Common two-label public suffixes. Pass the full Public Suffix List if complete coverage is needed.
COMPOUND_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "github.io",
    "gov.uk",
    "net.au",
    "org.au",
    "org.uk",
)

# Bounds on the strength of the prior taken from a parent's rate, as a pseudo-count of pages.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 200.0


class Rule(NamedTuple):
    """Matches URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, lowercasing A-Z. Empty if there is no `://`."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def filter_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[Rule] = (),
    *,
    url_col: str = "url",
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    compound_suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Classify each page, adding `host`, `path`, `rule`, `verdict` (allow or block), `bad_rate` and `bad_rate_low`.

    The longest matching rule takes precedence, with ties broken by list order. If no rule matches, a page is blocked
    when its host's bad-page rate exceeds `max_bad_rate` at the given `confidence`. `labels` contains a `url` and a
    boolean `bad` for each labelled page. See `host_reputation`.

    Null URLs and URLs without `://` get an empty host, which is treated like any other. URL length is unlimited.
    Duplicate pages are preserved, and empty input gives empty output. With no labels, only rules can block a page.
    Existing columns with the same names as the added ones are overwritten.
    """
    urls = wrap_columns(
        pages, host=url_host(F.col(url_col)), path=url_path(F.col(url_col))
    )
    urls = urls.withColumn("draw", F.xxhash64(F.to_json("row")))
    reputation = host_reputation(
        urls.select("host"), labels, confidence, compound_suffixes
    )
    scored_urls = lookup_join(
        urls,
        reputation.select("host", "bad_rate", "bad_rate_low"),
        ["host"],
        spread_by=["draw"],
    )
    rule = _longest_matching_rule(F.col("host"), F.col("path"), rules)
    reputation_verdict = F.when(
        F.col("bad_rate_low") > max_bad_rate, "block"
    ).otherwise("allow")
    return unwrap_columns(
        scored_urls,
        host=F.col("host"),
        path=F.col("path"),
        rule=rule["rule"],
        verdict=F.coalesce(rule["verdict"], reputation_verdict),
        bad_rate=F.col("bad_rate"),
        bad_rate_low=F.col("bad_rate_low"),
    )


def host_reputation(
    hosts: DataFrame,
    labels: DataFrame,
    confidence: float = 0.95,
    compound_suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Estimate the posterior bad-page rate (`bad_rate`) and its lower bound (`bad_rate_low`) for each `host`.

    Uses a hierarchical beta-binomial model with three levels: suffix, registered domain and host. Each level's prior is
    centred on its parent's posterior mean, with strength estimated from the variance between siblings (empirical Bayes,
    method of moments). Hosts with few labels shrink toward their domain's rate, and hosts with none inherit it.
    Labels with a null `bad` are ignored.
    """
    labelled = labels.filter(F.col("bad").isNotNull()).select(
        url_host(F.col("url")).alias("host"),
        F.lit(1).alias("pages"),
        F.col("bad").cast("int").alias("bad"),
    )
    host_stats = (
        labelled.union(hosts.select("host", F.lit(0), F.lit(0)))
        .groupBy("host")
        .agg(*_page_count_aggregates())
    )
    suffix, domain = _extract_suffix_and_domain(F.col("host"), compound_suffixes)
    host_stats = materialize(
        host_stats.withColumns({"suffix": suffix, "domain": domain})
    )

    page_count, bad_count = (
        total or 0 for total in host_stats.agg(*_page_count_aggregates()).first()
    )
    suffix_stats = host_stats.groupBy("suffix").agg(*_page_count_aggregates())
    posteriors = _with_beta_posterior(
        suffix_stats.withColumn("prior", F.lit((bad_count + 0.5) / (page_count + 1)))
    )
    domain_stats = host_stats.groupBy("suffix", "domain").agg(*_page_count_aggregates())
    for parent_col, child_col, child_stats in (
        ("suffix", "domain", domain_stats),
        ("domain", "host", host_stats),
    ):
        priors = posteriors.select(parent_col, F.col("bad_rate").alias("prior"))
        posteriors = _with_beta_posterior(
            lookup_join(child_stats, priors, [parent_col], spread_by=[child_col])
        )

    # The log odds of a beta-distributed variable are approximately normal.
    stddev = F.sqrt(1 / F.col("alpha") + 1 / F.col("beta"))
    log_odds = (
        F.log(F.col("alpha") / F.col("beta"))
        - NormalDist().inv_cdf(confidence) * stddev
    )
    lower_bound = (1 / (1 + F.exp(-log_odds))).alias("bad_rate_low")
    return posteriors.select(
        "host", "domain", "suffix", "pages", "bad", "bad_rate", lower_bound
    )


def _page_count_aggregates() -> list[Column]:
    return [F.sum("pages").alias("pages"), F.sum("bad").alias("bad")]


def _with_beta_posterior(groups: DataFrame) -> DataFrame:
    """Add the posterior (`alpha`, `beta`, `bad_rate`) to groups that have `pages`, `bad` and a `prior` mean.

    With intraclass correlation r, a group's squared standardized residual has mean 1 + (pages - 1) r,
    and the prior strength is a pseudo-count of 1 / r - 1 pages.
    """
    pages = F.col("pages")
    bad = F.col("bad")
    prior = F.col("prior")
    squared_residual = (bad - pages * prior) ** 2 / (pages * prior * (1 - prior))
    correlation = (
        groups.filter(pages > 1)
        .agg(F.sum(squared_residual - 1) / F.sum(pages - 1))
        .first()[0]
    )
    prior_strength = (
        _WEAKEST_PRIOR
        if correlation is None
        else 1 / max(correlation, 1 / (_STRONGEST_PRIOR + 1)) - 1
    )
    prior_strength = max(prior_strength, _WEAKEST_PRIOR)
    alpha = bad + prior_strength * prior
    beta = pages - bad + prior_strength * (1 - prior)
    posterior_mean = F.greatest(
        F.lit(1e-9), F.least(alpha / (alpha + beta), F.lit(1 - 1e-9))
    )
    return materialize(
        groups.withColumns({"alpha": alpha, "beta": beta, "bad_rate": posterior_mean})
    )


def _extract_suffix_and_domain(
    host: Column, compound_suffixes: Sequence[str]
) -> tuple[Column, Column]:
    """Return the public suffix and registered domain, ignoring user info, port and any trailing dot.

    An IP address is treated as its own domain.
    """
    hostname = F.regexp_replace(host, r"^[^@]*+@|\.?:\d*+$|\.$", "")
    suffixes = [
        F.substring_index(hostname, ".", -num_labels) for num_labels in (1, 2, 3)
    ]
    is_ip = hostname.rlike(r"^([\d.]++|\[[^\]]*+\])$")
    is_compound = suffixes[1].isin(list(compound_suffixes))
    public_suffix = (
        F.when(is_ip, "").when(is_compound, suffixes[1]).otherwise(suffixes[0])
    )
    return public_suffix, F.when(is_ip, hostname).when(
        is_compound, suffixes[2]
    ).otherwise(suffixes[1])


def _longest_matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(*matches, F.lit(None).cast("struct<rule:string,verdict:string>"))
