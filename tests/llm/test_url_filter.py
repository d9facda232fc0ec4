"""Tests for URL rule precedence and reputation shrinkage from host to domain to suffix. The hosts are fictional."""

from collections import defaultdict
from random import Random

import pytest

from tests.builders import frame_of
from tests.llm.corpus import get_physical_plan, table
from wakeline.llm.queries import URL_RULES
from wakeline.llm.url_filter import Rule, filter_urls

OUTCOME_SCHEMA = "url string, bad boolean"


def make_pages(urls) -> list[dict]:
    return [
        {"page_id": page_id, "url": url, "html": None}
        for page_id, url in enumerate(urls)
    ]


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://A.Example.COM/en/1?x=/#y": (
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://net/fr/\n": ("net", "/fr/\n", "net/fr/", "block"),
        "http://É.internet/es/": ("É.internet", "/es/", None, "allow"),
        "x://a.net:80/es/?y://b.net/es/": ("a.net:80", "/es/", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = table(spark, "pages", make_pages(expected) * 2, clashing=True)
    verdicts_df = filter_urls(pages, frame_of(spark, [], OUTCOME_SCHEMA), URL_RULES)
    rows = verdicts_df.collect()
    assert len(rows) == 2 * len(expected) and all(row["row"] == "own" for row in rows)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == expected
    assert "Python" not in get_physical_plan(
        verdicts_df
    ) and "Arrow" not in get_physical_plan(verdicts_df)


def test_hosts_with_few_observations_fall_back_to_domain_reputation(spark):
    host_counts = {f"h{n}.spam.co.uk": (20, 19) for n in range(4)} | {
        "redeemed.spam.co.uk": (400, 4)
    }
    host_counts |= {f"h{n}.junk.co.uk": (20, 19) for n in range(5)} | {
        "unlucky.site0.co.uk": (1, 1)
    }
    host_counts |= {
        f"h{n}.site{site}.co.uk": (20, 1) for n in range(4) for site in range(8)
    }
    outcomes = [
        {"url": f"http://{host}/", "bad": n < num_bad}
        for host, (num_pages, num_bad) in host_counts.items()
        for n in range(num_pages)
    ]
    outcomes.append({"url": "http://h0.site0.co.uk/", "bad": None})
    expected = {
        "h0.junk.co.uk": "block",
        "user@new.junk.co.uk:8080": "block",
        "redeemed.spam.co.uk": "allow",
        "unlucky.site0.co.uk": "allow",
        "new.co.uk": "allow",
        "10.0.0.1": "allow",
    }
    pages = table(spark, "pages", make_pages(f"http://{host}/" for host in expected))
    rows = {
        row.host: row
        for row in filter_urls(
            pages, frame_of(spark, outcomes, OUTCOME_SCHEMA), confidence=0.8
        ).collect()
    }
    assert {host: row.verdict for host, row in rows.items()} == expected
    assert all(0 < row.bad_rate_low < row.bad_rate < 1 for row in rows.values())
    assert rows["redeemed.spam.co.uk"].bad_rate == pytest.approx(0.01, abs=0.01)


def test_reputations_match_reference_and_rule_order_breaks_length_ties(spark):
    rng, outcomes = Random(1), []
    for suffix, domain, host in (
        (s, d, h) for s in range(3) for d in range(4) for h in range(3)
    ):
        rate = 0.1 + 0.15 * suffix + 0.1 * domain + 0.25 * rng.random()
        name = f"h{host}", f"d{domain}", f"s{suffix}"
        outcomes += [(name, rng.random() < rate) for _ in range(rng.randint(1, 200))]

    rates = {(): (sum(is_bad for _, is_bad in outcomes) + 0.5) / (len(outcomes) + 1)}
    for depth in (1, 2, 3):
        groups = defaultdict(list)
        for name, is_bad in outcomes:
            groups[name[-depth:]].append(is_bad)
        group_stats = {
            name: (len(bad_flags), sum(bad_flags), rates[name[1:]])
            for name, bad_flags in groups.items()
        }
        dispersion = [
            ((k - n * p) ** 2 / (n * p * (1 - p)) - 1, n - 1)
            for n, k, p in group_stats.values()
            if n > 1
        ]
        prior_strength = (
            sum(weight for _, weight in dispersion)
            / sum(excess for excess, _ in dispersion)
            - 1
        )
        rates |= {
            name: (k + prior_strength * p) / (n + prior_strength)
            for name, (n, k, p) in group_stats.items()
        }

    expected_rates = {
        f"http://{'.'.join(name)}/": rate
        for name, rate in rates.items()
        if len(name) == 3
    }
    long_url = "http://a.b.c/x/" + "y" * 1_000_000
    outcomes_df = frame_of(
        spark,
        [
            {"url": f"http://{'.'.join(name)}/", "bad": is_bad}
            for name, is_bad in outcomes
        ],
        OUTCOME_SCHEMA,
    )
    rules = [Rule("block", "b.c", "/x/"), Rule("allow", "a.b.c", "/")]
    pages = table(spark, "pages", make_pages([*expected_rates, long_url]))
    rows = {row.url: row for row in filter_urls(pages, outcomes_df, rules).collect()}
    assert {url: rows[url].bad_rate for url in expected_rates} == pytest.approx(
        expected_rates
    )
    assert (rows[long_url].rule, rows[long_url].verdict, len(rows[long_url].path)) == (
        "b.c/x/",
        "block",
        1_000_003,
    )
