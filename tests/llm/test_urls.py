"""Tests for URL rule matching and hierarchical reputation scoring across hosts, domains and suffixes."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickledger.llm.urls import Rule, beta_lower_bound, fit_reputation, classify_urls
from tests.llm.corpus import make_df, with_conflicting_columns
from tests.tables import collect_sorted_tuples

OUTCOMES = "url string, is_bad boolean"
PAGES = "page_id long, url string"


def make_url_outcomes(host_counts):
    return [
        (f"http://{host}/", i < n_bad)
        for host, (n_bad, n_pages) in host_counts.items()
        for i in range(n_pages)
    ]


def test_parses_urls_and_applies_longest_matching_rule_without_labels(spark):
    rules = [Rule("block", "net", "/"), Rule("allow", "example.net", "/en/")]
    rules += [Rule("allow", "example.org", "/"), Rule("block", "org", "/12345678")]
    expected = {
        "HTTPS://A.Example.NET/en/X?q=/#f": (
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net?x=/en/": ("example.net", "", None, "allow"),
        "http://example.org/12345678": (
            "example.org",
            "/12345678",
            "org/12345678",
            "block",
        ),
        "a?b://É.test/x://y\n": ("É.test", "/x://y\n", None, "allow"),
        "http://"
        + "a." * 50_000
        + "net/": ("a." * 50_000 + "net", "/", "net/", "block"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    reputation = fit_reputation(make_df(spark, [], OUTCOMES))
    pages_df = with_conflicting_columns(
        make_df(spark, list(enumerate(expected)) * 2, PAGES),
        "host",
        "rule",
        "verdict",
        "alpha",
    )
    actual = collect_sorted_tuples(
        classify_urls(pages_df, reputation, rules),
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert (
        actual[::2]
        == actual[1::2]
        == [(page_id, *fields) for page_id, fields in enumerate(expected.values())]
    )
    assert classify_urls(make_df(spark, [], PAGES), reputation).collect() == []


def test_reputation_applies_hierarchical_shrinkage(spark):
    # Synthetic sites: 20 good domains, and one whose hosts are nearly all bad.
    host_counts = {
        f"h{host}.good{domain}.co.uk": (1 + host % 2, 20)
        for domain in range(20)
        for host in range(4)
    }
    host_counts |= {f"h{host}.farm.co.uk": (18 + host % 2, 20) for host in range(8)}
    host_counts |= {
        "unlucky.good0.co.uk": (2, 2),
        "rotten.good1.co.uk": (380, 400),
        "honest.farm.co.uk": (20, 3_000),
    }
    outcomes = make_url_outcomes(host_counts) + [
        (None, True),
        ("no scheme", True),
        ("http://unlucky.good0.co.uk/", None),
    ]
    reputation = fit_reputation(
        with_conflicting_columns(
            make_df(spark, outcomes, OUTCOMES), "host", "bad", "pages"
        )
    )
    expected = {
        "h0.good0.co.uk": "allow",
        "unlucky.good0.co.uk": "allow",
        "rotten.good1.co.uk": "block",
        "user@rotten.good1.co.uk.:8080": "block",
        "unseen.good1.co.uk": "allow",
        "h0.farm.co.uk": "block",
        "honest.farm.co.uk": "allow",
        "unseen.co.uk": "allow",
        "192.0.2.1": "allow",
    }
    hosts = [*expected, "unseen.farm.co.uk"]
    classified_df = classify_urls(
        make_df(spark, [(0, f"http://{host}/") for host in hosts], PAGES), reputation
    )
    rows_by_host = {row.host: row for row in classified_df.collect()}
    assert {host: rows_by_host[host].verdict for host in expected} == expected
    assert (
        rows_by_host["unseen.farm.co.uk"].bad_rate
        > 0.5
        > rows_by_host["unseen.co.uk"].bad_rate
    )
    assert all(0 <= row.bad_rate_bound < row.bad_rate for row in rows_by_host.values())


def test_fit_recovers_correlations_and_shrinkage_reduces_mse(spark):
    rng = np.random.default_rng(2)
    domain_rates = rng.beta(3, 6, 60)
    true_rates = {
        f"h{h}.d{d}.test": rng.beta(9 * mean, 9 * (1 - mean))
        for d, mean in enumerate(domain_rates)
        for h in range(15)
    }
    host_counts = {
        host: (rng.binomial(8, rate), 8) for host, rate in true_rates.items()
    }
    reputation = fit_reputation(
        make_df(spark, make_url_outcomes(host_counts), OUTCOMES)
    )
    assert reputation.correlations["host"] == pytest.approx(0.1, abs=0.03)
    assert reputation.correlations["domain"] == pytest.approx(0.1, abs=0.04)
    classified_rows = classify_urls(
        make_df(spark, [(0, f"http://{host}") for host in true_rates], PAGES),
        reputation,
    ).collect()
    raw_mse = np.mean(
        [(host_counts[host][0] / 8 - rate) ** 2 for host, rate in true_rates.items()]
    )
    assert (
        np.mean([(row.bad_rate - true_rates[row.host]) ** 2 for row in classified_rows])
        < 0.6 * raw_mse
    )
    assert np.mean(
        [row.bad_rate_bound < true_rates[row.host] for row in classified_rows]
    ) == pytest.approx(0.95, abs=0.025)


def test_lower_bound_matches_beta_quantile(spark):
    shape_params = [
        (a, b) for a in (0.05, 1.0, 4.0, 300.0) for b in (0.5, 1.0, 10.0, 2_000.0)
    ]
    bounds_df = make_df(spark, shape_params, "a double, b double").select(
        beta_lower_bound(F.col("a"), F.col("b"), 0.95)
    )
    empirical_quantiles = [
        np.quantile(np.random.default_rng(3).beta(a, b, 200_000), 0.05)
        for a, b in shape_params
    ]
    assert [row[0] for row in bounds_df.collect()] == pytest.approx(
        empirical_quantiles, abs=0.015
    )
