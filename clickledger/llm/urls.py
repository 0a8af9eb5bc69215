"""URL filtering with explicit rules, falling back to an empirical Bayes host reputation when no rule matches.

Each host's unknown rate of bad pages is modelled with a hierarchy of beta distributions: host, registered
domain, suffix and the whole crawl, with each level centred on its parent's rate. The dispersion at each level
is estimated from labelled pages. Hosts with many labels are scored mainly on their own data, while hosts with few
or none shrink towards their parent. A host is blocked only if its posterior lower bound exceeds the threshold.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.llm.tables import LOOKUP_BYTES
from clickledger.llm.training import sigmoid
from clickledger.operators.skew import join_lookup
from clickledger.sources.workspace import broadcast_if_small, checkpoint_to_parquet

LEVELS = ("suffix", "domain", "host")
MAX_BAD_RATE = 0.5
CONFIDENCE = 0.95
# Common multi-label public suffixes. For all other hosts, the suffix is the last label.
COMPOUND_SUFFIXES = (
    *(
        "ac.uk",
        "co.uk",
        "gov.uk",
        "org.uk",
        "co.in",
        "co.jp",
        "co.kr",
        "co.nz",
        "co.za",
        "com.ar",
        "com.au",
    ),
    *(
        "com.br",
        "com.cn",
        "com.mx",
        "com.tr",
        "com.tw",
        "blogspot.com",
        "github.io",
        "herokuapp.com",
    ),
)

# Intraclass correlation of a child's pages given its parent: the fallback for insufficient data, and its bounds.
_DEFAULT_CORRELATION = 0.1
_MIN_CORRELATION = 0.01
_MAX_CORRELATION = 0.5
_URL_PARTS = r"://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """An ``allow`` or ``block`` rule for a host and its subdomains, limited to paths starting with ``path``."""

    verdict: str
    host: str
    path: str = ""


class Reputation(NamedTuple):
    """Per-level beta posteriors (name, alpha, beta) of the bad rate, plus the parameters of the hierarchy."""

    posteriors: dict[str, DataFrame]
    correlations: dict[str, float]
    crawl: tuple[float, float]
    compound_suffixes: Sequence[str]


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if absent."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(
        F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS, 1),
        upper,
        upper.lower(),
    )


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if absent."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS, 2)


def fit_reputation(
    labelled_pages: DataFrame, compound_suffixes: Sequence[str] = COMPOUND_SUFFIXES
) -> Reputation:
    """Fit the model on all (url, is_bad) rows, including duplicates. Rows without a host or label are ignored."""
    counts = (
        labelled_pages.select(
            url_host("url").alias("host"), F.col("is_bad").cast("int").alias("bad")
        )
        .filter((F.col("host") != "") & F.col("bad").isNotNull())
        .groupBy("host")
        .agg(F.count("*").alias("pages"), F.sum("bad").alias("bad"))
        .withColumns(_host_hierarchy(F.col("host"), compound_suffixes))
    )

    # Bottom-up: a child's pages are correlated, so roll up effective sample sizes to stop one host dominating a domain.
    counts_by_level, correlations = {}, {}
    for depth, level in reversed(list(enumerate(LEVELS))):
        totals = [F.sum(name).cast("double").alias(name) for name in ("pages", "bad")]
        counts_by_level[level] = checkpoint_to_parquet(
            counts.groupBy(*LEVELS[: depth + 1]).agg(*totals)
        )
        correlations[level] = _intraclass_correlation(
            counts_by_level[level], LEVELS[:depth]
        )
        counts = counts_by_level[level].withColumns(
            {
                name: F.col(name) * _inverse_design_effect(correlations[level])
                for name in ("pages", "bad")
            }
        )
    total, bad = (
        value or 0.0 for value in counts.agg(F.sum("pages"), F.sum("bad")).first()
    )
    crawl_posterior = (1 + bad, 1 + total - bad)

    # Top-down: derive each child's prior from its parent's posterior, excluding the child's own pages.
    posteriors: dict[str, DataFrame] = {}
    for parent, level in zip((None, *LEVELS), LEVELS):
        df = counts_by_level[level]
        if parent:
            df = join_lookup(df, posteriors[parent], [parent])
        else:
            df = df.withColumns(
                {"alpha": F.lit(crawl_posterior[0]), "beta": F.lit(crawl_posterior[1])}
            )
        observed = (F.col("bad"), F.col("pages") - F.col("bad"))
        weight = _inverse_design_effect(correlations[level])
        prior = _child_prior(
            F.col("alpha") - weight * observed[0],
            F.col("beta") - weight * observed[1],
            correlations[level],
        )
        posteriors[level] = df.select(
            level,
            (prior[0] + observed[0]).alias("alpha"),
            (prior[1] + observed[1]).alias("beta"),
        )
    return Reputation(posteriors, correlations, crawl_posterior, compound_suffixes)


def classify_urls(
    pages: DataFrame,
    reputation: Reputation,
    rules: Sequence[Rule] = (),
    max_bad_rate: float = MAX_BAD_RATE,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Classify each (page_id, url) row, returning its host, path, rule, verdict, and bad rate mean and lower bound.

    The longest matching rule applies, with ``block`` taking precedence on ties. If no rule matches, a page is
    blocked when its host's bad rate exceeds ``max_bad_rate`` at the given ``confidence``. A URL that is null or
    has no ``://`` gets an empty host and path and is scored as a host with an unseen suffix. Duplicate rows are
    preserved, URLs are never truncated, other columns are ignored, and empty input produces empty output.
    """
    parsed_urls = pages.select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path")
    )
    host_rates = broadcast_if_small(
        rate_hosts(parsed_urls, reputation, confidence), LOOKUP_BYTES
    )
    rule = _longest_rule(F.col("host"), F.col("path"), rules)
    reputation_verdict = F.when(
        F.col("bad_rate_bound") > max_bad_rate, "block"
    ).otherwise("allow")
    return join_lookup(parsed_urls, host_rates, ["host"]).select(
        *parsed_urls.columns,
        rule["name"].alias("rule"),
        F.coalesce(rule["verdict"], reputation_verdict).alias("verdict"),
        "bad_rate",
        "bad_rate_bound",
    )


def rate_hosts(
    hosts: DataFrame, reputation: Reputation, confidence: float = CONFIDENCE
) -> DataFrame:
    """Return the posterior ``bad_rate`` and its lower bound for each distinct ``host``, including unseen hosts."""
    df = hosts.select(F.col("host").alias("given")).distinct()
    df = df.withColumns(_host_hierarchy(F.col("given"), reputation.compound_suffixes))
    df = df.withColumns(
        {"a": F.lit(reputation.crawl[0]), "b": F.lit(reputation.crawl[1])}
    )
    a, b = F.col("a"), F.col("b")
    for level in LEVELS:
        prior = _child_prior(a, b, reputation.correlations[level])
        df = (
            join_lookup(df, reputation.posteriors[level], [level], "left")
            .withColumns(
                {"a": F.coalesce("alpha", prior[0]), "b": F.coalesce("beta", prior[1])}
            )
            .drop("alpha", "beta")
        )
    bound = beta_lower_bound(a, b, confidence)
    return df.select(
        F.col("given").alias("host"),
        (a / (a + b)).alias("bad_rate"),
        bound.alias("bad_rate_bound"),
    )


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Return the one-sided lower credible bound of a beta distribution at the given ``confidence``."""

    def compute_lower_bounds(alphas: pa.Array, betas: pa.Array) -> pa.Array:
        return pa.array(
            _beta_quantiles(alphas.to_numpy(), betas.to_numpy(), 1 - confidence)
        )

    return F.arrow_udf(compute_lower_bounds, "double")(alpha, beta)


def _beta_quantiles(
    alpha: np.ndarray, beta: np.ndarray, probability: float
) -> np.ndarray:
    """Approximate beta quantiles by numerical integration.

    Integrates the log-odds density, which is smooth for all shape parameters, on a grid that is finest at the mode.
    """
    grid = np.sinh(np.linspace(-5, 5, 201))[:, None]
    edges = np.log(alpha / beta) + np.sqrt(1 / alpha + 1 / beta) * grid
    midpoints = (edges[1:] + edges[:-1]) / 2
    log_density = alpha * midpoints - (alpha + beta) * np.logaddexp(0, midpoints)
    mass = np.exp(log_density - log_density.max(axis=0)) * np.diff(grid, axis=0)
    remaining_mass = probability * mass.sum(axis=0) - (mass.cumsum(axis=0) - mass)
    bin_fractions = np.minimum(remaining_mass, mass).clip(0) / np.maximum(mass, 1e-300)
    bin_fractions[remaining_mass >= mass] = 1
    return sigmoid(edges[0] + (bin_fractions * np.diff(edges, axis=0)).sum(axis=0))


def _host_hierarchy(
    authority: Column, compound_suffixes: Sequence[str]
) -> dict[str, Column]:
    """Parse a URL authority into host, registered domain and suffix columns.

    User info, port and trailing dot are stripped from the host. All IP addresses share one placeholder suffix.
    """
    host = F.regexp_replace(authority, r"(?s)^.*@|\.?(:\d*)?\z", "")
    suffixes = "|".join([*map(re.escape, compound_suffixes), "[^.]*"])
    is_ip = host.rlike(r"^[0-9.]+\z|^\[")
    return {
        "host": host,
        "domain": F.when(is_ip, host).otherwise(
            F.regexp_extract(host, rf"(?<![^.])([^.]*\.)?({suffixes})\z", 0)
        ),
        "suffix": F.when(is_ip, "[]").otherwise(
            F.regexp_extract(host, rf"(?<![^.])({suffixes})\z", 0)
        ),
    }


def _intraclass_correlation(
    child_counts: DataFrame, parent_keys: Sequence[str]
) -> float:
    """Estimate the beta-binomial intraclass correlation of child groups using ANOVA (Ridout et al., 1999)."""
    pages, bad = F.col("pages"), F.col("bad")
    anova_terms = child_counts.groupBy(*parent_keys).agg(
        (F.sum(bad * bad / pages) - F.sum(bad) ** 2 / F.sum(pages)).alias("between"),
        (F.count(pages) - 1).alias("between_freedom"),
        F.sum(bad - bad * bad / pages).alias("within"),
        F.sum(pages - 1).alias("within_freedom"),
        (F.sum(pages) - F.sum(pages * pages) / F.sum(pages)).alias("weight"),
    )
    ss_between, dof_between, ss_within, dof_within, weight = (
        anova_terms.groupBy().sum().first()
    )
    if (dof_between or 0) < 1 or dof_within < 1 or ss_between + ss_within < 1e-9:
        return _DEFAULT_CORRELATION
    var_within = ss_within / dof_within
    var_between = max(0.0, (ss_between - dof_between * var_within) / weight)
    return min(
        max(var_between / (var_between + var_within), _MIN_CORRELATION),
        _MAX_CORRELATION,
    )


def _inverse_design_effect(correlation: float) -> Column:
    return 1 / (1 + (F.col("pages") - 1) * correlation)


def _child_prior(
    alpha: Column, beta: Column, correlation: float
) -> tuple[Column, Column]:
    """Return a beta prior with the parent's mean, combining the parent's uncertainty and between-child variance."""
    scale = (1 - correlation) / (1 + correlation * (alpha + beta))
    return alpha * scale, beta * scale


def _longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    rule_matches = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host.lower()}")
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block"),
        )
    ]
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )
