"""Tests comparing the Markov removal, regression and half-life models with in-memory reference implementations."""

from __future__ import annotations

import itertools
import math
import subprocess
import sys
from collections import defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickledger.functions import kernels
from clickledger.operators import regression
from clickledger.operators.half_life import fit_attribution_half_life
from clickledger.operators.markov import attribution_markov_removal
from clickledger.operators.regression import attribution_regression
from clickledger.plans import attribution, sql
from tests.tables import assert_same_rows, make_click_fact, query, collect_sorted_tuples

parametrize_datasets = pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])


def load_campaign_clicks(data_dir):
    return [
        click
        for click in query(data_dir, sql.build_query("clicks"))
        if click["campaign"] is not None
    ]


def build_markov_solver(clicks):
    """Return a conversion probability solver (with optional campaign removal), the campaigns and the conversion count."""
    paths = defaultdict(list)
    for click in sorted(clicks, key=lambda click: (click["t"], click["campaign"])):
        paths[
            click["uid"], click["conversion_id"] if click["conversion"] == 1 else None
        ].append(click["campaign"])
    campaigns = sorted({click["campaign"] for click in clicks})
    state_index = {
        state: i for i, state in enumerate([*campaigns, "start", "won", "lost"])
    }
    transition_counts = np.zeros((len(state_index) - 2, len(state_index)))
    for (_, conversion_id), path in paths.items():
        for from_state, to_state in itertools.pairwise(
            ["start", *path, "lost" if conversion_id is None else "won"]
        ):
            transition_counts[state_index[from_state], state_index[to_state]] += 1

    @cache
    def conversion_probability(removed_campaign=None):
        transitions = transition_counts / transition_counts.sum(axis=1, keepdims=True)
        if removed_campaign is not None:
            transitions[state_index[removed_campaign]] = 0
        return np.linalg.solve(
            np.eye(len(transitions)) - transitions[:, :-2], transitions[:, -2]
        )[-1]

    return conversion_probability, campaigns, float(transition_counts[:, -2].sum())


def compute_removal_effects(clicks):
    """Compute removal effects by solving the full Markov chain, then solving it with each campaign removed."""
    conversion_probability, campaigns, conversions = build_markov_solver(clicks)
    effects = [
        float(1 - conversion_probability(campaign) / conversion_probability())
        for campaign in campaigns
    ]
    return [
        (str(campaign), effect, conversions * effect / sum(effects))
        for campaign, effect in zip(campaigns, effects)
    ]


@parametrize_datasets
def test_markov_removal_effects_match_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result_df = attribution.attribution_markov_removal(spark, data_dir)
    assert_same_rows(
        result_df.collect(), compute_removal_effects(load_campaign_clicks(data_dir))
    )


def test_markov_removal_effects_are_independent_of_tile_size(example):
    dense_rows = attribution_markov_removal(example.clicks()).collect()
    assert ("30", 0.0, 0.0) in map(tuple, dense_rows)
    assert_same_rows(
        attribution_markov_removal(example.clicks(), tile_states=2).collect(),
        dense_rows,
    )


@pytest.fixture(scope="module")
def many_campaigns():
    """Generate synthetic clicks for 2,100 campaigns, usable as raw events and as reference implementation input."""
    rng = np.random.default_rng(6)
    common_fields = {"click": 1, "conversion_id": 1}
    return [
        {
            **common_fields,
            "uid": uid,
            "timestamp": t,
            "t": t,
            "campaign": campaign,
            "conversion": int(uid % 7 < 2),
        }
        for uid in range(4_201)
        for t, campaign in enumerate(
            [uid // 2 % 2_100, *rng.integers(0, 2_100, rng.integers(3)).tolist()]
        )
    ]


def test_markov_removal_handles_thousands_of_campaigns(spark, many_campaigns):
    result_df = attribution_markov_removal(make_click_fact(spark, many_campaigns))
    effects = dict(collect_sorted_tuples(result_df, "campaign_id", "removal_effect"))
    conversion_probability = build_markov_solver(many_campaigns)[0]
    assert len(effects) == 2_100
    for campaign in (0, 777, 1_501, 2_099):
        assert effects[str(campaign)] == pytest.approx(
            1 - conversion_probability(campaign) / conversion_probability(), abs=1e-12
        )


def test_expected_visits_raises_on_non_absorbing_chain():
    with pytest.raises(RuntimeError, match="did not converge"):
        kernels.expected_visits(
            pa.table({"places": [[1, 2]], "visits": [[1.0, 1.0]]}), side=2
        )


def test_no_conversions_yield_zero_effects_and_null_estimates(example):
    clicks_df = example.clicks().withColumn("is_conversion_journey", F.lit(0))
    assert collect_sorted_tuples(attribution_markov_removal(clicks_df)) == [
        (campaign, 0.0, 0.0) for campaign in ("10", "20", "30", "9")
    ]
    assert collect_sorted_tuples(
        attribution_regression(clicks_df).filter("campaign_id = '10'")
    ) == [("10", 3, 0, None, None, None)]


@pytest.mark.parametrize(
    "job",
    [
        "attribution_markov_removal",
        "attribution_regression",
        "fit_attribution_half_life",
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert getattr(attribution, job)(spark, empty_dir).collect() == []


def fit_reference_regression(clicks):
    """Fit logistic regression on a dense per-user matrix by gradient descent, preconditioned with a Hessian bound."""
    users, campaigns = (
        sorted({click[key] for click in clicks}) for key in ("uid", "campaign")
    )
    features = np.zeros((len(users), len(campaigns) + 1))
    labels = np.zeros(len(users))
    features[:, -1] = 1
    for click, user_index in zip(
        clicks, np.searchsorted(users, [click["uid"] for click in clicks])
    ):
        features[user_index, campaigns.index(click["campaign"])] = 1
        labels[user_index] = max(labels[user_index], click["conversion"] == 1)
    penalties = np.append(np.ones(len(campaigns)), 0)
    preconditioner = np.linalg.inv(features.T @ features / 4 + np.diag(penalties))
    weights = np.zeros(len(penalties))

    def sigmoid(log_odds):
        return 1 / (1 + np.exp(-log_odds))

    for _ in range(500):
        weights -= preconditioner @ (
            features.T @ (sigmoid(features @ weights) - labels) + penalties * weights
        )
    for campaign, weight, clicked in zip(campaigns, weights, features.T == 1):
        log_odds = features[clicked] @ weights
        estimates = (
            np.exp(weight),
            sigmoid(log_odds).sum(),
            sigmoid(log_odds - weight).sum(),
        )
        yield str(campaign), int(clicked.sum()), int(labels[clicked].sum()), *map(
            float, estimates
        )


@parametrize_datasets
def test_regression_converges_to_reference_optimum(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result_df = attribution.attribution_regression(spark, data_dir)
    assert_same_rows(
        result_df.collect(), fit_reference_regression(load_campaign_clicks(data_dir))
    )


def test_regression_handles_thousands_of_campaigns(spark, many_campaigns):
    result_df = attribution_regression(make_click_fact(spark, many_campaigns))
    assert_same_rows(result_df.collect(), fit_reference_regression(many_campaigns))


def test_regression_raises_on_non_convergence(example, monkeypatch):
    monkeypatch.setattr(regression, "MAX_ITERATIONS", 2)
    for hessian_cells in (1, regression.HESSIAN_CELLS):
        with pytest.raises(RuntimeError, match="did not converge"):
            attribution_regression(example.clicks(), hessian_cells=hessian_cells)


def fit_half_life_mle(outcomes):
    """Estimate the half-life by bisection on the log-likelihood slope, summed over individual journeys."""
    if len({attributed for _, attributed in outcomes}) < 2:
        return None
    low, high = 1e-6, 1e12
    for _ in range(100):
        midpoint = math.sqrt(low * high)
        probabilities = [0.5 ** (hours / midpoint) for hours, _ in outcomes]
        slope = sum(
            hours if attributed else -hours * p / (1 - p)
            for (hours, attributed), p in zip(outcomes, probabilities)
        )
        low, high = (midpoint, high) if slope > 0 else (low, midpoint)
    return midpoint


@parametrize_datasets
def test_half_life_maximizes_likelihood(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    statement = f"""
        SELECT closer, (max(converted_at) - max(t)) / 3600 AS hours, bool_or(claimed) AS claimed
        FROM ({sql.build_query("journey_clicks")}) GROUP BY uid, conversion_id, closer HAVING hours > 0"""
    outcomes_by_campaign = defaultdict(list)
    for journey in query(data_dir, statement):
        outcomes_by_campaign[journey["closer"]].append(
            (journey["hours"], journey["claimed"])
        )
    expected = [
        (
            campaign,
            len(outcomes),
            sum(attributed for _, attributed in outcomes),
            fit_half_life_mle(outcomes),
        )
        for campaign, outcomes in outcomes_by_campaign.items()
    ]
    assert_same_rows(
        attribution.fit_attribution_half_life(spark, data_dir).collect(), expected
    )


def test_half_life_fit_recovers_true_value_without_binning_bias(spark):
    rng = np.random.default_rng(5)
    delays = rng.integers(1, 100 * 3_600, 20_000)
    outcomes = [
        (delay / 3_600, rng.random() < 0.5 ** (delay / 3_600 / 24)) for delay in delays
    ]
    common_fields = {
        "timestamp": 0,
        "campaign": 1,
        "click": 1,
        "conversion": 1,
        "conversion_id": 1,
    }
    rows = [
        {
            **common_fields,
            "uid": uid,
            "conversion_timestamp": delay,
            "attribution": int(attributed),
        }
        for uid, (delay, (_, attributed)) in enumerate(zip(delays, outcomes))
    ]
    fitted_half_life = fit_attribution_half_life(make_click_fact(spark, rows)).first()[
        "half_life_hours"
    ]
    assert fitted_half_life == pytest.approx(24, rel=0.03)
    assert fitted_half_life == pytest.approx(fit_half_life_mle(outcomes), rel=1e-9)


@pytest.mark.parametrize(
    "job", ["attribution_markov_removal", "attribution_regression"]
)
def test_fitting_hundreds_of_campaigns_does_not_hang_after_spark_startup(
    large_sample_dir, job
):
    """Starting Spark forks the process, which can make multithreaded linear algebra routines hang."""
    command = [sys.executable, "-m", "clickledger", "run", job, large_sample_dir]
    result = subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=240,
    )
    assert result.returncode == 0 and "campaign_id" in result.stdout
