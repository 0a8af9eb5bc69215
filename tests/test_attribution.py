"""Tests for the rule-based attribution models and the campaign cost report on the example dataset."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clickledger.operators import attribution, campaigns, facts, journeys, staging
from clickledger.plans import attribution as attribution_jobs
from clickledger.plans import campaigns as campaign_jobs
from clickledger.plans.incremental import stream_attribution
from clickledger.plans.inputs import Inputs
from tests.tables import (
    assert_same_rows,
    make_click_fact,
    collect_sorted_tuples,
    write_raw_tables,
)

# Campaign, attributed conversions, spend and cost per acquisition under each model.
EXPECTED = {
    "last_click": [("20", 1, "4.50", 4.5), ("9", 1, "0", 0.0)],
    "first_click": [("10", 2, "2.01", 1.01), ("20", 1, "3", 3.0)],
    "linear": [
        ("10", 0.75, "2.01", 2.68),
        ("20", 1.5, "6.5", 4.33),
        ("9", 0.75, "0.5", 0.67),
    ],
    "time_decay": [
        ("10", 0.64, "2.01", 3.13),
        ("20", 0.63, "6.5", 10.3),
        ("9", 0.73, "0.5", 0.69),
    ],
    "position_based": [
        ("10", 0.9, "2.01", 2.23),
        ("20", 1.5, "6.5", 4.33),
        ("9", 0.6, "0.5", 0.83),
    ],
}


def expected_rows(*models):
    return sorted(
        (campaign, model, conversions, Decimal(spend), cpa)
        for model in models
        for campaign, conversions, spend, cpa in EXPECTED[model]
    )


@pytest.mark.parametrize("model", attribution.MODELS)
def test_standalone_model_matches_filtered_comparison(example, model):
    standalone_df = getattr(attribution, f"attribution_{model}")(example.clicks())
    filtered_df = attribution.one_model(
        attribution.attribution_comparison(example.clicks()), model
    )
    assert (
        collect_sorted_tuples(standalone_df)
        == collect_sorted_tuples(filtered_df)
        == expected_rows(model)
    )
    assert standalone_df.dtypes == filtered_df.dtypes


def test_comparison_is_sorted_by_campaign_lexicographically_with_nulls_last(
    spark, awkward_dir
):
    keys = [
        tuple(row)[:2]
        for row in attribution_jobs.attribution_comparison(spark, awkward_dir).collect()
    ]
    assert keys[-1][0] is None
    assert keys == sorted(keys, key=lambda key: (key[0] is None, key[0] or "", key[1]))


def test_time_decay_per_journey_counts_repeat_buyer_twice(example):
    result_df = attribution.attribution_time_decay(
        example.clicks(), normalize_by="journey"
    )
    assert collect_sorted_tuples(
        result_df, "campaign_id", "attributed_conversions"
    ) == [("10", 0.69), ("20", 1.52), ("9", 0.79)]


def test_time_decay_handles_extreme_click_positions(spark):
    clicks_df = make_click_fact(
        spark,
        """
        uid,timestamp,campaign,click,conversion,click_pos,click_nb,cost
        1,1,10,1,1,2147483647,1,1
        1,2,20,1,1,1,1,1
        2,1,30,1,1,-2147483648,2147483647,1
        """,
    )
    conversions = dict(
        collect_sorted_tuples(
            attribution.attribution_time_decay(clicks_df),
            "campaign_id",
            "attributed_conversions",
        )
    )
    assert conversions == {"10": 1.0, "20": 0.0, "30": None}


def test_time_decay_preserves_ratios_of_large_weights_across_jobs(spark, tmp_path):
    # User 2's clicks are seven positions apart, on either side of a weight-scaling bucket (era) boundary.
    data_dir = write_raw_tables(
        tmp_path,
        ad_events="""
        uid,timestamp,campaign,click,conversion,click_pos,click_nb
        1,1,10,1,1,6800,3
        2,1,30,1,1,3584,3
        2,2,40,1,1,3591,3
        1,2,20,1,1,7000,3
        """,
    )
    expected = [("10", 0.0), ("20", 1.0), ("30", 0.33), ("40", 0.67)]
    for job in (
        attribution_jobs.attribution_time_decay,
        attribution_jobs.attribution_comparison,
        stream_attribution,
    ):
        result_df = job(spark, data_dir).filter("attribution_model = 'time_decay'")
        assert (
            collect_sorted_tuples(result_df, "campaign_id", "attributed_conversions")
            == expected
        )
    credits = collect_sorted_tuples(
        attribution_jobs.touchpoint_credits(spark, data_dir),
        "campaign_id",
        "time_decay_credit",
    )
    assert_same_rows(
        credits,
        zip(dict(expected), [0.5 ** (200 / 7), 1.0, 1 / 3, 2 / 3]),
        tolerance=1e-8,
    )


def test_zero_based_positions_get_no_last_click_credit_until_renumbered(example):
    position = F.col("click_pos")
    zero_based_df = example.raw("ad_events").withColumn(
        "click_pos", F.when(position > 0, position - 1).otherwise(position)
    )
    uncorrected_df = facts.fact_touchpoints(staging.stage_ad_events(zero_based_df))
    assert attribution.attribution_last_click(uncorrected_df).isEmpty()

    explicit_base_df = facts.fact_touchpoints(
        staging.stage_ad_events(zero_based_df, position_base=0)
    )
    for corrected_df in (
        explicit_base_df,
        attribution.renumber_zero_based_journeys(uncorrected_df),
    ):
        assert collect_sorted_tuples(
            attribution.attribution_comparison(corrected_df)
        ) == expected_rows(*attribution.MODELS)


def test_cost_report_covers_all_clicks_and_sorts_by_spend_descending(spark, example):
    assert [
        tuple(row)
        for row in campaign_jobs.campaign_cpa(spark, example.data_dir).collect()
    ] == [
        ("20", 3, 1, 1, 1, 1, Decimal("6.50"), 6.5, 6.5, 100.0, 2.1667),
        ("10", 3, 3, 2, 0, 2, Decimal("6.01"), None, 3.01, 66.6667, 1.005),
        ("9", 2, 2, 2, 1, 0, Decimal("0.50"), 0.5, None, 100.0, 0.25),
        ("30", 1, 1, 0, 0, 0, Decimal("0.25"), None, None, 0.0, 0.0),
    ]


@pytest.mark.parametrize(
    "operator",
    [
        attribution.touchpoint_credits,
        campaigns.campaign_acquisition_cost,
        campaigns.campaign_audience_overlap,
        journeys.attribution_lookback_windows,
        journeys.conversion_lag_profile,
    ],
)
def test_string_and_numeric_ids_break_ties_identically(spark, awkward_dir, operator):
    inputs = Inputs(spark, awkward_dir)
    string_ids_df = facts.fact_touchpoints(inputs.events(text_ids=True))
    assert_same_rows(
        operator(string_ids_df).collect(), operator(inputs.clicks()).collect()
    )
