"""Attribution jobs: assign conversion credit to campaigns under each model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.operators import (
    attribution,
    half_life,
    identity,
    journeys,
    markov,
    regression,
)
from clickledger.plans.inputs import Inputs
from clickledger.sources.tables import store


def attribution_last_click(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write conversions, spend and cost per acquisition, assigning all credit to the last click."""
    attribution_df = attribution.attribution_last_click(
        Inputs(spark, data_dir).converting_clicks()
    )
    return store(attribution_df, target, "marts", "attribution_last_click")


def attribution_first_click(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write conversions, spend and cost per acquisition, assigning all credit to the first click."""
    attribution_df = attribution.attribution_first_click(
        Inputs(spark, data_dir).converting_clicks()
    )
    return store(attribution_df, target, "marts", "attribution_first_click")


def attribution_linear(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write conversions, spend and cost per acquisition, splitting credit equally across a journey's clicks."""
    attribution_df = attribution.attribution_linear(
        Inputs(spark, data_dir).converting_clicks(with_length=True)
    )
    return store(attribution_df, target, "marts", "attribution_linear")


def attribution_time_decay(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write conversions, spend and cost per acquisition, decaying credit with a half-life of seven clicks."""
    attribution_df = attribution.attribution_time_decay(
        Inputs(spark, data_dir).converting_clicks(with_length=True)
    )
    return store(attribution_df, target, "marts", "attribution_time_decay")


def attribution_position_based(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write conversions, spend and cost per acquisition, assigning 40% each to the first and last click."""
    attribution_df = attribution.attribution_position_based(
        Inputs(spark, data_dir).converting_clicks(with_length=True)
    )
    return store(attribution_df, target, "marts", "attribution_position_based")


def attribution_comparison(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write all five models to one table, to show how model choice shifts credit between campaigns."""
    comparison_df = attribution.attribution_comparison(
        Inputs(spark, data_dir).converting_clicks()
    )
    stored_df = store(comparison_df, target, "marts", "attribution_comparison")
    return stored_df.orderBy(F.asc_nulls_last("campaign_id"), "attribution_model")


def touchpoint_credits(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write each converting click's credit under the five models, so the marts can be audited."""
    credits_df = attribution.touchpoint_credits(
        Inputs(spark, data_dir).converting_clicks()
    )
    return store(credits_df, target, "facts", "touchpoint_credits")


def attribution_model_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each campaign's rank varies across attribution models."""
    comparison_df = attribution.attribution_comparison(
        Inputs(spark, data_dir).converting_clicks()
    )
    return attribution.attribution_model_shift(comparison_df)


def attribution_time_decay_per_journey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-decay attribution normalized per journey, so every conversion of a repeat buyer counts."""
    clicks_df = Inputs(spark, data_dir).converting_clicks(with_length=True)
    return attribution.attribution_time_decay(clicks_df, normalize_by="journey")


def attribution_zero_based_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the five models after renumbering journeys with zero-based click positions."""
    clicks_df = attribution.renumber_zero_based_journeys(
        Inputs(spark, data_dir).converting_clicks()
    )
    return attribution.attribution_comparison(clicks_df)


def attribution_by_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the five models after identity stitching, so cross-device buyers aren't double-counted."""
    inputs = Inputs(spark, data_dir)
    identities_df = identity.stitch_user_identities(inputs.raw("ad_events"))
    return attribution.attribution_comparison(
        identity.with_person_ids(inputs.converting_clicks(), identities_df)
    )


def attribution_elapsed_time_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attribution by elapsed time: credit halves for every seven days before the journey's last click."""
    return journeys.attribution_elapsed_time_decay(
        Inputs(spark, data_dir).converting_clicks()
    )


def attribution_lookback_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's credit for lookback windows of 1, 7 and 30 days before conversion."""
    return journeys.attribution_lookback_windows(
        Inputs(spark, data_dir).converting_clicks()
    )


def attribution_shapley(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign credit by Shapley value, which is independent of click order and count."""
    return journeys.attribution_shapley(Inputs(spark, data_dir).converting_clicks())


def attribution_markov_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign credit by each campaign's Markov removal effect, estimated from converting and non-converting paths."""
    return markov.attribution_markov_removal(Inputs(spark, data_dir).clicks())


def attribution_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how clicking each campaign changes conversion odds, using user-level logistic regression."""
    return regression.attribution_regression(Inputs(spark, data_dir).clicks())


def platform_attribution_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare platform-reported attribution with the journeys that each campaign closed or assisted."""
    return journeys.platform_attribution_gap(Inputs(spark, data_dir).clicks())


def fit_attribution_half_life(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how quickly platform-reported attribution decays after each campaign's last click."""
    return half_life.fit_attribution_half_life(
        Inputs(spark, data_dir).converting_clicks()
    )
