"""Jobs that analyze user journeys and conversion paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickledger.operators import facts, identity, journeys, markov, paths
from clickledger.plans.inputs import Inputs


def assign_clicks_to_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild journeys from timestamps: assign each click to its user's next conversion within a week and number it."""
    return journeys.assign_clicks_to_conversions(
        Inputs(spark, data_dir).raw("ad_events")
    )


def top_conversion_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent campaign sequences that end in a conversion."""
    return paths.top_conversion_paths(Inputs(spark, data_dir).converting_clicks())


def conversion_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the time from first click to conversion by first-touch campaign."""
    return journeys.conversion_lag_profile(Inputs(spark, data_dir).converting_clicks())


def stitch_user_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each converting user ID to a person, so that a cross-device buyer is counted once."""
    return identity.stitch_user_identities(Inputs(spark, data_dir).raw("ad_events"))


def journey_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize duration and spend by journey length."""
    return journeys.journey_length_profile(
        facts.fact_conversions(Inputs(spark, data_dir).converting_clicks())
    )


def campaign_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transitions from each campaign to another campaign, a conversion or a drop-off, for a flow diagram."""
    return markov.campaign_transitions(Inputs(spark, data_dir).clicks())
