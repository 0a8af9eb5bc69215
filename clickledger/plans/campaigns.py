"""Campaign cost and reach jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.operators import campaigns, sketches
from clickledger.plans.inputs import Inputs
from clickledger.sources.tables import store


def campaign_cpa(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write each campaign's reach, spend, conversions and cost per acquisition; return rows by descending spend."""
    cpa_df = campaigns.campaign_cpa(Inputs(spark, data_dir).clicks())
    return store(cpa_df, target, "marts", "campaign_cpa").orderBy(F.desc("total_spend"))


def campaign_acquisition_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer acquisition cost by campaign, counting only each user's first conversion."""
    return campaigns.campaign_acquisition_cost(Inputs(spark, data_dir).clicks())


def campaign_cpa_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the uncertainty in each campaign's cost per acquisition, to inform budget reallocation."""
    return campaigns.campaign_cpa_uncertainty(Inputs(spark, data_dir).clicks())


def campaign_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily campaign metrics with a rolling seven-day cost per acquisition."""
    return campaigns.campaign_daily_trend(Inputs(spark, data_dir).clicks())


def category_cpa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reach, spend and cost per acquisition by the contextual category of each click."""
    return campaigns.category_cpa(Inputs(spark, data_dir).clicks())


def frequency_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how clicks and conversions vary with a user's frequency of exposure to a campaign."""
    return campaigns.frequency_response(Inputs(spark, data_dir).events())


def campaign_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find campaigns that are clicked by the same users and therefore compete for attribution credit."""
    return campaigns.campaign_audience_overlap(Inputs(spark, data_dir).clicks())


def approx_campaign_reach(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a sketch of users per campaign and day, and estimate daily, weekly and total reach."""
    sketches_df = sketches.daily_reach_summaries(Inputs(spark, data_dir).clicks())
    return sketches.approx_campaign_reach(
        store(sketches_df, target, "marts", "daily_reach_summaries")
    )


def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate click cost quantiles for each campaign."""
    return sketches.approx_cost_quantiles(Inputs(spark, data_dir).clicks())
