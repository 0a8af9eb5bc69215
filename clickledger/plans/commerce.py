"""Acquisition channel jobs covering leads, deals, sellers and sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.operators import acquisition, channels, orders, sellers
from clickledger.operators.dimensions import dim_date
from clickledger.plans.inputs import Inputs
from clickledger.sources.tables import store


def channel_funnel(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write each channel's lead-to-deal funnel; return rows by descending lead count."""
    funnel_df = channels.channel_funnel(Inputs(spark, data_dir).leads())
    return store(funnel_df, target, "marts", "channel_funnel").orderBy(
        F.desc("total_leads")
    )


def channel_value(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write sellers' declared revenue and purchases per channel; return rows by descending revenue potential."""
    inputs = Inputs(spark, data_dir)
    value_df = channels.channel_value(inputs.leads(), inputs.order_revenue())
    return store(value_df, target, "marts", "channel_value").orderBy(
        F.desc("annual_revenue_potential_brl")
    )


def channel_value_by_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's actual conversion rate and its sellers' gross merchandise value (GMV)."""
    inputs = Inputs(spark, data_dir)
    return channels.channel_value_by_seller(inputs.leads(), inputs.sales())


def channel_acquisition_cost(
    spark: SparkSession,
    data_dir: str,
    campaign_channels: DataFrame | None = None,
    brl_rate: DataFrame | float | None = None,
) -> DataFrame:
    """Cost per new seller and return on spend by channel, with mapped and shared ad spend kept apart.

    Mapping and exchange rates default to the lookups ``campaign_channels`` and ``ad_calendar``, where they exist.
    """
    inputs = Inputs(spark, data_dir)
    if campaign_channels is None and inputs.has("campaign_channels"):
        campaign_channels = acquisition.get_latest_campaign_channels(
            inputs.raw("campaign_channels")
        )
    if brl_rate is None and inputs.has("ad_calendar"):
        brl_rate = inputs.raw("ad_calendar")
    input_dfs = inputs.events(), inputs.qualified(), inputs.sellers(), inputs.sales()
    return acquisition.channel_acquisition_cost(*input_dfs, campaign_channels, brl_rate)


def lead_cohort_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure time to close by monthly lead cohort and channel."""
    inputs = Inputs(spark, data_dir)
    return channels.lead_cohort_funnel(inputs.qualified(), inputs.closed())


def landing_page_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lead-to-deal conversion by channel and landing page."""
    inputs = Inputs(spark, data_dir)
    return channels.landing_page_funnel(inputs.qualified(), inputs.closed())


def deal_segment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deals by channel and business segment, including all subtotals for dashboards."""
    return channels.deal_segment_rollup(Inputs(spark, data_dir).leads())


def seller_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure seller activation and time to first sale by channel."""
    inputs = Inputs(spark, data_dir)
    return sellers.seller_activation(inputs.sellers(), inputs.sales())


def seller_cohort_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller cohort's cumulative GMV by months since the deal closed."""
    inputs = Inputs(spark, data_dir)
    return sellers.seller_cohort_gmv(inputs.sellers(), inputs.sales())


def channel_gmv_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's GMV by buyer state and product category."""
    inputs = Inputs(spark, data_dir)
    return sellers.channel_gmv_by_market(
        inputs.sellers(),
        inputs.sales(by_product=True),
        inputs.raw("shop_customers"),
        inputs.raw("shop_products"),
    )


def order_revenue_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute orders and delivered revenue for every calendar day, including days with no orders."""
    return orders.order_revenue_calendar(
        dim_date(spark), Inputs(spark, data_dir).order_revenue()
    )
