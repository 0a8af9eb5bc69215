"""Acquisition channel reports: lead volume, conversion rates and deal value."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.numbers import (
    brl_total,
    zero_if_null,
    percentage,
    ratio,
    rounded_ratio,
)
from clickledger.operators.dimensions import channel_attributes, year_month
from clickledger.operators.facts import days_to_close
from clickledger.operators.skew import join_lookup

CHANNEL = "acquisition_channel"
CLOSING_HORIZON_DAYS = (30, 60, 90)
MONTHS_PER_YEAR = 12


def _lead_totals(leads: DataFrame) -> DataFrame:
    """Aggregate the lead fact by channel. Each channel report selects the columns it needs."""
    revenue = F.sum("declared_monthly_revenue_brl")
    deal_count = F.count_if("is_closed")
    return (
        leads.groupBy(CHANNEL)
        .agg(
            F.count("*").alias("total_leads"),
            deal_count.alias("closed_deals"),
            percentage(deal_count, F.count("*"), 2).alias("conversion_rate_pct"),
            zero_if_null(
                rounded_ratio(F.sum("days_to_close"), F.count("days_to_close"), 1)
            ).alias("avg_days_to_close"),
            zero_if_null(rounded_ratio(revenue, deal_count, 2)).alias("mean_revenue"),
            brl_total(revenue).alias("total_revenue"),
            brl_total(revenue * MONTHS_PER_YEAR).alias("annual_revenue_potential_brl"),
        )
        .withColumns(channel_attributes(CHANNEL))
    )


def _with_sales_totals(channels: DataFrame, transactions: DataFrame) -> DataFrame:
    """Add ``orders_generated`` and ``gmv_brl`` from rows of channel, ``order_id`` and ``amount``."""
    totals = transactions.groupBy(CHANNEL).agg(
        F.count_distinct("order_id").alias("orders_generated"),
        F.sum("amount").alias("gmv_brl"),
    )
    return join_lookup(channels, totals, [CHANNEL], "left").withColumns(
        {
            "orders_generated": zero_if_null("orders_generated"),
            "gmv_brl": brl_total("gmv_brl"),
        }
    )


def channel_funnel(leads: DataFrame) -> DataFrame:
    """Build the lead-to-deal funnel by channel: counts, conversion rate, time to close and deal revenue."""
    return _lead_totals(leads).select(
        CHANNEL,
        "channel_id",
        "channel_label",
        "channel_type",
        "total_leads",
        "closed_deals",
        (F.col("total_leads") - F.col("closed_deals")).alias("open_leads"),
        "conversion_rate_pct",
        "avg_days_to_close",
        F.col("mean_revenue").alias("avg_deal_revenue_brl"),
        F.col("total_revenue").alias("total_deal_revenue_brl"),
    )


def channel_value(
    leads: DataFrame, orders: DataFrame, lead_scope: Literal["closed", "all"] = "closed"
) -> DataFrame:
    """Compute each channel's declared deal revenue and the delivered orders its sellers *placed* as buyers.

    By default only closed leads count, which makes the conversion rate 100%; ``lead_scope="all"`` counts
    every lead. An order counts once per deal row of its buyer, and never for the null channel. For the
    items that the sellers *sold*, see :func:`channel_value_by_seller`.
    """
    if lead_scope not in ("closed", "all"):
        raise ValueError(f"lead_scope must be 'closed' or 'all', got {lead_scope!r}")
    closed_leads = leads.filter("is_closed")
    # Weighting each order by its buyer's deal count gives the same sum as an order-deal join, without the fan-out.
    buyers = (
        closed_leads.filter(F.col(CHANNEL).isNotNull() & F.col("seller_id").isNotNull())
        .groupBy(F.col("seller_id").alias("customer_id"), CHANNEL)
        .agg(F.count("*").alias("deals"))
    )
    purchases = (
        orders.filter("is_delivered")
        .groupBy("customer_id", "order_id")
        .agg(F.sum("total_revenue_brl").alias("revenue"))
        .transform(join_lookup, buyers, ["customer_id"])
        .withColumn("amount", F.col("revenue") * F.col("deals"))
    )
    return _with_sales_totals(
        _lead_totals(closed_leads if lead_scope == "closed" else leads), purchases
    ).select(
        CHANNEL,
        "channel_label",
        "channel_type",
        "total_leads",
        "closed_deals",
        "conversion_rate_pct",
        F.col("mean_revenue").alias("avg_declared_monthly_rev_brl"),
        F.col("total_revenue").alias("total_declared_monthly_rev_brl"),
        "annual_revenue_potential_brl",
        "orders_generated",
        "gmv_brl",
    )


def channel_value_by_seller(leads: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute lead totals and seller GMV by channel. A sale counts once for each of its seller's channels."""
    seller_channels = (
        leads.filter(F.col("seller_id").isNotNull())
        .select("seller_id", CHANNEL)
        .distinct()
    )
    attributed_sales = join_lookup(
        sales, seller_channels, ["seller_id"]
    ).withColumnRenamed("item_total_brl", "amount")
    return _with_sales_totals(_lead_totals(leads), attributed_sales).select(
        CHANNEL,
        "total_leads",
        "closed_deals",
        "conversion_rate_pct",
        "annual_revenue_potential_brl",
        "orders_generated",
        "gmv_brl",
    )


def lead_cohort_funnel(
    qualified_leads: DataFrame, closed_deals: DataFrame
) -> DataFrame:
    """Count distinct leads that closed within 30, 60 and 90 days, by first-contact month and channel."""
    cohort_cols = ("contact_month", CHANNEL)
    # A lead's latest contact and earliest deal give its shortest time to close, so aggregate both before the join.
    leads = (
        qualified_leads.filter(F.col("first_contact_date").isNotNull())
        .groupBy(
            "mql_id", year_month("first_contact_date").alias("contact_month"), CHANNEL
        )
        .agg(F.max("first_contact_date").alias("first_contact_date"))
    )
    deals = closed_deals.groupBy("mql_id").agg(
        F.min("won_date").alias("won_date"), F.lit(True).alias("is_closed")
    )
    return (
        leads.join(deals, "mql_id", "left")
        .groupBy(*cohort_cols)
        .agg(
            F.count("*").alias("total_leads"),
            F.count("is_closed").alias("closed_leads"),
            *[
                F.count_if(days_to_close() <= days).alias(f"closed_{days}d")
                for days in CLOSING_HORIZON_DAYS
            ],
        )
        .withColumn("close_rate", ratio("closed_leads", "total_leads"))
    )


def landing_page_funnel(
    qualified_leads: DataFrame, closed_deals: DataFrame
) -> DataFrame:
    """Compute distinct lead counts and close rate by landing page and channel."""
    leads = qualified_leads.select("mql_id", "landing_page_id", CHANNEL).distinct()
    deals = closed_deals.select("mql_id", F.lit(True).alias("is_closed")).distinct()
    return (
        join_lookup(leads, deals, ["mql_id"], "left")
        .groupBy("landing_page_id", CHANNEL)
        .agg(
            F.count("*").alias("total_leads"),
            F.count("is_closed").alias("closed_leads"),
        )
        .withColumn("close_rate", ratio("closed_leads", "total_leads"))
    )


def deal_segment_rollup(leads: DataFrame) -> DataFrame:
    """Aggregate deals, sellers and declared revenue by channel and segment, with subtotals and a grand total."""
    grouping_levels = F.lit(["channel_segment", "channel", "segment", "total"])
    # A cube over empty input has no grand total row, so add a placeholder open lead that affects no measure.
    placeholder = leads.sparkSession.range(1, numPartitions=1).select(
        F.lit(False).alias("is_closed")
    )
    return (
        leads.filter("is_closed")
        .unionByName(placeholder, allowMissingColumns=True)
        .cube(CHANNEL, "business_segment")
        .agg(
            grouping_levels[F.grouping_id()].alias("group_level"),
            F.count_if("is_closed").alias("closed_deals"),
            F.count_distinct("seller_id").alias("sellers"),
            brl_total(F.sum("declared_monthly_revenue_brl")).alias(
                "declared_revenue_brl"
            ),
            F.avg("days_to_close").alias("avg_days_to_close"),
        )
        .filter((F.col("closed_deals") > 0) | (F.col("group_level") == "total"))
        .select(
            "group_level",
            CHANNEL,
            "business_segment",
            "closed_deals",
            "sellers",
            "declared_revenue_brl",
            "avg_days_to_close",
        )
    )
