"""Build the four fact tables: touchpoints, conversions, orders and leads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.credit import is_converting_event
from clickledger.functions.keys import id_text, surrogate_key
from clickledger.functions.numbers import brl_total, zero_if_null
from clickledger.operators.dimensions import channel_attributes
from clickledger.operators.salting import find_hot_key_hashes, join_salted
from clickledger.operators.staging import CATEGORY_COLUMNS, DEAL_LABELS

CLICK_KEY = ("user_id", "click_timestamp_rel", "campaign_id")
JOURNEY_KEY = ("user_id", "conversion_id")


def fact_touchpoints(events: DataFrame) -> DataFrame:
    """Build the touchpoint fact table from the clicks in the staged ad events.

    Clicks by the same user on the same campaign in the same second share a ``touchpoint_id``; the
    warehouse's data quality checks report these duplicates.
    """
    return events.filter(F.col("is_click") == 1).select(
        surrogate_key(*CLICK_KEY).alias("touchpoint_id"),
        "user_id",
        "campaign_id",
        "click_timestamp_rel",
        "click_position",
        "total_clicks_in_journey",
        "click_cost",
        "seconds_since_last_click",
        "is_conversion_journey",
        "conversion_id",
        "conversion_timestamp_rel",
        "cost_per_order",
        "platform_attribution",
        *CATEGORY_COLUMNS,
    )


def in_journey() -> Column:
    """Return whether a click belongs to a journey: one user's converting clicks with the same conversion id."""
    return is_converting_event() & F.col("conversion_id").isNotNull()


def fact_conversions(touchpoints: DataFrame) -> DataFrame:
    """Return one row per journey with its timestamps and cost. ``total_touches`` is its declared length."""
    return to_conversion_fact(
        merge_journey_summaries(partial_journey_summaries(touchpoints))
    )


def partial_journey_summaries(touchpoints: DataFrame) -> DataFrame:
    """Map each journey click to a partial aggregate for :func:`merge_journey_summaries`."""
    return touchpoints.filter(in_journey()).select(
        *JOURNEY_KEY,
        F.col("total_clicks_in_journey").alias("total_touches"),
        F.col("click_timestamp_rel").alias("first_touch_rel"),
        F.col("click_timestamp_rel").alias("last_touch_rel"),
        "conversion_timestamp_rel",
        F.col("click_cost").alias("total_journey_cost"),
        "cost_per_order",
    )


def merge_journey_summaries(summaries: DataFrame) -> DataFrame:
    """Merge partial summaries into one row per journey. The result can be merged again with later summaries."""
    max_columns = (
        "total_touches",
        "last_touch_rel",
        "conversion_timestamp_rel",
        "cost_per_order",
    )
    return summaries.groupBy(*JOURNEY_KEY).agg(
        F.min("first_touch_rel").alias("first_touch_rel"),
        F.sum("total_journey_cost").alias("total_journey_cost"),
        *[F.max(name).alias(name) for name in max_columns],
    )


def to_conversion_fact(journeys: DataFrame) -> DataFrame:
    """Project merged journey summaries onto the conversion fact schema."""
    return journeys.select(
        surrogate_key(*JOURNEY_KEY).alias("conversion_key"),
        *map(id_text, JOURNEY_KEY),
        "total_touches",
        "first_touch_rel",
        "last_touch_rel",
        "conversion_timestamp_rel",
        (F.col("last_touch_rel") - F.col("first_touch_rel")).alias(
            "journey_span_seconds"
        ),
        "total_journey_cost",
        "cost_per_order",
    )


def is_delivered() -> Column:
    """Return whether a staged order was delivered; false if its status is null."""
    return F.col("order_status").eqNullSafe("delivered")


def order_states(orders: DataFrame) -> DataFrame:
    """Pack each staged order row into a sortable ``state`` struct whose maximum is the order's current state.

    States sort by last change time, with ties broken by status, customer id and purchase time.
    """
    changed_at = F.greatest(
        "purchased_at", "approved_at", "shipped_at", "delivered_at"
    ).alias("changed_at")
    return orders.select(
        "order_id",
        F.struct(changed_at, "order_status", "customer_id", "purchased_at").alias(
            "state"
        ),
    )


def order_amounts(payments: DataFrame, items: DataFrame) -> DataFrame:
    """Union payments and items so that both can be summed without join fan-out."""
    paid = payments.select(
        "order_id", F.col("payment_value_brl").alias("total_revenue_brl")
    )
    billed = items.select(
        "order_id",
        F.lit(1).alias("item_count"),
        F.col("item_price_brl").alias("items_value_brl"),
        F.col("freight_brl").alias("freight_total_brl"),
    )
    return paid.unionByName(billed, allowMissingColumns=True)


def summed_order_amounts() -> list[Column]:
    """Return the sum aggregates for :func:`order_amounts`. A sum is null if the order has no rows of that kind."""
    amount_columns = (
        "total_revenue_brl",
        "item_count",
        "items_value_brl",
        "freight_total_brl",
    )
    return [F.sum(name).alias(name) for name in amount_columns]


def reported_order_amounts() -> list[Column]:
    """Return the output columns for :func:`summed_order_amounts`, with null sums replaced by 0."""
    return [
        brl_total("total_revenue_brl").alias("total_revenue_brl"),
        zero_if_null("item_count").alias("item_count"),
        brl_total("items_value_brl").alias("items_value_brl"),
        brl_total("freight_total_brl").alias("freight_total_brl"),
    ]


def fact_orders(orders: DataFrame, payments: DataFrame, items: DataFrame) -> DataFrame:
    """Join each staged order row to its order totals. Revenue is the amount paid, not the amount billed."""
    totals = (
        order_amounts(payments, items).groupBy("order_id").agg(*summed_order_amounts())
    )
    return join_salted(orders, totals, ["order_id"], "left").select(
        "order_id",
        "customer_id",
        F.col("purchase_date").alias("date_id"),
        "order_status",
        "purchased_at",
        "approved_at",
        "shipped_at",
        "delivered_at",
        "estimated_delivery_date",
        *reported_order_amounts(),
        is_delivered().alias("is_delivered"),
    )


def order_revenue(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the :func:`fact_orders` columns that revenue reports need, without reading order items."""
    payment_totals = payments.groupBy("order_id").agg(
        F.sum("payment_value_brl").alias("paid")
    )
    return join_salted(orders, payment_totals, ["order_id"], "left").select(
        "order_id",
        "customer_id",
        F.col("purchase_date").alias("date_id"),
        brl_total("paid").alias("total_revenue_brl"),
        is_delivered().alias("is_delivered"),
    )


def days_to_close() -> Column:
    """Return the days from a lead's first contact to its deal; negative if the deal is dated earlier."""
    return F.datediff("won_date", "first_contact_date")


def fact_leads(qualified: DataFrame, closed: DataFrame) -> DataFrame:
    """Return one row per staged lead and matching deal, or one row with null deal columns for an open lead.

    A left outer join can only be salted for skew on its left side. Using an inner join plus an anti join
    handles hot keys on either side, and lets queries that read only closed leads skip the anti join.
    """
    lead_hot_keys, deal_hot_keys = (
        find_hot_key_hashes(df, ["mql_id"]) for df in (qualified, closed)
    )
    won_leads = join_salted(
        qualified, closed, ["mql_id"], "inner", lead_hot_keys, deal_hot_keys
    ).withColumn("is_closed", F.lit(True))
    open_leads = join_salted(
        qualified, closed.select("mql_id").distinct(), ["mql_id"], "anti", lead_hot_keys
    )
    return won_leads.unionByName(
        open_leads.withColumn("is_closed", F.lit(False)), allowMissingColumns=True
    ).select(
        "mql_id",
        F.col("first_contact_date").alias("date_id"),
        "first_contact_date",
        "acquisition_channel",
        channel_attributes("acquisition_channel")["channel_id"].alias("channel_id"),
        "seller_id",
        "won_date",
        *DEAL_LABELS,
        "declared_catalog_size",
        "declared_monthly_revenue_brl",
        "is_closed",
        days_to_close().alias("days_to_close"),
    )
