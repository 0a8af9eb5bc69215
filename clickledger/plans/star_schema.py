"""Jobs that build individual staging models, dimensions and fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickledger.operators import customers, dimensions, facts
from clickledger.plans.inputs import Inputs
from clickledger.sources.tables import store


def stage_ad_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ad events that have a user and a timestamp, with columns renamed and sentinel values set to null."""
    return Inputs(spark, data_dir).events(text_ids=True)


def stage_qualified_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return leads with a normalized acquisition channel."""
    return Inputs(spark, data_dir).qualified()


def stage_closed_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deals with cleaned labels, dates, catalog sizes and declared revenue."""
    return Inputs(spark, data_dir).closed()


def stage_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with a normalized status and renamed lifecycle timestamps."""
    return Inputs(spark, data_dir).orders()


def stage_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments with a normalized payment type and a non-null amount."""
    return Inputs(spark, data_dir).payments()


def stage_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order items with the total of price and freight."""
    return Inputs(spark, data_dir).items()


def dim_channel(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store the key, label and type of every acquisition channel."""
    return store(
        dimensions.dim_channel(Inputs(spark, data_dir).qualified()),
        target,
        "dimensions",
        "dim_channel",
    )


def dim_customer(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store one address per customer ID, with the orders and lifetime revenue of the person it maps to."""
    inputs = Inputs(spark, data_dir)
    customers_df = customers.dim_customer(
        inputs.raw("shop_customers"), inputs.orders(), inputs.payments()
    )
    return store(customers_df, target, "dimensions", "dim_customer")


def fact_touchpoints(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store every click with its surrogate key. This table is the input to attribution."""
    clicks_df = facts.fact_touchpoints(Inputs(spark, data_dir).events(text_ids=True))
    return store(clicks_df, target, "facts", "fact_touchpoints")


def fact_conversions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store the timestamps, length and cost of every converting journey."""
    conversions_df = facts.fact_conversions(Inputs(spark, data_dir).converting_clicks())
    return store(conversions_df, target, "facts", "fact_conversions")


def fact_orders(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store every order with its payment and item totals."""
    inputs = Inputs(spark, data_dir)
    orders_df = facts.fact_orders(inputs.orders(), inputs.payments(), inputs.items())
    return store(orders_df, target, "facts", "fact_orders")


def fact_leads(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store every lead with its channel, its deal if it has one, and the days it took to close."""
    return store(Inputs(spark, data_dir).leads(), target, "facts", "fact_leads")
