"""Data quality audits for the raw tables and the fact tables built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickledger.operators import facts, orders, quality
from clickledger.operators.frames import with_label_columns, union_by_name
from clickledger.operators.quality import ForeignKey
from clickledger.plans.inputs import Inputs

FOREIGN_KEYS = (
    ForeignKey("closed_leads", "mql_id", "qualified_leads"),
    ForeignKey("closed_leads", "seller_id", "shop_sellers"),
    ForeignKey("order_items", "seller_id", "shop_sellers"),
    ForeignKey("order_items", "order_id", "shop_orders"),
    ForeignKey("order_items", "product_id", "shop_products"),
    ForeignKey("order_payments", "order_id", "shop_orders"),
    ForeignKey("shop_orders", "customer_id", "shop_customers"),
)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw ad events with a null user, timestamp, campaign or cost, which staging would drop or fill in."""
    output_columns = ("timestamp", "uid", "campaign", "click", "cost", "load_day")
    events_df = Inputs(spark, data_dir).raw("ad_events").select(*output_columns)
    return quality.check_not_null(events_df, "uid", "timestamp", "campaign", "cost")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate keys in each fact table, with their occurrence counts."""
    inputs = Inputs(spark, data_dir)
    clicks_df = inputs.clicks()
    tables_to_check = {
        ("fact_touchpoints", "touchpoint_id"): clicks_df,
        ("fact_conversions", "conversion_id"): facts.fact_conversions(clicks_df),
        # fact_orders has exactly the same rows as the staged orders, so skip computing its totals.
        ("fact_orders", "order_id"): inputs.orders(),
        ("fact_leads", "mql_id"): inputs.leads(),
    }
    return union_by_name(
        with_label_columns(
            quality.check_unique(df, column), table_name=table, column_name=column
        )
        for (table, column), df in tables_to_check.items()
    )


def journey_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return journeys with inconsistent positions, lengths, timestamps or IDs, which distort attribution."""
    return quality.journey_integrity_audit(Inputs(spark, data_dir).clicks())


def orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each commerce table that reference a missing lead, seller, order, product or customer."""
    inputs = Inputs(spark, data_dir)
    table_names = {
        name
        for foreign_key in FOREIGN_KEYS
        for name in (foreign_key.child_table, foreign_key.parent_table)
    }
    return quality.orphan_key_audit(
        {name: inputs.raw(name) for name in table_names}, FOREIGN_KEYS
    )


def order_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose payment and item totals don't match. Reported revenue is based on payments."""
    inputs = Inputs(spark, data_dir)
    return orders.order_payment_reconciliation(
        inputs.orders(), inputs.payments(), inputs.items()
    )


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure late-arriving data in each daily delivery, which shows how long a day's metrics keep changing."""
    return quality.delivery_lateness(Inputs(spark, data_dir).raw("ad_events"))
