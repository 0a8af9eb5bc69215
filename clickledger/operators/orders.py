"""Order reports: daily revenue and payment reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.numbers import brl_total, zero_if_null, ratio, sum_if
from clickledger.operators.facts import order_amounts, summed_order_amounts


def order_revenue_calendar(calendar: DataFrame, orders: DataFrame) -> DataFrame:
    """Return order counts, delivered revenue and month-to-date revenue for every calendar day."""
    daily_totals = orders.groupBy("date_id").agg(
        F.count("*").alias("orders"),
        F.count_if("is_delivered").alias("delivered"),
        sum_if(F.col("is_delivered"), "total_revenue_brl").alias("revenue"),
    )
    month_to_date = F.sum("revenue").over(
        Window.partitionBy("year_month").orderBy("date_id")
    )
    return calendar.join(daily_totals, "date_id", "left").select(
        "date_id",
        "year_month",
        "is_weekend",
        zero_if_null("orders").alias("order_count"),
        zero_if_null("delivered").alias("delivered_count"),
        brl_total("revenue").alias("delivered_revenue_brl"),
        ratio("revenue", "delivered").alias("avg_order_value_brl"),
        brl_total(month_to_date).alias("month_to_date_brl"),
    )


def order_payment_reconciliation(
    orders: DataFrame, payments: DataFrame, items: DataFrame
) -> DataFrame:
    """Return the staged orders that lack payments or items, or whose payments differ from price plus freight."""
    known_orders = orders.select("order_id", F.lit(True).alias("is_known"))
    paid = brl_total("total_revenue_brl")
    billed = brl_total(F.col("items_value_brl") + F.col("freight_total_brl"))
    finding = (
        F.when(F.col("total_revenue_brl").isNull(), "no_payment")
        .when(F.col("item_count").isNull(), "no_items")
        .when(paid > billed, "overpaid")
        .when(paid < billed, "underpaid")
    )
    return (
        known_orders.unionByName(
            order_amounts(payments, items), allowMissingColumns=True
        )
        .groupBy("order_id")
        .agg(F.bool_or("is_known").alias("is_known"), *summed_order_amounts())
        .filter(F.col("is_known") & finding.isNotNull())
        .select(
            "order_id",
            paid.alias("paid_brl"),
            billed.alias("billed_brl"),
            (paid - billed).alias("difference_brl"),
            finding.alias("finding"),
        )
    )
