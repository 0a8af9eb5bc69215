"""The customer dimension: one address per customer ID, with person-level purchase metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.numbers import brl_total, zero_if_null, sum_if
from clickledger.functions.text import clean_label
from clickledger.operators.facts import is_delivered, order_states
from clickledger.operators.frames import union_by_name
from clickledger.operators.skew import join_lookup
from clickledger.sources.workspace import checkpoint


def dim_customer(
    raw_customers: DataFrame, orders: DataFrame, payments: DataFrame
) -> DataFrame:
    """Build one row per ``customer_id``, with orders and delivered revenue across all IDs of the same person.

    Cleaned records are deduplicated by keeping the entire first record ordered by ``customer_unique_id``, state,
    city and zip prefix, nulls last. An ID without ``customer_unique_id`` is treated as a separate person. Each
    order counts once, in its latest state; payments are not deduplicated.
    """
    cleaned_cols = {
        "customer_unique_id": F.col("customer_unique_id"),
        "customer_state": F.upper(F.trim("customer_state")),
        "customer_city": clean_label("customer_city"),
        "customer_zip_code_prefix": F.col("customer_zip_code_prefix"),
    }
    record = F.struct(
        *(
            field
            for name, expr in cleaned_cols.items()
            for field in (expr.isNull(), expr.alias(name))
        )
    )
    current_orders = (
        union_by_name(
            [order_states(orders), payments.select("order_id", "payment_value_brl")]
        )
        .groupBy("order_id")
        .agg(F.max("state").alias("state"), F.sum("payment_value_brl").alias("paid"))
        .select("order_id", "state.*", "paid")
    )
    # Union and aggregate instead of joining to avoid skew, even if one customer has a third of the orders.
    customers = checkpoint(
        union_by_name(
            [
                raw_customers.select("customer_id", record.alias("record")),
                current_orders,
            ]
        )
        .filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min("record").alias("record"),
            F.count("order_id").alias("orders"),
            F.min("purchased_at").alias("first"),
            F.max("purchased_at").alias("last"),
            sum_if(is_delivered(), "paid").alias("revenue"),
        )
        .filter(F.col("record").isNotNull())
        .select("*", *(f"record.{name}" for name in cleaned_cols))
        .withColumn(
            "alone_as",
            F.when(F.col("customer_unique_id").isNull(), F.col("customer_id")),
        )
        .drop("record")
    )
    person_key = ["customer_unique_id", "alone_as"]
    person_totals = customers.groupBy(*person_key).agg(
        zero_if_null(F.sum("orders")).alias("person_orders"),
        F.min("first").alias("first_purchase_at"),
        F.max("last").alias("last_purchase_at"),
        brl_total(F.sum("revenue")).alias("person_revenue_brl"),
    )
    addresses = customers.select(
        "customer_id",
        *person_key,
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    )
    return join_lookup(addresses, person_totals, person_key).drop("alone_as")
