"""Post-deal funnel metrics: seller activation and gross merchandise value (GMV) by acquisition channel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.numbers import brl_total, zero_if_null, ratio, sum_if
from clickledger.functions.text import clean_label
from clickledger.operators.channels import CHANNEL
from clickledger.operators.dimensions import year_month
from clickledger.operators.facts import is_delivered
from clickledger.operators.quantiles import quantile, build_ranked_histogram
from clickledger.operators.skew import join_lookup

ACTIVATION_DAYS = 90


def won_sellers(leads: DataFrame) -> DataFrame:
    """Return the date and channel of each seller's earliest dated deal, breaking ties by channel (nulls last)."""
    deal = F.struct("won_date", F.col(CHANNEL).isNull(), CHANNEL)
    return (
        leads.filter(F.col("seller_id").isNotNull() & F.col("won_date").isNotNull())
        .groupBy("seller_id")
        .agg(F.min(deal).alias("deal"))
        .select("seller_id", "deal.won_date", f"deal.{CHANNEL}")
    )


def get_delivered_sales(
    orders: DataFrame, items: DataFrame, by_product: bool = False
) -> DataFrame:
    """Return sales per seller and delivered order, with the order's earliest purchase date and minimum customer ID.

    Items are pre-aggregated into ``item_count`` and ``item_total_brl``, so downstream joins see no duplicates.
    """
    item_totals = items.groupBy(
        "order_id", "seller_id", *(["product_id"] if by_product else [])
    ).agg(
        F.count("*").alias("item_count"),
        F.sum("item_total_brl").alias("item_total_brl"),
    )
    delivered_orders = (
        orders.filter(is_delivered())
        .groupBy("order_id")
        .agg(
            F.min("purchase_date").alias("sale_date"),
            F.min("customer_id").alias("customer_id"),
        )
    )
    return join_lookup(item_totals, delivered_orders, ["order_id"])


def _get_daily_seller_revenue(sellers: DataFrame, sales: DataFrame) -> DataFrame:
    """Return each seller's daily GMV since its deal. Sellers with no such sales get one row with null GMV.

    Pre-aggregating by day limits join skew: even the largest seller has at most one row per date.
    """
    daily = sales.groupBy(F.col("seller_id").alias("sold_by"), "sale_date").agg(
        F.sum("item_total_brl").alias("gmv")
    )
    join_condition = (F.col("sold_by") == F.col("seller_id")) & (
        F.col("sale_date") >= F.col("won_date")
    )
    return sellers.join(daily, join_condition, "left")


def seller_activation(sellers: DataFrame, sales: DataFrame) -> DataFrame:
    """Return seller activation counts and the median days from deal to first sale, by channel."""
    days_to_sale = F.col("days_to_sale")
    frequency = F.col("frequency")
    activation_times = (
        _get_daily_seller_revenue(sellers, sales)
        .groupBy("seller_id", CHANNEL)
        .agg(F.min(F.datediff("sale_date", "won_date")).alias("days_to_sale"))
    )
    return (
        build_ranked_histogram(activation_times, [CHANNEL], "days_to_sale")
        .groupBy(CHANNEL)
        .agg(
            F.sum(frequency).alias("won_sellers"),
            zero_if_null(sum_if(days_to_sale.isNotNull(), frequency)).alias(
                "active_sellers"
            ),
            zero_if_null(sum_if(days_to_sale <= ACTIVATION_DAYS, frequency)).alias(
                f"active_{ACTIVATION_DAYS}d"
            ),
            quantile("days_to_sale", 0.5).alias("median_days_to_sale"),
        )
    )


def _month_number(date_col: str) -> Column:
    return F.year(date_col) * 12 + F.month(date_col)


def seller_cohort_gmv(sellers: DataFrame, sales: DataFrame) -> DataFrame:
    """Return monthly and cumulative GMV for each seller cohort, defined by acquisition channel and month."""
    cohort_keys = [CHANNEL, "won_month"]
    sellers = sellers.withColumn("won_month", year_month("won_date"))
    cohort_sizes = sellers.groupBy(*cohort_keys).agg(
        F.count("*").alias("cohort_sellers")
    )
    monthly_gmv = (
        _get_daily_seller_revenue(sellers, sales)
        .filter(F.col("sale_date").isNotNull())
        .groupBy(
            *cohort_keys,
            (_month_number("sale_date") - _month_number("won_date")).alias(
                "month_offset"
            ),
        )
        .agg(
            F.count_distinct("seller_id").alias("active_sellers"),
            brl_total(F.sum("gmv")).alias("gmv_brl"),
        )
    )
    cumulative_gmv = F.sum("gmv_brl").over(
        Window.partitionBy(*cohort_keys).orderBy("month_offset")
    )
    return join_lookup(monthly_gmv, cohort_sizes, cohort_keys).select(
        *cohort_keys,
        "month_offset",
        "cohort_sellers",
        "active_sellers",
        "gmv_brl",
        cumulative_gmv.alias("cumulative_gmv_brl"),
        ratio(cumulative_gmv, "cohort_sellers").alias("gmv_per_seller_brl"),
    )


def _min_per_key(df: DataFrame, key: str, value: Column, output_col: str) -> DataFrame:
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(value).alias(output_col))
    )


def channel_gmv_by_market(
    sellers: DataFrame, sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate sales by seller acquisition channel, customer state and product category.

    ``sales`` must be at product grain; ``customers`` and ``products`` are raw tables. Conflicting records for
    an ID are deduplicated by taking the minimum value, so that each sale is counted once.
    """
    states = _min_per_key(
        customers, "customer_id", F.upper(F.trim("customer_state")), "customer_state"
    )
    categories = _min_per_key(
        products, "product_id", clean_label("product_category_name"), "product_category"
    )
    return (
        sales.transform(join_lookup, sellers, ["seller_id"])
        .transform(join_lookup, states, ["customer_id"], "left")
        .transform(join_lookup, categories, ["product_id"], "left")
        .groupBy(CHANNEL, "customer_state", "product_category")
        .agg(
            F.sum("item_count").alias("item_count"),
            F.count_distinct("order_id").alias("order_count"),
            brl_total(F.sum("item_total_brl")).alias("gmv_brl"),
        )
    )
