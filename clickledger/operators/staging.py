"""Staging layer: rename and cast raw columns, and drop rows with nulls in required columns.

Staging never deduplicates rows or corrects outliers. A value that can't be cast to its type fails the job;
the file loader quarantines such records upstream. Each model is defined as SQL expressions, so the same
definition serves as both a DataFrame transformation and a persistent catalog view.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from clickledger.sources.schemas import CATEGORY_NUMBERS

CATEGORY_COLUMNS = tuple(f"category_{number}" for number in CATEGORY_NUMBERS)
DEAL_LABELS = (
    "business_segment",
    "lead_type",
    "lead_behaviour_profile",
    "business_type",
)
# The clickstream uses this value for a missing conversion, position, length or interval.
NULL_SENTINEL = -1

_AD_COST_TYPE = "decimal(28,18)"


class StagingModel(NamedTuple):
    """A staging definition: the raw ``source`` table, its ``required`` non-null columns, and SQL per output column."""

    source: str
    required: tuple[str, ...]
    columns: dict[str, str]

    def apply(self, raw: DataFrame, *keep: str) -> DataFrame:
        """Apply the model to a raw DataFrame. ``keep`` lists extra raw columns to pass through."""
        return raw.filter(self._condition()).selectExpr(*self._expressions(), *keep)

    def query(self, table_name: str) -> str:
        """Return the equivalent SQL query over ``table_name``."""
        return f"SELECT {', '.join(self._expressions())} FROM {table_name} WHERE {self._condition()}"

    def _condition(self) -> str:
        return " AND ".join(f"`{name}` IS NOT NULL" for name in self.required)

    def _expressions(self) -> list[str]:
        return [f"{expression} AS {name}" for name, expression in self.columns.items()]


def _cast_expr(column: str, data_type: str) -> str:
    return f"CAST(`{column}` AS {data_type})"


def _cast_to_strings(*columns: str) -> dict[str, str]:
    return {column: _cast_expr(column, "string") for column in columns}


def _sentinel_to_null(column: str, data_type: str) -> str:
    return f"nullif({_cast_expr(column, data_type)}, {NULL_SENTINEL})"


def _null_to_zero(column: str, data_type: str = "decimal(18,2)") -> str:
    return f"coalesce({_cast_expr(column, data_type)}, 0)"


def _normalize_label(column: str) -> str:
    return f"lower(trim({column}))"


def build_ad_events_model(
    id_type: str = "string", position_base: int = 1
) -> StagingModel:
    """Build the staging model used by :func:`stage_ad_events`."""
    columns = {
        "user_id": _cast_expr("uid", id_type),
        "click_timestamp_rel": _cast_expr("timestamp", "long"),
        "campaign_id": _cast_expr("campaign", id_type),
        "is_click": _cast_expr("click", "int"),
        "is_conversion_journey": _null_to_zero("conversion", "int"),
        "platform_attribution": _null_to_zero("attribution", "int"),
        "conversion_id": f"CAST({_sentinel_to_null('conversion_id', 'long')} AS {id_type})",
        "conversion_timestamp_rel": _sentinel_to_null("conversion_timestamp", "long"),
        "click_position": f"{_sentinel_to_null('click_pos', 'int')} + {1 - position_base}",
        "total_clicks_in_journey": _sentinel_to_null("click_nb", "int"),
        "click_cost": _null_to_zero("cost", _AD_COST_TYPE),
        "cost_per_order": _cast_expr("cpo", _AD_COST_TYPE),
        "seconds_since_last_click": _sentinel_to_null("time_since_last_click", "long"),
        **{
            f"category_{number}": _cast_expr(f"cat{number}", id_type)
            for number in CATEGORY_NUMBERS
        },
    }
    return StagingModel("ad_events", ("uid", "timestamp"), columns)


QUALIFIED_LEADS = StagingModel(
    "qualified_leads",
    ("mql_id",),
    {
        **_cast_to_strings("mql_id"),
        "first_contact_date": _cast_expr("first_contact_date", "date"),
        **_cast_to_strings("landing_page_id"),
        "acquisition_channel": _normalize_label("origin"),
    },
)
CLOSED_LEADS = StagingModel(
    "closed_leads",
    ("mql_id",),
    {
        **_cast_to_strings("mql_id", "seller_id"),
        "won_date": _cast_expr("won_date", "date"),
        **{name: _normalize_label(name) for name in DEAL_LABELS},
        "declared_catalog_size": f"try_cast(rint({_cast_expr('declared_product_catalog_size', 'double')}) AS int)",
        "declared_monthly_revenue_brl": _null_to_zero("declared_monthly_revenue"),
    },
)
ORDERS = StagingModel(
    "shop_orders",
    ("order_id",),
    {
        **_cast_to_strings("order_id", "customer_id"),
        "order_status": _normalize_label("order_status"),
        "purchased_at": _cast_expr("order_purchase_timestamp", "timestamp_ntz"),
        "purchase_date": _cast_expr("order_purchase_timestamp", "date"),
        "approved_at": _cast_expr("order_approved_at", "timestamp_ntz"),
        "shipped_at": _cast_expr("order_delivered_carrier_date", "timestamp_ntz"),
        "delivered_at": _cast_expr("order_delivered_customer_date", "timestamp_ntz"),
        "estimated_delivery_date": _cast_expr("order_estimated_delivery_date", "date"),
    },
)
ORDER_PAYMENTS = StagingModel(
    "order_payments",
    ("order_id",),
    {
        **_cast_to_strings("order_id"),
        "payment_seq": _cast_expr("payment_sequential", "int"),
        "payment_type": _normalize_label("payment_type"),
        "installments": _cast_expr("payment_installments", "int"),
        "payment_value_brl": _null_to_zero("payment_value"),
    },
)
ORDER_ITEMS = StagingModel(
    "order_items",
    ("order_id",),
    {
        **_cast_to_strings("order_id"),
        "item_seq": _cast_expr("order_item_id", "int"),
        **_cast_to_strings("product_id", "seller_id"),
        "shipping_limit_at": _cast_expr("shipping_limit_date", "timestamp_ntz"),
        "item_price_brl": _null_to_zero("price"),
        "freight_brl": _null_to_zero("freight_value"),
        "item_total_brl": f"{_null_to_zero('price')} + {_null_to_zero('freight_value')}",
    },
)


def stage_ad_events(
    raw: DataFrame,
    *,
    position_base: int = 1,
    text_ids: bool = True,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Stage ad events that have a user and a timestamp, including impressions, and replace -1 sentinels with null.

    Use ``position_base=0`` for a feed whose click positions are all zero-based. ``text_ids=False`` keeps
    IDs numeric, which is faster to group and shuffle; every operator accepts either type. ``keep`` lists
    extra raw columns to pass through.
    """
    return build_ad_events_model("string" if text_ids else "long", position_base).apply(
        raw, *keep
    )


def stage_qualified_leads(raw: DataFrame) -> DataFrame:
    """Stage leads with a non-null ID, normalizing their origin into an acquisition channel."""
    return QUALIFIED_LEADS.apply(raw)


def stage_closed_leads(raw: DataFrame) -> DataFrame:
    """Stage deals with a non-null lead ID. Catalog sizes round half to even, and null revenue defaults to 0."""
    return CLOSED_LEADS.apply(raw)


def stage_orders(raw: DataFrame) -> DataFrame:
    """Stage orders with a non-null ID, normalizing the status and casting lifecycle times to ``timestamp_ntz``."""
    return ORDERS.apply(raw)


def stage_order_payments(raw: DataFrame) -> DataFrame:
    """Stage payments with a non-null order ID. Null amounts default to 0; refunds stay negative."""
    return ORDER_PAYMENTS.apply(raw)


def stage_order_items(raw: DataFrame) -> DataFrame:
    """Stage items with a non-null order ID, adding the total of price and freight."""
    return ORDER_ITEMS.apply(raw)
