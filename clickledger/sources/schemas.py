"""Schemas and file formats of the warehouse's data sources."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_STRING = StringType()
_INT = IntegerType()
_LONG = LongType()
_TIMESTAMP = TimestampNTZType()
_AD_COST_TYPE = DecimalType(28, 18)
_BRL_TYPE = DecimalType(18, 2)

CATEGORY_NUMBERS = range(1, 10)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True, eq=False)
class Source:
    """An exported source table. Only the first file extension in ``endings`` found in a delivery is loaded."""

    name: str
    schema: StructType
    endings: tuple[str, ...] = (".csv",)


AD_EVENTS = Source(
    "ad_events",
    _build_schema(
        timestamp=_LONG,
        uid=_LONG,
        campaign=_LONG,
        click=_INT,
        conversion=_INT,
        attribution=_INT,
        conversion_id=_LONG,
        conversion_timestamp=_LONG,
        click_pos=_INT,
        click_nb=_INT,
        cost=_AD_COST_TYPE,
        cpo=_AD_COST_TYPE,
        time_since_last_click=_LONG,
        **{f"cat{number}": _LONG for number in CATEGORY_NUMBERS},
    ),
    endings=(".tsv.gz", ".tsv", ".csv.gz", ".csv"),
)
QUALIFIED_LEADS = Source(
    "qualified_leads",
    _build_schema(
        mql_id=_STRING,
        first_contact_date=DateType(),
        landing_page_id=_STRING,
        origin=_STRING,
    ),
)
CLOSED_LEADS = Source(
    "closed_leads",
    _build_schema(
        mql_id=_STRING,
        seller_id=_STRING,
        won_date=_TIMESTAMP,
        business_segment=_STRING,
        lead_type=_STRING,
        lead_behaviour_profile=_STRING,
        business_type=_STRING,
        declared_product_catalog_size=DoubleType(),
        declared_monthly_revenue=_BRL_TYPE,
    ),
)
SHOP_ORDERS = Source(
    "shop_orders",
    _build_schema(
        order_id=_STRING,
        customer_id=_STRING,
        order_status=_STRING,
        order_purchase_timestamp=_TIMESTAMP,
        order_approved_at=_TIMESTAMP,
        order_delivered_carrier_date=_TIMESTAMP,
        order_delivered_customer_date=_TIMESTAMP,
        order_estimated_delivery_date=_TIMESTAMP,
    ),
)
ORDER_ITEMS = Source(
    "order_items",
    _build_schema(
        order_id=_STRING,
        order_item_id=_INT,
        product_id=_STRING,
        seller_id=_STRING,
        shipping_limit_date=_TIMESTAMP,
        price=_BRL_TYPE,
        freight_value=_BRL_TYPE,
    ),
)
ORDER_PAYMENTS = Source(
    "order_payments",
    _build_schema(
        order_id=_STRING,
        payment_sequential=_INT,
        payment_type=_STRING,
        payment_installments=_INT,
        payment_value=_BRL_TYPE,
    ),
)
SHOP_CUSTOMERS = Source(
    "shop_customers",
    _build_schema(
        customer_id=_STRING,
        customer_unique_id=_STRING,
        customer_zip_code_prefix=_STRING,
        customer_city=_STRING,
        customer_state=_STRING,
    ),
)
SHOP_SELLERS = Source(
    "shop_sellers",
    _build_schema(
        seller_id=_STRING,
        seller_zip_code_prefix=_STRING,
        seller_city=_STRING,
        seller_state=_STRING,
    ),
)
SHOP_PRODUCTS = Source(
    "shop_products",
    _build_schema(
        product_id=_STRING,
        product_category_name=_STRING,
        product_weight_g=_INT,
        product_description=_STRING,
    ),
)

# The warehouse models read these six sources; the other three are only used by reports and audits.
MODELLED_SOURCES = (
    AD_EVENTS,
    QUALIFIED_LEADS,
    CLOSED_LEADS,
    SHOP_ORDERS,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
)
SOURCES = (*MODELLED_SOURCES, SHOP_CUSTOMERS, SHOP_SELLERS, SHOP_PRODUCTS)

# Raw events also carry the number of the daily delivery they arrived in, and ``landing_lines`` is the
# archive of delivered files, one row per line. The last two are lookup tables maintained by the marketing team:
# the campaign-to-channel mapping, and the exchange rate of the ad cost currency for each day of the dataset.
RAW_SCHEMAS = {
    **{source.name: source.schema for source in SOURCES},
    "ad_events": StructType([*AD_EVENTS.schema.fields, StructField("load_day", _INT)]),
    "landing_lines": _build_schema(file_path=_STRING, line_no=_LONG, line=_STRING),
    "campaign_channels": _build_schema(
        campaign=_LONG, channel=_STRING, entered_on=DateType()
    ),
    "ad_calendar": _build_schema(
        day_index=_LONG,
        calendar_date=DateType(),
        currency=_STRING,
        brl_rate=DecimalType(18, 6),
    ),
}
