"""Input tables shared by the jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clickledger.operators import facts, sellers, staging
from clickledger.sources import filesystem
from clickledger.sources.tables import get_raw_path, read_raw


@dataclass(frozen=True)
class Inputs:
    """Lazy views over a folder of raw tables. A job reads only the columns and rows that it uses."""

    spark: SparkSession
    data_dir: str

    def has(self, table_name: str) -> bool:
        """Return whether the raw table exists."""
        return filesystem.exists(self.spark, get_raw_path(self.data_dir, table_name))

    def raw(self, table_name: str) -> DataFrame:
        """Read a raw table."""
        return read_raw(self.spark, self.data_dir, table_name)

    def events(self, text_ids: bool = False) -> DataFrame:
        """Return staged ad events. IDs stay numeric unless ``text_ids`` is set; jobs cast them to strings on output."""
        return staging.stage_ad_events(self.raw("ad_events"), text_ids=text_ids)

    def clicks(self) -> DataFrame:
        """Return the click fact table with numeric IDs."""
        return facts.fact_touchpoints(self.events())

    def converting_clicks(self, with_length: bool = False) -> DataFrame:
        """Return the :meth:`clicks` in converting journeys; ``with_length`` also requires a positive journey length.

        Staging wraps both columns in expressions, so only a filter on the raw columns is pushed down to Parquet.
        """
        raw_df = self.raw("ad_events").filter(
            "conversion = 1 AND click_nb > 0" if with_length else "conversion = 1"
        )
        return facts.fact_touchpoints(staging.stage_ad_events(raw_df, text_ids=False))

    def qualified(self) -> DataFrame:
        """Return staged leads."""
        return staging.stage_qualified_leads(self.raw("qualified_leads"))

    def closed(self) -> DataFrame:
        """Return staged deals."""
        return staging.stage_closed_leads(self.raw("closed_leads"))

    def leads(self) -> DataFrame:
        """Return the lead fact table."""
        return facts.fact_leads(self.qualified(), self.closed())

    def orders(self) -> DataFrame:
        """Return staged orders."""
        return staging.stage_orders(self.raw("shop_orders"))

    def payments(self) -> DataFrame:
        """Return staged payments."""
        return staging.stage_order_payments(self.raw("order_payments"))

    def items(self) -> DataFrame:
        """Return staged order items."""
        return staging.stage_order_items(self.raw("order_items"))

    def order_revenue(self) -> DataFrame:
        """Return the order fact table without item totals."""
        return facts.order_revenue(self.orders(), self.payments())

    def sellers(self) -> DataFrame:
        """Return each acquired seller with its channel and won date."""
        return sellers.won_sellers(self.leads())

    def sales(self, by_product: bool = False) -> DataFrame:
        """Return sales per seller and delivered order."""
        return sellers.get_delivered_sales(self.orders(), self.items(), by_product)
