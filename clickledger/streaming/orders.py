"""The live order table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.operators import facts
from clickledger.operators.frames import union_by_name
from clickledger.streaming.merging import AppendOnlySummaryTable


def build_order_changes(
    orders: DataFrame, payments: DataFrame, items: DataFrame
) -> DataFrame:
    """Combine staged order states, payments and items into change records for :class:`CurrentOrders`."""
    return union_by_name(
        [facts.order_states(orders), facts.order_amounts(payments, items)]
    )


class CurrentOrders(AppendOnlySummaryTable):
    """One row per order with its latest state and totals, built from batches of :func:`build_order_changes`.

    Payments and items that arrive before their order are stored with a null state and filtered out on read.
    """

    def merge(self, partials_df: DataFrame) -> DataFrame:
        merged_df = partials_df.groupBy("order_id").agg(
            F.max("state").alias("state"), *facts.summed_order_amounts()
        )
        return merged_df.select("order_id", "state", *facts.reported_order_amounts())

    def read(self) -> DataFrame:
        orders_df = (
            super().read().filter(F.col("state").isNotNull()).select("*", "state.*")
        )
        return orders_df.select(
            "order_id",
            "customer_id",
            "order_status",
            "purchased_at",
            "changed_at",
            facts.is_delivered().alias("is_delivered"),
            *facts.reported_order_amounts(),
        )
