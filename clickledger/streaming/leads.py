"""The live table of deals that closed soon after their lead's first contact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.functions.numbers import floor_div
from clickledger.operators.facts import days_to_close
from clickledger.operators.frames import union_by_name
from clickledger.operators.salting import find_hot_key_hashes, join_salted
from clickledger.operators.staging import stage_closed_leads, stage_qualified_leads
from clickledger.sources.batch_table import BatchTable
from clickledger.streaming.merging import LiveTable

MAX_DAYS_TO_CLOSE = 90

_LEAD_COLUMNS = ("mql_id", "acquisition_channel", "first_contact_date")
_DEAL_COLUMNS = ("mql_id", "seller_id", "won_date", "declared_monthly_revenue_brl")


def _select_valid_leads(df: DataFrame) -> DataFrame:
    return df.filter(F.isnotnull("first_contact_date")).select(*_LEAD_COLUMNS)


def _select_valid_deals(df: DataFrame) -> DataFrame:
    return df.filter(F.isnotnull("won_date")).select(*_DEAL_COLUMNS)


def _join_leads_to_deals(leads: DataFrame, deals: DataFrame) -> DataFrame:
    return (
        join_salted(
            leads,
            deals,
            ["mql_id"],
            hot_in_lookup=find_hot_key_hashes(deals, ["mql_id"]),
        )
        .withColumn("days_to_close", days_to_close())
        .filter(F.col("days_to_close").between(0, MAX_DAYS_TO_CLOSE))
        .select(
            *_LEAD_COLUMNS,
            "seller_id",
            "won_date",
            "days_to_close",
            "declared_monthly_revenue_brl",
        )
    )


def leads_and_deals(raw_leads: DataFrame, raw_deals: DataFrame) -> DataFrame:
    """Stage and union leads and deals, batch or streaming, for :class:`LeadClosures`. Drops rows with null dates."""
    return union_by_name(
        [
            _select_valid_leads(stage_qualified_leads(raw_leads)),
            _select_valid_deals(stage_closed_leads(raw_deals)),
        ]
    )


class LeadClosures(LiveTable):
    """An append-only table of leads joined to their deals won within 90 days, regardless of arrival order.

    Without a watermark, Spark's stream-stream join would keep both inputs in its state store forever, with each
    hot key in a single partition. Instead, input rows are partitioned by 90-day period. A batch is joined only
    with its own and adjacent periods, using batch joins whose hot keys can be salted.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.history = BatchTable(spark, f"{path}/history")

    def absorb(self, batch_id: str, updates_df: DataFrame) -> None:
        """Commit the batch to the history, then append its matches. A retry skips any completed commit."""
        if not self.history.has_applied(batch_id):
            day = F.unix_date(F.coalesce("first_contact_date", "won_date"))
            self.history.commit(batch_id, updates_df, floor_div(day, MAX_DAYS_TO_CLOSE))
        if not self.table.has_applied(batch_id):
            candidate_periods = {
                period + offset
                for period in self.history.periods([batch_id])
                for offset in (-1, 0, 1)
            }
            new_df = self.history.read(batches=[batch_id])
            existing_df = self.history.read(candidate_periods, self.table.batches())
            matches = [
                _join_leads_to_deals(
                    _select_valid_leads(new_df),
                    _select_valid_deals(existing_df.union(new_df)),
                ),
                _join_leads_to_deals(
                    _select_valid_leads(existing_df), _select_valid_deals(new_df)
                ),
            ]
            self.table.commit(batch_id, union_by_name(matches))
