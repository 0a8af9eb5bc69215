"""Live campaign reports. Each accepts raw ad events in any order and batching, and matches its batch report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.operators import attribution, campaigns
from clickledger.operators.frames import sum_by
from clickledger.streaming.clickstream import EVENT_COLUMNS, stage_clicks
from clickledger.streaming.merging import SIGN_COLUMN, RevisableTotalsTable

_POSITION_COLUMNS = ("click_pos", "click_nb")


class CampaignCosts(RevisableTotalsTable):
    """The campaign cost report, with exact distinct user counts across batches."""

    reads = (*EVENT_COLUMNS, *_POSITION_COLUMNS)
    sum_keys = revised_by = ("campaign_id", "user_id")
    total_keys = ("campaign_id",)

    def parts(self, batch: DataFrame) -> DataFrame:
        return campaigns.click_cost_measures(stage_clicks(batch))

    def contributions(self, sums_df: DataFrame) -> DataFrame:
        return campaigns.user_cost_measures(sums_df)

    def report(self, totals_df: DataFrame) -> DataFrame:
        return campaigns.cost_report(totals_df)


class AttributionComparison(RevisableTotalsTable):
    """All five attribution models. A user's new click reallocates time-decay credit from their earlier campaigns."""

    reads = (*EVENT_COLUMNS, *_POSITION_COLUMNS)
    sum_keys = attribution.CREDIT_KEY
    revised_by = ("user_id",)
    total_keys = ("campaign_id", "credit_size")

    def parts(self, batch: DataFrame) -> DataFrame:
        return attribution.click_credit_measures(stage_clicks(batch))

    def contributions(self, sums_df: DataFrame) -> DataFrame:
        # Retracting a large credit leaves a floating-point error that would dominate a campaign's tiny credits.
        # Bucket by order of magnitude so that the error is dropped along with the last credit in its bucket.
        magnitude_bucket = F.floor(F.log(F.col("time_decay") + 1e-300) / 5 + 0.5)
        return attribution.allocate_user_credit(sums_df, SIGN_COLUMN).withColumn(
            "credit_size", magnitude_bucket
        )

    def report(self, totals_df: DataFrame) -> DataFrame:
        return attribution.build_attribution_rows(
            sum_by(totals_df.drop("credit_size"), "campaign_id")
        )
