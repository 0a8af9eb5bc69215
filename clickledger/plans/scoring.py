"""Jobs that train scorecards on earlier clicks and leads, and score the later ones.

Each job stores its scorecard as a table. To score new rows without training, read that table and pass it to
``operators.scorecards.apply_scorecard`` with the same features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.functions.credit import is_converting_event
from clickledger.functions.keys import id_text
from clickledger.functions.numbers import DAY
from clickledger.operators.salting import join_salted
from clickledger.operators.scorecards import apply_scorecard, fit_scorecard
from clickledger.operators.staging import CATEGORY_COLUMNS
from clickledger.plans.inputs import Inputs
from clickledger.sources.tables import store

CLICK_FEATURES = ("campaign_id", *CATEGORY_COLUMNS)
LEAD_FEATURES = ("acquisition_channel", "landing_page_id")


def conversion_propensity(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    score_from_day: int = 24,
) -> DataFrame:
    """Predict the conversion probability of each click from ``score_from_day`` on, given its campaign and context."""
    clicks_df = (
        Inputs(spark, data_dir).clicks().withColumn("converted", is_converting_event())
    )
    in_scoring_period = F.col("click_timestamp_rel") >= score_from_day * DAY
    scorecard_df = fit_scorecard(
        clicks_df.filter(~in_scoring_period), CLICK_FEATURES, "converted"
    )
    stored_scorecard_df = store(scorecard_df, target, "models", "conversion_propensity")
    return apply_scorecard(
        clicks_df.filter(in_scoring_period), stored_scorecard_df, CLICK_FEATURES
    ).select(
        id_text("user_id"),
        "click_timestamp_rel",
        id_text("campaign_id"),
        "converted",
        "probability",
    )


def lead_close_scoring(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    score_from: str = "2018-07-01",
) -> DataFrame:
    """Predict the close probability of each lead contacted from ``score_from`` on, given its channel and landing page."""
    inputs = Inputs(spark, data_dir)
    deals_df = (
        inputs.closed().select("mql_id", F.lit(True).alias("is_closed")).distinct()
    )
    leads_df = join_salted(inputs.qualified(), deals_df, ["mql_id"], "left").fillna(
        {"is_closed": False}
    )
    in_scoring_period = F.col("first_contact_date") >= F.lit(score_from).cast("date")
    scorecard_df = fit_scorecard(
        leads_df.filter(~in_scoring_period), LEAD_FEATURES, "is_closed"
    )
    stored_scorecard_df = store(scorecard_df, target, "models", "lead_close_scoring")
    return apply_scorecard(
        leads_df.filter(in_scoring_period), stored_scorecard_df, LEAD_FEATURES
    ).select("mql_id", "first_contact_date", *LEAD_FEATURES, "is_closed", "probability")
