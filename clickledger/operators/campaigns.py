"""Cost and reach reports over all of a campaign's traffic, converting or not."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.credit import (
    is_converting_event,
    is_first_click,
    is_last_click,
    linear_credit,
)
from clickledger.functions.kernels import gram_matrix
from clickledger.functions.keys import numeric_id, id_text
from clickledger.functions.numbers import (
    DAY,
    floor_div,
    zero_if_null,
    percentage,
    ratio,
    rounded_ratio,
    sum_if,
)
from clickledger.operators.facts import JOURNEY_KEY, in_journey
from clickledger.operators.frames import sum_by
from clickledger.operators.journeys import last_click_campaign
from clickledger.operators.staging import CATEGORY_COLUMNS

TREND_DAYS = 7
Z_95 = 1.96
FREQUENCY_BANDS = (1, 2, 4, 8, 16, 32)

# Maps each user count in the cost report to the click measure that qualifies a user for it.
_USER_COUNTS = {
    "unique_users_reached": "clicks",
    "converting_users": "converting_clicks",
    "last_click_conversions": "last_clicks",
    "first_click_conversions": "first_clicks",
}


def campaign_cpa(touchpoints: DataFrame) -> DataFrame:
    """Compute reach, spend, conversions and cost per acquisition (CPA) by campaign.

    Spend includes all clicks, so these costs are higher than the attribution models'. The four
    distinct counts share a single shuffle with one row per campaign and user.
    """
    per_user = sum_by(click_cost_measures(touchpoints), "campaign_id", "user_id")
    return cost_report(sum_by(user_cost_measures(per_user), "campaign_id"))


def click_cost_measures(touchpoints: DataFrame) -> DataFrame:
    """Return additive count and spend measures per click. The cost report needs only their sums."""
    return touchpoints.select(
        "campaign_id",
        "user_id",
        F.lit(1).alias("clicks"),
        F.when(is_converting_event(), 1).alias("converting_clicks"),
        F.when(is_converting_event() & is_last_click(), 1).alias("last_clicks"),
        F.when(is_converting_event() & is_first_click(), 1).alias("first_clicks"),
        F.col("click_cost").alias("spend"),
        F.when(is_converting_event(), F.col("click_cost")).alias("converting_spend"),
    )


def user_cost_measures(per_user: DataFrame) -> DataFrame:
    """Add 0/1 flags for distinct user counts to :func:`click_cost_measures` summed by campaign and user."""
    user_flags = {
        user_col: F.isnotnull(click_col).cast("int")
        for user_col, click_col in _USER_COUNTS.items()
    }
    return per_user.withColumns(user_flags).drop("user_id")


def cost_report(per_campaign: DataFrame) -> DataFrame:
    """Build the cost report from :func:`user_cost_measures` summed by campaign.

    ``total_impressions`` counts clicks, because the click fact contains no impressions.
    """
    return per_campaign.select(
        id_text("campaign_id"),
        F.col("clicks").alias("total_impressions"),
        *_USER_COUNTS,
        F.round("spend", 2).cast("decimal(38,2)").alias("total_spend"),
        rounded_ratio("spend", "last_click_conversions", 2).alias("cpa_last_click"),
        rounded_ratio("spend", "first_click_conversions", 2).alias("cpa_first_click"),
        percentage("converting_users", "unique_users_reached", 4).alias(
            "conversion_rate_pct"
        ),
        zero_if_null(rounded_ratio("converting_spend", "converting_clicks", 4)).alias(
            "avg_cpc_converting"
        ),
    )


def campaign_acquisition_cost(touchpoints: DataFrame) -> DataFrame:
    """Compute CAC by campaign, attributing each new customer to the last click of their first journey."""
    user_window = Window.partitionBy("user_id").orderBy("earliest")
    conversions = (
        touchpoints.filter(in_journey())
        .groupBy(*JOURNEY_KEY)
        .agg(
            last_click_campaign().alias("campaign_id"),
            F.max("click_timestamp_rel").alias("closed_at"),
        )
        .groupBy("user_id", "campaign_id")
        .agg(
            F.count("*").alias("journeys"),
            F.min(F.struct("closed_at", numeric_id("conversion_id"))).alias("earliest"),
        )
        .select(
            "campaign_id",
            "journeys",
            (F.row_number().over(user_window) == 1).alias("won_customer"),
        )
    )
    return (
        touchpoints.select("campaign_id", "click_cost")
        .unionByName(conversions, allowMissingColumns=True)
        .groupBy("campaign_id")
        .agg(
            F.count_if("won_customer").alias("new_customers"),
            (zero_if_null(F.sum("journeys")) - F.count_if("won_customer")).alias(
                "repeat_conversions"
            ),
            F.sum("click_cost").alias("total_spend"),
        )
        .withColumns(
            {
                "campaign_id": id_text("campaign_id"),
                "cac": ratio("total_spend", "new_customers"),
            }
        )
    )


def _linear_conversions() -> Column:
    return zero_if_null(sum_if(is_converting_event(), linear_credit())).alias(
        "linear_conversions"
    )


def campaign_cpa_uncertainty(touchpoints: DataFrame) -> DataFrame:
    """Compute each campaign's linear CPA with a 95% confidence interval, to separate real differences from noise.

    Users are the independent units, since a user's clicks are correlated. The interval applies the delta
    method to the log ratio; it requires positive spend and at least two credited users.
    """
    spend = F.col("spend").cast("double")
    conversions = F.col("linear_conversions")
    total_spend = F.sum(spend)
    total_conversions = F.sum(conversions)
    relative_variance = (
        ratio(F.sum(spend**2), total_spend**2)
        + ratio(F.sum(conversions**2), total_conversions**2)
        - 2 * ratio(F.sum(spend * conversions), total_spend * total_conversions)
    )
    cpa = ratio(F.sum("spend"), total_conversions)
    credited_users = F.count_if(conversions > 0)
    margin = F.when(
        (cpa > 0) & (credited_users > 1),
        F.exp(Z_95 * F.sqrt(F.greatest(relative_variance, F.lit(0.0)))),
    )
    return (
        touchpoints.groupBy("campaign_id", "user_id")
        .agg(F.sum("click_cost").alias("spend"), _linear_conversions())
        .groupBy(id_text("campaign_id"))
        .agg(
            credited_users.alias("credited_users"),
            cpa.alias("cpa"),
            (cpa / margin).alias("cpa_low"),
            (cpa * margin).alias("cpa_high"),
        )
    )


def campaign_daily_trend(touchpoints: DataFrame) -> DataFrame:
    """Compute clicks, spend and linear conversions by campaign and day, with 7-day rolling and cumulative totals."""
    cumulative_window = Window.partitionBy("campaign_id").orderBy("day_index")
    rolling_window = cumulative_window.rangeBetween(1 - TREND_DAYS, 0)
    return (
        touchpoints.groupBy(
            "campaign_id", floor_div("click_timestamp_rel", DAY).alias("day_index")
        )
        .agg(
            F.count("*").alias("click_count"),
            F.sum("click_cost").alias("spend"),
            _linear_conversions(),
        )
        .withColumn("spend_7d", F.sum("spend").over(rolling_window))
        .withColumn("conversions_7d", F.sum("linear_conversions").over(rolling_window))
        .withColumn("cpa_7d", ratio("spend_7d", "conversions_7d"))
        .withColumn("spend_to_date", F.sum("spend").over(cumulative_window))
        .withColumn("campaign_id", id_text("campaign_id"))
    )


def category_cpa(touchpoints: DataFrame) -> DataFrame:
    """Compute reach, spend, linear conversions and CPA for each value of each context category.

    Partial aggregation reduces the sums to one row per value in each task. Only the distinct count needs a
    user-level shuffle, so it is computed separately on narrow rows of three numeric columns.
    """
    group_cols = ("category_index", "category_value")
    exploded = touchpoints.select(
        "*", F.posexplode(F.array(*CATEGORY_COLUMNS)).alias(*group_cols)
    )
    totals = exploded.groupBy(*group_cols).agg(
        F.count("*").alias("click_count"),
        F.sum("click_cost").alias("total_spend"),
        _linear_conversions(),
    )
    reach = exploded.groupBy(*group_cols).agg(
        F.count_distinct("user_id").alias("unique_users")
    )
    measures = ("click_count", "unique_users", "total_spend", "linear_conversions")
    return (
        totals.unionByName(reach, allowMissingColumns=True)
        .groupBy(
            (F.col("category_index") + 1).alias("category_no"),
            id_text("category_value"),
        )
        .agg(*[F.sum(name).alias(name) for name in measures])
        .withColumn("cpa", ratio("total_spend", "linear_conversions"))
    )


def frequency_response(events: DataFrame) -> DataFrame:
    """Compute click and conversion metrics by campaign and frequency band (exposures per user)."""
    is_click = F.col("is_click") == 1
    band = F.greatest(
        *[
            F.when(F.col("exposures") >= lower_bound, lower_bound)
            for lower_bound in FREQUENCY_BANDS
        ]
    )
    return (
        events.groupBy("campaign_id", "user_id")
        .agg(
            F.count("*").alias("exposures"),
            F.bool_or(is_click).alias("clicked"),
            F.bool_or(is_click & is_converting_event()).alias("converted"),
            F.sum("click_cost").alias("spend"),
        )
        .groupBy("campaign_id", band.alias("frequency_from"))
        .agg(
            F.count("*").alias("user_count"),
            F.sum("exposures").alias("exposures"),
            F.count_if("clicked").alias("clicking_users"),
            F.count_if("converted").alias("converting_users"),
            F.sum("spend").alias("total_spend"),
        )
        .withColumn("campaign_id", id_text("campaign_id"))
        .withColumn("conversion_rate", ratio("converting_users", "user_count"))
    )


def campaign_audience_overlap(touchpoints: DataFrame) -> DataFrame:
    """Compute the exact number of users shared by each pair of campaigns.

    The counts are the Gram matrix of the user-by-campaign matrix. Each task computes a partial product for
    its own users and the results are summed, which avoids materializing a row per user and campaign pair.
    """
    cell = F.struct(numeric_id("campaign_id").alias("column"), "converted")
    user_vectors = (
        touchpoints.filter(F.col("campaign_id").isNotNull())
        .groupBy("user_id", "campaign_id")
        .agg(F.bool_or(is_converting_event()).alias("converted"))
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_list(cell)).alias("cells"))
    )
    on_diagonal = F.col("row") == F.col("column")
    audience_size = F.max(F.when(on_diagonal, F.col("shared_users")))
    return (
        user_vectors.select("cells")
        .mapInArrow(
            gram_matrix, "row long, column long, total long, total_flagged long"
        )
        .groupBy("row", "column")
        .agg(
            F.sum("total").alias("shared_users"),
            F.sum("total_flagged").alias("shared_converters"),
        )
        .withColumn("users_a", audience_size.over(Window.partitionBy("row")))
        .withColumn("users_b", audience_size.over(Window.partitionBy("column")))
        .filter(~on_diagonal)
        .select(
            F.col("row").cast("string").alias("campaign_a"),
            F.col("column").cast("string").alias("campaign_b"),
            "users_a",
            "users_b",
            "shared_users",
            "shared_converters",
            ratio(
                "shared_users",
                F.col("users_a") + F.col("users_b") - F.col("shared_users"),
            ).alias("jaccard"),
        )
    )
