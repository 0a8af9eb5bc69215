"""Attribution and journey analysis based on observed clicks, regardless of their declared positions.

A journey can have any number of clicks, so these operators avoid windows over individual clicks. They first
aggregate a journey to one row per campaign, which keeps window partitions small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.keys import numeric_id, id_text
from clickledger.functions.numbers import (
    DAY,
    WEEK,
    floor_div,
    zero_if_null,
    ratio,
    sum_if,
)
from clickledger.operators.facts import JOURNEY_KEY, in_journey
from clickledger.operators.quantiles import quantile, build_ranked_histogram
from clickledger.operators.salting import join_salted
from clickledger.operators.skew import with_running_count
from clickledger.operators.staging import NULL_SENTINEL
from clickledger.sources.workspace import checkpoint

LOOKBACK_DAYS = (1, 7, 30)

# Weights this many half-lives apart can still be summed well within the range of a double.
_HALF_LIVES_PER_ERA = 64


def click_order(time: Column) -> Column:
    """Return a sort key for a journey's clicks: ``time``, then numeric campaign id with nulls last."""
    return F.struct(time, F.col("campaign_id").isNull(), numeric_id("campaign_id"))


def first_click_campaign() -> Column:
    """Return an aggregate that selects the campaign of a journey's earliest click."""
    return F.min_by("campaign_id", click_order(F.col("click_timestamp_rel")))


def last_click_campaign() -> Column:
    """Return an aggregate that selects the campaign of a journey's latest click."""
    return F.min_by("campaign_id", click_order(-F.col("click_timestamp_rel")))


def attribution_elapsed_time_decay(
    touchpoints: DataFrame, half_life_seconds: int = WEEK
) -> DataFrame:
    """Attribute each conversion by click recency, halving a click's weight every half-life.

    Normalised credit does not depend on the reference time. Weights are therefore computed from the start
    of a fixed time bucket (``era``) and summed directly, avoiding a join to each journey's last timestamp.
    """
    era_seconds = half_life_seconds * _HALF_LIVES_PER_ERA
    click_time = F.col("click_timestamp_rel")
    journey_window = Window.partitionBy(*JOURNEY_KEY)
    eras_ago = F.max("era").over(journey_window) - F.col("era")
    return (
        touchpoints.filter(in_journey())
        .groupBy(
            *JOURNEY_KEY, "campaign_id", floor_div(click_time, era_seconds).alias("era")
        )
        .agg(
            F.sum(
                F.pow(2.0, F.pmod(click_time, era_seconds) / half_life_seconds)
            ).alias("weight"),
            F.sum("click_cost").alias("spend"),
        )
        .withColumn(
            "weight", F.col("weight") * F.pow(0.5, eras_ago * _HALF_LIVES_PER_ERA)
        )
        .withColumn("credit", ratio("weight", F.sum("weight").over(journey_window)))
        .groupBy(id_text("campaign_id"))
        .agg(
            F.sum("credit").alias("attributed_conversions"),
            F.sum("spend").alias("total_spend"),
        )
        .withColumn("cpa", ratio("total_spend", "attributed_conversions"))
    )


def attribution_lookback_windows(
    touchpoints: DataFrame, days: Sequence[int] = LOOKBACK_DAYS
) -> DataFrame:
    """Compute linear, first-click and last-click attribution for each lookback window in ``days``."""
    clicks = touchpoints.filter(in_journey())
    conversions = clicks.groupBy(*JOURNEY_KEY).agg(
        F.max("conversion_timestamp_rel").alias("converted_at")
    )
    click_time = F.col("click_timestamp_rel")
    journey_window = Window.partitionBy(*JOURNEY_KEY, "lookback_days")
    return (
        join_salted(clicks, conversions, JOURNEY_KEY)
        .withColumn("lookback_days", F.explode(F.lit(sorted(set(days)))))
        .filter(
            (F.col("converted_at") - click_time).between(
                0, F.col("lookback_days").cast("long") * DAY
            )
        )
        .groupBy(*JOURNEY_KEY, "lookback_days", "campaign_id")
        .agg(
            F.count("*").alias("clicks"),
            F.min(click_time).alias("earliest"),
            F.max(click_time).alias("latest"),
        )
        .withColumns(
            {
                "share": F.col("clicks") / F.sum("clicks").over(journey_window),
                "opens": F.row_number().over(
                    journey_window.orderBy(click_order(F.col("earliest")))
                )
                == 1,
                "closes": F.row_number().over(
                    journey_window.orderBy(click_order(-F.col("latest")))
                )
                == 1,
            }
        )
        .groupBy("lookback_days", id_text("campaign_id"))
        .agg(
            F.sum("clicks").alias("eligible_clicks"),
            F.sum("share").alias("linear_conversions"),
            F.count_if("opens").alias("first_click_conversions"),
            F.count_if("closes").alias("last_click_conversions"),
        )
    )


def attribution_shapley(touchpoints: DataFrame) -> DataFrame:
    """Compute each campaign's Shapley value, valuing a coalition by the number of journeys it fully covers.

    The game is a sum of one unanimity game per journey, so the exact solution needs no enumeration of
    coalitions: each journey's credit is split equally among its distinct campaigns.
    """
    shapley_values = (
        touchpoints.filter(in_journey() & F.col("campaign_id").isNotNull())
        .select(*JOURNEY_KEY, "campaign_id")
        .distinct()
        .withColumn("players", F.count("*").over(Window.partitionBy(*JOURNEY_KEY)))
        .groupBy(id_text("campaign_id"))
        .agg(
            F.count("*").alias("journeys"),
            F.count_if(F.col("players") == 1).alias("solo_journeys"),
            F.sum(1.0 / F.col("players")).alias("shapley_conversions"),
        )
    )
    total_conversions = shapley_values.agg(F.sum("shapley_conversions")).scalar()
    return shapley_values.withColumn(
        "credit_share", ratio("shapley_conversions", total_conversions)
    )


def platform_attribution_gap(touchpoints: DataFrame) -> DataFrame:
    """Compare each campaign's platform-attributed journeys with its last-click and assisted journeys."""
    is_claimed = F.col("claimed")
    is_last_click = F.col("closed")
    recency_window = Window.partitionBy(*JOURNEY_KEY).orderBy(
        click_order(-F.col("latest"))
    )
    return (
        touchpoints.filter(in_journey())
        .groupBy(*JOURNEY_KEY, "campaign_id")
        .agg(
            F.max("click_timestamp_rel").alias("latest"),
            F.bool_or(F.col("platform_attribution") == 1).alias("claimed"),
        )
        .withColumn("closed", F.row_number().over(recency_window) == 1)
        .groupBy(id_text("campaign_id"))
        .agg(
            F.count("*").alias("touched_journeys"),
            F.count_if(is_last_click).alias("closed_journeys"),
            F.count_if(~is_last_click).alias("assisted_journeys"),
            F.count_if(is_claimed).alias("claimed_journeys"),
            F.count_if(is_claimed & ~is_last_click).alias("claimed_not_closed"),
            F.count_if(is_last_click & ~is_claimed).alias("closed_not_claimed"),
        )
    )


def conversion_lag_profile(touchpoints: DataFrame) -> DataFrame:
    """Summarise the time from first click to conversion by first-click campaign."""
    lag = F.col("lag")
    journey_count = F.col("frequency")
    lags = (
        touchpoints.filter(in_journey())
        .groupBy(*JOURNEY_KEY)
        .agg(
            first_click_campaign().alias("campaign_id"),
            (F.max("conversion_timestamp_rel") - F.min("click_timestamp_rel")).alias(
                "lag"
            ),
        )
        .filter(lag >= 0)
    )
    return (
        build_ranked_histogram(lags, ["campaign_id"], "lag")
        .groupBy(id_text("campaign_id"))
        .agg(
            F.sum(journey_count).alias("journeys"),
            zero_if_null(sum_if(lag <= DAY, journey_count)).alias("within_day"),
            ratio(
                F.sum(lag.cast("double") * journey_count), F.sum(journey_count)
            ).alias("mean_lag_seconds"),
            quantile("lag", 0.5).alias("median_lag_seconds"),
            quantile("lag", 0.9).alias("p90_lag_seconds"),
        )
    )


def journey_length_profile(conversions: DataFrame) -> DataFrame:
    """Summarise journey duration and cost by declared journey length, from the conversion fact table."""
    return conversions.groupBy("total_touches").agg(
        F.count("*").alias("journeys"),
        F.avg("journey_span_seconds").alias("mean_span_seconds"),
        F.sum("total_journey_cost").alias("total_spend"),
        ratio(F.sum("total_journey_cost"), F.count("*")).alias("cost_per_journey"),
    )


def assign_clicks_to_conversions(
    raw_events: DataFrame, lookback_seconds: int = WEEK
) -> DataFrame:
    """Assign each distinct click to its user's next conversion within ``lookback_seconds``, by timestamp alone.

    Reads raw events, because a row with a null event timestamp can still record a conversion.

    This is an as-of join that avoids materialising click-conversion pairs. Each conversion is replicated to
    every day in its lookback window, and each (user, day) partition is scanned backwards to track the nearest
    conversion. Both inputs are first aggregated to one row per user per second, which bounds partition size.
    """
    events = raw_events.filter(F.isnotnull("uid")).withColumnsRenamed(
        {"uid": "user_id", "campaign": "campaign_id"}
    )
    converting_users = (
        events.filter(F.col("conversion") == 1).select("user_id").distinct()
    )
    time = F.col("time")
    conversions = (
        events.filter(
            (F.col("conversion") == 1)
            & (F.col("conversion_id") != NULL_SENTINEL)
            & (F.col("conversion_timestamp") != NULL_SENTINEL)
        )
        .groupBy(*JOURNEY_KEY)
        .agg(F.max("conversion_timestamp").alias("time"))
        .groupBy("user_id", "time")
        .agg(F.min("conversion_id").alias("conversion_id"))
        .withColumn(
            "day",
            F.explode(
                F.sequence(
                    floor_div(time - lookback_seconds, DAY), floor_div(time, DAY)
                )
            ),
        )
    )
    clicks = (
        events.filter((F.col("click") == 1) & F.col("timestamp").isNotNull())
        .transform(join_salted, converting_users, ["user_id"], "semi")
        .groupBy("user_id", F.col("timestamp").alias("time"))
        .agg(
            F.array_sort(F.collect_set(F.struct("campaign_id"))["campaign_id"]).alias(
                "campaigns"
            )
        )
        .withColumn("day", floor_div(time, DAY))
    )
    is_conversion = F.col("conversion_id").isNotNull()
    lookahead_window = Window.partitionBy("user_id", "day").orderBy(time.desc())
    assigned_clicks = checkpoint(
        clicks.unionByName(conversions, allowMissingColumns=True)
        .withColumn(
            "next",
            F.min(F.when(is_conversion, F.struct(time, "conversion_id"))).over(
                lookahead_window
            ),
        )
        .withColumn("seconds_to_conversion", F.col("next.time") - time)
        .filter(~is_conversion & (F.col("seconds_to_conversion") <= lookback_seconds))
        .select(
            "user_id",
            "time",
            "day",
            "campaigns",
            "next.conversion_id",
            "seconds_to_conversion",
        )
    )
    numbered_clicks = with_running_count(
        assigned_clicks, JOURNEY_KEY, [time], F.col("day"), weight=F.size("campaigns")
    )
    return numbered_clicks.select(
        "*", F.posexplode("campaigns").alias("place", "campaign_id")
    ).select(
        id_text("user_id"),
        time.alias("click_timestamp_rel"),
        id_text("campaign_id"),
        id_text("conversion_id"),
        "seconds_to_conversion",
        (F.col("rows_before") + F.col("place") + 1).alias("touch_number"),
        F.col("group_rows").alias("touch_count"),
    )
