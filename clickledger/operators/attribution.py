"""Five rule-based attribution models, using the click positions and journey lengths from the source feed.

Every model reads the click fact and returns ``campaign_id``, ``attribution_model``,
``attributed_conversions``, ``total_spend`` and ``cpa``. Their totals differ by design:

* First and last click count distinct users, and only the credited clicks count as spend.
* Linear and position-based allocate one conversion per complete journey.
* Time decay allocates one conversion per user.

The last three count the full cost of every click whose journey has a length.
"""

from __future__ import annotations

from functools import cache
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions import credit
from clickledger.functions.keys import id_text
from clickledger.functions.numbers import (
    zero_if_null,
    ratio,
    round_float_sum,
    rounded_ratio,
    sum_if,
)
from clickledger.operators.facts import JOURNEY_KEY, in_journey
from clickledger.operators.frames import sum_by
from clickledger.operators.salting import join_salted

SINGLE_TOUCH_MODELS = ("last_click", "first_click")
SHARED_CREDIT_MODELS = ("linear", "time_decay", "position_based")
MODELS = SINGLE_TOUCH_MODELS + SHARED_CREDIT_MODELS

# Grouping key for :func:`click_credit_measures`. First and last clicks are all in era 0, so no user is counted twice.
CREDIT_KEY = ("user_id", "campaign_id", "decay_era")

_DECAY_GROUPS = {"user": ("user_id",), "journey": JOURNEY_KEY}


def _single_touch_measures(
    model: str, user_count: Column, spend: Column
) -> list[Column]:
    return [
        F.lit(model).alias("attribution_model"),
        user_count.alias("attributed_conversions"),
        spend.alias("total_spend"),
        rounded_ratio(spend, user_count, 2).alias("cpa"),
    ]


def _shared_credit_measures(
    model: str, conversions: Column, spend: Column
) -> list[Column]:
    return [
        F.lit(model).alias("attribution_model"),
        round_float_sum(conversions).alias("attributed_conversions"),
        spend.alias("total_spend"),
        round_float_sum(ratio(spend, conversions)).alias("cpa"),
    ]


def _aggregate_by_campaign(rows: DataFrame, measures: list[Column]) -> DataFrame:
    return (
        rows.groupBy("campaign_id")
        .agg(*measures)
        .withColumn("campaign_id", id_text("campaign_id"))
    )


def _single_touch(touchpoints: DataFrame, model: str, is_credited: Column) -> DataFrame:
    measures = _single_touch_measures(
        model, F.count_distinct("user_id"), F.sum("click_cost")
    )
    return _aggregate_by_campaign(
        touchpoints.filter(credit.is_converting_event() & is_credited), measures
    )


def _shared_credit(rows: DataFrame, model: str, share: Column) -> DataFrame:
    return _aggregate_by_campaign(
        rows, _shared_credit_measures(model, F.sum(share), F.sum("click_cost"))
    )


def _filter_shared_credit_clicks(touchpoints: DataFrame) -> DataFrame:
    return touchpoints.filter(
        credit.is_converting_event() & credit.has_journey_length()
    )


def attribution_last_click(touchpoints: DataFrame) -> DataFrame:
    """Attribute each converting user to the campaign of the last click in each of their journeys."""
    return _single_touch(touchpoints, "last_click", credit.is_last_click())


def attribution_first_click(touchpoints: DataFrame) -> DataFrame:
    """Attribute each converting user to the campaign of the first click in each of their journeys."""
    return _single_touch(touchpoints, "first_click", credit.is_first_click())


def attribution_linear(touchpoints: DataFrame) -> DataFrame:
    """Split each conversion equally across its journey's clicks."""
    return _shared_credit(
        _filter_shared_credit_clicks(touchpoints), "linear", credit.linear_credit()
    )


def attribution_position_based(
    touchpoints: DataFrame,
    first_share: float = credit.FIRST_CLICK_SHARE,
    last_share: float = credit.LAST_CLICK_SHARE,
) -> DataFrame:
    """Assign fixed shares to a journey's first and last click, and split the rest across the middle clicks."""
    return _shared_credit(
        _filter_shared_credit_clicks(touchpoints),
        "position_based",
        credit.position_credit(first_share, last_share),
    )


def attribution_time_decay(
    touchpoints: DataFrame,
    half_life: float = credit.HALF_LIFE_POSITIONS,
    normalize_by: Literal["user", "journey"] = "user",
) -> DataFrame:
    """Assign more credit to clicks closer to the end of their journey.

    Credit sums to one conversion per user, or to one per journey with ``normalize_by="journey"``.
    """
    if normalize_by not in _DECAY_GROUPS:
        raise ValueError(
            f"normalize_by must be one of {sorted(_DECAY_GROUPS)}, got {normalize_by!r}"
        )
    group_cols = _DECAY_GROUPS[normalize_by]
    weights = (
        _filter_shared_credit_clicks(touchpoints)
        .groupBy(
            *group_cols, "campaign_id", credit.decay_era(half_life).alias("decay_era")
        )
        .agg(
            F.sum(credit.decay_weight(half_life)).alias("decay_weight"),
            F.sum("click_cost").alias("click_cost"),
        )
    )
    return _shared_credit(
        _with_group_weight(weights, *group_cols),
        "time_decay",
        ratio("decay_weight", "group_weight"),
    )


def _with_group_weight(weights: DataFrame, *group: str) -> DataFrame:
    """Rescale each group's summed weights to its ``last_era`` and add their total as ``group_weight``.

    Pre-aggregating limits the window to one row per campaign and era, regardless of a user's click count.
    """
    group_window = Window.partitionBy(*group)
    return (
        weights.withColumn("last_era", F.max("decay_era").over(group_window))
        .withColumn(
            "decay_weight",
            credit.rescale_to_era(
                F.col("decay_weight"), F.col("last_era") - F.col("decay_era")
            ),
        )
        .withColumn("group_weight", F.sum("decay_weight").over(group_window))
    )


def attribution_comparison(touchpoints: DataFrame) -> DataFrame:
    """Compute all five models as one long-format table in a single pass over the clicks."""
    per_user = sum_by(click_credit_measures(touchpoints), *CREDIT_KEY)
    return build_attribution_rows(sum_by(allocate_user_credit(per_user), "campaign_id"))


def click_credit_measures(touchpoints: DataFrame) -> DataFrame:
    """Return additive credit and spend measures per converting click. The five models need only their sums."""
    cost = F.col("click_cost")
    return touchpoints.filter(credit.is_converting_event()).select(
        "user_id",
        "campaign_id",
        credit.decay_era().alias("decay_era"),
        F.when(credit.is_last_click(), cost).alias("last_click_spend"),
        F.when(credit.is_first_click(), cost).alias("first_click_spend"),
        F.when(credit.has_journey_length(), cost).alias("shared_spend"),
        credit.linear_credit().alias("linear"),
        credit.position_credit().alias("position_based"),
        credit.decay_weight().alias("decay_weight"),
    )


def allocate_user_credit(per_user: DataFrame, *scope: str) -> DataFrame:
    """Allocate each user's credit to campaigns from :func:`click_credit_measures` summed by ``CREDIT_KEY``.

    Time-decay weights are normalized per user and any additional partition columns in ``scope``.
    """
    # Spend is null unless the model includes one of the user's clicks, so it also flags which users to count.
    user_flags = {
        f"{prefix}_users": F.isnotnull(f"{prefix}_spend").cast("int")
        for prefix in (*SINGLE_TOUCH_MODELS, "shared")
    }
    return (
        _with_group_weight(per_user, "user_id", *scope)
        .withColumns(
            {"time_decay": ratio("decay_weight", "group_weight"), **user_flags}
        )
        .drop("user_id", "decay_era", "last_era", "decay_weight", "group_weight")
    )


def build_attribution_rows(per_campaign: DataFrame) -> DataFrame:
    """Build the rows of all five models from :func:`allocate_user_credit` summed by campaign."""
    return per_campaign.select(id_text("campaign_id"), F.inline(_models_with_clicks()))


@cache
def _models_with_clicks() -> Column:
    """Return an array of measure structs, one per model with an eligible click for the campaign."""

    def struct_if_has_users(prefix: str, measures: list[Column]) -> Column:
        return F.when(F.col(f"{prefix}_users") > 0, F.struct(*measures))

    single_touch = [
        struct_if_has_users(
            model,
            _single_touch_measures(
                model, F.col(f"{model}_users"), F.col(f"{model}_spend")
            ),
        )
        for model in SINGLE_TOUCH_MODELS
    ]
    shared_credit = [
        struct_if_has_users(
            "shared",
            _shared_credit_measures(model, F.col(model), F.col("shared_spend")),
        )
        for model in SHARED_CREDIT_MODELS
    ]
    return F.array_compact(F.array(*single_touch, *shared_credit))


def one_model(comparison: DataFrame, model: str) -> DataFrame:
    """Filter the comparison table to one model to avoid recomputing it from the clicks."""
    model_rows = comparison.filter(F.col("attribution_model") == model)
    if model in SINGLE_TOUCH_MODELS:
        return model_rows.withColumn(
            "attributed_conversions", F.col("attributed_conversions").cast("long")
        )
    return model_rows


def renumber_zero_based_journeys(touchpoints: DataFrame) -> DataFrame:
    """Shift zero-based journeys to one-based positions, since they otherwise appear to have no last click."""
    position = F.col("click_position").cast("long")
    zero_based_journeys = (
        touchpoints.filter(in_journey() & (position == 0))
        .select(*JOURNEY_KEY, F.lit(True).alias("is_zero_based"))
        .distinct()
    )
    needs_shift = in_journey() & F.col("is_zero_based") & (position >= 0)
    return (
        join_salted(touchpoints, zero_based_journeys, JOURNEY_KEY, "left")
        .withColumn(
            "click_position", F.when(needs_shift, position + 1).otherwise(position)
        )
        .drop("is_zero_based")
    )


def touchpoint_credits(touchpoints: DataFrame) -> DataFrame:
    """Return each converting click with its unrounded credit under all five models."""
    clicks = touchpoints.filter(credit.is_converting_event())
    user_weights = (
        clicks.groupBy("user_id", credit.decay_era().alias("decay_era"))
        .agg(F.sum(credit.decay_weight()).alias("decay_weight"))
        .transform(_with_group_weight, "user_id")
        .filter(F.col("decay_era") == F.col("last_era"))
    )
    click_weight = credit.rescale_to_era(
        credit.decay_weight(), F.col("last_era") - credit.decay_era()
    )
    return join_salted(clicks, user_weights, ["user_id"], "left").select(
        *map(id_text, ("user_id", "campaign_id", "conversion_id")),
        "click_timestamp_rel",
        "click_cost",
        credit.is_first_click().eqNullSafe(True).alias("is_first_click"),
        credit.is_last_click().eqNullSafe(True).alias("is_last_click"),
        credit.linear_credit().alias("linear_credit"),
        credit.position_credit().alias("position_credit"),
        ratio(click_weight, "group_weight").alias("time_decay_credit"),
    )


def attribution_model_shift(comparison: DataFrame) -> DataFrame:
    """Pivot each campaign's conversions by model and report its rank spread across the five models."""
    model = F.col("attribution_model")
    conversions = F.col("attributed_conversions")
    pivot_exprs = [
        zero_if_null(sum_if(model == name, conversions)).alias(name) for name in MODELS
    ]
    # Pivot and unpivot so that every campaign has a row, and therefore a rank, under every model.
    ranked = (
        comparison.groupBy("campaign_id")
        .agg(*pivot_exprs)
        .unpivot(
            "campaign_id", list(MODELS), "attribution_model", "attributed_conversions"
        )
        .withColumn(
            "rank", F.rank().over(Window.partitionBy(model).orderBy(conversions.desc()))
        )
    )
    return ranked.groupBy("campaign_id").agg(
        *pivot_exprs,
        F.min("rank").alias("best_rank"),
        F.max("rank").alias("worst_rank"),
        (F.max("rank") - F.min("rank")).alias("rank_spread"),
        F.min_by(model, F.struct(-conversions, model)).alias("best_model"),
    )
