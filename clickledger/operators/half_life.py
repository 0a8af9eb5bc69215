"""Estimate the half-life of the ad platform's conversion attribution."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.kernels import likeliest_half_life
from clickledger.functions.keys import id_text
from clickledger.functions.numbers import HOUR, zero_if_null, ratio, sum_if
from clickledger.operators.facts import JOURNEY_KEY, in_journey
from clickledger.operators.journeys import last_click_campaign
from clickledger.operators.skew import join_lookup
from clickledger.sources.workspace import broadcast_if_small, checkpoint

# Log-scale delay bins are about 0.1% wide. Binning changes the fit by less than one part in a billion.
_BINS_PER_E_FOLD = 1_024


def fit_attribution_half_life(touchpoints: DataFrame) -> DataFrame:
    """Estimate, per last-click campaign, the delay in hours that halves the probability of platform attribution.

    A maximum-likelihood fit would normally scan the journeys once per iteration. Instead, they are
    aggregated once into a delay histogram with a few thousand bins per campaign, and the fit runs on that.
    One Newton step over the unbinned journeys then corrects the binning error.
    """
    is_claimed = F.col("is_claimed")
    delay_hours = F.col("hours")
    unclaimed_hours = F.when(~is_claimed, delay_hours)
    journeys = checkpoint(
        touchpoints.where(in_journey())
        .groupBy(*JOURNEY_KEY)
        .agg(
            last_click_campaign().alias("campaign_id"),
            (
                (F.max("conversion_timestamp_rel") - F.max("click_timestamp_rel"))
                / HOUR
            ).alias("hours"),
            F.bool_or(F.col("platform_attribution") == 1).alias("is_claimed"),
        )
        .where(delay_hours > 0)
        .select(id_text("campaign_id"), delay_hours, is_claimed)
    )
    binned_fits = broadcast_if_small(
        journeys.groupBy(
            "campaign_id", F.floor(F.log(delay_hours) * _BINS_PER_E_FOLD).alias("bin")
        )
        .agg(
            F.count_if(is_claimed).alias("claimed"),
            sum_if(is_claimed, delay_hours).alias("claimed_hours"),
            F.count(unclaimed_hours).alias("unclaimed"),
            F.avg(unclaimed_hours).alias("mean_hours"),
            F.stddev_pop(unclaimed_hours).alias("std_hours"),
        )
        .groupBy("campaign_id")
        .applyInPandas(
            likeliest_half_life,
            "campaign_id string, journeys long, claimed_journeys long, half_life_hours double",
        )
    )
    # Gradient and curvature of the log-likelihood with respect to the decay rate, in units of the current rate.
    decay = math.log(2) * delay_hours / F.col("half_life_hours")
    gradient = F.sum(F.when(is_claimed, -decay).otherwise(decay / F.expm1(decay)))
    curvature = sum_if(~is_claimed, (decay / 2 / F.sinh(decay / 2)) ** 2)
    return (
        join_lookup(journeys, binned_fits, ["campaign_id"])
        .groupBy("campaign_id", "journeys", "claimed_journeys")
        .agg(
            (
                F.max("half_life_hours")
                / (1 + zero_if_null(ratio(gradient, curvature)))
            ).alias("half_life_hours")
        )
    )
