"""Conversion path analysis: the campaign sequences that lead to conversions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.keys import numeric_id
from clickledger.functions.numbers import HOUR, floor_div
from clickledger.operators.facts import JOURNEY_KEY, in_journey
from clickledger.operators.frames import top_ranked
from clickledger.operators.skew import (
    join_lookup,
    with_previous_value,
    with_running_count,
)
from clickledger.sources.workspace import checkpoint

STEP_SEPARATOR = ">"
LONG_PATH_STEPS = 100_000


def top_conversion_paths(
    touchpoints: DataFrame, k: int = 100, long_path_steps: int = LONG_PATH_STEPS
) -> DataFrame:
    """Return the ``k`` most frequent paths of two or more steps; consecutive clicks on one campaign are one step.

    Materialising a path collects all its steps into one value. A path longer than ``long_path_steps`` is
    materialised only if it could rank in the top ``k``, based on its prefix and the number of journeys with the
    same prefix and length. The threshold therefore changes the query plan but never the result.
    """
    clicks = checkpoint(_flag_campaign_changes(touchpoints))
    path_lengths = clicks.groupBy(*JOURNEY_KEY).agg(
        F.count_if("starts_step").alias("step_count")
    )
    long_journeys = path_lengths.filter(F.col("step_count") > long_path_steps)
    if long_journeys.isEmpty():
        return _get_top_paths(_count_paths(clicks), k)

    top_short_paths = checkpoint(
        _get_top_paths(
            _count_paths(join_lookup(clicks, long_journeys, JOURNEY_KEY, "anti")), k
        )
    )
    candidate_journeys = long_journeys
    if kth_path := top_short_paths.filter(F.col("path_rank") == k).first():
        prefixes = checkpoint(
            _get_journey_prefixes(
                join_lookup(clicks, long_journeys, JOURNEY_KEY), kth_path.step_count + 1
            )
        )
        min_journeys = kth_path.journeys + (
            F.col("opening") > kth_path.campaign_path
        ).cast("int")
        candidate_prefixes = (
            prefixes.groupBy("opening", "step_count")
            .count()
            .filter(F.col("count") >= min_journeys)
        )
        candidate_journeys = join_lookup(
            prefixes, candidate_prefixes, ["opening", "step_count"], "semi"
        )
    long_paths = _count_paths(
        join_lookup(clicks, candidate_journeys, JOURNEY_KEY, "semi")
    )
    return _get_top_paths(top_short_paths.drop("path_rank").unionByName(long_paths), k)


def _flag_campaign_changes(touchpoints: DataFrame) -> DataFrame:
    """Deduplicate each journey's clicks and flag those whose campaign differs from the previous click's."""
    clicks = (
        touchpoints.filter(in_journey() & F.col("campaign_id").isNotNull())
        .groupBy(
            *JOURNEY_KEY,
            F.col("click_timestamp_rel").alias("time"),
            numeric_id("campaign_id").alias("campaign"),
        )
        .agg(F.sum("click_cost").alias("spend"))
    )
    return (
        with_previous_value(
            clicks,
            JOURNEY_KEY,
            ["time", "campaign"],
            floor_div("time", HOUR),
            "campaign",
        )
        .withColumn("starts_step", ~F.col("campaign").eqNullSafe(F.col("previous")))
        .drop("previous")
    )


def _collect_path_steps() -> Column:
    """Return an aggregate that collects a journey's flagged clicks into an ordered array of campaign id strings."""
    steps = F.sort_array(
        F.collect_list(F.when(F.col("starts_step"), F.struct("time", "campaign")))
    )
    return steps["campaign"].cast("array<string>")


def _get_journey_prefixes(clicks: DataFrame, prefix_length: int) -> DataFrame:
    """Return each journey's ``step_count`` and first ``prefix_length`` steps, without collecting the full path."""
    steps = clicks.filter("starts_step")
    numbered_steps = with_running_count(
        steps, JOURNEY_KEY, ["time", "campaign"], floor_div("time", HOUR)
    )
    prefix_steps = numbered_steps.filter(F.col("rows_before") < prefix_length).groupBy(
        *JOURNEY_KEY, "step_count"
    )
    return prefix_steps.agg(
        F.array_join(_collect_path_steps(), STEP_SEPARATOR).alias("opening")
    )


def _count_paths(clicks: DataFrame) -> DataFrame:
    return (
        clicks.groupBy(*JOURNEY_KEY)
        .agg(_collect_path_steps().alias("steps"), F.sum("spend").alias("spend"))
        .filter(F.size("steps") >= 2)
        .groupBy(
            F.array_join("steps", STEP_SEPARATOR).alias("campaign_path"),
            F.size("steps").alias("step_count"),
        )
        .agg(F.count("*").alias("journeys"), F.sum("spend").alias("total_spend"))
    )


def _get_top_paths(paths: DataFrame, k: int) -> DataFrame:
    ranked = top_ranked(
        paths, [F.desc("journeys"), F.asc("campaign_path")], k, "path_rank"
    )
    return ranked.select(
        "campaign_path", "path_rank", "step_count", "journeys", "total_spend"
    )
