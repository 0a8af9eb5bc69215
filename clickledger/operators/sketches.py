"""Approximate aggregations using mergeable, bounded-size sketches to avoid a full table shuffle."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from clickledger.functions.keys import numeric_id, id_text
from clickledger.functions.numbers import DAY, floor_div, zero_if_null
from clickledger.functions.text import text_array
from clickledger.operators.frames import position_range, union_by_name
from clickledger.operators.skew import join_lookup
from clickledger.sources.workspace import broadcast_if_small

# 2**14 HyperLogLog registers: at most 8 KiB per sketch, and a standard error of 0.8%.
HLL_LOG_REGISTERS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4_000
COST_QUANTILES = {"p25_cost": 0.25, "p50_cost": 0.5, "p75_cost": 0.75, "p99_cost": 0.99}
HEAVY_SHARE = 0.001
REACH_DAYS = 7

_MERGE_GROUPS = 512


def _estimate_distinct_count(sketch: Column) -> Column:
    """Return a distinct count estimate that depends only on the set of values in an HLL sketch.

    A sketch that has never been merged uses an order-dependent estimator. Merging the sketch with itself
    disables that estimator, so duplicate or reordered rows do not affect the result.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def _group_for_partial_merge(df: DataFrame, *keys: str) -> GroupedData:
    """Group partitions for a first-stage merge, so that no single task has to read every partition's sketches."""
    return df.withColumn(
        "_merge_group", F.spark_partition_id() % _MERGE_GROUPS
    ).groupBy("_merge_group", *keys)


def daily_reach_summaries(touchpoints: DataFrame) -> DataFrame:
    """Return one row per campaign and day, with its click count and a mergeable HLL sketch of its users."""
    return (
        touchpoints.groupBy(
            "campaign_id", floor_div("click_timestamp_rel", DAY).alias("day_index")
        )
        .agg(
            F.count("*").alias("click_count"),
            F.hll_sketch_agg(numeric_id("user_id"), HLL_LOG_REGISTERS).alias("users"),
        )
        .withColumn("campaign_id", id_text("campaign_id"))
    )


def approx_campaign_reach(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling seven-day and cumulative distinct users from :func:`daily_reach_summaries` alone."""
    campaign_window = Window.partitionBy("campaign_id").orderBy("day_index")
    merged_sketches = daily_sketches.withColumns(
        {
            "week_users": F.hll_union_agg("users").over(
                campaign_window.rangeBetween(1 - REACH_DAYS, 0)
            ),
            "all_users": F.hll_union_agg("users").over(campaign_window),
        }
    )
    return merged_sketches.select(
        "campaign_id",
        "day_index",
        "click_count",
        _estimate_distinct_count(F.col("users")).alias("reach_1d"),
        _estimate_distinct_count(F.col("week_users")).alias("reach_7d"),
        _estimate_distinct_count(F.col("all_users")).alias("reach_to_date"),
    )


def approx_profile_columns(table: DataFrame) -> DataFrame:
    """Return one row per column with exact row and null counts and an approximate distinct count."""
    names = table.columns
    # Hash before aggregating; inside the aggregation the hashes would be evaluated without codegen.
    columns_to_hash = [
        name for name, data_type in table.dtypes if data_type not in ("int", "bigint")
    ]
    hashed = table.withColumns(
        {name: F.when(F.isnotnull(name), F.xxhash64(name)) for name in columns_to_hash}
    )
    column_stats = F.arrays_zip(
        F.array(*map(F.count, names)).alias("values"),
        F.array(*[F.hll_sketch_agg(name, HLL_LOG_REGISTERS) for name in names]).alias(
            "summary"
        ),
    )
    partial_stats = (
        _group_for_partial_merge(hashed)
        .agg(F.count("*").alias("rows"), column_stats.alias("columns"))
        .select("rows", F.posexplode("columns"))
    )
    return (
        union_by_name([partial_stats, position_range(table.sparkSession, len(names))])
        .groupBy(text_array(names)[F.col("pos")].alias("column_name"))
        .agg(
            zero_if_null(F.sum("rows")).alias("row_count"),
            zero_if_null(F.sum(F.col("rows") - F.col("col.values"))).alias(
                "null_count"
            ),
            _estimate_distinct_count(F.hll_union_agg("col.summary")).alias(
                "approx_unique"
            ),
        )
    )


def approx_cost_quantiles(touchpoints: DataFrame) -> DataFrame:
    """Estimate the quartiles and 99th percentile of click cost by campaign. Each result is an observed cost.

    Spark's quantile sketch uses doubles, which cannot represent 18 decimal places. A second scan therefore
    looks up the exact decimal cost for each estimate.
    """
    cost = F.col("click_cost")
    estimates = touchpoints.groupBy("campaign_id").agg(
        F.percentile_approx(
            cost.cast("double"), list(COST_QUANTILES.values()), QUANTILE_ACCURACY
        ).alias("estimates")
    )
    return (
        join_lookup(touchpoints, broadcast_if_small(estimates), ["campaign_id"])
        .groupBy("campaign_id")
        .agg(
            F.count("*").alias("click_count"),
            F.min(cost).alias("min_cost"),
            *[
                F.min(
                    F.when(cost.cast("double") == F.col("estimates")[index], cost)
                ).alias(name)
                for index, name in enumerate(COST_QUANTILES)
            ],
            F.max(cost).alias("max_cost"),
        )
        .withColumn("campaign_id", id_text("campaign_id"))
    )


def approx_heavy_keys(
    table: DataFrame, columns: Sequence[str], min_share: float = HEAVY_SHARE
) -> DataFrame:
    """Return the heavy hitters: values in at least ``min_share`` of a column's non-null rows, and none below half that.

    A frequent-items sketch with ``m`` counters overestimates by at most ``3.5 / m`` of the rows, regardless
    of input order. The sketch is sized to keep that error below a quarter of ``min_share``.
    """
    n_counters = math.ceil(14 / min_share)
    max_heavy_hitters = math.ceil(2 / min_share)
    values = table.select(F.posexplode(F.array(*columns))).filter(
        F.col("col").isNotNull()
    )
    merged_sketches = (
        _group_for_partial_merge(values, "pos")
        .agg(
            F.count("*").alias("rows"),
            F.call_function(
                "approx_top_k_accumulate", F.col("col"), F.lit(n_counters)
            ).alias("summary"),
        )
        .groupBy("pos")
        .agg(
            F.sum("rows").alias("non_null_rows"),
            F.call_function(
                "approx_top_k_combine", F.col("summary"), F.lit(n_counters)
            ).alias("summary"),
        )
    )
    frequent_items = F.inline(
        F.call_function(
            "approx_top_k_estimate", F.col("summary"), F.lit(max_heavy_hitters)
        )
    )
    return (
        merged_sketches.select("pos", "non_null_rows", frequent_items)
        .filter(F.col("count") >= F.col("non_null_rows") * (min_share * 0.99))
        .select(
            text_array(columns)[F.col("pos")].alias("column_name"),
            F.col("item").alias("key_value"),
            F.col("count").alias("approx_rows"),
            "non_null_rows",
        )
    )
