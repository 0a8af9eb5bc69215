"""Tests comparing sketch-based estimates with exact results."""

from __future__ import annotations

import bisect

import pytest
from pyspark.sql import functions as F

from clickledger.functions.numbers import DAY
from clickledger.operators import sketches
from clickledger.plans import campaigns, profiling, sql
from tests.tables import query, collect_sorted_tuples

parametrize_datasets = pytest.mark.parametrize(
    "tables", ["large_sample_dir", "awkward_dir", "empty_dir"]
)


def is_near(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


@parametrize_datasets
def test_approx_reach_is_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    statement = f"""
        WITH seen AS (SELECT *, CAST(floor(t / 86400) AS BIGINT) AS day FROM ({sql.build_query("clicks")}))
        SELECT today.campaign_id, today.day, count(*) FILTER (seen.day = today.day) AS clicks,
               count(DISTINCT uid) FILTER (seen.day = today.day) AS daily,
               count(DISTINCT uid) FILTER (seen.day > today.day - 7) AS weekly, count(DISTINCT uid) AS total
        FROM (SELECT DISTINCT campaign_id, day FROM seen) AS today
        JOIN seen ON seen.campaign_id IS NOT DISTINCT FROM today.campaign_id AND seen.day <= today.day
        GROUP BY ALL"""
    exact_rows = [tuple(row.values()) for row in query(data_dir, statement)]
    exact = {row[:3]: row[3:] for row in exact_rows}
    estimates = {
        row[:3]: row[3:]
        for row in collect_sorted_tuples(
            campaigns.approx_campaign_reach(spark, data_dir)
        )
    }
    assert estimates.keys() == exact.keys()
    assert all(all(map(is_near, estimates[key], exact[key])) for key in exact)


def test_high_cardinality_estimates_ignore_duplicates_and_row_order(spark):
    def collect_estimates(df):
        reach_df = sketches.approx_campaign_reach(
            sketches.daily_reach_summaries(df)
        ).drop("click_count")
        return collect_sorted_tuples(reach_df), collect_sorted_tuples(
            sketches.approx_profile_columns(df), "column_name", "approx_unique"
        )

    clicks_df = spark.range(200_000, numPartitions=1).select(
        F.xxhash64("id").alias("user_id"),
        F.lit(1).alias("campaign_id"),
        (F.col("id") % 2 * DAY).alias("click_timestamp_rel"),
    )
    reach, profile = collect_estimates(clicks_df)
    assert collect_estimates(clicks_df.union(clicks_df).repartition(13)) == (
        reach,
        profile,
    )
    assert is_near(reach[0][2], 100_000) and is_near(reach[1][4], 200_000)
    assert is_near(dict(profile)["user_id"], 200_000)


@parametrize_datasets
def test_approx_column_profiles_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    profiles = collect_sorted_tuples(profiling.approx_profile_columns(spark, data_dir))
    statement = " UNION ALL ".join(
        f"SELECT '{table}.{column}' AS name, count(*) AS total, count(\"{column}\") AS filled,"
        f' count(DISTINCT "{column}") AS different FROM {table}'
        for table, column, *_ in profiles
    )
    exact = {row["name"]: row for row in query(data_dir, statement)}
    assert len(exact) == len(profiles) == 56
    for table, column, row_count, null_count, estimate in profiles:
        counts = exact[f"{table}.{column}"]
        assert (row_count, null_count) == (
            counts["total"],
            counts["total"] - counts["filled"],
        )
        assert is_near(estimate, counts["different"]) and (estimate == 0) == (
            counts["filled"] == 0
        )


@parametrize_datasets
def test_approx_cost_quantiles_are_observed_values_within_rank_tolerance(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    statement = f"SELECT campaign_id, list_sort(list(cost)) AS costs FROM ({sql.build_query('clicks')}) GROUP BY ALL"
    costs_by_campaign = {
        row["campaign_id"]: row["costs"] for row in query(data_dir, statement)
    }
    estimates = campaigns.approx_cost_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(costs_by_campaign)
    for row in estimates:
        costs = costs_by_campaign[row["campaign_id"]]
        assert (row["click_count"], row["min_cost"], row["max_cost"]) == (
            len(costs),
            costs[0],
            costs[-1],
        )
        assert list(row[2:]) == sorted(row[2:])
        for name, quantile in sketches.COST_QUANTILES.items():
            min_rank = bisect.bisect_left(costs, row[name]) + 1
            max_rank = bisect.bisect_right(costs, row[name])
            tolerance = 0.001 * len(costs) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(costs)
                <= max_rank + tolerance
            )


@parametrize_datasets
def test_approx_heavy_keys_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    statement = """
        SELECT name, value, count(*) AS uses, sum(count(*)) OVER (PARTITION BY name) AS total
        FROM (UNPIVOT (SELECT uid, campaign, cat7 FROM ad_events) ON COLUMNS(*)) GROUP BY name, value"""
    exact = {
        (row["name"], row["value"]): (row["uses"], row["total"])
        for row in query(data_dir, statement)
    }
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(profiling.approx_heavy_keys(spark, data_dir))
    }
    assert estimates.keys() >= {
        key for key, (frequency, total) in exact.items() if frequency >= 0.001 * total
    }
    for key, (estimate, reported_total) in estimates.items():
        frequency, total = exact[key]
        assert (
            reported_total == total
            and frequency >= 0.0005 * total
            and abs(estimate - frequency) <= 0.0005 * total
        )


def test_early_heavy_key_is_not_evicted_by_many_distinct_keys(spark):
    id_col = F.col("id")
    df = spark.range(1_000_000, numPartitions=2).select(
        F.when(id_col < 1_000, -1)
        .when(id_col >= 999_501, -2)
        .otherwise(id_col)
        .alias("uid")
    )
    ((_, key, estimate, total),) = sketches.approx_heavy_keys(df, ["uid"]).collect()
    assert (key, total) == (-1, 1_000_000) and abs(estimate - 1_000) <= 250
