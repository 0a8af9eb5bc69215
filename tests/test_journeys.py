"""Tests for journeys, paths and identity stitching, using brute-force comparisons and edge cases."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickledger.functions.numbers import WEEK
from clickledger.operators import identity, journeys, paths
from clickledger.plans import sql
from clickledger.plans.attribution import attribution_by_person
from clickledger.plans.inputs import Inputs
from clickledger.sources.tables import create_inline_table
from tests import awkward_data
from tests.tables import (
    assert_matches_definition,
    assert_same_rows,
    make_click_fact,
    query,
    make_raw_table,
    temporary_settings,
    collect_sorted_tuples,
    write_raw_tables,
)


def make_journey_rows(*campaign_lists):
    return [
        {
            "uid": uid,
            "timestamp": 1_000 * step,
            "campaign": campaign,
            "click": 1,
            "conversion": 1,
            "conversion_id": uid,
        }
        for uid, campaigns in enumerate(campaign_lists)
        for step, campaign in enumerate(campaigns)
    ]


def test_shapley_equals_mean_marginal_contribution_over_all_permutations(spark):
    campaign_paths = [[1], [1, 2, 1], [2, 3, 4], [4, 4], [1, 2, 3, 4], [3, 2]]
    permutations = list(itertools.permutations([1, 2, 3, 4]))
    expected = Counter()
    for permutation in permutations:
        coalition_values = [
            sum(set(journey) <= set(permutation[:size]) for journey in campaign_paths)
            for size in range(5)
        ]
        for campaign, (before, after) in zip(
            permutation, itertools.pairwise(coalition_values)
        ):
            expected[str(campaign)] += (after - before) / len(permutations)
    result_df = journeys.attribution_shapley(
        make_click_fact(spark, make_journey_rows(*campaign_paths))
    )
    assert_same_rows(
        result_df.select("campaign_id", "shapley_conversions").collect(),
        expected.items(),
    )


@pytest.mark.parametrize("shift", [-3 * WEEK, 63 * WEEK, 10**15])
def test_elapsed_time_decay_is_invariant_to_timestamp_shift(spark, awkward_dir, shift):
    clicks_df = Inputs(spark, awkward_dir).clicks()
    shifted_df = clicks_df.withColumn(
        "click_timestamp_rel", F.col("click_timestamp_rel") + shift
    )
    assert_same_rows(
        *(
            journeys.attribution_elapsed_time_decay(df).collect()
            for df in (shifted_df, clicks_df)
        )
    )


def test_assigns_click_to_next_conversion_within_inclusive_week_window(spark):
    events_df = make_raw_table(
        spark,
        "ad_events",
        f"""
        uid,timestamp,campaign,click,conversion,conversion_id,conversion_timestamp
        1,,5,0,1,10,{WEEK}
        1,,5,0,1,9,{WEEK}
        1,,5,0,1,8,{WEEK + 1}
        1,-1,5,1,,,
        1,0,5,1,,,
        1,{WEEK},,1,,,
        1,{WEEK},5,1,,,
        1,{WEEK + 2},5,1,,,
        """,
    )
    assert sorted(
        collect_sorted_tuples(journeys.assign_clicks_to_conversions(events_df)),
        key=lambda row: row[5],
    ) == [
        ("1", 0, "5", "9", WEEK, 1, 3),
        ("1", WEEK, "5", "9", 0, 2, 3),
        ("1", WEEK, None, "9", 0, 3, 3),
    ]


@pytest.mark.parametrize("k", [1, 2, 3, 10])
def test_top_conversion_paths_includes_long_paths_ranked_in_top_k(spark, k):
    campaign_paths = (
        [[1, 2]] * 2
        + [[1, 1, 1, 1, 1, 2]]
        + [[10, 9, 10, 9, 10]] * 2
        + [[3, 4]] * 2
        + [[7, 8] * 4, [5, 5]]
    )
    expected_ranking = [
        (1, "1>2", 3),
        (2, "10>9>10>9>10", 2),
        (3, "3>4", 2),
        (4, "7>8>7>8>7>8>7>8", 1),
    ]
    result_df = paths.top_conversion_paths(
        make_click_fact(spark, make_journey_rows(*campaign_paths)), k, long_path_steps=3
    )
    assert (
        collect_sorted_tuples(result_df, "path_rank", "campaign_path", "journeys")
        == expected_ranking[:k]
    )


def test_connected_components_handles_long_chains_and_hubs_across_partitions(
    spark, capsys
):
    rng = random.Random(3)
    nodes = rng.sample(range(-(10**12), 10**12), 700)
    chain = nodes[:400]
    hub = nodes[400:600]
    pairs = nodes[600:]
    components = [chain, hub, *zip(pairs[::2], pairs[1::2])]
    edges = [
        *itertools.pairwise(chain),
        *((max(hub), node) for node in hub),
        *components[2:],
    ]
    expected = [
        (node, min(members))
        for members in components
        for node in members
        if node != min(members)
    ]

    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result_df = identity.connected_components(
            create_inline_table(spark, edges, "node long, parent long"),
            edges_per_task=50,
        )
    assert collect_sorted_tuples(result_df) == sorted(expected)

    # A size estimate that compounds with each iteration would stall the planner on longer chains.
    result_df.explain("cost")
    assert re.search(r"sizeInBytes=[0-9.]+ KiB", capsys.readouterr().out)


def test_attribution_by_person_matches_attribution_on_stitched_ids(
    spark, awkward_dir, tmp_path
):
    person_by_uid = {
        row["uid"]: row["person_uid"]
        for row in query(awkward_dir, sql.build_query("stitch_user_identities"))
    }
    stitched_events = [
        {**row, "uid": person_by_uid.get(row["uid"], row["uid"])}
        for row in awkward_data.tables()["ad_events"]
    ]
    assert len(set(person_by_uid.values())) < len(person_by_uid)
    result_df = attribution_by_person(spark, awkward_dir)
    assert_matches_definition(
        result_df,
        "attribution_comparison",
        write_raw_tables(tmp_path, ad_events=stitched_events),
    )
