"""Scalability tests for skew handling, bounded window partitions, scan pruning and broadcast size limits."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clickledger.functions.numbers import floor_div
from clickledger.operators import (
    attribution,
    campaigns,
    channels,
    facts,
    salting,
    skew,
    staging,
)
from clickledger.plans.catalog import discover_jobs
from clickledger.plans.inputs import Inputs
from clickledger.sources import workspace
from tests.tables import make_raw_table, temporary_settings, collect_sorted_tuples

# Lower the thresholds so Spark plans a small table as if it were too large to broadcast.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and some have a null key."""
    id_col = F.col("id")
    key = F.when(id_col % 3 == 0, 0).when(id_col % 50 != 1, id_col % 5_000)
    ids_df = spark.range(-10_000, 50_000, numPartitions=8)
    return ids_df.select(key.alias("key"), id_col, F.xxhash64(id_col).alias("value"))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_hot_key_is_split_when_joined_to_its_own_aggregate(spark, skewed, plan_of, how):
    with temporary_settings(spark, LARGE_SCALE_SETTINGS):
        joined_df = skew.join_lookup(
            skewed, skewed.groupBy("key").count(), ["key"], how
        )
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in plan_of(joined_df)


@pytest.fixture
def salt_small_tables(monkeypatch):
    monkeypatch.setattr(salting, "MIN_SEARCHED_BYTES", 0)
    monkeypatch.setattr(salting, "MIN_HOT_ROWS", 3)
    monkeypatch.setattr(salting, "SALTS", 16)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(skewed, salt_small_tables, monkeypatch, how):
    monkeypatch.setattr(salting, "MIN_HOT_ROWS", 300)
    lookup_df = skewed.groupBy("key").count().filter("key IS NULL OR key % 2 = 0")
    assert len(salting.find_hot_key_hashes(skewed, ["key"])) == 2
    salted_df, unsalted_df = (
        join(skewed, lookup_df, ["key"], how)
        for join in (salting.join_salted, skew.join_lookup)
    )
    assert collect_sorted_tuples(salted_df) == collect_sorted_tuples(unsalted_df)


def test_salting_distributes_duplicate_rows_without_aqe(
    spark, skewed, salt_small_tables
):
    keys_df = skewed.select("key")
    with temporary_settings(
        spark, {**LARGE_SCALE_SETTINGS, "spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = salting.join_salted(
            keys_df, keys_df.groupBy("key").count(), ["key"]
        )
        max_partition_rows = (
            joined_df.groupBy(F.spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
    assert max_partition_rows < 60_000 / 8


def test_detects_hot_key_by_row_count_regardless_of_share(spark, monkeypatch):
    monkeypatch.setattr(salting, "MIN_HOT_ROWS", 1_000)
    df = spark.range(1_000_000).selectExpr("if(id % 500 = 0, -1, id) AS key")
    assert salting.find_hot_key_hashes(df, ["key"]) == [
        df.select(F.xxhash64("key")).first()[0]
    ]


def test_fact_leads_distributes_duplicate_deals_across_partitions(
    spark, salt_small_tables
):
    leads_df = staging.stage_qualified_leads(
        make_raw_table(spark, "qualified_leads", "mql_id\nm1\nm2")
    )
    deals_df = staging.stage_closed_leads(
        make_raw_table(spark, "closed_leads", [{"mql_id": "m1"}] * 8_000).repartition(8)
    )
    with temporary_settings(
        spark, {**LARGE_SCALE_SETTINGS, "spark.sql.adaptive.enabled": "false"}
    ):
        partition_counts = collect_sorted_tuples(
            facts.fact_leads(leads_df, deals_df)
            .groupBy(F.spark_partition_id())
            .count(),
            "count",
        )
    assert (
        sum(count for (count,) in partition_counts) == 8_001
        and max(partition_counts)[0] < 8_000 / 2
    )


def test_filters_are_pushed_down_to_parquet_scan(
    spark, sample_dir, plan_of, monkeypatch
):
    def get_pushed_filters(job_name):
        return re.search(
            r"PushedFilters: (.*)",
            plan_of(discover_jobs()[job_name](spark, sample_dir)),
        )[1]

    monkeypatch.setattr("clickledger.plans.attribution.store", lambda df, *_: df)
    assert "IsNull(uid)" in get_pushed_filters("check_not_null")
    assert all(
        predicate in get_pushed_filters("attribution_linear")
        for predicate in ("EqualTo(conversion,1)", "GreaterThan(click_nb,0)")
    )


def test_blockwise_scans_match_window_over_whole_group(skewed):
    df = skewed.filter("id BETWEEN -3000 AND 9000")
    block = floor_div("id", 100)
    key_window = Window.partitionBy("key")
    ordered_window = key_window.orderBy("id")
    assert collect_sorted_tuples(
        skew.with_previous_value(df, ["key"], ["id"], block, "value")
    ) == collect_sorted_tuples(df.select("*", F.lag("value").over(ordered_window)))
    assert collect_sorted_tuples(
        skew.with_running_count(df, ["key"], ["id"], block)
    ) == collect_sorted_tuples(
        df.select(
            "*", F.row_number().over(ordered_window) - 1, F.count("*").over(key_window)
        )
    )


def test_with_previous_value_runs_in_one_pass_without_partition_skew(
    spark, skewed, plan_of
):
    with temporary_settings(
        spark, {**LARGE_SCALE_SETTINGS, "spark.sql.adaptive.enabled": "false"}
    ):
        lagged_df = skew.with_previous_value(
            skewed, ["key"], ["id"], floor_div("id", 300), "value"
        )
        assert "Union" not in plan_of(lagged_df)
        partition_counts_df = lagged_df.groupBy(F.spark_partition_id()).agg(
            F.count("previous").alias("rows")
        )
        assert max(collect_sorted_tuples(partition_counts_df, "rows"))[0] < 60_000 / 16


def test_with_previous_value_treats_null_block_as_regular_block(skewed):
    df = skewed.filter("id BETWEEN -300 AND 900")
    block = F.when(F.col("id") >= 0, floor_div("id", 100))
    assert collect_sorted_tuples(
        skew.with_previous_value(df, ["key"], ["id"], block, "value")
    ) == collect_sorted_tuples(
        df.select("*", F.lag("value").over(Window.partitionBy("key").orderBy("id")))
    )


@pytest.mark.parametrize(
    "name",
    ["assign_clicks_to_conversions", "conversion_lag_profile", "seller_activation"],
)
def test_rows_are_materialized_before_ranking(spark, sample_dir, monkeypatch, name):
    input_files_per_call = []

    def spy_running_count(df, *args, **kwargs):
        input_files_per_call.append(df.inputFiles())
        return skew.with_running_count(df, *args, **kwargs)

    for module in ("journeys", "quantiles"):
        monkeypatch.setattr(
            f"clickledger.operators.{module}.with_running_count", spy_running_count
        )
    discover_jobs()[name](spark, sample_dir)
    assert input_files_per_call == [[]]


def test_aggregate_is_broadcast_only_below_size_limit(spark, skewed, plan_of):
    counts_df = skewed.groupBy("key").count()
    with temporary_settings(spark, LARGE_SCALE_SETTINGS):
        assert "BroadcastHashJoin" in plan_of(
            skewed.join(workspace.broadcast_if_small(counts_df), "key")
        )
        assert "Broadcast" not in plan_of(
            skewed.join(workspace.broadcast_if_small(counts_df, max_bytes=1_000), "key")
        )


@pytest.mark.parametrize(
    "operator",
    [
        attribution.attribution_comparison,
        campaigns.campaign_cpa,
        facts.fact_conversions,
    ],
)
def test_click_reports_use_single_pruned_scan_and_no_python_udfs(
    spark, sample_dir, plan_of, operator
):
    plan = plan_of(operator(Inputs(spark, sample_dir).clicks()))
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan)
    assert "cat1" not in read_schema and "EqualTo(click,1)" in plan
    assert not re.search("Join|Python|Arrow|SinglePartition", plan)


def test_deal_reports_skip_open_leads(spark, sample_dir, plan_of):
    leads_df = Inputs(spark, sample_dir).leads()
    assert "LeftAnti" in plan_of(channels.channel_funnel(leads_df))
    assert "LeftAnti" not in plan_of(channels.deal_segment_rollup(leads_df))


def test_scratch_space_uses_shared_folder_with_no_local_fallback_on_cluster(spark):
    assert workspace.create_scratch_folder(spark, "test").startswith(
        workspace.get_shared_folder(spark)
    )

    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        workspace.get_shared_folder(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(make_cluster_session({}))
