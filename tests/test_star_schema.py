"""Tests for the staging, dimension and fact tables, using the example datasets."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import NumberFormatException
from pyspark.sql import functions as F

from clickledger.operators import dimensions, facts, staging
from clickledger.plans import star_schema
from clickledger.sources.tables import write_table
from tests.tables import make_raw_table, collect_sorted_tuples


def test_staging_keeps_impressions_and_click_fact_excludes_them(example):
    assert (example.events().count(), example.clicks().count()) == (10, 9)
    first_click = example.clicks().filter("click_timestamp_rel = 100").first()
    assert first_click["touchpoint_id"] == "d4fefbb4c778f30e91cdf574c36bc303"


def test_staging_casts_strings_and_raises_on_malformed_values(example):
    raw_df = example.raw("ad_events")
    string_df = raw_df.select(*[F.col(name).cast("string") for name in raw_df.columns])
    assert collect_sorted_tuples(
        staging.stage_ad_events(string_df)
    ) == collect_sorted_tuples(example.events(text_ids=True))
    with pytest.raises(NumberFormatException):
        staging.stage_ad_events(
            string_df.withColumn("click", F.concat("click", F.lit("x")))
        ).collect()


def test_catalog_sizes_round_half_to_even(spark):
    sizes = [2.5, 3.5, 3e9, float("nan"), None]
    deals = [
        {"mql_id": str(i), "declared_product_catalog_size": size}
        for i, size in enumerate(sizes)
    ]
    staged_df = staging.stage_closed_leads(make_raw_table(spark, "closed_leads", deals))
    assert [
        size
        for _, size in collect_sorted_tuples(
            staged_df, "mql_id", "declared_catalog_size"
        )
    ] == [2, 4, None, None, None]


def test_dim_date_range_and_attributes(spark):
    days = {
        row["date_id"]: tuple(row)[2:] for row in dimensions.dim_date(spark).collect()
    }
    assert len(days) == 1_461
    new_year = days[date(2016, 1, 1)]
    may_day = days[date(2016, 5, 1)]
    assert new_year == (
        2016,
        1,
        1,
        "January  ",
        "Jan",
        53,
        5,
        "Friday   ",
        1,
        1,
        False,
        "2016-01",
        "2016-Q1",
    )
    assert may_day == (
        2016,
        2,
        5,
        "May      ",
        "May",
        17,
        7,
        "Sunday   ",
        1,
        122,
        True,
        "2016-05",
        "2016-Q2",
    )
    assert days[date(2019, 12, 31)][5:10] == (1, 2, "Tuesday  ", 31, 365)
    assert dimensions.dim_date(spark, "2024-02-28", "2024-03-01").count() == 3


def test_channel_taxonomy(spark):
    origins = [
        "direct_traffic",
        "Social_Media ",
        "social",
        "e-mail_blast",
        "email",
        "EMAIL",
        None,
    ]
    leads_df = make_raw_table(
        spark,
        "qualified_leads",
        [{"mql_id": "m", "origin": origin} for origin in origins],
    )
    assert collect_sorted_tuples(
        dimensions.dim_channel(staging.stage_qualified_leads(leads_df)),
        "channel_label",
        "channel_type",
    ) == [
        ("Direct", "Owned / Earned"),
        ("E-Mail Blast", "Other"),
        ("Email", "CRM"),
        ("Social", "Other"),
        ("Social Media", "Social"),
    ]


def test_conversion_fact(example):
    assert collect_sorted_tuples(
        facts.fact_conversions(example.clicks()).drop(
            "conversion_key", "cost_per_order"
        )
    ) == [
        ("1", "501", 4, 100, 400, 1000, 300, 5),
        ("1", "502", 1, 2000, 2000, 2500, 0, 3),
        ("2", "503", 2, 150, 450, 900, 300, Decimal("1.01")),
    ]


def test_payment_and_item_joins_do_not_fan_out(example):
    orders_df = facts.fact_orders(example.orders(), example.payments(), example.items())
    assert collect_sorted_tuples(orders_df, "order_id", *orders_df.columns[-5:]) == [
        ("o1", 110, 2, 100, 10, True),
        ("o2", 55, 1, 55, 0, True),
        ("o3", 0, 0, 0, 0, False),
        ("o4", 20, 0, 0, 0, True),
    ]


def test_lead_fact(example):
    leads_by_id = {row["mql_id"]: row for row in example.leads().collect()}
    assert [leads_by_id[f"m{i}"]["days_to_close"] for i in range(1, 7)] == [
        10,
        15,
        None,
        -2,
        None,
        30,
    ]
    assert (
        leads_by_id["m2"]["declared_monthly_revenue_brl"],
        leads_by_id["m3"]["declared_monthly_revenue_brl"],
    ) == (0, None)
    assert "m9" not in leads_by_id


def test_rerun_overwrites_existing_table(spark, example, awkward_dir, tmp_path):
    star_schema.fact_orders(spark, awkward_dir, str(tmp_path))
    star_schema.fact_orders(spark, example.data_dir, str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/facts/fact_orders").count() == 4


def test_write_table_does_not_overwrite_non_table_path(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="notes.txt"):
            write_table(spark.range(3), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"
    assert write_table(spark.range(3), f"{tmp_path}/table") == 3
