"""Tests for the channel reports on the example dataset."""

from __future__ import annotations

import pytest

from clickledger.operators import acquisition, channels
from clickledger.plans import commerce
from clickledger.sources.tables import create_inline_table
from tests.tables import write_raw_tables


def collect_by_channel(df, *columns):
    return {
        row[0]: tuple(row)[1:]
        for row in df.select("acquisition_channel", *columns).collect()
    }


def test_channel_funnel_metrics(spark, example):
    funnel_df = commerce.channel_funnel(spark, example.data_dir)
    assert funnel_df.first()["acquisition_channel"] == "paid_search"
    assert collect_by_channel(funnel_df, *funnel_df.columns[2:]) == {
        "paid_search": ("Paid Search", "Paid", 3, 2, 1, 66.67, 12.5, 500.0, 1000),
        "social": ("Social", "Other", 1, 1, 0, 100.0, -2.0, 500.0, 500),
        "email": ("Email", "CRM", 1, 0, 1, 0.0, 0.0, 0.0, 0),
        None: (None, None, 1, 1, 0, 100.0, 30.0, 200.0, 200),
    }


def test_channel_value_counts_closed_leads_and_seller_purchases(spark, example):
    value_df = commerce.channel_value(spark, example.data_dir)
    assert list(collect_by_channel(value_df, *value_df.columns[3:]).items()) == [
        ("paid_search", (2, 2, 100.0, 500.0, 1000, 12000, 1, 110)),
        ("social", (1, 1, 100.0, 500.0, 500, 6000, 0, 0)),
        (None, (1, 1, 100.0, 200.0, 200, 2400, 0, 0)),
    ]


def test_channel_value_for_all_leads_matches_funnel_rates(example):
    value_df = channels.channel_value(
        example.leads(), example.order_revenue(), lead_scope="all"
    )
    columns = ("total_leads", "closed_deals", "conversion_rate_pct")
    assert collect_by_channel(value_df, *columns) == collect_by_channel(
        channels.channel_funnel(example.leads()), *columns
    )


def test_channel_value_by_seller_aggregates_sales(example):
    value_df = channels.channel_value_by_seller(example.leads(), example.sales())
    expected = {
        "paid_search": (2, 120),
        "social": (1, 45),
        "email": (0, 0),
        None: (0, 0),
    }
    assert collect_by_channel(value_df, "orders_generated", "gmv_brl") == expected


def collect_acquisition_costs(example, **options):
    tables = example.events(), example.qualified(), example.sellers(), example.sales()
    report_df = acquisition.channel_acquisition_cost(*tables, **options)
    return collect_by_channel(report_df, "ad_spend", "cac", "return_on_spend")


def test_spend_is_allocated_to_paid_channels_by_lead_count(example):
    costs = collect_acquisition_costs(example)
    assert costs["paid_search"] == pytest.approx((10.02, 5.01, 120 / 10.02))
    assert costs["social"] == pytest.approx((3.34, 3.34, 45 / 3.34))
    assert (costs["email"], costs[None]) == ((0.0, None, None), (0.0, 0.0, None))


def test_campaign_spend_is_allocated_to_mapped_channel(spark, example):
    mapping_rows = [(20, "email"), (20, "email"), (30, "display"), (77, "social")]
    mapping_df = create_inline_table(
        spark, mapping_rows, "campaign_id long, acquisition_channel string"
    )
    spend = {
        channel: values[0]
        for channel, values in collect_acquisition_costs(
            example, campaign_channels=mapping_df
        ).items()
    }
    assert spend == pytest.approx(
        {
            "email": 6.5,
            "display": 0.25,
            "paid_search": 4.9575,
            "social": 1.6525,
            None: 0,
        }
    )


def test_acquisition_cost_applies_channel_mappings_and_daily_exchange_rates(
    spark, tmp_path
):
    data_dir = write_raw_tables(
        tmp_path,
        ad_events="uid,timestamp,campaign,cost\n1,86399,1,10\n1,86400,2,10\n1,-1,3,10\n1,0,4,1",
        qualified_leads="mql_id,origin\nm1,paid_search\nm2,paid_search\nm3,social\nm4,email",
        ad_calendar="day_index,brl_rate\n0,2\n0,2\n1,4",
        campaign_channels="""
            campaign,channel,entered_on
            1,email,2018-01-01
            1, Paid_Search,2018-01-02
            1,,2018-01-03
            2,video,2018-01-01
            2,social,2018-01-01
            4,video,2018-01-01
        """,
    )
    columns = (
        "spend_basis",
        "spend_currency",
        "mapped_spend",
        "shared_spend",
        "cost_per_lead",
    )
    assert collect_by_channel(
        commerce.channel_acquisition_cost(spark, data_dir), *columns
    ) == {
        "paid_search": ("mapped and shared", "BRL", 20, 20, 20),
        "social": ("mapped and shared", "BRL", 40, 10, 50),
        "video": ("mapped", "BRL", 2, 0, None),
        "email": ("none", "BRL", 0, 0, 0),
    }
    assert collect_by_channel(
        commerce.channel_acquisition_cost(spark, data_dir, brl_rate=5.0), "ad_spend"
    )["video"] == (5,)


def test_spend_is_allocated_to_all_channels_when_no_paid_leads_exist(example):
    costs = collect_acquisition_costs(example, paid_channels=("radio",))
    assert costs["email"][0] == pytest.approx(13.36 / 6)
    assert sum(values[0] for values in costs.values()) == pytest.approx(13.36)
