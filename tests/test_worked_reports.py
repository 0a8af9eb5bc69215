"""Tests for reports against hand-calculated results. The synthetic inputs cover ties, nulls and boundary values."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest

from clickledger.operators.campaigns import campaign_cpa_uncertainty
from clickledger.plans.catalog import discover_jobs
from tests.tables import (
    make_archive_rows,
    assert_same_rows,
    make_click_fact,
    write_raw_tables,
)

# User 1 clicks campaign 9 exactly a week before converting, then 9 and 10 in the same second, and converts again
# a day after clicking 10. User 2's only click has a null campaign and follows the conversion. User 3 never converts.
AD_EVENTS = """
    uid,timestamp,campaign,click,conversion,attribution,conversion_id,conversion_timestamp,click_pos,click_nb,cost,cat1,load_day
    1,0,9,1,1,0,100,604800,1,3,1,7,0
    1,604800,9,1,1,,100,604800,3,3,2,7,7
    1,604800,10,1,1,1,100,604800,3,3,,,7
    1,691200,10,1,1,1,101,777600,1,1,4,7,8
    2,50,,1,1,0,100,49,-1,2,8,,7
    3,518400,9,1,0,0,-1,-1,-1,-1,16,7,7
    3,518401,9,0,,0,-1,-1,-1,-1,32,7,7
    ,,9,2,0,0,-1,-1,-1,-1,64,7,8
"""
# Seller s1 has two deals on the same day, s2's first sale is 90 days after its deal, and s3's only sale predates its deal.
COMMERCE = {
    "qualified_leads": """
        mql_id,first_contact_date,origin,landing_page_id
        m1,2018-01-01, Email,p1
        m2,2018-01-01,,p1
        m3,2018-01-31,email,p1
        m4,2018-02-01,email,
        m5,2018-01-15,email,p1
        m5,2018-01-15,email,p1
        ,2018-01-15,Social\t,p2
    """,
    "closed_leads": """
        mql_id,seller_id,won_date,business_segment,declared_monthly_revenue
        m1,s1,2018-01-31 23:59:59,Pets,10
        m2,s1,2018-01-31 00:00:00,pets,20
        m3,s2,2018-03-03 00:00:00,,
        m4,s3,2018-01-30 00:00:00,pets,40
        m9,,,pets,80
    """,
    "shop_orders": """
        order_id,customer_id,order_status,order_purchase_timestamp
        o1,c2,delivered,2018-01-31 10:00:00
        o1,c1, Delivered,2018-02-01 10:00:00
        o2,c3,delivered,2018-06-01 00:00:00
        o3,,delivered,2018-01-28 00:00:00
        o4,c2,,2018-01-31 00:00:00
        o5,c9,shipped,1970-01-01 00:00:00
    """,
    "order_items": """
        order_id,product_id,seller_id,price,freight_value
        o1,t1,s1,10,1
        o1,t1,s1,10,1
        o2,t9,s2,30,
        o2,t1,s1,5,0
        o3,,s3,7,0
        o9,t1,s1,99,0
    """,
    "order_payments": """
        order_id,payment_value
        o1,11
        o1,11
        o2,35.01
        o3,
        o4,3
    """,
    "shop_customers": """
        customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state
        c1,u1,01,Rio,
        c1,u1,02, SÃO PAULO,sp
        c1,,00,a,ac
        c2,u1,03,b,rj
        c3,,04,c,
        c4,,05,d,mg
    """,
    "shop_products": """
        product_id,product_category_name
        t1,Toys
        t1, books
    """,
    "shop_sellers": """
        seller_id
        s1
        s1
        S2
    """,
}
FILES = {
    "ad_events/a.tsv": ["TIMESTAMP\t Uid \tnote", "1\t2\t3"],
    "ad_events/stale.csv": ["uid"],
    "shop_orders/a.csv": ["Order Id,note", "o1", "", "o1,x,surplus"],
    "shop_orders/b.csv": ["order_id,order_approved_at", "o2,soon"],
    "closed_leads/header.csv": ["mql_id"],
    "order_items/notes.txt": ["order_id", "o1"],
}

# The time-decay weight of a click two positions before the last click.
EARLY_CLICK_WEIGHT = 0.5 ** (2 / 7)
# Maps each job name to a filter condition and the expected rows after filtering its output.
EXPECTED_REPORTS = {
    "check_columns": (
        "column_name = 'uid' OR status != 'MISSING'",
        [
            ("ad_events/a.tsv", "timestamp", "OK", False),
            ("ad_events/a.tsv", "uid", "MISSING", False),
            ("ad_events/a.tsv", " uid ", "EXTRA", False),
            ("ad_events/a.tsv", "note", "EXTRA", False),
        ],
    ),
    "table_inventory": (
        "status = 'OK' OR table_name = 'order_items'",
        [
            ("shop_orders", "OK", 3, 3),
            ("closed_leads", "OK", 0, 1),
            ("order_items", "MISSING", None, None),
        ],
    ),
    "profile_columns": (
        "column_name IN ('uid', 'click_pos', 'cost', 'cat2')",
        [
            ("uid", "bigint", 1, 12.5, 3),
            ("click_pos", "int", 0, 0.0, 3),
            ("cost", "decimal(28,18)", 1, 12.5, 7),
            ("cat2", "bigint", 8, 100.0, 0),
        ],
    ),
    "flag_rates": (
        "true",
        [
            *(("click", 0, 1, 75.0), ("click", 1, 6, 75.0), ("click", 2, 1, 75.0)),
            *(("conversion", 0, 2, 62.5), ("conversion", 1, 5, 62.5)),
        ],
    ),
    "value_distribution": (
        "true",
        [
            ("order_status", "delivered", 3, 60.0),
            ("order_status", " Delivered", 1, 20.0),
            ("order_status", "shipped", 1, 20.0),
            ("origin", "email", 5, 83.3),
            ("origin", "social", 1, 16.7),
        ],
    ),
    "touchpoint_credits": (
        "true",
        [
            (
                "1",
                "9",
                "100",
                0,
                1,
                True,
                False,
                1 / 3,
                0.4,
                EARLY_CLICK_WEIGHT / (EARLY_CLICK_WEIGHT + 3),
            ),
            (
                "1",
                "9",
                "100",
                604800,
                2,
                False,
                True,
                1 / 3,
                0.4,
                1 / (EARLY_CLICK_WEIGHT + 3),
            ),
            (
                "1",
                "10",
                "100",
                604800,
                0,
                False,
                True,
                1 / 3,
                0.4,
                1 / (EARLY_CLICK_WEIGHT + 3),
            ),
            (
                "1",
                "10",
                "101",
                691200,
                4,
                True,
                True,
                1.0,
                1.0,
                1 / (EARLY_CLICK_WEIGHT + 3),
            ),
            ("2", None, "100", 50, 8, False, False, 0.5, 0.5, None),
        ],
    ),
    "attribution_model_shift": (
        "true",
        [
            ("9", 1.0, 1.0, 0.67, 0.48, 0.8, 1, 2, 1, "first_click"),
            ("10", 1.0, 1.0, 1.33, 0.52, 1.4, 1, 1, 0, "position_based"),
            (None, 0.0, 0.0, 0.5, 0.0, 0.5, 3, 3, 0, "linear"),
        ],
    ),
    "attribution_lookback_windows": (
        "lookback_days < 30",
        [
            (1, "9", 1, 0.5, 1, 1),
            (1, "10", 2, 1.5, 1, 1),
            (7, "9", 2, 2 / 3, 1, 1),
            (7, "10", 2, 4 / 3, 1, 1),
        ],
    ),
    "attribution_elapsed_time_decay": (
        "true",
        [("9", 0.6, 3, 5.0), ("10", 1.4, 4, 4 / 1.4), (None, 1.0, 8, 8.0)],
    ),
    "platform_attribution_gap": (
        "true",
        [("9", 1, 1, 0, 0, 0, 1), ("10", 2, 1, 1, 2, 1, 0), (None, 1, 1, 0, 0, 0, 1)],
    ),
    "conversion_lag_profile": (
        "true",
        [("9", 1, 0, *[604800.0] * 3), ("10", 1, 1, *[86400.0] * 3)],
    ),
    "campaign_acquisition_cost": (
        "true",
        [("9", 1, 0, 19, 19.0), ("10", 0, 1, 4, None), (None, 1, 0, 8, 8.0)],
    ),
    "campaign_daily_trend": (
        "true",
        [
            ("9", 0, 1, 1, 1 / 3, 1, 1 / 3, 3.0, 1),
            ("9", 6, 1, 16, 0.0, 17, 1 / 3, 51.0, 17),
            ("9", 7, 1, 2, 1 / 3, 18, 1 / 3, 54.0, 19),
            ("10", 7, 1, 0, 1 / 3, 0, 1 / 3, 0.0, 0),
            ("10", 8, 1, 4, 1.0, 4, 4 / 3, 3.0, 4),
            (None, 0, 1, 8, 0.5, 8, 0.5, 16.0, 8),
        ],
    ),
    "category_cpa": (
        "category_no <= 2",
        [
            (1, "7", 4, 2, 23, 5 / 3, 13.8),
            (1, None, 2, 2, 8, 5 / 6, 9.6),
            (2, None, 6, 3, 31, 2.5, 12.4),
        ],
    ),
    "frequency_response": (
        "true",
        [
            ("9", 2, 2, 4, 2, 1, 51, 0.5),
            ("10", 2, 1, 2, 1, 1, 4, 1.0),
            (None, 1, 1, 1, 1, 1, 8, 1.0),
        ],
    ),
    "campaign_audience_overlap": ("true", [("9", "10", 2, 1, 1, 1, 0.5)]),
    "journey_integrity_audit": (
        "true",
        [
            ("1", "100", 3, 3, False, True, False, True),
            ("2", "100", 1, 2, True, True, True, True),
        ],
    ),
    "campaign_cpa_uncertainty": (
        "true",
        [
            ("9", 1, 28.5, None, None),
            ("10", 1, 3.0, None, None),
            (None, 1, 16.0, None, None),
        ],
    ),
    "campaign_transitions": (
        "true",
        [
            *(("start", "9", 2, 2 / 3), ("start", "10", 1, 1 / 3)),
            *(("9", "10", 1, 0.5), ("9", "lost", 1, 0.5), ("10", "won", 2, 1.0)),
        ],
    ),
    "delivery_lateness": (
        "true",
        [(0, 1, 0, 0, 0, 0), (7, 5, 0, 3, 7, 56), (8, 2, 1, 0, 0, 0)],
    ),
    "journey_length_profile": (
        "true",
        [(1, 1, 0.0, 4, 4.0), (2, 1, 0.0, 8, 8.0), (3, 1, 604800.0, 3, 3.0)],
    ),
    "landing_page_funnel": (
        "true",
        [
            ("p1", "email", 3, 2, 2 / 3),
            ("p1", None, 1, 1, 1.0),
            (None, "email", 1, 1, 1.0),
        ],
    ),
    "lead_cohort_funnel": (
        "true",
        [
            ("2018-01", "email", 3, 2, 1, 2, 2, 2 / 3),
            ("2018-01", None, 1, 1, 1, 1, 1, 1.0),
            ("2018-02", "email", 1, 1, 1, 1, 1, 1.0),
        ],
    ),
    "deal_segment_rollup": (
        "true",
        [
            ("channel_segment", "email", "pets", 2, 2, 50, 14.0),
            ("channel_segment", "email", None, 1, 1, 0, 31.0),
            ("channel_segment", None, "pets", 1, 1, 20, 30.0),
            ("channel", "email", None, 3, 3, 50, 59 / 3),
            ("channel", None, None, 1, 1, 20, 30.0),
            ("segment", None, "pets", 3, 2, 70, 58 / 3),
            ("segment", None, None, 1, 1, 0, 31.0),
            ("total", None, None, 4, 3, 70, 22.25),
        ],
    ),
    "seller_activation": ("true", [("email", 3, 2, 2, 45.0)]),
    "seller_cohort_gmv": (
        "true",
        [
            ("email", "2018-01", 0, 2, 1, 22, 22, 11.0),
            ("email", "2018-01", 5, 2, 1, 5, 27, 13.5),
            ("email", "2018-03", 3, 1, 1, 30, 30, 30.0),
        ],
    ),
    "channel_gmv_by_market": (
        "true",
        [
            ("email", "AC", "books", 2, 1, 22),
            ("email", None, "books", 1, 1, 5),
            ("email", None, None, 2, 2, 37),
        ],
    ),
    "order_revenue_calendar": (
        "order_count > 0 OR date_id = '2018-01-29'",
        [
            (date(2018, 1, 28), "2018-01", True, 1, 1, 0, 0.0, 0),
            (date(2018, 1, 29), "2018-01", False, 0, 0, 0, None, 0),
            (date(2018, 1, 31), "2018-01", False, 2, 1, 22, 22.0, 22),
            (date(2018, 2, 1), "2018-02", False, 1, 1, 22, 22.0, 22),
            (
                date(2018, 6, 1),
                "2018-06",
                False,
                1,
                1,
                Decimal("35.01"),
                35.01,
                Decimal("35.01"),
            ),
        ],
    ),
    "orphan_key_audit": (
        "true",
        [
            ("closed_leads", "mql_id", "qualified_leads", 5, 0, 1, 1),
            ("closed_leads", "seller_id", "shop_sellers", 5, 1, 2, 2),
            ("order_items", "seller_id", "shop_sellers", 6, 0, 2, 2),
            ("order_items", "order_id", "shop_orders", 6, 0, 1, 1),
            ("order_payments", "order_id", "shop_orders", 5, 0, 0, 0),
            ("order_items", "product_id", "shop_products", 6, 1, 1, 1),
            ("shop_orders", "customer_id", "shop_customers", 6, 1, 1, 1),
        ],
    ),
    "order_payment_reconciliation": (
        "true",
        [
            ("o2", Decimal("35.01"), 35, Decimal("0.01"), "overpaid"),
            ("o3", 0, 7, -7, "underpaid"),
            ("o4", 3, 0, 3, "no_items"),
            ("o5", 0, 0, 0, "no_payment"),
        ],
    ),
    "dim_customer": (
        "true",
        [
            (
                "c1",
                "u1",
                "02",
                "são paulo",
                "SP",
                2,
                datetime(2018, 1, 31),
                datetime(2018, 2, 1, 10),
                22,
            ),
            (
                "c2",
                "u1",
                "03",
                "b",
                "RJ",
                2,
                datetime(2018, 1, 31),
                datetime(2018, 2, 1, 10),
                22,
            ),
            (
                "c3",
                None,
                "04",
                "c",
                None,
                1,
                datetime(2018, 6, 1),
                datetime(2018, 6, 1),
                Decimal("35.01"),
            ),
            ("c4", None, "05", "d", "MG", 0, None, None, 0),
        ],
    ),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    tables = {
        "ad_events": AD_EVENTS,
        "landing_lines": make_archive_rows(FILES),
        **COMMERCE,
    }
    return write_raw_tables(tmp_path_factory.mktemp("worked"), **tables)


@pytest.mark.parametrize("name", EXPECTED_REPORTS)
def test_report_matches_expected_rows(spark, data_dir, name):
    condition, expected_rows = EXPECTED_REPORTS[name]
    assert_same_rows(
        discover_jobs()[name](spark, data_dir).filter(condition).collect(),
        expected_rows,
    )


def test_cpa_confidence_interval_for_two_users(spark):
    clicks_csv = (
        "uid,timestamp,click,conversion,click_nb,cost\n1,1,1,1,1,3\n2,1,1,1,1,1"
    )
    margin = math.exp(1.96 * math.hypot(3 / 4 - 1 / 2, 1 / 4 - 1 / 2))
    result_df = campaign_cpa_uncertainty(make_click_fact(spark, clicks_csv))
    assert_same_rows(result_df.collect(), [(None, 2, 2.0, 2 / margin, 2 * margin)])


def test_cpa_confidence_interval_has_95_percent_coverage(spark):
    rng = np.random.default_rng(0)
    num_campaigns = 500
    users_per_campaign = 200
    costs = rng.integers(1, 4, num_campaigns * users_per_campaign).tolist()
    conversion_flags = (rng.random(num_campaigns * users_per_campaign) < 0.25).tolist()
    common_fields = {"timestamp": 0, "click": 1, "click_nb": 1}
    rows = [
        {
            **common_fields,
            "uid": uid,
            "campaign": uid % num_campaigns,
            "cost": cost,
            "conversion": int(converted),
        }
        for uid, (cost, converted) in enumerate(zip(costs, conversion_flags))
    ]
    covered_df = campaign_cpa_uncertainty(make_click_fact(spark, rows)).filter(
        "2 / 0.25 BETWEEN cpa_low AND cpa_high"
    )
    assert covered_df.count() / num_campaigns == pytest.approx(0.95, abs=0.025)
