"""Ad attribution jobs against their plain SQL definitions, and the hand-worked attribution case."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from lodgeflow.operators import attribution, marts, staging
from lodgeflow.plans import ads, reference_sql
from tests.compare import assert_same_rows

CASES = [
    ("stg_bookings", ads.stg_bookings, reference_sql.STG_BOOKINGS),
    ("stg_ad_impressions", ads.stg_ad_impressions, reference_sql.STG_AD_IMPRESSIONS),
    ("stg_ad_clicks", ads.stg_ad_clicks, reference_sql.STG_AD_CLICKS),
    ("clicks_enriched", ads.clicks_enriched, reference_sql.CLICKS_ENRICHED),
    ("booking_ads_joined", ads.booking_ads_joined, reference_sql.BOOKING_ADS_JOINED),
    ("impression_funnel", ads.impression_funnel, reference_sql.IMPRESSION_FUNNEL),
    ("fct_ad_performance", ads.fct_ad_performance, reference_sql.FCT_AD_PERFORMANCE),
    ("dim_hotels", ads.dim_hotels, reference_sql.DIM_HOTELS),
    ("dim_partners", ads.dim_partners, reference_sql.DIM_PARTNERS),
    ("partner_performance_rollup", ads.partner_performance_rollup, reference_sql.PARTNER_PERFORMANCE_ROLLUP),
    ("placement_bookings_rollup", ads.placement_bookings_rollup, reference_sql.PLACEMENT_BOOKINGS_ROLLUP),
    ("country_hotel_revenue_rollup", ads.country_hotel_revenue_rollup, reference_sql.COUNTRY_HOTEL_REVENUE_ROLLUP),
    ("partner_conversion_rate", ads.partner_conversion_rate, reference_sql.PARTNER_CONVERSION_RATE),
    ("roas_ranking", ads.roas_ranking, reference_sql.ROAS_RANKING),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf001, name, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,job,sql", CASES[:9], ids=[c[0] for c in CASES[:9]])
def test_job_matches_sql_on_odd_rows(spark, data_dir, name, job, sql):
    odd = f"{data_dir}/../odd" if not (data_dir.endswith("/")) else f"{data_dir}odd"
    import os

    odd = os.path.join(os.path.dirname(os.path.join(data_dir, "sf0.01")), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    assert_same_rows(job(spark, odd), odd, sql)


def _ts(h, m=0):
    return dt.datetime(2025, 1, 1, h, m, tzinfo=dt.timezone.utc)


def test_hand_worked_attribution(spark):
    # Made-up rows: one group, a doubled click on I1 and a click naming an absent booking.
    imps = spark.createDataFrame(
        [
            ("I1", _ts(1), "P1", "Partner", "checkout", "H", "C", Decimal("1.0000"), None),
            ("I2", _ts(2), "P1", "Partner", "checkout", "H", "C", Decimal("2.0000"), None),
            ("I3", _ts(3), "P1", "Partner", "checkout", "H", "C", Decimal("0.5000"), None),
            ("I4", _ts(4), "P1", "Partner", "checkout", "H", "C", Decimal("-1.0000"), None),
        ],
        "impression_id string, event_timestamp timestamp, partner_id string, partner_name string, placement string,"
        " hotel_name string, country string, bid_amount_usd decimal(10,4), loaded_at timestamp",
    )
    clicks = spark.createDataFrame(
        [("C1", "I1", _ts(1, 5), "U", "B1", None), ("C2", "I1", _ts(1, 6), "U", "B1", None), ("C3", "I2", _ts(2, 5), "U", "B9", None)],
        "click_id string, impression_id string, event_timestamp timestamp, user_id string, booking_id string, loaded_at timestamp",
    )
    books = spark.createDataFrame(
        [("B1", _ts(0), "U", "H", "Suite", dt.date(2025, 2, 1), dt.date(2025, 2, 2), Decimal("100.00"), "paypal", "C", None)],
        "booking_id string, event_timestamp timestamp, user_id string, hotel_name string, room_type string,"
        " check_in_date date, check_out_date date, total_price_usd decimal(10,2), payment_method string,"
        " country string, loaded_at timestamp",
    )
    i, c, b = staging.stg_ad_impressions(imps), staging.stg_ad_clicks(clicks), staging.stg_bookings(books)
    row = marts.fct_ad_performance(i, c, b).collect()
    assert len(row) == 1
    r = row[0]
    assert (r.impressions, r.clicks, r.ctr, r.spend, r.bookings, r.revenue, r.roas) == (
        3, 3, Decimal("1.0000"), Decimal("4.5000"), 2, Decimal("200.00"), Decimal("44.44")
    )
    funnel = attribution.impression_funnel(i, c, b)
    assert sorted(marts.fct_ad_performance_from_funnel(funnel).collect()) == sorted(row)


def test_unclicked_impressions_are_shuffled_once(spark):
    # Made-up rows; the plan is the one of tables too large to broadcast.
    imps = spark.createDataFrame(
        [("I1", _ts(1), "P1", "Partner", "checkout", "H", "C", Decimal("1.0000"), None)],
        "impression_id string, event_timestamp timestamp, partner_id string, partner_name string, placement string,"
        " hotel_name string, country string, bid_amount_usd decimal(10,4), loaded_at timestamp",
    )
    clicks = spark.createDataFrame(
        [("C1", "I1", "B1", True)], "click_id string, impression_id string, booking_id string, led_to_booking boolean"
    )
    books = spark.createDataFrame([("B1", Decimal("100.00"))], "booking_id string, total_price_usd decimal(10,2)")
    rates = marts.partner_conversion_rate(marts.fct_ad_performance(imps, clicks, books))
    assert [(r.clicks, r.bookings) for r in rates.collect()] == [(1, 1)]

    plan = rates._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1].splitlines()
    depth = [len(line) - len(line.lstrip(" :+-")) for line in plan]
    shuffles = 0
    for at, line in enumerate(plan):
        if "Scan" in line and "partner_id" in line:
            above = depth[at]
            for k in range(at - 1, -1, -1):
                if depth[k] < above:
                    above = depth[k]
                    if "Join" in plan[k]:
                        break
                    shuffles += "Exchange hashpartitioning(impression_id" in plan[k]
    assert shuffles == 1
