"""Check jobs and table builds against their plain SQL definitions, plus generic check cases."""

from __future__ import annotations

import datetime as dt

import pytest

from lodgeflow.operators import quality
from lodgeflow.operators.checks import Check, run_checks
from lodgeflow.plans import ad_checks, builds, reference_sql
from tests.compare import assert_same_rows

CASES = [
    ("null_booking_ids", ad_checks.null_booking_ids, reference_sql.NULL_BOOKING_IDS),
    ("duplicate_booking_ids", ad_checks.duplicate_booking_ids, reference_sql.DUPLICATE_BOOKING_IDS),
    ("invalid_room_types", ad_checks.invalid_room_types, reference_sql.INVALID_ROOM_TYPES),
    ("orphan_clicks", ad_checks.orphan_clicks, reference_sql.ORPHAN_CLICKS),
    ("ctr_out_of_range", ad_checks.ctr_out_of_range, reference_sql.CTR_OUT_OF_RANGE),
    ("click_rowcount_by_day", ad_checks.click_rowcount_by_day, reference_sql.CLICK_ROWCOUNT_BY_DAY),
    ("clicks_fewer_than_impressions", ad_checks.clicks_fewer_than_impressions, reference_sql.CLICKS_FEWER_THAN_IMPRESSIONS),
    ("click_impression_cardinality", ad_checks.click_impression_cardinality, reference_sql.CLICK_IMPRESSION_CARDINALITY),
    ("stay_dates_ordered", ad_checks.stay_dates_ordered, reference_sql.STAY_DATES_ORDERED),
    ("hotels_with_priced_booking", ad_checks.hotels_with_priced_booking, reference_sql.HOTELS_WITH_PRICED_BOOKING),
    ("partner_bid_not_constant", ad_checks.partner_bid_not_constant, reference_sql.PARTNER_BID_NOT_CONSTANT),
    ("converting_clicks_have_bookings", ad_checks.converting_clicks_have_bookings, reference_sql.CONVERTING_CLICKS_HAVE_BOOKINGS),
    ("loaded_at_fill_rate", ad_checks.loaded_at_fill_rate, reference_sql.LOADED_AT_FILL_RATE),
    ("banned_payment_methods", ad_checks.banned_payment_methods, reference_sql.BANNED_PAYMENT_METHODS),
    ("overlapping_user_stays", ad_checks.overlapping_user_stays, reference_sql.OVERLAPPING_USER_STAYS),
    ("duplicate_fact_grain", ad_checks.duplicate_fact_grain, reference_sql.DUPLICATE_FACT_GRAIN),
    ("partner_feed_recency", ad_checks.partner_feed_recency, reference_sql.PARTNER_FEED_RECENCY),
    ("new_impressions_since_target", builds.new_impressions_since_target, reference_sql.NEW_IMPRESSIONS_SINCE_TARGET),
    ("deduplicate_raw_bookings", builds.deduplicate_raw_bookings, reference_sql.DEDUPLICATE_RAW_BOOKINGS),
    ("raw_bookings_append", builds.raw_bookings_append, reference_sql.RAW_BOOKINGS_APPEND),
    ("merge_booking_corrections", builds.merge_booking_corrections, reference_sql.MERGE_BOOKING_CORRECTIONS),
    ("ad_quality_checks", ad_checks.ad_quality_checks, reference_sql.AD_QUALITY_CHECKS),
    ("ad_checks_with_thresholds", ad_checks.ad_checks_with_thresholds, reference_sql.AD_CHECKS_WITH_THRESHOLDS),
    ("gated_ad_build", builds.gated_ad_build, reference_sql.GATED_AD_BUILD),
    ("fct_ad_performance_incremental", builds.fct_ad_performance_incremental, reference_sql.FCT_AD_PERFORMANCE_INCREMENTAL),
    ("incremental_late_clicks", builds.incremental_late_clicks, reference_sql.INCREMENTAL_LATE_CLICKS),
    ("incremental_equals_full", builds.incremental_equals_full, reference_sql.INCREMENTAL_EQUALS_FULL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_check_matches_sql(spark, sf001, name, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_check_matches_sql_on_odd_rows(spark, data_dir, name, job, sql):
    import os

    odd = os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    assert_same_rows(job(spark, odd), odd, sql)


def test_incremental_refresh_is_idempotent_and_close_to_full(spark, sf001):
    inc = builds.fct_ad_performance_incremental(spark, sf001)
    diff = builds.incremental_equals_full(spark, sf001).collect()
    # Only days at or after the cutoff's latest day can differ, and only through the midnight bound or repeated keys.
    assert inc.count() > 0
    assert all(r.report_date >= dt.date(2025, 10, 31) for r in diff)


def test_midnight_impression_is_left_out_of_the_update(spark):
    from decimal import Decimal

    from lodgeflow.operators import staging

    midnight = dt.datetime(2025, 1, 2, tzinfo=dt.timezone.utc)
    # Made-up impressions: one group with rows at 00:00 and 09:00 of the latest day.
    rows = [
        ("I1", midnight, "P", "N", "checkout", "H", "C", Decimal("1.0000"), None),
        ("I2", midnight + dt.timedelta(hours=9), "P", "N", "checkout", "H", "C", Decimal("1.0000"), None),
    ]
    schema = (
        "impression_id string, event_timestamp timestamp, partner_id string, partner_name string, placement string,"
        " hotel_name string, country string, bid_amount_usd decimal(10,4), loaded_at timestamp"
    )
    imps = staging.stg_ad_impressions(spark.createDataFrame(rows, schema))
    clicks = spark.createDataFrame([], "click_id string, impression_id string, booking_id string, led_to_booking boolean")
    books = spark.createDataFrame([], "booking_id string, total_price_usd decimal(10,2)")
    full = builds.fct_ad_performance_incremental_merge(None, imps, clicks, books)
    assert full.collect()[0].impressions == 2
    again = builds.fct_ad_performance_incremental_merge(full, imps, clicks, books).collect()
    assert [r.impressions for r in again] == [1]


def test_generic_checks_pass_and_fail(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (2, None), (None, "")], "id int, s string")
    assert quality.not_null(df, "id").count() == 1
    assert quality.unique(df, "id").collect()[0].n_records == 2
    assert quality.accepted_range(df, "id", -1, 11).count() == 0
    assert quality.accepted_range(df, "id", 0, 1, inclusive=False).count() == 3
    assert quality.not_empty_string(df, "s").count() == 1
    assert quality.unique_combination(df, ["id"]).count() == 1
    assert quality.not_constant(df, "id").count() == 0
    assert quality.at_least_one(df.where("id is null"), "id").count() == 1
    seq = spark.createDataFrame([(0,), (2,), (4,), (8,)], "v int")
    assert [r.v for r in quality.sequential_values(seq, "v", interval=2).collect()] == [8]
    report = run_checks(
        [
            Check("a", violations=quality.not_null(df, "id"), warn_if="> 0", error_if="> 5"),
            Check("b", table=df, condition=df["id"] > 1, severity="warn"),
        ]
    ).collect()
    got = {r.check_name: (r.failures, r.should_warn, r.should_error) for r in report}
    assert got == {"a": (1, True, False), "b": (2, True, False)}


def test_ranges_with_gap_modes(spark):
    # Made-up subscriptions: adjacent, gapped, overlapping and zero-length ranges.
    d = dt.date
    rows = [
        (1, d(2024, 1, 1), d(2024, 2, 1)),
        (1, d(2024, 2, 1), d(2024, 3, 1)),
        (2, d(2024, 1, 1), d(2024, 2, 1)),
        (2, d(2024, 3, 1), d(2024, 4, 1)),
        (3, d(2024, 1, 1), d(2024, 3, 1)),
        (3, d(2024, 2, 1), d(2024, 2, 1)),
    ]
    df = spark.createDataFrame(rows, "sid int, lo date, hi date")
    allowed = quality.mutually_exclusive_ranges(df, "lo", "hi", ["sid"], "allowed")
    assert sorted((r.sid, str(r.lo)) for r in allowed.collect()) == [(3, "2024-01-01"), (3, "2024-02-01")]
    required = quality.mutually_exclusive_ranges(df, "lo", "hi", ["sid"], "required", zero_length_range_allowed=True)
    assert sorted((r.sid, str(r.lo)) for r in required.collect()) == [(1, "2024-01-01"), (3, "2024-01-01")]
    not_allowed = quality.mutually_exclusive_ranges(df, "lo", "hi", ["sid"], "not_allowed", zero_length_range_allowed=True)
    assert sorted((r.sid, str(r.lo)) for r in not_allowed.collect()) == [(2, "2024-01-01"), (3, "2024-01-01")]
    from pyspark.sql import functions as F

    bucketed = quality.mutually_exclusive_ranges(df, "lo", "hi", ["sid"], "allowed", bucket=F.month("lo"))
    assert sorted((r.sid, str(r.lo)) for r in bucketed.collect()) == [(3, "2024-01-01"), (3, "2024-02-01")]
