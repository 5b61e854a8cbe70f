"""Data-quality jobs of the ad attribution build.

``ad_check_suite`` lists the build's 26 checks (raw, staging and marts);
the other functions are single checks, each a job over a folder of tables
returning its violations.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.operators import attribution, marts, quality
from lodgeflow.operators.checks import Check, run_checks
from lodgeflow.plans.ads import AdTables
from lodgeflow.schemas import PAYMENT_METHODS, ROOM_TYPES
from lodgeflow.session import checkpoint_root

UTC = dt.timezone.utc


def _not_null(table: DataFrame, name: str, column: str, layer: str, **kw) -> Check:
    return Check(f"not_null_{name}_{column}", layer, table=table, condition=F.col(column).isNull(), **kw)


def _unique(table: DataFrame, name: str, column: str, layer: str, **kw) -> Check:
    return Check(f"unique_{name}_{column}", layer, violations=quality.unique(table, column), **kw)


def raw_checks(t: AdTables) -> list[Check]:
    rb, ri, rc = t.raw("raw_bookings"), t.raw("ad_impressions"), t.raw("ad_clicks")
    return [
        _not_null(rb, "raw_bookings", "booking_id", "raw"),
        _unique(rb, "raw_bookings", "booking_id", "raw"),
        _not_null(rb, "raw_bookings", "total_price_usd", "raw"),
        _not_null(ri, "ad_impressions", "impression_id", "raw"),
        _unique(ri, "ad_impressions", "impression_id", "raw"),
        _not_null(rc, "ad_clicks", "click_id", "raw"),
        _unique(rc, "ad_clicks", "click_id", "raw"),
    ]


def staging_checks(bookings: DataFrame, impressions: DataFrame, clicks: DataFrame) -> list[Check]:
    return [
        _not_null(bookings, "stg_bookings", "booking_id", "staging"),
        _unique(bookings, "stg_bookings", "booking_id", "staging"),
        Check(
            "accepted_values_stg_bookings_room_type",
            "staging",
            violations=quality.accepted_values(bookings, "room_type", ROOM_TYPES),
        ),
        Check(
            "accepted_values_stg_bookings_payment_method",
            "staging",
            violations=quality.accepted_values(bookings, "payment_method", PAYMENT_METHODS),
        ),
        _not_null(impressions, "stg_ad_impressions", "impression_id", "staging"),
        _unique(impressions, "stg_ad_impressions", "impression_id", "staging"),
        _not_null(clicks, "stg_ad_clicks", "click_id", "staging"),
        _unique(clicks, "stg_ad_clicks", "click_id", "staging"),
        Check(
            "relationships_stg_ad_clicks_impression_id",
            "staging",
            violations=quality.relationships(clicks, "impression_id", impressions, "impression_id"),
        ),
    ]


def mart_checks(fct: DataFrame, hotels: DataFrame, partners: DataFrame) -> list[Check]:
    return [
        _not_null(fct, "fct_ad_performance", "performance_key", "marts"),
        _unique(fct, "fct_ad_performance", "performance_key", "marts"),
        Check(
            "accepted_range_fct_ad_performance_ctr",
            "marts",
            table=fct,
            condition=~((F.col("ctr") >= 0) & (F.col("ctr") <= 1)),
        ),
        Check("accepted_range_fct_ad_performance_revenue", "marts", table=fct, condition=~(F.col("revenue") >= 0)),
        Check("accepted_range_fct_ad_performance_roas", "marts", table=fct, condition=~(F.col("roas") >= 0)),
        _not_null(hotels, "dim_hotels", "hotel_id", "marts"),
        _unique(hotels, "dim_hotels", "hotel_id", "marts"),
        _not_null(hotels, "dim_hotels", "hotel_name", "marts"),
        _not_null(partners, "dim_partners", "partner_id", "marts"),
        _unique(partners, "dim_partners", "partner_id", "marts"),
    ]


def ad_check_suite(t: AdTables) -> list[Check]:
    """All 26 checks, with the marts built from the staged tables.

    The marts are aggregates (their size is set by partners, hotels,
    placements and days), so each is stored once in the checkpoint folder and
    read by its several checks instead of being rebuilt per check.
    """
    b, i, c = t.bookings, t.impressions, t.clicks
    checkpoint_root(t.spark)
    fct = marts.fct_ad_performance(i, c, b).checkpoint(eager=True)
    hotels = marts.dim_hotels(b).checkpoint(eager=True)
    partners = marts.dim_partners(i).checkpoint(eager=True)
    return raw_checks(t) + staging_checks(b, i, c) + mart_checks(fct, hotels, partners)


def ad_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    """Failures and warn/error status of the 26 checks of the ad attribution build."""
    return run_checks(ad_check_suite(AdTables(spark, root)))


def ad_checks_with_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """Selected checks with row filters, warn/error thresholds and a warn-only severity."""
    t = AdTables(spark, root)
    rb = t.raw("raw_bookings")
    checks = [
        Check(
            "unique_stg_bookings_booking_id",
            violations=quality.unique(t.bookings, "booking_id"),
            warn_if="> 0",
            error_if="> 1000",
        ),
        Check(
            "not_null_raw_bookings_hotel_name",
            table=rb.where(F.col("loaded_at").isNotNull()),
            condition=F.col("hotel_name").isNull(),
            warn_if="> 0",
            error_if="> 10000",
        ),
        Check(
            "relationships_stg_ad_clicks_impression_id",
            violations=quality.relationships(t.clicks, "impression_id", t.impressions, "impression_id"),
            severity="warn",
        ),
        Check(
            "accepted_range_stg_ad_impressions_bid_amount_usd",
            violations=quality.accepted_range(
                t.impressions.where(F.col("placement") == "checkout"), "bid_amount_usd", Decimal("0.05"), Decimal("5"), inclusive=True
            ),
        ),
    ]
    return run_checks(checks).drop("layer")


def null_booking_ids(spark: SparkSession, root: str) -> DataFrame:
    """Raw booking rows without a booking id."""
    raw = AdTables(spark, root).raw("raw_bookings")
    return quality.not_null(raw, "booking_id").select(
        "booking_id", "event_timestamp", "user_id", "hotel_name", "total_price_usd", "loaded_at"
    )


def duplicate_booking_ids(spark: SparkSession, root: str) -> DataFrame:
    """Booking ids occurring more than once in the staged bookings."""
    return quality.unique(AdTables(spark, root).bookings, "booking_id")


def invalid_room_types(spark: SparkSession, root: str) -> DataFrame:
    """Room types in staged bookings outside Standard, Deluxe and Suite (exact text)."""
    return quality.accepted_values(AdTables(spark, root).bookings, "room_type", ROOM_TYPES)


def orphan_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Staged clicks whose impression id has no staged impression."""
    t = AdTables(spark, root)
    return quality.relationships(t.clicks, "impression_id", t.impressions, "impression_id", carry=["click_id"])


def ctr_out_of_range(spark: SparkSession, root: str) -> DataFrame:
    """Daily fact rows with a CTR outside [0, 1]."""
    fct = AdTables(spark, root).fact()
    return quality.accepted_range(fct, "ctr", 0, 1).select(
        "performance_key", *marts.GRAIN, "impressions", "clicks", "ctr"
    )


def click_rowcount_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Staged vs enriched click rows per click day; clicks lost to missing impressions show as a difference."""
    t = AdTables(spark, root)
    a = t.clicks.select(F.to_date("event_timestamp").alias("click_date"))
    b = attribution.clicks_enriched(t.clicks, t.impressions).select(F.to_date("click_timestamp").alias("click_date"))
    return quality.equal_rowcount(a, b, ["click_date"])


def clicks_fewer_than_impressions(spark: SparkSession, root: str) -> DataFrame:
    """Per partner, enriched clicks against staged impressions."""
    t = AdTables(spark, root)
    a = attribution.clicks_enriched(t.clicks, t.impressions).select("partner_id")
    return quality.fewer_rows_than(a, t.impressions.select("partner_id"), ["partner_id"])


def click_impression_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """(impression id, row count) pairs that differ between clicks and impressions."""
    t = AdTables(spark, root)
    return quality.cardinality_equality(t.clicks, "impression_id", t.impressions, "impression_id", ("clicks", "impressions"))


def stay_dates_ordered(spark: SparkSession, root: str) -> DataFrame:
    """Staged bookings whose check-out is not after check-in."""
    b = AdTables(spark, root).bookings
    return quality.expression_is_true(b, F.col("check_out_date") > F.col("check_in_date")).select(
        "booking_id", "check_in_date", "check_out_date", "nights"
    )


def hotels_with_priced_booking(spark: SparkSession, root: str) -> DataFrame:
    """Raw hotel names (as stored) without any priced booking."""
    raw = AdTables(spark, root).raw("raw_bookings")
    return quality.at_least_one(raw, "total_price_usd", ["hotel_name"], count_name="n_priced")


def partner_bid_not_constant(spark: SparkSession, root: str) -> DataFrame:
    """Partners whose staged bids never vary."""
    return quality.not_constant(
        AdTables(spark, root).impressions, "bid_amount_usd", ["partner_id"], count_name="distinct_bids"
    )


CONVERSION_CUTOFF = dt.datetime(2025, 11, 30, tzinfo=UTC)


def converting_clicks_have_bookings(spark: SparkSession, root: str, before: dt.datetime = CONVERSION_CUTOFF) -> DataFrame:
    """Converting clicks before ``before`` whose booking id matches no staged booking."""
    t = AdTables(spark, root)
    cond = F.col("led_to_booking") & (F.col("event_timestamp") < F.lit(before))
    return quality.relationships_where(t.clicks, "booking_id", t.bookings, "booking_id", cond, None, carry=["click_id"])


def loaded_at_fill_rate(spark: SparkSession, root: str) -> DataFrame:
    """Partners whose impressions lack a load time in more than 3% of rows."""
    raw = AdTables(spark, root).raw("ad_impressions")
    return quality.not_null_proportion(raw, "loaded_at", 0.97, 1.0, ["partner_id"])


# Payment methods that must never be accepted.
BANNED_PAYMENT_METHODS = ["crypto", "cash", "gift_card"]


def banned_payment_methods(spark: SparkSession, root: str) -> DataFrame:
    """Payment methods in staged bookings that are on the deny list."""
    return quality.not_accepted_values(AdTables(spark, root).bookings, "payment_method", BANNED_PAYMENT_METHODS)


def overlapping_user_stays(spark: SparkSession, root: str) -> DataFrame:
    """Stays of one user that are empty or overlap the user's next stay.

    Rows are split by check-in month as well as by user, so a very active
    user does not gather in one task.
    """
    b = AdTables(spark, root).bookings
    month = F.year("check_in_date") * 12 + F.month("check_in_date")
    bad = quality.mutually_exclusive_ranges(
        b,
        "check_in_date",
        "check_out_date",
        partition_by=["user_id"],
        gaps="allowed",
        zero_length_range_allowed=False,
        order=["check_in_date", "check_out_date", "booking_id"],
        bucket=F.coalesce(month, F.lit(2**31 - 1)),
    )
    return bad.select(
        "user_id",
        "booking_id",
        "check_in_date",
        "check_out_date",
        F.col("next_lower").alias("next_check_in"),
        "valid_range",
        "fits_next",
    )


def duplicate_fact_grain(spark: SparkSession, root: str) -> DataFrame:
    """Repeated partner, hotel, placement and day combinations in the daily fact."""
    return quality.unique_combination(AdTables(spark, root).fact(), marts.KEY_COLUMNS)


FEED_AS_OF = dt.datetime(2025, 11, 29, tzinfo=UTC)


def partner_feed_recency(spark: SparkSession, root: str, as_of: dt.datetime = FEED_AS_OF) -> DataFrame:
    """Partners whose latest impression is more than two days older than ``as_of``."""
    return quality.recency(AdTables(spark, root).impressions, "event_timestamp", "day", 2, as_of, ["partner_id"])
