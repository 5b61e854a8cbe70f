"""Ad attribution: clicks joined to their impressions and to the bookings they name.

Attribution is by id alone: a click belongs to the impression it names and a
booking to the click that names it, with no time window or user match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

IMPRESSION_DETAILS = ["partner_id", "partner_name", "placement", "hotel_name", "country", "bid_amount_usd"]


def clicks_enriched(clicks: DataFrame, impressions: DataFrame) -> DataFrame:
    """Staged clicks inner-joined to staged impressions on ``impression_id``.

    One row per matching pair, so repeated rows multiply; orphan clicks and
    clicks without an impression id vanish.
    """
    c = clicks.select(
        "click_id",
        "impression_id",
        F.col("event_timestamp").alias("click_timestamp"),
        "user_id",
        "booking_id",
        "led_to_booking",
    )
    i = impressions.select("impression_id", *IMPRESSION_DETAILS, F.col("event_timestamp").alias("impression_timestamp"))
    return c.join(i, "impression_id", "inner").select(
        "click_id",
        "impression_id",
        "click_timestamp",
        "user_id",
        "booking_id",
        "led_to_booking",
        *IMPRESSION_DETAILS,
        "impression_timestamp",
    )


def left_join_spread(left: DataFrame, right: DataFrame, key: str, right_cols: list[str]) -> DataFrame:
    """``left`` left-joined to ``right`` on the text column ``key``, with NULL keys spread over all tasks.

    A NULL key can never match. In the join it is replaced by text that
    varies from row to row and that no key begins with, so a mostly-NULL key
    (an unclicked impression, a click without a booking) does not land in one
    task.
    """
    spread = F.concat(F.lit("\0"), F.xxhash64(*left.columns).cast("string"))
    r = right.where(F.col(key).isNotNull()).select(F.col(key).alias("__right_key"), *right_cols)
    joined = left.withColumn("__left_key", F.coalesce(key, spread)).join(r, F.col("__left_key") == F.col("__right_key"), "left")
    return joined.select(*left.columns, *right_cols)


def booking_ads_joined(clicks: DataFrame, impressions: DataFrame, bookings: DataFrame) -> DataFrame:
    """Enriched clicks left-joined to staged bookings on ``booking_id``.

    Adds ``booking_revenue`` (the booking's price), ``room_type`` and
    ``payment_method``; a click matching several booking rows repeats.
    """
    ce = clicks_enriched(clicks, impressions)
    b = bookings.select("booking_id", F.col("total_price_usd").alias("booking_revenue"), "room_type", "payment_method")
    return left_join_spread(ce, b, "booking_id", ["booking_revenue", "room_type", "payment_method"])


def impression_funnel(impressions: DataFrame, clicks: DataFrame, bookings: DataFrame) -> DataFrame:
    """Every staged impression with its clicks and their attributed bookings.

    Impressions left-joined to clicks on ``impression_id``, then to
    ``booking_ads_joined`` on ``click_id``: one row per combination of
    matching rows; an unclicked impression gives one row with NULL click
    fields.
    """
    imp_cols = ["impression_id", "event_timestamp", *IMPRESSION_DETAILS[:-1], "bid_amount_usd"]
    i = impressions.select(*imp_cols)
    c = clicks.select("impression_id", "click_id", "led_to_booking", "booking_id")
    ic = i.join(c, "impression_id", "left")
    joined = booking_ads_joined(clicks, impressions, bookings).select("click_id", "booking_revenue")
    return left_join_spread(ic, joined, "click_id", ["booking_revenue"]).select(
        "impression_id",
        "event_timestamp",
        "partner_id",
        "partner_name",
        "placement",
        "hotel_name",
        "country",
        "bid_amount_usd",
        "click_id",
        "led_to_booking",
        "booking_id",
        "booking_revenue",
    )
