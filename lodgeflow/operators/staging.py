"""Staging: filter and tidy the raw batch tables, one row per kept raw row."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stg_bookings(raw: DataFrame) -> DataFrame:
    """Bookings with an id and a non-negative price; text trimmed, ``nights`` added.

    ``hotel_name`` and ``country`` lose surrounding spaces, ``payment_method``
    is trimmed and lower-cased, ``room_type`` is left as sent. ``nights`` is
    the day difference of the stay dates and may be zero or negative. Repeated
    rows are kept.
    """
    return raw.where(F.col("booking_id").isNotNull() & (F.col("total_price_usd") >= 0)).select(
        "booking_id",
        "event_timestamp",
        "user_id",
        F.trim("hotel_name").alias("hotel_name"),
        "room_type",
        "check_in_date",
        "check_out_date",
        F.datediff("check_out_date", "check_in_date").cast("int").alias("nights"),
        "total_price_usd",
        F.lower(F.trim("payment_method")).alias("payment_method"),
        F.trim("country").alias("country"),
        "loaded_at",
    )


def stg_ad_impressions(raw: DataFrame) -> DataFrame:
    """Impressions with an id and a non-negative bid; names trimmed, placement lower-cased."""
    return raw.where(F.col("impression_id").isNotNull() & (F.col("bid_amount_usd") >= 0)).select(
        "impression_id",
        "event_timestamp",
        "partner_id",
        F.trim("partner_name").alias("partner_name"),
        F.lower(F.trim("placement")).alias("placement"),
        F.trim("hotel_name").alias("hotel_name"),
        F.trim("country").alias("country"),
        "bid_amount_usd",
        "loaded_at",
    )


def stg_ad_clicks(raw: DataFrame) -> DataFrame:
    """Clicks with an id, flagged ``led_to_booking`` when they name a booking."""
    return raw.where(F.col("click_id").isNotNull()).select(
        "click_id",
        "impression_id",
        "event_timestamp",
        "user_id",
        "booking_id",
        F.col("booking_id").isNotNull().alias("led_to_booking"),
        "loaded_at",
    )


def latest_day(target: DataFrame, date_col: str = "report_date"):
    """The greatest ``date_col`` of a target table, or None when it is empty.

    One scalar comes back to the driver so that the filter built from it can
    be pushed into the scan of the source table.
    """
    return target.agg(F.max(date_col)).first()[0]


def incremental_filter(df: DataFrame, ts_col: str, latest: dt.date | None, inclusive: bool = False) -> DataFrame:
    """Rows strictly after midnight (UTC) of ``latest``; none when ``latest`` is None.

    ``inclusive=True`` keeps rows at exactly midnight too (a lookback that
    recomputes the whole latest day).
    """
    if latest is None:
        return df.where(F.lit(False))
    bound = F.lit(dt.datetime(latest.year, latest.month, latest.day, tzinfo=dt.timezone.utc))
    cond = F.col(ts_col) >= bound if inclusive else F.col(ts_col) > bound
    return df.where(cond)
