"""Declared schemas and value domains of the raw tables and the booking event."""

from __future__ import annotations

from pyspark.sql import types as T

RAW_BOOKINGS = T.StructType(
    [
        T.StructField("booking_id", T.StringType()),
        T.StructField("event_timestamp", T.TimestampType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("hotel_name", T.StringType()),
        T.StructField("room_type", T.StringType()),
        T.StructField("check_in_date", T.DateType()),
        T.StructField("check_out_date", T.DateType()),
        T.StructField("total_price_usd", T.DecimalType(10, 2)),
        T.StructField("payment_method", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

RAW_AD_IMPRESSIONS = T.StructType(
    [
        T.StructField("impression_id", T.StringType()),
        T.StructField("event_timestamp", T.TimestampType()),
        T.StructField("partner_id", T.StringType()),
        T.StructField("partner_name", T.StringType()),
        T.StructField("placement", T.StringType()),
        T.StructField("hotel_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("bid_amount_usd", T.DecimalType(10, 4)),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

RAW_AD_CLICKS = T.StructType(
    [
        T.StructField("click_id", T.StringType()),
        T.StructField("impression_id", T.StringType()),
        T.StructField("event_timestamp", T.TimestampType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("booking_id", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

HOTELS = T.StructType(
    [
        T.StructField("hotel_id", T.LongType()),
        T.StructField("hotel_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

LANDING_HITS = T.StructType(
    [
        T.StructField("hit_id", T.LongType()),
        T.StructField("click_id", T.StringType()),
        T.StructField("hit_at", T.TimestampType()),
        T.StructField("url", T.StringType()),
        T.StructField("referrer", T.StringType()),
    ]
)

# One delivered message of the booking event stream: its position and its JSON text.
BOOKING_MESSAGES = T.StructType(
    [
        T.StructField("partition_id", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

RAW_TABLES = {
    "raw_bookings": RAW_BOOKINGS,
    "ad_impressions": RAW_AD_IMPRESSIONS,
    "ad_clicks": RAW_AD_CLICKS,
    "hotels": HOTELS,
    "landing_hits": LANDING_HITS,
    "booking_events": BOOKING_MESSAGES,
}

# Fields of a booking event, in schema order; every one is required.
EVENT_FIELDS = [
    "booking_id",
    "timestamp",
    "user_id",
    "hotel_name",
    "room_type",
    "check_in_date",
    "check_out_date",
    "total_price_usd",
    "payment_method",
    "country_of_user",
]

# Accepted room types and payment methods of a booking event (case-sensitive).
ROOM_TYPES = ["Standard", "Deluxe", "Suite"]
PAYMENT_METHODS = ["credit_card", "paypal", "debit_card"]
