"""The stream warehouse: de-duplicated bookings and their daily summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.operators.validation import event_time
from lodgeflow.sources.sinks import first_per_key

WAREHOUSE_COLUMNS = [
    "booking_id",
    "event_timestamp",
    "user_id",
    "hotel_name",
    "room_type",
    "check_in_date",
    "check_out_date",
    "total_price_usd",
    "payment_method",
    "country_of_user",
]
ARRIVAL_ORDER = ["received_at", "partition_id", "msg_offset"]


def warehouse_rows(valid: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """Valid events as warehouse rows: the timestamp text as sent, dates as text, price as a double."""
    return valid.select(
        "booking_id",
        F.col("timestamp").alias("event_timestamp"),
        *WAREHOUSE_COLUMNS[2:],
        (ingested_at if ingested_at is not None else F.current_timestamp()).alias("ingested_at"),
    )


def warehouse_bookings(valid: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """One row per booking id: the first arrival (``received_at``, partition, offset) wins."""
    first = first_per_key(valid.select(*ARRIVAL_ORDER, *[c for c in valid.columns if c not in ARRIVAL_ORDER]), "booking_id", ARRIVAL_ORDER)
    return warehouse_rows(first, ingested_at)


def stat_date(event_timestamp: Column) -> Column:
    """The UTC day of the event time text; NULL when it does not parse."""
    return F.to_date(event_time(event_timestamp))


def _dated(bookings: DataFrame) -> DataFrame:
    return bookings.withColumn("stat_date", stat_date(F.col("event_timestamp"))).where(F.col("stat_date").isNotNull())


def daily_hotel_stats(bookings: DataFrame) -> DataFrame:
    """Per UTC day and hotel: bookings, revenue, average and maximum price (unrounded)."""
    return _dated(bookings).groupBy("stat_date", "hotel_name").agg(
        F.count(F.lit(1)).alias("total_bookings"),
        F.sum("total_price_usd").alias("total_revenue"),
        F.avg("total_price_usd").alias("avg_price"),
        F.max("total_price_usd").alias("max_price"),
    )


def payment_method_stats(bookings: DataFrame) -> DataFrame:
    """Per UTC day and payment method: booking count and revenue."""
    return _dated(bookings).groupBy("stat_date", "payment_method").agg(
        F.count(F.lit(1)).alias("booking_count"), F.sum("total_price_usd").alias("total_revenue")
    )


def country_stats(bookings: DataFrame) -> DataFrame:
    """Per UTC day and user country: booking count and revenue."""
    return (
        _dated(bookings)
        .groupBy("stat_date", F.col("country_of_user").alias("country"))
        .agg(F.count(F.lit(1)).alias("booking_count"), F.sum("total_price_usd").alias("total_revenue"))
    )


SUMMARIES = {
    "daily_hotel_stats": daily_hotel_stats,
    "payment_method_stats": payment_method_stats,
    "country_stats": country_stats,
}


def _summary_rows(bookings: DataFrame) -> DataFrame:
    """Each booking once for every summary, with ``hotel_price`` where that is the hotels'."""
    kinds = [("daily_hotel_stats", "hotel_name"), ("payment_method_stats", "payment_method"), ("country_stats", "country_of_user")]
    kind = F.explode(F.array(*[F.struct(F.lit(name).alias("summary"), F.col(c).alias("group_value")) for name, c in kinds]))
    rows = bookings.where("stat_date is not null").select("stat_date", "total_price_usd", kind.alias("kind"))
    return rows.select("kind.*", "stat_date", "total_price_usd", F.when(F.col("kind.summary") == "daily_hotel_stats", F.col("total_price_usd")).alias("hotel_price"))


SUMMARY_KEY = ["summary", "stat_date", "group_value"]


def all_summaries(bookings: DataFrame) -> DataFrame:
    """The rows of all three daily summaries in one table, from bookings with their ``stat_date``.

    ``summary`` names the summary and ``group_value`` the hotel, payment method
    or country; only hotels have an average and a maximum price.
    """
    return _summary_rows(bookings).groupBy(*SUMMARY_KEY).agg(
        F.count(F.lit(1)).alias("booking_count"), F.sum("total_price_usd").alias("total_revenue"), F.avg("hotel_price").alias("avg_price"), F.max("hotel_price").alias("max_price")
    )


def partial_summaries(bookings: DataFrame) -> DataFrame:
    """What ``bookings`` add to the daily summaries, in sums that ``merged_summaries`` can add up."""
    return _summary_rows(bookings).groupBy(*SUMMARY_KEY).agg(
        F.count(F.lit(1)).alias("booking_count"), F.sum("total_price_usd").alias("total_revenue"),
        F.sum("hotel_price").alias("price_sum"), F.count("hotel_price").alias("price_count"), F.max("hotel_price").alias("max_price"),
    )


def merged_summaries(partials: DataFrame) -> DataFrame:
    """The rows of ``all_summaries`` from partial sums, with the number of ``loads`` that each comes from."""
    return partials.groupBy(*SUMMARY_KEY).agg(
        F.sum("booking_count").alias("booking_count"), F.sum("total_revenue").alias("total_revenue"),
        F.try_divide(F.sum("price_sum"), F.sum("price_count")).alias("avg_price"), F.max("max_price").alias("max_price"), F.count(F.lit(1)).alias("loads"),
    )


def warehouse_total(bookings: DataFrame) -> DataFrame:
    """The number of de-duplicated bookings."""
    return bookings.agg(F.count(F.lit(1)).alias("total_bookings"))
