"""Replays of the delivered event stream in order of arrival.

These jobs run a consumer over its own stored tables, load after load, as in
production. Every day of arrival is a batch of its own; a load takes the days
of a month together, which gives what loading them one by one would give.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.operators import validation, warehouse
from lodgeflow.plans.booking_events import WAREHOUSE_CONSUMER, messages
from lodgeflow.session import join_path, scratch_path
from lodgeflow.sources import offsets, sinks
from lodgeflow.streaming import running_warehouse

BOOKINGS = "booking_id string, event_timestamp string, user_id string, hotel_name string, room_type string, check_in_date string, check_out_date string, total_price_usd double, payment_method string, country_of_user string, ingested_at timestamp, arrival_day date, stat_date date"


def arrival_months(delivered: DataFrame, name: str) -> Iterator[DataFrame]:
    """The messages with their UTC ``arrival_day``, a month of days at a time, oldest first.

    They are stored by month once, so that each load reads its own only.
    """
    path = scratch_path(delivered.sparkSession, name)
    dated = delivered.withColumn("arrival_day", F.to_date("received_at")).withColumn("month", F.trunc("arrival_day", "month"))
    sinks.by_partition(dated, "month").write.partitionBy("month").parquet(path)
    stored = delivered.sparkSession.read.parquet(path)
    for (month,) in sorted(stored.select("month").distinct().collect()):
        yield stored.where(F.col("month") == month).drop("month")


def load_arrivals(batch: DataFrame, out: str) -> None:
    """Load decoded messages with their ``arrival_day`` into the warehouse under ``out``.

    Days that ``loaded_days`` lists are skipped. Bookings that the warehouse
    lacks are appended, each with the day it first arrived, then the summaries
    of all event days among the valid messages are rewritten from the stored
    bookings. The days are listed last, so a load that failed can be repeated,
    and what it had appended already is not appended again.
    """
    spark = batch.sparkSession
    bookings, done = join_path(out, "bookings"), join_path(out, "loaded_days")
    if sinks.table_exists(spark, done):
        batch = batch.join(spark.read.schema("arrival_day date").parquet(done), "arrival_day", "left_anti")
    days = [r[0] for r in batch.select("arrival_day").distinct().collect()]
    if not days:
        return
    valid = batch.where("is_valid")
    touched = [r[0] for r in valid.select(F.to_date("event_time")).where("event_time is not null").distinct().collect()]
    first = sinks.first_per_key(valid, "booking_id", warehouse.ARRIVAL_ORDER)
    if sinks.table_exists(spark, bookings):
        first = first.join(spark.read.schema(BOOKINGS).parquet(bookings).select("booking_id"), "booking_id", "left_anti")
    new = first.select("booking_id", F.col("timestamp").alias("event_timestamp"), *warehouse.WAREHOUSE_COLUMNS[2:], F.current_timestamp().alias("ingested_at"), "arrival_day", F.to_date("event_time").alias("stat_date"))
    sinks.by_partition(new, "stat_date").write.mode("append").partitionBy("stat_date").parquet(bookings)
    if touched:
        stored = spark.read.schema(BOOKINGS).parquet(bookings).where(F.col("stat_date").isin(touched))
        sinks.replace_partitions(warehouse.all_summaries(stored), join_path(out, "summaries"), "stat_date")
    spark.createDataFrame([(day,) for day in days], "arrival_day date").coalesce(1).write.mode("append").parquet(done)


def replay_warehouse(spark: SparkSession, root: str, out: str) -> None:
    """Load the stream into the warehouse under ``out`` in order of arrival; rejected messages go to ``dead_letters``."""
    for batch in arrival_months(validation.decode_events(messages(spark, root)), "decoded_events"):
        letters = batch.where(~F.col("is_valid")).withColumn("error", validation.error_text(F.col("errors")))
        days = letters.select("partition_id", "msg_offset", "arrival_day")
        letters = sinks.dead_letter(letters, WAREHOUSE_CONSUMER).join(days, ["partition_id", "msg_offset"])
        sinks.replace_partitions(letters, join_path(out, "dead_letters"), "arrival_day")
        load_arrivals(batch, out)


def warehouse_touched_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The daily summaries after a replay that refreshes every day a batch touches, beside what "today only" would leave.

    ``today_booking_count`` counts the bookings that had arrived when their own
    day was last refreshed as the current one: those received on or before it,
    and none if no message was received on that day.
    """
    out = scratch_path(spark, "warehouse")
    replay_warehouse(spark, root, out)
    days = spark.read.parquet(join_path(out, "loaded_days")).select(F.col("arrival_day").alias("stat_date"))
    bookings = spark.read.schema(BOOKINGS).parquet(join_path(out, "bookings"))
    by_then = warehouse.all_summaries(bookings.where("arrival_day <= stat_date").join(days, "stat_date", "left_semi"))
    by_then = by_then.select(F.col("summary").alias("own_summary"), F.col("stat_date").alias("own_date"), F.col("group_value").alias("own_value"), F.col("booking_count").alias("today"))
    rows = spark.read.parquet(join_path(out, "summaries"))
    same = (F.col("summary") == F.col("own_summary")) & (F.col("stat_date") == F.col("own_date")) & F.col("group_value").eqNullSafe(F.col("own_value"))
    return rows.join(by_then, same, "left").select("summary", "stat_date", "group_value", "booking_count", "total_revenue", "avg_price", "max_price",
                                                   F.coalesce("today", F.lit(0)).cast("bigint").alias("today_booking_count"))


def warehouse_running_summaries(spark: SparkSession, root: str) -> DataFrame:
    """The daily summaries after a replay in which each load only adds its new bookings' sums.

    ``loads`` above 1 marks rows that a later month's arrivals still changed.
    """
    out = scratch_path(spark, "running_warehouse")
    for load_id, batch in enumerate(arrival_months(validation.decode_events(messages(spark, root)), "decoded_events")):
        running_warehouse.add_load(batch, load_id, out)
    return running_warehouse.summaries(spark, out)


def stream_offset_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Which offsets each daily run of a consumer reads per partition, with those that are missing or come too late."""
    ledger = scratch_path(spark, "offset_ledger")
    for delivered in arrival_months(messages(spark, root).select("partition_id", "msg_offset", "received_at"), "delivered_offsets"):
        offsets.read_new_messages(delivered.withColumnRenamed("arrival_day", "run_date"), ledger)
    return spark.read.schema(offsets.LEDGER).parquet(ledger)
