"""Jobs over the delivered booking event stream (``booking_events``), in batch form.

Each consumer of the stream (fraud detection, analytics, notifications,
warehouse) validates every message, dead-letters the rejects under its own
name and keeps its own state. The functions here compute each consumer's
result over the whole delivered stream; ``lodgeflow.streaming`` runs the same
logic continuously.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.operators import fraud, quality, reshape, validation, warehouse
from lodgeflow.operators.ordering import rank_rows, top_k
from lodgeflow.plans.ads import AdTables
from lodgeflow.sources import score_store, sinks
from lodgeflow.session import scratch_path
from lodgeflow.sources.tables import read_raw

UTC = dt.timezone.utc
FRAUD_CONSUMER = "fraud-detection-service"
ANALYTICS_CONSUMER = "analytics-service"
NOTIFICATION_CONSUMER = "notification-service"
WAREHOUSE_CONSUMER = "warehouse-service"
UNPARSEABLE_TIME = "unparseable timestamp"


def messages(spark: SparkSession, root: str) -> DataFrame:
    """The delivered messages with their declared schema."""
    return read_raw(spark, "booking_events", root)


def decoded(spark: SparkSession, root: str) -> DataFrame:
    return validation.decode_events(messages(spark, root))


def decoded_once(spark: SparkSession, root: str) -> DataFrame:
    """The decoded messages as a stored table, for consumers that need both results and dead letters."""
    return _stored(decoded(spark, root), "decoded_events")


def timed(events: DataFrame) -> DataFrame:
    """Accepted messages whose timestamp parses; the stateful consumers work on these."""
    return events.where(F.col("is_valid") & F.col("event_time").isNotNull())


def valid_events(spark: SparkSession, root: str) -> DataFrame:
    """Accepted messages, every delivered copy included."""
    return decoded(spark, root).where(F.col("is_valid"))


def validate_booking_events(spark: SparkSession, root: str) -> DataFrame:
    """Every message with its validation errors, in schema order; valid ones have none."""
    return decoded(spark, root).select("partition_id", "msg_offset", "is_valid", "errors")


def dead_letters(d: DataFrame, consumer: str, reject_untimed: bool = False) -> DataFrame:
    """A consumer's dead letters among decoded messages: rejected ones, and with ``reject_untimed`` valid ones without a time."""
    err = validation.error_text(F.col("errors"))
    if reject_untimed:
        err = F.when(F.col("is_valid"), F.lit(UNPARSEABLE_TIME)).otherwise(err)
        bad = d.where(~F.col("is_valid") | F.col("event_time").isNull())
    else:
        bad = d.where(~F.col("is_valid"))
    return sinks.dead_letter(bad.withColumn("error", err), consumer)


def _stored(df: DataFrame, name: str, partition_col: str | None = None) -> DataFrame:
    """Write ``df`` as a new table under the checkpoint root and return the stored rows."""
    path = scratch_path(df.sparkSession, name)
    writer = (sinks.by_partition(df, partition_col) if partition_col else df).write
    (writer.partitionBy(partition_col) if partition_col else writer).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def fraud_dead_letters(spark: SparkSession, root: str) -> DataFrame:
    """The fraud consumer's dead letters: rejected messages, and valid ones whose timestamp does not parse."""
    return _stored(dead_letters(decoded(spark, root), FRAUD_CONSUMER, reject_untimed=True), "fraud_dead_letters")


def dead_letter_events(spark: SparkSession, root: str, consumer: str = FRAUD_CONSUMER) -> DataFrame:
    """Rejected messages wrapped with their error text and the consumer's name.

    Appended to a dead-letter table under the checkpoint root; returns the
    stored rows.
    """
    path = scratch_path(spark, "dead_letters")
    dead_letters(decoded(spark, root), consumer).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def published(spark: SparkSession, root: str) -> DataFrame:
    """The accepted messages, each with its own JSON text as ``payload``.

    Line ends, which JSON has only between its parts, become spaces, so that a
    message is one line.
    """
    v = valid_events(spark, root)
    return v.select("partition_id", "msg_offset", "booking_id", F.translate("value", "\r\n", "  ").alias("payload"))


def publish_valid_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish the accepted messages as JSON text, one message per line, into the folder ``out``.

    ``out`` defaults to a new folder under the checkpoint root. Returns the
    published messages with their positions.
    """
    path = out or scratch_path(spark, "published")
    stored = scratch_path(spark, "published_positions")
    published(spark, root).write.parquet(stored)
    rows = spark.read.parquet(stored)
    rows.select(F.col("payload").alias("value")).write.mode("append").text(path)
    return rows


def _deduped(events: DataFrame, ttl: dt.timedelta) -> DataFrame:
    cols = [
        "booking_id",
        "event_time",
        "partition_id",
        "msg_offset",
        "user_id",
        "total_price_usd",
        "payment_method",
        "hotel_name",
        "check_in_date",
    ]
    return fraud.ttl_dedup(timed(events).select(*cols), "booking_id", "event_time", ttl)


def ttl_dedup_bookings(spark: SparkSession, root: str, ttl: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Booking events with redeliveries dropped until 24 hours after the last kept one."""
    return _deduped(decoded(spark, root), ttl).select("booking_id", "event_time", "partition_id", "msg_offset", "user_id")


def _velocity(events: DataFrame, gap: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    return fraud.user_velocity(_deduped(events, dt.timedelta(hours=24)), "user_id", "event_time", gap)


def user_booking_velocity(spark: SparkSession, root: str, gap: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Each kept booking's position in its user's session (a gap over one hour starts a new one)."""
    return _velocity(decoded(spark, root), gap).select(
        "user_id", "booking_id", "event_time", "partition_id", "msg_offset", "user_booking_count"
    )


def fraud_scores(events: DataFrame) -> DataFrame:
    """The risk score of each newly seen booking among decoded messages."""
    scored = fraud.score_bookings(_velocity(events))
    return scored.select(
        "booking_id",
        "event_time",
        "user_id",
        "risk",
        "reasons",
        F.col("total_price_usd").alias("price"),
        "payment_method",
        "user_booking_count",
    )


def fraud_risk_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Risk of each newly seen booking from its price and the user's session velocity.

    Stores the scores and the consumer's dead letters.
    """
    events = decoded_once(spark, root)
    _stored(dead_letters(events, FRAUD_CONSUMER, reject_untimed=True), "fraud_dead_letters")
    return _stored(fraud_scores(events), "risk_scores")


ALLOWED_LATENESS = dt.timedelta(minutes=60)


def fraud_message_outcomes(spark: SparkSession, root: str, lateness: dt.timedelta = ALLOWED_LATENESS) -> DataFrame:
    """What the fraud consumer does with every message: ``scored``, ``repeated``, ``late`` or ``dead_letter``.

    A message that is received more than ``lateness`` after its event time is
    late. Late messages are stored as they came and have no say in what counts
    as repeated.
    """
    events = decoded_once(spark, root)
    is_late = validation.is_late(lateness)
    punctual = timed(events).where(~is_late)
    _stored(timed(events).where(is_late).select("partition_id", "msg_offset", "received_at", "value"), "late_events")
    kept = _deduped(punctual, dt.timedelta(hours=24)).select("partition_id", "msg_offset", F.lit(True).alias("kept"))
    dead = ~F.col("is_valid") | F.col("event_time").isNull()
    outcome = F.when(dead, "dead_letter").when(is_late, "late").when(F.col("kept").isNull(), "repeated").otherwise("scored")
    return events.join(kept, ["partition_id", "msg_offset"], "left").select(
        "partition_id", "msg_offset", F.when(~dead, F.col("booking_id")).alias("booking_id"), F.when(~dead, F.col("event_time")).alias("event_time"), outcome.alias("outcome")
    )


LOOKUP_AS_OF = dt.datetime(2025, 10, 15, tzinfo=UTC)


def live_risk_lookup(spark: SparkSession, root: str, as_of: dt.datetime = LOOKUP_AS_OF) -> DataFrame:
    """The fraud score of each booking still live (scored within 24 hours) at ``as_of``."""
    live = fraud.live_risk_scores(fraud_scores(decoded(spark, root)), as_of)
    return live.select(
        "booking_id", "risk", "reasons", "price", "payment_method", "user_booking_count", F.col("event_time").alias("scored_at")
    )


def risk_at_redelivery(spark: SparkSession, root: str) -> DataFrame:
    """The stored fraud score that each valid message finds for its booking when it is received.

    Shows what a service that asks for the score on every delivery would be
    told: redeliveries and corrections mostly find a score, and messages from
    before their own event time or after the score's expiry find none.
    """
    events = decoded_once(spark, root)
    path = scratch_path(spark, "score_store")
    score_store.store(fraud_scores(events), path)
    asked = events.where("is_valid").select("partition_id", "msg_offset", "booking_id", "received_at")
    return score_store.scores_at(asked, spark.read.parquet(path), "received_at")


def running_hotel_totals(spark: SparkSession, root: str) -> DataFrame:
    """All-time revenue and booking count per hotel over every delivered valid message; stores the rejected ones."""
    events = decoded_once(spark, root)
    _stored(dead_letters(events, ANALYTICS_CONSUMER), "analytics_dead_letters")
    return fraud.running_hotel_totals(events.where("is_valid"))


def booking_notification_outbox(spark: SparkSession, root: str, ttl: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """One confirmation per booking, redeliveries suppressed for seven days; stores the outbox and the dead letters."""
    events = decoded_once(spark, root)
    _stored(dead_letters(events, NOTIFICATION_CONSUMER, reject_untimed=True), "notification_dead_letters")
    return _stored(fraud.notification_outbox(timed(events), ttl), "outbox")


# Offsets per bucket when checking a partition's sequence, so one partition spreads over many tasks.
OFFSET_BUCKET = 1 << 20


def offset_sequence_check(spark: SparkSession, root: str) -> DataFrame:
    """Messages whose offset is not the previous offset of their partition plus one."""
    m = messages(spark, root).select("partition_id", "msg_offset")
    bad = quality.sequential_values(
        m, "msg_offset", 1, None, ["partition_id"], bucket=F.floor(F.col("msg_offset") / F.lit(OFFSET_BUCKET))
    )
    return bad.select("partition_id", "msg_offset", F.col("previous_msg_offset").alias("previous_offset"))


def warehouse_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Load the warehouse: one row per booking id, first arrival winning.

    Stores the bookings, their three daily summaries, partitioned by day, and
    the rejected messages; returns the stored bookings.
    """
    events = decoded_once(spark, root)
    _stored(dead_letters(events, WAREHOUSE_CONSUMER), "warehouse_dead_letters")
    bookings = _stored(warehouse.warehouse_bookings(events.where("is_valid")), "warehouse_bookings")
    for name, summary in warehouse.SUMMARIES.items():
        _stored(summary(bookings.drop("ingested_at")), name, "stat_date")
    return bookings


def _bookings(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.warehouse_bookings(valid_events(spark, root)).drop("ingested_at")


def daily_hotel_stats(spark: SparkSession, root: str) -> DataFrame:
    """Daily bookings, revenue, average and maximum price per hotel."""
    return _stored(warehouse.daily_hotel_stats(_bookings(spark, root)), "daily_hotel_stats", "stat_date")


def payment_method_stats(spark: SparkSession, root: str) -> DataFrame:
    """Daily booking count and revenue per payment method."""
    return _stored(warehouse.payment_method_stats(_bookings(spark, root)), "payment_method_stats", "stat_date")


def country_stats(spark: SparkSession, root: str) -> DataFrame:
    """Daily booking count and revenue per user country."""
    return _stored(warehouse.country_stats(_bookings(spark, root)), "country_stats", "stat_date")


def warehouse_total(spark: SparkSession, root: str) -> DataFrame:
    """The number of de-duplicated bookings in the warehouse."""
    return warehouse.warehouse_total(_bookings(spark, root))


def hotel_revenue_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Daily hotel summary rows by revenue, highest first."""
    return rank_rows(daily_hotel_stats(spark, root), [("total_revenue", "desc"), "stat_date", "hotel_name"])


def payment_method_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Daily payment-method summary rows by booking count, highest first."""
    return rank_rows(payment_method_stats(spark, root), [("booking_count", "desc"), "stat_date", "payment_method"])


def top_countries(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` daily country summary rows with the most bookings."""
    return top_k(country_stats(spark, root), [("booking_count", "desc"), "stat_date", "country"], k)


def empty_hotel_names(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse bookings whose hotel name is empty after trimming."""
    return quality.not_empty_string(_bookings(spark, root), "hotel_name").select("booking_id", "hotel_name")


def blank_strings_to_null(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse bookings with every empty string turned into NULL."""
    return reshape.blank_to_null(_bookings(spark, root))


def booking_union(spark: SparkSession, root: str) -> DataFrame:
    """Batch-staged and stream-warehouse bookings in one table over the superset of their columns."""
    stg = AdTables(spark, root).bookings
    return reshape.union_relations(
        [("stg_bookings", stg), ("warehouse_bookings", _bookings(spark, root))],
        column_override={"total_price_usd": "double"},
        exclude=["event_timestamp", "check_in_date", "check_out_date", "loaded_at"],
        source_column_name="source_relation",
    )


def revenue_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue per hotel from the batch bookings against the stream warehouse."""
    from lodgeflow.functions.numeric import safe_add, safe_subtract

    batch = (
        AdTables(spark, root)
        .bookings.groupBy(F.to_date("event_timestamp").alias("stat_date"), "hotel_name")
        .agg(F.sum(F.col("total_price_usd").cast("double")).alias("batch_revenue"))
    )
    stream = daily_hotel_stats(spark, root).select("stat_date", "hotel_name", F.col("total_revenue").alias("stream_revenue"))
    keys = ["stat_date", "hotel_name"]
    s = stream.select(*[F.col(k).alias(f"__s_{k}") for k in keys], "stream_revenue")
    cond = batch["stat_date"].eqNullSafe(s["__s_stat_date"]) & batch["hotel_name"].eqNullSafe(s["__s_hotel_name"])
    j = batch.join(s, cond, "full_outer")
    return j.select(
        F.coalesce("stat_date", "__s_stat_date").alias("stat_date"),
        F.coalesce("hotel_name", "__s_hotel_name").alias("hotel_name"),
        "batch_revenue",
        "stream_revenue",
        safe_add(["batch_revenue", "stream_revenue"]).alias("combined_revenue"),
        safe_subtract(["batch_revenue", "stream_revenue"]).alias("revenue_gap"),
    )


def warehouse_today_refresh(spark: SparkSession, root: str, today: dt.date | None = None) -> DataFrame:
    """The warehouse under the "today" refresh mode: only the current day's summaries are rewritten.

    The messages are ingested in arrival-day batches; after each batch only
    the summaries of that batch's arrival day (the consumer's "today") are
    rewritten. Late events are stored but their days never summarised.
    Returns the hotel summaries that are left.
    """
    valid = valid_events(spark, root)
    bookings = warehouse.warehouse_bookings(valid)
    first_day = valid.select("booking_id", *warehouse.ARRIVAL_ORDER).withColumn("__today", F.to_date("received_at"))
    arrivals = sinks.first_per_key(first_day, "booking_id", warehouse.ARRIVAL_ORDER).select("booking_id", "__today")
    stored = bookings.join(arrivals, "booking_id")
    # A day's summary is written when that day is "today" and covers the bookings that arrived by then.
    dated = stored.withColumn("stat_date", warehouse.stat_date(F.col("event_timestamp")))
    refreshed = dated.where(F.col("stat_date").isNotNull() & (F.col("__today") <= F.col("stat_date")))
    days_with_batches = messages(spark, root).select(F.to_date("received_at").alias("stat_date")).distinct()
    summarised = refreshed.join(days_with_batches, "stat_date", "left_semi")
    if today is not None:
        summarised = summarised.where(F.col("stat_date") <= F.lit(today))
    return warehouse.daily_hotel_stats(summarised.drop("stat_date"))
