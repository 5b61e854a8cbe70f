"""Structured Streaming consumers of the booking event stream.

Each consumer reads the stream with its fixed schema, validates every
message, dead-letters the rejects under its own name and keeps its state in
its own checkpoint, so it resumes where it stopped:

* fraud detection - TTL de-duplication per booking, then session velocity per
  user, scored and appended to a risk-score table (two chained queries, as one
  query may hold one keyed state of this kind);
* analytics - running revenue and booking count per hotel;
* notifications - one confirmation per booking into an outbox table;
* warehouse - de-duplicated bookings plus daily summaries, per micro-batch.

Event time drives expiry and ``watermark`` bounds the state. Messages received
more than ``lateness`` after their event time are appended to a table of their
own, text unchanged, before they reach the state, so that none is lost unseen.
Keep ``watermark`` at least as long as ``lateness``, plus what partitions may
lag behind each other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lodgeflow.operators import fraud, validation, warehouse
from lodgeflow.schemas import BOOKING_MESSAGES
from lodgeflow.session import join_path, use_utc
from lodgeflow.sources import releases, score_store, sinks
from lodgeflow.streaming.state import session_count_state, ttl_dedup_state

UNPARSEABLE_TIME = "unparseable timestamp"


def read_booking_stream(
    spark: SparkSession, location: str | None = None, format: str = "parquet", options: dict | None = None
) -> DataFrame:
    """The booking message stream as ``partition_id, msg_offset, received_at, value``.

    ``format="kafka"`` subscribes with ``options`` (``kafka.bootstrap.servers``,
    ``subscribe``...) and maps the Kafka columns; file formats read
    ``location`` with the declared schema.
    """
    use_utc(spark)
    options = dict(options or {})
    if format == "kafka":
        raw = spark.readStream.format("kafka").options(**options).load()
        return raw.select(
            F.col("partition").cast("int").alias("partition_id"),
            F.col("offset").cast("bigint").alias("msg_offset"),
            F.col("timestamp").alias("received_at"),
            F.col("value").cast("string").alias("value"),
        )
    return spark.readStream.schema(BOOKING_MESSAGES).format(format).options(**options).load(location)


def publish_events(decoded: DataFrame, path: str, checkpoint: str, format: str = "json", options: dict | None = None) -> StreamingQuery:
    """Publish only the valid messages, as JSON text in ``value`` (to Kafka or a folder)."""
    out = decoded.where(F.col("is_valid")).select(
        F.col("booking_id").alias("key"), F.translate("value", "\r\n", "  ").alias("value")
    )
    w = out.writeStream.format(format).options(**(options or {})).option("checkpointLocation", checkpoint)
    return w.start() if format == "kafka" else w.start(path)


def _dead_letter_query(decoded: DataFrame, consumer: str, out: str, checkpoint: str, untimed: bool, trigger: dict) -> StreamingQuery:
    err = validation.error_text(F.col("errors"))
    if untimed:
        bad = decoded.where(~F.col("is_valid") | F.col("event_time").isNull())
        err = F.when(F.col("is_valid"), F.lit(UNPARSEABLE_TIME)).otherwise(err)
    else:
        bad = decoded.where(~F.col("is_valid"))
    letters = sinks.dead_letter(bad.withColumn("error", err), consumer)
    return (
        letters.writeStream.format("parquet")
        .option("checkpointLocation", join_path(checkpoint, "dead_letters", consumer))
        .trigger(**trigger)
        .start(join_path(out, "dead_letters", consumer))
    )


def _late_query(decoded: DataFrame, consumer: str, lateness: dt.timedelta, out: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    late = decoded.where(F.col("is_valid") & validation.is_late(lateness)).select("partition_id", "msg_offset", "received_at", "value")
    return (
        late.writeStream.format("parquet")
        .option("checkpointLocation", join_path(checkpoint, "late", consumer))
        .trigger(**trigger)
        .start(join_path(out, "late", consumer))
    )


KEPT = T.StructType(
    [
        T.StructField("booking_id", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("partition_id", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("total_price_usd", T.DoubleType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("hotel_name", T.StringType()),
        T.StructField("check_in_date", T.StringType()),
    ]
)


def _kept_events(decoded: DataFrame, ttl: dt.timedelta, watermark: str, lateness: dt.timedelta) -> DataFrame:
    timed = decoded.where(F.col("is_valid") & F.col("event_time").isNotNull() & ~validation.is_late(lateness)).select(*KEPT.fieldNames())
    return (
        timed.withWatermark("event_time", watermark)
        .groupBy("booking_id")
        .applyInPandasWithState(
            ttl_dedup_state(int(ttl.total_seconds()), ["partition_id", "msg_offset"]),
            KEPT,
            "last_kept timestamp",
            "append",
            "EventTimeTimeout",
        )
    )


def fraud_consumer(
    spark: SparkSession,
    source: DataFrame,
    out: str,
    checkpoint: str,
    watermark: str = "48 hours",
    ttl: dt.timedelta = dt.timedelta(hours=24),
    lateness: dt.timedelta = dt.timedelta(hours=48),
    trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Start the fraud consumer; scores are appended to ``out/risk_scores``.

    Query 1 keeps each booking's first event per 24 hours (``out/kept``);
    query 2 reads those as a stream, numbers them in the user's session and
    applies the risk rules. Rejected and untimed messages go to
    ``out/dead_letters/fraud-detection-service``, late ones to
    ``out/late/fraud-detection-service``.
    """
    trigger = trigger or {"availableNow": True}
    decoded = validation.decode_events(source)
    letters = _dead_letter_query(decoded, "fraud-detection-service", out, checkpoint, True, trigger)
    kept = (
        _kept_events(decoded, ttl, watermark, lateness)
        .writeStream.format("parquet")
        .option("checkpointLocation", join_path(checkpoint, "kept"))
        .trigger(**trigger)
        .start(join_path(out, "kept"))
    )
    return [letters, _late_query(decoded, "fraud-detection-service", lateness, out, checkpoint, trigger), kept]


SCORED_STATE = "count long, last timestamp"


def fraud_scoring_query(
    spark: SparkSession,
    out: str,
    checkpoint: str,
    watermark: str = "48 hours",
    gap: dt.timedelta = dt.timedelta(hours=1),
    trigger: dict | None = None,
) -> StreamingQuery:
    """The second fraud query: session velocity per user over the kept events, then scores.

    ``score_store.live_scores`` looks them up.
    """
    trigger = trigger or {"availableNow": True}
    kept = spark.readStream.schema(KEPT).parquet(join_path(out, "kept"))
    counted_schema = T.StructType([*KEPT.fields, T.StructField("user_booking_count", T.LongType())])
    counted = (
        kept.withWatermark("event_time", watermark)
        .groupBy("user_id")
        .applyInPandasWithState(
            session_count_state(int(gap.total_seconds()), ["booking_id", "partition_id", "msg_offset"]),
            counted_schema,
            SCORED_STATE,
            "append",
            "EventTimeTimeout",
        )
    )
    scores = fraud.score_bookings(counted).select(
        "booking_id",
        "event_time",
        "user_id",
        "risk",
        "reasons",
        F.col("total_price_usd").alias("price"),
        "payment_method",
        "user_booking_count",
    )
    return (
        score_store.by_day(scores).writeStream.format("parquet")
        .partitionBy(score_store.DAY)
        .option("checkpointLocation", join_path(checkpoint, "scores"))
        .trigger(**trigger)
        .start(join_path(out, "risk_scores"))
    )


def analytics_consumer(spark: SparkSession, source: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Running revenue and booking count per hotel; every valid delivery counts.

    The totals live in the query's state and are published as a new release
    of ``out/hotel_totals`` after each micro-batch.
    """
    trigger = trigger or {"availableNow": True}
    decoded = validation.decode_events(source)
    letters = _dead_letter_query(decoded, "analytics-service", out, checkpoint, False, trigger)
    totals = fraud.running_hotel_totals(decoded.where(F.col("is_valid")))
    target = join_path(out, "hotel_totals")

    def write(batch: DataFrame, batch_id: int) -> None:
        releases.publish(batch, target)

    q = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", join_path(checkpoint, "totals"))
        .trigger(**trigger)
        .start()
    )
    return [letters, q]


def notification_consumer(
    spark: SparkSession,
    source: DataFrame,
    out: str,
    checkpoint: str,
    watermark: str = "48 hours",
    ttl: dt.timedelta = dt.timedelta(days=7),
    lateness: dt.timedelta = dt.timedelta(hours=48),
    trigger: dict | None = None,
) -> list[StreamingQuery]:
    """One confirmation per booking into ``out/outbox``; redeliveries within ``ttl`` are suppressed.

    The file sink commits each micro-batch once, so a restart or a retried
    task writes no second notification.
    """
    trigger = trigger or {"availableNow": True}
    decoded = validation.decode_events(source)
    letters = _dead_letter_query(decoded, "notification-service", out, checkpoint, True, trigger)
    kept = _kept_events(decoded, ttl, watermark, lateness)
    outbox = kept.select(
        "booking_id",
        "event_time",
        "user_id",
        fraud.notification_message(F.col("user_id"), F.col("hotel_name"), F.col("check_in_date")).alias("message"),
    )
    q = (
        outbox.writeStream.format("parquet")
        .option("checkpointLocation", join_path(checkpoint, "outbox"))
        .trigger(**trigger)
        .start(join_path(out, "outbox"))
    )
    return [letters, _late_query(decoded, "notification-service", lateness, out, checkpoint, trigger), q]


def warehouse_batch(batch: DataFrame, batch_id: int, out: str, refresh: str = "touched", today: dt.date | None = None) -> None:
    """Load one micro-batch of decoded messages into the warehouse under ``out``.

    Rejects go to ``dead_letters/warehouse-service/batch_id=<id>`` (rewritten
    on replay). The first arrival of each unseen booking id is appended to
    ``bookings``, stored partitioned by the booking's UTC event day
    (``stat_date``), so refreshing a day reads only that day. Then the three
    daily summaries are recomputed for the days the batch touches
    (``refresh="touched"``, the default) or only for ``today``
    (``refresh="today"``), rewriting just those days. The days come from the
    incoming rows, before de-duplication, so a replay repairs the summaries.
    """
    spark = batch.sparkSession
    batch = batch.persist()
    now = dt.datetime.now(dt.timezone.utc)
    bad = batch.where(~F.col("is_valid")).withColumn("error", validation.error_text(F.col("errors")))
    sinks.dead_letter(bad, "warehouse-service", now).write.mode("overwrite").parquet(
        join_path(out, "dead_letters", "warehouse-service", f"batch_id={batch_id}")
    )
    path = join_path(out, "bookings")
    incoming = (
        warehouse.warehouse_bookings(batch.where(F.col("is_valid")), F.lit(now))
        .withColumn("stat_date", warehouse.stat_date(F.col("event_timestamp")))
        .persist()
    )
    if refresh == "today":
        days = [today or now.date()]
    else:
        days = [r.stat_date for r in incoming.select("stat_date").where(F.col("stat_date").isNotNull()).distinct().collect()]
    if sinks.table_exists(spark, path):
        seen = spark.read.parquet(path).select("booking_id")
        new = incoming.join(seen, "booking_id", "left_anti")
    else:
        new = incoming
    sinks.by_partition(new, "stat_date").write.mode("append").partitionBy("stat_date").parquet(path)
    incoming.unpersist()
    batch.unpersist()
    if not days:
        return
    stored = spark.read.parquet(path).where(F.col("stat_date").isin(days))
    for name, fn in warehouse.SUMMARIES.items():
        sinks.replace_partitions(fn(stored.drop("stat_date")), join_path(out, name), "stat_date")


def read_warehouse_bookings(spark: SparkSession, out: str) -> DataFrame:
    """The stored warehouse bookings in their published columns (without the day partition)."""
    return spark.read.parquet(join_path(out, "bookings")).select(*warehouse.WAREHOUSE_COLUMNS, "ingested_at")


def warehouse_consumer(
    spark: SparkSession,
    source: DataFrame,
    out: str,
    checkpoint: str,
    refresh: str = "touched",
    today: dt.date | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the warehouse consumer: ``warehouse_batch`` for every micro-batch."""
    trigger = trigger or {"availableNow": True}
    decoded = validation.decode_events(source)
    return (
        decoded.writeStream.foreachBatch(lambda b, i: warehouse_batch(b, i, out, refresh, today))
        .option("checkpointLocation", join_path(checkpoint, "warehouse"))
        .trigger(**trigger)
        .start()
    )
