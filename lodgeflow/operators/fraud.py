"""Fraud scoring of booking events: TTL de-duplication, session velocity and risk rules.

These are the batch forms of the fraud consumer's keyed state. Event time
replaces the wall clock, so replays give the same answer.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.sources.sinks import first_per_key


def _seconds(ttl: dt.timedelta | int | float) -> int:
    return int(ttl.total_seconds()) if isinstance(ttl, dt.timedelta) else int(ttl)


def _interval(seconds: int) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds))


def ttl_dedup(
    df: DataFrame,
    key: str = "booking_id",
    time_col: str = "event_time",
    ttl: dt.timedelta | int = dt.timedelta(hours=24),
    tie_break: list[str] | None = None,
) -> DataFrame:
    """Keep a key's first event and drop repeats until ``ttl`` after the last *kept* event.

    Per key, events are taken in ``time_col`` then ``tie_break`` order. A
    later event is kept when it is at least ``ttl`` after the last kept one;
    dropped events do not renew the expiry, so this is not a ``lag`` over the
    previous event. Copies at one instant are collapsed map-side first. A gap
    of ``ttl`` or more always leads to a kept event, so keys are cut there and
    the pieces spread over all tasks, which read them in time order and hold
    one event at a time.
    """
    tie_break = tie_break if tie_break is not None else ["partition_id", "msg_offset"]
    secs = _seconds(ttl)
    if secs <= 0:
        raise ValueError("ttl must be positive")
    payload = [c for c in df.columns if c not in (key, time_col)]
    # One row per (key, instant): the first in tie-break order.
    order_struct = F.struct(*[F.col(c).alias(c) for c in tie_break], *[F.col(c).alias(c) for c in payload if c not in tie_break])
    firsts = (
        df.where(F.col(key).isNotNull() & F.col(time_col).isNotNull())
        .groupBy(key, time_col)
        .agg(F.min(order_struct).alias("__row"))
    )
    in_order = Window.partitionBy(key).orderBy(time_col)
    gap = F.coalesce(F.col(time_col) >= F.lag(time_col).over(in_order) + _interval(secs), F.lit(False))
    pieces = firsts.withColumn("__gap", gap.cast("long")).withColumn("__piece", F.sum("__gap").over(in_order)).drop("__gap")
    pieces = pieces.repartition(key, "__piece").sortWithinPartitions(key, "__piece", time_col)
    rows = pieces.select(F.struct(key, "__piece").alias("__of"), F.unix_micros(time_col).alias("__at"), key, time_col, "__row")

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, last = None, 0
        for batch in batches:
            kept = []
            for own, at in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                kept.append(own != of or at >= last + secs * 1_000_000)
                if kept[-1]:
                    of, last = own, at
            yield batch.filter(pa.array(kept, pa.bool_()))

    out = rows.mapInArrow(keep, rows.schema)
    return out.select(key, time_col, *[F.col(f"__row.{c}").alias(c) for c in payload]).select(*df.columns)


def user_velocity(
    df: DataFrame,
    key: str = "user_id",
    time_col: str = "event_time",
    gap: dt.timedelta | int = dt.timedelta(hours=1),
    tie_break: list[str] | None = None,
    count_col: str = "user_booking_count",
) -> DataFrame:
    """Each row's position within its user's activity session, counting from 1.

    Rows of a user are ordered by ``time_col`` then ``tie_break``; a row
    starts a new session when it is the user's first or comes more than
    ``gap`` after the previous row (so every booking renews the expiry).

    The rows are split into buckets of width ``gap``: two rows in one bucket
    are less than ``gap`` apart, so a session can only start at a bucket's
    first row. Positions inside a bucket come from a window over (user,
    bucket); a small per-bucket summary decides where sessions start and how
    many rows precede each bucket in its session. A very active user is
    spread over many buckets instead of one task.
    """
    tie_break = tie_break if tie_break is not None else ["booking_id", "partition_id", "msg_offset"]
    secs = _seconds(gap)
    micros = F.unix_micros(F.col(time_col))
    b = df.withColumn("__bucket", F.floor(micros / F.lit(secs * 1_000_000)))
    w = Window.partitionBy(key, "__bucket").orderBy(F.col(time_col), *[F.col(c).asc_nulls_last() for c in tie_break])
    rows = b.withColumn("__local", F.row_number().over(w))
    # Summarise the windowed rows: same partitioning, so the shuffle of the input is shared.
    summary = rows.groupBy(key, "__bucket").agg(
        F.count(F.lit(1)).alias("__n"), F.min(time_col).alias("__first"), F.max(time_col).alias("__last")
    )
    uw = Window.partitionBy(key).orderBy("__bucket")
    summary = summary.withColumn("__prev_last", F.lag("__last").over(uw)).withColumn(
        "__starts",
        (F.col("__prev_last").isNull() | (F.col("__first") > F.col("__prev_last") + _interval(secs))).cast("int"),
    )
    summary = summary.withColumn("__session", F.sum("__starts").over(uw.rowsBetween(Window.unboundedPreceding, 0)))
    sw = Window.partitionBy(key, "__session").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("__before", F.coalesce(F.sum("__n").over(sw), F.lit(0))).select(
        key, "__bucket", "__before"
    )
    out = rows.join(summary, [key, "__bucket"], "inner")
    return out.select(*df.columns, (F.col("__before") + F.col("__local")).cast("bigint").alias(count_col))


# Risk rules of the fraud consumer: a price above this is high value; more bookings than this in a session is a spike.
HIGH_VALUE_PRICE = 600
MAX_SESSION_BOOKINGS = 3


def score_bookings(
    df: DataFrame, high_value: float = HIGH_VALUE_PRICE, max_count: int = MAX_SESSION_BOOKINGS
) -> DataFrame:
    """Add ``reasons`` (``high_value``, ``velocity_spike``, in that order) and ``risk`` (HIGH or LOW)."""
    reasons = F.array_compact(
        F.array(
            F.when(F.col("total_price_usd") > F.lit(high_value), F.lit("high_value")),
            F.when(F.col("user_booking_count") > F.lit(max_count), F.lit("velocity_spike")),
        )
    )
    return df.withColumn("reasons", reasons).withColumn(
        "risk", F.when(F.size("reasons") > 0, F.lit("HIGH")).otherwise(F.lit("LOW"))
    )


def live_risk_scores(scores: DataFrame, as_of: dt.datetime, ttl: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """The score of each booking still live at ``as_of``: scored at or before it, expiring after it.

    A booking scored more than once keeps its latest live score.
    """
    at = F.lit(as_of)
    live = scores.where((F.col("event_time") <= at) & (at < F.col("event_time") + _interval(_seconds(ttl))))
    return first_per_key(live, "booking_id", [("event_time", "desc")])


def running_hotel_totals(valid: DataFrame) -> DataFrame:
    """All-time revenue and booking count per hotel over every delivered valid event (no de-duplication)."""
    return valid.groupBy("hotel_name").agg(
        F.sum("total_price_usd").alias("total_revenue"), F.count(F.lit(1)).alias("booking_count")
    )


def notification_message(user_id: Column, hotel: Column, check_in: Column) -> Column:
    """``Booking confirmed for user <first 8 characters>... at <hotel> checking in <date>``."""
    return F.concat(
        F.lit("Booking confirmed for user "),
        F.substring(user_id, 1, 8),
        F.lit("... at "),
        hotel,
        F.lit(" checking in "),
        check_in,
    )


def notification_outbox(valid: DataFrame, ttl: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """One confirmation per booking, redeliveries suppressed for ``ttl`` after the one sent."""
    cols = ["booking_id", "event_time", "partition_id", "msg_offset", "user_id", "hotel_name", "check_in_date"]
    kept = ttl_dedup(valid.select(*cols), "booking_id", "event_time", ttl)
    return kept.select(
        "booking_id",
        "event_time",
        "user_id",
        notification_message(F.col("user_id"), F.col("hotel_name"), F.col("check_in_date")).alias("message"),
    )
