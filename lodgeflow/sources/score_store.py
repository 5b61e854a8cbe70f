"""Stored fraud scores that can be looked up without scoring the stream again.

The scores lie in one folder for each UTC day of scoring, so a lookup opens
only the days on which a live score can have been given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgeflow.operators import fraud
from lodgeflow.sources import sinks

DAY = "scored_on"
TTL = dt.timedelta(hours=24)


def by_day(scores: DataFrame) -> DataFrame:
    """The scores with the day that they are stored under."""
    return scores.withColumn(DAY, F.to_date("event_time"))


def store(scores: DataFrame, path: str) -> None:
    """Write whole days of scores; days that ``scores`` has no rows for stay."""
    sinks.replace_partitions(by_day(scores), path, DAY)


def live_scores(spark: SparkSession, path: str, as_of: dt.datetime, ttl: dt.timedelta = TTL) -> DataFrame:
    """The latest score of every booking that has one at ``as_of`` (with its time zone), which expires after ``ttl``."""
    days = [t.astimezone(dt.timezone.utc).date() for t in (as_of - ttl, as_of)]
    return fraud.live_risk_scores(spark.read.parquet(path).where(F.col(DAY).between(*days)), as_of, ttl).drop(DAY)


def scores_at(requests: DataFrame, stored: DataFrame, at: str, ttl: dt.timedelta = TTL) -> DataFrame:
    """Every row of ``requests`` with the score that its ``booking_id`` had at the time in column ``at``.

    Adds ``scored_at``, ``risk`` and ``reasons``, which are NULL where no score
    was live. Of several live scores the latest counts.
    """
    following = F.lead("event_time").over(Window.partitionBy("booking_id").orderBy("event_time", "risk", "reasons"))
    expiry = F.col("event_time") + F.make_dt_interval(secs=F.lit(ttl.total_seconds()))
    own = stored.select(F.col("booking_id").alias("_booking"), F.col("event_time").alias("scored_at"), "risk", "reasons", F.least(expiry, following).alias("_until"))
    live = (F.col("booking_id") == F.col("_booking")) & (F.col(at) >= F.col("scored_at")) & (F.col(at) < F.col("_until"))
    return requests.join(own, live, "left").drop("_booking", "_until")  # one score at most is live at any time
