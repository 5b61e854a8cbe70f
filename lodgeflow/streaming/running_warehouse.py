"""A warehouse whose daily summaries grow by what each load adds; no stored day is read again.

Every load keeps its new bookings and their partial sums under its own number.
A load that failed or is repeated replaces just these, and as it compares its
bookings with those of earlier loads only, it writes the same rows again.
Readers add the partial sums up. Loads must be numbered in the order in which
they run; the batch ids of a streaming query are. An index of the stored booking
ids spares a load from reading all of them (see ``seen_keys``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.operators import warehouse
from lodgeflow.session import join_path
from lodgeflow.sources import seen_keys, sinks


def add_load(batch: DataFrame, load_id: int, out: str) -> None:
    """Add the decoded messages of ``batch`` to the warehouse under ``out``; fits ``foreachBatch``.

    The first arrival of each booking counts. Rejected messages are left to
    the caller.
    """
    spark = batch.sparkSession
    bookings, index = join_path(out, "bookings"), join_path(out, "seen_bookings")
    new = seen_keys.unseen(warehouse.warehouse_bookings(batch.where("is_valid")), "booking_id", load_id, index)
    new = new.withColumn("stat_date", warehouse.stat_date(F.col("event_timestamp"))).withColumn("load_id", F.lit(load_id))
    sinks.replace_partitions(new, bookings, "load_id")
    if sinks.table_exists(spark, bookings):
        added = spark.read.parquet(bookings).where(F.col("load_id") == load_id)
        seen_keys.remember(added, "booking_id", load_id, index)
        sinks.replace_partitions(warehouse.partial_summaries(added).withColumn("load_id", F.lit(load_id)), join_path(out, "partial_summaries"), "load_id")


def summaries(spark: SparkSession, out: str) -> DataFrame:
    """The three daily summaries as of the last load, with the number of ``loads`` that added to each row."""
    return warehouse.merged_summaries(spark.read.parquet(join_path(out, "partial_summaries")))
