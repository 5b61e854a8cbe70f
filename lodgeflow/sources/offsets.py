"""Reading a message log run by run, with a ledger of the offsets that each run has read.

The ledger is a table with one row for each run and partition. A run reads
what lies above the greatest offset in it and adds its own rows last, so that
a run that failed is repeated from where it started, and one without new
messages reads none and adds nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.sources import sinks

LEDGER = "run_date date, partition_id int, start_offset bigint, end_offset bigint, messages bigint, missing_offsets bigint, passed_over bigint"


def read_new_messages(delivered: DataFrame, ledger: str, consume: Callable[[DataFrame], None] | None = None) -> None:
    """Hand the messages of ``delivered`` that no run has read to ``consume``, then record their offsets in ``ledger``.

    Every ``run_date`` in ``delivered`` is a run of its own, in order of date,
    so that a consumer that was down catches up in one go.
    ``missing_offsets`` counts the offsets of a range that no message has, and
    ``passed_over`` the messages below the position, which no run reads.
    """
    spark = delivered.sparkSession
    known = spark.read.schema(LEDGER).parquet(ledger) if sinks.table_exists(spark, ledger) else spark.createDataFrame([], LEDGER)
    reached = known.groupBy("partition_id").agg(F.max("end_offset").alias("reached"))
    ran = known.select("run_date", "partition_id", F.lit(True).alias("ran")).distinct()
    earlier = Window.partitionBy("partition_id").orderBy("run_date").rowsBetween(Window.unboundedPreceding, -1)
    runs = delivered.groupBy("run_date", "partition_id").agg(F.max("msg_offset").alias("top")).withColumn("before", F.max("top").over(earlier))
    runs = runs.join(reached, "partition_id", "left").withColumn("position", F.greatest("reached", "before"))
    placed = delivered.join(runs.select("run_date", "partition_id", "position"), ["run_date", "partition_id"])
    unread = F.col("position").isNull() | (F.col("msg_offset") > F.col("position"))
    if consume:
        consume(placed.where(unread).select(*delivered.columns))
    rows = placed.groupBy("run_date", "partition_id", "position").agg(F.min("msg_offset").alias("least"), F.max("msg_offset").alias("top"), F.count_if(unread).alias("messages"),
                                                                      F.count_if(F.col("msg_offset") < F.col("position")).alias("passed_over"))
    rows = rows.select("run_date", "partition_id", F.coalesce(F.col("position") + 1, "least").alias("start_offset"), F.greatest("position", "top").alias("end_offset"), "messages", "passed_over")
    rows = rows.join(ran, ["run_date", "partition_id"], "left").where("messages > 0 or ran is null")
    rows = rows.withColumn("missing_offsets", F.col("end_offset") - F.col("start_offset") + 1 - F.col("messages"))
    rows.select("run_date", "partition_id", "start_offset", "end_offset", "messages", "missing_offsets", "passed_over").write.mode("append").parquet(ledger)
