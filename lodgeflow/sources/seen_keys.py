"""An index of the keys that earlier loads stored, so that a load need not read them all.

Keys lie in buckets by their hash. Beside them lie the words of a Bloom
filter: a key sets a few bits of one word, so it can only be known where all of
these are set. A load looks its keys up in the filter, then opens just the
buckets of those that may be known and compares these in full. A filter word
takes a few bytes a key, whatever the keys' length.

Each load has folders of its own, which a repeated load replaces. Loads are
numbered in the order in which they run, and one that failed is repeated
before the next. All calls for one index take the same number of buckets.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.session import join_path
from lodgeflow.sources import sinks

#: Also the most files that a load of few keys adds.
BUCKETS = 64
#: Numbers of the filter's words. Only words with bits are stored.
WORDS = 1 << 28
BITS = 4


def _places(key: Column, buckets: int) -> list[Column]:
    """The bucket of ``key``, its word in the filter and its bits there."""
    first, second = F.xxhash64(key), F.xxhash64(key, F.lit("bits"))
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(second, 6 * i).bitwiseAND(F.lit(63)).cast("int")) for i in range(BITS)]
    word = F.pmod(first, F.lit(WORDS))
    return [F.pmod(word, F.lit(buckets)).cast("int").alias("bucket"), word.alias("word"), reduce(Column.bitwiseOR, bits).alias("bits")]


def _replace(df: DataFrame, path: str, *partitions: str) -> None:
    writer = sinks.by_partition(df, partitions[-1]).write.partitionBy(*partitions)
    writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path)


def candidate_buckets(rows: DataFrame, key: str, load_id: int, index: str, buckets: int = BUCKETS) -> list[int]:
    """The buckets in which loads before ``load_id`` may have stored a key of ``rows``."""
    filters = join_path(index, "filters")
    if not sinks.table_exists(rows.sparkSession, filters):
        return []
    known = rows.sparkSession.read.parquet(filters).where(F.col("load_id") < load_id).select(F.col("word").alias("_word"), F.col("bits").alias("_bits"))
    asked = rows.where(F.col(key).isNotNull()).select(*_places(F.col(key), buckets))
    # one load set all bits of a key, so they are in one row
    may = asked.join(known, (F.col("word") == F.col("_word")) & (F.col("_bits").bitwiseAND(F.col("bits")) == F.col("bits")), "left_semi")
    return sorted(r.bucket for r in may.select("bucket").distinct().collect())


def unseen(rows: DataFrame, key: str, load_id: int, index: str, buckets: int = BUCKETS) -> DataFrame:
    """The rows whose ``key`` no load before ``load_id`` stored, those without a key included.

    ``rows`` is read twice, the first time for its keys alone.
    """
    opened = candidate_buckets(rows, key, load_id, index, buckets)
    if not opened:
        return rows
    stored = rows.sparkSession.read.parquet(join_path(index, "keys")).where((F.col("load_id") < load_id) & F.col("bucket").isin(opened))
    stored = stored.select(F.col("key").alias("_stored_key"))
    return rows.join(stored, F.col(key) == F.col("_stored_key"), "left_anti")


def remember(rows: DataFrame, key: str, load_id: int, index: str, buckets: int = BUCKETS) -> None:
    """Add the keys of ``rows``, which load ``load_id`` has stored, to the index."""
    placed = rows.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), *_places(F.col(key), buckets)).withColumn("load_id", F.lit(load_id))
    _replace(placed.select("key", "load_id", "bucket"), join_path(index, "keys"), "load_id", "bucket")
    # last, as a key in the filter must have its bucket
    _replace(placed.groupBy("load_id", "word").agg(F.bit_or("bits").alias("bits")), join_path(index, "filters"), "load_id")
