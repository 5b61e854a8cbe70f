"""Writers: append unseen keys, upsert by key, rewrite partitions, dead letters, views."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgeflow.operators.ordering import sort_columns
from lodgeflow.session import scratch_path


def first_per_key(df: DataFrame, key: list[str] | str, order: list) -> DataFrame:
    """One row per ``key``: the first in ``order`` (names or ``(name, "desc")`` pairs).

    ``row_number() = 1`` lets Spark keep only the leading row of each key in
    every map task before the shuffle, so a key repeated many times does not
    gather in one task.
    """
    key = [key] if isinstance(key, str) else key
    rest = [F.col(c).asc_nulls_last() for c in df.columns if c not in key]
    w = Window.partitionBy(*key).orderBy(*sort_columns(order), *rest)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def append_new(incoming: DataFrame, existing: DataFrame | None, key: str, order: list) -> DataFrame:
    """Rows of ``incoming`` to append: the first per key, for keys absent from ``existing``.

    Rows with a NULL key are rejected. The first write wins, inside a batch as
    across batches, so loading the same batch twice appends nothing.
    """
    first = first_per_key(incoming.where(F.col(key).isNotNull()), key, order)
    if existing is None:
        return first
    seen = existing.select(key).where(F.col(key).isNotNull())
    return first.join(seen, key, "left_anti")


def merge_upsert(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Target rows whose key is not in ``updates``, plus every update row. Nothing is deleted."""
    keys = updates.select(key).where(F.col(key).isNotNull()).distinct()
    kept = target.join(keys, key, "left_anti")
    return kept.unionByName(updates.select(*target.columns))


def by_partition(df: DataFrame, partition_col: str) -> DataFrame:
    """Rows grouped for a write partitioned by ``partition_col``: few files per partition.

    A rebalance (not a plain repartition) lets adaptive execution merge small
    partitions and split a heavy one, so one big day does not become one task.
    """
    return df.hint("rebalance", partition_col)


def replace_partitions(df: DataFrame, path: str, partition_col: str, format: str = "parquet") -> None:
    """Rewrite the partitions of ``path`` that ``df`` has rows for; other partitions stay."""
    (
        by_partition(df, partition_col).write.format(format)
        .partitionBy(partition_col)
        .option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
        .save(path)
    )


def table_exists(spark: SparkSession, path: str, format: str = "parquet") -> bool:
    """Whether ``path`` holds a table. Only a missing or empty folder means no; any other error is raised."""
    try:
        spark.read.format(format).load(path).schema
        return True
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def upsert_partitioned(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    key: str,
    partition_col: str,
    format: str = "parquet",
    key_determines_partition: bool = False,
) -> None:
    """Merge ``updates`` into the table at ``path`` by ``key``, rewriting only touched partitions.

    Parquet has no MERGE, so the updates are first written to a staging
    folder under the checkpoint root; the merged rows of the touched
    partitions are staged there too and then swapped in with a dynamic
    partition overwrite. Only the touched partitions of the target are read
    when ``key_determines_partition`` (a key never moves between
    partitions); otherwise the target's key column is also searched for
    matches in other partitions. A rerun with the same updates rewrites the
    same partitions with the same rows.
    """
    if not table_exists(spark, path, format):
        by_partition(updates, partition_col).write.format(format).partitionBy(partition_col).mode("overwrite").save(path)
        return
    staged = scratch_path(spark, "upsert-updates")
    updates.write.format(format).mode("overwrite").save(staged)
    updates = spark.read.format(format).load(staged)
    target = spark.read.format(format).load(path)
    # The partitions of one update: a short list of values, used to prune the target scan.
    touched = {r[0] for r in updates.select(partition_col).distinct().collect()}
    if not key_determines_partition:
        moved = target.join(updates.select(key).distinct(), key, "left_semi").select(partition_col).distinct()
        touched |= {r[0] for r in moved.collect()}
    if not touched:
        return
    in_touched = target.where(F.col(partition_col).isin(list(touched)))
    merged = merge_upsert(in_touched, updates.select(*target.columns), key)
    out = scratch_path(spark, "upsert")
    by_partition(merged, partition_col).write.format(format).partitionBy(partition_col).mode("overwrite").save(out)
    replace_partitions(spark.read.format(format).load(out).select(*target.columns), path, partition_col, format)


def materialize(df: DataFrame, name: str, kind: str = "view", path: str | None = None, partition_col: str | None = None) -> DataFrame:
    """Save a result as a temporary view, pass it on inlined, or rebuild it as a table.

    ``kind="table"`` publishes a new release of the table at ``path`` (see
    ``releases``) and returns it as read back, so later steps read the stored
    rows and a failed write leaves readers on the previous table.
    """
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df.sparkSession.table(name)
    if kind == "ephemeral":
        return df
    if kind != "table" or path is None:
        raise ValueError("kind must be 'view', 'ephemeral' or 'table' with a path")
    from lodgeflow.sources import releases  # which writes with the functions above

    return releases.read_release(df.sparkSession, path, releases.publish(df, path, partition_col))


def dead_letter(rejected: DataFrame, consumer: str, failed_at: dt.datetime | None = None) -> DataFrame:
    """Wrap rejected messages as ``original_event, error, consumer, failed_at``.

    ``rejected`` carries ``partition_id, msg_offset, value`` and the error
    text in ``error``.
    """
    when = F.lit(failed_at) if failed_at is not None else F.current_timestamp()
    return rejected.select(
        "partition_id",
        "msg_offset",
        F.col("value").alias("original_event"),
        "error",
        F.lit(consumer).alias("consumer"),
        when.cast("timestamp").alias("failed_at"),
    )
