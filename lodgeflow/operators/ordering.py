"""Ordering operators: consecutive ranks over a total order, and top-k."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.session import checkpoint_root


def sort_columns(order: list) -> list[Column]:
    """Sort expressions from names or ``(name, "asc"|"desc")`` pairs.

    Ascending keys put NULLs last and descending keys put them first, as the
    reports expect (the largest value, then NULL-free ties).
    """
    out = []
    for item in order:
        if isinstance(item, Column):
            out.append(item)
            continue
        name, direction = (item, "asc") if isinstance(item, str) else item
        out.append(F.col(name).desc_nulls_last() if direction == "desc" else F.col(name).asc_nulls_last())
    return out


def rank_rows(df: DataFrame, order: list, rank_col: str = "rank_no") -> DataFrame:
    """Add a consecutive ``rank_col`` (1, 2, ...) following ``order``.

    Distributed: the rows are range-partitioned and sorted within partitions,
    each partition is counted, and a row's rank is the count of all earlier
    partitions plus its position in its own partition. The only data brought
    together is one count per partition, which is broadcast. Remaining
    columns break ties, so the ranking is deterministic.
    """
    keys = sort_columns(order)
    named = {item if isinstance(item, str) else item[0] for item in order if not isinstance(item, Column)}
    keys += [F.col(c).asc_nulls_last() for c in df.columns if c not in named]
    ordered = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("__part", F.spark_partition_id())
        # monotonically_increasing_id puts the partition index in the upper 31 bits.
        .withColumn("__pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33))
    )
    # Fix each row's partition and position once, so the counts and the rows agree.
    checkpoint_root(df.sparkSession)
    ordered = ordered.checkpoint(eager=True)
    counts = ordered.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__part",
        (F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))).alias("__offset"),
    )
    ranked = ordered.join(F.broadcast(offsets), "__part", "left").withColumn(
        rank_col, (F.coalesce(F.col("__offset"), F.lit(0)) + F.col("__pos") + 1).cast("bigint")
    )
    return ranked.select(rank_col, *df.columns)


def top_k(df: DataFrame, order: list, k: int, rank_col: str = "rank_no") -> DataFrame:
    """The first ``k`` rows in ``order`` with a rank 1..k.

    ``orderBy().limit(k)`` keeps ``k`` rows per partition before merging, so
    only ``k`` rows per partition ever move.
    """
    keys = sort_columns(order)
    named = {item if isinstance(item, str) else item[0] for item in order if not isinstance(item, Column)}
    keys += [F.col(c).asc_nulls_last() for c in df.columns if c not in named]
    head = df.orderBy(*keys).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*keys)).cast("bigint")).select(
        rank_col, *df.columns
    )
