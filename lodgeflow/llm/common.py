"""Helpers shared by the corpus operators: stored tables, running totals, connected components."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.session import scratch_path

#: Whatever is not a space, tab, newline, vertical tab, form feed or carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    The files outlive lost executors, and later steps read them instead of
    computing ``df`` again.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(*columns: str) -> Column:
    """A 64-bit hash of the columns; with the id beside it, it tells apart rows that share an id."""
    return F.xxhash64(*columns)


def running_total(rows: DataFrame, group: list[str], order: list[str], value: Column, out: str,
                  rows_per_slice: int = 4_000) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows before this one in its group.

    A group is cut into slices by a hash of ``order``; totals run within each
    slice and then over the slices, so a group of any size uses many tasks.
    The order within a group is by slice, then by ``order``. ``rows`` should
    be a stored table, as it is read three times; ``group`` columns hold no
    NULLs.
    """
    slices = math.ceil(rows.count() / rows_per_slice) or 1
    rows = rows.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(slices))).withColumn("_value", value)
    before = Window.partitionBy(*group, "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    slice_before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(*group, "_slice").agg(F.sum("_value").alias("_sum"))
    sums = sums.select(*group, "_slice", F.coalesce(F.sum("_sum").over(slice_before), F.lit(0)).alias("_base"))
    within = rows.withColumn("_within", F.coalesce(F.sum("_value").over(before), F.lit(0)))
    total = within.join(sums, [*group, "_slice"]).withColumn(out, F.col("_base") + F.col("_within"))
    return total.drop("_slice", "_value", "_within", "_base")


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """(node, component) for every node of ``edges(a, b)``; a component is named by its smallest node.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest neighbour, then its smaller ones. Each step
    keeps the components and at most the number of links; each round is
    stored, so a lost executor costs one round.
    """
    pair = lambda x, y: F.struct(F.greatest(x, y).alias("a"), F.least(x, y).alias("b"))
    links = stored(edges.where("a <> b").select(pair(F.col("a"), F.col("b")).alias("e")).select("e.*").distinct(), "links")
    state = None
    for _ in range(max_rounds):
        both = links.union(links.select(F.col("b"), F.col("a")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        kept = least.where("m < a").select("a", F.col("m").alias("b"))
        large = larger.union(kept).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        rest = large.join(low, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stored(low.select("a", F.col("m").alias("b")).union(rest).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    else:
        raise RuntimeError(f"components have not settled after {max_rounds} rounds")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def join_counted(rows: DataFrame, table: DataFrame, key: str, n: str) -> DataFrame:
    """The inner join of ``rows`` with ``table`` on ``key``, NULLs being equal; no key's rows gather in one task.

    ``table`` has one row for each key, with the number of ``rows`` in ``n``.
    Keys with more than a hundredth of all rows are fewer than a hundred: they
    are broadcast. Both tables should be stored, as they are read twice.
    """
    share = (table.agg(F.sum(n)).first()[0] or 0) // 100
    own = F.col("_own").eqNullSafe(F.col(key))
    often = F.broadcast(table.where(F.col(n) > share).withColumnRenamed(key, "_own"))
    other = table.where(F.col(n) <= share).withColumnRenamed(key, "_own")
    rare = rows.join(F.broadcast(often.select("_own")), own, "left_anti")
    return rows.join(often, own).drop("_own", n).unionByName(rare.join(other, own).drop("_own", n))
