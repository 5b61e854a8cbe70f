"""Previous and next rows within a key, without gathering a whole key in one task.

A plain ``lag``/``lead`` window puts every row of a key in one task, which
fails when one key (a Kafka partition, a very active user) holds a large
share of the data. Here the rows of a key are also split by a *bucket*, a
value that never decreases along the sort order (a month, an offset range).
Neighbours inside a bucket come from a window over ``(key, bucket)``; the
row at a bucket's edge takes its neighbour from a small per-bucket summary
(the first or last row of each bucket) ordered by bucket.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _sort_struct(order: list[str], carry: list[str]) -> Column:
    """A struct that sorts like ``order`` ascending with NULLs last, carrying ``carry``."""
    fields = []
    for i, c in enumerate(order):
        fields += [F.col(c).isNull().alias(f"n{i}"), F.col(c).alias(f"k{i}")]
    fields += [F.col(c).alias(f"v_{c}") for c in carry]
    return F.struct(*fields)


def with_neighbour(
    df: DataFrame,
    partition_by: list[str],
    order: list[str],
    cols: list[str],
    direction: str = "next",
    bucket: Column | None = None,
    prefix: str | None = None,
    edge_flag: str | None = None,
) -> DataFrame:
    """Add the previous (``direction="prev"``) or next row's ``cols`` within ``partition_by``.

    Rows are ordered by ``order`` ascending, NULLs last. New columns are named
    ``prefix + col`` (default ``prev_`` or ``next_``). ``edge_flag``, if given,
    names a boolean column that is true for a key's first (prev) or last
    (next) row. ``bucket`` must not decrease along ``order``; when None, one
    window per key is used.
    """
    prefix = prefix if prefix is not None else f"{direction}_"
    shift = F.lag if direction == "prev" else F.lead
    order_cols = [F.col(c).asc_nulls_last() for c in order]
    if bucket is None:
        w = Window.partitionBy(*partition_by).orderBy(*order_cols)
        out = df.select("*", *[shift(c).over(w).alias(prefix + c) for c in cols])
        if edge_flag:
            out = out.withColumn(edge_flag, shift(F.lit(1)).over(w).isNull())
        return out

    b = df.withColumn("__bucket", bucket)
    w = Window.partitionBy(*partition_by, "__bucket").orderBy(*order_cols)
    local = b.select(
        "*",
        *[shift(c).over(w).alias(f"__local_{c}") for c in cols],
        shift(F.lit(1)).over(w).isNull().alias("__at_edge"),
    )
    edge_row = F.max if direction == "prev" else F.min
    summary = b.groupBy(*partition_by, "__bucket").agg(edge_row(_sort_struct(order, cols)).alias("__edge"))
    sw = Window.partitionBy(*partition_by).orderBy("__bucket")
    summary = summary.select(
        *partition_by, "__bucket", shift("__edge").over(sw).alias("__other")
    )
    keys = [*partition_by, "__bucket"]
    s = summary.select(*[F.col(k).alias(f"__s_{k}") for k in keys], "__other")
    cond = reduce(lambda x, y: x & y, [local[k].eqNullSafe(s[f"__s_{k}"]) for k in keys])
    joined = local.join(s, cond, "left")
    out = joined.select(
        *df.columns,
        *[
            F.when(F.col("__at_edge"), F.col("__other").getField(f"v_{c}")).otherwise(F.col(f"__local_{c}")).alias(prefix + c)
            for c in cols
        ],
        *([(F.col("__at_edge") & F.col("__other").isNull()).alias(edge_flag)] if edge_flag else []),
    )
    return out
