"""Approximate distinct counts in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, by: list[str], column: str, name: str, log2_registers: int = 14) -> DataFrame:
    """Distinct non-NULL ``column`` values per ``by`` group, estimated with a HyperLogLog sketch.

    The sketch keeps small sets as they are, so small groups come out exact;
    with 2^14 registers the relative standard error of large ones is below 1%.
    """
    # the sketch skips empty strings, so every value gets a letter in front; NULL stays NULL
    value = F.concat(F.lit("v"), F.col(column).cast("string"))
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(value, F.lit(log2_registers)))
    return df.groupBy(*by).agg(F.coalesce(estimate, F.lit(0)).cast("bigint").alias(name))
