"""Data-quality checks. Each returns the violating rows (or groups) as a DataFrame.

A NULL predicate is not a violation unless a check says so. ``by`` names
grouping columns; grouped checks report one row per failing group.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.operators.neighbours import with_neighbour


def _cond(expression) -> Column:
    return F.expr(expression) if isinstance(expression, str) else expression


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def unique(df: DataFrame, column: str) -> DataFrame:
    """``unique_field, n_records`` for non-NULL values that occur more than once."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("unique_field"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def accepted_values(df: DataFrame, column: str, values: list) -> DataFrame:
    """``value_field, n_records`` for values outside ``values`` (exact match); NULL passes."""
    return (
        df.groupBy(F.col(column).alias("value_field"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("value_field").isNotNull() & ~F.col("value_field").isin(values))
    )


def relationships(df: DataFrame, column: str, to: DataFrame, field: str, carry: list[str] | None = None) -> DataFrame:
    """One ``from_field`` row per non-NULL child row whose value has no parent in ``to.field``."""
    parents = to.select(F.col(field).alias("__parent")).where(F.col("__parent").isNotNull()).distinct()
    child = df.where(F.col(column).isNotNull())
    orphans = child.join(parents, child[column] == parents["__parent"], "left_anti")
    return orphans.select(F.col(column).alias("from_field"), *(carry or []))


def relationships_where(
    df: DataFrame,
    column: str,
    to: DataFrame,
    field: str,
    from_condition=None,
    to_condition=None,
    carry: list[str] | None = None,
) -> DataFrame:
    """``relationships`` after filtering the child by ``from_condition`` and the parent by ``to_condition``."""
    child = df.where(_cond(from_condition)) if from_condition is not None else df
    parent = to.where(_cond(to_condition)) if to_condition is not None else to
    return relationships(child, column, parent, field, carry)


def accepted_range(
    df: DataFrame, column: str, min_value=None, max_value=None, inclusive: bool = True
) -> DataFrame:
    """Rows whose ``column`` lies outside the range; either bound may be None. NULL passes."""
    c = F.col(column)
    conds = []
    if min_value is not None:
        conds.append(c >= F.lit(min_value) if inclusive else c > F.lit(min_value))
    if max_value is not None:
        conds.append(c <= F.lit(max_value) if inclusive else c < F.lit(max_value))
    if not conds:
        return df.where(F.lit(False))
    return df.where(~reduce(lambda a, b: a & b, conds))


def expression_is_true(df: DataFrame, expression, column: str | None = None) -> DataFrame:
    """Rows where the expression is false; with ``column`` the expression is a suffix like ``'>= 0'``."""
    cond = F.expr(f"`{column}` {expression}") if column else _cond(expression)
    return df.where(~cond)


def _group_counts(df: DataFrame, by: list[str], name: str) -> DataFrame:
    if by:
        return df.groupBy(*by).agg(F.count(F.lit(1)).alias(name))
    return df.agg(F.count(F.lit(1)).alias(name))


def _null_safe_full_join(a: DataFrame, b: DataFrame, by: list[str], how: str) -> DataFrame:
    """Join two grouped counts on ``by`` with NULL equal to NULL; ungrouped counts are one row each."""
    if not by:
        one = F.lit(1).alias("__one")
        return a.select("*", one).join(b.select("*", one), "__one", how).drop("__one")
    bb = b.select(*[F.col(k).alias(f"__b_{k}") for k in by], *[c for c in b.columns if c not in by])
    cond = reduce(lambda x, y: x & y, [a[k].eqNullSafe(bb[f"__b_{k}"]) for k in by])
    j = a.join(bb, cond, how)
    return j.select(
        *[F.coalesce(F.col(k), F.col(f"__b_{k}")).alias(k) for k in by],
        *[c for c in j.columns if c not in by and not c.startswith("__b_")],
    )


def equal_rowcount(df: DataFrame, other: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per group ``count_a, count_b, diff_count``. A group missing on one side has NULLs and passes."""
    by = by or []
    a = _group_counts(df, by, "count_a")
    b = _group_counts(other, by, "count_b")
    j = _null_safe_full_join(a, b, by, "full_outer")
    return j.select(*by, "count_a", "count_b", (F.col("count_a") - F.col("count_b")).alias("diff_count"))


def equal_rowcount_failures(result: DataFrame) -> Column:
    """Failures of ``equal_rowcount``: the sum of absolute non-NULL differences."""
    return F.coalesce(F.sum(F.abs("diff_count")), F.lit(0))


def fewer_rows_than(df: DataFrame, other: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per group present on both sides ``count_a, count_b, row_count_delta``.

    ``row_count_delta`` is the excess when ``df`` has more rows, 1 on a tie and
    0 otherwise; failures are its sum.
    """
    by = by or []
    a = _group_counts(df, by, "count_a")
    b = _group_counts(other, by, "count_b")
    j = _null_safe_full_join(a, b, by, "inner")
    delta = (
        F.when(F.col("count_a") > F.col("count_b"), F.col("count_a") - F.col("count_b"))
        .when(F.col("count_a") == F.col("count_b"), F.lit(1))
        .otherwise(F.lit(0))
    )
    return j.select(*by, "count_a", "count_b", delta.cast("bigint").alias("row_count_delta"))


def equality(
    df: DataFrame,
    other: DataFrame,
    compare_columns: list[str] | None = None,
    exclude_columns: list[str] | None = None,
    precision: int | None = None,
) -> DataFrame:
    """Rows found on one side only, tagged ``which_diff`` ``a_minus_b`` or ``b_minus_a``.

    Set difference: duplicates are ignored and NULLs compare equal.
    ``precision`` rounds numeric columns first (0 or None leaves them).
    """
    if compare_columns and exclude_columns:
        raise ValueError("give compare_columns or exclude_columns, not both")
    if compare_columns:
        cols = list(compare_columns)
    else:
        excl = {c.lower() for c in (exclude_columns or [])}
        cols = [c for c in df.columns if c.lower() not in excl]
        other_cols = [c for c in other.columns if c.lower() not in excl]
        if sorted(c.lower() for c in cols) != sorted(c.lower() for c in other_cols):
            raise ValueError("the two tables have different columns")

    def prep(d: DataFrame) -> DataFrame:
        out = []
        for c in cols:
            t = d.schema[c].dataType.typeName()
            if precision and t in ("double", "float", "decimal"):
                out.append(F.round(F.col(c), precision).alias(c))
            else:
                out.append(F.col(c))
        return d.select(out)

    a, b = prep(df), prep(other)
    return a.subtract(b).select(F.lit("a_minus_b").alias("which_diff"), *cols).unionByName(
        b.subtract(a).select(F.lit("b_minus_a").alias("which_diff"), *cols)
    )


def equality_failures(result: DataFrame) -> Column:
    """Failures of ``equality``: rows plus the absolute gap between the two directions."""
    a = F.count_if(F.col("which_diff") == "a_minus_b")
    b = F.count_if(F.col("which_diff") == "b_minus_a")
    return a + b + F.abs(a - b)


def cardinality_equality(df: DataFrame, column: str, to: DataFrame, field: str, sides: tuple[str, str] = ("left", "right")) -> DataFrame:
    """``side, value, num_rows`` for (value, row count) pairs present on one side only; ``sides`` names the two tables."""
    a = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("num_rows"))
    b = to.where(F.col(field).isNotNull()).groupBy(F.col(field).alias("value")).agg(F.count(F.lit(1)).alias("num_rows"))
    return a.subtract(b).select(F.lit(sides[0]).alias("side"), "value", "num_rows").unionByName(
        b.subtract(a).select(F.lit(sides[1]).alias("side"), "value", "num_rows")
    )


def at_least_one(df: DataFrame, column: str, by: list[str] | None = None, count_name: str = "n_values") -> DataFrame:
    """Groups with no non-NULL ``column``; ungrouped, an empty table fails."""
    if by:
        return df.groupBy(*by).agg(F.count(column).alias(count_name)).where(F.col(count_name) == 0)
    return df.select(column).where(F.col(column).isNotNull()).limit(1).agg(F.count(F.lit(1)).alias(count_name)).where(
        F.col(count_name) == 0
    )


def not_constant(df: DataFrame, column: str, by: list[str] | None = None, count_name: str = "distinct_values") -> DataFrame:
    """Groups whose non-NULL ``column`` has exactly one distinct value."""
    g = df.groupBy(*by) if by else df.groupBy()
    return g.agg(F.countDistinct(column).alias(count_name)).where(F.col(count_name) == 1)


def not_empty_string(df: DataFrame, column: str, trim_whitespace: bool = True) -> DataFrame:
    """Rows whose ``column`` equals ``''`` (after trimming spaces when asked); NULL passes."""
    c = F.trim(F.col(column)) if trim_whitespace else F.col(column)
    return df.where(c == "")


def not_null_proportion(
    df: DataFrame, column: str, at_least: float, at_most: float = 1.0, by: list[str] | None = None
) -> DataFrame:
    """Groups whose share of non-NULL ``column`` lies outside ``[at_least, at_most]``."""
    g = df.groupBy(*by) if by else df.groupBy()
    share = (F.count(column).cast("double") / F.count(F.lit(1)).cast("double")).alias("not_null_proportion")
    return g.agg(share).where((F.col("not_null_proportion") < at_least) | (F.col("not_null_proportion") > at_most))


def not_accepted_values(df: DataFrame, column: str, values: list) -> DataFrame:
    """Distinct values of ``column`` found in the deny list ``values``."""
    return df.select(column).where(F.col(column).isin(values)).distinct()


def unique_combination(df: DataFrame, columns: list[str], count_name: str = "n_records") -> DataFrame:
    """Repeated combinations of ``columns``; NULLs count as equal."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def mutually_exclusive_ranges(
    df: DataFrame,
    lower: str,
    upper: str,
    partition_by: list[str] | None = None,
    gaps: str = "allowed",
    zero_length_range_allowed: bool = False,
    order: list[str] | None = None,
    bucket: Column | None = None,
    carry: list[str] | None = None,
) -> DataFrame:
    """Rows whose range is invalid or overlaps (or, by ``gaps``, misses) the next range of the key.

    Ranges are ordered by ``order`` (default lower, upper), NULLs last. A row
    fails when not ``lower < upper`` (``<=`` with zero-length ranges allowed)
    or when a next row exists and not ``upper op next_lower`` with *op* ``<=``,
    ``=`` or ``<`` for gaps ``allowed``, ``not_allowed`` or ``required``.
    NULL bounds fail. ``bucket`` splits a key's rows along the order (see
    ``with_neighbour``).
    """
    if gaps not in ("allowed", "not_allowed", "required"):
        raise ValueError("gaps must be 'allowed', 'not_allowed' or 'required'")
    partition_by = partition_by or []
    order = order or [lower, upper]
    nxt = with_neighbour(df, partition_by, order, [lower], "next", bucket, prefix="__next_", edge_flag="__last")
    lo, up, next_lo = F.col(lower), F.col(upper), F.col(f"__next_{lower}")
    valid = lo <= up if zero_length_range_allowed else lo < up
    fit = {"allowed": up <= next_lo, "not_allowed": up == next_lo, "required": up < next_lo}[gaps]
    valid_range = F.coalesce(valid, F.lit(False))
    fits_next = F.when(F.col("__last"), F.lit(True)).otherwise(F.coalesce(fit, F.lit(False)))
    out = nxt.select(*df.columns, F.col(f"__next_{lower}").alias("next_lower"), valid_range.alias("valid_range"), fits_next.alias("fits_next"))
    return out.where(~F.col("valid_range") | ~F.col("fits_next"))


def sequential_values(
    df: DataFrame,
    column: str,
    interval: int = 1,
    datepart: str | None = None,
    by: list[str] | None = None,
    bucket: Column | None = None,
) -> DataFrame:
    """Rows whose ``column`` is not the previous row's value plus ``interval``.

    Rows are ordered by ``column`` within ``by``; the first row passes and a
    repeated value fails. With ``datepart`` the interval is in that unit
    (``hour``, ``day``...). Adds ``previous_<column>``.
    """
    by = by or []
    prev = with_neighbour(df, by, [column], [column], "prev", bucket, prefix="previous_")
    p = F.col(f"previous_{column}")
    expected = F.timestamp_add(datepart, F.lit(interval), p) if datepart else p + F.lit(interval)
    return prev.where(p.isNotNull() & ~(F.col(column) == expected))


def recency(
    df: DataFrame,
    field: str,
    datepart: str,
    interval: int,
    now: dt.datetime,
    by: list[str] | None = None,
    ignore_time_component: bool = False,
) -> DataFrame:
    """``most_recent, threshold`` for groups whose latest ``field`` is older than ``now - interval``.

    An empty table passes.
    """
    g = df.groupBy(*by) if by else df.groupBy()
    value = F.to_date(field) if ignore_time_component else F.col(field)
    base = F.lit(now.date()) if ignore_time_component else F.lit(now)
    threshold = F.timestamp_add(datepart, F.lit(-interval), base)
    if ignore_time_component:
        threshold = F.to_date(threshold)
    return (
        g.agg(F.max(value).alias("most_recent"))
        .select(*(by or []), "most_recent", threshold.alias("threshold"))
        .where(F.col("most_recent") < F.col("threshold"))
    )
