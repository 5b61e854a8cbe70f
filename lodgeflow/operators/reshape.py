"""General table reshaping: column selection, pivots, unions, unpivots, series and spines."""

from __future__ import annotations

import datetime as dt
import fnmatch
import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgeflow.operators.ordering import rank_rows
from lodgeflow.sources.sinks import first_per_key


def select_star(
    df: DataFrame, except_: list[str] | None = None, prefix: str = "", suffix: str = "", relation_alias: str | None = None
) -> DataFrame:
    """All columns but ``except_`` (case-insensitive), in order, renamed ``prefix + name + suffix``."""
    skip = {c.lower() for c in (except_ or [])}
    src = df.alias(relation_alias) if relation_alias else df
    cols = [c for c in df.columns if c.lower() not in skip]
    return src.select(
        *[(F.col(f"{relation_alias}.`{c}`") if relation_alias else F.col(f"`{c}`")).alias(f"{prefix}{c}{suffix}") for c in cols]
    )


def blank_to_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``''`` becomes NULL in the given (default: all string) columns; nothing is trimmed."""
    names = columns or [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in names})


def slugify(value: str) -> str:
    """A column name from a value: lower case, spaces and dashes to ``_``, other symbols dropped,
    ``_`` before a leading digit."""
    s = re.sub(r"[ -]+", "_", value.lower())
    s = re.sub(r"[^a-z0-9_]+", "", s)
    return f"_{s}" if s[:1].isdigit() else s


def pivot(
    df: DataFrame,
    by: list[str],
    column: str,
    values: list,
    agg: str = "sum",
    cmp: str = "=",
    prefix: str = "",
    suffix: str = "",
    then_value=1,
    else_value=0,
    distinct: bool = False,
    quote_identifiers: bool = False,
) -> DataFrame:
    """One ``agg(case when column cmp value then then_value else else_value end)`` per value.

    Unlike ``GroupedData.pivot`` an absent combination yields ``else_value``
    aggregated (0 by default), never NULL. Unquoted names are slugified.
    """
    ops = {"=": lambda a, b: a == b, "!=": lambda a, b: a != b, "<>": lambda a, b: a != b,
           ">": lambda a, b: a > b, ">=": lambda a, b: a >= b, "<": lambda a, b: a < b, "<=": lambda a, b: a <= b}
    fn = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min, "avg": F.avg}[agg]
    aggs = []
    for v in values:
        expr = F.when(ops[cmp](F.col(column), F.lit(v)), F.lit(then_value)).otherwise(F.lit(else_value))
        name = f"{prefix}{v}{suffix}" if quote_identifiers else slugify(f"{prefix}{v}{suffix}")
        if distinct:
            value = {"sum": F.sum_distinct, "count": F.count_distinct}.get(agg, fn)(expr)
        else:
            value = fn(expr)
        aggs.append(value.alias(name))
    return df.groupBy(*by).agg(*aggs)


def column_values(
    df: DataFrame | None,
    column: str,
    order_by: str = "count(*) desc",
    max_records: int | None = None,
    where=None,
    default: list | None = None,
) -> DataFrame:
    """Distinct values of ``column`` (NULL included), numbered in order: ``rank_no, value, n_records``.

    ``order_by`` is an aggregate over each value's rows, such as
    ``sum(price) desc``; ties are broken by value ascending with NULL last.
    ``max_records`` keeps only the first values. Where the table is missing
    (``df`` is None) or has no values, the ``default`` list is returned in its
    own order, with NULL counts.
    """
    if df is None:
        return _default_values(default or [])
    src = df.where(F.expr(where) if isinstance(where, str) else where) if where is not None else df
    measure, _, direction = order_by.strip().rpartition(" ")
    if direction.lower() not in ("asc", "desc"):
        measure, direction = order_by, "asc"
    g = src.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n_records"), F.expr(measure).alias("__order"))
    ranked = rank_rows(g, [("__order", direction.lower()), "value"]).drop("__order")
    if default and ranked.isEmpty():
        return _default_values(default)
    return ranked.where(F.col("rank_no") <= max_records) if max_records else ranked


def _default_values(values: list) -> DataFrame:
    rows = [(i, v, None) for i, v in enumerate(values, 1)]
    return SparkSession.active().createDataFrame(rows, "rank_no long, value string, n_records long")


def union_relations(
    named: list[tuple[str, DataFrame]],
    column_override: dict[str, str] | None = None,
    include: list[str] | None = None,
    exclude: list[str] | None = None,
    source_column_name: str | None = "_dbt_source_relation",
    where=None,
) -> DataFrame:
    """``UNION ALL`` by name over the superset of columns, NULL where a table lacks one.

    Columns come in order of first appearance with the first-seen type
    (unless ``column_override`` names one); every input is cast explicitly so
    mismatched types never fail the union. A source-name column leads unless
    ``source_column_name`` is None; ``where`` filters each input.
    """
    if include and exclude:
        raise ValueError("give include or exclude, not both")
    override = {k.lower(): v for k, v in (column_override or {}).items()}
    inc = {c.lower() for c in include} if include else None
    exc = {c.lower() for c in (exclude or [])}
    order: list[str] = []
    types: dict[str, T.DataType] = {}
    for _, df in named:
        for f in df.schema.fields:
            key = f.name.lower()
            if (inc is not None and key not in inc) or key in exc or key in types:
                continue
            order.append(f.name)
            types[key] = f.dataType
    parts = []
    for name, df in named:
        src = df.where(F.expr(where) if isinstance(where, str) else where) if where is not None else df
        present = {c.lower(): c for c in src.columns}
        cols = [F.lit(name).alias(source_column_name)] if source_column_name else []
        for c in order:
            dtype = override.get(c.lower()) or types[c.lower()]
            col = F.col(f"`{present[c.lower()]}`") if c.lower() in present else F.lit(None)
            cols.append(col.cast(dtype).alias(c))
        parts.append(src.select(*cols))
    return reduce(lambda a, b: a.unionByName(b), parts)


def _like_to_glob(pattern: str) -> str:
    return pattern.replace("%", "*").replace("_", "?")


def matches_like(name: str, pattern: str) -> bool:
    """Whether a table name matches a ``LIKE`` pattern, in any case."""
    return fnmatch.fnmatchcase(name.lower(), _like_to_glob(pattern.lower()))


def union_by_pattern(
    spark: SparkSession,
    table_pattern: str,
    schema_pattern: str | None = None,
    exclude: str | None = None,
    source_column_name: str = "_dbt_source_relation",
) -> DataFrame:
    """Union every catalog table (or temporary view) whose name matches a ``LIKE`` pattern, in name order.

    Matching is case-insensitive; ``exclude`` is a pattern of names to skip.
    """
    dbs = [None] if schema_pattern is None else [
        d.name for d in spark.catalog.listDatabases() if fnmatch.fnmatch(d.name.lower(), _like_to_glob(schema_pattern.lower()))
    ]
    names = []
    for db in dbs:
        for t in spark.catalog.listTables(db) if db else spark.catalog.listTables():
            n = t.name.lower()
            if not fnmatch.fnmatchcase(n, _like_to_glob(table_pattern.lower())):
                continue
            if exclude and fnmatch.fnmatchcase(n, _like_to_glob(exclude.lower())):
                continue
            names.append(f"{db}.{t.name}" if db else t.name)
    names.sort()
    if not names:
        raise ValueError(f"no table matches {table_pattern!r}")
    return union_relations([(n, spark.table(n)) for n in names], source_column_name=source_column_name)


def unpivot(
    df: DataFrame,
    cast_to: str = "string",
    exclude: list[str] | None = None,
    remove: list[str] | None = None,
    field_name: str = "field_name",
    value_name: str = "value",
) -> DataFrame:
    """Columns to rows: keep ``exclude`` as identifiers, drop ``remove``, unpivot the rest.

    Values are cast to ``cast_to`` (booleans become ``true``/``false``, decimals
    keep their scale); NULL values stay as rows.
    """
    ids = exclude or []
    drop = {c.lower() for c in (remove or [])}
    cols = [c for c in df.columns if c not in ids and c.lower() not in drop]
    prepared = df.select(*ids, *[F.col(c).cast(cast_to).alias(c) for c in cols])
    return prepared.unpivot(ids, cols, field_name, value_name)


def generate_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """``generated_number`` from 1 to ``upper_bound`` inclusive."""
    if upper_bound <= 0:
        raise ValueError("upper_bound must be positive")
    return spark.range(1, upper_bound + 1).select(F.col("id").alias("generated_number"))


def date_spine(spark: SparkSession, datepart: str, start: dt.date | dt.datetime, end: dt.date | dt.datetime) -> DataFrame:
    """One ``date_<datepart>`` row per period from ``start`` (included) to ``end`` (excluded).

    Periods are counted by the boundaries between ``start`` and ``end``, and
    begin where ``start`` does: months from the 15th start on the 15th.
    """
    unit = datepart.upper()
    s = F.date_trunc(datepart, F.lit(start).cast("timestamp"))
    e = F.date_trunc(datepart, F.lit(end).cast("timestamp"))
    n = spark.range(1).select(F.timestamp_diff(unit, s, e).alias("n")).first()["n"]
    out = spark.range(0, max(int(n), 0)).select(F.timestamp_add(unit, F.col("id"), F.lit(start).cast("timestamp")).alias(f"date_{datepart.lower()}"))
    if isinstance(start, dt.date) and not isinstance(start, dt.datetime) and unit in ("DAY", "WEEK", "MONTH", "QUARTER", "YEAR"):
        out = out.select(F.to_date(f"date_{datepart.lower()}").alias(f"date_{datepart.lower()}"))
    return out


def deduplicate(df: DataFrame, partition_by: list[str] | str, order_by: list) -> DataFrame:
    """The first row per ``partition_by`` in ``order_by``; rows with NULLs are kept like any other."""
    return first_per_key(df, partition_by, order_by)
