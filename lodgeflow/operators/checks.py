"""Run data-quality checks and report failures with warn/error status per check."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_THRESHOLD = re.compile(r"^\s*(==|=|!=|<>|>=|<=|>|<)\s*(-?\d+(?:\.\d+)?)\s*$")


def threshold(expression: str, failures: Column) -> Column:
    """``failures`` compared as in ``'> 0'`` or ``'!= 0'``."""
    m = _THRESHOLD.match(expression)
    if not m:
        raise ValueError(f"threshold must look like '> 10' or '!= 0', not {expression!r}")
    op, value = m.group(1), F.lit(float(m.group(2)) if "." in m.group(2) else int(m.group(2)))
    return {
        "=": failures == value,
        "==": failures == value,
        "!=": failures != value,
        "<>": failures != value,
        ">": failures > value,
        ">=": failures >= value,
        "<": failures < value,
        "<=": failures <= value,
    }[op]


@dataclass
class Check:
    """One data-quality check.

    Either ``violations`` (rows or groups that fail, with ``failures`` an
    aggregate over them, by default their count), or a row-level check given
    as ``table`` and ``condition`` (a predicate true on failing rows). Row-level
    checks on the same table are computed in one pass.
    """

    name: str
    layer: str = ""
    violations: DataFrame | None = None
    failures: Callable[[DataFrame], Column] | None = None
    table: DataFrame | None = None
    condition: Column | None = None
    warn_if: str = "!= 0"
    error_if: str = "!= 0"
    severity: str = "error"


def _status(name: str, layer: str, failures: Column, check: Check) -> list[Column]:
    warn = threshold(check.warn_if, failures)
    error = threshold(check.error_if, failures) if check.severity == "error" else F.lit(False)
    return [
        F.lit(name).alias("check_name"),
        F.lit(layer).alias("layer"),
        failures.cast("bigint").alias("failures"),
        warn.alias("should_warn"),
        error.alias("should_error"),
    ]


def run_checks(checks: list[Check]) -> DataFrame:
    """One row per check: ``check_name, layer, failures, should_warn, should_error``.

    Failures default to the number of violating rows; thresholds default to
    ``!= 0``; a check of severity ``warn`` never errors. Everything is one
    Spark query, and row-level checks on one table share a single scan.
    """
    parts: list[DataFrame] = []
    by_table: dict[int, list[Check]] = {}
    tables: dict[int, DataFrame] = {}
    for ch in checks:
        if ch.table is not None:
            by_table.setdefault(id(ch.table), []).append(ch)
            tables[id(ch.table)] = ch.table
            continue
        v = ch.violations
        agg = ch.failures(v) if ch.failures else F.count(F.lit(1))
        parts.append(v.agg(agg.alias("failures")).select(*_status(ch.name, ch.layer, F.col("failures"), ch)))
    for key, group in by_table.items():
        counts = tables[key].agg(*[F.count_if(ch.condition).alias(f"f{i}") for i, ch in enumerate(group)])
        # the one row of counts becomes a row for each check, so the table is read once
        rows = [F.struct(*_status(ch.name, ch.layer, F.col(f"f{i}"), ch)) for i, ch in enumerate(group)]
        parts.append(counts.select(F.inline(F.array(*rows))))
    return reduce(lambda a, b: a.unionByName(b), parts)
