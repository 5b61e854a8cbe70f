"""Deterministic hashed keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for NULL inside a surrogate key, so NULL and '' hash differently.
NULL_KEY_SENTINEL = "_dbt_utils_surrogate_key_null_"


def surrogate_key(cols: list, nulls_as_empty: bool = False) -> Column:
    """Lower-case hex MD5 of the values as text, joined by ``-``.

    NULL becomes the sentinel text, or ``''`` with ``nulls_as_empty``. Dates
    render as ``YYYY-MM-DD`` and integers as digits, so keys are portable for
    strings, integers and dates.
    """
    filler = F.lit("" if nulls_as_empty else NULL_KEY_SENTINEL)
    parts = []
    for i, c in enumerate(cols):
        c = F.col(c) if isinstance(c, str) else c
        if i:
            parts.append(F.lit("-"))
        parts.append(F.coalesce(c.cast("string"), filler))
    return F.md5(F.concat(*parts))
