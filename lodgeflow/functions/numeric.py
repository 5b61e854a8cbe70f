"""NULL-safe arithmetic, exact rounding, histogram buckets and distances."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_add(cols: list) -> Column:
    """Sum of the columns with NULL counted as 0."""
    return reduce(lambda a, b: a + b, [F.coalesce(_c(c), F.lit(0)) for c in cols])


def safe_subtract(cols: list) -> Column:
    """Left-to-right difference of the columns with NULL counted as 0."""
    return reduce(lambda a, b: a - b, [F.coalesce(_c(c), F.lit(0)) for c in cols])


def safe_divide(numerator, denominator) -> Column:
    """``numerator / denominator``, NULL when the denominator is 0 or NULL."""
    return F.try_divide(_c(numerator), F.nullif(_c(denominator), F.lit(0)))


def ratio(numerator, denominator, scale: int, precision: int = 20) -> Column:
    """Exact decimal quotient rounded half away from zero to ``scale`` places.

    Pass integer counts through ``as_decimal`` first so the division is
    decimal, not floating point. NULL when the denominator is 0 or NULL.
    """
    q = F.try_divide(_c(numerator), F.nullif(_c(denominator), F.lit(0)))
    return F.round(q, scale).cast(f"decimal({precision},{scale})")


def as_decimal(col) -> Column:
    """An integer count as ``decimal(20,0)`` for exact division."""
    return _c(col).cast("decimal(20,0)")


def width_bucket(col, min_value, max_value, num_buckets: int, native: bool = False) -> Column:
    """Equal-width bucket number of ``col`` over ``[min_value, max_value)``.

    With ``w = (max - min) / n``: ``least(ceil((x - min) / w), n + 1)``, plus 1
    when ``x mod w = 0``. Below ``min`` this goes to 0 or below; NULL stays
    NULL. ``native=True`` uses Spark's own ``width_bucket`` instead.
    """
    x = _c(col)
    if native:
        return F.width_bucket(x, F.lit(min_value), F.lit(max_value), F.lit(num_buckets))
    w = (max_value - min_value) / num_buckets
    # An integral width stays an integer literal so decimal inputs keep exact arithmetic.
    width = F.lit(int(w)) if float(w).is_integer() else F.lit(w)
    base = F.least(F.ceil((x - F.lit(min_value)) / width), F.lit(num_buckets + 1))
    edge = F.when(F.try_mod(x, width) == 0, F.lit(1)).otherwise(F.lit(0))
    return (base + edge).cast("bigint")


# Earth radius in miles and the mile-to-kilometre factor used by the distance.
EARTH_RADIUS_MI = 3961
KM_PER_MILE = 1.60934


def haversine_distance(lat1, lon1, lat2, lon2, unit: str = "mi") -> Column:
    """Great-circle distance between two points in miles (``mi``) or kilometres (``km``)."""
    if unit not in ("mi", "km"):
        raise ValueError(f"unit must be 'mi' or 'km', not {unit!r}")
    la1, lo1, la2, lo2 = (_c(c) for c in (lat1, lon1, lat2, lon2))
    a = F.pow(F.sin(F.radians((la2 - la1) / 2)), 2) + F.cos(F.radians(la1)) * F.cos(F.radians(la2)) * F.pow(
        F.sin(F.radians((lo2 - lo1) / 2)), 2
    )
    d = F.lit(2 * EARTH_RADIUS_MI) * F.asin(F.sqrt(a))
    return d * F.lit(KM_PER_MILE) if unit == "km" else d
