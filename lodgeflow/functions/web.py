"""URL parts as text operations, so URLs without a scheme still split."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_host(col) -> Column:
    """Host of a URL: drop ``android-app://``, ``http://`` and ``https://``
    everywhere, then cut at the first ``/`` and the first ``?``. Port and case stay."""
    s = _c(col)
    for scheme in ("android-app://", "http://", "https://"):
        s = F.replace(s, F.lit(scheme), F.lit(""))
    s = F.split_part(s, F.lit("/"), F.lit(1))
    return F.split_part(s, F.lit("?"), F.lit(1))


def url_path(col) -> Column:
    """Path of a URL without the leading ``/``, up to ``?``.

    After removing ``http://`` and ``https://``: the text after the first
    ``/`` up to the next ``?``; ``''`` when there is a ``?`` but no ``/``; the
    text itself when there is neither.
    """
    s = _c(col)
    for scheme in ("http://", "https://"):
        s = F.replace(s, F.lit(scheme), F.lit(""))
    slash = F.instr(s, "/")
    after = F.substr(s, slash + 1)
    path = F.split_part(after, F.lit("?"), F.lit(1))
    return (
        F.when(slash > 0, path)
        .when(F.instr(s, "?") > 0, F.lit(""))
        .otherwise(s)
    )


def url_parameter(col, name: str) -> Column:
    """Value of query parameter ``name``: the text after the first ``name=``
    up to ``&``; NULL when absent or empty. Matches substrings and does not decode."""
    s = _c(col)
    tag = f"{name}="
    pos = F.locate(tag, s)
    after = F.when(pos > 0, F.substr(s, pos + F.lit(len(tag))))
    return F.nullif(F.split_part(after, F.lit("&"), F.lit(1)), F.lit(""))
