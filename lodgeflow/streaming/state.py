"""Keyed state functions for ``applyInPandasWithState``.

Each function sees one key's new rows of a micro-batch (as pandas frames)
and the key's state, and returns the rows to emit. The per-key work is a
short loop over that key's rows; Spark partitions, shuffles and checkpoints
the keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql.streaming.state import GroupState


def _rows(frames: Iterator[pd.DataFrame], order: list[str]) -> pd.DataFrame:
    frames = list(frames)
    if not frames:
        return pd.DataFrame()
    return pd.concat(frames, ignore_index=True).sort_values(order, kind="mergesort")


def ttl_dedup_state(ttl_seconds: int, order: list[str], time_col: str = "event_time"):
    """Pass a key's first event, then only events ``ttl`` after the last one passed.

    State: the last passed event time. It times out (and is dropped) once the
    watermark passes that time plus ``ttl``.
    """
    ttl = pd.Timedelta(seconds=ttl_seconds)

    def fn(key, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        pdf = _rows(frames, [time_col, *order])
        if pdf.empty:
            return
        last = pd.Timestamp(state.get[0]) if state.exists else None
        keep = []
        for t in pdf[time_col]:
            t = pd.Timestamp(t)
            if last is None or t >= last + ttl:
                keep.append(True)
                last = t
            else:
                keep.append(False)
        state.update((last.to_pydatetime(),))
        state.setTimeoutTimestamp(int((last + ttl).timestamp() * 1000))
        out = pdf[keep]
        if not out.empty:
            yield out

    return fn


def session_count_state(gap_seconds: int, order: list[str], time_col: str = "event_time", count_col: str = "user_booking_count"):
    """Number each row within its key's session; a gap over ``gap`` starts a new session.

    State: the session's row count and last event time, dropped when the
    watermark passes the last time plus ``gap``.
    """
    gap = pd.Timedelta(seconds=gap_seconds)

    def fn(key, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        pdf = _rows(frames, [time_col, *order])
        if pdf.empty:
            return
        if state.exists:
            count, last = state.get
            last = pd.Timestamp(last)
        else:
            count, last = 0, None
        counts = []
        for t in pdf[time_col]:
            t = pd.Timestamp(t)
            count = count + 1 if last is not None and t - last <= gap else 1
            last = t
            counts.append(count)
        state.update((count, last.to_pydatetime()))
        state.setTimeoutTimestamp(int((last + gap).timestamp() * 1000))
        yield pdf.assign(**{count_col: counts})

    return fn
