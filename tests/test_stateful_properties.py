"""Property tests: TTL de-duplication and session counts equal a sequential model on random input."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lodgeflow.operators import fraud
from tests import event_model as model

T0 = dt.datetime(2025, 1, 1)

# Few keys so that keys repeat heavily; minute offsets up to three days so TTL and gaps both matter.
events = st.lists(
    st.tuples(st.sampled_from(["b1", "b2", "b3"]), st.sampled_from(["u1", "u2"]), st.integers(0, 3 * 24 * 60)),
    min_size=1,
    max_size=40,
)


def _rows(draw):
    return [
        dict(booking_id=b, user_id=u, event_time=T0 + dt.timedelta(minutes=m), partition_id=i % 3, msg_offset=i)
        for i, (b, u, m) in enumerate(draw)
    ]


def _df(spark, rows):
    return spark.createDataFrame(
        [(r["booking_id"], r["event_time"], r["partition_id"], r["msg_offset"], r["user_id"]) for r in rows],
        "booking_id string, event_time timestamp, partition_id int, msg_offset bigint, user_id string",
    )


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(draw=events, hours=st.sampled_from([1, 5, 24]))
def test_ttl_dedup_equals_model(spark, draw, hours):
    rows = _rows(draw)
    ttl = dt.timedelta(hours=hours)
    want = sorted((r["partition_id"], r["msg_offset"]) for r in model.ttl_dedup(rows, ttl))
    got = sorted((r.partition_id, r.msg_offset) for r in fraud.ttl_dedup(_df(spark, rows), ttl=ttl).collect())
    assert got == want


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(draw=events, minutes=st.sampled_from([30, 60, 600]))
def test_session_counts_equal_model(spark, draw, minutes):
    rows = _rows(draw)
    gap = dt.timedelta(minutes=minutes)
    want = model.velocity(rows, gap)
    got = {(r.partition_id, r.msg_offset): r.user_booking_count for r in fraud.user_velocity(_df(spark, rows), gap=gap).collect()}
    assert got == want
