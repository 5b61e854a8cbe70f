"""Streaming consumers equal the batch jobs over the same messages, across micro-batches and a restart."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from lodgeflow.plans import booking_events as be
from lodgeflow.sources.releases import read_release
from lodgeflow.streaming import consumers as C
from tests import event_model as model


def _sort_key(m):
    errors, obj = model.validate(m["value"])
    t = model.event_time(obj["timestamp"]) if obj else None
    return (t or m["received_at"].replace(tzinfo=None), m["partition_id"], m["msg_offset"])


@pytest.fixture(scope="module")
def stream_dirs(sf001, tmp_path_factory):
    base = tmp_path_factory.mktemp("stream")
    table = pq.read_table(os.path.join(sf001, "booking_events.parquet"))
    rows = table.to_pylist()
    by_time = sorted(rows, key=_sort_key)
    by_arrival = sorted(rows, key=lambda m: (m["received_at"], m["partition_id"], m["msg_offset"]))
    out = {}
    for name, ordered in (("event_time", by_time), ("arrival", by_arrival)):
        d = base / name
        d.mkdir()
        n = len(ordered)
        parts = [ordered[i * n // 4:(i + 1) * n // 4] for i in range(4)]
        out[name] = (d, parts, table.schema)
    return out, base


def _feed(spark, d, parts, schema, upto):
    import pyarrow as pa

    inp = d / "in"
    inp.mkdir(exist_ok=True)
    for i in range(upto):
        f = inp / f"part{i}.parquet"
        if not f.exists():
            pq.write_table(pa.Table.from_pylist(parts[i], schema=schema), str(f))
    return C.read_booking_stream(spark, str(inp), options={"maxFilesPerTrigger": "1"})


def _run(queries):
    for q in queries:
        q.awaitTermination()


def test_fraud_and_notifications_equal_batch_across_restart(spark, sf001, stream_dirs):
    dirs, _ = stream_dirs
    d, parts, schema = dirs["event_time"]
    out, ck = str(d / "out"), str(d / "ck")
    for upto in (2, 4):  # stop after two files, then resume from the checkpoint with the rest
        stream = _feed(spark, d, parts, schema, upto)
        _run(C.fraud_consumer(spark, stream, out, ck))
        C.fraud_scoring_query(spark, out, ck).awaitTermination()
        _run(C.notification_consumer(spark, stream, out, ck))
    got = sorted(tuple(r) for r in spark.read.parquet(os.path.join(out, "risk_scores")).select(
        "booking_id", "event_time", "user_id", "risk", "reasons", "price", "payment_method", "user_booking_count").collect())
    want = sorted(tuple(r) for r in be.fraud_risk_scoring(spark, sf001).collect())
    assert got == want
    outbox = sorted(tuple(r) for r in spark.read.parquet(os.path.join(out, "outbox")).collect())
    assert outbox == sorted(tuple(r) for r in be.booking_notification_outbox(spark, sf001).collect())
    letters = spark.read.parquet(os.path.join(out, "dead_letters", "fraud-detection-service"))
    assert letters.count() == be.dead_letters(be.decoded(spark, sf001), "fraud-detection-service", reject_untimed=True).count()


def test_analytics_and_warehouse_equal_batch_across_restart(spark, sf001, stream_dirs):
    dirs, _ = stream_dirs
    d, parts, schema = dirs["arrival"]
    out, ck = str(d / "out"), str(d / "ck")
    for upto in (1, 3, 4):
        stream = _feed(spark, d, parts, schema, upto)
        _run(C.analytics_consumer(spark, stream, out, ck))
        C.warehouse_consumer(spark, stream, out, ck).awaitTermination()
    totals = {r.hotel_name: (round(r.total_revenue, 6), r.booking_count) for r in read_release(spark, os.path.join(out, "hotel_totals")).collect()}
    want = {r.hotel_name: (round(r.total_revenue, 6), r.booking_count) for r in be.running_hotel_totals(spark, sf001).collect()}
    assert totals == want
    stored = C.read_warehouse_bookings(spark, out).drop("ingested_at")
    batch = be.warehouse_ingest(spark, sf001).drop("ingested_at")
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, batch.collect()))
    for name, job in (("daily_hotel_stats", be.daily_hotel_stats), ("payment_method_stats", be.payment_method_stats), ("country_stats", be.country_stats)):
        s = spark.read.parquet(os.path.join(out, name))
        s = s.select(*job(spark, sf001).columns)
        norm = lambda rows: sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows)
        assert norm(s.collect()) == norm(job(spark, sf001).collect()), name


def test_replayed_warehouse_batch_changes_nothing(spark, sf001, tmp_path):
    from lodgeflow.operators import validation

    msgs = be.messages(spark, sf001)
    decoded = validation.decode_events(msgs)
    out = str(tmp_path / "wh")
    C.warehouse_batch(decoded, 0, out)
    first = sorted(map(tuple, spark.read.parquet(os.path.join(out, "daily_hotel_stats")).collect()))
    n = spark.read.parquet(os.path.join(out, "bookings")).count()
    C.warehouse_batch(decoded, 0, out)
    assert spark.read.parquet(os.path.join(out, "bookings")).count() == n
    assert sorted(map(tuple, spark.read.parquet(os.path.join(out, "daily_hotel_stats")).collect())) == first
