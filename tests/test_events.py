"""Booking event jobs against a one-message-at-a-time Python model, and hand-worked cases."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from lodgeflow.operators import fraud, validation
from lodgeflow.plans import booking_events as be
from tests import event_model as model

DAY = dt.timedelta(hours=24)


def _messages(root):
    return pq.read_table(os.path.join(root, "booking_events.parquet")).to_pylist()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip("no such tables")
    return path


@pytest.fixture(scope="module")
def modelled(root):
    rows = []
    for m in _messages(root):
        errors, obj = model.validate(m["value"])
        rows.append((m, errors, obj))
    return rows


def test_validation_matches_model(spark, root, modelled):
    got = {(r.partition_id, r.msg_offset): (r.is_valid, list(r.errors)) for r in be.validate_booking_events(spark, root).collect()}
    want = {(m["partition_id"], m["msg_offset"]): (not e, e) for m, e, _ in modelled}
    diff = [(k, got.get(k), want[k]) for k in want if got.get(k) != want[k]]
    assert not diff, diff[:5]


def test_dead_letters_print_the_error_list(spark, root, modelled):
    got = {(r.partition_id, r.msg_offset): (r.error, r.consumer, r.original_event) for r in be.dead_letter_events(spark, root).collect()}
    want = {}
    for m, e, _ in modelled:
        if e:
            text = "malformed JSON" if e == ["malformed JSON"] else f"schema validation failed: {e}"
            want[(m["partition_id"], m["msg_offset"])] = (text, "fraud-detection-service", m["value"])
    assert got == want


def _timed(modelled):
    out = []
    for m, e, obj in modelled:
        if e:
            continue
        t = model.event_time(obj["timestamp"])
        if t is None:
            continue
        out.append(dict(booking_id=obj["booking_id"], user_id=obj["user_id"], event_time=t,
                        partition_id=m["partition_id"], msg_offset=m["msg_offset"], price=model.price_of(obj["total_price_usd"])))
    return out


def test_ttl_dedup_matches_model(spark, root, modelled):
    want = sorted((e["partition_id"], e["msg_offset"]) for e in model.ttl_dedup(_timed(modelled), DAY))
    got = sorted((r.partition_id, r.msg_offset) for r in be.ttl_dedup_bookings(spark, root).collect())
    assert got == want


def test_velocity_and_scores_match_model(spark, root, modelled):
    kept = model.ttl_dedup(_timed(modelled), DAY)
    counts = model.velocity(kept, dt.timedelta(hours=1))
    got = {(r.partition_id, r.msg_offset): r.user_booking_count for r in be.user_booking_velocity(spark, root).collect()}
    assert got == counts
    by_pos = {(e["partition_id"], e["msg_offset"]): e for e in kept}
    scores = be.fraud_risk_scoring(spark, root).collect()
    assert len(scores) == len(kept)
    for r in scores:
        e = next(v for k, v in by_pos.items() if v["booking_id"] == r.booking_id and v["event_time"] == r.event_time)
        reasons = [x for x, ok in (("high_value", e["price"] > 600), ("velocity_spike", r.user_booking_count > 3)) if ok]
        assert list(r.reasons) == reasons and r.risk == ("HIGH" if reasons else "LOW")


def test_velocity_with_a_longer_gap(spark, root, modelled):
    kept = model.ttl_dedup(_timed(modelled), DAY)
    gap = dt.timedelta(hours=48)
    counts = model.velocity(kept, gap)
    got = {(r.partition_id, r.msg_offset): r.user_booking_count for r in be.user_booking_velocity(spark, root, gap).collect()}
    assert got == counts


def test_warehouse_keeps_first_arrival(spark, root, modelled):
    first = {}
    for m, e, obj in sorted(modelled, key=lambda x: (x[0]["received_at"], x[0]["partition_id"], x[0]["msg_offset"])):
        if not e and obj["booking_id"] not in first:
            first[obj["booking_id"]] = (obj["timestamp"], model.price_of(obj["total_price_usd"]), obj["country_of_user"])
    got = {r.booking_id: (r.event_timestamp, r.total_price_usd, r.country_of_user) for r in be.warehouse_ingest(spark, root).collect()}
    assert got == first
    assert be.warehouse_total(spark, root).collect()[0].total_bookings == len(first)
    days = {}
    for ts, price, _ in first.values():
        t = model.event_time(ts)
        if t is not None:
            d = days.setdefault(t.date(), [0, 0.0])
            d[0] += 1
            d[1] += price
    stats = {}
    for r in be.daily_hotel_stats(spark, root).collect():
        d = stats.setdefault(r.stat_date, [0, 0.0])
        d[0] += r.total_bookings
        d[1] += r.total_revenue
    assert {k: v[0] for k, v in stats.items()} == {k: v[0] for k, v in days.items()}
    assert all(abs(stats[k][1] - days[k][1]) < 1e-6 for k in days)


def test_running_totals_count_every_valid_copy(spark, root, modelled):
    want = {}
    for _, e, obj in modelled:
        if not e:
            t = want.setdefault(obj["hotel_name"], [0.0, 0])
            t[0] += model.price_of(obj["total_price_usd"])
            t[1] += 1
    got = {r.hotel_name: (r.total_revenue, r.booking_count) for r in be.running_hotel_totals(spark, root).collect()}
    assert set(got) == set(want)
    assert all(abs(got[h][0] - want[h][0]) < 1e-6 and got[h][1] == want[h][1] for h in want)


def _event(spark, rows):
    schema = "partition_id int, msg_offset bigint, received_at timestamp, value string"
    return spark.createDataFrame(rows, schema)


def test_validation_cases(spark):
    base = dict(booking_id="b", timestamp="2024-01-01T00:00:00+00:00", user_id="u", hotel_name="h", room_type="Suite",
                check_in_date="2024-02-01", check_out_date="2024-02-02", total_price_usd=10.0, payment_method="paypal",
                country_of_user="c")
    import json

    def msg(**kw):
        d = {**base, **kw}
        return json.dumps({k: v for k, v in d.items() if v != "__drop__"})

    # Made-up messages covering each rule.
    cases = [
        (msg(hotel_name="__drop__"), ["hotel_name: Field required"]),
        (msg(user_id=5), ["user_id: Input should be a valid string"]),
        (msg(user_id=None), ["user_id: Input should be a valid string"]),
        (msg(room_type="suite"), ["room_type: Input should be 'Standard', 'Deluxe' or 'Suite'"]),
        (msg(total_price_usd=-1), ["total_price_usd: Input should be greater than or equal to 0"]),
        (msg(total_price_usd=None), ["total_price_usd: Input should be a valid number"]),
        (msg(total_price_usd="x"), ["total_price_usd: Input should be a valid number, unable to parse string as a number"]),
        (msg(total_price_usd=0), []),
        (msg(total_price_usd="12.5"), []),
        (msg(total_price_usd=True), []),
        (msg(hotel_name=""), []),
        (msg(promo_code="X1"), []),
        (msg(check_in_date="not a date"), []),
        ('{"total_price_usd": NaN}', ["malformed JSON"]),
        ('{"a": 1, "a": 2}', ["malformed JSON"]),
        ("[1, 2]", ["malformed JSON"]),
        ('{"booking_id": "b"', ["malformed JSON"]),
    ]
    df = _event(spark, [(0, i, dt.datetime(2024, 1, 1), v) for i, (v, _) in enumerate(cases)])
    got = {r.msg_offset: list(r.errors) for r in validation.decode_events(df).collect()}
    assert [got[i] for i in range(len(cases))] == [e for _, e in cases]
    err = df.sparkSession.createDataFrame([(["room_type: Input should be 'Standard', 'Deluxe' or 'Suite'", "a: b"],)], "e array<string>")
    text = err.select(validation.error_text(err["e"]).alias("t")).first().t
    assert text == "schema validation failed: " + str(["room_type: Input should be 'Standard', 'Deluxe' or 'Suite'", "a: b"])


def test_offset_time_falls_on_utc_day(spark):
    df = spark.createDataFrame([("2024-01-01T23:30:00-02:00",), ("yesterday",)], "t string")
    from pyspark.sql import functions as F

    from lodgeflow.operators.warehouse import stat_date

    got = [r.d for r in df.select(stat_date(F.col("t")).alias("d")).collect()]
    assert got == [dt.date(2024, 1, 2), None]


def test_fraud_worked_case(spark):
    t0 = dt.datetime(2025, 1, 1)
    # Made-up bookings of one user, one redelivered ten minutes later.
    rows = [
        ("b1", t0, 0, 1, "u", 600.00, "paypal"),
        ("b2", t0 + dt.timedelta(minutes=50), 0, 2, "u", 600.01, "paypal"),
        ("b3", t0 + dt.timedelta(minutes=100), 0, 3, "u", 100.0, "paypal"),
        ("b4", t0 + dt.timedelta(minutes=150), 0, 4, "u", 700.0, "paypal"),
        ("b4", t0 + dt.timedelta(minutes=160), 0, 5, "u", 700.0, "paypal"),
        ("b5", t0 + dt.timedelta(minutes=211), 0, 6, "u", 100.0, "paypal"),
    ]
    df = spark.createDataFrame(
        rows, "booking_id string, event_time timestamp, partition_id int, msg_offset bigint, user_id string,"
        " total_price_usd double, payment_method string"
    )
    scored = fraud.score_bookings(fraud.user_velocity(fraud.ttl_dedup(df)))
    got = [(r.booking_id, r.user_booking_count, r.risk, list(r.reasons)) for r in scored.orderBy("event_time").collect()]
    assert got == [
        ("b1", 1, "LOW", []),
        ("b2", 2, "HIGH", ["high_value"]),
        ("b3", 3, "LOW", []),
        ("b4", 4, "HIGH", ["high_value", "velocity_spike"]),
        ("b5", 1, "LOW", []),
    ]


def test_ttl_keeps_after_expiry_of_kept_event(spark):
    t0 = dt.datetime(2025, 1, 1)
    rows = [("k", t0 + dt.timedelta(hours=h), 0, i) for i, h in enumerate([0, 20, 30, 50])]
    df = spark.createDataFrame(rows, "booking_id string, event_time timestamp, partition_id int, msg_offset bigint")
    kept = sorted(r.event_time for r in fraud.ttl_dedup(df).collect())
    assert kept == [t0, t0 + dt.timedelta(hours=30)]


def test_live_lookup_window(spark, sf001):
    as_of = be.LOOKUP_AS_OF.replace(tzinfo=None)
    scores = be.fraud_risk_scoring(spark, sf001).collect()
    live = {}
    for r in scores:
        if r.event_time <= as_of < r.event_time + DAY:
            if r.booking_id not in live or r.event_time > live[r.booking_id]:
                live[r.booking_id] = r.event_time
    got = {r.booking_id: r.scored_at for r in be.live_risk_lookup(spark, sf001).collect()}
    assert got == live


def test_published_payloads_round_trip(spark, root, modelled, tmp_path):
    import json

    out = str(tmp_path / "published")
    rows = be.publish_valid_events(spark, root, out).collect()
    want = {(m["partition_id"], m["msg_offset"]): json.loads(m["value"]) for m, e, _ in modelled if not e}
    got = {(r.partition_id, r.msg_offset): json.loads(r.payload) for r in rows}
    assert got == want
    lines = [json.loads(r.value) for r in spark.read.text(out).collect()]
    # Field order and number spelling (697 or 697.0) are free in the published text; compare JSON values.
    def canon(v):
        return json.dumps({k: float(x) if isinstance(x, (int, float)) and not isinstance(x, bool) else x for k, x in v.items()}, sort_keys=True)

    assert sorted(map(canon, lines)) == sorted(map(canon, want.values()))


def test_today_refresh_never_summarises_late_events(spark, tmp_path):
    import json

    base = dict(user_id="u", hotel_name="H", room_type="Suite", check_in_date="2025-02-01", check_out_date="2025-02-02",
                payment_method="paypal", country_of_user="C")

    def msg(bid, ts, price):
        return json.dumps({**base, "booking_id": bid, "timestamp": ts, "total_price_usd": price})

    # Made-up stream: two bookings of 1 January arrive that day, a third arrives a day late.
    rows = [
        (0, 0, dt.datetime(2025, 1, 1, 10), msg("b1", "2025-01-01T09:00:00+00:00", 100.0)),
        (0, 1, dt.datetime(2025, 1, 1, 11), msg("b2", "2025-01-01T10:30:00+00:00", 50.0)),
        (0, 2, dt.datetime(2025, 1, 2, 9), msg("b3", "2025-01-01T23:00:00+00:00", 70.0)),
        (0, 3, dt.datetime(2025, 1, 2, 9, 5), msg("b4", "2025-01-02T08:00:00+00:00", 20.0)),
    ]
    folder = tmp_path / "tables"
    folder.mkdir()
    _event(spark, rows).write.parquet(str(folder / "booking_events.parquet"))
    today = {r.stat_date: (r.total_bookings, r.total_revenue) for r in be.warehouse_today_refresh(spark, str(folder)).collect()}
    assert today == {dt.date(2025, 1, 1): (2, 150.0), dt.date(2025, 1, 2): (1, 20.0)}
    touched = {r.stat_date: (r.total_bookings, r.total_revenue) for r in be.daily_hotel_stats(spark, str(folder)).collect()}
    assert touched[dt.date(2025, 1, 1)] == (3, 220.0)
    assert be.warehouse_total(spark, str(folder)).first().total_bookings == 4
