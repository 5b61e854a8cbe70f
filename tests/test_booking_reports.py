"""Rankings, reconciliations and checks of the booking stream, against plain Python over its messages."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from lodgeflow.plans import booking_events as be
from lodgeflow.plans import marketing
from lodgeflow.plans.ads import AdTables
from tests import event_model as model


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def messages(root):
    """(message, errors, event) in order of arrival."""
    rows = pq.read_table(os.path.join(root, "booking_events.parquet")).to_pylist()
    rows.sort(key=lambda m: (m["received_at"], m["partition_id"], m["msg_offset"]))
    return [(m, *model.validate(m["value"])) for m in rows]


@pytest.fixture(scope="module")
def bookings(messages):
    """The first valid event of each booking."""
    first = {}
    for _, errors, event in messages:
        if not errors:
            first.setdefault(event["booking_id"], event)
    return first


def by_day(bookings, field):
    """{(day, value of ``field``): prices}."""
    groups = defaultdict(list)
    for e in bookings.values():
        if time := model.event_time(e["timestamp"]):
            groups[time.date(), e[field]].append(model.price_of(e["total_price_usd"]))
    return groups


def test_hotels_by_revenue(spark, root, bookings):
    rows = sorted(be.hotel_revenue_ranking(spark, root).collect(), key=lambda r: r.rank_no)
    assert [r.rank_no for r in rows] == list(range(1, len(rows) + 1))
    keys = [(-r.total_revenue, r.stat_date, r.hotel_name) for r in rows]
    assert keys == sorted(keys)
    want = {k: sum(prices) for k, prices in by_day(bookings, "hotel_name").items()}
    assert {(r.stat_date, r.hotel_name): r.total_revenue for r in rows} == pytest.approx(want)


def test_payment_methods_and_countries_by_bookings(spark, root, bookings):
    order = lambda field: sorted((-len(prices), day, value) for (day, value), prices in by_day(bookings, field).items())
    methods = sorted(be.payment_method_ranking(spark, root).collect(), key=lambda r: r.rank_no)
    assert [(-r.booking_count, r.stat_date, r.payment_method) for r in methods] == order("payment_method")
    countries = be.top_countries(spark, root).collect()
    assert [(r.rank_no, -r.booking_count, r.stat_date, r.country) for r in countries] == [(i, *key) for i, key in enumerate(order("country_of_user")[:10], 1)]


def test_breaks_in_the_offsets(spark, root, messages):
    offsets, want = defaultdict(list), Counter()
    for m, _, _ in messages:
        offsets[m["partition_id"]].append(m["msg_offset"])
    for partition, found in offsets.items():
        found.sort()
        want.update((partition, b, a) for a, b in zip(found, found[1:], strict=False) if b != a + 1)
    assert Counter(map(tuple, be.offset_sequence_check(spark, root).collect())) == want


def test_empty_texts(spark, root, bookings):
    assert {r.booking_id for r in be.empty_hotel_names(spark, root).collect()} == {i for i, e in bookings.items() if not e["hotel_name"].strip(" ")}
    rows = be.blank_strings_to_null(spark, root).collect()
    fields = [f for f in model.FIELDS if f not in ("timestamp", "total_price_usd")]
    assert Counter(tuple(r[f] for f in fields) for r in rows) == Counter(tuple(e[f] or None for f in fields) for e in bookings.values())


def test_batch_and_stream_together(spark, root, bookings):
    batch = AdTables(spark, root).bookings.collect()
    price = lambda p: None if p is None else float(p)
    rows = be.booking_union(spark, root).collect()
    want = Counter(("stg_bookings", r.booking_id, r.hotel_name, price(r.total_price_usd)) for r in batch)
    want.update(("warehouse_bookings", i, e["hotel_name"], model.price_of(e["total_price_usd"])) for i, e in bookings.items())
    assert Counter((r.source_relation, r.booking_id, r.hotel_name, r.total_price_usd) for r in rows) == want

    sums = defaultdict(lambda: [None, None])
    for r in batch:
        both = sums[r.event_timestamp and r.event_timestamp.date(), r.hotel_name]
        if r.total_price_usd is not None:
            both[0] = (both[0] or 0) + float(r.total_price_usd)
    for key, prices in by_day(bookings, "hotel_name").items():
        sums[key][1] = sum(prices)
    got = {(r.stat_date, r.hotel_name): r for r in be.revenue_reconciliation(spark, root).collect()}
    assert got.keys() == sums.keys()
    for key, (stored, streamed) in sums.items():
        r = got[key]
        assert (r.batch_revenue, r.stream_revenue) == pytest.approx((stored, streamed))
        assert (r.combined_revenue, r.revenue_gap) == pytest.approx(((stored or 0) + (streamed or 0), (stored or 0) - (streamed or 0)), abs=1e-6)


def test_messages_that_cannot_be_scored(spark, root, messages):
    want = {}
    for m, errors, event in messages:
        if errors:
            want[m["partition_id"], m["msg_offset"]] = errors[0] if errors == ["malformed JSON"] else f"schema validation failed: {errors}"
        elif model.event_time(event["timestamp"]) is None:
            want[m["partition_id"], m["msg_offset"]] = be.UNPARSEABLE_TIME
    assert {(r.partition_id, r.msg_offset): r.error for r in be.fraud_dead_letters(spark, root).collect()} == want


def test_lateness(spark, root, messages):
    late = defaultdict(list)
    for m, errors, event in messages:
        if not errors and (time := model.event_time(event["timestamp"])):
            late[event["booking_id"]].append(m["received_at"].astimezone(dt.timezone.utc).replace(tzinfo=None) - time)
    copies = [x for found in late.values() for x in found]
    rows = marketing.event_lateness_report(spark, root).collect()
    assert [r.allowed_minutes for r in rows] == list(marketing.LATENESS_MINUTES)
    for r in rows:
        limit = dt.timedelta(minutes=r.allowed_minutes)
        n = sum(x > limit for x in copies)
        assert (r.messages, r.late_messages, r.lost_bookings) == (len(copies), n, sum(min(found) > limit for found in late.values()))
        assert float(r.late_share) == pytest.approx(n / len(copies), abs=1e-6)
