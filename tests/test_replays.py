"""Replays, ledgers, late messages, releases and statements, against plain Python and SQL over the given tables."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lodgeflow.operators import reshape, validation
from lodgeflow.plans import booking_events, builds, marketing, replays
from lodgeflow.sources import offsets, releases, score_store
from lodgeflow.streaming import consumers, running_warehouse
from tests import event_model as model
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def messages(sf001):
    """All messages in order of arrival, with the outcome of validation and the event time."""
    rows = pq.read_table(os.path.join(sf001, "booking_events.parquet")).to_pylist()
    for m in rows:
        m["received_at"] = m["received_at"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        errors, event = model.validate(m["value"])
        m["valid"], m["event"] = not errors, event
        m["event_time"] = model.event_time(event["timestamp"]) if event else None
    return sorted(rows, key=lambda m: (m["received_at"], m["partition_id"], m["msg_offset"]))


@pytest.fixture(scope="module")
def summary_groups(messages):
    """(price, day of arrival) of the bookings behind each row of the daily summaries."""
    stored = {}
    for m in messages:
        if m["valid"]:
            stored.setdefault(m["event"]["booking_id"], m)
    groups = defaultdict(list)
    for m in stored.values():
        if m["event_time"]:
            for name, field in (("daily_hotel_stats", "hotel_name"), ("payment_method_stats", "payment_method"), ("country_stats", "country_of_user")):
                groups[name, m["event_time"].date(), m["event"][field]].append((model.price_of(m["event"]["total_price_usd"]), m["received_at"].date()))
    return groups


def test_warehouse_replay(spark, sf001, messages, summary_groups):
    groups, received = summary_groups, {m["received_at"].date() for m in messages}
    got = {(r.summary, r.stat_date, r.group_value): tuple(r)[3:] for r in replays.warehouse_touched_refresh(spark, sf001).collect()}
    assert got.keys() == groups.keys()
    for key, rows in groups.items():
        prices, hotel = [p for p, _ in rows], key[0] == "daily_hotel_stats"
        today = sum(day <= key[1] for _, day in rows) if key[1] in received else 0
        want = (len(rows), sum(prices), sum(prices) / len(rows) if hotel else None, max(prices) if hotel else None, today)
        assert got[key] == pytest.approx(want)
    assert any(r[0] != r[-1] for r in got.values())


def test_running_summaries(spark, sf001, summary_groups):
    got = {(r.summary, r.stat_date, r.group_value): tuple(r)[3:] for r in replays.warehouse_running_summaries(spark, sf001).collect()}
    assert got.keys() == summary_groups.keys()
    for key, rows in summary_groups.items():
        prices, hotel = [p for p, _ in rows], key[0] == "daily_hotel_stats"
        months = {(day.year, day.month) for _, day in rows}
        assert got[key] == pytest.approx((len(rows), sum(prices), sum(prices) / len(rows) if hotel else None, max(prices) if hotel else None, len(months)))
    assert any(r[-1] > 1 for r in got.values())


def test_repeating_a_load_changes_nothing(spark, sf001, tmp_path):
    out = str(tmp_path)
    decoded = validation.decode_events(booking_events.messages(spark, sf001)).where("received_at < '2025-09-08'").cache()
    loads = [decoded.where("received_at < '2025-09-04'"), decoded.where("received_at >= '2025-09-03'"), decoded.limit(0)]
    for i, load in enumerate(loads):
        running_warehouse.add_load(load, i, out)
    tables = lambda: [sorted(map(str, spark.read.parquet(os.path.join(out, t)).drop("ingested_at").collect())) for t in ("bookings", "partial_summaries")]
    first = tables()
    assert len(first[0]) == decoded.where("is_valid").select("booking_id").distinct().count()
    for i in (0, 2, 1):  # also out of order, as after a failure
        running_warehouse.add_load(loads[i], i, out)
        assert tables() == first
    running_warehouse.add_load(decoded.limit(0), 0, str(tmp_path / "nothing"))


def test_scores_are_looked_up_from_the_store(spark, sf001, tmp_path):
    path = str(tmp_path / "scores")
    scores = booking_events.fraud_risk_scoring(spark, sf001)
    score_store.store(scores, path)
    live = score_store.live_scores(spark, path, booking_events.LOOKUP_AS_OF)
    want = booking_events.live_risk_lookup(spark, sf001)
    assert sorted(map(str, live.withColumnRenamed("event_time", "scored_at").select(want.columns).collect())) == sorted(map(str, want.collect()))
    filters = re.search(r"PartitionFilters: \[(.*)", live._jdf.queryExecution().toString()).group(1)
    assert "2025-10-14" in filters and "2025-10-15" in filters  # other days are not opened


def test_risk_at_redelivery(spark, sf001, messages):
    scores = defaultdict(list)
    for r in booking_events.fraud_risk_scoring(spark, sf001).collect():
        scores[r.booking_id].append((r.event_time, r.risk, r.reasons))
    want = {}
    for m in messages:
        if m["valid"]:
            live = [s for s in scores[m["event"]["booking_id"]] if dt.timedelta(0) <= m["received_at"] - s[0] < dt.timedelta(hours=24)]
            want[m["partition_id"], m["msg_offset"]] = max(live, default=(None, None, None))
    got = {(r.partition_id, r.msg_offset): (r.scored_at, r.risk, r.reasons) for r in booking_events.risk_at_redelivery(spark, sf001).collect()}
    assert got == want and any(v[0] for v in want.values())


def test_loading_arrivals_twice_changes_nothing(spark, sf001, tmp_path):
    out = str(tmp_path)
    decoded = validation.decode_events(booking_events.messages(spark, sf001)).withColumn("arrival_day", F.to_date("received_at")).where("arrival_day < '2025-09-08'").cache()
    replays.load_arrivals(decoded.where("arrival_day < '2025-09-05'"), out)
    tables = lambda: [sorted(map(str, spark.read.parquet(os.path.join(out, t)).collect())) for t in ("bookings", "summaries", "loaded_days")]
    first = tables()
    replays.load_arrivals(decoded.where("arrival_day < '2025-09-05'"), out)
    assert tables() == first
    # as if the load had failed before it listed its days: they are loaded again without new bookings
    again = str(tmp_path / "again")
    for name in ("bookings", "summaries"):
        spark.read.parquet(os.path.join(out, name)).write.partitionBy("stat_date").parquet(os.path.join(again, name))
    replays.load_arrivals(decoded, again)
    replays.load_arrivals(decoded, out)
    count = lambda root: spark.read.parquet(os.path.join(root, "bookings")).groupBy("booking_id").count().agg(F.count("*"), F.max("count")).first()
    assert count(again) == count(out) and count(out)[1] == 1


def test_offset_ledger(spark, sf001, messages):
    days, position, want = defaultdict(list), {}, []
    for m in messages:
        days[m["received_at"].date(), m["partition_id"]].append(m["msg_offset"])
    for (day, part), found in sorted(days.items()):
        at = position.get(part)
        new = [o for o in found if at is None or o > at]
        start, end = (min(found), max(found)) if at is None else (at + 1, max(at, *found))
        want.append((day, part, start, end, len(new), end - start + 1 - len(new), len(found) - len(new)))
        position[part] = end
    assert sorted(map(tuple, replays.stream_offset_ledger(spark, sf001).collect())) == want


def test_a_run_reads_only_new_messages(spark, tmp_path):
    ledger, seen = str(tmp_path / "ledger"), []
    run = lambda rows: offsets.read_new_messages(spark.createDataFrame([(dt.date(2025, 9, d), p, o) for d, p, o in rows], "run_date date, partition_id int, msg_offset long"), ledger, lambda df: seen.append(sorted(r.msg_offset for r in df.collect())))
    first = [(1, 0, 5), (1, 0, 6), (1, 0, 9)]
    run(first)
    run(first)
    run([(2, 0, 7), (2, 0, 10), (2, 1, 0)])
    run([(3, 0, 8)])
    assert seen == [[5, 6, 9], [], [0, 10], []]
    rows = sorted(tuple(r) for r in spark.read.schema(offsets.LEDGER).parquet(ledger).collect())
    assert [r[1:] for r in rows] == [(0, 5, 9, 3, 2, 0), (0, 10, 10, 1, 0, 1), (1, 0, 0, 1, 0, 0), (0, 11, 10, 0, 0, 1)]


def outcomes(messages, lateness):
    late = lambda m: m["received_at"] - m["event_time"] > lateness
    punctual = [m | {"booking_id": m["event"]["booking_id"]} for m in messages if m["event_time"] and not late(m)]
    kept = {(m["partition_id"], m["msg_offset"]) for m in model.ttl_dedup(punctual, dt.timedelta(hours=24))}
    name = lambda m: "dead_letter" if not m["event_time"] else "late" if late(m) else "scored" if (m["partition_id"], m["msg_offset"]) in kept else "repeated"
    return {(m["partition_id"], m["msg_offset"]): name(m) for m in messages}


def test_every_message_has_an_outcome(spark, sf001, messages):
    rows = booking_events.fraud_message_outcomes(spark, sf001).collect()
    want = outcomes(messages, dt.timedelta(hours=1))
    assert len(rows) == len(want) and {(r.partition_id, r.msg_offset): r.outcome for r in rows} == want
    assert len(Counter(want.values())) == 4
    assert all((r.booking_id is None) == (r.event_time is None) == (r.outcome == "dead_letter") for r in rows)


def test_the_stream_loses_no_late_message(spark, sf001, messages, tmp_path):
    table = pq.read_table(os.path.join(sf001, "booking_events.parquet"))
    rows = sorted(table.to_pylist(), key=lambda m: (m["received_at"], m["partition_id"], m["msg_offset"]))
    source, out = tmp_path / "in", str(tmp_path / "out")
    source.mkdir()
    for upto in (1, 3):  # a restart in between
        for k in range(upto):
            if not (source / f"{k}.parquet").exists():
                pq.write_table(pa.Table.from_pylist(rows[k * len(rows) // 3: (k + 1) * len(rows) // 3], schema=table.schema), str(source / f"{k}.parquet"))
        stream = consumers.read_booking_stream(spark, str(source), options={"maxFilesPerTrigger": "1"})
        for q in consumers.fraud_consumer(spark, stream, out, str(tmp_path / "ck"), watermark="2 hours", lateness=dt.timedelta(hours=1)):
            q.awaitTermination()
    want = outcomes(messages, dt.timedelta(hours=1))
    at = lambda name: sorted((r.partition_id, r.msg_offset) for r in spark.read.parquet(os.path.join(out, name)).collect())
    late = at("late/fraud-detection-service")
    assert late == sorted(k for k, o in want.items() if o == "late")
    assert len(late) > 10 and at("dead_letters/fraud-detection-service") == sorted(k for k, o in want.items() if o == "dead_letter")
    assert {k for k, o in want.items() if o == "scored"} == set(at("kept"))


def test_a_failed_write_leaves_the_last_release(spark, tmp_path):
    path = str(tmp_path / "table")
    with pytest.raises(LookupError):
        releases.read_release(spark, path)
    assert releases.publish(spark.range(3), path) == 1
    broken = spark.range(10).select(F.when(F.col("id") == 9, F.raise_error(F.lit("made to fail"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        releases.publish(broken, path)
    assert releases.read_release(spark, path).count() == 3
    assert releases.publish(spark.range(5), path) == 2
    assert releases.read_release(spark, path).count() == 5 and releases.read_release(spark, path, 1).count() == 3


def test_restatements(spark, sf001):
    rows = builds.ad_report_restatements(spark, sf001).collect()
    assert {r.change for r in rows} == {"added", "changed"}
    for r in rows:
        old, new = ([r[f"{side}_{m}"] for m in builds.RELEASED_MEASURES] for side in ("old", "new"))
        assert old == [None] * 5 if r.change == "added" else old != new and all(a <= b for a, b in zip(old, new, strict=True))
    full = booking_events.AdTables(spark, sf001).fact().where("report_date <= '2025-10-31'")
    total = full.agg(F.sum("revenue")).first()[0]
    known = [df.where(F.coalesce("loaded_at", "event_timestamp") < F.lit(builds.INCREMENTAL_CUTOFF)) for df in (lambda t: (t.impressions, t.clicks, t.bookings))(booking_events.AdTables(spark, sf001))]
    before = builds.marts.fct_ad_performance(*known).agg(F.sum("revenue")).first()[0]
    assert total - before == sum(r.new_revenue - (r.old_revenue or Decimal(0)) for r in rows)


# costs are rounded in whole numbers, as DuckDB divides decimals in floating point
STATEMENT = """
WITH periods AS (SELECT CAST(p AS DATE) AS period_start, CAST(p + INTERVAL 1 MONTH AS DATE) AS period_end FROM generate_series(DATE '2025-08-15', DATE '2025-11-15', INTERVAL 1 MONTH) g(p)),
shown AS (SELECT DISTINCT impression_id, event_timestamp, partner_id, trim(partner_name) AS partner_name, bid_amount_usd FROM ad_impressions WHERE impression_id IS NOT NULL AND bid_amount_usd >= 0),
latest AS (SELECT booking_id, arg_max(total_price_usd, (coalesce(loaded_at, TIMESTAMPTZ '1900-01-01'), coalesce(total_price_usd, -1e6), event_timestamp)) AS price FROM raw_bookings WHERE booking_id IS NOT NULL GROUP BY 1),
rows AS (SELECT period_start, period_end, partner_id FROM periods, (SELECT DISTINCT partner_id FROM shown)),
spent AS (SELECT period_start, partner_id, count(*) AS impressions, sum(bid_amount_usd) AS spend FROM shown JOIN periods ON event_timestamp >= period_start AND event_timestamp < period_end GROUP BY ALL),
led AS (SELECT period_start, partner_id, count(DISTINCT click_id) AS clicks, count(DISTINCT l.booking_id) AS bookings
        FROM shown s JOIN periods ON s.event_timestamp >= period_start AND s.event_timestamp < period_end JOIN ad_clicks c USING (impression_id) LEFT JOIN latest l ON c.booking_id = l.booking_id AND l.price >= 0
        WHERE click_id IS NOT NULL GROUP BY ALL)
SELECT period_start, period_end, partner_id,
       (SELECT arg_max(partner_name, (event_timestamp, partner_name)) FROM shown s WHERE s.partner_id = r.partner_id AND event_timestamp < r.period_end) AS partner_name,
       coalesce(impressions, 0) AS impressions, coalesce(clicks, 0) AS clicks, coalesce(bookings, 0) AS bookings, CAST(coalesce(spend, 0) AS DECIMAL(20,4)) AS spend,
       CAST((2 * CAST(spend * 10000 AS BIGINT) + clicks) // nullif(2 * clicks, 0) AS DECIMAL(20,0)) * 0.0001::DECIMAL(5,4) AS cost_per_click, CAST((2 * CAST(spend * 10000 AS BIGINT) + bookings) // nullif(2 * bookings, 0) AS DECIMAL(20,0)) * 0.0001::DECIMAL(5,4) AS cost_per_booking
FROM rows r LEFT JOIN spent USING (period_start, partner_id) LEFT JOIN led USING (period_start, partner_id)
"""


def test_partner_monthly_statement(spark, sf001):
    assert_same_rows(marketing.partner_monthly_statement(spark, sf001), sf001, STATEMENT)


def test_spines_begin_where_they_are_told(spark):
    months = reshape.date_spine(spark, "month", dt.date(2025, 1, 15), dt.date(2025, 4, 1)).collect()
    assert [r.date_month for r in months] == [dt.date(2025, 1, 15), dt.date(2025, 2, 15), dt.date(2025, 3, 15)]
