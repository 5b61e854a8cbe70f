"""Small hand-worked cases of the marketing reports, the event decoder and the table writers. All rows are made up for the tests."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from lodgeflow.operators import attribution, fraud, validation
from lodgeflow.operators.sketches import approx_distinct
from lodgeflow.plans import ads, builds, marketing, reports
from lodgeflow.schemas import RAW_TABLES
from lodgeflow.sources import sinks
from lodgeflow.sources.tables import read_raw

UTC = dt.timezone.utc


def at(day, hour=0, minute=0):
    return dt.datetime(2025, 9, day, hour, minute, tzinfo=UTC)


def save(spark, root, name, rows):
    """Write rows (dicts) as a raw table; columns that are left out are NULL."""
    schema = RAW_TABLES[name]
    spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema).write.parquet(os.path.join(root, f"{name}.parquet"))


def booking(i, price, when, loaded=1, **more):
    from decimal import Decimal
    return {"booking_id": i, "event_timestamp": when, "user_id": "u1", "hotel_name": "Inn", "room_type": "Suite", "check_in_date": dt.date(2025, 9, 20), "check_out_date": dt.date(2025, 9, 22),
            "total_price_usd": Decimal(price), "payment_method": "paypal", "country": "FR", "loaded_at": at(loaded)} | more


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    from decimal import Decimal
    root = str(tmp_path_factory.mktemp("tables"))
    shown = lambda i, when: {"impression_id": i, "event_timestamp": when, "partner_id": "P1", "partner_name": "One", "placement": "checkout", "hotel_name": "Inn", "country": "FR", "bid_amount_usd": Decimal("2.0000"), "loaded_at": at(1)}
    save(spark, root, "ad_impressions", [shown("i1", at(1)), shown("i2", at(1, 3)), shown("i2", at(1, 3))])
    click = lambda c, i, when, b=None: {"click_id": c, "impression_id": i, "event_timestamp": when, "user_id": "u1", "booking_id": b, "loaded_at": at(1)}
    save(spark, root, "ad_clicks", [click("c1", "i1", at(1, 0, 5), "b1"), click("c2", "i2", at(1, 3, 5), "b1"), click("c3", "lost", at(9))])
    save(spark, root, "raw_bookings", [booking("b1", "90.00", at(2)), booking("b1", "100.00", at(2), 3), booking("b1", "100.00", at(2), 4), booking("b1", "90.00", at(2), 5), booking("b2", "10.00", at(1)), booking(None, "5.00", at(2))])
    hit = lambda i, c, url: {"hit_id": i, "click_id": c, "hit_at": at(1), "url": url}
    save(spark, root, "landing_hits", [hit(1, "c1", "x?utm_source=a&utm_campaign=z"), hit(2, "c1", "x?utm_source=a&utm_campaign=z"), hit(3, "c2", "x?utm_source=a&utm_campaign=z"), hit(4, None, "x")])
    return root


def test_campaigns_count_money_once(spark, root):
    got = {r.utm_source: tuple(r)[2:] for r in marketing.campaign_performance(spark, root).collect()}
    assert [float(x) for x in got["a"]] == [3, 2, 4, 1, 90, 22.5] and [float(x) for x in got[None]] == [1, 0, 0, 0, 0, 0]


def test_last_click(spark, root):
    got = {r.booking_id: r for r in marketing.last_click_attribution(spark, root).collect()}
    assert set(got) == {"b1", "b2"}
    assert (got["b1"].click_id, got["b1"].partner_id, float(got["b1"].revenue)) == ("c2", "P1", 90.0)
    assert got["b2"].click_id is None and got["b2"].click_timestamp is None


def test_outages(spark, root):
    got = [(r.outage_start, r.silent_hours) for r in marketing.partner_feed_outages(spark, root, (at(1), at(2))).orderBy("outage_start").select(F.hour("outage_start").alias("outage_start"), "silent_hours").collect()]
    assert got == [(1, 2), (4, 20)]


def test_history_keeps_changes_only(spark, root):
    raw = read_raw(spark, "raw_bookings", root)
    got = marketing.change_history(raw).where("booking_id = 'b1'").orderBy("version_no").collect()
    assert [(r.version_no, float(r.total_price_usd), r.is_current) for r in got] == [(1, 90, False), (2, 100, False), (3, 90, True)]
    assert got[0].valid_to == got[1].valid_from and got[2].valid_to is None
    assert marketing.change_history(raw.union(raw)).count() == marketing.change_history(raw).count()


def test_pickup(spark, root):
    got = {r.days_before: r for r in marketing.booking_pickup_curve(spark, root).collect()}
    assert len(got) == 120
    staged = ads.AdTables(spark, root).bookings.count()
    assert got[18].bookings == staged and got[19].bookings == 1 and got[20].bookings == 0 and float(got[1].booked_share) == 1


def event(**more):
    return {"booking_id": "b", "timestamp": "2025-10-01T10:00:00+00:00", "user_id": "u", "hotel_name": "Inn", "room_type": "Suite", "check_in_date": "2025-10-02", "check_out_date": "2025-10-03",
            "total_price_usd": 10, "payment_method": "paypal", "country_of_user": "FR"} | more


def decode(spark, *texts):
    frame = spark.createDataFrame(list(enumerate(texts)), "n int, value string")
    return [r for r in validation.decode_events(frame).orderBy("n").withColumn("micros", F.unix_micros("event_time")).collect()]


def test_text_behind_the_object_is_malformed(spark):
    good = json.dumps(event())
    bad = [good + x for x in (" xyz", '{"a":1}', ", {}", "}", "]", ', "a": 1', " 1")] + ["", "[]", "1", None]
    rows = decode(spark, good, f" \n{good}\n ", *bad)
    assert [r.is_valid for r in rows] == [True, True] + [False] * len(bad)
    assert all(r.errors == [validation.MALFORMED] for r in rows[2:])


def test_prices_as_text(spark):
    texts = {"12.5": 12.5, " 7 ": 7.0, "1e2": 100.0, "12.5d": None, "12f": None, "0x10": None, "": None}
    rows = decode(spark, *(json.dumps(event(total_price_usd=t)) for t in texts))
    assert [r.total_price_usd for r in rows] == list(texts.values())


def test_iso_times(spark):
    ten = int(dt.datetime(2025, 10, 1, 10, tzinfo=UTC).timestamp() * 1e6)
    texts = {"2025-10-01T10:00Z": 0, "2025-10-01T10:00:00": 0, "2025-10-01 15:00:00+05": 0, "2025-10-01T15:00+0500": 0, "2025-10-01T15:30:00.250000+05:30": 250_000, "2025-10-01": -36_000_000_000, "01.10.2025": None, "2025-13-01T10:00": None}
    rows = decode(spark, *(json.dumps(event(timestamp=t)) for t in texts))
    assert [None if r.micros is None else r.micros - ten for r in rows] == list(texts.values())


def test_expiry_runs_from_the_last_kept_event(spark):
    minutes = [0, 5, 9, 10, 19, 20, 50, 50, 61] + [100 + i for i in range(3000)]
    rows = [("k", at(1) + dt.timedelta(minutes=m), 0, i) for i, m in enumerate(minutes)]
    frame = spark.createDataFrame(rows, "booking_id string, event_time timestamp, partition_id int, msg_offset long").repartition(5)
    kept = sorted(r.msg_offset for r in fraud.ttl_dedup(frame, ttl=dt.timedelta(minutes=10)).collect())
    want, last = [], None
    for i, m in enumerate(minutes):
        if last is None or m >= last + 10:
            want.append(i)
            last = m
    assert kept == want


def test_missing_keys_are_spread_and_match_nothing(spark):
    left = spark.createDataFrame([(i, None if i % 10 else str(i)) for i in range(1000)], "n int, k string")
    right = spark.createDataFrame([("10", 1), ("10", 2), (None, 3)], "k string, v int")
    out = attribution.left_join_spread(left, right, "k", ["v"])
    assert out.count() == 1001 and {(r.k, r.v) for r in out.where("v is not null").collect()} == {("10", 1), ("10", 2)}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sizes = [r["count"] for r in attribution.left_join_spread(left, right, "k", ["v"]).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sum(sizes) == 1001


def test_distinct_sketch_is_exact_for_small_groups(spark):
    rows = spark.range(108).select(F.when(F.col("id") < 8, "a").otherwise("b").alias("g"), F.when(F.col("id") != 8, F.when(F.col("id") != 9, F.col("id").cast("string")).otherwise("")).alias("u"))
    assert {r.g: r.n for r in approx_distinct(rows, ["g"], "u", "n").collect()} == {"a": 8, "b": 99}


def test_only_a_missing_table_counts_as_missing(spark, tmp_path):
    assert not sinks.table_exists(spark, str(tmp_path / "none"))
    broken = tmp_path / "broken"
    broken.mkdir()
    (broken / "part-0.parquet").write_bytes(b"not a parquet file")
    with pytest.raises(Exception):
        sinks.table_exists(spark, str(broken))
    with pytest.raises(Exception):
        sinks.upsert_partitioned(spark, str(broken), spark.range(1).withColumn("d", F.lit(1)), "id", "d")
    assert (broken / "part-0.parquet").read_bytes() == b"not a parquet file"


def test_a_missing_column_is_an_error(spark, root, tmp_path):
    path = str(tmp_path / "raw_bookings.parquet")
    read_raw(spark, "raw_bookings", root).drop("booking_id").write.parquet(path)
    with pytest.raises(ValueError, match="booking_id"):
        read_raw(spark, "raw_bookings", str(tmp_path))


def test_union_finds_tables_in_the_folder_only(spark, root):
    spark.range(5).createOrReplaceTempView("ad_visitors")
    spark.range(2).withColumnRenamed("id", "banner").write.mode("overwrite").parquet(os.path.join(root, "ad_banners.parquet"))
    out = reports.ad_tables_union(spark, root)
    assert {r.source_relation: r["count"] for r in out.groupBy("source_relation").count().collect()} == {"ad_banners": 2, "ad_clicks": 3, "ad_impressions": 3}


def test_loads_and_merges_can_run_again(spark, root, tmp_path):
    raw = read_raw(spark, "raw_bookings", root)
    once = builds.append_bookings(spark, raw, str(tmp_path / "t")).collect()
    again = builds.append_bookings(spark, raw, str(tmp_path / "t"))
    assert sorted(map(str, again.collect())) == sorted(map(str, once)) and len(once) == 2
    merged = builds.merge_corrections(again, raw, str(tmp_path / "m"))
    assert {r.booking_id: r.loaded_at.day for r in merged.collect()}["b1"] == 5
    assert sorted(map(str, builds.merge_corrections(merged, raw, str(tmp_path / "m2")).collect())) == sorted(map(str, merged.collect()))
