"""Report jobs against their plain SQL definitions, approximate counts against exact ones, and operator cases."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from lodgeflow.functions import keys, numeric, web
from lodgeflow.operators import reshape
from lodgeflow.plans import reference_sql, reports
from tests.compare import assert_same_rows, duckdb_rows

CASES = [
    ("room_type_values", reports.room_type_values, reference_sql.ROOM_TYPE_VALUES),
    ("report_filter_values", reports.report_filter_values, reference_sql.REPORT_FILTER_VALUES),
    ("room_type_pivot", reports.room_type_pivot, reference_sql.ROOM_TYPE_PIVOT),
    ("ad_tables_union", reports.ad_tables_union, reference_sql.AD_TABLES_UNION),
    ("fact_metrics_unpivot", reports.fact_metrics_unpivot, reference_sql.FACT_METRICS_UNPIVOT),
    ("nightly_occupancy", reports.nightly_occupancy, reference_sql.NIGHTLY_OCCUPANCY),
    ("hotel_daily_revenue_filled", reports.hotel_daily_revenue_filled, reference_sql.HOTEL_DAILY_REVENUE_FILLED),
    ("booking_surrogate_keys", reports.booking_surrogate_keys, reference_sql.BOOKING_SURROGATE_KEYS),
    ("booking_price_histogram", reports.booking_price_histogram, reference_sql.BOOKING_PRICE_HISTOGRAM),
    ("nearby_hotel_pairs", reports.nearby_hotel_pairs, reference_sql.NEARBY_HOTEL_PAIRS),
    ("landing_traffic_by_host", reports.landing_traffic_by_host, reference_sql.LANDING_TRAFFIC_BY_HOST),
    ("landing_traffic_by_path", reports.landing_traffic_by_path, reference_sql.LANDING_TRAFFIC_BY_PATH),
    ("clicks_by_utm_source", reports.clicks_by_utm_source, reference_sql.CLICKS_BY_UTM_SOURCE),
    ("bookings_select_star", reports.bookings_select_star, reference_sql.BOOKINGS_SELECT_STAR),
    ("hotel_geo_bookings", reports.hotel_geo_bookings, reference_sql.HOTEL_GEO_BOOKINGS),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, sf001, name, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql_on_odd_rows(spark, data_dir, name, job, sql):
    odd = os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    assert_same_rows(job(spark, odd), odd, sql)


def test_approximate_guests_within_bounds(spark, sf001):
    exact_sql = reference_sql.STAGING + """
    SELECT hotel_name, CAST(date_trunc('month', timezone('UTC', event_timestamp)) AS DATE) AS month,
           count(DISTINCT user_id) AS n FROM stg_bookings GROUP BY 1, 2"""
    _, rows = duckdb_rows(sf001, exact_sql)
    exact = {(h, m): n for h, m, n in rows}
    got = {(r.hotel_name, r.month): r.approx_guests for r in reports.approx_unique_guests_by_hotel(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.08 * exact[k] for k in exact)


def test_approximate_reach_within_bounds(spark, sf001):
    exact_sql = reference_sql.STAGING + """
    SELECT partner_id, CAST(timezone('UTC', click_timestamp) AS DATE) AS d, count(DISTINCT user_id) FROM clicks_enriched GROUP BY 1, 2"""
    _, rows = duckdb_rows(sf001, exact_sql)
    exact = {(p, d): n for p, d, n in rows}
    got = {(r.partner_id, r.click_date): r.approx_users for r in reports.approx_partner_daily_reach(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.08 * exact[k] for k in exact)


def test_column_functions(spark):
    df = spark.createDataFrame([("a", "b", "c"), (None, None, None)], "c1 string, c2 string, c3 string")
    got = [r.k for r in df.select(keys.surrogate_key(["c1", "c2", "c3"]).alias("k")).collect()]
    assert got[0] == "7b193b3d33184464106f41ddf733783b"
    lone = spark.createDataFrame([(None,)], "c string").select(keys.surrogate_key(["c"]).alias("k")).first().k
    assert lone == "f14cc5cdce0420f4a5a6b6d9d7b85f39"
    n = spark.createDataFrame([(None, None, 2), (None, None, None)], "a int, b int, c int")
    assert [r.s for r in n.select(numeric.safe_add(["a", "b", "c"]).alias("s")).collect()] == [2, 0]
    assert [r.s for r in n.select(numeric.safe_subtract(["a", "b", "c"]).alias("s")).collect()] == [-2, 0]
    d = spark.createDataFrame([(6, 0), (10, 5)], "n int, d int")
    assert [r.q for r in d.select(numeric.safe_divide("n", "d").alias("q")).collect()] == [None, 2.0]
    w = spark.createDataFrame([(Decimal(190000),), (Decimal(400000),), (Decimal(610000),)], "x decimal(10,0)")
    assert [r.b for r in w.select(numeric.width_bucket("x", 200000, 600000, 4).alias("b")).collect()] == [0, 3, 5]
    g = spark.createDataFrame([(48.864716, 2.349014, 52.379189, 4.899431)], "a double, b double, c double, d double")
    r = g.select(numeric.haversine_distance("a", "b", "c", "d").alias("mi"), numeric.haversine_distance("a", "b", "c", "d", "km").alias("km")).first()
    assert round(r.mi) == 267 and round(r.km) == 430
    u = spark.createDataFrame(
        [("https://Example.com:8080/a/b?x=1&utm_source=ads",), ("android-app://app.x/p",), ("example.com?q",), ("example.com",)],
        "url string",
    )
    rows = u.select(web.url_host("url").alias("h"), web.url_path("url").alias("p"), web.url_parameter("url", "utm_source").alias("s")).collect()
    assert [(r.h, r.p, r.s) for r in rows] == [
        ("Example.com:8080", "a/b", "ads"),
        ("app.x", "/app.x/p", None),
        ("example.com", "", None),
        ("example.com", "example.com", None),
    ]


def test_reshaping_operators(spark):
    df = spark.createDataFrame([("S", "red"), ("M", "blue's"), ("S", "red")], "size string, color string")
    p = reshape.pivot(df, ["size"], "color", ["red", "blue's"]).orderBy("size").collect()
    assert p[0].asDict() == {"size": "M", "red": 0, "blues": 1} and p[1].asDict() == {"size": "S", "red": 2, "blues": 0}
    a = spark.createDataFrame([(1, "x", "7")], "id int, name string, favorite_number string")
    b = spark.createDataFrame([(2, "green", 9)], "id int, favorite_color string, favorite_number int")
    u = reshape.union_relations([("a", a), ("b", b)])
    assert u.columns == ["_dbt_source_relation", "id", "name", "favorite_number", "favorite_color"]
    assert dict(u.dtypes)["favorite_number"] == "string" and u.count() == 2
    with pytest.raises(ValueError):
        reshape.union_relations([("a", a)], include=["id"], exclude=["name"])
    up = spark.createDataFrame([(1, dt.date(2024, 1, 1), "open", None, True)], "id int, created date, status string, seg string, upd boolean")
    rows = reshape.unpivot(up, exclude=["id"], remove=["created"]).collect()
    assert [(r.field_name, r.value) for r in rows] == [("status", "open"), ("seg", None), ("upd", "true")]
    assert [r.generated_number for r in reshape.generate_series(spark, 10).collect()] == list(range(1, 11))
    days = reshape.date_spine(spark, "day", dt.date(2018, 1, 1), dt.date(2018, 1, 10)).collect()
    assert len(days) == 9 and days[0].date_day == dt.date(2018, 1, 1)
    s = spark.createDataFrame([(1, 2, 3)], "field_1 int, field_2 int, field_3 int")
    assert reshape.select_star(s, except_=["FIELD_3"], prefix="p_", suffix="_s").columns == ["p_field_1_s", "p_field_2_s"]
    blank = spark.createDataFrame([("", " ", None)], "a string, b string, c string")
    assert tuple(reshape.blank_to_null(blank).first()) == (None, " ", None)
    vals = spark.createDataFrame([(v,) for v in "abcdefgggggg"], "field string")
    cv = reshape.column_values(vals, "field").collect()
    assert cv[0].value == "g" and cv[0].n_records == 6 and len(cv) == 7
    assert [r.value for r in reshape.column_values(vals, "field", "min(field) desc", max_records=2).orderBy("rank_no").collect()] == ["g", "f"]
    assert [r.value for r in reshape.column_values(vals.limit(0), "field", default=["y", "x"]).collect()] == ["y", "x"]
    assert [(r.value, r.n_records) for r in reshape.column_values(None, "field", default=["y"]).collect()] == [("y", None)]
    dd = spark.createDataFrame([(1, "a", 1), (1, "b", 2), (2, "c", 1)], "user_id int, event string, version int")
    got = sorted((r.user_id, r.event) for r in reshape.deduplicate(dd, "user_id", [("version", "desc")]).collect())
    assert got == [(1, "b"), (2, "c")]


def test_union_by_pattern(spark):
    # Made-up daily event tables.
    for day in (1, 2, 3):
        spark.createDataFrame([(day, "click"), (day + 10, "view")], "user_id int, event string").createOrReplaceTempView(
            f"events_day_{day}"
        )
    u = reshape.union_by_pattern(spark, "EVENTS_DAY_%")
    assert u.count() == 6 and u.columns[0] == "_dbt_source_relation"
