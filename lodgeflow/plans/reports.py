"""Hotel, booking and landing-page reports built from the general table operators."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.functions.keys import surrogate_key
from lodgeflow.functions.numeric import KM_PER_MILE, EARTH_RADIUS_MI, haversine_distance, width_bucket
from lodgeflow.functions.web import url_host, url_parameter, url_path
from lodgeflow.operators import attribution, reshape
from lodgeflow.operators.sketches import approx_distinct
from lodgeflow.plans.ads import AdTables
from lodgeflow.schemas import RAW_TABLES, ROOM_TYPES
from lodgeflow.session import join_path
from lodgeflow.sources.tables import list_tables, read_raw


def room_type_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct staged room types, NULL included, most frequent first."""
    return reshape.column_values(AdTables(spark, root).bookings, "room_type")


FILTER_SINCE = dt.datetime(2025, 11, 1, tzinfo=dt.timezone.utc)
DEFAULT_CHANNELS = ["paid", "organic"]


def report_filter_values(spark: SparkSession, root: str, since: dt.datetime = FILTER_SINCE) -> DataFrame:
    """The values that the ad reports can be filtered by, each list in its own order.

    Countries come by booking revenue, placements by ad spend, partners with
    impressions from ``since`` on by name, and channels by frequency. A list
    without a table or values has its defaults.
    """
    tables, t = list_tables(spark, root), AdTables(spark, root)
    bookings = t.bookings if "raw_bookings" in tables else None
    impressions = t.impressions if "ad_impressions" in tables else None
    channels = spark.read.parquet(join_path(root, "partner_channels.parquet")) if "partner_channels" in tables else None
    lists = {
        "country": reshape.column_values(bookings, "country", "sum(total_price_usd) desc"),
        "placement": reshape.column_values(impressions, "placement", "sum(bid_amount_usd) desc"),
        "partner": reshape.column_values(impressions, "partner_name", "min(partner_name)", where=F.col("event_timestamp") >= F.lit(since)),
        "channel": reshape.column_values(channels, "channel", default=DEFAULT_CHANNELS),
    }
    parts = [v.select(F.lit(k).alias("filter_name"), "rank_no", "value", F.col("n_records").isNull().alias("is_default")) for k, v in lists.items()]
    return reduce(DataFrame.unionByName, parts)


def room_type_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Bookings per hotel with one count column per accepted room type (0 when absent)."""
    return reshape.pivot(AdTables(spark, root).bookings, ["hotel_name"], "room_type", ROOM_TYPES)


def ad_tables_union(spark: SparkSession, root: str, pattern: str = "ad_%") -> DataFrame:
    """Every ad table whose name matches ``pattern`` in one wide table tagged with its source."""
    names = [n for n in list_tables(spark, root) if reshape.matches_like(n, pattern)]
    if not names:
        raise ValueError(f"no table under {root} matches {pattern!r}")
    tables = [(n, read_raw(spark, n, root) if n in RAW_TABLES else spark.read.parquet(join_path(root, f"{n}.parquet"))) for n in names]
    return reshape.union_relations(tables, source_column_name="source_relation")


def fact_metrics_unpivot(spark: SparkSession, root: str) -> DataFrame:
    """The daily fact's measures as rows of metric name and text value."""
    fct = AdTables(spark, root).fact()
    return reshape.unpivot(
        fct,
        "string",
        exclude=["performance_key", "report_date"],
        remove=["partner_id", "partner_name", "hotel_name", "country", "placement"],
    )


def nightly_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """Booked rooms and nightly revenue per hotel and night stayed.

    Each booking expands to its nights and is summed map-side, so only one
    row per hotel and night leaves each task.
    """
    b = AdTables(spark, root).bookings.where(F.col("nights") >= 1)
    nights = b.select(
        "hotel_name",
        F.explode(F.sequence(F.col("check_in_date"), F.date_add("check_in_date", F.col("nights") - 1))).alias("stay_date"),
        (F.col("total_price_usd").cast("double") / F.col("nights")).alias("per_night"),
    )
    return nights.groupBy("hotel_name", "stay_date").agg(
        F.count(F.lit(1)).alias("rooms_booked"), F.sum("per_night").alias("revenue_nights")
    )


PERIOD_START = dt.date(2025, 9, 1)
PERIOD_END = dt.date(2025, 12, 1)


def hotel_daily_revenue_filled(
    spark: SparkSession, root: str, start: dt.date = PERIOD_START, end: dt.date = PERIOD_END
) -> DataFrame:
    """Bookings and revenue for every listed hotel and every day in ``[start, end)``, zeros included.

    The day spine is generated per hotel (no join of hotels with days), then
    left-joined to bookings aggregated per hotel and day.
    """
    hotels = read_raw(spark, "hotels", root).select("hotel_name").distinct()
    days = (end - start).days
    spine = hotels.select(
        F.explode(F.sequence(F.lit(start), F.lit(start + dt.timedelta(days=days - 1)))).alias("date_day"), "hotel_name"
    ) if days > 0 else hotels.select(F.lit(None).cast("date").alias("date_day"), "hotel_name").where(F.lit(False))
    daily = (
        AdTables(spark, root)
        .bookings.where((F.col("event_timestamp") >= F.lit(start)) & (F.col("event_timestamp") < F.lit(end)))
        .groupBy(F.to_date("event_timestamp").alias("date_day"), "hotel_name")
        .agg(F.count(F.lit(1)).alias("bookings"), F.sum("total_price_usd").alias("revenue"))
    )
    j = spine.join(daily, ["date_day", "hotel_name"], "left")
    return j.select(
        "date_day",
        "hotel_name",
        F.coalesce("bookings", F.lit(0)).cast("bigint").alias("bookings"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)").alias("revenue"),
    )


def booking_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """A hashed key from booking, user and hotel for every staged booking."""
    b = AdTables(spark, root).bookings
    return b.select("booking_id", "user_id", "hotel_name", surrogate_key(["booking_id", "user_id", "hotel_name"]).alias("booking_key"))


def booking_price_histogram(spark: SparkSession, root: str, low: int = 0, high: int = 1200, buckets: int = 12) -> DataFrame:
    """Staged booking prices in equal-width buckets over ``[low, high)`` with an overflow bucket."""
    b = AdTables(spark, root).bookings
    return (
        b.groupBy(width_bucket("total_price_usd", low, high, buckets).alias("bucket"))
        .agg(F.count(F.lit(1)).alias("n_bookings"), F.sum("total_price_usd").cast("decimal(20,2)").alias("revenue"))
    )


def nearby_pairs(hotels: DataFrame, max_km: float) -> DataFrame:
    """Pairs of hotels (lower id first) within ``max_km`` great-circle kilometres.

    Points are placed on a grid of ``max_km`` cubes in 3-D space. A straight
    chord is never longer than the arc, so hotels within ``max_km`` lie in the
    same or a neighbouring cube: each hotel meets only the hotels of its 27
    neighbouring cubes, and the exact distance filters the candidates.
    """
    radius = EARTH_RADIUS_MI * KM_PER_MILE
    h = hotels.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    lat, lon = F.radians("latitude"), F.radians("longitude")
    xyz = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    cells = h.select(
        "hotel_id", "hotel_name", "latitude", "longitude",
        *[F.floor(c * F.lit(radius / max_km)).alias(f"c{i}") for i, c in enumerate(xyz)],
    )
    offsets = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    probe = cells.select(
        F.col("hotel_id").alias("hotel_id_a"),
        F.col("hotel_name").alias("hotel_name_a"),
        F.col("latitude").alias("lat_a"),
        F.col("longitude").alias("lon_a"),
        "c0",
        "c1",
        "c2",
    )
    for axis in ("c0", "c1", "c2"):
        probe = probe.select("*", F.explode(offsets).alias("__d")).withColumn(axis, F.col(axis) + F.col("__d")).drop("__d")
    build = cells.select(
        F.col("hotel_id").alias("hotel_id_b"),
        F.col("hotel_name").alias("hotel_name_b"),
        F.col("latitude").alias("lat_b"),
        F.col("longitude").alias("lon_b"),
        "c0",
        "c1",
        "c2",
    )
    pairs = probe.join(build, ["c0", "c1", "c2"]).where(F.col("hotel_id_a") < F.col("hotel_id_b"))
    pairs = pairs.withColumn("distance_km", haversine_distance("lat_a", "lon_a", "lat_b", "lon_b", "km"))
    return pairs.where(F.col("distance_km") <= max_km).select(
        "hotel_id_a", "hotel_name_a", "hotel_id_b", "hotel_name_b", "distance_km"
    )


def nearby_hotel_pairs(spark: SparkSession, root: str, max_km: float = 10.0) -> DataFrame:
    """Listed hotels within 10 km of each other, for competitor analysis."""
    return nearby_pairs(read_raw(spark, "hotels", root), max_km)


def landing_traffic_by_host(spark: SparkSession, root: str) -> DataFrame:
    """Landing-page hits and distinct clicks per URL host."""
    hits = read_raw(spark, "landing_hits", root)
    return hits.groupBy(url_host("url").alias("host")).agg(
        F.count(F.lit(1)).alias("hits"), F.countDistinct("click_id").alias("clicks")
    )


def landing_traffic_by_path(spark: SparkSession, root: str) -> DataFrame:
    """Landing-page hits per URL path."""
    hits = read_raw(spark, "landing_hits", root)
    return hits.groupBy(url_path("url").alias("path")).agg(F.count(F.lit(1)).alias("hits"))


def clicks_by_utm_source(spark: SparkSession, root: str) -> DataFrame:
    """Landing-page hits and distinct clicks per ``utm_source`` tag of the URL."""
    hits = read_raw(spark, "landing_hits", root)
    return hits.groupBy(url_parameter("url", "utm_source").alias("utm_source")).agg(
        F.count(F.lit(1)).alias("hits"), F.countDistinct("click_id").alias("clicks")
    )


def bookings_select_star(spark: SparkSession, root: str) -> DataFrame:
    """Staged bookings without the user column, every other column prefixed ``b_``."""
    return reshape.select_star(AdTables(spark, root).bookings, except_=["user_id"], prefix="b_")


def hotel_geo_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Staged bookings with the city and coordinates of their listed hotel (name and country match)."""
    b = AdTables(spark, root).bookings
    h = read_raw(spark, "hotels", root).select("hotel_name", "country", "hotel_id", "city", "latitude", "longitude")
    return b.join(h, ["hotel_name", "country"], "inner").select(
        "booking_id", "hotel_id", "city", "latitude", "longitude", "total_price_usd"
    )


def approx_unique_guests_by_hotel(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct guests per hotel and month (HyperLogLog)."""
    b = AdTables(spark, root).bookings.withColumn("month", F.trunc(F.to_date("event_timestamp"), "month"))
    return approx_distinct(b, ["hotel_name", "month"], "user_id", "approx_guests")


def approx_partner_daily_reach(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct clicking users per partner and click day (HyperLogLog)."""
    t = AdTables(spark, root)
    ce = attribution.clicks_enriched(t.clicks, t.impressions).withColumn("click_date", F.to_date("click_timestamp"))
    return approx_distinct(ce, ["partner_id", "click_date"], "user_id", "approx_users")
