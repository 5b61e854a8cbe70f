"""Marketing and revenue reports: campaigns, attribution, partner outages and statements, booking history and pace."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgeflow.functions.numeric import as_decimal, ratio
from lodgeflow.functions.web import url_parameter
from lodgeflow.operators import attribution
from lodgeflow.operators.reshape import date_spine
from lodgeflow.plans.ads import AdTables
from lodgeflow.plans.booking_events import decoded, timed
from lodgeflow.plans.builds import deduplicate_raw_bookings
from lodgeflow.session import scratch_path, use_utc
from lodgeflow.sources import sinks
from lodgeflow.sources.tables import read_raw

SPAN = (dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc), dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc))
LEAD_DAYS = 120
LATENESS_MINUTES = (10, 60, 360, 1440, 2880)


def _priced_bookings(spark: SparkSession, root: str) -> DataFrame:
    """The latest export of each booking that has an id and a price."""
    return deduplicate_raw_bookings(spark, root).where("booking_id is not null and total_price_usd >= 0")


def campaign_performance(spark: SparkSession, root: str) -> DataFrame:
    """Hits, clicks, ad spend, bookings, revenue and return on ad spend per campaign.

    An impression's bid and a booking's price count once for each campaign,
    however many hits, clicks or repeated rows lead to them.
    """
    t, keys = AdTables(spark, root), ["utm_source", "utm_campaign"]
    tag = lambda name: F.nullif(url_parameter("url", name), F.lit("")).alias(name)
    hits = read_raw(spark, "landing_hits", root).select("click_id", tag("utm_source"), tag("utm_campaign"))
    totals = hits.groupBy(*keys).agg(F.count("*").alias("hits"), F.count_distinct("click_id").alias("clicks"))
    clicks = attribution.clicks_enriched(t.clicks, t.impressions).select("click_id", "impression_id", "booking_id", "bid_amount_usd")
    landed = hits.where("click_id is not null").distinct().join(clicks, "click_id")
    spend = landed.groupBy(*keys, "impression_id").agg(F.max("bid_amount_usd").alias("bid")).groupBy(*keys).agg(F.sum("bid").alias("spend"))
    booked = landed.select(*keys, "booking_id").distinct().join(_priced_bookings(spark, root).select("booking_id", "total_price_usd"), "booking_id")
    booked = booked.groupBy(*keys).agg(F.count("*").alias("bookings"), F.sum("total_price_usd").alias("revenue"))
    # one row for each campaign from every part, added up
    parts = totals.unionByName(spend, allowMissingColumns=True).unionByName(booked, allowMissingColumns=True)
    total = lambda name, kind: F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name)
    out = parts.groupBy(*keys).agg(total("hits", "bigint"), total("clicks", "bigint"), total("spend", "decimal(20,4)"), total("bookings", "bigint"), total("revenue", "decimal(20,2)"))
    roas = F.when(F.col("spend") > 0, F.round(F.col("revenue") / F.col("spend"), 2)).otherwise(F.lit(0))
    return out.withColumn("roas", roas.cast("decimal(20,2)"))


def last_click_attribution(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Each booking with its user's last ad click in the ``days`` before it, NULL where there is none.

    Clicks and bookings of a user stand in one time order, in which every
    booking sees the latest click so far; no click meets every booking.
    """
    t = AdTables(spark, root)
    details = ["click_id", "click_timestamp", "partner_id", "partner_name", "placement"]
    clicks = attribution.clicks_enriched(t.clicks, t.impressions)
    clicks = clicks.select("user_id", F.col("click_timestamp").alias("at"), F.lit(0).alias("kind"), "click_id", "impression_id", F.struct(*details).alias("click"))
    bookings = _priced_bookings(spark, root).select("user_id", F.col("event_timestamp").alias("at"), F.lit(1).alias("kind"), "booking_id", F.col("total_price_usd").alias("revenue"))
    so_far = Window.partitionBy("user_id").orderBy("at", "kind", "click_id", "impression_id", "click.partner_name").rowsBetween(Window.unboundedPreceding, 0)
    rows = clicks.unionByName(bookings, allowMissingColumns=True).withColumn("last", F.last("click", ignorenulls=True).over(so_far)).where("kind = 1")
    recent = F.col("last.click_timestamp") >= F.col("at") - F.make_dt_interval(F.lit(days))
    return rows.select("booking_id", "user_id", F.col("at").alias("booked_at"), "revenue", *(F.when(recent, F.col(f"last.{c}")).alias(c) for c in details))


def partner_feed_outages(spark: SparkSession, root: str, span: tuple[dt.datetime, dt.datetime] = SPAN) -> DataFrame:
    """The stretches of whole hours in ``span`` in which a partner delivered no impressions.

    They are the gaps between the hours that have impressions, with the hour
    before the span and the one after it added for every partner.
    """
    use_utc(spark)
    first, end = (int(x.timestamp()) // 3600 for x in span)
    seen = read_raw(spark, "ad_impressions", root).select("partner_id", F.floor(F.unix_seconds("event_timestamp") / 3600).alias("hour")).distinct()
    edges = seen.select("partner_id").distinct().select("partner_id", F.explode(F.array(F.lit(first - 1), F.lit(end)).cast("array<bigint>")).alias("hour"))
    hours = seen.where(F.col("hour").between(first, end - 1)).union(edges)
    before = F.lag("hour").over(Window.partitionBy("partner_id").orderBy("hour"))
    gaps = hours.select("partner_id", (before + 1).alias("begin"), "hour").where("hour > begin")
    instant = lambda c: F.timestamp_seconds(F.col(c) * 3600)
    return gaps.select("partner_id", instant("begin").alias("outage_start"), instant("hour").alias("outage_end"), (F.col("hour") - F.col("begin")).alias("silent_hours"))


def change_history(raw: DataFrame) -> DataFrame:
    """Every version of each booking over its exports, with the time in which it was current.

    An export that changes nothing but its load time adds no version, so
    loading the same rows again gives the same history.
    """
    content = [c for c in raw.columns if c not in ("booking_id", "loaded_at")]
    rest = [c for c in content if c != "total_price_usd"]
    exports = Window.partitionBy("booking_id").orderBy("loaded_at", "total_price_usd", *rest)
    rows = raw.where("booking_id is not null").withColumn("__now", F.struct(*content)).withColumn("__before", F.lag("__now").over(exports))
    number = F.row_number().over(exports)
    changed = rows.withColumn("__n", number).where(~F.col("__now").eqNullSafe(F.col("__before")))
    versions = Window.partitionBy("booking_id").orderBy("__n")
    following = F.lead("__n").over(versions)
    return changed.select("booking_id", F.row_number().over(versions).cast("bigint").alias("version_no"), *content, F.col("loaded_at").alias("valid_from"),
                          F.lead("loaded_at").over(versions).alias("valid_to"), following.isNull().alias("is_current"))


def booking_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Write the history of all bookings as a table and return it."""
    history = change_history(AdTables(spark, root).raw("raw_bookings"))
    return sinks.materialize(history, "booking_history", "table", scratch_path(spark, "booking_history"))


def booking_pickup_curve(spark: SparkSession, root: str, days: int = LEAD_DAYS) -> DataFrame:
    """How many bookings and how much revenue each hotel has on the books 1 to ``days`` days before arrival."""
    staged = AdTables(spark, root).bookings
    lead = F.least(F.datediff("check_in_date", F.to_date("event_timestamp")), F.lit(days))
    by_lead = staged.groupBy("hotel_name", lead.alias("lead")).agg(F.count("*").alias("n"), F.sum("total_price_usd").alias("price"))
    series = by_lead.groupBy("hotel_name").agg(F.sum("n").alias("all")).withColumn("lead", F.explode(F.sequence(F.lit(1), F.lit(days))))
    parts = series.unionByName(by_lead.where("lead >= 1"), allowMissingColumns=True)
    daily = parts.groupBy("hotel_name", "lead").agg(F.max("all").alias("all"), F.sum("n").alias("n"), F.sum("price").alias("price"))
    longer = Window.partitionBy("hotel_name").orderBy(F.desc("lead")).rowsBetween(Window.unboundedPreceding, 0)
    bookings = F.coalesce(F.sum("n").over(longer), F.lit(0))
    return daily.select("hotel_name", F.col("lead").cast("bigint").alias("days_before"), bookings.alias("bookings"), F.coalesce(F.sum("price").over(longer), F.lit(0)).cast("decimal(20,2)").alias("revenue"),
                        F.round(bookings.cast("decimal(20,0)") / F.col("all"), 4).cast("decimal(10,4)").alias("booked_share"))


def event_lateness_report(spark: SparkSession, root: str, minutes: tuple[int, ...] = LATENESS_MINUTES) -> DataFrame:
    """How many messages, and bookings with every copy, a streaming job would lose at each allowed lateness."""
    events = timed(decoded(spark, root)).select("booking_id", (F.unix_micros("received_at") - F.unix_micros("event_time")).alias("late"))
    limit = lambda m: F.lit(m * 60_000_000)
    by_booking = events.groupBy("booking_id").agg(F.count("*").alias("n"), F.min("late").alias("least"), *(F.count_if(F.col("late") > limit(m)).alias(f"late_{m}") for m in minutes))
    total = by_booking.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("messages"), *(F.coalesce(F.sum(f"late_{m}"), F.lit(0)).alias(f"late_{m}") for m in minutes),
                           *(F.count_if(F.col("least") > limit(m)).alias(f"lost_{m}") for m in minutes))
    rows = F.array(*(F.struct(F.lit(m).alias("allowed_minutes"), "messages", F.col(f"late_{m}").alias("late_messages"), F.col(f"lost_{m}").alias("lost_bookings")) for m in minutes))
    share = F.when(F.col("messages") > 0, F.round(F.col("late_messages").cast("decimal(20,0)") / F.col("messages"), 6)).otherwise(F.lit(0))
    return total.select(F.inline(rows)).withColumn("late_share", share.cast("decimal(10,6)"))


STATEMENT_SPAN = (dt.date(2025, 8, 15), dt.date(2025, 12, 15))


def partner_monthly_statement(spark: SparkSession, root: str, span: tuple[dt.date, dt.date] = STATEMENT_SPAN) -> DataFrame:
    """What each ad partner delivered in each billing month, to check its invoice.

    Months begin on the day of the month that ``span`` begins on. An impression
    is billed once; its clicks and their bookings count in its own month,
    whenever they happened. Partners have a row for months without impressions too.
    """
    t = AdTables(spark, root)
    starts = [r.date_month for r in date_spine(spark, "month", *span).collect()]  # one for each billing month
    month = F.add_months(F.lit(span[0]), F.floor(F.months_between(F.to_date("event_timestamp"), F.lit(span[0]))).cast("int")).alias("period_start")
    shown = t.impressions.select("impression_id", "partner_id", "partner_name", "bid_amount_usd", "event_timestamp", month)

    once = shown.groupBy("impression_id", "partner_id", "period_start").agg(F.max("bid_amount_usd").alias("bid"))
    delivered = once.groupBy("partner_id", "period_start").agg(F.count("*").alias("impressions"), F.sum("bid").alias("spend"))
    clicks = attribution.clicks_enriched(t.clicks, t.impressions).withColumnRenamed("impression_timestamp", "event_timestamp")
    clicks = clicks.select("click_id", "booking_id", "partner_id", month)
    clicked = clicks.groupBy("partner_id", "period_start").agg(F.count_distinct("click_id").alias("clicks"))
    booked = clicks.join(_priced_bookings(spark, root).select("booking_id"), "booking_id").groupBy("partner_id", "period_start").agg(F.count_distinct("booking_id").alias("bookings"))

    # a partner's name is the one on its latest impression up to the end of the month
    named = shown.groupBy("partner_id", "period_start").agg(F.max(F.struct("event_timestamp", "partner_name")).alias("latest"))
    partners = named.select("partner_id").distinct().withColumn("period_start", F.explode(F.array(*map(F.lit, starts))))
    so_far = Window.partitionBy("partner_id").orderBy("period_start").rowsBetween(Window.unboundedPreceding, 0)
    rows = partners.join(named, ["partner_id", "period_start"], "full").withColumn("partner_name", F.max("latest").over(so_far)["partner_name"])
    rows = rows.where(F.col("period_start").isin(starts))
    for part in (delivered, clicked, booked):
        rows = rows.join(part, ["partner_id", "period_start"], "left")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    rows = rows.select("period_start", F.add_months("period_start", 1).alias("period_end"), "partner_id", "partner_name", count("impressions"), count("clicks"), count("bookings"),
                       F.coalesce("spend", F.lit(0)).cast("decimal(20,4)").alias("spend"))
    return rows.withColumn("cost_per_click", ratio("spend", as_decimal("clicks"), 4)).withColumn("cost_per_booking", ratio("spend", as_decimal("bookings"), 4))
