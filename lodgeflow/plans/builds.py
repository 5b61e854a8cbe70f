"""Table builds: the incremental fact refresh, the gated daily build and the booking loads."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.operators import marts, quality, staging
from lodgeflow.operators.checks import run_checks
from lodgeflow.plans.ad_checks import mart_checks, raw_checks, staging_checks
from lodgeflow.plans.ads import AdTables
from lodgeflow.session import join_path, scratch_path
from lodgeflow.sources import releases, sinks

UTC = dt.timezone.utc


def fct_ad_performance_incremental_update(
    target: DataFrame | None,
    impressions: DataFrame,
    clicks: DataFrame,
    bookings: DataFrame,
    lookback: int | None = None,
) -> DataFrame:
    """The fact rows to merge into ``target``; the full fact when there is no target.

    Only impressions strictly after midnight of the target's latest
    ``report_date`` are aggregated, while attribution still sees every
    impression; late rows for earlier days are not picked up. With
    ``lookback``, whole days are computed again, from that many days before
    the latest one on.
    """
    if target is None:
        return marts.fct_ad_performance(impressions, clicks, bookings)
    latest = staging.latest_day(target, "report_date")
    if lookback is not None and latest is not None:
        latest -= dt.timedelta(days=lookback)
    new = staging.incremental_filter(impressions, "event_timestamp", latest, inclusive=lookback is not None)
    return marts.fct_ad_performance(new, clicks, bookings, attribution_impressions=impressions)


def fct_ad_performance_incremental_merge(
    target: DataFrame | None, impressions: DataFrame, clicks: DataFrame, bookings: DataFrame
) -> DataFrame:
    """The refreshed fact: ``target`` upserted with the incremental update on ``performance_key``."""
    update = fct_ad_performance_incremental_update(target, impressions, clicks, bookings)
    if target is None:
        return update
    return sinks.merge_upsert(target, update, "performance_key")


def refresh_fact_table(spark: SparkSession, path: str, t: AdTables, lookback: int | None = None) -> DataFrame:
    """Refresh the fact table stored at ``path`` (partitioned by ``report_date``).

    Builds it in full when absent; otherwise merges the incremental update,
    rewriting only the touched days; ``lookback`` days before the latest one
    are computed again. Returns the stored table.
    """
    target = spark.read.parquet(path) if sinks.table_exists(spark, path) else None
    update = fct_ad_performance_incremental_update(target, t.impressions, t.clicks, t.bookings, lookback)
    # The key hashes the report date, so a key never moves between day partitions.
    sinks.upsert_partitioned(spark, path, update, "performance_key", "report_date", key_determines_partition=True)
    return spark.read.parquet(path).select(*marts.FACT_COLUMNS)


INCREMENTAL_CUTOFF = dt.datetime(2025, 11, 1, tzinfo=UTC)


def fct_ad_performance_incremental(spark: SparkSession, root: str, cutoff: dt.datetime = INCREMENTAL_CUTOFF) -> DataFrame:
    """An earlier fact (impressions before ``cutoff``) refreshed incrementally with all data.

    The earlier fact is written as a partitioned table, then refreshed in
    place; the result is the stored table.
    """
    t = AdTables(spark, root)
    path = scratch_path(spark, "fct_ad_performance")
    earlier = t.impressions.where(F.col("event_timestamp") < F.lit(cutoff))
    first = marts.fct_ad_performance(earlier, t.clicks, t.bookings)
    sinks.by_partition(first, "report_date").write.partitionBy("report_date").mode("overwrite").parquet(path)
    return refresh_fact_table(spark, path, t)


LOOKBACK_DAYS = 7


def incremental_late_clicks(
    spark: SparkSession, root: str, cutoff: dt.datetime = INCREMENTAL_CUTOFF, lookback: int = LOOKBACK_DAYS
) -> DataFrame:
    """The fact as built from what was loaded before ``cutoff``, refreshed with the rows that came late.

    The refresh computes the last ``lookback`` days of the earlier fact again,
    so impressions, clicks and bookings that were loaded after their day count
    there; days before keep their rows. A row without a load time was loaded
    when it happened. Returns the stored table.
    """
    t = AdTables(spark, root)
    path = scratch_path(spark, "fct_ad_performance")
    known = [df.where(F.coalesce("loaded_at", "event_timestamp") < F.lit(cutoff)) for df in (t.impressions, t.clicks, t.bookings)]
    sinks.by_partition(marts.fct_ad_performance(*known), "report_date").write.partitionBy("report_date").parquet(path)
    return refresh_fact_table(spark, path, t, lookback)


RELEASED_MEASURES = {"impressions": "bigint", "clicks": "bigint", "spend": "decimal(20,4)", "bookings": "bigint", "revenue": "decimal(20,2)"}


def ad_report_restatements(spark: SparkSession, root: str, cutoff: dt.datetime = INCREMENTAL_CUTOFF) -> DataFrame:
    """Daily ad figures that were reported at ``cutoff`` and have changed since, or were missing then.

    Publishes the fact as it was known at ``cutoff`` and as it is known now as
    two releases of one table, and compares them up to the last day of the first.
    """
    t, path = AdTables(spark, root), scratch_path(spark, "ad_fact_releases")
    known = [df.where(F.coalesce("loaded_at", "event_timestamp") < F.lit(cutoff)) for df in (t.impressions, t.clicks, t.bookings)]
    old, new = (releases.read_release(spark, path, releases.publish(fact, path, "report_date")) for fact in (marts.fct_ad_performance(*known), t.fact()))
    keys = ["partner_id", "partner_name", "hotel_name", "country", "placement", "report_date"]
    last = old.agg(F.max("report_date")).first()[0]
    before = old.select(*[F.col(k).alias(f"_{k}") for k in keys], *[F.col(m).cast(kind).alias(f"old_{m}") for m, kind in RELEASED_MEASURES.items()], F.lit(True).alias("_known"))
    now = new.where(F.col("report_date") <= F.lit(last)).select(*keys, *[F.col(m).cast(kind).alias(f"new_{m}") for m, kind in RELEASED_MEASURES.items()])
    both = now.join(before, reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]), "left")
    differs = reduce(or_, [~F.col(f"old_{m}").eqNullSafe(F.col(f"new_{m}")) for m in RELEASED_MEASURES])
    change = F.when(F.col("_known").isNull(), "added").when(differs, "changed")
    return both.withColumn("change", change).where("change is not null").select(*keys, "change", *[f"{side}_{m}" for m in RELEASED_MEASURES for side in ("old", "new")])


def incremental_equals_full(spark: SparkSession, root: str) -> DataFrame:
    """Rows that differ between the incrementally refreshed fact and a full rebuild."""
    a = fct_ad_performance_incremental(spark, root)
    b = AdTables(spark, root).fact()
    return quality.equality(a, b)


NEW_SINCE = dt.date(2025, 11, 15)


def new_impressions_since_target(spark: SparkSession, root: str, latest_date: dt.date | None = NEW_SINCE) -> DataFrame:
    """Staged impressions after midnight of a target's latest day (none for an empty target)."""
    return staging.incremental_filter(AdTables(spark, root).impressions, "event_timestamp", latest_date)


def gated_build(spark: SparkSession, t: AdTables, out: str) -> DataFrame:
    """Stage, check, and build the marts only when no raw or staging check errors.

    Staging is materialised as views; the marts are tables under ``out``
    (the fact refreshed incrementally when it exists). A failed gate leaves
    existing marts untouched. The check report is written to
    ``out/check_report`` and returned as stored.
    """
    b = sinks.materialize(t.bookings, "stg_bookings")
    i = sinks.materialize(t.impressions, "stg_ad_impressions")
    c = sinks.materialize(t.clicks, "stg_ad_clicks")
    first = run_checks(raw_checks(t) + staging_checks(b, i, c))
    report_path = join_path(out, "check_report")
    first.write.mode("overwrite").parquet(report_path + "_staging")
    first = spark.read.parquet(report_path + "_staging")
    if first.where(F.col("should_error")).limit(1).count() == 0:
        fct_path = join_path(out, "fct_ad_performance")
        stage = AdTables(spark, t.root)
        fct = refresh_fact_table(spark, fct_path, stage)
        hotels = sinks.materialize(marts.dim_hotels(b), "dim_hotels", "table", join_path(out, "dim_hotels"))
        partners = sinks.materialize(marts.dim_partners(i), "dim_partners", "table", join_path(out, "dim_partners"))
        report = first.unionByName(run_checks(mart_checks(fct, hotels, partners)))
    else:
        report = first
    report.write.mode("overwrite").parquet(report_path)
    return spark.read.parquet(report_path)


def gated_ad_build(spark: SparkSession, root: str) -> DataFrame:
    """The daily gated build into a fresh folder under the checkpoint root; returns the check report."""
    return gated_build(spark, AdTables(spark, root), scratch_path(spark, "ad_build"))


def append_bookings(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """Append the bookings that the table at ``path`` lacks, the first copy of each winning; returns the stored table."""
    order = [F.col("loaded_at").asc_nulls_first(), "total_price_usd", "event_timestamp"]
    existing = spark.read.parquet(path) if sinks.table_exists(spark, path) else None
    sinks.append_new(raw, existing, "booking_id", order).write.mode("append").parquet(path)
    return spark.read.parquet(path).select(*raw.columns)


def raw_bookings_append(spark: SparkSession, root: str) -> DataFrame:
    """Load the raw booking export into a new bookings table; loading it again would append nothing."""
    return append_bookings(spark, AdTables(spark, root).raw("raw_bookings"), scratch_path(spark, "bookings"))


def merge_corrections(target: DataFrame, raw: DataFrame, path: str) -> DataFrame:
    """Write ``target`` with the corrections in ``raw`` to the new folder ``path`` and return it as stored.

    Updates are the latest export per booking id that is newer than the
    target's row, or a booking the target lacks. The target stays as it is, so
    a failed write loses nothing; whoever reads the table moves on to ``path``.
    """
    latest = sinks.first_per_key(raw.where(F.col("booking_id").isNotNull()), "booking_id", [("loaded_at", "desc"), ("total_price_usd", "desc"), ("event_timestamp", "desc")])
    current = target.select("booking_id", F.lit(True).alias("__present"), F.col("loaded_at").alias("__stored_at"))
    updates = latest.join(current, "booking_id", "left").where(F.col("__present").isNull() | (F.col("loaded_at") > F.col("__stored_at")))
    sinks.merge_upsert(target, updates.drop("__present", "__stored_at"), "booking_id").write.parquet(path)
    return target.sparkSession.read.parquet(path).select(*target.columns)


def merge_booking_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Upsert re-exported bookings (a later ``loaded_at``) into the loaded bookings table; returns the merged table."""
    return merge_corrections(raw_bookings_append(spark, root), AdTables(spark, root).raw("raw_bookings"), scratch_path(spark, "bookings_merged"))


def deduplicate_raw_bookings(spark: SparkSession, root: str) -> DataFrame:
    """One raw row per booking id (NULL is a key of its own), the most recently loaded."""
    raw = AdTables(spark, root).raw("raw_bookings")
    return sinks.first_per_key(raw, "booking_id", [("loaded_at", "desc"), ("total_price_usd", "desc"), ("event_timestamp", "desc")])
