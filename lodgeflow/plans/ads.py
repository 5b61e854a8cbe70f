"""Ad attribution jobs over a folder of raw tables.

Each public function takes ``(spark, root)``, where ``root`` holds
``raw_bookings``, ``ad_impressions`` and ``ad_clicks`` (and ``hotels`` for the
hotel jobs) as Parquet, and returns the result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgeflow.operators import attribution, marts, staging
from lodgeflow.operators.ordering import rank_rows
from lodgeflow.session import scratch_path
from lodgeflow.sources import sinks
from lodgeflow.sources.tables import read_raw


class AdTables:
    """The staged ad tables of one folder, built lazily and shared by the jobs."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, name, self.root)

    @property
    def bookings(self) -> DataFrame:
        return staging.stg_bookings(self.raw("raw_bookings"))

    @property
    def impressions(self) -> DataFrame:
        return staging.stg_ad_impressions(self.raw("ad_impressions"))

    @property
    def clicks(self) -> DataFrame:
        return staging.stg_ad_clicks(self.raw("ad_clicks"))

    def fact(self) -> DataFrame:
        return marts.fct_ad_performance(self.impressions, self.clicks, self.bookings)


def stg_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Staged bookings: id and non-negative price required, text tidied, nights added."""
    return AdTables(spark, root).bookings


def stg_ad_impressions(spark: SparkSession, root: str) -> DataFrame:
    """Staged impressions: id and non-negative bid required, text tidied."""
    return AdTables(spark, root).impressions


def stg_ad_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Staged clicks: id required, ``led_to_booking`` flag added."""
    return AdTables(spark, root).clicks


def clicks_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Every click whose impression exists, with the impression's partner, placement, hotel and bid."""
    t = AdTables(spark, root)
    return attribution.clicks_enriched(t.clicks, t.impressions)


def booking_ads_joined(spark: SparkSession, root: str) -> DataFrame:
    """Enriched clicks with the revenue, room type and payment method of the booking they name."""
    t = AdTables(spark, root)
    return attribution.booking_ads_joined(t.clicks, t.impressions, t.bookings)


def impression_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Every impression with its clicks and their attributed bookings, unclicked ones kept."""
    t = AdTables(spark, root)
    return attribution.impression_funnel(t.impressions, t.clicks, t.bookings)


def fct_ad_performance(spark: SparkSession, root: str) -> DataFrame:
    """Daily impressions, clicks, CTR, spend, bookings, revenue and ROAS per partner, hotel, placement and day.

    Written as a table partitioned by ``report_date`` under the checkpoint
    root; returns the stored table.
    """
    path = scratch_path(spark, "fct_ad_performance")
    stored = sinks.materialize(AdTables(spark, root).fact(), "fct_ad_performance", "table", path, "report_date")
    return stored.select(*marts.FACT_COLUMNS)


def dim_hotels(spark: SparkSession, root: str) -> DataFrame:
    """Hotel dimension from staged bookings, written as a table (replacing any previous one)."""
    path = scratch_path(spark, "dim_hotels")
    return sinks.materialize(marts.dim_hotels(AdTables(spark, root).bookings), "dim_hotels", "table", path)


def dim_partners(spark: SparkSession, root: str) -> DataFrame:
    """Partner dimension from staged impressions, written as a table (replacing any previous one)."""
    path = scratch_path(spark, "dim_partners")
    return sinks.materialize(marts.dim_partners(AdTables(spark, root).impressions), "dim_partners", "table", path)


def partner_performance_rollup(spark: SparkSession, root: str) -> DataFrame:
    """CTR and ROAS per partner over the whole period, from summed daily facts."""
    return marts.partner_performance_rollup(AdTables(spark, root).fact())


def placement_bookings_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Bookings, clicks, revenue and conversion rate per ad placement."""
    return marts.placement_bookings_rollup(AdTables(spark, root).fact())


def country_hotel_revenue_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Attributed revenue, spend and ROAS per hotel country and hotel."""
    return marts.country_hotel_revenue_rollup(AdTables(spark, root).fact())


def partner_conversion_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of clicks that led to a booking per partner and day."""
    return marts.partner_conversion_rate(AdTables(spark, root).fact())


def roas_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Daily fact rows ranked by ROAS, best first; ties by day, partner, hotel, country, placement."""
    fct = AdTables(spark, root).fact()
    ranked = rank_rows(
        fct,
        [
            ("roas", "desc"),
            "report_date",
            "partner_id",
            "partner_name",
            "hotel_name",
            "country",
            "placement",
        ],
    )
    return ranked.select(
        "rank_no",
        "performance_key",
        "partner_id",
        "partner_name",
        "hotel_name",
        "country",
        "placement",
        "report_date",
        "roas",
        "revenue",
        "spend",
    )
