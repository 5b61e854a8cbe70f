"""Marts: the daily ad performance fact, the hotel and partner dimensions, and rollups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.functions.keys import surrogate_key
from lodgeflow.functions.numeric import as_decimal, ratio
from lodgeflow.operators.attribution import left_join_spread

GRAIN = ["partner_id", "partner_name", "hotel_name", "country", "placement", "report_date"]
KEY_COLUMNS = ["partner_id", "hotel_name", "placement", "report_date"]
FACT_COLUMNS = [
    "performance_key",
    *GRAIN,
    "impressions",
    "clicks",
    "ctr",
    "spend",
    "bookings",
    "revenue",
    "roas",
]


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` where NULL equals NULL, keeping one copy of each key column."""
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"__r_{k}"]) for k in keys])
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])


def _impression_rows(impressions: DataFrame) -> DataFrame:
    """Staged impressions at the fact grain, with repeated rows collapsed into ``copies``.

    The partial aggregation runs before the shuffle, so many copies of one
    impression never gather in one task.
    """
    return (
        impressions.select(
            "impression_id",
            "partner_id",
            "partner_name",
            "hotel_name",
            "country",
            "placement",
            F.to_date("event_timestamp").alias("report_date"),
            "bid_amount_usd",
        )
        .groupBy("impression_id", *GRAIN, "bid_amount_usd")
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def _click_rows(clicks: DataFrame) -> DataFrame:
    """Staged clicks with repeated rows collapsed into ``click_copies`` (map-side, before any shuffle)."""
    return clicks.groupBy("click_id", "impression_id", "booking_id", "led_to_booking").agg(
        F.count(F.lit(1)).alias("click_copies")
    )


def fct_ad_performance(
    impressions: DataFrame,
    clicks: DataFrame,
    bookings: DataFrame,
    attribution_impressions: DataFrame | None = None,
) -> DataFrame:
    """Daily ad performance per partner, hotel, country, placement and impression day.

    The result equals aggregating the full impression funnel (impressions
    left-joined to clicks, then to the click-to-booking attribution on
    ``click_id``), fan-out included: a bid counts once per funnel row and a
    booking's revenue once per funnel row.
    Instead of building the funnel, the job counts how many funnel rows each
    clicked impression yields:

    * impressions and spend are first added up as if each impression row gave
      one funnel row, without a join; clicked ones then add what their further
      funnel rows spend;
    * a semi join by ``impression_id`` picks out the clicked impressions, so
      all others are shuffled once and in few columns (adaptive execution can
      split a very hot impression);
    * repeated rows of clicked impressions and of clicks are collapsed
      map-side into counts and joined;
    * each clicked row gets its booking's row count and revenue (one left
      join on ``booking_id``), and a window over ``click_id`` adds up the
      attribution rows and revenue of its click id;
    * one grouping-sets aggregation then yields, from those rows, each
      impression row's spend and revenue and the distinct clicks and
      bookings per grain, so the clicked rows are read once.

    ``impressions`` are the staged impressions to report on (an incremental
    run passes only the new ones); ``attribution_impressions`` are those the
    attribution joins against, by default the same.
    """
    c = _click_rows(clicks)
    reported = impressions.join(c.select("impression_id").distinct(), "impression_id", "left_semi")
    clicked = _impression_rows(reported).join(c, "impression_id", "inner")

    per_booking = bookings.groupBy("booking_id").agg(
        F.count(F.lit(1)).alias("booking_rows"), F.sum("total_price_usd").alias("booking_revenue")
    )
    weight = F.col("copies") * F.col("click_copies")
    if attribution_impressions is None:
        rows = left_join_spread(clicked, per_booking, "booking_id", ["booking_rows", "booking_revenue"])
        w = Window.partitionBy("click_id")
        rows = rows.select(
            "*",
            F.sum(weight * F.coalesce(F.col("booking_rows"), F.lit(1))).over(w).alias("joined_rows"),
            F.sum(weight * F.col("booking_revenue")).over(w).alias("joined_revenue"),
        )
    else:
        # Only clicks sharing an id with a click on a reported impression matter, and only the impressions
        # those clicks name; the semi joins cut the full impression table down before it is collapsed.
        wanted = c.join(clicked.select("click_id").distinct(), "click_id", "left_semi")
        named = attribution_impressions.join(wanted.select("impression_id").distinct(), "impression_id", "left_semi")
        source = _impression_rows(named).select("impression_id", "copies")
        ce = left_join_spread(wanted.join(source, "impression_id", "inner"), per_booking, "booking_id", ["booking_rows", "booking_revenue"])
        per_click = ce.groupBy("click_id").agg(
            F.sum(weight * F.coalesce(F.col("booking_rows"), F.lit(1))).alias("joined_rows"),
            F.sum(weight * F.col("booking_revenue")).alias("joined_revenue"),
        )
        rows = clicked.join(per_click, "click_id", "inner")

    led_booking = F.when(F.col("led_to_booking"), F.col("booking_id"))
    columns = [*GRAIN, "impression_id", "bid_amount_usd", "copies", "click_id", "led_booking"]
    row_set = ["impression_id", *GRAIN, "bid_amount_usd", "copies"]
    click_set = [*GRAIN, "click_id"]
    booking_set = [*GRAIN, "led_booking"]
    sets = rows.select(
        *columns[:-1],
        led_booking.alias("led_booking"),
        (F.col("click_copies") * F.col("joined_rows")).alias("rows_part"),
        (F.col("click_copies") * F.col("joined_revenue")).alias("revenue_part"),
    ).groupingSets([row_set, click_set, booking_set], *columns).agg(
        F.grouping_id().alias("gid"),
        F.sum("rows_part").alias("funnel_rows"),
        F.sum("revenue_part").alias("funnel_revenue"),
    )

    def gid(grouped: list[str]) -> int:
        # grouping_id sets one bit per column left out, the first column being the highest bit.
        return sum(1 << (len(columns) - 1 - i) for i, c in enumerate(columns) if c not in grouped)

    gid_rows, gid_clicks, gid_bookings = gid(row_set), gid(click_set), gid(booking_set)
    clicked_g = sets.groupBy(*GRAIN).agg(
        F.sum(
            F.when(F.col("gid") == gid_rows, F.col("bid_amount_usd") * F.col("copies") * (F.col("funnel_rows") - 1))
        ).alias("spend"),
        F.sum(F.when(F.col("gid") == gid_rows, F.col("copies") * F.col("funnel_revenue"))).alias("revenue"),
        F.count(F.when((F.col("gid") == gid_clicks) & F.col("click_id").isNotNull(), F.lit(1))).alias("clicks"),
        F.count(F.when((F.col("gid") == gid_bookings) & F.col("led_booking").isNotNull(), F.lit(1))).alias("bookings"),
    )
    all_g = (
        impressions.withColumn("report_date", F.to_date("event_timestamp"))
        .groupBy(*GRAIN)
        .agg(F.countDistinct("impression_id").alias("impressions"), F.sum("bid_amount_usd").alias("spend"))
    )
    measures = {
        "impressions": "bigint",
        "spend": "decimal(38,4)",
        "revenue": "decimal(38,2)",
        "clicks": "bigint",
        "bookings": "bigint",
    }
    aligned = [
        p.select(*GRAIN, *[(F.col(m) if m in p.columns else F.lit(None)).cast(t).alias(m) for m, t in measures.items()])
        for p in (clicked_g, all_g)
    ]
    fact = aligned[0].unionByName(aligned[1]).groupBy(*GRAIN).agg(*[F.sum(m).alias(m) for m in measures])
    spend = F.col("spend").cast("decimal(20,4)")
    revenue = F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(20,2)")
    clicks_n = F.coalesce(F.col("clicks"), F.lit(0))
    return fact.select(
        surrogate_key(KEY_COLUMNS).alias("performance_key"),
        *GRAIN,
        F.col("impressions").cast("bigint").alias("impressions"),
        clicks_n.cast("bigint").alias("clicks"),
        F.coalesce(ratio(as_decimal(clicks_n), as_decimal("impressions"), 4, 10), F.lit(0)).cast("decimal(10,4)").alias("ctr"),
        spend.alias("spend"),
        F.coalesce(F.col("bookings"), F.lit(0)).cast("bigint").alias("bookings"),
        revenue.alias("revenue"),
        F.when(spend > 0, ratio(revenue, spend, 2)).otherwise(F.lit(0)).cast("decimal(20,2)").alias("roas"),
    )


def fct_ad_performance_from_funnel(funnel: DataFrame) -> DataFrame:
    """The same fact aggregated directly from materialised funnel rows.

    Plain and easy to check, but it shuffles the whole funnel; kept as the
    direct formulation that ``fct_ad_performance`` must equal.
    """
    g = funnel.withColumn("report_date", F.to_date("event_timestamp")).groupBy(*GRAIN)
    agg = g.agg(
        F.countDistinct("impression_id").alias("impressions"),
        F.countDistinct("click_id").alias("clicks"),
        F.sum("bid_amount_usd").alias("spend"),
        F.countDistinct(F.when(F.col("led_to_booking"), F.col("booking_id"))).alias("bookings"),
        F.coalesce(F.sum("booking_revenue"), F.lit(0)).alias("revenue"),
    )
    spend = F.col("spend").cast("decimal(20,4)")
    revenue = F.col("revenue").cast("decimal(20,2)")
    return agg.select(
        surrogate_key(KEY_COLUMNS).alias("performance_key"),
        *GRAIN,
        "impressions",
        "clicks",
        ratio(as_decimal("clicks"), as_decimal("impressions"), 4, 10).alias("ctr"),
        spend.alias("spend"),
        "bookings",
        revenue.alias("revenue"),
        F.when(spend > 0, ratio(revenue, spend, 2)).otherwise(F.lit(0)).cast("decimal(20,2)").alias("roas"),
    )


def dim_hotels(bookings: DataFrame) -> DataFrame:
    """Per staged ``hotel_name, country``: bookings, revenue, averages, guests, first and last booking.

    ``hotel_id`` hashes the name alone, so a name in two countries repeats it.
    Averages are exact decimal quotients rounded half away from zero.
    """
    g = bookings.groupBy("hotel_name", "country").agg(
        F.count(F.lit(1)).alias("total_bookings"),
        F.sum("total_price_usd").alias("total_revenue"),
        F.sum("nights").alias("sum_nights"),
        F.countDistinct("user_id").alias("unique_guests"),
        F.min("event_timestamp").alias("first_booking_at"),
        F.max("event_timestamp").alias("last_booking_at"),
    )
    return g.select(
        surrogate_key(["hotel_name"]).alias("hotel_id"),
        "hotel_name",
        "country",
        "total_bookings",
        F.col("total_revenue").cast("decimal(20,2)").alias("total_revenue"),
        ratio("total_revenue", as_decimal("total_bookings"), 2).alias("avg_booking_value"),
        ratio(as_decimal("sum_nights"), as_decimal("total_bookings"), 1, 10).alias("avg_nights"),
        "unique_guests",
        "first_booking_at",
        "last_booking_at",
    )


def dim_partners(impressions: DataFrame) -> DataFrame:
    """Per ``partner_id, partner_name``: impressions, spend, average bid, placements, hotels, first and last.

    Impressions are first reduced map-side to one row per partner, placement
    and hotel, so the distinct counts run over a table whose size is set by
    the number of partners, placements and hotels, not by traffic.
    """
    pre = impressions.groupBy("partner_id", "partner_name", "placement", "hotel_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("bid_amount_usd").alias("spend"),
        F.min("event_timestamp").alias("first_at"),
        F.max("event_timestamp").alias("last_at"),
    )
    g = pre.groupBy("partner_id", "partner_name").agg(
        F.sum("n").alias("total_impressions"),
        F.sum("spend").alias("total_spend"),
        F.countDistinct("placement").alias("placements_used"),
        F.countDistinct("hotel_name").alias("hotels_advertised"),
        F.min("first_at").alias("first_impression_at"),
        F.max("last_at").alias("last_impression_at"),
    )
    spend = F.col("total_spend").cast("decimal(20,4)")
    return g.select(
        "partner_id",
        "partner_name",
        F.col("total_impressions").cast("bigint").alias("total_impressions"),
        spend.alias("total_spend"),
        ratio(spend, as_decimal("total_impressions"), 4).alias("avg_bid"),
        "placements_used",
        "hotels_advertised",
        "first_impression_at",
        "last_impression_at",
    )


def _roas(revenue, spend):
    return F.when(spend > 0, ratio(revenue, spend, 2)).otherwise(F.lit(0)).cast("decimal(20,2)")


def ad_rollup(fct: DataFrame, by: list[str]) -> DataFrame:
    """Fact measures summed over ``by``, with CTR, ROAS and conversion recomputed from the sums.

    Ratios are never averaged from daily ratios.
    """
    g = fct.groupBy(*by).agg(
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("spend").cast("decimal(20,4)").alias("spend"),
        F.sum("bookings").alias("bookings"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
    )
    return g.select(
        *by,
        "impressions",
        "clicks",
        ratio(as_decimal("clicks"), as_decimal("impressions"), 4, 10).alias("ctr"),
        "spend",
        "bookings",
        "revenue",
        _roas(F.col("revenue"), F.col("spend")).alias("roas"),
        ratio(as_decimal("bookings"), as_decimal("clicks"), 4, 10).alias("conversion_rate"),
    )


def partner_performance_rollup(fct: DataFrame) -> DataFrame:
    """CTR and ROAS per partner id and name over the whole period."""
    return ad_rollup(fct, ["partner_id", "partner_name"]).select(
        "partner_id", "partner_name", "impressions", "clicks", "ctr", "spend", "bookings", "revenue", "roas"
    )


def placement_bookings_rollup(fct: DataFrame) -> DataFrame:
    """Attributed bookings, clicks, revenue and conversion per placement."""
    return ad_rollup(fct, ["placement"]).select(
        "placement", "impressions", "clicks", "bookings", "revenue", "conversion_rate"
    )


def country_hotel_revenue_rollup(fct: DataFrame) -> DataFrame:
    """Attributed revenue, spend and ROAS per hotel country and hotel."""
    return ad_rollup(fct, ["country", "hotel_name"]).select(
        "country", "hotel_name", "bookings", "spend", "revenue", "roas"
    )


def partner_conversion_rate(fct: DataFrame) -> DataFrame:
    """Share of clicks that led to a booking per partner and day; NULL without clicks."""
    g = fct.groupBy("partner_id", "report_date").agg(
        F.sum("clicks").alias("clicks"), F.sum("bookings").alias("bookings")
    )
    return g.select(
        "partner_id",
        "report_date",
        "clicks",
        "bookings",
        F.try_divide(F.col("bookings").cast("double"), F.nullif(F.col("clicks"), F.lit(0)).cast("double")).alias(
            "conversion_rate"
        ),
    )
