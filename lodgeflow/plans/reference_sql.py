"""Plain SQL statements of what the batch jobs compute, for cross-checking in DuckDB.

Each constant is a complete query over views named like the raw tables
(``raw_bookings``, ``ad_impressions``, ``ad_clicks``, ``hotels``,
``landing_hits``). They spell out the definitions the straightforward way,
without the Spark jobs' shuffle-saving rewrites, so a match shows the rewrite
is exact. Decimal ratios are rounded in integer arithmetic because DuckDB
divides decimals as doubles.
"""

from __future__ import annotations

# Text that stands for NULL inside a surrogate key.
_NULL = "'_dbt_utils_surrogate_key_null_'"


def _key(*cols: str) -> str:
    parts = " || '-' || ".join(f"coalesce(CAST({c} AS VARCHAR), {_NULL})" for c in cols)
    return f"md5({parts})"


def _round_ratio(num: str, den: str, scale: int, out: str) -> str:
    """num / den rounded half away from zero to ``scale`` places, for integer num and positive den."""
    factor = 10**scale
    unit = f"CAST(0.{'0' * (scale - 1)}1 AS DECIMAL(10,{scale}))" if scale else "1"
    q = f"(sign({num}) * ((2 * abs({num}) * {factor} + ({den})) // (2 * ({den}))))"
    return f"CAST(CAST({q} AS DECIMAL(38,0)) * {unit} AS {out})"


def _utc_date(col: str) -> str:
    return f"CAST(timezone('UTC', {col}) AS DATE)"


STAGING = """
WITH stg_bookings AS (
    SELECT booking_id, event_timestamp, user_id, trim(hotel_name) AS hotel_name, room_type,
           check_in_date, check_out_date,
           CAST(datediff('day', check_in_date, check_out_date) AS INTEGER) AS nights,
           total_price_usd, lower(trim(payment_method)) AS payment_method, trim(country) AS country, loaded_at
    FROM raw_bookings
    WHERE booking_id IS NOT NULL AND total_price_usd >= 0
),
stg_ad_impressions AS (
    SELECT impression_id, event_timestamp, partner_id, trim(partner_name) AS partner_name,
           lower(trim(placement)) AS placement, trim(hotel_name) AS hotel_name, trim(country) AS country,
           bid_amount_usd, loaded_at
    FROM ad_impressions
    WHERE impression_id IS NOT NULL AND bid_amount_usd >= 0
),
stg_ad_clicks AS (
    SELECT click_id, impression_id, event_timestamp, user_id, booking_id,
           booking_id IS NOT NULL AS led_to_booking, loaded_at
    FROM ad_clicks
    WHERE click_id IS NOT NULL
),
clicks_enriched AS (
    SELECT c.click_id, c.impression_id, c.event_timestamp AS click_timestamp, c.user_id, c.booking_id,
           c.led_to_booking, i.partner_id, i.partner_name, i.placement, i.hotel_name, i.country,
           i.bid_amount_usd, i.event_timestamp AS impression_timestamp
    FROM stg_ad_clicks c JOIN stg_ad_impressions i ON c.impression_id = i.impression_id
),
booking_ads_joined AS (
    SELECT ce.*, b.total_price_usd AS booking_revenue, b.room_type, b.payment_method
    FROM clicks_enriched ce LEFT JOIN stg_bookings b ON ce.booking_id = b.booking_id
),
impression_funnel AS (
    SELECT i.impression_id, i.event_timestamp, i.partner_id, i.partner_name, i.placement, i.hotel_name,
           i.country, i.bid_amount_usd, c.click_id, c.led_to_booking, c.booking_id, j.booking_revenue,
           j.led_to_booking AS joined_led_to_booking
    FROM stg_ad_impressions i
    LEFT JOIN stg_ad_clicks c ON c.impression_id = i.impression_id
    LEFT JOIN booking_ads_joined j ON j.click_id = c.click_id
),
daily_performance AS (
    SELECT partner_id, partner_name, hotel_name, country, placement,
           """ + _utc_date("event_timestamp") + """ AS report_date,
           count(DISTINCT impression_id) AS impressions,
           count(DISTINCT click_id) AS clicks,
           sum(bid_amount_usd) AS spend,
           count(DISTINCT CASE WHEN led_to_booking THEN booking_id END) AS bookings,
           coalesce(sum(booking_revenue), 0) AS revenue
    FROM impression_funnel
    GROUP BY ALL
),
fct_ad_performance AS (
    SELECT """ + _key("partner_id", "hotel_name", "placement", "report_date") + """ AS performance_key,
           partner_id, partner_name, hotel_name, country, placement, report_date,
           impressions, clicks,
           """ + _round_ratio("clicks", "impressions", 4, "DECIMAL(10,4)") + """ AS ctr,
           CAST(spend AS DECIMAL(20,4)) AS spend,
           bookings,
           CAST(revenue AS DECIMAL(20,2)) AS revenue,
           CASE WHEN spend > 0
                THEN """ + _round_ratio("CAST(revenue * 100 AS HUGEINT) * 100", "CAST(spend * 10000 AS HUGEINT)", 2, "DECIMAL(20,2)") + """
                ELSE CAST(0 AS DECIMAL(20,2)) END AS roas
    FROM daily_performance
)
"""

STG_BOOKINGS = STAGING + "SELECT * FROM stg_bookings"
STG_AD_IMPRESSIONS = STAGING + "SELECT * FROM stg_ad_impressions"
STG_AD_CLICKS = STAGING + "SELECT * FROM stg_ad_clicks"
CLICKS_ENRICHED = STAGING + "SELECT * FROM clicks_enriched"
BOOKING_ADS_JOINED = STAGING + "SELECT * FROM booking_ads_joined"
IMPRESSION_FUNNEL = STAGING + """
SELECT impression_id, event_timestamp, partner_id, partner_name, placement, hotel_name, country,
       bid_amount_usd, click_id, led_to_booking, booking_id, booking_revenue
FROM impression_funnel
"""
FCT_AD_PERFORMANCE = STAGING + "SELECT * FROM fct_ad_performance"

DIM_HOTELS = STAGING + """
, hotel_stats AS (
    SELECT hotel_name, country, count(*) AS total_bookings,
           sum(total_price_usd) AS total_revenue,
           sum(CAST(total_price_usd * 100 AS HUGEINT)) AS revenue_cents,
           sum(nights) AS sum_nights,
           count(DISTINCT user_id) AS unique_guests,
           min(event_timestamp) AS first_booking_at, max(event_timestamp) AS last_booking_at
    FROM stg_bookings GROUP BY hotel_name, country
)
SELECT """ + _key("hotel_name") + """ AS hotel_id, hotel_name, country, total_bookings,
       CAST(total_revenue AS DECIMAL(20,2)) AS total_revenue,
       """ + _round_ratio("revenue_cents", "total_bookings * 100", 2, "DECIMAL(20,2)") + """ AS avg_booking_value,
       """ + _round_ratio("sum_nights", "total_bookings", 1, "DECIMAL(10,1)") + """ AS avg_nights,
       unique_guests, first_booking_at, last_booking_at
FROM hotel_stats
"""

DIM_PARTNERS = STAGING + """
, partner_stats AS (
    SELECT partner_id, partner_name, count(*) AS total_impressions,
           sum(bid_amount_usd) AS total_spend,
           sum(CAST(bid_amount_usd * 10000 AS HUGEINT)) AS spend_units,
           count(DISTINCT placement) AS placements_used, count(DISTINCT hotel_name) AS hotels_advertised,
           min(event_timestamp) AS first_impression_at, max(event_timestamp) AS last_impression_at
    FROM stg_ad_impressions GROUP BY partner_id, partner_name
)
SELECT partner_id, partner_name, total_impressions, CAST(total_spend AS DECIMAL(20,4)) AS total_spend,
       """ + _round_ratio("spend_units", "total_impressions * 10000", 4, "DECIMAL(20,4)") + """ AS avg_bid,
       placements_used, hotels_advertised, first_impression_at, last_impression_at
FROM partner_stats
"""


def _rollup(by: str, select: str) -> str:
    return STAGING + f"""
, sums AS (
    SELECT {by}, sum(impressions) AS impressions, sum(clicks) AS clicks, sum(bookings) AS bookings,
           CAST(sum(spend) AS DECIMAL(20,4)) AS spend, CAST(sum(revenue) AS DECIMAL(20,2)) AS revenue
    FROM fct_ad_performance GROUP BY {by}
),
ratios AS (
    SELECT *,
           {_round_ratio("clicks", "impressions", 4, "DECIMAL(10,4)")} AS ctr,
           CASE WHEN spend > 0
                THEN {_round_ratio("CAST(revenue * 100 AS HUGEINT) * 100", "CAST(spend * 10000 AS HUGEINT)", 2, "DECIMAL(20,2)")}
                ELSE CAST(0 AS DECIMAL(20,2)) END AS roas,
           CASE WHEN clicks > 0 THEN {_round_ratio("bookings", "clicks", 4, "DECIMAL(10,4)")} END AS conversion_rate
    FROM sums
)
SELECT {select} FROM ratios
"""


PARTNER_PERFORMANCE_ROLLUP = _rollup(
    "partner_id, partner_name",
    "partner_id, partner_name, impressions, clicks, ctr, spend, bookings, revenue, roas",
)
PLACEMENT_BOOKINGS_ROLLUP = _rollup(
    "placement", "placement, impressions, clicks, bookings, revenue, conversion_rate"
)
COUNTRY_HOTEL_REVENUE_ROLLUP = _rollup("country, hotel_name", "country, hotel_name, bookings, spend, revenue, roas")

PARTNER_CONVERSION_RATE = STAGING + """
SELECT partner_id, report_date, sum(clicks) AS clicks, sum(bookings) AS bookings,
       CASE WHEN sum(clicks) > 0 THEN CAST(sum(bookings) AS DOUBLE) / sum(clicks) END AS conversion_rate
FROM fct_ad_performance GROUP BY partner_id, report_date
"""

ROAS_RANKING = STAGING + """
SELECT row_number() OVER (ORDER BY roas DESC, report_date, partner_id NULLS LAST, partner_name NULLS LAST,
                          hotel_name NULLS LAST, country NULLS LAST, placement NULLS LAST,
                          performance_key, impressions, clicks, ctr, spend, bookings, revenue) AS rank_no,
       performance_key, partner_id, partner_name, hotel_name, country, placement, report_date, roas, revenue, spend
FROM fct_ad_performance
"""

NULL_BOOKING_IDS = """
SELECT booking_id, event_timestamp, user_id, hotel_name, total_price_usd, loaded_at
FROM raw_bookings WHERE booking_id IS NULL
"""

DUPLICATE_BOOKING_IDS = STAGING + """
SELECT booking_id AS unique_field, count(*) AS n_records
FROM stg_bookings WHERE booking_id IS NOT NULL GROUP BY booking_id HAVING count(*) > 1
"""

INVALID_ROOM_TYPES = STAGING + """
SELECT room_type AS value_field, count(*) AS n_records
FROM stg_bookings WHERE room_type IS NOT NULL AND room_type NOT IN ('Standard', 'Deluxe', 'Suite')
GROUP BY room_type
"""

ORPHAN_CLICKS = STAGING + """
SELECT c.impression_id AS from_field, c.click_id
FROM stg_ad_clicks c
WHERE c.impression_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stg_ad_impressions i WHERE i.impression_id = c.impression_id)
"""

CTR_OUT_OF_RANGE = STAGING + """
SELECT performance_key, partner_id, partner_name, hotel_name, country, placement, report_date, impressions, clicks, ctr
FROM fct_ad_performance WHERE NOT (ctr >= 0 AND ctr <= 1)
"""

CLICK_ROWCOUNT_BY_DAY = STAGING + """
, a AS (SELECT """ + _utc_date("event_timestamp") + """ AS click_date, count(*) AS count_a FROM stg_ad_clicks GROUP BY 1),
b AS (SELECT """ + _utc_date("click_timestamp") + """ AS click_date, count(*) AS count_b FROM clicks_enriched GROUP BY 1)
SELECT coalesce(a.click_date, b.click_date) AS click_date, count_a, count_b, count_a - count_b AS diff_count
FROM a FULL OUTER JOIN b ON a.click_date = b.click_date
"""

CLICKS_FEWER_THAN_IMPRESSIONS = STAGING + """
, a AS (SELECT partner_id, count(*) AS count_a FROM clicks_enriched GROUP BY 1),
b AS (SELECT partner_id, count(*) AS count_b FROM stg_ad_impressions GROUP BY 1)
SELECT a.partner_id, count_a, count_b,
       CAST(CASE WHEN count_a > count_b THEN count_a - count_b WHEN count_a = count_b THEN 1 ELSE 0 END AS BIGINT)
         AS row_count_delta
FROM a JOIN b ON a.partner_id IS NOT DISTINCT FROM b.partner_id
"""

CLICK_IMPRESSION_CARDINALITY = STAGING + """
, a AS (SELECT impression_id AS value, count(*) AS num_rows FROM stg_ad_clicks WHERE impression_id IS NOT NULL GROUP BY 1),
b AS (SELECT impression_id AS value, count(*) AS num_rows FROM stg_ad_impressions WHERE impression_id IS NOT NULL GROUP BY 1)
SELECT 'clicks' AS side, * FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT 'impressions' AS side, * FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
"""

STAY_DATES_ORDERED = STAGING + """
SELECT booking_id, check_in_date, check_out_date, nights FROM stg_bookings WHERE NOT (check_out_date > check_in_date)
"""

HOTELS_WITH_PRICED_BOOKING = """
SELECT hotel_name, count(total_price_usd) AS n_priced FROM raw_bookings GROUP BY hotel_name
HAVING count(total_price_usd) = 0
"""

PARTNER_BID_NOT_CONSTANT = STAGING + """
SELECT partner_id, count(DISTINCT bid_amount_usd) AS distinct_bids FROM stg_ad_impressions GROUP BY partner_id
HAVING count(DISTINCT bid_amount_usd) = 1
"""

CONVERTING_CLICKS_HAVE_BOOKINGS = STAGING + """
SELECT c.booking_id AS from_field, c.click_id
FROM stg_ad_clicks c
WHERE c.led_to_booking AND c.event_timestamp < TIMESTAMPTZ '2025-11-30 00:00:00+00' AND c.booking_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stg_bookings b WHERE b.booking_id = c.booking_id)
"""

LOADED_AT_FILL_RATE = """
SELECT partner_id, CAST(count(loaded_at) AS DOUBLE) / count(*) AS not_null_proportion
FROM ad_impressions GROUP BY partner_id
HAVING NOT (CAST(count(loaded_at) AS DOUBLE) / count(*) >= 0.97 AND CAST(count(loaded_at) AS DOUBLE) / count(*) <= 1)
"""

BANNED_PAYMENT_METHODS = STAGING + """
SELECT DISTINCT payment_method FROM stg_bookings WHERE payment_method IN ('crypto', 'cash', 'gift_card')
"""

OVERLAPPING_USER_STAYS = STAGING + """
, ordered AS (
    SELECT user_id, booking_id, check_in_date, check_out_date,
           lead(check_in_date) OVER w AS next_check_in,
           lead(1) OVER w IS NULL AS is_last
    FROM stg_bookings
    WINDOW w AS (PARTITION BY user_id ORDER BY check_in_date NULLS LAST, check_out_date NULLS LAST, booking_id NULLS LAST)
),
flags AS (
    SELECT user_id, booking_id, check_in_date, check_out_date, next_check_in,
           coalesce(check_in_date < check_out_date, false) AS valid_range,
           CASE WHEN is_last THEN true ELSE coalesce(check_out_date <= next_check_in, false) END AS fits_next
    FROM ordered
)
SELECT * FROM flags WHERE NOT valid_range OR NOT fits_next
"""

DUPLICATE_FACT_GRAIN = STAGING + """
SELECT partner_id, hotel_name, placement, report_date, count(*) AS n_records
FROM fct_ad_performance GROUP BY partner_id, hotel_name, placement, report_date HAVING count(*) > 1
"""

PARTNER_FEED_RECENCY = STAGING + """
SELECT partner_id, max(event_timestamp) AS most_recent, TIMESTAMPTZ '2025-11-27 00:00:00+00' AS threshold
FROM stg_ad_impressions GROUP BY partner_id
HAVING max(event_timestamp) < TIMESTAMPTZ '2025-11-27 00:00:00+00'
"""

NEW_IMPRESSIONS_SINCE_TARGET = STAGING + """
SELECT * FROM stg_ad_impressions WHERE event_timestamp > TIMESTAMPTZ '2025-11-15 00:00:00+00'
"""

_RAW_BOOKING_COLUMNS = (
    "booking_id, event_timestamp, user_id, hotel_name, room_type, check_in_date, check_out_date, "
    "total_price_usd, payment_method, country, loaded_at"
)
_TIE_BREAK = (
    "booking_id, user_id NULLS LAST, hotel_name NULLS LAST, room_type NULLS LAST, check_in_date NULLS LAST, "
    "check_out_date NULLS LAST, payment_method NULLS LAST, country NULLS LAST"
)

DEDUPLICATE_RAW_BOOKINGS = f"""
SELECT {_RAW_BOOKING_COLUMNS} FROM (
    SELECT *, row_number() OVER (
        PARTITION BY booking_id
        ORDER BY loaded_at DESC NULLS LAST, total_price_usd DESC NULLS LAST, event_timestamp DESC NULLS LAST,
                 {_TIE_BREAK}) AS rn
    FROM raw_bookings)
WHERE rn = 1
"""

_FIRST_LOADED = f"""
    SELECT {_RAW_BOOKING_COLUMNS} FROM (
        SELECT *, row_number() OVER (
            PARTITION BY booking_id
            ORDER BY loaded_at NULLS FIRST, total_price_usd NULLS LAST, event_timestamp NULLS LAST,
                     {_TIE_BREAK}) AS rn
        FROM raw_bookings WHERE booking_id IS NOT NULL)
    WHERE rn = 1
"""

RAW_BOOKINGS_APPEND = _FIRST_LOADED

MERGE_BOOKING_CORRECTIONS = f"""
WITH app AS ({_FIRST_LOADED}),
lat AS (
    SELECT {_RAW_BOOKING_COLUMNS} FROM (
        SELECT *, row_number() OVER (
            PARTITION BY booking_id
            ORDER BY loaded_at DESC NULLS LAST, total_price_usd DESC NULLS LAST, event_timestamp DESC NULLS LAST,
                     {_TIE_BREAK}) AS rn
        FROM raw_bookings WHERE booking_id IS NOT NULL)
    WHERE rn = 1
)
SELECT lat.* FROM lat JOIN app ON lat.booking_id = app.booking_id WHERE lat.loaded_at > app.loaded_at
UNION ALL
SELECT app.* FROM app JOIN lat ON lat.booking_id = app.booking_id WHERE NOT coalesce(lat.loaded_at > app.loaded_at, false)
"""


def _count_check(name: str, layer: str, sql: str, warn: str = "<> 0", error: str = "<> 0") -> str:
    return (
        f"SELECT '{name}' AS check_name, '{layer}' AS layer, CAST(failures AS BIGINT) AS failures, "
        f"failures {warn} AS should_warn, failures {error} AS should_error FROM (SELECT count(*) AS failures FROM ({sql}))"
    )


def _nn(table: str, col: str) -> str:
    return f"SELECT * FROM {table} WHERE {col} IS NULL"


def _uq(table: str, col: str) -> str:
    return f"SELECT {col} FROM {table} WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1"


_CHECKS = STAGING + """
, dim_hotels AS (SELECT """ + _key("hotel_name") + """ AS hotel_id, hotel_name FROM stg_bookings GROUP BY hotel_name, country),
dim_partners AS (SELECT partner_id FROM stg_ad_impressions GROUP BY partner_id, partner_name),
checks AS (
""" + "\nUNION ALL\n".join(
    [
        _count_check("not_null_raw_bookings_booking_id", "raw", _nn("raw_bookings", "booking_id")),
        _count_check("unique_raw_bookings_booking_id", "raw", _uq("raw_bookings", "booking_id")),
        _count_check("not_null_raw_bookings_total_price_usd", "raw", _nn("raw_bookings", "total_price_usd")),
        _count_check("not_null_ad_impressions_impression_id", "raw", _nn("ad_impressions", "impression_id")),
        _count_check("unique_ad_impressions_impression_id", "raw", _uq("ad_impressions", "impression_id")),
        _count_check("not_null_ad_clicks_click_id", "raw", _nn("ad_clicks", "click_id")),
        _count_check("unique_ad_clicks_click_id", "raw", _uq("ad_clicks", "click_id")),
        _count_check("not_null_stg_bookings_booking_id", "staging", _nn("stg_bookings", "booking_id")),
        _count_check("unique_stg_bookings_booking_id", "staging", _uq("stg_bookings", "booking_id")),
        _count_check(
            "accepted_values_stg_bookings_room_type",
            "staging",
            "SELECT room_type FROM stg_bookings WHERE room_type NOT IN ('Standard', 'Deluxe', 'Suite') GROUP BY 1",
        ),
        _count_check(
            "accepted_values_stg_bookings_payment_method",
            "staging",
            "SELECT payment_method FROM stg_bookings"
            " WHERE payment_method NOT IN ('credit_card', 'paypal', 'debit_card') GROUP BY 1",
        ),
        _count_check("not_null_stg_ad_impressions_impression_id", "staging", _nn("stg_ad_impressions", "impression_id")),
        _count_check("unique_stg_ad_impressions_impression_id", "staging", _uq("stg_ad_impressions", "impression_id")),
        _count_check("not_null_stg_ad_clicks_click_id", "staging", _nn("stg_ad_clicks", "click_id")),
        _count_check("unique_stg_ad_clicks_click_id", "staging", _uq("stg_ad_clicks", "click_id")),
        _count_check(
            "relationships_stg_ad_clicks_impression_id",
            "staging",
            "SELECT c.impression_id FROM stg_ad_clicks c WHERE c.impression_id IS NOT NULL AND NOT EXISTS "
            "(SELECT 1 FROM stg_ad_impressions i WHERE i.impression_id = c.impression_id)",
        ),
        _count_check("not_null_fct_ad_performance_performance_key", "marts", _nn("fct_ad_performance", "performance_key")),
        _count_check("unique_fct_ad_performance_performance_key", "marts", _uq("fct_ad_performance", "performance_key")),
        _count_check(
            "accepted_range_fct_ad_performance_ctr", "marts", "SELECT * FROM fct_ad_performance WHERE NOT (ctr >= 0 AND ctr <= 1)"
        ),
        _count_check(
            "accepted_range_fct_ad_performance_revenue", "marts", "SELECT * FROM fct_ad_performance WHERE NOT (revenue >= 0)"
        ),
        _count_check("accepted_range_fct_ad_performance_roas", "marts", "SELECT * FROM fct_ad_performance WHERE NOT (roas >= 0)"),
        _count_check("not_null_dim_hotels_hotel_id", "marts", _nn("dim_hotels", "hotel_id")),
        _count_check("unique_dim_hotels_hotel_id", "marts", _uq("dim_hotels", "hotel_id")),
        _count_check("not_null_dim_hotels_hotel_name", "marts", _nn("dim_hotels", "hotel_name")),
        _count_check("not_null_dim_partners_partner_id", "marts", _nn("dim_partners", "partner_id")),
        _count_check("unique_dim_partners_partner_id", "marts", _uq("dim_partners", "partner_id")),
    ]
) + "\n)\n"

AD_QUALITY_CHECKS = _CHECKS + "SELECT * FROM checks"

GATED_AD_BUILD = _CHECKS + """
SELECT * FROM checks
WHERE layer IN ('raw', 'staging')
   OR NOT EXISTS (SELECT 1 FROM checks WHERE layer IN ('raw', 'staging') AND should_error)
"""

AD_CHECKS_WITH_THRESHOLDS = STAGING + """
SELECT check_name, failures, should_warn, should_error FROM (
""" + "\nUNION ALL\n".join(
    [
        _count_check("unique_stg_bookings_booking_id", "", _uq("stg_bookings", "booking_id"), "> 0", "> 1000"),
        _count_check(
            "not_null_raw_bookings_hotel_name",
            "",
            "SELECT * FROM raw_bookings WHERE loaded_at IS NOT NULL AND hotel_name IS NULL",
            "> 0",
            "> 10000",
        ),
        _count_check(
            "relationships_stg_ad_clicks_impression_id",
            "",
            "SELECT c.impression_id FROM stg_ad_clicks c WHERE c.impression_id IS NOT NULL AND NOT EXISTS "
            "(SELECT 1 FROM stg_ad_impressions i WHERE i.impression_id = c.impression_id)",
            "<> 0",
            "<> 0 AND false",
        ),
        _count_check(
            "accepted_range_stg_ad_impressions_bid_amount_usd",
            "",
            "SELECT * FROM stg_ad_impressions WHERE placement = 'checkout'"
            " AND NOT (bid_amount_usd >= 0.05 AND bid_amount_usd <= 5)",
        ),
    ]
) + "\n)"

ROOM_TYPE_VALUES = STAGING + """
SELECT row_number() OVER (ORDER BY n_records DESC, value NULLS LAST) AS rank_no, value, n_records
FROM (SELECT room_type AS value, count(*) AS n_records FROM stg_bookings GROUP BY room_type)
"""

ROOM_TYPE_PIVOT = STAGING + """
SELECT hotel_name,
       CAST(sum(CASE WHEN room_type = 'Standard' THEN 1 ELSE 0 END) AS BIGINT) AS standard,
       CAST(sum(CASE WHEN room_type = 'Deluxe' THEN 1 ELSE 0 END) AS BIGINT) AS deluxe,
       CAST(sum(CASE WHEN room_type = 'Suite' THEN 1 ELSE 0 END) AS BIGINT) AS suite
FROM stg_bookings GROUP BY hotel_name
"""

AD_TABLES_UNION = """
SELECT 'ad_clicks' AS source_relation, click_id, impression_id, event_timestamp, user_id, booking_id, loaded_at,
       CAST(NULL AS VARCHAR) AS partner_id, CAST(NULL AS VARCHAR) AS partner_name, CAST(NULL AS VARCHAR) AS placement,
       CAST(NULL AS VARCHAR) AS hotel_name, CAST(NULL AS VARCHAR) AS country, CAST(NULL AS DECIMAL(10,4)) AS bid_amount_usd
FROM ad_clicks
UNION ALL
SELECT 'ad_impressions', NULL, impression_id, event_timestamp, NULL, NULL, loaded_at,
       partner_id, partner_name, placement, hotel_name, country, bid_amount_usd
FROM ad_impressions
"""

FACT_METRICS_UNPIVOT = STAGING + "\nUNION ALL\n".join(
    f"SELECT performance_key, report_date, '{m}' AS field_name, CAST({m} AS VARCHAR) AS value FROM fct_ad_performance"
    for m in ("impressions", "clicks", "ctr", "spend", "bookings", "revenue", "roas")
)

NIGHTLY_OCCUPANCY = STAGING + """
, nights AS (
    SELECT hotel_name, CAST(d AS DATE) AS stay_date, CAST(total_price_usd AS DOUBLE) / nights AS per_night
    FROM stg_bookings,
         unnest(generate_series(CAST(check_in_date AS TIMESTAMP),
                                CAST(check_in_date AS TIMESTAMP) + (nights - 1) * INTERVAL 1 DAY,
                                INTERVAL 1 DAY)) AS t(d)
    WHERE nights >= 1
)
SELECT hotel_name, stay_date, count(*) AS rooms_booked, sum(per_night) AS revenue_nights
FROM nights GROUP BY hotel_name, stay_date
"""

HOTEL_DAILY_REVENUE_FILLED = STAGING + """
, spine AS (
    SELECT CAST(d AS DATE) AS date_day
    FROM unnest(generate_series(TIMESTAMP '2025-09-01', TIMESTAMP '2025-11-30', INTERVAL 1 DAY)) AS t(d)
),
listed AS (SELECT DISTINCT hotel_name FROM hotels),
daily AS (
    SELECT """ + _utc_date("event_timestamp") + """ AS date_day, hotel_name, count(*) AS bookings,
           sum(total_price_usd) AS revenue
    FROM stg_bookings GROUP BY 1, 2
)
SELECT s.date_day, l.hotel_name, CAST(coalesce(d.bookings, 0) AS BIGINT) AS bookings,
       CAST(coalesce(d.revenue, 0) AS DECIMAL(20,2)) AS revenue
FROM spine s CROSS JOIN listed l
LEFT JOIN daily d ON d.date_day = s.date_day AND d.hotel_name = l.hotel_name
"""

BOOKING_SURROGATE_KEYS = STAGING + """
SELECT booking_id, user_id, hotel_name, """ + _key("booking_id", "user_id", "hotel_name") + """ AS booking_key
FROM stg_bookings
"""

BOOKING_PRICE_HISTOGRAM = STAGING + """
SELECT CAST(least(ceil(total_price_usd / 100), 13) + CASE WHEN total_price_usd % 100 = 0 THEN 1 ELSE 0 END AS BIGINT)
         AS bucket,
       count(*) AS n_bookings, CAST(sum(total_price_usd) AS DECIMAL(20,2)) AS revenue
FROM stg_bookings GROUP BY 1
"""

NEARBY_HOTEL_PAIRS = """
SELECT * FROM (
    SELECT a.hotel_id AS hotel_id_a, a.hotel_name AS hotel_name_a, b.hotel_id AS hotel_id_b, b.hotel_name AS hotel_name_b,
           2 * 3961 * asin(sqrt(pow(sin(radians((b.latitude - a.latitude) / 2)), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians((b.longitude - a.longitude) / 2)), 2)))
             * 1.60934 AS distance_km
    FROM hotels a JOIN hotels b ON a.hotel_id < b.hotel_id
    WHERE a.latitude IS NOT NULL AND a.longitude IS NOT NULL AND b.latitude IS NOT NULL AND b.longitude IS NOT NULL
) WHERE distance_km <= 10
"""

_HOST = "split_part(split_part(replace(replace(replace(url, 'android-app://', ''), 'http://', ''), 'https://', ''), '/', 1), '?', 1)"

LANDING_TRAFFIC_BY_HOST = f"""
SELECT {_HOST} AS host, count(*) AS hits, count(DISTINCT click_id) AS clicks FROM landing_hits GROUP BY 1
"""

LANDING_TRAFFIC_BY_PATH = """
SELECT CASE WHEN strpos(s, '/') > 0 THEN split_part(substr(s, strpos(s, '/') + 1), '?', 1)
            WHEN strpos(s, '?') > 0 THEN ''
            ELSE s END AS path,
       count(*) AS hits
FROM (SELECT replace(replace(url, 'http://', ''), 'https://', '') AS s FROM landing_hits)
GROUP BY 1
"""

CLICKS_BY_UTM_SOURCE = """
SELECT CASE WHEN strpos(url, 'utm_source=') > 0
            THEN nullif(split_part(substr(url, strpos(url, 'utm_source=') + 11), '&', 1), '') END AS utm_source,
       count(*) AS hits, count(DISTINCT click_id) AS clicks
FROM landing_hits GROUP BY 1
"""

BOOKINGS_SELECT_STAR = STAGING + """
SELECT booking_id AS b_booking_id, event_timestamp AS b_event_timestamp, hotel_name AS b_hotel_name,
       room_type AS b_room_type, check_in_date AS b_check_in_date, check_out_date AS b_check_out_date,
       nights AS b_nights, total_price_usd AS b_total_price_usd, payment_method AS b_payment_method,
       country AS b_country, loaded_at AS b_loaded_at
FROM stg_bookings
"""

HOTEL_GEO_BOOKINGS = STAGING + """
SELECT b.booking_id, h.hotel_id, h.city, h.latitude, h.longitude, b.total_price_usd
FROM stg_bookings b JOIN hotels h ON b.hotel_name = h.hotel_name AND b.country = h.country
"""


def _fact_ctes(name: str, report: str, attribution: str) -> str:
    """CTEs ending in ``name``: the daily fact over impressions ``report``, attributing against ``attribution``."""
    return f"""
{name}_ce AS (
    SELECT c.click_id, c.impression_id, c.booking_id, c.led_to_booking
    FROM stg_ad_clicks c JOIN {attribution} i ON c.impression_id = i.impression_id
),
{name}_joined AS (
    SELECT ce.click_id, ce.led_to_booking, b.total_price_usd AS booking_revenue
    FROM {name}_ce ce LEFT JOIN stg_bookings b ON ce.booking_id = b.booking_id
),
{name}_funnel AS (
    SELECT i.*, c.click_id, c.led_to_booking, c.booking_id, j.booking_revenue
    FROM {report} i
    LEFT JOIN stg_ad_clicks c ON c.impression_id = i.impression_id
    LEFT JOIN {name}_joined j ON j.click_id = c.click_id
),
{name}_daily AS (
    SELECT partner_id, partner_name, hotel_name, country, placement,
           {_utc_date("event_timestamp")} AS report_date,
           count(DISTINCT impression_id) AS impressions, count(DISTINCT click_id) AS clicks,
           sum(bid_amount_usd) AS spend,
           count(DISTINCT CASE WHEN led_to_booking THEN booking_id END) AS bookings,
           coalesce(sum(booking_revenue), 0) AS revenue
    FROM {name}_funnel GROUP BY ALL
),
{name} AS (
    SELECT {_key("partner_id", "hotel_name", "placement", "report_date")} AS performance_key,
           partner_id, partner_name, hotel_name, country, placement, report_date, impressions, clicks,
           {_round_ratio("clicks", "impressions", 4, "DECIMAL(10,4)")} AS ctr,
           CAST(spend AS DECIMAL(20,4)) AS spend, bookings, CAST(revenue AS DECIMAL(20,2)) AS revenue,
           CASE WHEN spend > 0
                THEN {_round_ratio("CAST(revenue * 100 AS HUGEINT) * 100", "CAST(spend * 10000 AS HUGEINT)", 2, "DECIMAL(20,2)")}
                ELSE CAST(0 AS DECIMAL(20,2)) END AS roas
    FROM {name}_daily
)"""


_INCREMENTAL = STAGING + """
, earlier_impressions AS (
    SELECT * FROM stg_ad_impressions WHERE event_timestamp < TIMESTAMPTZ '2025-11-01 00:00:00+00'
),""" + _fact_ctes("target", "earlier_impressions", "earlier_impressions") + """,
bound AS (SELECT CAST(max(report_date) AS TIMESTAMP) AT TIME ZONE 'UTC' AS b FROM target),
new_impressions AS (
    SELECT * FROM stg_ad_impressions WHERE event_timestamp > (SELECT b FROM bound)
),""" + _fact_ctes("fact_update", "new_impressions", "stg_ad_impressions") + """,
merged AS (
    SELECT * FROM target WHERE performance_key NOT IN (SELECT performance_key FROM fact_update)
    UNION ALL
    SELECT * FROM fact_update
)
"""

FCT_AD_PERFORMANCE_INCREMENTAL = _INCREMENTAL + "SELECT * FROM merged"

INCREMENTAL_EQUALS_FULL = _INCREMENTAL + """
SELECT 'a_minus_b' AS which_diff, * FROM (SELECT * FROM merged EXCEPT SELECT * FROM fct_ad_performance)
UNION ALL
SELECT 'b_minus_a' AS which_diff, * FROM (SELECT * FROM fct_ad_performance EXCEPT SELECT * FROM merged)
"""

_LOADED = "coalesce(loaded_at, event_timestamp) < TIMESTAMPTZ '2025-11-01 00:00:00+00'"

INCREMENTAL_LATE_CLICKS = f"""
WITH target AS (
    WITH raw_bookings AS (SELECT * FROM main.raw_bookings WHERE {_LOADED}),
    ad_impressions AS (SELECT * FROM main.ad_impressions WHERE {_LOADED}),
    ad_clicks AS (SELECT * FROM main.ad_clicks WHERE {_LOADED}),
    {STAGING.strip().removeprefix("WITH ")}
    SELECT * FROM fct_ad_performance
),
everything AS ({STAGING} SELECT * FROM fct_ad_performance),
updates AS (SELECT * FROM everything WHERE report_date >= (SELECT max(report_date) - 7 FROM target))
SELECT * FROM target WHERE performance_key NOT IN (SELECT performance_key FROM updates)
UNION ALL
SELECT * FROM updates
"""

REPORT_FILTER_VALUES = STAGING + """
SELECT 'country' AS filter_name, row_number() OVER (ORDER BY sum(total_price_usd) DESC, country NULLS LAST) AS rank_no,
       country AS value, false AS is_default
FROM stg_bookings GROUP BY country
UNION ALL
SELECT 'placement', row_number() OVER (ORDER BY sum(bid_amount_usd) DESC, placement NULLS LAST), placement, false
FROM stg_ad_impressions GROUP BY placement
UNION ALL
SELECT 'partner', row_number() OVER (ORDER BY partner_name NULLS LAST), partner_name, false
FROM stg_ad_impressions WHERE event_timestamp >= TIMESTAMPTZ '2025-11-01 00:00:00+00' GROUP BY partner_name
UNION ALL
VALUES ('channel', 1, 'paid', true), ('channel', 2, 'organic', true)
"""
