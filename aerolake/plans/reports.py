"""Report jobs over the raw inputs: flights, bookings and weather replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake import schemas
from aerolake.operators import booking_reports as BR
from aerolake.operators import conform as K
from aerolake.operators import flight_reports as FR
from aerolake.operators import weather as W
from aerolake.plans.common import Inputs
from aerolake.plans.star import gold_flight_rows

# ---- flights -----------------------------------------------------------------------


def carrier_delay_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = Inputs(spark, source_dir)
    return FR.carrier_delay_summary(raw.flight_legs, raw.carriers)


def airport_monthly_departure_delays(spark: SparkSession, source_dir: str) -> DataFrame:
    return FR.airport_monthly_departure_delays(Inputs(spark, source_dir).flight_legs)


def route_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return FR.route_performance(Inputs(spark, source_dir).flight_legs)


def cancellation_reasons_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return FR.cancellation_reasons_by_month(Inputs(spark, source_dir).flight_legs)


def delay_cause_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    return FR.delay_cause_breakdown(Inputs(spark, source_dir).flight_legs)


def hourly_delay_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return FR.hourly_delay_profile(Inputs(spark, source_dir).flight_legs)


def top_delayed_routes(spark: SparkSession, source_dir: str, k: int = 10,
                       min_flights: int = 50) -> DataFrame:
    return FR.top_delayed_routes(Inputs(spark, source_dir).flight_legs, k, min_flights)


def early_arrival_rate_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return FR.early_arrival_rate_daily(Inputs(spark, source_dir).flight_legs)


def tail_number_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    return FR.tail_number_utilization(Inputs(spark, source_dir).flight_legs)


def flight_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return FR.flight_quality_profile(Inputs(spark, source_dir).flight_legs)


def flight_repeat_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return FR.flight_repeat_audit(Inputs(spark, source_dir).flight_legs)


def approx_delay_percentiles_by_carrier(spark: SparkSession, source_dir: str) -> DataFrame:
    return FR.approx_delay_percentiles_by_carrier(Inputs(spark, source_dir).flight_legs)


def flight_page(spark: SparkSession, source_dir: str, page: int = 1, size: int = 10000) -> DataFrame:
    """One page of gold flights in id order: ids (page-1)*size+1 .. page*size.

    Ids are dense and follow from counts of blocks of flights, so only the blocks
    that the page touches are sorted and numbered.
    """
    lo = (page - 1) * size + 1
    hi = page * size
    return (gold_flight_rows(spark, source_dir, between=(lo, hi))
            .select("id", "year", "month", "day", "carrier_code", "flight_number",
                    "origin_airport", "destination_airport", "scheduled_departure"))


# ---- bookings ----------------------------------------------------------------------


def booking_revenue_by_fare_type(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = Inputs(spark, source_dir)
    return BR.booking_revenue_by_fare_type(raw.bookings, raw.tickets)


def loyalty_revenue_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = Inputs(spark, source_dir)
    return BR.loyalty_revenue_summary(raw.bookings, raw.passengers)


def payment_status_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = Inputs(spark, source_dir)
    return BR.payment_status_summary(raw.bookings, raw.payments)


def booking_lead_time_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return BR.booking_lead_time_distribution(Inputs(spark, source_dir).bookings)


def orphan_booking_keys_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = Inputs(spark, source_dir)
    flight_count = raw.flight_legs.count()
    return BR.orphan_booking_keys_audit(raw.bookings, raw.passengers, raw.tickets, raw.payments,
                                        flight_count)


def booking_duplicates_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return BR.booking_duplicates_report(Inputs(spark, source_dir).bookings)


def frequent_flyers_top(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    raw = Inputs(spark, source_dir)
    return BR.frequent_flyers_top(raw.bookings, raw.passengers, k)


def approx_daily_unique_passengers(spark: SparkSession, source_dir: str) -> DataFrame:
    return BR.approx_daily_unique_passengers(Inputs(spark, source_dir).bookings)


def daily_booking_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return BR.daily_booking_volume(Inputs(spark, source_dir).bookings)


def booking_flight_enrichment(spark: SparkSession, source_dir: str) -> DataFrame:
    from aerolake.operators.bronze import calendar_dimension
    raw = Inputs(spark, source_dir)
    return BR.booking_flight_enrichment(
        K.conform_booking(raw.bookings), gold_flight_rows(spark, source_dir),
        K.conform_passenger(raw.passengers), K.conform_ticket(raw.tickets),
        K.conform_payment(raw.payments),
        K.conform_date(calendar_dimension(spark, "2015-01-01", "2015-12-31")))


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of every input table, repeats and all-null rows included."""
    names = ["flight_legs", "airports", "carriers", "weather_replies", "passengers", "tickets",
             "payments", "bookings", "booking_events", "training_runs"]
    raw = Inputs(spark, source_dir)
    parts = [getattr(raw, n).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("table_name"), "row_count") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---- weather -----------------------------------------------------------------------


def weather_reply_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    return W.reply_parse_report(Inputs(spark, source_dir).weather_replies)


def weather_reply_retry_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return W.reply_retry_audit(Inputs(spark, source_dir).weather_replies)


def weather_request_plan(spark: SparkSession, source_dir: str, days: int = 79,
                         seed: int = 42) -> DataFrame:
    return W.weather_request_plan(spark, Inputs(spark, source_dir).airports, days, seed)


# ---- reference SQL (DuckDB dialect) over the raw tables, used to test the jobs ----------

_CLEAN_FLIGHTS = """
WITH f AS (
  SELECT *,
    CASE WHEN isnan(DEPARTURE_DELAY) THEN NULL ELSE DEPARTURE_DELAY END AS dep,
    CASE WHEN isnan(ARRIVAL_DELAY) THEN NULL ELSE ARRIVAL_DELAY END AS arr
  FROM flight_legs)
"""

CARRIER_DELAY_SUMMARY_SQL = _CLEAN_FLIGHTS + """
SELECT f.AIRLINE AS carrier_code, c.AIRLINE AS carrier_name, count(*) AS flights,
       count(*) FILTER (WHERE CANCELLED = 1) AS cancelled,
       count(*) FILTER (WHERE DIVERTED = 1) AS diverted,
       avg(dep) AS avg_departure_delay,
       avg(CASE WHEN dep > 10 THEN 1.0 ELSE 0.0 END) FILTER (WHERE dep IS NOT NULL) AS delayed_share
FROM f LEFT JOIN carriers c ON f.AIRLINE = c.IATA_CODE
GROUP BY f.AIRLINE, c.AIRLINE
"""

AIRPORT_MONTHLY_DEPARTURE_DELAYS_SQL = _CLEAN_FLIGHTS + """
SELECT ORIGIN_AIRPORT AS origin_airport, YEAR AS year, MONTH AS month, count(*) AS departures,
       count(*) FILTER (WHERE dep > 10) AS delayed_departures, avg(dep) AS avg_departure_delay
FROM f GROUP BY ALL
"""

ROUTE_PERFORMANCE_SQL = _CLEAN_FLIGHTS + """
SELECT ORIGIN_AIRPORT AS origin_airport, DESTINATION_AIRPORT AS destination_airport,
       count(*) AS flights, count(*) FILTER (WHERE CANCELLED = 1) AS cancelled,
       avg(DISTANCE) AS avg_distance, avg(arr) AS avg_arrival_delay
FROM f GROUP BY ALL
"""

CANCELLATION_REASONS_BY_MONTH_SQL = """
WITH m AS (SELECT YEAR, MONTH, count(*) AS month_flights FROM flight_legs GROUP BY ALL),
     c AS (SELECT YEAR, MONTH, CANCELLATION_REASON, count(*) AS cancellations
           FROM flight_legs WHERE CANCELLED = 1 GROUP BY ALL)
SELECT c.YEAR AS year, c.MONTH AS month, c.CANCELLATION_REASON AS cancellation_reason,
       c.cancellations, m.month_flights, c.cancellations / m.month_flights AS cancel_rate
FROM c JOIN m ON c.YEAR IS NOT DISTINCT FROM m.YEAR AND c.MONTH IS NOT DISTINCT FROM m.MONTH
"""

DELAY_CAUSE_BREAKDOWN_SQL = """
WITH f AS (SELECT AIRLINE,
  CASE WHEN isnan(AIR_SYSTEM_DELAY) THEN NULL ELSE AIR_SYSTEM_DELAY END AS a,
  CASE WHEN isnan(SECURITY_DELAY) THEN NULL ELSE SECURITY_DELAY END AS s,
  CASE WHEN isnan(AIRLINE_DELAY) THEN NULL ELSE AIRLINE_DELAY END AS l,
  CASE WHEN isnan(LATE_AIRCRAFT_DELAY) THEN NULL ELSE LATE_AIRCRAFT_DELAY END AS la,
  CASE WHEN isnan(WEATHER_DELAY) THEN NULL ELSE WEATHER_DELAY END AS w FROM flight_legs)
SELECT AIRLINE AS carrier_code,
  count(*) FILTER (WHERE a IS NOT NULL OR s IS NOT NULL OR l IS NOT NULL OR la IS NOT NULL
                   OR w IS NOT NULL) AS flights_with_causes,
  coalesce(sum(a), 0.0) AS air_system_minutes, coalesce(sum(s), 0.0) AS security_minutes,
  coalesce(sum(l), 0.0) AS airline_minutes, coalesce(sum(la), 0.0) AS late_aircraft_minutes,
  coalesce(sum(w), 0.0) AS weather_minutes
FROM f GROUP BY AIRLINE
"""

HOURLY_DELAY_PROFILE_SQL = _CLEAN_FLIGHTS + """
SELECT CAST((floor(SCHEDULED_DEPARTURE / 100) % 24 + 24) % 24 AS INTEGER) AS dep_hour,
       count(*) AS flights, avg(dep) AS avg_departure_delay,
       avg(CASE WHEN dep > 10 THEN 1.0 ELSE 0.0 END) FILTER (WHERE dep IS NOT NULL) AS delayed_share
FROM f WHERE CANCELLED IS NOT NULL AND DIVERTED IS NOT NULL AND CANCELLED <> 1 AND DIVERTED <> 1
GROUP BY 1
"""

TOP_DELAYED_ROUTES_SQL = _CLEAN_FLIGHTS + """
, r AS (SELECT ORIGIN_AIRPORT AS origin_airport, DESTINATION_AIRPORT AS destination_airport,
              count(*) AS flights, avg(dep) AS avg_departure_delay
       FROM f WHERE CANCELLED IS NOT NULL AND DIVERTED IS NOT NULL AND CANCELLED <> 1
         AND DIVERTED <> 1 AND dep IS NOT NULL
       GROUP BY ALL HAVING count(*) >= 50)
SELECT CAST(row_number() OVER (ORDER BY avg_departure_delay DESC, origin_airport, destination_airport)
            AS INTEGER) AS rank, *
FROM r ORDER BY rank LIMIT 10
"""

EARLY_ARRIVAL_RATE_DAILY_SQL = _CLEAN_FLIGHTS + """
, d AS (SELECT try_cast(printf('%04d-%02d-%02d', YEAR, MONTH, DAY) AS DATE) AS flight_date, arr
        FROM f)
SELECT flight_date, count(*) AS flights, count(arr) AS known_arrivals,
       count(*) FILTER (WHERE arr < 0) AS early_arrivals,
       CASE WHEN count(arr) > 0 THEN (count(*) FILTER (WHERE arr < 0)) / count(arr) END AS early_share
FROM d WHERE flight_date IS NOT NULL GROUP BY flight_date
"""

TAIL_NUMBER_UTILIZATION_SQL = """
WITH d AS (SELECT trim(TAIL_NUMBER, ' ') AS tail_number, DISTANCE,
                  try_cast(printf('%04d-%02d-%02d', YEAR, MONTH, DAY) AS DATE) AS fd
           FROM flight_legs WHERE TAIL_NUMBER IS NOT NULL AND coalesce(CANCELLED <> 1, TRUE))
SELECT tail_number, count(*) AS legs, CAST(sum(DISTANCE) AS BIGINT) AS miles,
       count(DISTINCT fd) AS active_days, min(fd) AS first_date, max(fd) AS last_date
FROM d GROUP BY tail_number
"""

_FLIGHT_COLUMNS = ", ".join(f.name for f in schemas.FLIGHT_LEGS.fields)

FLIGHT_REPEAT_AUDIT_SQL = f"""
WITH d AS (SELECT *, try_cast(printf('%04d-%02d-%02d', YEAR, MONTH, DAY) AS DATE) AS flight_date
           FROM flight_legs),
     g AS (SELECT flight_date, count(*) AS c FROM d WHERE flight_date IS NOT NULL
           GROUP BY flight_date, {_FLIGHT_COLUMNS})
SELECT flight_date, CAST(sum(c) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(c) - count(*) AS BIGINT) AS repeated_rows
FROM g GROUP BY flight_date
"""

FLIGHT_QUALITY_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{f.name}' AS column_name, count(*) AS rows, count(*) - count({f.name}) AS nulls, "
    + (f"count(*) FILTER (WHERE isnan({f.name})) AS nans" if f.dataType.typeName() == "double"
       else "CAST(0 AS BIGINT) AS nans")
    + " FROM flight_legs"
    for f in schemas.FLIGHT_LEGS.fields)

BOOKING_REVENUE_BY_FARE_TYPE_SQL = """
SELECT t.faretype AS fare_type, t.bookingclass AS booking_class, count(*) AS bookings,
       CAST(sum(b.basefareamount) AS BIGINT) AS base_fare_total,
       CAST(sum(b.netsalesamount) AS BIGINT) AS net_sales_total,
       sum(b.netsalesamount) / count(*) AS avg_net_sales
FROM bookings b LEFT JOIN tickets t ON b.ticketid = t.id GROUP BY ALL
"""

LOYALTY_REVENUE_SUMMARY_SQL = """
SELECT p.loyalitystatus AS loyalty_status, count(*) AS bookings,
       count(DISTINCT b.passengerid) AS passengers,
       CAST(sum(b.netsalesamount) AS BIGINT) AS net_sales_total
FROM bookings b LEFT JOIN passengers p ON b.passengerid = p.id GROUP BY ALL
"""

PAYMENT_STATUS_SUMMARY_SQL = """
SELECT p.paymentmethod AS payment_method, upper(p.currency) AS currency,
       p.paymentstatus AS payment_status, count(*) AS bookings,
       CAST(sum(b.netsalesamount) AS BIGINT) AS net_sales_total
FROM bookings b LEFT JOIN payments p ON b.paymentid = p.id GROUP BY ALL
"""

BOOKING_LEAD_TIME_DISTRIBUTION_SQL = """
SELECT CAST(departuredateid - bookingdateid AS INTEGER) AS lead_days, count(*) AS bookings,
       CAST(sum(netsalesamount) AS BIGINT) AS net_sales_total
FROM bookings GROUP BY 1
"""

ORPHAN_BOOKING_KEYS_AUDIT_SQL = """
WITH n AS (SELECT count(*) AS total FROM bookings),
     f AS (SELECT count(*) AS flights FROM flight_legs),
     o AS (
  SELECT 'passenger' AS dimension, passengerid AS k FROM bookings
    WHERE passengerid IS NULL OR passengerid NOT IN (SELECT id FROM passengers WHERE id IS NOT NULL)
  UNION ALL
  SELECT 'ticket', ticketid FROM bookings
    WHERE ticketid IS NULL OR ticketid NOT IN (SELECT id FROM tickets WHERE id IS NOT NULL)
  UNION ALL
  SELECT 'payment', paymentid FROM bookings
    WHERE paymentid IS NULL OR paymentid NOT IN (SELECT id FROM payments WHERE id IS NOT NULL)
  UNION ALL
  SELECT 'flight', flightid FROM bookings, f
    WHERE flightid IS NULL OR flightid < 1 OR flightid > f.flights),
     dims AS (SELECT * FROM (VALUES ('passenger'), ('ticket'), ('payment'), ('flight')) t(dimension))
SELECT dims.dimension, count(o.dimension) AS orphan_bookings,
       count(DISTINCT o.k) AS missing_keys, any_value(n.total) AS total_bookings
FROM dims LEFT JOIN o ON dims.dimension = o.dimension, n
GROUP BY dims.dimension
"""

BOOKING_DUPLICATES_REPORT_SQL = """
WITH v AS (SELECT id, count(*) AS c FROM bookings
           GROUP BY id, passengerid, flightid, ticketid, paymentid, bookingdateid, departuredateid,
                    basefareamount, netsalesamount, numberofbags, totalweightkg)
SELECT id, CAST(sum(c) AS BIGINT) AS copies, count(*) AS versions
FROM v GROUP BY id HAVING sum(c) > 1
"""

FREQUENT_FLYERS_TOP_SQL = """
WITH b AS (SELECT passengerid, count(*) AS bookings, CAST(sum(netsalesamount) AS BIGINT) AS net
           FROM bookings GROUP BY passengerid),
     top AS (SELECT *, row_number() OVER (ORDER BY bookings DESC, passengerid) AS rk FROM b)
SELECT CAST(rk AS INTEGER) AS rank, passengerid AS passenger_id,
       (SELECT min(concat_ws(' ', p.firstname, p.lastname)) FROM passengers p
         WHERE p.id = top.passengerid) AS full_name,
       bookings, net AS net_sales_total
FROM top WHERE rk <= 20
"""

DAILY_BOOKING_VOLUME_SQL = """
SELECT bookingdateid AS booking_date_id,
       CASE WHEN bookingdateid BETWEEN 1 AND 365
            THEN CAST(DATE '2015-01-01' + (bookingdateid - 1) AS DATE) END AS booking_date,
       count(*) AS bookings, CAST(sum(basefareamount) AS BIGINT) AS base_fare_total,
       CAST(sum(netsalesamount) AS BIGINT) AS net_sales_total,
       CAST(coalesce(sum(numberofbags), 0) AS BIGINT) AS bags_total
FROM bookings GROUP BY bookingdateid
"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'flight_legs' AS table_name, count(*) AS row_count FROM flight_legs
UNION ALL SELECT 'airports', count(*) FROM airports
UNION ALL SELECT 'carriers', count(*) FROM carriers
UNION ALL SELECT 'weather_replies', count(*) FROM weather_replies
UNION ALL SELECT 'passengers', count(*) FROM passengers
UNION ALL SELECT 'tickets', count(*) FROM tickets
UNION ALL SELECT 'payments', count(*) FROM payments
UNION ALL SELECT 'bookings', count(*) FROM bookings
UNION ALL SELECT 'booking_events', count(*) FROM booking_events
UNION ALL SELECT 'training_runs', count(*) FROM training_runs
"""

_PARSED_REPLIES = """
WITH p AS (
  SELECT *,
    coalesce(status_code = 200 AND json_valid(body) AND try(json_type(body)) = 'OBJECT'
             AND try(json_type(body, '$.daily')) = 'OBJECT', false) AS usable
  FROM weather_replies),
q AS (
  SELECT *,
    CASE WHEN usable THEN CAST(trunc(TRY_CAST(try(json_extract(body, '$.daily.temperature_2m_max[0]')) AS DOUBLE)) AS INTEGER) END AS temperature_c,
    CASE WHEN usable THEN CAST(trunc(TRY_CAST(try(json_extract(body, '$.daily.precipitation_sum[0]')) AS DOUBLE)) AS INTEGER) END AS precipitation_mm,
    CASE WHEN usable THEN CAST(trunc(TRY_CAST(try(json_extract(body, '$.daily.windspeed_10m_max[0]')) AS DOUBLE)) AS INTEGER) END AS wind_speed_kph,
    CASE WHEN usable THEN CAST(trunc(TRY_CAST(try(json_extract(body, '$.daily.weathercode[0]')) AS DOUBLE)) AS INTEGER) END AS weather_code
  FROM p),
r AS (
  SELECT *, CASE weather_code WHEN 0 THEN 'Clear sky' WHEN 1 THEN 'Mainly clear'
    WHEN 2 THEN 'Partly cloudy' WHEN 3 THEN 'Overcast' WHEN 45 THEN 'Fog'
    WHEN 48 THEN 'Depositing rime fog' WHEN 51 THEN 'Light drizzle' WHEN 61 THEN 'Slight rain'
    WHEN 63 THEN 'Moderate rain' WHEN 65 THEN 'Heavy rain' WHEN 80 THEN 'Rain showers'
    WHEN 95 THEN 'Thunderstorm' ELSE 'Unknown' END AS weather_description
  FROM q)
"""

WEATHER_REPLY_PARSE_SQL = _PARSED_REPLIES + """
SELECT request_id, usable, temperature_c, precipitation_mm, wind_speed_kph, weather_code,
       weather_description, substr(body, 1, 500) AS response_text
FROM r
"""

WEATHER_REPLY_RETRY_AUDIT_SQL = _PARSED_REPLIES + """
SELECT airport_code, date_key, count(*) AS requests, count(*) FILTER (WHERE usable) AS usable_replies,
       count(*) FILTER (WHERE status_code <> 200) AS failed_statuses, max(fetched_at) AS last_fetched_at
FROM r GROUP BY airport_code, date_key
"""
