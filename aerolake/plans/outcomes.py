"""Jobs that compare flights as they happened with bookings, predictions and aircraft rotations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolake.operators import conform as K
from aerolake.operators import outcomes as O
from aerolake.plans.common import Inputs
from aerolake.plans.star import GOLD_FLIGHTS_CTE, GOLD_WEATHER_SQL, gold_flight_rows, gold_flights_once, gold_weather_rows


def disrupted_booking_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings, passengers and sales hit by cancelled, diverted or delayed flights, per carrier."""
    return O.disrupted_bookings(Inputs(spark, source_dir).bookings, gold_flight_rows(spark, source_dir))


def flight_delay_prediction_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per flight and scoring run, beside what really happened."""
    return O.prediction_history(Inputs(spark, source_dir).delay_predictions, gold_flight_rows(spark, source_dir))


def delay_model_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accuracy and error of each model version in use, against its training log."""
    return O.model_drift(flight_delay_prediction_history(spark, source_dir), Inputs(spark, source_dir).training_runs)


def delay_score_calibration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the models' delay probabilities can be trusted: the share really delayed in each tenth of the scores."""
    return O.score_calibration(flight_delay_prediction_history(spark, source_dir))


def aircraft_rotation_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each flight with its aircraft's previous one, to follow lateness from leg to leg."""
    return O.aircraft_rotations(gold_flights_once(spark, source_dir))


def late_aircraft_root_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Minutes lost to late aircraft, traced back to the flight where each chain of lateness began."""
    return O.late_aircraft_chains(gold_flights_once(spark, source_dir))


def weather_gap_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """The weather requests still missing for completed flights, which scoring would drop."""
    return O.missing_weather(gold_flight_rows(spark, source_dir, numbered=False), gold_weather_rows(spark, source_dir),
                             Inputs(spark, source_dir).airports)


def booking_sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings, passengers and sales by carrier, month, class and loyalty status, with all subtotals."""
    raw = Inputs(spark, source_dir)
    return O.booking_cube(K.conform_booking(raw.bookings), gold_flight_rows(spark, source_dir),
                          K.conform_ticket(raw.tickets), K.conform_passenger(raw.passengers))


# ---- reference SQL (DuckDB dialect), used to test the jobs ------------------------------

DISRUPTED_BOOKING_EXPOSURE_SQL = "WITH " + GOLD_FLIGHTS_CTE + """
SELECT f.carrier_code, f.carrier_name,
  CASE WHEN f.id IS NULL THEN 'unknown' WHEN f.cancelled THEN 'cancelled' WHEN f.diverted THEN 'diverted'
       WHEN f.departure_delay > 10 THEN 'delayed' ELSE 'on_time' END AS outcome,
  count(*) AS bookings, count(DISTINCT b.passengerid) AS passengers,
  CAST(sum(b.netsalesamount) AS BIGINT) AS net_sales_total
FROM bookings b LEFT JOIN gold_flights f ON b.flightid = f.id GROUP BY ALL
"""

_HISTORY_CTE = GOLD_FLIGHTS_CTE + """,
history AS (
  SELECT p.*, f.carrier_name, CASE WHEN f.id IS NOT NULL THEN CAST(f.departure_delay > 10 AS INTEGER) END AS is_delayed,
    f.departure_delay AS delay_minutes
  FROM (SELECT DISTINCT flight_id, model_version, prediction_delay_probability, predicted_delay_minutes
        FROM delay_predictions) p
  LEFT JOIN (SELECT * FROM gold_flights WHERE NOT cancelled AND NOT diverted) f ON p.flight_id = f.id)
"""

PREDICTION_HISTORY_SQL = "WITH " + _HISTORY_CTE + " SELECT * FROM history"

MODEL_DRIFT_SQL = "WITH " + _HISTORY_CTE + """,
logged AS (
  SELECT * FROM training_runs QUALIFY row_number() OVER (PARTITION BY model_version
    ORDER BY training_timestamp DESC NULLS LAST, accuracy DESC NULLS LAST, mae DESC NULLS LAST) = 1)
SELECT h.model_version, count(*) AS predictions, count(h.is_delayed) AS judged,
  avg(CASE WHEN h.is_delayed IS NOT NULL THEN CAST((h.prediction_delay_probability > 0.5) = (h.is_delayed = 1) AS INTEGER) END) AS accuracy,
  any_value(l.accuracy) AS logged_accuracy, avg(abs(h.predicted_delay_minutes - h.delay_minutes)) AS mae,
  any_value(l.mae) AS logged_mae
FROM history h LEFT JOIN logged l ON h.model_version = l.model_version GROUP BY h.model_version
"""

SCORE_CALIBRATION_SQL = "WITH " + _HISTORY_CTE + """,
ranked AS (
  SELECT *, prediction_delay_probability AS p, 1 + (10 * (rank() OVER (PARTITION BY model_version ORDER BY prediction_delay_probability) - 1))
    // count(*) OVER (PARTITION BY model_version) AS decile
  FROM history WHERE is_delayed IS NOT NULL)
SELECT model_version, CAST(decile AS INTEGER) AS decile, count(*) AS predictions, CAST(sum(is_delayed) AS BIGINT) AS delayed,
  sum(is_delayed) / count(*) AS delayed_share, avg(p) AS mean_probability, min(p) AS lowest_probability, max(p) AS highest_probability
FROM ranked GROUP BY ALL
"""

AIRCRAFT_ROTATION_SQL = "WITH " + GOLD_FLIGHTS_CTE + """,
flown AS (
  SELECT * FROM gold_flights WHERE NOT cancelled AND NOT diverted AND id IN (
    SELECT id FROM (SELECT min(id) AS id, COLUMNS(* EXCLUDE (id)) FROM numbered GROUP BY ALL))),
tailed AS (SELECT * REPLACE (trim(tail_number) AS tail_number) FROM flown WHERE trim(tail_number) <> '')
SELECT id AS flight_id, tail_number, carrier_name, departure_delay, lag(id) OVER w AS previous_flight_id,
  lag(arrival_delay) OVER w AS inbound_delay, lag(destination_airport) OVER w = origin_airport AS station_match
FROM tailed WINDOW w AS (PARTITION BY tail_number ORDER BY year, month, day, scheduled_departure, id)
"""

LATE_AIRCRAFT_SQL = "WITH " + GOLD_FLIGHTS_CTE + """,
flown AS (
  SELECT * REPLACE (trim(tail_number) AS tail_number) FROM gold_flights
  WHERE NOT cancelled AND NOT diverted AND trim(tail_number) <> '' AND id IN (
    SELECT id FROM (SELECT min(id) AS id, COLUMNS(* EXCLUDE (id)) FROM numbered GROUP BY ALL))),
placed AS (
  SELECT *, late_aircraft_delay > 0 AS affected, row_number() OVER (
    PARTITION BY tail_number ORDER BY year, month, day, scheduled_departure, id) AS nth FROM flown),
chained AS (SELECT *, max(CASE WHEN NOT affected OR nth = 1 THEN nth END) OVER (PARTITION BY tail_number ORDER BY nth) AS root FROM placed)
SELECT r.id AS root_flight_id, r.tail_number, r.carrier_name, r.origin_airport, r.arrival_delay, c.affected_flights, c.late_minutes,
  c.last_flight_id
FROM (SELECT tail_number, root, count(*) FILTER (affected) AS affected_flights, sum(late_aircraft_delay) FILTER (affected) AS late_minutes,
        arg_max(id, nth) AS last_flight_id FROM chained GROUP BY ALL) c
JOIN placed r ON r.tail_number = c.tail_number AND r.nth = c.root WHERE affected_flights > 0
"""

WEATHER_GAP_SQL = "WITH " + GOLD_FLIGHTS_CTE + ", weather AS (" + GOLD_WEATHER_SQL + """)
SELECT f.origin_airport AS airport_code, f.year * 10000 + f.month * 100 + f.day AS date_key, a.LATITUDE AS latitude,
  a.LONGITUDE AS longitude, coalesce(NOT isnan(a.LATITUDE) AND NOT isnan(a.LONGITUDE), false) AS can_request, count(*) AS flights
FROM gold_flights f LEFT JOIN airports a ON a.IATA_CODE = f.origin_airport
WHERE NOT cancelled AND NOT diverted AND f.date_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM weather w WHERE w.airport_iata = f.origin_airport AND w.date_id = f.date_id)
GROUP BY ALL
"""

BOOKING_CUBE_SQL = "WITH " + GOLD_FLIGHTS_CTE + """,
joined AS (
  SELECT f.carrier_code, CASE WHEN b.departuredateid BETWEEN 1 AND 365 THEN month(DATE '2014-12-31' + b.departuredateid) END AS departure_month,
    t.bookingclass AS booking_class, p.loyalitystatus AS loyality_status, b.passengerid, b.netsalesamount
  FROM bookings b LEFT JOIN gold_flights f ON b.flightid = f.id LEFT JOIN tickets t ON b.ticketid = t.id
  LEFT JOIN passengers p ON b.passengerid = p.id)
SELECT concat_ws(',', CASE WHEN grouping(carrier_code) = 0 THEN 'carrier_code' END, CASE WHEN grouping(departure_month) = 0 THEN 'departure_month' END,
    CASE WHEN grouping(booking_class) = 0 THEN 'booking_class' END, CASE WHEN grouping(loyality_status) = 0 THEN 'loyality_status' END) AS grouped_by,
  carrier_code, CAST(departure_month AS INTEGER) AS departure_month, booking_class, loyality_status,
  count(*) AS bookings, count(DISTINCT passengerid) AS passengers, CAST(sum(netsalesamount) AS BIGINT) AS net_sales_total
FROM joined GROUP BY CUBE (carrier_code, departure_month, booking_class, loyality_status)
"""
