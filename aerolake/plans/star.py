"""Bronze loads, the silver and gold star schema and its publication."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.operators import bronze as B
from aerolake.operators import conform as K
from aerolake.operators import weather as W
from aerolake.plans.common import Inputs, warehouse_for
from aerolake.sources import catalog
from aerolake.sources.warehouse import Warehouse
from aerolake.streaming.landing import path_exists

GOLD_TABLES = ["dim_airport", "dim_flight", "dim_date", "dim_passenger", "dim_payment",
               "dim_ticket", "dim_weather", "fact_booking"]


# ---- lazily built layers (no writes) -------------------------------------------------

def bronze_flight_rows(spark: SparkSession, source_dir: str, seed: int = 42) -> DataFrame:
    raw = Inputs(spark, source_dir)
    return B.bronze_flights(raw.flight_legs, raw.carriers, seed)


def gold_flight_rows(spark: SparkSession, source_dir: str, seed: int = 42, numbered: bool = True,
                     between: tuple[int, int] | None = None) -> DataFrame:
    return K.conform_flight(bronze_flight_rows(spark, source_dir, seed), numbered=numbered, between=between)


def gold_flights_once(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold flights without exact repeats of a raw row."""
    return K.conform_flight(K.first_of_repeats(K.number_flights(bronze_flight_rows(spark, source_dir))), numbered=False)


def bronze_weather_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return W.bronze_weather(Inputs(spark, source_dir).weather_replies)


def gold_weather_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return K.conform_weather(bronze_weather_rows(spark, source_dir))


def bronze_calendar_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return B.calendar_for_flight_year(spark, Inputs(spark, source_dir).flight_legs)


# ---- bronze loads ------------------------------------------------------------------

def bronze_airports_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airports under lower-case names into the bronze airport table (replaced on rerun)."""
    wh = warehouse_for(spark, source_dir)
    wh.write(B.bronze_airports(Inputs(spark, source_dir).airports), "bronze", "airport")
    return wh.read("bronze", "airport")


def bronze_flights_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flights with carrier names and an aircraft type into the bronze flight table."""
    wh = warehouse_for(spark, source_dir)
    wh.write(bronze_flight_rows(spark, source_dir), "bronze", "flight")
    return wh.read("bronze", "flight")


def bronze_weather_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw replies kept as delivered, then one parsed row per airport-day into bronze weather."""
    wh = warehouse_for(spark, source_dir)
    wh.write(Inputs(spark, source_dir).weather_replies, "bronze", "weather_reply")
    wh.write(W.bronze_weather(wh.read("bronze", "weather_reply")), "bronze", "weather")
    return wh.read("bronze", "weather")


def bronze_calendar_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The calendar of the flight year into the bronze date table."""
    wh = warehouse_for(spark, source_dir)
    wh.write(bronze_calendar_rows(spark, source_dir), "bronze", "date")
    return wh.read("bronze", "date")


# ---- silver and gold ---------------------------------------------------------------

def flight_dim_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver and gold flight dimension with a dense surrogate id."""
    wh = warehouse_for(spark, source_dir)
    return wh.write_silver_and_gold(gold_flight_rows(spark, source_dir), "dim_flight")


def add_flight_delivery(spark: SparkSession, warehouse: str, flight_legs: DataFrame, carriers: DataFrame,
                        seed: int = 42) -> None:
    """Add a delivery of whole months to the gold flights in ``warehouse``, without changing an id given earlier.

    A month that was delivered before is replaced; its flights keep their ids. Gold flights
    and given ids are stored by month, so a load reads and writes only the months it brings.
    The ids are stored first: a load that fails after that gives the same ones when it runs again.
    """
    wh = Warehouse(spark, warehouse)
    delivered = B.bronze_flights(flight_legs, carriers, seed)
    months = {f"{r.year:04d}-{r.month:02d}": (F.col("year") == r.year) & (F.col("month") == r.month)
              for r in delivered.select("year", "month").distinct().collect()}
    last_id = _last_flight_id(wh)
    given = wh.read_parts("keys", "flight", only=list(months))
    wh.write(K.keep_flight_ids(delivered, given, last_id), "silver", "flight_delivery")
    numbered = wh.read("silver", "flight_delivery")
    for month, of_month in months.items():
        ids = numbered.where(of_month).select(*K.FLIGHT_KEY, "nth", "id")
        before = wh.read_parts("keys", "flight", only=[month])
        # Ids of flights that a new delivery leaves out stay taken.
        ids = ids.unionByName(before).distinct() if before else ids
        wh.write(ids, "keys", f"flight/{month}", sources=ids.agg(F.max("id").alias("id")))
    for month, of_month in months.items():
        wh.write(K.conform_flight(numbered.where(of_month), numbered=False), "gold", f"flight_by_month/{month}")


def _last_flight_id(wh: Warehouse) -> int:
    """The largest flight id ever given, from the one that is noted beside the ids of each month.

    Of a month that was stored without such a note, all ids are read.
    """
    months = [wh.current("keys", f"flight/{month}") for month in wh.parts("keys", "flight")]
    noted = [wh.sources_path(ids) if path_exists(wh.spark, wh.sources_path(ids)) else ids for ids in months]
    return wh.spark.read.schema("id bigint").parquet(*noted).agg(F.max("id")).first()[0] if noted else 0


def delivered_flights(spark: SparkSession, warehouse: str) -> DataFrame:
    """The gold flights of all deliveries so far."""
    flights = Warehouse(spark, warehouse).read_parts("gold", "flight_by_month")
    if flights is None:
        raise FileNotFoundError(f"{warehouse} holds no delivery of flights")
    return flights


def airport_dim_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver and gold airport dimension with coordinates as text."""
    wh = warehouse_for(spark, source_dir)
    rows = K.conform_airport(B.bronze_airports(Inputs(spark, source_dir).airports))
    return wh.write_silver_and_gold(rows, "dim_airport")


def date_dim_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver and gold date dimension with snake-case names."""
    wh = warehouse_for(spark, source_dir)
    return wh.write_silver_and_gold(K.conform_date(bronze_calendar_rows(spark, source_dir)),
                                    "dim_date")


def passenger_dim_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver and gold passenger dimension with a full name."""
    wh = warehouse_for(spark, source_dir)
    return wh.write_silver_and_gold(K.conform_passenger(Inputs(spark, source_dir).passengers),
                                    "dim_passenger")


def payment_dim_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver and gold payment dimension."""
    wh = warehouse_for(spark, source_dir)
    return wh.write_silver_and_gold(K.conform_payment(Inputs(spark, source_dir).payments),
                                    "dim_payment")


def ticket_dim_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver and gold ticket dimension with numeric seat and allowance."""
    wh = warehouse_for(spark, source_dir)
    return wh.write_silver_and_gold(K.conform_ticket(Inputs(spark, source_dir).tickets),
                                    "dim_ticket")


def weather_dim_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver and gold weather dimension, unknown conditions marked N/A."""
    wh = warehouse_for(spark, source_dir)
    return wh.write_silver_and_gold(gold_weather_rows(spark, source_dir), "dim_weather")


def booking_fact_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver and gold booking fact with snake-case names."""
    wh = warehouse_for(spark, source_dir)
    return wh.write_silver_and_gold(K.conform_booking(Inputs(spark, source_dir).bookings),
                                    "fact_booking")


DIM_JOBS = {
    "dim_airport": airport_dim_job,
    "dim_flight": flight_dim_job,
    "dim_date": date_dim_job,
    "dim_passenger": passenger_dim_job,
    "dim_payment": payment_dim_job,
    "dim_ticket": ticket_dim_job,
    "dim_weather": weather_dim_job,
    "fact_booking": booking_fact_job,
}


def gold_catalog_publish(spark: SparkSession, source_dir: str, database: str = "aerolake_gold",
                         build: bool = True) -> DataFrame:
    """Build the eight gold tables (unless ``build`` is false) and publish them to ``database``.

    Returns one row per published table with its row count.
    """
    wh = warehouse_for(spark, source_dir)
    tables = {name: partial(DIM_JOBS[name], spark, source_dir) if build else partial(wh.read, "gold", name)
              for name in GOLD_TABLES}
    catalog.publish(spark, tables, database, f"{wh.root}/catalog")
    return catalog.table_counts(spark, database, GOLD_TABLES).select("table_name", "row_count")


def star_schema_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run all eight cleaning jobs, then publish gold to the catalog."""
    return gold_catalog_publish(spark, source_dir)


def catalog_table_listing(spark: SparkSession, source_dir: str,
                          database: str = "aerolake_listing") -> DataFrame:
    """Publish into ``database``, then list its tables with counts read by name."""
    gold_catalog_publish(spark, source_dir, database)
    return catalog.table_counts(spark, database)


# ---- reference SQL (DuckDB dialect) over the raw tables, used to test the jobs ----------

def _nan_free(name: str, type_name: str) -> str:
    return f"CASE WHEN isnan({name}) THEN NULL ELSE {name} END" if type_name == "double" else name


def _gold_flights_cte() -> str:
    from aerolake import schemas
    fields = schemas.FLIGHT_LEGS.fields
    clean = ", ".join(f"{_nan_free(f.name, f.dataType.typeName())} AS {f.name}" for f in fields)
    lead = ["YEAR", "MONTH", "DAY", "AIRLINE", "FLIGHT_NUMBER", "ORIGIN_AIRPORT", "SCHEDULED_DEPARTURE"]
    order = lead + [f.name for f in fields if f.name not in lead]
    order_sql = ", ".join(f"{c} ASC NULLS LAST" for c in order)
    zero = {c.upper() for c in schemas.ZERO_FILLED_FLIGHT_COLUMNS}
    gold_cols = []
    for f in fields:
        n = f.name
        if n == "CANCELLATION_REASON":
            continue
        if n in zero:
            cast = "INTEGER" if n == "SCHEDULED_ARRIVAL" else "DOUBLE"
            gold_cols.append(f"CAST(coalesce(b.{n}, 0) AS {cast}) AS {n.lower()}")
        elif n in ("DIVERTED", "CANCELLED"):
            gold_cols.append(f"(b.{n} = 1) AS {n.lower()}")
        elif n == "AIRLINE":
            gold_cols.append("b.AIRLINE AS carrier_code")
        else:
            gold_cols.append(f"b.{n} AS {n.lower()}")
    return f"""
bronze_flights AS (SELECT {clean} FROM flight_legs),
numbered AS (SELECT row_number() OVER (ORDER BY {order_sql}) AS id, * FROM bronze_flights),
gold_flights AS (
  SELECT b.id,
    CASE WHEN year(try_cast(printf('%04d-%02d-%02d', b.YEAR, b.MONTH, b.DAY) AS DATE)) = 2015
         THEN CAST(dayofyear(try_cast(printf('%04d-%02d-%02d', b.YEAR, b.MONTH, b.DAY) AS DATE)) AS INTEGER)
    END AS date_id,
    {", ".join(gold_cols)}, c.AIRLINE AS carrier_name,
    b.SCHEDULED_ARRIVAL > coalesce(b.ARRIVAL_TIME, 0) AS arrived_earlier
  FROM numbered b LEFT JOIN carriers c ON b.AIRLINE = c.IATA_CODE)
"""


GOLD_FLIGHTS_CTE = _gold_flights_cte()

GOLD_WEATHER_CTE = """
parsed_replies AS (
  SELECT *,
    coalesce(status_code = 200 AND json_valid(body) AND try(json_type(body)) = 'OBJECT'
             AND try(json_type(body, '$.daily')) = 'OBJECT', false) AS usable
  FROM weather_replies),
measured AS (
  SELECT request_id, airport_code, date_key, fetched_at,
    CAST(trunc(TRY_CAST(try(json_extract(body, '$.daily.temperature_2m_max[0]')) AS DOUBLE)) AS INTEGER) AS t,
    CAST(trunc(TRY_CAST(try(json_extract(body, '$.daily.precipitation_sum[0]')) AS DOUBLE)) AS INTEGER) AS p,
    CAST(trunc(TRY_CAST(try(json_extract(body, '$.daily.windspeed_10m_max[0]')) AS DOUBLE)) AS INTEGER) AS w,
    CAST(trunc(TRY_CAST(try(json_extract(body, '$.daily.weathercode[0]')) AS DOUBLE)) AS INTEGER) AS code
  FROM parsed_replies WHERE usable),
latest AS (
  SELECT *, row_number() OVER (PARTITION BY airport_code, date_key
                               ORDER BY fetched_at DESC, request_id DESC) AS rn
  FROM measured),
bronze_weather AS (
  SELECT request_id AS id, airport_code AS airportiata,
    CASE WHEN year(try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d')) = 2015
         THEN CAST(dayofyear(try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d')) AS INTEGER) END AS dateid,
    t AS temperaturec, p AS precipitationmm, w AS windspeedkph,
    CASE code WHEN 0 THEN 'Clear sky' WHEN 1 THEN 'Mainly clear'
      WHEN 2 THEN 'Partly cloudy' WHEN 3 THEN 'Overcast' WHEN 45 THEN 'Fog'
      WHEN 48 THEN 'Depositing rime fog' WHEN 51 THEN 'Light drizzle' WHEN 61 THEN 'Slight rain'
      WHEN 63 THEN 'Moderate rain' WHEN 65 THEN 'Heavy rain' WHEN 80 THEN 'Rain showers'
      WHEN 95 THEN 'Thunderstorm' ELSE 'Unknown' END AS weathercondition
  FROM latest WHERE rn = 1),
gold_weather AS (
  SELECT id, airportiata AS airport_iata, dateid AS date_id, temperaturec AS temperature_c,
    precipitationmm AS precipitation_mm, windspeedkph AS wind_speed_kph,
    CASE WHEN weathercondition IS NULL OR weathercondition = 'Unknown' THEN 'N/A'
         ELSE weathercondition END AS weather_condition
  FROM bronze_weather)
"""

BRONZE_WEATHER_SQL = "WITH " + GOLD_WEATHER_CTE + " SELECT * FROM bronze_weather"
GOLD_WEATHER_SQL = "WITH " + GOLD_WEATHER_CTE + " SELECT * FROM gold_weather"

BRONZE_AIRPORTS_SQL = """
SELECT IATA_CODE AS iata_code, AIRPORT AS airport, CITY AS city, STATE AS state,
       COUNTRY AS country, LATITUDE AS latitude, LONGITUDE AS longitude FROM airports
"""

GOLD_AIRPORTS_SQL = """
SELECT IATA_CODE AS iata_code, AIRPORT AS airport, CITY AS city, STATE AS state,
       coalesce(CAST(CAST(LATITUDE AS FLOAT) AS VARCHAR), 'N/A') AS latitude,
       coalesce(CAST(CAST(LONGITUDE AS FLOAT) AS VARCHAR), 'N/A') AS longitude FROM airports
"""

_CALENDAR_CTE = """
cal AS (SELECT CAST(d AS DATE) AS d FROM range(DATE '2015-01-01', DATE '2016-01-01', INTERVAL 1 DAY) t(d))
"""

BRONZE_CALENDAR_SQL = "WITH " + _CALENDAR_CTE + """
SELECT CAST(row_number() OVER (ORDER BY d) AS INTEGER) AS id,
       CAST(strftime(d, '%Y%m%d') AS INTEGER) AS calenderdate, CAST(isodow(d) AS INTEGER) AS dayofweek,
       CAST(day(d) AS INTEGER) AS dayofmonth, CAST(month(d) AS INTEGER) AS monthnumber,
       monthname(d) AS monthname, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(year(d) AS INTEGER) AS year, isodow(d) >= 6 AS isweekend
FROM cal
"""

GOLD_DATES_SQL = "WITH " + _CALENDAR_CTE + """
SELECT CAST(row_number() OVER (ORDER BY d) AS INTEGER) AS id,
       CAST(strftime(d, '%Y%m%d') AS INTEGER) AS calender_date, CAST(isodow(d) AS INTEGER) AS day_of_week,
       CAST(day(d) AS INTEGER) AS day_of_month, CAST(month(d) AS INTEGER) AS month_number,
       monthname(d) AS month_name, CAST(quarter(d) AS INTEGER) AS quarter, isodow(d) >= 6 AS is_weekend
FROM cal
"""

GOLD_PASSENGERS_SQL = """
SELECT id, concat_ws(' ', firstname, lastname) AS full_name, gender, age, nationality,
       loyalitystatus AS loyality_status, hascomplaints AS has_complaints FROM passengers
"""

GOLD_PAYMENTS_SQL = """
SELECT id, paymentmethod AS payment_method, currency, paymentstatus AS payment_status FROM payments
"""

GOLD_TICKETS_SQL = """
SELECT id, bookingclass AS booking_class,
       CASE WHEN regexp_full_match(trim(seatnumber), '[+-]?[0-9]+') THEN TRY_CAST(trim(seatnumber) AS INTEGER) END AS seat_number,
       faretype AS fare_type,
       CASE WHEN regexp_full_match(trim(baggageallowance), '[+-]?[0-9]+') THEN TRY_CAST(trim(baggageallowance) AS INTEGER) END AS baggage_allowance
FROM tickets
"""

GOLD_BOOKINGS_SQL = """
SELECT id, passengerid AS passenger_id, flightid AS flight_id, ticketid AS ticket_id,
       paymentid AS payment_id, bookingdateid AS booking_date_id, departuredateid AS departure_date_id,
       basefareamount AS base_fare_amount, netsalesamount AS net_sales_amount,
       numberofbags AS number_of_bags, totalweightkg AS total_weight_kg FROM bookings
"""

GOLD_CATALOG_PUBLISH_SQL = "WITH " + GOLD_WEATHER_CTE + """
SELECT 'dim_airport' AS table_name, (SELECT count(*) FROM airports) AS row_count
UNION ALL SELECT 'dim_flight', (SELECT count(*) FROM flight_legs)
UNION ALL SELECT 'dim_date', 365
UNION ALL SELECT 'dim_passenger', (SELECT count(*) FROM passengers)
UNION ALL SELECT 'dim_payment', (SELECT count(*) FROM payments)
UNION ALL SELECT 'dim_ticket', (SELECT count(*) FROM tickets)
UNION ALL SELECT 'dim_weather', (SELECT count(*) FROM gold_weather)
UNION ALL SELECT 'fact_booking', (SELECT count(*) FROM bookings)
"""
