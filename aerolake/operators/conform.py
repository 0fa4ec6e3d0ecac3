"""Bronze rows into the silver and gold star schema (one select per table)."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake import schemas
from aerolake.functions import columns as C
from aerolake.operators.keys import dense_id

# Column order of the gold flight dimension.
GOLD_FLIGHT_COLUMNS = [
    "id", "year", "month", "date_id", "day", "day_of_week", "carrier_code", "flight_number",
    "tail_number", "origin_airport", "destination_airport", "scheduled_departure",
    "departure_time", "departure_delay", "taxi_out", "wheels_off", "scheduled_time",
    "elapsed_time", "air_time", "distance", "wheels_on", "taxi_in", "scheduled_arrival",
    "arrival_time", "arrival_delay", "diverted", "cancelled", "air_system_delay",
    "security_delay", "airline_delay", "late_aircraft_delay", "weather_delay", "carrier_name",
    "aircraft_type", "arrived_earlier",
]


# What names a scheduled flight; a few flights share it.
FLIGHT_KEY = ["year", "month", "day", "carrier_code", "flight_number", "origin_airport", "scheduled_departure"]

# Flights are numbered by day and carrier; the parts of a flight's name that make up such a block.
FLIGHT_BLOCK = ["year", "month", "day", "carrier_code"]


def flight_order(bronze: DataFrame) -> list:
    """Total order of flights: date, carrier, number, origin, departure, then the rest."""
    leading = FLIGHT_KEY
    raw = ["carrier_code" if f.name == "AIRLINE" else f.name.lower()
           for f in schemas.FLIGHT_LEGS.fields]
    rest = [c for c in raw if c not in leading]
    return [F.col(c).asc_nulls_last() for c in leading + rest]


def number_flights(bronze: DataFrame, between: tuple[int, int] | None = None) -> DataFrame:
    """Add the dense flight id; a block is the flights of one carrier on one day.

    With ``between`` only flights with ids in that range are numbered and returned.
    """
    blocks = {c: F.col(c) for c in FLIGHT_BLOCK}
    return dense_id(bronze, flight_order(bronze), blocks, between=between)


def keep_flight_ids(delivered: DataFrame, given: DataFrame | None, last_id: int) -> DataFrame:
    """Bronze flights with ids that last: a flight that was delivered before keeps its id.

    ``given`` maps each natural key, with ``nth`` among the flights that share it, to an
    id. Flights that it lacks take the ids after ``last_id``, without gaps, in flight order.
    Returns the flights with ``nth`` and ``id``.
    """
    same_key = Window.partitionBy(*FLIGHT_KEY)
    if given is None:
        # Ids follow the flight order, and numbered flights are already together by day and carrier.
        return number_flights(delivered).select(
            *delivered.columns, F.row_number().over(same_key.orderBy("id")).alias("nth"), (F.col("id") + last_id).alias("id"))
    flights = delivered.withColumn("nth", F.row_number().over(same_key.orderBy(*flight_order(delivered))))
    key = [*FLIGHT_KEY, "nth"]
    before = given.select(F.col("id"), *[F.col(c).alias(f"_{c}") for c in key])
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key])
    known = flights.join(before, same).select(*flights.columns, "id")
    fresh = number_flights(flights.join(before, same, "left_anti")).withColumn("id", F.col("id") + last_id)
    return known.unionByName(fresh)


def first_of_repeats(numbered: DataFrame) -> DataFrame:
    """Flights of :func:`number_flights` without exact repeats, each under its smallest id.

    Repeats have consecutive ids, so a flight is compared with the one before it only.
    Negative zeros equal zeros and are returned as such.
    """
    in_order = Window.partitionBy(*FLIGHT_BLOCK).orderBy("id")
    same = [F.col(c).eqNullSafe(F.lag(c).over(in_order)) for c in numbered.columns if c != "id"]
    repeat = reduce(and_, same, F.lag("id").over(in_order).isNotNull())
    zeros = {c: F.when(F.col(c) == 0, 0.0).otherwise(F.col(c)) for c, kind in numbered.dtypes if kind == "double"}
    return numbered.withColumn("_repeat", repeat).where("NOT _repeat").drop("_repeat").withColumns(zeros)


def conform_flight(bronze: DataFrame, year: int = 2015, numbered: bool = True,
                   between: tuple[int, int] | None = None) -> DataFrame:
    """Gold flights: dense id, day-of-year key, zero-filled measures, boolean flags.

    Reports that need no id leave out ``numbered`` and so the sort behind it; those
    that need a range of ids name it in ``between``.
    """
    flights = number_flights(bronze, between) if numbered else bronze
    cols = {c: F.col(c) for c in flights.columns}
    for c in schemas.ZERO_FILLED_FLIGHT_COLUMNS:
        zero = C.zero_fill(c)
        cols[c] = zero.cast("int") if c == "scheduled_arrival" else zero.cast("double")
    cols["diverted"] = C.flag_to_boolean("diverted")
    cols["cancelled"] = C.flag_to_boolean("cancelled")
    cols["aircraft_type"] = F.col("aircrafttype")
    cols["date_id"] = C.day_of_year_id(C.flight_date("year", "month", "day"), year)
    cols["arrived_earlier"] = C.arrived_earlier("scheduled_arrival", "arrival_time")
    return flights.select(*[cols[c].alias(c) for c in GOLD_FLIGHT_COLUMNS if c in cols])


def conform_airport(bronze: DataFrame) -> DataFrame:
    """Gold airports: country dropped, coordinates as text ('N/A' when missing)."""
    return bronze.select(
        "iata_code", "airport", "city", "state",
        C.coordinate_text("latitude").alias("latitude"),
        C.coordinate_text("longitude").alias("longitude"))


def conform_date(bronze: DataFrame) -> DataFrame:
    """Gold dates: snake-case names, year dropped."""
    return bronze.select(
        "id", F.col("calenderdate").alias("calender_date"),
        F.col("dayofweek").alias("day_of_week"), F.col("dayofmonth").alias("day_of_month"),
        F.col("monthnumber").alias("month_number"), F.col("monthname").alias("month_name"),
        "quarter", F.col("isweekend").alias("is_weekend"))


def conform_passenger(bronze: DataFrame) -> DataFrame:
    """Gold passengers: one full name, renamed status and complaint flag."""
    return bronze.select(
        "id", C.full_name("firstname", "lastname").alias("full_name"), "gender", "age",
        "nationality", F.col("loyalitystatus").alias("loyality_status"),
        F.col("hascomplaints").alias("has_complaints"))


def conform_payment(bronze: DataFrame) -> DataFrame:
    """Gold payments: renamed method and status; no currency conversion."""
    return bronze.select(
        "id", F.col("paymentmethod").alias("payment_method"), "currency",
        F.col("paymentstatus").alias("payment_status"))


def conform_ticket(bronze: DataFrame) -> DataFrame:
    """Gold tickets: seat and allowance read as whole numbers, other text kept."""
    return bronze.select(
        "id", F.col("bookingclass").alias("booking_class"),
        C.whole_number("seatnumber").alias("seat_number"), F.col("faretype").alias("fare_type"),
        C.whole_number("baggageallowance").alias("baggage_allowance"))


def conform_weather(bronze: DataFrame) -> DataFrame:
    """Gold weather: snake-case names; an 'Unknown' or missing condition becomes 'N/A'."""
    return bronze.select(
        "id", F.col("airportiata").alias("airport_iata"), F.col("dateid").alias("date_id"),
        F.col("temperaturec").alias("temperature_c"),
        F.col("precipitationmm").alias("precipitation_mm"),
        F.col("windspeedkph").alias("wind_speed_kph"),
        C.replace_unknown("weathercondition").alias("weather_condition"))


def conform_booking(bronze: DataFrame) -> DataFrame:
    """Gold bookings: snake-case names, no lookups or validation."""
    return bronze.select(
        "id", F.col("passengerid").alias("passenger_id"), F.col("flightid").alias("flight_id"),
        F.col("ticketid").alias("ticket_id"), F.col("paymentid").alias("payment_id"),
        F.col("bookingdateid").alias("booking_date_id"),
        F.col("departuredateid").alias("departure_date_id"),
        F.col("basefareamount").alias("base_fare_amount"),
        F.col("netsalesamount").alias("net_sales_amount"),
        F.col("numberofbags").alias("number_of_bags"),
        F.col("totalweightkg").alias("total_weight_kg"))
