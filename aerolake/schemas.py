"""Explicit schemas of the raw inputs and of the warehouse tables.

Inputs are always read with these schemas, never inferred, so a changed file
fails loudly instead of silently changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T


_PRIMITIVES = {
    "int": T.IntegerType(), "bigint": T.LongType(), "double": T.DoubleType(),
    "string": T.StringType(), "boolean": T.BooleanType(), "binary": T.BinaryType(),
    "timestamp": T.TimestampType(), "timestamp_ntz": T.TimestampNTZType(), "date": T.DateType(),
}


def _struct(columns: str) -> T.StructType:
    """A flat schema from "name type, name type, ..." (primitive types only, all nullable)."""
    fields = []
    for part in columns.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _PRIMITIVES[type_name], True))
    return T.StructType(fields)


# The flights file: 31 columns with upper-case headers, as delivered.
FLIGHT_LEGS = _struct(
    "YEAR int, MONTH int, DAY int, DAY_OF_WEEK int, AIRLINE string, FLIGHT_NUMBER int, "
    "TAIL_NUMBER string, ORIGIN_AIRPORT string, DESTINATION_AIRPORT string, "
    "SCHEDULED_DEPARTURE int, DEPARTURE_TIME double, DEPARTURE_DELAY double, TAXI_OUT double, "
    "WHEELS_OFF double, SCHEDULED_TIME double, ELAPSED_TIME double, AIR_TIME double, "
    "DISTANCE int, WHEELS_ON double, TAXI_IN double, SCHEDULED_ARRIVAL int, ARRIVAL_TIME double, "
    "ARRIVAL_DELAY double, DIVERTED int, CANCELLED int, CANCELLATION_REASON string, "
    "AIR_SYSTEM_DELAY double, SECURITY_DELAY double, AIRLINE_DELAY double, "
    "LATE_AIRCRAFT_DELAY double, WEATHER_DELAY double")

AIRPORTS = _struct(
    "IATA_CODE string, AIRPORT string, CITY string, STATE string, COUNTRY string, "
    "LATITUDE double, LONGITUDE double")

CARRIERS = _struct("IATA_CODE string, AIRLINE string")

WEATHER_REPLIES = _struct(
    "request_id bigint, airport_code string, date_key int, latitude double, longitude double, "
    "status_code int, body string, fetched_at timestamp")

PASSENGERS = _struct(
    "id bigint, firstname string, lastname string, gender string, age int, nationality string, "
    "loyalitystatus string, hascomplaints boolean")

TICKETS = _struct(
    "id bigint, bookingclass string, seatnumber string, faretype string, baggageallowance string")

PAYMENTS = _struct("id bigint, paymentmethod string, currency string, paymentstatus string")

BOOKINGS = _struct(
    "id bigint, passengerid bigint, flightid bigint, ticketid bigint, paymentid bigint, "
    "bookingdateid int, departuredateid int, basefareamount int, netsalesamount int, "
    "numberofbags int, totalweightkg int")

BOOKING_EVENTS = _struct(
    "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp")

# The model log stores a wall-clock time without zone; it is read as a
# session-zone timestamp (the session runs in UTC).
TRAINING_RUNS = _struct(
    "model_version string, accuracy double, mae double, training_timestamp timestamp_ntz")

# Prediction history, one row per flight and scoring run.
DELAY_PREDICTIONS = _struct(
    "flight_id bigint, prediction_delay_probability double, predicted_delay_minutes double, model_version string")

# Weather requests that got no reply.
WEATHER_FAILURES = _struct("failure_id bigint, airport_code string, date_key int, error string, failed_at timestamp")

INPUTS: dict[str, T.StructType] = {
    "weather_failures": WEATHER_FAILURES,
    "flight_legs": FLIGHT_LEGS,
    "airports": AIRPORTS,
    "carriers": CARRIERS,
    "weather_replies": WEATHER_REPLIES,
    "passengers": PASSENGERS,
    "tickets": TICKETS,
    "payments": PAYMENTS,
    "bookings": BOOKINGS,
    "booking_events": BOOKING_EVENTS,
    "training_runs": TRAINING_RUNS,
    "delay_predictions": DELAY_PREDICTIONS,
}

# Columns of the flights file whose gold value is zero-filled.
ZERO_FILLED_FLIGHT_COLUMNS = [
    "departure_time", "departure_delay", "taxi_out", "wheels_off", "scheduled_time",
    "elapsed_time", "air_time", "wheels_on", "taxi_in", "scheduled_arrival", "arrival_time",
    "arrival_delay", "air_system_delay", "security_delay", "airline_delay",
    "late_aircraft_delay", "weather_delay",
]

# The five recorded causes of an arrival delay, in file order.
DELAY_CAUSE_COLUMNS = [
    "AIR_SYSTEM_DELAY", "SECURITY_DELAY", "AIRLINE_DELAY", "LATE_AIRCRAFT_DELAY", "WEATHER_DELAY",
]

# Flat booking event (topic flight_bookings), every field nullable.
FLAT_EVENT = _struct(
    "booking_id int, passenger_id int, first_name string, last_name string, gender string, "
    "age int, flight_number string, carrier_name string, origin_airport_code string, "
    "destination_airport_code string, scheduled_departure string, flight_status string")

# Nested booking event (topic bookings).
NESTED_EVENT = T.StructType([
    T.StructField("event_time", T.StringType()),
    T.StructField("ticket_id", T.StringType()),
    T.StructField("flight_info", _struct("flight_id string, origin string, dest string, airline string")),
    T.StructField("passenger", _struct("id string, name string, gender string")),
    T.StructField("price", T.IntegerType()),
    T.StructField("weather", T.StringType()),
])

# Weather reply body: only element 0 of each daily array is used.
WEATHER_BODY = T.StructType([T.StructField("daily", T.StructType([
    T.StructField("time", T.ArrayType(T.StringType())),
    T.StructField("temperature_2m_max", T.ArrayType(T.DoubleType())),
    T.StructField("precipitation_sum", T.ArrayType(T.DoubleType())),
    T.StructField("windspeed_10m_max", T.ArrayType(T.DoubleType())),
    T.StructField("weathercode", T.ArrayType(T.DoubleType())),
]))])
