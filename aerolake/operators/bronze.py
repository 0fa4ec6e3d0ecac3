"""Raw inputs into bronze tables: renames, carrier lookup, aircraft type, calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake import schemas
from aerolake.functions import columns as C

# Aircraft type names a flight can be assigned.
AIRCRAFT_TYPES = [
    "Airbus A220", "Airbus A319", "Airbus A340", "Airbus A380", "Antonov An-148", "ATR 42",
    "BAe 146", "Boeing 727", "Boeing 747", "Cessna 208", "Comac C919", "Dash 8-100", "Dornier 328",
    "Embraer E170", "Embraer E195", "Fokker 100", "McDonnell Douglas MD-80", "Sukhoi Superjet 100",
]


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns by mapping; keys that are absent are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present)


def lower_case_columns(df: DataFrame) -> DataFrame:
    return rename_columns(df, {c: c.lower() for c in df.columns})


def bronze_airports(airports: DataFrame) -> DataFrame:
    """Airport rows under lower-case names, values and nulls unchanged."""
    return lower_case_columns(airports)


def join_carriers(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Left-join carrier names on the exact carrier code.

    ``carriers`` is a fixed reference file of a few dozen rows at most, so it is
    broadcast; an unknown or null code keeps the flight with two null columns.
    """
    lookup = carriers.select(F.col("IATA_CODE").alias("iata_code"),
                             F.col("AIRLINE").alias("carrier_name"))
    return flights.join(F.broadcast(lookup), flights["carrier_code"] == lookup["iata_code"], "left")


def assign_aircraft_type(flights: DataFrame, seed: int, value_columns: list[str]) -> DataFrame:
    """One aircraft type per flight, drawn from the seed and the row's own values.

    Identical rows get the same type and a rerun repeats it.
    """
    h = F.xxhash64(F.lit(int(seed)), F.lit("aircrafttype"), *[F.col(c) for c in value_columns])
    idx = (F.pmod(h, F.lit(len(AIRCRAFT_TYPES))) + 1).cast("int")
    return flights.withColumn(
        "aircrafttype", F.element_at(F.array(*[F.lit(t) for t in AIRCRAFT_TYPES]), idx))


def bronze_flights(flight_legs: DataFrame, carriers: DataFrame, seed: int = 42) -> DataFrame:
    """The bronze flight table: lower-case names, NaN as null, carrier names, aircraft type."""
    cols = []
    for field in schemas.FLIGHT_LEGS.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.DoubleType):
            c = C.nan_to_null(c)
        name = "carrier_code" if field.name == "AIRLINE" else field.name.lower()
        cols.append(c.alias(name))
    flights = flight_legs.select(*cols)
    value_columns = list(flights.columns)
    flights = join_carriers(flights, carriers)
    flights = assign_aircraft_type(flights, seed, value_columns)
    return flights.select(*value_columns, "iata_code", "carrier_name", "aircrafttype")


def calendar_dimension(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row per day from ``start`` to ``end`` (ISO dates, both included), id from 1."""
    start_d = F.to_date(F.lit(start))
    days = spark.range(1).select(F.datediff(F.to_date(F.lit(end)), start_d).alias("n"))
    d = F.date_add(start_d, F.col("offset").cast("int"))
    return (days.select(F.explode(F.sequence(F.lit(0), F.col("n"))).alias("offset"))
            .select((F.col("offset") + 1).cast("int").alias("id"), d.alias("d"))
            .select(
                "id",
                C.date_key("d").alias("calenderdate"),
                (F.weekday("d") + 1).cast("int").alias("dayofweek"),
                F.dayofmonth("d").alias("dayofmonth"),
                F.month("d").alias("monthnumber"),
                F.date_format("d", "MMMM").alias("monthname"),
                F.quarter("d").alias("quarter"),
                F.year("d").alias("year"),
                (F.weekday("d") >= 5).alias("isweekend")))


def calendar_for_flight_year(spark: SparkSession, flight_legs: DataFrame) -> DataFrame:
    """The calendar of the flights' year (the smallest YEAR in the file).

    The year is one small aggregate; the calendar itself is generated by Spark.
    """
    year_row = flight_legs.agg(F.min("YEAR").alias("y")).first()
    year = int(year_row["y"]) if year_row and year_row["y"] is not None else 2015
    return calendar_dimension(spark, f"{year:04d}-01-01", f"{year:04d}-12-31")
