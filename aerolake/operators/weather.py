"""Weather replies: parsing, choosing one reply per airport-day, request planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolake import schemas
from aerolake.functions import columns as C


def parse_weather_replies(replies: DataFrame) -> DataFrame:
    """Parse each raw reply; unusable replies keep their row with null measures.

    A reply is usable when its status is 200 and its body is a JSON object with
    a ``daily`` object. Element 0 of each daily array is the day's value;
    measures are truncated toward zero.
    """
    parsed = C.json_object("body", schemas.WEATHER_BODY)
    daily = parsed.getField("daily")
    usable = (F.col("status_code") == 200) & daily.isNotNull()
    usable = F.coalesce(usable, F.lit(False))

    def first(field: str):
        return F.get(daily.getField(field), 0)

    code = F.when(usable, C.truncate_to_int(first("weathercode")))
    return replies.select(
        "*",
        usable.alias("usable"),
        F.when(usable, C.truncate_to_int(first("temperature_2m_max"))).alias("temperature_c"),
        F.when(usable, C.truncate_to_int(first("precipitation_sum"))).alias("precipitation_mm"),
        F.when(usable, C.truncate_to_int(first("windspeed_10m_max"))).alias("wind_speed_kph"),
        code.alias("weather_code"),
        C.weather_description(code).alias("weather_description"),
        F.substring(F.col("body"), 1, 500).alias("response_text"),
    )


def reply_parse_report(replies: DataFrame) -> DataFrame:
    """One row per reply with its usability, measures, code, description and text head."""
    return parse_weather_replies(replies).select(
        "request_id", "usable", "temperature_c", "precipitation_mm", "wind_speed_kph",
        "weather_code", "weather_description", "response_text")


def bronze_weather(replies: DataFrame, year: int = 2015) -> DataFrame:
    """One row per airport and day from its latest usable reply (ties: larger request id).

    The choice is an aggregate of ``max(struct(fetched_at, request_id, ...))`` per
    key, so each key's replies are reduced map-side before the shuffle.
    """
    parsed = parse_weather_replies(replies).where("usable")
    latest = (parsed.groupBy("airport_code", "date_key")
              .agg(F.max(F.struct("fetched_at", "request_id", "temperature_c", "precipitation_mm",
                                  "wind_speed_kph", "weather_description")).alias("r")))
    day = C.date_from_key("date_key")
    return latest.select(
        F.col("r.request_id").alias("id"),
        F.col("airport_code").alias("airportiata"),
        C.day_of_year_id(day, year).alias("dateid"),
        F.col("r.temperature_c").alias("temperaturec"),
        F.col("r.precipitation_mm").alias("precipitationmm"),
        F.col("r.wind_speed_kph").alias("windspeedkph"),
        F.col("r.weather_description").alias("weathercondition"),
    )


def reply_retry_audit(replies: DataFrame) -> DataFrame:
    """Per airport and day: requests, usable replies, failed statuses, last fetch time."""
    parsed = parse_weather_replies(replies)
    return parsed.groupBy("airport_code", "date_key").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("usable"), 1)).alias("usable_replies"),
        F.count(F.when(F.col("status_code") != 200, 1)).alias("failed_statuses"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def weather_request_plan(spark: SparkSession, airports: DataFrame, days: int = 79,
                         seed: int = 42, year: int = 2015) -> DataFrame:
    """For each day id 1..days pick one airport by a seeded draw and attach its coordinates.

    Airports are numbered by code (a fixed reference file of a few hundred
    rows, so numbering it in one task is cheap); each day draws an index and
    joins on it, so no request needs a per-row lookup.
    """
    numbered = airports.select(
        F.col("IATA_CODE").alias("airport_code"), F.col("LATITUDE").alias("latitude"),
        F.col("LONGITUDE").alias("longitude"),
        (F.row_number().over(Window.orderBy("IATA_CODE")) - 1).alias("idx"))
    total = airports.count()
    if total == 0:
        return numbered.select(F.lit(None).cast("int").alias("date_id"),
                               F.lit(None).cast("int").alias("date_key"), "airport_code",
                               "latitude", "longitude").limit(0)
    day_rows = spark.range(1, days + 1).select(F.col("id").cast("int").alias("date_id"))
    plan = day_rows.select(
        "date_id", F.pmod(C.draw(seed, "airport", "date_id"), F.lit(total)).cast("int").alias("idx"))
    d = C.date_from_day_id("date_id", year, 366)
    return (plan.join(F.broadcast(numbered), "idx", "inner")
            .select("date_id", C.date_key(d).alias("date_key"), "airport_code", "latitude",
                    "longitude"))

