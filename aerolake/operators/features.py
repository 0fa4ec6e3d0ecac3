"""The departure-delay training set and its preparation for the models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions import columns as C

MEASURES = ["temperature_c", "precipitation_mm", "wind_speed_kph"]
SCORING_REQUIRED = ["flight_id", "day_of_week", "distance", "dep_hour", "dep_minute",
                    "carrier_name", "origin_airport", *MEASURES]
TRAINING_COLUMNS = ["flight_id", "day_of_week", "distance", "dep_hour", "dep_minute",
                    "carrier_name", "origin_airport", *MEASURES, "is_delayed", "delay_minutes"]


def completed_flights(gold_flights: DataFrame) -> DataFrame:
    """Gold flights neither cancelled nor diverted; a null flag drops the row."""
    return gold_flights.where(~F.col("cancelled") & ~F.col("diverted"))


def join_weather(flights: DataFrame, gold_weather: DataFrame, flight_key: str = "date_id") -> DataFrame:
    """Left-join origin-day weather on airport and ``flight_key`` = weather day.

    Weather holds one row per airport and day, so no flight is repeated. The
    weather side grows only with airport-days; adaptive execution broadcasts it
    when its measured size allows and falls back to a sort-merge join otherwise.
    """
    w = gold_weather.select(
        F.col("airport_iata").alias("_w_airport"), F.col("date_id").alias("_w_day"),
        *MEASURES, "weather_condition")
    cond = (flights["origin_airport"] == w["_w_airport"]) & (flights[flight_key] == w["_w_day"])
    return flights.join(w, cond, "left").drop("_w_airport", "_w_day")


def delay_training_set(gold_flights: DataFrame, gold_weather: DataFrame,
                       keep_condition: bool = False) -> DataFrame:
    """Completed flights with origin-day weather, clock parts and the delayed label.

    Flights that were not numbered give rows without a ``flight_id``.
    """
    joined = join_weather(completed_flights(gold_flights), gold_weather)
    cols = [
        *([F.col("id").alias("flight_id")] if "id" in gold_flights.columns else []), "day_of_week", "distance",
        C.dep_hour("scheduled_departure").alias("dep_hour"),
        C.dep_minute("scheduled_departure").alias("dep_minute"),
        "carrier_name", "origin_airport", *MEASURES,
        C.delay_label("departure_delay").alias("is_delayed"),
        F.col("departure_delay").alias("delay_minutes"),
    ]
    if keep_condition:
        cols.append("weather_condition")
    return joined.select(*cols)


def impute_weather(training: DataFrame, temperatures: DataFrame | None = None) -> DataFrame:
    """Fill missing weather and drop rows without a target or departure hour.

    Temperature takes the mean over rows that have one (0 when none has); the
    mean is a scalar subquery that Spark evaluates once and inlines. ``temperatures``
    may give the same rows by a cheaper plan, such as one without flight ids.
    """
    mean = (training if temperatures is None else temperatures).agg(F.avg("temperature_c")).scalar()
    filled = training.select(
        *[c for c in training.columns if c not in MEASURES],
        F.coalesce(F.col("temperature_c").cast("double"), mean, F.lit(0.0))
        .alias("temperature_c"),
        F.coalesce("precipitation_mm", F.lit(0)).alias("precipitation_mm"),
        F.coalesce("wind_speed_kph", F.lit(0)).alias("wind_speed_kph"),
    )
    return filled.dropna(subset=["delay_minutes", "is_delayed", "dep_hour"]).select(*TRAINING_COLUMNS)


def scoring_rows(training: DataFrame) -> DataFrame:
    """Rows with every model input present; no imputation."""
    return training.dropna(subset=SCORING_REQUIRED)


def null_drop_audit(training: DataFrame) -> DataFrame:
    """Rows before and after dropping scoring rows with a missing input, in one pass."""
    complete = F.lit(True)
    for c in (c for c in SCORING_REQUIRED if c in training.columns):
        complete = complete & F.col(c).isNotNull()
    return training.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count(F.when(complete, 1)).alias("rows_after"),
    ).select("rows_before", "rows_after",
             (F.col("rows_before") - F.col("rows_after")).alias("rows_dropped"))


def train_test_split(df: DataFrame, key: str = "flight_id", test_fraction: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Add ``is_test`` from a hash of the key and seed, independent of order and partitioning."""
    buckets = 1_000_000
    u = F.pmod(C.draw(seed, "split", key), F.lit(buckets))
    return df.withColumn("is_test", u < F.lit(int(round(test_fraction * buckets))))
