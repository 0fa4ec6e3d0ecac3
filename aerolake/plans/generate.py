"""Jobs that build the synthetic bronze tables and booking events, and the full refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.operators import generate as G
from aerolake.plans.common import Inputs, warehouse_for
from aerolake.plans import star
from aerolake.sources import broker


def _cast_like(df: DataFrame, like: DataFrame) -> DataFrame:
    """Keep the column names and types of an existing table."""
    types = dict(like.dtypes)
    return df.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c)
                       for c in like.columns])


def bronze_passengers_generate(spark: SparkSession, source_dir: str, n: int = 1000,
                               seed: int = 42) -> DataFrame:
    """n synthetic passengers into the bronze passenger table."""
    wh = warehouse_for(spark, source_dir)
    rows = _cast_like(G.generate_passengers(spark, n, seed), Inputs(spark, source_dir).passengers)
    wh.write(rows, "bronze", "passenger")
    return wh.read("bronze", "passenger")


def bronze_payments_generate(spark: SparkSession, source_dir: str, n: int = 1000,
                             seed: int = 42) -> DataFrame:
    """n synthetic payments into the bronze payment table."""
    wh = warehouse_for(spark, source_dir)
    rows = _cast_like(G.generate_payments(spark, n, seed), Inputs(spark, source_dir).payments)
    wh.write(rows, "bronze", "payment")
    return wh.read("bronze", "payment")


def bronze_tickets_generate(spark: SparkSession, source_dir: str, n: int = 1000,
                            seed: int = 42) -> DataFrame:
    """n synthetic tickets into the bronze ticket table (seat and allowance as numbers)."""
    wh = warehouse_for(spark, source_dir)
    wh.write(G.generate_tickets(spark, n, seed), "bronze", "ticket")
    return wh.read("bronze", "ticket")


def booking_key_ranges(spark: SparkSession, source_dir: str) -> dict[str, tuple[int, int]]:
    """Key ranges of the real dimensions: id spans of passengers, tickets, payments; 1..flights."""
    raw = Inputs(spark, source_dir)
    spans = {}
    for col, table in (("passengerid", raw.passengers), ("ticketid", raw.tickets),
                       ("paymentid", raw.payments)):
        row = table.agg(F.min("id").alias("lo"), F.max("id").alias("hi")).first()
        spans[col] = (int(row["lo"] or 0), int(row["hi"] or 0))
    spans["flightid"] = (1, max(1, raw.flight_legs.count()))
    return spans


def bronze_bookings_generate(spark: SparkSession, source_dir: str, n: int = 9999,
                             seed: int = 42) -> DataFrame:
    """n synthetic bookings whose keys fall in the real dimension ranges."""
    wh = warehouse_for(spark, source_dir)
    rows = G.generate_bookings(spark, n, seed, booking_key_ranges(spark, source_dir))
    wh.write(_cast_like(rows, Inputs(spark, source_dir).bookings), "bronze", "booking")
    return wh.read("bronze", "booking")


def booking_event_generate(spark: SparkSession, source_dir: str, n: int = 1000,
                           start: str = "2015-01-01 00:00:00", seed: int = 42) -> DataFrame:
    """n seeded flat booking events with carriers and airports read from the reference files."""
    raw = Inputs(spark, source_dir)
    return G.generate_booking_events(spark, raw.carriers, raw.airports, n, start, seed)


def booking_event_publish(spark: SparkSession, source_dir: str,
                          topic: str = "booking_fact", bootstrap_servers: str | None = None) -> DataFrame:
    """Publish every bookings row as one JSON message; offline the messages land in a folder."""
    wh = warehouse_for(spark, source_dir)
    raw = Inputs(spark, source_dir)
    if bootstrap_servers:
        return broker.publish(raw.bookings, topic, bootstrap_servers=bootstrap_servers)
    return spark.read.parquet(wh.write(broker.to_messages(raw.bookings, topic), "outbox", topic))


def bronze_full_refresh(spark: SparkSession, source_dir: str, seed: int = 42) -> DataFrame:
    """Rebuild all eight bronze tables, replacing their contents; one row per table with its count."""
    wh = warehouse_for(spark, source_dir)
    star.bronze_airports_load(spark, source_dir)
    star.bronze_flights_load(spark, source_dir)
    star.bronze_weather_load(spark, source_dir)
    star.bronze_calendar_load(spark, source_dir)
    bronze_passengers_generate(spark, source_dir, seed=seed)
    bronze_payments_generate(spark, source_dir, seed=seed)
    bronze_tickets_generate(spark, source_dir, seed=seed)
    bronze_bookings_generate(spark, source_dir, seed=seed)
    tables = ["airport", "flight", "weather", "date", "passenger", "payment", "ticket", "booking"]
    parts = [wh.read("bronze", t).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(t).alias("table_name"), "row_count") for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
