"""Jobs that follow the booking topics: raw archive, current bookings, and messages to other systems.

Without a broker address they read ``booking_events`` in the input folder as a file stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake import schemas
from aerolake.plans.common import Inputs, warehouse_for
from aerolake.plans.streams import SILVER_CTES, stream_paths
from aerolake.sources import broker
from aerolake.sources.tables import input_path, input_stream
from aerolake.streaming import events as E
from aerolake.streaming import live as L
from aerolake.streaming.landing import land_parquet, run_to_end

TOPICS = (E.FLAT_TOPIC, E.NESTED_TOPIC)


def _subscribed(spark: SparkSession, source_dir: str, topics: Sequence[str], servers: str | None,
                starting_offsets: str, max_files_per_trigger: int | None) -> DataFrame:
    if servers:
        return broker.subscribe(spark, servers, ",".join(topics), starting_offsets)
    return input_stream(spark, source_dir, "booking_events", max_files_per_trigger).where(F.col("topic").isin(*topics))


def archive_dir(spark: SparkSession, source_dir: str) -> str:
    """The folder of the raw archive. It is laid out like an input folder, so every stream job can read it again."""
    return f"{warehouse_for(spark, source_dir).root}/topic_archive"


def broker_topic_archive(spark: SparkSession, source_dir: str, topics: Sequence[str] = TOPICS, servers: str | None = None,
                         starting_offsets: str = "latest", max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep every message of the subscribed topics as it came, with its position.

    Nothing is decoded or dropped. Any stream job takes ``archive_dir`` as its input
    folder and then gives what it gives from the topic, also with decoders written later.
    ``starting_offsets`` counts at the first start only.
    """
    folder = archive_dir(spark, source_dir)
    messages = _subscribed(spark, source_dir, topics, servers, starting_offsets, max_files_per_trigger)
    run_to_end(land_parquet(messages.select(*schemas.BOOKING_EVENTS.names), input_path(folder, "booking_events"),
                            f"{folder}/_checkpoint"))
    kept = Inputs(spark, folder).booking_events
    return kept.select("topic", "partition", "offset", F.col("key").alias("message_key"), "value",
                       F.col("timestamp").alias("broker_time"))


def live_booking_fact_load(spark: SparkSession, source_dir: str, servers: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the gold table of live bookings up to date: one row for each ticket, from its newest message."""
    wh = warehouse_for(spark, source_dir)
    changes, checkpoint = stream_paths(spark, source_dir, "live_booking_changes")
    messages = _subscribed(spark, source_dir, [E.NESTED_TOPIC], servers, "earliest", max_files_per_trigger)
    run_to_end(L.land_changes(messages, changes, checkpoint))
    before = wh.read("silver", "live_booking") if wh.exists("silver", "live_booking") else None
    wh.write(L.merge_changes(before, spark.read.parquet(changes)), "silver", "live_booking")
    wh.write(L.live_booking_fact(wh.read("silver", "live_booking"), Inputs(spark, source_dir).airports),
             "gold", "fact_live_booking")
    return wh.read("gold", "fact_live_booking")


def booking_stream_publish(spark: SparkSession, source_dir: str, topic: str = "clean_bookings", servers: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Send cleaned live bookings to ``topic`` as they arrive; returns the sent rows, read from the messages.

    Without a broker address a folder takes the topic's place.
    """
    path, checkpoint = stream_paths(spark, source_dir, f"published/{topic}")
    messages = _subscribed(spark, source_dir, [E.NESTED_TOPIC], servers, "earliest", max_files_per_trigger)
    clean = E.silver_bookings(E.decode_nested_bookings(messages))
    run_to_end(broker.publish_stream(clean, topic, checkpoint, bootstrap_servers=servers, path=path))
    sent = broker.read_topic(spark, servers, topic) if servers else spark.read.parquet(path)
    return broker.from_messages(sent, clean.schema)


# ---- reference SQL (DuckDB dialect) over the topic read as a table, used to test the jobs ----

TOPIC_ARCHIVE_SQL = """
SELECT topic, partition, "offset", key AS message_key, value, timestamp AS broker_time
FROM booking_events WHERE topic IN ('flight_bookings', 'bookings')
"""

LIVE_BOOKING_FACT_SQL = "WITH " + SILVER_CTES + """,
newest AS (
  SELECT * FROM silver WHERE ticket_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY kafka_ingest_time DESC, partition DESC, "offset" DESC) = 1)
SELECT ticket_id, passenger_id, flight_id, airline_name, ticket_price,
  CASE WHEN year(kafka_ingest_time) = 2015 THEN CAST(dayofyear(kafka_ingest_time) AS INTEGER) END AS date_id,
  origin_airport_code, o.CITY AS origin_city, dest_airport_code, d.CITY AS dest_city, kafka_ingest_time
FROM newest LEFT JOIN airports o ON o.IATA_CODE = origin_airport_code LEFT JOIN airports d ON d.IATA_CODE = dest_airport_code
"""
