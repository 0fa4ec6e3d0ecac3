"""Live bookings: the newest message of each ticket, kept in streaming state.

The state holds one row for each ticket. After each batch the stream hands on the
current rows of the tickets that the batch touched. They are stored under the batch's
number, so a batch that runs again after a failure replaces its own files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerolake.functions import columns as C
from aerolake.streaming import events as E

# Which of two messages is newer: broker time, then partition, then offset.
ORDER = ("kafka_ingest_time", "partition", "offset")
VALUES = ("passenger_id", "flight_id", "airline_name", "ticket_price", "origin_airport_code", "dest_airport_code")


def newest_rows(rows: DataFrame, *more: str) -> DataFrame:
    """One row for each ticket: the newest, whatever order the rows come in. Rows without a ticket are left out."""
    newest = F.max(F.struct(*ORDER, *VALUES, *more)).alias("newest")
    return rows.where("ticket_id IS NOT NULL").groupBy("ticket_id").agg(newest).select("ticket_id", "newest.*")


def land_changes(raw_stream: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the stream that stores, batch by batch, the current rows of tickets with new messages."""
    position = ("partition", "offset")
    silver = E.silver_bookings(E.decode_nested_bookings(raw_stream.where(F.col("topic") == E.NESTED_TOPIC), position), position)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    return (newest_rows(silver).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(write_batch).trigger(**(trigger or {"availableNow": True})).start())


def merge_changes(current: DataFrame | None, changes: DataFrame) -> DataFrame:
    """The table of current rows after the stored changes, one row for each ticket.

    Only batches from the last one that left a row in ``current`` on are read. To merge a
    batch twice changes nothing.
    """
    if current is not None:
        merged_upto = current.agg(F.max("batch_id")).first()[0]
        changes = current.unionByName(changes.where(F.col("batch_id") >= (merged_upto or 0)).select(*current.columns))
    return newest_rows(changes, "batch_id")


def live_booking_fact(current: DataFrame, airports: DataFrame, year: int = 2015) -> DataFrame:
    """Current bookings with the day of ``year`` of their last message and the cities of both airports.

    ``airports`` is a fixed reference file of a few hundred rows, so it is broadcast.
    """
    def city(side: str) -> DataFrame:
        return F.broadcast(airports.select(F.col("IATA_CODE").alias(f"{side}_airport_code"), F.col("CITY").alias(f"{side}_city")))
    day = F.to_date(F.to_utc_timestamp("kafka_ingest_time", F.current_timezone()))
    return (current.join(city("origin"), "origin_airport_code", "left").join(city("dest"), "dest_airport_code", "left")
            .select("ticket_id", "passenger_id", "flight_id", "airline_name", "ticket_price",
                    C.day_of_year_id(day, year).alias("date_id"), "origin_airport_code", "origin_city",
                    "dest_airport_code", "dest_city", "kafka_ingest_time"))
