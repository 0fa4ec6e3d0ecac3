"""Landing flat booking events once each, dropping producer resends.

A resend repeats the value bytes of its original within a short horizon. Each
micro-batch keeps, per distinct value, the copy with the earliest broker time
(ties: smaller partition, then offset), drops values already landed within the
horizon, and records the kept values in a state table partitioned by batch. A copy
that arrives later but has an earlier broker time is landed with a mark of the time
that it replaces, and readers leave the replaced row out. State older than the
horizon is removed by the run that wrote it, so state stays bounded. Outputs and
state are written per batch id with overwrite, so a replayed batch after a
failure rewrites the same files instead of adding copies.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.streaming import events as E
from aerolake.streaming.landing import path_exists, remove_folder


def first_copies(batch: DataFrame) -> DataFrame:
    """Per distinct non-null value: the earliest copy's broker time, partition and offset."""
    return (batch.where(F.col("value").isNotNull())
            .groupBy("value")
            .agg(F.min(F.struct("timestamp", "partition", "offset")).alias("first"))
            .select("value", F.col("first.timestamp").alias("timestamp"),
                    F.col("first.partition").alias("partition"),
                    F.col("first.offset").alias("offset"),
                    F.sha2(F.col("value"), 256).alias("value_hash")))


def make_batch_writer(spark: SparkSession, output: str, state: str, horizon_seconds: int = 600):
    """The ``foreachBatch`` function that lands one micro-batch."""

    newest_of: dict[int, dt.datetime] = {}
    horizon = F.expr(f"INTERVAL {int(horizon_seconds)} SECONDS")

    def forget_before(time: dt.datetime) -> None:
        """Remove state that this run wrote and that no later message can repeat."""
        for old in [b for b, newest in newest_of.items() if newest < time - dt.timedelta(seconds=horizon_seconds)]:
            remove_folder(spark, f"{state}/batch_id={old}")
            del newest_of[old]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        firsts = first_copies(batch).cache()
        try:
            bounds = firsts.agg(F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi")).first()
            if bounds["lo"] is None:
                return
            fresh = firsts.withColumn("replaces", F.lit(None).cast("timestamp"))
            if path_exists(spark, state):
                seen = (spark.read.parquet(state)
                        .where((F.col("batch_id") < batch_id)
                               & F.col("timestamp").between(F.lit(bounds["lo"]) - horizon, F.lit(bounds["hi"]) + horizon))
                        .groupBy("value_hash").agg(F.min("timestamp").alias("replaces")))
                fresh = firsts.join(seen, "value_hash", "left").where(
                    F.col("replaces").isNull() | (F.col("timestamp") < F.col("replaces")))
            decoded = E.decode_flat_bookings(fresh, keep=("value_hash", "replaces"))
            decoded.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")
            (fresh.select("value_hash", "timestamp").write.mode("overwrite")
             .parquet(f"{state}/batch_id={batch_id}"))
            newest_of[batch_id] = bounds["hi"]
            forget_before(bounds["lo"])
        finally:
            firsts.unpersist()

    return write_batch


def land_deduplicated(raw_stream: DataFrame, output: str, state: str, checkpoint: str,
                      horizon_seconds: int = 600, trigger: dict | None = None):
    """Start the deduplicating landing of flat booking events."""
    spark = raw_stream.sparkSession
    flat = raw_stream.where(F.col("topic") == E.FLAT_TOPIC).select(
        "topic", "partition", "offset", "value", "timestamp")
    return (flat.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(make_batch_writer(spark, output, state, horizon_seconds))
            .trigger(**(trigger or {"availableNow": True})).start())


def read_landed(spark: SparkSession, output: str) -> DataFrame:
    """The landed events, each with the earliest broker time among its copies."""
    landed = spark.read.parquet(output)
    replaced = landed.where("replaces IS NOT NULL").select("value_hash", F.col("replaces").alias("ingestion_timestamp"))
    return landed.join(replaced, ["value_hash", "ingestion_timestamp"], "left_anti").select(
        *E.FLAT_COLUMNS, "ingestion_timestamp")
