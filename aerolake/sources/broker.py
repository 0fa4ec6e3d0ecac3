"""Publishing rows as JSON messages to a broker topic (or a folder when offline)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from aerolake.streaming.landing import land_parquet

# Times in messages keep their microseconds and name their zone.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def to_messages(df: DataFrame, topic: str) -> DataFrame:
    """One message per row: no key; value is compact JSON of all columns, nulls left out."""
    return df.select(F.lit(topic).alias("topic"),
                     F.to_json(F.struct(*[F.col(c) for c in df.columns]), JSON_OPTIONS).alias("value"))


def from_messages(messages: DataFrame, schema: StructType) -> DataFrame:
    """The rows that :func:`to_messages` has sent."""
    return messages.select(F.from_json(F.col("value").cast("string"), schema, JSON_OPTIONS).alias("row")).select("row.*")


def publish(df: DataFrame, topic: str, *, bootstrap_servers: str | None = None,
            path: str | None = None) -> DataFrame:
    """Send rows to ``topic`` on a Kafka broker, or append them to ``path`` offline.

    Returns the messages that were sent (topic and value text).
    """
    messages = to_messages(df, topic)
    if bootstrap_servers:
        (messages.select("topic", F.col("value").cast("binary").alias("value"))
         .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save())
    elif path:
        messages.write.mode("append").parquet(path)
    else:
        raise ValueError("give a broker address or an offline folder")
    return messages


def publish_stream(df: DataFrame, topic: str, checkpoint: str, *, bootstrap_servers: str | None = None,
                   path: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Start sending the rows of a stream to ``topic`` as they arrive, or to the folder ``path`` offline.

    A restart from the same checkpoint goes on where the last complete batch ended. A broker
    may get the messages of a batch that failed halfway twice; the folder never does.
    """
    messages = to_messages(df, topic)
    if bootstrap_servers:
        return (messages.select("topic", F.col("value").cast("binary").alias("value")).writeStream.format("kafka")
                .option("kafka.bootstrap.servers", bootstrap_servers).option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"availableNow": True})).start())
    if not path:
        raise ValueError("give a broker address or an offline folder")
    return land_parquet(messages, path, checkpoint, trigger=trigger)


def kafka_options(bootstrap_servers: str, topics: str, starting_offsets: str = "earliest") -> dict[str, str]:
    """Options of a topic subscription; ``topics`` is a comma-separated list.

    ``starting_offsets`` counts only for a new checkpoint; a resumed stream goes on where it ended.
    """
    return {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topics, "startingOffsets": starting_offsets}


def subscribe(spark: SparkSession, bootstrap_servers: str, topics: str, starting_offsets: str = "earliest") -> DataFrame:
    """The messages of broker topics as a stream, with the columns that the event decoders read.

    Needs Spark's Kafka connector on the class path.
    """
    reader = spark.readStream.format("kafka").options(**kafka_options(bootstrap_servers, topics, starting_offsets))
    return reader.load().select("topic", "partition", "offset", "key", "value", "timestamp")


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str) -> DataFrame:
    """All messages that ``topic`` holds now, as a table."""
    return spark.read.format("kafka").options(**kafka_options(bootstrap_servers, topic)).load()
