"""Broker messages and weather replies that are not exactly one JSON object are not read."""

from __future__ import annotations

from pyspark.sql import functions as F

from aerolake.operators.weather import parse_weather_replies
from aerolake.sources import broker
from aerolake.streaming import events


def test_flat_events_with_odd_json(spark):
    # Made-up messages: a good one, trailing text, two objects, single quotes, a number for a text.
    good = '{"booking_id":1,"carrier_name":"Air","age":30}'
    texts = [good, good + " xyz", good + good, "{'booking_id':1}", '{"booking_id":1,"carrier_name":5}']
    raw = spark.createDataFrame([(t,) for t in texts], "text string").select(
        "text", F.encode("text", "UTF-8").alias("value"), F.current_timestamp().alias("timestamp"),
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.lit(0).alias("offset"))
    rows = [(r["booking_id"], r["carrier_name"], r["age"]) for r in events.decode_flat_bookings(raw).collect()]
    assert rows == [(1, "Air", 30), (None,) * 3, (None,) * 3, (None,) * 3, (1, None, None)]
    assert {r["value_text"] for r in events.quarantine(raw).collect()} == set(texts[1:4])


def test_weather_reply_with_trailing_text_is_unusable(spark):
    body = '{"daily":{"temperature_2m_max":[21.5]}}'
    replies = spark.createDataFrame([(200, body), (200, body + " x")], "status_code int, body string")
    assert [(r["usable"], r["temperature_c"]) for r in parse_weather_replies(replies).collect()] == [
        (True, 21), (False, None)]


def test_kafka_subscription_options():
    assert broker.kafka_options("a:1,b:2", "bookings", "latest") == {
        "kafka.bootstrap.servers": "a:1,b:2", "subscribe": "bookings", "startingOffsets": "latest"}
