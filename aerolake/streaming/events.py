"""Broker messages into flat, nested bronze and silver booking rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake import schemas
from aerolake.functions import columns as C

FLAT_TOPIC = "flight_bookings"
NESTED_TOPIC = "bookings"

FLAT_COLUMNS = ["booking_id", "carrier_name", "flight_number", "origin_airport_code",
                "destination_airport_code", "age", "flight_status"]


def value_text(value: Column | str = "value") -> Column:
    """The message value as UTF-8 text, invalid bytes replaced."""
    v = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(v.cast("string"))


def parse_json(value: Column | str, schema) -> Column:
    """Parse the value against ``schema``; anything but one JSON object gives null."""
    return C.json_object(value_text(value), schema)


def _text_fields(event: Column, value: Column | str, names: list[str]) -> dict[str, Column]:
    """Text fields of a parsed event; a value that is no JSON text (such as a number) is null."""
    whole = F.try_parse_json(value_text(value))

    def checked(name: str) -> Column:
        kind = F.schema_of_variant(F.try_variant_get(whole, f"$.{name}", "variant"))
        return F.when(F.coalesce(kind, F.lit("STRING")) == "STRING", event.getField(name))
    return {name: checked(name) for name in names}


def decode_flat_bookings(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Seven fields of the flat booking event plus the broker time.

    A missing or mistyped field is null; a message that is not a JSON object
    gives a row of nulls. Codes keep their case and spaces. Columns of ``raw`` named
    in ``keep`` are carried along.
    """
    ev = parse_json("value", schemas.FLAT_EVENT)
    texts = _text_fields(ev, "value", [f.name for f in schemas.FLAT_EVENT.fields
                                       if f.dataType.typeName() == "string"])
    return raw.select(*[texts.get(c, ev.getField(c)).alias(c) for c in FLAT_COLUMNS],
                      F.col("timestamp").alias("ingestion_timestamp"), *keep)


def decode_nested_bookings(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The nested booking event flattened to the nine bronze columns, its weather and those named in ``keep``."""
    ev = parse_json("value", schemas.NESTED_EVENT)
    info = ev.getField("flight_info")
    return raw.select(
        ev.getField("event_time").alias("event_time_str"),
        F.col("timestamp").alias("kafka_ingest_time"),
        ev.getField("ticket_id").alias("ticket_id"),
        info.getField("flight_id").alias("flight_id"),
        info.getField("origin").alias("origin_airport"),
        info.getField("dest").alias("dest_airport"),
        info.getField("airline").alias("airline_name"),
        ev.getField("passenger").getField("id").alias("passenger_id"),
        ev.getField("price").alias("ticket_price"),
        ev.getField("weather").alias("weather_condition"),
        *keep,
    )


BRONZE_NESTED_COLUMNS = ["event_time_str", "kafka_ingest_time", "ticket_id", "flight_id",
                         "origin_airport", "dest_airport", "airline_name", "passenger_id",
                         "ticket_price"]


def bronze_nested_bookings(raw: DataFrame) -> DataFrame:
    return decode_nested_bookings(raw).select(*BRONZE_NESTED_COLUMNS)


def silver_bookings(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Normalized airport codes, required price and flight, UTC ingest date parts; ``keep`` names further columns."""
    return (parsed.where(F.col("ticket_price").isNotNull() & F.col("flight_id").isNotNull())
            .select("ticket_id", "ticket_price", "weather_condition", "flight_id",
                    C.normalize_code("origin_airport").alias("origin_airport_code"),
                    C.normalize_code("dest_airport").alias("dest_airport_code"),
                    "airline_name", "passenger_id", "kafka_ingest_time",
                    C.utc_date_part("kafka_ingest_time", "year").alias("ingest_year"),
                    C.utc_date_part("kafka_ingest_time", "month").alias("ingest_month"),
                    C.utc_date_part("kafka_ingest_time", "day").alias("ingest_day"),
                    F.lit("SILVER").alias("data_layer"), *keep))


def quarantine_reason(value: Column | str = "value") -> Column:
    """'null_value', 'malformed_json', or null for a readable JSON object."""
    v = F.col(value) if isinstance(value, str) else value
    text = v.cast("string")
    return (F.when(v.isNull(), F.lit("null_value"))
            .when(~F.is_valid_utf8(text) | ~C.is_json_object(text), F.lit("malformed_json")))


def quarantine(raw: DataFrame) -> DataFrame:
    """Messages that cannot be read as one JSON object, with position and reason."""
    reason = quarantine_reason("value")
    return raw.where(reason.isNotNull()).select(
        "topic", "partition", "offset", F.col("timestamp").alias("broker_time"),
        reason.alias("reason"), value_text("value").alias("value_text"))


def readable(raw: DataFrame) -> DataFrame:
    """Messages kept for landing: the complement of :func:`quarantine`."""
    return raw.where(quarantine_reason("value").isNull())


def event_lag_profile(raw: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Per UTC broker day: messages, late messages and the largest lag in seconds.

    The lag is broker time minus the event's own ISO-8601 UTC event_time.
    """
    ev = parse_json("value", schemas.NESTED_EVENT)
    event_time = F.try_to_timestamp(ev.getField("event_time"))
    lag = F.unix_micros(F.col("timestamp")) - F.unix_micros(event_time)
    lag_s = F.floor(lag / F.lit(1_000_000)).cast("long")
    day = F.to_date(F.to_utc_timestamp(F.col("timestamp"), F.current_timezone()))
    return raw.groupBy(day.alias("broker_day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(lag > F.lit(threshold_seconds * 1_000_000), 1)).alias("late_events"),
        F.max(lag_s).alias("max_lag_seconds"))


def flat_status_counts(flat: DataFrame) -> DataFrame:
    """Per carrier and status: events and distinct non-null flight numbers."""
    return flat.groupBy("carrier_name", "flight_status").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("flight_number").alias("distinct_flights"))


def flat_route_counts(flat: DataFrame) -> DataFrame:
    """Per normalized route: events and distinct non-null booking ids."""
    o = C.normalize_code("origin_airport_code")
    d = C.normalize_code("destination_airport_code")
    kept = flat.where(o.isNotNull() & (o != "") & d.isNotNull() & (d != ""))
    return kept.groupBy(o.alias("origin_airport_code"), d.alias("destination_airport_code")).agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_distinct("booking_id").alias("distinct_booking_ids"))


def carrier_month_passengers(raw_flat: DataFrame) -> DataFrame:
    """Per carrier and UTC broker month: messages and about how many passenger ids.

    One HyperLogLog sketch of 2**14 registers per group and task is shuffled.
    """
    ev = parse_json("value", schemas.FLAT_EVENT)
    month = F.trunc(F.to_date(F.to_utc_timestamp(F.col("timestamp"), F.current_timezone())), "month")
    passengers = F.hll_sketch_estimate(F.hll_sketch_agg("passenger_id", F.lit(14)))
    carrier = _text_fields(ev, "value", ["carrier_name"])["carrier_name"]
    return (raw_flat.select(carrier.alias("carrier_name"), month.alias("broker_month"),
                            ev.getField("passenger_id").alias("passenger_id"))
            .groupBy("carrier_name", "broker_month")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.coalesce(passengers, F.lit(0)).alias("approx_passengers")))


def silver_carrier_revenue(silver: DataFrame) -> DataFrame:
    """Per airline and ingest month: tickets and summed ticket price."""
    return silver.groupBy("airline_name", "ingest_year", "ingest_month").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.sum(F.col("ticket_price").cast("long")).alias("revenue"))
