"""Generators: exact sizes, domains, repeatability, and stable prefixes."""

from __future__ import annotations

from pyspark.sql import functions as F

from aerolake.operators import generate as G
from aerolake.plans import generate as jobs


def test_passengers_domains_and_prefix(spark):
    small = G.generate_passengers(spark, 50, seed=7)
    big = G.generate_passengers(spark, 200, seed=7).repartition(5)
    rows = {r["id"]: r for r in big.collect()}
    assert sorted(rows) == list(range(200))
    for r in small.collect():
        assert rows[r["id"]] == r
    for r in rows.values():
        assert r["gender"] in ("MALE", "FEMALE")
        names = G.MALE_FIRST_NAMES if r["gender"] == "MALE" else G.FEMALE_FIRST_NAMES
        assert r["firstname"] in names and r["lastname"] in G.LAST_NAMES
        assert 10 <= r["age"] <= 120
        assert r["nationality"] in G.NATIONALITIES
        assert r["loyalitystatus"] in G.LOYALTY_STATUSES
    assert len(G.NATIONALITIES) == 108 and len(G.CURRENCY_CODES) == 38


def test_bookings_in_ranges_and_repeatable(spark):
    ranges = {"passengerid": (0, 9), "flightid": (1, 30), "ticketid": (5, 6), "paymentid": (0, 0)}
    a = G.generate_bookings(spark, 500, 3, ranges)
    b = G.generate_bookings(spark, 500, 3, ranges).repartition(7)
    assert sorted(a.collect()) == sorted(b.collect())
    agg = a.agg(*[F.min(c).alias(f"lo_{c}") for c in ranges],
                *[F.max(c).alias(f"hi_{c}") for c in ranges], F.count("*").alias("n"),
                F.min("id").alias("id0"), F.max("id").alias("id1")).first()
    assert agg["n"] == 500 and agg["id0"] == 1 and agg["id1"] == 500
    for c, (lo, hi) in ranges.items():
        assert lo <= agg[f"lo_{c}"] and agg[f"hi_{c}"] <= hi


def test_tickets_and_payments(spark):
    t = G.generate_tickets(spark, 300, 1).collect()
    assert all(1 <= r["seatnumber"] <= 90 and 10 <= r["baggageallowance"] <= 10000 for r in t)
    p = G.generate_payments(spark, 300, 1).collect()
    assert {r["currency"] for r in p} <= set(G.CURRENCY_CODES)


def test_booking_events(spark, data_root):
    ev = jobs.booking_event_generate(spark, f"{data_root}/sf0.001", n=400, seed=5)
    rows = ev.collect()
    assert sorted(r["booking_id"] for r in rows) == list(range(1, 401))
    for r in rows:
        assert r["origin_airport_code"] != r["destination_airport_code"]
        assert 10000 <= r["passenger_id"] <= 99999 and 18 <= r["age"] <= 75
        assert r["flight_number"][:2] == r["carrier_name"][:2].upper()
        assert 100 <= int(r["flight_number"][2:]) <= 999
    assert len({r["carrier_name"] for r in rows}) <= 5
    assert len({r["origin_airport_code"] for r in rows}) <= 8


def test_publish_round_trip(spark, data_root):
    source = f"{data_root}/odd"
    sent = jobs.booking_event_publish(spark, source, topic="fact")
    bookings = spark.read.parquet(f"{source}/bookings.parquet")
    back = sent.select(F.from_json("value", bookings.schema).alias("r")).select("r.*")
    def key(r):
        return tuple((v is None, v if v is not None else 0) for v in r)
    assert sorted(back.collect(), key=key) == sorted(bookings.collect(), key=key)
    assert sent.where(F.col("value").contains(" ") | F.col("value").contains("null")).count() == 0
