"""The flight dimension: values against SQL, and ids that outlast later deliveries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from aerolake.operators import conform as K
from aerolake.plans import star
from aerolake.plans.common import Inputs
from tests.oracle import assert_same, rows_of

# The aircraft type is a seeded draw, which SQL can't repeat.
COLUMNS = [c for c in K.GOLD_FLIGHT_COLUMNS if c != "aircraft_type"]
GOLD_FLIGHTS_SQL = "WITH " + star.GOLD_FLIGHTS_CTE + f" SELECT {', '.join(COLUMNS)} FROM gold_flights"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_flight_dimension_equals_sql(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    assert_same(star.flight_dim_job(spark, source).select(*COLUMNS), source, GOLD_FLIGHTS_SQL)


def test_bronze_flights_are_the_delivered_rows(spark, data_root):
    source = f"{data_root}/odd"
    bronze = star.bronze_flights_load(spark, source)
    legs = spark.read.parquet(f"{source}/flight_legs.parquet")
    names = [c.lower() if c != "AIRLINE" else "carrier_code" for c in legs.columns]
    assert rows_of(bronze.select(*names).collect()) == rows_of(legs.replace(float("nan"), None).toDF(*names).collect())
    carriers = dict(spark.read.parquet(f"{source}/carriers.parquet").select("IATA_CODE", "AIRLINE").collect())
    for r in bronze.select("carrier_code", "iata_code", "carrier_name").distinct().collect():
        known = r.carrier_code in carriers
        assert (r.iata_code, r.carrier_name) == ((r.carrier_code, carriers[r.carrier_code]) if known else (None, None))


@pytest.fixture(scope="module")
def legs(spark, data_root, tmp_path_factory):
    """The flights of three months, some with the same natural key and some exact repeats."""
    source = f"{data_root}/odd"
    rows = spark.read.parquet(f"{source}/flight_legs.parquet").where("MONTH <= 3")
    same_key = rows.limit(40).withColumn("DISTANCE", F.col("DISTANCE") + 1)
    stored = str(tmp_path_factory.mktemp("legs") / "flight_legs")
    rows.unionByName(same_key).unionByName(rows.limit(20)).write.parquet(stored)
    return spark.read.parquet(stored), Inputs(spark, source).carriers


def test_numbered_flights_stay_together_for_folding_repeats(spark, legs):
    flights, carriers = legs
    some = flights.where("FLIGHT_NUMBER < 60")
    nothing = F.lit(None)
    undated = some.withColumns({"DAY": nothing.cast("int"), "FLIGHT_NUMBER": nothing.cast("int")})
    nameless = some.withColumn("AIRLINE", nothing.cast("string"))
    bronze = star.B.bronze_flights(flights.unionByName(undated).unionByName(nameless).unionByName(nameless), carriers)
    numbered = K.number_flights(bronze)
    rows = [tuple(r) for r in numbered.orderBy("id").collect()]
    assert [r[-1] for r in rows] == list(range(1, bronze.count() + 1))
    assert [r[:-1] for r in rows] == [tuple(r) for r in bronze.orderBy(*K.flight_order(bronze)).collect()]
    smallest = {}
    for r in rows:
        smallest.setdefault(r[:-1], r[-1])
    once = K.first_of_repeats(numbered)
    # One shuffle for the flights and one for the counts of their blocks.
    assert once._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    assert sorted((r.id, tuple(r)[:-1]) for r in once.collect()) == sorted((i, r) for r, i in smallest.items())
    assert len(smallest) < len(rows)
    signed = flights.withColumn("DEPARTURE_DELAY", F.lit(-0.0))
    delays = K.first_of_repeats(K.number_flights(star.B.bronze_flights(signed, carriers))).select(F.col("departure_delay").cast("string"))
    assert {r[0] for r in delays.distinct().collect()} == {"0.0"}


def _ids(spark, warehouse):
    return {r.id: tuple(r) for r in star.delivered_flights(spark, warehouse).collect()}


def test_months_in_order_give_the_ids_of_one_load(spark, legs, scratch_dir):
    flights, carriers = legs
    for month in (1, 2, 3):
        star.add_flight_delivery(spark, scratch_dir, flights.where(f"MONTH = {month}"), carriers)
    at_once = K.conform_flight(star.B.bronze_flights(flights, carriers))
    assert rows_of(star.delivered_flights(spark, scratch_dir).collect()) == rows_of(at_once.collect())


def test_later_deliveries_change_no_id(spark, legs, scratch_dir):
    flights, carriers = legs
    star.add_flight_delivery(spark, scratch_dir, flights.where("MONTH = 2 AND DAY < 20"), carriers)
    first = _ids(spark, scratch_dir)
    assert set(first) == set(range(1, len(first) + 1))
    # The month comes again with more days, together with an earlier month.
    both = flights.where("MONTH <= 2")
    star.add_flight_delivery(spark, scratch_dir, both, carriers)
    second = _ids(spark, scratch_dir)
    assert {i: second[i] for i in first} == first and set(second) == set(range(1, both.count() + 1))
    star.add_flight_delivery(spark, scratch_dir, both, carriers)
    assert _ids(spark, scratch_dir) == second
    # Flights that are left out come back under their old ids, and nobody else gets those.
    star.add_flight_delivery(spark, scratch_dir, flights.where("MONTH = 2 AND DAY > 5"), carriers)
    star.add_flight_delivery(spark, scratch_dir, flights.where("MONTH = 3"), carriers)
    star.add_flight_delivery(spark, scratch_dir, flights.where("MONTH = 2"), carriers)
    last = _ids(spark, scratch_dir)
    assert {i: last[i] for i in second} == second and len(last) == flights.count()


def test_next_ids_follow_from_the_last_one_noted_for_each_month(spark, legs, scratch_dir):
    flights, carriers = legs
    wh = star.Warehouse(spark, scratch_dir)
    star.add_flight_delivery(spark, scratch_dir, flights.where("MONTH = 1"), carriers)
    last = flights.where("MONTH = 1").count()
    noted = spark.read.parquet(wh.sources_path(wh.current("keys", "flight/2015-01")))
    assert [tuple(r) for r in noted.collect()] == [(last,)]
    # Ids that were stored without a note count as well.
    wh.write(wh.read("keys", "flight/2015-01"), "keys", "flight/2015-01")
    star.add_flight_delivery(spark, scratch_dir, flights.where("MONTH = 2"), carriers)
    assert set(_ids(spark, scratch_dir)) == set(range(1, flights.where("MONTH <= 2").count() + 1))


def test_first_delivery_is_shuffled_once(spark, legs):
    flights, carriers = legs
    ids = K.keep_flight_ids(star.B.bronze_flights(flights, carriers), None, 0)
    assert ids._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
