"""Jobs that chain several steps: the values that come out at the end."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from aerolake.plans import generate, reports, star
from aerolake.plans.common import warehouse_for
from tests.oracle import assert_same, rows_of

ENRICHMENT_SQL = "WITH " + star.GOLD_FLIGHTS_CTE + f""",
people AS ({star.GOLD_PASSENGERS_SQL}), seats AS ({star.GOLD_TICKETS_SQL}), paid AS ({star.GOLD_PAYMENTS_SQL}),
days AS ({star.GOLD_DATES_SQL})
SELECT b.id AS booking_id, f.origin_airport, f.destination_airport, f.carrier_code, f.scheduled_departure, p.full_name,
  p.loyality_status, t.fare_type, t.booking_class, y.payment_method, y.currency, d.calender_date AS departure_date,
  b.netsalesamount AS net_sales_amount
FROM bookings b LEFT JOIN gold_flights f ON b.flightid = f.id LEFT JOIN people p ON b.passengerid = p.id
LEFT JOIN seats t ON b.ticketid = t.id LEFT JOIN paid y ON b.paymentid = y.id LEFT JOIN days d ON b.departuredateid = d.id
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_enriched_bookings_equal_sql(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    assert_same(reports.booking_flight_enrichment(spark, source), source, ENRICHMENT_SQL)


def test_full_refresh_replaces_every_bronze_table(spark, data_root):
    source = f"{data_root}/sf0.001"
    wh = warehouse_for(spark, source)
    counts = {r.table_name: r.row_count for r in generate.bronze_full_refresh(spark, source).collect()}
    loaded = {"airport": "airports", "flight": "flight_legs"}
    for table, raw in loaded.items():
        assert counts[table] == spark.read.parquet(f"{source}/{raw}.parquet").count()
    assert_same(wh.read("bronze", "weather"), source, star.BRONZE_WEATHER_SQL)
    first = {table: rows_of(wh.read("bronze", table).collect()) for table in counts}
    generate.bronze_full_refresh(spark, source)
    for table, rows in first.items():
        assert len(rows) == counts[table] and rows_of(wh.read("bronze", table).collect()) == rows
    # Generated bookings point at generated rows.
    bookings = wh.read("bronze", "booking")
    for column, table in (("passengerid", "passenger"), ("ticketid", "ticket"), ("paymentid", "payment")):
        assert bookings.join(wh.read("bronze", table).select(F.col("id").alias(column)), column, "left_anti").count() == 0
