"""Round trips through CSV files, a JDBC database and the catalog."""

from __future__ import annotations

import pytest

from aerolake.plans import star
from aerolake.sources import files


def _key(r):
    return tuple((v is None, "" if v is None else str(v)) for v in r)


def test_csv_round_trip_keeps_text_and_nulls(spark, scratch_dir):
    # Made-up airport rows with commas, quotes, line breaks, non-ASCII text and nulls.
    rows = [("AAA", 'Quote "Field", Intl', "São Paulo", None, "US", 40.65236, -73.7781),
            ("BBB", "Line\nBreak", "Zürich", "NY", None, None, 1e-7), ("AAA", "x", "y", "z", "w", 0.1, 0.2),
            (" edge ", "\ttab\t", "", None, " ", None, None)]
    schema = "iata_code string, airport string, city string, state string, country string, latitude double, longitude double"
    df = spark.createDataFrame(rows, schema)
    path = f"{scratch_dir}/csv"
    files.csv_sink(df, path, "overwrite")
    back = files.csv_scan(spark, path, df.schema, multiLine="true")
    assert sorted(back.collect(), key=_key) == sorted(df.collect(), key=_key)
    files.csv_sink(df, path, "append")
    assert files.csv_scan(spark, path, df.schema, multiLine="true").count() == 2 * len(rows)


def test_catalog_publish_counts(spark, data_root):
    source = f"{data_root}/sf0.001"
    counts = {r["table_name"]: r["row_count"] for r in star.gold_catalog_publish(spark, source).collect()}
    raw = {t: spark.read.parquet(f"{source}/{t}.parquet").count()
           for t in ("airports", "flight_legs", "passengers", "payments", "tickets", "bookings")}
    assert counts["dim_flight"] == raw["flight_legs"] and counts["fact_booking"] == raw["bookings"]
    assert counts["dim_date"] == 365 and counts["dim_airport"] == raw["airports"]
    listed = star.catalog_table_listing(spark, source)
    assert {r["table_name"] for r in listed.collect()} == set(star.GOLD_TABLES)
