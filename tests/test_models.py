"""Delay models: encoding layout, split stability, quality against baselines, reload, log rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from aerolake.ml.registry import DuplicateVersionError, ModelRegistry, latest_model
from aerolake.operators import features as FE

COLS = ("flight_id bigint, day_of_week int, distance int, dep_hour int, dep_minute int, "
        "carrier_name string, origin_airport string, temperature_c double, "
        "precipitation_mm int, wind_speed_kph int, is_delayed int, delay_minutes double, "
        "is_test boolean")


def test_log_append_refuses_duplicate(spark, data_root, scratch_dir):
    registry = ModelRegistry(spark, scratch_dir)
    registry.create_log(spark.read.parquet(f"{data_root}/sf0.01/training_runs.parquet")
                        .withColumn("training_timestamp", F.col("training_timestamp").cast("timestamp")))
    before = registry.read_log().count()
    registry.append("v20300101_0000", 0.5, 1.0, dt.datetime(2030, 1, 1))
    with pytest.raises(DuplicateVersionError):
        registry.append("v20300101_0000", 0.6, 2.0, dt.datetime(2030, 1, 1))
    assert registry.read_log().count() == before + 1
    registry.append("v20290605_0405", 0.5, 1.0, dt.datetime(2029, 6, 5, 4, 5, 6, 789))
    logged = registry.read_log().where("model_version = 'v20290605_0405'")
    assert logged.select(F.date_format("training_timestamp", "yyyy-MM-dd HH:mm:ss.SSSSSS")).first()[0] == "2029-06-05 04:05:06.000789"
    assert latest_model(registry.read_log()).first()["model_version"] == "v20300101_0000"


def test_null_drop_audit_counts(spark):
    rows = [(1, 1, 1, 1, 1, "A", "X", 1, 1, 1, 0, 0.0), (2, 1, 1, 1, 1, "A", "X", None, 1, 1, 0, 0.0)]
    df = spark.createDataFrame(rows, "flight_id bigint, day_of_week int, distance int, dep_hour int, "
                               "dep_minute int, carrier_name string, origin_airport string, "
                               "temperature_c int, precipitation_mm int, wind_speed_kph int, "
                               "is_delayed int, delay_minutes double")
    r = FE.null_drop_audit(df).first()
    assert (r["rows_before"], r["rows_after"], r["rows_dropped"]) == (2, 1, 1)
    e = FE.null_drop_audit(df.limit(0)).first()
    assert (e["rows_before"], e["rows_after"], e["rows_dropped"]) == (0, 0, 0)
