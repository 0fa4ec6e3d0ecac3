"""Resent booking events land once, with the earliest broker time, whatever order they arrive in."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from aerolake.streaming.dedup import make_batch_writer, read_landed

START = dt.datetime(2015, 5, 1, 10)


def _batch(spark, *rows):
    """Made-up messages as (booking id, seconds after START)."""
    return spark.createDataFrame(
        [(f'{{"booking_id":{i}}}', START + dt.timedelta(seconds=s), n) for n, (i, s) in enumerate(rows)],
        "text string, timestamp timestamp, offset long").select(
        F.encode("text", "UTF-8").alias("value"), "timestamp", F.lit(0).alias("partition"), "offset")


def _landed(spark, folder):
    rows = read_landed(spark, folder).collect()
    return sorted((r.booking_id, int((r.ingestion_timestamp - START).total_seconds())) for r in rows)


def test_earlier_copy_in_a_later_batch_replaces_the_landed_one(spark, scratch_dir):
    out, state = f"{scratch_dir}/out", f"{scratch_dir}/state"
    write = make_batch_writer(spark, out, state, horizon_seconds=600)
    write(_batch(spark, (1, 30), (2, 5), (2, 9)), 0)
    second = _batch(spark, (1, 0), (2, 40), (3, 50))
    write(second, 1)
    assert _landed(spark, out) == [(1, 0), (2, 5), (3, 50)]
    write(second, 1)  # replayed after a failure
    assert _landed(spark, out) == [(1, 0), (2, 5), (3, 50)]
    write(_batch(spark, (4, 5000)), 2)
    assert [name for name in os.listdir(state) if name.startswith("batch_id")] == ["batch_id=2"]
