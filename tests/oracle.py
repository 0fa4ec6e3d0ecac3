"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["flight_legs", "airports", "carriers", "weather_replies", "passengers", "tickets",
          "payments", "bookings", "booking_events", "training_runs", "delay_predictions", "weather_failures"]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def rows_of(df_rows):
    return sorted((tuple(_norm(v) for v in r) for r in df_rows), key=_key)


def assert_same(spark_df, source_dir: str, sql: str, rel: float = 1e-6):
    """Spark rows equal DuckDB rows as multisets, columns by position, floats within rel."""
    got = rows_of(spark_df.collect())
    con = duck(source_dir)
    cur = con.execute(sql)
    want = rows_of(cur.fetchall())
    names = [d[0] for d in cur.description]
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert abs(a - b) <= rel * max(1.0, abs(a), abs(b)), (g, w)
            else:
                assert a == b, (g, w)
