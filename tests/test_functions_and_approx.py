"""Column rules on hand-made edge rows, surrogate ids, and approximate reports against exact counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from aerolake.functions import columns as C
from aerolake.operators import bronze, keys
from aerolake.plans import reports
from tests.oracle import duck


def _one(spark, expr, values, schema):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_flags_and_clock_rules(spark):
    assert _one(spark, C.flag_to_boolean("x"), [1, 0, 2, None], "x int") == [True, False, False, None]
    assert _one(spark, C.delay_label("x"), [10.0, 11.0, -5.0, None], "x double") == [0, 1, 0, 0]
    assert _one(spark, F.array(C.dep_hour("x"), C.dep_minute("x")), [5, 1435, 2400], "x int") == \
        [[0, 5], [14, 35], [0, 0]]
    assert _one(spark, C.zero_fill("x"), [float("nan"), None, 3.0], "x double") == [0.0, 0.0, 3.0]
    assert _one(spark, C.whole_number("x"), [" 12", "12C", "", None, "-3", "+4 "], "x string") == \
        [12, None, None, None, -3, 4]


def test_arrived_earlier(spark):
    df = spark.createDataFrame([(900, 850.0), (900, 900.0), (900, None), (2350, 10.0), (None, 900.0)],
                               "s int, a double")
    got = [r[0] for r in df.select(C.arrived_earlier("s", "a")).collect()]
    assert got == [True, False, True, True, None]


def test_text_rules(spark):
    assert _one(spark, C.coordinate_text("x"), [40.65236, None], "x double") == ["40.65236", "N/A"]
    assert _one(spark, C.replace_unknown(C.weather_description("x")), [3, 71, None], "x int") == \
        ["Overcast", "N/A", "N/A"]
    df = spark.createDataFrame([("Ada", "Lee"), ("Ada", None), (None, None)], "a string, b string")
    assert [r[0] for r in df.select(C.full_name("a", "b")).collect()] == ["Ada Lee", "Ada", ""]
    assert _one(spark, C.normalize_code("x"), [" lax ", "\tjfk"], "x string") == ["LAX", "\tJFK"]


def test_calendar(spark):
    rows = bronze.calendar_dimension(spark, "2015-01-01", "2015-12-31").orderBy("id").collect()
    assert len(rows) == 365 and rows[0]["calenderdate"] == 20150101 and rows[0]["dayofweek"] == 4
    assert rows[0]["monthname"] == "January" and not rows[0]["isweekend"] and rows[2]["isweekend"]
    assert bronze.calendar_dimension(spark, "2016-01-01", "2016-12-31").count() == 366


def test_dense_id_consecutive_for_copies(spark):
    rows = [(1, "b"), (1, "a"), (1, "a"), (None, "z"), (0, "q")] * 3
    df = spark.createDataFrame(rows, "k int, v string").repartition(4)
    out = keys.dense_id(df, [F.col("k").asc_nulls_last(), F.col("v").asc_nulls_last()], {"k": F.col("k")})
    got = [(r["id"], r["k"], r["v"]) for r in out.orderBy("id").collect()]
    assert [g[0] for g in got] == list(range(1, 16))
    assert [(g[1], g[2]) for g in got] == sorted(
        [(k, v) for k, v in rows], key=lambda t: (t[0] is None, t[0] or 0, t[1]))
    order, blocks = [F.col("k").asc_nulls_last(), F.col("v").asc_nulls_last()], {"k": F.col("k")}
    for low, high in ((1, 2), (3, 4), (4, 13), (15, 99), (16, 20)):
        page = keys.dense_id(df, order, blocks, between=(low, high)).collect()
        assert sorted((r["id"], r["k"], r["v"]) for r in page) == [g for g in got if low <= g[0] <= high]


def test_approx_daily_unique_passengers_within_5_percent(spark, data_root):
    source = f"{data_root}/sf0.01"
    got = {r[0]: (r[1], r[2]) for r in reports.approx_daily_unique_passengers(spark, source).collect()}
    exact = duck(source).execute(
        "SELECT departuredateid, count(*), count(DISTINCT passengerid) FROM bookings GROUP BY 1").fetchall()
    assert len(got) == len(exact)
    for day, n, distinct in exact:
        assert got[day][0] == n
        assert abs(got[day][1] - distinct) <= 0.05 * distinct


def test_approx_percentiles_rank_bounds(spark, data_root):
    source = f"{data_root}/sf0.01"
    con = duck(source)
    for r in reports.approx_delay_percentiles_by_carrier(spark, source).collect():
        delays = [x[0] for x in con.execute(
            "SELECT DEPARTURE_DELAY FROM flight_legs WHERE AIRLINE = ? AND CANCELLED IS NOT NULL "
            "AND DIVERTED IS NOT NULL AND CANCELLED <> 1 AND DIVERTED <> 1 "
            "AND DEPARTURE_DELAY IS NOT NULL AND NOT isnan(DEPARTURE_DELAY)", [r["carrier_code"]]).fetchall()]
        assert r["flights"] == len(delays)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            below = sum(d < v for d in delays) / len(delays)
            at_or_below = sum(d <= v for d in delays) / len(delays)
            assert below <= q + 0.01 and at_or_below >= q - 0.01
