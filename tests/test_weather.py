"""Weather planning, fetching through a stub transport, and parsing of the replies."""

from __future__ import annotations

import pytest

from aerolake.operators import weather as W
from aerolake.plans.weather import WEATHER_FETCH_REPLAY_SQL, weather_fetch, weather_fetch_replay
from aerolake.sources.weather_api import fetch_replies, http_request
from tests.oracle import assert_same
from tests.weather_stub import stub_transport


def test_plan_fetch_parse(spark, data_root):
    airports = spark.read.parquet(f"{data_root}/sf0.01/airports.parquet")
    plan = W.weather_request_plan(spark, airports, days=40, seed=3)
    assert plan.count() == 40
    codes = {r[0] for r in airports.select("IATA_CODE").collect()}
    assert {r["airport_code"] for r in plan.collect()} <= codes
    replies = fetch_replies(plan, "http://weather.invalid/archive", stub_transport, partitions=3)
    parsed = {r["request_id"]: r for r in W.reply_parse_report(replies).collect()}
    assert len(parsed) == 40
    for p in plan.collect():
        r = parsed[p["date_id"]]
        if p["latitude"] is None:
            assert not r["usable"]
        elif p["latitude"] < 0:
            assert not r["usable"] and r["temperature_c"] is None
        else:
            assert r["usable"] and r["precipitation_mm"] == 0 and r["wind_speed_kph"] == 12
            assert r["weather_description"] == "Overcast"
            assert r["temperature_c"] == int(round(p["latitude"] / 10 - 5, 1))


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_replayed_fetch_follows_the_record(spark, data_root, tables):
    source = f"{data_root}/{tables}"
    assert_same(weather_fetch_replay(spark, source), source, WEATHER_FETCH_REPLAY_SQL)


def unreliable_transport(url, params, timeout):
    """A made-up service that never answers for the south and finds nothing at the equator."""
    lat = float(params["latitude"])
    return (0, None) if lat < 0 else (404, None) if lat == 0 else (200, params["start_date"])


def test_fetch_keeps_requests_without_reply(spark, scratch_dir):
    plan = spark.createDataFrame(
        [(1, "N", 20150203, 50.0, 8.0), (2, "S", 20150203, -1.0, 8.0), (3, "E", 20150203, 0.0, 8.0), (4, "X", 20150203, None, 8.0)],
        "date_id int, airport_code string, date_key int, latitude double, longitude double")
    open_request = http_request("http://weather.invalid/archive", transport=unreliable_transport)
    fetched = weather_fetch(spark, scratch_dir, plan, open_request, max_errors=4)
    assert sorted((r.airport_code, r.transport_errors, r.errors, r.request_id, r.status_code, r.body, r.fetched_at is None)
                  for r in fetched.collect()) == [
        ("E", 0, [], 3, 404, None, False), ("N", 0, [], 1, 200, "2015-02-03", False),
        ("S", 4, ["no reply"] * 4, None, None, None, True), ("X", 0, [], None, None, None, True)]
