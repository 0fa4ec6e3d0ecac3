"""Fetching weather replies into the warehouse, from the service or from a record of earlier requests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from aerolake.plans.common import Inputs, warehouse_for
from aerolake.sources import weather_api as A


def weather_fetch(spark: SparkSession, source_dir: str, requests: DataFrame, open_request: Callable[[dict], A.Call],
                  max_errors: int | None = 3, partitions: int = 8) -> DataFrame:
    """Fetch the planned ``requests`` and store the raw replies, before anything is parsed.

    ``open_request`` is the transport, such as ``http_request(url)``. Requests left
    without a reply have a null ``request_id`` in the stored table.
    """
    wh = warehouse_for(spark, source_dir)
    wh.write(A.fetch_until_reply(requests, open_request, max_errors, partitions), "bronze", "weather_fetch")
    return wh.read("bronze", "weather_fetch")


def weather_fetch_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the fetch over every recorded airport-day, with the record in the place of the service."""
    raw = Inputs(spark, source_dir)
    requests = A.recorded_requests(raw.weather_replies, raw.weather_failures)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))  # nobody's rate limit to keep
    return weather_fetch(spark, source_dir, requests, A.play_back, None, partitions).drop("errors")


# Reference SQL (DuckDB dialect), used to test the job.
WEATHER_FETCH_REPLAY_SQL = """
WITH happened AS (
  SELECT airport_code, date_key, failed_at AS happened_at, 0 AS answered, failure_id AS id, NULL AS status_code, NULL AS body FROM weather_failures
  UNION ALL SELECT airport_code, date_key, fetched_at, 1, request_id, status_code, body FROM weather_replies),
numbered AS (SELECT *, row_number() OVER (PARTITION BY airport_code, date_key ORDER BY happened_at, answered, id) AS nth FROM happened),
replied AS (SELECT * FROM numbered WHERE answered = 1 QUALIFY row_number() OVER (PARTITION BY airport_code, date_key ORDER BY nth) = 1)
SELECT p.airport_code, p.date_key, coalesce(r.nth - 1, p.events) AS transport_errors, r.id AS request_id, r.status_code, r.body,
  r.happened_at AS fetched_at
FROM (SELECT airport_code, date_key, count(*) AS events FROM happened GROUP BY ALL) p
LEFT JOIN replied r ON p.airport_code IS NOT DISTINCT FROM r.airport_code AND p.date_key IS NOT DISTINCT FROM r.date_key
"""
