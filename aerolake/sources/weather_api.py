"""Fetching daily weather replies for planned requests, on executors.

Requests are the rows of a weather request plan. They are spread over a bounded
number of partitions and each partition calls the transport for its rows, so
the request rate is capped by the partition count, not by the plan size. Raw
bodies are returned unparsed and parsed later by the weather operators, so a
retried task only repeats requests, never half-parsed rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Daily fields asked for, in local time.
DAILY_FIELDS = "temperature_2m_max,precipitation_sum,windspeed_10m_max,weathercode"

REPLY_SCHEMA = ("request_id bigint, airport_code string, date_key int, latitude double, "
                "longitude double, status_code int, body string, fetched_at timestamp")

# transport(url, params, timeout_seconds) -> (status_code, body)
Transport = Callable[[str, dict, float], tuple[int, str | None]]


def archive_params(date_iso: str, latitude: float, longitude: float) -> dict:
    """Query parameters of one daily request."""
    return {"latitude": latitude, "longitude": longitude, "start_date": date_iso,
            "end_date": date_iso, "daily": DAILY_FIELDS, "timezone": "auto"}


def fetch_replies(plan: DataFrame, url: str, transport: Transport, partitions: int = 8,
                  timeout_seconds: float = 10.0) -> DataFrame:
    """One raw reply row per planned request (date_id, date_key, airport_code, latitude, longitude).

    A request without coordinates is not sent and gets status 0. ``transport``
    must be importable on executors (a module-level function).
    """
    rows = plan.select(
        F.col("date_id").cast("long").alias("request_id"), "airport_code", "date_key",
        "latitude", "longitude").repartition(partitions, "request_id")

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            statuses, bodies, times = [], [], []
            for r in pdf.itertuples(index=False):
                if pd.isna(r.latitude) or pd.isna(r.longitude):
                    statuses.append(0)
                    bodies.append(None)
                else:
                    day = str(r.date_key)
                    iso = f"{day[:4]}-{day[4:6]}-{day[6:]}"
                    status, body = transport(url, archive_params(iso, r.latitude, r.longitude),
                                             timeout_seconds)
                    statuses.append(int(status))
                    bodies.append(body)
                times.append(pd.Timestamp.now(tz="UTC"))
            yield pdf.assign(status_code=statuses, body=bodies, fetched_at=times)

    return rows.mapInPandas(fetch, REPLY_SCHEMA)


def http_transport(url: str, params: dict, timeout_seconds: float) -> tuple[int, str | None]:
    """A plain HTTP GET with the standard library."""
    import http.client
    import urllib.error
    import urllib.parse
    import urllib.request
    full = f"{url}?{urllib.parse.urlencode(params)}"
    try:
        with urllib.request.urlopen(full, timeout=timeout_seconds) as reply:
            return reply.status, reply.read().decode("utf-8", "replace")
    except urllib.error.HTTPError as err:
        return err.code, None
    except (OSError, http.client.HTTPException):  # also a connection that breaks off within the body
        return 0, None


# ---- fetching until a reply comes ---------------------------------------------------------

class TransportError(Exception):
    """A request got no reply."""


# open_request(request) -> call; each call() is one attempt and returns the reply's fields
# (request_id, status_code, body, fetched_at), raises TransportError, or returns None to give up.
Call = Callable[[], dict | None]

FETCH_SCHEMA = ("airport_code string, date_key int, transport_errors bigint, errors array<string>, "
                "request_id bigint, status_code int, body string, fetched_at timestamp")
_FETCHED = pa.schema([
    ("airport_code", pa.string()), ("date_key", pa.int32()), ("transport_errors", pa.int64()),
    ("errors", pa.list_(pa.string())), ("request_id", pa.int64()), ("status_code", pa.int32()), ("body", pa.string()),
    ("fetched_at", pa.timestamp("us", tz="UTC"))])


def _attempts(request: dict, open_request: Callable[[dict], Call], max_errors: int | None) -> dict:
    """Call until a reply comes, the transport gives up, or ``max_errors`` calls have failed."""
    call, errors, reply = open_request(request), [], None
    while max_errors is None or len(errors) < max_errors:
        try:
            reply = call()
            break
        except TransportError as error:
            errors.append(str(error))
    return {"airport_code": request["airport_code"], "date_key": request["date_key"],
            "transport_errors": len(errors), "errors": errors, **(reply or {})}


def fetch_until_reply(requests: DataFrame, open_request: Callable[[dict], Call], max_errors: int | None = 3,
                      partitions: int = 8) -> DataFrame:
    """One row per request with its raw reply, whatever its status or body, and the errors met before it.

    A request that never got a reply keeps its row, with null reply fields, so no
    failure ends the job or loses a request. ``requests`` needs ``airport_code`` and
    ``date_key``; ``open_request`` gets all its columns and must be importable on
    executors. At most ``partitions`` requests run at a time.
    """
    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = [_attempts(r, open_request, max_errors) for r in batch.slice(start, 256).to_pylist()]
                yield pa.RecordBatch.from_pylist(rows, schema=_FETCHED)
    return requests.repartition(partitions, "airport_code", "date_key").mapInArrow(fetch, FETCH_SCHEMA)


def http_request(url: str, timeout_seconds: float = 10.0, transport: Transport = http_transport) -> Callable[[dict], Call]:
    """Opens requests of a weather plan (with coordinates) against the service at ``url``."""
    def open_request(request: dict) -> Call:
        def call() -> dict | None:
            if request["latitude"] is None or request["longitude"] is None:
                return None
            day = str(request["date_key"])
            status, body = transport(url, archive_params(f"{day[:4]}-{day[4:6]}-{day[6:]}", request["latitude"],
                                                         request["longitude"]), timeout_seconds)
            if not status:
                raise TransportError("no reply")
            return {"request_id": request.get("date_id"), "status_code": status, "body": body,
                    "fetched_at": pd.Timestamp.now(tz="UTC").to_pydatetime()}
        return call
    return open_request


def recorded_requests(replies: DataFrame, failures: DataFrame) -> DataFrame:
    """Each airport and day that was ever asked for, with its ``record``: failures and replies in time order.

    At equal times failures come first, then the smaller id. A record is as long as one
    airport-day was tried, so it fits in a row.
    """
    none = F.lit(None)
    failed = failures.select("airport_code", "date_key", F.struct(
        F.col("failed_at").alias("at"), F.lit(0).alias("answered"), F.col("failure_id").alias("id"), "error",
        none.cast("int").alias("status_code"), none.cast("string").alias("body")).alias("event"))
    answered = replies.select("airport_code", "date_key", F.struct(
        F.col("fetched_at").alias("at"), F.lit(1).alias("answered"), F.col("request_id").alias("id"),
        none.cast("string").alias("error"), "status_code", "body").alias("event"))
    return failed.unionByName(answered).groupBy("airport_code", "date_key").agg(
        F.array_sort(F.collect_list("event")).alias("record"))


def play_back(request: dict) -> Call:
    """Answers a recorded request as it was answered then: each call gives the next event of its record."""
    events = iter(request["record"] or [])

    def call() -> dict | None:
        event = next(events, None)
        if event is None:
            return None
        if not event["answered"]:
            raise TransportError(event["error"] or "unknown")
        return {"request_id": event["id"], "status_code": event["status_code"], "body": event["body"],
                "fetched_at": event["at"]}
    return call
