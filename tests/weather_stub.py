"""A made-up weather service for tests: replies are derived from the request parameters."""

from __future__ import annotations

import json


def stub_transport(url: str, params: dict, timeout: float):
    lat = float(params["latitude"])
    if lat < 0:
        return 503, None
    body = {"latitude": lat, "longitude": params["longitude"],
            "daily": {"time": [params["start_date"]], "temperature_2m_max": [round(lat / 10 - 5, 1)],
                      "precipitation_sum": [0.9], "windspeed_10m_max": [12.5], "weathercode": [3]}}
    return 200, json.dumps(body)
