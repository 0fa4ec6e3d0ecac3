"""Scalar rules as native Column expressions.

Each function takes and returns ``Column`` objects so that a job applies it
inside one whole-stage-codegen projection; none runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

__all__ = [
    "WEATHER_CODES", "nan_to_null", "zero_fill", "flag_to_boolean", "arrived_earlier",
    "coordinate_text", "replace_unknown", "full_name", "weather_description", "date_key",
    "date_from_key", "day_of_year_id", "date_from_day_id", "delay_label", "dep_hour",
    "dep_minute", "normalize_code", "flight_code", "whole_number", "draw", "draw_in_range",
    "pick", "utc_date_part", "flight_date", "is_completed_flight", "truncate_to_int",
]

# WMO weather codes and their descriptions; every other code is "Unknown".
WEATHER_CODES = {
    0: "Clear sky",
    1: "Mainly clear",
    2: "Partly cloudy",
    3: "Overcast",
    45: "Fog",
    48: "Depositing rime fog",
    51: "Light drizzle",
    61: "Slight rain",
    63: "Moderate rain",
    65: "Heavy rain",
    80: "Rain showers",
    95: "Thunderstorm",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null; other values pass through."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def json_object(text: Column | str, schema) -> Column:
    """The one JSON object that ``text`` consists of, parsed against ``schema``; else null.

    Read as the only element of an array, so that text after the object or a
    second object makes the whole unreadable.
    """
    text = _col(text)
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(schema),
                         {"allowSingleQuotes": "false"})
    return F.when(F.json_object_keys(text).isNotNull() & (F.size(listed) == 1), F.get(listed, 0))


def is_json_object(text: Column | str) -> Column:
    """Whether ``text`` is exactly one JSON object."""
    return json_object(text, T.StructType([])).isNotNull()


def zero_fill(c: Column | str) -> Column:
    """Null or NaN becomes 0."""
    c = _col(c)
    return F.when(c.isNull() | F.isnan(c), F.lit(0)).otherwise(c)


def flag_to_boolean(c: Column | str) -> Column:
    """True only for 1; any other value is false and null stays null."""
    return _col(c) == 1


def arrived_earlier(scheduled: Column | str, actual: Column | str) -> Column:
    """Raw clock comparison: scheduled > actual, a missing arrival counting as 0."""
    return _col(scheduled) > F.coalesce(_col(actual), F.lit(0))


def coordinate_text(c: Column | str) -> Column:
    """A coordinate rounded to a 32-bit float, as its shortest text; null is 'N/A'."""
    return F.coalesce(_col(c).cast("float").cast("string"), F.lit("N/A"))


def replace_unknown(c: Column | str) -> Column:
    """Exactly 'Unknown' (case-sensitive) or null becomes 'N/A'."""
    c = _col(c)
    return F.when(c.isNull() | (c == "Unknown"), F.lit("N/A")).otherwise(c)


def full_name(first: Column | str, last: Column | str) -> Column:
    """First and last name with one space; a missing part is left out."""
    return F.concat_ws(" ", _col(first), _col(last))


def weather_description(code: Column | str) -> Column:
    """Text of a weather code; any other or missing code gives 'Unknown'."""
    mapping = F.create_map(*[x for k, v in WEATHER_CODES.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(mapping, _col(code)), F.lit("Unknown"))


def date_key(d: Column | str) -> Column:
    """A date as a yyyyMMdd integer."""
    return F.date_format(_col(d), "yyyyMMdd").cast("int")


def date_from_key(key: Column | str) -> Column:
    """A yyyyMMdd integer back to a date; invalid keys give null."""
    return F.try_to_date(_col(key).cast("string"), "yyyyMMdd")


def day_of_year_id(d: Column | str, year: int = 2015) -> Column:
    """Day number within ``year`` (1 January = 1); null for dates of other years."""
    d = _col(d)
    return F.when(F.year(d) == year, F.dayofyear(d))


def date_from_day_id(day_id: Column | str, year: int = 2015, days: int = 365) -> Column:
    """The calendar date of a day number of ``year``; null outside 1..days."""
    day_id = _col(day_id)
    return F.when((day_id >= 1) & (day_id <= days),
                  F.date_add(F.make_date(F.lit(year), F.lit(1), F.lit(1)), day_id - 1))


def flight_date(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """YEAR, MONTH, DAY as a date; an impossible date gives null."""
    zero = F.lit(0)
    return F.to_date(F.try_make_timestamp_ntz(_col(year), _col(month), _col(day), zero, zero, zero))


def delay_label(delay: Column | str, threshold: float = 10) -> Column:
    """1 when the delay is strictly over ``threshold`` minutes, else 0 (null included)."""
    return F.when(_col(delay) > threshold, F.lit(1)).otherwise(F.lit(0))


def dep_hour(hhmm: Column | str) -> Column:
    """Hour of an HHMM clock number; 2400 is hour 0."""
    return F.pmod(F.floor(_col(hhmm) / 100), F.lit(24)).cast("int")


def dep_minute(hhmm: Column | str) -> Column:
    """Minute of an HHMM clock number."""
    return F.pmod(_col(hhmm), F.lit(100)).cast("int")


def normalize_code(c: Column | str) -> Column:
    """Airport code without leading or trailing spaces, upper-cased; tabs stay."""
    return F.upper(F.btrim(_col(c), F.lit(" ")))


def flight_code(carrier: Column | str, number: Column | str) -> Column:
    """The carrier's first two letters upper-cased, then the flight number."""
    return F.concat(F.upper(F.substring(_col(carrier), 1, 2)), _col(number).cast("string"))


def whole_number(c: Column | str) -> Column:
    """Text of digits with an optional sign (spaces around ignored) as an int, else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def truncate_to_int(c: Column | str) -> Column:
    """A double truncated toward zero as an int; null or out-of-range gives null."""
    return _col(c).try_cast("int")


def draw(seed: int, column: str, key: Column | str) -> Column:
    """A repeatable non-negative 63-bit draw from a seed, a column name and a row key.

    The value depends only on the three inputs, never on partitioning or order.
    """
    return F.xxhash64(F.lit(int(seed)), F.lit(column), _col(key)).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))


def draw_in_range(seed: int, column: str, key: Column | str, lo: int | Column, hi: int | Column) -> Column:
    """A repeatable integer in lo..hi (both included)."""
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    return lo_c + F.pmod(draw(seed, column, key), hi_c - lo_c + F.lit(1))


def pick(values: list[str], seed: int, column: str, key: Column | str) -> Column:
    """A repeatable choice from a fixed list."""
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.pmod(draw(seed, column, key), F.lit(len(values))) + 1).cast("int"))


def utc_date_part(ts: Column | str, part: str) -> Column:
    """Year, month or day of a timestamp on the UTC calendar, whatever the session zone."""
    local = F.to_utc_timestamp(_col(ts), F.current_timezone())
    return {"year": F.year, "month": F.month, "day": F.dayofmonth}[part](local)


def is_completed_flight(cancelled: Column | str, diverted: Column | str) -> Column:
    """Neither cancelled nor diverted: both flags known and not 1."""
    c, d = _col(cancelled), _col(diverted)
    return c.isNotNull() & d.isNotNull() & (c != 1) & (d != 1)
