"""JSON payloads for message topics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Microsecond ISO-8601 UTC time, e.g. 2025-06-02T00:00:02.606236Z.
ISO_MICROS_UTC = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"

_JSON_OPTIONS = {"timestampFormat": ISO_MICROS_UTC, "timeZone": "UTC"}

# Numeric members whose special values are written as bare NaN / Infinity.
NUMERIC_MEMBERS = ("avg_price", "std_price", "zscore_price")


def json_text(payload: Column, numeric: tuple[str, ...] = NUMERIC_MEMBERS) -> Column:
    """A struct as JSON text: null fields omitted, times in microsecond UTC ISO-8601.

    Spark quotes NaN and Infinity (``"NaN"``); for the ``numeric`` members the
    quotes are dropped so the payload carries the bare ``NaN`` / ``Infinity``
    tokens that JSON readers with non-numeric numbers enabled (Spark's among
    them) read back as doubles.  Only a member name directly after ``{`` or
    ``,`` matches, which never happens inside an escaped string value.
    """
    text = F.to_json(payload, _JSON_OPTIONS)
    if not numeric:
        return text
    names = "|".join(numeric)
    return F.regexp_replace(text, f'([{{,]"(?:{names})"):"(NaN|Infinity|-Infinity)"', "$1:$2")


def json_bytes(payload: Column, numeric: tuple[str, ...] = NUMERIC_MEMBERS) -> Column:
    """A struct as UTF-8 JSON bytes, the form a topic's ``value`` holds."""
    return F.encode(json_text(payload, numeric), "UTF-8")


def iso_micros(ts: Column) -> Column:
    """A timestamp as microsecond UTC ISO-8601 text, independent of the session zone."""
    utc_wall_clock = F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))
    return F.date_format(utc_wall_clock, ISO_MICROS_UTC)
