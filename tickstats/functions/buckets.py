"""Tumbling event-time windows as integer arithmetic on epoch microseconds.

Windows of length ``d`` are ``[k*d, (k+1)*d)`` counted from the Unix epoch,
exactly as Spark's ``window()`` aligns tumbling windows.  Using arithmetic
instead of ``window()`` lets one projection place a tick in windows of
several lengths at once, with the length coming from a column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_micros(ts: Column | str, length_micros: Column | int) -> Column:
    """Epoch microseconds of ``ts`` rounded down to a multiple of the length."""
    us = F.unix_micros(_col(ts))
    d = length_micros if isinstance(length_micros, Column) else F.lit(length_micros)
    return us - F.pmod(us, d)


def bucket_start(ts: Column | str, length_micros: Column | int) -> Column:
    """Start of the window holding ``ts``; also the end of the window before it."""
    return F.timestamp_micros(floor_micros(ts, length_micros))


def window_end(ts: Column | str, length_micros: Column | int) -> Column:
    """End (exclusive) of the window holding ``ts``."""
    d = length_micros if isinstance(length_micros, Column) else F.lit(length_micros)
    return F.timestamp_micros(floor_micros(ts, d) + d)
