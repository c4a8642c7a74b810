"""Column expressions shared by the operators.

Everything here returns a :class:`pyspark.sql.Column` built from Spark SQL
built-ins, so it stays inside whole-stage code generation and works the same
in batch and streaming plans.
"""

from tickstats.functions.buckets import bucket_start, floor_micros, window_end
from tickstats.functions.encoding import json_bytes, ISO_MICROS_UTC
from tickstats.functions.scoring import fill_std, price_std, zscore
from tickstats.functions.text import (
    json_object,
    parse_instant,
    parse_price,
    json_text,
    utf8_text,
)

__all__ = [
    "ISO_MICROS_UTC",
    "bucket_start",
    "fill_std",
    "floor_micros",
    "json_bytes",
    "json_object",
    "parse_instant",
    "parse_price",
    "price_std",
    "json_text",
    "utf8_text",
    "window_end",
    "zscore",
]
