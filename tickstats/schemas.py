"""Record schemas and the window catalogue.

All message payloads are UTF-8 JSON in a binary ``value`` column, as a Kafka
record carries them.  The schemas below are applied on read and never inferred.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class WindowSpec:
    """One tumbling window size: its label and its length in seconds."""

    label: str
    seconds: int

    @property
    def micros(self) -> int:
        return self.seconds * 1_000_000


# The default window catalogue: label and length in seconds, shortest first.
DEFAULT_CATALOGUE: tuple[WindowSpec, ...] = (
    WindowSpec("30s", 30),
    WindowSpec("1m", 60),
    WindowSpec("5m", 300),
    WindowSpec("15m", 900),
    WindowSpec("30m", 1800),
    WindowSpec("1h", 3600),
)

# Raw message as a topic holds it.
MESSAGE = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("broker_time", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# A tick as it travels on the wire: every field still text.
WIRE_TICK = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("price", T.StringType()),
        T.StructField("timestamp", T.StringType()),
    ]
)

# A typed tick.
TICK = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

STATS_ENTRY = T.StructType(
    [
        T.StructField("window", T.StringType()),
        T.StructField("avg_price", T.DoubleType()),
        T.StructField("std_price", T.DoubleType()),
    ]
)

ZSCORE_ENTRY = T.StructType(
    [
        T.StructField("window", T.StringType()),
        T.StructField("zscore_price", T.DoubleType()),
    ]
)

# Statistics message as published: either flat (one label) or nested
# (``windows`` lists every label ending at ``timestamp``).  Times stay text
# until they are validated.
STATS_WIRE = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("window", T.StringType()),
        T.StructField("avg_price", T.DoubleType()),
        T.StructField("std_price", T.DoubleType()),
        T.StructField("windows", T.ArrayType(STATS_ENTRY)),
    ]
)

ZSCORE_WIRE = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("windows", T.ArrayType(ZSCORE_ENTRY)),
    ]
)

FLAT_STATS = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("window", T.StringType()),
        T.StructField("avg_price", T.DoubleType()),
        T.StructField("std_price", T.DoubleType()),
    ]
)

FLAT_ZSCORES = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("window", T.StringType()),
        T.StructField("zscore_price", T.DoubleType()),
    ]
)
