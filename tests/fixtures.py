"""Hand-sized inputs shared by the tests."""

from datetime import datetime, timedelta, timezone

BASE = datetime(2024, 1, 1, tzinfo=timezone.utc)


def at(seconds: float) -> datetime:
    return BASE + timedelta(seconds=seconds)


# Symbol A and B ticks as (symbol, price, seconds after BASE).
SMALL_TICKS = [
    ("A", 10.0, 0), ("A", 20.0, 10), ("A", 30.0, 20), ("A", 40.0, 30),
    ("A", 60.0, 45), ("A", 70.0, 60), ("A", 20.0, 75),
    ("B", 5.0, 15), ("B", 7.0, 30),
]


def tick_df(spark, rows=SMALL_TICKS):
    return spark.createDataFrame(
        [(s, p, at(t) if t is not None else None) for s, p, t in rows],
        "symbol string, price double, timestamp timestamp",
    )


def message_df(spark, payloads):
    """Message rows (msg_offset, broker_time, value) from byte payloads, in offset order."""
    return spark.createDataFrame(
        [(i, at(i), p) for i, p in enumerate(payloads)],
        "msg_offset long, broker_time timestamp, value binary",
    )
