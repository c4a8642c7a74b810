"""Stateful tumbling-window statistics on a tick stream.

Ticks carry a watermark on their event time; a window is emitted once, in
append mode, when the watermark passes its end, and its state is dropped.
A tick older than the watermark is dropped for the windows it would reopen
-- decided per window, so a tick too late for its 30 s window still counts in
a longer window that is open.

A generator places each tick in its window of every length, so the stream is
read and decoded once however many labels there are, and one stateful operator
keyed by (event time, symbol, label) serves them all.  A window's event time is
its last microsecond.  That column carries on the watermark of the tick time,
so windows close by it and later stateful steps can chain on it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstats.functions.buckets import floor_micros
from tickstats.functions.scoring import fill_std, price_std
from tickstats.operators.catalogue import as_specs, label_seconds, spec_array
from tickstats.schemas import DEFAULT_CATALOGUE, WindowSpec

LATENESS = "10 seconds"


def with_lateness(ticks: DataFrame, delay: str = LATENESS, column: str = "timestamp") -> DataFrame:
    """Declare how late event time may arrive; a no-op on batch DataFrames."""
    return ticks.withWatermark(column, delay) if ticks.isStreaming else ticks


def stream_window_stats(
    ticks: DataFrame,
    catalogue: Iterable[WindowSpec] = DEFAULT_CATALOGUE,
    lateness: str = LATENESS,
    keep_event_time: bool = False,
    with_count: bool = False,
) -> DataFrame:
    """Flat statistics of a tick stream, each window emitted once after it closes.

    ``keep_event_time`` adds ``event_time`` for chaining; ``with_count`` adds
    ``ticks``, the number of ticks the window counted.
    """
    specs = as_specs(catalogue)
    timed = with_lateness(ticks.where(F.col("timestamp").isNotNull()), lateness)
    placed = timed.select("symbol", "price", "timestamp", F.inline(spec_array(specs)))
    last_us = floor_micros("timestamp", F.col("length_us")) + F.col("length_us") - F.lit(1)
    watermark = timed.schema["timestamp"].metadata
    stats = (
        placed.select(
            "symbol", "price", "window", F.timestamp_micros(last_us).alias("event_time", metadata=watermark)
        )
        .groupBy("event_time", "symbol", "window")
        .agg(F.avg("price").alias("avg_price"), price_std().alias("_std"), F.count(F.lit(1)).alias("ticks"))
    )
    return label_stats(stats, keep_event_time=keep_event_time, with_count=with_count)


def label_stats(
    aggregated: DataFrame,
    label: str | None = None,
    keep_event_time: bool = False,
    with_count: bool = False,
) -> DataFrame:
    """Report aggregated windows as flat statistics rows.

    ``aggregated`` holds each window's last microsecond as ``event_time``,
    ``symbol``, ``avg_price`` and the raw sample deviation ``_std``, plus a ``window`` label column
    unless ``label`` names it.  The row's ``timestamp`` is the window *end*
    and a missing deviation (fewer than two prices) becomes 0.0.
    """
    cols = [
        (F.col("event_time") + F.expr("INTERVAL 1 MICROSECOND")).alias("timestamp"),
        "symbol",
        (F.lit(label) if label is not None else F.col("window")).alias("window"),
        "avg_price",
        fill_std("_std").alias("std_price"),
    ]
    if keep_event_time:
        cols.append("event_time")
    if with_count:
        cols.append("ticks")
    return aggregated.select(*cols)


def stream_nest_stats(stats: DataFrame, catalogue: Iterable[WindowSpec] = DEFAULT_CATALOGUE) -> DataFrame:
    """Nest streamed statistics per window end and symbol, each record emitted once.

    ``stats`` must come from :func:`stream_window_stats` with
    ``keep_event_time=True``; grouping on that watermarked column lets append
    mode emit a record once no later label can end at the same instant.
    """
    entry = F.struct(
        label_seconds(F.col("window"), catalogue).alias("_len"),
        F.col("window"),
        F.col("avg_price"),
        F.col("std_price"),
    )
    return (
        stats.groupBy("event_time", "symbol")
        .agg(F.sort_array(F.collect_list(entry)).alias("_entries"))
        .select(
            (F.col("event_time") + F.expr("INTERVAL 1 MICROSECOND")).alias("timestamp"),
            "symbol",
            F.transform(
                "_entries",
                lambda e: F.struct(
                    e["window"].alias("window"),
                    e["avg_price"].alias("avg_price"),
                    e["std_price"].alias("std_price"),
                ),
            ).alias("windows"),
        )
    )
