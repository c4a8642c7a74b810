"""Stream-stream matching of ticks with window statistics, scoring and nesting.

Time is cut into cells of a middling catalogue length (5 minutes by default).
The tick side is keyed once by (symbol, cell); each statistics row goes to the
cells its window serves as "previous window", those of ``[end, end+d)``: one
for a short window, 12 for an hour.  A tick looks through the statistics of its
cell, 19 at most by default, for those of the window before its own.  Finer
cells would repeat long windows' statistics more often, coarser ones would give
each tick more of them to look through; state and work stay near the number of
ticks and windows this way, for quiet symbols too.  Keying ticks by (symbol,
label, window end) would hold each of them once per label, and the largest
state key would be one symbol's whole hour, which matters because streaming
state cannot be re-split at run time the way adaptive execution splits a skewed
batch join.

Besides the equality keys the join states an event-time range -- the tick is
at or after the window end and within the longest window of it -- so Spark
drops buffered ticks and statistics once the watermark passes that range.
Join state is bounded by the longest window plus the allowed lateness.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstats.functions.buckets import floor_micros
from tickstats.functions.scoring import zscore
from tickstats.operators.catalogue import (
    as_specs,
    finest_grain_micros,
    label_seconds,
    longest_seconds,
    middle_micros,
)
from tickstats.schemas import DEFAULT_CATALOGUE, WindowSpec
from tickstats.streaming.stats import LATENESS, with_lateness


def stream_match(
    ticks: DataFrame,
    stats: DataFrame,
    catalogue: Iterable[WindowSpec] = DEFAULT_CATALOGUE,
    align: str = "previous",
    lateness: str = LATENESS,
    stats_time: str = "event_time",
) -> DataFrame:
    """Match a tick stream with a statistics stream; rows as in :func:`match_ticks`.

    ``stats`` holds ``symbol, window, avg_price, std_price``, the window end in
    ``timestamp`` and a watermarked event-time column ``stats_time`` (the
    window's last microsecond for computed statistics, or the end itself for
    published ones).  Labels outside the catalogue never match.  ``ticks``
    must not carry a watermark yet: the tick side's lateness is declared here.
    """
    if align not in ("previous", "exact"):
        raise ValueError(f"align must be 'previous' or 'exact', not {align!r}")
    specs = as_specs(catalogue)
    cell = middle_micros(specs)
    horizon = f"INTERVAL {longest_seconds(specs)} SECONDS"
    t = with_lateness(
        ticks.where(F.col("symbol").isNotNull() & F.col("timestamp").isNotNull()), lateness
    ).select(
        F.col("symbol").alias("t_symbol"),
        "price",
        F.col("timestamp").alias("t_time"),
        floor_micros("timestamp", cell).alias("t_cell"),
    )
    if align == "exact":
        # Every window boundary is on this grid.
        t = t.where(F.pmod(F.unix_micros("t_time"), F.lit(finest_grain_micros(specs))) == 0)
    length_us = label_seconds(F.col("window"), specs) * F.lit(1_000_000)
    end_us = F.unix_micros("timestamp")
    until = F.timestamp_micros(end_us + length_us)
    last = F.timestamp_micros(end_us + length_us - F.lit(1))
    served = F.sequence(floor_micros("timestamp", cell), floor_micros(last, cell), F.lit(cell))
    # An end off its label's grid is no window's; labels outside the catalogue have no length.
    s = stats.where(
        F.col("symbol").isNotNull() & F.col("timestamp").isNotNull() & (F.pmod(end_us, length_us) == 0)
    ).select(
        F.col("symbol").alias("s_symbol"),
        F.col("window").alias("s_window"),
        F.col("timestamp").alias("s_end"),
        until.alias("s_until"),
        F.col(stats_time).alias("s_time"),
        "avg_price",
        "std_price",
        F.explode(served).alias("s_cell"),
    )
    cond = (
        (F.col("t_symbol") == F.col("s_symbol"))
        & (F.col("t_cell") == F.col("s_cell"))
        & (F.col("t_time") >= F.col("s_end"))
        & (F.col("t_time") < F.col("s_until"))
        & (F.col("t_time") >= F.col("s_time"))
        & (F.col("t_time") <= F.col("s_time") + F.expr(horizon))
    )
    matched = t.join(s, cond, "inner")
    if align == "exact":
        matched = matched.where(F.col("t_time") == F.col("s_end"))
    return matched.select(
        F.col("t_time").alias("timestamp"),
        F.col("t_symbol").alias("symbol"),
        "price",
        F.col("s_window").alias("window"),
        "avg_price",
        "std_price",
    )


def stream_score(matched: DataFrame) -> DataFrame:
    """Flat z-scores from a matched stream (the tick time stays the event time)."""
    return matched.select(
        "timestamp", "symbol", "window", zscore("price", "avg_price", "std_price").alias("zscore_price")
    )


def stream_score_ticks(
    ticks: DataFrame,
    catalogue: Iterable[WindowSpec] = DEFAULT_CATALOGUE,
    align: str = "previous",
    lateness: str = LATENESS,
) -> DataFrame:
    """Score a tick stream in one query: statistics, matching and scores chained.

    ``ticks`` (typed, without a watermark) feeds both the window statistics
    and the tick side of the join; scores appear as the windows they need
    close.  Output columns as :func:`score_matches`.
    """
    from tickstats.streaming.stats import stream_window_stats

    stats = stream_window_stats(ticks, catalogue, lateness, keep_event_time=True)
    return stream_score(stream_match(ticks, stats, catalogue, align, lateness))


def stream_nest_zscores(flat: DataFrame, catalogue: Iterable[WindowSpec] = DEFAULT_CATALOGUE) -> DataFrame:
    """Nest streamed scores per tick time and symbol, each record emitted once.

    Groups on the watermarked tick time, so append mode emits a record once
    the watermark has passed it and no further score can join it.
    """
    entry = F.struct(
        label_seconds(F.col("window"), catalogue).alias("_len"),
        F.col("zscore_price"),
        F.col("window"),
    )
    return (
        flat.groupBy("timestamp", "symbol")
        .agg(F.sort_array(F.collect_list(entry)).alias("_entries"))
        .select(
            "timestamp",
            "symbol",
            F.transform(
                "_entries",
                lambda e: F.struct(e["window"].alias("window"), e["zscore_price"].alias("zscore_price")),
            ).alias("windows"),
        )
    )
