"""Trading sessions: stretches in which a symbol is never quiet for long."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstats.functions.buckets import floor_micros

SESSION_COLUMNS = ("symbol", "start_time", "end_time", "ticks", "low_price", "high_price")


def trading_sessions(ticks: DataFrame, gap: int = 1800, lateness: str = "10 seconds") -> DataFrame:
    """One row per symbol and session: its first and last tick's time, its ticks, and its lowest and highest finite price.

    A session ends when the next tick comes more than ``gap`` seconds later.  Ticks without a
    time belong to none; a null symbol has sessions of its own.  Given a stream,
    each session is returned once, when event time has passed its gap, and
    ticks over ``lateness`` late may be left out.

    In a batch, ticks are first counted in cells as long as the gap.  Ticks of one
    cell are always in one session, so only cells, of which a busy symbol has no
    more than others, are put in order.
    """
    finite = F.when(F.abs("price") < float("inf"), F.col("price"))
    timed = ticks.where(F.col("timestamp").isNotNull())
    figures = (
        F.min("timestamp").alias("start_time"),
        F.max("timestamp").alias("end_time"),
        F.count("*").alias("ticks"),
        F.min(finite).alias("low_price"),
        F.max(finite).alias("high_price"),
    )
    if ticks.isStreaming:
        session = F.session_window("timestamp", f"{gap} seconds")
        return timed.withWatermark("timestamp", lateness).groupBy("symbol", session).agg(*figures).select(*SESSION_COLUMNS)
    cells = timed.groupBy("symbol", floor_micros("timestamp", gap * 1_000_000).alias("_cell")).agg(*figures)
    order = Window.partitionBy("symbol").orderBy("_cell")
    quiet = F.unix_micros("start_time") - F.unix_micros(F.lag("end_time").over(order))
    starts = cells.withColumn("_starts", F.coalesce(quiet > gap * 1_000_000, F.lit(True)).cast("long"))
    return (
        starts.withColumn("_session", F.sum("_starts").over(order))
        .groupBy("symbol", "_session")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("ticks").alias("ticks"),
            F.min("low_price").alias("low_price"),
            F.max("high_price").alias("high_price"),
        )
        .select(*SESSION_COLUMNS)
    )
