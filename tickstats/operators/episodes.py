"""Episodes of unusual prices: unbroken runs of far-off scores.

A symbol's runs are found in two steps, so that no task holds a symbol's whole
history.  Runs are first found within each hour.  Only a run at an hour's edge
can go on in the next one, so at most two runs an hour are then joined up
along the symbol's time line.  Scores are kept for unusual times only, which
are few, so that the others take little room on their way between tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstats.functions.buckets import floor_micros

_HOUR_US = 3_600_000_000
_SERIES = ("symbol", "window")
_UNUSUAL = "high IS NOT NULL"


def unusual_episodes(scores: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Longest runs of successive scored times that are all unusual, one row each.

    ``scores`` holds ``timestamp, symbol, window, zscore_price``; null and NaN
    scores are ignored.  A time is unusual when one of the scores there, per
    symbol and label, is at least ``threshold`` in absolute value.  Returns
    ``symbol, window, start_time, end_time, ticks, peak_zscore``: ``ticks``
    counts the run's scores, repeats included, and ``peak_zscore`` is the
    score largest in absolute value, the positive one on a tie.
    """
    z = F.col("zscore_price")
    far = F.when(F.abs(z) >= threshold, z)
    times = (
        scores.where(z.isNotNull() & ~F.isnan(z))
        .groupBy(*_SERIES, floor_micros("timestamp", _HOUR_US).alias("hour"), F.col("timestamp").alias("start_time"))
        .agg(F.count(F.lit(1)).alias("ticks"), F.max(far).alias("high"), F.min(far).alias("low"))
    )
    in_hour = Window.partitionBy(*_SERIES, "hour").orderBy("start_time")
    runs = _join_runs(times, in_hour, F.lit(False), "hour", end="start_time")
    at_edge = F.lag("hour").over(in_hour).isNull() | F.lead("hour").over(in_hour).isNull()
    # Runs at an edge have one line of their symbol's in common; each other run stays in its hour's.
    runs = runs.withColumn("line", F.when(~at_edge, F.col("hour"))).where(F.expr(_UNUSUAL) | F.col("line").isNull())
    # Two runs of one hour always have another run between them.
    along = Window.partitionBy(*_SERIES, "line").orderBy("start_time")
    joined = _join_runs(runs, along, F.lag("hour").over(along) == F.col("hour"), "line")
    peak = F.when(F.col("high") >= -F.col("low"), F.col("high")).otherwise(F.col("low"))
    return joined.where(_UNUSUAL).select(*_SERIES, "start_time", "end_time", "ticks", peak.alias("peak_zscore"))


def _join_runs(rows: DataFrame, order, apart, *keys: str, end: str = "end_time") -> DataFrame:
    """Neighbours in ``order`` that are alike in being unusual as one row, save where ``apart`` holds."""
    unusual = F.expr(_UNUSUAL)
    starts = F.coalesce((F.lag(unusual).over(order) != unusual) | apart, F.lit(True))
    return (
        rows.withColumn("_starts", starts.cast("long"))
        .withColumn("_run", F.sum("_starts").over(order))
        .groupBy(*_SERIES, *keys, "_run")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max(end).alias("end_time"),
            F.sum("ticks").alias("ticks"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
        )
    )
