"""Lasting shifts of a symbol's price level, by cumulative sums.

A cumulative sum gathers how far prices stay above (or below) their usual level,
and falls back to zero when they return.  It is usually computed step by step,
each value from the one before.  Here it comes from two scans that Spark's window
functions can run over ordered rows: the plain running sum, less its own running
minimum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstats.functions.buckets import floor_micros


def level_shifts(ticks: DataFrame, window: int = 300, history: int = 288, slack: float = 1.0, threshold: float = 20.0) -> DataFrame:
    """When each symbol's price moved to another level and stayed there.

    Ticks are averaged over windows of ``window`` seconds.  A mean is compared
    with the mean and deviation of the ``history`` windows before it that have
    prices (from 12 on).  What it lies above them, in deviations and less
    ``slack``, adds to a sum that never falls below zero; another sum does the
    same for what lies below.  A shift begins where a sum leaves zero, is found
    where it passes ``threshold``, and lasts until it is back at zero.

    Returns ``symbol, direction`` (1 or -1)``, start_time, found_time, end_time,
    peak``: times are window ends, ``end_time`` that of the shift's last window,
    and ``peak`` is the sum's largest value.  Prices that aren't finite and ticks
    without a symbol or time don't count.
    """
    finite = ticks.where(F.col("symbol").isNotNull() & F.col("timestamp").isNotNull() & (F.abs("price") < float("inf")))
    length = window * 1_000_000
    means = finite.groupBy("symbol", (floor_micros("timestamp", length) + F.lit(length)).alias("end_us")).agg(F.avg("price").alias("price"))
    order = Window.partitionBy("symbol").orderBy("end_us")  # a row for each window, however many ticks it has
    before = order.rowsBetween(-history, -1)
    usual, spread = F.avg("price").over(before), F.stddev_samp("price").over(before)
    known = (F.count("price").over(before) >= 12) & (spread > 0)
    scored = means.withColumn("off", F.when(known, (F.col("price") - usual) / spread)).where(F.col("off").isNotNull())
    sides = scored.select("symbol", "end_us", "off", F.explode(F.array(F.lit(1), F.lit(-1))).alias("direction"))

    along = Window.partitionBy("symbol", "direction").orderBy("end_us").rowsBetween(Window.unboundedPreceding, 0)
    sums = sides.withColumn("running", F.sum(F.col("off") * F.col("direction") - slack).over(along))
    sums = sums.withColumn("gathered", F.col("running") - F.least(F.min("running").over(along), F.lit(0.0)))
    # A stretch above zero has the number of zeros before it.
    stretches = sums.withColumn("stretch", F.sum((F.col("gathered") == 0).cast("long")).over(along)).where("gathered > 0")
    time = lambda c: F.timestamp_micros(c)
    return (
        stretches.groupBy("symbol", "direction", "stretch")
        .agg(
            time(F.min("end_us")).alias("start_time"),
            time(F.min(F.when(F.col("gathered") > threshold, F.col("end_us")))).alias("found_time"),
            time(F.max("end_us")).alias("end_time"),
            F.max("gathered").alias("peak"),
        )
        .where(F.col("found_time").isNotNull())
        .drop("stretch")
    )
