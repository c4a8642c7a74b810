"""Sliding-window statistics, combined from panes.

Windows that slide overlap, so a tick lies in many of them.  Ticks are therefore
only gathered once, in panes as long as the slide.  A pane's number of prices,
mean and sum of squared deviations are all that a window needs of it: such
moments merge exactly, without the rounding that sums of squares would leave.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstats.functions.buckets import floor_micros
from tickstats.operators.catalogue import as_specs
from tickstats.schemas import DEFAULT_CATALOGUE, WindowSpec


def merge_moments(a: Column, b: Column) -> Column:
    """Number ``n``, ``mean`` and squared deviations ``m2`` of two sets of prices together; ``b`` isn't empty."""
    n, apart = a["n"] + b["n"], b["mean"] - a["mean"]
    return F.struct(
        n.alias("n"),
        (a["mean"] + apart * b["n"] / n).alias("mean"),
        (a["m2"] + b["m2"] + apart * apart * a["n"] * b["n"] / n).alias("m2"),
    )


def sliding_stats(ticks: DataFrame, catalogue: Iterable[WindowSpec] = DEFAULT_CATALOGUE, slide: int = 30) -> DataFrame:
    """Statistics of windows that end every ``slide`` seconds, counted from the epoch.

    Lengths must be multiples of ``slide``.  A window ``[end - length, end)``
    gives a row if it holds a tick with a time.  Columns and rules are those of
    :func:`tickstats.operators.stats.multi_window_stats`: the deviation divides by
    n - 1 and is 0.0 below two prices or if all are equal; null prices don't
    count, NaN gives NaN, and a null symbol is a group of its own.
    """
    specs = as_specs(catalogue)
    if any(w.seconds % slide for w in specs):
        raise ValueError(f"every window length must be a multiple of the slide, {slide} s")
    step = slide * 1_000_000
    price = F.col("price")
    panes = (
        ticks.where(F.col("timestamp").isNotNull())
        .groupBy("symbol", (floor_micros("timestamp", step) + F.lit(step)).alias("_pane"))
        .agg(
            F.count("*").alias("_ticks"),
            F.struct(F.count(price).alias("n"), F.avg(price).alias("mean"), (F.var_pop(price) * F.count(price)).alias("m2")).alias("_moments"),
            F.min(price).alias("_low"),
            F.max(price).alias("_high"),
        )
    )
    # After a pane, windows go on to hold its ticks until the longest has passed; a later pane takes over.
    panes = panes.withColumn("_next", F.lead("_pane").over(Window.partitionBy("symbol").orderBy("_pane")))
    last = F.least(F.col("_next") - F.lit(step), F.col("_pane") + F.lit(specs[-1].micros - step))
    ends = panes.withColumn("_end_us", F.explode(F.sequence(F.col("_pane"), last, F.lit(step).cast("long"))))
    own = F.col("_end_us") == F.col("_pane")
    ends = ends.select(
        "symbol",
        "_end_us",
        F.when(own, F.col("_ticks")).otherwise(0).alias("_ticks"),
        F.when(own & (F.col("_moments.n") > 0), F.col("_moments")).alias("_moments"),
        *[F.when(own, F.col(c)).alias(c) for c in ("_low", "_high")],
    )

    found = []
    nothing = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("mean"), F.lit(0.0).alias("m2"))
    for i, w in enumerate(specs):
        frame = Window.partitionBy("symbol").orderBy("_end_us").rangeBetween(step - w.micros, 0)
        low, high = F.min("_low").over(frame), F.max("_high").over(frame)
        ends = ends.withColumn(f"_w{i}", F.struct(
            F.lit(w.label).alias("window"),
            F.sum("_ticks").over(frame).alias("ticks"),
            F.collect_list("_moments").over(frame).alias("panes"),  # at most length / slide
            ((low == high) & ~F.isnan(high)).alias("equal"),
        ))
        found.append(F.col(f"_w{i}"))
    rows = ends.select("symbol", "_end_us", F.inline(F.filter(F.array(*found), lambda x: x["ticks"] > 0)))
    merged = rows.select("*", F.inline(F.array(F.struct(F.aggregate("panes", nothing, merge_moments).alias("m")))))
    std = F.when(F.col("equal") | (F.col("m.n") < 2), 0.0).otherwise(F.sqrt(F.col("m.m2") / (F.col("m.n") - 1)))
    return merged.select(
        F.timestamp_micros("_end_us").alias("timestamp"),
        "symbol",
        "window",
        F.when(F.col("m.n") > 0, F.col("m.mean")).alias("avg_price"),
        std.alias("std_price"),
    )
