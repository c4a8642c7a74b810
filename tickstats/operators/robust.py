"""Robust scores: prices against the median and the median deviation of their previous window.

One wild price moves a mean and swells a deviation, and so hides the next one.
Medians stay where most prices are.  They come from mergeable quantile sketches,
so a busy window never gathers its prices in one place.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstats.functions.buckets import floor_micros
from tickstats.operators.catalogue import as_specs, spec_array
from tickstats.operators.matching import each_met, match_ticks, meet_stats, score_matches
from tickstats.schemas import DEFAULT_CATALOGUE, WindowSpec

# Medians are exact in windows of up to so many prices; in larger ones their rank is off by a 20,000th at most.
EXACT_PRICES = 20_000
# The deviation of normally distributed prices over their median deviation.
NORMAL_RATIO = 1.4826


def _median(value: Column) -> Column:
    """The smallest value that at least half of them don't exceed."""
    return F.percentile_approx(value, 0.5, EXACT_PRICES)


def robust_stats(ticks: DataFrame, catalogue: Iterable[WindowSpec] = DEFAULT_CATALOGUE) -> DataFrame:
    """``symbol, window, timestamp, avg_price, std_price, _end_us``: medians in the place of means and deviations.

    ``std_price`` is ``NORMAL_RATIO`` times the median of the distances from the
    median.  Only finite prices of ticks with a time and a symbol count; windows
    without one have no row.
    """
    specs = as_specs(catalogue)
    finite = ticks.where(F.col("symbol").isNotNull() & F.col("timestamp").isNotNull() & (F.abs("price") < float("inf")))
    placed = finite.select("symbol", "price", "timestamp", F.inline(spec_array(specs)))
    medians = placed.groupBy("symbol", "window", "length_us", floor_micros("timestamp", F.col("length_us")).alias("_end_us")).agg(
        _median(F.col("price")).alias("median")
    )
    # Filed under its start, a window is the one that its own ticks meet: they are shuffled once for all labels.
    own = medians.withColumn("timestamp", F.timestamp_micros("_end_us"))
    met = each_met(meet_stats(finite, own, specs, payload=("window", "median", "_end_us", "length_us")))
    end_us = F.col("_end_us") + F.col("length_us")
    return (
        met.groupBy("symbol", "window", end_us.alias("_end_us"))
        .agg(F.first("median").alias("avg_price"), (_median(F.abs(F.col("price") - F.col("median"))) * NORMAL_RATIO).alias("std_price"))
        .withColumn("timestamp", F.timestamp_micros("_end_us"))
    )


def robust_scores(ticks: DataFrame, catalogue: Iterable[WindowSpec] = DEFAULT_CATALOGUE) -> DataFrame:
    """Flat scores ``timestamp, symbol, window, zscore_price`` like those of ``score_ticks``, by medians.

    A tick whose previous window has most prices equal scores 0.0, as no
    deviation is known there.
    """
    return score_matches(match_ticks(ticks, robust_stats(ticks, catalogue), catalogue))
