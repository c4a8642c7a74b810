"""Tumbling-window statistics: mean and sample standard deviation of price.

Windows are ``[k*d, (k+1)*d)`` from the epoch and are reported at their end.
A window exists when it holds at least one tick with a non-null time; a null
symbol is a group of its own.  The mean ignores null prices; the deviation
divides by ``n - 1`` and is 0.0 below two prices.  Repeated ticks count each
time.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstats.functions.buckets import floor_micros
from tickstats.functions.scoring import fill_std, price_std
from tickstats.operators.catalogue import as_specs, label_seconds, spec_array
from tickstats.schemas import DEFAULT_CATALOGUE, WindowSpec


def window_stats(ticks: DataFrame, spec: WindowSpec) -> DataFrame:
    """Statistics for one window length.

    One hash aggregate keyed by (symbol, window end); Spark computes it as a
    partial aggregate before the shuffle and a final one after, so a hot
    symbol never gathers its raw ticks in one task.
    """
    end_us = floor_micros("timestamp", spec.micros) + F.lit(spec.micros)
    return (
        ticks.where(F.col("timestamp").isNotNull())
        .groupBy("symbol", end_us.alias("_end_us"))
        .agg(F.avg("price").alias("avg_price"), price_std().alias("_std"))
        .select(
            F.timestamp_micros("_end_us").alias("timestamp"),
            "symbol",
            F.lit(spec.label).alias("window"),
            "avg_price",
            fill_std("_std").alias("std_price"),
        )
    )


def multi_window_stats(
    ticks: DataFrame, catalogue: Iterable[WindowSpec] = DEFAULT_CATALOGUE, keep_end_us: bool = False
) -> DataFrame:
    """Statistics for every label of the catalogue in one aggregate.

    Each tick is placed in one window per length by a generator inside the
    scan stage; a single partial + final aggregate keyed by (symbol, label,
    window end) then serves all lengths, instead of one shuffle per length
    and a union.  Rows of one label do not depend on the other labels.
    ``keep_end_us`` keeps the window end in epoch microseconds as ``_end_us``,
    the aggregate's own key, so that grouping by it again needs no further
    shuffle.  Given a stream, the stateful form (:func:`stream_window_stats`)
    is returned instead.
    """
    if ticks.isStreaming:
        from tickstats.streaming.stats import stream_window_stats

        return stream_window_stats(ticks, catalogue)
    specs = as_specs(catalogue)
    placed = ticks.where(F.col("timestamp").isNotNull()).select(
        "symbol", "price", "timestamp", F.inline(spec_array(specs))
    )
    end_us = floor_micros("timestamp", F.col("length_us")) + F.col("length_us")
    return (
        placed.groupBy("symbol", "window", end_us.alias("_end_us"))
        .agg(F.avg("price").alias("avg_price"), price_std().alias("_std"))
        .select(
            F.timestamp_micros("_end_us").alias("timestamp"),
            "symbol",
            "window",
            "avg_price",
            fill_std("_std").alias("std_price"),
            *(["_end_us"] if keep_end_us else []),
        )
    )


def nest_stats(flat: DataFrame, catalogue: Iterable[WindowSpec] = DEFAULT_CATALOGUE) -> DataFrame:
    """One record per window end and symbol listing every label that ends there.

    ``windows`` is sorted by window length.  A group holds at most one entry
    per label, so it stays small whatever the data volume.
    """
    entry = F.struct(
        label_seconds(F.col("window"), catalogue).alias("_len"),
        F.col("window"),
        F.col("avg_price"),
        F.col("std_price"),
    )
    return (
        flat.groupBy("timestamp", "symbol")
        .agg(F.sort_array(F.collect_list(entry)).alias("_entries"))
        .select(
            "timestamp",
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


def nest_published_stats(entries: DataFrame, catalogue: Iterable[WindowSpec] = DEFAULT_CATALOGUE) -> DataFrame:
    """Regroup published statistics entries into one nested record per end and symbol.

    Entries keep their values as published.  Catalogue labels come first by
    length, other labels after them by text, null labels last; ties are
    ordered by mean, then deviation, nulls first.  Repeated entries stay.
    """
    specs = as_specs(catalogue)
    rank = (
        F.when(F.col("window").isNull(), F.lit(len(specs) + 1))
        .otherwise(F.coalesce(_label_rank(specs), F.lit(len(specs))))
    )
    entry = F.struct(
        rank.alias("_rank"),
        F.col("window"),
        F.col("avg_price"),
        F.col("std_price"),
    )
    return (
        entries.groupBy("timestamp", "symbol")
        .agg(F.sort_array(F.collect_list(entry)).alias("_entries"))
        .select(
            "timestamp",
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


def _label_rank(specs: tuple[WindowSpec, ...]):
    pairs = []
    for i, w in enumerate(specs):
        pairs += [F.lit(w.label), F.lit(i)]
    return F.try_element_at(F.create_map(*pairs), F.col("window"))
