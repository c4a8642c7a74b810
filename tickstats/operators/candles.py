"""Price bars: first, highest, lowest and last price per symbol and window."""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstats.functions.buckets import floor_micros
from tickstats.operators.catalogue import as_specs, finest_grain_micros, spec_array
from tickstats.schemas import DEFAULT_CATALOGUE, WindowSpec


def price_candles(ticks: DataFrame, catalogue: Iterable[WindowSpec] = DEFAULT_CATALOGUE) -> DataFrame:
    """One row per symbol (a null one too), label and window with a tick that has a finite price and a time.

    ``ticks`` also carry ``msg_offset``, which orders those of equal time.
    Returns ``timestamp`` (the window's end)``, symbol, window, open_price,
    high_price, low_price, close_price, ticks``.

    Ticks first make bars on the grid that all windows share; a window's bar is
    made of those, so only they, not the ticks, are placed in every window size.
    A tick's place in its cell is one number, because Spark would sort all ticks
    to find the first of several columns; memory grows with the bars this way.
    """
    specs = as_specs(catalogue)
    grain = finest_grain_micros(specs)
    price = F.col("price")
    usable = ticks.where(F.col("timestamp").isNotNull() & (F.abs(price) < float("inf")))  # NaN is larger than infinity
    cells = usable.groupBy("symbol", floor_micros("timestamp", grain).alias("_cell_us")).agg(
        F.min_by(price, _place(grain)).alias("_open"),
        F.max_by(price, _place(grain)).alias("_close"),
        F.max(price).alias("_high"),
        F.min(price).alias("_low"),
        F.count("*").alias("_ticks"),
    )
    length = F.col("length_us")
    end_us = F.col("_cell_us") - F.pmod(F.col("_cell_us"), length) + length
    return (
        cells.select("*", F.inline(spec_array(specs)))
        .groupBy("symbol", "window", end_us.alias("_end_us"))
        .agg(
            F.min_by("_open", "_cell_us").alias("open_price"),
            F.max("_high").alias("high_price"),
            F.min("_low").alias("low_price"),
            F.max_by("_close", "_cell_us").alias("close_price"),
            F.sum("_ticks").alias("ticks"),
        )
        .select(
            F.timestamp_micros("_end_us").alias("timestamp"),
            "symbol",
            "window",
            "open_price",
            "high_price",
            "low_price",
            "close_price",
            "ticks",
        )
    )


def _place(grain: int) -> Column:
    """A tick's place in its cell by time, then ``msg_offset``, null offsets first."""
    into = F.pmod(F.unix_micros("timestamp"), F.lit(grain)).cast("decimal(17,0)")
    offset = F.coalesce(F.col("msg_offset").cast("decimal(20,0)"), F.lit(Decimal(-(2**63) - 1)))
    return into * F.lit(Decimal(2**65)) + offset
