"""Checking published statistics against the ticks they should come from."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstats.operators.stats import multi_window_stats
from tickstats.schemas import DEFAULT_CATALOGUE, WindowSpec

_KEY = ("timestamp", "symbol", "window")


def audit_stats(
    ticks: DataFrame, entries: DataFrame, catalogue: Iterable[WindowSpec] = DEFAULT_CATALOGUE, tolerance: float = 1e-6
) -> DataFrame:
    """Windows whose published figures are missing, unexpected or different.

    ``entries`` are statistics as published, with ``msg_offset`` and
    ``position`` saying which came last; the last one of a window counts, and
    entries without a time, symbol or label don't.  Due are the figures of every
    window with a tick that has a symbol.  A figure is different if it is off by
    more than ``tolerance`` of the one due; null and NaN equal only themselves.

    Returns ``timestamp, symbol, window, problem, avg_price, std_price,
    due_avg, due_std``, one row for each faulty window.
    """
    due = multi_window_stats(ticks.where(F.col("symbol").isNotNull()), catalogue)
    due = due.select(*_KEY, F.struct(F.col("avg_price").alias("avg"), F.col("std_price").alias("std")).alias("_due"))
    known = entries.where(F.col("timestamp").isNotNull() & F.col("symbol").isNotNull() & F.col("window").isNotNull())
    last = F.max_by(F.struct(F.col("avg_price").alias("avg"), F.col("std_price").alias("std")), F.struct("msg_offset", "position"))
    published = known.groupBy(*_KEY).agg(last.alias("_published"))
    same = _same("avg", tolerance) & _same("std", tolerance)
    problem = (
        F.when(F.col("_published").isNull(), "missing").when(F.col("_due").isNull(), "unexpected").when(~same, "different")
    )
    return (
        published.join(due, list(_KEY), "full")
        .select(*_KEY, problem.alias("problem"), F.col("_published.avg").alias("avg_price"), F.col("_published.std").alias("std_price"),
                F.col("_due.avg").alias("due_avg"), F.col("_due.std").alias("due_std"))
        .where(F.col("problem").isNotNull())
    )


def _same(name: str, tolerance: float) -> Column:
    now, due = F.col(f"_published.{name}"), F.col(f"_due.{name}")
    number = now.isNotNull() & due.isNotNull() & ~F.isnan(now) & ~F.isnan(due)
    return now.eqNullSafe(due) | F.coalesce(number & (F.abs(now - due) <= F.abs(due) * tolerance), F.lit(False))
