"""Symbols whose prices move alike, from hourly changes of the mean price.

Correlation needs every pair of symbols side by side, hour by hour.  As rows
that would be hours times pairs, so each symbol's changes are gathered in one
row, as long as the archive has hours, and symbols are compared in blocks as
matrices.  Ticks never take part in that: they are averaged first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Symbols in a block, about.
BLOCK = 256
_HOUR = 3600


def hourly_changes(ticks: DataFrame) -> DataFrame:
    """``symbol, hours, changes``: by how much each symbol's hourly mean price rose on the hour before, where both have ticks.

    Hours count from the epoch.  A change under 1e-12 of the price is rounding, and 0.
    """
    usable = ticks.where(F.col("symbol").isNotNull() & F.col("timestamp").isNotNull() & (F.abs("price") < float("inf")))
    hour = F.floor(F.unix_seconds("timestamp") / _HOUR)
    means = usable.groupBy("symbol", hour.alias("hour")).agg(F.avg("price").alias("price"))
    order = Window.partitionBy("symbol").orderBy("hour")
    rise = F.col("price") - F.lag("price").over(order)
    changes = means.withColumn("change", F.when(F.abs(rise) < F.abs("price") * 1e-12, 0.0).otherwise(rise)).withColumn("before", F.lag("hour").over(order))
    changes = changes.where(F.col("before") == F.col("hour") - 1).groupBy("symbol").agg(F.sort_array(F.collect_list(F.struct("hour", "change"))).alias("_c"))
    return changes.select("symbol", F.col("_c.hour").alias("hours"), F.col("_c.change").alias("changes"))


def correlate(x: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pearson's coefficient of ``x`` with each row of ``others``, and the number of hours that both have (not NaN).

    The coefficient is NaN where either side's values are all equal in these hours.
    """
    both = ~np.isnan(others) & ~np.isnan(x)
    hours = both.sum(axis=1)
    with np.errstate(invalid="ignore", divide="ignore"):
        sides = []
        for side in (np.broadcast_to(x, others.shape), others):
            constant = np.where(both, side, -np.inf).max(axis=1) == np.where(both, side, np.inf).min(axis=1)
            off = np.where(both, side - np.where(both, side, 0).sum(axis=1, keepdims=True) / hours[:, None], 0)
            sides.append(np.where(constant[:, None], np.nan, off / np.abs(off).max(axis=1, keepdims=True)))  # scaled, so squares don't vanish
        a, b = sides
        found = (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))
    return np.clip(found, -1, 1), hours


def price_peers(ticks: DataFrame, peers: int = 10, least_hours: int = 24) -> DataFrame:
    """``symbol, peer, rank, correlation, hours``: for each symbol the ``peers`` others whose price moves most like its own.

    Two symbols are compared over the hours in which both have a change, if
    there are ``least_hours``.  Equal correlations rank in byte order of the peer.
    """
    changes = hourly_changes(ticks)
    blocks = max(1, -(-changes.count() // BLOCK))
    block = F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = changes.select(block.alias("a"), every.alias("b"), "symbol", "hours", "changes")
    right = changes.select(every.alias("a"), block.alias("b"), F.col("symbol").alias("peer"), F.col("hours").alias("peer_hours"), F.col("changes").alias("peer_changes"))

    def compare(symbols: pa.Table, others: pa.Table) -> pa.Table:
        names, peer_names = (t.column(c).to_pylist() if t.num_rows else [] for t, c in ((symbols, "symbol"), (others, "peer")))
        found: dict[str, list] = {"symbol": [], "peer": [], "correlation": [], "hours": []}
        if names and peer_names:
            series = [t.column(c).combine_chunks() for t, c in ((symbols, "hours"), (symbols, "changes"), (others, "peer_hours"), (others, "peer_changes"))]
            first = min(int(series[i].flatten().to_numpy().min()) for i in (0, 2))
            width = max(int(series[i].flatten().to_numpy().max()) for i in (0, 2)) - first + 1
            own, other = _matrix(series[0], series[1], first, width), _matrix(series[2], series[3], first, width)
            for name, x in zip(names, own):
                correlation, hours = correlate(x, other)
                for i in np.flatnonzero((hours >= least_hours) & ~np.isnan(correlation)):
                    if peer_names[i] != name:
                        for key, value in zip(found, (name, peer_names[i], float(correlation[i]), int(hours[i]))):
                            found[key].append(value)
        return pa.table(found, pa.schema([("symbol", pa.string()), ("peer", pa.string()), ("correlation", pa.float64()), ("hours", pa.int64())]))

    met = left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInArrow(compare, "symbol string, peer string, correlation double, hours long")
    rank = F.row_number().over(Window.partitionBy("symbol").orderBy(F.desc("correlation"), "peer"))
    return met.withColumn("rank", rank).where(F.col("rank") <= peers).select("symbol", "peer", "rank", "correlation", "hours")


def _matrix(hours: pa.ListArray, changes: pa.ListArray, first: int, width: int) -> np.ndarray:
    """A row for each symbol and a column for each hour, NaN where it has no change."""
    out = np.full((len(hours), width), np.nan)
    sizes = np.diff(hours.offsets.to_numpy())
    out[np.repeat(np.arange(len(hours)), sizes), hours.flatten().to_numpy() - first] = changes.flatten().to_numpy()
    return out
