"""The z-score and the deviation fill rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def price_std(price: Column | str = "price") -> Column:
    """The sample deviation of a group's prices, as an aggregate.

    Exactly 0.0 when all prices are equal: merging partial results can leave
    a rounding error there, which a score would divide by.
    """
    p = _col(price)
    same = (F.min(p) == F.max(p)) & ~F.isnan(F.max(p))  # NaN is the largest value, and equals itself
    return F.when(same, F.lit(0.0)).otherwise(F.stddev_samp(p))


def fill_std(std: Column | str) -> Column:
    """A missing sample deviation (fewer than two prices) is reported as 0.0."""
    return F.coalesce(_col(std), F.lit(0.0))


def zscore(price: Column | str, avg: Column | str, std: Column | str) -> Column:
    """``(price - avg) / std`` when ``std > 0``, otherwise 0.0.

    The guard is exactly ``std > 0``: a zero, negative or null deviation
    scores 0.0, while NaN passes the guard (Spark orders NaN above every
    number) and propagates.  With a positive deviation a null price or mean
    gives null.  No epsilon and no clipping, so near-constant windows can
    give very large scores.
    """
    s = _col(std)
    return F.when(s > 0, (_col(price) - _col(avg)) / s).otherwise(F.lit(0.0))
