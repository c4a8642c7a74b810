"""The window catalogue inside a plan.

The catalogue is a handful of (label, length) pairs.  It enters plans as a
literal array that ``inline`` expands, so placing a tick in every window size
is a projection (a ``Generate`` inside the scan's code-generated stage), not a
join against a table.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from math import gcd

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickstats.schemas import WindowSpec


def as_specs(catalogue: Iterable[WindowSpec]) -> tuple[WindowSpec, ...]:
    specs = tuple(sorted(catalogue, key=lambda w: (w.seconds, w.label)))
    if not specs:
        raise ValueError("the window catalogue is empty")
    labels = [w.label for w in specs]
    if len(set(labels)) != len(labels):
        raise ValueError(f"window labels repeat: {labels}")
    if any(w.seconds <= 0 for w in specs):
        raise ValueError("window lengths must be positive")
    return specs


def spec_array(catalogue: Iterable[WindowSpec]) -> Column:
    """``array<struct<window, seconds, length_us>>`` literal, shortest first."""
    return F.array(
        *[
            F.struct(
                F.lit(w.label).alias("window"),
                F.lit(w.seconds).cast("long").alias("seconds"),
                F.lit(w.micros).cast("long").alias("length_us"),
            )
            for w in as_specs(catalogue)
        ]
    )


def label_seconds(label: Column, catalogue: Iterable[WindowSpec]) -> Column:
    """Length in seconds of a label; null for labels outside the catalogue."""
    pairs = []
    for w in as_specs(catalogue):
        pairs += [F.lit(w.label), F.lit(w.seconds).cast("long")]
    return F.try_element_at(F.create_map(*pairs), label)


def finest_grain_micros(catalogue: Iterable[WindowSpec]) -> int:
    """Greatest common divisor of all lengths: every window boundary is on this grid."""
    return reduce(gcd, [w.micros for w in as_specs(catalogue)])


def longest_seconds(catalogue: Iterable[WindowSpec]) -> int:
    return max(w.seconds for w in as_specs(catalogue))


def middle_micros(catalogue: Iterable[WindowSpec]) -> int:
    """The longest length up to the geometric mean of the shortest and the longest one."""
    lengths = [w.micros for w in as_specs(catalogue)]
    return max(x for x in lengths if x * x <= lengths[0] * lengths[-1])
