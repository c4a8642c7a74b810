"""Fingerprints of texts from prefix polynomial hashes.

The sums S[i] of c[j] * B**j over the first i code points of a text, modulo a
prime, give the hash of any span in constant time.  Equal spans have equal
hashes wherever they stand, so spans compare without reading them, and the
longest common extension of two positions is found by binary search.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

PRIME = (1 << 31) - 1
BASES = (911_382_323, 972_663_749)
# A fingerprint: 64 bits that tell texts apart, then the smallest span hash in each of so many equal ranges.
RANGES = 64
# Code points in a span; a shorter text is one span.
SPAN = 8
_EMPTY = 0xFFFF

_powers: dict[int, np.ndarray] = {}


def _mod(x: np.ndarray) -> np.ndarray:
    """``x`` modulo the Mersenne prime, for x below 2 ** 62."""
    x = (x & PRIME) + (x >> 31)
    x = (x & PRIME) + (x >> 31)
    return np.where(x >= PRIME, x - PRIME, x)


def _powers_of(base: int, count: int) -> np.ndarray:
    """base ** 0 to base ** (count - 1), kept and doubled as longer texts come."""
    known = _powers.get(base)
    if known is None:
        known = np.ones(1, np.int64)
    while len(known) < count:
        known = np.concatenate((known, _mod(known * pow(base, len(known), PRIME))))
    _powers[base] = known
    return known[:count]


class PrefixHashes:
    """Prefix sums of one text, which answer questions about any of its spans."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64) + 1
        self.length = len(codes)
        self.sums = []
        for base in BASES:
            sums = np.zeros(self.length + 1, np.int64)
            np.cumsum(_mod(codes * _powers_of(base, self.length)), out=sums[1:])
            self.sums.append(_mod(sums))

    def spans(self, width: int, which: int = 0) -> np.ndarray:
        """The hashes of all spans of ``width`` code points under one base."""
        sums = self.sums[which]
        shifted = _powers_of(pow(BASES[which], PRIME - 2, PRIME), self.length - width + 1)
        return _mod(_mod(sums[width:] - sums[: len(sums) - width] + PRIME) * shifted)

    def span(self, start: int, stop: int) -> int:
        """The 62-bit hash of one span."""
        value = 0
        for base, sums in zip(BASES, self.sums):
            value = value << 31 | int(sums[stop] - sums[start]) * pow(base, -start, PRIME) % PRIME
        return value

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """How many code points agree from ``start`` here and ``other_start`` there."""
        low, high = 0, min(self.length - start, other.length - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(start, start + middle) == other.span(other_start, other_start + middle):
                low = middle
            else:
                high = middle - 1
        return low


def text_fingerprint(text: str) -> str:
    """The fingerprint of a text in hex digits; equal texts have equal ones, and the empty text has its own."""
    hashes = PrefixHashes(text)
    sketch = np.full(RANGES, _EMPTY, np.int64)
    if hashes.length:
        mixed = hashes.spans(min(SPAN, hashes.length)).astype(np.uint32) * np.uint32(2_654_435_761)
        mixed.sort()
        each = (1 << 32) // RANGES
        first = np.searchsorted(mixed, np.arange(RANGES, dtype=np.uint32) * np.uint32(each))
        least = mixed[np.minimum(first, len(mixed) - 1)].astype(np.int64)
        there = (first < len(mixed)) & (least // each == np.arange(RANGES))
        # The low bits of a hash say nothing of its rank, so unequal hashes seldom share them.
        sketch = np.where(there, least % _EMPTY, _EMPTY)
    return f"{hashes.span(0, hashes.length) ^ hashes.length << 40 & (1 << 64) - 1:016x}" + sketch.astype(">u2").tobytes().hex()


@F.arrow_udf(StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """The fingerprint of each text; a null text counts as empty."""
    return pa.array([text_fingerprint(t or "") for t in texts.to_pylist()], pa.string())


@F.arrow_udf(DoubleType())
def likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    """How alike two texts are by their fingerprints: 1 for equal texts.

    For others it estimates the share of the spans of either text that both
    have.  Null where a fingerprint is null.
    """
    both = pc.and_(left.is_valid(), right.is_valid()).to_numpy(zero_copy_only=False)
    out = np.full(len(left), np.nan)
    if both.any():
        a, b = (
            np.frombuffer(bytes.fromhex("".join(x.filter(pa.array(both)).to_pylist())), ">u2").reshape(-1, 4 + RANGES)
            for x in (left, right)
        )
        used = ((a[:, 4:] != _EMPTY) | (b[:, 4:] != _EMPTY)).sum(axis=1)
        agree = ((a[:, 4:] == b[:, 4:]) & (a[:, 4:] != _EMPTY)).sum(axis=1)
        out[both] = np.where((a == b).all(axis=1), 1.0, agree / np.maximum(used, 1))
    return pa.array(out, mask=~both)
