"""Finding secrets in texts: known forms, and strings that look like random keys.

Known forms are found by pattern.  Other long strings get a battery of
randomness tests.  An ordinary string of a language or a code base uses some
symbols of its alphabet much more often than others; how likely such a string
would look as uniform as a candidate does is its p-value.  Long keys get small
p-values.  A short hexadecimal key shows in its letters instead: an ordinary
string seldom has letters from a to f alone.  The share of false finds is
controlled over the whole corpus, among strings of one encoding and about equal
length.
"""

from __future__ import annotations

import hashlib
import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstats.llm.common import map_texts, materialise

# Kinds of known forms, in the order in which they are listed: pattern, the group that must be long enough, its length.
KNOWN_FORMS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
        ),
        2,
        8,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
RANDOM = "random"

_CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}")
# Encodings by the smallest alphabet that holds a string, its symbols in order of value.
_DIGITS, _UPPER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ENCODINGS = (
    _DIGITS + "abcdef",
    _DIGITS + "ABCDEF",
    _UPPER + "234567",
    _DIGITS + _UPPER.lower(),
    _DIGITS + _UPPER,
    _UPPER + _UPPER.lower() + _DIGITS + "+/",
    _UPPER + _UPPER.lower() + _DIGITS + "-_",
)
HEX = (0, 1)
# The chance that two symbols of an ordinary string are equal: about that of letters in European languages.
ORDINARY_COINCIDENCE = 0.065
# The chance that a letter of an ordinary string is one from a to f: about that in European languages.
ORDINARY_HEX_LETTER = 0.35
# Of small alphabets' ordinary strings, such as numbers: the squared relative deviation of frequencies from uniform, at least.
LEAST_UNEVENNESS = 0.7
# Normal deviates beyond which the order of symbols isn't random.
MOST_DEVIATION = 3.3
# p-values are counted in steps of a factor 10 ** (1 / STEPS).
STEPS = 20


def encoding_of(text: str) -> int | None:
    """The place in ``ENCODINGS`` of the smallest alphabet that holds ``text``."""
    symbols = set(text)
    return next((i for i, a in enumerate(ENCODINGS) if not symbols - set(a)), None)


def uniformity(text: str) -> float | None:
    """The chance that an ordinary string looks as uniform as ``text``, or None where it isn't random.

    For hexadecimal strings that includes the chance that it has no other letters.

    The smallest alphabet that holds the text decides the encoding.  Strings
    without digits or without letters are words, numbers or rules.
    """
    if not re.search("[0-9]", text) or not re.search("[A-Za-z]", text):
        return None
    encoding = encoding_of(text)
    if encoding is None:
        return None
    alphabet = ENCODINGS[encoding]
    n, k = len(text), len(alphabet)
    values = [alphabet.index(c) for c in text]
    # Runs above and below the middle of the alphabet.
    high = [v >= k / 2 for v in values]
    ups = sum(high)
    if not 0 < ups < n:
        return None
    expected = 1 + 2 * ups * (n - ups) / n
    spread = (expected - 1) * (expected - 2) / (n - 1)
    runs = 1 + sum(a != b for a, b in zip(high, high[1:]))
    if abs(runs - expected) > MOST_DEVIATION * math.sqrt(max(spread, 1e-9)):
        return None
    # Correlation of each symbol with the next.
    mean = sum(values) / n
    variance = sum((v - mean) ** 2 for v in values)
    serial = sum((a - mean) * (b - mean) for a, b in zip(values, values[1:])) / variance
    if abs(serial + 1 / n) * math.sqrt(n) > MOST_DEVIATION:
        return None
    # Chi-squared against a uniform alphabet; an ordinary string has a noncentral one.
    chi = k / n * sum(values.count(v) ** 2 for v in set(values)) - n
    extra = n * max(k * ORDINARY_COINCIDENCE - 1, LEAST_UNEVENNESS)
    deviate = (chi - (k - 1) - extra) / math.sqrt(2 * (k - 1 + 2 * extra))
    p = 0.5 * math.erfc(-deviate / math.sqrt(2))
    return p * ORDINARY_HEX_LETTER ** sum(map(str.isalpha, text)) if encoding in HEX else p


def _scan(text: str) -> tuple[dict[str, int], str, list[dict]]:
    found = []
    for order, (kind, (pattern, group, least)) in enumerate(KNOWN_FORMS.items()):
        found += [(m.start(), order, m.end(), kind) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    found.sort()
    base = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in found)
    counts = {kind: sum(f[3] == kind for f in found) for kind in KNOWN_FORMS}
    known = [(start, end) for start, _, end, _ in found]
    for m in _CANDIDATE.finditer(text):
        if all(end <= m.start() or m.end() <= start for start, end in known) and (p := uniformity(m[0])) is not None:
            step = math.floor(-math.log10(max(p, 1e-300)) * STEPS)
            found.append((m.start(), len(KNOWN_FORMS), m.end(), RANDOM, len(ENCODINGS) * int(math.log2(len(m[0]))) + encoding_of(m[0]), step))
    found.sort()
    spans = [{"kind": f[3], "start": f[0], "end": f[2], "pool": (*f, None)[4], "step": (*f, None, None)[5]} for f in found]
    return counts, hashlib.sha256(base.encode()).hexdigest(), spans


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("pool", pa.int32()), ("step", pa.int32())])


def find_secrets(docs: DataFrame, false_share: float = 0.05, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The secrets in every text.

    Returns the id, ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256`` (of
    the known forms, as ``kind:start:end`` joined by commas) and ``spans``, an
    array of ``kind, start, end`` in text order with ends exclusive.  Random
    strings that overlap no known form are added as kind ``random``; at most
    about ``false_share`` of them are ordinary strings.  A null text has no
    secrets.  Each row is scanned by itself, repeated ones too.
    """

    def run(texts: list[str]) -> list[pa.Array]:
        made = [_scan(t) for t in texts]
        counts = [pa.array([c[kind] for c, _, _ in made], pa.int64()) for kind in KNOWN_FORMS]
        return [*counts, pa.array([x[1] for x in made]), pa.array([x[2] for x in made], pa.list_(_SPAN))]

    counts = ", ".join(f"n_{kind} long" for kind in KNOWN_FORMS)
    span = "struct<kind: string, start: long, end: long, pool: int, step: int>"
    scanned = materialise(map_texts(docs, text, {id_column: id_column}, run, f"{counts}, base_sha256 string, found array<{span}>"))
    least = _least_steps(scanned, false_share)
    enough = lambda s: s["kind"] != RANDOM
    if least:
        steps = F.create_map(*[F.lit(x) for pair in least.items() for x in pair])
        enough = lambda s: (s["kind"] != RANDOM) | (s["step"] >= F.coalesce(F.element_at(steps, s["pool"]), F.lit(1 << 30)))
    spans = F.transform(F.filter("found", enough), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return scanned.withColumn("spans", spans).drop("found")


def _least_steps(scanned: DataFrame, false_share: float) -> dict[int, int]:
    """For each encoding and power of two of the length, the p-value (in steps) from which on strings are taken as random.

    Benjamini and Hochberg's rule: the largest p-value p such that p times the
    number of strings tested is at most ``false_share`` times the number of
    those up to p.  Any string of the length might have had hexadecimal letters
    alone, so all are tested for that.  The counts by pool and step are a small
    table of bounded size.
    """
    tested = scanned.select(F.explode("found").alias("s")).where(F.col("s.kind") == RANDOM)
    counts = tested.groupBy("s.pool", "s.step").count().collect()
    least: dict[int, int] = {}
    for pool in {r["pool"] for r in counts}:
        size, encoding = divmod(pool, len(ENCODINGS))
        own = sorted(((r["step"], r["count"]) for r in counts if r["pool"] == pool), reverse=True)
        rivals = (lambda r: r["pool"] // len(ENCODINGS) == size) if encoding in HEX else (lambda r: r["pool"] == pool)
        total, upto = sum(r["count"] for r in counts if rivals(r)), 0
        for step, n in own:
            upto += n
            if 10 ** (-step / STEPS) * total <= false_share * upto:
                least[pool] = step
    return least
