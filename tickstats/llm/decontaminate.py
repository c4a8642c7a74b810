"""Finding benchmark passages in training documents by spaced-seed hashing.

A seed is a window of words of which a fixed mask ignores some; its hash stays
the same when one of those is replaced.  Seeds that a document shares with a
benchmark item give places to compare word by word.  Whatever two of ten words
are replaced, one of the masks still fits somewhere among the other eight.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstats.llm.common import free_name, map_texts, materialise, row_key

# Words that count are 1.  Each mask can stand anywhere in an overlap.
MASKS = ("111111", "1110111", "11011011", "111000111", "1101001011")
# Words around a shared seed that are compared with the item.
MARGIN = 40
# An overlap: so many words in a row, and the share of them that agree.  Shorter items must agree in every word.
LEAST_WORDS = 10
LEAST_SHARE = 0.8
# Bits of the filter that spares documents' seeds a shuffle: 4 MB, however large the benchmark is.
FILTER_BITS = 1 << 25

# Scripts written without spaces, by first and last character: each character counts as a word.
_UNSPACED = (
    (0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF),
)  # Thai and Lao, Burmese, Khmer, Japanese syllables, Chinese characters
_rng = np.random.default_rng(7)
_PLACE_FACTORS = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_SEED_FACTORS = _rng.integers(1, 1 << 63, LEAST_WORDS, dtype=np.uint64) | np.uint64(1)


@cache
def _character_kinds() -> np.ndarray:
    """For every code point: 0 between words, 1 inside a word, 2 a word of its own."""
    kinds = np.fromiter((unicodedata.category(chr(c))[0] in "LNM" for c in range(sys.maxunicode + 1)), np.uint8, sys.maxunicode + 1)
    for first, last in _UNSPACED:
        kinds[first : last + 1] *= 2
    return kinds


def word_hashes(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of all texts, and where each text's words start (and the last one's end).

    Words are runs of letters, digits and their marks in lower case, or single
    characters of scripts without spaces; punctuation and spacing don't matter.
    """
    lowered = [t.lower() for t in texts]
    codes = np.frombuffer((" " + " ".join(lowered) + " ").encode("utf-32-le", "surrogatepass"), "<u4")
    text_starts = 1 + np.concatenate(([0], np.cumsum([len(t) + 1 for t in lowered])))
    kinds = _character_kinds()[codes]
    inside = kinds > 0
    begins = inside.copy()
    begins[1:] &= (kinds[1:] == 2) | (kinds[1:] != kinds[:-1])
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    letters = np.flatnonzero(inside)
    first = np.searchsorted(letters, starts)
    place = (np.arange(len(letters)) - np.repeat(first, np.diff(first, append=len(letters)))) & 255
    mixed = (codes[letters].astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    hashes = np.add.reduceat(mixed * _PLACE_FACTORS[place], first)
    hashes ^= hashes >> np.uint64(29)
    return hashes * np.uint64(0x9E3779B97F4A7C15), np.searchsorted(starts, text_starts)


def seeds(words: np.ndarray, masks: Sequence[str] = MASKS) -> np.ndarray:
    """The hash of every seed, a row for each mask and a column for each word it can start at; 0 where it would end behind the last."""
    out = np.zeros((len(masks), len(words)), np.uint64)
    for k, mask in enumerate(masks):
        count = max(len(words) - len(mask) + 1, 0)
        total = np.full(count, sum(1 << i for i, used in enumerate(mask) if used == "1"), np.uint64)  # tells masks apart
        for i, used in enumerate(mask):
            if used == "1":
                total += words[i : i + count] * _SEED_FACTORS[i]
        out[k, :count] = (total ^ total >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93) | np.uint64(1)
    return out


def item_masks(length: int) -> Sequence[str]:
    """The masks for an item of so many words: a short one is a single seed."""
    return MASKS if length >= LEAST_WORDS else ("1" * length,) if length else ()


def overlap(words: np.ndarray, item: np.ndarray, shift: int) -> int:
    """Words in the longest overlap when the item's word i lies on word i + ``shift``; 0 if none is good enough.

    It is the longest run that begins and ends with words that agree, as do at
    least ``LEAST_SHARE`` of them, or the whole item if so many of its words
    agree.  An item with fewer than ``LEAST_WORDS`` words must agree throughout.
    """
    low, high = max(shift, 0), min(len(words), len(item) + shift)
    agree = words[low:high] == item[low - shift : high - shift]
    whole = len(agree) == len(item)
    if len(item) < LEAST_WORDS:
        return len(item) if whole and agree.all() else 0
    if whole and agree.sum() >= LEAST_SHARE * len(item):
        return len(item)
    if agree.sum() < LEAST_SHARE * LEAST_WORDS:
        return 0
    # A run is good if its words gain 1 for each that agrees and lose 4 for each other, 0 or more in all.
    sums = np.concatenate(([0], np.cumsum(np.where(agree, 1, -round(LEAST_SHARE / (1 - LEAST_SHARE))))))
    lowest = np.minimum.accumulate(np.where(agree, sums[:-1], len(sums)))  # before any word where a run can begin
    ends = np.flatnonzero(agree)
    longest = int((ends + 1 - np.searchsorted(-lowest, -sums[ends + 1])).max())
    return longest if longest >= LEAST_WORDS else 0


def benchmark_seeds(benchmark: DataFrame, item_column: str, text: str) -> DataFrame:
    """``item``, its words as hashes, and its ``seeds`` with the words ``at`` which they start."""
    kind = pa.struct([("at", pa.int64()), ("seed", pa.int64())])

    def run(texts: list[str]) -> list[pa.Array]:
        words, starts = word_hashes(texts)
        own = [words[a:b] for a, b in zip(starts, starts[1:])]
        found = []
        for item in own:
            made = seeds(item, item_masks(len(item)))
            mask, at = np.nonzero(made)
            found.append([{"at": a, "seed": s} for a, s in zip(at.tolist(), made[mask, at].view(np.int64).tolist())])
        return [pa.array([w.view(np.int64) for w in own], pa.list_(pa.int64())), pa.array(found, pa.list_(kind))]

    return map_texts(benchmark, text, {"item": item_column}, run, "item_words array<long>, seeds array<struct<at: long, seed: long>>")


def _filter_bits(seed, shift):
    """Two bits stand for a seed, from its lower and its upper half."""
    return F.shiftrightunsigned(seed, shift).bitwiseAND(F.lit(FILTER_BITS - 1))


def seed_filter(posted: DataFrame) -> np.ndarray:
    """``FILTER_BITS`` bits, of which each seed in ``posted`` sets two; made on the executors."""
    bits = posted.select(F.explode(F.array(_filter_bits("seed", 1), _filter_bits("seed", 38))).alias("bit"))
    pages = bits.groupBy(F.shiftright("bit", 15).alias("page")).agg(F.bitmap_construct_agg(F.col("bit").bitwiseAND(F.lit(32767))))
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    for page, bitmap in pages.collect():
        out[page * 4096 : (page + 1) * 4096] = np.frombuffer(bitmap, np.uint8)
    return out


def _in_filter(found: np.ndarray, bits: np.ndarray) -> np.ndarray:
    shared = found != 0
    for shift in (1, 38):
        at = np.nonzero(shared)
        bit = (found[at] >> np.uint64(shift) & np.uint64(FILTER_BITS - 1)).astype(np.int64)
        shared[at] = bits[bit >> 3] >> (bit & 7).astype(np.uint8) & 1
    return shared


class _Search:
    """Places in documents that share seeds with a benchmark, ready to be compared with its items."""

    def __init__(self, docs: DataFrame, benchmark: DataFrame, id_column: str, item_column: str, text: str):
        self.items = materialise(benchmark_seeds(benchmark, item_column, text))
        self.posted = self.items.select("item", F.inline("seeds"))
        bits = seed_filter(self.posted)
        # A seed for each length that short items have: nine at most.
        lengths = self.items.select(F.size("item_words").alias("n")).where(F.col("n").between(1, LEAST_WORDS - 1)).distinct().collect()
        masks = [*MASKS, *("1" * r["n"] for r in lengths if "1" * r["n"] not in MASKS)]

        def run(texts: list[str]) -> list[pa.Array]:
            words, starts = word_hashes(texts)
            found = seeds(words, masks)
            mask, at = np.nonzero(_in_filter(found, bits))
            owner = np.searchsorted(starts, at, side="right") - 1
            fits = at + np.array([len(m) for m in masks])[mask] <= starts[owner + 1]  # not into the next text
            order = np.argsort(at[fits], kind="stable")
            mask, at, owner = (x[fits][order] for x in (mask, at, owner))
            places: list[list[dict]] = [[] for _ in texts]
            # Seeds near each other share a place: the words around all of them.
            breaks = np.flatnonzero((np.diff(at) > MARGIN) | (np.diff(owner) > 0)) + 1
            for group in np.split(np.arange(len(at)), breaks) if len(at) else []:
                doc = owner[group[0]]
                start = max(starts[doc], at[group[0]] - MARGIN)
                stop = min(starts[doc + 1], at[group[-1]] + LEAST_WORDS + MARGIN)
                hits = [{"at": a, "seed": s} for a, s in zip((at[group] - start).tolist(), found[mask[group], at[group]].view(np.int64).tolist())]
                places[doc].append({"words": words[start:stop].view(np.int64), "hits": hits})
            hit = pa.struct([("at", pa.int64()), ("seed", pa.int64())])
            return [pa.array(places, pa.list_(pa.struct([("words", pa.list_(pa.int64())), ("hits", pa.list_(hit))])))]

        kind = "array<struct<words: array<bigint>, hits: array<struct<at: bigint, seed: bigint>>>>"
        read = map_texts(docs, text, {"row_key": row_key(docs), "doc": id_column}, run, f"places {kind}").where(F.size("places") > 0)
        self.places = materialise(read.select("row_key", "doc", F.posexplode("places").alias("place", "found")).select("row_key", "doc", "place", "found.*"))

    def verified(self, places: DataFrame, posted: DataFrame) -> DataFrame:
        """``row_key, doc, item, overlap`` for every good overlap between ``places`` and the items ``posted``."""
        hits = places.select("row_key", "place", F.inline("hits").alias("found_at", "seed"))
        aligned = hits.join(posted, "seed").select("row_key", "place", "item", (F.col("found_at") - F.col("at")).alias("shift")).distinct()
        compared = aligned.join(places.drop("hits"), ["row_key", "place"]).join(self.items.drop("seeds"), "item")

        def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = zip(*(batch.column(i) for i in range(3, 6)))
                sizes = [overlap(w.values.to_numpy(), i.values.to_numpy(), s.as_py()) for w, i, s in rows]
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sizes, pa.int64())], names=["row_key", "doc", "item", "overlap"])

        kinds = ", ".join(f"{c} {places.schema[c].dataType.simpleString()}" for c in ("row_key", "doc"))
        kinds += f", item {self.items.schema['item'].dataType.simpleString()}, overlap long"
        return compared.select("row_key", "doc", "item", "words", "item_words", "shift").mapInArrow(verify, kinds).where("overlap > 0")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", item_column: str = "item_id", text: str = "text"
) -> DataFrame:
    """Pairs of a document and a benchmark item whose words overlap.

    Returns ``row_key``, the document's id, the item's id and ``overlap``, the
    length in words of their longest overlap: at least 10 words in a row of
    which 80% agree, the first and last among them, or the whole item with as
    many that agree.  Items with fewer than 10 words are found where all of them
    stand in a row.  Null texts and those without words match nothing.  Repeated
    rows give repeated pairs.
    """
    search = _Search(docs, benchmark, id_column, item_column, text)
    found = search.verified(search.places, search.posted)
    return found.groupBy("row_key", F.col("doc").alias(id_column), F.col("item").alias(item_column)).agg(F.max("overlap").alias("overlap"))


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, least_overlap: int = 5, id_column: str = "doc_id", item_column: str = "item_id", text: str = "text"
) -> DataFrame:
    """The rows of ``docs`` without an overlap of ``least_overlap`` words or more with ``benchmark``, by the rules of :func:`find_leaks`.

    One overlap settles a document, so each seed is first compared with one of
    the items that have it.  Only documents that this doesn't settle are compared
    with all: a line common to many items and documents doesn't multiply.
    """
    search = _Search(docs, benchmark, id_column, item_column, text)
    one_each = search.posted.groupBy("seed").agg(F.min(F.struct("item", "at")).alias("one")).select("seed", "one.*")
    leaked = lambda places, posted: search.verified(places, posted).where(F.col("overlap") >= least_overlap).select("row_key").distinct()
    settled = materialise(leaked(search.places, one_each))
    found = settled.union(leaked(search.places.join(settled, "row_key", "left_anti"), search.posted))
    key = free_name(docs, "row_key")
    return docs.withColumn(key, row_key(docs)).join(found.select(F.col("row_key").alias(key)), key, "left_anti").drop(key)
