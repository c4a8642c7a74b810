"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each the majority vote of the same bit in the hashes
of a document's shingles.  Fingerprints that differ in few bits are found
through an inverted index on byte positions: two of them at distance d share at
least 8 - d of their 8 bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstats.llm.common import free_name, map_texts, materialise, row_key
from tickstats.llm.components import connected_components

HASH_SEED = 42
_WORDS = re.compile(rb"[^\x20\x09-\x0D]+")


def text_fingerprint(text: str, shingle: int) -> int:
    """The fingerprint of one text, unsigned; 0 for a text without words."""
    words = _WORDS.findall(text.encode("utf-8", "replace").lower())  # bytes: only A-Z change
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[i:j], HASH_SEED) for i, j in zip(starts.tolist(), ends[last:].tolist())), np.uint64, len(words) - last
    )
    votes = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[part : part + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        votes += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, keep: dict, shingle: int = 5, text: str = "text") -> DataFrame:
    """Columns ``keep`` of each document and its ``fingerprint`` as a signed long."""

    def run(texts: list[str]) -> list[pa.Array]:
        made = np.fromiter((text_fingerprint(t, shingle) for t in texts), np.uint64, len(texts))
        return [pa.array(made.view(np.int64))]

    return map_texts(docs, text, keep, run, "fingerprint long")


def near_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``fingerprint`` values at most ``distance`` (1 to 3) bits apart.

    Each fingerprint is posted under every choice of 8 - ``distance`` of its
    bytes, so a pair in one list shares the guaranteed number of bytes, and
    every pair near enough meets in a list.  Lists can't grow with the input:
    members differ in ``distance`` bytes alone.  Pairs are verified bit by
    bit; a list gives the links of a spanning tree, not all its pairs.
    """
    masks = [sum(0xFF << 8 * i for i in kept) for kept in combinations(range(8), 8 - distance)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    posted = prints.select("fingerprint").distinct().select(
        "fingerprint",
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed])).alias("choice", "bytes"),
    )
    lists = (
        posted.groupBy("choice", "bytes")
        .agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1)
        .select("members")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch.column(0)).to_numpy()
            flat = batch.column(0).flatten().to_numpy().view(np.uint64)  # bits of negative numbers aren't counted
            starts = np.cumsum(sizes) - sizes
            first = starts[sizes == 2]  # most lists; checked together
            pairs = np.stack([np.maximum(flat[first], flat[first + 1]), np.minimum(flat[first], flat[first + 1])], axis=1)
            found = [pairs[np.bitwise_count(pairs[:, 0] ^ pairs[:, 1]) <= distance]]
            found += [spanning_links(flat[i : i + n], distance) for i, n in zip(starts, sizes) if n > 2]
            links = np.concatenate(found).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])

    return lists.mapInArrow(run, "a long, b long")


def spanning_links(members: np.ndarray, distance: int) -> np.ndarray:
    """Pairs of unsigned ``members`` that connect what links of at most ``distance`` bits connect."""
    members = np.sort(members)
    root = np.arange(len(members))
    blocks = [slice(i, i + 1024) for i in range(0, len(members), 1024)]
    changed = True
    while changed:
        before = root.copy()
        for rows in blocks:  # of a bounded list, in blocks that bound the memory
            for columns in blocks:
                near = np.bitwise_count(members[rows, None] ^ members[None, columns]) <= distance
                least = np.where(near, root[None, columns], len(members)).min(axis=1)
                root[rows] = np.minimum(root[rows], least)
        root = root[root]
        changed = len(members) > 2 and not np.array_equal(root, before)
    linked = root != np.arange(len(members))
    return np.stack([members[linked], members[root[linked]]], axis=1)


def near_duplicates(
    docs: DataFrame, shingle: int = 5, distance: int = 3, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``row_key``, the id, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    ``component_id`` is the smallest id reachable over links between
    fingerprints at most ``distance`` bits apart.  Equal texts share a
    fingerprint, so copies never make pairs.  Texts without words have
    fingerprint 0 and link like any other.  Null ids count only where a
    component has no other; it is then null.
    """
    prints = materialise(fingerprints(docs, {"row_key": row_key(docs), id_column: id_column}, shingle, text))
    roots = connected_components(near_fingerprints(prints, distance))
    # One row for each distinct fingerprint; copies have met in partial aggregation.
    groups = prints.groupBy("fingerprint").agg(F.min(id_column).alias("least")).join(
        roots, F.col("fingerprint") == F.col("node"), "left"
    ).select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    least = groups.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = groups.join(least, "root").select("fingerprint", "component_id", F.col("root").alias("component"))
    return prints.join(groups, "fingerprint").select("row_key", id_column, "fingerprint", "component_id", "component")


def keep_one(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest id.

    Takes the options of :func:`near_duplicates`.  Ids that are null come last;
    between equal ids the row's content decides.
    """
    name = options.get("id_column", "doc_id")
    best = F.min(F.struct(F.col(name).isNull().alias("none"), F.col(name).alias("id"), "row_key"))
    key = free_name(docs, "row_key")
    kept = near_duplicates(docs, **options).groupBy("component").agg(best.alias("best")).select(F.col("best.row_key").alias(key))
    return docs.withColumn(key, row_key(docs)).join(kept, key, "left_semi").dropDuplicates([key]).drop(key)
