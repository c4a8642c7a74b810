"""Approximate nearest neighbours by cross-polytope hashing.

A table turns all unit vectors by a pseudo-rotation of its own, made of random
signs and fast Hadamard transforms, and files each one under the signed axis
nearest to it.  A query looks under several axes of every table, the nearest
first, and the vectors found there are ranked by their exact inner products.

How many axes a query needs depends on how near its neighbours are, which the
data decides: a bounded sample of queries is compared with all vectors, and
queries look under so many axes that the sample's neighbours are found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstats.llm.common import materialise
from tickstats.llm.vectors import matrix, whole_vectors

TABLES = 16
# Queries compared with all vectors to see how many axes a query needs, and the share of their neighbours to find.
SAMPLE = 128
LEAST_RECALL = 0.95
# Vectors and queries under one axis are compared in blocks of about so many.
BLOCK = 8192


def random_signs(length: int, tables: int = TABLES) -> np.ndarray:
    """The signs of each table's three rounds, for vectors filled up with zeros to a power of two."""
    size = 1 << (length - 1).bit_length()
    return np.random.default_rng(11).choice([-1.0, 1.0], (tables, 3, size))


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The Hadamard transform of each row, scaled to keep lengths."""
    count, size = rows.shape
    half = 1
    while half < size:
        pairs = rows.reshape(count, -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(count, size)
        half *= 2
    return rows / np.sqrt(size)


def along_axes(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """How far each vector, turned by one table, reaches along every axis and then against every axis."""
    turned = np.zeros((len(vectors), signs.shape[1]))
    turned[:, : vectors.shape[1]] = vectors
    for round_signs in signs:
        turned = hadamard(turned * round_signs)
    return np.concatenate([turned, -turned], axis=1)


def cells(vectors: np.ndarray, signs: np.ndarray, probes: int = 1) -> np.ndarray:
    """The numbers of the ``probes`` nearest axes in every table, a row for each vector."""
    found = []
    for table, own in enumerate(signs):
        reach = along_axes(vectors, own)
        nearest = np.argsort(-reach, axis=1, kind="stable")[:, :probes] if probes > 1 else reach.argmax(axis=1)[:, None]
        found.append(nearest + table * reach.shape[1])
    return np.concatenate(found, axis=1)


def best_scores(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, most: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query, the places of its ``most`` best vectors and their inner products; smaller ids win ties.

    A product is summed in the same order wherever its vectors stand, so equal vectors have equal scores.
    """
    for start in range(0, len(queries), 1024):
        rough = queries[start : start + 1024] @ vectors.T
        for row, scores in enumerate(rough, start):
            places = np.arange(len(ids))
            if len(ids) > most:
                last = np.partition(scores, len(ids) - most)[len(ids) - most]
                places = np.flatnonzero(scores >= last - 1e-9 * max(1.0, abs(last)))
            exact = (vectors[places] * queries[row]).sum(axis=1)
            order = np.lexsort((ids[places], -exact))[:most]
            yield row, places[order], exact[order]


def probes_needed(rows: DataFrame, queries: DataFrame, length: int, signs: np.ndarray, neighbours: int) -> int:
    """How many axes of each table a query must look under to find ``LEAST_RECALL`` of its neighbours, by a sample of queries."""
    sample = queries.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("id", "vector").collect()
    if not sample:
        return 1
    asked = np.array([r["vector"] for r in sample], np.float64)
    asked_ids = [r["id"] for r in sample]
    reaches = [along_axes(asked, own) for own in signs]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, ids = matrix(batch.column(1), length), batch.column(0).to_numpy(zero_copy_only=False)
            own = cells(vectors, signs)
            for row, places, scores in best_scores(asked, vectors, ids, neighbours + 1):
                others = ids[places] != asked_ids[row]
                places, scores = places[others], scores[others]
                before = [
                    (reach[row][None, :] > reach[row][own[places, table] % len(reach[row])][:, None]).sum(axis=1)
                    for table, reach in enumerate(reaches)
                ]
                yield pa.RecordBatch.from_pydict(
                    {"query": np.full(len(places), row), "id": ids[places], "score": scores, "probes": np.min(before, axis=0) + 1}
                )

    kind = rows.schema["id"].dataType.simpleString()
    found = rows.select("id", "vector").mapInArrow(compare, f"query long, id {kind}, score double, probes long")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    counts = (
        found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= neighbours).groupBy("probes").count().orderBy("probes").collect()
    )
    reached = np.cumsum([r["count"] for r in counts])
    return counts[int(np.searchsorted(reached, LEAST_RECALL * reached[-1]))]["probes"] if counts else 1


def nearest_neighbours(
    df: DataFrame, queries: Column, neighbours: int = 20, id_column: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """``query_id, rank, <id_column>, score``: for each row where ``queries`` holds, the others with the largest inner products.

    ``score`` is the inner product of the vectors as given, in double
    precision; smaller ids win ties.  Neighbours are looked for by angle, so
    vectors should be about equally long.  Recall is measured on a sample and
    set by ``LEAST_RECALL``.  A query that meets fewer than ``neighbours``
    others is compared with all, so rows are missing only where there are fewer.
    Zero vectors and those that :func:`whole_vectors` leaves out take no part.
    """
    rows, length = whole_vectors(df, id_column, vector, asks=F.coalesce(queries, F.lit(False)))
    rows = materialise(rows.where(F.exists("vector", lambda x: x != 0)))
    kind = rows.schema["id"].dataType.simpleString()
    signs = random_signs(length)

    # Copies of one vector have the same scores, so the smallest ids stand for all of them.
    key = F.struct(F.xxhash64("vector").alias("a"), F.xxhash64(F.lit(1), "vector").alias("b"))
    keyed = rows.withColumn("key", key)
    copy = F.row_number().over(Window.partitionBy("key").orderBy("id"))
    posted = keyed.withColumn("copy", copy).where(F.col("copy") <= neighbours + 1).select("id", "vector")
    asked = keyed.where("asks").groupBy("key").agg(F.min("id").alias("id"), F.first("vector").alias("vector"))
    index = materialise(_filed(posted, "id", kind, length, signs, 1))

    probes = probes_needed(rows, rows.where("asks"), length, signs, neighbours)
    found = materialise(_search(_filed(asked, "key", "struct<a: bigint, b: bigint>", length, signs, probes), index, kind, length, neighbours))
    enough = found.where(F.size("found") > neighbours).select("key")
    every_axis = _filed(asked.join(enough, "key", "left_anti"), "key", "struct<a: bigint, b: bigint>", length, signs[:1], 2 * signs.shape[2])
    rest = _search(every_axis, index, kind, length, neighbours)
    found = found.where(F.size("found") > neighbours).unionByName(rest)

    answers = keyed.where("asks").select("key", F.col("id").alias("query_id")).join(found, "key")
    others = F.slice(F.filter("found", lambda x: x["id"] != F.col("query_id")), 1, neighbours)
    return answers.select("query_id", F.posexplode(others).alias("rank", "other")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), F.col("other.id").alias(id_column), F.col("other.score").alias("score")
    )


def _filed(rows: DataFrame, name: str, kind: str, length: int, signs: np.ndarray, probes: int) -> DataFrame:
    """``name``, ``vector`` and the ``cells`` under which each vector is filed or looked for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = cells(matrix(batch.column(1), length), signs, probes)
            offsets = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.reshape(-1).astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), lists], names=[name, "vector", "cells"])

    return rows.select(name, "vector").mapInArrow(run, f"{name} {kind}, vector array<double>, cells array<int>")


def _search(asked: DataFrame, index: DataFrame, kind: str, length: int, neighbours: int) -> DataFrame:
    """``key, found``: the best vectors of ``index`` under the cells of each query, one more than ``neighbours``."""
    asked = asked.select("key", "vector", F.explode("cells").alias("cell"))
    index = index.select("id", "vector", F.explode("cells").alias("cell"))
    counts = lambda df, name: df.groupBy("cell").agg(F.count("*").alias(name))
    parts = lambda n: F.ceil(F.col(n) / BLOCK).cast("int")
    # Small cells in a row share a block, and large ones have several.  One row for each axis of each table.
    before = F.sum("filed").over(Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, 0)) - F.col("filed")
    places = counts(index, "filed").join(counts(asked, "asked"), "cell").select(
        "cell", F.floor(before / BLOCK).alias("block"), parts("filed").alias("parts"), parts("asked").alias("asked_parts")
    )
    places = F.broadcast(materialise(places))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    part = lambda c, n: F.pmod(F.xxhash64(c), F.col(n)).cast("int")
    left = asked.join(places, "cell").select("block", part("key", "asked_parts").alias("asked_part"), each("parts").alias("part"), "cell", "key", "vector")
    right = index.join(places, "cell").select("block", each("asked_parts").alias("asked_part"), part("id", "parts").alias("part"), "cell", "id", "vector")

    def compare(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        rows, met, scores = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0)]
        if queries.num_rows and vectors.num_rows:
            ids, asking, filed = vectors.column("id").to_numpy(), matrix(queries.column("vector"), length), matrix(vectors.column("vector"), length)
            asked_cells, own_cells = queries.column("cell").to_numpy(), vectors.column("cell").to_numpy()
            for cell in np.unique(asked_cells):
                here, there = np.flatnonzero(asked_cells == cell), np.flatnonzero(own_cells == cell)
                for row, place, score in best_scores(asking[here], filed[there], ids[there], neighbours + 1) if len(there) else ():
                    rows.append(np.full(len(place), here[row]))
                    met.append(there[place])
                    scores.append(score)
        take = lambda table, name, places: table.column(name).combine_chunks().take(pa.array(np.concatenate(places)))
        return pa.table({"key": take(queries, "key", rows), "id": take(vectors, "id", met), "score": pa.array(np.concatenate(scores))})

    group = ["block", "asked_part", "part"]
    met = left.groupBy(*group).cogroup(right.groupBy(*group)).applyInArrow(compare, f"key struct<a: bigint, b: bigint>, id {kind}, score double")
    best = Window.partitionBy("key").orderBy(F.desc("score"), "id")
    ranked = met.groupBy("key", "id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(best))
    top = ranked.where(F.col("rank") <= neighbours + 1).groupBy("key").agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("found"))
    return top
