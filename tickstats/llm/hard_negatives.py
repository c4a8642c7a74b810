"""Hard negatives for contrastive training, by Fagin's threshold algorithm.

A hard negative is a row of another label that lies almost as near to an anchor
as a row of the anchor's own label.  Rows are dealt into blocks.  In each block
every dimension has a list of the rows sorted by that component.  A search goes
down all lists together, each from the end that the sign of the anchor's
component makes the better one, and scores every row it meets.  No row still
unseen can score more than the components reached in the lists add up to, so
the search ends once that sum is below the worst score still wanted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstats.llm.common import materialise
from tickstats.llm.vectors import matrix, whole_vectors

# Rows and anchors are compared in blocks of about so many.
BLOCK = 4096
_ALL = np.array([[-np.inf, np.inf]])


def sorted_lists(vectors: np.ndarray) -> np.ndarray:
    """A column for each dimension: the rows in ascending order of that component."""
    return np.argsort(vectors, axis=0, kind="stable")


def search(
    anchor: np.ndarray, vectors: np.ndarray, lists: np.ndarray, ids: np.ndarray, allowed: np.ndarray, windows: np.ndarray, most: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each window of scores (lowest and highest, both inside) its first ``most`` rows and their scores.

    Rows with higher inner products come first, then those with smaller ids;
    only rows that are ``allowed`` count.
    """
    count = len(vectors)
    dimensions = np.arange(len(anchor))
    seen = np.zeros(count, bool)
    rows, scores = np.empty(0, np.int64), np.empty(0)
    depth, step = 0, max(32, count // 32)
    while depth < count:
        stop = min(depth + step, count)
        # Sorted access, from the top for positive components of the anchor and from the bottom for others.
        met = np.where(anchor > 0, lists[count - stop : count - depth][::-1], lists[depth:stop])
        fresh = np.zeros(count, bool)
        fresh[met] = True
        fresh = np.flatnonzero(fresh & ~seen)
        seen[fresh] = True
        fresh = fresh[allowed[fresh]]
        # Random access: the whole score of every row met for the first time.
        own = vectors[fresh] @ anchor
        useful = (own >= windows[:, 0].min()) & (own <= windows[:, 1].max())
        rows, scores = np.concatenate([rows, fresh[useful]]), np.concatenate([scores, own[useful]])
        threshold = (vectors[met[-1], dimensions] * anchor).sum()
        if all(threshold < _last_wanted(scores, low, high, most) for low, high in windows):
            break
        depth = stop
    found = []
    for low, high in windows:
        inside = np.flatnonzero((scores >= low) & (scores <= high))
        order = inside[np.lexsort((ids[rows[inside]], -scores[inside]))[:most]]
        found.append((rows[order], scores[order]))
    return found


def _last_wanted(scores: np.ndarray, low: float, high: float, most: int) -> float:
    """The score that a row must reach to be among a window's first ``most``."""
    inside = scores[(scores >= low) & (scores <= high)]
    return np.partition(inside, len(inside) - most)[len(inside) - most] if len(inside) >= most else low


def mine_negatives(
    df: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    scale: int = 256,
    id_column: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
) -> DataFrame:
    """The hard negatives of each row where ``anchors`` holds.

    Components count as whole numbers, ``scale`` times as large and rounded
    down, so scores are exact (up to 2^53).  An anchor's positives are the
    ``positives`` other rows of its label with the highest inner products.  For
    each of them the negatives are the first rows of other labels that score at
    most as much and at least ``least_percent`` of it; a positive that scores
    below zero has none.  Smaller ids win ties.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``, at most ``negatives`` rows for each anchor and positive.
    Rows with a null label and those that :func:`whole_vectors` leaves out take
    no part.  All rows are compared with all anchors, in blocks, as far as the
    thresholds don't spare it.
    """
    rows, length = whole_vectors(df.where(F.col(label).isNotNull()), id_column, vector, label=label, anchor=F.coalesce(anchors, F.lit(False)))
    rows = materialise(rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double"))))
    asked = rows.where("anchor").select("id", "label", "vector")
    best = lambda *group: F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("score"), "other"))

    alike = _compare(asked.withColumn("wanted", F.array().cast("array<double>")), rows, length, positives, None)
    alike = materialise(alike.withColumn("rank", best("id")).where(F.col("rank") <= positives).select("id", F.col("other").alias("positive_id"), "score"))

    wanted = alike.where("score >= 0").groupBy("id").agg(F.collect_set("score").alias("wanted"))
    unlike = _compare(asked.join(wanted, "id"), rows, length, negatives, least_percent)
    unlike = unlike.withColumn("rank", best("id", "top")).where(F.col("rank") <= negatives)
    pairs = alike.withColumnRenamed("score", "top").join(unlike, ["id", "top"])
    return pairs.select(
        F.col("id").alias("anchor_id"),
        "positive_id",
        F.col("rank").cast("int").alias("rank"),
        F.col("other").alias("negative_id"),
        F.col("top").cast("long").alias("positive_score"),
        F.col("score").cast("long").alias("negative_score"),
    )


def _compare(asked: DataFrame, rows: DataFrame, length: int, most: int, least_percent: int | None) -> DataFrame:
    """``id, top, other, score``: the best rows of every block for each anchor.

    With ``least_percent`` they have another label than the anchor, once for
    each score ``top`` in ``wanted`` that they may reach; without it they have
    its label, and ``top`` is 0.
    """
    parts, asked_parts = (-(-df.count() // BLOCK) or 1 for df in (rows, asked))
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = asked.select(part(asked_parts).alias("asked_part"), every(parts).alias("part"), "id", "label", "vector", "wanted")
    # Named anew, because Spark can't tell apart columns that both sides have from one table.
    others = [F.col(c).alias(f"other_{c}") for c in ("id", "label", "vector")]
    right = rows.select(every(asked_parts).alias("asked_part"), part(parts).alias("part"), *others)

    def compare(anchors: pa.Table, others: pa.Table) -> pa.Table:
        found: list[tuple[int, float, np.ndarray, np.ndarray]] = []  # anchor, top, rows, scores
        if anchors.num_rows and others.num_rows:
            ids, asking_ids = others.column("other_id").to_numpy(), anchors.column("id").to_numpy()
            vectors, asking = matrix(others.column("other_vector"), length), matrix(anchors.column("vector"), length)
            labels = pa.concat_arrays([c.combine_chunks() for c in (others.column("other_label"), anchors.column("label"))])
            labels = labels.dictionary_encode().indices.to_numpy()
            labels, own = labels[: len(ids)], labels[len(ids) :]
            if least_percent is None:
                for name in np.unique(own):
                    chosen = np.flatnonzero(labels == name)
                    lists = sorted_lists(vectors[chosen])
                    for row in np.flatnonzero(own == name):
                        allowed = ids[chosen] != asking_ids[row]
                        for places, scores in search(asking[row], vectors[chosen], lists, ids[chosen], allowed, _ALL, most):
                            found.append((row, 0.0, chosen[places], scores))
            else:
                lists = sorted_lists(vectors)
                for row, tops in enumerate(anchors.column("wanted").to_pylist()):
                    windows = np.array([[np.ceil(top * least_percent / 100), top] for top in tops])
                    for top, (places, scores) in zip(tops, search(asking[row], vectors, lists, ids, labels != own[row], windows, most)):
                        found.append((row, top, places, scores))
        sizes = [len(places) for _, _, places, _ in found]
        rows_of = lambda values: pa.array(np.concatenate([*values, np.empty(0)]).astype(np.int64))
        return pa.table({
            "id": anchors.column("id").combine_chunks().take(rows_of([np.repeat([row], n) for (row, *_), n in zip(found, sizes)])),
            "top": pa.array(np.repeat([top for _, top, _, _ in found] or [0.0], sizes or [0])),
            "other": others.column("other_id").combine_chunks().take(rows_of([places for _, _, places, _ in found])),
            "score": pa.array(np.concatenate([*(scores for *_, scores in found), np.empty(0)])),
        })

    kind = rows.schema["id"].dataType.simpleString()
    group = ["asked_part", "part"]
    return left.groupBy(*group).cogroup(right.groupBy(*group)).applyInArrow(compare, f"id {kind}, top double, other {kind}, score double")
