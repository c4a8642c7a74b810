"""Searches among vectors against brute force, on made-up vectors with odd rows among them."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickstats.llm import hard_negatives, nearest

SCHEMA = "vec_id long, embedding array<float>, label int, score double, id string"


def table(spark, rows):
    return spark.createDataFrame([(*r, 0.5, "x") for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def vectors(spark):
    """Clusters, copies, rows that can't be compared, one repeated row and columns named as the operators name theirs."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 24))
    made = centres[rng.integers(0, 12, 900)] + rng.normal(size=(900, 24))
    made = (made / np.linalg.norm(made, axis=1, keepdims=True)).astype(np.float32)
    made[300:600] = made[300]  # a third are copies
    good = [(i, v.tolist(), int(rng.integers(0, 4))) for i, v in enumerate(made)]
    bad = [(900, None, 1), (1000, [0.1, None] * 12, 1), (1100, [float("nan")] * 24, 1), (1200, [float("inf")] * 24, 1), (1300, [], 1), (1400, [1.0], 1), (None, [0.5] * 24, 1)]
    return table(spark, [*good, good[20], *bad]), good


def test_nearest_neighbours_by_brute_force(vectors):
    df, good = vectors
    ids, all_vectors = np.arange(900), np.array([v for _, v, _ in good], np.float32).astype(float)
    found = nearest.nearest_neighbours(df, F.col("vec_id") % 20 == 0, neighbours=10)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    rows = found.toPandas().sort_values(["query_id", "rank"])
    assert sorted(rows.query_id.unique()) == list(range(0, 900, 20)) and (rows.groupby("query_id").size() == 10).all()
    met = 0
    for query, own in rows.groupby("query_id"):
        scores = (all_vectors * all_vectors[query]).sum(axis=1)
        best = [i for i in np.lexsort((ids, -scores)) if i != query][:10]
        met += len(set(best) & set(own.vec_id))
        assert list(own["rank"]) == list(range(1, 11)) and query not in set(own.vec_id)
        assert np.allclose(own.score, scores[own.vec_id], rtol=0, atol=1e-12)
        assert list(zip(-own.score, own.vec_id)) == sorted(zip(-own.score, own.vec_id))
        if 300 <= query < 600:  # copies are equally near, so the smallest ids come first
            assert list(own.vec_id) == best
    assert met >= 0.9 * len(rows)


def test_all_others_are_returned_if_there_are_few(spark):
    rows = [(i, [float(i == 0), float(i), -1.0], 0) for i in range(6)] + [(40, [0.0, 0.0, 0.0], 0)]
    found = nearest.nearest_neighbours(table(spark, rows), F.col("vec_id") % 20 == 0)
    assert sorted(r.vec_id for r in found.collect()) == [1, 2, 3, 4, 5]
    assert nearest.nearest_neighbours(table(spark, []), F.lit(True)).count() == 0


def test_hadamard_rounds_keep_angles():
    vectors = np.random.default_rng(1).normal(size=(20, 64))
    turned = nearest.along_axes(vectors, nearest.random_signs(64)[0])[:, :64]
    assert np.allclose(turned @ turned.T, vectors @ vectors.T)


def expected_negatives(good, anchors, positives=5, negatives=5):
    ids, labels = np.array([r[0] for r in good]), np.array([r[2] for r in good])
    whole = np.floor(np.array([r[1] for r in good], np.float32).astype(float) * 256).astype(int)
    out = set()
    for a in anchors:
        scores = whole @ whole[a]
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:positives]:
            fit = [i for i in order if labels[i] != labels[a] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            out |= {(a, p, k, n, scores[p], scores[n]) for k, n in enumerate(fit[:negatives], 1)}
    return out


@pytest.mark.parametrize("block", [4096, 100])
def test_hard_negatives_by_brute_force(vectors, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    df, good = vectors
    found = hard_negatives.mine_negatives(df, F.col("vec_id") % 50 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) > 100 and set(rows) == expected_negatives(good, range(0, 900, 50))


def test_hard_negatives_of_odd_tables(spark):
    assert hard_negatives.mine_negatives(table(spark, []), F.lit(True)).count() == 0
    unlabelled = table(spark, [(i, [1.0, float(i)], None if i else 1) for i in range(5)])
    assert hard_negatives.mine_negatives(unlabelled, F.lit(True)).count() == 0


def test_search_stops_before_the_end():
    rng = np.random.default_rng(2)
    vectors = np.floor(rng.normal(size=(4000, 3)) * 100)
    anchor, ids = np.array([3.0, -2.0, 1.0]), np.arange(4000)

    class Counted(np.ndarray):
        read = 0

        def __getitem__(self, key):
            part = super().__getitem__(key)
            Counted.read = max(Counted.read, part.shape[0] if getattr(part, "ndim", 0) == 2 else 0)
            return part

    lists = hard_negatives.sorted_lists(vectors)
    everything = np.array([[-np.inf, np.inf]])
    (rows, scores), = hard_negatives.search(anchor, vectors.view(Counted), lists, ids, np.ones(4000, bool), everything, 5)
    order = np.lexsort((ids, -(vectors @ anchor)))[:5]
    assert rows.tolist() == order.tolist() and Counted.read < 1000
