"""Scoring document quality with a regularised quadratic discriminant.

Each text becomes a few statistics.  The labelled documents give a mean and a
covariance of them for either class; a document's score compares how likely it
is under the two normal distributions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstats.llm.common import map_texts, materialise

FEATURES = ("symbols", "exclaimed", "capitals", "digits", "repeated", "vocabulary", "word_length", "sentence_ends", "words")
# Share of a class covariance that is taken from the covariance of all labelled documents.
SHRINKAGE = 0.1

_bytes = np.arange(256)
_CLASSES = np.stack(
    [
        np.isin(_bytes, list(b"#$%&*+/<=>@[\\]^_`{|}~")),
        np.isin(_bytes, list(b"!?")),
        (_bytes >= 65) & (_bytes <= 90),
        (_bytes >= 48) & (_bytes <= 57),
        np.isin(_bytes, list(b".!?;:")),
        np.isin(_bytes, [*range(65, 91), *range(97, 123)]),
    ]
).astype(np.float64)


def text_statistics(text: str) -> list[float]:
    """The transformed statistics of a whole text, in the order of ``FEATURES``; all finite for the empty text."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    symbols, exclaimed, capitals, digits, ends, letters = (_CLASSES @ np.bincount(raw, minlength=256)).tolist()
    words = text.split()
    n, size = max(len(words), 1), max(len(raw), 1)
    repeated = sum(map(eq, words, words[1:]))
    shares = (symbols / size, exclaimed / size, capitals / max(letters, 1.0), digits / size, repeated / n)
    return [
        *np.log(np.add(shares, 0.01)).tolist(),
        float(np.log(len(set(words)) + 1) / np.log(n + 1)),
        float(np.log(size / n)),
        float(np.log(ends / n + 0.01)),
        float(np.log(n)),
    ]


def document_statistics(docs: DataFrame, keep: dict[str, str | Column], text: str = "text") -> DataFrame:
    """Columns ``keep`` and ``features``, an array of doubles; a null text counts as empty."""
    run = lambda texts: [pa.array([text_statistics(t) for t in texts], pa.list_(pa.float64()))]
    return map_texts(docs, text, keep, run, "features array<double>")


@dataclass(frozen=True)
class Discriminant:
    """Two normal distributions: for class 0 and 1 the mean, the inverse Cholesky factor and the log density at the mean."""

    means: np.ndarray
    factors: np.ndarray
    peaks: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row of statistics."""
        far = [(((x - m) @ f.T) ** 2).sum(axis=1) for m, f in zip(self.means, self.factors)]
        return 1 / (1 + np.exp(np.clip((far[1] - far[0]) / 2 + self.peaks[0] - self.peaks[1], -500, 500)))


def fit(labelled: DataFrame, shrinkage: float = SHRINKAGE) -> Discriminant:
    """Fit to rows of ``features`` and ``label`` (0 or 1; others are left out).

    Spark sums the moments over all rows; only those sums come to the driver.
    Unless both labels occur, nothing can be learned and every score is 0.5.
    """
    d = len(FEATURES)
    x = [F.col("features")[i] for i in range(d)]
    sums = [F.sum(a) for a in x] + [F.sum(x[i] * x[j]) for i in range(d) for j in range(i, d)]
    rows = {r[0]: r for r in labelled.where("label in (0, 1)").groupBy("label").agg(F.count("*"), *sums).collect()}
    if len(rows) < 2:
        return Discriminant(np.zeros((2, d)), np.zeros((2, d, d)), np.zeros(2))
    counts = np.array([rows[k][1] for k in (0, 1)], float)
    means = np.array([rows[k][2 : 2 + d] for k in (0, 1)]) / counts[:, None]
    moments = np.zeros((2, d, d))
    moments[:, *np.triu_indices(d)] = [rows[k][2 + d :] for k in (0, 1)]
    moments = moments + np.triu(moments, 1).transpose(0, 2, 1)
    own = moments / counts[:, None, None] - means[:, :, None] * means[:, None, :]
    total = (own * counts[:, None, None]).sum(axis=0) / counts.sum()
    covariances = (1 - shrinkage) * own + shrinkage * total + 1e-4 * np.eye(d)
    cholesky = np.linalg.cholesky(covariances)
    peaks = np.log(counts / counts.sum()) - np.log(np.diagonal(cholesky, axis1=1, axis2=2)).sum(axis=1)
    return Discriminant(means, np.linalg.inv(cholesky), peaks)


def score(statistics: DataFrame, model: Discriminant) -> DataFrame:
    """``statistics`` with ``score`` (0 to 1) in place of ``features``."""
    kept = [c for c in statistics.columns if c != "features"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in statistics.select(*kept).schema.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(len(kept)).flatten().to_numpy().reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(model.score(x))], names=[*kept, "score"])

    return statistics.select(*kept, "features").mapInArrow(run, f"{schema}, score double")


def score_quality(docs: DataFrame, labels: DataFrame, held_out: Column, id_column: str = "doc_id", label: str = "quality") -> DataFrame:
    """Every document's quality, learned from the labelled ones that aren't ``held_out``.

    Returns the id, ``held_out``, ``score`` (higher: label 1 is likelier) and
    ``predicted``.  Only statistics of the text are inputs.  Documents without
    text get a score like any other; those without a label are only scored.
    """
    statistics = materialise(document_statistics(docs, {id_column: id_column, "held_out": held_out}))
    known = labels.select(F.col(id_column), F.col(label).alias("label"))
    model = fit(statistics.where("not held_out").join(known, id_column).select("label", "features"))
    return score(statistics, model).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
