"""Vectors in an array column, as the operators that compare them take them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_vectors(df: DataFrame, id_column: str, vector: str, **others: str | Column) -> tuple[DataFrame, int]:
    """``id``, the columns ``others`` and ``vector`` of each row that can be compared, and how long the vectors are.

    Left out are rows with a null id and vectors that are null, empty or hold a
    null, NaN or infinite component, or have another length than most.  Rows
    that share an id count once: the one with the smallest ``others`` and vector.
    """
    x = F.col(f"`{vector}`").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    kept = df.select(
        F.col(f"`{id_column}`").alias("id"),
        F.struct(*[(F.col(f"`{c}`") if isinstance(c, str) else c).alias(n) for n, c in others.items()], x.alias("vector")).alias("row"),
    ).where(F.col("id").isNotNull() & (F.size("row.vector") > 0) & F.coalesce(finite, F.lit(False)))
    rows = kept.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")
    length = F.size("vector")
    most = kept.groupBy(F.size("row.vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return (rows.where(length == most["length"]), most["length"]) if most else (rows, 1)


def matrix(column: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    """A list column of equally long vectors as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
