"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstats.session import shared_root

# A word is a run of characters other than ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def materialise(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder.

    Cuts the lineage: executors lost later cost a read, not a recomputation.
    """
    shared_root(df.sparkSession)
    return df.checkpoint()


def row_key(df: DataFrame) -> Column:
    """A 128-bit key of a row's content, never null; only repeated rows share it."""
    columns = []
    for f in df.schema.fields:
        column = F.col(f"`{f.name}`")
        hashed = F.to_json(F.struct(column)) if "map<" in f.dataType.simpleString() else column
        columns += [hashed, column.isNull()]  # a hash passes over nulls
    return F.concat_ws("-", F.hex(F.xxhash64(*columns)), F.hex(F.xxhash64(F.lit(1), *columns)))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def map_texts(df: DataFrame, text: str, keep: dict[str, str | Column], fn: Callable, schema: str) -> DataFrame:
    """Columns ``keep`` of each row, followed by what ``fn`` makes of its text.

    ``fn`` takes a list of texts (null texts arrive as empty ones) and returns
    one Arrow array for each column of ``schema``.  Texts reach it a few
    megabytes at a time, so memory doesn't grow with the input.
    """
    kept = df.select(*[(F.col(f"`{c}`") if isinstance(c, str) else c).alias(n) for n, c in keep.items()],
                     F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("__text"))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields[:-1])
    width = len(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, width):
                made = fn(part.column(width).to_pylist())
                names = part.schema.names[:width] + [f"c{i}" for i in range(len(made))]
                yield pa.RecordBatch.from_arrays(part.columns[:width] + list(made), names=names)

    return kept.mapInArrow(run, ", ".join(x for x in (kinds, schema) if x))


def portions(batch: pa.RecordBatch, text_column: int, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of a batch, each with about ``most_bytes`` of text or a single row."""
    if not batch.num_rows:
        return
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text_column)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + most_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop

