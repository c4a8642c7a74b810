"""Token ids in compressed binary blocks, in document order.

A store is a Parquet folder.  Each row holds a run of whole documents: their
ids and lengths, and a payload with all their token ids.  A payload is

    u32 number of ids, u32 for each block: where it starts in the payload
    block: u32 minimum, u16 width, u16 number of exceptions, packed bits, exceptions

all little-endian.  A block has 1024 ids (the last one may have fewer, filled up
with its minimum).  The ids less the minimum are packed in ``width`` bits each,
which holds 90% of them at least; the others keep their low bits there and are
listed whole as exceptions (u16 positions, then u32 ids less minimum).
"""

from __future__ import annotations

import json
import re
import struct
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickstats.llm.common import portions

BLOCK = 1024
WIDTH_PERCENTILE = 0.9
# Ids in a row of the store, about; a longer document has a row of its own.
ROW_IDS = 1 << 18
# Chunks of text whose ids a worker remembers, at most.
MOST_CACHED = 1 << 19

# ---------------------------------------------------------------- blocks


def pack(ids: np.ndarray) -> bytes:
    """The payload that holds ``ids`` (unsigned 32-bit)."""
    n = len(ids)
    count = -(-n // BLOCK)
    values = np.empty(count * BLOCK, np.uint32)
    values[:n] = ids
    if count:
        values[n:] = ids[(count - 1) * BLOCK :].min()
    values = values.reshape(count, BLOCK)
    least = values.min(axis=1) if count else values[:, 0]
    values = values - least[:, None]
    rank = int(WIDTH_PERCENTILE * BLOCK)
    widths = np.ceil(np.log2(np.partition(values, rank, axis=1)[:, rank] + 1.0)).astype(np.uint8)
    blocks: list[bytes] = [b""] * count
    for width in np.unique(widths).tolist():
        rows = np.flatnonzero(widths == width)
        packed = pack_bits(values[rows], width)
        wide = values[rows] > (1 << width) - 1
        for row, body, over in zip(rows.tolist(), packed, wide):
            at = np.flatnonzero(over)
            head = struct.pack("<IHH", least[row], width, len(at))
            blocks[row] = b"".join((head, body.tobytes(), at.astype("<u2").tobytes(), values[row, at].astype("<u4").tobytes()))
    starts = 4 + 4 * count + np.cumsum([0, *map(len, blocks)])[:-1]
    return np.array([n], "<u4").tobytes() + starts.astype("<u4").tobytes() + b"".join(blocks)


def unpack(payload: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a payload; only the blocks that hold them are read."""
    n = int(np.frombuffer(payload, "<u4", 1)[0])
    stop = n if stop is None else min(stop, n)
    if start >= stop:
        return np.empty(0, np.uint32)
    first, last = start // BLOCK, (stop - 1) // BLOCK + 1
    starts = np.frombuffer(payload, "<u4", last - first, 4 + 4 * first).tolist()
    heads = [struct.unpack_from("<IHH", payload, at) for at in starts]
    least, widths, exceptions = (np.array(x, np.uint32) for x in zip(*heads))
    out = np.empty((last - first, BLOCK), np.uint32)
    for width in np.unique(widths).tolist():
        rows = np.flatnonzero(widths == width)
        size = BLOCK // 8 * width
        out[rows] = unpack_bits(b"".join([payload[starts[r] + 8 : starts[r] + 8 + size] for r in rows]), len(rows), width)
    for row in np.flatnonzero(exceptions).tolist():
        k, at = int(exceptions[row]), starts[row] + 8 + BLOCK // 8 * int(widths[row])
        out[row, np.frombuffer(payload, "<u2", k, at)] = np.frombuffer(payload, "<u4", k, at + 2 * k)
    out += least[:, None]
    return out.reshape(-1)[start - first * BLOCK : stop - first * BLOCK]


def pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    """The low ``width`` bits of each value, one row of 64-bit words for each row: 64 values fill ``width`` words."""
    columns = np.ascontiguousarray(values.reshape(-1, 64).T).astype(np.uint64) & np.uint64((1 << width) - 1)
    words = np.zeros((width, columns.shape[1]), "<u8")
    for i in range(64 if width else 0):
        word, shift = divmod(i * width, 64)
        words[word] |= columns[i] << np.uint64(shift)
        if shift + width > 64:
            words[word + 1] |= columns[i] >> np.uint64(64 - shift)
    return np.ascontiguousarray(words.T).reshape(len(values), -1)


def unpack_bits(packed: bytes, rows: int, width: int) -> np.ndarray:
    """What :func:`pack_bits` packed."""
    if not width:
        return np.zeros((rows, BLOCK), np.uint32)
    words = np.ascontiguousarray(np.frombuffer(packed, "<u8").reshape(-1, width).T)
    columns = np.empty((64, words.shape[1]), np.uint64)
    for i in range(64):
        word, shift = divmod(i * width, 64)
        columns[i] = words[word] >> np.uint64(shift)
        if shift + width > 64:
            columns[i] |= words[word + 1] << np.uint64(64 - shift)
    return (columns & np.uint64((1 << width) - 1)).astype(np.uint32).T.reshape(rows, BLOCK)


# ---------------------------------------------------------------- tokenizer

# Runs that byte-level tokenizers never join: letters with the space before them, what
# follows them up to the next white space, or white space up to the next word's space.
_CHUNKS = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ɏ]+(?!\w)| ?\S+|\s+(?!\S)|\s+")
# White space for Python alone.
_SEPARATORS = re.compile(r"[\x1c-\x1f]")


class Encoder(dict):
    """Encodes texts with a tokenizer file, remembering the ids of chunks.

    A byte-level tokenizer with its usual split pattern never joins words
    across white space, so the ids of a text are those of its chunks in a row.
    Added tokens cut a text before that pattern sees it, so texts that spell one
    are encoded whole.  With any other tokenizer all texts are.
    """

    def __init__(self, file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(file)
        made = json.loads(self.tokenizer.to_str())
        split = made.get("pre_tokenizer") or {}
        self.added = [t["content"] for t in made["added_tokens"]]
        self.by_chunk = (
            split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space")
            and not made.get("normalizer")
            and made["model"]["type"] == "BPE"
            and not any(t["lstrip"] or t["rstrip"] or re.search(r"\s|^\w+$", t["content"]) for t in made["added_tokens"])
        )

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= MOST_CACHED:  # the half that came first makes room
            for old in list(islice(self, MOST_CACHED // 2)):
                del self[old]
        if chunk.isascii() and chunk.lstrip(" ").isalpha():
            # A single piece for the model, which knows a space by another character.
            ids = array("I", [t.id for t in self.tokenizer.model.tokenize(chunk.replace(" ", "\u0120"))]).tobytes()
        else:
            ids = self.encode_whole(chunk)
        self[chunk] = ids
        return ids

    def encode_whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        if not self.by_chunk or _SEPARATORS.search(text) or any(t in text for t in self.added):
            return self.encode_whole(text)
        return b"".join(map(self.__getitem__, _CHUNKS.findall(text)))


@cache
def encoder_of(file: str) -> Encoder:
    """The worker's encoder for a file, kept for its next tasks."""
    return Encoder(file)


# ---------------------------------------------------------------- store


def write_tokens(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, id_column: str = "doc_id", text: str = "text", as_stored: bool = False
) -> None:
    """Encode every text, append ``end_id`` to each, and write a store in ascending id order.

    ``tokenizer`` is a file that every executor can read.  A null text counts
    as empty, a null id comes first, and documents with equal ids follow the
    order of their texts.  With ``as_stored``, documents read from one folder of
    files keep the order that they have there, by file name and place in the
    file, and aren't sorted again.  ``path`` must not exist yet.
    """
    columns = [F.col(id_column).alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text")]
    if as_stored:
        ordered = docs.select(F.col("_metadata.file_name").alias("part"), F.col("_metadata.row_index").alias("place"), *columns)
    else:
        # Partitions are numbered in ascending order of ids, and so are the rows of each.
        sorted_docs = docs.select(*columns).repartitionByRange(F.col("doc")).sortWithinPartitions("doc", F.xxhash64("text"))
        part = F.lpad(F.spark_partition_id().cast("string"), 10, "0")
        ordered = sorted_docs.select(part.alias("part"), F.monotonically_increasing_id().alias("place"), "doc", "text")
    kind = ordered.schema["doc"].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(tokenizer)
        docs_in: list[pa.Array] = []
        ids: list[bytes] = []
        part, first, after = None, 0, -1  # the row being gathered: its file, its first place and the one after its last

        def row() -> pa.RecordBatch:
            sizes = np.array([len(x) // 4 for x in ids], np.int64)
            lists = [pa.ListArray.from_arrays([0, len(sizes)], x) for x in (pa.concat_arrays(docs_in), pa.array(sizes))]
            payload = pack(np.frombuffer(b"".join(ids), "<u4"))
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.string()), pa.array([first], pa.int64()), *lists, pa.array([payload], pa.binary())],
                names=["part", "run", "docs", "sizes", "payload"],
            )

        for batch in batches:
            for some in portions(batch, 3):
                places = some.column(1).to_numpy()
                files = some.column(0)
                # A task may read pieces of several files; each row of the store has documents of one piece.
                changes = (np.flatnonzero(np.diff(places) != 1) + 1).tolist()
                names = files.dictionary_encode().indices.to_numpy()
                changes = sorted({*changes, *(np.flatnonzero(np.diff(names)) + 1).tolist()})
                for start, stop in zip([0, *changes], [*changes, len(places)]):
                    if ids and (files[start].as_py() != part or places[start] != after or sum(map(len, ids)) >= 4 * ROW_IDS):
                        yield row()
                        docs_in, ids = [], []
                    if not ids:
                        part, first = files[start].as_py(), int(places[start])
                    docs_in.append(some.column(2).slice(start, stop - start))
                    ids += [encoder.encode(x) + end for x in some.column(3).slice(start, stop - start).to_pylist()]
                    after = int(places[stop - 1]) + 1
        if ids:
            yield row()

    schema = f"part string, run long, docs array<{kind}>, sizes array<long>, payload binary"
    ordered.mapInArrow(encode, schema).write.parquet(path)


def read_tokens(spark: SparkSession, path: str, id_column: str = "doc_id", values: dict[str, Column] | None = None) -> DataFrame:
    """One row for each document of a store.

    Returns the id, ``start`` (the number of ids of all documents before it),
    ``n_tokens`` (its end id included) and ``ids``, its token ids as
    little-endian unsigned 32-bit integers.  ``values`` gives columns made from
    ``ids`` in its place; the ids then don't take part in the join.
    """
    values = values or {"ids": F.col("ids")}
    store = spark.read.parquet(path)
    # One row for each row of the store, without payloads: what comes before it.
    sizes = store.groupBy("part", "run").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n"))
    before = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("part", before(Window.orderBy("part")).alias("part_start"))
    starts = sizes.select("part", "run", before(Window.partitionBy("part").orderBy("run")).alias("run_start")).join(parts, "part")
    kind = store.schema["docs"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, run, docs, sizes, payload in zip(*batch.columns):
                sizes = sizes.values.to_numpy()
                ids = unpack(payload.as_py()).astype("<u4")
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.repeat(part, len(sizes)),
                        pa.repeat(run, len(sizes)),
                        docs.values,
                        pa.array(ends - sizes),
                        pa.array(sizes),
                        pa.array([ids[a:b].tobytes() for a, b in zip(ends - sizes, ends)], pa.binary()),
                    ],
                    names=["part", "run", "doc", "at", "n_tokens", "ids"],
                )

    schema = f"part string, run long, doc {kind}, at long, n_tokens long, ids binary"
    documents = store.select("part", "run", "docs", "sizes", "payload").mapInArrow(decode, schema).withColumns(values)
    return documents.join(starts, ["part", "run"]).select(
        F.col("doc").alias(id_column), (F.col("part_start") + F.col("run_start") + F.col("at")).alias("start"), "n_tokens", *values
    )

