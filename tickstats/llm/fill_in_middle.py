"""Texts rearranged for fill-in-the-middle training, from a store of seekable compressed frames.

A text is stored as independent zstandard frames with the number of units that
come before each.  A unit is a run of Latin letters or any other character.  To
cut a text at a unit, only the frame that holds the cut is decompressed and
split in two; the other frames take their new places as they are.  Frames in a
row are one zstandard stream, so any reader can decompress the result.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstats.llm.common import map_texts

# Bytes of text in a frame, about.
FRAME_BYTES = 1 << 16
# Marks in front of prefix, suffix and middle.
MARKS = ("<P>", "<S>", "<M>")
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"

_FRAME = "struct<before: bigint, chars: bigint, inside: boolean, data: binary>"
FRAMES = f"array<{_FRAME}>"
_PACKER, _UNPACKER = zstandard.ZstdCompressor(level=1), zstandard.ZstdDecompressor()
_STARTS_CHARACTER = np.array([b & 0xC0 != 0x80 for b in range(256)])
_LETTER = np.array([65 <= b <= 90 or 97 <= b <= 122 for b in range(256)])


def unit_starts(raw: bytes, inside: bool = False) -> np.ndarray:
    """Where units start in UTF-8 bytes; with ``inside``, letters in front go on with a unit from before."""
    values = np.frombuffer(raw, np.uint8)
    letters = _LETTER[values]
    goes_on = letters.copy()
    goes_on[1:] &= letters[:-1]
    goes_on[:1] &= inside
    return np.flatnonzero(_STARTS_CHARACTER[values] & ~goes_on)


def characters(raw: bytes) -> int:
    return int(_STARTS_CHARACTER[np.frombuffer(raw, np.uint8)].sum())


def split_frames(text: str) -> tuple[int, list[dict]]:
    """How many units a text has, and its frames.

    A frame has the number of units that start ``before`` it, its ``chars``,
    whether it begins ``inside`` a run of letters, and its compressed ``data``.
    """
    raw, frames, before, start, inside = text.encode("utf-8", "replace"), [], 0, 0, False
    while start < len(raw):
        stop = min(start + FRAME_BYTES, len(raw))
        while stop < len(raw) and raw[stop] & 0xC0 == 0x80:  # not in the middle of a character
            stop += 1
        part = raw[start:stop]
        frames.append({"before": before, "chars": characters(part), "inside": inside, "data": _PACKER.compress(part)})
        before += len(unit_starts(part, inside))
        start, inside = stop, bool(_LETTER[part[-1]])
    return before, frames


def store_frames(docs: DataFrame, path: str, id_column: str = "doc_id", text: str = "text", marks: Sequence[str] = ()) -> None:
    """Write every text of ``docs`` to a Parquet folder as ``id, units, marked, frames``.

    ``marked`` says whether the text holds one of ``marks``.  A null text is an empty one, without frames.
    """

    def run(texts: list[str]) -> list[pa.Array]:
        units, frames = zip(*map(split_frames, texts)) if texts else ((), ())
        marked = [any(m in t for m in marks) for t in texts]
        kind = pa.struct([("before", pa.int64()), ("chars", pa.int64()), ("inside", pa.bool_()), ("data", pa.binary())])
        return [pa.array(units, pa.int64()), pa.array(marked, pa.bool_()), pa.array(frames, pa.list_(kind))]

    map_texts(docs, text, {"id": id_column}, run, f"units long, marked boolean, frames {FRAMES}").write.parquet(path)


def locate(frames: list[dict], units: int, cut: int) -> tuple[int, int]:
    """The frame and the byte in it where a text's unit number ``cut`` starts; behind the last frame if there is none."""
    if cut >= units:
        return len(frames), 0
    number = bisect_right(frames, cut, key=lambda f: f["before"]) - 1
    frame = frames[number]
    return number, int(unit_starts(_UNPACKER.decompress(frame["data"]), frame["inside"])[cut - frame["before"]])


def between(frames: list[dict], start: tuple[int, int], stop: tuple[int, int]) -> tuple[int, list[bytes]]:
    """The characters between two places, and their compressed frames; only frames that are cut are packed anew."""
    chars, data = 0, []
    for number in range(start[0], min(stop[0] + 1, len(frames))):
        low, high = start[1] if number == start[0] else 0, stop[1] if number == stop[0] else None
        if low == 0 and high is None:
            chars, data = chars + frames[number]["chars"], [*data, frames[number]["data"]]
        elif part := _UNPACKER.decompress(frames[number]["data"])[low:high]:
            chars, data = chars + characters(part), [*data, _PACKER.compress(part)]
    return chars, data


def arrange(frames: list[dict], units: int, form: str, cuts: Sequence[int], marks: Sequence[str]) -> tuple[int | None, int | None, list[bytes]]:
    """Characters of prefix and middle, and the frames of a text in its new order, each mark in a frame of its own."""
    if form == PLAIN:
        return None, None, [f["data"] for f in frames]
    places = [(0, 0), *[locate(frames, units, cut) for cut in sorted(cuts)], (len(frames), 0)]
    (before, prefix), (middle_chars, middle), (_, suffix) = (between(frames, a, b) for a, b in zip(places, places[1:]))
    p, s, m = ([_PACKER.compress(mark.encode())] for mark in marks)
    first = p + prefix + s + suffix if form == PREFIX_FIRST else s + suffix + p + prefix
    return before, middle_chars, first + m + middle


def restore(output: list[bytes], form: str, marks: Sequence[str] = MARKS) -> list[bytes]:
    """The frames of the text that :func:`arrange` made ``output`` of, in their first order."""
    if form == PLAIN:
        return output
    pieces: dict[bytes, list[bytes]] = {}
    known = [m.encode() for m in marks]
    for data in output:
        mark = _UNPACKER.decompress(data) if zstandard.frame_content_size(data) <= max(map(len, known)) else b""
        if mark in known:
            pieces[mark] = now = []
        else:
            now.append(data)
    prefix, suffix, middle = (pieces[m] for m in known)
    return prefix + middle + suffix


def fill_in_middle(
    spark: SparkSession, path: str, seed: int = 1, marks: Sequence[str] = MARKS, changed_percent: int = 90, suffix_first_percent: int = 20
) -> DataFrame:
    """The texts of a store made by :func:`store_frames`, rearranged.

    A text is cut at two random units into prefix, middle and suffix.  ``form``
    says how they follow each other: ``psm`` puts the middle last, ``spm`` also
    the suffix first, and ``plain`` leaves the text as it is.  ``marks`` stand in
    front of prefix, suffix and middle.  Empty texts and those that hold a mark
    stay plain, as do all but ``changed_percent`` of the rest.  The draws depend
    on ``seed`` and the id alone, so equal ids are drawn alike.

    Returns ``id, n`` (the text's units)``, form, prefix_chars, middle_chars``
    (null if plain) and ``output``, the frames of the new text.
    """
    stored = spark.read.parquet(path)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    draw = lambda i: F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
    plain = (F.col("units") == 0) | F.col("marked") | (draw(2) % 100 >= changed_percent)
    form = F.when(plain, PLAIN).when(draw(3) % 100 < suffix_first_percent, SUFFIX_FIRST).otherwise(PREFIX_FIRST)
    cuts = F.array(*[draw(i) % (F.col("units") + 1) for i in (0, 1)])
    drawn = stored.select("id", F.col("units").alias("n"), form.alias("form"), cuts.alias("cuts"), "frames")

    def run(part: pa.RecordBatch) -> list[pa.Array]:
        made = [arrange(frames, n, form, cuts, marks) for n, form, cuts, frames in zip(*(c.to_pylist() for c in part.columns[1:]))]
        before, middle, output = zip(*made)
        return [*part.columns[:3], pa.array(before, pa.int64()), pa.array(middle, pa.int64()), pa.array(output, pa.list_(pa.binary()))]

    kind = f"id {stored.schema['id'].dataType.simpleString()}, n long, form string, prefix_chars long, middle_chars long"
    return _map_rows(drawn, run, f"{kind}, output array<binary>")


def text_digest(frames: list[bytes]) -> str:
    """The SHA-256 of a compressed text in hex, with one frame in memory at a time."""
    total = hashlib.sha256()
    for data in frames:
        total.update(_UNPACKER.decompress(data))
    return total.hexdigest()


def with_digests(arranged: DataFrame, marks: Sequence[str] = MARKS) -> DataFrame:
    """``arranged`` with hex digests of its texts, new and restored, in place of ``output``."""

    def run(part: pa.RecordBatch) -> list[pa.Array]:
        outputs, forms = part.column(5).to_pylist(), part.column(2).to_pylist()
        restored = [text_digest(restore(o, f, marks)) for o, f in zip(outputs, forms)]
        return [*part.columns[:5], pa.array(map(text_digest, outputs), pa.string()), pa.array(restored, pa.string())]

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in arranged.schema.fields[:5])
    return _map_rows(arranged, run, f"{kinds}, output_sha256 string, restored_sha256 string")


def _map_rows(df: DataFrame, fn: Callable[[pa.RecordBatch], list[pa.Array]], schema: str, rows: int = 64) -> DataFrame:
    """What ``fn`` makes of a few rows at a time, so that only their texts are in memory."""
    names = [x.split()[0] for x in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                yield pa.RecordBatch.from_arrays(fn(batch.slice(start, rows)), names=names)

    return df.mapInArrow(run, schema)
