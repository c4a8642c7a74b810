"""Feeding a finite table into a folder topic, in order, a slice at a time.

A topic that already exists as a table (an export of a Kafka topic, or an
archive) is replayed into a folder topic the way a broker would have
received it: slices in offset order, each slice appended as new files and
processed as its own micro-batch before the next arrives.  A slice holds a
bounded number of rows, so a larger table gives more slices.  Slice bounds come
from approximate quantiles of the order column, so slices are even without
sorting the table; each slice is written by a parallel job that reads only its
offset range.

A stream holds its last windows open until event time moves past them.  At
the end of a replay :meth:`TopicFeed.flush` appends one marker record far in
event-time future under a reserved symbol; it closes every window, and
:data:`REPLAY_END` rows are removed from results.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickstats.functions.encoding import json_bytes

# Reserved symbol of the end-of-replay marker; the leading NUL keeps it apart
# from any instrument name.
REPLAY_END = "\u0000end-of-replay"
# Event time of the marker: past any real tick by far more than the longest window.
REPLAY_END_TIME = "2999-01-01 00:00:00"
# Rows in a slice at most, about.
SLICE_ROWS = 5_000_000
# Rows in a topic's file at most.  A table in offset order has a slice's rows in few files, which few tasks copy; these
# smaller files let every task of a job take its share.
FILE_ROWS = 50_000


class TopicFeed:
    """Publishes ``rows`` into ``folder``, ordered by the numeric expression ``order``, one slice per call.

    There are at least ``slices``, and more if they would hold over ``SLICE_ROWS`` rows.
    """

    def __init__(self, spark: SparkSession, rows: DataFrame, folder: str, order: str, slices: int = 4):
        if slices < 1:
            raise ValueError("slices must be at least 1")
        self.spark = spark
        self.rows = rows
        self.folder = folder
        self.order = order
        slices = max(slices, -(-rows.count() // SLICE_ROWS))
        probs = [i / slices for i in range(1, slices)]
        cuts = rows.select(F.expr(order).alias("o")).approxQuantile("o", probs, min(0.001, 0.1 / slices)) if probs else []
        self.bounds = sorted(set(cuts))
        self.slices = len(self.bounds) + 1

    def _slice(self, i: int) -> DataFrame:
        o = F.expr(self.order)
        cond = F.lit(True)
        if i > 0:
            cond = cond & (o >= F.lit(self.bounds[i - 1]))
        if i < len(self.bounds):
            cond = cond & (o < F.lit(self.bounds[i]))
        return self.rows.where(cond)

    def publish(self, i: int) -> None:
        self.append(self._slice(i), f"slice={i}")

    def append(self, rows: DataFrame, name: str) -> None:
        """Write a slice beside the topic and move it in, so that a running stream sees all of it or nothing."""
        staged = f"{self.folder}-staged/{name}"
        rows.write.option("maxRecordsPerFile", FILE_ROWS).parquet(staged)
        path = self.spark._jvm.org.apache.hadoop.fs.Path
        files = path(staged).getFileSystem(self.spark._jsc.hadoopConfiguration())
        files.mkdirs(path(self.folder))
        if not files.rename(path(staged), path(f"{self.folder}/{name}")):
            raise OSError(f"can't move {staged} into {self.folder}")

    def flush(self, marker: DataFrame) -> None:
        """Append the end-of-replay marker rows (same columns as the topic)."""
        self.append(marker.select(*self.rows.columns), f"slice={self.slices}")


def tick_marker(spark: SparkSession) -> DataFrame:
    """End-of-replay marker for a tick topic: one JSON tick message."""
    payload = F.struct(
        F.lit(REPLAY_END).alias("symbol"),
        F.lit("0").alias("price"),
        F.lit("2999-01-01T00:00:00.000000Z").alias("timestamp"),
    )
    return spark.range(1).select(
        F.lit(None).cast("long").alias("msg_offset"),
        F.current_timestamp().alias("broker_time"),
        json_bytes(payload).alias("value"),
    )


def stats_marker(spark: SparkSession) -> DataFrame:
    """End-of-replay marker for a statistics topic: one flat statistics message."""
    payload = F.struct(
        F.lit("2999-01-01T00:00:00.000000Z").alias("timestamp"),
        F.lit(REPLAY_END).alias("symbol"),
        F.lit("30s").alias("window"),
    )
    return spark.range(1).select(
        F.lit(None).cast("long").alias("msg_offset"),
        F.current_timestamp().alias("broker_time"),
        json_bytes(payload).alias("value"),
    )


def typed_tick_marker(spark: SparkSession) -> DataFrame:
    """End-of-replay marker for a typed tick table."""
    return spark.range(1).select(
        F.lit(REPLAY_END).alias("symbol"),
        F.lit(None).cast("double").alias("price"),
        F.to_timestamp(F.lit(REPLAY_END_TIME)).alias("timestamp"),
        F.lit(None).cast("long").alias("_seq"),
    )


def drive(
    queries: Sequence[StreamingQuery],
    feeds: Sequence[TopicFeed],
    first: int = 0,
    last: int | None = None,
    flush: Sequence[DataFrame] | None = None,
) -> None:
    """Publish slices ``first..last`` of every feed, letting the queries catch up after each.

    With ``flush`` the markers are published last and the queries run until
    every window has been emitted.  Queries are not stopped here.
    """
    n = max(f.slices for f in feeds)
    last = n - 1 if last is None else last
    for q in queries:
        q.processAllAvailable()
    for i in range(first, last + 1):
        for f in feeds:
            if i < f.slices:
                f.publish(i)
        for q in queries:
            q.processAllAvailable()
    if flush is not None:
        for f, marker in zip(feeds, flush):
            f.flush(marker)
        for q in queries:
            q.processAllAvailable()


def stop_all(queries: Sequence[StreamingQuery]) -> None:
    for q in queries:
        q.stop()


def run_to_end(
    start: Callable[[], Sequence[StreamingQuery]],
    feeds: Sequence[TopicFeed],
    flush: Sequence[DataFrame] | None,
    stop_after: int | None = None,
    stopped: Callable[[], None] = lambda: None,
    start_first: bool = False,
) -> None:
    """Publish the first slice, start the queries, feed the rest, flush and stop.

    With ``stop_after`` the queries are stopped once they have taken that
    slice, ``stopped`` is called, the next slice arrives meanwhile, and the
    queries start again.  With ``start_first`` the queries start before the
    first slice, on topics that exist already.
    """
    first = 0
    if not start_first:
        for f in feeds:
            f.publish(0)
        first = 1
    if stop_after is not None:
        queries = list(start())
        try:
            drive(queries, feeds, first=first, last=stop_after)
        finally:
            stop_all(queries)
        stopped()
        for f in feeds:
            if stop_after + 1 < f.slices:
                f.publish(stop_after + 1)
        first = stop_after + 2
    queries = list(start())
    try:
        drive(queries, feeds, first=first, flush=flush)
    finally:
        stop_all(queries)


def copy_before_last_commit(spark: SparkSession, checkpoint: str, copy: str) -> None:
    """Copy a stopped query's checkpoint as it was just before its last batch was noted as finished.

    A query started on the copy takes that batch again.
    """
    hadoop = spark._jvm.org.apache.hadoop.fs
    conf = spark._jsc.hadoopConfiguration()
    files = hadoop.Path(checkpoint).getFileSystem(conf)

    def entries(folder: str) -> list[str]:
        return [f.getPath().getName() for f in files.listStatus(hadoop.Path(folder))]

    commits = sorted((name for name in entries(f"{checkpoint}/commits") if name.isdigit()), key=int)
    kept = [name for name in entries(checkpoint) if name != "commits"] + [f"commits/{name}" for name in commits[:-1]]
    files.mkdirs(hadoop.Path(f"{copy}/commits"))
    for name in kept:
        source, target = hadoop.Path(f"{checkpoint}/{name}"), hadoop.Path(f"{copy}/{name}")
        hadoop.FileUtil.copy(files, source, files, target, False, conf)
