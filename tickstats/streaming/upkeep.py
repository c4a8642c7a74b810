"""Streaming jobs that keep a table or topic in order: unique ticks, and a board of latest scores."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickstats.functions.text import json_text, once, only_object, parse_instant
from tickstats.operators.messages import decode_zscores, explode_zscores
from tickstats.operators.scores import select_windows
from tickstats.schemas import DEFAULT_CATALOGUE, MESSAGE, WindowSpec
from tickstats.session import state_partitions as scoped_partitions
from tickstats.sources.sinks import append_batch_to_topic, folder_sink
from tickstats.sources.topics import Topic, read_messages


# ---------------------------------------------------------------- unique ticks


def _identity(messages: DataFrame) -> DataFrame:
    """``messages`` with ``_tick``, the same for copies: a payload with a readable time says which tick it is, else its offset does."""
    timed = F.from_json(only_object("_text"), "timestamp string")["timestamp"]
    texts = messages.select("*", once(_text=json_text("value"))).select(*messages.columns, once(_time=timed))
    tick = F.when(parse_instant("_time").isNotNull(), F.sha2("value", 256)).otherwise(F.concat(F.lit("at "), F.col("msg_offset").cast("string")))
    return texts.withColumn("_tick", tick).drop("_time")


def unique_messages(batch: DataFrame, published: DataFrame, memory: str = "1 hour") -> DataFrame:
    """The records of ``batch`` that are no copies of each other or of recently ``published`` ones.

    Of copies the one with the smallest offset stays.  ``published`` counts as
    far as ``memory`` from the batch's broker times, which bounds what is read.
    """
    first = F.min(F.struct("msg_offset", "broker_time", "value")).alias("_first")
    records = _identity(batch).groupBy("_tick").agg(first).select("_tick", "_first.*")
    span = batch.agg(F.min("broker_time"), F.max("broker_time")).first()
    apart = F.expr(f"INTERVAL {memory}")
    recent = published.where(F.col("broker_time").between(F.lit(span[0]) - apart, F.lit(span[1]) + apart)) if span[0] else published.limit(0)
    known = _identity(recent.select(*MESSAGE.fieldNames())).select("_tick")
    new = records.join(known, "_tick", "left_anti")  # first, as the records are grouped by it already
    return new.join(recent.select("msg_offset"), "msg_offset", "left_anti").select(*MESSAGE.fieldNames())


def start_unique_ticks(
    spark: SparkSession, ticks: Topic, clean: Topic, checkpoint: str, memory: str = "1 hour", trigger: dict | None = None, **reading
) -> StreamingQuery:
    """Start republishing a tick topic with every tick once, to the folder topic ``clean``.

    The clean topic itself is the job's memory of past ticks, so a restart
    forgets none and nothing else is kept.  A batch that is tried again replaces
    what it wrote before.  Copies more than ``memory`` apart may both stay.
    """

    def publish(batch: DataFrame, number: int) -> None:
        batch = batch.persist()
        try:
            append_batch_to_topic(unique_messages(batch, _published_before(batch.sparkSession, clean, number), memory), clean, number)
        finally:
            batch.unpersist()

    writer = read_messages(spark, ticks, checkpoint=checkpoint, **reading).writeStream.foreachBatch(publish)
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger or {"processingTime": "0 seconds"}).start()


def _published_before(spark: SparkSession, clean: Topic, number: int) -> DataFrame:
    """The clean topic without what an earlier try of this batch left."""
    try:
        return spark.read.parquet(clean.path).where(F.col("batch_id") < number)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], MESSAGE)


# ---------------------------------------------------------------- score board


def latest_scores(scores: DataFrame) -> DataFrame:
    """``symbol, window, timestamp, zscore_price``: the newest score per symbol and label, a null one too.

    At equal times the larger ``msg_offset`` counts, then the larger ``position``.
    """
    order: Column = F.struct("timestamp", "msg_offset", "position", "zscore_price")
    return scores.groupBy("symbol", "window").agg(F.max(order).alias("_last")).select(
        "symbol", "window", F.col("_last.timestamp").alias("timestamp"), F.col("_last.zscore_price").alias("zscore_price")
    )


def start_score_board(
    spark: SparkSession,
    zscores: Topic,
    board: str,
    checkpoint: str,
    catalogue: Iterable[WindowSpec] = DEFAULT_CATALOGUE,
    trigger: dict | None = None,
    state_partitions: int | None = None,
    **reading,
) -> StreamingQuery:
    """Start keeping a folder with each symbol's newest z-score per label up to date.

    The query's state holds the board, one row per symbol and label.  Every
    micro-batch writes it whole as a new version and then removes the version
    that this run wrote before, so a failure never leaves half a board;
    :func:`read_score_board` reads the newest.  Nothing is too late: an old score
    fills an empty place but never replaces a newer one.
    """
    nested = decode_zscores(read_messages(spark, zscores, **{"fail_on_data_loss": False, "checkpoint": checkpoint} | reading))
    flat = select_windows(explode_zscores(nested, keep=("msg_offset",), with_position=True), catalogue)
    latest = latest_scores(flat.where(F.col("symbol").isNotNull() & F.col("timestamp").isNotNull()))

    written: list[int] = []

    def write(batch: DataFrame, number: int) -> None:
        folder_sink(board)(batch, number)
        for old in set(written) - {number}:
            path = spark._jvm.org.apache.hadoop.fs.Path(f"{board}/batch_id={old}")
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        written[:] = [number]

    writer = latest.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    with scoped_partitions(spark, state_partitions):
        return writer.trigger(**trigger or {"processingTime": "0 seconds"}).start()


def read_score_board(spark: SparkSession, board: str) -> DataFrame:
    """The board as last written: ``symbol, window, timestamp, zscore_price``."""
    versions = spark.read.schema("symbol string, window string, timestamp timestamp, zscore_price double, batch_id long").parquet(board)
    newest = versions.agg(F.max("batch_id")).first()[0]
    return versions.where(F.col("batch_id") == newest).drop("batch_id")
