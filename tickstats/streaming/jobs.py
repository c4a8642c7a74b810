"""The long-running jobs: statistics, z-scores and the document loader.

Each function builds the job's streaming plan from its sources and starts it
against caller-supplied sinks and a stable checkpoint location; restarting
with the same checkpoint resumes offsets and window state.  To watch a job,
start :func:`show_messages` on the topic that it publishes to.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickstats.operators.catalogue import as_specs
from tickstats.operators.messages import (
    decode_typed_ticks,
    decode_zscores,
    encode_stats,
    encode_zscores,
    explode_zscores,
    stats_entries,
)
from tickstats.operators.scores import select_windows
from tickstats.schemas import DEFAULT_CATALOGUE, WindowSpec
from tickstats.session import state_partitions as scoped_partitions
from tickstats.sources.sinks import (
    Collection,
    route_by_window,
    show_on_console,
    write_messages,
)
from tickstats.sources.topics import Topic, read_messages
from tickstats.streaming.join import stream_match, stream_nest_zscores, stream_score
from tickstats.streaming.stats import LATENESS, stream_window_stats, with_lateness


def tick_stream(spark: SparkSession, ticks: Topic, **reading) -> DataFrame:
    """Typed ticks decoded from a tick topic; ``reading`` goes to :func:`read_messages`."""
    return decode_typed_ticks(read_messages(spark, ticks, **{"fail_on_data_loss": False} | reading), keep=())


def moving_stats_plan(
    spark: SparkSession, ticks: Topic, catalogue: Iterable[WindowSpec] = DEFAULT_CATALOGUE, lateness: str = LATENESS, **reading
) -> DataFrame:
    """Flat statistics messages (``timestamp, symbol, window, value``) from a tick topic."""
    return encode_stats(stream_window_stats(tick_stream(spark, ticks, **reading), catalogue, lateness))


def start_moving_stats(
    spark: SparkSession,
    ticks: Topic,
    stats: Topic,
    checkpoint: str,
    catalogue: Iterable[WindowSpec] = DEFAULT_CATALOGUE,
    trigger: dict | None = None,
    state_partitions: int | None = None,
    **reading,
) -> StreamingQuery:
    """Start the statistics job: tick topic in, flat statistics messages out.

    A folder topic is written by Spark's exactly-once file sink.
    ``state_partitions`` fixes the window state's partition count on the first start.  ``reading``
    (``starting``, ``max_per_trigger``) goes to :func:`read_messages`.
    """
    plan = moving_stats_plan(spark, ticks, catalogue, checkpoint=checkpoint, **reading)
    with scoped_partitions(spark, state_partitions):
        return write_messages(plan, stats, checkpoint, trigger)


def show_messages(spark: SparkSession, topic: Topic, checkpoint: str, rows: int = 20, **reading) -> StreamingQuery:
    """Start a console copy of what a job publishes to ``topic``, for debugging.

    It is a query of its own with its own ``checkpoint``, so it neither repeats
    the job's work nor holds it up.  ``rows`` messages of each micro-batch are
    shown, untruncated.  A folder topic must have been written to before.
    """
    return show_on_console(read_messages(spark, topic, **{"fail_on_data_loss": False} | reading), checkpoint, rows)


def published_stats_stream(spark: SparkSession, stats: Topic, lateness: str = LATENESS, **reading) -> DataFrame:
    """Statistics entries from a statistics topic (flat or nested), watermarked on the window end."""
    entries = stats_entries(read_messages(spark, stats, **{"fail_on_data_loss": False} | reading), keep=())
    entries = entries.where(F.col("timestamp").isNotNull()).withColumn("event_time", F.col("timestamp"))
    return with_lateness(entries, lateness, "event_time")


def zscore_plan(
    spark: SparkSession,
    ticks: Topic,
    stats: Topic,
    catalogue: Iterable[WindowSpec] = DEFAULT_CATALOGUE,
    lateness: str = LATENESS,
    **reading,
) -> DataFrame:
    """Nested z-scores (``timestamp, symbol, windows``) from a tick topic and a statistics topic."""
    specs = as_specs(catalogue)
    stats_df = published_stats_stream(spark, stats, lateness, **reading)
    matched = stream_match(tick_stream(spark, ticks, **reading), stats_df, specs, "previous", lateness)
    return stream_nest_zscores(stream_score(matched), specs)


def start_zscores(
    spark: SparkSession,
    ticks: Topic,
    stats: Topic,
    zscores: Topic,
    checkpoint: str,
    catalogue: Iterable[WindowSpec] = DEFAULT_CATALOGUE,
    trigger: dict | None = None,
    state_partitions: int | None = None,
    **reading,
) -> StreamingQuery:
    """Start the z-score job: ticks and published statistics in, nested z-score messages out.

    Takes the options of :func:`start_moving_stats`; ``reading`` holds for both topics.
    """
    out = encode_zscores(zscore_plan(spark, ticks, stats, catalogue, checkpoint=checkpoint, **reading))
    with scoped_partitions(spark, state_partitions):
        return write_messages(out, zscores, checkpoint, trigger)


def zscore_documents(
    spark: SparkSession, zscores: Topic, catalogue: Iterable[WindowSpec] = DEFAULT_CATALOGUE, **reading
) -> DataFrame:
    """Flat z-score documents from a z-score topic, catalogue labels only.

    Stateless, so no watermark: nothing is dropped for lateness.
    """
    nested = decode_zscores(read_messages(spark, zscores, **{"fail_on_data_loss": False} | reading))
    flat = explode_zscores(nested, keep=("msg_offset",), with_position=True)
    return select_windows(flat, catalogue)


def start_loader(
    spark: SparkSession,
    zscores: Topic,
    target: Collection,
    checkpoint: str,
    catalogue: Iterable[WindowSpec] = DEFAULT_CATALOGUE,
    trigger: dict | None = None,
    **reading,
) -> StreamingQuery:
    """Start the loader: one destination per window label present in each batch.

    Documents keep the offset of their message and their position in its
    list, which identify them for idempotent delivery.
    """
    specs = as_specs(catalogue)
    docs = zscore_documents(spark, zscores, specs, checkpoint=checkpoint, **reading).select(
        "msg_offset", "position", "timestamp", "symbol", "window", "zscore_price"
    )
    return route_by_window(docs, target, [w.label for w in specs], checkpoint, trigger)
