"""Streaming flows in which several jobs or topics play together.

Like the queries of :mod:`tickstats.plans.streams`, each one replays its input
table into a topic, runs the jobs to the end and returns what they delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstats.operators.messages import admit_quotes, check_ticks, encode_nested_stats, encode_stats, encode_ticks
from tickstats.operators.messages import stamp_quotes, stats_entries
from tickstats.operators.stats import nest_stats
from tickstats.plans.streams import SLICES, not_marker, published_figures, staged_zscores, topic_feed
from tickstats.session import default_state_partitions, new_run_dir, state_partitions
from tickstats.sources.sinks import Collection, fan_out, folder_sink, read_routed, topic_sink
from tickstats.sources.tables import MESSAGE_COLUMNS, read_catalogue, read_table
from tickstats.sources.topics import Topic, read_messages, read_topic_table
from tickstats.streaming import jobs
from tickstats.streaming.repair import repair_stats
from tickstats.streaming.replay import TopicFeed, run_to_end, tick_marker
from tickstats.streaming.stats import stream_window_stats


def quotes_to_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in one go: quotes to ticks, statistics, z-scores and stored documents."""
    run = new_run_dir(spark, "all-stages")
    catalogue = read_catalogue(spark, folder)
    quotes = admit_quotes(read_table(spark, folder, "quote_responses", ("response_id", "received_at", "body")))
    stamped = stamp_quotes(quotes, keep=("response_id", "received_at"))
    messages = encode_ticks(stamped, keep=("response_id", "received_at")).select(
        F.col("response_id").alias("msg_offset"), F.col("received_at").alias("broker_time"), "value"
    )
    # Quotes are parsed once here, not again for each slice.
    messages.write.parquet(f"{run}/staged/ticks")
    ticks = Topic(path=f"{run}/topics/ticks")
    staged = spark.read.schema(messages.schema).parquet(f"{run}/staged/ticks")
    feed = TopicFeed(spark, staged, ticks.path, "unix_micros(broker_time)", SLICES)
    zscores = staged_zscores(spark, ticks, feed, run, catalogue)
    target = Collection(f"{run}/collections/zscores/window={{window}}")
    jobs.start_loader(
        spark, zscores, target, f"{run}/checkpoints/loader", catalogue, trigger={"availableNow": True}
    ).awaitTermination()
    columns = ["timestamp", "symbol", "window", "zscore_price"]
    documents = read_routed(spark, target, [w.label for w in catalogue], columns)
    if documents is None:
        return spark.createDataFrame([], "timestamp timestamp, symbol string, window string, zscore_price double")
    return documents.where(not_marker()).select(*columns)


def moving_stats_from_latest(
    spark: SparkSession, folder: str, first_start: str = "2025-06-05T00:00:00Z"
) -> DataFrame:
    """The statistics job first started at the latest record of a topic in use, then stopped and restarted.

    Records from before ``first_start`` lie in the topic already and never
    count; later ones do, those that come while the job is stopped included.
    """
    run = new_run_dir(spark, "from-latest")
    catalogue = read_catalogue(spark, folder)
    rows = read_table(spark, folder, "tick_messages", MESSAGE_COLUMNS)
    later = F.col("broker_time") >= F.lit(first_start).cast("timestamp")
    ticks, stats = Topic(path=f"{run}/topics/ticks"), Topic(path=f"{run}/topics/stats")
    feed = TopicFeed(spark, rows.where(later), ticks.path, "msg_offset", SLICES)
    feed.append(rows.where(~later), "slice=-1")

    def start():
        return [jobs.start_moving_stats(
            spark, ticks, stats, f"{run}/checkpoints/stats", catalogue,
            state_partitions=default_state_partitions(spark), starting="latest",
        )]

    run_to_end(start, [feed], [tick_marker(spark)], stop_after=SLICES // 2 - 1, start_first=True)
    return published_figures(spark, stats)


def repair_late_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Published statistics completed with the ticks that came too late for the stream."""
    run = new_run_dir(spark, "repair")
    catalogue = read_catalogue(spark, folder)
    ticks, feed = topic_feed(spark, folder, "tick_messages", run)
    stats = Topic(path=f"{run}/topics/stats")

    def start():
        plan = jobs.moving_stats_plan(spark, ticks, catalogue)
        with state_partitions(spark, default_state_partitions(spark)):
            return [fan_out(plan, {"topic": topic_sink(stats)}, f"{run}/checkpoints/stats")]

    run_to_end(start, [feed], [tick_marker(spark)])
    columns = ("timestamp", "symbol", "window", "avg_price", "std_price", "revised")
    return repair_stats(spark, ticks, stats, catalogue).where(not_marker()).select(*columns)


def stats_topic_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Streamed statistics published flat and nested, both read back by the z-score job's decoder.

    All windows that end at one instant close together, so each micro-batch
    holds whole nested records.
    """
    run = new_run_dir(spark, "round-trip")
    catalogue = read_catalogue(spark, folder)
    ticks, feed = topic_feed(spark, folder, "tick_messages", run)
    topics = {form: Topic(path=f"{run}/topics/{form}") for form in ("flat", "nested")}
    sinks = {
        "flat": lambda batch, number: topic_sink(topics["flat"])(encode_stats(batch), number),
        "nested": lambda batch, number: topic_sink(topics["nested"])(
            encode_nested_stats(nest_stats(batch, catalogue)), number
        ),
    }

    def start():
        stats = stream_window_stats(jobs.tick_stream(spark, ticks), catalogue)
        with state_partitions(spark, default_state_partitions(spark)):
            return [fan_out(stats, sinks, f"{run}/checkpoints/stats")]

    run_to_end(start, [feed], [tick_marker(spark)])
    flat, nested = (
        stats_entries(read_topic_table(spark, topic), keep=()).select(F.lit(form).alias("form"), "*")
        for form, topic in topics.items()
    )
    return flat.unionByName(nested).where(not_marker())


def quarantine_tick_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The tick topic split into a typed tick table and a quarantine of unusable messages, returned here."""
    run = new_run_dir(spark, "quarantine")
    ticks, feed = topic_feed(spark, folder, "tick_messages", run)
    usable = F.size("problems") == 0
    tick_table, quarantine = folder_sink(f"{run}/tables/ticks"), folder_sink(f"{run}/tables/quarantine")
    sinks = {
        "ticks": lambda batch, number: tick_table(
            batch.where(usable).select("msg_offset", "broker_time", "symbol", "price", "timestamp"), number
        ),
        "quarantine": lambda batch, number: quarantine(
            batch.where(~usable).select(*MESSAGE_COLUMNS, "problems"), number
        ),
    }

    def start():
        return [fan_out(check_ticks(read_messages(spark, ticks)), sinks, f"{run}/checkpoints/split")]

    run_to_end(start, [feed], None)
    schema = "msg_offset long, broker_time timestamp, value binary, problems array<string>"
    return spark.read.schema(schema).parquet(f"{run}/tables/quarantine").select(*MESSAGE_COLUMNS, "problems")
