"""Streaming queries over the message tables and the tick archive.

Each query replays its input table into a folder topic in offset (or file)
order, a few slices at a time, runs the streaming job over it to the end,
and returns what the job delivered, read back from its sink.  Checkpoints and
intermediate topics go to a fresh run folder under the session's shared
checkpoint location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickstats.operators.messages import (
    cast_ticks,
    decode_stats,
    decode_ticks,
    decode_typed_ticks,
    decode_zscores,
    encode_ticks,
)
from tickstats.schemas import DEFAULT_CATALOGUE
from tickstats.session import default_state_partitions, new_run_dir, state_partitions
from tickstats.sources.sinks import (
    Collection,
    read_routed,
    fan_out,
    folder_sink,
    topic_sink,
    write_messages,
)
from tickstats.sources.tables import MESSAGE_COLUMNS, read_catalogue, read_table, table_path
from tickstats.sources.topics import Topic, read_messages, read_topic_table
from tickstats.streaming import jobs
from tickstats.streaming.join import stream_match, stream_nest_zscores, stream_score, stream_score_ticks
from tickstats.streaming.replay import (
    REPLAY_END,
    TopicFeed,
    copy_before_last_commit,
    drive,
    run_to_end,
    stats_marker,
    stop_all,
    tick_marker,
    typed_tick_marker,
)
from tickstats.streaming.stats import stream_nest_stats, stream_window_stats
from tickstats.streaming.upkeep import read_score_board, start_score_board, start_unique_ticks

SLICES = 4


def not_marker(col: str = "symbol"):
    return ~F.col(col).eqNullSafe(F.lit(REPLAY_END))


def topic_feed(spark: SparkSession, folder: str, table: str, run: str, slices: int = SLICES):
    rows = read_table(spark, folder, table, ("msg_offset", "broker_time", "value"))
    path = f"{run}/topics/{table}"
    return Topic(path=path), TopicFeed(spark, rows, path, "msg_offset", slices)


def _archive_feed(spark: SparkSession, folder: str, run: str, slices: int = SLICES):
    """The tick archive as a typed tick topic, in file order: by file name, then by place in the file.

    One staged copy fixes the order before slicing.  Every file has a number
    of its own for the first part of it: one row a file is ordered by name.
    """
    staged_path = f"{run}/staged/tick_history"
    rows = spark.read.parquet(table_path(folder, "tick_history")).select(
        F.col("symbol").cast("string"),
        F.col("price").cast("double"),
        F.col("timestamp").cast("timestamp"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
    files = rows.select("_file").distinct().withColumn("_number", F.row_number().over(Window.orderBy("_file")))
    seq = F.shiftleft(F.col("_number").cast("long"), 36) + F.col("_row")
    rows.join(files, "_file").select("symbol", "price", "timestamp", seq.alias("_seq")).write.parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    path = f"{run}/topics/tick_history"
    return path, staged.schema, TopicFeed(spark, staged, path, "_seq", slices)


def file_sink(df: DataFrame, path: str, checkpoint: str):
    spark = df.sparkSession
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    with state_partitions(spark, default_state_partitions(spark)):
        return writer.start()


def _archive_stream(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.readStream.schema(schema).parquet(path).select("symbol", "price", "timestamp")


# ------------------------------------------------------------ jobs


def moving_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """The statistics job over the tick topic; returns the statistics topic decoded."""
    return _moving_stats_runs(spark, folder, stop_after=None)


def moving_stats_restart(spark: SparkSession, folder: str) -> DataFrame:
    """The statistics job stopped after half the input and restarted from its checkpoint."""
    return _moving_stats_runs(spark, folder, stop_after=SLICES // 2 - 1)


def _moving_stats_runs(spark: SparkSession, folder: str, stop_after: int | None) -> DataFrame:
    run = new_run_dir(spark, "moving-stats")
    catalogue = read_catalogue(spark, folder)
    ticks, feed = topic_feed(spark, folder, "tick_messages", run)
    stats = Topic(path=f"{run}/topics/stats")

    def start():
        job = jobs.start_moving_stats(
            spark, ticks, stats, f"{run}/checkpoints/stats", catalogue,
            state_partitions=default_state_partitions(spark),
        )
        return [job, _watched(job, stats, f"{run}/checkpoints/console")]

    run_to_end(start, [feed], [tick_marker(spark)], stop_after)
    return published_figures(spark, stats)


def _watched(job: StreamingQuery, published: Topic, checkpoint: str) -> StreamingQuery:
    """A console copy of a job's messages, a few of each batch; the job has made their folder by its first batch."""
    job.processAllAvailable()
    return jobs.show_messages(SparkSession.active(), published, checkpoint, rows=3)


def published_figures(spark: SparkSession, stats: Topic) -> DataFrame:
    decoded = decode_stats(read_topic_table(spark, stats), keep=())
    return decoded.where(not_marker()).select("timestamp", "symbol", "window", "avg_price", "std_price")


def zscore_job(spark: SparkSession, folder: str) -> DataFrame:
    """The z-score job over the tick topic and the published statistics topic."""
    return _zscore_runs(spark, folder, stop_after=None)


def zscore_job_restart(spark: SparkSession, folder: str) -> DataFrame:
    """The z-score job stopped after half of both topics and restarted from its checkpoint."""
    return _zscore_runs(spark, folder, stop_after=SLICES // 2 - 1)


def _zscore_runs(spark: SparkSession, folder: str, stop_after: int | None) -> DataFrame:
    run = new_run_dir(spark, "zscores")
    ticks, tick_feed = topic_feed(spark, folder, "tick_messages", run)
    stats, stats_feed = topic_feed(spark, folder, "stats_messages", run)
    feeds = [tick_feed, stats_feed]
    zscores = Topic(path=f"{run}/topics/zscores")

    def start():
        job = jobs.start_zscores(
            spark, ticks, stats, zscores, f"{run}/checkpoints/zscores", DEFAULT_CATALOGUE,
            state_partitions=default_state_partitions(spark),
        )
        return [job, _watched(job, zscores, f"{run}/checkpoints/console")]

    run_to_end(start, feeds, [tick_marker(spark), stats_marker(spark)], stop_after)
    decoded = decode_zscores(read_topic_table(spark, zscores), keep=())
    return decoded.where(not_marker())


def score_ticks_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Ticks scored by one streaming query: statistics, matching and scoring chained."""
    return _streamed_scores(spark, folder, "previous")


def score_ticks_stream_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Ticks on a window end scored against the window ending there, by one streaming query."""
    return _streamed_scores(spark, folder, "exact")


def _streamed_scores(spark: SparkSession, folder: str, align: str) -> DataFrame:
    run = new_run_dir(spark, "score-stream")
    catalogue = read_catalogue(spark, folder)
    ticks_topic, feed = topic_feed(spark, folder, "tick_messages", run)
    out = f"{run}/out/scores"

    def start():
        scores = stream_score_ticks(jobs.tick_stream(spark, ticks_topic), catalogue, align)
        return [file_sink(scores, out, f"{run}/checkpoints/scores")]

    run_to_end(start, [feed], [tick_marker(spark)])
    return spark.read.parquet(out).where(not_marker())


def score_ticks_staged(spark: SparkSession, folder: str) -> DataFrame:
    """Ticks scored by two jobs that pass statistics through a topic, as deployed.

    The statistics job publishes flat statistics; the z-score job joins them
    with the tick topic and publishes nested scores, returned here flattened.
    """
    run = new_run_dir(spark, "score-staged")
    ticks, feed = topic_feed(spark, folder, "tick_messages", run)
    zscores = staged_zscores(spark, ticks, feed, run, read_catalogue(spark, folder))
    nested = decode_zscores(read_topic_table(spark, zscores), keep=())
    return nested.where(not_marker()).select("timestamp", "symbol", F.inline("windows"))


def staged_zscores(spark: SparkSession, ticks: Topic, feed: TopicFeed, run: str, catalogue) -> Topic:
    """The z-score topic that the statistics and z-score jobs make of a replayed tick topic.

    Each stage needs its own input's event time to move on, so the replay
    ends with two markers: the second closes the first marker's windows,
    which moves the statistics topic past every real tick.
    """
    parts = default_state_partitions(spark)
    stats = Topic(path=f"{run}/topics/stats")
    zscores = Topic(path=f"{run}/topics/zscores")
    feed.publish(0)
    stage1 = jobs.start_moving_stats(
        spark, ticks, stats, f"{run}/checkpoints/stats", catalogue, state_partitions=parts
    )
    queries = [stage1]
    try:
        stage1.processAllAvailable()
        stage2 = jobs.start_zscores(
            spark, ticks, stats, zscores, f"{run}/checkpoints/zscores", catalogue, state_partitions=parts
        )
        queries.append(stage2)
        drive(queries, [feed], first=1)
        later = tick_marker(spark).withColumn(
            "value",
            F.encode(
                F.replace(F.col("value").cast("string"), F.lit("2999-01-01T00:"), F.lit("2999-01-01T03:")), "UTF-8"
            ),
        )
        for number, marker in enumerate((tick_marker(spark), later)):
            feed.append(marker, f"slice={feed.slices + number}")
            for q in queries:
                q.processAllAvailable()
    finally:
        stop_all(queries)
    return zscores


def ingest_tick_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The tick topic decoded continuously into a typed tick table."""
    run = new_run_dir(spark, "ingest")
    ticks, feed = topic_feed(spark, folder, "tick_messages", run)
    out = f"{run}/tables/ticks"

    def start():
        typed = decode_typed_ticks(read_messages(spark, ticks), keep=("msg_offset", "broker_time"))
        return [file_sink(typed, out, f"{run}/checkpoints/ingest")]

    run_to_end(start, [feed], None)
    return spark.read.parquet(out).select("msg_offset", "broker_time", "symbol", "price", "timestamp")


def message_source(spark: SparkSession, folder: str) -> DataFrame:
    """The tick topic read as a raw stream from its earliest record; bytes untouched."""
    run = new_run_dir(spark, "source")
    ticks, feed = topic_feed(spark, folder, "tick_messages", run)
    out = f"{run}/out/raw"
    run_to_end(lambda: [file_sink(read_messages(spark, ticks), out, f"{run}/checkpoints/raw")], [feed], None)
    return spark.read.parquet(out).select("msg_offset", "broker_time", "value")


def message_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads appended to a folder topic across a restart on one checkpoint."""
    run = new_run_dir(spark, "sink")
    ticks, feed = topic_feed(spark, folder, "tick_messages", run)
    dest = Topic(path=f"{run}/topics/copy")
    checkpoint = f"{run}/checkpoints/copy"
    half = feed.slices // 2
    feed.publish(0)
    q = write_messages(read_messages(spark, ticks).select("value"), dest, checkpoint)
    try:
        drive([q], [feed], first=1, last=half - 1)
    finally:
        q.stop()
    q = write_messages(read_messages(spark, ticks).select("value"), dest, checkpoint)
    try:
        drive([q], [feed], first=max(half, 1))
    finally:
        q.stop()
    return read_topic_table(spark, dest).select("value")


def fan_out_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """One decoded tick stream delivered to a folder and to a message topic under one checkpoint."""
    run = new_run_dir(spark, "fan-out")
    ticks, feed = topic_feed(spark, folder, "tick_messages", run)
    table = f"{run}/tables/ticks"
    topic = Topic(path=f"{run}/topics/ticks")

    def to_topic(batch, batch_id):
        topic_sink(topic)(encode_ticks(batch, keep=("msg_offset",)), batch_id)

    def start():
        typed = decode_typed_ticks(read_messages(spark, ticks), keep=("msg_offset",))
        return [fan_out(typed, {"folder": folder_sink(table), "topic": to_topic}, f"{run}/checkpoints/fan-out")]

    run_to_end(start, [feed], None)
    from_folder = spark.read.parquet(table).select(
        F.lit("folder").alias("sink"), "msg_offset", "symbol", "price", "timestamp"
    )
    from_topic = cast_ticks(decode_ticks(read_topic_table(spark, topic))).select(
        F.lit("topic").alias("sink"), "msg_offset", "symbol", "price", "timestamp"
    )
    return from_folder.unionByName(from_topic)


def republished_unique_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """The tick topic republished with every tick once; the job is stopped and restarted on the way."""
    run = new_run_dir(spark, "unique-ticks")
    ticks, feed = topic_feed(spark, folder, "tick_messages", run)
    clean = Topic(path=f"{run}/topics/clean")
    run_to_end(lambda: [start_unique_ticks(spark, ticks, clean, f"{run}/checkpoints/clean")], [feed], None, stop_after=SLICES // 2 - 1)
    return read_topic_table(spark, clean)


def latest_score_board(spark: SparkSession, folder: str) -> DataFrame:
    """Each symbol's newest z-score per label, kept up to date while the z-score topic arrives."""
    run = new_run_dir(spark, "score-board")
    zscores, feed = topic_feed(spark, folder, "zscore_messages", run)
    board = f"{run}/tables/board"

    def start():
        return [start_score_board(
            spark, zscores, board, f"{run}/checkpoints/board", DEFAULT_CATALOGUE, state_partitions=default_state_partitions(spark)
        )]

    run_to_end(start, [feed], None)
    return read_score_board(spark, board)


# ------------------------------------------------------------ stateful operators on the archive


def _run_archive(spark: SparkSession, folder: str, name: str, build) -> DataFrame:
    run = new_run_dir(spark, name)
    catalogue = read_catalogue(spark, folder)
    path, schema, feed = _archive_feed(spark, folder, run)
    out = f"{run}/out/{name}"

    def start():
        result = build(lambda: _archive_stream(spark, path, schema), catalogue)
        return [file_sink(result, out, f"{run}/checkpoints/{name}")]

    run_to_end(start, [feed], [typed_tick_marker(spark)])
    return spark.read.parquet(out).where(not_marker())


def stream_window_stats_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Stateful window statistics over the archive streamed in file order."""
    return _run_archive(
        spark, folder, "window-stats", lambda ticks, cat: stream_window_stats(ticks(), cat)
    )


def stream_nest_stats_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Streamed statistics nested per window end and symbol, each record emitted once."""
    return _run_archive(
        spark,
        folder,
        "nest-stats",
        lambda ticks, cat: stream_nest_stats(stream_window_stats(ticks(), cat, keep_event_time=True), cat),
    )


def _stream_matches(align: str):
    def build(ticks, cat):
        stats = stream_window_stats(ticks(), cat, keep_event_time=True)
        return stream_match(ticks(), stats, cat, align)

    return build


def stream_join_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Stream-stream join of archive ticks with their previous-window statistics."""
    return _run_archive(spark, folder, "join-previous", _stream_matches("previous"))


def stream_join_exact_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Stream-stream join of archive ticks with windows ending exactly at their time."""
    return _run_archive(spark, folder, "join-exact", _stream_matches("exact"))


def stream_nest_zscores_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Streamed archive scores nested per tick time and symbol, each record emitted once."""

    def build(ticks, cat):
        stats = stream_window_stats(ticks(), cat, keep_event_time=True)
        return stream_nest_zscores(stream_score(stream_match(ticks(), stats, cat)), cat)

    return _run_archive(spark, folder, "nest-zscores", build)


def stream_late_data(spark: SparkSession, folder: str) -> DataFrame:
    """How many tick-window pairs the 10-second lateness rule dropped, per label.

    The tick topic is streamed through the statistics job with a tick count
    per window; the counts are compared with a batch count of the same ticks.
    ``dropped`` = pairs counted in batch but not by the stream.
    """
    run = new_run_dir(spark, "late-data")
    catalogue = read_catalogue(spark, folder)
    ticks, feed = topic_feed(spark, folder, "tick_messages", run, slices=8)
    out = f"{run}/out/stats"

    def start():
        stats = stream_window_stats(jobs.tick_stream(spark, ticks), catalogue, with_count=True)
        return [file_sink(stats, out, f"{run}/checkpoints/stats")]

    run_to_end(start, [feed], [tick_marker(spark)])
    streamed = (
        spark.read.parquet(out)
        .where(not_marker())
        .groupBy("window")
        .agg(F.sum("ticks").alias("streamed"), F.count(F.lit(1)).alias("windows_emitted"))
    )
    typed = decode_typed_ticks(read_table(spark, folder, "tick_messages", MESSAGE_COLUMNS), keep=()).where(
        F.col("timestamp").isNotNull()
    )
    labels = F.array(*[F.lit(w.label) for w in catalogue])
    expected = typed.select(F.explode(labels).alias("window")).groupBy("window").agg(
        F.count(F.lit(1)).alias("expected")
    )
    return (
        expected.join(streamed, "window", "left")
        .select(
            "window",
            "expected",
            F.coalesce("streamed", F.lit(0)).alias("counted"),
            (F.col("expected") - F.coalesce("streamed", F.lit(0))).alias("dropped"),
            F.coalesce("windows_emitted", F.lit(0)).alias("windows_emitted"),
        )
    )


# ------------------------------------------------------------ loader


def load_zscore_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The loader over the z-score topic: one destination per catalogue label present."""
    run = new_run_dir(spark, "loader")
    zscores, feed = topic_feed(spark, folder, "zscore_messages", run)
    template = f"{run}/collections/zscores/window={{window}}"
    target = Collection(template)
    labels = [w.label for w in DEFAULT_CATALOGUE]
    run_to_end(lambda: [jobs.start_loader(spark, zscores, target, f"{run}/checkpoints/loader")], [feed], None)
    cols = ["timestamp", "symbol", "window", "zscore_price"]
    docs = read_routed(spark, target, labels, cols)
    if docs is None:
        return spark.createDataFrame([], "timestamp timestamp, symbol string, window string, zscore_price double")
    return docs.select(*cols)


def load_restart_idempotent(spark: SparkSession, folder: str) -> DataFrame:
    """The loader stopped after half the input, its last batch retried, restarted to the end, and started once more.

    The loader restarts on its checkpoint as it was before the last batch was
    noted as finished, as if it had failed just then.  The last start finds
    nothing new and adds nothing.
    """
    run = new_run_dir(spark, "loader-restart")
    zscores, feed = topic_feed(spark, folder, "zscore_messages", run)
    target = Collection(f"{run}/collections/zscores/window={{window}}")
    first, retried = f"{run}/checkpoints/loader", f"{run}/checkpoints/loader-retried"
    checkpoints = iter([first, retried, retried])

    def start():
        return [jobs.start_loader(spark, zscores, target, next(checkpoints))]

    def stopped():
        copy_before_last_commit(spark, first, retried)

    run_to_end(start, [feed], None, stop_after=SLICES // 2 - 1, stopped=stopped)
    again = start()
    try:
        again[0].processAllAvailable()
    finally:
        stop_all(again)
    cols = ["msg_offset", "timestamp", "symbol", "window", "zscore_price"]
    return read_routed(spark, target, [w.label for w in DEFAULT_CATALOGUE], cols).select(*cols)
