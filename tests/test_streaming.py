import json
import os
import tempfile

from pyspark.sql import functions as F
from tickstats.operators.stats import multi_window_stats, nest_stats
from tickstats.operators.sessions import trading_sessions
from tickstats.sources.sinks import Collection, read_documents, route_batch, show_on_console, upsert_documents, write_messages
from tickstats.sources.topics import Topic, read_messages
from tickstats.streaming import jobs, replay
from tickstats.streaming.join import stream_match
from tickstats.streaming.replay import REPLAY_END
from tickstats.streaming.stats import stream_nest_stats, stream_window_stats
from tests.fixtures import SMALL_TICKS, at, tick_df

SCHEMA = "symbol string, price double, timestamp timestamp"


def _run(spark, batches, build, tmp):
    src, out, chk = (os.path.join(tmp, d) for d in ("src", "out", "chk"))
    spark.createDataFrame([], SCHEMA).write.parquet(src)

    def stream():
        return spark.readStream.schema(SCHEMA).parquet(src)

    q = build(stream).writeStream.format("parquet").option("path", out).option("checkpointLocation", chk).start()
    dropped = 0
    try:
        for rows in batches:
            spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(src)
            q.processAllAvailable()
            for p in q.recentProgress:
                pass
        dropped = sum(
            op.get("numRowsDroppedByWatermark", 0) for p in q.recentProgress for op in p.get("stateOperators", [])
        )
    finally:
        q.stop()
    return spark.read.parquet(out).where(~F.col("symbol").eqNullSafe(REPLAY_END)), dropped


def test_late_data_is_decided_per_window(spark):
    def a(p, s):
        return ("A", p, at(s).replace(tzinfo=None))

    batches = [
        [a(10.0, 5), a(20.0, 20)],
        [a(30.0, 45)],
        [a(40.0, 50)],
        [a(100.0, 25), a(50.0, 31)],
        [(REPLAY_END, None, at(7300).replace(tzinfo=None))],
    ]
    with tempfile.TemporaryDirectory() as tmp:
        out, dropped = _run(spark, batches, lambda s: stream_window_stats(s(), with_count=True), tmp)
        got = {(r.window, round(r.ticks)): (round(r.avg_price, 6), round(r.std_price, 6)) for r in out.collect()}
    assert got[("30s", 2)] == (15.0, 7.071068)
    assert got[("30s", 3)] == (40.0, 10.0)
    for label in ("1m", "5m", "15m", "30m", "1h"):
        assert got[(label, 6)] == (41.666667, 31.885211)
    assert len(got) == 7
    assert dropped == 1


def _payload(sym, price, seconds):
    ts = at(seconds).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    return json.dumps({"symbol": sym, "price": str(price), "timestamp": ts}).encode()


def test_statistics_job_restart_neither_loses_nor_repeats(spark):
    msgs = [_payload(s, p, t) for s, p, t in SMALL_TICKS] + [_payload(REPLAY_END, 0, 7300)]
    with tempfile.TemporaryDirectory() as tmp:
        ticks = Topic(path=os.path.join(tmp, "ticks"))
        stats = Topic(path=os.path.join(tmp, "stats"))
        chk = os.path.join(tmp, "chk")

        def publish(lo, hi):
            rows = [(i, at(i).replace(tzinfo=None), msgs[i]) for i in range(lo, hi)]
            spark.createDataFrame(rows, "msg_offset long, broker_time timestamp, value binary").write.mode(
                "append"
            ).parquet(ticks.path)

        publish(0, 4)
        q = jobs.start_moving_stats(spark, ticks, stats, chk)
        q.processAllAvailable()
        q.stop()
        publish(4, len(msgs))
        q = jobs.start_moving_stats(spark, ticks, stats, chk)
        q.processAllAvailable()
        q.stop()
        q = jobs.start_moving_stats(spark, ticks, stats, chk)
        q.processAllAvailable()
        q.stop()
        from tickstats.operators.messages import stats_entries
        from tickstats.sources.topics import read_topic_table

        got = stats_entries(read_topic_table(spark, stats), keep=()).where(F.col("symbol") != REPLAY_END)
        rows = sorted((r.symbol, r.window, r.timestamp, round(r.avg_price, 6)) for r in got.collect())
    expect = sorted(
        (r.symbol, r.window, r.timestamp, round(r.avg_price, 6)) for r in multi_window_stats(tick_df(spark)).collect()
    )
    assert rows == expect


def _flat(spark):
    rows = [
        (at(0).replace(tzinfo=None), "A", "30s", 1.0),
        (at(0).replace(tzinfo=None), "A", "1m", 2.0),
        (at(1).replace(tzinfo=None), "A", "2h", 3.0),
    ]
    return spark.createDataFrame(rows, "timestamp timestamp, symbol string, window string, zscore_price double")


def test_routing_creates_only_labels_present(spark):
    labels = ["30s", "1m", "5m", "15m", "30m", "1h"]
    with tempfile.TemporaryDirectory() as tmp:
        target = Collection(os.path.join(tmp, "z_{window}"))
        written = route_batch(_flat(spark), target, labels, batch_id=7)
        route_batch(_flat(spark), target, labels, batch_id=7)  # a retried batch
        assert sorted(written) == ["1m", "30s"]
        assert sorted(os.listdir(tmp)) == ["z_1m", "z_30s"]
        assert spark.read.parquet(os.path.join(tmp, "z_30s")).count() == 1


def test_upsert_replaces_redelivered_documents(spark):
    docs = _flat(spark).withColumn("msg_offset", F.lit(5).cast("long")).withColumn(
        "position", F.when(F.col("window") == "30s", 0).when(F.col("window") == "1m", 1).otherwise(2)
    )
    with tempfile.TemporaryDirectory() as tmp:
        target = Collection(os.path.join(tmp, "docs"))
        for delivery in range(3):
            upsert_documents(docs, target, ["msg_offset", "position"], batch_id=delivery)
        back = read_documents(spark, target, ["msg_offset", "position"])
        assert back.count() == 3


def test_label_partitioned_routing(spark):
    from tickstats.sources.sinks import read_routed

    labels = ["30s", "1m", "5m", "15m", "30m", "1h"]
    with tempfile.TemporaryDirectory() as tmp:
        target = Collection(os.path.join(tmp, "z", "window={window}"))
        route_batch(_flat(spark), target, labels, batch_id=3)
        route_batch(_flat(spark), target, labels, batch_id=3)  # a retried batch
        assert sorted(os.listdir(os.path.join(tmp, "z"))) == ["window=1m", "window=30s"]
        back = read_routed(spark, target, labels, ["timestamp", "symbol", "window", "zscore_price"])
        rows = sorted((r.dest, r.window, r.zscore_price) for r in back.collect())
        assert rows == [("1m", "1m", 2.0), ("30s", "30s", 1.0)]


def test_window_state_is_released_after_windows_close(spark):
    ticks = [(s, p, at(t).replace(tzinfo=None)) for s, p, t in SMALL_TICKS]
    marker = [(REPLAY_END, None, at(7300).replace(tzinfo=None))]
    with tempfile.TemporaryDirectory() as tmp:
        src, out, chk = (os.path.join(tmp, d) for d in ("src", "out", "chk"))
        spark.createDataFrame([], SCHEMA).write.parquet(src)
        stats = stream_window_stats(spark.readStream.schema(SCHEMA).parquet(src))
        q = stats.writeStream.format("parquet").option("path", out).option("checkpointLocation", chk).start()
        try:
            spark.createDataFrame(ticks, SCHEMA).write.mode("append").parquet(src)
            q.processAllAvailable()
            held = q.lastProgress["stateOperators"][0]["numRowsTotal"]
            spark.createDataFrame(marker, SCHEMA).write.mode("append").parquet(src)
            q.processAllAvailable()
            after = q.lastProgress["stateOperators"][0]["numRowsTotal"]
        finally:
            q.stop()
    assert held >= 10
    # Only the marker's own six windows (one per label) remain open.
    assert after == 6


def test_nested_statistics_of_a_stream_equal_batch(spark):
    ticks = [(s, p, at(t).replace(tzinfo=None)) for s, p, t in SMALL_TICKS]
    batches = [ticks, [(REPLAY_END, None, at(7300).replace(tzinfo=None))], [(REPLAY_END, None, at(90000).replace(tzinfo=None))]]

    def rows(df):
        return sorted(
            (r.symbol, r.timestamp, [(w.window, round(w.avg_price, 6), round(w.std_price, 6)) for w in r.windows])
            for r in df.collect()
        )

    with tempfile.TemporaryDirectory() as tmp:
        out, _ = _run(spark, batches, lambda s: stream_nest_stats(stream_window_stats(s(), keep_event_time=True)), tmp)
        streamed = rows(out)
    assert streamed == rows(nest_stats(multi_window_stats(tick_df(spark))))


def test_streamed_statistics_read_their_source_once(spark, tmp_path):
    stats = stream_window_stats(spark.readStream.schema(SCHEMA).parquet(str(tmp_path)))
    assert stats._jdf.queryExecution().analyzed().toString().count("StreamingRelation") == 1


def _payload_topic(spark, folder, files, records=10):
    """A folder topic with so many files of ``records`` messages each."""
    for i in range(files):
        rows = [(i * records + k, at(i), f'{{"n": {i * records + k}}}'.encode()) for k in range(records)]
        spark.createDataFrame(rows, "msg_offset long, broker_time timestamp, value binary").coalesce(1).write.mode("append").parquet(folder)
    return Topic(path=folder)


def test_a_folder_topic_limits_messages_per_batch(spark):
    with tempfile.TemporaryDirectory() as tmp:
        topic = _payload_topic(spark, f"{tmp}/topic", files=7)
        query = write_messages(read_messages(spark, topic, max_per_trigger=25), Topic(path=f"{tmp}/copy"), f"{tmp}/checkpoint")
        query.processAllAvailable()
        sizes = [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]]
        query.stop()
        assert sizes == [20, 20, 20, 10] and spark.read.parquet(f"{tmp}/copy").count() == 70


def test_files_as_old_as_the_latest_one_count_if_they_came_later(spark):
    with tempfile.TemporaryDirectory() as tmp:
        topic = _payload_topic(spark, f"{tmp}/topic", files=2)
        start = lambda: write_messages(
            read_messages(spark, topic, "latest", checkpoint=f"{tmp}/checkpoint"), Topic(path=f"{tmp}/copy"), f"{tmp}/checkpoint"
        )
        moment = 1_700_000_000
        for name in os.listdir(topic.path):
            os.utime(f"{topic.path}/{name}", (moment, moment))
        query = start()
        query.processAllAvailable()
        query.stop()
        there = set(os.listdir(topic.path))
        _payload_topic(spark, topic.path, files=1, records=3)
        for name in set(os.listdir(topic.path)) - there:
            os.utime(f"{topic.path}/{name}", (moment, moment))
        query = start()
        query.processAllAvailable()
        query.stop()
        assert spark.read.parquet(f"{tmp}/copy").count() == 3


def test_a_console_copy_shows_whole_messages(spark):
    console = getattr(getattr(spark._jvm.scala, "Console$"), "MODULE$")
    bytes_out = spark._jvm.java.io.ByteArrayOutputStream()
    with tempfile.TemporaryDirectory() as tmp:
        text = "x" * 300
        rows = [(i, at(i), text.encode()) for i in range(5)]
        spark.createDataFrame(rows, "msg_offset long, broker_time timestamp, value binary").write.parquet(f"{tmp}/topic")
        before = console.out()
        console.setOutDirect(spark._jvm.java.io.PrintStream(bytes_out))
        try:
            query = jobs.show_messages(spark, Topic(path=f"{tmp}/topic"), f"{tmp}/console", rows=3)
            query.processAllAvailable()
            query.stop()
        finally:
            console.setOutDirect(before)
    shown = bytes_out.toString()
    assert shown.count(text) == 3 and "only showing top 3 rows" in shown


def test_a_console_copy_reads_no_more_than_it_shows(spark):
    with tempfile.TemporaryDirectory() as tmp:
        spark.range(0, 8000, 1, 1).write.parquet(f"{tmp}/numbers")
        numbers = spark.readStream.schema("id long").parquet(f"{tmp}/numbers")
        checked = numbers.select(F.when(F.col("id") < 4000, F.col("id")).otherwise(F.raise_error(F.lit("read"))).alias("id"))
        query = show_on_console(checked, f"{tmp}/console", rows=3)
        query.processAllAvailable()
        query.stop()
        assert query.exception() is None


def test_join_state_holds_an_hours_statistics_a_few_times(spark):
    # Ticks 20 minutes apart: each has a window of its own for every label up to 15 minutes.
    rows = [("A", float(t % 7), at(t).replace(tzinfo=None)) for t in range(0, 36_000, 1200)]
    with tempfile.TemporaryDirectory() as tmp:
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp}/ticks")
        ticks = spark.readStream.schema(SCHEMA).parquet(f"{tmp}/ticks")
        stats = multi_window_stats(spark.createDataFrame(rows, SCHEMA)).withColumn("event_time", F.col("timestamp"))
        stats.write.parquet(f"{tmp}/stats")
        stats = spark.readStream.schema(stats.schema).parquet(f"{tmp}/stats").withWatermark("event_time", "10 seconds")
        query = stream_match(ticks, stats).writeStream.format("noop").option("checkpointLocation", f"{tmp}/checkpoint").start()
        query.processAllAvailable()
        query.stop()
        held = max(o["numRowsTotal"] for p in query.recentProgress for o in p["stateOperators"])
    assert 30 < held < 30 * 35


def test_a_slice_from_one_file_is_read_by_many_tasks(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(replay, "FILE_ROWS", 100)
    rows = spark.range(0, 1000, 1, 1)
    feed = replay.TopicFeed(spark, rows, f"{tmp_path}/topic", "id", slices=2)
    feed.publish(0)
    files = spark.read.parquet(f"{tmp_path}/topic").groupBy(F.input_file_name()).count().collect()
    assert len(files) >= 5 and max(f["count"] for f in files) <= 100


def test_streamed_sessions_equal_batch_sessions(spark):
    rows = [(s, float(t % 7), at(t).replace(tzinfo=None)) for s in ("A", "B", None) for t in (0, 30, 59, 119, 240, 241, 299, 360, 500)]
    ordered = [sorted(rows, key=lambda r: r[2])[i : i + 9] for i in range(0, 27, 9)]
    end = [(REPLAY_END, 0.0, at(9000).replace(tzinfo=None)), (REPLAY_END, 0.0, at(18000).replace(tzinfo=None))]
    expected = trading_sessions(spark.createDataFrame(rows, SCHEMA), gap=60).collect()
    assert sorted(r.ticks for r in expected if r.symbol == "A") == [1, 1, 3, 4]
    with tempfile.TemporaryDirectory() as tmp:
        out, _ = _run(spark, [*ordered, end[:1], end[1:]], lambda s: trading_sessions(s(), gap=60), tmp)
        assert sorted(map(str, out.collect())) == sorted(map(str, expected))
