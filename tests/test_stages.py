"""Flows of several jobs and topics equal batch results over the same ticks."""

import os
from collections import Counter

import pyarrow.parquet as pq

from pyspark.sql import functions as F

from tests import bruteforce as BF
from tests.fixtures import SMALL_TICKS, at, message_df, tick_df
from tests.test_jobs import _bag, windows_with_late_ticks
from tests.test_streaming import _payload
from tickstats.operators import messages as M
from tickstats.operators.episodes import unusual_episodes
from tickstats.operators.stats import multi_window_stats
from tickstats.plans import batch, stages
from tickstats.sources.sinks import append_batch_to_topic
from tickstats.sources.tables import read_table
from tickstats.sources.topics import Topic
from tickstats.streaming.repair import repair_stats

STATS = ["timestamp", "symbol", "window", "avg_price", "std_price"]
SCORES = ["timestamp", "symbol", "window", "zscore_price"]


def test_job_started_at_the_latest_record_counts_only_later_ticks(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    later = read_table(spark, folder, "tick_messages").where("broker_time >= timestamp'2025-06-05T00:00:00Z'")
    ticks = M.decode_typed_ticks(later)
    opened = windows_with_late_ticks(ticks)
    want = _bag(multi_window_stats(ticks), STATS)
    got = _bag(stages.moving_stats_from_latest(spark, folder), STATS)
    assert {k: n for k, n in got.items() if k[:3] not in opened} == {k: n for k, n in want.items() if k[:3] not in opened}


def test_late_ticks_are_repaired_and_other_windows_left_alone(spark, tmp_path):
    ticks, stats = Topic(path=str(tmp_path / "ticks")), Topic(path=str(tmp_path / "stats"))
    messages = message_df(spark, [_payload(s, p, t) for s, p, t in SMALL_TICKS] + [b"{"])
    messages.write.parquet(ticks.path)
    # The stream saw neither A's tick of 70 nor any tick of B.
    seen = multi_window_stats(tick_df(spark, [t for t in SMALL_TICKS if t[0] == "A" and t[1] != 70.0]))
    append_batch_to_topic(M.encode_stats(seen), stats, 0)
    for changes in (True, False):
        rows = repair_stats(spark, ticks, stats)
        assert _bag(rows, STATS) == _bag(multi_window_stats(tick_df(spark)), STATS)
        revised = {(r.symbol, r.window, r.timestamp) for r in rows.where("revised").collect()}
        full = {(r.symbol, r.window, r.timestamp) for r in multi_window_stats(tick_df(spark)).collect()}
        # A's first two 30 s windows and first minute were right.
        right = {k for k in full if k[0] == "A" and k[1] in ("30s", "1m") and k[2].minute == at(0).minute + (k[2].second == 0)}
        assert revised == (full - right if changes else set())


def test_both_message_forms_hold_the_same_statistics(spark, data_dir):
    rows = stages.stats_topic_round_trip(spark, os.path.join(data_dir, "sf0.001"))
    forms = {form: Counter(map(str, rows.where(F.col("form") == form).drop("form").collect())) for form in ("flat", "nested")}
    assert forms["flat"] and forms["flat"] == forms["nested"]


def test_quarantine_holds_every_message_with_an_unreadable_field(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    want = Counter()
    for r in pq.read_table(os.path.join(folder, "tick_messages.parquet")).to_pylist():
        tick = BF.lenient_object(r["value"]) or {}
        symbol = tick.get("symbol")
        readable = {
            "symbol": isinstance(symbol, (str, int, float)) and not isinstance(symbol, bool),
            "price": BF.price(BF.as_text(tick.get("price"))) is not None,
            "timestamp": BF.instant_us(tick.get("timestamp")) is not None,
        }
        problems = tuple(name for name, ok in readable.items() if not ok)
        if problems:
            want[r["msg_offset"], r["value"], problems] += 1
    got = Counter(
        (r.msg_offset, None if r.value is None else bytes(r.value), tuple(r.problems))
        for r in stages.quarantine_tick_messages(spark, folder).collect()
    )
    assert want and got == want


def test_episodes_go_on_across_hours_and_ignore_missing_scores(spark):
    scores = [(0, 1.0), (3500, 3.0), (3500, -4.0), (3590, None), (3600, 5.0), (7300, -5.0), (7400, float("nan")),
              (7500, 0.0), (7600, 3.5), (7700, 2.9), (7800, -3.0)]
    df = spark.createDataFrame([(at(s), "A", "1m", z) for s, z in scores], ", ".join(
        ("timestamp timestamp", "symbol string", "window string", "zscore_price double")))
    got = unusual_episodes(df).select(
        *[(F.unix_seconds(c) - int(at(0).timestamp())).alias(c) for c in ("start_time", "end_time")], "ticks", "peak_zscore"
    )
    assert sorted(map(tuple, got.collect())) == [(3500, 7300, 4, 5.0), (7600, 7600, 1, 3.5), (7800, 7800, 1, -3.0)]
