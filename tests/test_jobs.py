"""The streaming jobs over the message tables equal their batch counterparts."""

import math
import os
from collections import Counter
from datetime import datetime

import pytest

from pyspark.sql import functions as F

from tickstats.operators import messages as M
from tickstats.operators.stats import multi_window_stats
from tickstats.plans import streams
from tickstats.schemas import DEFAULT_CATALOGUE
from tickstats.sources.tables import read_table


def _bag(df, cols):
    out = Counter()
    for r in df.select(*cols).collect():
        out[tuple(("nan" if isinstance(v, float) and math.isnan(v) else round(v, 6) if isinstance(v, float) else v) for v in r)] += 1
    return out


def windows_with_late_ticks(ticks):
    """Windows (end, symbol, label) holding a tick 10 s or more behind the largest time before it.

    Times are as ``collect`` gives them; ``ticks`` carry ``msg_offset``.
    """
    newest, late = None, set()
    for r in ticks.where("timestamp IS NOT NULL").orderBy("msg_offset").collect():
        if newest is not None and (newest - r.timestamp).total_seconds() >= 10:
            late.add((r.symbol, r.timestamp))
        newest = r.timestamp if newest is None else max(newest, r.timestamp)
    ends = set()
    for symbol, t in late:
        for w in DEFAULT_CATALOGUE:
            end = (int(t.timestamp()) // w.seconds + 1) * w.seconds
            ends.add((datetime.fromtimestamp(end), symbol, w.label))
    return ends


@pytest.mark.parametrize("plan", ["moving_stats_job", "moving_stats_restart"])
def test_statistics_job_equals_backfill_outside_late_windows(spark, data_dir, plan):
    folder = os.path.join(data_dir, "sf0.001")
    ticks = M.decode_typed_ticks(read_table(spark, folder, "tick_messages"))
    late = windows_with_late_ticks(ticks)
    streamed, backfill = (
        {k: n for k, n in _bag(df, ["timestamp", "symbol", "window", "avg_price", "std_price"]).items() if k[:3] not in late}
        for df in (getattr(streams, plan)(spark, folder), multi_window_stats(ticks))
    )
    assert streamed == backfill and len(backfill) > len(late)


def test_raw_messages_pass_through_a_replayed_stream_unchanged(spark, data_dir):
    import pyarrow.parquet as pq

    folder = os.path.join(data_dir, "odd")
    rows = pq.read_table(os.path.join(folder, "tick_messages.parquet")).to_pylist()
    want = Counter((r["msg_offset"], r["value"]) for r in rows)
    got = Counter((r.msg_offset, bytes(r.value) if r.value is not None else None)
                  for r in streams.message_source(spark, folder).collect())
    assert got == want
    copied = Counter(bytes(r.value) if r.value is not None else None for r in streams.message_sink(spark, folder).collect())
    assert copied == Counter(r["value"] for r in rows)



@pytest.mark.parametrize(
    "plan,sql_name",
    [
        ("message_source", "raw_tick_messages"),
        ("message_sink", "tick_payloads"),
        ("load_restart_idempotent", "offset_zscores"),
        ("load_zscore_documents", "catalogue_zscores"),
    ],
)
def test_streamed_deliveries_match_reference_sql(spark, data_dir, plan, sql_name):
    from tests import oracle
    from tickstats.plans import batch

    folder = os.path.join(data_dir, "sf0.001")
    df = getattr(streams, plan)(spark, folder)
    with open(os.path.join(os.path.dirname(batch.__file__), "sql", f"{sql_name}.sql")) as f:
        expected = oracle.rows_of(oracle.duckdb_rows(folder, f.read()), df.columns)
    assert oracle.diff(expected, oracle.spark_rows(df, df.columns)) == []


def test_fan_out_sinks_hold_the_same_rows_and_ingest_keeps_every_message(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    delivered = streams.fan_out_ticks(spark, folder)
    cols = ["msg_offset", "symbol", "price", "timestamp"]
    by_sink = {s: _bag(delivered.where(F.col("sink") == s), cols) for s in ("folder", "topic")}
    assert by_sink["folder"] == by_sink["topic"]
    n = read_table(spark, folder, "tick_messages").count()
    assert sum(by_sink["folder"].values()) == n
    assert streams.ingest_tick_messages(spark, folder).count() == n
