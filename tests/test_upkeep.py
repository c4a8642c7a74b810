"""Topics, boards and stores kept in order: unique ticks, latest scores, audits and backfills."""

import json
import os
from collections import defaultdict

from pyspark.sql import functions as F

from tests.fixtures import at, message_df, tick_df
from tickstats.operators.audit import audit_stats
from tickstats.operators.messages import decode_typed_ticks, decode_zscores, encode_stats, explode_zscores, stats_entries
from tickstats.operators.stats import multi_window_stats
from tickstats.plans import streams
from tickstats.schemas import DEFAULT_CATALOGUE
from tickstats.sources.tables import read_table
from tickstats.streaming.upkeep import unique_messages

LABELS = [w.label for w in DEFAULT_CATALOGUE]


def test_republished_ticks_by_brute_force(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    messages = read_table(spark, folder, "tick_messages")
    timed = {r.msg_offset for r in decode_typed_ticks(messages).where("timestamp IS NOT NULL").collect()}
    first, times = {}, {}
    for r in sorted(messages.collect(), key=lambda r: r.msg_offset):
        key = bytes(r.value) if r.msg_offset in timed else r.msg_offset
        first.setdefault(key, r.msg_offset)
        times.setdefault(key, []).append(r.broker_time)
    apart = {k for k, t in times.items() if (max(t) - min(t)).total_seconds() > 3600}  # these may come out again
    found = streams.republished_unique_ticks(spark, folder).collect()
    offsets = [r.msg_offset for r in found]
    assert len(offsets) == len(set(offsets)) and set(offsets) >= set(first.values())
    extra = set(offsets) - set(first.values())
    assert {bytes(r.value) for r in found if r.msg_offset in extra} <= {k for k in apart if isinstance(k, bytes)}


def test_copies_in_and_before_a_batch(spark):
    """Messages made up for the test, some of them no ticks."""
    tick = lambda n: f'{{"symbol":"A","price":"{n}","timestamp":"2024-01-01T00:00:00Z"}}'.encode()
    rows = message_df(spark, [tick(1), tick(2), tick(1), b"error", b"error", None, None, tick(2) + b" "])
    later = rows.where("msg_offset >= 2")
    assert sorted(r.msg_offset for r in unique_messages(rows, rows.limit(0)).collect()) == [0, 1, 3, 4, 5, 6, 7]
    assert sorted(r.msg_offset for r in unique_messages(later, rows.where("msg_offset < 4")).collect()) == [4, 5, 6, 7]
    assert unique_messages(rows.limit(0), rows).count() == 0


def test_score_board_by_brute_force(spark, odd):
    nested = decode_zscores(read_table(spark, odd, "zscore_messages"))
    flat = explode_zscores(nested, keep=("msg_offset",), with_position=True).where(F.col("window").isin(LABELS))
    best = {}
    for r in flat.where("symbol IS NOT NULL AND timestamp IS NOT NULL").collect():
        order = (r.timestamp, r.msg_offset, r.position)
        if (r.symbol, r.window) not in best or order > best[r.symbol, r.window][0]:
            best[r.symbol, r.window] = (order, r.zscore_price)
    found = {(r.symbol, r.window): (r.timestamp, r.zscore_price) for r in streams.latest_score_board(spark, odd).collect()}
    assert found == {k: (order[0], z) for k, (order, z) in best.items()} and len(found) > 20


def test_audit_names_every_kind_of_fault(spark):
    """A topic made up for the test, with figures changed, left out and added."""
    ticks = tick_df(spark)
    due = multi_window_stats(ticks)
    kept = due.where("NOT (symbol = 'B' AND window = '1m')")
    messages = [bytes(r.value) for r in encode_stats(kept).collect()]
    message = lambda **fields: json.dumps({"timestamp": "2024-01-01T00:00:30Z", "symbol": "A", "window": "30s"} | fields).encode()
    messages += [message(avg_price=20.0, std_price=11.0), message(avg_price=20.0, std_price=10.00000001)]  # the last one counts
    messages += [message(symbol="B", avg_price=5.0001, std_price=0.0), message(window="2h", avg_price=1.0), message(symbol=None, avg_price=1.0)]
    messages += [message(timestamp="2024-01-01T00:01:30Z", avg_price=45.0)]  # no deviation
    found = audit_stats(ticks, stats_entries(message_df(spark, messages), with_position=True)).collect()
    faults = {(r.symbol, r.window, r.timestamp.second, r.problem) for r in found}
    assert faults == {("B", "1m", 0, "missing"), ("B", "30s", 30, "different"), ("A", "2h", 30, "unexpected"), ("A", "30s", 30, "different")}
    assert all((r.avg_price is None) == (r.problem == "missing") and (r.due_avg is None) == (r.problem == "unexpected") for r in found)
