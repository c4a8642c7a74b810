"""Price bars and peers against plain Python, on the tick tables and on small made-up ones."""

import math
import os
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from tests.fixtures import at
from tickstats.operators.candles import price_candles
from tickstats.operators.messages import decode_typed_ticks
from tickstats.operators.peers import price_peers
from tickstats.operators.shifts import level_shifts
from tickstats.plans import batch
from tickstats.schemas import DEFAULT_CATALOGUE
from tickstats.sources.tables import read_table, read_ticks

BARS = ("timestamp", "symbol", "window", "open_price", "high_price", "low_price", "close_price", "ticks")


def test_candles_by_brute_force(spark, odd):
    ticks = decode_typed_ticks(read_table(spark, odd, "tick_messages")).withColumn("us", F.unix_micros("timestamp")).collect()
    windows = defaultdict(list)
    for t in ticks:
        if t.us is not None and t.price is not None and math.isfinite(t.price):
            for w in DEFAULT_CATALOGUE:
                windows[(t.us // w.micros + 1) * w.micros, t.symbol, w.label].append((t.us, t.msg_offset, t.price))
    expected = set()
    for key, own in windows.items():
        prices = [p for _, _, p in own]
        expected.add((*key, min(own)[2], max(prices), min(prices), max(own)[2], len(own)))
    found = batch.topic_candles(spark, odd).withColumn("timestamp", F.unix_micros("timestamp"))
    assert found.columns == list(BARS)
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(expected) > 1000 and set(rows) == expected


def test_longer_bars_are_made_of_shorter_ones(spark, sf001):
    bars = batch.topic_candles(spark, sf001)
    hour = F.ceil(F.unix_micros("timestamp") / 3_600_000_000)
    highs = bars.groupBy("symbol", hour.alias("hour")).pivot("window", ["30s", "5m", "1h"]).agg(F.max("high_price"))
    assert highs.where("`30s` != `1h` OR `5m` != `1h`").count() == 0


def test_bars_of_no_ticks(spark):
    none = spark.createDataFrame([("A", float("nan"), at(0), 1), ("A", None, at(0), 2), ("A", 1.0, None, 3)], "symbol string, price double, timestamp timestamp, msg_offset long")
    assert price_candles(none).count() == 0


def test_offsets_order_ticks_of_one_time(spark):
    rows = [("A", 5.0, at(0), 7), ("A", 9.0, at(0), -2), ("A", 1.0, at(0), 2**63 - 1), ("A", 4.0, at(0), None), ("B", 3.0, at(0), 5), ("B", 2.0, at(1), 1)]
    bars = price_candles(spark.createDataFrame(rows, "symbol string, price double, timestamp timestamp, msg_offset long")).collect()
    assert len(bars) == 12 and {(r.symbol, r.open_price, r.close_price, r.ticks) for r in bars} == {("A", 4.0, 1.0, 4), ("B", 3.0, 2.0, 2)}


def expected_peers(ticks, peers, least_hours):
    hours = defaultdict(list)
    for t in ticks:
        if t.symbol is not None and t.us is not None and t.price is not None and math.isfinite(t.price):
            hours[t.symbol, t.us // 3_600_000_000].append(t.price)
    means = {k: sum(v) / len(v) for k, v in hours.items()}
    changes = defaultdict(dict)
    for (symbol, hour), mean in means.items():
        if (symbol, hour - 1) in means:
            rise = mean - means[symbol, hour - 1]
            changes[symbol][hour] = 0.0 if abs(rise) < 1e-12 * abs(mean) else rise
    out = {}
    for a in changes:
        found = []
        for b in changes:
            common = sorted(changes[a].keys() & changes[b].keys())
            x, y = ([changes[s][h] for h in common] for s in (a, b))
            if a != b and len(common) >= least_hours and len(set(x)) > 1 and len(set(y)) > 1:
                found.append((-float(np.corrcoef(x, y)[0, 1]), b.encode(), len(common)))
        out[a] = sorted(found)[:peers]
    return {k: v for k, v in out.items() if v}


def test_peers_by_brute_force(spark, sf001, monkeypatch):
    monkeypatch.setattr("tickstats.operators.peers.BLOCK", 10)  # several blocks
    ticks = read_ticks(spark, sf001)
    expected = expected_peers(ticks.withColumn("us", F.unix_micros("timestamp")).collect(), 10, 24)
    found = defaultdict(list)
    for r in batch.archive_peers(spark, sf001).orderBy("symbol", "rank").collect():
        found[r.symbol].append(r)
    assert found.keys() == expected.keys() and len(found) > 5
    for symbol, rows in found.items():
        assert [r.rank for r in rows] == list(range(1, len(expected[symbol]) + 1))
        for r, (correlation, _, _) in zip(rows, expected[symbol]):
            assert math.isclose(r.correlation, -correlation, abs_tol=1e-9)
        assert {(r.peer.encode(), r.hours) for r in rows} == {(p, n) for _, p, n in expected[symbol]}


def expected_shifts(prices, history, slack, threshold):
    """The sums computed step by step; ``prices`` has one for each window in a row."""
    found = []
    for direction in (1, -1):
        gathered, start, first, last, peak = 0.0, None, None, None, 0.0
        for i, price in enumerate(prices):
            before = prices[max(0, i - history) : i]
            if len(before) < 12 or np.std(before) == 0:
                continue
            gathered = max(0.0, gathered + direction * (price - np.mean(before)) / np.std(before, ddof=1) - slack)
            if gathered > 0:
                start, last, peak = (i if start is None else start), i, max(peak, gathered)
                first = i if first is None and gathered > threshold else first
            if gathered == 0 or i == len(prices) - 1:
                found += [(direction, start, first, last, round(peak, 6))] if first is not None else []
                start, first, last, peak = None, None, None, 0.0
    return sorted(found)


def test_level_shifts_by_brute_force(spark):
    rng = np.random.default_rng(4)
    prices = rng.normal(100, 1, 400)
    prices[150:] += 8
    prices[300:] -= 12
    prices[50] = 112  # a single odd price is no shift
    rows = [("A", float(p), at(i * 300 + 10)) for i, p in enumerate(prices)] + [("B", 5.0, at(i * 300)) for i in range(60)]
    found = level_shifts(spark.createDataFrame(rows, "symbol string, price double, timestamp timestamp"), history=60, threshold=20.0)
    place = lambda c: ((F.unix_seconds(c) - int(at(0).timestamp())) / 300 - 1).cast("int")
    got = found.select("symbol", "direction", place("start_time"), place("found_time"), place("end_time"), F.round("peak", 6)).collect()
    expected = expected_shifts(prices, 60, 1.0, 20.0)
    assert sorted(tuple(r)[1:] for r in got) == expected and {r.symbol for r in got} == {"A"}
    assert [d for d, *_ in expected] == [-1, 1] and {s for _, s, *_ in expected} == {150, 300}


def test_scaled_prices_have_the_same_peers(spark):
    rng = np.random.default_rng(3)
    steps = rng.normal(size=(4, 40)).cumsum(axis=1)
    steps[3] = 5.0  # a constant price has no peers
    rows = [(f"S{s}", float(p), at(h * 3600)) for s, series in enumerate(steps) for h, p in enumerate(series)]
    rows += [("S0 scaled", float(p) * 1e6 + 7, at(h * 3600)) for h, p in enumerate(steps[0])]
    found = price_peers(spark.createDataFrame(rows, "symbol string, price double, timestamp timestamp"))
    first = {r.symbol: r for r in found.where("rank = 1").collect()}
    assert first.keys() == {"S0", "S0 scaled", "S1", "S2"}
    assert first["S0"].peer == "S0 scaled" and math.isclose(first["S0"].correlation, 1, abs_tol=1e-9) and first["S0"].hours == 39
    assert price_peers(spark.createDataFrame([], "symbol string, price double, timestamp timestamp")).count() == 0
