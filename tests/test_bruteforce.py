"""Spark operators against plain-Python restatements on the dirty sample tables."""

import math
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import bruteforce as BF
from tickstats.plans import batch


def _table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _us(ts):
    return None if ts is None else int(ts.timestamp() * 1_000_000) if ts.tzinfo else None


def _key(v):
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else round(v, 6)
    return v


def _spark_us(col):
    return F.unix_micros(F.col(col)).alias(col)


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_admission_matches_strict_json(spark, folder):
    rows = _table(folder, "quote_responses")
    want = {r["response_id"] for r in rows if (o := BF.strict_object(r["body"])) and "symbol" in o and "price" in o}
    got = {r.response_id for r in batch.admitted_quotes(spark, folder).collect()}
    assert got == want


def test_stamped_quotes(spark, folder):
    rows = {r["response_id"]: r for r in _table(folder, "quote_responses")}
    got = batch.stamped_quotes(spark, folder).select("response_id", "symbol", "price", _spark_us("timestamp")).collect()
    for r in got:
        body = BF.strict_object(rows[r.response_id]["body"])
        assert r.symbol == BF.as_text(body["symbol"])
        if isinstance(body["price"], str) or body["price"] is None:
            assert r.price == body["price"]
        else:
            assert float(r.price) == float(body["price"])
        assert r.timestamp == _us(rows[r.response_id]["received_at"])


def test_typed_ticks(spark, folder):
    want = Counter()
    for r in _table(folder, "tick_messages"):
        o = BF.lenient_object(r["value"]) or {}
        p = o.get("price")
        p = float(p) if isinstance(p, (int, float)) and not isinstance(p, bool) else BF.price(p)
        want[(r["msg_offset"], o.get("symbol") if isinstance(o.get("symbol"), str) else None, _key(p),
              BF.instant_us(o.get("timestamp")))] += 1
    got = Counter(
        (r.msg_offset, r.symbol, _key(r.price), r.timestamp)
        for r in batch.typed_ticks(spark, folder).select("msg_offset", "symbol", "price", _spark_us("timestamp")).collect()
    )
    assert got == want


def test_scores_from_published_stats(spark, folder):
    entries = defaultdict(list)
    for ts, sym, win, avg, std in BF.stats_entries(r["value"] for r in _table(folder, "stats_messages")):
        if ts is not None and sym is not None and win in BF.CATALOGUE:
            entries[(sym, win, ts)].append((avg, std))
    want = Counter()
    for t in _table(folder, "tick_history"):
        if t["symbol"] is None or t["timestamp"] is None:
            continue
        us = _us(t["timestamp"])
        for win, d in BF.CATALOGUE.items():
            end = us - us % (d * 1_000_000)
            for avg, std in entries.get((t["symbol"], win, end), []):
                want[(us, t["symbol"], win, _key(BF.zscore(t["price"], avg, std)))] += 1
    got = Counter(
        (r.timestamp, r.symbol, r.window, _key(r.zscore_price))
        for r in batch.scores_from_published_stats(spark, folder).select(
            _spark_us("timestamp"), "symbol", "window", "zscore_price"
        ).collect()
    )
    assert got == want


def test_regrouped_published_stats(spark, folder):
    groups = defaultdict(list)
    for ts, sym, win, avg, std in BF.stats_entries(r["value"] for r in _table(folder, "stats_messages")):
        groups[(ts, sym)].append((win, avg, std))

    def num(v):
        return (0, 0.0) if v is None else ((2, 0.0) if math.isnan(v) else (1, v))

    def order(e):
        win, avg, std = e
        rank = list(BF.CATALOGUE).index(win) if win in BF.CATALOGUE else (6 if win is not None else 7)
        return (rank, win or "", num(avg), num(std))

    want = {k: [tuple(map(_key, e)) for e in sorted(v, key=order)] for k, v in groups.items()}
    got = {
        (r.timestamp, r.symbol): [tuple(map(_key, (e.window, e.avg_price, e.std_price))) for e in r.windows]
        for r in batch.regrouped_published_stats(spark, folder).select(_spark_us("timestamp"), "symbol", "windows").collect()
    }
    assert got == want


def test_zscore_messages_flattened(spark, folder):
    want = Counter()
    for r in _table(folder, "zscore_messages"):
        o = BF.lenient_object(r["value"])
        if o is None:
            continue
        for e in o.get("windows") or []:
            if e.get("window") in BF.CATALOGUE:
                want[(BF.instant_us(o.get("timestamp")), o.get("symbol"), e.get("window"), _key(BF._num(e.get("zscore_price"))))] += 1
    got = Counter(
        (r.timestamp, r.symbol, r.window, _key(r.zscore_price))
        for r in batch.catalogue_zscores(spark, folder).select(_spark_us("timestamp"), "symbol", "window", "zscore_price").collect()
    )
    assert got == want
