import json
import math

from pyspark.sql import functions as F

from tickstats.operators import messages as M
from tests.fixtures import at, message_df


def _quotes(spark, bodies):
    return spark.createDataFrame(
        [(i, at(i), 200, b) for i, b in enumerate(bodies)],
        "response_id long, received_at timestamp, status int, body string",
    )


# Bodies below are made up for the test: clean, odd and broken quote responses.
BODIES = [
    '{"symbol": "A", "price": "10.50"}',
    '{"symbol": "a", "price": 11, "x": 1}',
    '{"symbol": "A", "price": "abc", "timestamp": "soon"}',
    '{"symbol": "A", "price": null}',
    '{"symbol": "A"}',
    '{"code": -1, "msg": "error"}',
    '{broken',
    "",
    "<html></html>",
    "{'symbol': 'A', 'price': '1'}",
    '{"symbol": "A", "price": "1"} trailing',
    '{"symbol": "A", "price": "1", "depth": [[1.5, 2], [3, 4]]}',
]


def test_admission(spark):
    admitted = {r.response_id for r in M.admit_quotes(_quotes(spark, BODIES)).collect()}
    assert admitted == {0, 1, 2, 3, 11}
    again = M.admit_quotes(M.admit_quotes(_quotes(spark, BODIES)))
    assert {r.response_id for r in again.collect()} == admitted


def test_stamp_and_encode(spark):
    admitted = M.admit_quotes(_quotes(spark, BODIES))
    stamped = {r.response_id: r for r in M.stamp_quotes(admitted).collect()}
    assert stamped[1].symbol == "a" and stamped[1].price == "11"
    assert stamped[3].price is None
    assert stamped[2].timestamp == at(2).replace(tzinfo=None)
    encoded = {r.response_id: json.loads(r.value.decode()) for r in M.encode_ticks(M.stamp_quotes(admitted)).collect()}
    assert encoded[0] == {"symbol": "A", "price": "10.50", "timestamp": "2024-01-01T00:00:00.000000Z"}
    assert encoded[3] == {"symbol": "A", "timestamp": "2024-01-01T00:00:03.000000Z"}


def test_restamp_keeps_every_key(spark):
    admitted = M.admit_quotes(_quotes(spark, BODIES))
    out = {r.response_id: json.loads(r.value.decode()) for r in M.restamp_quotes(admitted).collect()}
    assert out[1] == {"symbol": "a", "price": 11, "x": 1, "timestamp": "2024-01-01T00:00:01.000000Z"}
    assert out[2]["timestamp"] == "2024-01-01T00:00:02.000000Z" and out[2]["price"] == "abc"
    assert out[11]["depth"] == [[1.5, 2], [3, 4]]


def test_decode_and_cast_dirty_ticks(spark):
    # Made-up tick payloads, including invalid UTF-8 bytes.
    payloads = [
        b'{"symbol":"A","price":"10.50","timestamp":"2024-01-01T00:00:01.123456+00:00"}',
        b'{"symbol":"A","price":11,"timestamp":"2024-01-01T07:00:02+07:00","x":1}',
        b'{"symbol":"A","price":"abc","timestamp":"soon"}',
        b'{"symbol":"A","price":null}',
        b'{"code":-1,"msg":"error"}',
        b"{broken",
        b'{"symbol":"\xff\xfeAB","price":" NaN "}',
        None,
    ]
    rows = M.decode_typed_ticks(message_df(spark, payloads)).orderBy("msg_offset").collect()
    assert len(rows) == len(payloads)
    assert (rows[0].symbol, rows[0].price) == ("A", 10.5)
    assert rows[0].timestamp == at(1.123456).replace(tzinfo=None)
    assert (rows[1].price, rows[1].timestamp) == (11.0, at(2).replace(tzinfo=None))
    assert (rows[2].price, rows[2].timestamp) == (None, None)
    assert rows[4].symbol is None and rows[5].symbol is None and rows[7].symbol is None
    assert rows[6].symbol == "��AB" and math.isnan(rows[6].price)


def test_stats_messages_both_forms(spark):
    # Made-up statistics messages in both forms, plus broken ones.
    payloads = [
        b'{"timestamp":"2024-01-01T00:00:30.000Z","symbol":"A","window":"30s","avg_price":20.0,"std_price":10.0}',
        b'{"timestamp":"2024-01-01T00:01:00Z","symbol":"A","windows":[{"window":"1m","avg_price":1,"std_price":NaN},{"window":"2h"}]}',
        b'{"timestamp":"2024-01-01T00:01:00Z","symbol":"A","windows":[]}',
        b'{"timestamp":"2024-01-01T00:01:00Z","symbol":"A","windows":null}',
        b'{"timestamp":"2024-',
    ]
    msgs = message_df(spark, payloads)
    decoded = M.decode_stats(msgs).orderBy("msg_offset").collect()
    assert [r.msg_offset for r in decoded] == [0, 1, 1, 4]
    assert decoded[-1].timestamp is None and decoded[-1].window is None
    assert math.isnan(decoded[1].std_price) and decoded[2].window == "2h"
    assert M.stats_entries(msgs).count() == 3
    assert M.explode_stats(msgs).count() == 2


def test_zscore_messages(spark):
    # Made-up z-score messages.
    payloads = [
        b'{"timestamp":"2024-01-01T00:00:30.000Z","symbol":"A","windows":[{"window":"30s","zscore_price":1.0},{"window":"1m","zscore_price":2.0}]}',
        b'{"timestamp":"later","symbol":"A","windows":[{"window":"2h","zscore_price":3.0}]}',
        b'{"timestamp":"2024-01-01T00:00:30Z","symbol":"A","windows":[]}',
        b'{"timestamp":"2024-01-01T00:00:30Z","symbol":"A"}',
        b"{",
    ]
    nested = M.decode_zscores(message_df(spark, payloads)).orderBy("msg_offset").collect()
    assert nested[1].timestamp is None and nested[2].windows == [] and nested[3].windows is None
    assert nested[4].symbol is None
    flat = M.explode_zscores(M.decode_zscores(message_df(spark, payloads)))
    assert flat.count() == 3


def test_restamped_payloads_are_admitted_again(spark):
    admitted = M.admit_quotes(_quotes(spark, BODIES))
    out = M.restamp_quotes(admitted).select(
        "response_id", F.col("value").cast("string").alias("body"), F.lit(None).cast("timestamp").alias("received_at")
    )
    again = M.admit_quotes(out)
    assert again.count() == out.count() == admitted.count()
    assert {r.response_id for r in again.collect()} <= set(range(len(BODIES)))


def test_white_space_may_stand_around_an_object(spark):
    """Messages of every kind with line ends and tabs around them, made up for the test, read like those without."""
    bodies = {
        "quote": b'{"symbol":"A","price":"1.5","timestamp":"2024-01-01T00:00:00Z"}',
        "flat": b'{"timestamp":"2024-01-01T00:00:00Z","symbol":"A","window":"30s","avg_price":1.5,"std_price":NaN}',
        "nested": b'{"timestamp":"2024-01-01T00:00:00Z","symbol":"A","windows":[{"window":"30s","avg_price":1.5,"std_price":0.5}]}',
        "zscore": b'{"timestamp":"2024-01-01T00:00:00Z","symbol":"A","windows":[{"window":"30s","zscore_price":1.5}]}',
    }
    around = [(b"", b""), (b"", b"\n"), (b"\r\n\t ", b""), (b"\t", b" \r\n\n")]
    readers = {
        "quote": [lambda m: M.decode_typed_ticks(m, keep=()), lambda m: M.check_ticks(m, keep=()), lambda m: M.admit_quotes(m.selectExpr("string(value) body")).selectExpr("trim(BOTH '\n\r\t ' FROM body)")],
        "flat": [lambda m: M.decode_stats(m, keep=()), lambda m: M.stats_entries(m, keep=())],
        "nested": [lambda m: M.decode_stats(m, keep=()), lambda m: M.explode_stats(m)],
        "zscore": [lambda m: M.decode_zscores(m, keep=())],
    }
    for kind, some in readers.items():
        messages = message_df(spark, [before + bodies[kind] + after for before, after in around])
        for read in some:
            rows = [str(r) for r in read(messages).collect()]
            assert len(rows) == len(around) and len(set(rows)) == 1 and "1.5" in rows[0]
    broken = message_df(spark, [bodies["quote"] + b"\n{}", b"\n[" + bodies["quote"] + b"]\n", b"\n"])
    assert all(r.symbol is None for r in M.decode_ticks(broken).collect())
