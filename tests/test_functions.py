import math

from pyspark.sql import functions as F

from tickstats.functions import parse_instant, parse_price, zscore
from tests.fixtures import at


def test_price_text(spark):
    cases = {
        " 12.5 ": 12.5, "NaN": "nan", "Infinity": math.inf, "-Infinity": -math.inf, "-1.0": -1.0, "0": 0.0,
        "1e3": 1000.0, "abc": None, "": None, "1,204.5": None, "--": None, "n/a": None, "1d": None, "12.5f": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "p string").select("p", parse_price("p").alias("d"))
    got = {r.p: r.d for r in df.collect()}
    for text, want in cases.items():
        if want == "nan":
            assert math.isnan(got[text])
        else:
            assert got[text] == want, text


def test_instant_text_is_zone_independent(spark):
    cases = {
        "2025-06-02T00:00:02.606236+00:00": at(0).replace(year=2025, month=6, day=2, second=2, microsecond=606236),
        "2025-06-02T07:00:02+07:00": at(0).replace(year=2025, month=6, day=2, second=2),
        "2025-06-02T00:00:02Z": at(0).replace(year=2025, month=6, day=2, second=2),
        "2025-06-02 00:00:02": at(0).replace(year=2025, month=6, day=2, second=2),
        "2025-06-01T19:00:02-05:00": at(0).replace(year=2025, month=6, day=2, second=2),
        "soon": None, "9999999999": None, "": None, "2025-06-31T00:00:00Z": None, "2025-13-41T25:61:00": None,
        "2025-06-02": None, "2025-06-02T00:00:02.1234567Z": None,
    }
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([(k,) for k in cases], "t string").select(
            "t", F.unix_micros(parse_instant("t")).alias("us")
        )
        got = {r.t: r.us for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    for text, want in cases.items():
        expect = None if want is None else int(want.timestamp() * 1_000_000)
        assert got[text] == expect, text


def test_zscore_edges(spark):
    rows = [
        (12.0, 10.0, 2.0, 1.0), (12.0, 10.0, 0.0, 0.0), (12.0, 10.0, -1.0, 0.0), (12.0, 10.0, None, 0.0),
        (None, 10.0, 2.0, None), (None, 10.0, 0.0, 0.0), (12.0, None, 2.0, None), (12.0, 10.0, float("nan"), "nan"),
    ]
    df = spark.createDataFrame([r[:3] for r in rows], "price double, avg double, std double")
    got = [r.z for r in df.select(zscore("price", "avg", "std").alias("z")).collect()]
    for (_, _, _, want), z in zip(rows, got):
        if want == "nan":
            assert math.isnan(z)
        else:
            assert z == want
