"""Property tests over generated tick sets (kept small: each example runs Spark jobs)."""

from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickstats.operators import messages as M

BASE = datetime(2025, 6, 2, tzinfo=timezone.utc)

tick = st.tuples(
    st.sampled_from(["A", "B", "c d", None]),
    st.one_of(st.none(), st.floats(min_value=0.001, max_value=1e5, allow_nan=False)),
    st.integers(min_value=0, max_value=4 * 3600 * 1000),  # milliseconds after BASE
)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _df(spark, rows, shift=0.0, scale=1.0):
    data = [
        (s, None if p is None else p * scale + shift, (BASE + timedelta(milliseconds=ms)).replace(tzinfo=None))
        for s, p, ms in rows
    ]
    return spark.createDataFrame(data, "symbol string, price double, timestamp timestamp")


@SETTINGS
@given(st.lists(tick, min_size=1, max_size=40))
def test_decoding_undoes_encoding(spark, rows):
    ticks = _df(spark, rows)
    encoded = M.encode_ticks(ticks.withColumn("response_id", F.lit(1)))
    decoded = M.cast_ticks(M.decode_ticks(encoded.withColumn("msg_offset", F.lit(0).cast("long"))))
    got = sorted(map(tuple, decoded.select("symbol", "price", "timestamp").collect()), key=repr)
    assert got == sorted(map(tuple, ticks.collect()), key=repr)
