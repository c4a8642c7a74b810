"""Rules that only show on rows the archives seldom hold."""

from pyspark.sql import functions as F

from tickstats.functions.text import is_json_object, json_object
from tickstats.operators.messages import admit_quotes, decode_ticks
from tickstats.operators.stats import window_stats
from tickstats.schemas import WindowSpec
from tickstats.sources.sinks import Collection, read_documents, read_routed, route_batch, upsert_documents
from tickstats.sources.tables import read_catalogue
from tickstats.streaming.replay import TopicFeed


def steady_ticks(spark):
    """Symbols whose price never changes, their ticks spread over several partitions."""
    return spark.range(4000, numPartitions=16).select(
        F.concat(F.lit("S"), F.col("id") % 5).alias("symbol"),
        (F.lit(0.1) + (F.col("id") % 5) * F.lit(0.7)).alias("price"),
        F.timestamp_seconds(F.lit(1_748_822_400) + (F.col("id") * 7919) % 7200).alias("timestamp"),
    )


def test_nan_prices_still_spread(spark):
    rows = [("A", x, 60 * i) for i, x in enumerate([1.0, float("nan")])]
    ticks = spark.createDataFrame(rows, "symbol string, price double, t long").select("symbol", "price", F.timestamp_seconds("t").alias("timestamp"))
    assert window_stats(ticks, WindowSpec("1h", 3600)).where("isnan(std_price)").count() == 1


# Deliberately broken text, made up for the test.
BROKEN = ['{"symbol":"A","price":"1"}{"x":1}', '{"symbol":"A","price":"1"} x', "{'symbol':'A','price':'1'}", '{"symbol":"A","price":"1"},{"x":1}', "[1]", "", None]


def test_only_a_whole_json_object_counts(spark):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([*BROKEN, '{"symbol":"A","price":"1"}'])], "msg_offset int, body string")
    assert [r.msg_offset for r in admit_quotes(rows).collect()] == [len(BROKEN)]
    read = decode_ticks(rows.withColumn("value", F.encode("body", "UTF-8")))
    assert [r.msg_offset for r in read.where("symbol is not null or price is not null").collect()] == [len(BROKEN)]


def test_bare_special_numbers_are_read_but_not_standard(spark):
    row = spark.createDataFrame([('{"a": NaN, "b": [-Infinity], "c": "x:NaN,"}',)], "t string")
    assert row.select(is_json_object("t"), json_object("t")).first() == (False, {"a": '"NaN"', "b": '["-Infinity"]', "c": "x:NaN,"})


def test_a_catalogue_may_have_many_labels(spark, tmp_path):
    labels = [(f"{i}m", 60 * i) for i in range(1, 101)]
    spark.createDataFrame(labels, "label string, seconds long").write.parquet(f"{tmp_path}/window_specs.parquet")
    assert len(read_catalogue(spark, str(tmp_path))) == 100


def test_one_destination_is_read_once(spark, tmp_path):
    rows = spark.createDataFrame([("30s", 1.0), ("1m", 2.0), ("2h", 3.0)], "window string, zscore_price double")
    target = Collection(f"{tmp_path}/all")
    assert read_routed(spark, target, ["30s", "1m"], ["zscore_price"]) is None
    route_batch(rows, target, ["30s", "1m", "5m"])
    found = read_routed(spark, target, ["30s", "1m", "5m"], ["zscore_price"]).collect()
    assert sorted(map(tuple, found)) == [("1m", 2.0), ("30s", 1.0)]


def test_the_last_upsert_wins_after_a_new_checkpoint(spark, tmp_path):
    target = Collection(f"{tmp_path}/docs")
    for batch, value in ((7, 1.0), (0, 2.0)):
        upsert_documents(spark.createDataFrame([(1, value)], "k int, v double"), target, ["k"], batch_id=batch)
    assert [tuple(r) for r in read_documents(spark, target, ["k"]).collect()] == [(1, 2.0)]


def test_a_replayed_slice_appears_whole(spark, tmp_path):
    feed = TopicFeed(spark, spark.range(100, numPartitions=20), f"{tmp_path}/topic", "id", slices=2)
    feed.publish(0)
    first = spark.read.parquet(f"{tmp_path}/topic/slice=0").count()
    feed.publish(1)
    assert 0 < first < 100 and spark.read.parquet(f"{tmp_path}/topic").count() == 100
