"""Corrections for statistics that were published before all their ticks had come.

The statistics stream drops ticks that are too late for their window.  Once
they lie in the tick topic, the windows they belong to are published anew.
"""

from __future__ import annotations

import time
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstats.operators.messages import decode_typed_ticks, encode_stats, stats_entries
from tickstats.operators.stats import multi_window_stats
from tickstats.schemas import DEFAULT_CATALOGUE, WindowSpec
from tickstats.session import new_run_dir
from tickstats.sources.sinks import append_batch_to_topic
from tickstats.sources.topics import Topic, read_topic_table

_KEY = ("timestamp", "symbol", "window")


def latest_stats(spark: SparkSession, stats: Topic) -> DataFrame:
    """Each window's latest published figures, with ``broker_time``, when they were published."""
    return _latest(stats_entries(read_topic_table(spark, stats), keep=("broker_time",)))


def _latest(entries: DataFrame) -> DataFrame:
    """Each window's entry with the largest ``broker_time``; taken column by column, as Spark would sort for a struct."""
    figures = [F.max_by(c, "broker_time").alias(c) for c in ("avg_price", "std_price")]
    return entries.groupBy(*_KEY).agg(F.max("broker_time").alias("broker_time"), *figures)


def repair_stats(
    spark: SparkSession, ticks: Topic, stats: Topic, catalogue: Iterable[WindowSpec] = DEFAULT_CATALOGUE
) -> DataFrame:
    """Publish anew each window whose figures lack ticks of the topic, or that never appeared.

    Returns every window's latest figures, ``revised`` where they were
    published now.  Figures that differ by rounding alone are left as they
    are.  A folder topic must have been written by
    :func:`tickstats.sources.sinks.topic_sink`: Spark's own file sink hides
    files that others add to its folder.

    The figures published before are decoded once and kept in the session's
    shared checkpoint folder; afterwards only later messages are decoded.
    """
    started_us = time.time_ns() // 1000
    before = f"{new_run_dir(spark, 'published-stats')}/latest"
    latest_stats(spark, stats).write.parquet(before)
    published_before = spark.read.parquet(before)
    full = multi_window_stats(decode_typed_ticks(read_topic_table(spark, ticks), keep=()), catalogue)
    full, known = full.alias("full"), published_before.alias("known")
    same_window = [F.col(f"full.{k}").eqNullSafe(F.col(f"known.{k}")) for k in _KEY]
    published = F.col("known.broker_time").isNotNull() & _same("avg_price") & _same("std_price")
    changed = full.join(known, same_window, "left").where(~published).select("full.*")
    append_batch_to_topic(encode_stats(changed), stats, -started_us)
    revised = F.unix_micros("broker_time") >= started_us
    later = stats_entries(read_topic_table(spark, stats).where(revised), keep=("broker_time",))
    return _latest(published_before.unionByName(later)).withColumn("revised", revised).drop("broker_time")


def _same(name: str) -> Column:
    """Equal up to the rounding that another order of the same ticks can give."""
    now, before = F.col(f"full.{name}"), F.col(f"known.{name}")
    rounding = (F.abs("known.avg_price") + F.abs("known.std_price")) * 1e-10
    return now.eqNullSafe(before) | F.coalesce(F.abs(now - before) <= rounding, F.lit(False))
