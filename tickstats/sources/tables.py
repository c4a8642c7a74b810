"""Parquet tables in a folder: ``<folder>/<name>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstats.schemas import WindowSpec

# Columns of a message table: a topic export as a Kafka source yields it.
MESSAGE_COLUMNS = ("msg_offset", "broker_time", "value")


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """A table from ``folder``; with ``columns``, only those."""
    df = spark.read.parquet(table_path(folder, name))
    if columns is None:
        return df
    return df.select(*columns)


def read_ticks(spark: SparkSession, folder: str, name: str = "tick_history") -> DataFrame:
    """Typed ticks ``symbol, price, timestamp`` from an archive table."""
    return read_table(spark, folder, name, ("symbol", "price", "timestamp")).select(
        F.col("symbol").cast("string"),
        F.col("price").cast("double"),
        F.col("timestamp").cast("timestamp"),
    )


def read_catalogue(spark: SparkSession, folder: str, name: str = "window_specs") -> tuple[WindowSpec, ...]:
    """The window catalogue (``label``, ``seconds``) as plan constants, shortest first."""
    rows = read_table(spark, folder, name).select("label", "seconds").collect()  # configuration: a row for each label
    return tuple(sorted((WindowSpec(r["label"], int(r["seconds"])) for r in rows), key=lambda w: w.seconds))
