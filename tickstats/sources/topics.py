"""Message topics: a Kafka topic, or a folder of Parquet files with the same columns.

A folder topic holds ``msg_offset, broker_time, value`` rows, the columns a
Kafka source yields as ``offset, timestamp, value``.  Both read as a stream
of the same shape, so every job runs unchanged against either.  Kafka needs
the ``spark-sql-kafka`` package on the classpath; connection settings come
from the caller's options only.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstats.schemas import MESSAGE


@dataclass(frozen=True)
class Topic:
    """Where messages live.

    ``path`` names a folder topic; ``name`` with ``options`` (at least
    ``kafka.bootstrap.servers``) names a Kafka topic.
    """

    path: str | None = None
    name: str | None = None
    options: dict = field(default_factory=dict)

    @property
    def is_kafka(self) -> bool:
        return self.path is None


def read_messages(
    spark: SparkSession,
    topic: Topic,
    starting: str = "earliest",
    fail_on_data_loss: bool = True,
    max_per_trigger: int | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """A topic as a stream of ``msg_offset, broker_time, value``.

    ``starting`` is the caller's choice of first position: ``earliest`` or
    ``latest`` (or a JSON offset map for Kafka).  A restarted query resumes
    from its checkpoint instead.  A folder has no offsets, so ``latest`` skips
    the files present at the first start; ``checkpoint``, the query's own,
    says beside which folder to note them.
    ``max_per_trigger`` bounds the records of a micro-batch.  A folder's files
    are taken whole: as many as hold so many records at the size of the
    largest one present, but always one.  ``fail_on_data_loss=False`` lets a job skip offsets
    the broker has already deleted instead of stopping.
    """
    if topic.is_kafka:
        reader = (
            spark.readStream.format("kafka")
            .options(**topic.options)
            .option("subscribe", topic.name)
            .option("startingOffsets", starting)
            .option("failOnDataLoss", str(fail_on_data_loss).lower())
        )
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
        return reader.load().select(
            F.col("offset").alias("msg_offset"),
            F.col("timestamp").alias("broker_time"),
            F.col("value"),
        )
    if starting not in ("earliest", "latest"):
        raise ValueError("a folder topic starts at 'earliest' or 'latest'")
    reader = spark.readStream.schema(MESSAGE).option("ignoreMissingFiles", str(not fail_on_data_loss).lower())
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", _files_within(spark, topic, max_per_trigger))
    messages = reader.parquet(topic.path)
    if starting == "earliest":
        return messages
    if checkpoint is None:
        raise ValueError("a folder topic read from 'latest' needs the query's checkpoint")
    written_us, files = _first_position(spark, topic, checkpoint)
    later = F.expr(_WRITTEN_US) > written_us
    # Storage may keep times in whole seconds, so a file as old as the latest one counts unless it was there.
    beside = (F.expr(_WRITTEN_US) == written_us) & ~F.expr(_FILE).isin(files)
    return messages.where(later | beside).select(*MESSAGE.fieldNames())


# When the file that holds a record was written, in epoch microseconds, and which it is.
_WRITTEN_US = "unix_micros(_metadata.file_modification_time)"
_FILE = "_metadata.file_path"


def _present(spark: SparkSession, topic: Topic) -> DataFrame:
    """``file, written_us, records`` of every file a folder topic has."""
    records = spark.read.schema(MESSAGE).parquet(topic.path)
    return records.groupBy(F.expr(_FILE).alias("file"), F.expr(_WRITTEN_US).alias("written_us")).agg(F.count("*").alias("records"))


def _files_within(spark: SparkSession, topic: Topic, records: int) -> int:
    largest = _present(spark, topic).agg(F.max("records")).first()[0] or 1
    return max(1, records // largest)


def _first_position(spark: SparkSession, topic: Topic, checkpoint: str) -> tuple[int, list[str]]:
    """When a folder topic's latest files were written and which they are, as of the first start on ``checkpoint``."""
    noted = f"{checkpoint}-start/{hashlib.sha256(topic.path.encode()).hexdigest()[:16]}"
    position = spark.read.schema("written_us long, files array<string>")
    try:
        row = position.parquet(noted).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        row = None
    if row is None:
        latest = _present(spark, topic).groupBy("written_us").agg(F.collect_list("file").alias("files")).orderBy(F.desc("written_us"))
        latest.limit(1).write.mode("append").parquet(noted)
        row = position.parquet(noted).first()
    return (row["written_us"], row["files"]) if row else (0, [])


def read_topic_table(spark: SparkSession, topic: Topic) -> DataFrame:
    """A folder topic's current contents as a batch table."""
    if topic.is_kafka:
        return (
            spark.read.format("kafka")
            .options(**topic.options)
            .option("subscribe", topic.name)
            .load()
            .select(F.col("offset").alias("msg_offset"), F.col("timestamp").alias("broker_time"), "value")
        )
    return spark.read.schema(MESSAGE).parquet(topic.path)
