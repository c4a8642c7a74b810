"""Sinks: message topics, console, document collections, routed and fanned-out delivery.

Streaming writers always take an explicit, stable ``checkpoint`` location:
offsets, state and the file sink's commit log live there, so a restarted job
resumes where it stopped without repeating or losing rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickstats.sources.topics import Topic

# Placeholder a destination template uses for the window label.
LABEL_FIELD = "{window}"


@dataclass(frozen=True)
class Collection:
    """A document collection.

    With ``format="mongodb"`` documents go through the MongoDB Spark
    connector (it must be on the classpath); ``options`` carry the connection
    URI, database and credentials, always from the caller.  Otherwise
    ``path`` is a folder written in ``format`` (``parquet`` or ``json``).
    ``name`` may contain ``{window}`` to make one collection per label.
    """

    name: str
    format: str = "parquet"
    options: dict = field(default_factory=dict)

    def for_label(self, label: str) -> "Collection":
        return Collection(self.name.replace(LABEL_FIELD, label), self.format, self.options)

    @property
    def splits_by_label(self) -> bool:
        return LABEL_FIELD in self.name

    @property
    def label_partitioned(self) -> bool:
        """A folder template ending in ``window={window}``: one partitioned write serves every label."""
        return self.format != "mongodb" and self.name.rstrip("/").endswith("/window=" + LABEL_FIELD)

    @property
    def base(self) -> str:
        return self.name.rstrip("/").rsplit("/", 1)[0]


# ---------------------------------------------------------------- topics


def message_writer(df: DataFrame, topic: Topic, checkpoint: str, trigger: dict | None = None):
    """An append-mode writer of the ``value`` column (plus offsets for folder topics)."""
    if topic.is_kafka:
        writer = (
            df.select("value").writeStream.format("kafka").options(**topic.options).option("topic", topic.name)
        )
    else:
        cols = [c for c in ("msg_offset", "broker_time", "value") if c in df.columns]
        out = df.select(*cols) if cols else df.select("value")
        if "msg_offset" not in out.columns:
            out = out.withColumn("msg_offset", F.lit(None).cast("long"))
        if "broker_time" not in out.columns:
            out = out.withColumn("broker_time", F.current_timestamp())
        writer = out.select("msg_offset", "broker_time", "value").writeStream.format("parquet").option(
            "path", topic.path
        )
    writer = writer.outputMode("append").option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer


def write_messages(df: DataFrame, topic: Topic, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start appending a stream's JSON payloads to a topic; each payload lands once per checkpoint."""
    return message_writer(df, topic, checkpoint, trigger).start()


def show_on_console(df: DataFrame, checkpoint: str, rows: int) -> StreamingQuery:
    """Start a debugging copy of a stream on the console, rows shown untruncated.

    Binary payload columns are shown as their UTF-8 text.  Only the ``rows``
    shown of a micro-batch reach the driver, however large it is.
    """
    shown = [
        F.col(f.name).cast("string").alias(f.name) if f.dataType.typeName() == "binary" else F.col(f.name)
        for f in df.schema.fields
    ]

    def show(batch: DataFrame, batch_id: int) -> None:
        batch.write.format("console").mode("append").option("truncate", "false").option("numRows", rows).save()

    return df.select(*shown).writeStream.foreachBatch(show).option("checkpointLocation", checkpoint).start()


def append_batch_to_topic(batch: DataFrame, topic: Topic, batch_id: int) -> None:
    """Write one micro-batch's messages; a folder topic overwrites that batch's slot.

    Re-running a batch id replaces what it wrote before, so a retried
    ``foreachBatch`` call cannot duplicate messages in a folder topic.  Kafka
    delivery is at-least-once.
    """
    if topic.is_kafka:
        batch.select("value").write.format("kafka").options(**topic.options).option("topic", topic.name).save()
        return
    cols = [c for c in ("msg_offset", "broker_time", "value") if c in batch.columns]
    out = batch.select(*cols)
    if "msg_offset" not in out.columns:
        out = out.withColumn("msg_offset", F.lit(None).cast("long"))
    if "broker_time" not in out.columns:
        out = out.withColumn("broker_time", F.current_timestamp())
    (
        out.select("msg_offset", "broker_time", "value", F.lit(batch_id).cast("long").alias("batch_id"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(topic.path)
    )


# ---------------------------------------------------------------- documents


def write_documents(df: DataFrame, target: Collection, mode: str = "append") -> None:
    """Write rows as documents of one collection, one document per row."""
    if target.format == "mongodb":
        df.write.format("mongodb").mode(mode).options(**target.options).option("collection", target.name).save()
        return
    df.write.mode(mode).options(**target.options).format(target.format).save(target.name)


def upsert_documents(df: DataFrame, target: Collection, key: Sequence[str], batch_id: int | None = None) -> None:
    """Write documents under a deterministic id built from ``key``.

    MongoDB replaces the document with the same ``_id``.  A folder collection
    keeps every delivery (tagged with ``batch_id``) and resolves the latest
    per id on read (:func:`read_documents`), so a replayed message or a
    retried batch replaces its documents instead of adding new ones.
    """
    doc_id = F.concat_ws(":", *[F.col(k).cast("string") for k in key])
    docs = df.withColumn("_id", doc_id)
    if target.format == "mongodb":
        (
            docs.write.format("mongodb")
            .mode("append")
            .options(**target.options)
            .option("collection", target.name)
            .option("operationType", "replace")
            .option("idFieldList", "_id")
            .option("upsertDocument", "true")
            .save()
        )
        return
    # Time orders deliveries across checkpoints, whose batch ids start again at 0.
    tag = F.unix_micros(F.current_timestamp())
    docs.withColumn("_delivery", tag).write.mode("append").format(target.format).save(target.name)


def read_documents(spark, target: Collection, key: Sequence[str] | None = None) -> DataFrame:
    """A folder collection read back; with ``key``, only the latest delivery of each id."""
    reader = spark.read.format(target.format)
    docs = reader.load(target.name)
    if key is None:
        return docs
    latest = docs.groupBy("_id").agg(F.max_by(F.struct(*[c for c in docs.columns]), F.col("_delivery")).alias("_d"))
    return latest.select("_d.*").drop("_id", "_delivery")


# ---------------------------------------------------------------- routing


def route_batch(batch: DataFrame, target: Collection, labels: Sequence[str], batch_id: int | None = None) -> list[str]:
    """Deliver one batch of flat rows to one destination per label present.

    With a ``{window}`` template each label present gets its own
    destination and absent labels get none.  Folder destinations are
    partitioned by batch id and overwritten per batch, so a retried batch
    replaces its rows; MongoDB collections are upserted on
    (``msg_offset``, ``position``) when the rows carry them.  Returns the
    labels written.
    """
    rows = batch.where(F.col("window").isin(list(labels)))
    if not target.splits_by_label:
        _deliver(rows, target, batch_id)
        return [target.name]
    if target.label_partitioned:
        # One job writes every label present into base/window=<label>/; absent
        # labels get no folder.  Retrying a batch id replaces its files.
        keys = ["window"] + ([] if batch_id is None else ["batch_id"])
        out = rows if batch_id is None else rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
        (
            out.write.mode("append" if batch_id is None else "overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*keys)
            .format(target.format)
            .save(target.base)
        )
        return list(labels)
    rows = rows.persist()
    try:
        # At most one row per catalogue label comes back to the driver.
        present = [r["window"] for r in rows.select("window").distinct().collect()]
        for label in sorted(present):
            _deliver(rows.where(F.col("window") == label), target.for_label(label), batch_id)
        return present
    finally:
        rows.unpersist()


def read_routed(spark, target: Collection, labels: Sequence[str], columns: Sequence[str]) -> DataFrame | None:
    """Every destination of a routed delivery read back, with ``dest`` = its label.

    Returns None when no destination exists.
    """
    if target.label_partitioned or not target.splits_by_label:
        docs = _read_if_there(spark, target, target.base if target.label_partitioned else target.name)
        if docs is None:
            return None
        return docs.where(F.col("window").isin(list(labels))).select(
            F.col("window").cast("string").alias("dest"), *[F.col(c) for c in columns]
        )
    found = {label: _read_if_there(spark, target, target.for_label(label).name) for label in labels}
    parts = [df.select(F.lit(label).alias("dest"), *columns) for label, df in found.items() if df is not None]
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _read_if_there(spark, target: Collection, path: str) -> DataFrame | None:
    """A folder of documents, or None where no delivery has made it."""
    try:
        return spark.read.format(target.format).load(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


# Columns that identify a z-score document for upserts, when the rows carry them.
DOCUMENT_KEY = ("msg_offset", "position")


def _deliver(rows: DataFrame, target: Collection, batch_id: int | None) -> None:
    if target.format == "mongodb":
        if all(k in rows.columns for k in DOCUMENT_KEY):
            # Replaces on a deterministic id, so a retried batch cannot duplicate documents.
            upsert_documents(rows, target, DOCUMENT_KEY, batch_id)
        else:
            write_documents(rows, target)
        return
    if batch_id is None:
        write_documents(rows, target)
        return
    (
        rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .format(target.format)
        .save(target.name)
    )


def route_by_window(
    df: DataFrame, target: Collection, labels: Sequence[str], checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start a stream that routes flat rows to one destination per window label."""

    def deliver(batch: DataFrame, batch_id: int) -> None:
        route_batch(batch, target, labels, batch_id)

    writer = df.writeStream.foreachBatch(deliver).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


# ---------------------------------------------------------------- fan-out


BatchSink = Callable[[DataFrame, int], None]


def fan_out(df: DataFrame, sinks: dict[str, BatchSink], checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Deliver one stream to several sinks under one checkpoint.

    Each micro-batch is computed once, persisted, handed to every sink and
    released, so the upstream plan (decoding, state) runs once per batch no
    matter how many sinks there are.
    """

    def deliver(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for sink in sinks.values():
                sink(batch, batch_id)
        finally:
            batch.unpersist()

    writer = df.writeStream.foreachBatch(deliver).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def folder_sink(path: str, fmt: str = "parquet") -> BatchSink:
    """A batch sink writing each micro-batch to ``path/batch_id=N`` (replaced on retry)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .format(fmt)
            .save(path)
        )

    return write


def topic_sink(topic: Topic) -> BatchSink:
    """A batch sink appending each micro-batch's ``value`` column to a topic."""

    def write(batch: DataFrame, batch_id: int) -> None:
        append_batch_to_topic(batch, topic, batch_id)

    return write
