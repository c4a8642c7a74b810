"""Where jobs keep checkpoints and intermediate topics.

Streaming checkpoints and intermediate topics must live on storage every
executor and the driver share.  The location is read from the session's
``spark.checkpoint.dir`` (or the context's checkpoint directory); only a
local-mode session without one gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder on shared storage; streaming jobs keep their state there"
        )
    root = tempfile.mkdtemp(prefix="tickstats-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job: checkpoints, topics and outputs."""
    base = shared_root(spark)
    return f"{base}/runs/{name}-{uuid.uuid4().hex[:12]}"


def default_state_partitions(spark: SparkSession) -> int:
    """One state partition per core of the cluster."""
    return spark.sparkContext.defaultParallelism


@contextmanager
def state_partitions(spark: SparkSession, n: int | None):
    """Start streaming queries inside this block with ``n`` state partitions.

    A stateful stream keeps the shuffle partition count of its first start
    for its whole life (it is stored in the checkpoint), so it is chosen
    deliberately here rather than inherited from whatever the session holds.
    Each query clones the session when it starts, so the setting is restored
    right after without affecting running queries.  ``None`` keeps the
    session's value.
    """
    if n is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, old)
