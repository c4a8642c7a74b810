"""Placing documents on shards through a permutation-filled lookup table.

Every shard has its own permutation of the slots of a prime-sized table.  The
shards take turns; each claims the first free slot in its permutation.  A key's
hash picks a slot, and the slot names the shard.  All shards get almost equally
many slots, and when a shard is added or removed few keys move that need not.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstats.llm.common import free_name

# Slots in the table: a prime, over 100 times the shards it is meant for.
SLOTS = 65_537


def slot_owners(preferences: Sequence[tuple[int, int]], slots: int) -> list[int]:
    """The shard index that claims each slot, from each shard's (offset, skip) permutation."""
    owners = [-1] * slots
    wanted = [offset % slots for offset, _ in preferences]
    free = slots
    while free:
        for shard, (_, skip) in enumerate(preferences):
            while owners[wanted[shard]] >= 0:
                wanted[shard] = (wanted[shard] + skip) % slots
            owners[wanted[shard]] = shard
            free -= 1
            if not free:
                break
    return owners


def slot_table(spark: SparkSession, shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """``slot, shard``: the lookup table, always ``slots`` rows.

    ``slots`` must be a prime not below the number of shards.
    """
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shards need distinct names, at least one and at most one for each slot")
    if slots < 2 or any(slots % i == 0 for i in range(2, isqrt(slots) + 1)):
        raise ValueError("the number of slots must be a prime, or a shard may never reach a free one")
    # One row for each configured shard comes to the driver.
    named = spark.sql("SELECT explode(:names) AS shard", args={"names": F.array(*[F.lit(s) for s in shards])})
    hashes = named.select(
        "shard",
        F.pmod(F.xxhash64("shard", F.lit("offset")), F.lit(slots)).alias("offset"),
        (F.pmod(F.xxhash64("shard", F.lit("skip")), F.lit(slots - 1)) + 1).alias("skip"),
    ).collect()
    by_name = {r["shard"]: (r["offset"], r["skip"]) for r in hashes}
    order = sorted(shards)
    owners = slot_owners([by_name[s] for s in order], slots)
    return (
        spark.range(1)
        .select(F.posexplode(F.split(F.lit(",".join(map(str, owners))), ",")).alias("slot", "owner"))
        .select("slot", F.element_at(F.array(*[F.lit(s) for s in order]), F.col("owner").cast("int") + 1).alias("shard"))
    )


def assign_shards(df: DataFrame, shards: Sequence[str], key: Sequence[str] = ("doc_id",), slots: int = SLOTS) -> DataFrame:
    """``df`` with ``slot`` and ``shard``.

    Rows with equal keys share a shard.  Null is a key value like any other.
    The table is broadcast: its size is ``slots`` rows, whatever ``df`` holds.
    Columns of ``df`` named ``slot`` or ``shard`` stay; the new ones then get
    an underscore in front.
    """
    slot, shard = free_name(df, "slot"), free_name(df, "shard")
    table = slot_table(df.sparkSession, shards, slots).withColumnsRenamed({"slot": slot, "shard": shard})
    placed = df.withColumn(slot, F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in key]), F.lit(slots)).cast("int"))
    return placed.join(F.broadcast(table), slot).select(*[F.col(f"`{c}`") for c in df.columns], slot, shard)
