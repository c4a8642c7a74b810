"""Mixing sources to target weights by weighted fair queueing.

Every source queues its documents in shuffled order, as often as it may be
repeated.  A document's virtual finish time is the number of words its source
has queued up to its end, divided by the source's weight.  Taking documents in
the order of these times until the budget is spent serves every source in
proportion to its weight; a source that runs out leaves its share to the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstats.llm.common import WORD_PATTERN, free_name, materialise, row_key

# Documents of one source that are put in order together, about.
QUEUE_PART = 20_000


def plan_mix(
    docs: DataFrame,
    weights: Sequence[float],
    budget_ratio: float = 1.5,
    most_repeats: int = 2,
    id_column: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """What a mix takes of each document.

    Sources, in code point order with a null source last, weigh ``weights`` in
    turn.  They share ``budget_ratio`` times the words of all documents; none
    gives more than ``most_repeats`` times its own words.  A document is taken
    whole or not at all on each pass; the one at a source's target is taken if
    more than half of it fits.

    Returns one row for each document: ``row_key``, the id, ``size`` in words
    (0 for a null text), ``source_size``, ``target`` of its source, ``taken``
    words and ``finishes``, the virtual times at which its copies end.
    Repeated rows are documents of their own.  The order depends on content
    alone, so reruns agree.  An empty table gives an empty plan.
    """
    size = F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(WORD_PATTERN)).cast("long")
    ticket = F.shiftrightunsigned(F.xxhash64(row_key(docs), F.lit("mix")), 1)
    sized = materialise(
        docs.select(
            row_key(docs).alias("row_key"),
            F.col(id_column).alias("__id"),
            F.col(source).isNull().alias("no_source"),
            F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source_name"),
            size.alias("size"),
            ticket.alias("ticket"),
        )
    )
    # Tickets are uniform, so equal ranges of them hold about equally many documents of any source.
    parts = sized.count() // QUEUE_PART + 1
    queue = ["no_source", "source_name"]
    sized = sized.withColumn("part", F.floor(F.col("ticket") / F.lit(2.0**63 / parts)))

    by_part = sized.groupBy(*queue, "part").agg(F.sum("size").alias("part_size"))
    before = Window.partitionBy(*queue).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    by_part = by_part.withColumn("queued_before", F.coalesce(F.sum("part_size").over(before), F.lit(0)))

    sources = _targets(by_part.groupBy(*queue).agg(F.sum("part_size").alias("source_size")), weights, budget_ratio, most_repeats)
    by_part = by_part.join(sources, queue).drop("part_size")

    in_part = Window.partitionBy(*queue, "part").orderBy("ticket", "row_key").rowsBetween(Window.unboundedPreceding, 0)
    queued = (
        sized.withColumn("queued", F.sum("size").over(in_part))
        .join(by_part, [*queue, "part"])
        .withColumn("queued", F.col("queued") + F.col("queued_before"))
    )
    passes = F.sequence(F.lit(0), F.lit(most_repeats - 1))
    ends = F.transform(passes, lambda k: F.col("queued") + k * F.col("source_size"))
    taken = F.filter(ends, lambda end: end - F.col("size") / 2 <= F.col("target"))
    return queued.select(
        "row_key",
        F.col("__id").alias(id_column),
        "size",
        "source_size",
        "target",
        (F.size(taken) * F.col("size")).cast("long").alias("taken"),
        F.transform(taken, lambda end: end / F.col("weight")).alias("finishes"),
    )


def _targets(sources: DataFrame, weights: Sequence[float], budget_ratio: float, most_repeats: int) -> DataFrame:
    """``weight`` and ``target`` for each source: one row a source, so one task orders them.

    The budget is spent at the virtual time T where the sum of
    min(most_repeats * size, weight * T) over the sources reaches it.  That sum
    is concave and piecewise linear in T, so T is the largest of the times at
    which its pieces, each carried on, would reach the budget.
    """
    rank = F.row_number().over(Window.orderBy("no_source", "source_name")) - 1
    weighed = sources.withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int"))
    ).withColumn("most", F.col("source_size") * F.lit(float(most_repeats)))
    order = Window.orderBy(F.col("most") / F.col("weight"), "no_source", "source_name")
    everything = Window.partitionBy()
    spent = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    budget = F.sum("source_size").over(everything) * F.lit(budget_ratio)
    return (
        weighed.withColumn("reached", (budget - spent) / left)
        .withColumn("target", F.least("most", F.col("weight") * F.max("reached").over(everything)))
        .drop("most", "reached")
    )


def mix(docs: DataFrame, weights: Sequence[float], **options) -> DataFrame:
    """The mix itself: the columns of ``docs``, a row for each copy taken, in the order of virtual finish times.

    Takes the options of :func:`plan_mix`.  Documents without words take
    nothing from a budget; they are kept where their source's queue reaches them.
    """
    key, end = (free_name(docs, n) for n in ("row_key", "finish"))
    finishes = plan_mix(docs, weights, **options).select(F.col("row_key").alias(key), F.explode("finishes").alias(end))
    # Repeated rows share a key: one of them is read for all copies taken.
    once = docs.withColumn(key, row_key(docs)).dropDuplicates([key])
    return once.join(finishes, key).orderBy(end, key).select(*[F.col(f"`{c}`") for c in docs.columns])
