"""Finding the z-score documents that a store lacks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstats.operators.matching import repeat_rows
from tickstats.operators.scores import score_ticks
from tickstats.schemas import DEFAULT_CATALOGUE, WindowSpec

_KEY = ("timestamp", "symbol", "window")


def missing_scores(ticks: DataFrame, stored: DataFrame, catalogue: Iterable[WindowSpec] = DEFAULT_CATALOGUE) -> DataFrame:
    """``timestamp, symbol, window, zscore_price`` of the scores of ``ticks`` that ``stored`` doesn't have.

    Repeated ticks have as many documents.  Only a time, symbol and label with
    fewer documents than ticks lacks any; there, scores that agree in nine digits
    are the same, because statistics can differ by rounding from run to run.
    """
    z = F.col("zscore_price")
    digits = F.when(z.isNotNull(), F.format_string("%.8e", z)).cast("double")
    counted = [
        df.select(*_KEY, "zscore_price", digits.alias("_digits"), F.lit(n).cast("long").alias("_n"))
        for df, n in ((score_ticks(ticks, catalogue), 1), (stored, -1))
    ]
    lacks = counted[0].unionByName(counted[1]).groupBy(*_KEY, "_digits").agg(
        F.sum("_n").alias("_lack"), F.max(F.when(F.col("_n") > 0, z)).alias("zscore_price")
    )
    # Scores that are stored as often as they should be are most, and count for nothing here.
    lacks = lacks.where("_lack != 0").withColumn("_total", F.sum("_lack").over(Window.partitionBy(*_KEY))).where("_total > 0 and _lack > 0")
    return repeat_rows(lacks, "_lack").select(*_KEY, "zscore_price")
