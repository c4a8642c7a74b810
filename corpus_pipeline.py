"""From raw documents to token ids for training, in five stages.

``run(spark, folder)`` takes the ``documents`` table of a folder through
``STAGES``.  Every stage reads what the one before it wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstats.llm import decontaminate, language, mixing, queries, simhash
from tickstats.session import shared_root
from tickstats.sources.tables import table_path


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the languages wanted."""
    return language.keep_languages(docs, queries.LANGUAGES, F.col("lang"), F.col("source"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one(docs, shingle=3, distance=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontaminate.drop_leaks(docs, spark.read.parquet(table_path(folder, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of all sources in proportion to their weights, some of them repeated."""
    return mixing.mix(docs, queries.SOURCE_WEIGHTS)


def write_token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Position, length and checksum of each document's token ids in the store written, in the order of the mix."""
    return queries.stored_tokens(docs, as_stored=True)


STAGES = [
    ("language ID", identify_language),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix_sources),
    ("token-ID output", write_token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages applied to the ``documents`` of ``folder``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    work = f"{shared_root(spark)}/pipeline-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
