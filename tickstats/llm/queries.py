"""The text operators applied to the tables of a folder, whole, with production settings."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstats.llm import decontaminate, fill_in_middle, html_text, language, mixing, nearest, quality, secrets, sharding, simhash, token_store
from tickstats.session import shared_root
from tickstats.sources.tables import table_path

SOURCE_WEIGHTS = (3, 1, 2)
LANGUAGES = ("en", "de", "fr", "es")
SHARDS = tuple(f"shard-{i:03d}" for i in range(256))
END_OF_DOCUMENT = 2
TOKENIZER = "byte_bpe_50k.json"


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    return mixing.plan_mix(_read(spark, folder, "documents"), SOURCE_WEIGHTS).select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, learned from two thirds of the labels."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 1
    return quality.score_quality(_read(spark, folder, "documents"), _read(spark, folder, "labels"), held_out)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = _read(spark, folder, "pages").select("page_id", "url", "html")
    return html_text.extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def stored_tokens(docs: DataFrame, **options) -> DataFrame:
    """``docs`` written as token ids to a new store in the shared folder, and read back; takes options of :func:`token_store.write_tokens`."""
    path = f"{shared_root(docs.sparkSession)}/tokens-{uuid.uuid4().hex}"
    token_store.write_tokens(docs, path, tokenizer_file(), END_OF_DOCUMENT, **options)
    return token_store.read_tokens(docs.sparkSession, path, values={"ids_crc32": F.crc32("ids")})


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Position, length and checksum of every document's token ids, from the files that hold them."""
    return stored_tokens(_read(spark, folder, "documents"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard on which each document is placed."""
    return sharding.assign_shards(_read(spark, folder, "documents"), SHARDS).select("doc_id", "slot", "shard")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint and the group of near duplicates of each document."""
    found = simhash.near_duplicates(_read(spark, folder, "documents"), shingle=3, distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, and whether it is accepted; sources take the place of hosts."""
    docs = _read(spark, folder, "documents")
    found = language.identify_languages(docs, LANGUAGES, F.col("lang"), F.col("source"))
    return found.select("doc_id", "language", "confidence", "accepted")


def leaked_benchmarks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with these items."""
    found = decontaminate.find_leaks(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))
    return found.select("doc_id", "item_id", "overlap")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds passwords, keys and tokens."""
    found = secrets.find_secrets(_read(spark, folder, "documents"))
    span = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    return found.withColumn("spans", F.array_join(F.transform("spans", span), ","))


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training: its form, its cuts, and digests of the result and of the text restored."""
    path = f"{shared_root(spark)}/frames-{uuid.uuid4().hex}"
    fill_in_middle.store_frames(_read(spark, folder, "documents"), path, marks=fill_in_middle.MARKS)
    return fill_in_middle.with_digests(fill_in_middle.fill_in_middle(spark, path)).withColumnRenamed("id", "doc_id")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest others of every twentieth embedding."""
    return nearest.nearest_neighbours(_read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, neighbours=20)
