"""The language of each document, from its text and from what surrounds it.

Three kinds of evidence multiply: how likely the text's character trigrams are
in each language, what language the markup declares, and which languages the
document's host carries.  A host with few documents leans on its address
suffix, and a suffix with few on all documents.  That a text is in none of the
languages wanted is a hypothesis like each of them, with evidence of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstats.llm.common import free_name, map_texts, materialise, portions, row_key

# Trigrams are hashed into so many classes.
CLASSES = 1 << 15
# Trigrams of one text aren't independent: a text counts as so many at most.
MOST_TRIGRAMS = 60
# When languages are learned, a text's trigrams together weigh as much as so many at most: a long list
# of numbers or names mustn't make up most of a language.
MOST_LEARNED = 4000
# The log-probability of every trigram in a language without a text to learn from.
UNLEARNED = -100.0
# How often markup that declares a language is right.
DECLARED_RIGHT = 0.9
# Trigrams of an unknown language are spread more evenly than those known: their probabilities are raised to this power.
OTHER_EVENNESS = 0.3
# Declared codes that name no language.
_NO_LANGUAGE = ("und", "mul", "mis", "zxx")
# Documents' worth of weight that a host gives its suffix, and a suffix all documents.
PRIOR_WEIGHT = 20.0


def trigram_classes(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The class of each character trigram of all texts in a row; where each text starts; and its length.

    Two spaces follow each text, so it has as many trigrams as characters; the
    trigrams of these spaces themselves have class 0.
    """
    lowered = [t.lower() for t in texts]
    lengths = np.fromiter(map(len, lowered), np.int64, len(lowered))
    codes = np.frombuffer("".join([t + "  " for t in lowered]).encode("utf-32-le", "surrogatepass"), "<u4")
    codes = np.concatenate((codes, np.zeros(2, codes.dtype)))
    mixed = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA6B) + codes[2:] * np.uint32(0xC2B2AE35)
    mixed ^= mixed >> np.uint32(15)
    classes = ((mixed * np.uint32(0x2C1B3C6D)) >> np.uint32(17)).astype(np.int64)
    starts = np.cumsum(lengths + 2) - lengths - 2
    ends = starts + lengths
    classes[ends] = classes[ends + 1] = 0
    return classes, starts, lengths


def learn_trigrams(docs: DataFrame, languages: Sequence[str], declared: Column, text: str = "text") -> np.ndarray:
    """Log-probabilities by language and trigram class, from all documents that declare one of ``languages``.

    A language that no document declares can't be learned, so it is never
    likely.  The last row stands for any other language: it has the trigrams of all
    ``languages``, but more evenly.  A text in a known language is likelier in
    that one, and a text whose trigrams are rare in each is likelier here.

    Executors count; a table of ``len(languages) * CLASSES`` counts at most
    comes to the driver.
    """
    number = F.coalesce(F.array_position(F.array(*[F.lit(x) for x in languages]), declared), F.lit(0)).cast("int") - 1
    rows = docs.select(number.alias("language"), F.col(text).cast("string").alias("text")).where("language >= 0 and text is not null")
    size = len(languages) * CLASSES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            for part in portions(batch, 1):
                classes, _, lengths = trigram_classes(part.column(1).to_pylist())
                # In thousandths, as whole numbers: their sum is the same in any order.
                weights = np.ceil(1000 * np.minimum(1, MOST_LEARNED / np.maximum(lengths, 1)))
                cells = np.repeat(part.column(0).to_numpy() * CLASSES, lengths + 2) + classes
                counts += np.bincount(cells, np.repeat(weights, lengths + 2), size).astype(np.int64)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], names=["cell", "n"])

    counts = np.zeros(size)
    for cell, n in rows.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect():
        counts[cell] = n / 1000
    counts = counts.reshape(len(languages), CLASSES)
    counts[:, 0] = 0
    # Smoothed by the languages together, so a trigram that one lacks isn't impossible.
    shared = (counts.sum(axis=0) + 0.5) / (counts.sum() + 0.5 * CLASSES)
    known = (counts + 1000 * shared) / (counts.sum(axis=1, keepdims=True) + 1000)
    other = shared**OTHER_EVENNESS
    logs = np.log(np.vstack((known, other / other.sum())))
    logs[:-1][counts.sum(axis=1) == 0] = UNLEARNED
    logs[:, 0] = 0
    return logs.astype(np.float32)


def identify_languages(
    docs: DataFrame,
    languages: Sequence[str],
    declared: Column,
    host: Column,
    id_column: str = "doc_id",
    text: str = "text",
    least_confidence: float = 0.5,
) -> DataFrame:
    """``row_key``, the id, ``language``, ``confidence`` and ``accepted`` for each row of ``docs``.

    ``declared`` is the language that markup states, such as ``en`` or
    ``en-GB``; one that isn't in ``languages`` speaks for another language, and
    null or what is no language code is no evidence.  ``host`` may be null.
    Languages are learned from the documents that declare them; one that none
    declares is never found, and if none declares any, all texts count as in
    another language.  A text without letters, or likeliest in another language, has a null
    ``language`` and isn't accepted; neither is one whose likeliest language has
    a posterior below ``least_confidence``.
    Between equally likely languages the first in ``languages`` is taken.
    """
    declared = F.lower(F.regexp_extract(F.coalesce(declared.cast("string"), F.lit("")), "^[A-Za-z]+", 0))
    logs = learn_trigrams(docs, languages, declared, text)

    def run(texts: list[str]) -> list[pa.Array]:
        classes, starts, lengths = trigram_classes(texts)
        sums = np.stack([np.add.reduceat(log[classes], starts, dtype=np.float64) for log in logs], axis=1)
        sums *= (np.minimum(lengths, MOST_TRIGRAMS) / np.maximum(lengths, 1))[:, None]
        letters = [any(map(str.isalpha, t)) for t in texts]
        return [pa.array(sums.tolist(), pa.list_(pa.float64())), pa.array(letters), pa.array(np.minimum(lengths, MOST_TRIGRAMS))]

    host = F.lower(F.coalesce(host.cast("string"), F.lit("")))
    keep = {"row_key": row_key(docs), id_column: id_column, "declared": declared, "host": host}
    read = materialise(map_texts(docs, text, keep, run, "evidence array<double>, letters boolean, trigrams long"))
    suffix = F.when(F.contains("host", F.lit(".")), F.substring_index("host", ".", -1)).otherwise("")
    priors = _host_priors(read.withColumn("suffix", suffix), len(languages) + 1)

    wrong = math.log((1 - DECLARED_RIGHT) / len(languages))
    wanted = F.col("declared").isin(*languages)
    code = wanted | (F.length("declared").between(2, 3) & ~F.col("declared").isin(*_NO_LANGUAGE))
    says = [*[F.col("declared") == name for name in languages], ~wanted]
    scores = [
        F.col("evidence")[i] + F.when(code, F.when(right, math.log(DECLARED_RIGHT)).otherwise(wrong)).otherwise(0.0) + F.log(F.col("prior")[i])
        for i, right in enumerate(says)
    ]
    joined = read.join(priors, "host").withColumn("scores", F.array(*scores))
    best = F.array_max("scores")
    total = F.aggregate("scores", F.lit(0.0), lambda a, s: a + F.exp(s - best))
    language = F.element_at(F.array(*[F.lit(x) for x in languages], F.lit(None)), F.array_position("scores", best).cast("int"))
    return joined.select(
        "row_key",
        id_column,
        F.when(F.col("letters"), language).alias("language"),
        F.when(F.col("letters"), 1 / total).otherwise(0.0).alias("confidence"),
    ).withColumn("accepted", F.col("language").isNotNull() & (F.col("confidence") >= least_confidence))


def _host_priors(read: DataFrame, hypotheses: int) -> DataFrame:
    """``host, prior``: each hypothesis's share by host, smoothed by its suffix and that by all documents.

    A text votes with the trigrams it counts as, so short ones decide little.
    """
    best = F.array_position("evidence", F.array_max("evidence"))
    votes = [F.sum(F.when(F.col("letters") & (best == i + 1), F.col("trigrams")).otherwise(0)) for i in range(hypotheses)]
    hosts = read.groupBy("host", "suffix").agg(F.array(*votes).alias("votes"))
    summed = F.array(*[F.sum(F.col("votes")[i]) for i in range(hypotheses)])
    suffixes = hosts.groupBy("suffix").agg(summed.alias("suffix_votes"))
    everything = [n or 0 for n in suffixes.agg(*[F.sum(F.col("suffix_votes")[i]) for i in range(hypotheses)]).first()]
    overall = F.array(*[F.lit((n + MOST_TRIGRAMS) / (sum(everything) + MOST_TRIGRAMS * hypotheses)) for n in everything])

    def smoothed(votes: str, parent: Column) -> Column:
        count = F.aggregate(votes, F.lit(0).cast("long"), lambda a, n: a + n)
        weight = PRIOR_WEIGHT * MOST_TRIGRAMS
        return F.zip_with(votes, parent, lambda n, p: (n + weight * p) / (count + weight))

    suffixes = suffixes.withColumn("suffix_prior", smoothed("suffix_votes", overall))
    return hosts.join(suffixes, "suffix").select("host", smoothed("votes", F.col("suffix_prior")).alias("prior"))


def keep_languages(docs: DataFrame, languages: Sequence[str], declared: Column, host: Column, **options) -> DataFrame:
    """The rows of ``docs`` that :func:`identify_languages` accepts."""
    key = free_name(docs, "row_key")
    rejected = identify_languages(docs, languages, declared, host, **options).where("not accepted").select(F.col("row_key").alias(key))
    return docs.withColumn(key, row_key(docs)).join(rejected, key, "left_anti").drop(key)
