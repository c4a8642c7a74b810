"""Operators over whole tables against short programs that follow the rules word by word."""

import hashlib
import os
import re
from collections import Counter
from html.parser import HTMLParser

from pyspark.sql import functions as F

from tickstats.llm import queries, secrets
from tickstats.llm.sharding import assign_shards

KNOWN = {
    "assign": re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]+"),
}


def known_spans(text):
    found = []
    for order, (kind, pattern) in enumerate(KNOWN.items()):
        for m in pattern.finditer(text):
            if len(m[2] if kind == "assign" else m[0]) >= {"assign": 8, "access": 16, "hex": 32}[kind]:
                found.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
    return [x for _, _, x in sorted(found)]


def test_known_secrets_of_a_whole_table(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
    rows = queries.document_secrets(spark, folder).collect()
    assert len(rows) == len(texts) and any(r.spans for r in rows)
    for r in rows:
        known = known_spans(texts[r.doc_id])
        counts = Counter(x.split(":")[0] for x in known)
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(counts[k] for k in KNOWN)
        assert r.base_sha256 == hashlib.sha256(",".join(known).encode()).hexdigest()
        spans = r.spans.split(",") if r.spans else []
        assert [x for x in spans if not x.startswith(secrets.RANDOM)] == known
        assert [int(x.split(":")[1]) for x in spans] == sorted(int(x.split(":")[1]) for x in spans)


class Article(HTMLParser):
    """The text blocks inside a page's article element."""

    INLINE = {"a", "b", "i", "em", "strong", "span", "code", "small", "sub", "sup", "u"}

    def __init__(self):
        super().__init__()
        self.depth, self.skipped, self.blocks = 0, 0, [""]

    def handle_starttag(self, tag, attributes):
        self.depth += tag == "article"
        self.skipped += tag in ("script", "style")
        if tag not in self.INLINE:
            self.blocks.append("")

    def handle_endtag(self, tag):
        self.depth -= tag == "article"
        self.skipped -= tag in ("script", "style")
        if tag not in self.INLINE:
            self.blocks.append("")

    def handle_data(self, data):
        if self.depth and not self.skipped:
            self.blocks[-1] += data


def test_article_text_of_a_whole_table(spark, sf001):
    pages = {r.page_id: r.html or "" for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    found = queries.page_texts(spark, sf001).collect()
    assert len(found) == len(pages) > 100
    for r in found:
        parser = Article()
        parser.feed(pages[r.page_id])
        parser.close()
        blocks = (" ".join(b.split()) for b in parser.blocks)
        assert r.text == "\n".join(b for b in blocks if b) and r.n_chars == len(r.text)


def test_held_out_quality_of_a_whole_table(spark, sf001):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").where("quality IS NOT NULL").collect()}
    tested = [r for r in queries.scored_documents(spark, sf001).where("held_out").collect() if r.doc_id in labels]
    assert len(tested) > 50 and sum(r.predicted == labels[r.doc_id] for r in tested) >= 0.95 * len(tested)


def test_shards_follow_the_slot_table(spark, sf001):
    names = [f"s{i}" for i in range(7)]
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    placed = assign_shards(docs, names).collect()
    by_slot = {}
    assert all(by_slot.setdefault(r.slot, r.shard) == r.shard for r in placed)
    counts = Counter(r.shard for r in placed)
    assert len(placed) == docs.count() and counts.keys() == set(names) and max(counts.values()) < 1.5 * min(counts.values())


def test_languages_of_a_whole_table_without_their_declarations(spark, sf001):
    """Half of the documents hide which language they declare; texts and sources still tell it."""
    from tickstats.llm.language import identify_languages

    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("lang IS NOT NULL AND length(text) > 100")
    hidden = F.when(F.col("doc_id") % 2 == 0, F.col("lang"))
    found = identify_languages(docs, queries.LANGUAGES, hidden, F.col("source")).where("doc_id % 2 = 1")
    alike = found.join(docs, "doc_id").select((F.col("language") == F.col("lang")).alias("same")).groupBy("same").count().collect()
    counts = {r["same"]: r["count"] for r in alike}
    assert counts[True] >= 0.95 * sum(counts.values())
