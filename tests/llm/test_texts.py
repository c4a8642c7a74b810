"""Rules for what operators read from texts: leaks, secrets, fingerprints, quality, pages and token ids."""

import os
import random
import re
import time

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.conftest import documents
from tickstats.llm import decontaminate, fingerprints, html_text, quality, secrets, token_store


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(n))


def test_leaks_survive_substitutions(spark, odd_docs, no_docs):
    rng = random.Random(1)
    items = [(i, sentence(rng, 25)) for i in range(20)] + [(20, "too short to tell"), (21, None), (22, "")]
    changed = lambda text, at: " ".join("changed" if i in at else w for i, w in enumerate(text.split()))
    rows = [(i, f"{sentence(rng, 50)} {items[i][1].title()}, {sentence(rng, 50)}", "en", "a") for i in range(5)]
    rows += [(i, f"{sentence(rng, 9)}\n{changed(items[i][1], {7, 17})}", "en", "a") for i in range(5, 10)]
    rows += [(i, changed(items[i][1], set(range(0, 25, 2))) + " too short to tell", "en", "a") for i in range(10, 15)]
    rows += [(15, " ".join(items[15][1].split()[:12] + items[16][1].split()[:12]), "en", "a")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(spark, rows)
    found = {(r.doc_id, r.item_id): r.overlap for r in decontaminate.find_leaks(docs, benchmark).collect()}
    assert found == {(i, i): 25 for i in range(10)} | {(i, 20): 4 for i in range(10, 15)} | {(15, 15): 12, (15, 16): 12}
    kept = decontaminate.drop_leaks(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == list(range(10, 15))
    assert decontaminate.drop_leaks(odd_docs, benchmark).count() == odd_docs.count()
    assert decontaminate.drop_leaks(odd_docs, benchmark.limit(0)).count() == odd_docs.count()
    assert decontaminate.find_leaks(no_docs, benchmark).count() == 0
    assert decontaminate.drop_leaks(docs, benchmark, least_overlap=4).count() == 0


def test_masks_fit_whatever_two_of_ten_words_are_replaced():
    used = [{i for i, c in enumerate(m) if c == "1"} for m in decontaminate.MASKS]
    placed = [{i + k for i in m} for m in used for k in range(10 - max(m))]
    assert all(any(not {a, b} & p for p in placed) for a in range(10) for b in range(a))


def longest_overlap(words, item):
    """By brute force, over every alignment and run."""
    best = 0
    for shift in range(-len(item), len(words)):
        pairs = [(i, item[i] == words[i + shift]) for i in range(len(item)) if 0 <= i + shift < len(words)]
        for a in range(len(pairs)):
            for b in range(a + 1, len(pairs) + 1):
                agree = sum(same for _, same in pairs[a:b])
                whole = b - a == len(item)
                good = agree >= 0.8 * (b - a) and (whole or (b - a >= 10 and pairs[a][1] and pairs[b - 1][1]))
                if good and (len(item) >= 10 or agree == b - a == len(item)):
                    best = max(best, b - a)
    return best


def test_leaks_by_brute_force_at_every_length_and_share(spark):
    """Made-up items with up to a fifth of their words replaced, at random places."""
    rng = random.Random(7)
    items, rows = [], []
    for length in (3, 9, 10, 12, 16, 25):
        for share in (0.0, 0.1, 0.2):
            for _ in range(12):
                item = sentence(rng, length).split()
                changed = list(item)
                for i in rng.sample(range(length), int(share * length)):
                    changed[i] = sentence(rng, 1)
                items.append((len(items), " ".join(item)))
                rows.append((len(rows), " ".join([sentence(rng, 15), *changed, sentence(rng, 15)]), "en", "a"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(spark, rows)
    found = {(r.doc_id, r.item_id): r.overlap for r in decontaminate.find_leaks(docs, benchmark).collect()}
    expected = {(i, i): n for i in range(len(rows)) if (n := longest_overlap(rows[i][1].split(), items[i][1].split()))}
    assert len(expected) > 150 and set(found) <= set(expected)
    assert sum(found.get(k) == n for k, n in expected.items()) >= 0.99 * len(expected)
    kept = {r.doc_id for r in decontaminate.drop_leaks(docs, benchmark, least_overlap=1).collect()}
    assert kept == {i for i, *_ in rows} - {i for i, _ in found}


def test_leaks_in_scripts_without_spaces_and_with_long_dashes(spark):
    items = ["河水流过古老的磨坊，从石桥下进入城里。", "แม่น้ำไหลผ่านโรงสีเก่าและใต้สะพานหิน", "the old mill \u2014 and the bridge\u00a0of stone by the river bank"]
    rows = [(0, "他说：" + items[0] + "然后走了。", "zh", "a"), (1, items[1], "th", "a"), (2, items[2].replace(" \u2014", ",").replace("\u00a0", " "), "en", "a")]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(documents(spark, rows), benchmark).collect()}
    assert found == {(0, 0), (1, 1), (2, 2)}


def test_a_line_common_to_items_and_documents_doesnt_multiply(spark):
    rng = random.Random(9)
    line = sentence(rng, 12)
    benchmark = spark.createDataFrame([(i, f"{line} {sentence(rng, 15)}") for i in range(300)], "item_id long, text string")
    docs = documents(spark, [(i, f"{sentence(rng, 15)} {line}", "en", "a") for i in range(300)])
    search = decontaminate._Search(docs, benchmark, "doc_id", "item_id", "text")
    one_each = search.posted.groupBy("seed").agg(F.min(F.struct("item", "at")).alias("one")).select("seed", "one.*")
    assert search.verified(search.places, one_each).count() <= 300 * 12
    assert decontaminate.drop_leaks(docs, benchmark).count() == 0


def test_secrets(spark, odd_docs, no_docs):
    rng = random.Random(2)
    # Made-up keys, drawn for this test.
    key = lambda symbols, n: "".join(rng.choices(symbols, k=n))
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    texts = [f"see {key(letters, 64)} here" for _ in range(30)]
    texts += ["\U0001f600 Password: hunter2 API_KEY='abcdefgh1'", f"x AKIA{key('ABCDEF234', 12)} AKIASHORT", f"id {key('0123456789abcdef', 40)}"]
    texts += ["internationalisation-of-the-2nd-international-standardisation", "000000000000000000000000000000000000a1", "ſecret=abcdefghi"]
    rows = {r.doc_id: r for r in secrets.find_secrets(documents(spark, [(i, t, "en", "a") for i, t in enumerate(texts)])).collect()}
    spans = lambda i: [(s.kind, texts[i][s.start : s.end]) for s in rows[i].spans]
    assert all(spans(i) == [("random", texts[i][4:-5])] for i in range(30))
    assert spans(30) == [("assign", "API_KEY='abcdefgh1")] and rows[30].n_assign == 1
    assert [k for k, _ in spans(31)] == ["access"] and [k for k, _ in spans(32)] == ["hex"]
    assert spans(33) == [] and [k for k, _ in spans(34)] == ["hex"] and spans(35) == []
    assert secrets.find_secrets(odd_docs).where(F.size("spans") > 0).count() == 0
    assert secrets.find_secrets(odd_docs).count() == odd_docs.count() and secrets.find_secrets(no_docs).count() == 0


def test_recall_of_random_keys_by_encoding_and_length(spark):
    rng = random.Random(3)
    lower, upper, digits = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    # Made-up keys, drawn for this test, among ten times as many ordinary strings.
    kinds = [(digits + "abcdef", 20), (digits + "abcdef", 24), (digits + "ABCDEF", 40), (upper + lower + digits + "+/", 20)]
    keys = [("".join(rng.choices(symbols, k=n)), i) for i, (symbols, n) in enumerate(kinds) for _ in range(100)]
    names = "customer account number report version update server balance station window middle".split()
    ordinary = lambda n: "".join(rng.choices(names, k=9))[: n - 2] + str(rng.randint(10, 99))
    others = [(change(ordinary(n)), -1) for n in (20, 24, 40) for change in (str.lower, str.upper) for _ in range(700)]
    rows = [(i, text, "en", str(kind)) for i, (text, kind) in enumerate(keys + others)]
    found = {r.doc_id for r in secrets.find_secrets(documents(spark, rows)).where(F.size("spans") > 0).collect()}
    recall = [sum(i in found for i, _, _, k in rows if k == str(kind)) / 100 for kind in range(len(kinds))]
    assert min(recall) >= 0.9, recall
    assert sum(i >= len(keys) for i in found) <= 0.05 * len(found)


def test_few_random_looking_words_are_no_secrets():
    ordinary = ["internationalstandardisation2ofthings", "version-2-of-the-new-release-notes", "img_20240102_holiday_at_the_sea"]
    assert all((secrets.uniformity(t) or 1) > 0.01 for t in ordinary)


@settings(max_examples=60, deadline=None)
@given(st.text(max_size=60), st.text(max_size=60), st.integers(0, 60), st.integers(0, 60))
def test_prefix_hashes_compare_spans(a, b, i, j):
    i, j = min(i, len(a)), min(j, len(b))
    expected = len(os.path.commonprefix([a[i:], b[j:]]))
    x, y = fingerprints.PrefixHashes(a), fingerprints.PrefixHashes(b)
    assert x.common_extension(i, y, j) == expected
    assert (x.span(0, len(a)) == y.span(0, len(b))) == (a == b)
    assert (fingerprints.text_fingerprint(a) == fingerprints.text_fingerprint(b)) == (a == b)


def test_likeness_estimates_shared_spans(spark):
    rng = random.Random(4)
    text = sentence(rng, 400)
    pairs = [(text, text), (text, text[: len(text) * 2 // 3] + sentence(rng, 133)), (text, sentence(rng, 400)), ("", ""), (None, ""), ("", text)]
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, a string, b string")
    alike = [r[0] for r in rows.orderBy("i").select(fingerprints.likeness(fingerprints.fingerprint("a"), fingerprints.fingerprint("b"))).collect()]
    assert alike[0] == alike[3] == alike[4] == 1 and alike[1] == pytest.approx(0.5, abs=0.2) and alike[2] < 0.1 and alike[5] == 0
    assert spark.sql("SELECT 'x' AS a, string(null) AS b").select(fingerprints.likeness("a", "b")).first()[0] is None


def test_quality_learns_from_labels(spark, odd_docs):
    rng = random.Random(5)
    good = lambda: ". ".join(sentence(rng, rng.randint(5, 12)).capitalize() for _ in range(8)) + "."
    bad = lambda: rng.choice([good().upper(), " ".join(w + rng.choice(["***", "$$$"]) for w in good().split()), (good().split()[0] + " ") * 90])
    rows = [(i, (bad, good)[i % 2](), "en", "a") for i in range(600)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(600)] + [(9999, None)], "doc_id long, quality int")
    found = quality.score_quality(documents(spark, rows), labels, F.col("doc_id") % 3 == 1).toPandas()
    tested = found[found.held_out]
    assert (tested.predicted == tested.doc_id % 2).mean() > 0.97
    model = quality.fit(quality.document_statistics(documents(spark, rows), {"label": F.col("doc_id") % 2}))
    scores = [r.score for r in quality.score(quality.document_statistics(odd_docs, {"doc_id": "doc_id"}), model).collect()]
    assert len(scores) == odd_docs.count() and all(0 <= s <= 1 for s in scores)
    for docs, known in ((odd_docs, labels.limit(0)), (odd_docs.limit(0), labels)):  # nothing to learn from
        found = quality.score_quality(docs, known, F.lit(False)).collect()
        assert len(found) == docs.count() and all(r.score == 0.5 for r in found)


def test_discriminant_is_the_log_density_ratio(spark):
    rng = np.random.default_rng(6)
    d = len(quality.FEATURES)
    x = [rng.normal(size=(400, d)) @ rng.normal(size=(d, d)) * 0.3 + k for k in (0, 1)]
    rows = [(k, v.tolist()) for k in (0, 1) for v in x[k]]
    model = quality.fit(spark.createDataFrame(rows, "label int, features array<double>"), shrinkage=0)
    logs = []
    for k in (0, 1):
        cov = np.cov(x[k].T, bias=True) + 1e-4 * np.eye(d)
        far = x[1] - x[k].mean(axis=0)
        logs.append(-0.5 * np.einsum("ij,jk,ik->i", far, np.linalg.inv(cov), far) - 0.5 * np.linalg.slogdet(cov)[1])
    assert np.allclose(model.score(x[1]), 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500))))


PAGE = """<html><head><title>t</title><style>p{{}}</style></head><body class="has-sidebar"><nav>Home</nav><div class="ad">Buy</div>
<article><header><h1>A  &amp; B</h1></header><p>One <b>two</b>,<br>three&nbsp;four &lt;i&gt;<p class="notice">Cookies<p>five
<aside>Side <aside>in</aside> side</aside><script>"</p>"</script><div class="comments"><div>Nice</div></div><!-- <p>no --><ul><li>six<li>7 < 8</ul>
{}</article><footer>foot</footer></body></html>"""


def test_article_text():
    assert html_text.text_blocks(PAGE.format("")) == ["A & B", "One two,", "three four <i>", "five", "six", "7 < 8"]
    assert html_text.text_blocks("<main><p>a</main><p>b") == ["a"] and html_text.text_blocks("") == []
    assert html_text.text_blocks("<article>cut <b>off<a hre") == ["cut off"]
    assert html_text.text_blocks("<article>a<script>never ends") == ["a"]


def test_markup_in_attribute_values_is_no_markup():
    # Made up for the test, with the faults that real pages have.
    page = """<article><p title="The hidden cost of rent">one <a title='display: none > "x"'>two</a><p data-x=it's>three
    <math><mi>x</mi></math> four<p aria-hidden="true">gone<p style="color:red;display : none">gone<p hidden>gone<p>five</article>"""
    assert html_text.text_blocks(page) == ["one two", "three x four", "five"]
    assert html_text.text_blocks('<article><p title="never closed>one<p>two</article>') == ["one", "two"]


@pytest.mark.parametrize("piece", ["<a x ", "<a x=' ", "<!x ", "<nav>", "<select>", "<article>", "<p>a<nav><title>", "<!--", '<a b=">', "</", "<p class="])
def test_broken_pages_take_linear_time(piece):
    """Pages made up for the test: a megabyte of markup that never ends."""
    started = time.process_time()
    html_text.text_blocks(piece * (1_000_000 // len(piece)))
    assert time.process_time() - started < 10


@pytest.mark.parametrize(
    "page",
    [
        '<body><div class="site no-sidebar">{}</div>',
        '<body><div class="has-sidebar"><nav>Home</nav>{}<aside>x</aside></div>',
        '<body><form method="post"><div>Menu</div>{}</form>',
        "<html><head><title>t</title><meta charset=utf-8><body>{}",
        '<div class="sidebar"><p>x</p>{}<div class="related"><article>A teaser, longer than the article</article></div></div>',
        '<span class="widget">{}</span>',
        "<nav><a>Home</a><body>{}",
        '{}<aside><article>A teaser, longer than the article<p>and not closed</aside><footer>x</footer>',
    ],
)
def test_elements_around_an_article_dont_hide_it(page):
    article = '<article><h2 id="related-work">Related</h2><section id="search">One</section><div class="search-algorithms">two</div></article>'
    assert html_text.text_blocks(page.format(article)) == ["Related", "One", "two"]


def test_pages_without_an_article_keep_their_text():
    assert html_text.text_blocks("<head><title>t</title><form><div>All of it</div></form>") == ["All of it"]
    assert html_text.text_blocks("<main>The text itself<aside><article>Teaser</article></aside>, whole</main>") == ["The text itself", ", whole"]
    assert html_text.text_blocks('<article>a<div class="ad"><script>"<article>b"</script></div>c<p class="ad">d</article>e') == ["a", "c"]


def test_pages_without_an_article_lose_what_their_host_repeats(spark):
    rng = random.Random(8)
    menu, own = sentence(rng, 20), [sentence(rng, 30) for _ in range(6)]
    page = lambda i: f"<div>{menu}</div><div>{own[i]}</div>"
    rows = [(i, f"http://a.example/{i}", page(i)) for i in range(4)] + [(4, "http://a.example/copy", page(3)), (5, "http://b.example/", page(5)), (6, None, page(5))]
    rows += [(7, None, None), (8, "http://a.example/", PAGE.format("")), (8, "http://a.example/", PAGE.format(""))]
    pages = spark.createDataFrame([(*r, "x", "y") for r in rows], "page_id long, url string, html string, blocks string, page string")
    found = html_text.extract_text(pages)
    assert found.columns == ["page_id", "url", "blocks", "page", "text"] and found.count() == len(rows)
    texts = {r.page_id: r.text for r in found.collect()}
    assert [texts[i] for i in range(5)] == [*own[:4], own[3]]
    assert texts[5] == texts[6] == f"{menu}\n{own[5]}" and texts[7] == "" and texts[8].startswith("A & B")
    assert html_text.extract_text(pages.limit(0)).count() == 0


def test_articles_lose_notices_that_most_articles_of_their_host_share(spark):
    rng = random.Random(9)
    notice, quote = sentence(rng, 15), sentence(rng, 15)
    own = [sentence(rng, 60) for _ in range(8)]
    page = lambda *blocks: f"<nav>Home</nav><article><h1>Summary</h1>{''.join(f'<p>{b}' for b in blocks)}</article>"
    rows = [(f"http://a.example/{i}", page(own[i], notice)) for i in range(5)]
    rows += [(f"http://a.example/{i}", page(quote, own[i])) for i in (5, 6, 7)]  # in three of eight articles
    rows += [(f"http://b.example/{i}", page(own[0], notice)) for i in range(4)]  # copies of one article
    rows += [(f"http://c.example/{i}", page(own[0], own[1], sentence(rng, 5))) for i in range(4)]  # versions of one article
    rows += [(None, page(own[i], notice)) for i in range(4)]
    texts = [r.text for r in html_text.extract_text(spark.createDataFrame(rows, "url string, html string")).orderBy("url", "text").collect()]
    text = lambda *blocks: "\n".join(["Summary", *blocks])
    assert texts[:4] == sorted(text(own[i], notice) for i in range(4))
    assert texts[4:12] == [text(own[i]) for i in range(5)] + [text(quote, own[i]) for i in (5, 6, 7)]
    assert texts[12:16] == [text(own[0], notice)] * 4
    assert all(t.startswith(text(own[0], own[1])) for t in texts[16:])


@settings(max_examples=80, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 60_000), st.integers(0, 2**32 - 1)), max_size=700), st.integers(0, 700), st.integers(0, 700))
def test_blocks_round_trip(ids, start, stop):
    payload = token_store.pack(np.array(ids, np.uint32))
    assert token_store.unpack(payload).tolist() == ids
    assert token_store.unpack(payload, start, stop).tolist() == ids[start:stop]


def test_blocks_are_small():
    ids = np.random.default_rng(1).integers(1000, 2000, 12_800).astype(np.uint32)
    ids[::100] = 4_000_000_000
    assert len(token_store.pack(ids)) < 2 * len(ids)


TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@settings(max_examples=100, deadline=None)
@given(st.lists(st.lists(st.sampled_from([*" \n\t\x1c\x85 'sab1,.é中β²_́<|", "<|endoftext|>"]), max_size=40).map("".join), max_size=5))
@example(["a\n\n<|endoftext|>b"])
def test_chunks_encode_like_whole_texts(texts):
    encoder = _encoder()
    assert encoder.by_chunk
    whole = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [encoder.encode(t) for t in texts] == [np.array(e.ids, "<u4").tobytes() for e in whole]


def _encoder(made=[]):
    if not made:
        made.append(token_store.Encoder(TOKENIZER))
    return made[0]


def test_store_round_trip(spark, odd_docs, no_docs, tmp_path):
    path = f"file://{tmp_path}/store"
    token_store.write_tokens(odd_docs, path, TOKENIZER, end_id=2)
    found = token_store.read_tokens(spark, path).orderBy("start").collect()
    rows = sorted((r.doc_id if r.doc_id is not None else -1, r.text or "") for r in odd_docs.collect())
    assert [r.doc_id if r.doc_id is not None else -1 for r in found] == [i for i, _ in rows]
    at = 0
    for row, (_, text) in zip(found, rows):
        ids = _encoder().tokenizer.encode(text, add_special_tokens=False).ids + [2]
        assert (row.start, row.n_tokens, bytes(row.ids)) == (at, len(ids), np.array(ids, "<u4").tobytes())
        at += len(ids)
    token_store.write_tokens(no_docs, f"{path}-empty", TOKENIZER, end_id=2)
    assert token_store.read_tokens(spark, f"{path}-empty").count() == 0


def test_store_keeps_the_order_of_files(spark, odd_docs, tmp_path):
    mixed = f"file://{tmp_path}/mixed"
    odd_docs.repartition(3).write.parquet(mixed)
    names = spark.read.parquet(mixed).select("text", F.col("_metadata.file_name").alias("f"), F.col("_metadata.row_index").alias("i")).collect()
    token_store.write_tokens(spark.read.parquet(mixed), f"file://{tmp_path}/kept", TOKENIZER, end_id=2, as_stored=True)
    found = token_store.read_tokens(spark, f"file://{tmp_path}/kept").orderBy("start").collect()
    expected = [_encoder().encode(r.text or "") + b"\2\0\0\0" for r in sorted(names, key=lambda r: (r.f, r.i))]
    assert [bytes(r.ids) for r in found] == expected
