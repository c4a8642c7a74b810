"""The main text of web pages.

Markup and repeats on a page's host decide together.  Markup tells where the
text is: inside an article or main element, except where elements or their
names mark menus, adverts, comments and the like.  Notices and adverts that no
name gives away stand in most articles of their host, and go for that.  Pages
without an article or main element have only the comparison: long passages
that distinct pages repeat are boilerplate, and what stands only once is kept.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from html import unescape

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstats.llm.common import map_texts, materialise, row_key

# Words in a row that distinct pages must share before they count as boilerplate.
LEAST_REPEATED = 12
# Different articles of a host that must share a block before it counts as a notice; it must stand in half of them too.
LEAST_ARTICLES = 3

# What may open markup; a tag up to its end, where only an attribute's value may hold ">" in quotes; and an attribute.
_MARKUP = re.compile(r"<(?:!--|[!?]|/?[a-zA-Z])")
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))*+)>""")
_PLAIN_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>")
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S++))?""")
# Articles and skipped elements inside each other are told apart to this depth; browsers have such a limit too.
_MOST_OPEN = 64

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style template noscript textarea title iframe svg object select".split())
_CHROME = frozenset("nav header footer aside dialog button menu".split())
_BLOCKS = frozenset(
    "address article aside blockquote body br center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3"
    " h4 h5 h6 head header hr html li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Classes, ids and roles of elements that aren't part of an article.  A name counts as a whole: besides
# words for such elements it may have words for boxes and places only, so "has-sidebar" isn't one.
_FURNITURE = (
    r"(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|sidebar|menu|nav|navbar|navigation|breadcrumbs?|footer|masthead"
    r"|cookies?|consent|notices?|popup|modal|newsletter|subscribe|subscription|share|sharing|social|related|recommended"
    r"|comments?|respond|disqus|login|signup|search|widget|toolbar|pagination|pager|complementary|contentinfo)"
)
_PLACE = (
    r"(?:area|articles|bar|block|body|bottom|box|buttons?|container|form|icons?|inner|items?|links?|list|main|post|posts"
    r"|primary|secondary|site|slot|top|unit|wrap|wrapper|\d+)"
)
_CHROME_NAMES = re.compile(rf"(?:^|\s)(?:{_PLACE}[_-]+)*{_FURNITURE}(?:[_-]+(?:{_FURNITURE}|{_PLACE}))*(?=\s|$)", re.IGNORECASE)
_COMMENT = re.compile(r"(?:^|\s)comment(?:[_-]+(?:body|content|item|\d+))?(?=\s|$)", re.IGNORECASE)
_ANCHORED = frozenset("section h1 h2 h3 h4 h5 h6".split())  # their ids say what the text is about
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
# A page with one of these has an article that markup marks.
_MAIN = r"(?i)<(article|main)[\s>]"


def _is_chrome(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in _CHROME:
        return not (tag == "header" and in_article)  # an article's own header holds its title
    if tag == "form" and in_article:  # elsewhere a form may hold the whole page
        return True
    if not attributes or tag in ("html", "head", "body", "main"):
        return False
    values = {k.lower(): unescape(v.strip("\"'")) for k, v in _ATTRIBUTE.findall(attributes)}
    named = {k: values[k] for k in ("class", "id", "role") if k in values}
    if tag == "article":
        return bool(_COMMENT.search(" ".join(named.values())))
    if "hidden" in values or values.get("aria-hidden", "").lower() == "true" or _NOT_SHOWN.search(values.get("style", "")):
        return True
    if tag in _ANCHORED or "section" in named.get("class", "").lower().split():
        named.pop("id", None)
    return bool(named and _CHROME_NAMES.search(" ".join(named.values())))


class _Open:
    """An element not yet closed: an article, a main element, or one that is skipped."""

    def __init__(self, tag: str, kind: str):
        self.tag, self.kind, self.nested = tag, kind, 1


def text_blocks(html: str) -> list[str]:
    """The blocks of a page's main text in order: of its article, else its main element, else its body.

    An article inside a skipped element may be a teaser, or the element may
    enclose the page's article.  It counts if no article stands outside such
    elements and the text outside them is shorter.

    White space inside a block is one space.  Elements that a cut page leaves
    open last until its end.
    """
    blocks: dict[tuple[int, str], list[str]] = {}  # by number of skipped elements around the text, and kind
    opened: list[_Open] = []
    now: list[str] = []
    skipping = False

    def kinds() -> list[str]:
        """What stands around the text read last."""
        around = [x.kind for x in opened]
        while around and around[-1] == "skipped":
            around.pop()
        return around

    def close() -> None:
        text = " ".join(unescape("".join(now)).split())
        now.clear()
        if text:
            around = kinds()
            depth = around.count("skipped")
            inner = around[len(around) - around[::-1].index("skipped") :] if depth else around
            kind = "article" if "article" in inner else "main" if "main" in inner else "body"
            blocks.setdefault((depth, kind), []).append(text)

    position = at = 0
    last_end = html.rfind(">")
    tag_pattern = _TAG
    unclosed: set[str] = set()  # elements without an end tag in the rest of the page
    while found := _MARKUP.search(html, position):
        if not skipping:
            now.append(html[at : found.start()])
        if found[0] == "<!--":
            end = html.find("-->", found.end())
            position = at = end + 3 if end >= 0 else len(html)
            continue
        if found.start() > last_end:  # a tag cut off at the end of the page
            at = len(html)
            break
        if found[0] in ("<!", "<?"):
            position = at = html.find(">", found.end()) + 1
            continue
        tag = tag_pattern.match(html, found.start())
        if not tag:  # a quote is never closed: from here on tags end at the first ">"
            tag_pattern = _PLAIN_TAG
            tag = tag_pattern.match(html, found.start())
        position = at = tag.end()
        name = tag[2].lower()
        if skipping and opened[-1].tag == "p" and name in _BLOCKS and not (tag[1] and name == "p"):  # the next block ends a paragraph
            opened.pop()
            skipping = bool(opened) and opened[-1].kind == "skipped"
        if name in _BLOCKS and not skipping:
            close()
        if tag[1]:
            for i, x in enumerate(opened):
                if x.tag == name:
                    x.nested -= 1
                    if not x.nested:
                        if i < len(opened) - 1:
                            close()
                        del opened[i:]
                        skipping = bool(opened) and opened[-1].kind == "skipped"
                        break
            continue
        if name in _RAW:
            end = None if name in unclosed else re.compile(rf"</{name}\b[^>]*+>", re.IGNORECASE).search(html, position)
            if not end:
                unclosed.add(name)
            if end or not skipping:
                position = at = end.end() if end else len(html)
            continue
        if name in _VOID:
            continue
        if name == "body":
            opened.clear()
            skipping = False
            continue
        for x in opened:
            x.nested += x.tag == name
        if _is_chrome(name, tag[3], "article" in kinds()):
            if not tag[3].endswith("/") and len(opened) < _MOST_OPEN:
                opened.append(_Open(name, "skipped"))
                skipping = True
        elif name in ("article", "main") and len(opened) < _MOST_OPEN:
            close()  # also what stands before an inline element around it
            opened.append(_Open(name, name))
            skipping = False
    if not skipping:
        now.append(html[at:])
    close()
    if (0, "article") in blocks:
        return blocks[0, "article"]
    outside = blocks.get((0, "main")) or blocks.get((0, "body"), [])
    inside = min((x for x in blocks if x[0]), default=None)
    return max(outside, blocks.get(inside, []), key=lambda some: sum(map(len, some)))


def extract_text(pages: DataFrame, html: str = "html", url: str = "url") -> DataFrame:
    """``pages`` without ``html`` but with ``text``, the main text: blocks joined by line feeds, empty if there are none.

    A null page is empty.  Every page is compared with the others of its host,
    and copies of a whole text don't count as others.  Pages with an article or
    main element lose blocks that stand in most articles; pages without one lose
    all passages that they share.  Without a host nothing is compared.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in pages.columns if c not in (html, "text")])
    marked = F.coalesce(F.col(html).rlike(_MAIN), F.lit(True))
    articles = _without_notices(pages.where(marked), html, url, others)
    return articles.unionByName(_by_repeats(pages.where(~marked), html, url, others)).select("page.*", "text")


def _host(url: str) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))


def _digest(text: str) -> int:
    return xxhash.xxh64_intdigest(text) - (1 << 63)


def _join_blocks(found: DataFrame, join: Callable[[list[str], list[int]], str]) -> DataFrame:
    """``page`` and its text, which ``join`` makes of the second column, the blocks, and the third, what is repeated of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [join(b, r or []) for b, r in zip(*(x.to_pylist() for x in batch.columns[1:]))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["page", "text"])

    return found.mapInArrow(run, f"page {found.schema['page'].dataType.simpleString()}, text string")


def _long_blocks(texts: list[str]) -> list[pa.Array]:
    """A hash of all blocks, and one for each suffix of the text that starts with a long block, up to that block's end."""
    pages = [text_blocks(t) for t in texts]
    heads = [list({_digest(b) for b in p if b.count(" ") >= LEAST_REPEATED - 1}) for p in pages]
    return [pa.array([_digest("\n".join(p)) for p in pages], pa.int64()), pa.array(heads, pa.list_(pa.int64()))]


def _without_notices(pages: DataFrame, html: str, url: str, others: Column) -> DataFrame:
    """The articles without the blocks that most articles of their host share.

    Articles may quote each other, so only whole blocks count, and only the
    suffixes that start with one are compared.
    """
    key = F.xxhash64(row_key(pages))  # pages that share it by chance lose nothing: notices are told by their own hashes
    hashed = map_texts(pages, html, {"key": key, "host": _host(url)}, _long_blocks, "article long, heads array<long>")
    read = materialise(hashed.where("host != ''"))
    blocks = read.select("key", "host", "article", F.explode("heads").alias("head"))
    shared = blocks.groupBy("host", "head").agg(F.countDistinct("article").alias("sharing"))
    hosts = read.groupBy("host").agg(F.countDistinct("article").alias("articles"))
    often = shared.where(F.col("sharing") >= LEAST_ARTICLES)
    notices = often.join(hosts, "host").where("2 * sharing >= articles").select("host", "head")
    repeated = blocks.join(notices, ["host", "head"]).groupBy("key").agg(F.collect_set("head").alias("notices"))
    all_blocks = lambda texts: [pa.array(map(text_blocks, texts), pa.list_(pa.string()))]
    whole = map_texts(pages, html, {"key": key, "page": others}, all_blocks, "blocks array<string>")
    return _join_blocks(whole.join(repeated, "key", "left").select("page", "blocks", "notices"), remove_notices)


def remove_notices(blocks: list[str], notices: list[int]) -> str:
    """The blocks without those whose hashes are given; all of them if most of the text would go, as in versions of one article."""
    left = [b for b in blocks if _digest(b) not in notices] if notices else blocks
    return "\n".join(left if 2 * sum(map(len, left)) >= sum(map(len, blocks)) else blocks)


def _streams(texts: list[str]) -> list[pa.Array]:
    """Blocks, a hash of all of them, and one for the first words of each suffix of the page's word stream."""
    pages = [text_blocks(t) for t in texts]
    words = [" ".join(p).split(" ") for p in pages]
    digest = lambda some: _digest(" ".join(some))
    heads = [[digest(w[i : i + LEAST_REPEATED]) for i in range(len(w) - LEAST_REPEATED + 1)] for w in words]
    return [pa.array(pages, pa.list_(pa.string())), pa.array(map(digest, words), pa.int64()), pa.array(heads, pa.list_(pa.int64()))]


def _by_repeats(pages: DataFrame, html: str, url: str, others: Column) -> DataFrame:
    """Main text from a suffix array of each host, ordered as far as it matters.

    Suffixes of the pages' word streams that agree in their first words stand
    next to each other in the array.  Grouping them by a hash of these words
    finds the same repeats without sorting a host in one place: a host's
    suffixes spread over all tasks, and partial aggregation meets common ones.
    """
    keep = {"key": row_key(pages), "host": _host(url), "page": others}
    read = materialise(map_texts(pages, html, keep, _streams, "blocks array<string>, stream long, heads array<long>"))
    suffixes = read.where("host != ''").select("key", "host", "stream", F.posexplode("heads").alias("at", "head"))
    repeated = suffixes.groupBy("host", "head").agg(F.min("stream").alias("a"), F.max("stream").alias("b")).where("a != b")
    covered = suffixes.join(repeated, ["host", "head"]).groupBy("key").agg(F.collect_set("at").alias("covered"))
    return _join_blocks(read.join(covered, "key", "left").select("page", "blocks", "covered"), remove_covered)


def remove_covered(blocks: list[str], covered: list[int]) -> str:
    """The blocks without the words in a repeated passage; ``covered`` says where such passages start."""
    words = [b.split(" ") for b in blocks]
    drop = np.zeros(sum(map(len, words)) + LEAST_REPEATED + 1, np.int64)
    np.add.at(drop, np.array(covered, np.int64), 1)
    np.add.at(drop, np.array(covered, np.int64) + LEAST_REPEATED, -1)
    unique = iter((np.cumsum(drop) == 0).tolist())
    left = (" ".join([w for w in block if next(unique)]) for block in words)
    return "\n".join(x for x in left if x)
