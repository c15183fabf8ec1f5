"""The main text of web pages, freed from what a site repeats around it.

Every element subtree outside the article is hashed, Spark counts on how many pages of
its host each hash occurs, and subtrees that recur are deleted as the site's template.
Elements whose name, class, id or role says that they are menus, headers, footers,
sidebars, notices, adverts, forms or reader comments go as well, which also covers
hosts with few pages. The article itself is never judged by recurrence: copied articles keep their text.

A form or a class can also mark a wrapper around the whole page, such as "has-sidebar". So
those marks don't count around the article, which is the article or main element with the
fewest of them, nor on an element that holds most of the text. Inside the article only whole
class names mark an element. A recurring subtree with most of a page's text is no template.

A page without an article or main element counts as all article but for the template.
Blocks are joined by one space, in page order. A null page has an empty text, and a
page with a null or unreadable address belongs to the host "". Broken or cut-off markup
is read as far as it goes. Extra columns are kept.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType

#: Pages of a host on which a subtree must occur to count as template.
TEMPLATE_PAGES = 10

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+|[^>]*)>|<[!?/][^>]*(?:>|\Z)|<[a-zA-Z][^>]*\Z""", re.S)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_PARTS = re.compile(r"[a-z]+")
#: Elements whose content is no markup.
_RAW = frozenset("script style textarea title noscript template iframe svg".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that an element of the same kind ends.
_ENDS_ITSELF = frozenset("p li dt dd tr td th option".split())
_ASIDE = frozenset("nav header footer aside button select menu dialog head".split()) | _RAW
#: Words in a class, id or role that mark what isn't the article.
_ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent gdpr notice alert popup modal "
    "nav navbar navigation menu breadcrumb breadcrumbs header footer masthead sidebar complementary contentinfo search newsletter "
    "subscribe subscription signup share sharing social related recommended comment comments disqus replies".split()
)


@dataclass
class Element:
    name: str
    start: int  # of its content
    aside: bool
    article: int  # number of the article that it is or is in, or 0
    first_block: int
    marks: tuple[int, ...] = ()  # forms and elements with a telling class around it, which may be wrappers
    holds_article: bool = False


@dataclass
class Page:
    """Blocks of text, and the hash and block range of each subtree outside the article."""

    blocks: list[tuple[str, bool, int, tuple[int, ...]]]  # text, aside, article, marks
    subtrees: list[tuple[int, int, int]]  # hash, first block, end block
    articles: list[tuple[int, ...]]  # marks around each article; the first entry is for none
    inner: list[bool]  # for each mark, whether it is inside an article


def _is_marked(name: str, attributes: str, in_article: bool) -> bool:
    """Whether a class, id or role says that the element is beside the article."""
    if not attributes or name in ("html", "body", "article", "main"):
        return False
    split = (lambda n: n.strip("\"'").split()) if in_article else _PARTS.findall
    return any(w in _ASIDE_WORDS for n in _NAMES.findall(attributes) for w in split(n.lower()))


def read_page(source: str) -> Page:
    """Split a page into blocks of text and note its element subtrees."""
    page, pieces, stack = Page([], [], [()], []), [], [Element("", 0, False, 0, 0)]
    at = 0

    def end_block() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            page.blocks.append((text, stack[-1].aside, stack[-1].article, stack[-1].marks))

    def close(depth: int, end: int) -> None:
        while len(stack) > depth:
            e = stack.pop()
            if e.holds_article or e.article:
                stack[-1].holds_article = True
            elif e.name not in _INLINE and len(page.blocks) > e.first_block:
                digest = blake2b(source[e.start : end].encode("utf-8", "replace"), digest_size=8, person=e.name.encode()[:16]).digest()
                page.subtrees.append((int.from_bytes(digest, "little", signed=True), e.first_block, len(page.blocks)))

    while at < len(source):
        tag = _MARKUP.search(source, at)
        if not tag:
            pieces.append(source[at:])
            break
        pieces.append(source[at : tag.start()])
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name not in _INLINE:
            end_block()
        if tag[1]:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].name == name), 0)
            if depth:
                close(depth, tag.start())
        elif name in _RAW and not (name == "svg" and tag[3].endswith("/")):
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>?", re.I).search(source, at)
            at = end.end() if end else len(source)
        elif name not in _VOID and not tag[3].endswith("/"):
            if name not in _INLINE:
                depth = len(stack) - 1
                while depth and stack[depth].name in _INLINE:
                    depth -= 1
                if depth and (stack[depth].name == "p" or stack[depth].name == name and name in _ENDS_ITSELF):
                    close(depth, tag.start())
            above = stack[-1]
            marked = _is_marked(name, tag[3], above.article > 0)
            aside = above.aside or name in _ASIDE or marked and above.article > 0
            article, marks = 0 if aside else above.article, above.marks
            if not aside and name in ("article", "main"):
                article = len(page.articles)
                page.articles.append(marks)
            elif not aside and (marked or name == "form"):
                marks += (len(page.inner),)
                page.inner.append(above.article > 0)
            stack.append(Element(name, at, aside, article, len(page.blocks), marks))
    end_block()
    close(1, len(source))
    return page


def template_hashes(source: str | None) -> list[int]:
    """Hashes of the page's subtrees outside the article."""
    return sorted({h for h, _, _ in read_page(source).subtrees}) if source else []


def _main_blocks(page: Page) -> set[int]:
    """Numbers of the blocks that are the article's or, without one, aren't beside the text."""
    blocks = {k: b for k, b in enumerate(page.blocks) if not b[1]}
    size, plain = Counter(), 0
    for text, _, article, marks in blocks.values():
        size[article] += len(text)
        plain += len(text) * (not article and not marks)
    best = min((a for a in size if a), key=lambda a: (len(page.articles[a]), -size[a]), default=0)
    if best and page.articles[best] and plain > size[best]:
        best = 0  # only a sidebar's teasers are articles
    if best:
        blocks = {k: b for k, b in blocks.items() if b[2]}
    held = Counter()
    for text, _, _, marks in blocks.values():
        held.update({m: len(text) for m in marks})
    total = sum(len(b[0]) for b in blocks.values())
    wrappers = {m for m, n in held.items() if 2 * n > total and (not best or page.inner[m])} | set(page.articles[best])
    return {k for k, b in blocks.items() if wrappers.issuperset(b[3])}


def main_text(source: str | None, template: list[int] | None) -> str:
    """The text left when the template's subtrees and everything beside the article are gone."""
    if not source:
        return ""
    page, template = read_page(source), set(template or ())
    wanted = _main_blocks(page)
    gone, copied = set(), set()
    total = sum(len(page.blocks[k][0]) for k in wanted)
    for h, first, end in page.subtrees:
        if h in template:
            part = wanted.intersection(range(first, end))
            most = 2 * sum(len(page.blocks[k][0]) for k in part) > total
            (copied if most else gone).update(part)
    return " ".join(page.blocks[k][0] for k in sorted(wanted - (gone - copied)))


@F.arrow_udf(ArrayType(LongType()))
def _hashes(pages: pa.Array) -> pa.Array:
    return pa.array([template_hashes(p.as_py()) for p in pages], pa.list_(pa.int64()))


@F.arrow_udf(StringType())
def _texts(pages: pa.Array, templates: pa.Array) -> pa.Array:
    return pa.array([main_text(p.as_py(), t.as_py()) for p, t in zip(pages, templates)], pa.string())


def extract_text(pages: DataFrame, url: str = "url", source: str = "html", template_pages: int = TEMPLATE_PAGES) -> DataFrame:
    """Add ``text``, the main text of each page, and ``n_chars``."""
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    keyed = pages.withColumns({"_host": host, "_page": F.xxhash64(host, source)})
    subtrees = keyed.select("_host", "_page", F.explode(_hashes(source)).alias("_subtree"))
    template = subtrees.groupBy("_host", "_subtree").agg(F.countDistinct("_page").alias("n")).where(F.col("n") >= template_pages).drop("n")
    to_delete = subtrees.join(template, ["_host", "_subtree"]).groupBy("_page").agg(F.collect_set("_subtree").alias("_template"))
    return (
        keyed.join(to_delete, "_page", "left").withColumn("text", _texts(source, "_template"))
        .withColumn("n_chars", F.length("text").cast("long")).select(*pages.columns, "text", "n_chars")
    )
