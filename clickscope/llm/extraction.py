"""Main text of web pages, with the site's template removed.

The hash of an element's content identifies a subtree.  Spark counts on how many different pages of
a host each subtree occurs; those that many pages share are the site's template and are deleted.
Elements that are never running text, by their tag or by the words of their class and id, go too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+)>?", re.S)
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Words of running text; scripts without spaces count by character.
_TEXT_WORD = re.compile(r"[\u0e00-\u0eff\u3040-\u30ff\u3400-\u9fff]|[^\s\u0e00-\u0eff\u3040-\u30ff\u3400-\u9fff]+")

#: Elements whose content is not markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp", "noembed", "noframes"}
_RAW_END = {tag: re.compile(rf"</{tag}\b[^>]*>", re.I) for tag in RAW}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that begin and end a block of text.
BLOCK = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl", "dt", "fieldset", "figcaption", "figure",
    "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hr", "html", "legend", "li", "main", "menu", "nav", "ol", "p", "pre", "section",
    "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
#: Blocks that may hold other blocks; a site's template is made of these, an author's text of paragraphs.
CONTAINER = {"aside", "div", "dl", "fieldset", "footer", "form", "header", "menu", "nav", "ol", "section", "table", "ul"}
#: An element of the first kind ends an open one of the second.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements that hold the page's text, whatever their class says.  An article in an article is a comment or teaser.
PAGE = {"html", "body", "main", "article"}
#: Never part of the main text.
DROPPED = {"head", "nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu", "svg", "template", "object", "canvas", "audio", "video", "map"} | RAW
#: Words of a class, id or role that mark such an element, unless it is or holds one of ``PAGE``.
BOILERPLATE = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie",
    "cookies", "disqus", "footer", "gdpr", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "pager",
    "pagination", "popup", "promo", "promotion", "related", "replies", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}


@dataclass
class Page:
    """Text blocks in page order, and the subtrees that could be template."""

    blocks: list[tuple[str, bool, bool]] = field(default_factory=list)  # text, inside an article, boilerplate by its mark-up
    subtrees: list[tuple[int, int, int, int | None]] = field(default_factory=list)  # hash, first block, block after the last, hash of the article around it


def _has_boilerplate_word(attributes: str) -> bool:
    return bool(attributes) and any(not BOILERPLATE.isdisjoint(map(str.lower, _WORD.findall("".join(x)))) for x in _NAMES.findall(attributes))


def parse_page(html: str) -> Page:
    """Blocks and subtrees of a page.  Unclosed and crossed tags are tolerated.

    Candidates for the template are all containers that don't hold an article or main element.
    """
    page = Page()
    shape: list[str] = []  # tags and text, for the hashes
    stack: list[tuple[str, int, int, bool, tuple[int, ...], int]] = []  # tag, first block, place in shape, article, marks, articles begun before its content
    articles = outermost = 0  # article and main elements so far, and the subtrees before the outermost open one
    marks: list[bool] = []  # for each element marked as boilerplate, whether that holds
    by_tag: list[bool] = []
    texts: list[str] = []
    article, dropped = False, ()
    found: list[tuple[str, bool, tuple[int, ...]]] = []

    def end_block() -> None:
        if texts:
            if value := " ".join(unescape("".join(texts)).split()):
                found.append((value, article, dropped))
                shape.append(value)
            texts.clear()

    def content_hash(at: int) -> int:
        return xxh64_intdigest("\0".join(shape[at:])) - (1 << 63)

    def close(depth: int) -> None:
        nonlocal article, dropped
        while len(stack) > depth:
            if stack[-1][0] in BLOCK or stack[-1][4] != (stack[-2][4] if len(stack) > 1 else ()):
                end_block()
            tag, first, at, inside, _, before = stack.pop()
            if tag in CONTAINER and len(found) > first and articles == before:
                page.subtrees.append((content_hash(at), first, len(found), None))
            article, dropped = (stack[-1][3], stack[-1][4]) if stack else (False, ())
            if inside and not article and len(page.subtrees) > outermost:
                around = content_hash(at)
                page.subtrees[outermost:] = [(*x[:3], around) for x in page.subtrees[outermost:]]

    position = start = 0
    while (at := html.find("<", position)) >= 0:
        if (match := _TOKEN.match(html, at)) is None:  # a bracket in running text
            position = at + 1
            continue
        texts.append(html[start:at])
        position = start = match.end()
        closing, tag, attributes = match[1], match[2], match[3]
        if tag is None:
            continue
        if html[position - 1] != ">":  # an unclosed quote: the tag ends at the next bracket
            position = start = html.find(">", position) + 1 or len(html)
        tag = tag.lower()
        if closing:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                close(depth)
            elif tag in BLOCK:
                end_block()
            continue
        if tag in VOID:
            texts.append(" ")
            if tag == "hr":
                end_block()
            continue
        if tag in RAW:
            end = _RAW_END[tag].search(html, position)
            position = start = end.end() if end else len(html)
            continue
        if tag in BLOCK:
            end_block()
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == "p" or stack[i][0] in ENDS.get(tag, ()):
                    close(i)
                elif stack[i][0] in BLOCK:
                    break
        holds_page = tag in PAGE and not (tag == "article" and any(x[0] == "article" for x in stack))
        if holds_page:
            for i in dropped:
                marks[i] = marks[i] and by_tag[i]
        marked = not holds_page and (tag in DROPPED or _has_boilerplate_word(attributes)) and not (article and tag == "header")  # an article's own header has its title
        if not marked and tag not in BLOCK:
            continue
        if marked:
            end_block()
            dropped = (*dropped, len(marks))
            marks.append(True)
            by_tag.append(tag in DROPPED)
        shape.append(f"<{tag}>")
        if tag in ("article", "main"):
            articles += 1
            if not article:
                article, outermost = True, len(page.subtrees)
        stack.append((tag, len(found), len(shape), article, dropped, articles))
    texts.append(html[start:])
    close(0)
    end_block()
    page.blocks = [(text, inside, any(marks[i] for i in around)) for text, inside, around in found]
    return page


def main_text(html: str, template: set[int] = frozenset()) -> str:
    """The page's text, a line for each block, without the subtrees whose hashes are in ``template``.

    Of what is left, marked boilerplate goes.  Article and main elements stand for the page if they hold
    most of the words that are left then; otherwise all of it stays.
    """
    page = parse_page(html)
    gone = {i for key, a, b, _ in page.subtrees if key in template for i in range(a, b)}
    left = [(text, inside) for i, (text, inside, drop) in enumerate(page.blocks) if i not in gone and not drop]
    within = [text for text, inside in left if inside]
    if 0 < len(within) < len(left):
        words = [len(_TEXT_WORD.findall("\n".join(x))) for x in (within, [text for text, _ in left])]
        if 2 * words[0] > words[1]:
            return "\n".join(within)
    return "\n".join(text for text, _ in left)


def extract_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html", shared_by: int = 5) -> DataFrame:
    """Main text of every page: ``page_id``, ``url`` and ``text``.

    A subtree is template if at least ``shared_by`` pages of its host with different content hold it.
    Within an article or main element, that element's content has to differ, so a story that is
    printed on several pages stays.
    White space inside a block becomes one space, and blocks are joined by newlines.  Null, empty
    and malformed pages give what text they have, or an empty string.
    """
    host = F.coalesce(F.lower(F.regexp_extract(pages[url].cast("string"), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    rows = pages.select(pages[page_id].alias("page_id"), pages[url].alias("url"), host.alias("host"), F.coalesce(pages[html].cast("string"), F.lit("")).alias("html"))
    rows = rows.withColumn("content", F.xxhash64("host", "html"))

    def subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, *x) for i, value in enumerate(batch.column("html").to_pylist()) for x in {(x[0], x[3]) for x in parse_page(value).subtrees}]
            if found:
                at, keys, around = zip(*found)
                same = batch.select(["host", "content"]).take(pa.array(at))
                yield pa.RecordBatch.from_arrays([*same.columns, pa.array(keys, pa.int64()), pa.array(around, pa.int64())], names=["host", "content", "subtree", "around"])

    held = rows.select("host", "content", "html").mapInArrow(subtrees, "host string, content bigint, subtree bigint, around bigint").distinct()
    places = held.select("host", "subtree", F.coalesce("around", "content").alias("place")).distinct()
    template = places.groupBy("host", "subtree").agg(F.count("*").alias("pages")).where(F.col("pages") >= shared_by)
    gone = held.join(template, ["host", "subtree"]).groupBy("content").agg(F.collect_set("subtree").alias("template"))
    schema = T.StructType([rows.schema["page_id"], rows.schema["url"], T.StructField("text", T.StringType())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(value, set(keys or ())) for value, keys in zip(batch.column("html").to_pylist(), batch.column("template").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=schema.names)

    return rows.join(gone, "content", "left").select("page_id", "url", "html", "template").mapInArrow(extract, schema)
