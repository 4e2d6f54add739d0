"""Main text of web pages, by deducing the template that pages of a host share.

Pages of one host come from one template. Its tokens, tags with their place in
the page and fixed texts, occur equally often on each page that has them:
tokens with the same occurrence vector form an equivalence class. Tokens of a
class that keep their order on every page are valid; valid classes nest into
the template. What the template leaves open are slots, inside the article too,
and the slots outside menus, notices, adverts and the like hold the page's text.
A page's own article is never taken for template, even when several pages carry
the same one.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from stationlake.operators.joins import dimension_join

# Pages that are compared with each other, about. Larger hosts form several groups of even size.
GROUP_PAGES = 64
# Pages held at a time. Only rows that repeat a page make a group larger.
HELD_PAGES = 4 * GROUP_PAGES
# Pages that must agree before a text counts as part of the template.
MIN_SUPPORT = 4

# A tag ends at the next "<" or the end of the page if nothing closes it, so that no part is read again for each tag.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?:[!?]|/(?![a-zA-Z]))[^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*(?=[<>]|\Z)|[^<>]*)>?", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements without text of the page; everything up to their end tag is skipped.
RAW_END = {name: re.compile(rf"</{name}\b[^>]*(?:>|\Z)", re.I) for name in (
    "script", "style", "noscript", "textarea", "title", "template", "iframe", "svg", "select")}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt",
          "u", "var", "wbr", "br", "img"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Open elements that the start of another one ends. Every block element ends a paragraph.
ENDS = {"li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}
# Elements, and words in a class, id or role, that never hold the article.
ASIDE_TAGS = {"nav", "header", "footer", "aside", "form", "button", "dialog", "menu", "head"}
ADVERTS = {"ad", "ads", "advert", "adverts", "advertisement", "promo", "sponsor", "sponsored"}
# Parts that list other articles, or hold readers' own.
FEEDS = {"aside", "comment", "comments", "disqus", "footer", "related", "reply", "respond", "sidebar", "widget"}
NOTICES = {"breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies", "newsletter", "notice",
           "subscribe"}
ASIDE_NAMES = ADVERTS | FEEDS | NOTICES | {
    "banner", "contentinfo", "header", "menu", "modal", "nav", "navbar", "navigation", "popup", "search", "share",
    "sharing", "social", "toolbar"}
# Elements that are text themselves. A class such as "search" describes what they say, not what they are for.
TEXT_TAGS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "figure", "figcaption", "td", "th"}
MAIN_TAGS = {"article", "main"}
# How much the text of an inline element counts: fully, only inside a sentence, not at all.
OWN, BESIDE, ADVERT = range(3)


@dataclass(frozen=True)
class Block:
    """A run of text between block elements, and where in the page it stands."""

    path: int
    text: str
    aside: bool
    main: bool


class Element(NamedTuple):
    """An open element; ``path`` is a hash of the block elements around its text, ``block`` the innermost."""

    name: str
    block: str
    path: int
    aside: bool = False
    feed: bool = False
    main: bool = False
    counts: int = OWN


def aside_words(name: str, labels: list[str], main: bool) -> set[str]:
    """The words in an element's classes, id and role that set it apart from the article."""
    if name in ("html", "body", "main"):
        return set()
    found: set[str] = set()
    for label in labels:
        words = [w.lower() for w in _WORD.findall(label)]
        # "has-sidebar" describes a neighbour, "post-header" the article's own heading.
        if words and words[0] not in ("has", "with", "no"):
            own_heading = main or not {"article", "post", "entry"}.isdisjoint(words)
            found.update(w for w in words if w in ASIDE_NAMES and not (w == "header" and own_heading))
    return found & (ADVERTS | NOTICES) if name in TEXT_TAGS else found


def blocks(page: str) -> list[Block]:
    """The text blocks of a page, in order. Character references are decoded, white space is single.

    Inline adverts are left out of their sentence. Other inline elements with a
    telling name, such as a link to share, stay inside a sentence, and are set
    apart where they stand alone.
    """
    found: list[Block] = []
    stack = [Element("", "", 0)]
    opened: Counter[str] = Counter()
    parts: list[tuple[str, int]] = []
    main_seen = False
    done = 0

    def add(text: str) -> None:
        if text and stack[-1].counts != ADVERT:
            parts.append((html.unescape(text), stack[-1].counts))

    def close_block() -> None:
        text = " ".join("".join(t for t, _ in parts).split())
        if text:
            top = stack[-1]
            alone = (any(counts == BESIDE and t.strip() for t, counts in parts)
                     and not any(c.isalnum() for t, counts in parts if counts == OWN for c in t))
            found.append(Block(top.path, text, top.aside or alone, top.main))
        parts.clear()

    def close_element(name: str) -> None:
        first = len(stack) - 1
        while stack[first].name != name:
            first -= 1
        if any(e.name == e.block for e in stack[first:]):
            close_block()
        opened.subtract(e.name for e in stack[first:])
        del stack[first:]

    while token := _TOKEN.search(page, done):
        add(page[done:token.start()])
        done = token.end()
        closing, name, attributes = token.groups()
        if name is None:
            continue
        name = name.lower()
        if closing:
            if opened[name]:
                close_element(name)
            elif name == "p":
                close_block()
            continue
        if name in RAW_END:
            if not attributes.endswith("/"):
                end = RAW_END[name].search(page, done)
                done = end.end() if end else len(page)
            continue
        top = stack[-1]
        labels, words = [], set()
        if "=" in attributes:
            labels = [x for m in _NAMES.finditer(attributes) for x in next(filter(None, m.groups()), "").split()]
            words = aside_words(name, labels, top.main)
        if name in INLINE:
            if name == "br":
                add(" ")
            elif name not in VOID and (words or opened[name]):
                counts = ADVERT if words & ADVERTS else BESIDE if words else OWN
                stack.append(top._replace(name=name, counts=max(top.counts, counts)))
                opened[name] += 1
            continue
        close_block()
        if name in VOID:
            continue
        while (last := stack[-1].block) == "p" or last in ENDS.get(name, ()):
            close_element(last)
        _, _, path, aside, feed, main, counts = stack[-1]
        aside = aside or counts != OWN
        if name in MAIN_TAGS and not words and not main and not (aside and (feed or main_seen)):
            # The first article ends menus and notices that were left open before it.
            aside, main, main_seen = False, True, True
        elif words or (name in ASIDE_TAGS and not (name == "header" and main)):
            aside, feed = True, feed or name in FEEDS or not words.isdisjoint(FEEDS)
        path = xxhash.xxh3_64_intdigest(" ".join([name, *sorted(labels)]), seed=path)
        stack.append(Element(name, name, path, aside, feed, main))
        opened[name] += 1
    add(page[done:])
    close_block()
    return found


def in_order(tokens: list, places: dict) -> tuple[list, list]:
    """The tokens of a class that keep one order on every page, and those that move between them."""
    at = np.array([[found[0] for _, found in sorted(places[t].items())] for t in tokens])
    order = np.lexsort(at.T[::-1])
    at = at[order]
    # Most tokens stand behind all earlier ones on every page; only the others are compared in pairs.
    steady = ((np.maximum.accumulate(at) == at) & (np.minimum.accumulate(at[::-1])[::-1] == at)).all(1)
    unsteady = np.flatnonzero(~steady)
    before = np.ones((len(unsteady), len(unsteady)), bool)
    for page in at[unsteady].T:
        before &= page[:, None] <= page
    clash = ~(before | before.T)
    kept = np.ones(len(unsteady), bool)
    while (n := clash[:, kept].sum(1) * kept).any():
        kept[n.argmax()] = False
    steady[unsteady[kept]] = True
    return [tokens[i] for i in order[steady]], [tokens[i] for i in order[~steady]]


def nested(tokens: list, places: dict) -> set:
    """The tokens whose equivalence classes nest into one template.

    The class on most pages is the outer one. The others must stand in the same
    of its slots on every page, and nest there in turn; tokens that change slots
    are no part of the template.
    """
    template: set = set()
    waiting = [tokens]
    while waiting:
        classes = defaultdict(list)
        for token in waiting.pop():
            classes[frozenset((page, len(found)) for page, found in places[token].items())].append(token)
        once = [v for v in classes if all(n == 1 for _, n in v)]
        if not once:
            # What repeats within a page has no slots that others could stand in.
            template.update(t for members in classes.values() for t in members)
            continue
        outer = max(once, key=lambda v: (len(v), len(classes[v]), min(classes[v])))
        chain, moving = in_order(classes.pop(outer), places)
        template.update(chain)
        marks = {page: [places[t][page][0] for t in chain] for page, _ in outer}
        slots = defaultdict(list)
        for token in [*moving, *(t for members in classes.values() for t in members)]:
            found = {frozenset(bisect_right(marks[page], place) for place in at)
                     for page, at in places[token].items() if page in marks}
            if len(found) <= 1:
                slots[next(iter(found), None)].append(token)
        waiting.extend(slots.values())
    return template


def template_texts(pages: list[list[Block]]) -> set[tuple[int, str]]:
    """Fixed texts of the template that some pages of a host share, as ``(path, text)``.

    Pages with the same text outside menus and notices count once, since they
    say nothing about the template. Inside an article a text is fixed only if
    its kind of element holds nothing but fixed texts: a sentence that returns
    among an article's paragraphs is the article's own.
    """
    distinct = list({tuple((b.path, b.text) for b in page if not b.aside): page for page in pages}.values())
    places: dict[tuple[int, str], dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
    for number, page in enumerate(distinct):
        for place, block in enumerate(page):
            for token in ((block.path, ""), (block.path, block.text)):
                places[token][number].append(place)
    support = max(MIN_SUPPORT, len(distinct) // 2)
    template = {t for t in nested([t for t in places if len(places[t]) >= support], places) if t[1]}
    own = {b.path for page in distinct for b in page if b.main and (b.path, b.text) not in template}
    return {t for t in template if t[0] not in own}


def main_texts(pages: list[str], template: set[tuple[int, str]] | None = None) -> list[str]:
    """The main text of each page of a host: its blocks in order, one per line.

    The text is what the template leaves open. Names of tags and classes tell
    which of these slots belong to the article, where a page has one. ``template``
    holds what earlier pages of the group have shown, and gains what these show.
    """
    parsed = [blocks(page) for page in pages]
    template = set() if template is None else template
    template |= template_texts(parsed)
    out = []
    for page in parsed:
        slots = [b for b in page if not b.aside]
        article = [b for b in slots if b.main] or slots
        article = [b for b in article if (b.path, b.text) not in template] or article
        out.append("\n".join(b.text for b in article))
    return out


def extract_pages(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                  html_column: str = "html") -> DataFrame:
    """``page_id, url, text`` of every row.

    The pages of each host are counted first and dealt evenly into groups of
    about ``GROUP_PAGES``, so that many tasks share a large host and no group
    is too small to show the template. NULL or empty pages have an empty text,
    pages without a URL form a host of their own, repeated rows give a row
    each, and other columns are ignored.
    """
    rows = pages.select(pages[id_column].alias("page_id"), pages[url_column].cast("string").alias("url"),
                        pages[html_column].cast("string").alias("html"))
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?#]*)", 1))
    hosted = rows.select("*", host.alias("host"))
    large = (hosted.groupBy("host").agg(F.ceil(F.count("*") / GROUP_PAGES).alias("groups"))
             .where("groups > 1"))
    keyed = dimension_join(hosted, large, "host", "left").select(
        "page_id", "url", "html", "host",
        F.pmod(F.xxhash64("page_id", "url"), F.coalesce("groups", F.lit(1))).alias("group"))
    id_type = rows.schema["page_id"].dataType
    schema = pa.schema([("page_id", to_arrow_type(id_type)), ("url", pa.string()), ("text", pa.string())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        template: set[tuple[int, str]] = set()

        def finished() -> pa.RecordBatch:
            ids, urls, texts = zip(*((i, u, h or "") for i, u, h, *_ in held))
            held.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, schema.field("page_id").type), pa.array(urls, pa.string()),
                 pa.array(main_texts(list(texts), template), pa.string())], schema=schema)

        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("page_id", "url", "html", "host", "group"))):
                row = tuple(v.as_py() for v in row)
                if held and (row[3:] != held[-1][3:] or len(held) == HELD_PAGES):
                    same = row[3:] == held[-1][3:]
                    yield finished()
                    if not same:
                        template.clear()
                held.append(row)
        if held:
            yield finished()

    return (keyed.repartition("host", "group").sortWithinPartitions("host", "group")
            .mapInArrow(extract, f"page_id {id_type.simpleString()}, url string, text string"))
