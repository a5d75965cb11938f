"""Main text of web pages by scoring the element tree.

Paragraphs pass points for their length and commas to the elements around
them, an element's points are discounted by the share of its text in links, and
the best container is kept together with siblings that score like it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from flagrank.functions.columns import col
from flagrank.sources.tables import table_path

# Elements without content, with raw content, and that never hold article text.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe noframes xmp".split())
SKIPPED = frozenset(
    "head nav header footer aside button select option dialog menu svg math canvas object audio video".split()
) | RAW
# Elements that run inside a line of text; all others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rp rt s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
PARAGRAPHS = frozenset("p pre blockquote td li dd h1 h2 h3 h4 h5 h6".split())
# A start tag ends an open element of these kinds.
ENDS_P = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu "
    "nav ol p pre section table ul".split()
)
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
SCOPES = frozenset("ul ol dl table article section div body td th".split())
# Words in class, id or role that mark parts around the article.
AROUND = frozenset(
    "ad ads adbox adslot advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies disqus feedback footer gdpr masthead menu modal nav navbar navigation "
    "newsletter notice notification outbrain pager pagination paywall popup promo promotion related replies respond "
    "search share sharing shoutbox sidebar signup social sponsor sponsored subscribe taboola toolbar widget".split()
)

# As in browsers, quotes count only after an equals sign.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*+\"[^\"]*\"|=\s*+'[^']*'|[^>])*+)>", re.S
)
MARKS = re.compile(r"(?:^|\s)(class|id|role|hidden|aria-hidden)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?", re.I)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Readers' remarks are prose as well, so their points do not tell them from the article.
REMARKS = frozenset("comment comments disqus replies respond shoutbox".split())
# Headings and paragraphs are named after what they say, not after their place.
NAMED_BY_TEXT = frozenset("p pre blockquote h1 h2 h3 h4 h5 h6".split())
HINTED, MARKED = 1, 2
# A marked part with fewer points is not article text.
ARTICLE_POINTS = 2
# Points reach so many containers; so far around the best one, paragraphs belong to it.
LEVELS = 3


class Element:
    __slots__ = ("tag", "parent", "parts", "skipped", "score", "chars", "linked", "scored", "mark")

    def __init__(self, tag: str, parent: Element | None, skipped: bool) -> None:
        self.tag, self.parent, self.skipped = tag, parent, skipped
        self.parts: list[str | Element] = []
        self.score, self.chars, self.linked, self.scored, self.mark = 0.0, 0, 0, False, 0


def _hidden(marks: list[tuple[str, str]]) -> bool:
    return any(name.lower() == "hidden" or name.lower() == "aria-hidden" and "true" in value.lower() for name, value in marks)


def _mark(marks: list[tuple[str, str]]) -> int:
    """``MARKED`` if a name says that the element lies around the article,
    ``HINTED`` if such a word is only part of a name, as in ``has-sidebar``."""
    mark = 0
    for _, value in marks:
        for name in value.strip("\"'").split():
            parts = {x.lower() for x in NAME_PART.findall(name)}
            if parts & REMARKS or parts and parts <= AROUND:
                return MARKED
            if parts & AROUND:
                mark = HINTED
    return mark


class OpenTags:
    """How many elements of each kind are open since the innermost scope, so that
    no tag has to look through all elements around it."""

    def __init__(self) -> None:
        self.total: Counter[str] = Counter()
        self.scopes: list[Counter[str]] = [Counter()]

    def open(self, tag: str) -> None:
        if tag in SCOPES:
            self.scopes.append(Counter())
        self.total[tag] += 1
        self.scopes[-1][tag] += 1

    def close_to(self, node: Element, tags: frozenset[str] | set[str]) -> Element:
        """Close elements from ``node`` up to the first of ``tags``; returns its parent."""
        while True:
            self.total[node.tag] -= 1
            self.scopes[-1][node.tag] -= 1
            if node.tag in SCOPES:
                self.scopes.pop()
            if node.tag in tags:
                return node.parent
            node = node.parent


def parse(html: str) -> Element:
    """The element tree, forgiving missing and stray end tags."""
    root = node = Element("body", None, False)
    at, end, marked, tags = 0, len(html), False, OpenTags()
    last = html.rfind(">")
    while at < end:
        found = MARKUP.search(html, at) if at <= last or html.find("<!", at) >= 0 else None
        if text := html[at : found.start() if found else end]:
            node.parts.append(unescape(text))
        if not found:
            break
        at = found.end()
        closing, tag, attributes = found.groups()
        if not tag:
            continue
        tag = tag.lower()
        if tag in ("html", "body"):
            continue
        if closing:
            if tags.total[tag]:
                node = tags.close_to(node, {tag})
            continue
        ended = ENDS.get(tag) or ({"p"} if tag in ENDS_P else ())
        if any(tags.scopes[-1][x] for x in ended):
            node = tags.close_to(node, ended)
        marks = MARKS.findall(attributes) if attributes else []
        child = Element(tag, node, tag in SKIPPED or _hidden(marks))
        if marks and tag not in NAMED_BY_TEXT and tag not in ("article", "main"):
            child.mark = _mark(marks)
        if tag == "form":  # some pages are one form as a whole
            child.mark = child.mark or HINTED
        marked = marked or child.mark > 0
        node.parts.append(child)
        if tag in RAW:
            close = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            at = close.end() if close else end
        elif tag not in VOID and not attributes.endswith("/"):
            node = child
            tags.open(tag)
    if marked:
        _skip_marked(root)
    return root


def _walk(root: Element) -> Iterator[Element]:
    """Kept elements, parents first, without recursion."""
    stack = [root]
    while stack:
        node = stack.pop()
        yield node
        stack.extend(x for x in reversed(node.parts) if isinstance(x, Element) and not x.skipped)


def _skip_marked(root: Element) -> None:
    """Skip marked elements, unless they have the points of an article and hold
    one, or are only hinted at. Points are paragraphs, commas and length, less
    the share of links."""
    sums: dict[int, tuple[float, int, int, bool]] = {}
    for node in reversed(list(_walk(root))):
        own = "".join(x for x in node.parts if isinstance(x, str))
        points, chars, linked, article = sums.pop(id(node), (0.0, 0, 0, False))
        chars += len(own.strip())
        points += own.count(",") + own.count("،") + own.count("、") + len(own.strip()) / 100
        points += node.tag in PARAGRAPHS and chars > 0
        if node.tag == "a":
            linked = chars
        if node.mark and (
            points * (1 - linked / max(chars, 1)) < ARTICLE_POINTS or node.mark == MARKED and not article
        ):
            node.skipped = True
        elif node.parent:
            up = sums.get(id(node.parent), (0.0, 0, 0, False))
            article = article or node.tag in ("article", "main")
            sums[id(node.parent)] = (up[0] + points, up[1] + chars, up[2] + linked, up[3] or article)


def _score(root: Element) -> list[Element]:
    order = list(_walk(root))
    commas: dict[int, int] = {}
    for node in reversed(order):
        own = "".join(x for x in node.parts if isinstance(x, str))
        node.chars += len(own.strip())
        count = commas.pop(id(node), 0) + own.count(",") + own.count("،") + own.count("、")
        if node.tag == "a":
            node.linked = node.chars
        holds_text = node.tag in PARAGRAPHS or node.tag not in INLINE and len(own.strip()) >= 25
        if holds_text and node.chars:
            points = 1 + count + min(node.chars / 100, 3)
            up, share = node.parent or node, 1.0
            for _ in range(3):
                up.score, up.scored = up.score + points * share, True
                if up.parent is None:
                    break
                up, share = up.parent, share / 2
        if node.parent:
            node.parent.chars += node.chars
            node.parent.linked += node.linked
            commas[id(node.parent)] = commas.get(id(node.parent), 0) + count
    for node in order:
        node.score *= 1 - node.linked / max(node.chars, 1)
    return [x for x in order if x.scored]


def _text(nodes: list[Element]) -> str:
    out: list[str] = []
    stack: list[str | Element] = list(reversed(nodes))
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            out.append(part)
        elif part.tag == "br" or part.skipped:
            out.append(" " if part.tag not in INLINE else "")
        elif part.tag in INLINE:
            stack.extend(reversed(part.parts))
        else:
            stack.append(" ")
            stack.extend(reversed(part.parts))
            out.append(" ")
    return " ".join("".join(out).split())


def main_text(html: str | None) -> str:
    """The article's text: white space collapsed, blocks joined by one space."""
    root = parse(html or "")
    scored = _score(root)
    if not scored:
        return _text([root])
    best = max(scored, key=lambda x: x.score)
    whole, up = None, best
    while up:  # a part of a marked-up article stands for all of it, and articles of one main part belong together
        whole = up if up.tag in ("article", "main") else whole
        up = up.parent
    if whole:
        return _text([whole])
    kept, node = [best], best
    for level in range(LEVELS):
        if not node.parent:
            break
        around = node.parent.parts
        at = next(k for k, x in enumerate(around) if x is node)
        near = [[x for x in part if _belongs(x, best, level)] for part in (around[:at], around[at + 1 :])]
        kept, node = near[0] + kept + near[1], node.parent
    return _text(kept)


def _belongs(part: str | Element, best: Element, level: int) -> bool:
    """Whether a neighbour of the best container, or of one around it, is article text."""
    if isinstance(part, str) or part.skipped:
        return False
    return level == 0 and part.score >= 0.2 * best.score or part.tag in PARAGRAPHS and 2 * part.linked < part.chars


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id, url, text, n_chars`` for every page.

    A null or empty page, or one without article text, has an empty text.
    Repeated rows are each returned, an empty table gives no rows, and other
    columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py()) for x in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    rows = pages.select(col(id_col).alias("page_id"), col(url_col).alias("url"), col(html_col).alias("html"))
    kinds = [rows.schema[x].dataType.simpleString() for x in ("page_id", "url")]
    return rows.mapInArrow(run, f"page_id {kinds[0]}, url {kinds[1]}, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every crawled page."""
    return extract_text(spark.read.parquet(table_path(tables_dir, "pages")))
