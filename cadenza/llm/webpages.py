"""Main text of web pages, with each site's template removed.

A page is parsed into elements. Every element's subtree - its tags and text -
has a hash, and Spark counts on how many different pages of a host each hash
occurs at the same place of the layout. A subtree that recurs on many of the
pages with that place is part of the site's template and is deleted, together
with what a page marks itself as menus, headers, footers, sidebars, notices,
adverts, forms or comments.

What a page puts into its own article element is trusted: there only recurring
blocks made mostly of links go, since a site may publish one passage on many
pages. Pages count once for each different main text, so copies of a page do
not make its text a template.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.shipping import ship_by_value
from cadenza.llm.tables import small_side, stored

ship_by_value(__name__)

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
#: Elements that never hold article text.
_OUTSIDE = frozenset(
    "nav footer aside form script style noscript template head title iframe object canvas svg button select option "
    "textarea input dialog menu video audio map".split()
)
_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar toolbar".split())
#: Class and id names that mark what surrounds an article, alone or joined with the words below.
_MARKS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo promotion banner nav navbar navigation menu breadcrumb "
    "breadcrumbs header masthead footer sidebar aside widget related recommended share sharing social newsletter subscribe "
    "signup login cookie cookies consent gdpr notice alert popup modal overlay comment comments disqus replies pagination "
    "pager toolbar skip".split()
)
_BEFORE_MARKS = frozenset("site page main global top bottom left right mobile desktop sticky article post entry story".split())
_AFTER_MARKS = frozenset("box area list section wrapper wrap container inner block bar links buttons posts articles items".split())
#: Names such as article-header hold an article's title.
_TITLE_MARKS, _ARTICLE_WORDS = frozenset("header banner masthead".split()), frozenset("article post entry story".split())
_WORDS = re.compile(r"[a-z]+")
#: A start tag that ends an open element of the same or a related kind.
_ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"},
}
#: What is nested deeper than this becomes siblings, as in browsers; their text stays, unless it is in a menu or the like.
MAX_DEPTH = 512
_SCOPES = frozenset("ul ol dl table body html article main section div".split())


class Element:
    __slots__ = ("tag", "names", "children", "marked", "by_name", "hash", "letters", "linked")

    def __init__(self, tag: str, names: str = "", marked: bool = False, by_name: bool = False):
        self.tag, self.names, self.marked, self.by_name = tag, names, marked, by_name
        self.children: list[Element | str] = []
        self.hash, self.letters, self.linked = 0, 0, 0


def is_surrounding(name: str) -> bool:
    """Whether a whole class or id name, in lower case, says that an element surrounds the article.

    A name that only mentions such a part does not, as in ``no-sidebar`` or
    ``has-header``.
    """
    words = _WORDS.findall(name)
    while words and words[-1] in _AFTER_MARKS:
        words.pop()
    before = next((i for i, word in enumerate(words) if word not in _BEFORE_MARKS), len(words))
    marks = set(words[before:])
    return bool(marks) and marks <= _MARKS and not (marks <= _TITLE_MARKS and not _ARTICLE_WORDS.isdisjoint(words[:before]))


def _or_cut_off(parse: Callable[..., int], end_mark: str | None = ">") -> Callable[..., int]:
    """Markup that the page's end cuts off is dropped, as browsers do, and not taken for text."""

    def parse_whole(self: HTMLParser, start: int, *args: object) -> int:
        end = parse(self, start, *args)
        if end < 0 and end_mark:
            end = self.rawdata.find(end_mark, start) + 1 or -1
        return end if end >= 0 else len(self.rawdata)

    return parse_whole


class PageParser(HTMLParser):
    """Builds the element tree of a page, however badly it is closed or cut off."""

    parse_starttag = _or_cut_off(HTMLParser.parse_starttag)
    parse_endtag = _or_cut_off(HTMLParser.parse_endtag)
    parse_pi = _or_cut_off(HTMLParser.parse_pi)
    parse_html_declaration = _or_cut_off(HTMLParser.parse_html_declaration)
    parse_comment = _or_cut_off(HTMLParser.parse_comment, end_mark=None)

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("")
        self.open = [self.root]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _INLINE:
            self._end_paragraph()
        for at in range(len(self.open) - 1, self._lowest(), -1):
            if self.open[at].tag in _ENDS.get(tag, ()):
                del self.open[at:]
                break
            if self.open[at].tag in _SCOPES:
                break
        given = {k: (v or "").lower() for k, v in attrs if k in ("class", "id", "role", "hidden", "aria-hidden")}
        names = f"{given.get('class', '')} {given.get('id', '')}"
        marked = "hidden" in given or given.get("aria-hidden") == "true" or given.get("role") in _ROLES
        made = Element(tag, names, marked, tag not in ("body", "html", "article", "main") and any(map(is_surrounding, names.split())))
        if len(self.open) < MAX_DEPTH:
            self.open[-1].children.append(made)
        else:
            made.marked = marked or _is_outside(self.open[-1], True)
            if tag in _VOID:
                self.open[MAX_DEPTH - 1].children.append(made)
        if tag not in _VOID:
            self.open.append(made)

    def _lowest(self) -> int:
        """How far down the open elements a search for one goes, so that no page takes quadratic time."""
        return max(0, len(self.open) - 1 - MAX_DEPTH)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, self._lowest(), -1):
            if self.open[at].tag == tag:
                del self.open[at:]
                return

    def handle_data(self, data: str) -> None:
        within = self.open[-1]
        if len(self.open) > MAX_DEPTH:
            within = Element(within.tag, marked=_is_outside(within, True))
            self.open[MAX_DEPTH - 1].children.append(within)
        within.children.append(data)

    def _end_paragraph(self) -> None:
        """A block ends an open paragraph and the inline elements left open in it."""
        for at in range(len(self.open) - 1, self._lowest(), -1):
            if self.open[at].tag == "p":
                del self.open[at:]
                return
            if self.open[at].tag not in _INLINE:
                return


def elements(root: Element) -> Iterator[Element]:
    """All elements below ``root``, children before parents."""
    found, waiting = [], [root]
    while waiting:
        e = waiting.pop()
        found.append(e)
        waiting.extend(c for c in e.children if isinstance(c, Element))
    return reversed(found)


def parse(html: str) -> Element:
    """The page's tree, each element with the hash of its subtree and how much of its text is in links."""
    parser = PageParser()
    parser.feed(html)
    parser.close()
    for e in elements(parser.root):
        digest = blake2b(e.tag.encode(), digest_size=8)
        for c in e.children:
            if isinstance(c, Element):
                digest.update(c.hash.to_bytes(8, "little", signed=True))
                e.letters += c.letters
                e.linked += c.linked
            else:
                text = " ".join(c.split())
                digest.update(b"\0" + text.encode("utf-8", "replace"))
                e.letters += len(text)
        if e.tag in ("a", "button"):
            e.linked = e.letters
        e.hash = int.from_bytes(digest.digest(), "little", signed=True)
    return parser.root


def _is_outside(e: Element, in_article: bool, trust_names: bool = True) -> bool:
    return e.marked or trust_names and e.by_name or e.tag in _OUTSIDE or e.tag == "header" and not in_article


def content_roots(root: Element) -> list[tuple[Element, bool]]:
    """The outermost article elements with text, or else main, or else the whole page; and whether the page names them.

    If the only ones are inside elements whose names mark them as surroundings,
    those names are wrong and do not count.
    """
    for tag, trust_names in (("article", True), ("main", True), ("article", False), ("main", False)):
        found, waiting = [], [root]
        while waiting:
            e = waiting.pop()
            if e.tag == tag and not e.marked and e.letters:
                found.append(e)
            elif not _is_outside(e, False, trust_names):
                waiting.extend(c for c in reversed(e.children) if isinstance(c, Element))
        if found:
            return [(e, True) for e in found]
    return [(root, False)]


def _hash_of(*parts: bytes) -> int:
    return int.from_bytes(blake2b(b"\0".join(parts), digest_size=8).digest(), "little", signed=True)


def text_blocks(root: Element) -> list[tuple[str, tuple[tuple[int, int], ...]]]:
    """The page's blocks of text in page order, each with the subtrees around it that may be a template's.

    A subtree is given by its place, a hash of the tags and names on the way to
    it, and by a hash of this place and its content.
    """
    blocks: list[tuple[str, tuple[tuple[int, int], ...]]] = []
    block: list[str] = []

    def end_block(within: tuple[tuple[int, int], ...]) -> None:
        text = " ".join("".join(block).split())
        if text:
            blocks.append((text, within))
        block.clear()

    for top, named in content_roots(root):
        within: tuple[tuple[int, int], ...] = ()
        place = 0
        waiting: list[Element | str | tuple] = [top]
        while waiting:
            e = waiting.pop()
            if isinstance(e, tuple):  # the end of a block element, with what is around it
                end_block(within)
                place, within = e
            elif isinstance(e, str):
                block.append(e)
            elif e is not top and _is_outside(e, named):
                continue
            elif e.tag in _INLINE:
                if e.tag == "br":
                    block.append(" ")
                waiting.extend(reversed(e.children))
            else:
                end_block(within)
                waiting.append((place, within))
                place = _hash_of(str(place).encode(), e.tag.encode(), e.names.encode("utf-8", "replace"))
                if e is not top and e.letters and (not named or 2 * e.linked >= e.letters):
                    within = (*within, (place, _hash_of(str(place).encode(), str(e.hash).encode())))
                waiting.extend(reversed(e.children))
        end_block(within)
    return blocks


def site_templates(seen: DataFrame, min_pages: int, min_share: float, sure_pages: int) -> DataFrame:
    """``(host, template)``: hashes of the subtrees that recur on enough of a host's pages.

    That is ``min_pages`` or more, and ``min_share`` of the pages that have
    anything at the same place, or ``sure_pages``, however many pages there are.
    """
    found = seen.select("host", "body", F.explode(F.flatten("blocks.within")).alias("w")).select("host", "body", "w.place", "w.subtree").distinct()
    sizes = found.select("host", "body", "place").distinct().groupBy("host", "place").agg(F.count(F.lit(1)).alias("pages"))
    return (
        found.groupBy("host", "place", "subtree")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= min_pages)
        .join(sizes, ["host", "place"])
        .filter((F.col("n") >= min_share * F.col("pages")) | (F.col("n") >= sure_pages))
        .groupBy("host")
        .agg(F.collect_set("subtree").alias("template"))
    )


def extract_main_text(pages: DataFrame, folder: str, min_pages: int = 10, min_share: float = 0.05, sure_pages: int = 1000) -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages``.

    Character references are decoded, white space inside a block is one space,
    and blocks are joined by line feeds. Null and empty pages, and pages
    without an article, give an empty text. Pages without a URL share one
    nameless host. Other columns of ``pages`` are not read.
    """

    @F.arrow_udf("struct<body:bigint,blocks:array<struct<text:string,within:array<struct<place:bigint,subtree:bigint>>>>>")
    def blocks(htmls: pa.Array) -> pa.Array:
        rows = []
        for html in htmls:
            found = text_blocks(parse(html.as_py()))
            body = blake2b("\n".join(t for t, _ in found).encode("utf-8", "replace"), digest_size=8).digest()
            rows.append(
                {"body": int.from_bytes(body, "little", signed=True), "blocks": [{"text": t, "within": [{"place": p, "subtree": h} for p, h in w]} for t, w in found]}
            )
        around = pa.struct([("place", pa.int64()), ("subtree", pa.int64())])
        block = pa.struct([("text", pa.string()), ("within", pa.list_(around))])
        return pa.array(rows, pa.struct([("body", pa.int64()), ("blocks", pa.list_(block))]))

    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    parsed = pages.select("page_id", "url", host.alias("host"), blocks(F.coalesce("html", F.lit(""))).alias("p"))
    seen = stored(parsed.select("page_id", "url", "host", "p.body", "p.blocks"), folder, "blocks")
    templates = stored(site_templates(seen, min_pages, min_share, sure_pages), folder, "templates")
    own = F.filter("blocks", lambda b: ~F.coalesce(F.arrays_overlap(b["within"]["subtree"], F.col("template")), F.lit(False)))
    return seen.join(small_side(templates), "host", "left").select(
        "page_id", "url", F.array_join(F.transform(own, lambda b: b["text"]), "\n").alias("text")
    )
