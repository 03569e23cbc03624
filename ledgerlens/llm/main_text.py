"""The main text of web pages, found by scoring the tree of each page.

Every block of text gives its container points for its length and its commas,
fewer the more of it is links. Containers pass half of their points on to their
own container. The one with the most points holds the article; neighbours that
look like parts of it are kept too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import slices

# Elements whose text is never part of an article.
NEVER = frozenset("script style title noscript template iframe object svg canvas audio video map select textarea button label input "
                  "datalist dialog nav aside footer menu".split())
# Words of a class, id or role that mark an element as something other than the article.
OTHER_PARTS = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager header masthead topbar banner footer colophon contentinfo "
    "sidebar aside complementary widget related recommended toc notice notices cookie cookies consent gdpr popup modal dialog alert "
    "newsletter subscribe subscription paywall ad ads adv advert adverts advertisement advertising adsbygoogle sponsor sponsored promo "
    "promotion share sharing social search login signup comment comments commentlist reply replies respond disqus discussion".split())
# In a name such as "with-sidebar" or "no-comments", the element only says what stands beside it.
BESIDE = frozenset("has with no without".split())
BLOCKS = frozenset("html body main article section div header form fieldset p h1 h2 h3 h4 h5 h6 hgroup ul ol li dl dt dd table caption thead "
                   "tbody tfoot tr blockquote pre figure figcaption address details summary center hr".split()) | (NEVER & frozenset("nav aside footer menu dialog".split()))
# Blocks that hold text of their own; their points go to the element around them.
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr caption pre summary figcaption address".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# A start tag of these ends an open element of the same group, up to the nearest of the last set.
REPEATS = {t: group for group in (frozenset(["li"]), frozenset(["dt", "dd"]), frozenset(["tr"]), frozenset(["td", "th"]), frozenset(["option"])) for t in group}
PARAGRAPH = frozenset(["p"])
ENCLOSING = frozenset("ul ol dl table".split())

SIBLING_SHARE = 0.2
MOSTLY_LINKS = 0.5
LINK_LIST = 0.8
_TAG_START = re.compile("<[A-Za-z/!?]")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

ARTICLE, FORM, OTHER = 0, 1, 2


@lru_cache(maxsize=1 << 16)
def _named_otherwise(names: str) -> bool:
    """Whether a class, id or role calls an element a menu, notice, advert and so on."""
    for name in names.split():
        parts = {p.lower() for p in _NAME_PARTS.findall(name)}
        if parts & OTHER_PARTS and not parts & BESIDE:
            return True
    return False


def _letters(text: str) -> int:
    """The number of characters that are not white space."""
    return sum(map(len, text.split()))


class PageTree(HTMLParser):
    """The elements of a page by number, parents first, and its blocks of text in page order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tag, self.parent, self.kind, self.links = ["#page"], [0], [""], [0]
        self.part, self.linked, self.in_article, self.block = [ARTICLE], [False], [False], [0]
        self.open, self.n_open = [0], Counter()
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters in links (spaces never count)
        self.held: list[str] = []
        self.held_links = 0
        # A tag that the end of the page cuts off is no text.
        cut = _TAG_START.search(html, html.rfind(">") + 1)
        self.feed(html[:cut.start()] if cut else html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self.held).split())
        if text:
            self.blocks.append((self.block[self.open[-1]], text, self.held_links))
        self.held, self.held_links = [], 0

    def _close(self, tags: frozenset, within: frozenset) -> None:
        """Closes the innermost open element of `tags`, unless one of `within` is opened inside it."""
        if not any(self.n_open[t] for t in tags):
            return
        for at in range(len(self.open) - 1, 0, -1):
            tag = self.tag[self.open[at]]
            if tag in tags:
                self.n_open.subtract(self.tag[e] for e in self.open[at:])
                del self.open[at:]
                return
            if tag in within:
                return

    def _part(self, tag: str, attrs: dict, around: int) -> int:
        """Whether an element belongs to the article, a form around it or something else."""
        inside = self.part[around]
        if inside == OTHER or tag in NEVER or "hidden" in attrs or attrs.get("aria-hidden") == "true" or "display:none" in (attrs.get("style") or "").replace(" ", ""):
            return OTHER
        names = " ".join(attrs.get(a) or "" for a in ("class", "id", "role"))
        if tag in ("html", "body", "main") or (tag == "article" and not self.in_article[around]):
            # Some pages put everything into one form.
            return inside if tag in ("html", "body") else ARTICLE
        if tag == "header" or "header" in names.lower():
            # An article's own header holds its title.
            return inside if self.in_article[around] else OTHER
        if _named_otherwise(names):
            return OTHER
        return FORM if tag == "form" else inside

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if tag in BLOCKS:
            self._end_block()
            # A paragraph ends where the next block begins, whether or not it is closed.
            self._close(PARAGRAPH, BLOCKS)
        elif tag in ("br", "td", "th", "img"):
            self.held.append(" ")
        if tag in REPEATS:
            self._close(REPEATS[tag], ENCLOSING)
        if tag in VOID:
            return
        around, attrs = self.open[-1], dict(attributes)
        self.open.append(len(self.tag))
        self.n_open[tag] += 1
        self.tag.append(tag)
        self.parent.append(around)
        self.kind.append(f"{tag} {attrs.get('class') or ''}")
        self.links.append(int(tag == "a"))
        self.linked.append(tag == "a" or self.linked[around])
        self.part.append(self._part(tag, attrs, around))
        self.in_article.append(tag in ("article", "main") or self.in_article[around])
        self.block.append(self.open[-1] if tag in BLOCKS else self.block[around])

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_block()
        self._close(frozenset([tag]), frozenset() if tag in BLOCKS else BLOCKS)

    def handle_data(self, text: str) -> None:
        at = self.open[-1]
        if self.part[at] == ARTICLE:
            self.held.append(text)
            if self.linked[at]:
                self.held_links += _letters(text)


def main_text(html: str) -> str:
    """The article of one page: its blocks, one to a line."""
    tree = PageTree(html)
    n, blocks = len(tree.tag), tree.blocks
    if not blocks:
        return ""
    points, chars, in_links, links = [0.0] * n, [0] * n, [0] * n, list(tree.links)
    titled = [t == "h1" for t in tree.tag]
    for element, text, linked in blocks:
        length = _letters(text)
        points[element] += (1 + text.count(",") + min(length / 100, 3)) * (1 - linked / length)
        chars[element] += length
        in_links[element] += linked
    for e in range(n - 1, 0, -1):
        above = tree.parent[e]
        points[above] += points[e] * (1 if tree.tag[e] in TEXT_BLOCKS else 0.5)
        for total in (chars, in_links, links):
            total[above] += total[e]
        titled[above] = titled[above] or titled[e]

    def density(e: int) -> float:
        return in_links[e] / chars[e] if chars[e] else 0.0

    within_article = [False] * n
    for e in range(1, n):
        within_article[e] = within_article[tree.parent[e]] or tree.tag[tree.parent[e]] == "article"
    containers = [e for e in range(n) if chars[e] and (e == 0 or (tree.tag[e] in BLOCKS and tree.tag[e] not in TEXT_BLOCKS))]
    # Where the page itself marks its article or, around several of them, its main part, that is taken whole.
    marks = [e for e in containers if tree.tag[e] == "article" and not within_article[e]]
    marks = [e for e in containers if tree.tag[e] == "main" and chars[e] > 2 * max((chars[m] for m in marks), default=0)] or marks
    best = max(marks or containers, key=lambda e: (points[e] * (1 - density(e)), -e))

    def belongs(e: int) -> bool:
        if e == best:
            return True
        if density(e) >= MOSTLY_LINKS:
            return False
        if marks:
            return titled[e] or (tree.tag[e] == "article" and points[e] >= SIBLING_SHARE * points[best])
        return points[e] >= SIBLING_SHARE * points[best] or tree.kind[e] == tree.kind[best] or titled[e] or tree.tag[e] in TEXT_BLOCKS

    kept = [False] * n
    kept[0] = best == 0
    for e in range(1, n):
        above = tree.parent[e]
        kept[e] = kept[above] or (best != 0 and above == tree.parent[best] and belongs(e))
        # A menu without a name is a list of little but links.
        if kept[e] and tree.tag[e] in ("ul", "ol", "div") and links[e] >= 3 and density(e) > LINK_LIST:
            kept[e] = False
    return "\n".join(text for element, text, _ in blocks if kept[element])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of pages (page_id, url, html): (page_id, url, text, n_chars).

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, markup and
    readers' comments are left out. White space inside a block, line breaks
    included, becomes one space; blocks (paragraphs, headings, list items, table
    rows) are joined by newlines in page order. n_chars counts code points.

    One row per input row, repeated rows included. A null or blank page and one
    without an article have an empty text. Other columns are left out. A tag cut
    off at the end of the page is no text. Pages are worked through whole, one
    after the other, whatever their length.
    """
    schema = pages.select("page_id", "url").schema.add("text", "string")

    def mapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, column="html"):
                texts = [main_text(html.as_py() or "") for html in part.column(2)]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])
    found = pages.select("page_id", "url", "html").mapInArrow(mapper, schema)
    return found.withColumn("n_chars", F.length("text").cast("long"))
