"""Main text of web pages by composite text density.

Every element of a page has a density: its characters for each tag below it,
weighed down by the share of them that are link text. The element whose
children have the greatest densities together lies in the article. From there
the choice widens to the outermost element on the path to the body that is at
least as dense as the body itself. Parts that name themselves as something else
than the article (menus, adverts, forms, reader comments) are left out first, unless
the page's text lies in them: a wrapper may be named after the sidebar beside the article.
Ids are often anchors made from titles, so inside an article words of an id count
only for lists of links."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that do not part a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
#: Elements that never hold article text.
UNWANTED = frozenset(
    "head script style noscript template nav aside button select textarea input dialog iframe object svg canvas "
    "audio video menu".split()
)
#: Names in class, id or role of parts around an article.
UNWANTED_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu "
    "breadcrumb breadcrumbs sidebar aside complementary cookie cookies consent gdpr notice notices popup modal overlay "
    "comment comments disqus replies respond form search newsletter signup subscribe login share sharing social related "
    "recommended pagination pager skip".split()
)
#: Those of them that readers write. They may hold more text than the article.
COMMENT_NAMES = frozenset("comment comments disqus replies respond".split())
#: Page heads and feet; inside an article they hold its title or notes.
EDGES = frozenset("header footer masthead contentinfo colophon".split())
ARTICLE = frozenset(["article", "main"])
#: Elements whose id is an anchor and never names a part of the page.
ANCHORS = INLINE | frozenset("h1 h2 h3 h4 h5 h6 p dt dd".split())
#: An open element that a start tag ends, and where the search for it stops.
ENDS = {
    **{tag: ({"li"}, {"ul", "ol", "menu"}) for tag in ["li"]},
    **{tag: ({"dt", "dd"}, {"dl"}) for tag in ["dt", "dd"]},
    **{tag: ({"td", "th"}, {"tr", "table"}) for tag in ["td", "th"]},
    "tr": ({"tr"}, {"table"}),
    "option": ({"option"}, {"select"}),
}
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote center details dialog div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr main menu nav ol p pre section table ul".split()
)
_NAME = re.compile(r"[^a-z0-9]+")
_STATES = ("has-", "no-", "with-", "without-", "is-", "js-")


class Page(HTMLParser):
    """Elements of one page in page order, with what each holds."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.dropped, self.starts, self.ends = ["body"], [-1], [False], [0], [0]
        #: Elements that name themselves as something else than the article, and those of reader comments.
        self.marked, self.comments = set(), set()
        self.chars, self.links = [0], [0]
        #: Texts in page order; None parts two lines.
        self.pieces: list[str | None] = []
        self.open = [0]
        self.in_article = self.in_link = 0
        #: Elements that hold an article, and those with an id that would leave them out if they are lists of links.
        self.articles, self.doubtful = set(), set()
        self.feed(html)
        if html.rfind("<!--") > html.rfind(">"):  # a comment without end reaches to the end
            self.feed("-->")
        self.close()
        while self.open:
            self._end()
        self._drop_marked()

    def _marked(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in ARTICLE or tag == "html" or tag == "body":
            return False
        names = {tag}
        for key, value in attrs:
            if value and key in ("class", "id", "role"):
                for name in value.lower().split():
                    if name.startswith(_STATES) or key == "id" and tag in ANCHORS:
                        continue
                    words = _NAME.split(name)
                    if key != "id" or not (tag == "section" or self.in_article) or name in UNWANTED_NAMES and not (tag == "section" and self.in_article):
                        names.update(words)
                    elif not UNWANTED_NAMES.isdisjoint(words):
                        self.doubtful.add(len(self.tags) - 1)
        if not names.isdisjoint(COMMENT_NAMES):
            self.comments.add(len(self.tags) - 1)
        return not names.isdisjoint(UNWANTED_NAMES) or not self.in_article and not names.isdisjoint(EDGES)

    def _totals(self, values: list[int], without: set[int] | frozenset = frozenset()) -> list[int]:
        """Sums over the elements and all in them; those of ``without`` count for none around them."""
        totals = list(values)
        for node in range(len(totals) - 1, 0, -1):
            totals[self.parents[node]] += 0 if node in without else totals[node]
        return totals

    def _drop_marked(self) -> None:
        """Drop the marked elements, but not those around the longest article element
        or, on a page without one, around most of the text that is neither links nor comments."""
        if not self.marked:
            return
        own = [c - l for c, l in zip(self.chars, self.links)]
        holds = self._totals([int(i in self.articles) for i in range(len(own))])
        # text of an article element: not that of other ones inside it, nor that of marked parts
        apart = self.articles | {i for i in self.marked if not holds[i]}
        texts = self._totals(own, apart)
        kept = set()
        node = max(self.articles, key=lambda i: (texts[i], -i), default=-1)
        while node > 0:
            kept.add(node)
            node = self.parents[node]
        if not self.articles:
            texts = self._totals(own, self.comments)
            kept = {i for i in self.marked - self.comments if 2 * texts[i] > texts[0]}
        for node in range(1, len(self.tags)):
            gone = node in self.marked and node not in kept
            if gone:
                for i in range(self.starts[node], self.ends[node]):
                    self.pieces[i] = self.pieces[i] and ""
            if gone or self.dropped[self.parents[node]]:
                self.dropped[node] = True
                self.chars[node] = self.links[node] = 0

    def _end(self) -> None:
        node = self.open.pop()
        tag = self.tags[node]
        self.in_article -= node in self.articles
        self.in_link -= tag == "a"
        if tag not in INLINE:
            self.pieces.append(None)
        self.ends[node] = len(self.pieces)

    def _end_to(self, wanted: frozenset | set, border: frozenset | set) -> None:
        """End the innermost open element of ``wanted`` and all inside it, unless ``border`` is met first."""
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[depth]]
            if tag in wanted:
                while len(self.open) > depth:
                    self._end()
                return
            if tag in border:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        if tag in ENDS_PARAGRAPH:
            self._end_to({"p"}, {"td", "th", "table", "button", "object"})
        if tag in ENDS:
            self._end_to(*ENDS[tag])
        if tag == "br":
            self.handle_data(" ")
            return
        if tag not in INLINE:
            self.pieces.append(None)
        parent = self.open[-1]
        self.tags.append(tag)
        self.parents.append(parent)
        self.dropped.append(self.dropped[parent] or tag in UNWANTED)
        if not self.dropped[-1] and self._marked(tag, attrs):
            self.marked.add(len(self.tags) - 1)
        self.starts.append(len(self.pieces))
        self.ends.append(len(self.pieces))
        self.chars.append(0)
        self.links.append(0)
        if tag not in VOID:
            self.open.append(len(self.tags) - 1)
            if tag in ARTICLE or dict(attrs).get("role") in ARTICLE:
                self.articles.add(len(self.tags) - 1)
                self.in_article += 1
            self.in_link += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag not in ("html", "body"):
            self._end_to({tag}, {"td", "th"} if tag in INLINE or tag == "p" else frozenset())

    def handle_data(self, data: str) -> None:
        node = self.open[-1]
        if not self.dropped[node]:
            self.pieces.append(data)
            size = sum(map(len, data.split()))
            self.chars[node] += size
            self.links[node] += size if self.in_link else 0

    def main_element(self) -> tuple[int, list[int]]:
        """The element that holds the article, or the body if no part stands
        out; and the parts in it that are but lists of links and are less dense
        than the body or have a doubtful id. Of an article element only the
        latter are left out."""
        n = len(self.tags)
        chars, links = self._totals(self.chars), self._totals(self.links)
        tags = self._totals([0 if d else 1 for d in self.dropped])
        link_tags = self._totals([int(t == "a" and not d) for t, d in zip(self.tags, self.dropped)])
        share = links[0] / max(chars[0], 1)
        density, sums = [0.0] * n, [0.0] * n
        for node in range(n - 1, -1, -1):
            c, linked, t = chars[node], links[node], max(tags[node], 1)
            if c:
                base = math.e - 1 + math.log(c / max(c - linked, 1) * linked + share * c + math.e)
                density[node] = c / t * math.log(1 + c / max(linked, 1) * t / max(link_tags[node], 1)) / math.log(base)
            if node:
                sums[self.parents[node]] += density[node]
        lists = [i for i in range(1, n) if link_tags[i] > 2 and links[i] > 0.8 * chars[i] and self.tags[i] not in INLINE]
        best = node = max(range(n), key=lambda i: (sums[i], density[i], -i))
        while node > 0:
            if density[node] >= density[0]:
                best = node
            if self.tags[node] in ARTICLE:
                return node, [i for i in lists if i in self.doubtful]
            node = self.parents[node]
        return best, [i for i in lists if i > best and (density[i] < density[0] or i in self.doubtful)]

    def text(self) -> str:
        node, menus = self.main_element()
        for menu in menus:
            self.pieces[self.starts[menu] : self.ends[menu]] = [None] * (self.ends[menu] - self.starts[menu])
        blocks, block = [], []
        for piece in [*self.pieces[self.starts[node] : self.ends[node]], None]:
            if piece is not None:
                block.append(piece)
            elif block:
                blocks.append(" ".join("".join(block).split()))
                block = []
        return "\n".join(filter(None, blocks))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages(page_id, url,
    html)``. ``text`` has one line for each block of the article, with single
    spaces and decoded character references; it is empty for a page that is
    null, empty or has no article text. Other columns are not read."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [Page(html.as_py()).text() if html.is_valid else "" for html in batch.column("html")]
            columns = [pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), *columns], ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        run, "page_id long, url string, text string, n_chars long"
    )
