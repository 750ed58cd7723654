"""Main text of web pages: boosted trees over page elements, decoded as a tree.

Every block element of a page gets features of its tag, the words in its
attributes, its text and its place among its siblings.  Gradient-boosted trees,
trained on a sample of pages whose own markup says which part is the article, give
the log odds that an element belongs to the main text.  They see each of these
pages three times: as it is, without that markup, and with the elements' text and
places exchanged.  So they learn to do without the markup, but to trust it, and what
names say, more than looks.  The elements kept are the most likely set in which no
element is kept without its parent, so a paragraph cannot be chosen out of a rejected
footer.

Reading a page takes time in proportion to its length, however broken its markup.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable
from html import unescape
from math import log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adspark.llm.boosting import Tree, bin_edges, binned, grow, probability, values
from adspark.llm.shared import chosen_by_hash, table

# Comments, declarations, whole scripts and styles, and tags.  A tag that is never
# closed ends where the next one begins.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*+(?:>|\Z)"""
    r"""|<(?P<slash>/?)(?P<tag>[a-z][^\s/<>]*+)(?P<attributes>(?:"[^"]*"|'[^']*'|[^<>"'])*+)(?:>|(?=<))""",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

# Elements inside a line of text; all others begin and end a block.
INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub"
    " sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# What an element ends by beginning; any other block ends an open paragraph.
PARAGRAPH = {"p"}
SELF_CLOSING = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}
}
CONTAINERS = set("article aside body div footer form header html main nav section table ul ol dl blockquote".split())
TEXT_TAGS = set("p h1 h2 h3 h4 h5 h6 pre blockquote li dd dt td figcaption".split())
# Elements and words in class, id or role attributes that name parts beside the article.
SIDE_TAGS = set("head nav header footer aside form button select textarea script style noscript template iframe svg".split())
SIDE_WORDS = set(
    "ad ads advert advertisement banner breadcrumb comment comments consent cookie disqus footer header menu modal nav"
    " navbar navigation newsletter notice pagination popup promo related share sidebar social sponsor sponsored subscribe".split()
)
# What a page may mark its article with, the closest mark first.
MAIN_TAGS = ("article", "main")
# The feature that comes from the page's own mark, and the first of those that come from
# an element's text and place; those before come from names.
MARK_FEATURE, FIRST_LOOK = 5, 6
# Elements of the sample that carry a word before the word tells anything.
KNOWN_WORD = 5
# Pages that are held and scored together.
SCORED_PAGES = 64


class Element:
    """A block element; ``parts`` are its own pieces of text and its children, in page order."""

    __slots__ = ("tag", "words", "parent", "parts", "chars", "linked", "total", "total_linked", "n_below", "order")

    def __init__(self, tag: str, words: set[str], parent: Element | None):
        self.tag, self.words, self.parent = tag, words, parent
        self.parts: list[str | Element] = []
        self.chars = self.linked = 0


class PageParser:
    """Builds the block elements of a page, missing end tags included."""

    def __init__(self) -> None:
        self.elements = [Element("page", set(), None)]
        self.open = [self.elements[0]]
        # Where the open elements of each tag, and the open containers, lie in ``open``.
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        self.containers: list[int] = []
        self.links = 0

    def read(self, html: str) -> None:
        end = 0
        for m in MARKUP.finditer(html):
            self._text(html[end : m.start()])
            end = m.end()
            if m["tag"]:
                tag = m["tag"].lower()
                if m["slash"]:
                    self._end(tag)
                else:
                    self._start(tag, m["attributes"])
        self._text(html[end:])

    def _start(self, tag: str, attributes: str) -> None:
        if tag in INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.open[-1].parts.append(" ")
            return
        self._close(SELF_CLOSING.get(tag, PARAGRAPH), self.containers)
        words = set(re.findall("[a-z]+", " ".join(map("".join, NAMES.findall(attributes))).lower())) if attributes else set()
        element = Element(tag, words, self.open[-1])
        self.open[-1].parts.append(element)
        self.elements.append(element)
        if tag not in VOID:
            self.places[tag].append(len(self.open))
            if tag in CONTAINERS:
                self.containers.append(len(self.open))
            self.open.append(element)
            self.links = 0

    def _end(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        elif tag not in INLINE:
            self._close({tag}, [])

    def _text(self, text: str) -> None:
        if text:
            text = unescape(text) if "&" in text else text
            element, size = self.open[-1], len(text.strip())
            element.parts.append(text)
            element.chars += size
            element.linked += size if self.links else 0

    def _close(self, tags: set[str], within: list[int]) -> None:
        """Ends the innermost open element of ``tags``, and all inside it, unless
        one of ``within`` lies between."""
        innermost = 0
        for tag in tags:
            if (places := self.places[tag]) and places[-1] > innermost:
                innermost = places[-1]
        if not innermost or (within and within[-1] > innermost):
            return
        while len(self.open) > innermost:
            tag = self.open.pop().tag
            self.places[tag].pop()
            if tag in CONTAINERS:
                self.containers.pop()
        self.links = 0


def parse(html: str | None) -> list[Element]:
    """A page's elements, parents first, with totals over their subtrees."""
    parser = PageParser()
    parser.read(html or "")
    for i, e in enumerate(parser.elements):
        e.order, e.total, e.total_linked, e.n_below = i, e.chars, e.linked, 0
    for e in reversed(parser.elements[1:]):
        e.parent.total += e.total
        e.parent.total_linked += e.total_linked
        e.parent.n_below += 1 + e.n_below
    return parser.elements


def is_side(e: Element) -> bool:
    """Whether an element's tag or attributes name a part beside the article.  The
    header of an article is its heading."""
    heading = e.tag == "header" and e.parent is not None and e.parent.tag in MAIN_TAGS
    return (e.tag in SIDE_TAGS and not heading) or not SIDE_WORDS.isdisjoint(e.words)


def marked_places(elements: list[Element]) -> list[int]:
    """Where the page's own markup puts each element: 2 in its article, 1 around it, -1
    beside it, and 0 everywhere if the page marks none."""
    mark = next((t for t in MAIN_TAGS if any(e.tag == t and not is_side(e) for e in elements)), None)
    if mark is None:
        return [0] * len(elements)
    places = [-1] * len(elements)
    for e in elements:
        if (e.tag == mark and not is_side(e)) or (e.parent and places[e.parent.order] == 2):
            places[e.order] = 2
    for e in reversed(elements[1:]):
        if places[e.order] > 0:
            places[e.parent.order] = max(1, places[e.parent.order])
    return places


def element_features(elements: list[Element], places: list[int], word_odds: dict[str, float]) -> np.ndarray:
    """One row per element: what it is, what the words in its attributes tell by
    ``word_odds``, where the page's markup puts it, how dense its subtree's text is,
    how deep it lies, and how it compares with its siblings."""
    page, depth, beside, named, rows = max(1, elements[0].total), {}, {}, {}, []
    siblings: dict[Element | None, tuple[int, float, Counter[str]]] = {None: (0, 0.0, Counter())}
    for e in elements:
        if below := [p for p in e.parts if isinstance(p, Element)]:
            siblings[e] = (len(below), sum(b.total for b in below) / len(below), Counter(b.tag for b in below))
    for e in elements:
        up = e.parent
        depth[e.order] = depth[up.order] + 1 if up else 0
        beside[e.order] = is_side(e) or bool(up) and beside[up.order]
        least = most = 0.0
        if e.words:
            odds = [word_odds.get(w, 0.0) for w in e.words]
            least, most = min(odds), max(odds)
        named[e.order] = min(least, named[up.order]) if up else least
        n_siblings, mean_total, tags = siblings[up]
        rows.append(
            [
                is_side(e),
                beside[e.order],
                least,
                most,
                named[e.order],
                places[e.order],
                e.tag in TEXT_TAGS,
                e.tag in CONTAINERS,
                log1p(e.total),
                e.total / page,
                e.total / (1 + e.n_below),
                e.total_linked / max(1, e.total),
                depth[e.order],
                n_siblings,
                mean_total / page,
                tags[e.tag] / max(1, n_siblings),
            ]
        )
    return np.array(rows, float)


def marked_labels(elements: list[Element], places: list[int]) -> np.ndarray:
    """What a page that marks its article says of each element: 1 for the article,
    its inside and all that it lies in."""
    kept = [0] * len(elements)
    for e in elements:
        up = e.parent
        beside = is_side(e) or (up and places[up.order] == 2 and not kept[up.order])
        kept[e.order] = int(places[e.order] == 1 or (places[e.order] == 2 and not beside))
    return np.array(kept, float)


def learned_words(pages: list[list[Element]], labels: list[np.ndarray]) -> dict[str, float]:
    """For each word in the attributes of ``KNOWN_WORD`` elements or more, the log odds
    that an element with it belongs to the main text."""
    seen, main = Counter(), Counter()
    for elements, of_page in zip(pages, labels):
        for e in elements:
            seen.update(e.words)
            main.update(e.words if of_page[e.order] else ())
    return {w: float(np.log((main[w] + 1) / (n - main[w] + 1))) for w, n in seen.items() if n >= KNOWN_WORD}


class ElementModel:
    """Boosted trees; ``log_odds`` of belonging to the main text for each element."""

    def __init__(self, edges: list[np.ndarray], trees: list[Tree], rate: float, word_odds: dict[str, float]):
        self.edges, self.trees, self.rate, self.word_odds = edges, trees, rate, word_odds

    def log_odds(self, pages: list[list[Element]]) -> np.ndarray:
        rows = binned(np.concatenate([element_features(p, marked_places(p), self.word_odds) for p in pages]), self.edges)
        return self.rate * sum((values(t, rows) for t in self.trees), np.zeros(len(rows)))


def train(pages: DataFrame, html_col: str = "html", max_pages: int = 500, trees: int = 40, depth: int = 3) -> ElementModel | None:
    """Fits the trees on the elements of about ``max_pages`` different pages, chosen by
    a hash, whose markup names an article; None if there is no such page."""
    marked = pages.select(F.col(html_col).alias("html")).filter(F.col("html").rlike("(?i)<(article|main)\\b"))
    sample = chosen_by_hash(marked, "html", max_pages).distinct().orderBy("html")
    parsed = [(p, places) for r in sample.toLocalIterator() if any(places := marked_places(p := parse(r[0])))]
    if not parsed:
        return None
    of_page = [marked_labels(*page) for page in parsed]
    word_odds = learned_words([p for p, _ in parsed], of_page)
    shown = np.concatenate([element_features(*page, word_odds) for page in parsed])
    unmarked, exchanged = shown.copy(), shown.copy()
    unmarked[:, MARK_FEATURE] = 0
    others = np.random.default_rng(0).permutation(shown)
    exchanged[:, FIRST_LOOK:] = others[:, FIRST_LOOK:]
    # What lies beside a marked article is no part of it, whatever its name.
    beside = shown[:, MARK_FEATURE] < 0
    exchanged[beside, :MARK_FEATURE] = others[beside, :MARK_FEATURE]
    features, labels = np.concatenate((shown, unmarked, exchanged)), np.concatenate(of_page * 3)
    model = ElementModel(bin_edges(features, 32), [], 0.3, word_odds)
    rows, odds = binned(features, model.edges), np.zeros(len(labels))
    for _ in range(trees):
        p = probability(odds)
        model.trees.append(grow(rows, labels - p, p * (1 - p), list(range(rows.shape[1])), depth))
        odds += model.rate * values(model.trees[-1], rows)
    return model


def kept_elements(elements: list[Element], log_odds: np.ndarray) -> np.ndarray:
    """The likeliest choice in which every kept element's parent is kept too."""
    gain = log_odds.astype(float).copy()
    for e in reversed(elements[1:]):
        gain[e.parent.order] += max(0.0, gain[e.order])
    kept = gain > 0
    for e in elements[1:]:
        kept[e.order] &= kept[e.parent.order]
    return kept


def block_texts(elements: list[Element], kept: np.ndarray) -> list[str]:
    """The kept elements' text in page order, one string per block."""
    blocks: list[str] = []
    line: list[str] = []

    def end_block() -> None:
        if text := " ".join("".join(line).split()):
            blocks.append(text)
        line.clear()

    waiting: list[str | Element | None] = [elements[0]]
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            line.append(part)
            continue
        end_block()
        if part is not None and kept[part.order]:
            waiting += [None, *reversed(part.parts)]
    end_block()
    return blocks


def _extractor(model: ElementModel | None) -> Callable[[pa.Array], pa.Array]:
    def log_odds(pages: list[list[Element]]) -> list[np.ndarray]:
        if model is None:
            return [np.array([-1.0 if is_side(e) else 1.0 for e in p]) for p in pages]
        return np.split(model.log_odds(pages), np.cumsum([len(p) for p in pages])[:-1])

    def extract(htmls: pa.Array) -> pa.Array:
        texts = []
        for start in range(0, len(htmls), SCORED_PAGES):
            pages = [parse(h) for h in htmls[start : start + SCORED_PAGES].to_pylist()]
            texts += ["\n\n".join(block_texts(p, kept_elements(p, odds))) for p, odds in zip(pages, log_odds(pages))]
        return pa.array(texts, pa.string())

    return extract


def extracted_text(html: Column, model: ElementModel | None) -> Column:
    """The main text of an HTML column: blocks parted by an empty line, white space
    within a block made single spaces, character references decoded.

    Null and empty pages, and pages without main text, give an empty text; rows that
    repeat are extracted alike, and an empty table gives an empty one.
    Without a model, everything is kept that is not marked as a part beside the
    article.
    """
    return F.arrow_udf(_extractor(model), "string")(html)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    pages = table(spark, data_dir, "pages")
    texts = pages.select("page_id", "url", extracted_text(F.col("html"), train(pages)).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))
