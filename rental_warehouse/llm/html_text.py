"""Main texts of web pages by a tree-structured graphical model.

Each block element of a page is either content or not. How likely that is
depends on its own features (tag, names, text) and on its parent. Sum-product
messages pass from the leaves to the root and back, and give every element its
exact probability. The weights are trained on labelled pages so that these
probabilities agree with the labels.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import DataFrame

INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = set("head iframe noscript object script select style svg template textarea title".split())
#: What can stand in a head. Anything else ends it, as its end tag may lack.
IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
#: A start tag on the left ends an open element on the right, unless one of the third group lies between.
ENDS = {
    "li": ("li", "ol ul"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "option": ("option", "select"),
    "tr": ("tr td th", "table"), "td": ("td th", "tr table"), "th": ("td th", "tr table"),
}
ENDS = {k: (set(a.split()), set(b.split())) for k, (a, b) in ENDS.items()}
#: What class names, ids and roles say about an element, by their parts.
NAMES = {
    "aside": r"nav|navbar|menu|breadcrumbs?|header|masthead|footer|copyright|sidebar|aside|widget|ads?|advert\w*|sponsor\w*|banner|promo\w*"
             r"|cookies?|consent|notice|alert|popup|modal|share|sharing|social|related|recommended|newsletter|subscribe|login|search|form|pagination|pager",
    "reader": r"comments?|replies|reply|reviews?|discussion|disqus|respond",
    "main": r"main|content|article|post|story|entry|text|body|prose",
}
NAMES = {kind: re.compile(names) for kind, names in NAMES.items()}


class PageTree(HTMLParser):
    """The block elements of a page, parents first, and its text in pieces between block borders."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.tags, self.names, self.labels = [-1], ["root"], [""], [0]
        self.words, self.linked = [0], [0]
        self.pieces: list[tuple[int, list[str]]] = []
        self.open = [("root", 0, False, False)]  # tag, block element, within a link, hidden
        self.opened: Counter[str] = Counter()  # open elements of each tag
        self.border = True
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1][0] == "head" and tag not in IN_HEAD:
            if tag in ("html", "head"):
                return
            self._end({"head"}, set())
        if tag in VOID:
            if tag in ("br", "hr", "img"):
                self.handle_data(" ")
            self.border |= tag == "hr"
            return
        _, block, link, hidden = self.open[-1]
        self.opened[tag] += 1
        if tag in INLINE or hidden:
            self.open.append((tag, block, link or tag == "a", hidden or tag in HIDDEN))
            return
        self._end({"p"}, {"table", "td", "th", "button"})
        if tag in ENDS:
            self._end(*ENDS[tag])
        _, block, link, hidden = self.open[-1]
        given = dict(attrs)
        self.open.append((tag, len(self.tags), link, tag in HIDDEN))
        self.labels.append(int("data-main" in given or self.labels[block] and "data-skip" not in given))
        self.parents.append(block)
        self.tags.append(tag)
        self.names.append(" ".join(given.get(k) or "" for k in ("class", "id", "role")).lower())
        self.words.append(0)
        self.linked.append(0)
        self.border = True

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE and self.opened[tag]:
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i][0] == tag:
                    del self.open[i]
                    self.opened[tag] -= 1
                    if tag == "a":  # what stays open inside the link is no longer in it
                        self.open[i:] = [(t, b, self.open[i - 1][2], h) for t, b, _, h in self.open[i:]]
                    return
                if self.open[i][0] not in INLINE:
                    return
        elif tag not in INLINE:
            self._end({tag}, set())

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Pass over ``<![...>``, which means nothing in a page, whatever it holds."""
        end = self.rawdata.find(">", start)
        return end + 1 if end >= 0 else -1

    def _end(self, tags: set[str], within: set[str]) -> None:
        """Close the innermost open element of one of the tags, with all that is open inside it."""
        if not any(self.opened[tag] for tag in tags):
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in tags:
                self.opened.subtract(tag for tag, *_ in self.open[i:])
                del self.open[i:]
                self.border = True
                return
            if self.open[i][0] in within:
                return

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and not data.isspace():
            self._end({"head"}, set())
        _, block, link, hidden = self.open[-1]
        if hidden:
            return
        if self.border or not self.pieces or self.pieces[-1][0] != block:
            self.pieces.append((block, []))
            self.border = False
        self.pieces[-1][1].append(data)
        n = len(data.split())
        self.words[block] += n
        self.linked[block] += n * link

    def features(self, i: int) -> tuple[str, ...]:
        return (*_names(self.tags[i], self.names[i]), _text_kind(self.words[i], self.linked[i]))


@lru_cache(50_000)
def _names(tag: str, names: str) -> tuple[str, ...]:
    parts = [p for p in re.split(r"[^a-z]+", names) if p]
    return ("any", f"tag {tag}", *sorted({f"name {kind}" for kind, known in NAMES.items() if any(map(known.fullmatch, parts))}))


def _text_kind(words: int, linked: int) -> str:
    if not words:
        return "no text"
    return "links" if 2 * linked > words else "long text" if words >= 10 else "short text"


class ContentModel:
    """Weights of features, and of the labels of parent and child together."""

    def __init__(self):
        self.weights: dict[str, float] = defaultdict(float)
        self.pair = [[0.0, 0.0], [0.0, 0.0]]

    def messages(self, page: PageTree) -> tuple[list[float], list[float], list[float]]:
        """Log odds of each element: from itself and what is below it, all in all, and the message to its parent."""
        parents, get = page.parents, self.weights.get
        below = [sum([get(f, 0.0) for f in page.features(i)]) for i in range(len(parents))]
        (a, b), (c, d) = self.pair
        up = [0.0] * len(parents)
        for i in range(len(parents) - 1, 0, -1):
            up[i] = _log_sum(c, d + below[i]) - _log_sum(a, b + below[i])
            below[parents[i]] += up[i]
        total = below.copy()
        for i in range(1, len(parents)):
            rest = total[parents[i]] - up[i]
            total[i] += _log_sum(b, d + rest) - _log_sum(a, c + rest)
        return below, total, up

    def train(self, pages: list[PageTree], rounds: int = 400, rate: float = 0.5, decay: float = 0.002) -> None:
        """Gradient steps on the log-likelihood: labels less the probabilities that the messages give."""
        size = sum(len(p.tags) for p in pages)
        for _ in range(rounds):
            slope: dict[str, float] = defaultdict(float)
            pair = [[0.0, 0.0], [0.0, 0.0]]
            for page in pages:
                below, total, up = self.messages(page)
                for i, label in enumerate(page.labels):
                    error = label - 1 / (1 + math.exp(-total[i]))
                    for f in page.features(i):
                        slope[f] += error
                    if i:
                        rest = total[page.parents[i]] - up[i]
                        joint = [[self.pair[x][y] + x * rest + y * below[i] for y in (0, 1)] for x in (0, 1)]
                        whole = _log_sum(_log_sum(*joint[0]), _log_sum(*joint[1]))
                        for x in (0, 1):
                            for y in (0, 1):
                                pair[x][y] += ((page.labels[page.parents[i]], label) == (x, y)) - math.exp(joint[x][y] - whole)
            for f, s in slope.items():
                self.weights[f] += rate * (10 * s / size - decay * self.weights[f])
            for x in (0, 1):
                for y in (0, 1):
                    self.pair[x][y] += rate * (10 * pair[x][y] / size - decay * self.pair[x][y])

    def text(self, html: str | None) -> str:
        """The pieces of content elements, each with single spaces, joined by empty lines."""
        if not html:
            return ""
        page = PageTree(html)
        total = self.messages(page)[1]
        pieces = (" ".join("".join(parts).split()) for block, parts in page.pieces if total[block] >= 0)
        return "\n\n".join(filter(None, pieces))


def _log_sum(a: float, b: float) -> float:
    high, low = (a, b) if a > b else (b, a)
    return high + math.log1p(math.exp(low - high))


def labelled_pages() -> list[PageTree]:
    """The pages that come with the library; ``data-main`` marks the article in each."""
    source = files(__package__).joinpath("labelled_pages.html").read_text(encoding="utf-8")
    return [PageTree(part) for part in re.split(r"\n=+\n", source)]


def trained_model(pages: list[PageTree] | None = None) -> ContentModel:
    model = ContentModel()
    model.train(pages or labelled_pages())
    return model


def extract_texts(pages: DataFrame, model: ContentModel | None = None) -> DataFrame:
    """``page_id``, ``url``, the main ``text`` of the whole page and its length ``n_chars`` in code points.

    A null page, or one without an article, has an empty text. Repeated rows are
    kept; columns other than ``page_id``, ``url`` and ``html`` are ignored.
    """
    model = model or trained_model()

    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            texts = [model.text(html) for html in batch.column("html").to_pylist()]
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                  names=["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(batches, f"page_id {kind}, url string, text string, n_chars bigint")
