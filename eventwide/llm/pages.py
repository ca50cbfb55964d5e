"""Main text of web pages: a tree-structured graphical model of which parts of a page are content."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventwide.llm.words import slices, string_array

#: Pages that the model learns from, and the most characters of one, which bound what reaches the driver.
SAMPLE, SAMPLE_CHARS = 400, 50_000
STEPS, RATE, PULL = 150, 0.1, 0.5

#: Elements within a line of text; all others begin a block of their own.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark picture q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements whose text is never shown as text of the page, and those that have no end.
HIDDEN = frozenset("script style head noscript template svg math iframe object canvas audio video select option textarea button datalist".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end when one of the same kind begins beside them, and what they cannot reach beyond.
CLOSED_BY = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "p": "p"}
WITHIN = frozenset("ul ol dl table body article section div main aside nav header footer form blockquote".split())
#: Blocks that may stand in a paragraph's place, so that they end an open one.
TEXT_BLOCKS = frozenset("p ul ol dl table article section div main aside nav header footer form blockquote pre h1 h2 h3 h4 h5 h6 hr figure address".split())

#: What elements are and what their class, id or role says; each has a weight for "content" to start from.
TAGS = {"article": ("article main", 3.0), "menu": ("nav menu", -6.0), "edge": ("header footer", -6.0), "aside": ("aside dialog", -6.0), "form": ("form fieldset", -5.0), "page": ("html body", 0.0), "box": ("div section table tbody tr", 0.0), "text": ("p blockquote pre figure figcaption", 0.5), "title": ("h1 h2 h3 h4 h5 h6", 0.5), "list": ("ul ol li dl dt dd td th", 0.0)}
NAMES = {
    "content": (r"article|content|entry|post(?!er)|story|main|hentry|prose|(?<![a-z])body", 1.5),
    "menus": (r"menu|(?<![a-z])nav|breadcrumb|pagination|pager|toolbar|tabs", -6.0),
    "edges": (r"header|footer|masthead|copyright|(?<![a-z])banner|contentinfo", -6.0),
    "sides": (r"side-?bar|(?<![a-z])aside|widget|related|recommend|trending|complementary", -6.0),
    "notices": (r"cookie|consent|gdpr|notice|pop-?up|modal|overlay|newsletter|alert", -6.0),
    "adverts": (r"(?<![a-z])ads?(?![a-z])|advert|sponsor|promo|banner-?ad", -6.0),
    "forms": (r"login|sign-?(?:in|up)|search|subscribe|share|social", -6.0),
    "comments": (r"comment|(?<![a-z])repl(?:y|ies)|respond|disqus|discussion", -6.0),
}
FEATURES = [*TAGS, *NAMES, "is text", "long text", "sentence", "mostly links", "text of the page itself"]
_TAG = {tag: i for i, (tags, _) in enumerate(TAGS.values()) for tag in tags.split()}
_NAME = [re.compile(pattern) for pattern, _ in NAMES.values()]
_TEXT = len(TAGS) + len(NAMES)
#: Features of elements that say by themselves what they hold.
_TELLING = [*(_TAG[t] for t in ("article", "nav", "header", "aside", "form")), *range(len(TAGS), _TEXT)]
_OTHERS = [i for i in range(len(FEATURES)) if i not in _TELLING]
#: All other features of a page count as much as those of so many nodes, so that a long list of comments doesn't outvote its box's name.
WITNESSES = 20


class Page(HTMLParser):
    """The blocks of a page as a tree: elements, and texts as their leaves, each with its parent and its features."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.parents, self.features, self.texts = [-1], [[_TAG["html"]]], [""]
        self.open: list[tuple[str, int]] = [("", 0)]  # elements that text can stand in, and their nodes
        self.counts: Counter[str] = Counter()
        self.parts: list[str] = []
        self.hidden, self.linked, self.link_chars = "", 0, 0
        self.feed(html)
        self.close()
        self.flush()

    def node(self, features: list[int], text: str = "") -> int:
        self.parents.append(self.open[-1][1])
        self.features.append(features)
        self.texts.append(text)
        return len(self.parents) - 1

    def flush(self) -> None:
        """End the current block of text."""
        if text := " ".join("".join(self.parts).split()):
            found = [_TEXT] + [_TEXT + 1] * (len(text) > 80) + [_TEXT + 2] * (text[-1] in ".!?…\"”»") + [_TEXT + 3] * (2 * self.link_chars > len(text)) + [_TEXT + 4] * (_TAG["html"] in self.features[self.open[-1][1]])
            self.node(found, text)
        self.parts, self.link_chars = [], 0

    def end(self, tag: str) -> None:
        while True:
            name, _ = self.open.pop()
            self.counts[name] -= 1
            self.linked -= name == "a"
            if name == tag:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden:
            return
        if tag in EMPTY:
            if tag == "br":
                self.parts.append(" ")
            elif tag == "hr":
                self.flush()
            return
        if tag in HIDDEN:
            self.hidden = tag
            return
        if tag in INLINE:
            if tag == "a":
                self.linked += 1
            self.open.append((tag, self.open[-1][1]))
            self.counts[tag] += 1
            return
        self.flush()
        if tag in TEXT_BLOCKS and self.counts["p"]:
            self.end_beside("p", "p")
        elif tag in CLOSED_BY:
            self.end_beside(tag, CLOSED_BY[tag])
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower()
        found = [_TAG.get(tag, _TAG["div"])]
        if names and tag not in ("html", "body"):
            found += [len(TAGS) + i for i, pattern in enumerate(_NAME) if pattern.search(names)]
        self.open.append((tag, self.node(found)))
        self.counts[tag] += 1

    def end_beside(self, tag: str, ended: str) -> None:
        """End open elements that a new one closes, if none that holds both lies between."""
        for name, _ in reversed(self.open):
            if name in ended.split():
                self.end(name)
                return
            if name in WITHIN or not name:
                return

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            if tag == self.hidden or tag == "body":
                self.hidden = ""
            return
        if tag not in INLINE:
            self.flush()
        if self.counts[tag] > 0:
            self.end(tag)

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            if self.linked:
                self.link_chars += len(data)


class Trees(NamedTuple):
    """The nodes of some pages laid end to end, by depth: levels[d] are those at depth d."""

    parents: np.ndarray
    features: np.ndarray
    levels: list[np.ndarray]


def trees_of(pages: list[tuple[list[int], list[list[int]]]]) -> Trees:
    """From the parents and features of each page's nodes. A node comes after its parent."""
    starts = np.cumsum([0, *(len(p) for p, _ in pages)])
    parents = np.concatenate([np.where(np.array(p) < 0, -1, np.array(p) + s) for (p, _), s in zip(pages, starts, strict=False)])
    features = np.zeros((len(parents), len(FEATURES)))
    depth: list[int] = []
    for i, (parent, found) in enumerate(zip(parents.tolist(), (f for _, fs in pages for f in fs), strict=True)):
        features[i, found] = 1
        depth.append(depth[parent] + 1 if parent >= 0 else 0)
    sizes = np.diff(starts)
    features[:, _OTHERS] *= np.repeat(np.minimum(1, WITNESSES / sizes), sizes)[:, None]
    order = np.argsort(depth, kind="stable")
    return Trees(parents, features, np.split(order, np.cumsum(np.bincount(depth))[:-1]))


class ContentModel:
    """Each node is content or not. Its features speak for content by `weights`, and `edges[t, a, b]` is the log of how often a child is b under a parent a.

    t is 1 for elements that say what they hold, since menus or comments stand in articles and beside them.
    """

    def __init__(self) -> None:
        self.weights = np.array([w for _, w in (*TAGS.values(), *NAMES.values())] + [0.0, 1.0, 0.5, -2.0, 3.0])
        self.edges = np.log([[[0.95, 0.05], [0.05, 0.95]], [[0.5, 0.5], [0.5, 0.5]]])

    def marginals(self, trees: Trees) -> np.ndarray:
        """The probability of each node to be content, by sum-product messages up the trees and down again."""
        parents, features, levels = trees
        belief = np.zeros((len(parents), 2))
        belief[:, 1] = features @ self.weights
        up, telling = np.zeros_like(belief), features[:, _TELLING].any(axis=1).astype(int)
        for level in levels[:0:-1]:
            up[level] = np.logaddexp(*(self.edges[telling[level], :, b] + belief[level, b, None] for b in (0, 1)))
            np.add.at(belief, parents[level], up[level])
        for level in levels[1:]:
            above = belief[parents[level]] - up[level]
            above -= above.max(axis=1, keepdims=True)
            belief[level] += np.logaddexp(*(above[:, a, None] + self.edges[telling[level], a] for a in (0, 1)))
        return 1 / (1 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -700, 700)))

    def fit(self, trees: Trees, labels: np.ndarray) -> ContentModel:
        """Count the edges, then climb the likelihood of the labels; weights that the pages say nothing about stay near where they start."""
        child = np.flatnonzero(trees.parents >= 0)
        telling = trees.features[child][:, _TELLING].any(axis=1)
        seen = np.bincount(4 * telling + 2 * labels[trees.parents[child]] + labels[child], minlength=8).reshape(2, 2, 2) + 1.0
        self.edges = np.log(0.05 + 0.9 * seen / seen.sum(axis=2, keepdims=True))
        start, sums = self.weights.copy(), 1e-6
        for _ in range(STEPS):
            step = trees.features.T @ (labels - self.marginals(trees)) / len(labels) - PULL * (self.weights - start) / len(FEATURES)
            sums = sums + step**2
            self.weights += RATE * step / np.sqrt(sums)
        return self


def labelled(page: Page) -> np.ndarray | None:
    """Which nodes are content, for a page that says so itself: what is in its article, without parts named as something else."""
    kinds = np.array([[i in f for i in range(_TEXT)] for f in page.features])
    other = kinds[:, [_TAG["nav"], _TAG["header"], _TAG["aside"], _TAG["form"], *range(len(TAGS) + 1, _TEXT)]].any(axis=1)
    label = kinds[:, _TAG["article"]] & ~other
    for i, parent in enumerate(page.parents):
        label[i] |= parent >= 0 and label[parent] and not other[i]
    return label if label.any() else None


def variants(page: Page, label: np.ndarray, rng: np.random.Generator) -> Iterator[tuple[list[int], list[list[int]], np.ndarray]]:
    """A labelled page, and the same page as other authors would write it.

    First its article's texts stand in the page itself. Then the article is a plain or named box, other parts are boxes named for what they are, and the article's
    texts come again as readers' comments, notices or the like within or after it.
    """
    yield page.parents, page.features, label
    top = [i for i, f in enumerate(page.features) if _TAG["html"] in f]
    held = [y and _TEXT in f for y, f in zip(label, page.features, strict=True)]
    alone = label.copy()
    alone[top] = True
    yield [top[-1] if h else p for h, p in zip(held, page.parents, strict=True)], [[*f, _TEXT + 4] if h else f for h, f in zip(held, page.features, strict=True)], alone
    parents, features, labels = list(page.parents), [list(f) for f in page.features], label.tolist()
    named = {_TAG["nav"]: 1, _TAG["header"]: 2, _TAG["aside"]: 3, _TAG["form"]: 6}
    roots = [i for i, y in enumerate(labels) if y and not labels[parents[i]]]
    for i, found in enumerate(features):
        if i in roots:
            features[i] = [_TAG["div"]] + [len(TAGS)] * int(rng.integers(2))
        elif found[0] in named:
            features[i] = [_TAG["div"], len(TAGS) + named[found[0]]]
    for root in roots:
        box = len(parents)
        parents.append(root if rng.integers(2) else parents[root])
        features.append([_TAG["div"], len(TAGS) + int(rng.integers(3, len(NAMES)))])
        copies = {root: box}
        for i in range(root + 1, len(page.parents)):
            if (above := page.parents[i]) in copies:
                if above == root:  # each comment has a box of its own
                    parents.append(box)
                    features.append([_TAG["div"]])
                copies[i] = len(parents)
                parents.append(copies[i] - 1 if above == root else copies[above])
                features.append(page.features[i])
        labels += [False] * (len(parents) - box)
    yield parents, features, np.array(labels)


def content_model(pages: DataFrame, html: str = "html") -> ContentModel:
    """Learn from pages that mark their article as such: SAMPLE distinct ones of at most SAMPLE_CHARS characters, the first by hash.

    Without any, the model keeps the weights that it starts from.
    """
    marked = pages.select(F.col(html).alias("html")).where((F.length("html") <= SAMPLE_CHARS) & F.col("html").rlike("(?i)<(article|main)[\\s>]"))
    sample = marked.orderBy(F.xxhash64("html"), "html").limit(SAMPLE).toArrow()["html"].to_pylist()
    rng = np.random.default_rng(13)
    found = [v for page in map(Page, dict.fromkeys(sample)) if (label := labelled(page)) is not None for v in variants(page, label, rng)]
    model = ContentModel()
    return model.fit(trees_of([(p, f) for p, f, _ in found]), np.concatenate([y for _, _, y in found]).astype(int)) if found else model


def main_texts(pages: DataFrame, model: ContentModel, html: str = "html") -> DataFrame:
    """Extract the main text of every whole page.

    Returns a row for each row: `row` (a struct of the other columns, as they are) and `main_text`: the texts that are more likely
    content than not, in page order, with two newlines between blocks. White space within a block is one
    space, and character references are decoded. Null and empty pages, and pages without content, have an empty text; text without markup
    is a page of one block. Repeated rows give equal rows, and an empty table gives an empty table.
    """
    rest = F.struct(*(F.col(f"`{c}`") for c in pages.columns if c != html))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b, "html")):
            found = [Page(h or "") for h in batch["html"].to_pylist()]
            content = model.marginals(trees_of([(p.parents, p.features) for p in found]))
            texts, at = [], 0
            for page in found:
                texts.append("\n\n".join(t for t, y in zip(page.texts, content[at : at + len(page.texts)].tolist(), strict=True) if t and y >= 0.5))
                at += len(page.texts)
            yield pa.RecordBatch.from_arrays([batch["row"], string_array(texts)], ["row", "main_text"])

    rows = pages.select(rest.alias("row"), F.col(html).alias("html"))
    return rows.mapInArrow(extract, f"row {rows.schema['row'].dataType.simpleString()}, main_text string")
