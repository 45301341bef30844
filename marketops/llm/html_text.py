"""Main text of web pages by a tree-structured graphical model over their elements.

Each block element is a variable with one of three labels: article, furniture
(menus, adverts, notices, comments and the like) or mixed.  Its tag, its class
and id words and its own text speak for each label; parent and child are tied
by a potential.  Sum-product messages go up the tree and down again, which
gives exact marginals, and the text of elements that are most likely article
is the page's text.  Both kinds of potentials are counted on labelled pages.

Defined results for odd rows: a null or empty page, and one without an article, has an
empty text; unclosed and stray tags are repaired the way browsers do.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketops.llm.labelled_pages import labelled_pages

LABELS = ("article", "furniture", "mixed")
# A tag or comment; the content of elements without readable text goes with their opening tag.
MARKUP = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|template|noscript|textarea|select|svg|title|iframe)\b[^>]*>.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S | re.I)
NAMES = re.compile(r"\b(class|id|role|data-label)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
# The words of names such as site-header, siteHeader and GDPRNotice.
NAME_WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# Elements that don't start a new block of text.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base col embed hr link meta param source track".split())
# An opening tag ends an open element of these kinds.
BLOCKS_END_P = {"p"}
ENDS = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"},
        "th": {"td", "th", "p"}, "option": {"option"}}
SMOOTHING = 0.5
# A whole page is nearly always a mixed container.
ROOT = [0.01, 0.01, 0.98]


@dataclass
class Element:
    tag: str
    parent: int
    names: str = ""
    label: str = "mixed"
    size: int = 0  # characters of its own text, and those inside links
    linked: int = 0
    stop: bool = False

    def features(self) -> list[str]:
        """Words of its names, and its tag together with the shape of its text, which are too closely tied to count apart."""
        shape = ""
        if self.size:
            shape = f" {'links' if 2 * self.linked > self.size else 'prose'} {'long' if self.size > 80 else 'short'}{' sentence' * self.stop}"
        return [f"tag {self.tag}{shape}", *(f"name {w}" for w in {w.lower() for w in NAME_WORDS.findall(self.names)})]


def parse(page: str) -> tuple[list[Element], list[tuple[int, str]]]:
    """The page's block elements, parents first, and its blocks of text in order, each with its element."""
    elements, blocks = [Element("html", -1)], []
    opened, waiting, link, at = [0], [], 0, 0

    def flush() -> None:
        text = " ".join(html.unescape("".join(waiting)).split())
        waiting.clear()
        if text:
            element = elements[opened[-1]]
            element.size += len(text)
            element.stop = text[-1] in ".!?"
            blocks.append((opened[-1], text))

    for mark in MARKUP.finditer(page):
        if mark.start() > at:
            text = page[at:mark.start()]
            waiting.append(text)
            if link:
                elements[opened[-1]].linked += len(text)
        at = mark.end()
        tag = (mark[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "a":
                link = 0 if mark[2] else 1
            elif tag == "br":
                waiting.append(" ")
            continue
        flush()
        link = 0
        if mark[2]:
            depth = next((d for d in range(len(opened) - 1, 0, -1) if elements[opened[d]].tag == tag), 0)
            if depth:
                del opened[depth:]
            continue
        while len(opened) > 1 and elements[opened[-1]].tag in ENDS.get(tag, BLOCKS_END_P):
            opened.pop()
        parent = opened[-1]
        names = {k.lower(): v.strip("\"'") for k, v in NAMES.findall(mark[4])} if "=" in mark[4] else {}
        label = names.pop("data-label", elements[parent].label)
        elements.append(Element(tag, parent, " ".join(names.values()), label))
        if tag not in EMPTY and not mark[4].endswith("/"):
            opened.append(len(elements) - 1)
    waiting.append(page[at:])
    flush()
    return elements, blocks


@dataclass
class ContentModel:
    """Potentials of a feature for each label, and of each (parent, child) pair of labels."""

    features: dict[str, tuple[float, ...]] = field(default_factory=dict)
    pairs: list[list[float]] = field(default_factory=list)

    def evidence(self, element: Element) -> list[float]:
        total = [0.0] * len(LABELS)
        for name in element.features():
            if name in self.features:
                total = [a + b for a, b in zip(total, self.features[name])]
        top = max(total)
        return [math.exp(v - top) for v in total]

    def marginals(self, elements: list[Element]) -> list[list[float]]:
        """Probability of each label for every element, by one pass up the tree and one down."""
        labels = range(len(LABELS))
        known: dict[tuple, list[float]] = {}
        inside = []
        for e in elements:
            key = (e.tag, e.names, e.size > 80, 2 * e.linked > e.size, e.size > 0, e.stop)
            if key not in known:
                known[key] = self.evidence(e)
            inside.append(known[key])
        inside[0] = ROOT
        up: list[list[float]] = [[]] * len(elements)
        for i in range(len(elements) - 1, 0, -1):  # children come after their parents
            own = inside[i]
            message = [sum(self.pairs[p][c] * own[c] for c in labels) for p in labels]
            total = sum(message)
            up[i] = [m / total for m in message]
            joined = [a * b for a, b in zip(inside[elements[i].parent], up[i])]
            top = max(joined)
            inside[elements[i].parent] = [v / top for v in joined]
        found = [[v / sum(inside[0]) for v in inside[0]]]
        for i in range(1, len(elements)):
            rest = [b / max(m, 1e-300) for b, m in zip(found[elements[i].parent], up[i])]
            belief = [inside[i][c] * sum(self.pairs[p][c] * rest[p] for p in labels) for c in labels]
            total = sum(belief)
            found.append([b / total for b in belief])
        return found


def train(pages: list[str]) -> ContentModel:
    """Count both kinds of potentials on pages whose elements have a ``data-label``."""
    seen: dict[str, Counter] = defaultdict(Counter)
    totals, pairs = Counter(), Counter()
    for page in pages:
        elements, _ = parse(page)
        for element in elements[1:]:
            totals[element.label] += 1
            pairs[elements[element.parent].label, element.label] += 1
            for name in element.features():
                seen[name][element.label] += 1
    features = {name: tuple(math.log((n[c] + SMOOTHING) / (totals[c] + 2 * SMOOTHING)) for c in LABELS) for name, n in seen.items()}
    # A feature speaks by how its shares differ between labels.
    features = {name: tuple(v - sum(values) / len(values) for v in values) for name, values in features.items()}
    table = [[(pairs[p, c] + SMOOTHING) / (sum(pairs[p, x] for x in LABELS) + SMOOTHING * len(LABELS)) for c in LABELS] for p in LABELS]
    return ContentModel(features, table)


def main_text(page: str | None, model: ContentModel) -> str:
    """The page's article, one block to a line."""
    elements, blocks = parse(page or "")
    if not blocks:
        return ""
    labels = model.marginals(elements)
    return "\n".join(text for i, text in blocks if labels[i][0] > max(labels[i][1:]))


def extract_text(pages: DataFrame, training_pages: list[str] | None = None) -> DataFrame:
    """page_id, url, text and n_chars of every row, with a model trained on the given or the built-in labelled pages."""
    model = train(training_pages or labelled_pages())

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py(), model) for page in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return (pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {kind}, url string, text string")
            .withColumn("n_chars", F.char_length("text").cast("long")))
