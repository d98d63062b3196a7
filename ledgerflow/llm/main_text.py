"""Main text of web pages by belief propagation on the document tree.

Every block element is a variable, content or not. What is seen of it (tag, names in its
attributes, amount of text, share of links) depends on that variable, and the variable on its
parent's. Sum-product messages up and down the tree give each element's probability of being
content; the blocks of text directly inside likely ones make the main text. The tables of the
model are counted on labelled pages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm.common import read_table
from ledgerflow.llm.labelled_pages import labelled_pages

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text isn't part of the page's.
UNSEEN = set("template select button svg object canvas audio video math".split())
BLOCKS = {
    "main": "article main",
    "side": "nav footer aside form menu dialog fieldset",
    "header": "header",
    "prose": "p blockquote pre figure figcaption address",
    "headline": "h1",
    "title": "h2 h3 h4 h5 h6 hgroup",
    "list": "ul ol dl li dt dd",
    "table": "table thead tbody tfoot tr td th caption",
    "box": "html body head div section center details summary label legend hr",
}
KIND = {tag: kind for kind, tags in BLOCKS.items() for tag in tags.split()}
# An opening tag on the left ends open elements on the right, up to the list or table around it.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}}
SCOPE = {"ul", "ol", "dl", "table"}
# Comments, elements whose content isn't markup, tags, and declarations. A quote opens a value only
# right after its equals sign.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z) | <(?P<raw>script|style|textarea|title|noscript|iframe)\b[^>]*+>.*?(?:</(?P=raw)\b[^>]*+>|\Z)
                        | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attrs>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)> | <[!?/][^>]*+>""",
                    re.S | re.I | re.X)
ATTRIBUTE = re.compile(r"""(?<![^\s"'/])(class|id|role|style|hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
PARAGRAPH, NO_PARAGRAPH = {"p"}, KIND.keys() - {"p"}
# Words in class, id and role that tell what an element is for.
SIDE_NAMES = set("""ad ads advert advertisement banner breadcrumb breadcrumbs comment comments commentlist complementary
    consent contentinfo cookie cookies disqus foot footer form gdpr login masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo promotion recommended related replies reply respond search share
    sharing sidebar signup social sponsor sponsored subscribe tags toolbar widget""".split())
MAIN_NAMES = set("article body content entry main post story text".split())


@dataclass
class Element:
    parent: int
    tag: str
    name: str
    chars: int = 0
    linked: int = 0

    def seen(self) -> tuple[tuple, ...]:
        links = 0 if not self.chars else round(3 * self.linked / self.chars)
        size = (self.chars > 0) + (self.chars > 25) + (self.chars > 100) + (self.chars > 400)
        return (KIND[self.tag], self.name), ("links", links, size), (KIND[self.tag], links)


class Tree:
    """Block elements in page order and the blocks of text in them; unclosed tags end as in browsers."""

    def __init__(self, html: str):
        self.elements = [Element(-1, "html", "none")]
        self.blocks: list[tuple[int, str]] = []
        self.open: list[tuple[str, int]] = [("html", 0)]
        self.run: list[str] = []
        self.linked = self.unseen = self.links = 0
        at = 0
        for found in MARKUP.finditer(html):
            if found.start() > at:
                self.characters(html[at:found.start()])
            at = found.end()
            if tag := found["tag"]:
                self.end_tag(tag.lower()) if found["end"] else self.start_tag(tag.lower(), found["attrs"])
        self.characters(html[at:])
        self.end_block()
        for element in reversed(self.elements[1:]):
            self.elements[element.parent].chars += element.chars
            self.elements[element.parent].linked += element.linked

    def end_block(self) -> None:
        if self.run and (text := " ".join("".join(self.run).split())):
            at = self.open[-1][1]
            self.blocks.append((at, text))
            self.elements[at].chars += len(text)
            self.elements[at].linked += min(self.linked, len(text))
        self.run, self.linked = [], 0

    def pop_to(self, place: int) -> None:
        ended = [tag for tag, _ in self.open[place:]]
        if any(tag in KIND for tag in ended):
            self.end_block()
        del self.open[place:]
        for tag in ended:
            if tag in UNSEEN:
                self.unseen -= 1
            elif tag == "a":
                self.links -= 1

    def end_open(self, tags: set[str], scope: set[str]) -> None:
        for place in range(len(self.open) - 1, 0, -1):
            if self.open[place][0] in tags:
                return self.pop_to(place)
            if self.open[place][0] in scope:
                return None
        return None

    def start_tag(self, tag: str, attrs: str) -> None:
        if tag == "br":
            self.run.append(" ")
        if tag in KIND:
            self.end_open(PARAGRAPH, NO_PARAGRAPH)
            if tag in ENDS:
                self.end_open(ENDS[tag], SCOPE)
            self.end_block()
        if tag in VOID or tag in ("html", "body"):
            return
        at = self.open[-1][1]
        if tag in KIND:
            self.elements.append(Element(at, tag, named(attrs)))
            at = len(self.elements) - 1
        self.open.append((tag, at))
        self.unseen += tag in UNSEEN
        self.links += tag == "a"

    def end_tag(self, tag: str) -> None:
        if tag == "p" or tag not in KIND:
            # A closing inline tag doesn't reach out of its block.
            self.end_open({tag}, NO_PARAGRAPH)
        elif tag not in ("html", "body"):
            self.end_open({tag}, set())

    def characters(self, text: str) -> None:
        if not self.unseen:
            text = unescape(text)
            self.run.append(text)
            self.linked += len(text) if self.links else 0


def named(attrs: str) -> str:
    """``side``, ``main`` or ``none``, by the words in an element's class, id and role."""
    if not attrs:
        return "none"
    names: set[str] = set()
    for key, value in ATTRIBUTE.findall(attrs):
        if key.lower() in ("class", "id", "role"):
            names.update(re.findall(r"[a-z]+", value.lower()))
        elif key.lower() == "hidden" or re.search(r"display\s*:\s*none", value):
            return "side"
    return "side" if names & SIDE_NAMES else "main" if names & MAIN_NAMES else "none"


@dataclass
class Model:
    """``child[parent label][label]`` and ``seen[feature, value][label]``; label 1 is content."""

    child: list[list[float]] = field(default_factory=list)
    seen: dict[tuple, tuple[float, float]] = field(default_factory=dict)

    def marginals(self, elements: list[Element]) -> list[float]:
        """Each element's probability of being content, given all that is seen on the page."""
        own, up = [], []
        for element in elements:
            no = yes = 1.0
            for feature in element.seen():
                p = self.seen.get(feature, (1.0, 1.0))
                no, yes = no * p[0], yes * p[1]
            own.append([no, yes])
        up = [(1.0, 1.0)] * len(elements)
        for at in range(len(elements) - 1, 0, -1):  # children come after their parents
            no, yes = own[at]
            a, b = (t[0] * no + t[1] * yes for t in self.child)
            up[at] = (a / (a + b), b / (a + b))
            parent = own[elements[at].parent]
            parent[0] *= up[at][0]
            parent[1] *= up[at][1]
            if (total := parent[0] + parent[1]) < 1e-100:
                parent[0], parent[1] = parent[0] / total, parent[1] / total
        found = [0.0] * len(elements)  # the root is the whole page, not content
        for at in range(1, len(elements)):
            # What the parent believes without this child's own message.
            p = found[elements[at].parent]
            no, yes = (1 - p) / up[at][0], p / up[at][1]
            a = (no * self.child[0][0] + yes * self.child[1][0]) * own[at][0]
            b = (no * self.child[0][1] + yes * self.child[1][1]) * own[at][1]
            found[at] = b / (a + b)
        return found


def fit(pages: Iterable[tuple[str, str]]) -> Model:
    """Count the model's tables on ``(html, main text)`` pairs.

    An element is content if more than half of its text is. ``pages`` is gone through once, on
    one machine: give it some hundreds of pages.
    """
    child, seen, labels = Counter(), Counter(), Counter()
    for html, text in pages:
        tree, wanted = Tree(html), Counter(text.split("\n\n"))
        good = [0] * len(tree.elements)
        for at, block in tree.blocks:
            good[at] += len(block) * (wanted[block] > 0)
        for at in range(len(good) - 1, 0, -1):
            good[tree.elements[at].parent] += good[at]
        label = [0] + [int(2 * g > e.chars) for g, e in zip(good[1:], tree.elements[1:])]
        for at, element in enumerate(tree.elements[1:], 1):
            child[label[element.parent], label[at]] += 1
            labels[label[at]] += 1
            for feature in element.seen():
                seen[feature, label[at]] += 1
    odds = [[(child[a, b] + 1) / (child[a, 0] + child[a, 1] + 2) for b in (0, 1)] for a in (0, 1)]
    return Model(odds, {f: tuple((seen[f, b] + 0.5) / (labels[b] + 2) for b in (0, 1)) for f, _ in seen})


def extract(html: str | None, model: Model) -> str:
    """Content blocks in page order, a blank line apart; empty if there are none."""
    if not html:
        return ""
    tree = Tree(html)
    likely = model.marginals(tree.elements)
    return "\n\n".join(text for at, text in tree.blocks if likely[at] > 0.5)


def extract_pages(pages: DataFrame, model: Model) -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages``; a null html gives an empty text."""
    def extracted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["page_id", "url"]].assign(text=[extract(html, model) for html in batch["html"]])

    return pages.select(pages["page_id"].cast("long"), pages["url"], pages["html"]).mapInPandas(
        extracted, "page_id long, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    return extract_pages(read_table(spark, data_dir, "pages"), fit(labelled_pages())).selectExpr(
        "page_id", "url", "text", "cast(char_length(text) as bigint) as n_chars")
