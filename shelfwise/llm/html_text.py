"""Main text of web pages, chosen by boosted trees over the nodes of the page.

Every element gets features: its kind, the words of its attributes, its depth, the
density of text and links below it, and its siblings.  The trees give its chance
to be main text.  The page is then decoded from the top: a node keeps the choice
that explains it and everything below it best, and what is inside a rejected node
can't come back.
"""

from __future__ import annotations

import html
import re
from bisect import bisect
from collections import defaultdict
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shelfwise.llm.boosted_trees import BoostedTrees, fit
from shelfwise.llm.common import map_batches
from shelfwise.llm.sample_pages import labelled_pages

#: Elements without an end tag, elements whose content isn't text of the page, and elements that start a new block.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("script style noscript template head title svg iframe object textarea select option button".split())
BLOCKS = frozenset(
    "html body address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hr li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that an opening tag ends: a paragraph ends at the next block, an item at the next item.
ENDS_PARAGRAPH = BLOCKS - {"html", "body"}
ENDS_LIKE = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Blocks that stop the search for an element which a new tag ends.
FENCES = BLOCKS - {"p", *ENDS_LIKE}
#: A comment, a declaration or a tag.  Only a quote right behind an equals sign opens a quoted value, and
#: what never ends reaches to the end of the page, so that no part of a page is read twice.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*+(?:>|\Z)"
    r"|</?([a-zA-Z][^\s/>]*+)((?:=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>]*+)|[^>=]++)*+)(?:>|\Z)", re.S)
#: Elements that hold no elements but plain text, up to their end tag.
RAW = frozenset("script style noscript template textarea title iframe svg".split())
ATTRIBUTE = re.compile(r"(?:class|id|role|itemprop|aria-label)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
SPACE = re.compile(r"\s+")
#: Kinds of elements, and parts of attribute words, that the trees see one by one.
KINDS = ["p", "div", "section", "article", "main", "nav", "header", "footer", "aside", "form", "ul", "ol", "li", "table", "a", "figure", "blockquote", "pre"]
CUES = [
    ("content", "article", "post-body", "entry", "story", "main", "text", "prose"), ("nav", "menu", "breadcrumb", "toc", "tabs"),
    ("comment", "respons", "discuss", "reply", "replies", "disqus"), ("ad", "ads", "advert", "sponsor", "promo", "banner"),
    ("sidebar", "widget", "related", "recommend", "popular", "more"), ("footer", "copyright", "legal", "bottom"),
    ("header", "masthead", "logo", "top"), ("cookie", "notice", "consent", "popup", "modal", "newsletter", "subscribe", "signup", "alert"),
    ("share", "social", "tags", "meta", "byline", "author"), ("search", "login", "form"),
]

#: What cutting a node out of a kept one costs, as a logarithm.
CUT_COST = 6.0


@dataclass(slots=True)
class Node:
    """An element with its children; texts stand among them."""

    tag: str
    cues: tuple[bool, ...]
    children: list[Node | str] = field(default_factory=list)


@lru_cache(maxsize=10_000)
def cues_of(attributes: str) -> tuple[bool, ...]:
    """Which groups of cues the attribute words of a tag show."""
    words = set(re.split(r"[^a-z]+", " ".join(ATTRIBUTE.findall(attributes)).lower()))
    return tuple(any(word == cue or (len(cue) > 3 and word.startswith(cue)) for word in words for cue in group) for group in CUES)


class OpenElements:
    """The elements around the current place, outermost first, with the places of each kind among them."""

    def __init__(self, top: Node) -> None:
        self.nodes, self.places, self.fences = [top], defaultdict(list), [0]

    def open(self, node: Node) -> None:
        self.places[node.tag].append(len(self.nodes))
        if node.tag in FENCES:
            self.fences.append(len(self.nodes))
        self.nodes.append(node)

    def close_from(self, place: int) -> None:
        while len(self.nodes) > place:
            tag = self.nodes.pop().tag
            self.places[tag].pop()
            if tag in FENCES:
                self.fences.pop()

    def end(self, tag: str) -> None:
        """An end tag closes the nearest element of its kind; only those of table parts reach out of a cell."""
        if places := self.places[tag]:
            cell = max((self.places[kind][-1] for kind in ("td", "th") if self.places[kind]), default=0)
            if places[-1] >= cell or tag not in BLOCKS or tag in ("table", "tr"):
                self.close_from(places[-1])

    def make_room(self, tag: str) -> None:
        """Closes the paragraph or item that a new element ends."""
        ended = (*ENDS_LIKE.get(tag, ()), *(["p"] if tag in ENDS_PARAGRAPH else []))
        found = [places[i] for kind in ended if (places := self.places[kind]) and (i := bisect(places, self.fences[-1])) < len(places)]
        if found:
            self.close_from(min(found))


def parse(source: str) -> Node:
    """The elements of a page; wrong or missing end tags are taken much as browsers take them.

    The page is read once from start to end, in a time that grows with its length only.
    """
    top = Node("html", (False,) * len(CUES))
    around, place = OpenElements(top), 0
    while token := TOKEN.search(source, place):
        if token.start() > place:
            around.nodes[-1].children.append(html.unescape(source[place : token.start()]))
        place, tag = token.end(), (token[1] or "").lower()
        if not tag or tag in ("html", "body"):
            continue
        if source[token.start() + 1] == "/":
            around.end(tag)
        elif tag in RAW:
            end = re.compile(rf"</{tag}\s*>", re.I).search(source, place)
            place = end.end() if end else len(source)
        else:
            around.make_room(tag)
            node = Node(tag, cues_of(token[2]))
            around.nodes[-1].children.append(node)
            if tag not in VOID and not token[2].endswith("/"):
                around.open(node)
    if place < len(source):
        around.nodes[-1].children.append(html.unescape(source[place:]))
    return top


@dataclass
class Page:
    """The block elements of a page in page order, with their features, parents and own texts."""

    rows: list[list[float]]
    parents: list[int]
    own: list[int]  # characters of text directly in the node
    texts: list[tuple[int, str]]  # a run of text, and the node that holds it


def outline(top: Node) -> Page:
    """Reads the tree once from the top and once from the bottom, without recursion."""
    nodes, parents, texts, depths = [top], [-1], [], [0]
    links, chars, stack, run = [0], [0], [], []

    def close() -> None:
        text = SPACE.sub(" ", "".join(part for _, part in run)).strip()
        if text:
            texts.append((run[0][0], text))
        run.clear()

    stack.append((iter(top.children), 0, False))
    while stack:
        children, at, in_link = stack[-1]
        child = next(children, None)
        if child is None:
            stack.pop()
            if not stack or stack[-1][1] != at:
                close()
        elif isinstance(child, str):
            if run and run[-1][0] != at:
                close()
            run.append((at, child))
            size = len(child.strip())
            chars[at] += size
            links[at] += size * in_link
        elif child.tag in HIDDEN:
            continue
        elif child.tag == "br":
            run.append((at, " "))
        elif child.tag in BLOCKS:
            close()
            nodes.append(child)
            parents.append(at)
            depths.append(depths[at] + 1)
            links.append(0)
            chars.append(0)
            stack.append((iter(child.children), len(nodes) - 1, in_link))
        else:
            stack.append((iter(child.children), at, in_link or child.tag == "a"))
    close()
    own = list(chars)
    count, paragraphs, parts = [1] * len(nodes), [node.tag == "p" for node in nodes], [0] * len(nodes)
    for i in range(len(nodes) - 1, 0, -1):
        above = parents[i]
        chars[above] += chars[i]
        links[above] += links[i]
        count[above] += count[i]
        paragraphs[above] += paragraphs[i]
        parts[above] += 1
    total, rows, seen = max(1, chars[0]), [], [0] * len(nodes)
    for i, node in enumerate(nodes):
        above = max(0, parents[i])
        seen[above] += 1
        inherited = [rows[above][k] for k in range(len(CUES))] if i else [0.0] * len(CUES)
        cues = [max(old, 1.0 if new else 0.0) for old, new in zip(inherited, node.cues, strict=True)]
        kinds = [float(node.tag == kind) for kind in KINDS]
        if i:
            kinds = [max(kind, 0.5 * (old > 0)) for kind, old in zip(kinds, rows[above][len(CUES) : len(CUES) + len(KINDS)], strict=True)]
        rows.append([
            *cues, *kinds, float(node.tag[0] == "h" and node.tag[1:].isdigit()), depths[i], np.log1p(chars[i]), chars[i] / total, links[i] / max(1, chars[i]),
            np.log1p(chars[i] / count[i]), np.log1p(own[i]), np.log1p(paragraphs[i]), np.log1p(parts[above]), seen[above] / max(1, parts[above]),
            chars[i] / max(1, chars[above]), i / len(nodes),
        ])
    return Page(rows, parents, own, texts)


def decode(page: Page, chances: np.ndarray) -> list[bool]:
    """Which nodes are kept: the likeliest choice in which nothing kept stands in a rejected node.

    Nodes weigh by the text that stands directly in them, and a node is cut out of
    one that is likely main text only if that is clearly likelier.
    """
    chances = chances.clip(1e-4, 1 - 1e-4)
    weight = np.sqrt(np.array(page.own) + 0.1)
    keep, reject = (np.log(chances) * weight).tolist(), (np.log(1 - chances) * weight).tolist()
    chances[0] = 0  # anything may be cut out of the page itself
    cost = (CUT_COST * chances[page.parents]).tolist()
    whole = list(reject)  # the node and all below it rejected
    for i in range(len(keep) - 1, 0, -1):
        above = page.parents[i]
        whole[above] += whole[i]
        keep[above] += max(keep[i], whole[i] - cost[i])
    kept = [True] * len(keep)
    for i in range(1, len(keep)):
        kept[i] = kept[page.parents[i]] and keep[i] >= whole[i] - cost[i]
    return kept


@lru_cache(maxsize=1)
def model() -> BoostedTrees:
    """Trees fitted to generated pages whose main text is known; the same in every session."""
    rows, answers = [], []
    for source, main in labelled_pages():
        page = outline(parse(source))
        held = np.zeros((len(page.rows), 2))
        for at, text in page.texts:
            held[at, int(text in main)] += len(text)
        for i in range(len(held) - 1, 0, -1):
            held[page.parents[i]] += held[i]
        rows += page.rows[1:]
        answers += (held[1:, 1] > held[1:, 0]).tolist()
    return fit(np.array(rows), np.array(answers, float))


def main_texts(sources: list[str | None], trees: BoostedTrees) -> list[str]:
    """The main text of each page, its blocks joined by an empty line."""
    pages = [outline(parse(source or "")) for source in sources]
    chances = trees.probability(np.array([row for page in pages for row in page.rows]))
    texts, start = [], 0
    for page in pages:
        kept = decode(page, chances[start : start + len(page.rows)])
        start += len(page.rows)
        texts.append("\n\n".join(text for at, text in page.texts if kept[at]))
    return texts


def extract_main_text(pages: DataFrame, source: str = "html") -> DataFrame:
    """``pages`` with ``text`` in place of ``source``: the main text of each page.

    White space inside a block is one space, and blocks are joined by an empty
    line.  A page that is NULL, empty or without main text has an empty text.  An
    existing column named ``text`` is replaced.
    """
    trees = model()
    kept = pages.drop("text") if source != "text" else pages
    others = [name for name in kept.columns if name != source]
    schema = T.StructType([*(kept.schema[name] for name in others), T.StructField("text", T.StringType())])

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts: list[str] = []
        for first in range(0, batch.num_rows, 200):
            texts += main_texts(batch.column(source).slice(first, 200).to_pylist(), trees)
        return pa.RecordBatch.from_arrays([*(batch.column(name) for name in others), pa.array(texts, pa.string())], names=schema.names)

    return map_batches(kept, work, schema)
