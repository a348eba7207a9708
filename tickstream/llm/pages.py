"""The main text of web pages, by a tree-structured graphical model.

Block elements and the runs of text in them are the nodes; each is content or not. A node's own
features speak for one or the other, and potentials between parent and child make neighbours agree.
Sum-product messages, first from the leaves to the root and then back, give each node's marginal
probability of being content.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.llm.page_examples import labelled_pages

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
RAW = frozenset("script style textarea title".split())
"""Elements that hold no tags, so that everything up to their end tag is theirs."""
UNSEEN = RAW | frozenset("button iframe noscript object select svg template".split())
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
"""Elements that a start tag ends although they have no end tag."""
SCOPES = frozenset("ul ol dl table body html".split())
NAMES = re.compile(r"[a-z]+")
PAGES_AT_ONCE = 200


TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>""", re.S)
NAMING = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
FLAGS = re.compile(r"""\s(main|not|hidden)(?=\s|$)""")


def _after(tag: str, attributes: str, html: str, at: int) -> int:
    """Where the page goes on after the start tag of an unseen element.

    That is after its end tag. An element that closes itself, or that has none before the next one of its
    kind, hides nothing.
    """
    if tag in RAW:
        end = re.compile(f"</{tag}[^>]*>", re.I).search(html, at)
        return end.end() if end else len(html)
    near = None if attributes.endswith("/") else re.compile(rf"<(/?){tag}\b[^>]*>", re.I).search(html, at)
    return near.end() if near and near[1] else at


class PageTree:
    """Nodes of a page in document order: ``parents``, ``names`` (tag, class, id and role words),
    ``texts`` (null for elements) and the number of characters ``linked``."""

    def __init__(self, html: str | None):
        self.parents, self.names, self.texts, self.linked, self.marks = [-1], [["root"]], [None], [0], [0]
        self.open: list[tuple[str, int]] = [("", 0)]
        self.links, self.run, self.run_linked = 0, [], 0
        html, at = html or "", 0
        while found := TOKEN.search(html, at):
            self._data(html[at : found.start()])
            at, tag = found.end(), (found[2] or "").lower()
            if tag in UNSEEN and not found[1]:
                at = _after(tag, found[3], html, at)
            elif tag and found[1]:
                self._end(tag)
            elif tag:
                self._start(tag, found[3])
        self._data(html[at:])
        self._end_run()

    def _add(self, names: list[str], text: str | None, linked: int, mark: int) -> int:
        self.parents.append(self.open[-1][1])
        self.names.append(names)
        self.texts.append(text)
        self.linked.append(linked)
        self.marks.append(mark or self.marks[self.open[-1][1]])
        return len(self.parents) - 1

    def _end_run(self) -> None:
        if text := " ".join("".join(self.run).split()):
            self._add(["text"], text, self.run_linked, 0)
        self.run, self.run_linked = [], 0

    def _leave(self, tags: set[str] | frozenset[str], until: frozenset[str] = frozenset()) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] in tags:
                del self.open[at:]
                return
            if self.open[at][0] in until:
                return

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self.links = 1
        elif tag == "br":
            self.run.append(" ")
        elif tag in BLOCKS:
            self._end_run()
            self.links = 0
            self._leave({"p"}, BLOCKS - {"p"})
            if tag in CLOSED_BY:
                self._leave(CLOSED_BY[tag], SCOPES)
            words, flags = [f"<{tag}>"], []
            if attributes:
                words += NAMES.findall(" ".join(value for _, value in NAMING.findall(attributes)).lower())
                flags = FLAGS.findall(attributes)
                words += ["hidden"] * ("hidden" in flags)
            if tag in ("h1", "h2"):
                self.names[self.open[-1][1]].append("with " + tag)
            at = self._add(words, None, 0, 1 if "main" in flags else 2 if "not" in flags else 0)
            if tag != "hr":
                self.open.append((tag, at))

    def _end(self, tag: str) -> None:
        if tag == "a":
            self.links = 0
        elif tag in BLOCKS:
            self._end_run()
            self._leave({tag})

    def _data(self, data: str) -> None:
        if data:
            self.run.append(unescape(data) if "&" in data else data)
            self.run_linked += len(data) * self.links


@dataclass
class Forest:
    """The nodes of many pages with their features and, level by level, who hangs below whom."""

    parents: np.ndarray
    names: list[list[str]]
    measures: np.ndarray
    leaves: np.ndarray
    levels: list[np.ndarray]


def forest(trees: list[PageTree]) -> Forest:
    start = np.cumsum([0, *(len(t.parents) for t in trees)])
    parents = np.concatenate([np.array(t.parents) + np.where(np.array(t.parents) < 0, 0, s) for t, s in zip(trees, start)])
    size = np.array([len(x or "") for t in trees for x in t.texts], dtype="f8")
    linked = np.array([x for t in trees for x in t.linked], dtype="f8")
    stops = np.array([len(re.findall(r"[.,;:!?]", x)) if x else 0 for t in trees for x in t.texts], dtype="f8")
    leaves = np.array([x is not None for t in trees for x in t.texts])
    depth = np.zeros(len(parents), dtype=int)
    for i, parent in enumerate(parents.tolist()):
        depth[i] = depth[parent] + 1 if parent >= 0 else 0
    order = np.argsort(depth, kind="stable")
    levels = np.split(order, np.cumsum(np.bincount(depth))[:-1])
    for level in levels[:0:-1]:
        for sums in (size, linked, stops):
            np.add.at(sums, parents[level], sums[level])
    measures = np.column_stack([np.ones(len(size)), np.log1p(size) / 5, linked / np.maximum(size, 1), np.minimum(stops / np.maximum(size, 1) * 20, 2)])
    return Forest(parents, [n for t in trees for n in t.names], np.hstack([measures * leaves[:, None], measures * ~leaves[:, None]]), leaves, levels)


@dataclass
class ContentModel:
    """``names``: the place of each known word in ``own``, the weights of a node's features; ``pair``: the
    potential of parent and child, by whether the child is a text, and the labels of both."""

    names: dict[str, int]
    own: np.ndarray
    pair: np.ndarray = field(default_factory=lambda: np.zeros((2, 2, 2)))

    def features(self, nodes: Forest) -> np.ndarray:
        found = np.zeros((len(nodes.names), len(self.names)))
        for i, names in enumerate(nodes.names):
            for name in names:
                if name in self.names:
                    found[i, self.names[name]] = 1
        return np.hstack([found, nodes.measures])

    def marginals(self, nodes: Forest, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per node the probability of being content, and of each pair of labels with its parent."""
        belief = np.column_stack([np.zeros(len(nodes.parents)), features @ self.own])
        edge = self.pair[nodes.leaves.astype(int)]
        up = np.zeros_like(belief)
        for level in nodes.levels[:0:-1]:
            up[level] = np.logaddexp.reduce(edge[level] + belief[level][:, None, :], axis=2)
            np.add.at(belief, nodes.parents[level], up[level])
        below, pairs = belief.copy(), np.zeros((len(belief), 2, 2))
        for level in nodes.levels[1:]:
            above = belief[nodes.parents[level]] - up[level]
            joint = above[:, :, None] + edge[level]
            belief[level] += np.logaddexp.reduce(joint, axis=1)
            joint = joint + below[level][:, None, :]
            pairs[level] = np.exp(joint - np.logaddexp.reduce(joint.reshape(len(level), 4), axis=1)[:, None, None])
        return 1 / (1 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -50, 50))), pairs


def train(pages: list[str], steps: int = 300, rate: float = 0.1, shrink: float = 1e-3) -> ContentModel:
    """Maximum likelihood on labelled pages (see ``page_examples``): expected against marked features.

    A node is content if the innermost marked element around it is.
    """
    trees = [PageTree(page) for page in pages]
    nodes = forest(trees)
    truth = np.array([m == 1 for t in trees for m in t.marks]).astype(int)
    names = sorted({name for names in nodes.names for name in names})
    model = ContentModel({name: i for i, name in enumerate(names)}, np.zeros(len(names) + nodes.measures.shape[1]))
    x, below = model.features(nodes), np.flatnonzero(nodes.parents >= 0)
    kinds = nodes.leaves[below].astype(int)
    seen = np.zeros((2, 2, 2))
    np.add.at(seen, (kinds, truth[nodes.parents[below]], truth[below]), 1)
    size = model.own.size
    first, second = np.zeros(size + 8), np.zeros(size + 8)
    for step in range(1, steps + 1):
        chance, pairs = model.marginals(nodes, x)
        expected = np.array([pairs[below[kinds == kind]].sum(axis=0) for kind in (0, 1)])
        gradient = np.concatenate([(chance - truth) @ x, (expected - seen).ravel()]) / len(trees) + shrink * np.concatenate([model.own, model.pair.ravel()])
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        change = rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        model.own = model.own - change[:size]
        model.pair = model.pair - change[size:].reshape(2, 2, 2)
    return model


def main_texts(model: ContentModel, pages: list[str | None]) -> Iterator[str]:
    """The content blocks of each page, in order, with an empty line between them."""
    for start in range(0, len(pages), PAGES_AT_ONCE):
        trees = [PageTree(page) for page in pages[start : start + PAGES_AT_ONCE]]
        nodes = forest(trees)
        content, at = model.marginals(nodes, model.features(nodes))[0] >= 0.5, 0
        for tree in trees:
            yield "\n\n".join(text for i, text in enumerate(tree.texts, at) if text and content[i])
            at += len(tree.texts)


def extract(pages: DataFrame, model: ContentModel) -> DataFrame:
    """``page_id, url, text, n_chars`` of every row of ``pages`` (``page_id, url, html``).

    ``text`` is the article without menus, headers, footers, sidebars, notices, adverts, forms and
    comments: character references are decoded, white space within a block is one space, and blocks are
    joined by an empty line. It is empty for a page without main text and for null or empty HTML.
    Rows are read one by one, so repeated rows get equal results; other columns are not read.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = list(main_texts(model, frame["html"].tolist()))
            yield pd.DataFrame({"page_id": frame["page_id"], "url": frame["url"], "text": texts, "n_chars": [len(text) for text in texts]})

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInPandas(run, "page_id long, url string, text string, n_chars long")


def example_model() -> ContentModel:
    """The model trained on the built-in labelled pages."""
    return train(labelled_pages())
