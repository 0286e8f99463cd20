"""Main text of web pages, by a tree-structured graphical model of their elements.

Each element and each run of text is a node that is part of the main text or not. A node
has features of its own (tag, names, length, links), and every pair of parent and child
prefers some combinations. Sum-product messages, first up the tree and then down, give
each node's probability, all pages of a batch at once. The weights are learned from
labelled pages by following the gradient of their likelihood, which takes the same messages.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType

from carelake.llm.labelled_pages import labelled_pages
from carelake.llm.words import text_blocks, with_columns
from carelake.session import ship_code

#: Elements within a line of text; all others start a block.
INLINE = set("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span
strike strong sub sup time tt u var wbr""".split())
#: Elements without content, and those that only frame the page: they make no nodes.
BARE = set("area base col embed head hr html input link meta param source track".split())
#: Elements whose content is no text of the page.
SILENT = set("script style noscript template iframe title textarea select svg math object canvas audio video".split())
RAW = SILENT - {"noscript", "template", "select", "svg", "math", "object", "audio", "video"}
#: An opening tag ends these open elements, up to the given bounds.
ENDS = {**dict.fromkeys(["li"], (["li"], ["ul", "ol", "menu"])), **dict.fromkeys(["dt", "dd"], (["dt", "dd"], ["dl"])),
        "option": (["option"], ["select"]), "tr": (["tr"], ["table"]), **dict.fromkeys(["td", "th"], (["td", "th"], ["tr", "table"]))}
GROUPS = {tag: i for i, tags in enumerate(["nav menu", "header", "footer", "aside dialog", "form button label fieldset input", "article main",
                                           "p pre blockquote", "h1 h2 h3 h4 h5 h6", "ul ol li dl dt dd", "table tbody tr td th thead", "#text"], 1)
          for tag in tags.split()}
N_GROUPS = max(GROUPS.values()) + 1
#: Names in class, id and role that sites give to their parts.
SIDE_NAMES = re.compile(r"""(?:^|[\W_])(?:ads?|adverts?|advertisement|alert|banner|breadcrumbs?|comments?|consent|cookies?|copyright|disqus|footer|foot|
gdpr|header|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|pager|popup|promo|promoted|recommended|related|replies|reply|respond|
share|sharing|sidebar|side|signup|social|sponsored?|subscribe|tags|toolbar|widget|complementary|contentinfo|search)s?(?:$|[\W_\d])""".replace("\n", ""), re.I)
MAIN_NAMES = re.compile(r"(?:^|[\W_])(?:article|body|content|entry|main|post|story|text)(?:$|[\W_\d])", re.I)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
PIECE = re.compile(r"""<!--(?:.*?-->|.*)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*"|'[^']*')*+)>|<[a-zA-Z/!?][^>]*+>?|[^<]++|<""", re.S)
SPACE = re.compile(r"[\x20\x09-\x0D]+")
N_FEATURES = N_GROUPS + 10


class Page:
    """The nodes of one page, in page order: parent, group, names and text of each."""

    def __init__(self, source: str, label: str | None = None):
        self.parent, self.group, self.side, self.main, self.labels = [-1], [0], [False], [False], [False]
        self.text, self.linked, self.label = [""], [0], label
        self.open, self.n_open, self.run, self.in_link, self.in_run = [("", 0)], Counter(), [], False, 0
        self.read(source)

    def add(self, group: int, side: bool, main: bool, label: bool, text: str = "", linked: int = 0) -> int:
        parent = self.open[-1][1]
        for values, value in ((self.parent, parent), (self.group, group), (self.side, side), (self.main, main), (self.text, text),
                              (self.linked, linked), (self.labels, label)):
            values.append(value)
        return len(self.parent) - 1

    def end_run(self) -> None:
        text = SPACE.sub(" ", "".join(self.run)).strip(" ") if self.run else ""
        if text:
            self.add(GROUPS["#text"], False, False, self.labels[self.open[-1][1]], text, self.in_run)
        self.run, self.in_run = [], 0

    def close(self, names: list[str], bounds: list[str]) -> None:
        """Closes the innermost open element of these names, unless a bound lies within it."""
        if not any(self.n_open[n] for n in names):
            return
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] in names:
                self.n_open.subtract(n for n, _ in self.open[at:])
                del self.open[at:]
                return
            if self.open[at][0] in bounds:
                return

    def start(self, tag: str, attributes: str) -> None:
        if tag in ENDS:
            self.close(*ENDS[tag])
        else:
            self.close(["p"], ["button", "td", "th", "table"])
        names = " ".join("".join(n) for n in NAMES.findall(attributes)) if attributes else ""
        label = self.labels[self.open[-1][1]]
        if self.label and "data-label" in attributes:
            label = f'data-label="{self.label}"' in attributes
        node = self.add(GROUPS.get(tag, 0), bool(names and SIDE_NAMES.search(names)) or bool(attributes and HIDDEN.search(attributes)),
                        bool(names and MAIN_NAMES.search(names)), label)
        self.open.append((tag, node))
        self.n_open[tag] += 1

    def read(self, source: str) -> None:
        at, silent, nested = 0, None, 0
        while at < len(source):
            found = PIECE.match(source, at)
            at, closing, tag = found.end(), found[1], found[2] and found[2].lower()
            if silent:
                if tag == silent:
                    nested += -1 if closing else 1
                    silent = silent if nested else None
            elif tag is None:
                if found[0][0] != "<" or found[0] == "<":
                    text = html.unescape(found[0])
                    self.run.append(text)
                    self.in_run += len(text) if self.in_link else 0
            elif tag == "br":
                self.run.append(" ")
            elif tag == "a":
                self.in_link = not closing
            elif tag in SILENT:
                if tag in RAW and not closing:
                    end = re.compile(f"</{tag}[^>]*>", re.I).search(source, at)
                    at = end.end() if end else len(source)
                elif not closing and not found[3].endswith("/"):
                    silent, nested = tag, 1
            elif tag not in INLINE:
                self.end_run()
                self.in_link = False
                if closing:
                    self.close([tag], [])
                elif tag not in BARE:
                    self.start(tag, found[3])
        self.end_run()


@dataclass
class Forest:
    """Nodes of several pages: parents come before their children."""

    parent: np.ndarray
    levels: list[np.ndarray]
    group: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, pages: list[Page]) -> Forest:
        sizes = np.array([len(p.parent) for p in pages])
        shift = np.repeat(np.cumsum(sizes) - sizes, sizes)
        flat = {c: np.array([v for p in pages for v in getattr(p, c)]) for c in ("parent", "group", "side", "main", "linked")}
        parent = np.where(flat["parent"] < 0, -1, flat["parent"] + shift)
        length = np.array([len(t) for p in pages for t in p.text], float)
        stops = np.array([sum(t.count(c) for c in ".,!?") for p in pages for t in p.text], float)
        depth = np.zeros(len(parent), np.int64)
        for node, above in enumerate(parent.tolist()):
            if above >= 0:
                depth[node] = depth[above] + 1
        order = np.argsort(depth, kind="stable")
        levels = np.split(order, np.cumsum(np.bincount(depth))[:-1])
        total = np.stack([length, flat["linked"].astype(float), stops], axis=1)
        for level in levels[:0:-1]:
            np.add.at(total, parent[level], total[level])
        length, linked, stops = total.T
        x = np.zeros((len(parent), N_FEATURES))
        x[np.arange(len(parent)), flat["group"]] = 1
        some = length > 0
        share = linked / np.maximum(length, 1)
        x[:, N_GROUPS:] = np.stack([flat["side"], flat["main"], share, share > 0.5, some & (length < 25), some & (length < 80), length > 200,
                                    length > 1000, np.log1p(length) / 8, some & (stops * 100 < length)], axis=1)
        return cls(parent, levels, flat["group"], x)


@dataclass
class TextModel:
    """Weights of the features for being main text, and of (parent is, child is) by the child's group."""

    own: np.ndarray
    pair: np.ndarray

    def messages(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of each node (no, yes), and of each pair (parent, child)."""
        n, parent = len(forest.parent), forest.parent
        belief = np.zeros((n, 2))
        belief[:, 1] = forest.features @ self.own
        pair, up = self.pair[forest.group], np.zeros((n, 2))
        for level in forest.levels[:0:-1]:
            up[level] = np.logaddexp.reduce(pair[level] + belief[level][:, None, :], axis=2)
            np.add.at(belief, parent[level], up[level])
        both = np.full((n, 2, 2), -np.inf)
        for level in forest.levels[1:]:
            above = belief[parent[level]] - up[level]
            joint = pair[level] + above[:, :, None] + belief[level][:, None, :]
            both[level] = joint - np.logaddexp.reduce(joint.reshape(-1, 4), axis=1)[:, None, None]
            belief[level] += np.logaddexp.reduce(pair[level] + above[:, :, None], axis=1)
        return np.exp(belief - np.logaddexp.reduce(belief, axis=1)[:, None]), np.exp(both)


def fit_text_model(pages: list[Page], steps: int = 300, ridge: float = 2e-3) -> TextModel:
    """Greatest likelihood of the pages' labels, by Adam."""
    forest, truth = Forest.of(pages), np.array([v for p in pages for v in p.labels]).astype(int)
    model = TextModel(np.zeros(N_FEATURES), np.zeros((N_GROUPS, 2, 2)))
    inner = np.flatnonzero(forest.parent >= 0)
    seen = np.zeros_like(model.pair)
    np.add.at(seen, (forest.group[inner], truth[forest.parent[inner]], truth[inner]), 1)
    first = second = 0.0
    for step in range(1, steps + 1):
        node, pair = model.messages(forest)
        expected = np.zeros_like(model.pair)
        np.add.at(expected, forest.group[inner], pair[inner])
        slope = np.r_[forest.features.T @ (truth - node[:, 1]), (seen - expected).ravel()] / len(pages)
        weights = np.r_[model.own, model.pair.ravel()]
        slope -= ridge * weights
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        weights = weights + 0.05 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        model = TextModel(weights[:N_FEATURES], weights[N_FEATURES:].reshape(model.pair.shape))
    return model


def default_model() -> TextModel:
    """Trained on the labelled layouts that come with the library."""
    return fit_text_model([Page(p, "main") for p in labelled_pages()])


def main_texts(pages: DataFrame, model: TextModel) -> DataFrame:
    """The pages with text, the main text of the html, and n_chars, its length; input columns of these names are replaced.

    Each block of text is one line, with single spaces for white space and line breaks within it. A
    null or empty page, or one without main text, has an empty text.
    """
    ship_code()
    pages = pages.drop("text", "n_chars")
    schema = StructType([*pages.schema, StructField("text", StringType()), StructField("n_chars", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, _, _ in text_blocks(batch, "html"):
                found = [Page(source or "") for source in part.column(part.schema.get_field_index("html")).to_pylist()]
                is_main, at, texts = model.messages(Forest.of(found))[0][:, 1] >= 0.5, 0, []
                for page in found:
                    texts.append("\n".join(t for t, m in zip(page.text, is_main[at:at + len(page.text)]) if t and m))
                    at += len(page.text)
                yield with_columns(part, text=pa.array(texts, pa.string()), n_chars=pa.array([len(t) for t in texts], pa.int64()))

    return pages.mapInArrow(run, schema)
