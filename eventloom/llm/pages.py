"""The main text of web pages, by a graphical model over each page's element tree.

Every block element is main text or not. Its tag, names, links and text speak for one or the other, and so do its parent and
children: potentials on both are learned from labelled pages. Messages passed from the leaves to the root and back give each
element's marginal probability, and the text of probable elements is the page's main text.
"""

from __future__ import annotations

import functools
import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm.labelled_pages import labelled_pages
from eventloom.llm.wordarrays import slices
from eventloom.sources import read_table

#: Elements that structure a page; all others only mark up text inside them.
BLOCKS = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Opening one of these ends an open element of the listed tags that isn't deeper than the nearest container.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "body": {"head"}}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
CONTAINERS = {"ul", "ol", "menu", "dl", "table", "div", "section", "article", "aside", "body", "html"}
#: Elements whose content is no markup, by the pattern of their end. Without an end they reach to the end of the page.
RAW = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I) for tag in "script style title textarea noscript iframe".split()}
#: Elements whose content isn't read as text: drawings, controls and what stands in for media. Without an end they are empty.
UNREAD = set("template svg object select button video audio canvas annotation annotation-xml".split())
_ANY = r"<!--.*?(?:-->|\Z)|<(/?)([a-z][a-z0-9:-]*)({})>|<(/?)([a-z][a-z0-9:-]*)([^<>]*)(?:>|(?=<)|\Z)|<[!?/][^>]*(?:>|\Z)"
_MARKUP = re.compile(_ANY.format(r"""(?:[^<>"']|"[^"]*"|'[^']*')*+"""), re.I | re.S)
#: For the rest of a page on which quotes in tags stayed open so often; looking for their ends takes a pass over the page each time.
_UNQUOTED, OPEN_QUOTES = re.compile(_ANY.format("[^<>]*+"), re.I | re.S), 50
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_AWAY = re.compile(r"(?<![a-z])(?:ad|ads|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu\w*|breadcrumb\w*|foot\w*|side\w*|widget\w*|cookie\w*|consent|notice|alert|gdpr|popup|modal|newsletter|subscri\w*|signup|login|form|search|share|social|related|recommend\w*|toolbar|pagination|pager|masthead|copyright|legal)(?![a-z])", re.I)
_REPLIES = re.compile(r"(?<![a-z])(?:comment\w*|repl(?:y|ies)|respon[ds]\w*|discussion|disqus\w*|reader\w*)(?![a-z])", re.I)
_TOWARDS = re.compile(r"(?<![a-z])(?:article\w*|content|main|post|entry|story|body|text|prose)(?![a-z])", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*\"?true", re.I)
_TAGS = [{"nav", "menu", "form", "dialog", "fieldset"}, {"aside"}, {"footer"}, {"header"}, {"head"}, {"article", "main"}, {"p", "blockquote", "pre"}, HEADINGS, {"li", "ul", "ol", "dl", "dt", "dd"}, {"div", "section", "body", "html"}]
WIDTH = len(_TAGS) + 10


#: Features that set parts of a page apart: tags of surroundings and of articles, and telling names.
_PARTS = [0, 1, 2, 3, 5, *range(len(_TAGS), len(_TAGS) + 3)]


class Tree:
    """A page's block elements: parents (a parent precedes its children), depths, features, and text blocks in page order."""

    def __init__(self, source: str):
        self.parent, self.depth, self.tags, self.marks = [-1], [0], ["html"], [""]
        linked, open_, links = [0], [0], 0
        runs: list[tuple[int, list[str]]] = [(0, [])]  # pieces of text between the limits of blocks
        unread: list[tuple] = []  # open elements of UNREAD, each with the state before it

        count: Counter[str] = Counter()  # open elements by tag

        def close(k: int) -> None:
            count.subtract(self.tags[e] for e in open_[k:])
            del open_[k:]

        def begin(tag: str, marks: str) -> None:
            self.parent.append(open_[-1])
            self.depth.append(self.depth[open_[-1]] + 1)
            self.tags.append(tag)
            self.marks.append(marks)
            linked.append(0)
            open_.append(len(self.tags) - 1)
            count[tag] += 1

        def text(piece: str) -> None:
            if len(self.tags) == 1 and piece.strip():  # text before any element begins the body
                begin("body", "")
                runs.append((1, []))
            runs[-1][1].append(piece)
            linked[open_[-1]] += len(piece) * (links > 0)

        at, markup, unclosed = 0, _MARKUP, 0
        while m := markup.search(source, at):
            if m.start() > at:
                text(source[at : m.start()])
            at = m.end()
            tag = (m[2] or m[5] or "").lower()
            closing, marks = m[1] or m[4], m[3] or m[6] or ""
            if m[5] and ('"' in marks or "'" in marks):
                unclosed += 1
                markup = _UNQUOTED if unclosed > OPEN_QUOTES else markup
            if tag == "a":
                links = max(0, links + (-1 if closing else 1))
            elif tag == "br":
                runs[-1][1].append("\n")
            elif tag in RAW and not closing:
                if not (marks.endswith("/") and unread and unread[-1][0] == "svg"):
                    end = RAW[tag].search(source, at)
                    at = end.end() if end else len(source)
            elif tag in UNREAD and not closing:
                if not marks.endswith("/"):
                    unread.append((tag, len(open_), len(self.tags), len(runs), len(runs[-1][1]), linked[open_[-1]], links))
            elif tag in UNREAD:
                k = next((k for k in range(len(unread) - 1, -1, -1) if unread[k][0] == tag), None)
                if k is None:
                    continue
                _, n_open, n_tags, n_runs, n_pieces, n_linked, n_links = unread[k]
                del unread[k:]
                if tag == "button" and self.tags[open_[n_open - 1]] in HEADINGS and not "".join(runs[n_runs - 1][1][:n_pieces]).strip():
                    continue  # the heading of a part that folds out
                close(n_open)
                for kept in (self.parent, self.depth, self.tags, self.marks, linked):
                    del kept[n_tags:]
                del runs[n_runs:], runs[-1][1][n_pieces:]
                linked[open_[-1]], links = n_linked, n_links
            elif tag in BLOCKS:
                links = 0
                if closing:
                    for k in range(len(open_) - 1, 0, -1) if count[tag] > 0 else ():
                        if self.tags[open_[k]] == tag:
                            close(k)
                            break
                        if tag == "p" and self.tags[open_[k]] in CONTAINERS:
                            break
                    while unread and unread[-1][1] > len(open_):
                        unread.pop()
                else:
                    if tag == "body":
                        unread.clear()
                    ends = ENDS.get(tag, set()) | {"p"}
                    for k in range(len(open_) - 1, unread[-1][1] - 1 if unread else 0, -1) if any(count[t] > 0 for t in ends) else ():
                        if self.tags[open_[k]] in ends:
                            close(k)
                        elif self.tags[open_[k]] in CONTAINERS:
                            break
                    if tag not in ("html", "hr"):
                        begin(tag, marks)
                runs.append((open_[-1], []))
        text(source[at:])
        texts = ((node, " ".join(html.unescape("".join(pieces)).split())) for node, pieces in runs)
        self.blocks = [(node, text) for node, text in texts if text]
        self.linked = linked

    def features(self) -> np.ndarray:
        size = np.zeros(len(self.tags))
        for node, text in self.blocks:
            size[node] += len(text)
        linked = np.array(self.linked, float)
        for k in range(len(size) - 1, 0, -1):
            size[self.parent[k]] += size[k]
            linked[self.parent[k]] += linked[k]
        x = np.zeros((len(size), WIDTH))
        for k, (tag, marks) in enumerate(zip(self.tags, self.marks)):
            for j, group in enumerate(_TAGS):
                x[k, j] = tag in group
            if marks:
                names = " ".join("".join(found) for found in _NAMES.findall(marks)).replace("_", "-")
                x[k, -10:-6] = [bool(p.search(names)) for p in (_AWAY, _REPLIES, _TOWARDS)] + [bool(_HIDDEN.search(marks))]
        x[:, -6], x[:, -5], x[:, -4] = linked > 0.5 * size, size < 40, size >= 200
        x[:, -3] = not x[:, _PARTS].any()  # nothing on the page tells content from surroundings
        x[:, -2], x[:, -1] = np.array(self.depth) == 0, 1
        return x


class Forest:
    """The trees of many pages side by side, level by level."""

    def __init__(self, trees: list[Tree]):
        offsets = np.concatenate([[0], np.cumsum([len(t.tags) for t in trees])]).astype(int)
        self.offsets = offsets
        self.parent = np.concatenate([np.where(np.array(t.parent) < 0, -1, np.array(t.parent) + a) for t, a in zip(trees, offsets)])
        depth = np.concatenate([t.depth for t in trees])
        order = np.argsort(depth, kind="stable")
        self.levels = np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)
        self.x = np.concatenate([t.features() for t in trees])

    def marginals(self, node: np.ndarray, edge: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each element's probability of being main text, and the expected number of each (parent, child) pair of states.

        ``node`` weighs the features for main text, ``edge`` holds log potentials by the parent's and the child's state.
        """
        own = np.stack([np.zeros(len(self.x)), self.x @ node], axis=1)
        up = np.zeros_like(own)  # messages to the parent
        for level in reversed(self.levels[1:]):
            message = np.logaddexp(edge[:, 0] + own[level, :1], edge[:, 1] + own[level, 1:])
            up[level] = message - message.max(axis=1, keepdims=True)
            np.add.at(own, self.parent[level], up[level])
        pairs = np.zeros((2, 2))
        for level in self.levels[1:]:
            rest = own[self.parent[level]] - up[level]
            joint = rest[:, :, None] + edge + own[level][:, None, :]
            joint = np.exp(joint - joint.max(axis=(1, 2), keepdims=True))
            pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            down = np.logaddexp(rest[:, :1] + edge[0], rest[:, 1:] + edge[1])
            own[level] += down - down.max(axis=1, keepdims=True)
        return 1 / (1 + np.exp(np.clip(own[:, 0] - own[:, 1], -50, 50))), pairs


@functools.cache
def trained(steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Potentials that maximise the likelihood of the labelled pages, whose main elements carry the attribute data-main."""
    trees = [Tree(page) for page in labelled_pages()]
    forest = Forest(trees)
    truth = np.zeros(len(forest.x))
    marks = [m for t in trees for m in t.marks]
    for k, parent in enumerate(forest.parent):
        said = re.search(r"data-main=(\d)", marks[k] if parent >= 0 else " ".join(marks[k : k + 3]))  # the root is like its body
        truth[k] = int(said[1]) if said else truth[parent] if parent >= 0 else 0
    inner = np.flatnonzero(forest.parent >= 0)
    seen = np.bincount((2 * truth[forest.parent[inner]] + truth[inner]).astype(int), minlength=4).reshape(2, 2)
    node, edge, squares = np.zeros(WIDTH), np.zeros((2, 2)), np.full(WIDTH + 4, 1e-8)
    for _ in range(steps):
        p, pairs = forest.marginals(node, edge)
        slope = np.concatenate([forest.x.T @ (truth - p), (seen - pairs).ravel()]) / len(trees) - 0.01 * np.concatenate([node, edge.ravel()])
        squares += slope**2
        move = 0.5 * slope / np.sqrt(squares)
        node, edge = node + move[:WIDTH], edge + move[WIDTH:].reshape(2, 2)
    return node, edge


def main_texts(pages: list[str], node: np.ndarray, edge: np.ndarray) -> list[str]:
    """The main text of each page: its blocks in page order, one to a line."""
    if not pages:
        return []
    trees = [Tree(page) for page in pages]
    forest = Forest(trees)
    main = forest.marginals(node, edge)[0] >= 0.5
    return ["\n".join(text for k, text in tree.blocks if main[a + k]) for tree, a in zip(trees, forest.offsets)]


def _extracted(node: np.ndarray, edge: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "html"):
                texts = main_texts([h or "" for h in rows.column("html").to_pylist()], node, edge)
                yield pa.RecordBatch.from_arrays([*rows.columns[:2], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return run


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page, without menus, headers, footers, sidebars, notices, adverts, forms and comments.

    ``pages`` needs ``page_id`` (long), ``url`` and ``html``; other columns are ignored and every row gives one. Character
    references are decoded, white space in a block becomes one space and blocks stand on lines of their own. Formulas are
    text; drawings, controls and what stands in for media aren't, except a button that is a heading's text. A page
    without main text, also a null or empty one, has an empty text. Returns page_id, url, text and n_chars.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return rows.mapInArrow(_extracted(*trained()), "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every stored page."""
    return extract_main_text(read_table(spark, tables, "pages"))
