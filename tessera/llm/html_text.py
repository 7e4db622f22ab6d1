"""Main text of web pages, by boosted trees over the nodes of the page.

Every block element is described by its own tag and attribute words, those of its ancestors, its
depth and place among its siblings, and the text, links and nodes below it. Gradient-boosted trees
turn this into the odds that it belongs to the article. They learn from a bounded sample of pages
on which plain rules mark the clear cases (there are no labelled pages). The choice is then made
for the whole tree at once: a node can only be kept inside kept ancestors, and of all such choices
the one with the best total odds wins. So a paragraph cannot survive in a rejected sidebar.

Edge cases: missing and empty pages give an empty text. Tags that are never closed end with their
parent, as in browsers. Pages with missing or repeated ids are treated one by one. An empty table
gives an empty result.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources import load

#: Pages from which the trees learn.
SAMPLE_PAGES = 400

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)"
    r"|<(?P<raw>script|style|title|noscript|template|svg|iframe|textarea|select|object)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attrs>[^>\"']*+(?:(?:\"[^\"]*\"|'[^']*')[^>\"']*+)*+)>"
    r"|<[!?/][^>]*>|(?P<text>[^<]+|<)",
    re.DOTALL | re.IGNORECASE,
)
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dl dt div fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html label legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that end when one of the same set begins, unless an element of the second set lies between.
SIBLINGS = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"), "td": ("td th", "tr table"), "th": ("td th", "tr table")}
SIBLINGS = {k: (frozenset(a.split()), frozenset(b.split())) for k, (a, b) in SIBLINGS.items()}
ATTRIBUTE_WORDS = re.compile(r"(?:class|id|role|itemprop|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN = re.compile(r"^(?:[^\"']|\"[^\"]*\"|'[^']*')*?\s(?:hidden(?![\w-])(?!\s*=\s*[\"']?false)|style\s*=\s*[\"'][^\"']*display\s*:\s*none)", re.IGNORECASE)

SIDE_TAGS = frozenset("nav footer aside form menu dialog button label fieldset head".split())
ARTICLE_TAGS = frozenset("article main".split())
SIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disqus "
    "footer gdpr legal login masthead menu modal nav navbar navigation newsletter notice outbrain pager pagination popup promo promoted promotion "
    "reactions recommended related replies reply search share sharing sidebar signup social sponsor sponsored subscribe subscription taboola toolbar topbar widget".split()
)
#: Words that begin like this name reader comments (commentlist, commenters).
COMMENTS = ("comment", "reaction", "disqus", "repl")
ARTICLE_WORDS = frozenset("article body content entry main post story text".split())


@dataclass
class Node:
    tag: str
    parent: int
    depth: int
    place: int
    side: int
    article: int
    comments: bool = False
    side_above: int = 0
    article_above: int = 0
    children: int = 0
    below: int = 0
    chars: int = 0
    link_chars: int = 0
    stops: int = 0
    parts: list[int] = field(default_factory=list)


def parse(page: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """Block elements in document order, and the page's texts, each with the element it is in."""
    nodes = [Node("html", -1, 0, 0, 0, 0)]
    stack, texts, run = [0], [], []
    links = 0

    def flush() -> None:
        if run and (text := " ".join(html.unescape("".join(run)).split())):
            texts.append((stack[-1], text))
        run.clear()

    for m in MARKUP.finditer(page):
        if m["text"]:
            run.append(m["text"])
            if links:
                nodes[stack[-1]].link_chars += len(m["text"])
            continue
        tag = (m["tag"] or "").lower()
        if tag == "a":
            links = 0 if m["end"] else 1
        elif tag == "br":
            run.append(" ")
        if tag not in BLOCKS:
            continue
        flush()
        names = [nodes[i].tag for i in stack]
        if m["end"]:
            if tag in names[1:]:
                del stack[len(names) - 1 - names[::-1].index(tag) :]
            continue
        if names[-1] == "p":
            stack.pop()
        elif tag in SIBLINGS:
            same, limits = SIBLINGS[tag]
            for at in range(len(names) - 1, 0, -1):
                if names[at] in limits:
                    break
                if names[at] in same:
                    del stack[at:]
                    break
        above = nodes[stack[-1]]
        words = {w.lower() for a in ATTRIBUTE_WORDS.findall(m["attrs"]) for w in WORD.findall("".join(a))} if m["attrs"] else ()
        comments = any(w.startswith(COMMENTS) for w in words)
        side = (tag in SIDE_TAGS) + 2 * (comments or not SIDE_WORDS.isdisjoint(words) or bool(m["attrs"] and HIDDEN.search(m["attrs"])))
        article = (tag in ARTICLE_TAGS) + 2 * (not ARTICLE_WORDS.isdisjoint(words))
        nodes.append(Node(tag, stack[-1], above.depth + 1, above.children, side, article, comments))
        above.children += 1
        if tag != "hr":
            stack.append(len(nodes) - 1)
    flush()
    for i, (at, text) in enumerate(texts):
        nodes[at].parts.append(i)
        nodes[at].chars += len(text)
        nodes[at].stops += text.count(".") + text.count(",")
    for node in reversed(nodes[1:]):
        above = nodes[node.parent]
        above.below += 1 + node.below
        above.chars += node.chars
        above.link_chars += node.link_chars
        above.stops += node.stops
    look_above(nodes)
    return nodes, texts


def look_above(nodes: list[Node]) -> None:
    """Count the side and article elements around each node.

    A name alone doesn't make the page's main part a side one: an element is not counted if it holds
    the page's heading or article and at least half of all text that isn't comments.
    """
    comments = sum(n.chars for n in nodes if n.comments and not nodes[n.parent].comments)
    heads = [n.tag in ("h1", "main") or (n.tag == "article" and not n.comments) for n in nodes]
    for i in range(len(nodes) - 1, 0, -1):
        heads[nodes[i].parent] |= heads[i]
    most = max(nodes[0].chars - comments, nodes[0].chars / 4) / 2
    for n, head in zip(nodes[1:], heads[1:], strict=True):
        above = nodes[n.parent]
        if n.tag == "header" and not above.article_above:
            n.side |= 1
        if n.side and head and n.chars >= most:
            n.side = 0
        n.side_above = above.side_above + (n.side > 0)
        n.article_above = above.article_above + (n.article > 0)


def describe(nodes: list[Node]) -> list[tuple[float, ...]]:
    """Features of each node."""
    total = nodes[0].chars + 1
    return [
        (
            n.side, n.article, n.side_above, n.article_above, n.depth, n.place, nodes[n.parent].children if n.parent >= 0 else 1, n.children,
            n.chars, n.chars / (1 + n.below), n.link_chars / (n.chars + 1), n.chars / total, 100 * n.stops / (n.chars + 1), n.tag[0] == "h" and n.tag[1:].isdigit(), n.tag == "p",
        )
        for n in nodes
    ]


def clear_cases(nodes: list[Node]) -> list[float]:
    """Share of each node's text that plain rules count to the article.

    Without an article element, long texts with few links count, and short ones (headings, brief
    paragraphs, list items) if they stand in a part of the page that holds such a text directly or
    is named like an article.
    """
    inside = np.zeros(len(nodes))
    has_article = any(n.article & 1 for n in nodes)
    own_chars = [n.chars for n in nodes]
    for n in nodes[1:]:
        own_chars[n.parent] -= n.chars
    few_links = [n.link_chars < 0.3 * n.chars for n in nodes]
    around = [n.article_above > 0 for n in nodes]
    for n, own, few in zip(nodes[1:], own_chars[1:], few_links[1:], strict=True):
        around[n.parent] |= own >= 80 and few and n.side_above == 0
    for i, n in enumerate(nodes[1:], 1):
        around[i] |= around[n.parent]
    for i, (n, own) in enumerate(zip(nodes, own_chars, strict=True)):
        prose = n.article_above > 0 if has_article else few_links[i] and (n.chars >= 80 or around[i])
        inside[i] = own * (n.side_above == 0 and prose)
    for i in range(len(nodes) - 1, 0, -1):
        inside[nodes[i].parent] += inside[i]
    return [inside[i] / n.chars if n.chars else float(n.side_above == 0 and n.article_above > 0) for i, n in enumerate(nodes)]


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees: per tree the feature and bound of each inner node, and the leaves."""

    start: float
    features: np.ndarray
    bounds: np.ndarray
    leaves: np.ndarray

    def odds(self, x: np.ndarray) -> np.ndarray:
        """Log odds of each row."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for features, bounds, leaves in zip(self.features, self.bounds, self.leaves, strict=True):
            at = np.zeros(len(x), np.int64)
            while at.size and at[0] < len(features):
                at = 2 * at + 1 + (x[rows, features[at]] > bounds[at])
            total += leaves[at - len(features)]
        return total


def boost(x: np.ndarray, y: np.ndarray, trees: int = 30, depth: int = 3, rate: float = 0.3, smooth: float = 5.0) -> BoostedTrees:
    """Fit trees to the log loss with Newton steps, on up to 32 quantile bounds per feature."""
    share = float(np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99))
    start, inner = math.log(share / (1 - share)), 2**depth - 1
    model = BoostedTrees(start, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    if not len(y):
        return model
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, 33)[:-1])) for f in range(x.shape[1])]
    bins = np.stack([np.searchsorted(c, x[:, f], side="left") for f, c in enumerate(cuts)], axis=1)
    odds = np.full(len(y), start)
    all_features, all_bounds, all_leaves = [], [], []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-odds))
        slope, curve = y - p, p * (1 - p)
        features, bounds, at = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(len(y), np.int64)
        for node in range(inner):
            rows = np.flatnonzero(at == node)
            best = 1e-6
            g, h = slope[rows].sum(), curve[rows].sum()
            for f, c in enumerate(cuts):
                left_g = np.cumsum(np.bincount(bins[rows, f], slope[rows], len(c) + 1))[:-1]
                left_h = np.cumsum(np.bincount(bins[rows, f], curve[rows], len(c) + 1))[:-1]
                gain = left_g**2 / (left_h + smooth) + (g - left_g) ** 2 / (h - left_h + smooth) - g**2 / (h + smooth)
                if gain.max(initial=0) > best:
                    best, features[node], bounds[node] = gain.max(), f, c[gain.argmax()]
            at[rows] = 2 * node + 1 + (x[rows, features[node]] > bounds[node])
        leaf = at - inner
        leaves = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + smooth)
        odds += leaves[leaf]
        all_features.append(features)
        all_bounds.append(bounds)
        all_leaves.append(leaves)
    return BoostedTrees(start, np.array(all_features), np.array(all_bounds), np.array(all_leaves))


def choose(nodes: list[Node], odds: np.ndarray) -> list[bool]:
    """The choice of nodes with the best total odds in which every kept node's parent is kept."""
    best = odds.tolist()
    for i in range(len(nodes) - 1, 0, -1):
        if best[i] > 0:
            best[nodes[i].parent] += best[i]
    kept = [best[0] > 0]
    for i in range(1, len(nodes)):
        kept.append(kept[nodes[i].parent] and best[i] > 0)
    return kept


def fit_extractor(pages: DataFrame, column: str = "html", sample: int = SAMPLE_PAGES) -> BoostedTrees:
    """Trees fitted to at most ``sample`` pages, those whose hashes are smallest."""
    chosen = pages.filter(F.length(column) > 0).select(column).orderBy(F.xxhash64(column)).limit(sample)
    trees = [parse(row[0])[0] for row in chosen.toLocalIterator()]
    x = np.array([f for nodes in trees for f in describe(nodes)], float).reshape(-1, 15)
    return boost(x, np.array([y for nodes in trees for y in clear_cases(nodes)]) > 0.5)


def main_texts(pages: list[str | None], model: BoostedTrees) -> list[str]:
    """Main text of each page, its blocks joined by line feeds."""
    parsed = [parse(p or "") for p in pages]
    odds = model.odds(np.array([f for nodes, _ in parsed for f in describe(nodes)], float).reshape(-1, 15))
    found, at = [], 0
    for nodes, texts in parsed:
        kept = choose(nodes, odds[at : at + len(nodes)])
        at += len(nodes)
        found.append("\n".join(text for i, text in texts if kept[i]))
    return found


def extract_text(pages: DataFrame, model: BoostedTrees | None = None, column: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the page replaced by its main text; a column that is already named ``text`` gives way to it."""
    model = model or fit_extractor(pages, column)
    others = [c for c in pages.columns if c not in (column, text)]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: list[str] = []
            for at in range(0, batch.num_rows, 200):
                texts += main_texts(batch.column(column).slice(at, 200).to_pylist(), model)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(texts, pa.string())], [*others, text])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema if f.name in others), f"`{text}` string"])
    return pages.select(*others, column).mapInArrow(extract, schema)


def run_page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every stored web page."""
    texts = extract_text(load(spark, root, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
