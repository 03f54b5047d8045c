"""Main text of web pages, found by a graphical model over the page's tree.

Every block element and every run of text is a node that is main content or not.
A node's own evidence is its kind of element, the words in its class, id and role,
and how much text, links and sentences it holds. Potentials between a parent and
its child make both agree unless the child gives reason to differ. Sum-product
messages, passed from the leaves up and from the root down, give each node's exact
probability of being content. A page's text is made of the runs more likely content
than not, in page order, with an empty line between them.

The weights are learned from labelled pages: a bounded sample of pages whose own
markup names the article, each also without that name, and a few page layouts
labelled by hand. A page that is null, empty or without content has empty text;
repeated pages each get their own row. Whole pages are read, whatever their length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txn_analytics.llm.dom import TEXT, Page, parse
from txn_analytics.llm.page_layouts import labelled_layouts
from txn_analytics.sources.tables import read_table

TRAINING_PAGES = 200
# Longer pages are not used for training; their text is extracted like any other.
TRAINING_CHARS = 200_000
# Nodes that are worked on at once.
CHUNK_NODES = 100_000
STEPS, RATE, PENALTY = 300, 0.1, 0.02

KINDS = {
    "main": "article main",
    "menu": "nav menu",
    "header": "header",
    "footer": "footer",
    "aside": "aside",
    "form": "form fieldset button label legend dialog",
    "heading": "h1 h2 h3 h4 h5 h6 hgroup",
    "paragraph": "p pre blockquote figure figcaption",
    "list": "ul ol dl li dt dd",
    "table": "table caption thead tbody tfoot tr td th",
    "text": TEXT,
}
KIND_OF = {tag: i for i, tags in enumerate(KINDS.values()) for tag in tags.split()}
MAIN = KIND_OF["article"]
OFF_KINDS = [KIND_OF[tag] for tag in ("nav", "header", "footer", "aside", "form")]
OTHER = len(KINDS)
# Words in classes, ids and roles that speak for content and against it.
ON_WORDS = frozenset("article body content entry main post story text".split())
OFF_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie
    cookies dialog disclaimer discussion footer form gdpr header login masthead menu modal nav navbar navigation newsletter notice notification pager
    pagination popup privacy promo promoted promotion recommended related replies reply response responses search share sharing sidebar signup social
    sponsor sponsored subscribe subscription toolbar widget""".split()
)
WORD = re.compile(r"[a-z]+|[A-Z][a-z]*")
# A node's features: kind (one of KINDS, or another element), words for and against, four measures of its text, and a constant.
N_FEATURES = len(KINDS) + 1 + 2 + 4 + 1
# An edge's features: a constant, whether the child is a run of text, and whether its own kind or words speak against content.
N_EDGE = 3


class Forest:
    """The nodes of several pages as arrays, with their features."""

    def __init__(self, pages: list[Page], hide_main: bool = False):
        sizes = [len(p.tags) for p in pages]
        starts = np.concatenate(([0], np.cumsum(sizes)[:-1])).astype(np.int64)
        self.page = np.repeat(np.arange(len(pages)), sizes)
        parent = np.fromiter((x for p in pages for x in p.parents), np.int64, sum(sizes))
        self.parent = np.where(parent < 0, -1, parent + starts[self.page])
        depth = np.fromiter((x for p in pages for x in p.depths), np.int64, sum(sizes))
        order = np.argsort(depth, kind="stable")
        self.levels = np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)
        kind = np.fromiter((KIND_OF.get(t, OTHER) for p in pages for t in p.tags), np.int64, sum(sizes))
        self.is_text = kind == KIND_OF[TEXT]
        words = [set(map(str.lower, WORD.findall(n))) if n else frozenset() for p in pages for n in p.names]
        on = np.array([bool(w & ON_WORDS) for w in words], bool)
        off = np.array([bool(w & OFF_WORDS) for w in words], bool)
        if hide_main:
            kind, on = np.where(kind == MAIN, OTHER, kind), np.zeros_like(on)
        texts = [t for p in pages for t in p.texts]
        chars = np.fromiter(map(len, texts), np.float64, sum(sizes))
        links = np.fromiter((x for p in pages for x in p.link_chars), np.float64, sum(sizes))
        marks = np.fromiter((t.count(".") + t.count(",") for t in texts), np.float64, sum(sizes))
        for level in self.levels[:0:-1]:
            for measure in (chars, links, marks):
                np.add.at(measure, self.parent[level], measure[level])
        whole = np.maximum(1, (chars - links)[starts])[self.page] if sizes else chars
        self.features = np.zeros((sum(sizes), N_FEATURES))
        self.features[np.arange(sum(sizes)), kind] = 1
        measures = [links / np.maximum(1, chars), np.log1p(chars) / 8, (chars - links) / whole, np.minimum(1, 20 * marks / np.maximum(1, chars))]
        self.features[:, len(KINDS) + 1 :] = np.stack([on, off, *measures, np.ones(sum(sizes))], axis=1)
        self.edges = np.stack([np.ones(sum(sizes)), self.is_text, off | np.isin(kind, OFF_KINDS)], axis=1)


def marginals(forest: Forest, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each node's probability of being content, and those of (parent, child) being (0, 1) and (1, 0)."""
    n = len(forest.parent)
    up = np.zeros((n, 2))  # log potential of each state from the node and all below it
    up[:, 1] = forest.features @ weights[:N_FEATURES]
    pair = np.zeros((n, 2, 2))  # by the parent's state, then the child's
    pair[:, 0, 1] = forest.edges @ weights[N_FEATURES : N_FEATURES + N_EDGE]
    pair[:, 1, 0] = forest.edges @ weights[N_FEATURES + N_EDGE :]
    message = np.zeros((n, 2))
    for level in forest.levels[:0:-1]:
        joint = pair[level] + up[level][:, None, :]
        message[level] = np.logaddexp(joint[:, :, 0], joint[:, :, 1])
        np.add.at(up, forest.parent[level], message[level])
    total, mixed = up.copy(), np.zeros((n, 2))
    for level in forest.levels[1:]:
        above = total[forest.parent[level]] - message[level]
        joint = above[:, :, None] + pair[level]
        total[level] += np.logaddexp(joint[:, 0], joint[:, 1])
        joint += up[level][:, None, :]
        joint = np.exp(joint - np.logaddexp.reduce(joint.reshape(-1, 4), axis=1)[:, None, None])
        mixed[level] = np.stack([joint[:, 0, 1], joint[:, 1, 0]], axis=1)
    return 1 / (1 + np.exp(np.clip(total[:, 0] - total[:, 1], -700, 700))), mixed


def fit(examples: list[tuple[Forest, np.ndarray, float]]) -> np.ndarray:
    """Weights that make the labels (1 for content) of the examples likely; each example counts by its weight."""
    weights = np.zeros(N_FEATURES + 2 * N_EDGE)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        slope = -PENALTY * weights
        for forest, labels, share in examples:
            content, mixed = marginals(forest, weights)
            inner = forest.parent >= 0
            above = labels[forest.parent[inner]]
            seen = np.stack([(1 - above) * labels[inner], above * (1 - labels[inner])], axis=1)
            rest = forest.edges[inner].T @ (seen - mixed[inner])
            slope += share * np.concatenate([forest.features.T @ (labels - content), rest[:, 0], rest[:, 1]])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights = weights + RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


def markup_labels(page: Page) -> np.ndarray:
    """1 for nodes inside an article or main element, but not in parts of it that are named otherwise."""
    labels = np.zeros(len(page.tags))
    for i, (tag, parent, names) in enumerate(zip(page.tags, page.parents, page.names, strict=True)):
        kind = KIND_OF.get(tag, OTHER)
        off = kind in OFF_KINDS or bool(set(map(str.lower, WORD.findall(names))) & OFF_WORDS)
        labels[i] = 0 if off else 1 if kind == MAIN else labels[parent] if parent >= 0 else 0
    return labels


def given_labels(page: Page) -> np.ndarray:
    """1 for nodes whose innermost ``data-label`` is 1."""
    labels = np.zeros(len(page.tags))
    for i, (own, parent) in enumerate(zip(page.labels, page.parents, strict=True)):
        labels[i] = float(own == "1") if own else labels[parent] if parent >= 0 else 0
    return labels


def fit_content_model(pages: DataFrame, max_pages: int = TRAINING_PAGES) -> np.ndarray:
    """Weights learned from about ``max_pages`` of ``pages`` (html) whose markup names the article, and from the layouts."""
    named = pages.where(F.col("html").rlike("(?i)<(article|main)[ >]") & (F.length("html") <= TRAINING_CHARS)).select("html")
    draw = F.pmod(F.xxhash64("html"), F.lit(1_000_000))
    share = min(1.0, max_pages / max(1, pages.count()))
    drawn = [parse(r["html"]) for r in named.where(draw < share * 1_000_000).orderBy(draw, "html").limit(2 * max_pages).toLocalIterator()]
    layouts = [parse(text) for text in labelled_layouts()]
    examples = [(Forest(layouts), np.concatenate(list(map(given_labels, layouts))), 1.0)]
    if drawn:
        labels = np.concatenate(list(map(markup_labels, drawn)))
        examples += [(Forest(drawn, hidden), labels, len(layouts) / len(drawn) / 2) for hidden in (False, True)]
    return fit(examples)


def _chunks(pages: Iterator[Page]) -> Iterator[list[Page]]:
    held, size = [], 0
    for page in pages:
        held.append(page)
        size += len(page.tags)
        if size >= CHUNK_NODES:
            yield held
            held, size = [], 0
    if held:
        yield held


def main_texts(markups: Iterator[str | None], weights: np.ndarray) -> Iterator[str]:
    """The main text of each page."""
    for pages in _chunks(map(parse, markups)):
        forest = Forest(pages)
        content = (marginals(forest, weights)[0] >= 0.5) & forest.is_text
        at = 0
        for page in pages:
            yield "\n\n".join(page.texts[i] for i in np.flatnonzero(content[at : at + len(page.tags)]))
            at += len(page.tags)


def extract_main_text(pages: DataFrame, weights: np.ndarray, output: str = "text") -> DataFrame:
    """``pages`` with the main text of their ``html`` as ``output``; other columns unchanged."""

    @F.pandas_udf("string")
    def text(markups: pd.Series) -> pd.Series:
        return pd.Series(list(main_texts((m if isinstance(m, str) else None for m in markups), weights)), dtype=object)

    return pages.withColumn(output, text("html"))


def run_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page of ``pages`` and its length."""
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, fit_content_model(pages)).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
