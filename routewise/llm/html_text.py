"""The main text of web pages, chosen by boosted trees over the nodes of each page's tree.

Every element gets features of its own and of its subtree: text and link density, words of its
attributes, depth and siblings.  The trees give the log odds that an element belongs to the
article.  An element can only belong if its parent does, and of all choices that keep to
this the one with the largest sum of log odds is taken.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field
from html.parser import HTMLParser
from math import log1p

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.llm.boosting import BoostedTrees
from routewise.llm.text import batch_function, read_table, sample_texts

# Pages that the trees learn from, at most, chosen by a hash, besides composed ones.
TRAINING_PAGES = 600
COMPOSED_PAGES = 400
TRAINING_CHARS = 200_000
SEED = 5

FIELDS = {"text": "string", "n_chars": "long"}

HIDDEN = {"script", "style", "noscript", "template", "head", "title", "iframe", "svg", "object", "canvas", "textarea", "select"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "center", "dd", "details", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main",
    "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
# Elements that can stand in a page's head; any other, or text, ends a head without an end tag.
HEAD_TAGS = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
# Elements that end when another of the listed kind begins, without an end tag.
ENDED_BY = {
    "p": BLOCKS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "tbody", "tfoot"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "option": {"option"},
}
# Words in classes, ids and roles that name a page's parts.
MARGIN_WORDS = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "comment", "comments", "consent", "cookie", "disqus",
    "footer", "form", "header", "login", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup",
    "promo", "related", "replies", "reply", "search", "share", "sidebar", "signup", "social", "sponsor", "sponsored",
    "subscribe", "toolbar", "widget",
}
MAIN_WORDS = {"article", "body", "content", "entry", "main", "post", "story", "text"}
MARGIN_TAGS = {"nav", "footer", "aside", "header", "form", "button", "menu", "dialog"}
MAIN_TAGS = {"article", "main"}
OTHER_TAGS = ["html", "body", "article", "main", "section", "div", "p", "h1", "h2", "h3", "ul", "li", "table", "a", "b", "span"]
TAG_NUMBERS = {tag: i for i, tag in enumerate([*OTHER_TAGS, *sorted(MARGIN_TAGS)])}
WORDS = re.compile(r"[a-z]+")
SPACE = re.compile(r"\s+")


@dataclass
class Node:
    tag: str
    parent: int
    depth: int
    margin: int  # words of its attributes that name marginal parts, and main parts
    main: int
    order: int  # among its siblings
    parts: list = field(default_factory=list)  # texts and child numbers
    children: int = 0
    chars: int = 0
    linked: int = 0
    stops: int = 0
    size: int = 1
    blocks: int = 0


class PageTree(HTMLParser):
    """The elements of a page in page order, with the text that readers see."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("", -1, 0, 0, 0, 0)]
        self.open = [0]
        self.open_tags: Counter[str] = Counter()
        self.open_blocks: list[str] = []  # open elements that can end without an end tag, and blocks
        self.hidden = 0
        self.feed(html)
        self.close()
        for i in range(len(self.nodes) - 1, 0, -1):
            node, parent = self.nodes[i], self.nodes[self.nodes[i].parent]
            parent.chars += node.chars
            parent.linked += node.chars if node.tag == "a" else node.linked
            parent.stops += node.stops
            parent.size += node.size
            parent.blocks += node.blocks + (node.tag in BLOCKS)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or (tag not in HEAD_TAGS and self.nodes[self.open[-1]].tag == "head"):
            self.handle_endtag("head")
        # Inline elements don't keep a block from ending.
        while self.open_blocks and tag in ENDED_BY.get(self.open_blocks[-1], ()):
            self._end(self.open_blocks[-1])
        parent = self.open[-1]
        named = set(WORDS.findall(" ".join(v.lower() for k, v in attrs if v and k in ("class", "id", "role"))))
        above = self.nodes[parent]
        self.nodes.append(Node(tag, parent, above.depth + 1, len(named & MARGIN_WORDS), len(named & MAIN_WORDS), above.children))
        above.children += 1
        above.parts.append(len(self.nodes) - 1)
        if tag not in EMPTY:
            self.open.append(len(self.nodes) - 1)
            self.open_tags[tag] += 1
            self.hidden += tag in HIDDEN
            if tag in ENDED_BY or tag in BLOCKS:
                self.open_blocks.append(tag)

    def _end(self, tag: str) -> None:
        while self.open[-1]:
            ended = self.nodes[self.open.pop()].tag
            self.open_tags[ended] -= 1
            self.hidden -= ended in HIDDEN
            if ended in ENDED_BY or ended in BLOCKS:
                self.open_blocks.pop()
            if ended == tag:
                break

    def handle_endtag(self, tag: str) -> None:
        if self.open_tags[tag]:
            self._end(tag)

    def handle_data(self, data: str) -> None:
        if self.nodes[self.open[-1]].tag == "head" and data.strip():
            self.handle_endtag("head")
        if not self.hidden:
            node = self.nodes[self.open[-1]]
            node.parts.append(data)
            node.chars += len(data.strip())
            node.stops += data.count(".") + data.count(",")

    # What never ends takes the rest of the page with it, as in browsers.

    def parse_starttag(self, i: int) -> int:
        end = super().parse_starttag(i)
        return end if end >= 0 else self.rawdata.find(">", i) + 1 or len(self.rawdata)

    def parse_endtag(self, i: int) -> int:
        end = super().parse_endtag(i)
        return end if end >= 0 else len(self.rawdata)

    def parse_comment(self, i: int, report: int = 1) -> int:
        end = super().parse_comment(i, report)
        return end if end >= 0 else len(self.rawdata)

    def parse_pi(self, i: int) -> int:
        return self.rawdata.find(">", i) + 1 or len(self.rawdata)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skips a declaration such as ``<![if IE]>``, whatever it holds."""
        return self.rawdata.find(">", i) + 1 or len(self.rawdata)

    def siblings(self) -> list[tuple[float, ...]]:
        """Per element: number of siblings, share of its tag among them, its share of their text, and its neighbours' text."""
        found: list[tuple[float, ...]] = [(1, 1.0, 1.0, 0.0, 0.0)] * len(self.nodes)
        for n in self.nodes:
            if not n.children:
                continue
            inner = [part for part in n.parts if isinstance(part, int)]
            tags = Counter(self.nodes[i].tag for i in inner)
            chars = [self.nodes[i].chars for i in inner]
            total, sizes = max(1, sum(chars)), [0.0, *map(log1p, chars), 0.0]
            for k, i in enumerate(inner):
                found[i] = (len(inner), tags[self.nodes[i].tag] / len(inner), chars[k] / total, sizes[k], sizes[k + 2])
        return found

    def features(self) -> np.ndarray:
        whole = max(1, self.nodes[0].chars)
        siblings = self.siblings()
        rows, above = [], [(0, 0)] * len(self.nodes)
        for i, n in enumerate(self.nodes):
            if i:
                margin, main = above[n.parent]
                above[i] = (margin + n.margin + (n.tag in MARGIN_TAGS), main + n.main + (n.tag in MAIN_TAGS))
            chars = max(1, n.chars)
            rows.append(
                [
                    n.depth,
                    np.log1p(n.chars),
                    n.chars / whole,
                    n.linked / chars,
                    n.stops / chars,
                    n.chars / n.size,
                    np.log1p(n.size),
                    np.log1p(n.blocks),
                    n.order,
                    *siblings[i],
                    n.margin,
                    n.main,
                    *above[i],
                ]
            )
        tags = np.array([TAG_NUMBERS.get(n.tag, -1) for n in self.nodes])
        return np.hstack((np.array(rows, np.float32), tags[:, None] == np.arange(len(TAG_NUMBERS))))

    def chosen(self, log_odds: np.ndarray) -> np.ndarray:
        """The choice of elements with the largest sum, each only with its parent."""
        gain = log_odds.astype(float).copy()
        for i in range(len(self.nodes) - 1, 0, -1):
            gain[self.nodes[i].parent] += max(0.0, gain[i])
        found = np.zeros(len(self.nodes), bool)
        found[0] = True
        for i in range(1, len(self.nodes)):
            found[i] = found[self.nodes[i].parent] and gain[i] > 0
        return found

    def text(self, chosen: np.ndarray) -> str:
        """Texts of the chosen elements: one line per block, white space as single spaces."""
        blocks, line = [], []
        todo: list = [0]
        while todo:
            part = todo.pop()
            if part is None:
                blocks.append("".join(line))
                line = []
            elif isinstance(part, str):
                line.append(part)
            elif chosen[part]:
                node = self.nodes[part]
                if node.tag == "br":
                    line.append(" ")
                inner = node.parts[::-1]
                todo += [None, *inner, None] if node.tag in BLOCKS else inner
        blocks.append("".join(line))
        cleaned = (SPACE.sub(" ", b).strip() for b in blocks)
        return "\n".join(b for b in cleaned if b)


def labels(page: PageTree) -> np.ndarray | None:
    """Which elements belong to the article, for pages that mark it; None for others.

    Elements around the article count as belonging, so that it can be chosen.
    """
    inside = np.zeros(len(page.nodes), np.int8)  # 1 in the article, -1 in a marginal part
    for i, n in enumerate(page.nodes[1:], 1):
        inside[i] = inside[n.parent]
        if n.tag in MARGIN_TAGS or n.margin or n.tag in HIDDEN:
            inside[i] = -1
        elif n.tag in MAIN_TAGS and inside[i] == 0:
            inside[i] = 1
    found = inside == 1
    if not found.any():
        return None
    for i in range(len(page.nodes) - 1, 0, -1):
        found[page.nodes[i].parent] |= found[i]
    return found.astype(float)


def composed_pages(count: int) -> list[str]:
    """Pages with parts that a collection may lack: comments, forms, notices and sidebars around an article."""
    rng = random.Random(SEED)

    def words(n: int) -> str:
        return " ".join("".join(rng.choices("aeinorst", k=rng.randint(2, 9))) for _ in range(n)).capitalize() + "."

    def margin() -> str:
        name = rng.choice(sorted(MARGIN_WORDS))
        tag = rng.choice(["div", "section", "ul", *sorted(MARGIN_TAGS)])
        inner = "".join(rng.choice([f"<a href='/x'>{words(2)}</a>", f"<p>{words(rng.randint(3, 40))}</p>"]) for _ in range(rng.randint(1, 5)))
        return f"<{tag}{'' if tag in MARGIN_TAGS and rng.random() < 0.5 else f' class={name}'}>{inner}</{tag}>"

    def article() -> str:
        parts = [f"<h1>{words(6)}</h1>"]
        for _ in range(rng.randint(2, 9)):
            body = words(rng.randint(5, 90))
            parts.append(rng.choice([f"<p>{body}</p>", f"<p><b>{body}</b> {words(9)}</p>", f"<h2>{words(4)}</h2>", f"<ul><li>{body}</li></ul>", f"<div><p>{body}</p></div>", f"<p>{body} <a href='/y'>{words(2)}</a></p>"]))
            if rng.random() < 0.15:
                parts.append(margin())
        tag = rng.choice(["article", "main", "article class=post", "main id=content"])
        return f"<{tag}>{''.join(parts)}</{tag.split()[0]}>"

    return [
        "<html><body>" + "".join([*(margin() for _ in range(rng.randint(0, 4))), article(), *(margin() for _ in range(rng.randint(0, 4)))])
        for _ in range(count)
    ]


def fit_nodes(pages: list[str]) -> BoostedTrees:
    """Trees learned from the elements of pages that mark their article, and of composed pages."""
    x, y = [], []
    for html in [*pages, *composed_pages(COMPOSED_PAGES)]:
        page = PageTree(html)
        found = labels(page)
        if found is not None:
            x.append(page.features())
            y.append(found)
    return BoostedTrees().fit(np.concatenate(x), np.concatenate(y))


def main_texts(trees: BoostedTrees, pages: list[str]) -> list[str]:
    found = []
    for first in range(0, len(pages), 200):
        parsed = [PageTree(html) for html in pages[first : first + 200]]
        sizes = np.cumsum([len(p.nodes) for p in parsed])
        log_odds = trees.log_odds(np.concatenate([p.features() for p in parsed]))
        found += [p.text(p.chosen(part)) for p, part in zip(parsed, np.split(log_odds, sizes[:-1]))]
    return found


def main_text(pages: DataFrame, html: str = "html") -> Callable[[Column], Column]:
    """Learn from ``pages``; column function: a page's HTML to a struct of ``FIELDS``."""
    sample = sample_texts(pages.select(F.col(html).alias("text")).where(F.length("text") < TRAINING_CHARS), TRAINING_PAGES)
    trees = pages.sparkSession.sparkContext.broadcast(fit_nodes(sample))
    return batch_function(lambda batch: [(t, len(t)) for t in main_texts(trees.value, batch)], FIELDS)


def extract_main_text(pages: DataFrame, html: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The columns ``keep`` with the page's main ``text`` and its length ``n_chars``.

    A null or empty page, and one without an article, has an empty text.  Repeated rows give
    repeated results, and other columns are not read.  Pages of any length are read as a whole;
    only those under ``TRAINING_CHARS`` characters can be among the few that the trees learn from.
    """
    return pages.select(*keep, main_text(pages, html)(F.col(html)).alias("found")).select(*keep, "found.*")


def main_text_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, base_dir, "pages"))
