"""Extracts the article from web pages with a graphical model over the page's element tree.

Every block element and every block of text is a variable that says article or not.  Each has
evidence of its own (its tag, words in its class and id, length and links of a text), and each
parent and child are tied, so a paragraph in a comment section follows the section and not
its looks.  Messages summed up the tree and back down give every block's exact probability.
The weights are learned from labelled pages, by default the small set in ``page_samples``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser
from math import exp, log1p

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm import page_samples

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
UNSEEN = frozenset(["script", "style", "title", "textarea", "svg", "math"])
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An open element of these kinds ends when the key's element starts.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "option": {"option"}, "body": {"head"}}
#: Words in class, id and role, by what they usually name.
HINTS = {
    "links": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toc tabs topbar skip",
    "advert": "ad ads adbox adsense advert advertisement advertising sponsor sponsored promo promotion banner",
    "notice": "cookie cookies consent gdpr notice alert popup modal overlay newsletter subscribe subscription paywall login signup",
    "frame": "header footer masthead copyright imprint legal logo contentinfo",
    "beside": "sidebar aside complementary related recommended trending popular widget share sharing social tags",
    "talk": "comment comments commentlist reply replies respond discussion disqus reactions",
    "article": "article content post story entry main body text",
}
_HINT_OF = {word: kind for kind, names in reversed(HINTS.items()) for word in names.split()}
_RANK = {kind: k for k, kind in enumerate(HINTS)}
_NAME = re.compile(r"[A-Z]?[a-z]+")
_GROUP = {t: "heading" for t in ("h1", "h2", "h3", "h4", "h5", "h6")} | {t: "list" for t in ("ul", "ol", "dl", "li", "dt", "dd")} \
    | {t: "table" for t in ("table", "tbody", "thead", "tr", "td", "th")} | {t: "form" for t in ("button", "select", "fieldset", "option")} \
    | {t: "article" for t in ("main", "article")} | {t: "hidden" for t in ("noscript", "template", "iframe", "svg", "object", "head")}


@dataclass
class Node:
    parent: int
    evidence: list[str]
    text: str | None = None
    keep: bool = False
    inside: bool = False


@dataclass
class Tree(HTMLParser):
    """The block elements and text blocks of a page, parents before children."""

    nodes: list[Node] = field(default_factory=lambda: [Node(-1, ["root"])])

    def __post_init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int]] = [("", 0)]
        self.run: list[str] = []
        self.linked, self.links, self.unseen = 0, 0, ""

    def handle_starttag(self, tag, attrs):
        if self.unseen:
            return
        if tag in UNSEEN:
            self.unseen = tag
        elif tag == "a":
            self.linked = 1
        elif tag == "br":
            self.run.append(" ")
        if tag in INLINE or tag in UNSEEN or tag == "br":
            return
        self._end_run()
        ends = ENDS.get(tag, ())
        while len(self.open) > 1 and (self.open[-1][0] == "p" or self.open[-1][0] in ends):
            self.open.pop()
        if tag in EMPTY or tag == "html":
            return
        parent = self.open[-1][1]
        named = {k: v or "" for k, v in attrs if k in ("class", "id", "role", "keep", "hidden", "style", "aria-hidden")}
        found = {_HINT_OF.get(w.lower()) for k in ("class", "id", "role") if k in named for w in _NAME.findall(named[k])} - {None}
        hint = min(found, key=_RANK.get, default="")
        within = self.nodes[parent].inside
        evidence = [f"tag {_GROUP.get(tag, tag)}{' inside' if within else ''}"]
        if hint:
            evidence.append(f"named {hint}")
        if "hidden" in named or re.search(r"display:\s*none", named.get("style", "")):
            evidence.append("tag hidden")
        self.open.append((tag, len(self.nodes)))
        self.nodes.append(Node(parent, evidence, None, "keep" in named, within or tag in ("article", "main") or hint == "article"))

    def handle_startendtag(self, tag, attrs):
        if tag not in ("svg", "math"):  # as browsers do: in HTML proper the slash means nothing
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if self.unseen:
            self.unseen = "" if tag == self.unseen else self.unseen
        elif tag == "a":
            self.linked = 0
        elif tag not in INLINE:
            for k in range(len(self.open) - 1, 0, -1):
                if self.open[k][0] == tag:
                    self._end_run()
                    del self.open[k:]
                    break

    def handle_data(self, data):
        if not self.unseen:
            self.run.append(data)
            self.links += self.linked * len(data)

    def _end_run(self):
        text = " ".join("".join(self.run).split())
        if text:
            size, linked = text.count(" ") + 1, self.links / len(text)
            self.nodes.append(Node(self.open[-1][1], [
                "words " + ("1-3" if size < 4 else "4-11" if size < 12 else "12-"),
                "linked " + ("none" if linked == 0 else "part" if linked < 0.6 else "all"),
                "sentence" if text[-1] in ".!?…\"”»:" else "no sentence"], text))
        self.run, self.links = [], 0

    @classmethod
    def of(cls, html: str) -> list[Node]:
        tree = cls()
        tree.feed(html)
        tree.close()
        tree._end_run()
        return tree.nodes


@dataclass
class Model:
    """Log weights for the state article: of the evidence, and of (parent, child) states."""

    evidence: dict[str, float] = field(default_factory=dict)
    tie: list[list[float]] = field(default_factory=lambda: [[0.0, 0.0], [0.0, 0.0]])

    def beliefs(self, nodes: list[Node]) -> tuple[list[float], list[list[float]]]:
        """Each node's probability of article, and the expected counts of (parent, child) states.

        All messages are log odds of article against not article.
        """
        own = [sum(self.evidence.get(e, 0.0) for e in n.evidence) for n in nodes]
        (t00, t01), (t10, t11) = self.tie
        up, gathered = [0.0] * len(nodes), own[:]
        for i in range(len(nodes) - 1, 0, -1):
            up[i] = _soft(t10, t11 + gathered[i]) - _soft(t00, t01 + gathered[i])
            gathered[nodes[i].parent] += up[i]
        total, pairs = gathered[:], [[0.0, 0.0], [0.0, 0.0]]
        for i in range(1, len(nodes)):
            above = total[nodes[i].parent] - up[i]
            total[i] = gathered[i] + _soft(t01, t11 + above) - _soft(t00, t10 + above)
            joint = [t00, t01 + gathered[i], t10 + above, t11 + above + gathered[i]]
            top = max(joint)
            joint = [exp(x - top) for x in joint]
            for k, x in enumerate(joint):
                pairs[k >> 1][k & 1] += x / sum(joint)
        return [1 / (1 + exp(-max(-700.0, min(700.0, x)))) for x in total], pairs


def _soft(a: float, b: float) -> float:
    return max(a, b) + log1p(exp(-abs(a - b)))


def _truth(nodes: list[Node]) -> list[int]:
    """A text belongs to the article if the nearest element that says so does; an element if any text in it does."""
    state = [0] * len(nodes)
    for i, n in enumerate(nodes[1:], 1):
        apart = any(e.startswith("named") and not e.endswith("article") or e in ("tag aside inside", "tag footer inside", "tag form inside")
                    for e in n.evidence)
        state[i] = int(n.keep or (state[n.parent] and not apart))
    inside = [s if n.text is not None else 0 for s, n in zip(state, nodes)]
    for i in range(len(nodes) - 1, 0, -1):
        inside[nodes[i].parent] |= inside[i]
    return inside


def fit(pages: list[str], steps: int = 300, rate: float = 0.3, prior: float = 0.02) -> Model:
    """Learns the weights from pages whose article elements carry the attribute ``keep``.

    Each step moves them by observed minus expected counts, the slope of the likelihood.
    """
    model, trees = Model(), [Tree.of(p) for p in pages]
    truths = [_truth(t) for t in trees]
    for _ in range(steps):
        slope: dict[str, float] = {}
        ties = [[0.0, 0.0], [0.0, 0.0]]
        for nodes, truth in zip(trees, truths):
            found, pairs = model.beliefs(nodes)
            for i, n in enumerate(nodes):
                for e in n.evidence:
                    slope[e] = slope.get(e, 0.0) + truth[i] - found[i]
                if i:
                    ties[truth[n.parent]][truth[i]] += 1
            ties = [[t - p for t, p in zip(*rows)] for rows in zip(ties, pairs)]
        for e, s in slope.items():
            model.evidence[e] = model.evidence.get(e, 0.0) * (1 - prior * rate / 10) + rate / 10 * s
        model.tie = [[w * (1 - prior * rate / 10) + rate / 20 * s for w, s in zip(*rows)] for rows in zip(model.tie, ties)]
    return model


def main_text(html: str, model: Model) -> str:
    """The text blocks that more likely than not belong to the article, in page order."""
    nodes = Tree.of(html)
    return "\n\n".join(n.text for n, p in zip(nodes, model.beliefs(nodes)[0]) if n.text is not None and p > 0.5)


def extract(pages: DataFrame, labelled: list[str] | None = None) -> DataFrame:
    """The article of every row of ``pages`` (page_id, url, html): page_id, url, text and n_chars.

    Character references are decoded, white space in a block becomes one space, and blocks are
    joined by an empty line.  A null or empty html, or a page without an article, gives an
    empty text.  Repeated rows are returned each; other columns are ignored.
    """
    model = fit(labelled or page_samples.PAGES)

    def run(batches):
        for batch in batches:
            texts = [main_text(html or "", model) for html in batch.column(2).to_pylist()]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                   pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        run, "page_id long, url string, text string, n_chars long")
