"""Main text of web pages from a graphical model over the page's element tree.

Every block element is either content or not.  What an element looks like (its kind,
the words in its class and id, the share of links, text of its own, whether it lies in an element marked as the article) speaks for one or the other, and
so does its parent's state: content mostly holds content.  Messages passed from the
leaves up and from the root down give each element's exact probability, and text is
kept where content is likelier.  The weights are fitted on labelled pages.

Character references are decoded, white space within a block becomes one space, and
blocks are joined in page order by line feeds.  Markup, comments, scripts, styles,
forms and the page's head never count as text.  Null and empty pages, and pages
without content, have an empty text.  Unclosed and misnested elements are accepted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.batches import text_chunks

# Elements that do not interrupt a line of text; all others begin and end blocks.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter nobr "
             "output q rp rt ruby s samp small span strike strong sub sup time tt u var wbr "
             "math semantics annotation annotation-xml maction menclose merror mfrac mi mmultiscripts mn mo mover mpadded "
             "mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder "
             "munderover".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
SILENT = set("script style noscript template textarea title iframe svg object select button".split())
ENDED_BY_SIBLING = [{"li"}, {"dt", "dd"}, {"td", "th"}, {"tr"}, {"option"}]
# A tag that is never closed ends where the next one begins.  Repetitions never give back, so broken markup takes linear time.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>"']++|"[^"]*+"|'[^']*+'|["'])*+)(?:>|(?=<)|\Z)"""
                   r"|<[!?/][^>]*+(?:>|\Z)", re.DOTALL)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

# Kinds of elements told apart, and words in class, id and role that hint at their use.
KINDS = {k: i for i, group in enumerate([["article", "main"], ["nav", "menu"], ["header"], ["footer"], ["aside"],
                                         ["form", "dialog", "fieldset"], ["p", "blockquote", "pre", "figcaption"],
                                         ["ul", "ol", "dl", "li", "dt", "dd"], ["h1", "h2", "h3", "h4", "h5", "h6"],
                                         ["table", "tbody", "thead", "tr", "td", "th"], ["div", "section"]])
         for k in group}
GOOD_HINT = re.compile(r"(?<![a-z])(?:article|main|content|post|entry|story|body|text|prose)(?![a-z])")
BAD_HINT = re.compile(r"(?<![a-z])(?:nav(?:bar|igation)?|menus?|head(?:er)?|foot(?:er)?|side(?:bar)?|banners?|cookies?|consent|"
                      r"notices?|alerts?|promos?|promotion|sponsor(?:ed|s)?|ads?|advert(?:s|isement|ising)?|comments?|reply|replies|"
                      r"discussion|share|sharing|social|related|recommend(?:ed|ations)?|breadcrumbs?|forms?|subscri(?:be|ption)|"
                      r"newsletter|login|signin|signup|search|pagination|pager|widgets?|popup|modal|copyright|toolbar|tags?)(?![a-z])")
N_KINDS = 1 + max(KINDS.values()) + 1
FEATURES = N_KINDS + 7


class Page:
    """The block elements of one page with their features, and its blocks of text."""

    def __init__(self, html: str | None):
        self.parents, self.depths, self.looks, self.names = [-1], [0], [(N_KINDS - 1, False, False, False)], [""]
        self.chars, self.linked, self.blocks = [0], [0], []
        self._read(html or "")

    def _read(self, html: str) -> None:
        stack, parts, at, links = [0], [], 0, 0

        def end_block() -> None:
            if parts:
                line = " ".join(unescape("".join(parts)).split())
                if line:
                    self.blocks.append((stack[-1], line))
                    self.chars[stack[-1]] += len(line)
                parts.clear()

        while found := TOKEN.search(html, at):
            text = html[at:found.start()]
            parts.append(text)
            if links:
                self.linked[stack[-1]] += len(text)
            at, tag = found.end(), (found[2] or "").lower()
            closing = bool(found[1])
            if tag == "svg" and found[3].endswith("/"):
                continue
            if tag in SILENT and not closing:
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(html, at)
                at = end.end() if end else len(html)
            elif tag in INLINE:
                links = max(0, links + (-1 if closing else 1)) if tag == "a" else links
                if tag in ("br", "img"):
                    parts.append(" ")
            elif tag:
                end_block()
                if closing:
                    self._close(stack, tag)
                elif tag not in VOID:
                    self._open(stack, tag, found[3])
                    links = 0
        parts.append(html[at:])
        end_block()

    def _close(self, stack: list[int], tag: str) -> None:
        for k in range(len(stack) - 1, 0, -1):
            if self.names[stack[k]] == tag:
                del stack[k:]
                return

    def _open(self, stack: list[int], tag: str, attributes: str) -> None:
        top = self.names[stack[-1]]
        if top == "p" or any(top in group and tag in group for group in ENDED_BY_SIBLING):
            stack.pop()
        words = " ".join("".join(m) for m in NAMED.findall(attributes)).lower() if "=" in attributes else ""
        kind, good, bad = KINDS.get(tag, N_KINDS - 1), bool(GOOD_HINT.search(words)), bool(BAD_HINT.search(words))
        marked = kind == KINDS["article"] or good and not bad
        self.looks.append((kind, good, bad, marked or self.looks[stack[-1]][3]))
        self.parents.append(stack[-1])
        self.depths.append(self.depths[stack[-1]] + 1)
        self.names.append(tag)
        self.chars.append(0)
        self.linked.append(0)
        stack.append(len(self.parents) - 1)


class Forest:
    """The element trees of several pages side by side, for passing messages level by level."""

    def __init__(self, pages: list[Page]):
        counts = [len(p.parents) for p in pages]
        self.starts = np.cumsum([0, *counts])
        shift = np.repeat(self.starts[:-1], counts)
        parents = np.concatenate([p.parents for p in pages])
        self.parents = np.where(parents < 0, -1, parents + shift)
        depth = np.concatenate([p.depths for p in pages])
        order = np.argsort(depth, kind="stable")
        self.levels = np.split(order, np.cumsum(np.bincount(depth))[:-1])[1:]
        looks = np.concatenate([p.looks for p in pages]).astype(int)
        chars, linked = (np.concatenate([getattr(p, k) for p in pages]) for k in ("chars", "linked"))
        self.features = np.zeros((len(parents), FEATURES))
        self.features[np.arange(len(parents)), looks[:, 0]] = 1
        self.features[:, N_KINDS:N_KINDS + 3] = looks[:, 1:]
        # On pages that mark their article, elements outside it.
        marks = np.repeat(np.maximum.reduceat(looks[:, 3], self.starts[:-1]), counts)
        self.features[:, N_KINDS + 3] = marks > looks[:, 3]
        self.features[:, N_KINDS + 4] = linked > 0.5 * np.maximum(chars, 1)
        self.features[:, N_KINDS + 5] = parents < 0
        self.features[:, N_KINDS + 6] = chars > 0

    def marginals(self, weights: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of content for each element, and of the four states of each parent and child.

        ``pairs[p, c]`` is the potential of a child in state ``c`` under a parent in ``p``.
        """
        own = np.column_stack([np.zeros(len(self.features)), self.features @ weights])
        up, sent = own.copy(), np.zeros_like(own)
        for level in reversed(self.levels):
            sent[level] = np.logaddexp(pairs[:, 0] + up[level, :1], pairs[:, 1] + up[level, 1:])
            np.add.at(up, self.parents[level], sent[level])
        belief, joint = up.copy(), np.zeros((len(own), 2, 2))
        for level in self.levels:
            above = belief[self.parents[level]] - sent[level]
            both = above[:, :, None] + pairs + up[level][:, None, :]
            joint[level] = np.exp(both - np.logaddexp.reduce(both.reshape(-1, 4), axis=1)[:, None, None])
            belief[level] = up[level] + np.logaddexp(above[:, :1] + pairs[0], above[:, 1:] + pairs[1])
        return 1 / (1 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -500, 500))), joint


class ContentModel:
    """Weights of the element features and of parent-child pairs."""

    def __init__(self, weights: np.ndarray, pairs: np.ndarray):
        self.weights, self.pairs = weights, pairs

    @classmethod
    def fit(cls, labelled: list[tuple[str, list[bool]]], rounds: int = 600, rate: float = 1.0,
            ridge: float = 1e-4) -> ContentModel:
        """Maximum likelihood on pages given with the state of each block element in page order."""
        forest = Forest([Page(html) for html, _ in labelled])
        truth = np.concatenate([[any(states), *states] for _, states in labelled]).astype(int)
        child = np.flatnonzero(forest.parents >= 0)
        seen = np.zeros((2, 2))
        np.add.at(seen, (truth[forest.parents[child]], truth[child]), 1)
        weights, pairs = np.zeros(FEATURES), np.zeros((2, 2))
        scale = rate / len(labelled)
        for _ in range(rounds):
            likely, joint = forest.marginals(weights, pairs)
            weights += scale * (forest.features.T @ (truth - likely)) - ridge * weights
            pairs += scale * (seen - joint[child].sum(axis=0)) / 4 - ridge * pairs
        return cls(weights, pairs)

    def texts(self, pages: list[str | None]) -> list[str]:
        """The main text of each page."""
        parsed = [Page(html) for html in pages]
        forest = Forest(parsed)
        content = forest.marginals(self.weights, self.pairs)[0] >= 0.5
        return ["\n".join(line for node, line in page.blocks if content[start + node])
                for page, start in zip(parsed, forest.starts)]


def extractor(spark: SparkSession, model: ContentModel):
    """A column function from a page's HTML to its main text."""
    known = spark.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([t for chunk in text_chunks(pages) for t in known.value.texts(chunk)], dtype=object)

    def column(html: Column) -> Column:
        return extract(html)
    return column
