"""The main text of web pages, by boosted trees over the nodes of the page.

Each block element is described by its subtree's text, links and tags, the words in its class
and id, its depth and its siblings. Gradient-boosted trees give the probability that it belongs to
the article. The page is then decoded as a tree: below a dropped node nothing is kept, a kept
node may drop parts such as adverts at a price, and wrappers leave the choice to their children.

The trees are fitted once per process on pages composed at random from common layouts
(:func:`training_page`), whose article is known; this takes a few seconds and does not depend on the
pages to extract.

Defined results: null, empty and text-less pages give an empty text; broken markup is read as
far as it goes; repeated rows are each returned.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.llm.words import slices

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Only tags that must be closed, or that stand inside one: a page may leave out </head> and </option>. All that a head holds
# is void or unread by itself.
UNREAD = set("script style noscript template title svg select datalist button textarea option iframe object".split())
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time "
             "tt u var big strike".split())
ARTICLE_TAGS = {"article", "main"}
OTHER_TAGS = set("nav header footer aside form menu dialog address".split())
PARAGRAPH_TAGS = set("p blockquote pre td th dd dt figcaption".split())
LIST_TAGS = {"ul", "ol", "li", "dl"}
CLOSED_BY = {"p": set("p div ul ol dl table article section aside nav header footer form h1 h2 h3 h4 h5 h6 blockquote pre main"
                      .split()), "li": {"li"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"},
             "dd": {"dd", "dt"}, "dt": {"dd", "dt"}}
# A tag that the page ends in.
_UNFINISHED = re.compile(r"<[A-Za-z/!?][^<>]*\Z")
# Text directly in these stands outside all blocks.
LOOSE = {"", "html", "body"}
# Words in class, id and role that name parts around an article, and the article itself.
OTHER_WORDS = set(
    "ad ads advert advertisement banner sponsor sponsored promo nav navbar navigation menu header masthead footer sidebar aside "
    "widget related recommended share social comment comments discussion replies respond cookie cookies consent notice popup "
    "modal newsletter subscribe signup form search login breadcrumb breadcrumbs pagination toolbar legal copyright alert "
    "complementary contentinfo".split())
ARTICLE_WORDS = set("article content post entry story main body text prose".split())


class Page(HTMLParser):
    """Block elements of a page with their text, in page order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.tag, self.words, self.marked = [-1], [""], [frozenset()], [False]
        self.texts: list[tuple[int, str, bool]] = []
        self.open, self.unread, self.in_link, self.blocks = [0], [], False, 0
        self.feed(_UNFINISHED.sub("", html))
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag in VOID or tag == "head":
            self._gap() if tag in ("br", "hr") else None
        elif tag in UNREAD or self.unread:
            if tag in UNREAD:
                self.unread.append(tag)
        elif tag in INLINE:
            self.in_link = self.in_link or tag == "a"
        else:
            self._gap()
            while len(self.open) > 1 and tag in CLOSED_BY.get(self.tag[self.open[-1]], ()):
                self.open.pop()
            self.blocks += tag not in LOOSE
            named = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
            self._open(tag, frozenset(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", named).lower())),
                       any(k == "data-article" for k, _ in attrs))
            self.in_link = False

    def handle_endtag(self, tag):
        if self.unread:
            if tag in self.unread:
                del self.unread[self.unread.index(tag):]
        elif tag in INLINE:
            self.in_link = self.in_link and tag != "a"
        elif tag not in VOID:
            self._gap()
            for depth in range(len(self.open) - 1, 0, -1):
                if self.tag[self.open[depth]] == tag:
                    del self.open[depth:]
                    break

    def handle_data(self, data):
        if not self.unread:
            if self.tag[self.open[-1]] in LOOSE and data.strip():  # as a paragraph, which the next block ends
                self._open("p", frozenset(), False)
            self.texts.append((self.open[-1], data, self.in_link))

    def _open(self, tag: str, words: frozenset, marked: bool) -> None:
        self.parent.append(self.open[-1])
        self.open.append(len(self.tag))
        self.tag.append(tag)
        self.words.append(words)
        self.marked.append(marked)

    def _gap(self):
        self.texts.append((self.open[-1], " ", False))


def features(page: Page) -> np.ndarray:
    """One row of numbers per node."""
    n = len(page.tag)
    parent = np.array(page.parent)
    own, links, stops = np.zeros(n), np.zeros(n), np.zeros(n)
    for node, text, linked in page.texts:
        size = len(text.strip())
        own[node] += size
        links[node] += size * linked
        stops[node] += size and text.count(". ") + text.count(", ") + text.rstrip().endswith((".", "!", "?"))
    whole, link, stop, tags, depth = own.copy(), links.copy(), stops.copy(), np.ones(n), np.zeros(n)
    kinds = np.array([[t in ARTICLE_TAGS, t in OTHER_TAGS, t in PARAGRAPH_TAGS, t in LIST_TAGS, t[:1] == "h" and t[1:].isdigit(),
                       bool(w & OTHER_WORDS), bool(w & ARTICLE_WORDS)] for t, w in zip(page.tag, page.words)], float)
    above = kinds[:, [0, 1, 5, 6]].copy()
    for i in range(n - 1, 0, -1):
        p = parent[i]
        whole[p] += whole[i]
        link[p] += link[i]
        stop[p] += stop[i]
        tags[p] += tags[i]
    for i in range(1, n):
        depth[i] = depth[parent[i]] + 1
        np.maximum(above[i], above[parent[i]], out=above[i])
    up = np.maximum(parent, 0)
    siblings = np.bincount(up[1:], minlength=n)[up].astype(float)
    order = np.zeros(n)
    seen = np.zeros(n)
    for i in range(1, n):
        order[i] = seen[parent[i]]
        seen[parent[i]] += 1
    return np.column_stack([
        depth, np.log1p(own), np.log1p(whole), link / np.maximum(whole, 1), np.log1p(whole / tags), whole / max(whole[0], 1),
        whole / np.maximum(whole[up], 1), stop / np.maximum(whole, 1) * 100, siblings, order / np.maximum(siblings, 1),
        np.log1p(whole[up] / np.maximum(siblings, 1)), kinds, above])


class BoostedTrees:
    """Gradient-boosted regression trees of fixed depth for a two-class target."""

    def __init__(self, x: np.ndarray, y: np.ndarray, rounds: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 24):
        self.edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
        codes = [np.searchsorted(e, c, side="left") for e, c in zip(self.edges, x.T)]
        self.depth, self.trees, margin = depth, [], np.zeros(len(y))
        for _ in range(rounds):
            p = 1 / (1 + np.exp(-margin))
            slope, bend = y - p, p * (1 - p)
            node = np.zeros(len(y), int)
            splits = np.zeros((2 ** depth - 1, 2))
            for level in range(depth):
                count = 2 ** level
                best = np.full(count, 1e-6)
                chosen = np.tile([0, np.inf], (count, 1))
                for f, code in enumerate(codes):
                    width = len(self.edges[f]) + 1
                    g, h = (np.bincount(node * width + code, v, count * width).reshape(count, width).cumsum(1) for v in (slope, bend))
                    gain = g ** 2 / (h + 1) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + 1) - g[:, -1:] ** 2 / (h[:, -1:] + 1)
                    at = gain[:, :-1].argmax(1) if width > 1 else np.zeros(count, int)
                    value = gain[np.arange(count), at]
                    better = (value > best) & (width > 1)
                    best[better] = value[better]
                    chosen[better] = np.column_stack([np.full(count, f), self.edges[f][np.minimum(at, width - 2)]])[better] \
                        if width > 1 else chosen[better]
                splits[count - 1:2 * count - 1] = chosen
                node = 2 * node + (x[np.arange(len(y)), chosen[node, 0].astype(int)] > chosen[node, 1])
            total, weight = np.bincount(node, slope, 2 ** depth), np.bincount(node, bend, 2 ** depth)
            leaves = rate * total / (weight + 1)
            margin += leaves[node]
            self.trees.append((splits[:, 0].astype(int), splits[:, 1], leaves))
        self.column, self.limit, self.leaves = (np.stack(part) for part in zip(*self.trees))

    def probability(self, x: np.ndarray) -> np.ndarray:
        tree = np.arange(len(self.leaves))
        node = np.zeros((len(x), len(tree)), int)
        for level in range(self.depth):
            at = node + 2 ** level - 1
            node = 2 * node + (np.take_along_axis(x, self.column[tree, at], 1) > self.limit[tree, at])
        return 1 / (1 + np.exp(-self.leaves[tree, node].sum(1)))


def training_page(rng: np.random.Generator) -> str:
    """A random page in one of many common layouts; the element that holds the article has ``data-article``."""
    def words(n: int) -> str:
        return " ".join("".join(rng.choice(list("etaoinshrdlu"), rng.integers(2, 10))) for _ in range(n)).capitalize()

    def sentences(most: int) -> str:
        return " ".join(words(int(rng.integers(3, 18))) + "." for _ in range(rng.integers(1, most + 1)))

    def links(n: int) -> str:
        return "<ul>" + "".join(f'<li><a href="#">{words(int(rng.integers(1, 5)))}</a></li>' for _ in range(n)) + "</ul>"

    def part(tag: str, names: str, inside: str) -> str:
        name = rng.choice(names.split())
        form = rng.random()
        opening = f"<{tag}>" if form < 0.35 else f'<{tag} class="{name}">' if form < 0.5 else \
            f'<div class="{name}">' if form < 0.8 else f'<div id="site-{name}">' if form < 0.97 else "<div>"
        return f"{opening}{inside}</{opening[1:].split('>')[0].split(' ')[0]}>"

    advert = lambda: f'<div class="{rng.choice("ad ads advert banner sponsored promo".split())}">{sentences(3)}</div>'
    others = {
        "nav": lambda: part("nav", "nav menu navbar navigation", links(int(rng.integers(2, 9)))),
        "header": lambda: part("header", "header masthead banner", f"<h2>{words(3)}</h2><p>{words(6)}</p>"),
        "notice": lambda: part("dialog", "cookie consent notice popup", f"<p>{sentences(3)}</p>"),
        "advert": advert,
        "form": lambda: part("form", "newsletter subscribe search login signup", f"<p>{sentences(2)}</p><label>{words(2)}</label><input>"),
        "aside": lambda: part("aside", "sidebar widget related recommended", f"<h3>{words(2)}</h3>{links(4)}<p>{sentences(2)}</p>"),
        "comments": lambda: f'<{(t := rng.choice(["section", "div"]))} {rng.choice(["class", "id"])}="'
                            f'{rng.choice("comments comment discussion replies respond".split())}"><h3>{words(1)}</h3>' + "".join(
                                f'<div class="comment"><p>{sentences(4)}</p></div>' for _ in range(rng.integers(1, 6))) + f"</{t}>",
        "footer": lambda: part("footer", "footer copyright legal", f"&copy; {words(2)} {sentences(2)}"),
    }
    body = [f"<h1>{words(7)}</h1>"] if rng.random() < 0.8 else []
    for _ in range(rng.integers(1, 12)):
        form = rng.random()
        body.append(f"<p>{sentences(8)}</p>" if form < 0.7 else f"<h2>{words(4)}</h2>" if form < 0.78 else
                    f"<p><b>{words(6)}.<br><p>{sentences(5)}</p>" if form < 0.84 else
                    "<ul>" + "".join(f"<li>{sentences(2)}</li>" for _ in range(4)) + "</ul>" if form < 0.9 else
                    f"<blockquote>{sentences(3)}</blockquote>" if form < 0.94 else
                    f"<table><tr><td>{words(2)}</td><td>{words(2)}</td></tr></table>" if form < 0.96 else
                    f'<p>{sentences(2)} <a href="#">{words(3)}</a> {sentences(2)}</p>' if form < 0.98 else
                    f"<aside data-article=no>{advert()}</aside>")
    tag, name = (("article", ""), ("main", ""), ("div", "content"), ("div", "post entry"), ("div", "article-body"), ("div", "story"),
                 ("section", "main"), ("div", ""))[rng.integers(8)]
    article = f'<{tag} data-article class="{name}">{"".join(body)}</{tag}>'
    before = [others[k]() for k in ("notice", "header", "nav", "advert", "aside", "form") if rng.random() < 0.45]
    after = [others[k]() for k in ("advert", "comments", "aside", "form", "nav", "notice") if rng.random() < 0.35]
    inner = "".join([*before, article, *after])
    if rng.random() < 0.4:
        inner = f'<div class="{rng.choice(["wrapper", "page", "container", ""])}">{inner}</div>'
    return f"<html><head><title>{words(4)}</title></head><body>{inner}{others['footer']() if rng.random() < 0.8 else ''}</body></html>"


@lru_cache(maxsize=1)
def trained_trees(pages: int = 500, seed: int = 7) -> BoostedTrees:
    rng = np.random.default_rng(seed)
    rows, target = [], []
    for _ in range(pages):
        page = Page(training_page(rng))
        x = features(page)
        inside = np.zeros(len(x), bool)
        holds = np.zeros(len(x), bool)
        for i in range(1, len(x)):
            inside[i] = (inside[page.parent[i]] or page.marked[i]) and not page.words[i] & {"ad", "ads", "advert", "banner", "sponsored", "promo"}
        for i in range(len(x) - 1, 0, -1):
            holds[page.parent[i]] |= holds[i] or inside[i]
        pure = (inside | ~holds) & (x[:, 2] > 0)
        rows.append(x[pure])
        target.append(inside[pure])
    return BoostedTrees(np.concatenate(rows), np.concatenate(target).astype(float))


DROP_INSIDE, WRAPPER, WRAPPER_TEXT = 3.0, 0.7, 2.0


def kept_nodes(page: Page, probability: np.ndarray, own_text: np.ndarray) -> np.ndarray:
    """The best consistent choice of kept nodes."""
    n = len(probability)
    p = np.clip(probability, 1e-4, 1 - 1e-4)
    drop, keep = np.log(1 - p), np.log(p)
    wrap = -WRAPPER - WRAPPER_TEXT * own_text
    for i in range(n - 1, 0, -1):
        at = page.parent[i]
        drop[at] += drop[i]
        keep[at] += max(keep[i], drop[i] - DROP_INSIDE)
        wrap[at] += max(keep[i], drop[i], wrap[i])
    state = np.zeros(n, int)  # 0 wrapper, 1 kept, 2 dropped
    for i in range(1, n):
        above = state[page.parent[i]]
        state[i] = 2 if above == 2 else (1 if keep[i] >= drop[i] - DROP_INSIDE else 2) if above == 1 else \
            int(np.argmax([wrap[i], keep[i], drop[i]]))
    return state == 1


def main_text(html: str, trees: BoostedTrees) -> str:
    page = Page(html)
    x = features(page)
    if not x[0, 2]:
        return ""
    # Without any block there is nothing around the text to tell it from.
    kept = kept_nodes(page, trees.probability(x), x[:, 1] > 0) if page.blocks else np.ones(len(x), bool)
    return " ".join("".join(text if kept[node] else " " for node, text, _ in page.texts).split())


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page."""
    shared = pages.sparkSession.sparkContext.broadcast(trained_trees())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, raw in slices(batch, "html"):
                texts = [main_text(h.decode("utf-8", "replace"), shared.value) for h in raw]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string()),
                                                  pa.array([len(t) for t in texts], pa.int64())],
                                                 names=["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), "html") \
        .mapInArrow(run, "page_id bigint, url string, text string, n_chars bigint")
