"""Main text of web pages, found with a tree-structured graphical model over their elements."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code dfn em font i kbd label mark q s samp small span strike strong sub sup "
             "time tt u var wbr".split())
SILENT = set("head script style template noscript title textarea select iframe object svg".split())
# All that can stand in a head; anything else ends it, as its end tag may be left out.
HEADED = set("base basefont bgsound head link meta noframes noscript script style template title".split())
# Start tags that end an open element of the given kinds, as far as the nearest of the barriers.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
BARRIERS = set("article aside body div dl footer form header main nav ol section table td th ul".split())
# Tags that name a part of a page, and those that hold lists of links.
TELLING = set("article main nav aside header footer form button label dialog address menu".split())
BOXES = set("div section ul ol".split())
# What an article may lie in, with or without a telling name.
HOLDERS = set("#page article body center div main section td".split())
# Parts with other text than the article's.
APART = set("nav aside header footer form button label dialog address menu".split())
# What the names in an element's class, id and role say about it.
HINTS = {
    "content": "article body content entry main post story text prose",
    "advert": "ad ads advert advertisement banner sponsor sponsored promo promotion teaser",
    "notice": "alert consent cookie cookies gdpr modal notice overlay popup warning",
    "comments": "comment comments disqus discussion replies reply respond feedback",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pagination pager tabs toc toolbar",
    "side": "aside related recommended sidebar widget share sharing social tags trending more",
    "frame": "footer header masthead copyright legal logo site",
    "form": "form login newsletter search signup subscribe subscription",
}
OWN_HINT = "content"
HINT_OF = {word: hint for hint, words in HINTS.items() for word in words.split()}
# Training pages say in this attribute which elements are main text.
MARK = "data-cohortkit-main"
# Elements nested deeper than this become neighbours, as in browsers; it bounds the work for each stray tag.
DEEPEST = 256
KINDS = 3  # inline elements, others, and those right in the core follow their parents differently strongly


@dataclass
class Page:
    """A page's elements in page order, parents first, and its text pieces with their elements."""

    parents: list[int] = field(default_factory=lambda: [-1])
    tags: list[str] = field(default_factory=lambda: ["#page"])
    hints: list[set] = field(default_factory=lambda: [set()])
    marks: list[int] = field(default_factory=lambda: [0])
    pieces: list[tuple[int, str]] = field(default_factory=list)


class _Builder(HTMLParser):
    def __init__(self, marked: bool) -> None:
        super().__init__(convert_charrefs=True)
        self.page, self.open, self.silent, self.marked = Page(), [0], 0, marked
        self.opened: Counter[str] = Counter()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in HEADED:
            self._end_head()
        if tag not in INLINE:
            self.page.pieces.append((-1, " "))
            if tag != "br":
                self._end_implied(tag)
        if tag in VOID:
            return
        if len(self.open) >= DEEPEST:
            self._close(len(self.open) - 1)
        page, values = self.page, dict(attrs)
        names = re.findall(r"[a-z]+", " ".join(values.get(a) or "" for a in ("class", "id", "role")).lower())
        page.parents.append(self.open[-1])
        page.tags.append(tag)
        page.hints.append({HINT_OF[n] for n in names if n in HINT_OF} | ({"notice"} if "hidden" in values else set()))
        page.marks.append(int(self.marked and values.get(MARK) or page.marks[self.open[-1]]))
        self.open.append(len(page.tags) - 1)
        self.opened[tag] += 1
        self.silent += tag in SILENT

    def _end_head(self) -> None:
        while self.page.tags[self.open[-1]] == "head":
            self._close(len(self.open) - 1)

    def _end_implied(self, tag: str) -> None:
        ends = CLOSES.get(tag, set()) | {"p"}
        for depth in range(len(self.open) - 1, 0, -1):
            name = self.page.tags[self.open[depth]]
            if name in ends:
                self._close(depth)
            elif name in BARRIERS:
                return

    def _close(self, depth: int) -> None:
        gone = [self.page.tags[i] for i in self.open[depth:]]
        self.opened.subtract(gone)
        self.silent -= sum(tag in SILENT for tag in gone)
        del self.open[depth:]

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.page.pieces.append((-1, " "))
        for depth in range(len(self.open) - 1 if self.opened[tag] else 0, 0, -1):
            name = self.page.tags[self.open[depth]]
            if name == tag:
                return self._close(depth)
            if tag in INLINE and name not in INLINE:
                return None
        return None

    def handle_data(self, data: str) -> None:
        if self.silent and not data.isspace():
            self._end_head()
        if not self.silent:
            self.page.pieces.append((self.open[-1], data))

    def parse_comment(self, i: int, report: int = 1) -> int:
        """Skip a comment; one without an end runs to the end of the page."""
        end = re.compile("--!?>").search(self.rawdata, i + 2)
        return end.end() if end else len(self.rawdata)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...`` up to the next ``>``. Only drawings and formulas have sections of literal text."""
        if self.rawdata.startswith("<![CDATA[", i) and any(self.page.tags[o] in ("svg", "math") for o in self.open):
            end = self.rawdata.find("]]>", i)
            self.handle_data(self.rawdata[i + 9:end if end >= 0 else None])
            return end + 3 if end >= 0 else len(self.rawdata)
        return self.rawdata.find(">", i) + 1 or len(self.rawdata)


def read_page(html: str | None, marked: bool = False) -> Page:
    """Parse whole HTML, however broken: unclosed and stray tags are settled the way browsers do.

    Marks of main text are read only from ``marked`` pages.
    """
    builder = _Builder(marked)
    # Numbers of eight digits are no characters either, and Python refuses to read very long ones.
    html = re.sub("&#([0-9]{9,})", lambda m: "&#" + (m[1].lstrip("0")[:8] or "0"), html or "")
    # A last tag that never ends is no text, and the parser would try again at each of its signs.
    unfinished = re.compile("<[a-zA-Z/!?]").search(html, html.rfind(">") + 1)
    builder.feed(html[:unfinished.start()] if unfinished else html)
    builder.close()
    return builder.page


def features(page: Page) -> list[list[str]]:
    """What the model sees of each element: its tag if that names a part of a page, the hints in its names,
    for lists and boxes whether links make up most of a text, and whether it is the page's core: the innermost box
    with over half of the text that is neither linked nor in a part named otherwise.

    Paragraphs, plain boxes and inline elements say nothing by themselves and follow their parents;
    otherwise the sheer number of them would outweigh the element that holds them.
    """
    size, linked = [0] * len(page.tags), [0] * len(page.tags)
    apart = [False] * len(page.tags)
    for i in range(1, len(page.tags)):
        apart[i] = apart[page.parents[i]] or page.tags[i] == "a" or page.tags[i] in APART or bool(page.hints[i] - {OWN_HINT})
    plain = [0] * len(page.tags)
    for node, text in page.pieces:
        if node >= 0:
            size[node] += len(text)
            plain[node] += 0 if apart[node] else len(text.strip())
    for i in range(len(page.tags) - 1, 0, -1):
        if page.tags[i] == "a":
            linked[i] = size[i]
        for sums in (size, linked, plain):
            sums[page.parents[i]] += sums[i]
    core = max((i for i, n in enumerate(plain) if 2 * n > plain[0] and page.tags[i] in HOLDERS), default=-1)
    return [[*([f"tag {t}"] if t in TELLING else []), *(f"hint {h}" for h in sorted(hints)),
             *(["links"] if t in BOXES and 2 * k > s else []), *(["core"] if i == core else [])]
            for i, (t, hints, s, k) in enumerate(zip(page.tags, page.hints, size, linked, strict=True))]


def kinds(page: Page, seen: list[list[str]]) -> list[int]:
    """Which pair potentials tie each element to its parent."""
    return [0 if tag in INLINE else 2 if "core" in seen[parent] else 1 for tag, parent in zip(page.tags, page.parents, strict=True)]


@dataclass
class PageModel:
    """Log-potentials: ``unary`` of each feature for content, ``pair`` by child kind, parent and child state."""

    unary: dict[str, float]
    pair: np.ndarray

    def marginals(self, page: Page, seen: list[list[str]] | None = None) -> list[float]:
        """Each element's probability of being content.

        Sum-product messages go from the leaves to the root and back, which is exact on a tree.
        """
        seen = seen or features(page)
        own = [math.exp(min(30.0, max(-30.0, sum(self.unary.get(f, 0.0) for f in fs)))) for fs in seen]
        pair, kind = np.exp(self.pair).tolist(), kinds(page, seen)
        n = len(own)
        below = [(1.0, w) for w in own]
        up: list[tuple[float, float]] = [(1.0, 1.0)] * n
        for i in range(n - 1, 0, -1):
            table, (a, b) = pair[kind[i]], below[i]
            m0, m1 = table[0][0] * a + table[0][1] * b, table[1][0] * a + table[1][1] * b
            total = m0 + m1
            up[i] = (m0 / total, m1 / total)
            p0, p1 = below[page.parents[i]]
            p0, p1 = p0 * up[i][0], p1 * up[i][1]
            below[page.parents[i]] = (p0 / (p0 + p1), p1 / (p0 + p1))
        belief = [0.0] * n
        belief[0] = below[0][1] / sum(below[0])
        for i in range(1, n):
            parent, table, (a, b), (u0, u1) = belief[page.parents[i]], pair[kind[i]], below[i], up[i]
            # The parent's belief without this child's message, times what the pair and the child say.
            r0, r1 = (1 - parent) / max(u0, 1e-300), parent / max(u1, 1e-300)
            joint = (r0 * table[0][0] * a, r0 * table[0][1] * b, r1 * table[1][0] * a, r1 * table[1][1] * b)
            belief[i] = (joint[1] + joint[3]) / sum(joint)
        return belief

    def main_text(self, html: str | None) -> str:
        """The text of the elements that are more likely content than not, in page order."""
        page = read_page(html)
        belief = self.marginals(page)
        return " ".join("".join([t for i, t in page.pieces if i < 0 or belief[i] > 0.5]).split())


def fit_page_model(labelled: list[str], epochs: int = 15, rate: float = 0.3, shrink: float = 1e-3) -> PageModel:
    """Fit the potentials to pages whose elements carry ``data-cohortkit-main="1"`` or ``"0"``, inherited by what they
    hold.

    Pair potentials are the observed probabilities of a child's state given its parent's, so that children
    without a feature don't sway the parent, however many they are. Features are fitted by gradient steps on
    the likelihood, observed minus expected counts, page by page.
    """
    pages = [(p, features(p)) for p in (read_page(html, marked=True) for html in labelled)]
    pairs = np.ones((KINDS, 2, 2))
    for page, seen in pages:
        for i, kind in enumerate(kinds(page, seen)[1:], 1):
            pairs[kind, page.marks[page.parents[i]], page.marks[i]] += 1
    model = PageModel({}, np.log(pairs / pairs.sum(2, keepdims=True)))
    for epoch in range(epochs):
        step = rate / (1 + epoch / 3)
        for page, seen in pages:
            for fs, mark, p in zip(seen, page.marks, model.marginals(page, seen), strict=True):
                for f in fs:
                    model.unary[f] = model.unary.get(f, 0.0) * (1 - shrink * step) + step * (mark - p)
    return model


def labelled_pages(count: int = 250, seed: int = 0) -> list[str]:
    """Made-up pages for training, put together from the usual parts of articles, blogs and news sites.

    Each part is marked as main text or not; texts are filler of varying length.
    """
    draw = random.Random(seed)

    def text(low: int, high: int) -> str:
        return " ".join("word" * draw.randint(1, 2) for _ in range(draw.randint(low, high)))

    def links(n: int) -> str:
        return "<ul>" + "".join(f'<li><a href="/">{text(1, 4)}</a></li>' for _ in range(n)) + "</ul>"

    def named(*names: str) -> str:
        return f'{draw.choice(["class", "id"])}="{draw.choice(names)}"'

    def paragraph() -> str:
        inner = draw.choice(["{}", "{} <a>{}</a> {}", "<b>{}</b> {}", "{} <i>{}</i>{}", "{}<br>{}", "<span>{}</span>{}"])
        return "<p>" + inner.format(*(text(1, 40) for _ in range(3))) + draw.choice(["</p>", "</p>", ""])

    def prose() -> str:
        others = [lambda: f"<h2>{text(1, 8)}</h2>", lambda: f"<ul><li>{text(2, 20)}</li><li>{text(2, 20)}<li>{text(1, 9)}</ul>",
                  lambda: f"<blockquote>{paragraph()}</blockquote>", lambda: f"<pre><code>{text(3, 30)}</code></pre>",
                  lambda: f"<table><tr><th>{text(1, 3)}</th><td>{text(1, 9)}</td></tr></table>",
                  lambda: f"<figure><img src=x><figcaption>{text(2, 12)}</figcaption></figure>",
                  lambda: f"<div>{text(5, 60)}</div>", lambda: f"<section><h3>{text(1, 6)}</h3>{paragraph()}</section>"]
        body = "".join(draw.choice(others)() if draw.random() < 0.25 else paragraph() for _ in range(draw.randint(1, 8)))
        return (f"<h1>{text(1, 12)}</h1>" if draw.random() < 0.8 else "") + body

    def clutter() -> str:
        some = draw.choice([paragraph(), text(3, 30), links(3), f"<p>{text(1, 30)}</p><p>{text(1, 30)}</p>"])
        return draw.choice([
            f"<nav data-cohortkit-main=0>{links(draw.randint(2, 7))}</nav>", f"<aside data-cohortkit-main=0><h3>{text(1, 4)}</h3>{some}</aside>",
            f"<div data-cohortkit-main=0 {named('ad', 'ads banner', 'sponsored', 'advert-box', 'promo')}>{some}</div>",
            f"<div data-cohortkit-main=0 {named('cookie-notice', 'alert', 'consent', 'notice', 'popup')}>{some}<button>{text(1, 2)}</button></div>",
            f"<section data-cohortkit-main=0 {named('comments', 'comment-list', 'replies')}><h3>{text(1, 3)}</h3>{many(paragraph())}</section>",
            f"<div data-cohortkit-main=0 {named('comments', 'comment', 'discussion')}><div><b>{text(1, 2)}</b>{paragraph()}</div></div>",
            f"<div data-cohortkit-main=0 {named('sidebar', 'related', 'share', 'widget')}>{some}</div>",
            f"<div data-cohortkit-main=0 {named('menu', 'navbar', 'breadcrumbs')}>{links(4)}</div>",
            f"<form data-cohortkit-main=0><label>{text(1, 3)}</label><input><p>{text(1, 15)}</p><button>{text(1, 2)}</button></form>"])

    def many(part: str) -> str:
        return part + "".join(paragraph() for _ in range(draw.choice([0] * 9 + [60])))

    pages = []
    for _ in range(count):
        telling = ["article", "article", "main", f"div {named('content', 'post', 'entry-content', 'article-body', 'main')}"]
        holder = draw.choice([*telling, *telling, "div", "section", "td", f"div {named('container', 'row', 'page', 'box')}", ""])
        inside = many(prose()) + (clutter() if draw.random() < 0.4 else "") + (paragraph() if draw.random() < 0.3 else "")
        main = f"<{holder} data-cohortkit-main=1>{inside}</{holder.split()[0]}>" if holder else inside
        if holder == "td":
            main = f"<table><tr>{main}</tr></table>"
        before = "".join(clutter() for _ in range(draw.randint(0, 3)))
        after = "".join(clutter() for _ in range(draw.randint(0, 3)))
        top = draw.choice(["", f"<header data-cohortkit-main=0><a>{text(1, 3)}</a><p>{text(1, 9)}</p></header>",
                           f'<div data-cohortkit-main=0 class="header">{text(1, 5)}</div>'])
        end = draw.choice(["", f"<footer data-cohortkit-main=0>{text(2, 25)}</footer>",
                           f"<footer data-cohortkit-main=0><p>{text(2, 20)}</p>{links(3)}</footer>",
                           f'<div data-cohortkit-main=0 class="footer">{text(2, 20)}</div>'])
        body = top + before + main + after + end
        mark = f"data-cohortkit-main={int(not holder)}"
        body = f"<body><div id=wrapper {mark}>{body}</div>" if draw.random() < 0.3 else f"<body {mark}>{body}"
        pages.append(f"<html><head><title>{text(1, 9)}</title></head>{body}</body></html>")
    return pages


def extract_main_text(pages: DataFrame, model: PageModel, html_col: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with the main text of each whole page.

    Character references are decoded and white space becomes single spaces. Null and empty pages, and pages
    without main text, give an empty text. A column called ``name`` is replaced; all rows and other columns
    are kept.
    """

    @F.pandas_udf("string")
    def extract(htmls: pd.Series) -> pd.Series:
        return pd.Series([model.main_text(h) for h in htmls], dtype="object")

    return pages.withColumn(name, extract(F.col(html_col)))
