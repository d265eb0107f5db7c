"""Main text of web pages from flat text blocks and a small decision tree.

A page is cut into text blocks at its block-level tags.  Each block is described by its word count
and link density, those of its neighbours, and the kind of container it stands in.  A decision
tree, grown from the small labelled pages in :data:`LABELLED_PAGES`, tells text from boilerplate.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.llm.frames import map_texts
from logflow.session import table_path

#: Elements whose content is never text of the page.
HIDDEN = {"script", "style", "noscript", "template", "svg", "iframe", "object", "head", "title",
          "select", "textarea", "button", "canvas", "math", "audio", "video"}
#: Elements whose content is raw: no tag but their own end tag counts inside.
RAW = ("script", "style", "textarea", "title")
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source",
        "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn",
          "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small",
          "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "br"}
#: Containers that frame a page, and those that hold its content.
FRAMES = {"nav", "footer", "aside", "form", "menu", "dialog", "header"}
CONTENT = {"article", "main"}
#: Words of class, id and role attributes that name comments or adverts, and other boilerplate.
FOREIGN = re.compile(r"ads?|advert\w*|sponsor\w*|promo\w*|comments?|disqus|replies|respond")
NAMES = re.compile(
    r"banner|cookies?|consent|gdpr|notice|popup|modal|nav\w*|menu|breadcrumbs?|header|footer|sidebar|"
    r"aside|widget|related|recommend\w*|share|sharing|social|subscribe|newsletter|signup|login|search|"
    r"complementary|contentinfo")
#: Words that only say which part of a thing a container is: comments-area are comments, but
#: comments-open says something about a post.
PARTS = re.compile(
    r"area|bar|block|body|bottom|box|buttons?|container|content|form|inner|items?|left|links|list|main|"
    r"outer|panel|posts|right|section|slot|text|top|unit|wrap|wrapper|\d\w*")
#: A header of one of these belongs to the text.
TEXTS = {"article", "content", "entry", "post", "story"}
#: Elements that hold text rather than lay out a page; only as comments or adverts are they named.
TEXTUAL = {"p", "li", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "td", "th", "dt", "dd"}
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<![^>]*>|<\?[^>]*>"
    # A quote counts only after an equals sign.  What is read once is not tried in another way.
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?>=\s*(?:"[^"]*"|'[^']*')|[^>])*+)>""", re.S)
_NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>][^\s>]*))""", re.I)
_GONE = re.compile(r"""(?:^|\s)(?:hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true"""
                   r"""|style\s*=\s*["'][^"']*display\s*:\s*none)""", re.I)

#: Made-up pages.  The attribute ``keep`` marks the blocks that are main text.
LABELLED_PAGES = (
    """<body><header><a href=/>Daily</a> <a href=/a>World</a></header><nav><ul><li><a href=/>Home</a>
    <li><a href=/b>Sport</a></ul></nav><article><h1 keep>Rain returns</h1><p keep>The rain came back
    to the valley on Monday and stayed until the end of the week, said the keeper.<p keep>Fields
    are wet.<p keep>Farmers <a href=/c>expect</a> a late harvest this year.</article>
    <aside><p>Read more of our weather stories in the archive today</aside>
    <footer>(c) Daily 2020 All rights reserved</footer></body>""",
    """<body><div class=menu><a href=/1>One</a><a href=/2>Two</a></div><div class=cookie-notice>We
    use cookies to make this site better for you and everyone else who reads it.</div><div><h2 keep>
    A short walk</h2><p keep>We walked along the river for an hour, talked about old times, and
    turned back when it grew dark.</p><p keep>It was cold.</p></div><div class="comments"><p>Great
    story, I did the same walk last year with my dog and we both liked it.</p></div>
    <div><a href=/x>About</a> <a href=/y>Contact</a> <a href=/z>Terms</a></div></body>""",
    """<body><main><h1 keep>Bread</h1><p keep>Mix flour, water and salt, and wait for a day before
    you bake it in a hot oven.</p><ul><li keep>500 g flour<li keep>300 g water</ul>
    <div class=ad>Buy the best oven of the year now and save ten percent.</div>
    <p keep>Enjoy.</p></main><form>Leave your address and get our news each morning</form></body>""",
    """<body><div class=ad>New shoes for the new season, only this week at half price.</div>
    <article><header><h1 keep>Trains</h1></header><p keep>Late.</p><p keep>Trains were late again
    this morning after snow fell on the tracks near the old bridge.</p></article>
    <footer><p>Trains Weekly is printed in the north and read everywhere.</p></footer></body>""",
    """<body><p><a href=/q>Next page</a></p><p keep>A plain page without any container can still hold
    a long paragraph that tells the reader something of use.</p><p keep>Its second paragraph is also
    long enough to be told from a menu by its words alone, and has <a href=/l>one link</a>.</p>
    <p>Share</p><p><a href=/r>Related one</a> <a href=/s>Related two</a></p></body>""",
    """<body><div>Print this page</div><div keep>The museum opens at nine on every day but Monday, and the
    last guests are let in an hour before it closes.</div><div keep>Children under twelve pay nothing
    when they come with a grown-up, and schools can book a free tour by telephone.</div><div keep>The
    new hall shows boats that were found in the harbour when the old quay was taken down.</div>
    <div>Top of page</div><div>All rights reserved</div></body>""",
    """<body><article><p keep>Bees see colours that we do not, and many flowers carry marks which only
    they can read when they look for food.<p keep>Why?<p keep>A flower that is easy to find gets more
    visits, and so it makes more seed than its plainer neighbours do.<p keep>Bees learn such marks
    within a few flights and keep to them for the rest of the day.<p keep>See <a href=/e>here</a>
    <li keep><a href=/f>A field guide</a></article></body>""",
)


@lru_cache(maxsize=10_000)
def named_boilerplate(names: str) -> int:
    """What a class, id or role makes of a container: 2 comments or adverts, 1 other boilerplate."""
    found = 0
    for name in names.lower().split():
        words = re.split("[-_]+", name.strip("-_"))
        while len(words) > 1 and PARTS.fullmatch(words[-1]):
            words.pop()
        if words[0] in ("has", "no", "with", "without") or words[-1] == "header" and words[0] in TEXTS:
            continue
        found = max(found, 2 * bool(FOREIGN.fullmatch(words[-1])), bool(NAMES.fullmatch(words[-1])))
    return found


def text_blocks(page: str) -> list[tuple[str, int, int, int, bool]]:
    """The text blocks of ``page``: text, words, words in links, container, and the keep mark.

    The container is 1 inside an article or main element, -1 inside boilerplate (by element or by
    the words of its attributes), whichever is innermost, and 0 elsewhere.  All within named comments
    or adverts is boilerplate.  Unclosed and stray tags are tolerated; an element that stays open
    ends with the one around it.
    """
    blocks: list[tuple[str, int, int, int, bool]] = []
    stack: list[tuple[str, int, bool, bool, bool]] = []
    parts: list[str] = []
    linked = 0
    place, hidden, link, keep = 0, False, False, False  # place is -2 in comments and adverts

    def close_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append((text, len(text.split()), linked, max(place, -1), keep))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text and not hidden:
            parts.append(text)
            if link:
                linked += len(text.split())

    at, last = 0, page.rfind(">") + 1
    opened: Counter = Counter()

    def leave(i: int) -> None:
        """Close the elements from number ``i`` of the stack on."""
        nonlocal place, hidden, link, keep
        opened.subtract(element[0] for element in stack[i:])
        _, place, hidden, link, keep = stack[i]
        del stack[i:]

    while match := _TOKEN.search(page, at, last):
        add(page[at: match.start()])
        at = match.end()
        if not (name := match[2]):
            if at == last and match[0].startswith("<!--") and not match[0].endswith("-->"):
                at = len(page)
            continue
        name, ends, rest = name.lower(), bool(match[1]), match[3]
        if name == "br":
            add(" ")
            continue
        if name not in INLINE:
            close_block()
        if ends:
            for i in range(len(stack) - 1, -1, -1) if opened[name] > 0 else ():
                if stack[i][0] == name:
                    leave(i)
                    break
                if name in INLINE and stack[i][0] not in INLINE:
                    break
            continue
        if name in VOID or rest.endswith("/"):
            continue
        if name in ("p", "li", "h1", "h2", "h3", "h4", "h5", "h6", "tr", "td", "th", "dt", "dd",
                    "option"):
            for i in range(len(stack) - 1, -1, -1):  # a new one ends an open one beside it
                if stack[i][0] == name or name[0] == "h" and stack[i][0] == "p":
                    leave(i)
                    break
                if stack[i][0] not in INLINE and stack[i][0] != "p":
                    break
        stack.append((name, place, hidden, link, keep))
        opened[name] += 1
        if name in HIDDEN or rest and _GONE.search(rest):
            hidden = True
        elif name in CONTENT:
            place = 1 if place > -2 else place
        elif name == "header" and place == 1:
            pass  # the heading of an article is part of it
        elif rest and name != "body" and (
                kind := max((named_boilerplate(a or b or c) for a, b, c in _NAMED.findall(rest)), default=0)
        ) > (name in TEXTUAL):
            place = -2 if kind == 2 else min(place, -1)
        elif name in FRAMES:
            place = min(place, -1)
        link = link or name == "a"
        keep = keep or " keep" in rest
        if name in RAW:
            end = re.compile(rf"</{name}\s*>", re.I).search(page, at)
            at = end.start() if end else len(page)
    add(page[at:])
    close_block()
    return blocks


def block_features(blocks: list[tuple]) -> np.ndarray:
    """Container, link density and words of each block, then words and link density around it."""
    table = np.array([(b[1], b[2] / max(b[1], 1), b[3]) for b in blocks], float).reshape(-1, 3)
    padded = np.vstack([np.zeros((1, 3)), table, np.zeros((1, 3))])
    return np.hstack([table[:, ::-1], padded[:-2, :2], padded[2:, :2]])


class DecisionTree:
    """A binary classification tree grown by Gini impurity until its leaves are pure."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray):
        self.label = bool(labels.mean() >= 0.5)
        self.feature = -1
        best = (self._impurity(labels) - 1e-9, -1, 0.0)
        for feature in range(rows.shape[1]):
            values = np.unique(rows[:, feature])
            for cut in (values[1:] + values[:-1]) / 2:
                left = rows[:, feature] <= cut
                cost = self._impurity(labels[left]) + self._impurity(labels[~left])
                if cost < best[0]:
                    best = (cost, feature, cut)
        _, self.feature, self.cut = best
        if self.feature >= 0:
            left = rows[:, self.feature] <= self.cut
            self.low = DecisionTree(rows[left], labels[left])
            self.high = DecisionTree(rows[~left], labels[~left])

    @staticmethod
    def _impurity(labels: np.ndarray) -> float:
        ones = labels.sum()
        return 2.0 * ones * (len(labels) - ones) / max(len(labels), 1)

    def predict(self, rows: np.ndarray) -> np.ndarray:
        out = np.full(len(rows), self.label)
        if self.feature >= 0 and len(rows):
            left = rows[:, self.feature] <= self.cut
            out[left] = self.low.predict(rows[left])
            out[~left] = self.high.predict(rows[~left])
        return out


@lru_cache(maxsize=1)
def trained_tree() -> DecisionTree:
    """The tree grown from the labelled pages."""
    pages = [text_blocks(page) for page in LABELLED_PAGES]
    return DecisionTree(np.vstack([block_features(p) for p in pages]),
                        np.array([b[4] for p in pages for b in p]))


def main_text(page: str) -> str:
    """The main text of one page, a line for each block."""
    blocks = text_blocks(page)
    kept = trained_tree().predict(block_features(blocks))
    return "\n".join(b[0] for b, k in zip(blocks, kept, strict=True) if k)


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, ``text`` and its length ``n_chars`` for every row of ``pages``.

    Character references are decoded and white space inside a block becomes one space; blocks are
    joined by a newline.  A null or empty page, or one without main text, has an empty text.
    Other columns are left out.
    """
    def run(part: pa.RecordBatch) -> dict:
        texts = [main_text(page or "") for page in part.column("html").to_pylist()]
        return {"page_id": part.column("page_id"), "url": part.column("url"), "text": texts,
                "n_chars": [len(t) for t in texts]}

    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", "html")
    return map_texts(rows, "html", "page_id bigint, url string, text string, n_chars bigint", run)


def run_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page of the ``pages`` table."""
    return extract_text(spark.read.parquet(table_path(data_dir, "pages")))
