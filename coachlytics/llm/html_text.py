"""The main text of web pages.

Gradient-boosted trees score each block element by the text density of its
subtree, its attribute words, depth and siblings. Decoding goes down the
tree: an element is kept only inside kept ones, and the choice with the best
total score wins, so no paragraph is saved from a dropped menu.

The model is trained here. Pages that mark their main text with ``article``
or ``main`` give the labels; the training copies replace those tags, and the
ones around them, by plain elements with ordinary class names.
"""

from __future__ import annotations

import html
import math
import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachlytics.llm import boosting, textscan
from coachlytics.llm.work import schema_text, without

TRAINING_PAGES = 400

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg\b(?:[^>\"'/]++|/(?!>)|\"[^\"]*+\"|'[^']*')*+/>"  # closed in its own tag: nothing inside
    r"|<(script|style|noscript|template|title|svg|iframe|textarea|select)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?][^>]*+>", re.S | re.I)
_ATTRIBUTE = re.compile(r"(?:class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))",
                        re.I)
_NAME_PART = re.compile(r"[a-z]+")
_INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp "
    "small span strike strong sub sup time tt u var wbr".split())
_EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
_CLOSES_ITSELF = frozenset("p li dt dd tr td th option".split())
_OUTSIDE = ("nav", "footer", "header", "aside", "form")
# Words in class names and ids around the main text, and of the main text itself.
_AROUND_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer form gdpr header login masthead menu nav navbar navigation newsletter "
    "notice pagination popup promo related reply replies respond search share sharing sidebar "
    "signup skip social sponsor sponsored subscribe tags toolbar widget".split())
_MAIN_WORDS = frozenset("article body content entry main post story text".split())


class _Page:
    """Block elements of a page in document order, and the text blocks that they own."""

    def __init__(self, source: str) -> None:
        self.tags, self.parents, self.attributes = ["html"], [-1], [""]
        self.blocks: list[tuple[int, str]] = []
        self.chars, self.links, self.stops = [0], [0], [0]
        self._stack, self._run, self._link = [0], [], 0
        end = 0
        for token in _TOKEN.finditer(source):
            self._text(source[end:token.start()])
            end = token.end()
            if token[3]:
                self._tag(token[3].lower(), bool(token[2]), token[4])
        self._text(source[end:])
        self._flush()

    def _text(self, raw: str) -> None:
        if raw:
            text = html.unescape(raw)
            self._run.append(text)
            solid = len(text.strip())
            self.chars[self._stack[-1]] += solid
            self.links[self._stack[-1]] += solid if self._link else 0
            self.stops[self._stack[-1]] += text.count(".") + text.count(",")

    def _flush(self) -> None:
        text = " ".join("".join(self._run).split())
        if text:
            self.blocks.append((self._stack[-1], text))
        self._run = []

    def _tag(self, tag: str, closing: bool, attributes: str) -> None:
        if tag == "a":
            self._link = 0 if closing else 1
        if tag in _INLINE:
            if tag in _EMPTY:
                self._run.append(" ")
            return
        self._flush()
        if closing:
            for depth in range(len(self._stack) - 1, 0, -1):
                if self.tags[self._stack[depth]] == tag:
                    del self._stack[depth:]
                    break
            return
        if tag in _CLOSES_ITSELF and self.tags[self._stack[-1]] == tag:
            self._stack.pop()
        if tag in _EMPTY:
            return
        for column, value in ((self.tags, tag), (self.parents, self._stack[-1]),
                              (self.attributes, attributes), (self.chars, 0), (self.links, 0),
                              (self.stops, 0)):
            column.append(value)
        self._stack.append(len(self.tags) - 1)

    def features(self) -> np.ndarray:
        n = len(self.tags)
        chars, links, stops = list(self.chars), list(self.links), list(self.stops)
        elements, children, depth, place = [1] * n, [0] * n, [0] * n, [0] * n
        around, main, outside, within = [0] * n, [0] * n, [0] * n, [0] * n
        for i in range(1, n):
            parent = self.parents[i]
            depth[i], place[i] = depth[parent] + 1, children[parent]
            children[parent] += 1
            words = set()
            if self.attributes[i]:
                for groups in _ATTRIBUTE.findall(self.attributes[i]):
                    words.update(_NAME_PART.findall("".join(groups).lower()))
            around[i], main[i] = len(words & _AROUND_WORDS), len(words & _MAIN_WORDS)
            outside[i] = self.tags[i] in _OUTSIDE
            # What the nearest telling element at or above this one says.
            says = main[i] + (self.tags[i] in ("article", "main")) - 2 * (around[i] + outside[i])
            within[i] = (says > 0) - (says < 0) or within[parent]
        for i in range(n - 1, 0, -1):
            parent = self.parents[i]
            for sums in (chars, links, stops, elements):
                sums[parent] += sums[i]
        return np.array([
            (outside[i], self.tags[i] in ("article", "main"), self.tags[i] in ("p", "pre", "h1"),
             self.tags[i] in ("ul", "ol", "li"), around[i], main[i], within[i], min(depth[i], 20),
             math.log1p(chars[i]), links[i] / (chars[i] + 1), chars[i] / elements[i],
             stops[i] / (chars[i] + 1), chars[i] / (chars[0] + 1), min(children[i], 50),
             place[i] / max(children[self.parents[i]], 1), min(children[self.parents[i]], 50))
            for i in range(n)], dtype=np.float64)

    def main_text(self, log_odds: np.ndarray) -> str:
        """Text of the best consistent choice: dropped elements have no kept descendants."""
        keep = -np.logaddexp(0, -log_odds)
        drop = -np.logaddexp(0, log_odds)
        keep[0] = drop[0] = 0.0  # the page itself is no choice
        for i in range(len(keep) - 1, 0, -1):
            keep[self.parents[i]] += max(keep[i], drop[i])
            drop[self.parents[i]] += drop[i]
        kept = [True] * len(keep)
        for i in range(1, len(keep)):
            kept[i] = kept[self.parents[i]] and keep[i] >= drop[i]
        return "\n".join(text for owner, text in self.blocks if kept[owner])


def _training_copy(source: str, draw: random.Random) -> str:
    """The page with other elements around its texts; ``data-main`` and ``data-rest`` are labels."""
    def block(word: str) -> str:
        name = draw.choice([word, f"{word}-{draw.choice(['box', 'wrap', 'inner', 'area'])}"])
        return f'{draw.choice(["div", "section"])} {draw.choice(["class", "id"])}="{name}"'

    plain = draw.random() < 0.6
    spare = re.search(r'<(?:footer|aside|div class="ad")[^>]*>(.*?)</', source, re.S | re.I)
    # Comments, notices and forms inside the main text's element, filled with text from around it.
    inside = "".join(
        f"<{block(draw.choice(sorted(_AROUND_WORDS)))} data-rest>"
        f"<p>{(spare[1] if spare else 'Leave a reply')} </p>" * draw.randint(1, 3) + "</div></section>"
        for _ in range(draw.randint(0, 2)))
    # Short lines and lists belong to main texts as well as to menus.
    words = re.sub(r"<[^>]*>", " ", source[source.lower().find("<p"):])[:400].split()
    short = "".join(f"<{tag}>{' '.join(words[:draw.randint(1, 12)])}</{tag}>"
                    for tag in draw.choices(["p", "li", "h2", "h3", "blockquote", "td"], k=4))
    source = re.sub(r"<(article|main)\b([^>]*)>", lambda m: f"{m[0]}<h1>{' '.join(words[:2])}</h1>"
                    f"<ul>{short}</ul>{short}", source, flags=re.I)
    source = re.sub(r"</(article|main)\s*>", lambda m: f"{inside}</{m[1]}>", source, flags=re.I)
    for tag in ("article", "main"):
        name = block(draw.choice(sorted(_MAIN_WORDS))) if plain else tag
        kind = name.split(" ")[0]
        source = re.sub(rf"<{tag}\b", f"<{name} data-main", source, flags=re.I)
        source = re.sub(rf"</{tag}\s*>", f"</{kind}>", source, flags=re.I)
    if plain:
        for tag in _OUTSIDE:
            name = block(draw.choice(sorted(_AROUND_WORDS)))
            source = re.sub(rf"<{tag}\b", f"<{name}", source, flags=re.I)
            source = re.sub(rf"</{tag}\s*>", f"</{name.split(' ')[0]}>", source, flags=re.I)
    return source


def train(pages: DataFrame, max_pages: int = TRAINING_PAGES) -> boosting.BoostedTrees | None:
    """Fit the element classifier on at most ``max_pages`` pages, drawn by hash of their address.

    Only pages that mark their main text can teach; with none the result is None.
    """
    marked = (pages.select("html").where(F.col("html").rlike("(?i)<(article|main)[ >]"))
              .orderBy(F.xxhash64("html"), "html").limit(max_pages).collect())
    draw, features, labels = random.Random(5), [], []
    for row in marked:
        page = _Page(_training_copy(row["html"], draw))
        label = [0] * len(page.tags)
        for i in range(1, len(label)):
            mark = page.attributes[i]
            label[i] = 0 if "data-rest" in mark else 1 if "data-main" in mark else (
                label[page.parents[i]])
        x = page.features()
        # Elements around the main text's own are kept too, or nothing below them could be.
        for i in range(len(label) - 1, 0, -1):
            if label[i] and page.parents[i] > 0 and "data-rest" not in page.attributes[page.parents[i]]:
                label[page.parents[i]] = 1
        features.append(x[1:])
        labels.append(label[1:])
    if not marked:
        return None
    return boosting.fit(np.concatenate(features), np.concatenate(labels).astype(np.float64))


def _extract(model: boosting.BoostedTrees | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in textscan.chunks(batches, "html"):
            pages = [_Page(chunk.text(i).decode()) for i in range(len(chunk))]
            x = [page.features() for page in pages]
            odds = (model.log_odds(np.concatenate(x)) if model is not None
                    else np.ones(sum(map(len, x))))
            parts = np.split(odds, np.cumsum([len(f) for f in x])[:-1])
            texts = [page.main_text(part) for page, part in zip(pages, parts, strict=True)]
            yield textscan.with_columns(chunk.rows.drop_columns(["html"]),
                                        {"text": pa.array(texts, pa.string())})
    return run


def extract_text(pages: DataFrame, model: boosting.BoostedTrees | None) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html``, in its place.

    One line per block, in page order, with character references decoded and
    white space inside a block as one space. A null or empty page, or one
    without main text, gives an empty text. Without a ``model`` all visible
    text counts as main text. An existing ``text`` is replaced.
    """
    rest = without(pages, "text")
    fields = schema_text(rest.drop("html"))
    return rest.mapInArrow(_extract(model), f"{fields}, text string" if fields else "text string")
