"""Extract the main text of web pages with a recurrent block labeller.

A page is read as the sequence of its text blocks. Each block is described by
the tags and class names above it and by its words, both hashed into vectors. A
bidirectional LSTM reads the whole sequence, so that it labels every block in
the light of all others, as article or not.

The labeller learns from pages that name their parts with HTML's own elements
(article, nav, footer, ...). So that it also reads pages that do not, it sees
them again in other dress: the elements become plain ones with telling class
names, and further parts, such as comments or a notice, are put in between.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmart.llm.shingles import word_hashes
from docmart.llm.tables import bounded_sample, column_type, map_rows

# Elements that start a new block of text.
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section select summary table tbody td "
    "tfoot th thead tr ul".split()
)
# Elements whose content is never shown as text.
HIDDEN = set("head script style template noscript iframe object svg canvas textarea button title".split())
# Elements without an end tag.
VOID = set("area base br col embed hr img input link meta source track wbr".split())

PATH, WORDS = 96, 32
WIDTH = PATH + WORDS + 3

# Class names under which sites keep each part, for the pages in other dress.
ARTICLE_NAMES = ["article-body", "post-content", "entry-content", "story", "main-text", "article", "content", "post", "text"]
OTHER_NAMES = {
    "menu": ["menu", "navbar", "nav", "breadcrumb", "navigation", "topbar", "links"],
    "header": ["header", "masthead", "site-header", "banner", "logo", "top"],
    "footer": ["footer", "site-footer", "copyright", "bottom", "legal"],
    "side": ["sidebar", "aside", "related", "widget", "recommended", "popular", "share", "social", "tags"],
    "notice": ["cookie-notice", "notice", "consent", "popup", "modal", "alert", "newsletter", "subscribe", "privacy"],
    "advert": ["ad", "ads", "advert", "sponsored", "promo", "banner-ad", "advertisement"],
    "form": ["form", "search", "login", "signup", "contact-form"],
    "comments": ["comments", "comment", "comment-list", "replies", "discussion", "responses", "reviews"],
}
OTHER_TAGS = {"menu": "nav", "header": "header", "footer": "footer", "side": "aside", "form": "form"}


class BlockReader(HTMLParser):
    """Split a page into (path, text) blocks in page order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.path: list[tuple[str, tuple[str, ...]]] = []
        self.hidden: list[str] = []
        self.blocks: list[tuple[tuple[str, ...], str]] = []
        self.text: list[str] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((tuple(name for _, names in self.path for name in names), text))
        self.text.clear()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if self.hidden or tag in HIDDEN:
            if tag == "body":
                self.hidden.clear()
            elif tag not in VOID:
                self.hidden.append(tag)
                return
        if tag in BLOCKS:
            self.end_block()
            if self.path and self.path[-1][0] in ("p", "li") and tag in ("p", "li"):
                self.path.pop()
            if tag not in VOID:
                named = " ".join(value or "" for key, value in attrs if key in ("class", "id", "role"))
                self.path.append((tag, (f"<{tag}>", *re.findall(r"[a-z]+", named.lower()))))

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            if tag in self.hidden:
                del self.hidden[self.hidden.index(tag):]
        elif tag in BLOCKS:
            self.end_block()
            open_tags = [name for name, _ in self.path]
            if tag in open_tags:
                del self.path[len(open_tags) - 1 - open_tags[::-1].index(tag):]

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.text.append(data)


def read_blocks(html: str | None) -> list[tuple[tuple[str, ...], str]]:
    """A page's visible blocks; markup that is broken off ends the last one."""
    reader = BlockReader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    return reader.blocks


@lru_cache(1 << 14)
def _bucket(name: str) -> int:
    return zlib.crc32(name.encode("utf-8", "replace")) % PATH


def describe(blocks: list[tuple[tuple[str, ...], str]]) -> np.ndarray:
    """One feature row per block."""
    rows = np.zeros((len(blocks), WIDTH), np.float32)
    if not blocks:
        return rows
    for row, (path, text) in zip(rows, blocks):
        for name in path:
            row[_bucket(name)] = 1
        row[-2:] = text[-1] in ".!?:\"'", 1
    # Single spaces part a block's words, so those of the whole page are hashed together.
    sizes = np.array([text.count(" ") + 1 for _, text in blocks])
    words = (word_hashes(" ".join(text for _, text in blocks)) % np.uint64(WORDS)).astype(np.int64)
    places = np.repeat(np.arange(len(blocks)), sizes) * WORDS + words
    counts = np.bincount(places, minlength=len(blocks) * WORDS).reshape(-1, WORDS)
    rows[:, PATH:PATH + WORDS] = np.sqrt(counts / sizes[:, None])
    rows[:, -3] = np.log1p(sizes) / 4
    return rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _read_one_way(
    x: np.ndarray, mask: np.ndarray, wx: np.ndarray, wh: np.ndarray, learning: bool
) -> tuple[np.ndarray, list]:
    """Run an LSTM over (time, page, feature); padding leaves its state alone.
    Only learning needs the steps' inner values afterwards."""
    steps, pages, _ = x.shape
    width = wh.shape[0]
    h, c = np.zeros((pages, width), x.dtype), np.zeros((pages, width), x.dtype)
    inputs, out, past = x @ wx, np.zeros((steps, pages, width), x.dtype), []
    for t in range(steps):
        z = inputs[t] + h @ wh
        i, f, o = (_sigmoid(z[:, k * width:(k + 1) * width] + (k == 1)) for k in range(3))
        g = np.tanh(z[:, 3 * width:])
        m = mask[t][:, None]
        new_c = f * c + i * g
        if learning:
            past.append((h, c, i, f, o, g, new_c, m))
        c = np.where(m, new_c, c)
        h = np.where(m, o * np.tanh(new_c), h)
        out[t] = h
    return out, past


def _learn_one_way(x: np.ndarray, past: list, wh: np.ndarray, d_out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of one LSTM's weights, back through time."""
    d_h, d_c = np.zeros_like(d_out[0]), np.zeros_like(d_out[0])
    d_z = np.zeros((len(past), d_out.shape[1], 4 * wh.shape[0]), x.dtype)
    d_wh = np.zeros_like(wh)
    for t in reversed(range(len(past))):
        h, c, i, f, o, g, new_c, m = past[t]
        total = d_h + d_out[t]
        th = np.tanh(new_c)
        d_new = (d_c + total * o * (1 - th ** 2)) * m
        d_z[t] = np.concatenate([d_new * g * i * (1 - i), d_new * c * f * (1 - f), total * th * o * (1 - o) * m,
                                 d_new * i * (1 - g ** 2)], 1)
        d_wh += h.T @ d_z[t]
        d_h = np.where(m, d_z[t] @ wh.T, total)
        d_c = np.where(m, d_new * f, d_c)
    return np.einsum("tpf,tpz->fz", x, d_z, optimize=True), d_wh


@dataclass
class BlockLabeller:
    """Input and state weights of both directions, and the output layer."""

    weights: list[np.ndarray]

    def _read(self, x: np.ndarray, mask: np.ndarray, learning: bool = False) -> tuple:
        wx, wh, back_wx, back_wh, out, bias = self.weights
        there, past = _read_one_way(x, mask, wx, wh, learning)
        back, back_past = _read_one_way(x[::-1], mask[::-1], back_wx, back_wh, learning)
        both = np.concatenate([there, back[::-1]], 2)
        return _sigmoid(both @ out + bias), both, past, back_past

    def label(self, pages: list[np.ndarray], together: int = 64, most_blocks: int = 1 << 15) -> list[np.ndarray]:
        """Which blocks of each page belong to the article. Pages of like length
        are read together, up to ``together`` pages and ``most_blocks`` blocks with
        their padding; a longer page is read alone."""
        labels = [np.zeros(0, bool)] * len(pages)
        # Longest first: the first page of a group tells how long its padded rows are.
        order = [i for i in sorted(range(len(pages)), key=lambda i: -len(pages[i])) if len(pages[i])]
        while order:
            fitting = max(1, min(together, most_blocks // len(pages[order[0]])))
            chosen, order = order[:fitting], order[fitting:]
            chance = self._read(*_padded([pages[i] for i in chosen]))[0]
            for k, i in enumerate(chosen):
                labels[i] = chance[:len(pages[i]), k] >= 0.5
        return labels


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(page) for page in pages])
    x = np.zeros((lengths.max(), len(pages), WIDTH), np.float32)
    for k, page in enumerate(pages):
        x[:len(page), k] = page
    return x, np.arange(lengths.max())[:, None] < lengths


def fit_labeller(
    pages: list[np.ndarray], labels: list[np.ndarray], width: int = 12, epochs: int = 6, batch: int = 32, seed: int = 7
) -> BlockLabeller:
    """Train with Adam on the cross-entropy of every block."""
    rng = np.random.default_rng(seed)
    shapes = [(WIDTH, 4 * width), (width, 4 * width)] * 2 + [(2 * width,), ()]
    weights = [rng.normal(0, 0.1, shape).astype(np.float32) if shape else np.zeros((), np.float32) for shape in shapes]
    model, first, second, step = BlockLabeller(weights), [0.0] * 6, [0.0] * 6, 0
    for _ in range(epochs):
        order = rng.permutation(len(pages))
        for start in range(0, len(order), batch):
            chosen = order[start:start + batch]
            x, mask = _padded([pages[i] for i in chosen])
            target = np.zeros(mask.shape, np.float32)
            for k, i in enumerate(chosen):
                target[:len(labels[i]), k] = labels[i]
            chance, both, past, back_past = model._read(x, mask, learning=True)
            d = (chance - target) * mask / mask.sum()
            d_both = d[..., None] * weights[4]
            there, back = d_both[..., :width], d_both[::-1, :, width:]
            grads = [*_learn_one_way(x, past, weights[1], there), *_learn_one_way(x[::-1], back_past, weights[3], back),
                     np.einsum("tpk,tp->k", both, d), d.sum()]
            step += 1
            for k, grad in enumerate(grads):
                first[k] = 0.9 * first[k] + 0.1 * grad
                second[k] = 0.99 * second[k] + 0.01 * grad ** 2
                scale = np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8
                weights[k] = (weights[k] - 0.01 * first[k] / (1 - 0.9 ** step) / scale).astype(np.float32)
    return model


def named_parts(blocks: list[tuple[tuple[str, ...], str]]) -> np.ndarray | None:
    """Labels of a page that marks its article itself, or None."""
    others = {"<nav>", "<aside>", "<footer>", "<form>"}
    labels = np.array(["<article>" in path and not others & set(path) for path, _ in blocks], bool)
    return labels if labels.any() else None


def in_other_dress(texts: list[str], other: list[str], rng: np.random.Generator) -> tuple[list, np.ndarray]:
    """A page of the given article and other texts, with parts as sites name them."""
    def pick(names: list[str]) -> str:
        return names[rng.integers(len(names))]

    def part(kind: str) -> list[tuple[tuple[str, ...], str]]:
        tag = OTHER_TAGS[kind] if kind in OTHER_TAGS and rng.random() < 0.5 else pick(["div", "section", "div"])
        names = re.findall("[a-z]+", pick(OTHER_NAMES[kind])) if tag in ("div", "section") or rng.random() < 0.5 else []
        inner = pick(["<p>", "<li>", "<div>", "<h3>"])
        rows = []
        for _ in range(rng.integers(1, 7)):
            words = pick(other).split()
            size = rng.integers(1, 5) if kind == "menu" else rng.integers(1, 60)
            rows.append((("<html>", "<body>", f"<{tag}>", *names, inner), " ".join(words[:size])))
        return rows

    tag = pick(["article", "main", "div", "div", "section"])
    names = re.findall("[a-z]+", pick(ARTICLE_NAMES)) if tag in ("div", "section") or rng.random() < 0.5 else []
    above = ("<html>", "<body>", f"<{tag}>", *names)
    article = [((*above, "<h1>" if k == 0 and rng.random() < 0.7 else pick(["<p>"] * 8 + ["<li>", "<h2>", "<blockquote>"])), t)
               for k, t in enumerate(texts)]
    before, after = (
        [p for kind in rng.permutation(kinds)[:rng.integers(0, len(kinds) + 1)] for p in part(str(kind))]
        for kinds in (["menu", "header", "notice", "advert", "side"], ["footer", "comments", "side", "advert", "form", "notice"])
    )
    middle = [((*above, *path[2:]), text) for path, text in part(pick(["advert", "side", "notice"]))] if rng.random() < 0.4 else []
    at = int(rng.integers(1, len(article) + 1))
    blocks = [*before, *article[:at], *middle, *article[at:], *after]
    labels = [0] * len(before) + [1] * at + [0] * len(middle) + [1] * (len(article) - at) + [0] * len(after)
    return blocks, np.array(labels, bool)


def with_refrain(blocks: list, marks: np.ndarray, rng: np.random.Generator) -> tuple[list, np.ndarray]:
    """The page with its article turned into one short line, said many times:
    short and repeated blocks need not be a menu."""
    at = int(np.flatnonzero(marks)[-1])
    path, text = blocks[at]
    line = " ".join(text.split()[:rng.integers(1, 5)])
    times = int(rng.integers(2, 80))
    before = [(b, m) for b, m in zip(blocks[:at], marks[:at]) if not m]
    rows = [*before, *[((path, line), True)] * times, *zip(blocks[at + 1:], marks[at + 1:])]
    return [b for b, _ in rows], np.array([m for _, m in rows], bool)


def train_labeller(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", max_pages: int = 300) -> BlockLabeller:
    """Fit on at most ``max_pages`` pages that mark their article, chosen by a
    hash of the id, each as it is, with a refrain, and in three other dresses."""
    marked = pages.where(F.col(html_col).contains("<article")).select(F.col(id_col).alias("id"), F.col(html_col).alias("html"))
    chosen = bounded_sample(marked.select("id").where("id IS NOT NULL").distinct(), "id", max_pages)
    # At most max_pages ids are broadcast; a page that repeats an id is read once.
    sample = marked.join(F.broadcast(chosen), "id").dropDuplicates(["id"]).orderBy("id")
    own = [read_blocks(row.html) for row in sample.collect()]
    rng = np.random.default_rng(7)
    other = [text for blocks in own for path, text in blocks] or ["Home", "All rights reserved", "Read more"]
    seen, labels = [], []
    for blocks in own:
        marks = named_parts(blocks)
        if marks is None:
            continue
        for page, marks_there in ((blocks, marks), with_refrain(blocks, marks, rng)):
            seen.append(describe(page))
            labels.append(marks_there)
        for _ in range(3):
            dressed, marks_there = in_other_dress([text for (_, text), m in zip(blocks, marks) if m], other, rng)
            seen.append(describe(dressed))
            labels.append(marks_there)
    while len(seen) < 200:  # few or no pages to learn from: dress up what text there is
        texts = [other[rng.integers(len(other))] for _ in range(rng.integers(1, 9))]
        dressed, marks = in_other_dress(texts, other, rng)
        seen.append(describe(dressed))
        labels.append(marks)
    return fit_labeller(seen, labels)


def in_groups(htmls: Iterable[str | None], most: int = 512, characters: int = 1 << 22) -> Iterator[list[str | None]]:
    """Pages in order, in groups of bounded number and length; a longer page is alone."""
    group, size = [], 0
    for html in htmls:
        length = len(html or "")
        if group and (len(group) == most or size + length > characters):
            yield group
            group, size = [], 0
        group.append(html)
        size += length
    if group:
        yield group


def extract_text(
    pages: DataFrame, model: BlockLabeller, id_col: str = "page_id", html_col: str = "html"
) -> DataFrame:
    """Per page ``id_col, text``: its article's blocks, with an empty line between.

    A page that is null or empty, or has no article, has an empty text. Repeated
    rows are each extracted. Broken markup is read as far as it goes. Other
    columns are not read.
    """

    def make() -> Callable[[pd.DataFrame], pd.DataFrame]:
        def extract(batch: pd.DataFrame) -> pd.DataFrame:
            texts = []
            for group in in_groups(batch["html"]):
                pages_here = [read_blocks(html) for html in group]
                for blocks, labels in zip(pages_here, model.label([describe(blocks) for blocks in pages_here])):
                    texts.append("\n\n".join(text for (_, text), keep in zip(blocks, labels) if keep))
            return pd.DataFrame({"id": batch["id"], "text": texts})

        return extract

    source = pages.select(F.col(id_col).alias("id"), F.col(html_col).alias("html"))
    return map_rows(source, make, f"id {column_type(pages, id_col)}, text string").withColumnRenamed("id", id_col)
