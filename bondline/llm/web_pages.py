"""Main text of web pages, by a recurrent labeller of blocks.

A page becomes a sequence of leaf blocks. A bidirectional LSTM reads a vector of each block's tag path, class
names and words, so that each is judged in the context of the whole page. It is trained on pages whose own
markup names the article, laid out anew in many ways.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bondline.llm.tables import read_table

#: Pages to train on, at most, and their longest HTML.
SAMPLE, SAMPLE_CHARS = 240, 40_000
PATH_SIZE, WORD_SIZE, HIDDEN = 64, 16, 24
#: Elements of a block's path that the labeller looks at, from the outermost on.
PATH_DEPTH = 200

INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that hold nothing; a head counts as one, since its end may be left out and its contents have no text.
VOID = frozenset("area base br col embed head hr img input link meta param source track wbr".split())
#: Elements that end an open one of the same name when they begin.
SELF_ENDING = frozenset("p li dt dd tr td th option".split())
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<title\b[^>]*+>.*?(?:</title\s*+>|(?=</head\b|<body\b)|\Z)"
    r"|<(script|style|template|noscript|svg|iframe|select|textarea)\b[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"""|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^<>"']++|"[^"<]*+"|'[^'<]*+'|["'])*+)>"""
    r"|<[!?][^<>]*+>"
    r"""|<(?:meta|link|base)\b(?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+>""",
    re.DOTALL | re.IGNORECASE,
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++))""", re.IGNORECASE)

#: Elements around an article, and those that hold anything else, for training; "." separates class names.
ARTICLES = "article main div.content div.post-body div.entry-content div.article-body section.story div.main-text article.post div.page-content".split()
OTHERS = (
    "nav header footer aside form ul.menu div.nav div.navbar div.breadcrumb div.site-header div.masthead div.footer div.copyright "
    "div.ad div.ads div.advert div.advertisement div.sponsored div.promo div.banner div.cookie-notice div.cookie-banner div.consent "
    "div.notice div.alert div.popup div.sidebar aside.sidebar div.widget div.related div.recommended section.comments div.comments "
    "div.comment ul.comment-list div.reader-comments section.reply div.share div.social div.newsletter div.subscribe div.login "
    "div.search form.search-form div.pagination div.tags div.legal div.disclaimer section.related-posts"
).split()
#: Where a text can stand in an article: headings, which stay as they are, and other nestings.
LEAVES = ("h1 h2 h3", "p", "div p", "ul li", "ol li", "blockquote p", "section p", "table tr td", "table tbody tr td", "figure figcaption", "pre", "dl dd")
NOT_ARTICLE = frozenset("nav header footer aside form".split()) | {n for o in OTHERS if "." in o for n in o.split(".")[1:]}


class Block(NamedTuple):
    path: tuple[tuple[str, ...], ...]  # of each open element, its tag and its names
    text: str
    linked: int  # characters inside links


def read_blocks(html: str | None) -> list[Block]:
    """The leaf blocks of a page that have text, in order, white space as single spaces."""
    blocks, path, parts, linked, in_link, at = [], [], [], 0, 0, 0
    html, opened = html or "", Counter()

    def end_block() -> None:
        nonlocal linked
        if text := " ".join("".join(parts).split()):
            blocks.append(Block(tuple(path[:PATH_DEPTH]), text, linked))
        parts.clear()
        linked = 0

    for m in TOKEN.finditer(html):
        if m.start() > at:
            parts.append(unescape(html[at : m.start()]))
            linked += len(parts[-1]) * (in_link > 0)
        at = m.end()
        tag = (m[3] or "").lower()
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            elif tag == "a":
                in_link = not m[2]
        elif tag:
            end_block()
            if m[2]:
                while opened[tag]:
                    last = path.pop()[0]
                    opened[last] -= 1
                    if last == tag:
                        break
            elif tag not in VOID:
                if tag in SELF_ENDING and path and path[-1][0] == tag:
                    path.pop()
                    opened[tag] -= 1
                names = " ".join(x for found in NAMED.findall(m[4]) for x in found).lower()
                path.append((tag, *dict.fromkeys(names.split())))
                opened[tag] += 1
        elif m[1]:
            end_block()
    parts.append(unescape(html[at:]))
    end_block()
    return blocks


def table(size: int, width: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((size, width)) / np.sqrt(width)


PATH_VECTORS, WORD_VECTORS = table(8192, PATH_SIZE, 1), table(1024, WORD_SIZE, 2)


@lru_cache(maxsize=20_000)
def path_vector(path: tuple[tuple[str, ...], ...]) -> np.ndarray:
    """Sum of the hashed tags and names on a path; compound names count whole and by part."""
    features = {tag for tag, *_ in path}
    for _, *names in path:
        for name in names:
            features |= {f".{name}", *(f".{part}" for part in re.split(r"[-_]+", name))}
    return PATH_VECTORS[[crc32(f.encode("utf-8", "replace")) % len(PATH_VECTORS) for f in sorted(features)]].sum(0) if features else np.zeros(PATH_SIZE)


def features(blocks: list[Block]) -> np.ndarray:
    rows = np.zeros((len(blocks), PATH_SIZE + WORD_SIZE + 4))
    for row, block in zip(rows, blocks):
        words = [crc32(w.encode("utf-8", "replace")) % len(WORD_VECTORS) for w in block.text.lower().split()]
        row[:PATH_SIZE] = path_vector(block.path)
        row[PATH_SIZE:-4] = WORD_VECTORS[words].mean(0)
        row[-4:] = np.log1p(len(words)) / 4, block.linked / len(block.text), block.text[-1] in ".!?", 1
    return rows


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class Labeller:
    """A bidirectional LSTM with one output per block: above zero for the article."""

    def __init__(self, width: int, hidden: int = HIDDEN):
        draw = np.random.default_rng(3)
        make = lambda *shape: draw.standard_normal(shape) / np.sqrt(shape[0])
        self.hidden = hidden
        self.weights = {f"{name}{d}": make(size, 4 * hidden) for d in (0, 1) for name, size in (("x", width), ("h", hidden))}
        self.weights |= {"out": make(2 * hidden + width, 1) * 0.1}

    def forward(self, x: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, list]:
        """Scores for x (pages, blocks, width), where ``real`` marks blocks that are no padding."""
        states, n = [], self.hidden
        for d in (0, 1):
            steps = range(x.shape[1]) if d == 0 else range(x.shape[1] - 1, -1, -1)
            inputs = x @ self.weights[f"x{d}"]
            h, c = np.zeros((2, len(x), n))
            kept = {}
            for t in steps:
                gates = inputs[:, t] + h @ self.weights[f"h{d}"]
                i, f, o = sigmoid(gates[:, :n]), sigmoid(gates[:, n : 2 * n] + 1), sigmoid(gates[:, 2 * n : 3 * n])
                g, on = np.tanh(gates[:, 3 * n :]), real[:, t, None]
                before, c = (h, c), (f * c + i * g) * on
                kept[t] = (before, i, f, o, g, c, on)
                h = o * np.tanh(c) * on
                kept[t] += (h,)
            states.append(kept)
        both = [np.stack([states[d][t][7] for t in range(x.shape[1])], 1) for d in (0, 1)]
        joined = np.concatenate([*both, x], 2)
        return (joined @ self.weights["out"])[:, :, 0], [states, joined]

    def gradients(self, x: np.ndarray, real: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean logistic loss, back through both directions."""
        scores, (states, joined) = self.forward(x, real)
        error = (sigmoid(scores) - wanted) * real / real.sum()
        found = {"out": np.einsum("btj,bt->j", joined, error)[:, None]}
        n = self.hidden
        for d in (0, 1):
            steps = range(x.shape[1] - 1, -1, -1) if d == 0 else range(x.shape[1])
            to_state = error[:, :, None] * self.weights["out"][d * n : (d + 1) * n, 0]
            into, recurrent = np.zeros((*x.shape[:2], 4 * n)), np.zeros((n, 4 * n))
            dh, dc = np.zeros((2, len(x), n))
            for t in steps:
                (h0, c0), i, f, o, g, c, on, _ = states[d][t]
                dh = (dh + to_state[:, t]) * on
                squashed = np.tanh(c)
                dc = (dc + dh * o * (1 - squashed**2)) * on
                gates = np.concatenate([dc * g * i * (1 - i), dc * c0 * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)], 1)
                into[:, t] = gates
                recurrent += h0.T @ gates
                dh, dc = gates @ self.weights[f"h{d}"].T, dc * f
            found |= {f"x{d}": np.einsum("btw,btg->wg", x, into, optimize=True), f"h{d}": recurrent}
        return found

    def train(self, pages: list[tuple[np.ndarray, np.ndarray]], rounds: int = 30, batch: int = 32, rate: float = 0.01) -> None:
        """Adam over batches of pages of like length."""
        pages = sorted(pages, key=lambda p: len(p[0]))
        batches = [padded(pages[i : i + batch]) for i in range(0, len(pages), batch)]
        mean, square, step = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2)), None, 0
        mean, square = mean
        draw = np.random.default_rng(4)
        for done in range(rounds):
            for b in draw.permutation(len(batches)):
                step += 1
                for k, g in self.gradients(*batches[b]).items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.01 * (g**2 - square[k])
                    pace = rate * (1 - done / rounds) / (1 - 0.9**step)
                    self.weights[k] -= pace * mean[k] / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page, which of its blocks belong to the article; pages of like length go together."""
        order, found, start = sorted(range(len(pages)), key=lambda i: len(pages[i])), [np.zeros(0, bool)] * len(pages), 0
        while start < len(order):
            end = start + 1
            while end < len(order) and (end + 1 - start) * len(pages[order[end]]) <= 8192:
                end += 1
            some = order[start:end]
            if longest := len(pages[some[-1]]):
                x, real, _ = padded([(pages[i], np.zeros(len(pages[i]))) for i in some])
                scores, _ = self.forward(x, real)
                for i, row in zip(some, scores[:, :longest]):
                    found[i] = row[: len(pages[i])] > 0
            start = end
        return found


def padded(pages: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    longest = max(len(x) for x, _ in pages)
    x, real, wanted = np.zeros((len(pages), longest, pages[0][0].shape[1])), np.zeros((len(pages), longest)), np.zeros((len(pages), longest))
    for i, (rows, labels) in enumerate(pages):
        x[i, : len(rows)], real[i, : len(rows)], wanted[i, : len(rows)] = rows, 1, labels
    return x, real, wanted


def marked_article(block: Block) -> bool:
    """Whether the markup itself says that a block is of the article."""
    named = {name for element in block.path for name in element}
    return bool(named & {"article", "main"}) and not named & NOT_ARTICLE


def element(name: str) -> tuple[str, ...]:
    return tuple(name.split("."))


def laid_out(articles: list[list[Block]], others: list[Block], draw: np.random.Generator) -> tuple[list[Block], list[bool]]:
    """A new page: an article in one of many wrappings, with other parts before, within and after it."""
    article = articles[draw.integers(len(articles))][:60]
    outer = (("html",), ("body",)) + ((("div", *filter(None, [str(draw.choice(["", "wrapper", "container", "page", "layout"]))])),) if draw.random() < 0.4 else ())
    wrapping = outer + (element(draw.choice(ARTICLES)),)
    leaves = [b.path[-1:] if b.path[-1][0] in LEAVES[0].split() or draw.random() < 0.7 else tuple((t,) for t in draw.choice(LEAVES[1:]).split()) for b in article]
    blocks = [Block(wrapping + leaf, b.text, b.linked) for leaf, b in zip(leaves, article)]
    labels = [True] * len(blocks)
    for _ in range(draw.integers(2, 8)):
        name = element(draw.choice(OTHERS))
        prose = draw.random() < 0.5
        source = articles[draw.integers(len(articles))] if prose else others
        some = [source[draw.integers(len(source))] for _ in range(draw.integers(1, 5))]
        inside = draw.random() < 0.2
        at = int(draw.integers(len(blocks) + 1)) if inside else int(draw.choice([0, len(blocks)]))
        within = (wrapping if inside else outer) + (name,)
        leaf = ((str(draw.choice(["p", "li", "div", "h3"])),),) if draw.random() < 0.6 else ()
        blocks[at:at] = [Block(within + leaf, b.text, b.linked) for b in some]
        labels[at:at] = [False] * len(some)
    return blocks, labels


def train_labeller(pages: DataFrame, html: str = "html") -> Labeller | None:
    """A labeller trained on at most ``SAMPLE`` pages; None if none of them has text."""
    texts = pages.where(F.length(html) <= SAMPLE_CHARS).select(F.col(html).alias("html"), F.xxhash64(html).alias("drawn"))
    drawn = [r["drawn"] for r in texts.select("drawn").distinct().orderBy("drawn").limit(SAMPLE).collect()]
    rows = texts.where(F.col("drawn").isin(drawn)).groupBy("drawn").agg(F.min("html").alias("html")).collect()  # only these pages reach the driver
    read = [blocks for row in sorted(rows) if (blocks := read_blocks(row["html"]))]
    if not read:
        return None
    marked = [(blocks, [marked_article(b) for b in blocks]) for blocks in read]
    marked = [(blocks, labels) for blocks, labels in marked if any(labels)]
    articles = [[b for b, own in zip(*page) if own] for page in marked] or [[b for b in blocks if b.path] or blocks for blocks in read]
    articles = [[b if b.path else b._replace(path=(("p",),)) for b in article] for article in articles]
    others = [b for page in marked for b, own in zip(*page) if not own] or articles[0]
    draw = np.random.default_rng(5)
    made = [laid_out(articles, others, draw) for _ in range(3 * SAMPLE)]
    labeller = Labeller(PATH_SIZE + WORD_SIZE + 4)
    labeller.train([(features(blocks[:200]), np.array(labels[:200], float)) for blocks, labels in marked + made])
    return labeller


def extract_text(pages: DataFrame, labeller: Labeller | None, keys: list[str], html: str = "html") -> DataFrame:
    """``keys`` of each page and the ``text`` of its article: its blocks, joined by an empty line.

    The whole page is read. Pages that are null, empty or without an article have an empty text. Repeated
    rows give repeated results; other columns are ignored.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                some = batch.iloc[start : start + 500]
                read = [read_blocks(page) for page in some["__html"]]
                labels = labeller.label([features(blocks) for blocks in read]) if labeller else [[]] * len(read)
                text = ["\n\n".join(b.text for b, own in zip(blocks, found) if own) for blocks, found in zip(read, labels)]
                yield some[keys].assign(text=text)

    narrow = pages.select(*keys, F.col(html).alias("__html"))
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in narrow.schema[: len(keys)])
    return narrow.mapInPandas(run, f"{types}, text string")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, root, "pages")
    found = extract_text(pages, train_labeller(pages), ["page_id", "url"])
    return found.withColumn("n_chars", F.length("text").cast("long"))
