"""Extract the main text of web pages with a recurrent block labeller.

A page becomes its sequence of text blocks.  Each block is described by a vector of its tag path (elements with
their class and id words), a vector of its hashed words, and its length.  A bidirectional LSTM in numpy reads the
whole sequence and decides for every block whether it belongs to the article.

The network is trained when a job starts, on pages composed at random from common layouts whose labels are known.

NULL, empty and text-free pages give an empty text.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agentlend.llm.text_hash import word_hashes

# A page may leave out </head>, so what a head can hold is skipped element by element, never the head as a whole.
# Self-closed elements hold nothing.
_TOKEN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<(?:script|style|title|iframe|svg)(?![\w:-])[^>]*+(?<=/)>"
    r"|<title(?![\w:-])[^>]*+>.*?(?:</title\s*>|(?=</head\s*>)|\Z)"
    r"|<(script|style|noscript|template|textarea|iframe|svg|select)(?![\w:-])[^>]*+>(?:.*?</\1\s*>|.*?(?=</head\s*>)|.*)"
    r"|<(/?)([a-zA-Z][\w:-]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[!?/][^>]*+>",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_ONE_LEVEL = frozenset("p li dt dd option tr td th h1 h2 h3 h4 h5 h6".split())

PATH, WORDS = 112, 24
INPUTS = PATH + WORDS + 3
HIDDEN = 24


@lru_cache(maxsize=50_000)
def _element(element: str) -> np.ndarray:
    """The hashed tag and names of one element."""
    out = np.zeros(PATH // 2, np.float32)
    tag, *names = re.split(r"[\s_-]+", element)
    for token in (tag, *("." + n for n in names if n)):
        code = zlib.crc32(token.encode())
        out[code % len(out)] += 1 if code >> 16 & 1 else -1
        out[(code >> 8) % len(out)] += 1 if code >> 17 & 1 else -1
    return out


class _Path:
    """The open elements of a page: for each its name, its own hashes, and their sum from the root."""

    def __init__(self):
        self.stack: list[tuple[str, np.ndarray, np.ndarray]] = []
        self.places: dict[str, list[int]] = {}  # where each name is open
        self.vector: np.ndarray | None = None

    def enter(self, name: str, names: str) -> None:
        own = _element(f"{name} {names}".rstrip())
        self.places.setdefault(name, []).append(len(self.stack))
        self.stack.append((name, own, own + self.stack[-1][2] if self.stack else own))
        self.vector = None

    def leave(self, name: str, innermost: bool = False) -> None:
        """Close the last open element of that name and all in it; with ``innermost`` only if it holds no other."""
        places = self.places.get(name)
        if places and (not innermost or places[-1] == len(self.stack) - 1):
            last = places[-1]
            while len(self.stack) > last:
                self.places[self.stack.pop()[0]].pop()
            self.vector = None

    def features(self) -> np.ndarray:
        """Elements and names of the whole path in the first half, of its two innermost elements in the second."""
        if self.vector is None:
            inner = [own for _, own, _ in self.stack[-2:]] or [_element("")]
            self.vector = np.clip(np.concatenate([self.stack[-1][2] if self.stack else inner[0], sum(inner)]), -2, 2)
        return self.vector


def blocks(page: str) -> tuple[list[str], list[np.ndarray]]:
    """The page's text blocks in order, and the features of each one's tag path."""
    texts, paths, path, parts, at = [], [], _Path(), [], 0

    def close() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            texts.append(text)
            paths.append(path.features())
        parts.clear()

    for m in _TOKEN.finditer(page):
        parts.append(page[at : m.start()])
        at = m.end()
        name = (m[3] or "").lower()
        if name in ("", "html", "head", "body"):
            continue
        if name in _INLINE:
            if name == "br":
                parts.append(" ")
            continue
        close()
        if m[2]:
            path.leave(name)
        elif name not in _VOID:
            if name in _ONE_LEVEL:
                path.leave(name, innermost=True)  # the next paragraph, item or cell ends the one before
            path.enter(name, " ".join("".join(n) for n in _NAMES.findall(m[4])).lower() if m[4] else "")
    parts.append(page[at:])
    close()
    return texts, paths


def _vectors(texts: list[str], paths: list[np.ndarray]) -> np.ndarray:
    """Input rows of the network, one per block."""
    out = np.zeros((len(texts), INPUTS), np.float32)
    if paths:
        out[:, :PATH] = paths
    for first, words, bounds in word_hashes(pa.array(texts, pa.large_string()), lower=True):
        n = len(bounds) - 1
        sizes = np.diff(bounds)
        place = np.repeat(np.arange(n), sizes) * WORDS + (words % np.uint64(WORDS)).astype(np.int64)
        counts = np.bincount(place, minlength=n * WORDS).reshape(n, WORDS)
        rows = out[first : first + n]
        rows[:, PATH:-3] = counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1)
        rows[:, -3], rows[:, -2] = np.log1p(sizes) / 3, sizes < 4
    out[:, -1] = 1
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _run(x: np.ndarray, w: np.ndarray, learning: bool = False) -> tuple[np.ndarray, list]:
    """One LSTM over (steps, batch, inputs): the outputs, and when learning what the backward pass needs."""
    fixed = x @ w[:INPUTS]
    h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
    out, kept = np.empty((len(x), x.shape[1], HIDDEN), np.float32), []
    for t in range(len(x)):
        z = fixed[t] + h @ w[INPUTS:]
        gates, new = _sigmoid(z[:, : 3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN :])
        i, f, o = gates[:, :HIDDEN], gates[:, HIDDEN : 2 * HIDDEN], gates[:, 2 * HIDDEN :]
        before, last = c, h
        c = f * c + i * new
        h = o * np.tanh(c)
        out[t] = h
        if learning:
            kept.append((i, f, o, new, before, c, last))
    return out, kept


def _gradient(x: np.ndarray, w: np.ndarray, kept: list, error: np.ndarray) -> np.ndarray:
    """Gradient of the LSTM weights by back-propagation through time."""
    grad, dh, dc = np.zeros_like(w), 0.0, 0.0
    for t in range(len(x) - 1, -1, -1):
        i, f, o, new, before, c, last = kept[t]
        dh = error[t] + dh
        wave = np.tanh(c)
        dc = dc + dh * o * (1 - wave**2)
        dz = np.hstack([dc * new * i * (1 - i), dc * before * f * (1 - f), dh * wave * o * (1 - o), dc * i * (1 - new**2)])
        grad += np.vstack([x[t].T @ dz, last.T @ dz])
        dh, dc = dz @ w[INPUTS:].T, dc * f
    return grad


def _batch(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages side by side, padded at the end, and where real blocks are."""
    x = np.zeros((max(map(len, pages)), len(pages), INPUTS), np.float32)
    real = np.zeros(x.shape[:2], bool)
    for i, page in enumerate(pages):
        x[: len(page), i], real[: len(page), i] = page, True
    return x, real


def _reversed(x: np.ndarray, real: np.ndarray) -> np.ndarray:
    """Each page's own blocks in reverse order, its padding left at the end."""
    length = real.sum(axis=0)
    steps = np.arange(len(x))[:, None]
    return x[np.where(steps < length, length - 1 - steps, steps), np.arange(x.shape[1])]


Weights = tuple[np.ndarray, np.ndarray, np.ndarray]


def _labelled(pages: list[np.ndarray], weights: Weights) -> list[np.ndarray]:
    """For every block of every page, the log-odds that it belongs to the article."""
    x, real = _batch(pages)
    ahead, back = _run(x, weights[0])[0], _reversed(_run(_reversed(x, real), weights[1])[0], real)
    odds = np.concatenate([ahead, back], axis=2) @ weights[2][:-1] + weights[2][-1]
    return [odds[: len(page), i] for i, page in enumerate(pages)]


def train(pages: int = 1200, epochs: int = 6, seed: int = 1) -> Weights:
    """Fit the network with Adam on composed pages."""
    random = np.random.default_rng(seed)
    data = []
    for _ in range(pages):
        page, labels = compose(random)
        texts, paths = blocks(page)
        data.append((_vectors(texts, paths), np.array([labels[t] for t in texts], np.float32)))
    shapes = [(INPUTS + HIDDEN, 4 * HIDDEN)] * 2 + [(2 * HIDDEN + 1,)]
    w = [(random.normal(size=s) * 0.1).astype(np.float32) for s in shapes]
    m, v, step = [np.zeros_like(a) for a in w], [np.zeros_like(a) for a in w], 0
    for epoch in range(epochs):
        order = random.permutation(len(data))
        for first in range(0, len(order), 32):
            chosen = [data[i] for i in order[first : first + 32]]
            x, real = _batch([c[0] for c in chosen])
            y = np.zeros(real.shape, np.float32)
            for i, (_, label) in enumerate(chosen):
                y[: len(label), i] = label
            turned = _reversed(x, real)
            ahead, kept_ahead = _run(x, w[0], learning=True)
            back, kept_back = _run(turned, w[1], learning=True)
            both = np.concatenate([ahead, _reversed(back, real)], axis=2)
            error = np.where(real, _sigmoid(both @ w[2][:-1] + w[2][-1]) - y, 0) / real.sum()
            spread = error[..., None] * w[2][:-1]
            grads = [
                _gradient(x, w[0], kept_ahead, spread[..., :HIDDEN]),
                _gradient(turned, w[1], kept_back, _reversed(spread[..., HIDDEN:], real)),
                np.append(np.einsum("tb,tbh->h", error, both), error.sum()),
            ]
            step += 1
            for a, g, ma, va in zip(w, grads, m, v, strict=True):
                ma += 0.1 * (g - ma)
                va += 0.001 * (g * g - va)
                a -= 0.02 / (1 + epoch) * (ma / (1 - 0.9**step)) / (np.sqrt(va / (1 - 0.999**step)) + 1e-8)
    return tuple(w)


#: Class names and cue words of the parts around an article, for composed pages.
AROUND = {
    "nav": ("nav menu navbar breadcrumb navigation", "home about contact products news login next"),
    "header": ("header masthead banner topbar site", "welcome search logo sign in"),
    "footer": ("footer copyright legal bottom", "© copyright all rights reserved privacy terms imprint"),
    "aside": ("sidebar related widget recommended trending", "related articles popular read more share"),
    "ad": ("ad ads advert advertisement sponsored promo banner", "buy now sponsored offer sale discount"),
    "notice": ("notice cookie consent alert gdpr popup modal", "we use cookies accept settings agree"),
    "form": ("form newsletter subscribe signup search", "subscribe email enter your name submit password"),
    "comments": ("comments comment reply discussion responses disqus", "reply posted said comment ago thanks great"),
}
_TAGS = {"nav": "nav", "header": "header", "footer": "footer", "aside": "aside", "form": "form"}


def compose(random: np.random.Generator) -> tuple[str, dict[str, bool]]:
    """A page put together at random, and for each of its block texts whether it is article text."""
    labels: dict[str, bool] = {}
    pick = lambda options: options[random.integers(len(options))]

    def text(main: bool, cues: str = "", most: int = 60) -> str:
        n = 1 + int(random.integers(8 if random.random() < 0.4 else most))
        letters = random.integers(97, 123, size=(n, 7))
        words = ["".join(map(chr, row[: 1 + row[6] % 6])) for row in letters]
        if cues and random.random() < 0.7:
            words[random.integers(n)] = pick(cues.split())
        value = " ".join([*words, str(len(labels))])
        labels[value] = main
        return value

    def around(kind: str) -> str:
        names, cues = AROUND[kind]
        tag = _TAGS[kind] if kind in _TAGS and random.random() < 0.7 else pick(["div", "section", "div"])
        named = f' {pick(["class", "id"])}="{pick(names.split())}"' if tag in ("div", "section") or random.random() < 0.4 else ""
        inner = pick(["", "p", "li", "div", "p"])
        n = 1 + int(random.integers(6))
        body = "".join(f"<{inner}>{text(False, cues, 25)}</{inner}>" for _ in range(n)) if inner else text(False, cues, 25)
        return f"<{tag}{named}>{f'<ul>{body}</ul>' if inner == 'li' else body}</{tag}>"

    def article() -> str:
        out = [f"<h1>{text(True, most=12)}</h1>"] if random.random() < 0.8 else []
        for _ in range(1 + int(random.integers(14))):
            tag = pick(["p"] * 12 + ["h2", "h3", "li", "blockquote", "pre", "td", "figcaption", "div"])
            body = f"<{tag}>{text(True)}</{tag}>"
            out.append({"li": f"<ul>{body}</ul>", "td": f"<table><tr>{body}</tr></table>"}.get(tag, body))
            if random.random() < 0.1:
                out.append(around(pick(["ad", "aside", "form", "notice"])))
        if random.random() < 0.15:
            out.append(around("comments"))
        body = "".join(out)
        outer = pick(["article", "article", "main", "div"])
        named = f' {pick(["class", "id"])}="{pick("content post entry article main story body text".split())}"' if outer == "div" or random.random() < 0.3 else ""
        body = f"<{outer}{named}>{body}</{outer}>"
        return f"<main>{body}</main>" if outer != "main" and random.random() < 0.2 else body

    before = [k for k in ("header", "nav", "notice", "ad", "aside", "form") if random.random() < 0.4]
    after = [k for k in ("aside", "comments", "form", "ad", "notice", "nav", "footer") if random.random() < 0.4]
    middle = article() if random.random() < 0.97 else ""
    return "<html><body>" + "".join(map(around, before)) + middle + "".join(map(around, after)) + "</body></html>", labels


def main_text(pages: DataFrame, weights: Weights | None = None, page_id: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """page_id, url, text and n_chars of every page.  Blocks keep their order and are joined by line ends."""
    weights = train() if weights is None else weights

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                found = [blocks(p or "") for p in part.column("page").to_pylist()]
                rows = _vectors([t for f in found for t in f[0]], [p for f in found for p in f[1]])
                ends = np.cumsum([0, *(len(f[0]) for f in found)])
                texts = [""] * len(found)
                # Pages of like length go through the network together.
                order = [int(i) for i in np.argsort(np.diff(ends), kind="stable") if ends[i + 1] > ends[i]]
                while order:
                    longest = int(np.diff(ends)[order[-1]])
                    group = [order.pop() for _ in range(min(len(order), max(1, 20_000 // longest)))]
                    for i, odds in zip(group, _labelled([rows[ends[i] : ends[i + 1]] for i in group], weights), strict=True):
                        texts[i] = "\n".join(t for t, o in zip(found[i][0], odds, strict=True) if o > 0)
                yield pa.record_batch([part.column("id"), part.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    rows = pages.select(F.col(f"`{page_id}`").cast("long").alias("id"), F.col(f"`{url}`").alias("url"), F.col(f"`{page}`").alias("page"))
    found = rows.mapInArrow(extract, "page_id long, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))
