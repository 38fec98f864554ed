"""The main text of web pages, by a recurrent network that labels their blocks.

A page is a sequence of blocks: runs of text between block-level tags. Whether
one belongs to the article depends on where it stands, what it says and what
is around it. Each block gets a vector of hashed names from its tag path, of
hashed words, and of its shape; a small bidirectional LSTM reads the whole
page's sequence and decides on every block with both sides in view.

The network is fitted on a bounded sample of the pages at hand. Where tags or
class names say plainly what a block is, they are its label. As pages of one
site may lack most kinds of side matter, blocks of all kinds are put into the
sample, filled with words of other pages.
"""

from __future__ import annotations

import html
import random
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The most pages that the network is fitted on.
SAMPLE = 400
PATH_SIZE, WORD_SIZE, SHAPE_SIZE, CELLS = 32, 8, 4, 12
WIDTH = PATH_SIZE + WORD_SIZE + SHAPE_SIZE

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>""", re.DOTALL)
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: Elements whose content is no text of the page.
SILENT = frozenset("script style noscript template svg math iframe object canvas head title textarea select option button".split())
#: Of these, the content isn't markup either.
RAW = frozenset("script style textarea title iframe noscript".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong"
    " sub sup time tt u var wbr".split()
)
#: A new one of these ends an open one of the same group.
CLOSING = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th")}

#: Names in tags, classes and ids that mark side matter, and those that mark an article.
ASIDE = frozenset(
    "nav menu navbar navigation breadcrumb breadcrumbs header masthead footer aside sidebar ad ads advert advertisement adverts banner"
    " sponsored promo cookie cookies consent notice notices alert popup modal newsletter subscribe form search login signup share"
    " social related recommended comment comments reply replies disqus pagination pager copyright legal widget toolbar".split()
)
MAIN = frozenset("article main content post entry story body-text article-body post-body".split())

Block = tuple[tuple[str, ...], str]


class Element:
    """An open tag with its names, and how much text it holds if they say article."""

    def __init__(self, tag: str, names: list[str]):
        self.tag, self.size = tag, 0
        self.names = (tag,) if tag in ("html", "body") else (tag, *names)
        self.is_main = told(self.names) == 1


def _clear_holders(articles: list[tuple[Element, list[Element]]]) -> None:
    """Take the names of side matter from elements around the article.

    A class like "has-sidebar" there tells what else is on the page. The
    article is the largest element named so; small ones can be teasers or
    comments, whose holders keep their names.
    """
    largest = max((element.size for element, _ in articles), default=0)
    for element, around in articles:
        if 2 * element.size >= largest > 0:
            for holder in around:
                holder.names = (holder.tag, *(name for name in holder.names[1:] if name not in ASIDE))


def blocks(page: str) -> list[Block]:
    """The names on the tag path and the text of each block, in page order."""
    found: list[tuple[list[Element], str]] = []
    articles: list[tuple[Element, list[Element]]] = []
    stack: list[Element] = []
    text: list[str] = []
    silent = end = 0

    def close_block() -> None:
        words = " ".join(html.unescape("".join(text)).split())
        if words:
            found.append((stack[:], words))
            for element in stack:
                element.size += len(words)
        text.clear()

    def leave(depth: int) -> None:
        nonlocal silent
        silent -= sum(element.tag in SILENT for element in stack[depth:])
        del stack[depth:]

    at = 0
    while m := TAG.search(page, at):
        if not silent:
            text.append(page[end : m.start()])
        at = end = m.end()
        if m[2] is None:
            continue
        tag = m[2].lower()
        if tag not in INLINE and not silent:
            close_block()
        elif tag == "br":
            text.append(" ")
        if m[1]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i].tag == tag), None)
            if depth is not None and (tag not in INLINE or depth == len(stack) - 1):
                leave(depth)
            continue
        if tag in EMPTY or tag in INLINE:
            continue
        if tag in CLOSING and stack and stack[-1].tag in CLOSING[tag]:
            leave(len(stack) - 1)
        if tag in RAW:
            over = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(page, at)
            at = end = over.end() if over else len(page)
            continue
        own = [name for m in NAMES.finditer(m[3]) for name in re.split(r"[\s_]+", (m[1] or m[2] or m[3] or "").lower()) if name]
        own += [part for name in own if "-" in name for part in name.split("-")]
        element = Element(tag, own)
        if element.is_main:
            articles.append((element, stack[:]))
        stack.append(element)
        silent += tag in SILENT
    if not silent:
        text.append(page[end:])
        close_block()
    _clear_holders(articles)
    return [(tuple(name for element in path for name in element.names), words) for path, words in found]


def told(path: tuple[str, ...]) -> float:
    """1 if the names say article, 0 if side matter, NaN if nothing."""
    if not ASIDE.isdisjoint(path):
        return 0.0
    return 1.0 if not MAIN.isdisjoint(path) else np.nan


def _vectors(size: int) -> np.ndarray:
    return np.random.default_rng(size).normal(size=(4096, size)) / np.sqrt(size)


PATH_VECTORS, WORD_VECTORS = _vectors(PATH_SIZE), _vectors(WORD_SIZE)


def _hashed(names: list[str] | tuple[str, ...]) -> list[int]:
    return [zlib.crc32(name.encode("utf-8", "replace")) & 4095 for name in names]


def block_vectors(page: list[Block]) -> np.ndarray:
    """One row per block: where it stands, what it says and its shape."""
    rows = np.zeros((len(page), WIDTH))
    for i, (path, text) in enumerate(page):
        words = text.split(" ")
        rows[i, :PATH_SIZE] = PATH_VECTORS[_hashed(sorted(set(path)))].sum(0)
        rows[i, PATH_SIZE:-SHAPE_SIZE] = WORD_VECTORS[_hashed(words)].mean(0)
        rows[i, -SHAPE_SIZE:] = (np.log1p(len(words)) / 4, len(text) / len(words) / 8, i / len(page), text[-1] in ".!?")
    return rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(time, page, value) with zeros after a page's end, and which places are real."""
    longest = max(map(len, pages))
    table, real = np.zeros((longest, len(pages), WIDTH)), np.zeros((longest, len(pages)), bool)
    for i, page in enumerate(pages):
        table[: len(page), i], real[: len(page), i] = page, True
    return table, real


def _read(x: np.ndarray, real: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, list]:
    """Run one LSTM along the sequences; past a page's end its state stands still."""
    steps, n, _ = x.shape
    h, c = np.zeros((n, CELLS)), np.zeros((n, CELLS))
    out, kept = np.zeros((steps, n, CELLS)), []
    inputs = x @ w[:WIDTH] + w[-1]
    for t in range(steps):
        gates = inputs[t] + h @ w[WIDTH:-1]
        i, f, o = (_sigmoid(gates[:, k * CELLS : (k + 1) * CELLS]) for k in range(3))
        g, on = np.tanh(gates[:, 3 * CELLS :]), real[t][:, None]
        new = f * c + i * g
        kept.append((h, c, i, f, o, g, new, on))
        h, c = np.where(on, o * np.tanh(new), h), np.where(on, new, c)
        out[t] = h
    return out, kept


def _slopes(x: np.ndarray, kept: list, dout: np.ndarray, w: np.ndarray) -> np.ndarray:
    """The gradient of the weights, back through time."""
    dw, dh, dc = np.zeros_like(w), np.zeros_like(dout[0]), np.zeros_like(dout[0])
    for t in range(len(kept) - 1, -1, -1):
        before, c, i, f, o, g, new, on = kept[t]
        dh = dh + dout[t]
        squashed = np.tanh(new)
        here, dnew = np.where(on, dh, 0), np.where(on, dc, 0)
        dnew = dnew + here * o * (1 - squashed**2)
        dgates = np.hstack([dnew * g * i * (1 - i), dnew * c * f * (1 - f), here * squashed * o * (1 - o), dnew * i * (1 - g**2)])
        dw[:WIDTH] += x[t].T @ dgates
        dw[WIDTH:-1] += before.T @ dgates
        dw[-1] += dgates.sum(0)
        dh, dc = np.where(on, 0, dh) + dgates @ w[WIDTH:-1].T, np.where(on, dnew * f, dc)
    return dw


def _backwards(table: np.ndarray, real: np.ndarray) -> np.ndarray:
    """Each sequence turned round, its padding left at the end."""
    length = real.sum(0)
    steps = np.arange(len(table))[:, None]
    return np.take_along_axis(table, np.where(real, length - 1 - steps, steps)[:, :, None], axis=0)


@dataclass
class Labeller:
    """The weights of both reading directions and of the decision."""

    forth: np.ndarray
    back: np.ndarray
    decide: np.ndarray

    def odds(self, x: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, tuple]:
        """The log-odds that each block belongs to the article, and what the gradient needs."""
        ahead, kept = _read(x, real, self.forth)
        turned = _backwards(x, real)
        behind, kept_back = _read(turned, real, self.back)
        both = np.concatenate([ahead, _backwards(behind, real), x, np.ones((*real.shape, 1))], axis=2)
        return both @ self.decide, (both, kept, turned, kept_back)

    def chosen(self, pages: list[list[Block]]) -> list[np.ndarray]:
        """Which blocks of each page belong to the article."""
        result = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i, page in enumerate(pages) if page), key=lambda i: len(pages[i]))
        while order:
            size = max(1, min(128, 20_000 // len(pages[order[-1]])))
            group, order = order[-size:], order[:-size]
            odds, _ = self.odds(*_padded([block_vectors(pages[i]) for i in group]))
            for column, i in enumerate(group):
                result[i] = odds[: len(pages[i]), column] > 0
        return result


def _varied(page: list[Block], words: list[str], rng: random.Random) -> list[Block]:
    """A page with side matter of other kinds, and its article under another name."""
    fill = lambda n: " ".join(rng.choice(words) for _ in range(rng.randint(1, n)))
    inside = [i for i, (path, _) in enumerate(page) if told(path) == 1]
    new = rng.choice([("article",), ("main",), ("div", "content"), ("div", "post"), ("main", "article"), ("div", "entry-content", "entry", "content")])
    result = []
    for path, text in page:
        if told(path) == 1:
            path = tuple(p for name in path for p in (new if name == "article" else (name,)))
        result.append((path, text))
    for kind in rng.sample(sorted(ASIDE), 6):
        holder = rng.choice([("div", kind), ("section", kind), (kind,), ("ul", kind, "li"), ("div", kind, "p")])
        at = rng.randint(0, len(result))
        within = inside and inside[0] < at <= inside[-1]
        path = ("html", "body", *(new if within else ()), *holder)
        result[at:at] = [(path, fill(60)) for _ in range(rng.randint(1, 4))]
    return result


def fitted(pages: list[str], rounds: int = 250, seed: int = 7) -> Labeller:
    """Fit the network on sample pages, with Adam on the cross-entropy of labelled blocks."""
    rng, noise = random.Random(seed), np.random.default_rng(seed)
    scale = lambda *shape: noise.normal(size=shape) * 0.2
    model = Labeller(scale(WIDTH + CELLS + 1, 4 * CELLS), scale(WIDTH + CELLS + 1, 4 * CELLS), scale(2 * CELLS + WIDTH + 1))
    parsed = [page for page in map(blocks, pages) if page] or [[(("html", "body", "article", "p"), "text")]]
    words = [w for page in parsed for _, text in page for w in text.split(" ")[:20]]
    weights = [model.forth, model.back, model.decide]
    speed, moment = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, rounds + 1):
        # stretches of up to 60 blocks keep a training step small; whole pages are labelled
        batch = []
        for page in rng.choices(parsed, k=24):
            page = _varied(page, words, rng)
            start = rng.randint(0, max(0, len(page) - 60))
            batch.append(page[start : start + 60])
        x, real = _padded([block_vectors(page) for page in batch])
        label = np.full(real.shape, np.nan)
        for i, page in enumerate(batch):
            label[: len(page), i] = [told(path) for path, _ in page]
        known = real & ~np.isnan(label)
        odds, (both, kept, turned, kept_back) = model.odds(x, real)
        slope = np.where(known, _sigmoid(odds) - np.nan_to_num(label), 0) / max(1, known.sum())
        through = slope[:, :, None] * model.decide
        grads = [
            _slopes(x, kept, through[:, :, :CELLS], model.forth),
            _slopes(turned, kept_back, _backwards(through[:, :, CELLS : 2 * CELLS], real), model.back),
            np.einsum("tnk,tn->k", both, slope),
        ]
        for w, g, v, s in zip(weights, grads, speed, moment, strict=True):
            v += 0.1 * (g - v)
            s += 0.01 * (g**2 - s)
            w -= 0.02 * (v / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return model


def text_batches(model: Labeller) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Replace the HTML in the last column by the page's main text."""

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                pages = [blocks(page.as_py() or "") for page in part.column(part.num_columns - 1)]
                texts = ["\n".join(text for (_, text), keep in zip(page, chosen, strict=True) if keep)
                         for page, chosen in zip(pages, model.chosen(pages), strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.string())], [*part.schema.names[:-1], "text"])

    return extracted


def sample_pages(rows: DataFrame) -> list[str]:
    """The ``html`` of up to ``SAMPLE`` different pages, by the order of a hash; copies count once."""
    hashed = rows.where("html is not null").select(F.xxhash64("html").alias("hash"), "html")
    chosen = [row["hash"] for row in hashed.select("hash").distinct().orderBy("hash").limit(SAMPLE).collect()]
    if not chosen:
        return []
    # copies are merged before they leave their task
    found = hashed.where(F.col("hash") <= chosen[-1]).groupBy("hash").agg(F.min("html").alias("html")).orderBy("hash")
    return [row["html"] for row in found.toLocalIterator()]


def main_text(pages: DataFrame, keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The ``keep`` columns and ``text``, the article of each whole ``html``.

    Its blocks follow each other in page order, one line each, with character
    references decoded and white space made single spaces. A null or empty
    page, or one without an article, has an empty text. One row per input row.
    """
    rows = pages.select(*keep, F.col("html").cast("string").alias("html"))
    model = fitted(sample_pages(rows))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(text_batches(model), f"{kept}, text string")
