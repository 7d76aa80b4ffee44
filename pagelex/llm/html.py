"""The main text of web pages, chosen block by block.

A page is cut into *blocks*: runs of text between tags that end a line. Each
block has a path, the tags around it with the words of their class, id and role.
A recurrent network reads the blocks of a whole page in both directions and
labels each as main text or not, so a block is judged by its path, its words and
what stands before and after it.

Pages carry no labels, but many name their parts: ``<article>`` and ``<main>``
hold the text, ``<nav>``, ``<footer>`` and others do not. Blocks of a bounded
sample of such pages are the training material. They are put together to pages
of many layouts, in which parts are named by tags or only by usual class names,
and in which adverts, forms and comments also stand inside the article.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelex.llm.nets import Adam, Lstm, sigmoid
from pagelex.llm.workers import prepare, slices

#: Buckets and length of the vectors of path words and text words.
BUCKETS, VECTOR, STATE = 4096, 12, 12
#: Pages to learn from, at most, and pages made from their blocks.
MAX_PAGES, MADE_PAGES = 200, 1500

#: Words of a block that training looks at, from a random place on. Longer blocks count as this long.
SEEN_WORDS = 60

#: How web pages name their parts: tags, and usual words of classes and ids.
MAIN = (("article", "main"), ("article", "content", "post", "entry", "story", "main", "body", "text"))
OTHERS = {
    "menu": (("nav",), ("nav", "menu", "navbar", "navigation", "breadcrumb", "breadcrumbs", "tabs", "toc")),
    "header": (("header",), ("header", "masthead", "topbar", "top", "logo")),
    "footer": (("footer",), ("footer", "copyright", "legal", "bottom", "imprint")),
    "sidebar": (("aside",), ("sidebar", "aside", "widget", "related", "recommended", "trending", "share", "social")),
    "notice": ((), ("notice", "cookie", "cookies", "consent", "banner", "alert", "popup", "modal", "gdpr")),
    "advert": ((), ("ad", "ads", "advert", "advertisement", "sponsor", "sponsored", "promo", "promotion")),
    "form": (("form",), ("form", "newsletter", "subscribe", "signup", "login", "search")),
    "comments": ((), ("comments", "comment", "replies", "reply", "respond", "discussion", "disqus")),
}

#: Tags that don't end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr "
                   "math maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms "
                   "mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics".split())
#: Tags without an end tag, and tags whose contents are no text of the page.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head script style noscript template textarea select option button iframe object title".split())
#: Tags that a head may hold; any other one ends it, as does text.
IN_HEAD = frozenset("base link meta noframes noscript script style template title".split())
#: A tag of each of these kinds ends an open one of its own kind; any ends an open paragraph.
CLOSED_BY_NEXT = frozenset("p li dt dd tr td th".split())

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>", re.S)
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
WORDS = re.compile(r"[a-z]+|[0-9]+")
RAW = {tag: re.compile(rf"</{tag}\s*>|\Z", re.I) for tag in ("script", "style", "textarea", "title")}
#: Drawings and notes on formulas: parts of a line whose contents are no text of the page.
UNREAD = {tag: re.compile(rf"<(/?){tag}(?=[\s/>])[^>]*?(/?)>", re.I) for tag in ("svg", "annotation", "annotation-xml")}
#: Where one without an end tag ends.
BREAKS_OUT = re.compile(r"</?(?:p|div|h[1-6]|ul|ol|li|dl|table|pre|blockquote|body|span|img|article|main|section)[\s/>]|\Z", re.I)

Block = tuple[tuple[str, ...], str]


def _after(tag: str, page: str, at: int) -> int:
    """Where the element ``tag``, whose contents start at ``at``, ends."""
    depth = 1
    for found in UNREAD[tag].finditer(page, at):
        depth += -1 if found[1] else not found[2]
        if not depth:
            return found.end()
    return BREAKS_OUT.search(page, at).start()


def blocks(page: str | None) -> list[Block]:
    """(path, text) of each block with text. In the text, character references
    are decoded and white space is one space."""
    out, path, parts, at, page = [], [("", ())], [], 0, page or ""

    def flush() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text and path[-1][0] == "head":
            path.pop()
        if text and not any(tag in HIDDEN for tag, _ in path):
            out.append((tuple(name for _, names in path for name in names), text))

    while at < len(page):
        found = TAG.search(page, at)
        parts.append(page[at:found.start() if found else len(page)])
        if not found:
            break
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if tag in UNREAD:
            if not found[1] and not found[3].endswith("/"):
                at = _after(tag, page, at)
            continue
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            continue
        flush()
        if found[1]:
            # Close up to the matching tag; an end without a start closes nothing.
            depth = next((i for i in range(len(path) - 1, 0, -1) if path[i][0] == tag), None)
            if depth:
                del path[depth:]
            continue
        if path[-1][0] == "head" and tag not in IN_HEAD:
            path.pop()
        if tag in EMPTY:
            continue
        if tag in RAW:
            at = RAW[tag].search(page, at).end()
            continue
        if path[-1][0] == "p" or tag in CLOSED_BY_NEXT and path[-1][0] == tag:
            path.pop()
        named = NAMES.findall(found[3])
        path.append((tag, (f"<{tag}>", *WORDS.findall(" ".join(named).lower()))))
    flush()
    return out


def _bucket(word: str) -> int:
    return zlib.crc32(word.encode()) % BUCKETS


class Pages:
    """Blocks of several pages as numbers: buckets of path words and of text
    words, and each block's page and place in it."""

    def __init__(self, pages: list[list[Block]], cache: dict[str, int]):
        def numbers(words: list[str]) -> list[int]:
            for w in words:
                if w not in cache:
                    cache[w] = _bucket(w)
            return [cache[w] for w in words]

        found = [(numbers(["/".join(path[-2:]), *path]), numbers(text.lower().split())) for page in pages for path, text in page]
        self.paths, self.texts = ([np.array([n for b in found for n in b[side]], np.int64), np.array([len(b[side]) for b in found], np.int64)]
                                  for side in (0, 1))
        self.sizes = np.array([len(p) for p in pages], np.int64)
        self.page = np.repeat(np.arange(len(pages)), self.sizes)
        self.place = np.arange(len(found)) - (np.cumsum(self.sizes) - self.sizes)[self.page]


def _features(pages: Pages, weights: dict) -> np.ndarray:
    """Mean vectors of path and text words, and the length, of each block."""
    means = [np.add.reduceat(weights[name][ids], np.cumsum(sizes) - sizes) / sizes[:, None]
             for name, (ids, sizes) in (("paths", pages.paths), ("texts", pages.texts))]
    return np.concatenate((*means, np.log1p(np.minimum(pages.texts[1], SEEN_WORDS))[:, None] / 5), 1).astype(np.float32)


def _states(inputs: np.ndarray, pages: Pages, weights: dict, keep: bool = False):
    """States of both directions for each block. Going back, every page starts
    at its own last block."""
    steps, half = int(pages.sizes.max()), inputs.shape[1] // 2
    places = (pages.place, pages.sizes[pages.page] - 1 - pages.place)
    cells, states = (Lstm(), Lstm()), []
    for side, (cell, place) in enumerate(zip(cells, places)):
        grid = np.zeros((steps, len(pages.sizes), half), np.float32)
        grid[place, pages.page] = inputs[:, side * half:(side + 1) * half]
        states.append(cell.forward(grid, weights[f"cell{side}"], keep)[place, pages.page])
    return np.concatenate(states, 1), cells, places


def label(pages: Pages, weights: dict) -> np.ndarray:
    """For each block, how likely it is main text."""
    states, _, _ = _states(_features(pages, weights) @ weights["project"] + weights["gates"], pages, weights)
    return sigmoid(states @ weights["out"] + weights["bias"][0])


def _part(block: Block) -> str | None:
    """The part of the page that a block's path names: ``main`` or another."""
    found = "main" if set(block[0]) & {"<article>", "<main>"} else None
    for name, (tags, words) in OTHERS.items():
        if set(block[0]) & {f"<{t}>" for t in tags} or set(block[0][2:]) & set(words) - {"top", "bottom"}:
            return name
    return found


def make_pages(samples: list[list[Block]], number: int, random: np.random.Generator) -> tuple[list[list[Block]], np.ndarray]:
    """Pages of many layouts made from the blocks of real ones, with labels."""
    texts: dict[str, list[Block]] = {}
    for block in (b for page in samples for b in page):
        words = block[1].split()
        start = random.integers(max(1, len(words) - SEEN_WORDS + 1))
        texts.setdefault(_part(block) or "", []).append((block[0], " ".join(words[start:start + SEEN_WORDS])))
    main = texts.pop("main", None)
    if not main:
        return [], np.zeros(0)
    rest = [b for found in texts.values() for b in found] or main

    def pick(options):
        return options[random.integers(len(options))]

    def named(kind: tuple, around: tuple[str, ...]) -> tuple[str, ...]:
        tags, words = kind
        if tags and random.random() < 0.5:
            return (*around, f"<{pick(tags)}>", *((pick(words),) if random.random() < 0.3 else ()))
        return (*around, f"<{pick(('div', 'section', 'div', 'ul'))}>", *(pick(words) for _ in range(random.integers(1, 3))))

    pages, labels = [], []
    for _ in range(number):
        page: list[tuple[Block, int]] = []
        outer = ("<html>", "<body>", *(("<div>", pick(("wrapper", "page", "container", "site"))) if random.random() < 0.4 else ()))

        def other(around: tuple[str, ...], names: list[str]) -> None:
            name = pick(names)
            path = named(OTHERS[name], around)
            for _ in range(random.integers(1, 7)):
                text = pick(texts.get(name) or rest if random.random() < 0.7 else main)[1]
                leaf = pick((("<p>",), ("<li>",), ("<ul>", "<li>"), (), ("<div>",), ("<h3>",)))
                page.append((((*path, *leaf), text), 0))

        for _ in range(random.integers(0, 4)):
            other(outer, ["menu", "header", "notice", "advert", "form", "sidebar"])
        path = named(MAIN, outer)
        for i in range(random.integers(1, 14)):
            leaf = ("<h1>",) if i == 0 else pick((("<p>",),) * 6 + (("<h2>",), ("<ul>", "<li>"), ("<blockquote>", "<p>"), ("<p>", "<p>"), ("<pre>",), ("<table>", "<tr>", "<td>"), ()))
            page.append((((*path, *leaf), pick(main if random.random() < 0.9 else rest)[1]), 1))
            if i and random.random() < 0.06:
                other(path, ["advert", "form", "sidebar", "notice", "menu"])
        if random.random() < 0.3:
            other(pick((path, outer)), ["comments"])
        for _ in range(random.integers(0, 4)):
            other(outer, ["footer", "sidebar", "comments", "form", "advert", "menu"])
        pages.append([b for b, _ in page])
        labels += [y for _, y in page]
    return pages, np.array(labels, np.float32)


def train(samples: list[list[Block]], made: int = MADE_PAGES, epochs: int = 4, batch: int = 25, seed: int = 3) -> dict:
    """Weights of the labeller. Without a page that names its main part, it is
    trained on nothing and takes every block for main text."""
    random = np.random.default_rng(seed)

    def normal(*shape: int, scale: float) -> np.ndarray:
        return random.normal(0, scale, shape).astype(np.float32)

    weights = {"paths": normal(BUCKETS, VECTOR, scale=0.3), "texts": normal(BUCKETS, VECTOR, scale=0.1),
               "project": normal(2 * VECTOR + 1, 8 * STATE, scale=0.3), "gates": np.zeros(8 * STATE, np.float32),
               "cell0": normal(STATE, 4 * STATE, scale=0.3), "cell1": normal(STATE, 4 * STATE, scale=0.3),
               "out": normal(2 * STATE, scale=0.3), "bias": np.zeros(1, np.float32)}
    pages, labels = make_pages(samples, made, random)
    if not pages:
        return weights | {"out": np.zeros(2 * STATE, np.float32), "bias": np.ones(1, np.float32)}
    adam, cache = Adam(weights, 0.01), {}
    ends = np.cumsum([len(p) for p in pages])
    for epoch in range(epochs):
        adam.rate = 0.01 * (1 - epoch / epochs)
        for start in range(0, len(pages), batch):
            part = Pages(pages[start:start + batch], cache)
            aim = labels[ends[start] - len(pages[start]):ends[min(start + batch, len(pages)) - 1]]
            features = _features(part, weights)
            states, cells, places = _states(features @ weights["project"] + weights["gates"], part, weights, keep=True)
            error = ((sigmoid(states @ weights["out"] + weights["bias"][0]) - aim) / len(aim)).astype(np.float32)
            gradients, inputs = {"out": error @ states, "bias": error.sum(keepdims=True)}, []
            for side, (cell, place) in enumerate(zip(cells, places)):
                grid = np.zeros((int(part.sizes.max()), len(part.sizes), STATE), np.float32)
                grid[place, part.page] = error[:, None] * weights["out"][side * STATE:(side + 1) * STATE]
                back, gradients[f"cell{side}"] = cell.backward(grid)
                inputs.append(back[place, part.page])
            d = np.concatenate(inputs, 1)
            gradients |= {"project": features.T @ d, "gates": d.sum(0)}
            d = d @ weights["project"].T
            for i, (name, (ids, sizes)) in enumerate((("paths", part.paths), ("texts", part.texts))):
                own = d[:, i * VECTOR:(i + 1) * VECTOR] / sizes[:, None]
                spread = np.repeat(own, sizes, 0)
                gradients[name] = np.stack([np.bincount(ids, spread[:, k], BUCKETS) for k in range(VECTOR)], 1).astype(np.float32)
            adam.step(gradients)
    return weights


def main_texts(pages: list[str | None], weights: dict, cache: dict[str, int]) -> list[str]:
    """The main text of each page: its blocks joined by an empty line."""
    cut = [blocks(p) for p in pages]
    texts = [""] * len(pages)
    # Pages with similar numbers of blocks are read together.
    order = sorted((i for i, page in enumerate(cut) if page), key=lambda i: len(cut[i]))
    while order:
        rows = max(1, 20_000 // len(cut[order[-1]]))
        group, order = order[-rows:], order[:-rows]
        kept = iter(label(Pages([cut[i] for i in group], cache), weights) >= 0.5)
        for i in group:
            texts[i] = "\n\n".join([text for _, text in cut[i] if next(kept)])
    return texts


def extract(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages``.

    Null and empty pages, and pages without main text, have an empty text.
    Repeated rows stay. At most ``max_pages`` pages, drawn by a hash of their
    id, are brought to one process for training.
    """
    spark = pages.sparkSession
    prepare(spark)
    drawn = (pages.where(F.col("html").rlike("(?i)<(article|main)[ >]")).select("page_id")
             .orderBy(F.xxhash64("page_id"), "page_id").limit(max_pages).distinct())
    # ``max_pages`` ids at most, so they may go to every task.
    sample = pages.select("page_id", "html").join(F.broadcast(drawn), "page_id").dropDuplicates(["page_id"]).orderBy("page_id").collect()
    weights = spark.sparkContext.broadcast(train([blocks(r["html"]) for r in sample]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache: dict[str, int] = {}
        for batch in batches:
            for part in slices(batch, "html", 2 << 20):
                texts = main_texts(part.column("html").to_pylist(), weights.value, cache)
                if len(cache) > 500_000:
                    cache.clear()
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
                                                  pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return (pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").alias("html"))
            .mapInArrow(read, "page_id bigint, url string, text string, n_chars bigint"))
