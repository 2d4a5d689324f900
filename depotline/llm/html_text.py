"""Main text of web pages, chosen block by block by a bidirectional LSTM.

A page is cut into its leaf blocks of text. The network reads them in page
order, each as hashed features of its tag path and of its words, and labels
every block with the whole page in view. It learns from pages that name their parts (article, menu,
footer, comments): the names are hidden from it in most of them, so that it also
knows such parts by their words, links and places where names tell nothing.
Practice pages, the corpus's own blocks laid out anew, add layouts it hasn't.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PATH_SLOTS, WORD_SLOTS, HIDDEN = 512, 256, 24
# Length, how the text ends, links, the page's title, other pages with the same text, and how the block stands to its neighbours.
SIGNS = 14
WIDTH = PATH_SLOTS + WORD_SLOTS + SIGNS

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^'\">])*)>"
    r"|<[!?][^>]*>"
    r"|(?P<text>[^<]+|<)",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_NAME = re.compile(r"[A-Za-z][a-z]*")
_TITLE = re.compile(r"<title\b[^>]*>([^<]*)", re.IGNORECASE)
# The head's end tag can be left out, and what it may hold is no text or stands in _UNREAD, so its tags bound nothing.
_VOID = frozenset("area base br col embed head hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
# Elements whose content is no text of the page.
_UNREAD = frozenset("button iframe noscript option select svg template title".split())
# Elements that a new one of the named kinds ends, if they are still open.
_ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


@dataclass(slots=True)
class Block:
    """A leaf block: its text, the tags, classes and ids of the elements around it, and its characters within links.

    ``inside`` numbers those elements in page order, so that neighbours show which they share. ``ends_linked`` tells
    whether the last words are a link.
    """

    text: str
    path: tuple[str, ...]
    linked: int = 0
    inside: tuple[int, ...] = ()
    ends_linked: bool = False


def leaf_blocks(page: str | None) -> list[Block]:
    """Blocks of text in page order, references decoded and white space closed up.

    Inline elements and line breaks don't end a block. What scripts, styles, the
    page's title, drawings and form controls hold is no text. Where such an
    element is never closed, only the words up to the next tag count as its own;
    scripts, styles and text areas then reach to the end of the page.
    """
    blocks: list[Block] = []
    opened: list[tuple[str, tuple[str, ...], int]] = []
    path: tuple[str, ...] = ()
    inside: tuple[int, ...] = ()
    parts: list[str] = []
    linked = 0
    unread = in_link = ends_linked = False
    # For each open unread element its place in ``opened`` and what to return to at its end tag.
    before: list[tuple[int, int, list[str], tuple[str, ...], tuple[int, ...], int, bool]] = []

    def close() -> None:
        nonlocal unread, linked
        if not unread and (text := " ".join(html.unescape("".join(parts)).split())):
            blocks.append(Block(text, path, linked, inside, ends_linked))
        parts.clear()
        linked = 0
        unread = False

    def leave(at: int) -> None:
        del opened[at:]
        while before and before[-1][0] >= at:
            before.pop()

    for number, token in enumerate(_TOKEN.finditer(page or "")):
        if token["text"]:
            if not parts:
                path = tuple(name for _, names, _ in opened for name in names)
                inside = tuple(at for _, _, at in opened)
            parts.append(token["text"])
            if token["text"].strip():
                ends_linked = in_link
                linked += len(token["text"].strip()) if in_link else 0
            continue
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag in _INLINE:
            if tag == "a":
                in_link = not token["end"] and "href" in token["attributes"].lower()
            if tag == "br":
                parts.append(" ")
            elif unread and token["end"]:
                close()
            continue
        if tag in _UNREAD and not token["end"]:
            if not token["attributes"].endswith("/"):
                if opened and opened[-1][0] in _ENDED_BY.get(tag, ()):
                    leave(len(opened) - 1)
                before.append((len(opened), len(blocks), parts[:], path, inside, linked, unread))
                close()
                opened.append((tag, (), number))
                unread = True
            continue
        close()
        if token["end"]:
            at = next((i for i in range(len(opened) - 1, -1, -1) if opened[i][0] == tag), None)
            if at is not None:
                if tag in _UNREAD:
                    _, count, parts, path, inside, linked, unread = next(held for held in reversed(before) if held[0] == at)
                    del blocks[count:]
                leave(at)
        elif tag not in _VOID and not token["attributes"].endswith("/"):
            if opened and (opened[-1][0] == "p" or opened[-1][0] in _ENDED_BY.get(tag, ())):
                leave(len(opened) - 1)
            names = [word.lower() for found in _ATTRIBUTE.findall(token["attributes"]) for word in _NAME.findall("".join(found))]
            opened.append((tag, (f"<{tag}>", *names), number))
    close()
    return blocks


def page_title(page: str | None) -> str:
    """What the page calls itself in its head; empty if it has no title."""
    found = _TITLE.search(page or "")
    return " ".join(html.unescape(found[1]).split()) if found else ""


def text_key(text: str) -> int:
    return zlib.crc32(text.encode())


def page_features(blocks: list[Block], title: str = "", familiar: dict[int, int] | None = None) -> np.ndarray:
    """One row per block: its hashed tag path, its hashed words and its signs.

    ``familiar`` tells by ``text_key`` on how many pages of a sample a text stands, for those on several.
    """
    familiar = familiar or {}
    out = np.zeros((len(blocks), WIDTH), dtype=np.float32)
    for row, block in zip(out, blocks, strict=True):
        for name in block.path:
            row[zlib.crc32(name.encode()) % PATH_SLOTS] = 1
        if block.path:
            row[zlib.crc32(("." + block.path[-1]).encode()) % PATH_SLOTS] = 1
        words = block.text.lower().split()
        slots = np.bincount([zlib.crc32(word.encode()) % WORD_SLOTS for word in words], minlength=WORD_SLOTS)
        row[PATH_SLOTS:-SIGNS] = slots / np.sqrt((slots * slots).sum())
        share = min(1.0, block.linked / len(block.text))
        row[-SIGNS:-5] = (
            np.log1p(len(words)) / 5, block.text[-1] in ".!?…", 1, share, share > 0.8, block.ends_linked,
            len(words) > 1 and block.text in title, np.log(familiar.get(text_key(block.text), 1)) / 2, len(block.inside) / 10,
        )
    # How many elements end and begin between a block and the one before it, and whether they are children of one element.
    for at, (earlier, later) in enumerate(zip(blocks, blocks[1:], strict=False), 1):
        shared = next((i for i, (a, b) in enumerate(zip(earlier.inside, later.inside, strict=False)) if a != b), min(len(earlier.inside), len(later.inside)))
        ended, begun = len(earlier.inside) - shared, len(later.inside) - shared
        out[at, -5:-2] = ended / 4, begun / 4, ended <= 1 and begun <= 1
        out[at - 1, -2:] = ended / 4, begun / 4
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _backwards(sizes: np.ndarray, steps: int) -> np.ndarray:
    """For each page, its own steps in reverse order, then the padding."""
    step = np.arange(steps)[:, None]
    return np.where(step < sizes, sizes - 1 - step, step)


class BlockLabeller:
    """A bidirectional LSTM over the blocks of pages, with one output per block."""

    def __init__(self, seed: int = 0):
        chance = np.random.default_rng(seed)
        self.familiar: dict[int, int] = {}
        self.weights = {}
        for side in ("left", "right"):
            self.weights[f"{side} in"] = chance.normal(0, 0.1, (WIDTH, 4 * HIDDEN)).astype(np.float32)
            self.weights[f"{side} state"] = chance.normal(0, 0.2, (HIDDEN, 4 * HIDDEN)).astype(np.float32)
            self.weights[f"{side} bias"] = np.repeat(np.float32([0, 1, 0, 0]), HIDDEN)
        self.weights["out"] = chance.normal(0, 0.2, (2 * HIDDEN, 1)).astype(np.float32)
        self.weights["out bias"] = np.zeros(1, dtype=np.float32)

    def predict(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """The chance that each block is main text, for pages given as (blocks, features)."""
        out: list[np.ndarray] = [np.zeros(0)] * len(pages)
        order = sorted((i for i, page in enumerate(pages) if len(page)), key=lambda i: len(pages[i]))
        while order:
            # Pages of like length go together; padding at most doubles them.
            size = len(pages[order[0]])
            count = next((k for k, i in enumerate(order) if len(pages[i]) > 2 * size or k * len(pages[i]) > 20_000 and k), len(order))
            group, order = order[:count], order[count:]
            inputs, sizes = _pad([pages[i] for i in group])
            chances = _sigmoid(self._forward(inputs, sizes)[0])
            for column, i in enumerate(group):
                out[i] = chances[: len(pages[i]), column]
        return out

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], epochs: int = 6, batch: int = 32, rate: float = 0.01, seed: int = 0) -> None:
        """Train on whole pages by back-propagation through time with Adam."""
        chance = np.random.default_rng(seed)
        mean = {name: np.zeros_like(w) for name, w in self.weights.items()}
        square = {name: np.zeros_like(w) for name, w in self.weights.items()}
        step = 0
        for epoch in range(epochs):
            order = chance.permutation(len(pages))
            for at in range(0, len(order), batch):
                chosen = order[at : at + batch]
                inputs, sizes = _pad([pages[i] for i in chosen])
                truth, _ = _pad([labels[i][:, None] for i in chosen])
                slopes = self._slopes(inputs, sizes, truth[:, :, 0])
                step += 1
                for name, slope in slopes.items():
                    mean[name] += 0.1 * (slope - mean[name])
                    square[name] += 0.001 * (slope * slope - square[name])
                    size = np.sqrt(square[name] / (1 - 0.999**step)) + 1e-8
                    self.weights[name] = self.weights[name] - np.float32(rate * (1 - epoch / epochs)) * (mean[name] / (1 - 0.9**step)) / size

    def _forward(self, inputs: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, dict]:
        back = _backwards(sizes, len(inputs))
        column = np.arange(len(sizes))
        left = self._read("left", inputs)
        right = self._read("right", inputs[back, column])
        states = np.concatenate([left["h"], right["h"][back, column]], axis=2)
        return (states @ self.weights["out"])[:, :, 0] + self.weights["out bias"], {"left": left, "right": right, "states": states, "back": back}

    def _read(self, side: str, inputs: np.ndarray) -> dict[str, np.ndarray]:
        steps, count, _ = inputs.shape
        driven = inputs @ self.weights[f"{side} in"] + self.weights[f"{side} bias"]
        kept = {name: np.zeros((steps, count, HIDDEN), dtype=np.float32) for name in ("i", "f", "o", "g", "c", "h")}
        h = c = np.zeros((count, HIDDEN), dtype=np.float32)
        for t in range(steps):
            i, f, o, g = np.split(driven[t] + h @ self.weights[f"{side} state"], 4, axis=1)
            i, f, o, g = _sigmoid(i), _sigmoid(f), _sigmoid(o), np.tanh(g)
            c = f * c + i * g
            h = o * np.tanh(c)
            for name, value in zip("ifogch", (i, f, o, g, c, h), strict=True):
                kept[name][t] = value
        return kept | {"x": inputs}

    def _slopes(self, inputs: np.ndarray, sizes: np.ndarray, truth: np.ndarray) -> dict[str, np.ndarray]:
        logits, kept = self._forward(inputs, sizes)
        real = np.arange(len(inputs))[:, None] < sizes
        error = ((_sigmoid(logits) - truth) * real / real.sum()).astype(np.float32)
        column = np.arange(len(sizes))
        slopes = {"out": np.einsum("tbh,tb->h", kept["states"], error)[:, None], "out bias": error.sum(keepdims=True)[0]}
        into = error[:, :, None] * self.weights["out"][:, 0]
        slopes |= self._slopes_of("left", kept["left"], into[:, :, :HIDDEN])
        slopes |= self._slopes_of("right", kept["right"], into[kept["back"], column][:, :, HIDDEN:])
        return slopes

    def _slopes_of(self, side: str, kept: dict[str, np.ndarray], into: np.ndarray) -> dict[str, np.ndarray]:
        steps, count, _ = into.shape
        state = self.weights[f"{side} state"]
        driven = np.zeros((steps, count, 4 * HIDDEN), dtype=np.float32)
        dh = dc = np.zeros((count, HIDDEN), dtype=np.float32)
        zero = np.zeros((count, HIDDEN), dtype=np.float32)
        for t in range(steps - 1, -1, -1):
            i, f, o, g, c = (kept[name][t] for name in "ifogc")
            before = kept["c"][t - 1] if t else zero
            dh = dh + into[t]
            bent = np.tanh(c)
            dc = dc + dh * o * (1 - bent * bent)
            driven[t] = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * bent * o * (1 - o), dc * i * (1 - g * g)], axis=1)
            dh, dc = driven[t] @ state.T, dc * f
        earlier = np.concatenate([zero[None], kept["h"][:-1]])
        return {
            f"{side} in": np.einsum("tbi,tbj->ij", kept["x"], driven, optimize=True),
            f"{side} state": np.einsum("tbi,tbj->ij", earlier, driven, optimize=True),
            f"{side} bias": driven.sum(axis=(0, 1)),
        }


def _pad(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array([len(page) for page in pages])
    out = np.zeros((sizes.max(), len(pages), pages[0].shape[1]), dtype=np.float32)
    for i, page in enumerate(pages):
        out[: len(page), i] = page
    return out, sizes


# Names of elements by which pages tell what is main text and what isn't.
_MAIN_NAMES = frozenset("<article> <main> article content entry main post story".split())
_REST_NAMES = frozenset(
    "<aside> <footer> <form> <nav> ad ads advert advertisement alert aside banner breadcrumbs comment comments consent contentinfo cookie cookies copyright"
    " discussion foot footer form legal login menu nav navbar navigation newsletter note notice popup promo related replies share side sidebar social"
    " sponsored subscribe talk teaser widget".split()
)
_HIDDEN_TAGS = frozenset("<article> <aside> <footer> <header> <main> <nav> <section>".split())

_MAIN = ["article", "main", *(f"div class={x}" for x in "content post-body entry-content article-body story main-text post".split()), "section class=article", "div id=content", "div role=main"]
_REST = [
    "nav", "header", "footer", "aside", "form", "div class=ad", "div class=ads", "div class=advert", "div class=advertisement", "div class=banner",
    "div class=sidebar", "div id=sidebar", "div class=menu", "ul class=menu", "div class=navbar", "div class=cookie-notice", "div class=cookies", "div class=notice", "div id=header",
    "div id=footer", "div class=comments", "section id=comments", "div class=comment", "div class=related", "div class=share", "div class=social", "div class=newsletter",
    "div class=subscribe", "div class=popup", "div class=promo", "div class=sponsored", "div class=breadcrumbs", "div class=login", "section class=comments", "div role=navigation",
    "div role=banner", "div class=widget", "div class=legal", "div class=copyright", "div role=contentinfo", "ol class=comment-list", "div role=alert", "div class=consent",
]
_WRAPPERS = ["div", "div class=wrapper", "div class=page", "div id=main-wrap", "section", "div class=row", "div class=container", "div class=inner"]


def named_parts(blocks: list[Block]) -> list[bool] | None:
    """Whether each block is main text by the names around it, or None if the page doesn't name both kinds of parts."""
    rest = [not _REST_NAMES.isdisjoint(block.path) for block in blocks]
    main = [not other and not _MAIN_NAMES.isdisjoint(block.path) for block, other in zip(blocks, rest, strict=True)]
    return main if any(main) and any(rest) else None


def without_names(chance: np.random.Generator, blocks: list[Block]) -> list[Block]:
    """The blocks of a page as if its elements had meaningless names or none."""
    meaningless = chance.random() < 0.5
    hidden: dict[str, tuple[str, ...]] = {}
    for name in dict.fromkeys(name for block in blocks for name in block.path):
        if name in _HIDDEN_TAGS:
            hidden[name] = ("<div>",)
        elif name.startswith("<"):
            hidden[name] = (name,)
        else:
            hidden[name] = ("abcdefghijklmnopqrstuvwxyz"[chance.integers(26)],) if meaningless else ()
    return [replace(block, path=tuple(new for name in block.path for new in hidden[name])) for block in blocks]


def flattened(blocks: list[Block], parts: list[bool]) -> tuple[list[Block], list[bool]]:
    """A page's blocks as if all stood side by side, those of one comment or other item run together in one paragraph."""
    out: list[Block] = []
    labels: list[bool] = []
    around: tuple[int, ...] = ()
    for block, part in zip(blocks, parts, strict=True):
        if out and not part and not labels[-1] and len(around) > 2 and block.inside[: len(around)] == around:
            last = out[-1]
            out[-1] = replace(last, text=f"{last.text} {block.text}", path=("<body>", "<p>"), linked=last.linked + block.linked, ends_linked=block.ends_linked)
        else:
            around = block.inside
            own = next((name for name in reversed(block.path) if name.startswith("<")), "<body>")
            out.append(replace(block, path=("<body>", own), inside=(0, *block.inside[-1:])))
            labels.append(part)
    return out, labels


def in_cells(blocks: list[Block], parts: list[bool], line_breaks: bool) -> tuple[list[Block], list[bool]]:
    """A page's blocks as if a table laid them out, with the main text in a cell and no element of its own.

    With ``line_breaks``, nothing else parts its paragraphs, so that they are one block.
    """
    out: list[Block] = []
    labels: list[bool] = []
    cell, number = ("<body>", "<table>", "<tr>", "<td>"), -1
    for at, (block, part) in enumerate(zip(blocks, parts, strict=True)):
        if not at or part != parts[at - 1]:
            number -= part or not at  # what follows the main text may stand in its cell
        if part and line_breaks and block.path[-1] == "<p>":
            if labels and labels[-1] and out[-1].path == cell:
                out[-1] = replace(out[-1], text=f"{out[-1].text} {block.text}", linked=out[-1].linked + block.linked, ends_linked=block.ends_linked)
                continue
            block = replace(block, path=cell, inside=(0, -1, number))
        elif part:
            block = replace(block, path=(*cell, block.path[-1]), inside=(0, -1, number, block.inside[-1]))
        else:
            block = replace(block, path=(*cell, *block.path[1:]), inside=(0, -1, number, *block.inside[1:]))
        out.append(block)
        labels.append(part)
    return out, labels


def practice_page(chance: np.random.Generator, texts: list[str], rest_texts: list[str] | None = None) -> tuple[str, list[bool]]:
    """A page of known layout over texts of real pages, and whether each of its blocks is main text.

    What isn't main text has its words from ``rest_texts``, if given.
    """
    labels: list[bool] = []
    pick = lambda options: options[chance.integers(len(options))]

    def inside(element: str, body: str) -> str:
        return f"<{element}>{body}</{element.split()[0]}>"

    def leaves(tags: list[str], count: int, main: bool) -> str:
        labels.extend([main] * count)
        return "".join(inside(pick(tags), html.escape(pick(texts if main else rest_texts or texts))) for _ in range(count))

    def rest(count: int) -> str:
        parts = []
        for _ in range(count):
            tags = pick([["li"], ["p"], ["p", "h2", "h3", "li"], ["div"], ["td"], [""]])
            element = pick(_REST)
            if tags == [""]:  # the text stands in the element itself
                labels.append(False)
                parts.append(inside(element, html.escape(pick(rest_texts or texts))))
            else:
                parts.append(inside(element, leaves(tags, int(chance.integers(1, 7)), False)))
        return "".join(parts)

    before = rest(int(chance.integers(0, 4)))
    body = leaves(["h1"], int(chance.integers(0, 2)), True)
    for _ in range(int(chance.integers(1, 5))):
        body += leaves(["p"] * 8 + ["h2", "h3", "li", "blockquote", "pre", "td", "div"], int(chance.integers(1, 8)), True)
        body += rest(int(chance.random() < 0.15))
    body = inside(pick(_MAIN), body)
    if chance.random() < 0.4:
        body = inside(pick(_WRAPPERS), body)
    page = before + body + rest(int(chance.integers(0, 4)))
    return inside("body", inside(pick(_WRAPPERS), page) if chance.random() < 0.4 else page), labels


def train_labeller(pages: list[tuple[list[Block], str]], practice: int = 1_200, lessons: int = 1_000, seed: int = 0) -> BlockLabeller:
    """Fit a labeller on real pages, given as their blocks and title, and on practice pages with the same texts.

    Pages that name their parts are shown ``lessons`` times in all, three times in four with the names hidden; without
    such pages there is more practice instead.
    """
    chance = np.random.default_rng(seed)
    inputs, labels = [], []
    on_pages = Counter(key for blocks, _ in pages for key in {text_key(block.text) for block in blocks})
    familiar = {key: count for key, count in on_pages.items() if count > 1}
    named = [(blocks, title, parts) for blocks, title in pages if (parts := named_parts(blocks))]
    for at in range(lessons if named else 0):
        blocks, title, parts = named[at % len(named)]
        if chance.random() < 0.75:
            blocks = without_names(chance, blocks)
        layout = chance.random()
        if layout < 0.2:
            blocks, parts = flattened(blocks, parts)
        elif layout < 0.45:
            blocks, parts = in_cells(blocks, parts, line_breaks=chance.random() < 0.5)
        inputs.append(page_features(blocks, title if chance.random() < 0.8 else "", familiar))
        labels.append(np.array(parts, dtype=np.float32))
    texts = sorted({block.text for blocks, _ in pages for block in blocks}) or ["text"]
    main = sorted({block.text for blocks, _, parts in named for block, is_main in zip(blocks, parts, strict=True) if is_main})
    rest = sorted({block.text for blocks, _, parts in named for block, is_main in zip(blocks, parts, strict=True) if not is_main})
    for _ in range(practice if named else practice + lessons):
        # Half of the pages say anything anywhere, so that telling names count whatever the words are.
        page, truth = practice_page(chance, main, rest) if named and chance.random() < 0.5 else practice_page(chance, texts)
        inputs.append(page_features(leaf_blocks(page), familiar=familiar))
        labels.append(np.array(truth, dtype=np.float32))
    labeller = BlockLabeller(seed)
    labeller.familiar = familiar
    labeller.fit(inputs, labels, seed=seed)
    return labeller


def learn_from_pages(pages: DataFrame, sample_pages: int = 400) -> BlockLabeller:
    """Train a labeller on the whole pages whose html hashes lowest, at most so many."""
    place = F.xxhash64("html")
    # Only hashes are sorted; whole pages are read for those chosen, one of each.
    chosen = [row[0] for row in pages.where("html != ''").select(place.alias("place")).orderBy("place").limit(sample_pages).collect()]
    sample = pages.where(place.isin(chosen)).groupBy(place.alias("place")).agg(F.min("html").alias("html")).orderBy("place")
    return train_labeller([(leaf_blocks(row["html"]), page_title(row["html"])) for row in sample.toLocalIterator()])


def main_text(pages: DataFrame, column: Column, labeller: BlockLabeller) -> Column:
    """The main text of each whole page: its blocks in page order, parted by newlines; empty for NULL."""
    sent = pages.sparkSession.sparkContext.broadcast(labeller)

    @F.arrow_udf("string")
    def extract(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            texts: list[str] = []
            for at in range(0, len(column), 500):
                read = column[at : at + 500].to_pylist()
                blocks = [leaf_blocks(page) for page in read]
                chances = sent.value.predict([page_features(found, page_title(page), sent.value.familiar) for found, page in zip(blocks, read, strict=True)])
                texts += ["\n".join(b.text for b, main in zip(page, found >= 0.5, strict=True) if main) for page, found in zip(blocks, chances, strict=True)]
            yield pa.array(texts, pa.string())

    return extract(column)
