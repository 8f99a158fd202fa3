"""Main text of web pages by a linear-chain conditional random field.

A page becomes the sequence of its leaf blocks: runs of text not parted by a
block element. Each block is described by the elements and class names it stands
in and by its text (length, share of links, sentence signs). A conditional random
field scores each block as main text or not and each step from one block to the
next; Viterbi decoding picks the best labelling of the whole page. The field is
trained on labelled pages by gradient ascent of the likelihood.

Defined results: a NULL or empty page and a page without main text give an empty
text; the text in scripts, styles, forms' controls and comments is no block. Markup
that no rule knows is read as browsers read it: an unknown declaration is a comment.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from rinkstats.llm.page_layouts import labelled_pages

SILENT = {"script", "style", "noscript", "template", "title", "textarea", "select", "button", "svg", "iframe", "object"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr"}
# Elements that end an open one of these when they start.
ENDS_BEFORE = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
               "th": {"td", "th"}, "option": {"option"}}
LISTS = {"ul", "ol", "dl", "table"}
NAMES = re.compile(r"[a-z]+")
# What class names and ids say about a part of a page, by how their words begin.
PURPOSES = {
    "menu": "nav menu breadcrumb toc crumb tabs pagination",
    "comments": "comment discuss repl respon disqus thread",
    "advert": "ad ads advert sponsor promo banner",
    "notice": "cookie notice alert consent popup modal",
    "beside": "side related share social widget recommend popular tag cat",
    "form": "subscri newsletter signup login search form",
    "end": "foot bottom copyright legal",
    "top": "head top logo masthead brand",
    "article": "article content post entry story text main body",
}
# Elements that say the same.
ELEMENT_PURPOSES = {"<nav>": ".menu", "<aside>": ".beside", "<form>": ".form", "<footer>": ".end"}
SHORT = {"ad", "ads", "tag", "cat", "top"}  # whole words only


@lru_cache(maxsize=10_000)
def purposes(names: str) -> frozenset:
    words = NAMES.findall(names.lower())
    return frozenset(f".{purpose}" for purpose, starts in PURPOSES.items() for start in starts.split()
                     if any(w == start if start in SHORT else w.startswith(start) for w in words))


class _Blocks(HTMLParser):
    """Collects (context, text, characters in links, labelled main) for each leaf block."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        # Open elements: name, context names, inside a link, labelled main.
        self.open: list[tuple[str, frozenset, bool, bool]] = [("", frozenset(), False, False)]
        self.silent = 0
        self.blocks: list[tuple[frozenset, str, int, bool]] = []
        self.text: list[str] = []
        self.linked = 0
        # Where the block's first characters stand; None between blocks.
        self.place: tuple[str, frozenset, bool, bool] | None = None

    def end_block(self) -> None:
        if self.text:
            text = " ".join("".join(self.text).split())
            if text:
                self.blocks.append((self.place[1], text, self.linked, self.place[3]))
            self.text, self.linked, self.place = [], 0, None

    def pop_to(self, at: int) -> None:
        for name, *_ in self.open[at:]:
            self.silent -= name in SILENT
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in INLINE:
            self.end_block()
            for at in range(len(self.open) - 1, 0, -1):
                name = self.open[at][0]
                if name == "p" or name in ENDS_BEFORE.get(tag, ()):
                    self.pop_to(at)
                    break
                if name in LISTS or (name not in INLINE and tag not in ENDS_BEFORE):
                    break
        if tag in VOID:
            if tag in ("br", "hr"):
                self.text.append(" ")
            return
        _, context, link, main = self.open[-1]
        named = {k: v or "" for k, v in attrs}
        if tag not in INLINE:
            names = f"{named.get('class', '')} {named.get('id', '')} {named.get('role', '')}"
            said = purposes(names)
            if said:  # the innermost element with a telling name counts apart
                context = {f for f in context if not f.startswith("in ")} | said | {f"in {p}" for p in said}
            context = frozenset({*context, f"<{tag}>"})
        self.open.append((tag, context, link or tag == "a", main or "data-main" in named))
        self.silent += tag in SILENT

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                self.pop_to(at)
                break
            # An inline element's end doesn't reach out of its block.
            if tag in INLINE and self.open[at][0] not in INLINE:
                break

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip a CDATA section whole, and any other ``<![`` up to the next ``>``, as browsers do."""
        end = self.rawdata.find("]]>", i) if self.rawdata[i:i + 9].lower() == "<![cdata[" else -1
        return end + 3 if end >= 0 else self.rawdata.find(">", i) + 1 or len(self.rawdata)

    def handle_data(self, data: str) -> None:
        if self.silent:
            return
        if self.place is None:
            self.place = next(o for o in reversed(self.open) if o[0] not in INLINE)
        self.text.append(data)
        if self.open[-1][2]:
            self.linked += len(data.strip())


def leaf_blocks(html: str | None) -> list[tuple[frozenset, str, int, bool]]:
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.blocks


def _size(text: str) -> int:
    return min(6, len(text).bit_length() // 2)


def page_features(blocks: list[tuple[frozenset, str, int, bool]]) -> list[list[str]]:
    """Each block's features: where it stands, its text, and the text of the blocks beside it."""
    sizes = [0, *(_size(text) for _, text, _, _ in blocks), 0]
    links = [3, *(round(3 * linked / len(text)) for _, text, linked, _ in blocks), 3]
    titles = [i for i, b in enumerate(blocks) if "<h1>" in b[0]]
    long = [i for i, size in enumerate(sizes[1:-1]) if size >= 4 and links[i + 1] == 0]
    found = []
    for i, (context, text, _, _) in enumerate(blocks):
        context = context | {ELEMENT_PURPOSES[f] for f in context if f in ELEMENT_PURPOSES}
        found.append(["always", *context, f"size {sizes[i + 1]}", f"links {links[i + 1]}",
                      f"before {sizes[i]} {links[i] > 1}", f"after {sizes[i + 2]} {links[i + 2] > 1}",
                      f"sentence {text[-1] in '.!?:;'}", f"sign {text[0] in '©|·»' or text[:9].lower() == 'copyright'}",
                      f"title {bool(titles) and (i >= titles[0]) + 1}", f"past {not long or i > long[-1]}"])
    return found


class PageModel:
    """Weights of the field: ``emit`` by feature for main text against the rest, ``step`` by label pair."""

    def __init__(self, emit: dict[str, float], step: np.ndarray, start: np.ndarray):
        self.emit, self.step, self.start = emit, step, start

    def label(self, blocks: list) -> list[bool]:
        """The best labelling of a page's blocks, by Viterbi."""
        (stay_out, enter), (leave, stay_in) = self.step.tolist()
        out, inside = self.start.tolist()
        back = []
        for i, features in enumerate(page_features(blocks)):
            score = sum(self.emit.get(f, 0.0) for f in features)
            if i:
                back.append((leave + inside > stay_out + out, stay_in + inside >= enter + out))
                out, inside = max(stay_out + out, leave + inside), max(enter + out, stay_in + inside)
            inside += score
        labels = [inside > out] if blocks else []
        for from_inside in reversed(back):
            labels.append(from_inside[labels[-1]])
        return labels[::-1]

    def extract(self, html: str | None) -> str:
        blocks = leaf_blocks(html)
        return "\n\n".join(b[1] for b, main in zip(blocks, self.label(blocks)) if main)


def train(pages: list[str], steps: int = 150, ridge: float = 1e-2) -> PageModel:
    """Fit the field to pages whose main text stands in ``data-main`` elements."""
    sequences = [s for s in map(leaf_blocks, pages) if s]
    described = [page_features(s) for s in sequences]
    names = sorted({f for page in described for block in page for f in block})
    number = {n: i for i, n in enumerate(names)}
    inputs = []
    for s, page in zip(sequences, described):
        x = np.zeros((len(s), len(names)))
        for i, features in enumerate(page):
            x[i, [number[f] for f in features]] = 1
        inputs.append((x, np.array([b[3] for b in s], int)))
    w, step, start = np.zeros(len(names)), np.zeros((2, 2)), np.zeros(2)
    squares = [np.full_like(a, 1e-6) for a in (w, step, start)]
    for _ in range(steps):
        grads = [-ridge * len(inputs) * a for a in (w, step, start)]
        for x, y in inputs:
            score = np.stack([np.zeros(len(x)), x @ w], 1)
            ahead, behind = np.empty_like(score), np.zeros_like(score)
            ahead[0] = start + score[0]
            for i in range(1, len(x)):
                ahead[i] = np.logaddexp.reduce(ahead[i - 1][:, None] + step, 0) + score[i]
            for i in range(len(x) - 2, -1, -1):
                behind[i] = np.logaddexp.reduce(step + score[i + 1] + behind[i + 1], 1)
            total = np.logaddexp.reduce(ahead[-1])
            chance = np.exp(ahead + behind - total)
            grads[0] += x.T @ (y - chance[:, 1])
            grads[2] += np.eye(2)[y[0]] - chance[0]
            if len(x) > 1:
                np.add.at(grads[1], (y[:-1], y[1:]), 1)
                grads[1] -= np.exp(ahead[:-1, :, None] + step + (score + behind)[1:, None, :] - total).sum(0)
        for a, g, s in zip((w, step, start), grads, squares):
            s += g * g
            a += 0.5 * g / np.sqrt(s)
    return PageModel(dict(zip(names, w.tolist())), step, start)


@lru_cache(maxsize=1)
def default_model() -> PageModel:
    return train(labelled_pages())


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text",
                      model: PageModel | None = None) -> DataFrame:
    """``pages`` with the main text in place of the html; other columns unchanged.

    Blocks are parted by an empty line, white space inside a block is one space.
    """
    field = model or default_model()
    kept = [c for c in pages.columns if c != html_col]
    row = pages.select(*(pages[c].alias(f"_{i}") for i, c in enumerate(kept)), pages[html_col].cast("string").alias("html"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(html=[field.extract(h) for h in batch["html"]])

    found = row.mapInPandas(run, row.schema)
    return found.select(*(found[f"_{i}"].alias(c) for i, c in enumerate(kept)), found["html"].alias(text_col))
