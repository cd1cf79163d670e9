"""Main text of web pages by a tree-structured graphical model.

Every block element of a page is a node that frames the main text, belongs to it
or stands beside it. A node's element, its class and id words, its length and its
share of links speak for one of these, and a parent's state makes some states
likely for its children. Sum-product messages up and down the tree combine all of this into
each node's probability. The chances are counted on labelled pages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.labelled_pages import labelled_pages

_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never text of the page.
_HIDDEN = frozenset("head title script style template noscript svg math iframe object select textarea button canvas audio video datalist".split())
#: Elements that can stand in a head; any other one ends it, as does text.
_IN_HEAD = frozenset("base link meta noscript script style template title html head".split())
#: An opening element ends open ones of these names, up to the nearest of the limits.
_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
}
_NAME_PARTS = re.compile(r"[a-z]+")
_CAPITAL = re.compile(r"(?<=[a-z])(?=[A-Z])")


@dataclass
class Block:
    """A block element: its parent's place, its name, its class and id words and its own text."""

    parent: int
    tag: str
    names: frozenset[str] = frozenset()
    label: str | None = None
    pieces: list[tuple[int, str]] = field(default_factory=list)
    linked: int = 0


class _Tree(HTMLParser):
    """Builds the tree of block elements; text in inline elements belongs to the block around it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks = [Block(-1, "page")]
        self.open: list[tuple[str, int]] = [("page", 0)]
        self.counts: Counter[str] = Counter()
        self.hidden = 0
        self.links = 0
        self.order = 0

    def _close(self, place: int) -> None:
        for tag, _ in self.open[place:]:
            self.counts[tag] -= 1
            self.hidden -= tag in _HIDDEN
            self.links -= tag == "a"
        cut = self.open[place][1]
        del self.open[place:]
        if cut != self.open[-1][1]:
            self.order += 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1][0] == "head" and tag not in _IN_HEAD:
            self._close(len(self.open) - 1)
        if tag in _VOID:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        if tag not in _INLINE:
            ends, limits = _ENDS.get(tag, ({"p"}, {"table", "td", "th", "button"}))
            ends = {name for name in ends | {"p"} if self.counts[name]}
            for place in range(len(self.open) - 1, 0, -1) if ends else ():
                if self.open[place][0] in ends:
                    self._close(place)
                    if tag not in _ENDS:
                        break
                elif self.open[place][0] in limits:
                    break
            given = dict(attrs)
            raw = _CAPITAL.sub(" ", f"{given.get('class') or ''} {given.get('id') or ''} {given.get('role') or ''}").lower()
            parent = self.open[-1][1]
            label = given.get("data-main") or self.blocks[parent].label
            self.blocks.append(Block(parent, tag, frozenset(_NAME_PARTS.findall(raw)), label))
            self.order += 1
        self.open.append((tag, len(self.blocks) - 1 if tag not in _INLINE else self.open[-1][1]))
        self.counts[tag] += 1
        self.hidden += tag in _HIDDEN
        self.links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if not self.counts[tag]:
            return
        for place in range(len(self.open) - 1, 0, -1):
            if self.open[place][0] == tag:
                self._close(place)
                return
            if tag in _INLINE and self.open[place][0] not in _INLINE:
                return

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and data.strip():
            self._close(len(self.open) - 1)
        if not self.hidden:
            block = self.blocks[self.open[-1][1]]
            block.pieces.append((self.order, data))
            if self.links:
                block.linked += len(data)


def read_blocks(html: str | None) -> list[Block]:
    """The page's block elements, parents before children; broken markup is read as browsers usually do."""
    tree = _Tree()
    tree.feed(html or "")
    tree.close()
    return tree.blocks


def _evidence(block: Block) -> tuple[str, frozenset[str], int, int]:
    """What speaks for or against a block: its name, its class and id words, its length and its share of links."""
    size = sum(len(text.strip()) for _, text in block.pieces)
    if not size:
        return block.tag, block.names, -1, 0
    return block.tag, block.names, min(size.bit_length(), 10), round(3 * block.linked / max(size, block.linked))


def _signs(evidence: tuple[str, frozenset[str], int, int]) -> list[str]:
    tag, names, length, links = evidence
    return [f"tag {tag}", *(f"name {name}" for name in sorted(names)), *([f"length {length}", f"links {links}"] if length >= 0 else [])]


#: A block frames the main text, belongs to it, or stands beside it.
FRAME, MAIN, BESIDE = range(3)


class PageModel:
    """Chances of evidence and of parent-child pairs, counted on pages labelled by ``data-main``."""

    def __init__(self, pages: list[str]) -> None:
        seen: dict[str, list[float]] = {}
        nodes = [1.0] * 3
        pairs = [[0.01] * 3 for _ in range(3)]
        for page in pages:
            blocks = read_blocks(page)
            states = [MAIN if block.label == "1" else BESIDE for block in blocks]
            for place in range(len(blocks) - 1, 0, -1):
                parent = blocks[place].parent
                if states[parent] == BESIDE and states[place] in (FRAME, MAIN):
                    states[parent] = FRAME
            for block, state in zip(blocks, states):
                nodes[state] += 1
                if block.parent >= 0:
                    pairs[states[block.parent]][state] += 1
                for sign in _signs(_evidence(block)):
                    seen.setdefault(sign, [0.2] * 3)[state] += 1
        self.pairs = [[x / sum(row) for x in row] for row in pairs]
        self.signs = {sign: [x / n for x, n in zip(counts, nodes)] for sign, counts in seen.items()}
        self.known: dict[tuple, tuple[float, float, float]] = {}

    def _own(self, evidence: tuple[str, frozenset[str], int, int]) -> tuple[float, float, float]:
        """How well a block's evidence fits each state; signs that no example has say nothing."""
        chance = [1.0] * 3
        for sign in _signs(evidence):
            if sign in self.signs:
                chance = [x * y for x, y in zip(chance, self.signs[sign])]
                total = sum(chance)
                chance = [x / total for x in chance]
        if len(self.known) > 100_000:
            self.known.clear()
        self.known[evidence] = out = tuple(chance)
        return out

    def chances(self, blocks: list[Block]) -> list[float]:
        """Probability of each block to be main text, given the whole page."""
        (ff, fm, fb), (mf, mm, mb), (bf, bm, bb) = self.pairs
        count = len(blocks)
        evidence = map(_evidence, blocks)
        below = [self.known.get(x) or self._own(x) for x in evidence]
        up = [(1.0, 1.0, 1.0)] * count
        # Upward: what each block's subtree says about its parent.
        for place in range(count - 1, 0, -1):
            f, m, b = below[place]
            up[place] = x, y, z = ff * f + fm * m + fb * b, mf * f + mm * m + mb * b, bf * f + bm * m + bb * b
            parent = blocks[place].parent
            f, m, b = below[parent]
            f, m, b = f * x, m * y, b * z
            total = f + m + b
            below[parent] = f / total, m / total, b / total
        # Downward: what the rest of the page says about each block.
        marginals = [below[0]] * count
        for place in range(1, count):
            f, m, b = marginals[blocks[place].parent]
            x, y, z = up[place]
            f, m, b = f / x, m / y, b / z
            x, y, z = below[place]
            x, y, z = x * (ff * f + mf * m + bf * b), y * (fm * f + mm * m + bm * b), z * (fb * f + mb * m + bb * b)
            total = x + y + z
            marginals[place] = x / total, y / total, z / total
        return [x[MAIN] for x in marginals]

    def main_text(self, html: str | None) -> str:
        """Text of the blocks that are more likely main text than not, in page order."""
        blocks = read_blocks(html)
        runs: dict[tuple[int, int], list[str]] = {}
        for place, (block, chance) in enumerate(zip(blocks, self.chances(blocks))):
            if chance >= 0.5:
                for order, text in block.pieces:
                    runs.setdefault((order, place), []).append(text)
        texts = (" ".join("".join(runs[key]).split()) for key in sorted(runs))
        return " ".join(text for text in texts if text)


def extract_main_text(
    pages: DataFrame, html_col: str = "html", examples: list[str] | None = None, out: str = "main_text"
) -> DataFrame:
    """``pages`` with the main text of each page in column ``out``.

    White space inside a block becomes one blank, and blocks are joined by one
    blank. ``examples`` are labelled pages to learn from instead of the usual
    layouts. Null and empty pages, and pages without main text, give the empty
    text. A column already named ``out`` is replaced.
    """
    model = PageModel(labelled_pages() if examples is None else examples)

    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(model.main_text)

    return pages.withColumn(out, extracted(F.col(html_col)))
