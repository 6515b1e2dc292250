"""Main text of web pages: a graphical model over the tree of a page's blocks."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that stand within a line of text; all others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
#: Elements whose content is never text of the page.
HIDDEN = frozenset("head title script style template noscript svg math iframe object select option button textarea canvas audio video".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Open elements that the start of another one ends.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Words in tag names, classes, ids and roles that tell main text from the rest of a page.
MAIN_WORDS = frozenset("article articlebody main maincontent content post entry story body text".split())
OTHER_WORDS = frozenset(
    "ad ads advert advertisement advertising aside banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies disqus footer form header masthead menu nav navbar navigation newsletter notice pagination popup promo recommended "
    "related replies reply search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Log odds that such a word starts out with, and the most that any other trait of a block tells.
WORD_ODDS, MOST_ODDS = 8.0, 1.5


@dataclass
class Block:
    """An element that forms blocks, with its own pieces of text by their place in the page."""

    tag: str
    parent: int
    words: frozenset[str] = frozenset()
    chars: int = 0
    link_chars: int = 0
    main: bool = False


@dataclass
class Page(HTMLParser):
    """Blocks of a page, parents first, and its lines of text with the block of each."""

    html: str
    blocks: list[Block] = field(default_factory=lambda: [Block("page", -1)])
    lines: list[tuple[int, str]] = field(default_factory=list)

    def __post_init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open, self.hidden, self.links, self.parts = [0], [], 0, []
        self.feed(self.html)
        self.close()
        self._end_line()
        for k in range(len(self.blocks) - 1, 0, -1):
            above = self.blocks[self.blocks[k].parent]
            above.chars += self.blocks[k].chars
            above.link_chars += self.blocks[k].link_chars

    def _end_line(self) -> None:
        line = " ".join("".join(self.parts).split())
        self.parts = []
        if line:
            self.lines.append((self.open[-1], line))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden:
            if tag == self.hidden[-1]:
                self.hidden.append(tag)
            elif tag == "body":
                self.hidden = []
            else:
                return
        if tag in HIDDEN:
            if tag not in self.hidden:
                self.hidden.append(tag)
            return
        if tag in INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.parts.append(" ")
            return
        self._end_line()
        self.links = 0
        ended = CLOSED_BY.get(tag, set()) | {"p"}
        while self.blocks[self.open[-1]].tag in ended:
            self.open.pop()
        if tag in VOID:
            return
        named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role", "itemprop"))
        words = frozenset(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", named).lower())) | {tag}
        self.blocks.append(Block(tag, self.open[-1], words))
        self.open.append(len(self.blocks) - 1)

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            if tag == self.hidden[-1]:
                self.hidden.pop()
            return
        if tag in INLINE:
            self.links = max(0, self.links - (tag == "a"))
            return
        if any(self.blocks[k].tag == tag for k in self.open[1:]):
            self._end_line()
            while self.blocks[self.open.pop()].tag != tag:
                pass

    def handle_data(self, data: str) -> None:
        if self.hidden:
            return
        self.parts.append(data)
        size = len(data) - data.count(" ")
        self.blocks[self.open[-1]].chars += size
        self.blocks[self.open[-1]].link_chars += size * (self.links > 0)


def traits(block: Block) -> list[str]:
    """What a block's tag, amount of text and share of links look like."""
    links = block.link_chars / max(block.chars, 1)
    return [f"tag {block.tag}", f"size {min(int(math.log2(block.chars + 1)) // 2, 6)}", f"links {round(links * 4)}"]


def label_blocks(page: Page) -> bool:
    """Marks the blocks whose text is mostly inside the one element that a page calls its article.

    Returns False for pages without exactly one such element; those teach nothing.
    """
    roots = [k for k, b in enumerate(page.blocks) if b.words & {"article", "main", "articlebody"}]
    if len(roots) != 1 or not page.blocks[roots[0]].chars:
        return False
    inside = [0] * len(page.blocks)
    for k, block in enumerate(page.blocks):
        above = k > 0 and page.blocks[block.parent].main
        block.main = k == roots[0] or (above and not block.words & OTHER_WORDS)
        inside[k] = block.chars if block.main else 0
    above = page.blocks[roots[0]].parent
    while above >= 0:
        page.blocks[above].main = page.blocks[roots[0]].chars * 2 > page.blocks[above].chars
        above = page.blocks[above].parent
    return True


@dataclass(frozen=True)
class TreeModel:
    """Potentials of a tree in which each block is main text (1) or not (0).

    ``odds`` gives the log odds for main text of each trait, ``steps`` the probability that a
    child is main text, by whether its parent is.
    """

    odds: dict[str, float]
    steps: tuple[float, float]

    def evidence(self, block: Block) -> float:
        named = WORD_ODDS * (bool(block.words & MAIN_WORDS) - 2 * bool(block.words & OTHER_WORDS))
        return named + sum(self.odds.get(t, 0.0) for t in traits(block))

    def marginals(self, blocks: list[Block]) -> list[float]:
        """Probability that each block is main text, by sum-product messages.

        Messages go from the leaves upward, then from the root downward. A block's belief is
        its own evidence, what its children tell and what its parent tells.
        """
        off, on = self.steps
        below = [(1.0, math.exp(max(-30.0, min(30.0, self.evidence(b))))) for b in blocks]
        upward = [(1.0, 1.0)] * len(blocks)
        for k in range(len(blocks) - 1, 0, -1):
            no, yes = below[k]
            told = no * (1 - off) + yes * off, no * (1 - on) + yes * on
            total = sum(told)
            upward[k] = told[0] / total, told[1] / total
            above = below[blocks[k].parent]
            product = above[0] * upward[k][0], above[1] * upward[k][1]
            total = sum(product)
            below[blocks[k].parent] = product[0] / total, product[1] / total
        beliefs = [below[0]]
        for k in range(1, len(blocks)):
            above = beliefs[blocks[k].parent]
            rest = above[0] / upward[k][0], above[1] / upward[k][1]
            no = below[k][0] * (rest[0] * (1 - off) + rest[1] * (1 - on))
            yes = below[k][1] * (rest[0] * off + rest[1] * on)
            beliefs.append((no / (no + yes), yes / (no + yes)))
        return [yes / (no + yes) for no, yes in beliefs]


def train(pages: DataFrame, most_pages: int = 2000, html: str = "html") -> TreeModel:
    """Learns the potentials from pages that name their article themselves.

    At most ``most_pages`` pages, drawn by a hash of their text, are read. Counts are smoothed,
    so a table without such pages gives a model that knows the words of page parts alone.
    """
    drawn = pages.where(F.col(html).rlike("(?i)<(article|main)\\b|articleBody")).orderBy(F.xxhash64(html)).limit(most_pages)

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[tuple[str, bool]] = Counter()
        for part in parts:
            for source in part["html"]:
                page = Page(source)
                if label_blocks(page):
                    for block in page.blocks[1:]:
                        seen.update((t, block.main) for t in traits(block))
                        seen[f"under {int(page.blocks[block.parent].main)}", block.main] += 1
        yield pd.DataFrame([(t, main, n) for (t, main), n in seen.items()], columns=["trait", "main", "n"])

    counted = drawn.select(F.col(html).alias("html")).mapInPandas(count, "trait string, main boolean, n long")
    table = {(r.trait, r.main): r.n for r in counted.groupBy("trait", "main").agg(F.sum("n").alias("n")).collect()}
    total = [sum(n for (t, main), n in table.items() if t.startswith("tag ") and main is kind) + 2 for kind in (False, True)]
    odds = {}
    for trait in {t for t, _ in table if not t.startswith("under ")}:
        share = [(table.get((trait, kind), 0) + 1) / total[kind] for kind in (False, True)]
        odds[trait] = max(-MOST_ODDS, min(MOST_ODDS, math.log(share[1] / share[0])))
    step = lambda parent, first: max(0.001, min(0.95, (table.get((f"under {parent}", True), 0) + first[1]) / (
        sum(table.get((f"under {parent}", kind), 0) for kind in (False, True)) + sum(first))))
    return TreeModel(odds, (step(0, (99, 1)), step(1, (10, 90))))


def main_text(html: str | None, model: TreeModel) -> str:
    """A page's lines of main text; markup and character references are resolved."""
    page = Page(html or "")
    beliefs = model.marginals(page.blocks)
    return "\n".join(line for block, line in page.lines if beliefs[block] > 0.5)


def extract_text(pages: DataFrame, model: TreeModel | None = None, html: str = "html") -> DataFrame:
    """``pages`` with their main text in the column ``text`` (replaced if there).

    Blocks are joined by line breaks in page order; white space within one becomes one space.
    NULL and empty pages, and those without main text, give the empty string. Broken and
    cut-off markup is read as far as it goes. Repeated rows are read one by one, and an empty
    table gives an empty table. Without a ``model``, one is trained on ``pages``.
    """
    trained = model or train(pages, html=html)

    @F.pandas_udf("string")
    def text(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series([main_text(source, trained) for source in part], dtype=object)

    return pages.withColumn("text", text(F.col(html)))
