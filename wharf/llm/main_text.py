"""Main text of web pages by text density.

The standard library's parser streams a page's events. Every block of text is a
line with a ratio of characters to tags, which is high in prose and low in menus.
A Gaussian smooths the ratios along the page, two-means clustering of their logarithms finds the
threshold between low and high, and the containers of the high lines are the
content regions: short paragraphs and headings inside them stay, and so do those between and right next to them.
Elements whose tag is that of a menu, footer and the like are left out before, and so are containers with such a class name, id or role.
Where only a part of a longer name says so, a container is left out if none of its lines is dense. A form is
left out unless it wraps most of the page's prose.

Defined results: a NULL page counts as empty and gives an empty text; repeated rows
are extracted one by one; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.sources.tables import read_table

#: Elements that hold blocks and may be a content region.
REGIONS = frozenset("article main section div td body".split())
#: Elements that end the block before them.
BLOCKS = REGIONS | frozenset("""address aside blockquote caption dd details dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6
    header hr html li menu nav ol p pre summary table tbody tfoot th thead tr ul""".split())
#: Elements whose text is never content.
SKIPPED = frozenset("""head script style noscript template iframe object svg canvas nav footer aside button select textarea
    dialog menu title""".split())
#: Containers that a part of their name makes doubtful.
DOUBTFUL = (REGIONS | frozenset("ul ol dl table".split())) - frozenset("body article main".split())
#: Elements of running text, whose own names say nothing: ids are often made from a heading's words.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Characters per tag below which a line outside articles makes no region of content, and from which it does on any page.
THIN, FULL = 10, 20
#: The same as a whole class name, id or role.
SKIPPED_WORDS = frozenset("""ad ads adbox advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar
    menu nav navbar navigation breadcrumb breadcrumbs cookie cookies consent gdpr notice notices popup modal overlay comment comments
    disqus reply replies respond share sharing social related recommended newsletter subscribe subscription signup login search footer
    masthead widget toolbar pagination pager contentinfo complementary dialog alert""".split())
#: Skipped outside articles only, where they hold the title.
HEADERS = frozenset(["header"])
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
WORD = re.compile(r"[a-z]+")
KERNEL = np.exp(-np.arange(-2, 3) ** 2 / 2.0)


class Page(HTMLParser):
    """Collects the blocks of a page: text, tags, region and the element of running text that it is, if any."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int]] = []  # tag, skipped, number of the region
        self.parents: list[int] = [-1]
        self.kinds: list[str] = [""]
        self.doubtful: set[int] = set()
        self.lines: list[tuple[str, int, int, str]] = []
        self.text: list[str] = []
        self.tags, self.element = 0, ""

    def _skipped(self) -> bool:
        return bool(self.open) and self.open[-1][1]

    def _region(self) -> int:
        return self.open[-1][2] if self.open else 0

    def _flush(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((text, self.tags, self._region(), self.element))
        if self.text:
            self.text, self.tags = [], 0

    def _says_skip(self, tag: str, attrs: list[tuple[str, str | None]]) -> tuple[bool, bool]:
        """Whether an element is skipped, and whether a part of its name is that of skipped ones."""
        if tag in SKIPPED:
            return True, False
        skipped = SKIPPED_WORDS if any(t in ("article", "main") for t, _, _ in self.open) else SKIPPED_WORDS | HEADERS
        names = {tag}
        for name, value in attrs:
            if name in ("class", "id", "role") and tag not in PROSE and tag not in ("body", "html", "article", "main", "form"):
                names.update((value or "").lower().split())
            elif name == "hidden":
                return True, False
        return bool(names & skipped), tag in DOUBTFUL and not skipped.isdisjoint(WORD.findall(" ".join(names)))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._flush()
            self.element = tag if tag in PROSE else ""
            if self.open and self.open[-1][0] == "p" or tag == "li" and self.open and self.open[-1][0] == "li":
                self.open.pop()
        elif tag == "br":
            self.text.append(" ")
        self.tags += 1
        if tag == "body":
            self.open, self.tags = [], 1  # also after a head that was never closed
        if tag in VOID:
            return
        skipped, doubtful = (True, False) if self._skipped() else self._says_skip(tag, attrs)
        if (tag in REGIONS or doubtful or tag == "form") and not skipped:
            if doubtful:
                self.doubtful.add(len(self.parents))
            self.parents.append(self._region())
            self.kinds.append(tag)
            self.open.append((tag, False, len(self.parents) - 1))
        elif skipped or tag in BLOCKS and tag not in ("p", "li"):
            self.open.append((tag, skipped, self._region()))

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self._flush()
            self.element = ""
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break
            if self.open[i][0] in REGIONS and tag not in BLOCKS:
                break

    def handle_data(self, data: str) -> None:
        if not self._skipped():
            self.text.append(data)

    def ancestors(self, region: int) -> Iterator[int]:
        while region >= 0:
            yield region
            region = self.parents[region]


def threshold(ratios: np.ndarray) -> float:
    """The border between the lower and the higher of two clusters."""
    low, high = float(ratios.min()), float(ratios.max())
    for _ in range(20):
        border = (low + high) / 2
        above = ratios > border
        if not above.any() or above.all():
            break
        new = float(ratios[~above].mean()), float(ratios[above].mean())
        if new == (low, high):
            break
        low, high = new
    return (low + high) / 2


def main_text(html: str) -> str:
    """Blocks of the content regions of a page, joined by blank lines."""
    page = Page()
    page.feed(html)
    page.close()
    page._flush()
    if not page.lines:
        return ""
    regions = [set(page.ancestors(region)) for _, _, region, _ in page.lines]
    ratios = np.log1p([len(text) / max(1, tags) for text, tags, _, _ in page.lines])
    smooth = np.convolve(ratios, KERNEL)[2:-2] / np.convolve(np.ones(len(ratios)), KERNEL)[2:-2]
    border = min(threshold(smooth), float(smooth.max()))
    dense = {r for around, ratio in zip(regions, ratios) if ratio >= border for r in around}
    prose = {r: 0 for r in range(len(page.parents)) if page.kinds[r] == "form"} | {-1: 0}
    for (text, *_), around, ratio in zip(page.lines, regions, ratios):
        for r in around & prose.keys() | {-1} if ratio >= border else ():
            prose[r] += len(text)
    left_out = page.doubtful - dense | {r for r, size in prose.items() if 2 * size < prose[-1] or not size}
    kept = [left_out.isdisjoint(around) for around in regions]
    chosen: set[int] = set()
    full = ratios >= np.log1p(FULL)
    within = np.array([any(page.kinds[r] in ("article", "main") for r in around) for around in regions])
    content = (smooth >= border) & (within | (ratios >= np.log1p(THIN))) | full
    for (_, _, region, _), keep in zip(page.lines, (content if (content & kept).any() else smooth >= border) & kept):
        if keep:
            whole = [r for r in page.ancestors(region) if page.kinds[r] in ("article", "main")]
            chosen.add(whole[-1] if whole else next(r for r in page.ancestors(region) if r == 0 or page.kinds[r] in REGIONS))
    above = {r for c in chosen for r in page.ancestors(c)}
    inner = {c for c in chosen if page.kinds[c] not in ("", "body")}
    picked = {i for i, ((_, _, region, _), around) in enumerate(zip(page.lines, regions)) if region in chosen or not inner.isdisjoint(around)}
    if picked and not any(page.kinds[c] in ("article", "main") for c in chosen):
        first, last = min(picked), max(picked)

        def belongs(i: int) -> bool:
            return 0 <= i < len(kept) and kept[i] and (page.lines[i][3] != "" or full[i])

        while belongs(first - 1):
            first -= 1
        while belongs(last + 1):
            last += 1
        picked = set(range(first, last + 1))
    return "\n\n".join([text for i, (text, _, region, element) in enumerate(page.lines)
                        if kept[i] and (i in picked or element in HEADINGS and region in above)])


def extract(pages: DataFrame) -> DataFrame:
    """Per page: page_id, url, its main text and the text's length."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py() or "") for h in batch["html"]]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                                             names=["page_id", "url", "text", "n_chars"])

    return (pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
            .mapInArrow(rows, "page_id long, url string, text string, n_chars long"))


def run_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract(read_table(spark, tables_dir, "pages", ["page_id", "url", "html"]))
