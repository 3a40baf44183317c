"""Main text of web pages by tag path ratios.

The path of a block of text is the chain of block elements around it.  Blocks
with one path are of one kind, so text length and punctuation are summed for
each path.  The ratios are smoothed over the neighbouring paths in page order,
fused into one score and held against a share of the page's best.  The blocks
that remain lead to the article: the ``article`` or ``main`` element with most of
their text, or the innermost element that holds them all.  Elements that are never part of
an article, by their name or by what their class or id says, don't count.  A
class or id can also speak of what is beside the article, so it is not believed
of headings, nor of an element with most of the page's text if what is outside
it scores like no article.
"""

from __future__ import annotations

import html
import os.path
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksmith.llm.batches import text_slices
from ticksmith.sources.tables import load

# Comments, elements whose content isn't markup, other declarations, tags.
MARKUP = re.compile(
    r"""<!--(?:>|.*?(?:-->|\Z))
    |<(?P<raw>script|style|title|textarea|iframe|noscript|noembed|noframes|template|svg|xmp)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
    |<[!?][^>]*(?:>|\Z)
    |<(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+[^>]*)(?:>|\Z)""",
    re.S | re.I | re.X,
)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
UNSHOWN = re.compile(r"display\s*:\s*none", re.I)
# Names of elements that hold no part of an article.
ASIDE_ELEMENTS = frozenset("head nav header footer aside form button select menu dialog object audio video canvas".split())
# Words in a class, id or role that say the same.
ASIDE_WORDS = re.compile(
    r"(?:^|[^a-z])(?:ads?|advert[a-z]*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|login|menu|modal|nav|navbar|"
    r"navigation|newsletter|notices?|popup|promo|related|reply|replies|respond|search|share|sharing|sidebar|social|"
    r"sponsor[a-z]*|subscribe|toolbar|widget)(?:[^a-z]|$)",
    re.I,
)
BLOCK_ELEMENTS = frozenset(
    "html body address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul "
    "button select object audio video canvas".split()
)
# An opening tag that ends an open element of the same group.
ENDS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
# Elements within which such an end is looked for.
SCOPES = frozenset("ul ol dl table article main section div body".split())
HOMES = ("article", "main")
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
PUNCTUATION = re.compile(r"[.,;:!?…。、，！？；：]")
SHARE_OF_BEST = 0.2


class Block:
    """A run of text between block elements."""

    __slots__ = ("path", "text", "labelled", "homes")

    def __init__(self, path: tuple[str, ...], text: str, labelled: tuple[int, ...] = (), homes: dict[str, int] | None = None):
        self.path, self.text = path, text
        self.homes = homes or {}  # the outermost ``article`` and ``main`` around it, by number
        self.labelled = labelled  # elements around it that are asides by their label, outermost first


def blocks(page: str) -> list[Block]:
    """The page's text, without elements that hold no part of an article."""
    found: list[Block] = []
    names: list[str] = []
    aside: list[bool] = []  # for each open element, whether it or one around it is left out
    labelled: list[int] = []  # for each open element, its number if its label says it is an aside, or 0
    numbers: list[int] = []
    number = 0
    parts: list[str] = []

    def end_block() -> None:
        if text := " ".join(html.unescape("".join(parts)).split()):
            homes = {name: numbers[names.index(name)] for name in HOMES if name in names}
            found.append(Block(tuple(names), text, tuple(filter(None, labelled)), homes))
        parts.clear()

    def close(depth: int) -> None:
        del names[depth:], numbers[depth:], aside[depth:], labelled[depth:]

    at = 0
    for m in MARKUP.finditer(page):
        if m.start() > at and not (aside and aside[-1]):
            parts.append(page[at : m.start()])
        at = m.end()
        if not (name := m["name"]):
            continue
        name = name.lower()
        if name not in BLOCK_ELEMENTS:
            if name in ("br", "hr", "img"):
                parts.append(" ")
            continue
        end_block()
        if m["close"]:
            if name in names:
                close(len(names) - 1 - names[::-1].index(name))
            continue
        if "p" in names:  # no block element stands in a paragraph
            close(names.index("p"))
        if name in ENDS:
            for depth in range(len(names) - 1, -1, -1):
                if names[depth] in ENDS[name]:
                    close(depth)
                elif names[depth] in SCOPES:
                    break
        attributes = m["attributes"]
        out = bool(aside and aside[-1]) or (name in ASIDE_ELEMENTS and not (name == "header" and "article" in names))
        told = False
        if attributes and not out and name not in ("html", "body"):
            given = {key.lower(): "".join(value) for key, *value in ATTRIBUTE.findall(attributes)}
            told = name not in HEADINGS and bool(ASIDE_WORDS.search(" ".join(given.get(key, "") for key in ("class", "id", "role"))))
            out = "hidden" in given or given.get("aria-hidden", "").lower() == "true" or bool(UNSHOWN.search(given.get("style", "")))
        number += 1
        names.append(name)
        numbers.append(number)
        aside.append(out)
        labelled.append(number if told else 0)
    if at < len(page) and not (aside and aside[-1]):
        parts.append(page[at:])
    end_block()
    return without_asides(found)


def without_asides(found: list[Block]) -> list[Block]:
    """The blocks outside elements that are asides by their label."""
    most = sum(len(b.text) for b in found) / 2
    while True:
        shown = [b for b in found if not b.labelled]
        sizes: dict[int, int] = {}
        for b in found:
            if b.labelled:
                sizes[b.labelled[0]] = sizes.get(b.labelled[0], 0) + len(b.text)
        largest = max(sizes, key=sizes.__getitem__, default=0)
        if not largest or sizes[largest] <= most:
            return shown
        inside = [b for b in found if b.labelled[:1] == (largest,)]
        if shown and max(path_scores(shown).values()) >= SHARE_OF_BEST * max(path_scores(inside).values()):
            return shown
        for b in inside:
            b.labelled = b.labelled[1:]


def path_scores(found: list[Block]) -> dict[tuple[str, ...], float]:
    """How much the blocks of each path are like those of an article."""
    paths = list(dict.fromkeys(b.path for b in found))
    length = dict.fromkeys(paths, 0)
    marks, nodes = length.copy(), length.copy()
    for b in found:
        length[b.path] += len(b.text)
        marks[b.path] += len(PUNCTUATION.findall(b.text))
        nodes[b.path] += 1

    def smooth(ratio: list[float]) -> list[float]:
        edges = [ratio[0], *ratio, ratio[-1]]
        return [(a + 2 * b + c) / 4 for a, b, c in zip(edges, edges[1:], edges[2:], strict=False)]

    text_ratio = smooth([length[p] / nodes[p] for p in paths])
    mark_ratio = smooth([marks[p] / nodes[p] for p in paths])
    return {p: t * (1 + m) for p, t, m in zip(paths, text_ratio, mark_ratio, strict=True)}


def article_blocks(found: list[Block]) -> list[Block]:
    """The blocks of the element that holds the article.

    That is the one ``article``, or else ``main``, with more than half of the
    text whose paths are like an article's; failing these, the innermost
    element that holds all of this text."""
    scores = path_scores(found)
    best = max(scores.values())
    chosen = [b for b in found if scores[b.path] >= SHARE_OF_BEST * best]
    for name in HOMES:
        sizes: dict[int, int] = {}
        for b in chosen:
            sizes[b.homes.get(name, 0)] = sizes.get(b.homes.get(name, 0), 0) + len(b.text)
        largest = max(sizes, key=sizes.__getitem__)
        if largest and 2 * sizes[largest] > sum(sizes.values()):
            return [b for b in found if b.homes.get(name) == largest]
    holder = os.path.commonprefix([b.path[:-1] for b in chosen])
    return [b for b in found if b.path[: len(holder)] == holder]


def main_text(page: str | None) -> str:
    """The article's blocks in page order, one on each line."""
    found = blocks(page or "")
    return "\n".join(b.text for b in article_blocks(found)) if found else ""


def extract(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are
    ignored.  A null or empty page, and one without an article, has an empty
    text.  Markup that breaks off counts as far as it goes.
    """
    kind = pages.schema["page_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            texts = pa.array([main_text(p) for p in batch.column("html").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {kind}, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every stored page and its length in characters."""
    return extract(load(spark, data_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
