r"""Main text of web pages, as the highest-scoring run of words and tags.

A page is read as a row of words and tags. Words add to a score, while tags take from it, and
so do boxes: menus, adverts, comments and the like. One linear scan finds the run with the
greatest sum: the article. Its text is kept in blocks, less the boxes within it. What a box
takes does not grow with its length, so a long one cannot part an article from a short lead or
closing line. The weights come from labelled pages. Names that none of those pages has tell
nothing; such an element counts as a box if it looks like one: mostly links, or a line or two
with buttons. A ``<header>`` is a box within an article, too, while a title outside one stays.

The time grows with the length of the page, however deep or unclosed its elements are. Equal
scores give the first run, and repeated pages the same text each.

Character references are decoded, white space within a block becomes one space, and blocks
are joined in page order by an empty line. NULL and empty pages, and those without words in
a favourable place, give an empty text.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from spark_insights.llm.page_examples import LABELLED_PAGES
from spark_insights.llm.text_arrays import append_columns

_TOKEN = re.compile(
    r"""<!--(?P<comment>.*?)(?:-->|\Z)
    |<(?P<raw>script|style|noscript|template|textarea|svg|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^<>"']++|"[^"]*+"|'[^']*+')*+|[^>]*)(?:>|\Z)
    |<[!?/][^>]*(?:>|\Z)
    |(?P<text>[^<]+|<)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.ASCII | re.IGNORECASE)
_NAME_PARTS = re.compile(r"[a-z]+")

#: Elements that have no end tag and hold no text.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements within a line of text; all others start a block of their own.
_INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub "
    "sup time tt u var wbr".split()
)
#: Elements whose own name tells what they hold; others only do so by their class, id or role.
_REGIONS = frozenset("article aside button footer form head header main nav".split())
#: Elements that start where an open one of the same kind ends.
_SELF_CLOSING = frozenset("p li dt dd tr td th option".split())

#: Elements for the reader to act on, and those that tell that the element around them is no mere box.
_CONTROLS = frozenset("button input select textarea".split())
_TITLED = frozenset("article h1 main".split())
#: Words from which a text is a sentence rather than a label, and words that go with one button at most.
_SENTENCE, _WORDS_PER_CONTROL = 10, 40

#: What a tag takes from the score at least, and how much more if it never stands in main text. A
#: single word outweighs the tags around it, so that no short paragraph gets lost.
_TAG_COST, _TAG_RANGE = 0.02, 0.1
#: Log odds from which an element's names speak for or against what it holds.
_TELLING = 1.0
#: What a box takes from the score at most, in places where articles have boxes and elsewhere.
_BOX_COST, _BORDER_COST = 0.2, 10.0


class _Element:
    """An element with the names it bears, the one around it, and counts of what it holds."""

    __slots__ = ("tag", "names", "outer", "block", "words", "linked", "controls", "longest", "titled")

    def __init__(self, tag: str, names: tuple[str, ...], outer: _Element | None, block: int):
        self.tag, self.names, self.outer, self.block = tag, names, outer, block
        self.words = self.linked = self.longest = 0
        self.controls, self.titled = int(tag in _CONTROLS), tag in _TITLED

    def close(self) -> None:
        """Adds what the element holds to the one around it."""
        outer = self.outer
        outer.words += self.words
        outer.linked += self.words if self.tag == "a" else self.linked
        outer.controls += self.controls
        outer.longest = max(outer.longest, 0 if self.tag == "a" else self.longest)
        outer.titled |= self.titled

    def shape(self) -> list[str]:
        """Names for what the element looks like, whatever its author called it: mostly links, or a line with buttons."""
        if self.titled or not self.words:
            return []
        links = 2 * self.linked >= self.words and self.longest < _SENTENCE
        controls = self.controls and self.words <= _WORDS_PER_CONTROL * self.controls
        return ["(links)"] * links + ["(controls)"] * bool(controls)


def _parse(page: str) -> list[tuple[str, str, _Element]]:
    """Texts, tags and comments: their kind, what they hold, and the innermost open element."""
    top = _Element("", (), None, 0)
    open_elements, places, tokens = [top], {}, []

    def close_from(depth: int) -> None:
        while len(open_elements) > depth:
            element = open_elements.pop()
            places[element.tag].pop()
            element.close()

    for found in _TOKEN.finditer(page):
        if found["comment"] is not None:
            tokens.append(("comment", found["comment"], open_elements[-1]))
        elif found["text"]:
            text, inner = html.unescape(found["text"]), open_elements[-1]
            words = len(text.split())
            inner.words += words
            inner.longest = max(inner.longest, words)
            tokens.append(("text", text, inner))
        elif found["tag"]:
            tag = found["tag"].lower()
            depth = places[tag][-1] if places.get(tag) else None
            if found["close"]:
                if depth is not None:
                    close_from(depth)
            elif tag in _VOID:
                open_elements[-1].controls += tag in _CONTROLS
            else:
                if tag in _SELF_CLOSING and depth is not None and open_elements[-1].block == depth:
                    close_from(depth)
                given = " ".join("".join(m) for m in _NAMES.findall(found["attributes"])) if tag != "body" else ""
                names = (*([tag] if tag in _REGIONS else []), *_NAME_PARTS.findall(given.lower()))
                outer, depth = open_elements[-1], len(open_elements)
                open_elements.append(_Element(tag, names, outer, outer.block if tag in _INLINE else depth))
                places.setdefault(tag, []).append(depth)
            tokens.append(("close" if found["close"] else "open", tag, open_elements[-1]))
    close_from(1)
    return tokens


def _around(element: _Element) -> Iterator[_Element]:
    """The named elements that a place lies in, from the innermost outwards."""
    while element:
        if element.names:
            yield element
        element = element.outer


class PageWeights:
    """Weights of tags, and of boxes by the names and, where those are unknown, the shapes of the elements around them."""

    def __init__(self, pages: tuple[str, ...] = LABELLED_PAGES):
        words, tags, main = (Counter(), Counter()), (Counter(), Counter()), False
        parsed = [_parse(page) for page in pages]
        for page in parsed:
            for kind, value, inner in page:
                if kind == "comment":
                    main = value == "main"
                elif kind == "text":
                    for name in {n for element in _around(inner) for n in (*element.names, *element.shape())}:
                        words[main][name] += len(value.split())
                else:
                    tags[main][value] += 1
        odds = {n: math.log((words[1][n] + 0.5) / (words[0][n] + 0.5)) for n in words[0] | words[1]}
        self.places = odds
        self.tags = {t: _TAG_COST + _TAG_RANGE * tags[0][t] / (tags[0][t] + tags[1][t]) for t in tags[0] | tags[1]}
        self.inner = frozenset(n for page in parsed for n in self._names_within(page))

    def _names_within(self, page: list[tuple[str, str, _Element]]) -> set[str]:
        """Names of boxes that stand between two parts of the page's main text."""
        found, since, begun = set(), set(), False
        for kind, value, inner in page:
            if kind == "comment":
                found |= since if begun and value == "main" else set()
                since, begun = set(), True
            elif kind == "text" and value.strip():
                boxes = [e.names for e in _around(inner) if self._odds(e) <= -_TELLING]
                since |= {*boxes[-1]} if boxes else set()
        return found

    def _odds(self, element: _Element) -> float:
        known = [self.places[n] for n in element.names if n in self.places]
        return sum(known) if known or not element.names else sum(self.places.get(n, 0.0) for n in element.shape())

    def place(self, element: _Element, outer: tuple[bool, float]) -> tuple[bool, float]:
        """Whether the element lies in an article, and what the box it lies in takes at most, given the same of ``outer``.

        The latter is 0 if neither the element nor any around it speaks against what it holds.
        """
        in_article, most = outer
        if most or not element.names:
            return outer
        odds = self._odds(element)
        if odds <= -_TELLING:
            return in_article, _BOX_COST if in_article or not self.inner.isdisjoint(element.names) else _BORDER_COST
        return in_article or odds >= _TELLING, 0.0

    def tag(self, name: str) -> float:
        return -self.tags.get(name, _TAG_COST + _TAG_RANGE)


def best_run(scores: list[float]) -> tuple[int, int]:
    """Start and end of the run with the greatest sum above 0, the first of equal ones; an empty run if there is none."""
    best, region, total, start = 0.0, (0, 0), 0.0, 0
    for k, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, k
        total += score
        if total > best:
            best, region = total, (start, k + 1)
    return region


def main_text(page: str | None, weights: PageWeights) -> str:
    """The page's main text in blocks."""
    tokens, scores, taken = [], [], 0.0
    places: dict[_Element, tuple[bool, float]] = {}
    for kind, value, inner in _parse(page or ""):
        if inner not in places:  # elements come in the order in which they open, so only the page itself has none around it
            places[inner] = weights.place(inner, places.get(inner.outer, (False, 0.0)))
        if kind == "comment":
            continue
        score, most = len(value.split()) if kind == "text" else weights.tag(value), places[inner][1]
        if most:
            score = -min(abs(score), max(0.0, most - taken))
            value = "" if kind == "text" else value
        taken = taken - score if most else 0.0
        tokens.append((kind, value))
        scores.append(score)
    blocks = [[]]
    for kind, value in tokens[slice(*best_run(scores))]:
        if kind == "text":
            blocks[-1].append(value)
        elif value not in _INLINE:
            blocks.append([])
        elif value == "br":
            blocks[-1].append(" ")
    joined = (" ".join("".join(block).split()) for block in blocks)
    return "\n\n".join(block for block in joined if block)


def extract_main_text(pages: DataFrame, weights: PageWeights | None = None) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html``, and its length ``n_chars``; such columns are replaced."""
    weights = weights or PageWeights()
    added = StructType([StructField("text", StringType()), StructField("n_chars", LongType())])

    def compute(column: pa.Array) -> list[pa.Array]:
        texts = [main_text(page.as_py(), weights) for page in column]
        return [pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]

    return append_columns(pages, "html", added, compute)


def html_extraction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).drop("html")
