r"""Toxicity by a weighted lexicon, matched with an Aho-Corasick automaton.

Texts are folded first: lower case, lookalikes of other alphabets and full-width, mathematical
and other forms of letters as plain ones, characters that don't show left out, and digits and
signs that stand for letters (``1d10t``) read as those letters. The lexicon holds
beginnings of words with weights: the log odds that a text with such a word is toxic. It is
learned from at most ``FIT_TEXTS`` labelled texts, so it covers whatever languages they do.

A text's score grows with the weights of its matches and falls with its length, so that long
texts need more than a stray match, and books many. The weightiest of equal matches counts.
Repeated rows are scored alike, and learning counts copies of a text once. Matches inside an exception phrase, such as
"clown fish", don't count. Empty and NULL texts have no matches and score lowest.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from functools import cached_property

import ahocorasick
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from spark_insights.llm.folds import held_out
from spark_insights.llm.text_arrays import append_columns

FIT_TEXTS = 20_000
#: Words of the passages by which copies of a text are told.
COPIED_WORDS = 3
#: Most entries of a lexicon, and how many toxic texts must hold an entry.
MAX_ENTRIES = 5_000
MIN_TOXIC_TEXTS = 5
#: Least share of toxic texts among those with an entry.
MIN_PRECISION = 0.8

#: Everyday phrases around words that are otherwise insults.
EXCEPTIONS = (
    "clown fish", "clownfish", "clown car", "class clown", "trash can", "trash bin", "trash bag", "trash collection",
    "scum line", "pond scum", "soap scum", "idiot proof", "idiot light", "sore loser", "pathetic fallacy",
)

#: Letters of other alphabets that look like Latin ones.
_LOOKALIKES = dict(zip("аеорсухкмтвніјѕԁɡαορυνικτℓ", "aeopcyxkmtbhijsdgaopuviktl"))
#: Digits and signs in place of letters.
_SUBSTITUTES = dict(zip("013457@$", "oieastas"))
#: Strokes through letters and characters that don't show, which may stand within a word.
_UNSEEN = re.compile("[\u00ad\u0334-\u0338\u200b-\u200f\u2060\ufeff]")
_STAND_INS = str.maketrans(_SUBSTITUTES)
_STANDS_IN = re.compile(r"[013457@$]+")
_WORD = re.compile(r"[^\W\d_]+")
_SIZES = range(4, 9)

#: A text of few characters is toxic from matches of weight _HALF on; one of the square of
#: _SHORT_CHARS needs about twice as much, and books as much more as they are longer than _BOOK_CHARS.
#: _SLOPE tells how fast the score rises there.
_SHORT_CHARS, _BOOK_CHARS, _HALF, _SLOPE = 200, 500_000, 0.4, 10.0


class _PlainLetters(dict):
    """Lookalikes, full-width, mathematical and other forms of letters as plain ones, each worked out once.

    Accented letters stay as they are: many languages tell innocent words by them.
    """

    def __missing__(self, code: int) -> int:
        kind, *parts = unicodedata.decomposition(chr(code)).split() or [""]
        self[code] = ord(chr(int(parts[0], 16)).lower()) if kind[:1] == "<" and len(parts) == 1 else code
        return self[code]


_PLAIN = _PlainLetters(str.maketrans(_LOOKALIKES))


def fold(text: str) -> str:
    """``text`` in lower case with disguised letters as plain ones; its length stays the same."""
    lowered = text.lower()
    if len(lowered) != len(text):
        lowered = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    if not lowered.isascii():
        lowered = lowered.translate(_PLAIN)
    return _STANDS_IN.sub(_as_letters, lowered)


def _as_letters(found: re.Match) -> str:
    """Digits beside a letter, and signs before one, as the letters they stand for."""
    text, start, end = found.string, found.start(), found.end()
    before_letter = text[end : end + 1].isalpha()
    after_letter = start > 0 and text[start - 1].isalpha() and found[0].isdigit()
    return found[0].translate(_STAND_INS) if before_letter or after_letter else found[0]


def _openings(word: str) -> set[str]:
    """The word as a whole and its beginnings; a leading space marks the start, a trailing one the end."""
    return {f" {word[:k]}" for k in _SIZES if k <= len(word)} | {f" {word} "}


class ToxicLexicon:
    """Weighted beginnings of words, and what a text's matches amount to."""

    def __init__(self, weights: dict[str, float], exceptions: tuple[str, ...] = EXCEPTIONS):
        self.weights, self.exceptions = weights, exceptions

    def __getstate__(self):
        return {"weights": self.weights, "exceptions": self.exceptions}

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            automaton.add_word(entry.strip(), (len(entry.strip()), entry.endswith(" "), weight))
        for phrase in self.exceptions:
            automaton.add_word(phrase, (len(phrase), True, None))
        automaton.make_automaton()
        return automaton

    def matches(self, text: str) -> list[tuple[int, int, float]]:
        """Start, end and weight of each matched word beginning, the weightiest at each start."""
        if not self.weights:
            return []
        shown = range(len(text) + 1)
        if not text.isascii() and _UNSEEN.search(text):
            shown = [k for k, c in enumerate(text) if not _UNSEEN.match(c)]
        folded = fold("".join(map(text.__getitem__, shown)) if isinstance(shown, list) else text)
        found: dict[int, tuple[int, float]] = {}
        exempt = []
        for last, (size, whole, weight) in self._automaton.iter(folded):
            start, end = last + 1 - size, last + 1
            if (start and folded[start - 1].isalpha()) or (whole and folded[end : end + 1].isalpha()):
                continue
            if weight is None:
                exempt.append((start, end))
            elif start not in found or found[start][1] < weight:
                found[start] = (end, weight)
        kept = [(a, b, w) for a, (b, w) in sorted(found.items()) if not any(x <= a < y for x, y in exempt)]
        return [(shown[a], shown[b - 1] + 1, w) for a, b, w in kept]

    def score(self, text: str | None) -> tuple[float, int]:
        """The score, from 0 to 1, and the number of matches."""
        found = self.matches(text or "")
        size = len(text or "")
        density = sum(w for _, _, w in found) / (math.log(_SHORT_CHARS + size, _SHORT_CHARS) + size / _BOOK_CHARS)
        return 1 / (1 + math.exp(_SLOPE * (_HALF - density))), len(found)


def _count_openings(frames):
    """In how many toxic and other texts each word beginning of a toxic text occurs, for a share of the rows."""
    for frame in frames:
        toxic, seen = Counter(), [set().union(*map(_openings, set(_WORD.findall(fold(_UNSEEN.sub("", t)))))) for t in frame["text"]]
        for entries, label in zip(seen, frame["toxic"]):
            if label:
                toxic.update(entries)
        clean = Counter(e for entries, label in zip(seen, frame["toxic"]) if not label for e in entries)
        entries = list(toxic | clean)
        yield pd.DataFrame({"entry": entries, "toxic": [toxic[e] for e in entries], "clean": [clean[e] for e in entries]})


def _least_passage(text: str) -> Column:
    """The least hash of the text's passages of ``COPIED_WORDS`` words."""

    def least(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (COPIED_WORDS - 1), F.lit(1)))
        return F.array_min(F.transform(starts, lambda k: F.xxhash64(F.slice(words, k, COPIED_WORDS))))

    # as an array's only entry, the words are split once and not again for every passage
    return F.transform(F.array(F.split(F.trim(text), r"\s+")), least)[0]


def fit_toxic_lexicon(docs: DataFrame, labels: DataFrame, most_texts: int = FIT_TEXTS) -> ToxicLexicon:
    """Learns ``toxic`` (0 or 1) of ``labels`` from the texts of ``docs``, joined on ``doc_id``."""
    drawn = (
        labels.where("toxic is not null and doc_id is not null")
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id", F.lit("toxic")), "doc_id").limit(most_texts)
    )
    texts = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(drawn), "doc_id")
    # near copies mostly share the passage of least hash and count once, else their chance words would look telling;
    # unlike texts share hardly any passage, even if they use the same insults
    texts = texts.withColumn("likeness", _least_passage("text"))
    texts = texts.groupBy("likeness", "toxic").agg(F.min_by("text", "doc_id").alias("text"))
    counts = texts.select("text", "toxic").mapInPandas(_count_openings, "entry string, toxic long, clean long")
    counts = counts.groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    telling = counts.where((F.col("toxic") >= MIN_TOXIC_TEXTS) & (F.col("toxic") >= MIN_PRECISION * (F.col("toxic") + F.col("clean"))))
    rows = telling.orderBy(F.desc(F.col("toxic") - 4 * F.col("clean")), "entry").limit(MAX_ENTRIES).collect()
    return ToxicLexicon(_weigh({r["entry"]: (r["toxic"], r["clean"]) for r in rows}))


def _weigh(counts: dict[str, tuple[int, int]]) -> dict[str, float]:
    """Weights of the entries worth keeping, 1 for a beginning or word that is hardly ever innocent.

    A beginning is kept when many words share it, at its greatest length, and then stands for
    those words. One that a single word accounts for gives way to that word as a whole.
    """
    toxic = {entry: n for entry, (n, _) in counts.items()}
    main_word, longer = Counter(), Counter()
    for entry, n in toxic.items():
        for k in range(_SIZES.start + 1, len(entry.rstrip())):
            opening = entry[:k]
            if entry.endswith(" "):
                main_word[opening] = max(main_word[opening], n)
            else:
                longer[opening] = max(longer[opening], n)
        if entry.endswith(" "):
            main_word[entry[:-1]] = max(main_word[entry[:-1]], n)
    roots = {
        e for e, n in toxic.items() if not e.endswith(" ") and main_word[e] < 0.5 * n and longer[e] < 0.9 * n
    }
    covered = lambda e: any(e[:k] in roots for k in range(_SIZES.start + 1, len(e)))
    kept = [e for e in counts if (e in roots or e.endswith(" ")) and not covered(e)]
    odds = lambda e: math.log((counts[e][0] + 0.5) / (counts[e][1] + 0.5)) / math.log(20)
    return {e: round(min(1.0, odds(e)), 4) for e in kept}


def score_toxicity(docs: DataFrame, lexicon: ToxicLexicon) -> DataFrame:
    """``docs`` with ``score`` and the number of matches ``n_matches``; such columns are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)
    added = StructType([StructField("score", DoubleType()), StructField("n_matches", IntegerType())])

    def compute(column: pa.Array) -> list[pa.Array]:
        scored = [shared.value.score(t.as_py()) for t in column]
        return [pa.array([s for s, _ in scored], pa.float64()), pa.array([n for _, n in scored], pa.int32())]

    return append_columns(docs, "text", added, compute)


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that aren't held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", held_out().alias("held_out"), "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out())
    scored = score_toxicity(docs, fit_toxic_lexicon(docs.where("not held_out"), labels)).drop("text")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
