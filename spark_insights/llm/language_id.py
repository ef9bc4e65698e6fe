r"""Language identification with unigram pieces, summed over all segmentations.

For each language a probability is learned for every piece of a fixed public vocabulary. A
word may be cut into pieces in many ways. The forward algorithm sums the probabilities of
all of them, and a text scores the product over its words. The language with the best score
wins; equal scores go to the first in order.

The probabilities come from expectation maximisation over the words of labelled texts,
about ``FIT_TEXTS`` of each language. Words are runs of ASCII letters, in lower case, and
characters beyond ASCII. A word over ``MAX_WORD_BYTES`` counts as several. Texts without a
letter, empty and NULL ones are ``und`` with score 0.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from spark_insights.llm.folds import held_out
from spark_insights.llm.pieces import PieceIndex, Segmentations, gathered, load_pieces, vocabulary_path
from spark_insights.llm.text_arrays import LOWER, SpanHasher, append_columns, text_blocks, word_spans

FIT_TEXTS = 400
FIT_ROUNDS = 3
MAX_WORD_BYTES = 64
UNDETERMINED = "und"

#: Probability of a character that no piece covers.
_UNSEEN = 1e-7
_KNOWN_WORDS = 500_000

_LETTERS = np.zeros(256, bool)
_LETTERS[65:91] = _LETTERS[97:123] = _LETTERS[128:] = True

_FIELDS = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())])


class LanguageModel:
    """Piece probabilities of several languages; remembers the scores of words it has met."""

    def __init__(self, index: PieceIndex, languages: list[str], weights: np.ndarray):
        self.index, self.languages, self.weights = index, languages, weights
        self._words = np.zeros(0, np.uint64)
        self._scores = np.zeros((0, len(languages)))

    def _word_scores(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes, sample, inverse = np.unique(SpanHasher(data)(starts, ends), return_index=True, return_inverse=True)
        known = np.isin(hashes, self._words, assume_unique=True)
        if not known.all():
            fresh = sample[~known]
            words, first = gathered(data, starts[fresh], ends[fresh])
            ways = Segmentations(self.index, words, first)
            sums = ways.sums(self.weights)[ways.tails]
            if len(self._words) > _KNOWN_WORDS:
                self._words, self._scores = self._words[:0], self._scores[:0]
                return self._word_scores(data, starts, ends)
            merged = np.concatenate([self._words, hashes[~known]])
            order = np.argsort(merged)
            self._words = merged[order]
            self._scores = np.concatenate([self._scores, np.log(np.maximum(sums, 1e-290))])[order]
        return self._scores[np.searchsorted(self._words, hashes)][inverse]

    def predict(self, column: pa.Array) -> list[pa.Array]:
        names, scores = [], []
        for data, offsets in text_blocks(column):
            data = LOWER[data]
            starts, ends, first = letter_words(data, offsets)
            totals = np.zeros((len(starts) + 1, len(self.languages)))
            if len(starts):
                np.cumsum(self._word_scores(data, starts, ends), axis=0, out=totals[1:])
            totals = totals[first[1:]] - totals[first[:-1]]
            best = totals.argmax(axis=1)
            shares = np.exp(totals - totals.max(axis=1, keepdims=True))
            lettered = _has_letter(data, offsets, np.diff(first) > 0)
            names += [self.languages[k] if ok else UNDETERMINED for k, ok in zip(best, lettered)]
            scores.append(np.where(lettered, 1 / shares.sum(axis=1), 0.0))
        return [pa.array(names, pa.string()), pa.array(np.concatenate([np.zeros(0), *scores]))]


def letter_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of a block's words, none too long, and where each text's begin."""
    words = word_spans(data, offsets, _LETTERS)
    parts = np.maximum(1, -(-(words.ends - words.starts) // MAX_WORD_BYTES))
    starts = np.repeat(words.starts, parts)
    starts = starts + MAX_WORD_BYTES * (np.arange(len(starts)) - np.repeat(np.cumsum(parts) - parts, parts))
    first = np.concatenate([[0], np.cumsum(parts)])
    for _ in range(3):  # a cut doesn't part a character's bytes
        starts = starts + ((data[starts] & 0xC0) == 0x80) if len(starts) else starts
    ends = np.append(starts[1:], 0)
    ends[first[1:] - 1] = words.ends
    return starts, ends, first[words.first]


def _has_letter(data: np.ndarray, offsets: np.ndarray, worded: np.ndarray) -> np.ndarray:
    """Texts with a letter; only those without an ASCII one need a closer look."""
    ascii_letters = np.concatenate([[0], np.cumsum(_LETTERS[data] & (data < 128))])[offsets]
    lettered = np.diff(ascii_letters) > 0
    for k in np.flatnonzero(worded & ~lettered):
        lettered[k] = any(c.isalpha() for c in data[offsets[k] : offsets[k + 1]].tobytes().decode())
    return lettered


def _fit(index: PieceIndex, texts: pd.Series) -> np.ndarray:
    """Piece probabilities under which the words of ``texts`` are likeliest."""
    words = {}
    for data, offsets in text_blocks(pa.array(texts, pa.string())):
        data = LOWER[data]
        starts, ends, _ = letter_words(data, offsets)
        hashes, sample, times = np.unique(SpanHasher(data)(starts, ends), return_index=True, return_counts=True)
        for key, a, b, n in zip(hashes.tolist(), starts[sample], ends[sample], times):
            words.setdefault(key, [data[a:b].tobytes(), 0])[1] += int(n)
    weights = np.full((len(index.sizes) + 1, 1), 1 / len(index.sizes))
    weights[-1] = _UNSEEN
    if not words:
        return weights[:, 0]
    first = np.concatenate([[0], np.cumsum([len(w) for w, _ in words.values()])])
    ways = Segmentations(index, np.frombuffer(b"".join(w for w, _ in words.values()), np.uint8), first)
    times = np.array([n for _, n in words.values()], float)
    word_of = np.searchsorted(ways.tails, ways.ends)
    for _ in range(FIT_ROUNDS):
        ahead, behind = ways.sums(weights)[:, 0], ways.sums(weights, backward=True)[:, 0]
        share = ahead[ways.starts] * weights[ways.pieces, 0] * ways.scales * behind[ways.ends] / ahead[ways.tails][word_of]
        counts = np.bincount(ways.pieces, share * times[word_of], len(weights))
        weights = ((counts + 0.01) / (counts.sum() + 0.01 * len(counts)))[:, None]
        weights[-1] = _UNSEEN
    return weights[:, 0]


def fit_language_model(docs: DataFrame, vocabulary: str, texts_per_language: int = FIT_TEXTS) -> LanguageModel:
    """Learns every non-NULL ``lang`` from its texts, or from about ``texts_per_language`` of them if there are more.

    Which texts are taken depends on a hash of ``doc_id`` only. Each language is fitted by a
    task of its own; what comes back is one probability per piece and language.
    """
    pieces = [p for p in load_pieces(vocabulary) if _LETTERS[np.frombuffer(p, np.uint8)].all()]
    index = PieceIndex(pieces)
    labelled = docs.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel(index, [UNDETERMINED], np.full((len(pieces) + 1, 1), _UNSEEN))
    taken = F.lit(False)
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1_000_000))
    for lang, size in sizes.items():
        taken = taken | ((F.col("lang") == lang) & (draw < int(1_000_000 * texts_per_language / size) + 1))

    def fit(frame: pd.DataFrame) -> pd.DataFrame:
        weights = np.log(_fit(index, frame["text"]))
        return pd.DataFrame({"lang": [frame["lang"].iloc[0]], "weights": [weights.tolist()]})

    fitted = labelled.where(taken).groupBy("lang").applyInPandas(fit, "lang string, weights array<double>").collect()
    fitted.sort(key=lambda r: r["lang"])
    return LanguageModel(index, [r["lang"] for r in fitted], np.exp(np.array([r["weights"] for r in fitted]).T))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the share of the best language in all; such columns are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return append_columns(docs, "text", _FIELDS, lambda column: shared.value.predict(column))


def language_id_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the documents that aren't held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").withColumn("held_out", held_out())
    model = fit_language_model(docs.where("not held_out"), vocabulary_path())
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop("text")
