r"""Collocations: phrases of two or three words that occur together far more often than apart.

Texts are cut into pieces at punctuation and line ends and these into words, ASCII letters in
lower case. Every word with up to two that follow it in its piece is a suffix. A task first
counts equal suffixes among its own texts. All suffixes with the same two leading words then
meet in one task, which sorts pointers to them by multikey three-way quicksort: a stretch of
pointers is parted by one word into smaller, equal and greater ones, and the equal ones go on
to the next word until the last. The size of a stretch of equal ones is the phrase's count, and
a stretch smaller than a phrase must be is given up at once.

Everything is counted per language, and NULL is the language ``und``. A phrase's score is the
share of occurrences of its two parts that it makes up, in millionths: ``a * a / (l * r)``, by
the cut that gives the lowest. Counts and scores are exact whole numbers. NULL, empty texts and
texts without words add nothing, repeated rows count each time, and a text of any length is
read whole. Equal scores go by count, then by the phrase's bytes. Other columns are not read.

Words are told apart by 64-bit hashes of language and word.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spark_insights.llm.job_state import checkpointed
from spark_insights.llm.pieces import gathered
from spark_insights.llm.text_arrays import LOWER, SpanHasher, Spans, mixed, text_blocks, word_spans

UNKNOWN_LANGUAGE = "und"
LONGEST = 3
#: Words that one task sorts at a time, about.
ROUTE_WORDS = 500_000
#: Words or suffixes that are counted together before they are sent.
_COUNTED = 1 << 20

_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?\n\v\f\r"]] = True
_WORD = ~_BREAKS
_WORD[[*b" \t"]] = False


def _words(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, Spans, np.ndarray, np.ndarray]]:
    """Block by block: bytes, words, their keys and the row of each."""
    languages = pc.fill_null(batch.column(0), UNKNOWN_LANGUAGE)
    row = 0
    for data, offsets in text_blocks(batch.column(1)):
        names, name_offsets = next(text_blocks(languages.slice(row, len(offsets) - 1), 1 << 62))
        data = LOWER[data]
        words = word_spans(data, offsets, _WORD)
        owners = words.owners()
        # mixed first, or a word and a language of the same name could change places
        keys = mixed(SpanHasher(data)(words.starts, words.ends))
        keys += SpanHasher(names)(name_offsets[:-1], name_offsets[1:])[owners]
        yield data, words, mixed(keys), row + owners
        row += len(offsets) - 1


def _distinct_words(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array, pa.Array]]:
    """Block by block: keys, counts, languages and letters of distinct words."""
    languages = pc.fill_null(batch.column(0), UNKNOWN_LANGUAGE)
    for data, words, keys, rows in _words(batch):
        keys, sample, counts = np.unique(keys, return_index=True, return_counts=True)
        letters, first = gathered(data, words.starts[sample], words.ends[sample])
        texts = pa.StringArray.from_buffers(len(keys), pa.py_buffer(first.astype(np.int32)), pa.py_buffer(letters))
        yield keys, counts, languages.take(pa.array(rows[sample])), texts


def _gathered(batches: Iterator[Iterator[tuple]]) -> Iterator[list[tuple]]:
    """Blocks' results in lists of about ``_COUNTED`` entries."""
    held, size = [], 0
    for part in chain.from_iterable(batches):
        held.append(part)
        size += part[0].shape[-1]
        if size >= _COUNTED:
            yield held
            held, size = [], 0
            pa.default_memory_pool().release_unused()
    if size:
        yield held


def count_words(docs: DataFrame) -> DataFrame:
    """``key``, ``lang``, ``word`` and ``n`` for every word of ``docs`` (``lang``, ``text``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parts in _gathered(_distinct_words(batch) for batch in batches):
            keys, sample, inverse = np.unique(np.concatenate([p[0] for p in parts]), return_index=True, return_inverse=True)
            counts = np.bincount(inverse, np.concatenate([p[1] for p in parts])).astype(np.int64)
            names, texts = (pa.concat_arrays([p[k] for p in parts]).take(pa.array(sample)) for k in (2, 3))
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), names, texts, pa.array(counts)], ["key", "lang", "word", "n"])

    counted = docs.select("lang", "text").mapInArrow(count, "key long, lang string, word string, n long")
    return counted.groupBy("key", "lang", "word").agg(F.sum("n").alias("n"))


def _suffixes(data: np.ndarray, words: Spans, keys: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Suffixes of two or three words, as rows of their words' keys, 0 for none."""
    breaks = np.concatenate([[0], np.cumsum(_BREAKS[data])])
    joined = np.zeros(len(keys) + 2, bool)
    joined[: max(0, len(keys) - 1)] = (breaks[words.starts[1:]] == breaks[words.ends[:-1]]) & (rows[1:] == rows[:-1])
    at = np.flatnonzero(joined)
    suffixes = np.zeros((LONGEST, len(at)), np.uint64)
    suffixes[0], suffixes[1] = keys[at], keys[at + 1]
    long = joined[at + 1]
    suffixes[2, long] = keys[at[long] + 2]
    return suffixes


def _counted(suffixes: np.ndarray) -> np.ndarray:
    """Distinct suffixes by their leading pair, with counts as a last row."""
    by = _pair_keys(suffixes[0], suffixes[1]) & ~np.uint64(0xFFFFFF) | suffixes[2] >> np.uint64(40)
    suffixes = suffixes[:, np.argsort(by)]
    first = np.flatnonzero(np.append(True, (suffixes[:, 1:] != suffixes[:, :-1]).any(axis=0))[: len(by)])
    return np.concatenate([suffixes[:, first], np.diff(np.append(first, len(by)))[None].astype(np.uint64)])


def _pair_keys(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    return mixed(one ^ (two << np.uint64(1) | two >> np.uint64(63)))


def sorted_phrases(words: np.ndarray, counts: np.ndarray, least: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Phrases that occur ``least`` times or more, by multikey three-way quicksort of pointers to suffixes.

    ``words`` has a row for each word of a suffix, 0 where it has ended. Yields, over and over,
    a number of words, a pointer to a suffix that starts with each phrase found, and its count.
    All stretches of pointers are parted at once, each by the word in its middle.
    """
    pointers = np.arange(words.shape[1])
    starts, depths = np.zeros(1, np.int64), np.zeros(1, np.int64)
    while len(pointers):
        sizes = np.diff(np.append(starts, len(pointers)))
        at = np.repeat(depths, sizes)
        symbols = words[at, pointers]
        pivots = np.repeat(symbols[starts + sizes // 2], sizes)
        side = (symbols >= pivots).astype(np.int64) + (symbols > pivots)
        stretches = np.repeat(np.arange(len(sizes)) * 3, sizes) + side
        totals = np.bincount(stretches, counts[pointers], 3 * len(sizes)).astype(np.int64)
        equal = np.arange(len(totals)) % 3 == 1
        depth = np.repeat(depths, 3)
        one_of = np.zeros(len(totals), np.int64)
        one_of[stretches] = pointers
        # a stretch of ended suffixes is no phrase of its own
        ended = equal & (words[depth, one_of] == 0)
        alive = (totals >= least) & ~ended
        for k in range(1, len(words)):
            found = np.flatnonzero(alive & equal & (depth == k))
            if len(found):
                yield k + 1, one_of[found], totals[found]
        alive &= ~(equal & (depth == len(words) - 1))
        kept = alive[stretches]
        pointers, stretches = pointers[kept], stretches[kept]
        # few stretches: numbers of two bytes sort in linear time
        pointers = pointers[np.argsort(stretches.astype(np.uint16) if len(totals) <= 1 << 16 else stretches, kind="stable")]
        left = np.flatnonzero(alive)
        sizes = np.bincount(stretches, minlength=len(totals))[left]
        starts, depths = np.cumsum(sizes) - sizes, (depth + equal)[left]


def count_phrases(docs: DataFrame, routes: int, least: int) -> DataFrame:
    """Phrases of ``docs`` that occur ``least`` times or more: keys of their words as ``one``, ``two``, ``three``, and ``a``."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parts in _gathered(((_suffixes(*block),) for block in _words(batch)) for batch in batches):
            suffixes = _counted(np.concatenate([p[0] for p in parts], axis=1))
            route = (_pair_keys(suffixes[0], suffixes[1]) >> np.uint64(32)) * np.uint64(routes) >> np.uint64(32)
            cuts = np.flatnonzero(np.diff(route.astype(np.int64), prepend=-1, append=-1))
            packed = [suffixes[:, a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
            numbers = pa.array(route[cuts[:-1]].astype(np.int32))
            yield pa.RecordBatch.from_arrays([numbers, pa.array(packed, pa.binary())], ["route", "suffixes"])

    def sort(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(p.as_buffer(), np.uint64).reshape(LONGEST + 1, -1) for p in table["suffixes"]]
        suffixes = np.concatenate(parts, axis=1)
        words, found = suffixes[:LONGEST], [np.zeros((LONGEST + 1, 0), np.int64)]
        for size, pointers, counts in sorted_phrases(words, suffixes[LONGEST].astype(np.int64), least):
            phrase = words[:, pointers].view(np.int64)
            phrase[size:] = 0
            found.append(np.concatenate([phrase, counts[None]]))
        return pa.table(dict(zip(["one", "two", "three", "a"], np.concatenate(found, axis=1))))

    sent = docs.select("lang", "text").mapInArrow(send, "route int, suffixes binary")
    return sent.groupBy("route").applyInArrow(sort, "one long, two long, three long, a long")


def _cut(left: str, right: str) -> Column:
    """Score and parts of a phrase that occurs ``a`` times; its parts occur ``left`` and ``right`` times.

    Decimals hold the products of counts up to 10^15.
    """
    a, left_count, right_count = (f"cast({c} as decimal(15))" for c in ("a", left, right))
    score = F.expr(f"(1000000 * {a} * {a}) div ({left_count} * {right_count})")
    return F.struct(score.alias("score"), F.col(left).alias("l"), F.col(right).alias("r"))


def find_collocations(docs: DataFrame, least: int = 10, first: int = 2000, most_percent_inside: int = 50) -> DataFrame:
    """Each language's ``first`` collocations: ``lang``, ``rank``, ``phrase``, counts ``a``, ``l``, ``r``, ``n`` and ``score``.

    A phrase needs ``least`` occurrences, and is left out if one longer phrase around it makes
    up ``most_percent_inside`` percent of them or more.
    """
    words = checkpointed(count_words(docs))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    total = words.agg(F.sum("n")).first()[0] or 0
    phrases = checkpointed(count_phrases(docs, max(1, -(-total // ROUTE_WORDS)), least))
    words = words.where(F.col("n") >= least)
    pairs, triples = phrases.where("three = 0").drop("three"), phrases.where("three <> 0")

    # a phrase around a pair only counts against it if it is frequent itself
    none = F.lit(0).cast("long")
    around = triples.select("one", "two", none.alias("a"), F.col("a").alias("longer")).unionAll(
        triples.select(F.col("two").alias("one"), F.col("three").alias("two"), none.alias("a"), F.col("a").alias("longer"))
    )
    pairs = pairs.withColumn("longer", none).unionAll(around).groupBy("one", "two").agg(F.max("a").alias("a"), F.max("longer").alias("longer"))

    def named(name: str, *more: str) -> DataFrame:
        return words.select(F.col("key").alias(name), F.col("word").alias(f"word_{name}"), F.col("n").alias(f"n_{name}"), *more)

    pairs = checkpointed(pairs.join(named("one", "lang"), "one").join(named("two"), "two"))
    alone = 100 * F.col("longer") < most_percent_inside * F.col("a")
    words_of_pair = F.concat_ws(" ", "word_one", "word_two")
    short = pairs.where(alone).select("lang", words_of_pair.alias("phrase"), "a", _cut("n_one", "n_two").alias("cut"))

    ahead = pairs.select("one", "two", "lang", words_of_pair.alias("words_ahead"), "n_one", F.col("a").alias("n_ahead"))
    behind = pairs.select("one", "two", "word_two", "n_two", F.col("a").alias("n_behind")).toDF("two", "three", "word_three", "n_three", "n_behind")
    early, late = _cut("n_one", "n_behind"), _cut("n_ahead", "n_three")
    long = triples.join(ahead, ["one", "two"]).join(behind, ["two", "three"]).select(
        "lang",
        F.concat_ws(" ", "words_ahead", "word_three").alias("phrase"),
        "a",
        F.when(late["score"] < early["score"], late).otherwise(early).alias("cut"),
    )
    found = short.unionAll(long).select("lang", "phrase", "a", "cut.*")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= first)
    return found.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 2,000 collocations of each language of the documents."""
    found = find_collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.withColumn("rank", F.col("rank").cast("long"))
