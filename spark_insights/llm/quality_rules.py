r"""Quality rules whose limits follow each language's and source's own texts.

Every text gets a few shape measures. Mergeable quantile sketches of each measure,
one per language and source, give the limits: a text fails when a measure lies far
above the upper quartile of its group. Small groups use their language's merged
sketch, and small languages that of all texts. Two fixed rules come first: texts
under ``MIN_WORDS`` words, and texts of which over half the words stand in repeated
three-word windows, always fail.

Words are runs of anything but white space. NULL and empty texts have none and fail.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from spark_insights.llm.job_state import checkpointed
from spark_insights.llm.text_arrays import (
    SPACED,
    SpanHasher,
    append_columns,
    line_spans,
    mixed,
    per_text,
    text_blocks,
    window_hashes,
    windows_within,
    word_spans,
)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A group of this many texts weighs as much as its language in its limits, and a language as much as all texts.
EVEN_ROWS = 50
#: How many interquartile ranges above the upper quartile a measure may lie.
SPREADS = 4.0

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Measures with the least distance above the upper quartile that counts as far, so
#: that a group in which nearly all texts are at 0 doesn't reject every other text.
MEASURES = {"symbol_share": 0.02, "capital_share": 0.2, "mean_word_chars": 2.0, "repeated_share": 0.3, "dup_line_share": 0.4}

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"[#*$%&|<>]"[1:-1])] = True
_CAPITALS = np.zeros(256, bool)
_CAPITALS[65:91] = True
_CHARACTERS = (np.arange(256) & 0xC0) != 0x80

_FIELDS = StructType([StructField(c, LongType()) for c in COUNTS] + [StructField(m, DoubleType()) for m in MEASURES])


def _measure(column: pa.Array) -> list[pa.Array]:
    parts = [_measure_block(*block) for block in text_blocks(column)]
    whole = [np.concatenate(p) for p in zip(*parts)] if parts else [np.zeros(0)] * len(_FIELDS)
    return [pa.array(v, pa.int64() if k < len(COUNTS) else pa.float64()) for k, v in enumerate(whole)]


def _measure_block(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    texts = len(offsets) - 1
    sums = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
    words, hasher = word_spans(data, offsets, SPACED), SpanHasher(data)
    n_words = np.diff(words.first)
    word_chars = sums(_CHARACTERS[data] & SPACED[data])
    n_symbols = sums(_SYMBOLS[data])

    owners = words.owners()
    windows = np.flatnonzero(windows_within(words.first, 3))
    keys = mixed(window_hashes(hasher(words.starts, words.ends), 3)[windows] + owners[windows].astype(np.uint64))
    repeated = np.zeros(len(owners) + 2, bool)
    again = windows[_repeated(keys)]
    for k in range(3):
        repeated[again + k] = True
    n_repeat = per_text(repeated[: len(owners)], owners, texts)

    lines = line_spans(data, offsets)
    filled = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    line_owners = lines.owners()[filled]
    keys = mixed(hasher(lines.starts[filled], lines.ends[filled]) + line_owners.astype(np.uint64))
    n_lines = np.bincount(line_owners, minlength=texts)
    earliest = np.unique(keys, return_index=True)[1]
    n_dup = n_lines - np.bincount(line_owners[earliest], minlength=texts)

    share = lambda part, whole: part / np.maximum(whole, 1)
    return [
        n_words, word_chars, n_symbols, n_dup, n_repeat,
        share(n_symbols, word_chars), share(sums(_CAPITALS[data]), word_chars), share(word_chars, n_words),
        share(n_repeat, n_words), share(n_dup, n_lines),
    ]


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which values occur twice or more."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    flags = np.zeros(len(keys), bool)
    flags[order[1:][same]] = flags[order[:-1][same]] = True
    return flags


def measure_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts and measures of ``text``; columns of those names are replaced."""
    return append_columns(docs, "text", _FIELDS, _measure)


def group_limits(measured: DataFrame) -> DataFrame:
    """Upper limit of every measure per ``lang`` and ``source``, from merged sketches.

    A group's own limit counts for more the more texts it has; the rest of the weight goes to
    the limits of its language and of all texts. One text more or less hardly moves a limit.
    """
    groups = checkpointed(
        measured.groupBy("lang", "source").agg(
            F.count("*").alias("rows"), *(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES)
        )
    )
    merged = [F.sum("rows").alias("rows"), *(F.kll_merge_agg_double(m).alias(m) for m in MEASURES)]
    by_lang = groups.groupBy("lang").agg(*merged)
    overall = groups.agg(*merged)
    level = lambda frame, name: frame.select(
        *(c for c in ("lang", "source") if c in frame.columns), F.struct("rows", *MEASURES).alias(name)
    )
    lang = level(by_lang, "of_lang").withColumnRenamed("lang", "its_lang")
    joined = (
        level(groups, "of_group")
        .join(lang, F.col("lang").eqNullSafe(F.col("its_lang")))
        .join(F.broadcast(level(overall, "of_all")))
    )

    def limit(level: str, measure: str) -> Column:
        quartile = lambda rank: F.kll_sketch_get_quantile_double(F.col(f"{level}.{measure}"), F.lit(rank))
        return quartile(0.75) + F.greatest(F.lit(MEASURES[measure]), SPREADS * (quartile(0.75) - quartile(0.25)))

    def blended(measure: str) -> Column:
        value = limit("of_all", measure)
        for level in ("of_lang", "of_group"):
            weight = F.col(f"{level}.rows") / (F.col(f"{level}.rows") + EVEN_ROWS)
            value = weight * limit(level, measure) + (1 - weight) * value
        return value.alias(f"{measure}_limit")

    return joined.select(F.col("lang").alias("limit_lang"), F.col("source").alias("limit_source"), *map(blended, MEASURES))


def apply_quality_rules(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` its counts, measures, limits, ``base_failed`` and ``kept``.

    Reads ``doc_id``, ``text``, ``lang`` and ``source``. NULL is a language and a source of its own.
    """
    measured = checkpointed(measure_texts(docs.select("doc_id", "text", "lang", "source")).drop("text"))
    same_group = F.col("lang").eqNullSafe(F.col("limit_lang")) & F.col("source").eqNullSafe(F.col("limit_source"))
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    within = F.lit(True)
    for m in MEASURES:
        within = within & (F.col(m) <= F.col(f"{m}_limit"))
    return (
        measured.join(group_limits(measured), same_group)
        .drop("limit_lang", "limit_source")
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & within)
    )


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality rules over all documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return apply_quality_rules(docs).select("doc_id", *COUNTS, "base_failed", "kept", *MEASURES)
