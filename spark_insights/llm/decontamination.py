r"""Removes passages of benchmark items from documents, with a suffix automaton.

Words are runs of ASCII letters and digits, in lower case, and of any characters beyond
ASCII. A window is ``WINDOW_WORDS`` consecutive words of one item; an item with fewer words
is one window. The automaton holds every passage of all items. Fed with a document's words,
it tells at each word the longest passage that ends there, and so which windows do.
Every document word inside a window is hit. Hit passages are cut from the text; a document
of which more than ``MAX_HIT_SHARE`` is hit goes altogether.

The items are the query set: they are taken in blocks of bounded size, each with an
automaton of its own, which a task builds and writes to the shared folder. All documents
stream past each block without a shuffle.
NULL and empty texts have no words and are never hit.
"""

from __future__ import annotations

import math
import pickle
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from spark_insights.llm.job_state import checkpoint_folder, checkpointed
from spark_insights.llm.shared_files import create_folder, read_file, write_file
from spark_insights.llm.text_arrays import (
    ALPHANUMERIC,
    LOWER,
    SpanHasher,
    append_columns,
    put_back,
    set_apart,
    text_blocks,
    word_spans,
)

WINDOW_WORDS = 10
MAX_HIT_SHARE = 0.5
#: Words of items in one automaton; it takes about half a kilobyte a word.
BLOCK_WORDS = 200_000

_ITEMS = ArrayType(StringType())
_PLACES = ArrayType(IntegerType())


class PassageAutomaton:
    """Generalised suffix automaton over the words of items, which finds their windows in other texts."""

    def __init__(self, items: list[tuple[str, list[int]]], window: int):
        self.window = window
        self.steps: list[dict[int, int]] = [{}]
        self.links, self.lengths = [-1], [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        #: Items by the state and length of each of their windows.
        self.items: dict[tuple[int, int], set[str]] = {}
        self.short = sorted({len(w) for _, w in items if 0 < len(w) < window})
        for name, words in items:
            state = 0
            size = min(window, len(words))
            for k, word in enumerate(words):
                state = self.steps[state][word]
                if k + 1 >= size:
                    self.items.setdefault((self._holder(state, size), size), set()).add(name)

    def _new(self, steps: dict[int, int], link: int, length: int) -> int:
        self.steps.append(steps)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.steps) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """The state of the passages of ``target`` that are no longer than one step after ``state``."""
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        copy = self._new(dict(self.steps[target]), self.links[target], self.lengths[state] + 1)
        self.links[target] = copy
        while state >= 0 and self.steps[state].get(word) == target:
            self.steps[state][word] = copy
            state = self.links[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.steps[last]:
            return self._split(last, word, self.steps[last][word])
        fresh = self._new({}, 0, self.lengths[last] + 1)
        while last >= 0 and word not in self.steps[last]:
            self.steps[last][word] = fresh
            last = self.links[last]
        if last >= 0:
            self.links[fresh] = self._split(last, word, self.steps[last][word])
        return fresh

    def _holder(self, state: int, length: int) -> int:
        """The state that holds the last ``length`` words of a passage."""
        while self.lengths[self.links[state]] >= length:
            state = self.links[state]
        return state

    def windows(self, words: Iterable[int]) -> Iterator[tuple[int, int, set[str]]]:
        """Each window found: the position after its last word, its length and its items."""
        state = length = 0
        for k, word in enumerate(words):
            while state and word not in self.steps[state]:
                state = self.links[state]
                length = self.lengths[state]
            if word not in self.steps[state]:
                continue
            state, length = self.steps[state][word], length + 1
            for size in (*self.short, self.window):
                if size > length:
                    break
                items = self.items.get((self._holder(state, size), size))
                if items:
                    yield k + 1, size, items


class BenchmarkBlock:
    """One block of items: their vocabulary and automaton."""

    def __init__(self, items: list[tuple[str, np.ndarray]], window: int):
        self.vocabulary = np.unique(np.concatenate([np.zeros(1, np.uint64), *(w for _, w in items)]))
        numbered = [(name, np.searchsorted(self.vocabulary, w).tolist()) for name, w in items]
        self.automaton = PassageAutomaton(numbered, window)
        self.least = min([window, *(len(w) for _, w in items)])

    def find(self, column: pa.Array) -> list[pa.Array]:
        """Number of words, positions of hit words and names of their items, for each text."""
        places, names, counts = [], [], [np.zeros(0, np.int64)]
        for data, offsets in text_blocks(column):
            hashes, first = _hashed_words(data, offsets)
            counts.append(np.diff(first))
            near = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
            known = self.vocabulary[near] == hashes
            found = [(set(), set()) for _ in range(len(offsets) - 1)]
            for start, stop, text in _runs(known, first, self.least):
                hit, items = found[text]
                for end, size, of in self.automaton.windows(near[start:stop].tolist()):
                    hit.update(range(start - first[text] + end - size, start - first[text] + end))
                    items |= of
            places += [sorted(int(p) for p in hit) for hit, _ in found]
            names += [sorted(items) for _, items in found]
        hits = [pa.array(places, pa.list_(pa.int32())), pa.array(names, pa.list_(pa.string()))]
        return [pa.array(np.concatenate(counts)), *hits]


def _hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    data = LOWER[data]
    words = word_spans(data, offsets, ALPHANUMERIC)
    return SpanHasher(data)(words.starts, words.ends), words.first


def _runs(known: np.ndarray, first: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Runs of at least ``least`` known words within a text: only there can a window lie."""
    opens, closes = known.copy(), known.copy()
    opens[1:] &= ~known[:-1]
    closes[:-1] &= ~known[1:]
    edges = first[(first > 0) & (first < len(known))]
    opens[edges], closes[edges - 1] = known[edges], known[edges - 1]
    starts, stops = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    long = stops - starts >= least
    texts = np.searchsorted(first, starts[long], "right") - 1
    yield from zip(starts[long].tolist(), stops[long].tolist(), texts.tolist())


def _parts(words: np.ndarray, window: int, most: int) -> Iterator[np.ndarray]:
    """An item's words in parts that each hold up to ``most`` of its windows."""
    for start in range(0, max(1, len(words) - window + 1), most):
        yield words[start : start + most + window - 1]


def benchmark_blocks(
    benchmark: DataFrame, folder: str, window: int = WINDOW_WORDS, block_words: int = BLOCK_WORDS
) -> list[str]:
    """Writes the items of ``benchmark`` (``item_id``, ``text``) to the new ``folder`` in blocks, and returns their files.

    Tasks build the blocks; the items never pass through Spark's driver. Items without words or
    id have no windows. A very long item is cut into parts, which may fall into several blocks.
    """
    create_folder(folder)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = [_hashed_words(*b)[0] for b in text_blocks(pa.array([text.as_py()], pa.string()))]
                words = np.concatenate([np.zeros(0, np.uint64), *words])
                for k, part in enumerate(_parts(words, window, block_words) if len(words) else ()):
                    row = {"item": [name], "part": [k], "words": [part.tobytes()]}
                    yield pa.RecordBatch.from_pydict(row, pa.schema({"item": pa.string(), "part": pa.int64(), "words": pa.binary()}))

    def build(table: pa.Table) -> pa.Table:
        items = [(name, np.frombuffer(words, np.uint64)) for name, words in zip(*(table[c].to_pylist() for c in ("item", "words")))]
        name = f"items-{table['block'][0].as_py()}-{TaskContext.get().taskAttemptId()}"
        write_file(folder, name, pickle.dumps(BenchmarkBlock(items, window)))
        return pa.table({"name": [name]})

    items = benchmark.select(F.col("item_id").cast("string"), "text").where("item_id is not null")
    parts = checkpointed(items.mapInArrow(hashed, "item string, part long, words binary"))
    n_words = parts.agg(F.sum(F.octet_length("words")) / 8).first()[0] or 0
    block = F.pmod(F.xxhash64("item", "part"), F.lit(math.ceil(n_words / block_words) or 1))
    built = parts.withColumn("block", block).groupBy("block").applyInArrow(build, "name string")
    return sorted(r.name for r in built.collect())


@lru_cache(maxsize=1)
def _load_block(folder: str, name: str) -> BenchmarkBlock:
    return pickle.loads(read_file(folder, name))


def find_benchmark_words(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_words`` (positions, from 0) and ``hit_items`` (sorted ids as text).

    Columns of those names are replaced.
    """
    folder = f"{checkpoint_folder(docs.sparkSession)}/benchmark-{uuid.uuid4().hex}"
    found = docs.withColumn("hit_words", F.array().cast(_PLACES)).withColumn("hit_items", F.array().cast(_ITEMS))
    added = StructType(
        [StructField("n_words", LongType()), StructField("_block_words", _PLACES), StructField("_block_items", _ITEMS)]
    )
    for name in benchmark_blocks(benchmark, folder, window, block_words) or [None]:

        def find(column: pa.Array, name: str | None = name) -> list[pa.Array]:
            return (_load_block(folder, name) if name else BenchmarkBlock([], window)).find(column)

        found = (
            append_columns(found, "text", added, find)
            .withColumn("hit_words", F.array_union("hit_words", "_block_words"))
            .withColumn("hit_items", F.array_sort(F.array_union("hit_items", "_block_items")))
            .drop("_block_words", "_block_items")
        )
    return found


def _without_hits(text: Column, hits: Column) -> Column:
    """``text`` without its hit words and what follows each up to the next word."""
    word = r"0-9A-Za-z\x{80}-\x{10FFFF}"
    opening = F.regexp_extract(text, f"^[^{word}]*", 0)
    words = F.regexp_extract_all(text, F.lit(f"[{word}]+[^{word}]*"), F.lit(0))
    return F.rtrim(F.concat(opening, F.array_join(F.filter(words, lambda _, k: ~F.array_contains(hits, k)), "")))


def decontaminate(docs: DataFrame, benchmark: DataFrame, max_hit_share: float = MAX_HIT_SHARE) -> DataFrame:
    """``docs``, same columns, without benchmark passages and without documents that are mostly such passages."""
    found = find_benchmark_words(set_apart(docs), benchmark)
    found = found.where(F.size("hit_words") <= max_hit_share * F.col("n_words"))
    cut = F.when(F.size("hit_words") > 0, _without_hits(F.col("text"), F.col("hit_words"))).otherwise(F.col("text"))
    return put_back(found.withColumn("text", cut), docs.columns)


def decontamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark words in every document, and which items they come from."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_benchmark_words(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "hit_items"), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )
