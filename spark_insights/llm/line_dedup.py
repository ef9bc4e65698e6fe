r"""Removes passages that an earlier document already has, line by line.

A passage is a run of lines with ``BLOCK_WORDS`` words or more in all that follow each other in
both documents. Lines moved into another order, or taken one by one from several documents,
are none, however many there are.

1. From each line on, and up to each line, the shortest passage is hashed. Together these
   cover every longer passage that two documents share, wherever it begins and ends.
2. The smallest ``doc_id`` that has a passage becomes its owner, so the work grows with the
   number of lines, not with the square of a group of copies.
3. Later documents lose the lines of all passages that have an earlier owner.

Scripts written without spaces are measured by their characters: two of Chinese or Japanese, or
four of Thai, Lao, Tibetan, Burmese or Khmer, count as a word.

Lines are compared without the white space around them, and those without words are passed
over. NULL stays NULL. Rows with the same ``doc_id`` are one document, and those without one
stay as they are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from spark_insights.llm.text_arrays import (
    SPACED,
    SpanHasher,
    Spans,
    line_spans,
    put_back,
    run_hashes,
    set_apart,
    text_blocks,
    word_spans,
)

BLOCK_WORDS = 10

#: Quarters of a word in a character of a script without spaces, by the first two bytes of its UTF-8 form.
_QUARTERS = np.zeros((256, 256), np.int64)
_QUARTERS[0xE0, 0xB8:0xC0] = _QUARTERS[0xE1, 0x80:0x82] = _QUARTERS[0xE1, 0x9E:0xA0] = 1
_QUARTERS[0xE3, 0x81:0x84] = _QUARTERS[0xE3, 0x90:0xC0] = _QUARTERS[0xE4:0xEA, 0x80:0xC0] = _QUARTERS[0xF0, 0xA0:0xB4] = 2

_PASSAGES = StructType(
    [StructField("passage", LongType()), StructField("doc_id", LongType())]
    + [StructField("first", IntegerType()), StructField("last", IntegerType())]
)


def line_sizes(data: np.ndarray, words: Spans, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Quarters of words in lines that hold the white-space words ``a`` to ``b``: four in each at least."""
    leads = np.flatnonzero(data >= 0xE0)
    sums = np.concatenate([[0], np.cumsum(_QUARTERS[data[leads], data[leads + 1]])])
    if not sums[-1]:
        return 4 * (b - a)
    within = sums[np.searchsorted(leads, words.ends)] - sums[np.searchsorted(leads, words.starts)]
    sizes = np.concatenate([[0], np.cumsum(np.maximum(within, 4))])
    return sizes[b] - sizes[a]


def shortest_runs(sizes: np.ndarray, texts: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last line of the shortest runs of ``least`` or more in size, from each line on and up to each line."""
    sums = np.concatenate([[0], np.cumsum(sizes)])
    lines = np.arange(len(sizes))
    ends = np.searchsorted(sums, sums[:-1] + least) - 1
    starts = np.searchsorted(sums, sums[1:] - least, "right") - 1
    onward, upto = ends < len(sizes), starts >= 0
    onward[onward] = texts[ends[onward]] == texts[onward]
    upto[upto] = (texts[starts[upto]] == texts[upto]) & (ends[starts[upto]] != lines[upto])
    return np.concatenate([lines[onward], starts[upto]]), np.concatenate([ends[onward], lines[upto]])


def _passages(block_words: int):
    """Makes a row for each shortest passage: its hash, its document, and its first and last filled line there."""

    def run(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy()
            row = 0
            for data, offsets in text_blocks(batch.column(1)):
                words, lines = word_spans(data, offsets, SPACED), line_spans(data, offsets)
                a, b = np.searchsorted(words.starts, lines.starts), np.searchsorted(words.starts, lines.ends)
                filled = np.flatnonzero(b > a)
                texts = lines.owners()[filled]
                hashes = SpanHasher(data)(words.starts[a[filled]], words.ends[b[filled] - 1])
                first, last = shortest_runs(line_sizes(data, words, a[filled], b[filled]), texts, 4 * block_words)
                top = np.searchsorted(texts, texts[first])
                columns = [run_hashes(hashes, first, last + 1).view(np.int64), ids[row + texts[first]], first - top, last - top]
                types = [pa.int64(), pa.int64(), pa.int32(), pa.int32()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], _PASSAGES.names)
                row += len(offsets) - 1

    return run


def without_passages(text: str, passages: list) -> tuple[str, int]:
    """``text`` without the lines of its ``passages`` and the empty ones after them, and the number of lines that went."""
    repeated = {place for p in passages for place in range(p["first"], p["last"] + 1)}
    lines, kept, place, cut = text.split("\n"), [], -1, False
    for line in lines:
        if line.encode().split():
            place += 1
            cut = place in repeated
        if not cut:
            kept.append(line)
    return "\n".join(kept), len(lines) - len(kept)


def remove_repeated_lines(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` with ``text`` less its repeated passages, and ``removed_lines``; a column of that name is replaced.

    The order of ``doc_id`` tells which document is the earlier.
    """
    columns = [c for c in docs.columns if c != "removed_lines"]
    docs = set_apart(docs.select(*columns), "doc_id")
    numbered = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    passages = numbered.mapInArrow(_passages(block_words), _PASSAGES)
    owners = (
        passages.groupBy("passage")
        .agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("latest"))
        .where("latest > owner")
        .select("passage", "owner")
    )
    shared = passages.join(owners, "passage").where("doc_id > owner").groupBy(F.col("doc_id").alias("_doc"))
    shared = shared.agg(F.collect_list(F.struct("first", "last")).alias("_shared"))
    joined = docs.join(shared, docs["doc_id"] == shared["_doc"], "left").drop("_doc")
    place, lists = joined.columns.index("text"), joined.columns.index("_shared")
    schema = StructType([*docs.schema.fields, StructField("removed_lines", IntegerType())])

    def run(batches):
        for batch in batches:
            texts, removed = [], []
            for text, own in zip(batch.column(place), batch.column(lists)):
                text, count = text.as_py(), 0
                if own.is_valid and text:
                    text, count = without_passages(text, own.as_py())
                texts.append(text)
                removed.append(count)
            whole = [batch.column(k) for k in range(len(schema) - 1)]
            whole[place] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*whole, pa.array(removed, pa.int32())], schema.names)

    return put_back(joined.mapInArrow(run, schema), columns, "removed_lines")


def line_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one already has."""
    return remove_repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
