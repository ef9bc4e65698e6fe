r"""Near-duplicate documents by b-bit MinHash, confirmed on whole shingle sets.

1. Each text becomes a set of word shingles: ASCII letters in lower case, words parted by
   white space. A text with fewer words than a shingle has its whole word sequence as its
   one shingle; a text without words has none and is linked with nothing.
2. ``MINIMA`` minima of the set are taken. Their lowest two bits are packed into a sketch of
   32 bytes; groups of ``BAND_ROWS`` whole minima give the band keys. Texts with equal sets
   become one class with the smallest ``doc_id`` as its representative.
3. Among representatives that share a band key, sketches are compared by bit counts,
   corrected for chance agreement. Those that may be similar enough are joined to clusters.
4. Within each cluster, links are confirmed on the whole sets. Linked documents, however
   many steps apart, form a component; its smallest ``doc_id`` is kept.

Large buckets and clusters are cut into blocks, and each pair of blocks is a piece of work
of its own, so no task holds a whole hot group. Only the links that join a piece's members
leave it, never all pairs.

Rows with the same ``doc_id`` are one document. Those without one are linked with nothing and kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from spark_insights.llm.graphs import connected_components
from spark_insights.llm.job_state import checkpointed
from spark_insights.llm.text_arrays import (
    LOWER,
    SPACED,
    SpanHasher,
    append_columns,
    mixed,
    text_blocks,
    window_hashes,
    windows_within,
    word_spans,
)

BANDS, BAND_ROWS = 25, 5
MINIMA = BANDS * BAND_ROWS
#: Standard deviations by which a sketch may fall short before a pair is ruled out.
SLACK = 5.0
BLOCK_ROWS = 1000
BLOCK_CHARS = 4_000_000

_MULTIPLIERS = np.random.default_rng(11).integers(1, 1 << 63, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SETS = StructType(
    [StructField("n_shingles", LongType()), StructField("set_high", LongType()), StructField("set_low", LongType())]
    + [StructField("bands", ArrayType(LongType())), StructField("sketch", ArrayType(LongType()))]
)
_LINKS = StructType([StructField("a", LongType()), StructField("b", LongType())])


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text in turn, and where each text's begin."""
    data = LOWER[data]
    words = word_spans(data, offsets, SPACED)
    hashes = SpanHasher(data)(words.starts, words.ends)
    owners = words.owners()
    parts, texts = [], []
    counts = np.diff(words.first)
    for k in range(1, size + 1):
        at = np.flatnonzero(windows_within(words.first, k))
        if k < size:
            at = at[counts[owners[at]] == k]
        parts.append(window_hashes(hashes, k)[at] + np.uint64(k))
        texts.append(owners[at])
    values, texts = np.concatenate(parts), np.concatenate(texts)
    order = np.argsort(values)
    order = order[np.argsort(texts[order], kind="stable")]
    values, texts = values[order], texts[order]
    fresh = np.ones(len(values), bool)
    fresh[1:] = (values[1:] != values[:-1]) | (texts[1:] != texts[:-1])
    values, texts = values[fresh], texts[fresh]
    return values, np.searchsorted(texts, np.arange(len(offsets)))


def _signatures(size: int) -> Callable[[pa.Array], list[pa.Array]]:
    def compute(column: pa.Array) -> list[pa.Array]:
        parts = [_sign(*shingle_sets(*block, size)) for block in text_blocks(column)]
        if not parts:
            return [pa.array([], pa.int64())] * 3 + [pa.array([], pa.list_(pa.int64()))] * 2
        counts, high, low, bands, sketches = (np.concatenate(p) for p in zip(*parts))
        lists = lambda v: pa.ListArray.from_arrays(
            pa.array(np.arange(len(v) + 1) * v.shape[1], pa.int32()), pa.array(v.ravel().view(np.int64))
        )
        return [pa.array(counts), pa.array(high.view(np.int64)), pa.array(low.view(np.int64)), lists(bands), lists(sketches)]

    return compute


def _sign(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    counts = np.diff(first)
    filled = np.flatnonzero(counts)
    at = first[:-1][filled]
    total = lambda v: np.add.reduceat(v, at) if len(at) else np.zeros(0, np.uint64)
    high, low = np.zeros((2, len(counts)), np.uint64)
    high[filled], low[filled] = total(mixed(values)), total(mixed(values ^ np.uint64(0x5555)))

    minima = np.zeros((MINIMA, len(counts)), np.uint64)
    scratch = np.empty_like(values)
    for k in range(MINIMA if len(at) else 0):
        np.multiply(values, _MULTIPLIERS[k], out=scratch)
        np.right_shift(scratch, np.uint64(32), out=scratch)
        minima[k, filled] = np.minimum.reduceat(scratch, at)

    bands = np.zeros((len(counts), BANDS), np.uint64)
    for k in range(MINIMA):
        bands[:, k // BAND_ROWS] = mixed(bands[:, k // BAND_ROWS] + minima[k] + np.uint64(k))
    sketches = np.zeros((len(counts), -(-MINIMA // 32)), np.uint64)
    for k in range(MINIMA):
        sketches[:, k // 32] |= (minima[k] & np.uint64(3)) << np.uint64(2 * (k % 32))
    return counts.astype(np.int64), high, low, bands, sketches


def _unlike(sketches: np.ndarray, others: np.ndarray) -> np.ndarray:
    """How many minima differ in their low bits, for every pair."""
    total = np.zeros((len(sketches), len(others)), np.int64)
    for k in range(sketches.shape[1]):
        apart = sketches[:, k, None] ^ others[None, :, k]
        total += np.bitwise_count((apart | (apart >> np.uint64(1))) & np.uint64(0x5555555555555555))
    return total


def most_unlike(similarity: float) -> float:
    """Differing low bits up to which a pair may still have this similarity; a quarter of unequal minima agree by chance."""
    p = 0.75 * (1 - similarity)
    return MINIMA * p + SLACK * (MINIMA * p * (1 - p)) ** 0.5


def _shared_counts(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets."""
    sets = len(first) - 1
    owners = np.repeat(np.arange(sets), np.diff(first))
    _, column, times = np.unique(values, return_inverse=True, return_counts=True)
    common = times > 1
    place = np.cumsum(common) - 1
    kept = common[column]
    owners, column = owners[kept], place[column[kept]]
    order = np.argsort(column, kind="stable")
    owners, column = owners[order], column[order]
    shared = np.zeros((sets, sets), np.float32)
    for low in range(0, int(common.sum()), 4096):
        a, b = np.searchsorted(column, [low, low + 4096])
        grid = np.zeros((sets, min(4096, int(common.sum()) - low)), np.float32)
        grid[owners[a:b], column[a:b] - low] = 1
        shared += grid @ grid.T
    return shared.astype(np.int64)


def _roots(linked: np.ndarray) -> np.ndarray:
    """The first member that each member of a small graph can reach."""
    roots = np.full(len(linked), -1)
    for k in range(len(linked)):
        if roots[k] < 0:
            reached = np.zeros(len(linked), bool)
            reached[k] = True
            edge = reached
            while edge.any():
                edge = linked[edge].any(axis=0) & ~reached
                reached |= edge
            roots[reached] = k
    return roots


def _by_group(frame: DataFrame, keys: list[str], links: Callable[[pa.RecordBatch], np.ndarray]) -> DataFrame:
    """Links within each group of ``frame``: ``links`` tells which pairs of a group's rows are linked.

    Groups are bounded. Rows are dealt and sorted by group, as one Python call for each of
    millions of small groups would cost more than the comparison.
    """
    names = frame.columns

    def joined(table: pa.Table) -> Iterator[pa.RecordBatch]:
        table = table.combine_chunks()
        cut = np.ones(len(table) + 1, bool)
        inner = np.zeros(max(0, len(table) - 1), bool)
        for key in keys:
            values = table.column(key).to_numpy()
            inner |= values[1:] != values[:-1]
        cut[1:-1] = inner
        edges = np.flatnonzero(cut)
        ids = table.column("rep").to_numpy()
        ends = [], []
        for a, b in zip(edges[:-1], edges[1:]):
            if b - a > 1:
                roots = _roots(links(table.slice(a, b - a)))
                away = np.flatnonzero(roots != np.arange(b - a))
                ends[0].append(ids[a:b][away])
                ends[1].append(ids[a:b][roots[away]])
        if ends[0]:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(e), pa.int64()) for e in ends], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            if not len(batch):
                continue
            table = pa.Table.from_batches([batch]).rename_columns(names)
            table = pa.concat_tables([waiting, table]) if waiting is not None else table
            differs = np.zeros(len(table), bool)
            for key in keys:
                values = table.column(key).to_numpy()
                differs |= values != values[-1]
            ended = int(np.flatnonzero(differs)[-1]) + 1 if differs.any() else 0
            if ended:
                yield from joined(table.slice(0, ended))
            waiting = table.slice(ended)
        if waiting is not None:
            yield from joined(waiting)

    return frame.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, _LINKS)


def _in_block_pairs(members: DataFrame, key: str, blocks: F.Column) -> DataFrame:
    """``members`` once per pair of blocks they belong to; ``blocks`` is the number of blocks of the key."""
    own = F.pmod(F.xxhash64("rep"), F.col("blocks"))
    pair = lambda other: F.greatest(own, other) * F.col("blocks") + F.least(own, other)
    return (
        members.withColumn("blocks", blocks.cast("long"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("piece", pair(F.col("other")))
        .drop("blocks", "other")
    )


def link_near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    Reads ``doc_id`` and ``text``. Documents are linked when their
    shingle sets have at least this Jaccard similarity, which counts to the hundredth.
    """
    percent = round(100 * similarity)
    texts = docs.select("doc_id", "text")
    sets = checkpointed(append_columns(texts, "text", _SETS, _signatures(shingle_words)).drop("text"))
    same_set = ["n_shingles", "set_high", "set_low"]
    classes = checkpointed(sets.where("n_shingles > 0 and doc_id is not null").groupBy(*same_set).agg(F.min("doc_id").alias("rep")))
    reps = sets.join(classes.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi")

    banded = reps.select(F.col("doc_id").alias("rep"), F.explode("bands").alias("band"))
    crowded = banded.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    banded = checkpointed(banded.join(crowded, "band"))
    members = banded.join(reps.select(F.col("doc_id").alias("rep"), "sketch"), "rep")
    pieces = _in_block_pairs(members, "band", F.ceil(F.col("members") / BLOCK_ROWS)).drop("members")
    limit = most_unlike(percent / 100)

    def alike(group: pa.Table) -> np.ndarray:
        lists = group.column("sketch").combine_chunks()
        sketches = lists.flatten().to_numpy().view(np.uint64).reshape(len(group), -1)
        return _unlike(sketches, sketches) <= limit

    clusters = checkpointed(connected_components(_by_group(pieces, ["band", "piece"], alike)))
    roots = clusters.select(F.col("root").alias("node"), "root").distinct()
    clusters = clusters.unionByName(roots).withColumnRenamed("node", "doc_id")
    clustered = checkpointed(texts.join(clusters, "doc_id").withColumnRenamed("doc_id", "rep"))
    sizes = clustered.groupBy("root").agg(
        F.greatest(
            F.ceil(F.count("*") / BLOCK_ROWS), F.ceil(F.sum(F.length("text").cast("long")) / BLOCK_CHARS)
        ).alias("blocks_of")
    )
    pieces = _in_block_pairs(clustered.join(sizes, "root"), "root", F.col("blocks_of")).drop("blocks_of")

    def similar(group: pa.Table) -> np.ndarray:
        parts = [shingle_sets(*block, shingle_words) for block in text_blocks(group.column("text").combine_chunks())]
        values = np.concatenate([p[0] for p in parts])
        sizes = np.concatenate([np.diff(p[1]) for p in parts])
        shared = _shared_counts(values, np.concatenate([[0], np.cumsum(sizes)]))
        return 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)

    found = connected_components(_by_group(pieces, ["root", "piece"], similar))
    found = found.select(F.col("node").alias("rep"), F.col("root").alias("component"))
    components = classes.join(found, "rep", "left").withColumn("component_id", F.coalesce("component", "rep"))
    return (
        sets.select("doc_id", *same_set)
        .join(components.select(*same_set, "component_id"), same_set, "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents, on three-word shingles at a similarity of 0.85."""
    return link_near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), 3, 0.85)
