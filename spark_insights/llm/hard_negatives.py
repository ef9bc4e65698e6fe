r"""Hard negatives for contrastive training: close vectors of another label.

Vectors are compared by the inner product of their components in whole 256ths, so scores are
exact integers. Each anchor's positives are its closest vectors of the same label; a positive's
negatives are the closest vectors of other labels that score a set share of what it scores.

Few pairs need an exact score. A vector is turned by a fixed rotation and described by
one-bit codes: the signs of its components, then the signs of what the first code leaves over,
and so on, weighted by the vector's alignment to them. The codes of two vectors give an
estimate of their product by counting bits. By the Cauchy-Schwarz inequality it is off by no
more than the lengths of what the codes leave over allow, so every product lies in a known
interval, and only pairs whose interval reaches far enough are scored.

Anchors are a stated share of all vectors. Blocks of them meet blocks of all vectors, each
pair of blocks in a piece of work of its own; only each anchor's best leave it.

Rows without an id or a label, without a vector, or with a component that is NULL or not
finite take no part. Rows with one id count once: the least label and vector stands for it.
Shorter vectors are filled up with zeros. Equal scores go by the smaller id. Other columns
are not read. A product must fit into 53 bits, or the job ends with an error.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spark_insights.llm.job_state import checkpointed

#: One-bit codes of a vector; together they leave about a twentieth of its length.
CODES = 5
#: Most vectors of a block.
BLOCK_ROWS = 16_384
#: Pairs of vectors whose intervals are held at once.
_HELD_PAIRS = 1 << 18
NONE = np.zeros(0, np.int64)
_BLOCK = "block int, ids binary, labels binary, vectors binary, codes binary, lengths binary"


@lru_cache(maxsize=2)
def _rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(256).normal(size=(size, size)))[0]


def one_bit_codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes as packed signs by vector, code and 64 components; and the weight of each code, then the length left over."""
    size = -(-max(vectors.shape[1], 1) // 64) * 64
    turned = np.zeros((len(vectors), size))
    turned[:, : vectors.shape[1]] = vectors
    turned = turned @ _rotation(size)
    signs, left = np.empty((len(vectors), CODES, size)), turned.copy()
    for k in range(CODES):
        signs[:, k] = np.where(left >= 0, 1.0, -1.0)
        left -= signs[:, k] * (np.abs(left).max(axis=1, keepdims=True) / 2)
    # weights that bring the codes' sum closest to the vector, from its alignment to each code
    alignments = np.einsum("nks,ns->nk", signs, turned) / size
    overlaps = signs @ signs.transpose(0, 2, 1) / size
    weights = np.einsum("njk,nk->nj", np.linalg.pinv(overlaps, hermitian=True), alignments)
    left = np.linalg.norm(turned - np.einsum("nk,nks->ns", weights, signs), axis=1)
    return np.packbits(signs > 0, axis=2, bitorder="little").view("<u8"), np.column_stack([weights, left])


@dataclass
class Block:
    """Vectors with their ids, labels and codes."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def unpacked(cls, table: pa.Table) -> Block:
        row = table.to_pylist()[0]
        ids, labels = (np.frombuffer(row[name], np.int64) for name in ("ids", "labels"))
        vectors, lengths = (np.frombuffer(row[name]).reshape(len(ids), -1) for name in ("vectors", "lengths"))
        return cls(ids, labels, vectors, np.frombuffer(row["codes"], np.uint64).reshape(len(ids), CODES, -1), lengths)

    def __getitem__(self, rows: np.ndarray | slice) -> Block:
        return Block(self.ids[rows], self.labels[rows], self.vectors[rows], self.codes[rows], self.lengths[rows])


def _pack(table: pa.Table) -> pa.Table:
    """One row for a block's vectors."""
    lists = table["vector"].combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    vectors = np.zeros((len(table), int(table["width"][0].as_py())))
    vectors[np.arange(vectors.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    if np.linalg.norm(vectors, axis=1).max(initial=0) >= 2**26:
        raise ValueError("vectors are too long for exact products")
    codes, lengths = one_bit_codes(vectors)
    parts = [table["vec_id"].to_numpy(), table["label"].to_numpy(), vectors, codes, lengths]
    return pa.table([table["block"][:1], *(pa.array([np.ascontiguousarray(p).tobytes()], pa.binary()) for p in parts)],
                    names=["block", "ids", "labels", "vectors", "codes", "lengths"])


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and the components in whole 256ths as ``vector``, for rows that take part."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    # a component that is NULL makes this NULL, and the row goes
    finite = F.forall("embedding", lambda x: ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    rows = rows.select(F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector")).alias("of"))
    return rows.groupBy("vec_id").agg(F.min("of").alias("of")).select("vec_id", "of.*")


def _in_blocks(vectors: DataFrame, rows: int, width: int, at_least: int) -> tuple[DataFrame, int]:
    """``vectors`` packed into blocks of about equal size, and their number."""
    blocks = max(at_least, -(-rows // BLOCK_ROWS))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    parted = vectors.select(block.alias("block"), "vec_id", "label", "vector", F.lit(width).alias("width"))
    return checkpointed(parted.groupBy("block").applyInArrow(_pack, _BLOCK)), blocks


def product_intervals(anchors: Block, rows: Block) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the products of all anchors with all rows, from codes and lengths alone."""
    size = rows.codes.shape[2] * 64
    products = np.zeros((len(anchors.ids), len(rows.ids)))
    for j in range(CODES):
        code = np.ascontiguousarray(rows.codes[:, j])
        partial = np.zeros_like(products)
        for k in range(CODES):
            differ = sum(
                np.bitwise_count(anchors.codes[:, k, w, None] ^ code[None, :, w]).astype(np.float64) for w in range(code.shape[1])
            )
            differ *= -2 * anchors.lengths[:, k, None]
            partial += differ
        partial += size * anchors.lengths[:, :CODES].sum(axis=1, keepdims=True)
        partial *= rows.lengths[:, j]
        products += partial
    # <a, r> - <a', r'> = <a, r - r'> + <a - a', r'>, where r' is no longer than r and r - r' together
    left_a, left_r = anchors.lengths[:, CODES, None], rows.lengths[:, CODES]
    long_a, long_r = np.linalg.norm(anchors.vectors, axis=1)[:, None], np.linalg.norm(rows.vectors, axis=1)
    off = long_a * left_r + left_a * (long_r + left_r) + 1e-9 * (1 + long_a) * (1 + long_r)
    return products - off, products + off


def _scores(anchors: Block, a: np.ndarray, rows: Block, r: np.ndarray) -> np.ndarray:
    """Exact products of pairs."""
    parts = [np.zeros(0)]
    for k in range(0, len(a), 65_536):
        parts.append(np.einsum("ij,ij->i", anchors.vectors[a[k : k + 65_536]], rows.vectors[r[k : k + 65_536]]))
    return np.concatenate(parts).astype(np.int64)


def _best(groups: np.ndarray, scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of each group's first ``count`` by score, then id."""
    order = np.lexsort((ids, -scores, groups))
    starts = np.flatnonzero(np.diff(groups[order], prepend=-1))
    within = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return order[within < count]


def _reach(low: np.ndarray, fits: np.ndarray, count: int) -> np.ndarray:
    """What each anchor's ``count``-th best fitting row scores at least."""
    if low.shape[1] < count:
        return np.full((len(low), 1), -np.inf)
    return -np.partition(np.where(fits, -low, np.inf), count - 1, axis=1)[:, count - 1, None]


def _parts(anchors: np.ndarray, rows: int) -> list[np.ndarray]:
    """Anchors dealt out so that few enough pairs are held at once."""
    return np.array_split(anchors, -(-len(anchors) * rows // _HELD_PAIRS)) if rows and len(anchors) else []


def closest_of_label(anchors: Block, rows: Block, count: int) -> np.ndarray:
    """Columns of anchor, row and score: the ``count`` closest other rows of each anchor's label."""
    found = [np.zeros((3, 0), np.int64)]
    for label in np.unique(anchors.labels):
        same = np.flatnonzero(rows.labels == label)
        for a in _parts(np.flatnonzero(anchors.labels == label), len(same)):
            low, high = product_intervals(anchors[a], rows[same])
            fits = anchors.ids[a, None] != rows.ids[same]
            i, r = np.nonzero(fits & (high >= _reach(low, fits, count)))
            i, r = a[i], same[r]
            scores = _scores(anchors, i, rows, r)
            found.append(np.stack([i, r, scores])[:, _best(i, scores, rows.ids[r], count)])
    return np.concatenate(found, axis=1)


def closest_in_windows(anchors: Block, rows: Block, floors: np.ndarray, caps: np.ndarray, count: int) -> np.ndarray:
    """Columns of anchor, window, row and score: the ``count`` closest rows of other labels in each of an anchor's windows.

    ``floors`` and ``caps`` bound the scores by anchor and window.
    """
    found = [np.zeros((4, 0), np.int64)]
    for a in _parts(np.arange(len(anchors.ids)), len(rows.ids)):
        low, high = product_intervals(anchors[a], rows)
        other = anchors.labels[a, None] != rows.labels
        for window in range(floors.shape[1]):
            floor, cap = floors[a, window, None], caps[a, window, None]
            reach = _reach(low, other & (low >= floor) & (high <= cap), count)
            i, r = np.nonzero(other & (low <= cap) & (high >= np.maximum(floor, reach)))
            i = a[i]
            scores = _scores(anchors, i, rows, r)
            inside = (scores >= floors[i, window]) & (scores <= caps[i, window])
            i, r, scores = i[inside], r[inside], scores[inside]
            best = _best(i, scores, rows.ids[r], count)
            found.append(np.stack([i, np.full(len(i), window), r, scores])[:, best])
    return np.concatenate(found, axis=1)


def _first(found: DataFrame, groups: list[str], count: int) -> DataFrame:
    """Each group's first ``count`` rows by ``score``, then ``id``, numbered as ``rank``."""
    order = Window.partitionBy(*groups).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    least_percent: int = 50,
    most_percent: int = 95,
) -> DataFrame:
    """Per anchor and positive, the closest ``negatives`` that score between two shares of the positive's score.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` tells anchors by their ``vec_id``.
    """
    usable = checkpointed(usable_vectors(vectors))
    of = usable.agg(F.count("*").alias("rows"), F.count_if(is_anchor).alias("anchors"), F.max(F.size("vector")).alias("width")).first()
    at_once = vectors.sparkSession.sparkContext.defaultParallelism
    rows, n_blocks = _in_blocks(usable, of.rows, of.width or 0, at_least=4 * at_once)
    anchors, n_anchor_blocks = _in_blocks(usable.where(is_anchor), of.anchors, of.width or 0, at_least=1)
    anchors = anchors.withColumnRenamed("block", "against")

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    rows = rows.withColumn("against", each(n_anchor_blocks)).groupBy("block", "against")

    def positives_of(block: pa.Table, against: pa.Table) -> pa.Table:
        if not len(block) or not len(against):
            return _table(against=np.zeros(0, np.int32), anchor_id=NONE, id=NONE, score=NONE)
        rows, own = Block.unpacked(block), Block.unpacked(against)
        a, r, score = closest_of_label(own, rows, positives)
        number = np.full(len(a), against["against"][0].as_py(), np.int32)
        return _table(against=number, anchor_id=own.ids[a], id=rows.ids[r], score=score)

    def negatives_of(block: pa.Table, against: pa.Table) -> pa.Table:
        if not len(block) or not len(against):
            return _table(anchor_id=NONE, positive_id=NONE, positive_score=NONE, id=NONE, score=NONE)
        rows, own = Block.unpacked(block), Block.unpacked(against)
        wanted = against["wanted"][0].as_py()
        wanted = np.array([[w[c] for c in ("anchor_id", "rank", "id", "score")] for w in wanted], np.int64)
        order = np.argsort(own.ids)
        at = order[np.searchsorted(own.ids[order], wanted[:, 0])], wanted[:, 1] - 1
        ids, scores = np.zeros((2, len(own.ids), positives), np.int64)
        scores -= 1  # no positive: an empty window
        ids[at], scores[at] = wanted[:, 2], wanted[:, 3]
        floors, caps = -(-least_percent * scores // 100), most_percent * scores // 100
        a, window, r, score = closest_in_windows(own, rows, floors, caps, negatives)
        of = {"anchor_id": own.ids[a], "positive_id": ids[a, window], "positive_score": scores[a, window]}
        return _table(**of, id=rows.ids[r], score=score)

    met = rows.cogroup(anchors.withColumn("block", each(n_blocks)).groupBy("block", "against"))
    close = _first(met.applyInArrow(positives_of, "against int, anchor_id long, id long, score long"), ["against", "anchor_id"], positives)
    wanted = close.groupBy("against").agg(F.collect_list(F.struct("anchor_id", "rank", "id", "score")).alias("wanted"))
    wanting = checkpointed(anchors.join(wanted, "against"))
    met = rows.cogroup(wanting.withColumn("block", each(n_blocks)).groupBy("block", "against"))
    hard = met.applyInArrow(negatives_of, "anchor_id long, positive_id long, positive_score long, id long, score long")
    return _first(hard, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def _table(**columns: np.ndarray) -> pa.Table:
    return pa.table(columns)


def hard_negatives_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every 50th vector; every 7th vector's label is moved on by one first, as label noise."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(vectors.withColumn("label", moved), F.col("vec_id") % 50 == 0)
