r"""Text quality by logistic regression over hashed word n-grams, trained with FTRL.

Features are single words and pairs of words, as written and as shapes (capitals, digits,
symbols, length), hashed to ``BUCKETS`` weights. The second word of a pair that repeats the
first is a back reference, so that repetition looks alike whatever is repeated. A text's
feature values are its n-gram shares, so a score is one sparse dot product.

Follow-the-regularised-leader updates learn the weights from at most ``FIT_TEXTS`` labelled
texts, drawn by a hash of ``doc_id``. They are dealt over ``SHARDS`` learners whose weights
are averaged. Empty and NULL texts have no features and score by the learned bias alone.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, IntegerType, StructField, StructType

from spark_insights.llm.folds import held_out
from spark_insights.llm.text_arrays import SPACED, SpanHasher, append_columns, mixed, text_blocks, word_spans

BUCKETS = 1 << 18
FIT_TEXTS = 20_000
SHARDS = 8
EPOCHS = 3
#: A score from here on counts as good quality.
GOOD = 0.3

#: FTRL-Proximal's learning rate, its smoothing, and L1 and L2 penalties.
_ALPHA, _BETA, _L1, _L2 = 0.5, 1.0, 0.02, 0.1
#: Shares are small; this brings features to the size that the learning rate expects.
_SCALE = 8.0

_CAPITAL, _DIGIT, _SYMBOL = np.zeros((3, 256), np.int64)
_CAPITAL[65:91] = _DIGIT[48:58] = 1
_SYMBOL[[c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,'"]] = 1


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text of every n-gram of a block."""
    words = word_spans(data, offsets, SPACED)
    if not len(words.starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    owners = words.owners()
    hashes = SpanHasher(data)(words.starts, words.ends)
    count = lambda table: np.minimum(np.add.reduceat(table[data], words.starts), 2)
    size = np.minimum(words.ends - words.starts, 15) // 4
    shapes = mixed((count(_CAPITAL) + 3 * count(_DIGIT) + 9 * count(_SYMBOL) + 27 * size).astype(np.uint64))
    found, texts = [], []
    for kind, values in enumerate((hashes, shapes)):
        values = mixed(values + np.uint64(kind))
        after = np.where(hashes[1:] == hashes[:-1], np.uint64(1), values[1:])
        pairs = mixed(values[:-1] * np.uint64(3) + after)
        together = owners[1:] == owners[:-1]
        found += [values, pairs[together]]
        texts += [owners, owners[1:][together]]
    return (np.concatenate(found) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate(texts)


class QualityModel:
    """Weights by bucket and the bias."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias

    def score(self, column: pa.Array) -> list[pa.Array]:
        scores = []
        for data, offsets in text_blocks(column):
            buckets, texts = _features(data, offsets)
            count = len(offsets) - 1
            total = np.bincount(texts, self.weights[buckets], count)
            margin = _SCALE * total / np.maximum(np.bincount(texts, minlength=count), 1) + self.bias
            scores.append(1 / (1 + np.exp(-np.clip(margin, -500, 500))))
        return [pa.array(np.concatenate([np.zeros(0), *scores]))]


def _sparse(column: pa.Array) -> list[pa.Array]:
    """Distinct buckets of each text and their values."""
    rows = []
    for data, offsets in text_blocks(column):
        buckets, texts = _features(data, offsets)
        keys, times = np.unique(texts * BUCKETS + buckets, return_counts=True)
        first = np.searchsorted(keys, np.arange(len(offsets)) * BUCKETS)
        for a, b in zip(first[:-1], first[1:]):
            rows.append((keys[a:b] % BUCKETS, _SCALE * times[a:b] / max(1, times[a:b].sum())))
    return [pa.array([r[0] for r in rows], pa.list_(pa.int32())), pa.array([r[1] for r in rows], pa.list_(pa.float32()))]


def _ftrl(buckets: list[np.ndarray], values: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Weights after ``EPOCHS`` passes; the last one is the bias."""
    gradient, squares = np.zeros((2, BUCKETS + 1))

    def weights(at):
        z, n = gradient[at], squares[at]
        return np.where(np.abs(z) <= _L1, 0, -(z - np.sign(z) * _L1) / ((_BETA + np.sqrt(n)) / _ALPHA + _L2))

    for _ in range(EPOCHS):
        for at, x, y in zip(buckets, values, labels):
            at, x = np.append(at, BUCKETS), np.append(x, 1.0)
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - y
            g = error * x
            gradient[at] += g - (np.sqrt(squares[at] + g * g) - np.sqrt(squares[at])) / _ALPHA * w
            squares[at] += g * g
    return weights(np.arange(BUCKETS + 1))


def fit_quality_model(docs: DataFrame, labels: DataFrame, most_texts: int = FIT_TEXTS) -> QualityModel:
    """Learns ``quality`` (0 or 1) of ``labels`` from the texts of ``docs``, joined on ``doc_id``.

    The drawn ids are at most ``most_texts``, so they go to all executors and the texts need no shuffle.
    """
    drawn = (
        labels.where("quality is not null and doc_id is not null")
        .groupBy("doc_id").agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id", F.lit("quality")), "doc_id").limit(most_texts)
    )
    sparse = StructType(
        [StructField("buckets", ArrayType(IntegerType())), StructField("values", ArrayType(FloatType()))]
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    rows = append_columns(texts, "text", sparse, _sparse).select(
        F.pmod(F.xxhash64("doc_id"), F.lit(SHARDS)).alias("shard"), "doc_id", "quality", "buckets", "values"
    )

    def learn(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("doc_id", key=lambda ids: mixed(ids.to_numpy().view(np.uint64)))
        weights = _ftrl(list(shard["buckets"]), list(shard["values"]), shard["quality"].to_numpy(float))
        at = np.flatnonzero(weights)
        return pd.DataFrame({"bucket": at, "weight": weights[at]})

    learned = rows.groupBy("shard").applyInPandas(learn, "bucket int, weight double")
    learned = learned.groupBy("bucket").agg(F.sum("weight").alias("weight")).toPandas()
    weights = np.zeros(BUCKETS + 1)
    weights[learned["bucket"]] = learned["weight"] / SHARDS
    return QualityModel(weights[:-1], float(weights[-1]))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1; a column of that name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    added = StructType([StructField("score", DoubleType())])
    return append_columns(docs, "text", added, lambda column: shared.value.score(column))


def quality_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels that aren't held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", held_out().alias("held_out"), "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out())
    scored = score_quality(docs, fit_quality_model(docs.where("not held_out"), labels)).drop("text")
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
