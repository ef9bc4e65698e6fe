"""Turns raw documents into token ids for language-model training.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, data_dir)`` and returns the
documents it keeps, with the columns they came with; the last adds ``tokens``. ``run``
applies them all to the ``documents`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_insights.llm.decontamination import decontaminate
from spark_insights.llm.folds import held_out
from spark_insights.llm.job_state import checkpointed
from spark_insights.llm.language_id import UNDETERMINED, fit_language_model, identify_languages
from spark_insights.llm.line_dedup import remove_repeated_lines
from spark_insights.llm.near_duplicates import link_near_duplicates
from spark_insights.llm.pieces import vocabulary_path
from spark_insights.llm.sentencepiece_codec import Codec, encode_texts
from spark_insights.llm.text_arrays import put_back, set_apart

#: Least share of the best language among all for a document to count as written in it.
MIN_LANGUAGE_SHARE = 0.5


def _recounted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` brought in line with texts that a step has shortened."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents whose text is in none of the corpus's languages, such as those without letters."""
    model = fit_language_model(docs.where(~held_out()), vocabulary_path())
    known = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SHARE)
    return put_back(identify_languages(set_apart(docs), model).where(known), docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts passages that an earlier document has, and drops documents of which nothing is left."""
    cut = remove_repeated_lines(set_apart(docs, "doc_id"))
    left = cut.where((F.col("removed_lines") == 0) | F.col("text").rlike(r"\S"))
    return _recounted(put_back(left, docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies: five-word shingles, similarity 0.8 or more."""
    return docs.join(link_near_duplicates(docs).where("not kept").select("doc_id"), "doc_id", "left_anti")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts passages of benchmark items, and drops documents that mostly consist of them."""
    return _recounted(decontaminate(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")))


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Adds the token ids of every text as ``tokens``."""
    return encode_texts(docs, Codec(vocabulary_path()))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; each stage's result is kept before the next reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = checkpointed(stage(spark, docs, data_dir))
    return docs
