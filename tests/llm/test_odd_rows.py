"""Every text operator and pipeline stage on missing values, repeated rows, clashing columns and empty tables."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from spark_insights.llm.decontamination import decontaminate, find_benchmark_words
from spark_insights.llm.html_extraction import extract_main_text
from spark_insights.llm.language_id import fit_language_model, identify_languages
from spark_insights.llm.line_dedup import remove_repeated_lines
from spark_insights.llm.near_duplicates import link_near_duplicates
from spark_insights.llm.pieces import vocabulary_path
from spark_insights.llm.quality_classifier import fit_quality_model, score_quality
from spark_insights.llm.quality_rules import apply_quality_rules
from spark_insights.llm.secret_scan import scan_secrets
from spark_insights.llm.sentencepiece_codec import Codec, encode_texts
from spark_insights.llm.toxicity import fit_toxic_lexicon, score_toxicity

PASSAGE = " ".join(f"word{k} thing{k * 7 % 13}" for k in range(40))
OTHER = "quite other words stand here alone"
ROWS = [
    (1, PASSAGE, "en", "s"), (1, PASSAGE, "en", "s"), (2, PASSAGE, None, "s"), (3, "", "en", None), (4, None, "en", "s"),
    (5, OTHER, "en", "s"), (None, PASSAGE, "en", "s"), (None, None, None, None),
]
#: Names that operators give to columns of their own.
CLASHING = ["kept", "score", "n_words", "hit_words", "removed_lines", "row", "root", "rep", "tokens", "lang_pred", "_shared"]

OPERATORS = {
    "toxicity": lambda docs, labels, items: score_toxicity(docs, fit_toxic_lexicon(docs, labels)),
    "quality": lambda docs, labels, items: score_quality(docs, fit_quality_model(docs, labels)),
    "html": lambda docs, labels, items: extract_main_text(docs.withColumnRenamed("text", "html")),
    "secrets": lambda docs, labels, items: scan_secrets(docs),
    "lines": lambda docs, labels, items: remove_repeated_lines(docs),
    "near_duplicates": lambda docs, labels, items: link_near_duplicates(docs),
    "benchmark_words": lambda docs, labels, items: find_benchmark_words(docs, items),
    "language": lambda docs, labels, items: identify_languages(docs, fit_language_model(docs, vocabulary_path())),
    "rules": lambda docs, labels, items: apply_quality_rules(docs),
    "tokens": lambda docs, labels, items: encode_texts(docs, Codec(vocabulary_path())),
}


@pytest.fixture(scope="module")
def tables(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, lang string, source string")
    docs = docs.select("*", *(F.lit("own").alias(c) for c in CLASHING))
    labels = spark.createDataFrame([(1, 1, 1), (1, 0, 1), (None, 1, 0), (2, None, None), (5, 0, 0)], "doc_id long, toxic int, quality int")
    items = spark.createDataFrame([(1, OTHER), (None, "a b"), (2, None), (1, OTHER)], "item_id long, text string")
    return docs, labels, items


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_return_every_row(tables, name):
    assert OPERATORS[name](*tables).count() == len(ROWS)
    assert OPERATORS[name](*(t.limit(0) for t in tables)).count() == 0


def test_rows_without_an_id_are_never_duplicates(tables):
    found = [(r["doc_id"], r["component_id"], r["kept"]) for r in link_near_duplicates(tables[0]).collect()]
    expected = [(1, 1, True)] * 2 + [(2, 1, False)] + [(k, k, True) for k in (3, 4, 5)] + [(None, None, True)] * 2
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_repeated_lines_go_from_later_documents_only(tables):
    found = [(r["doc_id"], r["text"], r["removed_lines"]) for r in remove_repeated_lines(tables[0]).collect()]
    expected = [(k, "" if k == 2 else text, int(k == 2)) for k, text, _, _ in ROWS]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_benchmark_items_longer_than_a_block(spark, tables):
    items = spark.createDataFrame([(1, PASSAGE), (2, OTHER), (3, PASSAGE)], "item_id long, text string")
    whole, cut = (find_benchmark_words(tables[0], items, 10, size).collect() for size in (200_000, 15))
    parts = lambda rows: sorted(((r["doc_id"], r["n_words"], sorted(r["hit_words"]), r["hit_items"]) for r in rows), key=str)
    assert parts(whole) == parts(cut)
    assert {r["doc_id"]: (len(r["hit_words"]), r["hit_items"]) for r in cut if r["doc_id"]}[2] == (80, ["1", "3"])


def test_decontamination_leaves_other_columns_alone(tables):
    docs, _, items = tables
    found = decontaminate(docs, items)
    assert found.columns == docs.columns
    assert sorted(map(tuple, found.collect()), key=str) == sorted((tuple(r) for r in docs.collect() if r["doc_id"] != 5), key=str)


def test_pipeline_stages(spark, tables, tmp_path):
    docs, _, items = tables
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    ids = {}
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, str(tmp_path))
        ids[name] = sorted((r["doc_id"] for r in found.collect()), key=str)
        assert found.columns == docs.columns or name == "sentencepiece"
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
    assert ids == {
        "language_id": [1, 1, 2, 5, None],
        "line_dedup": [1, 1, 3, 4, 5, None, None],
        "near_dedup": [1, 1, 3, 4, 5, None, None],
        "decontamination": [1, 1, 2, 3, 4, None, None],
        "sentencepiece": [1, 1, 2, 3, 4, 5, None, None],
    }


def test_pipeline_from_documents_to_tokens(spark, tmp_path):
    texts = {1: f"{PASSAGE}\n{OTHER} for now", 2: f"A new start of some length.\n{PASSAGE}", 3: "12 34", 4: f"{PASSAGE}\n{OTHER} for good"}
    docs = spark.createDataFrame([(k, t, "en", "s", len(t)) for k, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, "nothing of this")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    left = {1: texts[1], 2: "A new start of some length.", 4: f"{OTHER} for good"}
    assert {k: (r["text"], r["n_chars"]) for k, r in found.items()} == {k: (t, len(t)) for k, t in left.items()}
    codec = Codec(vocabulary_path())
    assert all(list(r["tokens"]) == codec.encode(pa.array([r["text"]])).to_pylist()[0] for r in found.values())
