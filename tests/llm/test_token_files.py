"""Token files against the tokenizer itself, on texts made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spark_insights.llm.job_state import checkpoint_folder
from spark_insights.llm.token_files import (
    END_ID,
    VOCABULARY,
    PerfectHash,
    WordEncoder,
    find_documents,
    read_documents,
    write_token_files,
)

TEXTS = [
    None, "", " \n", "It's a dog's life, isn't it?", "'tis -'s x' 's", "á .́ ≮ K İIΣ", "Ünï çödé 你好 🙂 x2y³",
    "before<|endoftext|>After <|ENDOFTEXT|> the end", "\x00\x1f tab\there\x85there nbsp", "word, Word; WORD. " * 3000, "x" * 30_000,
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def test_words_are_encoded_as_in_whole_texts(path):
    rng = random.Random(5)
    texts = TEXTS + ["".join(rng.choice("ab'S t.-1́é\n²") for _ in range(40)) for _ in range(500)]
    tokenizer, encoder = Tokenizer.from_file(path), WordEncoder(path)
    for _ in range(2):  # the second time from memory
        ids, sizes = encoder.encode(pa.array(texts))
        parts = np.split(ids, np.cumsum(sizes)[:-1])
        assert [p.tolist() for p in parts] == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("count", [0, 1, 2, 1000, 50_000])
def test_perfect_hash_numbers_every_key_once(count):
    keys = np.random.default_rng(1).integers(0, 1 << 63, (count, 2), dtype=np.uint64)
    assert sorted(PerfectHash(keys)(keys).tolist()) == list(range(count))


def test_documents_are_found_by_key(spark, path):
    rows = [(k * 7 % 11 if k else None, t, "own") for k, t in enumerate(TEXTS)] + [(5, f"copy {k}", "own") for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, place string").repartition(5)
    folder = f"{checkpoint_folder(spark)}/found-by-key"
    manifest = write_token_files(docs, folder, WordEncoder(path))
    keys = docs.select("doc_id").distinct()
    found = read_documents(find_documents(keys, folder), folder).collect()

    tokenizer = Tokenizer.from_file(path)
    expected = sorted(((k is not None, k or 0, (*tokenizer.encode(t or "", add_special_tokens=False).ids, END_ID)) for k, t, _ in rows), key=str)
    own = [(r.doc_id is not None, r.doc_id or 0, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in found]
    assert sorted(own, key=str) == expected
    before = 0
    for row in sorted(found, key=lambda r: r.start):
        assert row.start == before
        before += len(row.ids) // 4
    in_order = [r.doc_id for r in sorted(found, key=lambda r: r.start)]
    assert in_order == sorted(in_order, key=lambda k: (k is not None, k))
    assert manifest["ids_before"][-1] == before
    assert find_documents(spark.range(1000, 2000).select(F.col("id").alias("doc_id")), folder).count() == 0


def test_no_documents(spark, path):
    docs = spark.createDataFrame([], "doc_id string, text string")
    folder = f"{checkpoint_folder(spark)}/no-documents"
    assert write_token_files(docs, folder, WordEncoder(path))["files"] == []
    keys = spark.createDataFrame([("a",)], "doc_id string")
    assert read_documents(find_documents(keys, folder), folder).count() == 0
