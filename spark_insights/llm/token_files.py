r"""Token ids of a corpus as raw binary files with constant-time access by document.

A folder of token files holds, in ascending order of the documents' keys:

* ``ids-*``: the ids of many documents end to end, as little-endian unsigned integers of 2
  bytes (4 if the vocabulary needs them) and nothing else;
* ``offsets-*``: where each document of the file of ids begins, and the file's end, as
  little-endian 64-bit integers;
* ``index-*``: parts of a minimal perfect hash over the keys. It gives every key a number of
  its own without storing keys; under that number stand a fingerprint, which tells unknown
  keys apart, the key's first document and how many documents share the key;
* ``manifest.json``: the files above in order, with the ids and documents before each.

Files carry the number of the attempt that wrote them, and the manifest names only those of
attempts that succeeded, so a lost executor leaves no half-written file in use.

NULL texts count as empty. A document without text has only its end id. NULL is a key like
any other and comes first. Documents that share a key are all kept, one behind the other. A
text of any length is encoded whole. Other columns than key and text are not read.
"""

from __future__ import annotations

import io
import json
import os
import re
import uuid
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType
from tokenizers import Tokenizer

from spark_insights.llm.job_state import checkpoint_folder, checkpointed
from spark_insights.llm.shared_files import create_folder, opened_folder, read_file, write_file
from spark_insights.llm.text_arrays import BATCH_ROWS, LOWER, SpanHasher, mixed, text_blocks

VOCABULARY = "word_bpe_49k.json"
#: Follows the ids of every document.
END_ID = 1
#: Most distinct words that a worker remembers: about 20 MB.
_KNOWN_WORDS = 500_000
#: Ids of documents that are read back at once.
_READ_IDS = 1 << 21

# bytes of white space, letters, and other visible characters but the apostrophe, which may
# belong to either; whatever else there is stays with its neighbours
_KINDS = np.full(256, 3, np.uint8)
_KINDS[33:127] = 2
_KINDS[65:91] = _KINDS[97:123] = 1
_KINDS[39] = 3
_KINDS[[9, 10, 11, 12, 13, 32]] = 0


class WordEncoder:
    """Token ids from a tokenizer that encodes words one by one; remembers those it has met."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.size = self.tokenizer.get_vocab_size()
        self._forget()
        probe = "It's  (a) Test-42,\n\"don't\" 'tis"
        if self.encode(pa.array([probe]))[0].tolist() != self.tokenizer.encode(probe, add_special_tokens=False).ids:
            raise ValueError(f"{path} doesn't encode words apart from each other")

    def _forget(self) -> None:
        self._words = np.zeros(0, np.uint64)
        self._first, self._counts = np.zeros((2, 0), np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _words_of(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Stretches of text that are encoded apart, as starts and ends, and the text in lower case."""
        kinds = _KINDS[data]
        inside = kinds > 0
        cut = np.ones(len(data) + 1, bool)
        cut[1:-1] = ~inside[1:] | ~inside[:-1] | (kinds[1:] ^ kinds[:-1] == 3)
        cut[offsets] = True
        opens, closes = cut[:-1] & inside, cut[1:] & inside
        lower, raw = LOWER[data], data.tobytes()
        for token in self.added:  # the tokenizer looks for these first, so a text with one stays whole
            for found in re.finditer(re.escape(token.encode()), raw):
                text = int(np.searchsorted(offsets, found.start(), "right")) - 1
                a, b = offsets[text], offsets[text + 1]
                opens[a:b] = closes[a:b] = False
                opens[a] = closes[b - 1] = True
                lower[a:b] = data[a:b]
        return np.flatnonzero(opens), np.flatnonzero(closes) + 1, lower

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of each word; for plain letters the tokenizer's model alone gives the same and is faster."""
        model = self.tokenizer.model
        plain = [w.isascii() and w.isalpha() for w in words]
        rest = iter(self.tokenizer.encode_batch([w for w, p in zip(words, plain) if not p], add_special_tokens=False))
        return [[t.id for t in model.tokenize(w)] if p else next(rest).ids for w, p in zip(words, plain)]

    def _lookup(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where each word's ids are kept, after encoding those not met before."""
        hashes, sample, inverse = np.unique(SpanHasher(data)(starts, ends), return_index=True, return_inverse=True)
        if len(self._words) > _KNOWN_WORDS:
            self._forget()
        places = np.searchsorted(self._words, hashes)
        fresh = np.ones(len(hashes), bool)
        if len(self._words):
            fresh = self._words[np.minimum(places, len(self._words) - 1)] != hashes
        if fresh.any():
            spans = zip(starts[sample[fresh]].tolist(), ends[sample[fresh]].tolist())
            raw = data.tobytes()
            ids = self._encode_words([raw[a:b].decode() for a, b in spans])
            counts = np.fromiter(map(len, ids), np.int64, len(ids))
            at = places[fresh]
            self._words = np.insert(self._words, at, hashes[fresh])
            self._first = np.insert(self._first, at, len(self._ids) + np.cumsum(counts) - counts)
            self._counts = np.insert(self._counts, at, counts)
            self._ids = np.concatenate([self._ids, np.fromiter((i for word in ids for i in word), np.uint32, counts.sum())])
            places = np.searchsorted(self._words, hashes)
        return places[inverse]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and how many each has."""
        ids, sizes = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for data, offsets in text_blocks(column):
            starts, ends, lower = self._words_of(data, offsets)
            at = self._lookup(lower, starts, ends)
            counts = self._counts[at]
            total = np.concatenate([[0], np.cumsum(counts)])
            ids.append(self._ids[np.arange(total[-1]) + np.repeat(self._first[at] - total[:-1], counts)])
            sizes.append(np.diff(total[np.searchsorted(starts, offsets)]))
        return np.concatenate(ids), np.concatenate(sizes)


class PerfectHash:
    """Numbers ``n`` distinct keys from 0 to ``n - 1`` in about three bits a key.

    Keys are pairs of 64-bit hashes. On each level they fall into twice as many slots as there
    are keys; those alone in their slot are settled, and the others go on to the next level.
    """

    def __init__(self, keys: np.ndarray):
        self.sizes: list[int] = []
        words = []
        while len(keys):
            size = -(-2 * len(keys) // 64) * 64
            slots = self._slots(keys, len(self.sizes), size)
            alone = np.bincount(slots, minlength=size) == 1
            words.append(np.packbits(alone, bitorder="little").view("<u8"))
            self.sizes.append(size)
            keys = keys[~alone[slots]]
        self.words = np.concatenate([*words, np.zeros(1, np.uint64)])
        self.ranks = np.cumsum(np.bitwise_count(self.words), dtype=np.int64) - np.bitwise_count(self.words)

    @staticmethod
    def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(keys[:, 0] + np.uint64(level) * (keys[:, 1] | np.uint64(1))) % np.uint64(size)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; any number, or -1, for keys it wasn't made of."""
        found = np.full(len(keys), -1)
        base = 0
        for level, size in enumerate(self.sizes):
            slots = base + self._slots(keys, level, size)
            word, bit = self.words[slots >> 6], (slots & 63).astype(np.uint64)
            here = (found < 0) & ((word >> bit) & np.uint64(1) == 1)
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[here] = (self.ranks[slots >> 6] + below)[here]
            base += size
        return found


def read_manifest(folder: str) -> dict:
    return json.loads(read_file(folder, "manifest.json"))


def _key_hashes(key: str, parts: int) -> list[Column]:
    one, two = F.xxhash64(key), F.xxhash64(key, key)
    return [F.pmod(F.xxhash64(one), F.lit(parts)).cast("int").alias("part"), one.alias("one"), two.alias("two")]


def _pairs(table: pa.Table) -> np.ndarray:
    return np.stack([table[c].to_numpy().view(np.uint64) for c in ("one", "two")], axis=1)


def write_token_files(docs: DataFrame, folder: str, encoder: WordEncoder, key: str = "doc_id") -> dict:
    """Writes the ids of ``text`` of all ``docs`` to the new ``folder``; returns its manifest.

    ``folder`` must be one that all executors see. The session's shuffle partitions say how
    many files there are.
    """
    spark = docs.sparkSession
    create_folder(folder)
    shared = spark.sparkContext.broadcast(encoder)
    width = "<u2" if encoder.size <= 1 << 16 else "<u4"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        shard, attempt = task.partitionId(), task.taskAttemptId()
        offsets = [np.zeros(1, np.int64)]
        documents = 0
        system, path = opened_folder(folder)
        file = None
        for batch in batches:
            file = file or system.open_output_stream(f"{path}/ids-{shard}-{attempt}")
            for row in range(0, len(batch), BATCH_ROWS):
                part = batch.slice(row, BATCH_ROWS)
                ids, sizes = shared.value.encode(part.column(1))
                file.write(np.insert(ids, np.cumsum(sizes), END_ID).astype(width).tobytes())
                offsets.append(offsets[-1][-1] + np.cumsum(sizes + 1))
                places = (shard << 32) + documents + np.arange(len(part))
                documents += len(part)
                columns = [part.column(0), pa.array(places), pa.array(sizes + 1), pa.array(np.full(len(part), attempt))]
                yield pa.RecordBatch.from_arrays(columns, [key, "place", "n_ids", "attempt"])
                pa.default_memory_pool().release_unused()
        if file:
            file.close()
            write_file(folder, f"offsets-{shard}-{attempt}", np.concatenate(offsets).astype("<i8").tobytes())

    added = [StructField(name, LongType()) for name in ("place", "n_ids", "attempt")]
    # among documents with one key, and so for any key that many share, their place in the table decides
    placed = docs.select(key, "text", F.monotonically_increasing_id().alias("from"))
    placed = placed.repartitionByRange(key, "from").sortWithinPartitions(key, "from").select(key, "text")
    written = checkpointed(placed.mapInArrow(write, StructType([placed.schema[key], *added])))

    shard = F.shiftright("place", 32)
    files = written.groupBy(shard.alias("shard"), "attempt").agg(F.count("*").alias("documents"), F.sum("n_ids").alias("n_ids"))
    files = sorted(files.collect())  # a row for each file
    manifest = {
        "width": width,
        "files": [f"{f.shard}-{f.attempt}" for f in files],
        "shards": [f.shard for f in files],
        "documents_before": list(accumulate((f.documents for f in files), initial=0)),
        "ids_before": list(accumulate((f.n_ids for f in files), initial=0)),
    }

    def index(table: pa.Table) -> pa.Table:
        keys = _pairs(table)
        numbers = PerfectHash(keys)
        order = np.argsort(numbers(keys))
        content = io.BytesIO()
        np.savez(
            content,
            sizes=np.array(numbers.sizes, np.int64),
            words=numbers.words,
            fingerprints=keys[order, 1].astype(np.uint32),
            places=table["place"].to_numpy()[order],
            copies=table["copies"].to_numpy()[order],
        )
        part, attempt = table["part"][0].as_py(), TaskContext.get().taskAttemptId()
        write_file(folder, f"index-{part}-{attempt}", content.getvalue())
        return pa.table({"part": pa.array([part], pa.int32()), "attempt": pa.array([attempt])})

    keys = written.groupBy(key).agg(F.min("place").alias("place"), F.count("*").alias("copies"))
    keys = keys.select(*_key_hashes(key, max(1, len(files))), "place", "copies")
    parts = keys.groupBy("part").applyInArrow(index, "part int, attempt long").collect()  # a row for each file
    manifest["index"] = {p.part: f"index-{p.part}-{p.attempt}" for p in parts}
    write_file(folder, "manifest.json", json.dumps(manifest).encode())
    return read_manifest(folder)


def _load_index(folder: str, name: str) -> tuple[PerfectHash, dict]:
    stored = np.load(io.BytesIO(read_file(folder, name)))
    numbers = PerfectHash(np.zeros((0, 2), np.uint64))
    numbers.sizes, numbers.words = stored["sizes"].tolist(), stored["words"]
    counts = np.bitwise_count(numbers.words)
    numbers.ranks = np.cumsum(counts, dtype=np.int64) - counts
    return numbers, stored


def find_documents(keys: DataFrame, folder: str, key: str = "doc_id") -> DataFrame:
    """Where the documents of distinct ``keys`` stand: ``key``, ``place`` and ``copy`` for :func:`read_documents`.

    Keys that the folder lacks give no row, but for one in about four thousand million.
    """
    manifest = read_manifest(folder)
    schema = StructType([keys.schema[key], StructField("place", LongType()), StructField("copies", LongType())])

    def find(table: pa.Table) -> pa.Table:
        known, places, copies = np.zeros(len(table), bool), np.zeros(0, np.int64), np.zeros(0, np.int64)
        name = manifest["index"].get(str(table["part"][0].as_py()))
        if name:
            numbers, stored = _load_index(folder, name)
            pairs = _pairs(table)
            at = numbers(pairs)
            known = (at >= 0) & (stored["fingerprints"][at] == pairs[:, 1].astype(np.uint32))
            places, copies = stored["places"][at[known]], stored["copies"][at[known]]
        return pa.table({key: table[key].filter(pa.array(known)), "place": places, "copies": copies})

    parted = keys.select(key, *_key_hashes(key, max(1, len(manifest["files"]))))
    # documents with one key follow each other, maybe into the next file
    copies = F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1))
    return parted.groupBy("part").applyInArrow(find, schema).select(key, "place", copies.alias("copy"))


def read_documents(places: DataFrame, folder: str, key: str = "doc_id") -> DataFrame:
    """Per row of :func:`find_documents`: ``key``, the ids of all documents before it as ``start``, and its ``ids``.

    ``ids`` are bytes: little-endian unsigned integers of 4 bytes each, the end id included.
    """
    manifest = read_manifest(folder)
    shards, before = np.array(manifest["shards"]), np.array(manifest["documents_before"])
    schema = StructType([places.schema[key], StructField("start", LongType()), StructField("ids", BinaryType())])
    width = np.dtype(manifest["width"])

    def located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column(1).to_numpy()
            number = before[np.searchsorted(shards, place >> 32)] + (place & 0xFFFFFFFF) + batch.column(2).to_numpy()
            file = np.searchsorted(before, number, "right") - 1
            columns = [batch.column(0), pa.array(file.astype(np.int32)), pa.array(number - before[file])]
            yield pa.RecordBatch.from_arrays(columns, [key, "file", "document"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = opened_folder(folder)
        current, file, offsets = -1, None, None
        for batch in batches:
            numbers = batch.column(1).to_numpy()
            for a, b in zip(*_runs(numbers)):
                if numbers[a] != current:
                    current = int(numbers[a])
                    offsets = np.frombuffer(read_file(folder, f"offsets-{manifest['files'][current]}"), "<i8")
                    if file:
                        file.close()
                    file = system.open_input_file(f"{path}/ids-{manifest['files'][current]}")
                documents = batch.column(2).to_numpy()[a:b]
                starts, ends = offsets[documents], offsets[documents + 1]
                cuts = np.flatnonzero(np.diff(np.cumsum(ends - starts) // _READ_IDS, prepend=-1, append=-1))
                for c, d in zip(cuts[:-1], cuts[1:]):
                    ids = []
                    for first, last in zip(starts[c:d].tolist(), ends[c:d].tolist()):
                        file.seek(first * width.itemsize)
                        ids.append(np.frombuffer(file.read((last - first) * width.itemsize), width).astype("<u4").tobytes())
                    first = pa.array(starts[c:d] + manifest["ids_before"][current])
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(a + c, d - c), first, pa.array(ids, pa.binary())], schema.names)
        if file:
            file.close()

    found = StructType([places.schema[key], StructField("file", IntegerType()), StructField("document", LongType())])
    ordered = places.mapInArrow(located, found).repartition("file").sortWithinPartitions("file", "document")
    return ordered.mapInArrow(read, schema)


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of runs of equal values."""
    edges = np.flatnonzero(np.diff(values, prepend=values[:1] - 1, append=values[-1:] - 1))
    return edges[:-1], edges[1:]


def token_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the token files of all documents and reads every document back by its key.

    Per document: the ids before it, how many it has with its end id, and their checksum.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = f"{checkpoint_folder(spark)}/token-files-{uuid.uuid4().hex}"
    write_token_files(docs, folder, WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)))
    read = read_documents(find_documents(docs.select("doc_id").distinct(), folder), folder)
    n_tokens = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    return read.select("doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32"))
