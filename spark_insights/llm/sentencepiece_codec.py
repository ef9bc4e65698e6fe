r"""SentencePiece encoding and decoding of whole text columns.

The distinct words of a batch are laid end to end and their suffixes sorted, so that binary
search finds every piece of the vocabulary in all of them at once. Each occurrence is an
edge. Taken by where they end, the edges are relaxed: a piece extends the encoding of what
stands before it only if byte-pair merging would leave the two side by side. One piece fits
at each position, so the result equals that of merging pair by pair.

Characters without a piece are encoded as bytes. Decoding gives back the exact text. NULL
and empty texts have no tokens, and no tokens decode to an empty text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from spark_insights.llm.pieces import PieceIndex, Segmentations, gathered, load_pieces, vocabulary_path
from spark_insights.llm.text_arrays import SpanHasher, append_columns, text_blocks

#: Most words and pairs of pieces that a worker remembers: about 80 MB.
_KNOWN_WORDS = 300_000
_KNOWN_PAIRS = 300_000
#: Bytes of new words whose edges are held at once.
_PART_BYTES = 150_000
_SPACE = 32


class Codec:
    """A byte-pair vocabulary with byte fallback; remembers the encodings of words it has met."""

    def __init__(self, path: str):
        pieces = load_pieces(path)
        self.pieces = list(pieces)
        self.ids = np.array([i for i, _ in pieces.values()], np.int32)
        self.places = {p: k for k, p in enumerate(self.pieces)}
        self.scores = [s for _, s in pieces.values()]
        self.index = PieceIndex(self.pieces)
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.spelled = {int(i): p for i, p in zip(self.ids, self.pieces)}
        self.spelled |= {int(i): bytes([b]) for b, i in enumerate(self.byte_ids)}
        #: ASCII bytes that no piece holds: they part words.
        self.lone = np.zeros(256, bool)
        self.lone[:128] = True
        self.lone[list(set(b"".join(self.pieces)) & set(range(128)))] = False
        if any(b" " in p.lstrip(b" ") for p in self.pieces):
            raise ValueError("the vocabulary has pieces that span several words")
        self._fits: dict[int, bool] = {}
        self._forget()

    def _forget(self) -> None:
        self._words = np.zeros(0, np.uint64)
        self._first, self._counts = np.zeros((2, 0), np.int64)
        self._tokens = np.zeros(0, np.int32)

    def _merged(self, text: bytes) -> list[int]:
        """Pieces that are left after merging the best neighbours again and again."""
        parts = [c.encode() for c in text.decode()]
        while True:
            best, at = None, -1
            for k in range(len(parts) - 1):
                place = self.places.get(parts[k] + parts[k + 1])
                if place is not None and (best is None or self.scores[place] > best):
                    best, at = self.scores[place], k
            if at < 0:
                return [self.places.get(p, len(self.pieces)) for p in parts]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _fit(self, key: int) -> bool:
        """Whether merging leaves two pieces side by side; the first may be the start of the word."""
        if key not in self._fits:
            left, right = divmod(key, len(self.pieces) + 2)
            unknown, start = len(self.pieces), len(self.pieces) + 1
            if right == unknown or left == unknown and self._fit(start * (len(self.pieces) + 2) + right):
                self._fits[key] = True
            elif left >= unknown:
                self._fits[key] = left == start and self._merged(self.pieces[right]) == [right]
            else:
                self._fits[key] = self._merged(self.pieces[left] + self.pieces[right]) == [left, right]
        return self._fits[key]

    def _encode_words(self, data: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of words that lie end to end, and how many each word has."""
        ways = Segmentations(self.index, data, first, every_character=False)
        last = np.full(int(ways.tails[-1]) + 1, -1)
        came = np.zeros_like(last)
        last[ways.heads] = len(self.pieces) + 1
        for a, b in zip(ways.steps[:-1], ways.steps[1:]):
            starts, pieces = ways.starts[a:b], ways.pieces[a:b]
            keys, inverse = np.unique(last[starts] * (len(self.pieces) + 2) + pieces, return_inverse=True)
            fits = np.array([self._fit(k) for k in keys.tolist()])[inverse]
            ends = ways.ends[a:b][fits]
            last[ends], came[ends] = pieces[fits], starts[fits]

        words, at = np.arange(len(first) - 1), ways.tails
        path = []
        while len(at):
            path.append((words, at))
            at = came[at]
            going = at > ways.heads[words]
            words, at = words[going], at[going]
        words, at = (np.concatenate(p) for p in zip(*path))
        order = np.argsort(at)  # nodes are numbered along the words
        words, at = words[order], at[order]
        pieces = last[at]
        spelled = pieces == len(self.pieces)
        sizes = np.where(spelled, at - came[at], 1)
        tokens = np.repeat(np.append(self.ids, np.int32(0))[pieces], sizes)
        fallback = np.repeat(spelled, sizes)
        begins = np.repeat(came[at] - words, sizes) + np.arange(len(tokens)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        tokens[fallback] = self.byte_ids[data[begins[fallback]]]
        return tokens, np.bincount(words, sizes, len(first) - 1).astype(np.int64)

    def _lookup(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where each word's encoding is kept, after encoding those not met before."""
        hashes, sample, inverse = np.unique(SpanHasher(data)(starts, ends), return_index=True, return_inverse=True)
        if len(self._words) > _KNOWN_WORDS:
            self._forget()
        if len(self._fits) > _KNOWN_PAIRS:
            self._fits.clear()
        fresh = ~np.isin(hashes, self._words, assume_unique=True)
        if fresh.any():
            words = sample[fresh]
            parts = np.cumsum(ends[words] - starts[words]) // _PART_BYTES
            cuts = np.flatnonzero(np.diff(parts, prepend=-1, append=-1))
            coded = [
                self._encode_words(*gathered(data, starts[words[a:b]], ends[words[a:b]])) for a, b in zip(cuts[:-1], cuts[1:])
            ]
            tokens, counts = (np.concatenate(p) for p in zip(*coded))
            places = len(self._tokens) + np.cumsum(counts) - counts
            self._tokens = np.concatenate([self._tokens, tokens])
            merged = np.concatenate([self._words, hashes[fresh]])
            order = np.argsort(merged)
            self._words = merged[order]
            self._first = np.concatenate([self._first, places])[order]
            self._counts = np.concatenate([self._counts, counts])[order]
        return np.searchsorted(self._words, hashes)[inverse]

    def encode(self, column: pa.Array) -> pa.Array:
        """Token ids of each text."""
        tokens, sizes = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for data, offsets in text_blocks(column):
            # a text starts with a space, as a word within it does
            filled = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][filled], _SPACE)
            offsets = offsets + np.concatenate([[0], np.cumsum(filled)])
            opens = np.zeros(len(data) + 1, bool)
            space, lone = data == _SPACE, self.lone[data]
            opens[:-1] = space | lone
            opens[1:-1] &= ~(space[1:] & space[:-1])
            opens[1:] |= lone
            opens[offsets] = True
            bounds = np.flatnonzero(opens)
            if len(bounds) < 2:
                sizes.append(np.zeros(len(offsets) - 1, np.int64))
                continue
            at = self._lookup(data, bounds[:-1], bounds[1:])
            counts = self._counts[at]
            total = np.concatenate([[0], np.cumsum(counts)])
            tokens.append(self._tokens[np.arange(total[-1]) + np.repeat(self._first[at] - total[:-1], counts)])
            sizes.append(np.diff(total[np.searchsorted(bounds, offsets)]))
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()), pa.array(np.concatenate(tokens), pa.int32()))

    def decode(self, column: pa.Array) -> pa.Array:
        """The text of each list of token ids."""
        offsets, ids = column.offsets.to_numpy(), column.values.to_numpy()
        texts = []
        for a, b in zip(offsets[:-1], offsets[1:]):
            text = b"".join(map(self.spelled.__getitem__, ids[a:b].tolist()))
            texts.append(text[1:].decode("utf-8", "replace"))
        return pa.array(texts, pa.string())


def encode_texts(docs: DataFrame, codec: Codec, verified: bool = False) -> DataFrame:
    """``docs`` with the token ids of ``text`` as ``tokens``; a column of that name is replaced.

    With ``verified``, ``round_trip`` tells whether the tokens decode to the text they came from.
    """
    shared = docs.sparkSession.sparkContext.broadcast(codec)
    added = [StructField("tokens", ArrayType(IntegerType())), StructField("round_trip", BooleanType())]

    def compute(column: pa.Array) -> list[pa.Array]:
        tokens = shared.value.encode(column)
        return [tokens, pc.equal(shared.value.decode(tokens), pc.fill_null(column, ""))] if verified else [tokens]

    return append_columns(docs, "text", StructType(added[: 1 + verified]), compute)


def decode_tokens(docs: DataFrame, codec: Codec) -> DataFrame:
    """``docs`` with the text of ``tokens`` as ``decoded``; a column of that name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(codec)
    added = StructType([StructField("decoded", StringType())])
    return append_columns(docs, "tokens", added, lambda column: [shared.value.decode(column)])


def sentencepiece_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they decode to the text they came from."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    coded = encode_texts(docs, Codec(vocabulary_path()), verified=True)
    return coded.select("doc_id", "tokens", F.size("tokens").cast("long").alias("n_tokens"), "round_trip")
