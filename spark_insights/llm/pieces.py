"""Finds the pieces of a fixed tokenizer vocabulary in text, by binary search over sorted suffixes."""

from __future__ import annotations

import os
from functools import cached_property

import numpy as np
import sentencepiece

from spark_insights.llm.text_arrays import SpanHasher

VOCABULARY = "piece_bpe_32k.model"
#: Stands for a space in a vocabulary's pieces.
SPACE_MARK = "▁"
#: Keeps sums of a word's segmentations near 1; the same for all models.
_BYTE_SCALE = 12.0


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, which is ``TOKENIZER_DIR`` unless given."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def load_pieces(path: str) -> dict[bytes, tuple[int, float]]:
    """Id and score of each text piece of a SentencePiece model, spaces written as spaces."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return {model.id_to_piece(i).replace(SPACE_MARK, " ").encode(): (i, model.get_score(i)) for i in ids}


class PieceIndex:
    """Occurrences of many pieces in a buffer at once."""

    def __init__(self, pieces: list[bytes]):
        self.sizes = np.array([len(p) for p in pieces])
        self._low = np.array([int.from_bytes(p[:8].ljust(8, b"\0")) for p in pieces], np.uint64)
        self._high = np.array([int.from_bytes(p[:8].ljust(8, b"\xff")) for p in pieces], np.uint64)
        self._long = self.sizes > 8
        starts = np.concatenate([[0], np.cumsum(self.sizes)])
        self._hashes = SpanHasher(np.frombuffer(b"".join(pieces), np.uint8))(starts[:-1], starts[1:])

    def edges(self, data: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and piece of every occurrence that ends by ``stops`` of its start.

        The suffixes are sorted by their first eight bytes, which tells the range of each
        piece's occurrences; longer pieces are then confirmed in full.
        """
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        keys = np.lib.stride_tricks.sliding_window_view(padded, 8)[: len(data)]
        keys = np.ascontiguousarray(keys).view(">u8").ravel().astype(np.uint64)
        order = np.argsort(keys)
        keys = keys[order]
        first, last = np.searchsorted(keys, self._low, "left"), np.searchsorted(keys, self._high, "right")
        counts = last - first
        pieces = np.repeat(np.arange(len(counts)), counts)
        places = np.arange(len(pieces)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(first, counts)
        starts = order[places]
        ends = starts + self.sizes[pieces]
        fits = ends <= stops[starts]
        starts, ends, pieces = starts[fits], ends[fits], pieces[fits]
        long = np.flatnonzero(self._long[pieces])
        if len(long):
            wrong = long[SpanHasher(data)(starts[long], ends[long]) != self._hashes[pieces[long]]]
            starts, ends, pieces = (np.delete(v, wrong) for v in (starts, ends, pieces))
        return starts, ends, pieces


def gathered(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans of a buffer laid end to end, and where each begins."""
    sizes = ends - starts
    first = np.concatenate([[0], np.cumsum(sizes)])
    return data[np.arange(first[-1]) + np.repeat(starts - first[:-1], sizes)], first


class Segmentations:
    """All ways to cut words into pieces, as edges ordered by where they end in their word."""

    def __init__(self, index: PieceIndex, data: np.ndarray, first: np.ndarray, every_character: bool = True):
        """The words lie end to end in ``data``. A character may always stand for itself, as one
        piece more than ``index`` has, or else only where no piece of its own covers it."""
        sizes = np.diff(first)
        begins = np.repeat(first[:-1], sizes)
        starts, ends, pieces = index.edges(data, np.repeat(first[1:], sizes))
        letters = np.flatnonzero((data & 0xC0) != 0x80)
        letter_ends = np.minimum(np.append(letters[1:], len(data)), np.repeat(first[1:], sizes)[letters])
        if not every_character:
            end_of = np.zeros(len(data), np.int64)
            end_of[letters] = letter_ends
            covered = np.zeros(len(data), bool)
            covered[starts[end_of[starts] == ends]] = True
            letters, letter_ends = letters[~covered[letters]], letter_ends[~covered[letters]]
        starts, ends = np.append(starts, letters), np.append(ends, letter_ends)
        pieces = np.append(pieces, np.full(len(letters), len(index.sizes)))
        # node k of a word of n bytes is its first k bytes; a word has n + 1 nodes
        word = np.repeat(np.arange(len(sizes)), sizes)[starts]
        order = np.argsort(((ends - begins[starts]) << 40) | ends)
        self.starts, self.ends, self.pieces = (v[order].astype(np.int32) for v in (starts + word, ends + word, pieces))
        self.steps = np.flatnonzero(np.diff((ends - begins[starts])[order], prepend=-1, append=-1))
        self.heads, self.tails = first[:-1] + np.arange(len(sizes)), first[1:] + np.arange(len(sizes))

    @cached_property
    def scales(self) -> np.ndarray:
        return _BYTE_SCALE ** (self.ends - self.starts)

    def sums(self, weights: np.ndarray, backward: bool = False) -> np.ndarray:
        """Summed probability of all ways from the word's start to each node, or from there to its end."""
        totals = np.zeros((int(self.tails[-1]) + 1, weights.shape[1]))
        totals[self.tails if backward else self.heads] = 1
        values = weights[self.pieces] * self.scales[:, None]
        if backward:
            # by where edges start, from the back of the words
            begins = np.repeat(self.heads, np.diff(np.append(self.heads, len(totals))))
            order = np.lexsort((self.starts, -(self.starts - begins[self.starts])))
            sources, targets = self.ends[order], self.starts[order]
            steps = np.flatnonzero(np.diff(targets - begins[targets], prepend=-1, append=-1))
            values = values[order]
        else:
            sources, targets, steps = self.starts, self.ends, self.steps
        for a, b in zip(steps[:-1], steps[1:]):
            into = targets[a:b]
            groups = np.flatnonzero(np.diff(into, prepend=-1))
            totals[into[groups]] += np.add.reduceat(values[a:b] * totals[sources[a:b]], groups)
        return totals
