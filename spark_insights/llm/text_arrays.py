"""Words, lines and their hashes for whole Arrow batches of texts.

A batch's texts lie in one byte buffer. Splitting and hashing them there with
numpy costs a few nanoseconds a byte, where a Python loop would pay for every word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BLOCK_BYTES = 1 << 20
#: Rows of which results are held at once, which keeps workers small.
BATCH_ROWS = 2000

_FACTOR = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words that white space (space and \t to \r) parts.
SPACED = np.ones(256, bool)
SPACED[[9, 10, 11, 12, 13, 32]] = False
#: Bytes of words of letters and digits; every character beyond ASCII counts as a letter.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


@dataclass
class Spans:
    """Stretches of a block's bytes in order; those of text i are ``first[i]:first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def owners(self) -> np.ndarray:
        """The text of each span."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The column's bytes and text offsets, in blocks of about ``limit`` bytes and at least one text.

    NULL counts as an empty text.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    if len(column) == 0:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def word_spans(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Spans:
    """Longest runs of ``word_bytes`` within each text."""
    inside = word_bytes[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(opens)
    return Spans(starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets))


def line_spans(data: np.ndarray, offsets: np.ndarray) -> Spans:
    r"""Lines between ``\n``, without it; a text has one line more than it has ``\n``."""
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    ends = np.sort(np.concatenate([offsets[1:], breaks]), kind="stable")
    texts = np.arange(len(offsets))
    return Spans(starts, ends, np.searchsorted(breaks, offsets) + texts)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, _FACTOR, np.uint64)
    down = np.full(size, pow(_FACTOR, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class SpanHasher:
    """64-bit hashes of any spans of a block, from one pass over its bytes."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(20, int(len(data)).bit_length())
        up, self._down = _powers(size)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * up[: len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._down[starts])


def run_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of any runs of consecutive values, of any lengths."""
    up, down = _powers(1 << max(20, int(len(hashes)).bit_length()))
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[: len(hashes)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive values, by the run's first position."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = total * np.uint64(_FACTOR) + hashes[k : k + count]
    return mixed(total)


def windows_within(first: np.ndarray, size: int) -> np.ndarray:
    """Which runs of ``size`` consecutive spans lie in one text, by the run's first span."""
    count = max(0, int(first[-1]) - size + 1)
    whole = np.ones(int(first[-1]), bool)
    for k in range(1, size):
        cut = first[1:] - k
        whole[cut[cut >= first[:-1]]] = False
    return whole[:count]


def per_text(values: np.ndarray, owners: np.ndarray, texts: int) -> np.ndarray:
    """Sums of values by text."""
    return np.bincount(owners, values, texts).astype(np.int64)


def set_apart(docs: DataFrame, *needed: str) -> DataFrame:
    """The ``needed`` columns and ``text`` of ``docs``, and all but ``text`` in ``row``, where no added column can clash."""
    return docs.select(*needed, "text", F.struct(*(c for c in docs.columns if c != "text")).alias("row"))


def put_back(docs: DataFrame, columns: list[str], *added: str) -> DataFrame:
    """The original ``columns`` of what :func:`set_apart` made, with ``text`` as it is now, and ``added`` ones."""
    return docs.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in columns), *added)


def append_columns(
    frame: DataFrame, column: str, added: StructType, compute: Callable[[pa.Array], list[pa.Array]]
) -> DataFrame:
    """``frame`` with columns that ``compute`` makes from one text column, batch by batch.

    A column of ``frame`` with the name of an added one is replaced.
    """
    kept = [f for f in frame.schema.fields if f.name not in added.names]
    place = frame.columns.index(column)
    places = [i for i, f in enumerate(frame.schema.fields) if f.name not in added.names]
    names = [f.name for f in kept] + added.names

    def run(batches):
        for batch in batches:
            for row in range(0, len(batch), BATCH_ROWS):
                part = batch.slice(row, BATCH_ROWS)
                yield pa.RecordBatch.from_arrays([part.column(i) for i in places] + compute(part.column(place)), names)
            pa.default_memory_pool().release_unused()

    return frame.mapInArrow(run, StructType(kept + added.fields))
