"""Which rows models never learn from."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(key: str = "doc_id") -> Column:
    """True for a fixed fifth of all keys, by the checksum of the key as text."""
    return F.crc32(F.col(key).cast("string")) % 5 == 0
