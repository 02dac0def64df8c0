"""Join helpers that broadcast a side only when its size is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes under which a lookup side is shipped to every task.
BROADCAST_MAX_BYTES = 100 << 20


def fits_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """True when the rows of ``df``, written as JSON, take at most ``max_bytes``."""
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (size or 0) <= max_bytes


def join_small(large: DataFrame, small: DataFrame, on, how: str = "inner", max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Join ``large`` to a lookup side, broadcasting it only behind a size check.

    A lookup side over ``max_bytes`` is joined by a shuffle, unless adaptive
    execution finds a better way.
    """
    if fits_broadcast(small, max_bytes):
        small = F.broadcast(small)
    return large.join(small, on, how)
