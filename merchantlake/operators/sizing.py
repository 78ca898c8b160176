"""Broadcast only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound for an explicitly broadcast dimension (stores, locations), in compressed
# files; rows in memory take several times more.
DEFAULT_MAX_BROADCAST_BYTES = 16 << 20


def estimated_bytes(df: DataFrame) -> int | None:
    """Catalyst's size estimate of ``df`` (from file sizes and column pruning)."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


def sized_broadcast(df: DataFrame, max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast join only when the optimizer's size estimate is under ``max_bytes``.

    Beyond the bound (or without an estimate) the frame is returned unchanged
    and Spark plans a shuffle join, still free to convert at run time through
    adaptive execution when the real size turns out small.
    """
    size = estimated_bytes(df)
    if size is not None and size <= max_bytes:
        return F.broadcast(df)
    return df
