"""Join helpers that broadcast a side only behind a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Per-file tables (headers, file verdicts) are broadcast up to this many rows; beyond
# it they take a shuffle join, where adaptive execution splits a hot file's partition.
DEFAULT_BROADCAST_ROWS = 200_000


def bounded_broadcast(small: DataFrame, row_count: int, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """small with a broadcast hint when its counted size is within max_rows."""
    return F.broadcast(small) if row_count <= max_rows else small
