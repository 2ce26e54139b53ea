"""Size checks that guard broadcast joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# largest side, in rows, that is ever broadcast on a checked count
BROADCAST_MAX_ROWS = 100_000


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows; reads no more than ``limit + 1`` rows."""
    return df.limit(limit + 1).count() <= limit


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when a count proves it small.

    Otherwise the frame is returned unmarked and the planner shuffles both sides (or
    adaptive execution broadcasts it from measured runtime size).
    """
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df
