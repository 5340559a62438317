"""Size-checked broadcasting.

Small catalogue tables (family settings, field metadata, topic maps) are
broadcast to avoid shuffling the large side.  The bound is checked with a
count first; anything larger is left to the planner and adaptive execution,
which measure the real size at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
