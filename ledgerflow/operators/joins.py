"""Join helpers that keep broadcasts behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count we broadcast for a metadata side (file manifests, period
# lists, per-partition counts). Above it the join falls back to a shuffle join.
MAX_BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only when the side is proven small.

    The row count is taken with one action; use this for metadata sides such as
    file manifests, whose size does not grow with the ledger volume. Large
    sides are left to the planner, which shuffles them (or broadcasts them at
    runtime through adaptive execution when they turn out small).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
