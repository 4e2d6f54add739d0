"""Join and grouping helpers with an explicit check of sizes.

A dimension is broadcast only after counting it against a row bound; above
the bound the join is left to Spark's shuffle join, where adaptive query
execution splits skewed partitions of the large side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is ever broadcast to every executor.
# A clean station row is about 100 bytes, so the bound caps the broadcast
# near 200 MB; the full worldwide station list is well under a tenth of it.
DEFAULT_BROADCAST_MAX_ROWS = 2_000_000

# Rows that one task sorts or groups in about 200 MB.
ROWS_PER_TASK = 500_000


def tasks_for(df: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> int:
    """How many tasks give each at most about ``rows_per_task`` of the counted rows."""
    return df.count() // rows_per_task + 1


def checked_broadcast(dim: DataFrame, max_rows: int = DEFAULT_BROADCAST_MAX_ROWS) -> DataFrame:
    """``F.broadcast(dim)`` when it holds at most ``max_rows`` rows, else ``dim``."""
    if max_rows <= 0:
        return dim
    return F.broadcast(dim) if dim.count() <= max_rows else dim


def dimension_join(
    facts: DataFrame, dim: DataFrame, on: Sequence[str] | str, how: str = "inner",
    max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join a large fact side with a dimension, broadcasting it when small."""
    return facts.join(checked_broadcast(dim, max_rows), on=on, how=how)
