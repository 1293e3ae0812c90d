"""Joins against dimension-sized tables.

Dimension sides (episode map, daily lookups, show attributes) grow with the
catalogue, not with plays, but nothing guarantees their size. They are
broadcast only after their row count is checked against a limit; beyond it the
join stays a shuffle join, where adaptive execution splits skewed keys (one
broadcast may draw a tenth of all plays).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is shipped whole to every task. Dimension rows
# are narrow (a few ids and a short text), so this keeps a broadcast well under
# a few hundred megabytes.
BROADCAST_MAX_ROWS = 2_000_000


def checked_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``small`` with a broadcast hint when it has at most ``max_rows`` rows."""
    n = small.count()
    return F.broadcast(small) if n <= max_rows else small


def join_dimension(
    facts: DataFrame,
    dim: DataFrame,
    on,
    how: str = "left",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join a fact table to a dimension, broadcasting the dimension when checked small."""
    return facts.join(checked_broadcast(dim, max_rows), on, how)
