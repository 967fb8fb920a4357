"""Broadcast only what is proven small.

A broadcast side is copied to every executor, so a table that grows with the
data must never be broadcast blindly. ``small`` counts at most ``max_rows + 1``
rows (a bounded job whatever the table's size) and marks the table for
broadcast only under the bound; beyond it the planner keeps a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_ROWS = 100_000


def small(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it holds at most ``max_rows`` rows."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
