"""Joins whose broadcast side is bounded by the query's parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Narrow key tables up to this many rows are shipped to every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_bounded(df: DataFrame, bound: int, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` when a bound known from the parameters (e.g. the number of
    days in a date range) guarantees it is small; otherwise leave it to a shuffle."""
    return F.broadcast(df) if bound <= max_rows else df
