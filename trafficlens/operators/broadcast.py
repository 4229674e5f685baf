"""Broadcasting a join side only when its size is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def is_within(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> tuple[DataFrame, bool]:
    """``(broadcast(df), True)`` when the row bound holds, else ``(df, False)``."""
    if is_within(df, max_rows):
        return F.broadcast(df), True
    return df, False
