"""Join helpers that broadcast a side only after checking its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int, cache: bool = False) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows.

    Counting is one cheap job on a configuration-sized input. Beyond the bound
    the side is returned as is and the join falls back to a shuffle join. With
    ``cache`` a small side is also kept in memory, for inputs read many times.
    """
    n = df.limit(max_rows + 1).count()
    if n > max_rows:
        return df
    return F.broadcast(df.cache() if cache else df)
