"""First-seen deduplication in feed order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FEED_ORDER = ("payload_id", "pos")


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column] = FEED_ORDER) -> DataFrame:
    """Keep, per ``keys``, the row that comes first in ``order``.

    Whatever the winning row holds (nulls, an older time), it wins. Identical
    copies of a row tie and collapse to one. The plan is a hash exchange on the
    keys with a partial per-partition group limit before it, so a hot key
    reaches the exchange as at most one row per input partition.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_first_rank", F.row_number().over(w))
              .where(F.col("_first_rank") == 1)
              .drop("_first_rank"))

