"""The stored table's high-water mark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def high_water_mark(table: DataFrame, time_col: str = "utc_time") -> DataFrame:
    """One row, ``mark``: the greatest non-null time (null for an empty table)."""
    return table.agg(F.max(time_col).alias("mark"))


def mark_micros(table: DataFrame, time_col: str = "utc_time") -> int | None:
    """The mark as microseconds since the epoch, collected as one scalar.

    The mark is a literal in every later plan: evaluated lazily, it would move
    with the rows the load itself appends.
    """
    return table.agg(F.unix_micros(F.max(time_col))).first()[0]
