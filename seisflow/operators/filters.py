"""Row filters of the load: completeness, the high-water mark and the threshold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def missing_value(c: Column, numeric: bool) -> Column:
    """Null, or NaN for a numeric column."""
    return (c.isNull() | F.isnan(c)) if numeric else c.isNull()


def holds_all(fields: Sequence[str], numeric: Sequence[str] = (), time_text: str | None = "utc_time") -> Column:
    """Whether a row holds every one of ``fields`` (see ``drop_incomplete``)."""
    cond = F.lit(True)
    for f in fields:
        cond = cond & ~missing_value(F.col(f), f in numeric)
    if time_text is not None:
        cond = cond & (F.col(time_text) != F.lit(""))
    return F.coalesce(cond, F.lit(False))


def drop_incomplete(df: DataFrame, fields: Sequence[str], numeric: Sequence[str] = (),
                    time_text: str | None = "utc_time") -> DataFrame:
    """Remove rows that miss any of ``fields``: null, NaN in a ``numeric`` field, or an
    empty event time text. Empty or blank text elsewhere is a value and is kept."""
    return df.where(holds_all(fields, numeric, time_text))


def mark_literal(mark_micros: int | None) -> Column | None:
    return None if mark_micros is None else F.timestamp_micros(F.lit(mark_micros))


def newer_than(ts: Column, mark_micros: int | None) -> Column:
    """Strictly after the mark; with no mark, any non-null time."""
    if mark_micros is None:
        return ts.isNotNull()
    return ts > mark_literal(mark_micros)


def filter_newer(df: DataFrame, time_col: str | Column, mark_micros: int | None) -> DataFrame:
    """Keep rows whose time is strictly after the mark (all timed rows if no mark)."""
    ts = F.col(time_col) if isinstance(time_col, str) else time_col
    return df.where(newer_than(ts, mark_micros))


def above(value: Column, threshold: Column) -> Column:
    """Strictly above the threshold; null and NaN never pass (NaN > x is true in Spark)."""
    return F.coalesce((value > threshold) & ~F.isnan(value), F.lit(False))


def filter_above(df: DataFrame, value_col: str = "magnitude", threshold: Column | float = 5.0) -> DataFrame:
    """Keep rows whose unrounded value is strictly above the threshold."""
    thr = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return df.where(above(F.col(value_col), thr))
