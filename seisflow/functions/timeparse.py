"""Reading event time text as UTC timestamps."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from seisflow.config import DEFAULT_TIME_PATTERN

# The two forms feeds have used for event times.
KNOWN_PATTERNS = ("yyyy/MM/dd HH:mm:ss", "yyyy-MM-dd HH:mm:ss")


def lenient_pattern(pattern: str) -> str:
    """Let month, day, hour, minute and second have one or two digits."""
    out = pattern
    for two, one in (("MM", "M"), ("dd", "d"), ("HH", "H"), ("mm", "m"), ("ss", "s")):
        out = out.replace(two, one)
    return out


def try_parse_time(text: Column, pattern: str = DEFAULT_TIME_PATTERN) -> Column:
    """Parse ``text`` with ``pattern``; null for null, empty or unreadable text.

    The session time zone must be UTC (see ``prepare_session``): the text is a UTC
    wall time. Impossible dates such as 2024/02/30 read as null.
    """
    return F.try_to_timestamp(F.nullif(text, F.lit("")), F.lit(lenient_pattern(pattern)))


def try_parse_time_by(text: Column, pattern_col: Column, patterns: Iterable[str]) -> Column:
    """Parse ``text`` with the pattern held in ``pattern_col`` (one of ``patterns``).

    Rows whose pattern is null use the default pattern. Each pattern becomes its own
    literal-format branch, so parsing stays a compiled expression.
    """
    pats = sorted(set(patterns) | {DEFAULT_TIME_PATTERN})
    expr = None
    for p in pats:
        cond = pattern_col == F.lit(p)
        if p == DEFAULT_TIME_PATTERN:
            cond = cond | pattern_col.isNull()
        expr = (F.when(cond, try_parse_time(text, p)) if expr is None
                else expr.when(cond, try_parse_time(text, p)))
    return expr


def is_malformed_time(text: Column, parsed: Column) -> Column:
    """True when the text is present and non-empty but did not parse."""
    return text.isNotNull() & (text != F.lit("")) & parsed.isNull()


def strict_time(text: Column, parsed: Column) -> Column:
    """``parsed``, failing the job on text that is present but unreadable."""
    return F.when(
        is_malformed_time(text, parsed),
        F.raise_error(F.concat(F.lit("unreadable event time: "), text)),
    ).otherwise(parsed)


def parse_time(text: Column, pattern: str = DEFAULT_TIME_PATTERN) -> Column:
    """Parse ``text`` as a UTC time with ``pattern``: null or empty text gives null,
    any other text that does not match fails the job."""
    if pattern not in KNOWN_PATTERNS:
        raise ValueError(f"unsupported time pattern {pattern!r}; use one of {KNOWN_PATTERNS}")
    return strict_time(text, try_parse_time(text, pattern))
