"""From landed payloads to first-seen, typed, checked records.

The rules of a load, in their order:

1. Payloads: one per payload_id; accepted when the status is null or 2xx and the
   body is a JSON object whose feed's envelope key holds an array.
2. First seen: per id, the first record in feed order (payload_id, then position)
   wins, whatever it holds. A later, complete duplicate does not replace it.
3. Complete: the winner is dropped if any key found in its payload is absent,
   null or NaN in it, or its time text is empty. Keys that are never stored count.
4. Time: the text is read as a UTC time; unreadable text on a winner fails the job.
5. Mark: only winners strictly after the stored table's latest time are new.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seisflow.functions.timeparse import strict_time, try_parse_time_by
from seisflow.operators.dedup import first_per_key
from seisflow.sources.payloads import (classify_payloads, envelope_keys, explode_records,
                                       time_patterns, with_typed_fields)


def landed_records(payloads: DataFrame, feeds: DataFrame,
                   keep: tuple[str, ...] = ("fetched_at", "time_pattern", "threshold"),
                   with_rejected: bool = False) -> DataFrame:
    """Typed records of accepted payloads, with ``missing`` keys and ``complete``.

    Copies of a payload (landed twice) both appear; the first-seen rule makes
    them tie, and they collapse there. ``with_rejected`` as in ``explode_records``.
    """
    classified = classify_payloads(payloads, feeds, envelope_keys(feeds))
    recs = with_typed_fields(explode_records(classified, keep=keep, with_rejected=with_rejected))
    return recs.withColumn("complete", F.size("missing") == 0)


def first_seen(records: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """The winning record per id (per group and id when ``group_cols`` is given)."""
    return first_per_key(records, [*group_cols, "id", "unread_id"])


def with_event_time(df: DataFrame, patterns: Sequence[str], strict: bool = True) -> DataFrame:
    """Add ``utc_time`` read from ``utc_time_text`` with each row's feed pattern.

    ``strict`` fails the job on a present, non-empty text that does not read.
    """
    parsed = try_parse_time_by(F.col("utc_time_text"), F.col("time_pattern"), patterns)
    return df.withColumn("utc_time", strict_time(F.col("utc_time_text"), parsed) if strict else parsed)


def checked_winners(payloads: DataFrame, feeds: DataFrame, group_cols: Sequence[str] = (),
                    keep: tuple[str, ...] = ("fetched_at", "time_pattern", "threshold"),
                    strict: bool = True) -> DataFrame:
    """First-seen records with their parsed time and ``complete`` flag."""
    recs = landed_records(payloads, feeds, keep=keep)
    return with_event_time(first_seen(recs, group_cols), time_patterns(feeds), strict=strict)


def sorted_out(payloads: DataFrame, feeds: DataFrame, group_cols: Sequence[str] = (),
               keep: tuple[str, ...] = ("fetched_at", "time_pattern", "threshold")) -> DataFrame:
    """What a load takes and what it sets aside, from one parse and one shuffle.

    Rows without a ``reason`` are complete first-seen records with their event time;
    the others are rejected payloads, once each, with ``status`` and ``reason``.
    """
    recs = landed_records(payloads, feeds, keep=(*keep, "status", "reason"), with_rejected=True)
    recs = recs.withColumn("_rejected", F.when(F.col("reason").isNotNull(), F.col("payload_id")))
    found = first_seen(recs, [*group_cols, "_rejected"]).where(F.col("complete") | F.col("_rejected").isNotNull())
    return (with_event_time(found, time_patterns(feeds))
            .drop("_rejected", "record", "missing", "utc_time_text", "unread_id"))
