"""Alert texts: the per-event line, number formatting and the subject."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seisflow.config import ALERT_LINE_PARTS, ALERT_SUBJECT_PARTS


def number_text(value: Column) -> Column:
    """Shortest decimal text of a double with at least one decimal: 6 -> '6.0'."""
    return value.cast("double").cast("string")


def stored_decimal_text(value: Column) -> Column:
    """A stored decimal without trailing zeros but with one decimal: 5.10 -> '5.1'."""
    return number_text(value)


def threshold_text(value: Column) -> Column:
    """A threshold for the subject: whole values without decimals (5), else 4.5."""
    return F.when(value == F.floor(value), F.floor(value).cast("string")).otherwise(
        number_text(value))


def time_text(ts: Column) -> Column:
    """A UTC timestamp as 'yyyy-MM-dd HH:mm:ss' (the session zone is UTC)."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def alert_line(utc_time: Column, reference: Column, magnitude_text: Column) -> Column:
    """One alert line: time, place and magnitude, in the wording of the alert mails."""
    date_part, place_part, magnitude_part, tail = ALERT_LINE_PARTS
    return F.concat(
        F.lit(date_part), time_text(utc_time), F.lit(place_part), reference,
        F.lit(magnitude_part), magnitude_text, F.lit(tail),
    )


def alert_subject(threshold: Column) -> Column:
    head, tail = ALERT_SUBJECT_PARTS
    return F.concat(F.lit(head), threshold_text(threshold), F.lit(tail))


def recipients_text(recipients: Column, sender: Column) -> Column:
    """Recipients joined by ', ' in list order; the sender when the list is empty."""
    return F.when(F.coalesce(F.size(recipients), F.lit(0)) > 0,
                  F.array_join(recipients, ", ")).otherwise(sender)
