"""Alert lines, the per-feed gate, the digest body and the message.

``feeds`` is the feed configuration as returned by ``sources.tables.read_feeds``,
which marks it for broadcast after checking its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seisflow.functions.text import (alert_line, alert_subject, number_text,
                                     recipients_text)
from seisflow.operators.filters import above


def alerting_rows(rows: DataFrame, feeds: DataFrame, value_col: str = "magnitude") -> DataFrame:
    """New rows whose unrounded value is strictly above their feed's threshold."""
    thr = feeds.select("feed_id", F.col("threshold").alias("_threshold"))
    return (rows.join(thr, "feed_id", "inner")
                .where(above(F.col(value_col), F.col("_threshold")))
                .drop("_threshold"))


def alert_lines(rows: DataFrame, value_col: str = "magnitude", extra: tuple[str, ...] = ()) -> DataFrame:
    """One line per alerting row: id, feed_id, payload_id, pos, line (and ``extra``)."""
    return rows.select(
        "id", "feed_id", "payload_id", "pos",
        alert_line(F.col("utc_time"), F.col("reference"), number_text(F.col(value_col))).alias("line"),
        *extra,
    )


def alert_gate(rows: DataFrame, feeds: DataFrame) -> DataFrame:
    """Per feeds row: n_alerts (alerting rows of the feed) and has_alerts."""
    counts = rows.groupBy("feed_id").agg(F.count(F.lit(1)).alias("n_alerts"))
    return (feeds.select("feed_id").join(counts, "feed_id", "left")
                 .select("feed_id",
                         F.coalesce("n_alerts", F.lit(0)).cast("bigint").alias("n_alerts"),
                         (F.coalesce("n_alerts", F.lit(0)) > 0).alias("has_alerts")))


def alert_digest(lines: DataFrame, group_cols: tuple[str, ...] = ("feed_id",)) -> DataFrame:
    """One body per group: every line followed by a newline, in feed order.

    The body is built in two ordered concatenations: first a chunk per payload
    (at most one poll's records), then the chunks of a group in payload order,
    so the final step orders payloads, not lines. Neither result depends on how
    the input is split.
    """
    chunks = (lines.groupBy(*group_cols, "payload_id")
                   .agg(F.count(F.lit(1)).alias("n"),
                        F.expr("listagg(concat(line, '\\n'), '') WITHIN GROUP (ORDER BY pos)").alias("chunk")))
    return (chunks.groupBy(*group_cols)
                  .agg(F.sum("n").cast("bigint").alias("n_alerts"),
                       F.expr("listagg(chunk, '') WITHIN GROUP (ORDER BY payload_id)").alias("body")))


def alert_message(digest: DataFrame, feeds: DataFrame) -> DataFrame:
    """Subject, sender, recipients and body per feed with alerts."""
    f = feeds.select("feed_id", "threshold", "sender", "recipients")
    return (digest.join(f, "feed_id", "inner")
                  .select(digest["*"], "threshold",
                          alert_subject(F.col("threshold")).alias("subject"),
                          "sender",
                          recipients_text(F.col("recipients"), F.col("sender")).alias("recipients_text"))
                  .select("feed_id", "threshold", F.col("n_alerts").cast("bigint").alias("n_alerts"),
                          "subject", "sender", F.col("recipients_text").alias("recipients"), "body",
                          *[c for c in digest.columns if c not in ("feed_id", "n_alerts", "body")]))
