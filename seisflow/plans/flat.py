"""Loads from flat landed records: one row per record, fields as columns.

Line-delivered feeds land ``feed_records`` rows (payload_id, pos, feed_id and the
record fields). The rules are those of JSON payloads with a fixed field list:
first seen per id in feed order, then dropped when any record field is null or
NaN or the time text is empty, then cut at the stored table's mark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seisflow.config import (DEFAULT_THRESHOLD, DEFAULT_TIME_PATTERN, DOUBLE_FIELDS, FEED_FIELDS,
                             FLAT_RECORD_FIELDS)
from seisflow.functions.conform import conformed
from seisflow.functions.text import alert_line, number_text
from seisflow.functions.timeparse import parse_time
from seisflow.operators.dedup import FEED_ORDER, first_per_key
from seisflow.operators.alerts import (alert_digest, alert_gate, alert_lines, alert_message,
                                       alerting_rows)
from seisflow.operators.filters import drop_incomplete, filter_above, filter_newer, holds_all
from seisflow.operators.mark import mark_micros
from seisflow.session import prepare_session
from seisflow.sources.tables import read_feeds, read_table

# Columns of incremental_batch's output: the nine fields, then where they came from.
BATCH_COLUMNS = FEED_FIELDS + ("feed_id", "payload_id", "pos")


def clean_first_seen(records: DataFrame, fields: Sequence[str] = FLAT_RECORD_FIELDS,
                     numeric: Sequence[str] = DOUBLE_FIELDS, order: Sequence[str | Column] = FEED_ORDER,
                     pattern: str = DEFAULT_TIME_PATTERN) -> DataFrame:
    """First record per id in ``order``, kept only if complete; ``utc_time`` parsed.

    The time text column ``utc_time`` is replaced by the parsed timestamp and the
    text kept as ``utc_time_text``. Unreadable text on a winner, complete or not, fails the job.
    """
    winners = first_per_key(records, ["id"], order)
    # One condition for both: the time is read before completeness is looked at.
    read = parse_time(F.col("utc_time"), pattern)
    complete = winners.where(F.when(read.isNull(), F.lit(False)).otherwise(holds_all(fields, numeric)))
    return (complete.withColumnRenamed("utc_time", "utc_time_text")
                    .withColumn("utc_time", parse_time(F.col("utc_time_text"), pattern)))


def incremental_batch(records: DataFrame, mark_micros: int | None,
                      pattern: str = DEFAULT_TIME_PATTERN) -> DataFrame:
    """Clean, first-seen records strictly newer than the mark, ready to append.

    Values are unrounded and text exactly as sent, plus the winning row's
    feed_id, payload_id and pos.
    """
    clean = clean_first_seen(records, pattern=pattern)
    return filter_newer(clean, "utc_time", mark_micros).select(*BATCH_COLUMNS)


def stored_types(rows: DataFrame) -> DataFrame:
    """New rows in the stored names and types (decimals half up from the shortest text)."""
    return conformed(rows).drop("error")


def new_alerts(new_rows: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """New rows above the threshold with their alert line."""
    return (filter_above(new_rows, "magnitude", threshold)
            .select("id", "utc_time", "reference", "magnitude",
                    alert_line(F.col("utc_time"), F.col("reference"),
                               number_text(F.col("magnitude"))).alias("line")))


# Columns of a landed flat record, as stored in feed_records.
RECORD_COLUMNS = ("payload_id", "pos", "feed_id") + FLAT_RECORD_FIELDS


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, base_dir, "feed_records").select(*RECORD_COLUMNS)


def _mark(spark: SparkSession, base_dir: str) -> int | None:
    return mark_micros(read_table(spark, base_dir, "earthquake"))


def first_seen_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per event id, its first landed flat record in feed order, whatever it holds."""
    return first_per_key(_records(spark, base_dir), ["id"], FEED_ORDER)


DEDUP_FIRST_SQL = """
SELECT payload_id, pos, feed_id, id, state, utc_time, reference, magnitude, scale, latitude,
       longitude, depth, local_time
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY payload_id, pos) AS rn FROM feed_records)
WHERE rn = 1
"""


def complete_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed flat records with every field present (repeats kept, rows unchanged)."""
    return drop_incomplete(_records(spark, base_dir), FLAT_RECORD_FIELDS, DOUBLE_FIELDS, "utc_time")


_COMPLETE_WHERE = """id IS NOT NULL AND state IS NOT NULL AND utc_time IS NOT NULL AND utc_time <> ''
  AND reference IS NOT NULL AND magnitude IS NOT NULL AND (isfinite(magnitude) OR isinf(magnitude)) AND scale IS NOT NULL
  AND latitude IS NOT NULL AND (isfinite(latitude) OR isinf(latitude)) AND longitude IS NOT NULL AND (isfinite(longitude) OR isinf(longitude))
  AND depth IS NOT NULL AND (isfinite(depth) OR isinf(depth)) AND local_time IS NOT NULL"""

DROP_INCOMPLETE_SQL = f"""
SELECT payload_id, pos, feed_id, id, state, utc_time, reference, magnitude, scale, latitude,
       longitude, depth, local_time
FROM feed_records WHERE {_COMPLETE_WHERE}
"""


def parsed_times(spark: SparkSession, base_dir: str, pattern: str = DEFAULT_TIME_PATTERN) -> DataFrame:
    """Every flat record's time text read as UTC; unreadable text fails the job."""
    return _records(spark, base_dir).select(
        "payload_id", "pos", F.col("utc_time").alias("utc_time_text"),
        parse_time(F.col("utc_time"), pattern).alias("utc_time"))


PARSE_TIME_SQL = """
SELECT payload_id, pos, utc_time AS utc_time_text,
       CAST(strptime(NULLIF(utc_time, ''), '%Y/%m/%d %H:%M:%S') AS TIMESTAMP) AS utc_time
FROM feed_records
"""


def records_after_mark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed flat records strictly newer than the stored mark (repeats kept, rows unchanged)."""
    recs = _records(spark, base_dir)
    ts = parse_time(F.col("utc_time"))
    return filter_newer(recs, ts, _mark(spark, base_dir))


FILTER_NEWER_SQL = """
SELECT * FROM feed_records
WHERE strptime(NULLIF(utc_time, ''), '%Y/%m/%d %H:%M:%S')
      > (SELECT CAST(timezone('UTC', max(utc_time)) AS TIMESTAMP) FROM earthquake)
"""


def new_flat_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean, first-seen flat records newer than the stored mark, ready to append."""
    return incremental_batch(_records(spark, base_dir), _mark(spark, base_dir))


INCREMENTAL_BATCH_SQL = f"""
WITH w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY payload_id, pos) AS rn
                          FROM feed_records) WHERE rn = 1),
c AS (SELECT * REPLACE (CAST(strptime(utc_time, '%Y/%m/%d %H:%M:%S') AS TIMESTAMP) AS utc_time)
      FROM w WHERE {_COMPLETE_WHERE})
SELECT id, state, utc_time, reference, magnitude, scale, latitude, longitude, depth,
       feed_id, payload_id, pos
FROM c WHERE utc_time > (SELECT CAST(timezone('UTC', max(utc_time)) AS TIMESTAMP) FROM earthquake)
"""


def _alerting(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    feeds = read_feeds(spark, base_dir)
    return alerting_rows(new_flat_rows(spark, base_dir), feeds), feeds


def rows_above_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    """New flat rows whose unrounded magnitude is strictly above their feed's threshold."""
    return _alerting(spark, base_dir)[0].select(*BATCH_COLUMNS)


FILTER_ABOVE_SQL = ("WITH batch AS (" + INCREMENTAL_BATCH_SQL + """)
SELECT b.* FROM batch b JOIN feeds f USING (feed_id)
WHERE b.magnitude > f.threshold AND (isfinite(b.magnitude) OR isinf(b.magnitude))
""")


def batch_alert_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The alert line of each new flat row above its feed's threshold."""
    return alert_lines(_alerting(spark, base_dir)[0])


_LINE_SQL = """'Fecha: ' || strftime(utc_time, '%Y-%m-%d %H:%M:%S') || ' UTC, Lugar: ' || reference
       || ', Magnitud: ' || CASE WHEN magnitude = floor(magnitude)
                                 THEN CAST(CAST(magnitude AS BIGINT) AS VARCHAR) || '.0'
                                 ELSE CAST(magnitude AS VARCHAR) END || ' grados escala richter'"""

ALERT_LINE_SQL = ("WITH above AS (" + FILTER_ABOVE_SQL + ")\nSELECT id, feed_id, payload_id, pos, "
                  + _LINE_SQL + " AS line FROM above")


def batch_alert_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed: whether this load alerts, and how many events it reports."""
    rows, feeds = _alerting(spark, base_dir)
    return alert_gate(rows, feeds)


ALERT_GATE_SQL = ("WITH above AS (" + FILTER_ABOVE_SQL + """)
SELECT f.feed_id, count(a.id)::BIGINT AS n_alerts, count(a.id) > 0 AS has_alerts
FROM feeds f LEFT JOIN above a USING (feed_id) GROUP BY f.feed_id
""")


def batch_alert_digest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed with alerts: its alert lines joined in feed order, each ending in a newline."""
    return alert_digest(batch_alert_lines(spark, base_dir))


ALERT_DIGEST_SQL = ("WITH lines AS (" + ALERT_LINE_SQL + """)
SELECT feed_id, count(*)::BIGINT AS n_alerts, string_agg(line || chr(10), '' ORDER BY payload_id, pos) AS body
FROM lines GROUP BY feed_id
""")


def batch_alert_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed with alerts: subject, sender, recipients and body."""
    feeds = read_feeds(spark, base_dir)
    return alert_message(batch_alert_digest(spark, base_dir), feeds)


ALERT_MESSAGE_SQL = ("WITH digest AS (" + ALERT_DIGEST_SQL + """)
SELECT d.feed_id, f.threshold, d.n_alerts,
       'Últimos sismos - Magnitudes mayores a ' ||
         CASE WHEN f.threshold = floor(f.threshold) THEN CAST(CAST(f.threshold AS BIGINT) AS VARCHAR)
              ELSE CAST(f.threshold AS VARCHAR) END || ' escala richter' AS subject,
       f.sender,
       CASE WHEN len(f.recipients) > 0 THEN array_to_string(f.recipients, ', ') ELSE f.sender END AS recipients,
       d.body
FROM digest d JOIN feeds f USING (feed_id)
""")


def conformed_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """New flat rows in the stored names and types, with the first check each fails."""
    return conformed(new_flat_rows(spark, base_dir))


CONFORM_TYPES_SQL = ("WITH batch AS (" + INCREMENTAL_BATCH_SQL + """)
SELECT TRY_CAST(id AS INTEGER) AS id, TRY_CAST(state AS INTEGER) AS state_earthquake, utc_time,
       CASE WHEN octet_length(encode(reference)) <= 255 THEN reference END AS reference,
       TRY_CAST(CAST(magnitude AS VARCHAR) AS DECIMAL(5,2)) AS magnitude,
       CASE WHEN octet_length(encode(scale)) <= 5 THEN scale END AS scale_earthquake,
       TRY_CAST(CAST(latitude AS VARCHAR) AS DECIMAL(8,4)) AS latitude,
       TRY_CAST(CAST(longitude AS VARCHAR) AS DECIMAL(8,4)) AS longitude,
       TRY_CAST(CAST(depth AS VARCHAR) AS DECIMAL(8,2)) AS depth_earthquake,
       CASE WHEN TRY_CAST(id AS INTEGER) IS NULL THEN 'id out of range'
            WHEN TRY_CAST(state AS INTEGER) IS NULL THEN 'state out of range'
            WHEN TRY_CAST(CAST(magnitude AS VARCHAR) AS DECIMAL(5,2)) IS NULL THEN 'magnitude overflow'
            WHEN TRY_CAST(CAST(latitude AS VARCHAR) AS DECIMAL(8,4)) IS NULL THEN 'latitude overflow'
            WHEN TRY_CAST(CAST(longitude AS VARCHAR) AS DECIMAL(8,4)) IS NULL THEN 'longitude overflow'
            WHEN TRY_CAST(CAST(depth AS VARCHAR) AS DECIMAL(8,2)) IS NULL THEN 'depth overflow'
            WHEN octet_length(encode(reference)) > 255 THEN 'reference too long'
            WHEN octet_length(encode(scale)) > 5 THEN 'scale too long' END AS error
FROM batch
""")
