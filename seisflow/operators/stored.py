"""Reports over the stored event table: repeats, current versions, top-k and daily views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seisflow.config import DEFAULT_THRESHOLD, EVENT_COLUMNS
from seisflow.functions.text import alert_line, stored_decimal_text
from seisflow.operators import mark
from seisflow.operators.dedup import first_per_key
from seisflow.session import prepare_session
from seisflow.sources.tables import read_table

OTHER_COLUMNS = tuple(c for c in EVENT_COLUMNS if c not in ("id", "state_earthquake", "utc_time"))


def _stored(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, base_dir, "earthquake").select(*EVENT_COLUMNS)


# -- repeats -----------------------------------------------------------------

def duplicate_rows(table: DataFrame) -> DataFrame:
    """Distinct rows (all nine columns, nulls equal) stored more than once, with n_copies."""
    return (table.groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))
                 .where(F.col("n_copies") > 1))


def stored_duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored rows that occur more than once in full, left by retried appends."""
    return duplicate_rows(_stored(spark, base_dir))


STORED_DUPLICATE_ROWS_SQL = """
SELECT id, state_earthquake, utc_time, reference, magnitude, scale_earthquake, latitude,
       longitude, depth_earthquake, count(*)::BIGINT AS n_copies
FROM earthquake GROUP BY ALL HAVING count(*) > 1
"""


def distinct_rows(table: DataFrame) -> DataFrame:
    """One row per distinct stored row; rows sharing an id but differing elsewhere all stay."""
    return table.select(*EVENT_COLUMNS).distinct()


# -- current version of each event ------------------------------------------

def version_order() -> list[Column]:
    """Newest first: greatest time (null loses), then greater state, then the
    remaining columns ascending with nulls first."""
    return ([F.col("utc_time").desc_nulls_last(), F.col("state_earthquake").desc_nulls_last()]
            + [F.col(c).asc_nulls_first() for c in OTHER_COLUMNS])


def latest_rows(table: DataFrame) -> DataFrame:
    """One row per id: its most recent stored version, and n_rows, the id's row count.

    The winner and the count are two separate aggregations by id, each with a
    map-side step, so an id stored many times never gathers its rows in one task.
    """
    winners = first_per_key(table.select(*EVENT_COLUMNS), ["id"], version_order())
    counts = table.groupBy("id").agg(F.count(F.lit(1)).alias("n_rows"))
    return winners.join(counts, "id", "inner").select(*EVENT_COLUMNS, "n_rows")


def latest_row_per_event(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current view of the stored table: one row per event id, its latest version."""
    return latest_rows(_stored(spark, base_dir))


LATEST_ROW_PER_EVENT_SQL = """
SELECT id, state_earthquake, utc_time, reference, magnitude, scale_earthquake, latitude,
       longitude, depth_earthquake, n_rows
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY utc_time DESC NULLS LAST,
        state_earthquake DESC NULLS LAST, reference ASC NULLS FIRST, magnitude ASC NULLS FIRST,
        scale_earthquake ASC NULLS FIRST, latitude ASC NULLS FIRST, longitude ASC NULLS FIRST,
        depth_earthquake ASC NULLS FIRST) AS rn,
        count(*) OVER (PARTITION BY id)::BIGINT AS n_rows
      FROM earthquake)
WHERE rn = 1
"""


# -- top-k and windows --------------------------------------------------------

def _ranked_top(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based rank.

    The limit runs as a per-partition top-n and a merge of at most n rows per
    partition; only those rows are ranked.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def newest_rows(table: DataFrame, n: int = 5) -> DataFrame:
    """The n newest rows (null times last), ties by id then the other columns."""
    order = ([F.col("utc_time").desc_nulls_last(), F.col("id").asc_nulls_first(),
              F.col("state_earthquake").asc_nulls_first()]
             + [F.col(c).asc_nulls_first() for c in OTHER_COLUMNS])
    return _ranked_top(table.select(*EVENT_COLUMNS), order, n)


def preview(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The latest stored events, newest first, with rank 1 for the newest."""
    return newest_rows(_stored(spark, base_dir), n)


PREVIEW_SQL = """
SELECT *, row_number() OVER (ORDER BY utc_time DESC NULLS LAST, id ASC NULLS FIRST,
       state_earthquake ASC NULLS FIRST, reference ASC NULLS FIRST, magnitude ASC NULLS FIRST,
       scale_earthquake ASC NULLS FIRST, latitude ASC NULLS FIRST, longitude ASC NULLS FIRST,
       depth_earthquake ASC NULLS FIRST)::INTEGER AS rank
FROM earthquake
ORDER BY rank LIMIT 5
"""


def strongest(table: DataFrame, k: int = 10) -> DataFrame:
    """Top-k current versions by stored magnitude; ties by earlier time, then smaller id."""
    cands = latest_rows(table).where(F.col("magnitude").isNotNull()).select(*EVENT_COLUMNS)
    order = [F.col("magnitude").desc(), F.col("utc_time").asc_nulls_last(), F.col("id").asc()]
    return _ranked_top(cands, order, k)


def strongest_events(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Top-k strongest stored events by magnitude, rank 1 the strongest."""
    return strongest(_stored(spark, base_dir), k)


STRONGEST_EVENTS_SQL = """
WITH latest AS (""" + LATEST_ROW_PER_EVENT_SQL + """)
SELECT id, state_earthquake, utc_time, reference, magnitude, scale_earthquake, latitude,
       longitude, depth_earthquake,
       row_number() OVER (ORDER BY magnitude DESC, utc_time ASC NULLS LAST, id ASC)::INTEGER AS rank
FROM latest WHERE magnitude IS NOT NULL
ORDER BY rank LIMIT 10
"""

# Default window of events_in_window: the first half of March 2024, UTC.
DEFAULT_WINDOW = ("2024-03-01 00:00:00", "2024-03-15 00:00:00")


def in_window(table: DataFrame, start: str, end: str) -> DataFrame:
    """Rows with start <= utc_time < end (UTC); null times never match."""
    lo = F.lit(start).cast("timestamp")
    hi = F.lit(end).cast("timestamp")
    return table.where((F.col("utc_time") >= lo) & (F.col("utc_time") < hi))


def events_in_window(spark: SparkSession, base_dir: str, start: str = DEFAULT_WINDOW[0],
                     end: str = DEFAULT_WINDOW[1]) -> DataFrame:
    """The stored events of a time window, repeats kept, rows unchanged."""
    return in_window(_stored(spark, base_dir), start, end)


EVENTS_IN_WINDOW_SQL = """
SELECT * FROM earthquake
WHERE utc_time >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND utc_time < TIMESTAMPTZ '2024-03-15 00:00:00+00'
"""


# -- daily views -----------------------------------------------------------------

def daily_activity(table: DataFrame) -> DataFrame:
    """Per UTC day: distinct rows, distinct ids, strongest magnitude, ids above 5.00."""
    rows = distinct_rows(table).where(F.col("utc_time").isNotNull())
    return (rows.groupBy(F.to_date("utc_time").alias("day"))
                .agg(F.count(F.lit(1)).alias("n_rows"),
                     F.countDistinct("id").alias("n_events"),
                     F.max("magnitude").alias("max_magnitude"),
                     F.countDistinct(F.when(F.col("magnitude") > F.lit(5).cast("decimal(5,2)"),
                                            F.col("id"))).alias("n_above_5")))


def daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily activity report from the stored table."""
    return daily_activity(_stored(spark, base_dir))


DAILY_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM earthquake WHERE utc_time IS NOT NULL)
SELECT CAST(timezone('UTC', utc_time) AS DATE) AS day, count(*)::BIGINT AS n_rows,
       count(DISTINCT id)::BIGINT AS n_events, max(magnitude) AS max_magnitude,
       count(DISTINCT CASE WHEN magnitude > 5 THEN id END)::BIGINT AS n_above_5
FROM d GROUP BY 1
"""


def daily_digests(table: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per UTC day: the alert digest of stored rows above the threshold.

    Exact repeats count once. Lines are ordered by time, then id, then text.
    """
    rows = (distinct_rows(table)
            .where(F.col("utc_time").isNotNull()
                   & (F.col("magnitude") > F.lit(threshold).cast("decimal(5,2)")))
            .withColumn("line", alert_line(F.col("utc_time"),
                                           F.coalesce(F.col("reference"), F.lit("None")),
                                           stored_decimal_text(F.col("magnitude")))))
    # Ordered chunks per hour first, then the hours of a day in order.
    hourly = (rows.groupBy(F.to_date("utc_time").alias("day"), F.hour("utc_time").alias("hour"))
                  .agg(F.count(F.lit(1)).alias("n"),
                       F.expr("listagg(concat(line, '\\n'), '') "
                              "WITHIN GROUP (ORDER BY utc_time, id, line)").alias("chunk")))
    return (hourly.groupBy("day")
                  .agg(F.sum("n").cast("bigint").alias("n_alerts"),
                       F.expr("listagg(chunk, '') WITHIN GROUP (ORDER BY hour)").alias("body")))


def stored_alert_digest_by_day(spark: SparkSession, base_dir: str,
                               threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Daily alert digests rebuilt from the stored table, for audit or resend."""
    return daily_digests(_stored(spark, base_dir), threshold)


STORED_ALERT_DIGEST_BY_DAY_SQL = """
WITH d AS (SELECT DISTINCT * FROM earthquake WHERE utc_time IS NOT NULL AND magnitude > 5),
l AS (SELECT *, 'Fecha: ' || strftime(timezone('UTC', utc_time), '%Y-%m-%d %H:%M:%S')
        || ' UTC, Lugar: ' || coalesce(reference, 'None') || ', Magnitud: '
        || CAST(CAST(magnitude AS DOUBLE) AS VARCHAR) || ' grados escala richter' AS line FROM d)
SELECT CAST(timezone('UTC', utc_time) AS DATE) AS day, count(*)::BIGINT AS n_alerts,
       string_agg(line || chr(10), '' ORDER BY utc_time, id, line) AS body
FROM l GROUP BY 1
"""


def high_water_mark(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored table's mark: the greatest non-null utc_time (null when none)."""
    return mark.high_water_mark(_stored(spark, base_dir))


HIGH_WATER_MARK_SQL = "SELECT max(utc_time) AS mark FROM earthquake"
