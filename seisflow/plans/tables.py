"""Jobs that write the stored event table or the outbox directly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seisflow.config import EVENT_COLUMNS
from seisflow.operators.stored import distinct_rows
from seisflow.plans.flat import CONFORM_TYPES_SQL
from seisflow.session import prepare_session
from seisflow.sinks.event_table import EventTable
from seisflow.sinks.outbox import Outbox


# The table laid out from the given rows: every row once, with its UTC event date.
CREATED_TABLE_SQL = """
SELECT *, CAST(timezone('UTC', utc_time) AS DATE) AS event_date FROM earthquake
"""

# The table after appending a flat incremental batch: old rows plus the new ones.
APPENDED_TABLE_SQL = """
SELECT * FROM earthquake
UNION ALL
SELECT id, state_earthquake, utc_time, reference, magnitude, scale_earthquake, latitude, longitude,
       depth_earthquake
FROM ({conformed}) WHERE error IS NULL
""".format(conformed=CONFORM_TYPES_SQL)

# The table after compaction: one row per distinct stored row.
COMPACTED_TABLE_SQL = "SELECT DISTINCT * FROM earthquake"


def create_event_table(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Create the table at ``path`` if absent and lay ``rows`` into it.

    An existing table is neither altered nor emptied. Returns the table's contents,
    ``event_date`` included.
    """
    prepare_session(spark)
    table = EventTable(spark, path)
    if table.create():
        table.append(rows.select(*EVENT_COLUMNS))
    return table.read()


def valid_or_fail(error: Column, value: Column) -> Column:
    """``value``, or a job failure naming ``error`` when it is set."""
    return F.when(error.isNull(), value).otherwise(
        F.raise_error(F.concat(F.lit("row rejected by the stored types: "), error)))


def append_checked(table: EventTable, conformed_rows: DataFrame) -> DataFrame:
    """Append rows of ``conform_types`` in one write; any row with an error fails the
    write, and a failed write commits no file, so the table is then unchanged.

    The check sits inside the written id column, so it cannot be pruned away and
    costs no separate pass. Returns the table's contents after the append.
    """
    guarded = conformed_rows.withColumn("id", valid_or_fail(F.col("error"), F.col("id")))
    table.append(guarded.select(*EVENT_COLUMNS))
    return table.rows()


def compact(table: EventTable) -> DataFrame:
    """Rewrite the table without exact repeated rows, in one overwrite.

    Rows sharing an id but differing anywhere all stay; values and the mark are
    unchanged. The old contents stay in place if the rewrite fails.
    """
    table.replace(distinct_rows(table.rows()))
    return table.rows()


def write_alert_outbox(messages: DataFrame, outbox: Outbox, load_id: str) -> DataFrame:
    """Write one load's alert messages once per (load_id, feed_id); returns that load's rows."""
    outbox.write_once(messages, load_id)
    return outbox.for_load(load_id)
