"""Repairing the stored table from everything the feeds have delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seisflow.config import EVENT_COLUMNS
from seisflow.functions.conform import conformed
from seisflow.operators.dedup import first_per_key
from seisflow.operators.filters import mark_literal
from seisflow.operators.revisions import flat_versions, payload_versions
from seisflow.operators.stored import version_order
from seisflow.plans.feed import with_event_time
from seisflow.plans.tables import valid_or_fail
from seisflow.sinks.event_table import EventTable
from seisflow.sources.payloads import time_patterns


def best_versions(stored: DataFrame, payloads: DataFrame, records: DataFrame, feeds: DataFrame,
                  mark_micros: int | None) -> DataFrame:
    """One row per event that is stored or was delivered up to the mark: its highest state.

    Of equal states the feeds' version counts before the stored row, and the last
    delivered before the others. Later events are left to the load. A chosen version that
    does not fit the stored types, or an unreadable event time, fails the job.
    """
    kept = first_per_key(stored.select(*EVENT_COLUMNS), ["id"], [F.col("state_earthquake").desc_nulls_last(), *version_order()])
    if mark_micros is None:
        return kept
    delivered = payload_versions(payloads, feeds).drop("fetched_at").unionByName(flat_versions(records, feeds))
    known = (with_event_time(delivered.where(F.col("complete") & F.col("id").isNotNull()), time_patterns(feeds))
             .where(F.col("utc_time") <= mark_literal(mark_micros)))
    last = first_per_key(known, ["id"], [F.col("state").desc_nulls_last(), F.col("payload_id").desc(), F.col("pos").desc()])
    last = conformed(last.withColumn("event", F.col("id")), keep=("event",)).alias("f")
    both = kept.alias("s").join(last, F.col("s.id") == F.col("f.event"), "full")
    older = F.coalesce(F.col("f.state_earthquake") < F.col("s.state_earthquake"),
                       F.col("f.state_earthquake").isNull() & F.col("s.state_earthquake").isNotNull())
    delivered_wins = F.col("f.event").isNotNull() & (F.col("s.id").isNull() | ~older | F.col("f.error").startswith("state"))
    chosen = {c: F.when(delivered_wins, F.col(f"f.{c}")).otherwise(F.col(f"s.{c}")) for c in EVENT_COLUMNS}
    chosen["id"] = valid_or_fail(F.when(delivered_wins, F.col("f.error")), chosen["id"])
    return both.select(*[chosen[c].alias(c) for c in EVENT_COLUMNS])


def reconcile(table: EventTable, payloads: DataFrame, records: DataFrame, feeds: DataFrame) -> DataFrame:
    """Add events the loads lost, correct revised ones and leave one row per event.

    The table is replaced in one step; if the job fails, its old contents stay. A second
    run changes nothing. Returns the table's contents.
    """
    table.replace(best_versions(table.rows(), payloads, records, feeds, table.mark_micros()))
    return table.rows()
