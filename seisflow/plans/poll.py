"""The scheduled run: poll, land, load, alert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seisflow.plans.load import load_and_alert
from seisflow.sinks.event_table import EventTable
from seisflow.sinks.outbox import Outbox
from seisflow.sources.fetch import poll


def poll_and_load(spark: SparkSession, addresses: DataFrame, feeds: DataFrame, landing_dir: str, table: EventTable,
                  outbox: Outbox, run_id: str, timeout_s: float = 10.0) -> DataFrame:
    """Poll every address (feed_id, url, position), land all responses and load just those.

    Returns the appended rows. A stopped run goes on where it stopped when it is run again
    with the same ``run_id``: it neither polls nor appends nor alerts twice.
    """
    landed = poll(addresses, landing_dir, run_id, timeout_s)
    return load_and_alert(spark, landed, feeds, table, outbox, run_id)
