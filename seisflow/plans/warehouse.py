"""The daily load against a warehouse table over JDBC.

The same rules as ``plans.load``: the mark is read from the warehouse, new rows
are staged and validated first (an invalid row fails the load before anything
is written), appended over JDBC, and only after a successful append are the
alert messages written to the outbox.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seisflow.config import EVENT_COLUMNS
from seisflow.plans.feed import checked_winners
from seisflow.plans.load import LoadRejected, alert_messages, new_rows
from seisflow.session import prepare_session
from seisflow.sinks.outbox import Outbox
from seisflow.sources.jdbc import WarehouseTable


def warehouse_load(spark: SparkSession, payloads: DataFrame, feeds: DataFrame, warehouse: WarehouseTable,
                   outbox: Outbox, load_id: str, staging_dir: str) -> DataFrame:
    """Append the new rows of the landed payloads to the warehouse; returns them as read back."""
    prepare_session(spark)
    mark = warehouse.mark_micros()
    rows = new_rows(checked_winners(payloads, feeds), mark)
    path = f"{staging_dir}/{uuid.uuid4().hex[:12]}"
    rows.write.parquet(path)
    staged = spark.read.parquet(path)
    bad = staged.where(F.col("error").isNotNull()).select("id", "error").first()
    if bad is not None:
        raise LoadRejected(f"load {load_id}: event {bad['id']} fails the stored types: {bad['error']}")
    warehouse.append(staged)
    outbox.write_once(alert_messages(staged, feeds), load_id)
    if mark is None:
        return warehouse.read()
    return warehouse.read().where(F.col("utc_time") > F.timestamp_micros(F.lit(mark))).select(*EVENT_COLUMNS)
