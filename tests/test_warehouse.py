"""The warehouse load's order of steps, with a Parquet-backed stand-in for the
JDBC table (no database is involved)."""

from __future__ import annotations

import json

import pytest

from seisflow.config import EVENT_SCHEMA
from seisflow.plans.load import LoadRejected
from seisflow.plans.tables import create_event_table
from seisflow.plans.warehouse import warehouse_load
from seisflow.sinks.event_table import EventTable
from seisflow.sinks.outbox import Outbox
from seisflow.sources.jdbc import WarehouseTable
from tests.test_golden import GOLDEN, KEY, payloads


class ParquetWarehouse(WarehouseTable):
    """Keeps the warehouse's rows in an event table; counts appends."""

    def __init__(self, spark, path, fail=False):
        super().__init__(spark, "jdbc:none", "earthquake")
        self.table = EventTable(spark, path)
        self.appends = 0
        self.fail = fail

    def read(self):
        return self.table.rows()

    def mark_micros(self):
        return self.table.mark_micros()

    def append(self, rows):
        if self.fail:
            raise OSError("insert failed")
        self.appends += 1
        self.table.append(rows)


@pytest.fixture()
def feeds(spark):
    return spark.createDataFrame(
        [(1, KEY, "yyyy/MM/dd HH:mm:ss", 5.0, "alerts@example.com", [])],
        "feed_id long, envelope_key string, time_pattern string, threshold double, sender string, "
        "recipients array<string>")


def setup(spark, tmp_path, fail=False):
    path = str(tmp_path / "warehouse")
    create_event_table(spark, spark.createDataFrame([], EVENT_SCHEMA), path)
    return ParquetWarehouse(spark, path, fail), Outbox(spark, str(tmp_path / "outbox"))


def test_rows_appended_and_alerts_after(spark, feeds, tmp_path):
    wh, outbox = setup(spark, tmp_path)
    got = warehouse_load(spark, payloads(spark, [json.dumps({KEY: GOLDEN})]), feeds, wh, outbox, "w1",
                         str(tmp_path / "staging"))
    assert sorted(r.id for r in got.collect()) == [100, 102, 103, 108, 109, 110]
    assert wh.appends == 1 and outbox.for_load("w1").first().n_alerts == 3


def test_failed_insert_writes_no_alert(spark, feeds, tmp_path):
    wh, outbox = setup(spark, tmp_path, fail=True)
    with pytest.raises(OSError):
        warehouse_load(spark, payloads(spark, [json.dumps({KEY: GOLDEN})]), feeds, wh, outbox, "w1",
                       str(tmp_path / "staging"))
    assert outbox.read().count() == 0


def test_invalid_row_appends_nothing(spark, feeds, tmp_path):
    wh, outbox = setup(spark, tmp_path)
    bad = [dict(GOLDEN[0], scale="toolong")]
    with pytest.raises(LoadRejected):
        warehouse_load(spark, payloads(spark, [json.dumps({KEY: bad})]), feeds, wh, outbox, "w1",
                       str(tmp_path / "staging"))
    assert wh.appends == 0 and outbox.read().count() == 0
