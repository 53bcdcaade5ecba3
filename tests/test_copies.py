"""Payloads that landed more than once, and the log of those a stream has loaded."""

import datetime as dt

import pytest

from seisflow.sinks.event_table import EventTable
from seisflow.sinks.outbox import Outbox
from seisflow.sources.payloads import landed_once
from seisflow.streaming import load as stream

SCHEMA = "payload_id long, feed_id long, url string, status int, fetched_at timestamp, body string"


def rows(*ids):
    return [(i, 1, None, 200, dt.datetime(2024, 1, 3), '{"a": []}') for i in ids]


@pytest.mark.parametrize("most", [1_000_000, 1])
@pytest.mark.parametrize("from_files", [True, False])
def test_one_copy_of_each_payload_stays(spark, tmp_path, monkeypatch, from_files, most):
    monkeypatch.setattr("seisflow.sources.payloads.REPEATED_BROADCAST_ROWS", most)
    landed = spark.createDataFrame(rows(1, 2, 2, 3, 4, 4, 4, 5), SCHEMA).repartition(3)
    if from_files:
        landed.write.parquet(str(tmp_path / "landed"))
        landed = spark.read.parquet(str(tmp_path / "landed"))
    found = landed_once(landed)
    assert found.columns == landed.columns
    assert sorted(map(tuple, found.collect())) == rows(1, 2, 3, 4, 5)


def test_a_batch_opens_only_the_spans_of_its_ids(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stream, "SPAN_IDS", 100)
    table = EventTable(spark, str(tmp_path / "events"))
    table.create()
    feeds = spark.createDataFrame([(1, "a", "yyyy/MM/dd HH:mm:ss", 5.0, "s@example.com", [])],
                                  "feed_id long, envelope_key string, time_pattern string, threshold double, sender string, recipients array<string>")
    handler = stream.StreamLoad(spark, table, Outbox(spark, str(tmp_path / "outbox")), feeds, "s")
    for number, ids in enumerate([(1, 2, 150), (250, 151), (2, 399)]):
        handler(spark.createDataFrame(rows(*ids), SCHEMA), number)
    seen = handler.processed(spark.createDataFrame(rows(160, 399), SCHEMA))
    assert sorted(map(tuple, seen.collect())) == [(150, 0), (151, 1), (399, 2)]
    assert {path.rsplit("/", 2)[1] for path in seen.inputFiles()} == {"span=1", "span=3"}
    assert handler.processed(spark.createDataFrame(rows(500), SCHEMA)) is None
