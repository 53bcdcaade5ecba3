"""Bodies and values at the edge of what a load accepts, and table swaps that fail."""

import datetime as dt

import pytest
from seisflow.plans.load import Loader, LoadRejected
from seisflow.plans.tables import create_event_table
from seisflow.sinks.event_table import EventTable
from seisflow.sinks.outbox import Outbox
from seisflow.sources.payloads import classify_payloads

RECORD = ('{"id": %s, "state": 1.0, "utc_time": "2024/01/02 03:04:05", "reference": "%s", "magnitude": %s, "scale": "Ml", '
          '"latitude": 1, "longitude": 2, "depth": 3}')


@pytest.fixture(scope="module")
def feeds(spark):
    return spark.createDataFrame(
        [(1, "a", "yyyy/MM/dd HH:mm:ss", 5.0, "s@example.com", ["r@example.com"]), (2, "b", "yyyy/MM/dd HH:mm:ss", 5.0, "s@example.com", [])],
        "feed_id long, envelope_key string, time_pattern string, threshold double, sender string, recipients array<string>")


def landed(spark, *bodies):
    rows = [(i, 1, "u", 200, dt.datetime(2024, 1, 3), body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "payload_id long, feed_id long, url string, status int, fetched_at timestamp, body string")


def test_bodies_are_one_object_with_the_feeds_own_envelope(spark, feeds):
    bodies = {'{"a": []}': None, '{"a": [], "b": 7}': None, '{"a": []} trailing': "not json", '{"a": []}{"x": 1}': "not json",
              '{"a": []},{"a": []}': "not json", "": "not json", "[]": "not json", '{"a": [': "not json", '{"b": []}': "no envelope", '{"a": 7}': "no envelope"}
    got = {r["payload_id"]: r["reason"] for r in classify_payloads(landed(spark, *bodies), feeds).collect()}
    assert got == dict(enumerate(bodies.values()))


@pytest.mark.parametrize("number, magnitude", [('"abc"', "5"), ("99999999999999999999", "5"), ("7", '"strong"')])
def test_a_load_fails_on_values_that_are_no_numbers(spark, feeds, tmp_path, number, magnitude):
    table = EventTable(spark, str(tmp_path / "events"))
    table.create()
    payloads = landed(spark, '{"a": [%s]}' % (RECORD % (number, "x", magnitude)))
    with pytest.raises(LoadRejected):
        Loader(spark, table, Outbox(spark, str(tmp_path / "outbox")), feeds).run("l", payloads)
    assert table.rows().count() == 0


def test_whole_numbers_may_have_a_fraction_and_text_may_say_nan(spark, feeds, tmp_path):
    table = EventTable(spark, str(tmp_path / "events"))
    table.create()
    Loader(spark, table, Outbox(spark, str(tmp_path / "outbox")), feeds).run("l", landed(spark, '{"a": [%s]}' % (RECORD % ("12.0", "NaN", "5"))))
    row = table.rows().first()
    assert (row["id"], row["state_earthquake"], row["reference"]) == (12, 1, "NaN")


def test_creation_runs_once(spark, sf001, tmp_path):
    rows = spark.read.parquet(f"{sf001}/earthquake.parquet")
    path = str(tmp_path / "events")
    assert create_event_table(spark, rows, path).count() == create_event_table(spark, rows, path).count() == rows.count()
