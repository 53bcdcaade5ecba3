"""Loads that meet: one run at a time works on a load, and different ids stay apart."""

import datetime as dt
import json
import threading

import pytest

from seisflow.plans import load
from seisflow.sinks.event_table import EventTable
from seisflow.sinks.load_log import LoadClaimed, LoadLog, safe_name
from seisflow.sinks.outbox import Outbox


@pytest.fixture()
def parts(spark, tmp_path):
    """An empty table, an outbox, a feed and one made-up payload with a strong event."""
    table = EventTable(spark, str(tmp_path / "events"))
    table.create()
    feeds = spark.createDataFrame([(1, "a", "yyyy/MM/dd HH:mm:ss", 5.0, "s@example.com", ["r@example.com"])],
                                  "feed_id long, envelope_key string, time_pattern string, threshold double, sender string, recipients array<string>")

    def payload(event_id, time):
        record = {"id": event_id, "state": 1, "utc_time": time, "reference": "x", "magnitude": 6.0, "scale": "Ml", "latitude": 1.0, "longitude": 2.0, "depth": 3.0}
        return spark.createDataFrame([(event_id, 1, "u", 200, dt.datetime(2024, 1, 3), json.dumps({"a": [record]}))],
                                     "payload_id long, feed_id long, url string, status int, fetched_at timestamp, body string")

    return table, Outbox(spark, str(tmp_path / "outbox")), feeds, payload


def test_names_are_readable_and_distinct():
    ids = ["2024-04-01", "2024/04/01", "2024_04_01", "2024~2f04~2f01", "a b", "a_b", "\u00e9", "e\u0301"]
    assert len({safe_name(x) for x in ids}) == len(ids)
    assert safe_name("2024-04-01") == "2024-04-01" and safe_name("a/b") == "a~2fb"


def test_ids_that_differ_in_punctuation_are_two_loads(spark, parts):
    table, outbox, feeds, payload = parts
    for load_id, event in (("2024/04/01", payload(1, "2024/01/01 00:00:00")), ("2024_04_01", payload(2, "2024/01/02 00:00:00"))):
        assert load.load_and_alert(spark, event, feeds, table, outbox, load_id).count() == 1
    assert table.rows().count() == outbox.read().count() == 2


def test_a_retry_during_the_first_run_does_not_append(spark, parts, monkeypatch):
    table, outbox, feeds, payload = parts
    event = payload(1, "2024/01/01 00:00:00")
    at_append, go_on = threading.Event(), threading.Event()
    append = EventTable.append

    def slow(self, rows):
        at_append.set()
        assert go_on.wait(60)
        append(self, rows)

    monkeypatch.setattr(EventTable, "append", slow)
    first = threading.Thread(target=load.load_and_alert, args=(spark, event, feeds, table, outbox, "daily"))
    first.start()
    assert at_append.wait(60)
    with pytest.raises(LoadClaimed):
        load.load_and_alert(spark, event, feeds, table, outbox, "daily")
    go_on.set()
    first.join()
    # The claim was given back, and the load is done.
    assert load.load_and_alert(spark, event, feeds, table, outbox, "daily").count() == 1
    assert table.rows().count() == outbox.read().count() == 1


def test_a_dead_runs_load_is_taken_over_once(spark, parts):
    table, outbox, feeds, payload = parts
    dead = load.Loader(spark, table, outbox, feeds)
    event = payload(1, "2024/01/01 00:00:00")
    dead._held["daily"] = dead.log.claim("daily")  # as a process leaves it that dies before it appends
    dead.stage("daily", event)
    with pytest.raises(LoadClaimed):
        load.load_and_alert(spark, event, feeds, table, outbox, "daily")
    assert load.load_and_alert(spark, event, feeds, table, outbox, "daily", take_over=True).count() == 1
    with pytest.raises(LoadClaimed):  # it was not dead after all
        dead._append("daily", load.WHOLE_LOAD, dead.staged("daily"), None, False)
    assert table.rows().count() == outbox.read().count() == 1


def test_a_claim_is_held_by_one(spark, tmp_path):
    log = LoadLog(spark, str(tmp_path))
    number = log.claim("l")
    with pytest.raises(LoadClaimed):
        log.claim("l")
    assert log.claim("l", take_over=True) == number + 1
    log.release("l", number)  # the old run's release does not open the new claim
    with pytest.raises(LoadClaimed):
        log.claim("l")
    log.release("l", number + 1)
    assert log.claim("l") == number + 2
