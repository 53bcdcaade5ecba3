"""Polling feeds from Spark tasks, with file URLs standing in for HTTP."""

from __future__ import annotations

import json

import pandas as pd

from seisflow.plans.poll import poll_and_load
from seisflow.sinks.event_table import EventTable
from seisflow.sinks.outbox import Outbox
from seisflow.sources.fetch import BATCH_CHARS, _poller, fetch_responses, numbered


def test_fetch_lands_one_row_per_feed(spark, tmp_path):
    good = tmp_path / "feed1.json"
    good.write_text(json.dumps({"ultimos_sismos_Chile": []}))
    feeds = spark.createDataFrame(
        [(1, good.as_uri(), 1), (2, (tmp_path / "absent.json").as_uri(), 2), (3, "notascheme://x", 3), (4, None, 4)],
        "feed_id long, url string, position long")
    got = {r.feed_id: r for r in fetch_responses(numbered(feeds, 1000), timeout_s=2).collect()}
    assert got[1].body == json.dumps({"ultimos_sismos_Chile": []}) and got[1].error is None
    assert all(got[n].body == "" and got[n].error for n in (2, 3, 4))
    assert [got[n].payload_id for n in (1, 2, 3, 4)] == [1000, 1001, 1002, 1003]


def test_polls_land_one_after_the_other_and_load_their_own_events(spark, tmp_path):
    feeds = spark.createDataFrame([(1, "a", "yyyy/MM/dd HH:mm:ss", 5.0, "s@example.com", ["r@example.com"])],
                                  "feed_id long, envelope_key string, time_pattern string, threshold double, "
                                  "sender string, recipients array<string>")
    table, outbox = EventTable(spark, str(tmp_path / "events")), Outbox(spark, str(tmp_path / "outbox"))
    table.create()
    landing = str(tmp_path / "landing")

    def run(run_id, event, magnitude):
        answer = tmp_path / "answer.json"
        answer.write_text(json.dumps({"a": [{"id": event, "state": 1, "utc_time": f"2024/01/0{event} 00:00:00", "reference": "x",
                                             "magnitude": magnitude, "scale": "Ml", "latitude": 1, "longitude": 2, "depth": 3}]}))
        addresses = spark.createDataFrame([(1, answer.as_uri(), 1), (1, "file:///absent", 2)], "feed_id long, url string, position long")
        return [r["id"] for r in poll_and_load(spark, addresses, feeds, landing, table, outbox, run_id).collect()]

    assert run("first", 1, 5.5) == [1]
    assert run("second", 2, 4.0) == [2]
    # The run is known: it neither polls the new answer nor appends its own rows again.
    assert run("second", 3, 6.0) == [2]
    assert sorted(r["id"] for r in table.rows().collect()) == [1, 2]
    assert sorted(r["payload_id"] for r in spark.read.parquet(landing).collect()) == [1, 2, 3, 4]
    assert [(r["load_id"], r["n_alerts"]) for r in outbox.read().collect()] == [("first", 1)]


def test_numbers_follow_positions_and_few_addresses_are_polled_in_parallel(spark):
    rows = [(i % 3, f"data:,{i}", 99 - i) for i in range(100)]
    found = numbered(spark.createDataFrame(rows, "feed_id long, url string, position long").repartition(5), 1000)
    assert sorted((r.payload_id, r.url) for r in found.collect()) == [(1000 + n, f"data:,{99 - n}") for n in range(100)]
    assert found.rdd.getNumPartitions() >= 4
    # Addresses can be long: once in order, they are neither ranked nor dealt out again.
    plan = fetch_responses(found)._jdf.queryExecution().executedPlan().toString()
    assert "RoundRobinPartitioning" not in plan and "row_number" not in plan


def test_responses_are_handed_on_in_batches_bounded_by_their_size():
    def batches(*bodies):
        addresses = pd.DataFrame({"payload_id": range(len(bodies)), "feed_id": 1, "url": [f"data:,{b}" for b in bodies]})
        return [list(found["payload_id"]) for found in _poller(1.0)(iter([addresses]))]

    assert batches(*"abcdef") == [[0, 1, 2, 3, 4, 5]]
    assert batches("a", "b" * BATCH_CHARS, "c", "d") == [[0, 1], [2, 3]]


def test_failed_and_missing_addresses_keep_their_nulls_beside_others(spark):
    rows = [(1, 7, "data:,x"), (2, None, "data:,y"), (3, 7, None), (4, 7, "file:///absent")]
    found = fetch_responses(spark.createDataFrame(rows, "payload_id long, feed_id long, url string").coalesce(1)).collect()
    assert [(r.payload_id, r.feed_id, r.url, r.status, r.body, r.error is None) for r in found] == [
        (1, 7, "data:,x", None, "x", True), (2, None, "data:,y", None, "y", True), (3, 7, None, None, "", False),
        (4, 7, "file:///absent", None, "", False)]
    assert all(r.fetched_at for r in found)
