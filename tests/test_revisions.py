"""Histories, threshold crossings and table repair on small rows, and against a plain model."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from seisflow.operators import revisions
from seisflow.plans.reconcile import reconcile
from seisflow.plans.tables import create_event_table
from seisflow.sinks.event_table import EventTable
from seisflow.sources.tables import read_feeds, read_table
from tests import model


def delivered(landing):
    """The model's complete records with an id, each with its typed values."""
    return [(r, landing.typed(r)) for r in landing.records if r["complete"] and r["id"] is not None]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    d = f"{data_root}/{request.param}"
    polls = model.read(d, "feed_payloads") + model.read(d, "strong_payloads")
    tables = {"feeds": model.read(d, "feeds"), "earthquake": model.read(d, "earthquake"), "feed_payloads": polls}
    return d, model.Landing(tables=tables), model.read(d, "feed_records")


def flat(rows):
    """Complete flat records, by the model's typing."""
    out = []
    for r in rows:
        whole = all(not model.is_missing(r[c]) for c in (*model.KNOWN, "local_time")) and r["utc_time"] != ""
        out.append({**r, "complete": whole, "time": model.parse_time(r["utc_time"])})
    return sorted(out, key=lambda r: (r["payload_id"], r["pos"]))


def test_event_history(spark, case):
    d, landing, _ = case
    polls = {}
    for r, t in delivered(landing):
        polls.setdefault(r["id"], []).append(((model.naive_utc(r["fetched_at"]), r["payload_id"], r["pos"]), tuple(t[k] for k in model.KNOWN)))
    want = []
    for records in polls.values():
        records.sort(key=lambda x: x[0])
        versions = []
        for key, event in records:
            if any(e[1] > event[1] and k[0] <= key[0] for k, e in records):
                continue
            if versions and versions[-1][0] == event:
                versions[-1][2] += 1
            else:
                versions.append([event, key[0], 1])
        for i, (event, start, n) in enumerate(versions):
            end = versions[i + 1][1] if i + 1 < len(versions) else None
            want.append((event[0], i + 1, *event[1:], start, end, n))
    got = [tuple(model.naive_utc(v) if isinstance(v, dt.datetime) else v for v in r) for r in revisions.event_history(spark, d).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_threshold_crossings(spark, case):
    d, landing, rows = case
    mark, want = landing.mark(), set()

    def compare(event, feed, first, last):
        threshold = landing.feeds[feed]["threshold"]
        if (first > threshold) != (last > threshold):
            want.add((feed, event, threshold, first, last, first > threshold))
    final = {}
    for r, t in sorted(delivered(landing), key=lambda x: (x[1]["state"], x[0]["payload_id"], x[0]["pos"])):
        final[r["id"]] = t["magnitude"]
    for r, t in landing.new_rows(mark=mark):
        compare(r["id"], r["feed_id"], t["magnitude"], final[r["id"]])
    first, last = {}, {}
    for r in flat(rows):
        first.setdefault(r["id"], r)
        if r["complete"] and (r["id"] not in last or r["state"] >= last[r["id"]]["state"]):
            last[r["id"]] = r
    for r in first.values():
        if r["complete"] and r["time"] > mark:
            compare(r["id"], r["feed_id"], r["magnitude"], last[r["id"]]["magnitude"])
    got = {tuple(r) for r in revisions.threshold_crossing_revisions(spark, d).collect()}
    assert got == want and got


def test_reconciled_table(spark, case, tmp_path):
    d, landing, rows = case
    mark, best = landing.mark(), {}
    low = dt.datetime.min

    def offer(event, rank, row):
        if event not in best or rank > best[event][0]:
            best[event] = (rank, row)
    for r, t in delivered(landing):
        if t["utc_time"] <= mark:
            offer(r["id"], (t["state"], 1, r["payload_id"], r["pos"]), landing.stored_row(t))
    for r in flat(rows):
        if r["complete"] and r["time"] <= mark:
            offer(r["id"], (r["state"], 1, r["payload_id"], r["pos"]), landing.stored_row({**r, "utc_time": r["time"]}))
    # Stored rows in the order in which they lose: of equal ones the first stays.
    stored = [tuple(model.naive_utc(v) if isinstance(v, dt.datetime) else v for v in r.values()) for r in landing.stored]
    stored.sort(key=lambda r: tuple((v is not None, v) for v in r[3:]))
    for r in stored:
        offer(r[0], (-1 if r[1] is None else r[1], 0, (r[2] or low).timestamp() if r[2] else -1e18, 0), r)
    path = str(tmp_path / "events")
    create_event_table(spark, read_table(spark, d, "earthquake"), path)
    table = EventTable(spark, path)
    inputs = revisions.all_payloads(spark, d), read_table(spark, d, "feed_records"), read_feeds(spark, d)
    for _ in range(2):
        got = [tuple(model.naive_utc(v) if isinstance(v, dt.datetime) else v for v in r) for r in reconcile(table, *inputs).collect()]
        assert sorted(got, key=str) == sorted((row for _, row in best.values()), key=str)


def test_a_value_that_returns_is_a_new_version_and_old_states_are_ignored(spark):
    feeds = spark.createDataFrame([(1, "a", "yyyy/MM/dd HH:mm:ss", 5.0)], "feed_id long, envelope_key string, time_pattern string, threshold double")

    def poll(n, day, state, magnitude):
        event = {"id": 7, "state": state, "utc_time": "2024/01/01 00:00:00", "reference": "x", "magnitude": magnitude,
                 "scale": "Ml", "latitude": 1, "longitude": 2, "depth": 3}
        return n, 1, 200, dt.datetime(2024, 1, day), json.dumps({"a": [event]})
    polls = [poll(1, 1, 1, 6), poll(1, 1, 1, 6), poll(2, 2, 1, "6.0"), poll(3, 3, 1, 5), poll(4, 4, 1, 6), poll(5, 5, 2, 6), poll(6, 6, 1, 9), poll(7, 7, 2, 6)]
    payloads = spark.createDataFrame(polls, "payload_id long, feed_id long, status int, fetched_at timestamp, body string")
    got = [(r["version"], r["state"], r["magnitude"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["n_records"])
           for r in revisions.version_history(payloads, feeds).orderBy("version").collect()]
    assert got == [(1, 1, 6.0, 1, 3, 2), (2, 1, 5.0, 3, 4, 1), (3, 1, 6.0, 4, 5, 1), (4, 2, 6.0, 5, None, 2)]
    assert revisions.version_history(payloads.limit(0), feeds).count() == 0


def test_histories_are_spread_over_more_tasks_as_bodies_grow(spark, monkeypatch):
    feeds = spark.createDataFrame([(1, "a", "yyyy/MM/dd HH:mm:ss", 5.0)], "feed_id long, envelope_key string, time_pattern string, threshold double")
    events = [{"id": n, "state": 1, "utc_time": "2024/01/01 00:00:00", "reference": "x", "magnitude": 6, "scale": "Ml",
               "latitude": 1, "longitude": 2, "depth": 3} for n in range(400)]
    polls = [(n, 1, 200, dt.datetime(2024, 1, 1, n), json.dumps({"a": events})) for n in range(10)]
    payloads = spark.createDataFrame(polls, "payload_id long, feed_id long, status int, fetched_at timestamp, body string")
    monkeypatch.setattr(revisions, "ORDERED_BODY_BYTES", sum(len(p[-1]) for p in polls) // 20, raising=False)
    rows = revisions.version_history(payloads, feeds).withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r["id"], r["version"], r["n_records"]) for r in rows) == [(n, 1, 10) for n in range(400)]
    assert len({r["task"] for r in rows}) > 15


def test_histories_take_no_more_tasks_than_a_shuffle_writes_to_directly(spark, monkeypatch):
    payloads = spark.createDataFrame([(1, "x" * 1000)], "payload_id long, body string")
    monkeypatch.setattr(revisions, "ORDERED_BODY_BYTES", 10)
    assert revisions.ordering_tasks(payloads) == 100
    monkeypatch.setattr(revisions, "ORDERED_BODY_BYTES", 1)
    assert revisions.ordering_tasks(payloads) == 200
