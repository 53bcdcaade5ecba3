"""Raw landed response files read as payloads, in batch and as a stream."""

from __future__ import annotations

import json
import os
import time

from seisflow.plans import load
from seisflow.plans.tables import create_event_table
from seisflow.config import EVENT_SCHEMA
from seisflow.sinks.event_table import EventTable
from seisflow.sinks.outbox import Outbox
from seisflow.sources.files import read_landed_files, stream_landed_files

KEY = "ultimos_sismos_Chile"


def event(i, t, m):
    # A made-up event for the test.
    return {"id": i, "state": 1, "utc_time": t, "reference": f"Sitio {i}", "magnitude": m, "scale": "Ml",
            "latitude": -30.0, "longitude": -70.0, "depth": 10.0}


def land(folder, feed, pid, events, age):
    d = folder / f"feed_id={feed}"
    d.mkdir(parents=True, exist_ok=True)
    p = d / f"{pid}.json"
    p.write_text(json.dumps({KEY: events}) if events is not None else "<html>busy</html>")
    stamp = time.time() - 10_000 + age
    os.utime(p, (stamp, stamp))


def feeds(spark):
    return spark.createDataFrame(
        [(1, KEY, "yyyy/MM/dd HH:mm:ss", 5.0, "a@example.com", []),
         (2, KEY, "yyyy/MM/dd HH:mm:ss", 4.0, "b@example.com", ["c@example.com"])],
        "feed_id long, envelope_key string, time_pattern string, threshold double, sender string, "
        "recipients array<string>")


def test_read_landed_files(spark, tmp_path):
    land(tmp_path, 1, 7, [event(1, "2024/05/01 00:00:00", 5.5)], 1)
    land(tmp_path, 2, 8, None, 2)
    got = {r.payload_id: r for r in read_landed_files(spark, str(tmp_path)).collect()}
    assert sorted(got) == [7, 8]
    assert got[7].feed_id == 1 and got[7].status is None and json.loads(got[7].body)[KEY][0]["id"] == 1
    q = load.quarantine_rows(read_landed_files(spark, str(tmp_path)), feeds(spark)).collect()
    assert [(r.payload_id, r.reason) for r in q] == [(8, "not json")]


def test_load_from_landed_files(spark, tmp_path):
    landing = tmp_path / "landing"
    land(landing, 1, 1, [event(1, "2024/05/01 00:00:00", 5.5), event(2, "2024/05/01 01:00:00", 3.0)], 1)
    land(landing, 2, 2, [event(3, "2024/05/02 00:00:00", 4.5), event(1, "2024/05/03 00:00:00", 9.0)], 2)
    path = str(tmp_path / "earthquake")
    create_event_table(spark, spark.createDataFrame([], EVENT_SCHEMA), path)
    table, outbox = EventTable(spark, path), Outbox(spark, str(tmp_path / "outbox"))
    got = load.load_and_alert(spark, read_landed_files(spark, str(landing)), feeds(spark), table, outbox, "l")
    assert sorted(r.id for r in got.collect()) == [1, 2, 3]
    assert {r.feed_id: r.n_alerts for r in outbox.for_load("l").collect()} == {1: 1, 2: 1}


def test_landed_files_as_a_stream(spark, tmp_path):
    landing = tmp_path / "landing"
    land(landing, 1, 1, [event(1, "2024/05/01 00:00:00", 5.5)], 1)
    land(landing, 1, 2, [event(2, "2024/05/02 00:00:00", 6.5)], 2)
    stream = stream_landed_files(spark, str(landing))
    seen = []
    q = (stream.writeStream.foreachBatch(lambda df, i: seen.append(sorted(r.payload_id for r in df.collect())))
         .option("checkpointLocation", str(tmp_path / "ckpt")).trigger(availableNow=True).start())
    q.awaitTermination()
    assert seen == [[1], [2]]


def test_stream_load_over_landed_files(spark, tmp_path):
    from seisflow.streaming.load import stream_load
    landing = tmp_path / "landing"
    land(landing, 1, 1, [event(1, "2024/05/01 00:00:00", 5.5)], 1)
    land(landing, 1, 2, [event(1, "2024/05/01 00:00:00", 5.5), event(2, "2024/04/30 00:00:00", 6.5)], 2)
    land(landing, 1, 3, [event(3, "2024/05/02 00:00:00", 6.5)], 3)
    path = str(tmp_path / "earthquake")
    create_event_table(spark, spark.createDataFrame([], EVENT_SCHEMA), path)
    table, outbox = EventTable(spark, path), Outbox(spark, str(tmp_path / "outbox"))
    got = stream_load(spark, str(landing), table, outbox, feeds(spark), str(tmp_path / "ckpt"),
                      source=stream_landed_files(spark, str(landing)))
    # Event 2 arrives after the mark moved past it, so it is never loaded.
    assert sorted((r.payload_id, r.id) for r in got.collect()) == [(1, 1), (3, 3)]
    assert outbox.read().count() == 2
