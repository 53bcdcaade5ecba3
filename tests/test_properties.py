"""Properties of a load on generated feeds: it equals the plain-Python model, alerts
are new rows, the mark never falls and a replay adds nothing.

Every record here is generated for the test; none is real feed data.
"""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from seisflow.config import EVENT_SCHEMA
from seisflow.plans import load
from seisflow.plans.tables import create_event_table
from seisflow.sinks.event_table import EventTable
from seisflow.sinks.outbox import Outbox
from tests import model

KEY = "ultimos_sismos_Chile"
TIMES = ["2024/01/10 12:00:00", "2024/01/10 12:00:01", "2024/1/11 9:00:00", "2024/01/09 00:00:00", "", None]
MAGNITUDES = [None, float("nan"), 4.9, 5.0, 5.004, 6, "5.1", 7.25]

record = st.fixed_dictionaries(
    {"id": st.integers(1, 6), "state": st.sampled_from([1, 2, None]), "utc_time": st.sampled_from(TIMES),
     "reference": st.sampled_from(["Sitio A", "", " Ñuble ", None]), "magnitude": st.sampled_from(MAGNITUDES),
     "scale": st.sampled_from(["Ml", "Mw"]), "latitude": st.sampled_from([-33.45675, -20.0]),
     "longitude": st.just(-70.5), "depth": st.sampled_from([1.005, 30, 10.0])},
    optional={"extra": st.sampled_from(["x", None])})
payload = st.lists(record, max_size=6)

FEEDS = [{"feed_id": 1, "url": "file:///feed", "region": "R", "delivery": "envelope", "envelope_key": KEY,
          "time_pattern": "yyyy/MM/dd HH:mm:ss", "poll_limit": 10, "threshold": 5.0,
          "sender": "alerts@example.com", "recipients": ["ops@example.com"]}]
FEEDS_DDL = ("feed_id long, url string, region string, delivery string, envelope_key string, "
             "time_pattern string, poll_limit int, threshold double, sender string, recipients array<string>")
PAYLOADS_DDL = "payload_id long, feed_id long, url string, status int, fetched_at timestamp, body string"
STORED = [(100, 1, dt.datetime(2024, 1, 10, 12, 0, 0), "Sitio J", None, "Ml", None, None, None)]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(payloads=st.lists(payload, min_size=1, max_size=3))
def test_load_properties(spark, tmp_path_factory, payloads):
    tmp = tmp_path_factory.mktemp("load")
    rows = [{"payload_id": i + 1, "feed_id": 1, "url": "file:///feed", "status": 200,
             "fetched_at": dt.datetime(2024, 1, 11, 10, 0, 0), "body": json.dumps({KEY: recs})}
            for i, recs in enumerate(payloads)]
    m = model.Landing(tables={"feeds": FEEDS, "feed_payloads": rows,
                              "earthquake": [dict(zip(EVENT_SCHEMA.fieldNames(), STORED[0]))]})
    path = str(tmp / "earthquake")
    create_event_table(spark, spark.createDataFrame(STORED, EVENT_SCHEMA), path)
    table, outbox = EventTable(spark, path), Outbox(spark, str(tmp / "outbox"))
    feeds = spark.createDataFrame([tuple(f.values()) for f in FEEDS], FEEDS_DDL)
    pl = spark.createDataFrame([tuple(r.values()) for r in rows], PAYLOADS_DDL)
    mark_before = table.mark_micros()

    got = load.load_and_alert(spark, pl, feeds, table, outbox, "l1")
    got_rows = sorted(map(tuple, got.collect()), key=str)
    assert got_rows == sorted(m.load(), key=str)
    assert table.mark_micros() >= mark_before
    msgs = outbox.for_load("l1").collect()
    # Every alert line describes one of the new rows (time and place).
    new_keys = {(f"{r[2]:%Y-%m-%d %H:%M:%S}", r[3]) for r in got_rows}
    for msg in msgs:
        lines = msg.body.splitlines()
        assert len(lines) == msg.n_alerts
        for line in lines:
            when = line.split("Fecha: ", 1)[1].split(" UTC, Lugar: ", 1)[0]
            place = line.split(" UTC, Lugar: ", 1)[1].rsplit(", Magnitud: ", 1)[0]
            assert (when, place) in new_keys
    assert {f: v for f, v in m.alert_bodies(m.new_rows(mark=m.mark())).items()} == \
        {r.feed_id: (r.n_alerts, r.body) for r in msgs}
    before = table.rows().count()
    assert load.load_and_alert(spark, pl, feeds, table, outbox, "l2").count() == 0
    assert table.rows().count() == before
