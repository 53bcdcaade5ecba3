"""The golden batch and edge cases of one load, on small payloads built here.

All records below are made up for the tests; they only mimic the shape of a
seismic feed response.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from seisflow.config import EVENT_SCHEMA
from seisflow.plans import load
from seisflow.plans.tables import create_event_table
from seisflow.sinks.event_table import EventTable
from seisflow.sinks.load_log import APPENDING
from seisflow.sinks.outbox import Outbox

KEY = "ultimos_sismos_Chile"
SUBJECT = "Últimos sismos - Magnitudes mayores a 5 escala richter"

GOLDEN = [
    {"id": 110, "state": 1, "utc_time": "2024/01/11 09:00:00", "reference": "40 km al O de Ñuble", "magnitude": 6,
     "scale": "Mw", "latitude": -36.6, "longitude": -72.1, "depth": 30, "extra": "x"},
    {"id": 109, "state": 1, "utc_time": "2024/01/11 08:00:00", "reference": "Sitio B", "magnitude": 5.0,
     "scale": "Ml", "latitude": -33.45675, "longitude": -70.5, "depth": 1.005, "extra": "x"},
    {"id": 108, "state": 1, "utc_time": "2024/01/11 07:00:00", "reference": "Sitio C", "magnitude": 5.004,
     "scale": "Ml", "latitude": -20.0, "longitude": -69.0, "depth": 99.5, "extra": "x"},
    {"id": 110, "state": 2, "utc_time": "2024/01/11 09:00:00", "reference": "revisado", "magnitude": 6.4,
     "scale": "Mw", "latitude": -36.6, "longitude": -72.1, "depth": 30, "extra": "x"},
    {"id": 107, "state": 1, "utc_time": "2024/01/11 06:00:00", "reference": None, "magnitude": 7.1,
     "scale": "Mw", "latitude": -21.0, "longitude": -69.0, "depth": 10, "extra": "x"},
    {"id": 107, "state": 1, "utc_time": "2024/01/11 06:00:00", "reference": "Sitio D", "magnitude": 7.1,
     "scale": "Mw", "latitude": -21.0, "longitude": -69.0, "depth": 10, "extra": "x"},
    {"id": 106, "state": 1, "utc_time": "2024/01/11 05:00:00", "reference": "Sitio E", "magnitude": 5.5,
     "scale": "Ml", "latitude": -22.0, "longitude": -69.0, "depth": 10, "extra": None},
    {"id": 105, "state": 1, "utc_time": "2024/01/11 04:00:00", "reference": "Sitio F", "magnitude": 5.6,
     "scale": "Ml", "latitude": -23.0, "longitude": -69.0, "depth": 10},
    {"id": 104, "state": 1, "utc_time": None, "reference": "Sitio G", "magnitude": 3.0,
     "scale": "Ml", "latitude": -24.0, "longitude": -69.0, "depth": 10, "extra": "x"},
    {"id": 103, "state": 1, "utc_time": "2024/01/10 12:00:00", "reference": "Sitio H", "magnitude": 6.2,
     "scale": "Mw", "latitude": -25.0, "longitude": -69.0, "depth": 10, "extra": "x"},
    {"id": 102, "state": 1, "utc_time": "2024/01/09 00:00:00", "reference": "Sitio I", "magnitude": 2.5,
     "scale": "Ml", "latitude": -26.0, "longitude": -69.0, "depth": 10, "extra": "x"},
    {"id": 100, "state": 2, "utc_time": "2024/01/10 12:00:01", "reference": "Sitio J", "magnitude": 4.1,
     "scale": "Ml", "latitude": -27.0, "longitude": -69.0, "depth": 10, "extra": "x"},
]

BODY = ("Fecha: 2024-01-11 09:00:00 UTC, Lugar: 40 km al O de Ñuble, Magnitud: 6.0 grados escala richter\n"
        "Fecha: 2024-01-11 07:00:00 UTC, Lugar: Sitio C, Magnitud: 5.004 grados escala richter\n")

FETCHED = dt.datetime(2024, 1, 11, 10, 0, 0)


def payload_body(records, key=KEY):
    return json.dumps({key: records}, ensure_ascii=False)


@pytest.fixture()
def feeds(spark):
    return spark.createDataFrame(
        [(1, "file:///feed", "Ñuble", "envelope", KEY, "yyyy/MM/dd HH:mm:ss", 100, 5.0,
          "alerts@example.com", ["ops1@example.com", "ops2@example.com"])],
        "feed_id long, url string, region string, delivery string, envelope_key string, time_pattern string, "
        "poll_limit int, threshold double, sender string, recipients array<string>")


def payloads(spark, bodies, status=200):
    rows = [(i + 1, 1, "file:///feed", status, FETCHED, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "payload_id long, feed_id long, url string, status int, "
                                       "fetched_at timestamp, body string")


@pytest.fixture()
def store(spark, tmp_path):
    def make(with_mark=True):
        rows = []
        if with_mark:
            rows = [(100, 1, dt.datetime(2024, 1, 10, 12, 0, 0), "Sitio J", Decimal("4.10"), "Ml",
                     Decimal("-27.0000"), Decimal("-69.0000"), Decimal("10.00"))]
        path = str(tmp_path / "earthquake")
        create_event_table(spark, spark.createDataFrame(rows, EVENT_SCHEMA), path)
        return EventTable(spark, path), Outbox(spark, str(tmp_path / "outbox"))
    return make


def run(spark, store_pair, feeds, bodies, load_id="load-1", status=200):
    table, outbox = store_pair
    return load.load_and_alert(spark, payloads(spark, bodies, status), feeds, table, outbox, load_id)


def test_golden_batch(spark, feeds, store):
    table, outbox = store()
    got = run(spark, (table, outbox), feeds, [payload_body(GOLDEN)])
    rows = {r.id: r for r in got.collect()}
    assert sorted(rows) == [100, 108, 109, 110]
    assert rows[109].latitude == Decimal("-33.4568") and rows[109].depth_earthquake == Decimal("1.01")
    assert rows[108].magnitude == Decimal("5.00")
    assert table.rows().count() == 5
    assert table.mark_micros() == int(dt.datetime(2024, 1, 11, 9, tzinfo=dt.timezone.utc).timestamp() * 1e6)
    msgs = outbox.for_load("load-1").collect()
    assert len(msgs) == 1
    m = msgs[0]
    assert (m.subject, m.body, m.n_alerts) == (SUBJECT, BODY, 2)
    assert (m.sender, m.recipients) == ("alerts@example.com", "ops1@example.com, ops2@example.com")
    # A replay loads nothing and writes no outbox row.
    again = run(spark, (table, outbox), feeds, [payload_body(GOLDEN)], load_id="load-2")
    assert again.count() == 0 and table.rows().count() == 5 and outbox.read().count() == 1


def test_golden_batch_on_empty_table(spark, feeds, store):
    table, outbox = store(with_mark=False)
    got = run(spark, (table, outbox), feeds, [payload_body(GOLDEN)])
    assert sorted(r.id for r in got.collect()) == [100, 102, 103, 108, 109, 110]
    assert outbox.for_load("load-1").first().n_alerts == 3


def test_rejected_and_empty_payloads(spark, feeds, store):
    table, outbox = store()
    bodies = ["<html>down</html>", payload_body([]), '{"other": []}', payload_body(GOLDEN)[:40]]
    got = run(spark, (table, outbox), feeds, bodies)
    assert got.count() == 0 and outbox.read().count() == 0
    q = {r.payload_id: r.reason for r in load.quarantine_rows(payloads(spark, bodies), feeds).collect()}
    assert q == {1: "not json", 3: "no envelope", 4: "not json"}
    bad = load.quarantine_rows(payloads(spark, [payload_body(GOLDEN)], status=503), feeds).collect()
    assert [r.reason for r in bad] == ["bad status"]


def test_quoted_nan_and_empty_values(spark, feeds, store):
    table, outbox = store()
    recs = [dict(GOLDEN[2], id=201, magnitude="5.1", reference=""),
            dict(GOLDEN[2], id=202, magnitude=float("nan")),
            dict(GOLDEN[2], id=203, utc_time="")]
    got = {r.id: r for r in run(spark, (table, outbox), feeds, [json.dumps({KEY: recs})]).collect()}
    assert sorted(got) == [201]
    assert got[201].magnitude == Decimal("5.10") and got[201].reference == ""
    assert outbox.for_load("load-1").first().body.endswith("Magnitud: 5.1 grados escala richter\n")


def test_dash_pattern_and_short_fields(spark):
    from seisflow.functions.timeparse import parse_time
    df = spark.createDataFrame([("2024-01-11 09:00:00",), ("2024-1-5 3:04:05",)], "t string")
    got = [r[0] for r in df.select(parse_time(F.col("t"), "yyyy-MM-dd HH:mm:ss")).collect()]
    assert got == [dt.datetime(2024, 1, 11, 9), dt.datetime(2024, 1, 5, 3, 4, 5)]


def test_impossible_time_fails_only_on_a_winner(spark, feeds, store):
    table, outbox = store()
    bad_winner = [dict(GOLDEN[0], utc_time="2024/02/30 00:00:00")]
    with pytest.raises(Exception, match="unreadable event time"):
        run(spark, (table, outbox), feeds, [payload_body(bad_winner)])
    assert table.rows().count() == 1 and outbox.read().count() == 0
    losing = [GOLDEN[0], dict(GOLDEN[0], utc_time="2024/02/30 00:00:00")]
    assert run(spark, (table, outbox), feeds, [payload_body(losing)], load_id="load-2").count() == 1


@pytest.mark.parametrize("change", [{"magnitude": 999.995}, {"id": 2147483648}, {"scale": "abcdef"},
                                    {"scale": "ñññ"}])
def test_invalid_new_row_writes_nothing(spark, feeds, store, change):
    table, outbox = store()
    recs = [GOLDEN[0], dict(GOLDEN[2], **change)]
    with pytest.raises(load.LoadRejected):
        run(spark, (table, outbox), feeds, [payload_body(recs)])
    assert table.rows().count() == 1 and outbox.read().count() == 0


def test_table_created_twice_keeps_rows(spark, store):
    table, _ = store()
    assert table.create() is False
    assert table.rows().count() == 1


def test_split_does_not_change_the_result(spark, feeds, tmp_path):
    recs = GOLDEN + [dict(GOLDEN[2], id=300 + i, utc_time=f"2024/01/12 0{i}:00:00", magnitude=5 + i / 10)
                     for i in range(1, 9)]
    bodies = [payload_body(recs[i::3]) for i in range(3)]
    results = []
    for parts in (1, 3, 8):
        path = str(tmp_path / f"earthquake-{parts}")
        create_event_table(spark, spark.createDataFrame([], EVENT_SCHEMA), path)
        table, outbox = EventTable(spark, path), Outbox(spark, str(tmp_path / f"outbox-{parts}"))
        got = load.load_and_alert(spark, payloads(spark, bodies).repartition(parts), feeds, table, outbox, "l")
        results.append((sorted(r.id for r in got.collect()), outbox.for_load("l").first().body))
    assert results[0] == results[1] == results[2]


def test_stop_between_append_and_outbox(spark, feeds, store):
    table, outbox = store()
    loader = load.Loader(spark, table, outbox, feeds)
    pl = payloads(spark, [payload_body(GOLDEN)])
    staged = loader.stage("load-1", pl)
    loader.log.record("load-1", load.WHOLE_LOAD, APPENDING, loader.log.mark("load-1", load.WHOLE_LOAD))
    table.append(staged.where(F.col("id") >= 109))  # the stop: part of the rows, no message
    resumed = loader.finish("load-1")
    assert sorted(r.id for r in resumed.collect()) == [100, 108]
    assert table.rows().groupBy("id", "utc_time").count().where("count > 1").count() == 0
    assert table.rows().count() == 5
    assert outbox.for_load("load-1").count() == 1
    load.load_and_alert(spark, pl, feeds, table, outbox, "load-1")
    assert table.rows().count() == 5 and outbox.read().count() == 1


def test_extra_keys_count_only_within_their_payload(spark, feeds, store):
    table, outbox = store()
    with_extra = [dict(GOLDEN[0], id=401), dict({k: v for k, v in GOLDEN[0].items() if k != "extra"}, id=402)]
    without_extra = [dict({k: v for k, v in GOLDEN[2].items() if k != "extra"}, id=403)]
    got = run(spark, (table, outbox), feeds, [payload_body(with_extra), payload_body(without_extra)])
    # 402 lacks a key its own payload has; 403's payload never has it.
    assert sorted(r.id for r in got.collect()) == [401, 403]
