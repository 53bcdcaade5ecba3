"""The stored table's layout, replacement and mark."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from seisflow.plans import load
from seisflow.plans.tables import compact, create_event_table
from seisflow.sinks import files
from seisflow.sinks.event_table import EventTable
from seisflow.sources.tables import read_table


@pytest.fixture()
def table(spark, sf001, tmp_path):
    path = str(tmp_path / "earthquake")
    create_event_table(spark, read_table(spark, sf001, "earthquake"), path)
    return EventTable(spark, path)


def test_partitions_hold_time_ordered_files(table):
    for part in glob.glob(os.path.join(table.data_path(), "event_date=*")):
        spans = []
        for f in glob.glob(os.path.join(part, "*.parquet")):
            times = [t for t in pq.read_table(f, columns=["utc_time"]).column(0).to_pylist()]
            assert times == sorted(times)
            if times:
                spans.append((times[0], times[-1]))
        spans.sort()
        for (_, end), (start, _) in zip(spans, spans[1:]):
            assert end <= start


def test_create_keeps_every_row_and_derives_the_date(spark, sf001, table):
    src = read_table(spark, sf001, "earthquake")
    assert table.rows().count() == src.count()
    assert table.read().where("event_date <> to_date(utc_time)").count() == 0


def test_mark_reads_the_newest_day(spark, sf001, table):
    src = read_table(spark, sf001, "earthquake")
    assert table.mark_micros() == src.agg(F.unix_micros(F.max("utc_time"))).first()[0]


def test_compact_drops_exact_repeats_only(spark, sf001, table):
    before = table.rows()
    distinct = before.distinct().count()
    mark = table.mark_micros()
    assert compact(table).count() == distinct
    assert table.mark_micros() == mark


class Stopped(BaseException):
    """Stands for the end of the process: no error handling of the job sees it."""


@pytest.mark.parametrize("step", ["writing", "before the switch", "after the switch"])
def test_a_stopped_replacement_leaves_old_or_new_rows(spark, table, monkeypatch, step):
    before = sorted(map(tuple, table.rows().collect()), key=str)
    new = table.rows().limit(3)
    if step == "writing":
        new = new.withColumn("reference", F.raise_error(F.lit("stopped")).cast("string"))
    create = files.create_text

    def stopping(spark, path, text):
        if step == "after the switch":
            create(spark, path, text)
        raise Stopped

    monkeypatch.setattr(files, "create_text", stopping)
    with pytest.raises((Stopped, Exception)):
        table.replace(new)
    monkeypatch.undo()
    again = EventTable(spark, table.path)
    assert not again.create()
    rows = sorted(map(tuple, again.rows().collect()), key=str)
    assert len(rows) == 3 if step == "after the switch" else rows == before
    again.replace(again.rows().limit(2))
    assert again.rows().count() == 2


def test_a_creation_that_stopped_is_made_good(spark, tmp_path):
    table = EventTable(spark, str(tmp_path / "events"))
    files.make_dirs(spark, f"{table.path}/data-0")
    assert not table.exists() and table.create() and table.exists() and not table.create()
    assert table.rows().count() == 0 and table.mark_micros() is None


def test_tables_from_before_snapshots_go_on(spark, sf001, tmp_path):
    rows = read_table(spark, sf001, "earthquake")
    path = str(tmp_path / "events")
    rows.withColumn("event_date", F.to_date("utc_time")).write.partitionBy("event_date").parquet(path)
    table = EventTable(spark, path)
    assert not table.create()
    table.append(table.rows().limit(5))
    assert table.rows().count() == rows.count() + 5
    table.replace(table.rows().limit(7))
    assert table.rows().count() == 7


def test_failed_reload_keeps_old_contents(spark, sf001, table):
    feeds = spark.createDataFrame(
        [(1, "ultimos_sismos_Chile", "yyyy/MM/dd HH:mm:ss", 5.0, "a@example.com", [])],
        "feed_id long, envelope_key string, time_pattern string, threshold double, sender string, "
        "recipients array<string>")
    # A made-up payload whose only event has a scale too long for the table.
    body = json.dumps({"ultimos_sismos_Chile": [{"id": 1, "state": 1, "utc_time": "2024/05/01 00:00:00",
                                                "reference": "x", "magnitude": 3.0, "scale": "toolong",
                                                "latitude": 0.0, "longitude": 0.0, "depth": 1.0}]})
    payloads = spark.createDataFrame([(1, 1, "u", 200, dt.datetime(2024, 5, 1), body)],
                                     "payload_id long, feed_id long, url string, status int, "
                                     "fetched_at timestamp, body string")
    before = sorted(map(tuple, table.rows().collect()), key=str)
    with pytest.raises(load.LoadRejected):
        load.reload_event_table(spark, payloads, feeds, table)
    assert sorted(map(tuple, table.rows().collect()), key=str) == before


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_table_jobs_match_reference_sql(spark, data_root, tmp_path, folder):
    import duckdb

    from seisflow.plans import flat, tables
    from tests.test_reference_sql import norm
    d = f"{data_root}/{folder}"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("feeds", "feed_records", "earthquake"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{d}/{t}.parquet'")

    def same(df, sql):
        got = sorted(tuple(norm(x) for x in r) for r in df.collect())
        assert got == sorted(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())

    src = read_table(spark, d, "earthquake")
    same(create_event_table(spark, src, str(tmp_path / "a")), tables.CREATED_TABLE_SQL)
    create_event_table(spark, src, str(tmp_path / "b"))
    same(tables.append_checked(EventTable(spark, str(tmp_path / "b")), flat.conformed_batch(spark, d)),
         tables.APPENDED_TABLE_SQL)
    create_event_table(spark, src, str(tmp_path / "c"))
    same(compact(EventTable(spark, str(tmp_path / "c"))), tables.COMPACTED_TABLE_SQL)
