"""Streaming load and statistics over a landing folder filled in several drops."""

from __future__ import annotations

import os
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from seisflow.operators import monitoring
from seisflow.plans.tables import create_event_table
from seisflow.sinks.event_table import EventTable
from seisflow.sinks.outbox import Outbox
from seisflow.sources.tables import read_feeds, read_table
from seisflow.streaming.health import stream_feed_health
from seisflow.streaming.load import stream_load
from tests import model


def land_chunks(src_dir, landing, first, last, n_files):
    """Land payloads ranked first..last (by payload_id) as n_files files, oldest first."""
    t = pq.read_table(f"{src_dir}/feed_payloads.parquet")
    t = t.take(pc.sort_indices(t, sort_keys=[("payload_id", "ascending")]))
    t = t.slice(first, last - first)
    step = -(-t.num_rows // n_files)
    for i in range(n_files):
        path = os.path.join(landing, f"drop-{first:06d}-{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), path)
        stamp = time.time() - 1000 + first + i
        os.utime(path, (stamp, stamp))


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


def test_stream_load_restarts(spark, sf, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    path = str(tmp_path / "earthquake")
    create_event_table(spark, read_table(spark, sf, "earthquake"), path)
    table, outbox = EventTable(spark, path), Outbox(spark, str(tmp_path / "outbox"))
    feeds = read_feeds(spark, sf)
    ckpt = str(tmp_path / "checkpoint")
    n = pq.ParquetFile(f"{sf}/feed_payloads.parquet").metadata.num_rows
    land_chunks(sf, str(landing), 0, n // 2, 2)
    stream_load(spark, str(landing), table, outbox, feeds, ckpt, files_per_batch=1)
    land_chunks(sf, str(landing), n // 2, n, 3)
    got = stream_load(spark, str(landing), table, outbox, feeds, ckpt, files_per_batch=1)
    m = model.Landing(sf)
    want = sorted(((pid,) + row for pid, row in m.grouped_load(lambda r: r["payload_id"])), key=str)
    got_rows = sorted(((r.payload_id,) + tuple(r)[:9] for r in got.collect()), key=str)
    assert got_rows == want
    # A third run over nothing new adds nothing.
    before = table.rows().count()
    stream_load(spark, str(landing), table, outbox, feeds, ckpt, files_per_batch=1)
    assert table.rows().count() == before
    # One outbox row per payload and feed with alerts.
    per = outbox.read().groupBy("load_id", "feed_id").count().where("count > 1").count()
    assert per == 0


def test_stream_feed_health_matches_batch(spark, sf, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    n = pq.ParquetFile(f"{sf}/feed_payloads.parquet").metadata.num_rows
    feeds = read_feeds(spark, sf)
    land_chunks(sf, str(landing), 0, n // 3, 2)
    stream_feed_health(spark, str(landing), feeds, str(tmp_path / "state"), files_per_batch=1)
    land_chunks(sf, str(landing), n // 3, n, 2)
    got = stream_feed_health(spark, str(landing), feeds, str(tmp_path / "state"), files_per_batch=1)
    want = monitoring.health(read_table(spark, sf, "feed_payloads"), feeds).where("n_payloads > 0")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_feed_health_before_anything_has_landed(spark, sf, tmp_path):
    (tmp_path / "landing").mkdir()
    got = stream_feed_health(spark, str(tmp_path / "landing"), read_feeds(spark, sf), str(tmp_path / "state"))
    assert got.collect() == [] and "n_distinct_ids" in got.columns


def test_replayed_batch_after_a_stop_mid_append(spark, sf, tmp_path):
    """A micro-batch that stopped after appending part of its rows and before its
    alerts, replayed with the same batch id, ends with each row and message once."""
    from pyspark.sql import functions as F

    from seisflow.plans.load import BATCH
    from seisflow.sinks.load_log import APPENDING
    from seisflow.streaming.load import StreamLoad, payload_part
    path = str(tmp_path / "earthquake")
    create_event_table(spark, read_table(spark, sf, "earthquake"), path)
    table, outbox = EventTable(spark, path), Outbox(spark, str(tmp_path / "outbox"))
    feeds = read_feeds(spark, sf)
    batch = read_table(spark, sf, "feed_payloads")
    handler = StreamLoad(spark, table, outbox, feeds, "replay")
    load_id = handler.load_id(0)
    staged = handler.loader.stage(load_id, batch, payload_part())
    handler.loader.log.record(load_id, BATCH, APPENDING, staged.agg(F.min("_mark")).first()[0])
    half = staged.where(F.col("payload_id") < staged.agg(F.expr("percentile_disc(0.5) WITHIN GROUP "
                                                                "(ORDER BY payload_id)")).first()[0])
    table.append(half)
    handler(batch, 0)
    m = model.Landing(sf)
    want = m.grouped_load(lambda r: r["payload_id"])
    assert table.rows().count() == read_table(spark, sf, "earthquake").count() + len(want)
    extra = table.rows().groupBy("id", "utc_time").count().where("count > 1")
    stored_repeats = read_table(spark, sf, "earthquake").groupBy("id", "utc_time").count().where("count > 1")
    assert extra.count() == stored_repeats.count()
    assert outbox.read().groupBy("load_id", "feed_id").count().where("count > 1").count() == 0
    assert outbox.read().count() > 0
