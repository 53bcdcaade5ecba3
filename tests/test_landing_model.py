"""Landing-zone jobs against the plain-Python model, on the sf0.01 and odd tables."""

from __future__ import annotations

from collections import defaultdict

import pytest

from seisflow.operators import monitoring
from seisflow.plans import load
from seisflow.sinks.event_table import EventTable
from seisflow.sinks.outbox import Outbox
from seisflow.plans.tables import create_event_table
from seisflow.sources.tables import read_feeds, read_table
from tests import model

DIRS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=DIRS)
def case(request, spark, data_root):
    d = f"{data_root}/{request.param}"
    return d, model.Landing(d), read_table(spark, d, "feed_payloads"), read_feeds(spark, d)


def _same_value(a, b):
    if a == b:
        return True
    try:
        return float(a) == float(b)
    except (TypeError, ValueError):
        return False


def test_quarantine(spark, case):
    d, m, payloads, feeds = case
    got = {r.payload_id: r.reason for r in load.quarantine_rows(payloads, feeds).collect()}
    want = {pid: reason for pid, reason in m.reason.items() if reason is not None}
    assert got == want


def test_feed_health(case):
    d, m, payloads, feeds = case
    want = {f: [0, 0, 0, 0, set(), None] for f in m.feeds}
    for pid, p in m.payloads.items():
        w = want[p["feed_id"]]
        w[0] += 1
        w[1] += m.reason[pid] is not None
        w[5] = p["fetched_at"] if w[5] is None else max(w[5], p["fetched_at"])
    for r in m.records:
        w = want[r["feed_id"]]
        w[3] += 1
        if r["id"] is not None:
            w[4].add(r["id"])
    counted = defaultdict(int)
    for r in m.records:
        counted[r["payload_id"]] += 1
    for pid, p in m.payloads.items():
        if m.reason[pid] is None and counted[pid] == 0:
            want[p["feed_id"]][2] += 1
    want = {f: (a, b, c, n, len(ids), model.naive_utc(t)) for f, (a, b, c, n, ids, t) in want.items()}
    got = {r.feed_id: (r.n_payloads, r.n_rejected, r.n_empty, r.n_records, r.n_distinct_ids, r.last_fetched_at)
           for r in monitoring.health(payloads, feeds).collect()}
    assert got == want


def test_unchanged_polls(case):
    d, m, payloads, feeds = case
    first = {}
    for r in m.records:
        if r["id"] is not None:
            key = (r["feed_id"], r["id"])
            first[key] = min(first.get(key, r["payload_id"]), r["payload_id"])
    by_payload = defaultdict(list)
    for r in m.records:
        by_payload[r["payload_id"]].append(r)
    want = {(pid, recs[0]["feed_id"], len(recs)) for pid, recs in by_payload.items()
            if all(r["id"] is not None and first[(r["feed_id"], r["id"])] < pid for r in recs)}
    got = {tuple(r) for r in monitoring.polls_without_news(payloads, feeds).collect()}
    assert got == want


def test_arrival_lag(case):
    d, m, payloads, feeds = case
    lags = defaultdict(list)
    for i, r in m.winners().items():
        if i is None:
            continue
        t = model.parse_time(r["rec"].get("utc_time"))
        if t is not None:
            lags[r["feed_id"]].append(int((model.naive_utc(r["fetched_at"]) - t).total_seconds()))

    def disc(vals, q):
        s = sorted(vals)
        for v in s:
            if sum(x <= v for x in s) >= q * len(s):
                return v

    want = {f: (len(v), disc(v, 0.5), disc(v, 0.99), max(v), sum(x > 86400 for x in v)) for f, v in lags.items()}
    got = {r.feed_id: tuple(r)[1:] for r in monitoring.lag_by_feed(payloads, feeds).collect()}
    assert got == want


def test_approximations(case):
    d, m, payloads, feeds = case
    ids = defaultdict(set)
    for r in m.records:
        if r["id"] is not None:
            ids[r["feed_id"]].add(r["id"])
    got = {r.feed_id: r.n_ids_estimate for r in monitoring.distinct_ids_estimate(payloads, feeds).collect()}
    assert got.keys() == ids.keys()
    for f, s in ids.items():
        exact = len(s)
        if exact < 100:
            assert got[f] == exact
        else:
            assert abs(got[f] - exact) <= 0.05 * exact
    vals = defaultdict(list)
    for r in m.winners().values():
        if r["complete"]:
            v = model.to_float(r["rec"].get("magnitude"))
            if v is not None:
                vals[r["feed_id"]].append(v)

    def exact_q(s, q):
        s = sorted(s)
        for v in s:
            if sum(x <= v for x in s) >= q * len(s) - 1e-9:
                return v

    for r in monitoring.magnitude_quantiles(payloads, feeds).collect():
        s = vals[r.feed_id]
        for q, got_v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = exact_q(s, max(q - 0.01, 0)), exact_q(s, min(q + 0.01, 1))
            assert lo <= got_v <= hi
            assert abs(got_v - exact_q(s, q)) <= 0.02 * abs(exact_q(s, q))


@pytest.fixture()
def workspace(spark, tmp_path):
    def make(d):
        path = str(tmp_path / "earthquake")
        create_event_table(spark, read_table(spark, d, "earthquake"), path)
        return EventTable(spark, path), Outbox(spark, str(tmp_path / "outbox"))
    return make


def _tuples(df):
    return sorted(tuple(r) for r in df.collect())


def test_load_and_alert(spark, case, workspace):
    d, m, payloads, feeds = case
    table, outbox = workspace(d)
    before = table.rows().count()
    got = load.load_and_alert(spark, payloads, feeds, table, outbox, "load-1")
    want = m.load()
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert table.rows().count() == before + len(want)
    rows = m.new_rows(mark=m.mark())
    want_msgs = m.alert_bodies(rows)
    got_msgs = {r.feed_id: (r.n_alerts, r.body) for r in outbox.for_load("load-1").collect()}
    assert got_msgs == want_msgs
    # The same load again, and a new load over the same payloads, add nothing.
    load.load_and_alert(spark, payloads, feeds, table, outbox, "load-1")
    again = load.load_and_alert(spark, payloads, feeds, table, outbox, "load-2")
    assert again.count() == 0
    assert table.rows().count() == before + len(want)
    assert outbox.read().count() == len(want_msgs)


def test_daily_backfill(spark, case, workspace):
    d, m, payloads, feeds = case
    table, outbox = workspace(d)
    got = load.daily_backfill(spark, payloads, feeds, table, outbox, "bf")
    want = m.grouped_load(lambda r: model.naive_utc(r["fetched_at"]).date())
    got_rows = sorted(((r.load_day,) + tuple(r)[:9] for r in got.collect()), key=str)
    assert got_rows == sorted(((g,) + row for g, row in want), key=str)


def test_redeliveries(case):
    d, m, payloads, feeds = case
    rows = defaultdict(list)
    for p in model.read(d, "feed_payloads"):
        rows[p["payload_id"]].append(p)
    want = {pid: (len(rs), all(r == rs[0] for r in rs)) for pid, rs in rows.items() if len(rs) > 1}
    got = {r.payload_id: (r.n_copies, r.identical) for r in monitoring.redeliveries(payloads).collect()}
    assert got == want


def test_daily_backfill_resumes_after_a_stop(spark, data_root, workspace):
    d = f"{data_root}/sf0.01"
    m = model.Landing(d)
    payloads, feeds = read_table(spark, d, "feed_payloads"), read_feeds(spark, d)
    table, outbox = workspace(d)
    before = table.rows().count()
    calls = {"n": 0}
    real_append = table.append

    def failing_append(*args, **kwargs):
        calls["n"] += 1
        if calls["n"] == 3:
            raise RuntimeError("stopped")  # made-up failure standing in for a crash
        return real_append(*args, **kwargs)

    table.append = failing_append
    with pytest.raises(RuntimeError):
        load.daily_backfill(spark, payloads, feeds, table, outbox, "bf")
    table.append = real_append
    assert table.rows().count() > before
    got = load.daily_backfill(spark, payloads, feeds, table, outbox, "bf")
    want = m.grouped_load(lambda r: model.naive_utc(r["fetched_at"]).date())
    assert sorted(((r.load_day,) + tuple(r)[:9] for r in got.collect()), key=str) == \
        sorted(((g,) + row for g, row in want), key=str)
    assert table.rows().count() == before + len(want)
    assert outbox.read().groupBy("load_id", "feed_id").count().where("count > 1").count() == 0
    # One message per day and feed with alerting new rows.
    alerting = set()
    mark = m.mark()
    groups = {}
    for r in m.records:
        groups.setdefault(model.naive_utc(r["fetched_at"]).date(), []).append(r)
    for day in sorted(groups):
        for r, t in m.new_rows(groups[day], mark):
            if t["magnitude"] is not None and t["magnitude"] > m.feeds[r["feed_id"]]["threshold"]:
                alerting.add((day, r["feed_id"]))
        news = [t["utc_time"] for _, t in m.new_rows(groups[day], mark)]
        if news:
            mark = max([mark] + news) if mark else max(news)
    assert outbox.read().count() == len(alerting)


def test_feed_silence(case):
    d, m, payloads, feeds = case
    last_acc, last_any = {}, {}
    for pid, p in m.payloads.items():
        t = model.naive_utc(p["fetched_at"])
        last_any[p["feed_id"]] = max(last_any.get(p["feed_id"], t), t)
        if m.reason[pid] is None:
            last_acc[p["feed_id"]] = max(last_acc.get(p["feed_id"], t), t)
    end = max(last_any.values())
    want = {}
    for f in m.feeds:
        a = last_acc.get(f)
        h = None if a is None else (end - a).total_seconds() / 3600.0
        want[f] = (a, h, a is None or h > 24.0)
    got = {r.feed_id: (r.last_accepted_at, r.hours_since_accepted, r.silent)
           for r in monitoring.feed_silence(payloads, feeds).collect()}
    assert got == want
