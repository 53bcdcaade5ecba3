"""Stored-table and flat-record jobs against their reference SQL, run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb
import pytest

from seisflow.operators import monitoring, stored
from seisflow.plans import flat

CASES = {
    "dedup_first": (flat.first_seen_records, flat.DEDUP_FIRST_SQL),
    "drop_incomplete": (flat.complete_records, flat.DROP_INCOMPLETE_SQL),
    "parse_time": (flat.parsed_times, flat.PARSE_TIME_SQL),
    "filter_newer": (flat.records_after_mark, flat.FILTER_NEWER_SQL),
    "incremental_batch": (flat.new_flat_rows, flat.INCREMENTAL_BATCH_SQL),
    "filter_above": (flat.rows_above_threshold, flat.FILTER_ABOVE_SQL),
    "alert_line": (flat.batch_alert_lines, flat.ALERT_LINE_SQL),
    "alert_gate": (flat.batch_alert_gate, flat.ALERT_GATE_SQL),
    "alert_digest": (flat.batch_alert_digest, flat.ALERT_DIGEST_SQL),
    "alert_message": (flat.batch_alert_messages, flat.ALERT_MESSAGE_SQL),
    "conform_types": (flat.conformed_batch, flat.CONFORM_TYPES_SQL),
    "high_water_mark": (stored.high_water_mark, stored.HIGH_WATER_MARK_SQL),
    "preview": (stored.preview, stored.PREVIEW_SQL),
    "stored_duplicate_rows": (stored.stored_duplicate_rows, stored.STORED_DUPLICATE_ROWS_SQL),
    "latest_row_per_event": (stored.latest_row_per_event, stored.LATEST_ROW_PER_EVENT_SQL),
    "events_in_window": (stored.events_in_window, stored.EVENTS_IN_WINDOW_SQL),
    "strongest_events": (stored.strongest_events, stored.STRONGEST_EVENTS_SQL),
    "daily_summary": (stored.daily_summary, stored.DAILY_SUMMARY_SQL),
    "stored_alert_digest_by_day": (stored.stored_alert_digest_by_day, stored.STORED_ALERT_DIGEST_BY_DAY_SQL),
    "outbox_history": (monitoring.outbox_history, monitoring.OUTBOX_HISTORY_SQL),
    "lines_feed_health": (monitoring.lines_feed_health, monitoring.LINES_FEED_HEALTH_SQL),
}


def norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, float):
        return repr(round(v, 9))
    if isinstance(v, decimal.Decimal):
        return str(v)
    if isinstance(v, (list, tuple)):
        return str([norm(x) for x in v])
    return str(v)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    d = f"{data_root}/{request.param}"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("feeds", "feed_records", "earthquake", "alert_outbox"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{d}/{t}.parquet'")
    return d, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, tables, name):
    d, con = tables
    fn, sql = CASES[name]
    got = sorted(tuple(norm(x) for x in r) for r in fn(spark, d).collect())
    want = sorted(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())
    assert got == want
