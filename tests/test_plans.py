"""Plan shape: what Catalyst makes of the jobs (no Python, partial limits, pushdown)."""

from __future__ import annotations

import pytest

from seisflow.operators import stored
from seisflow.plans.feed import checked_winners
from seisflow.plans.load import new_rows
from seisflow.sources.tables import read_feeds, read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


def test_load_plan_is_jvm_only_with_partial_dedup(spark, sf):
    df = new_rows(checked_winners(read_table(spark, sf, "feed_payloads"), read_feeds(spark, sf)), 0)
    text = df._jdf.queryExecution().optimizedPlan().toString() + plan_text(df)
    assert "Python" not in text and "ArrowEval" not in text and "BatchEval" not in text
    full = df._jdf.queryExecution().executedPlan().toString()
    df.write.format("noop").mode("overwrite").save()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in full + final
    assert "Partial" in full + final


def test_time_window_filter_reaches_the_scan(spark, sf):
    text = plan_text(stored.events_in_window(spark, sf))
    assert "PushedFilters: [IsNotNull(utc_time), GreaterThanOrEqual(utc_time" in text


def test_reports_read_only_the_columns_they_use(spark, sf):
    text = plan_text(stored.high_water_mark(spark, sf))
    assert "ReadSchema: struct<utc_time:timestamp>" in text
