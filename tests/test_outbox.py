"""The outbox keeps exactly one message per (load_id, feed_id)."""

from __future__ import annotations

from seisflow.sinks.outbox import Outbox


def messages(spark, feed_ids, body="b"):
    # Made-up alert messages for the test.
    rows = [(f, 5.0, 1, "s", "a@example.com", "a@example.com", body) for f in feed_ids]
    return spark.createDataFrame(rows, "feed_id long, threshold double, n_alerts long, subject string, "
                                       "sender string, recipients string, body string")


def test_rewrite_after_partial_write(spark, tmp_path):
    outbox = Outbox(spark, str(tmp_path / "outbox"))
    outbox.write_once(messages(spark, [1, 2], body="other"), "load-0")
    outbox.write_once(messages(spark, [1]), "load-1")          # a write that stopped after one feed
    outbox.write_once(messages(spark, [1, 2, 3]), "load-1")    # the retry, in full
    outbox.write_once(messages(spark, [1, 2, 3]), "load-1")    # and once more
    got = sorted((r.load_id, r.feed_id, r.body) for r in outbox.read().collect())
    assert got == [("load-0", 1, "other"), ("load-0", 2, "other"),
                   ("load-1", 1, "b"), ("load-1", 2, "b"), ("load-1", 3, "b")]


def test_empty_outbox_reads_as_empty(spark, tmp_path):
    assert Outbox(spark, str(tmp_path / "none")).for_load("x").count() == 0
