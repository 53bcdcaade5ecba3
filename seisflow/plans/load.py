"""The daily load: append new, clean, first-seen events and raise per-feed alerts.

A load runs in three steps, each recorded in the table's load log:

1. stage: work out the new rows against the current mark, convert them to the
   stored types and write them, with their feed order and unrounded magnitude,
   to the load's staging folder. An invalid row fails the load here, before
   anything is appended.
2. append: add the staged rows to the table. A load found half-appended (its
   ``appending`` marker present, ``done`` absent) appends only the rows missing
   from the table, matched by (id, utc_time) among rows newer than its mark.
3. alert: write one outbox row per feed with rows above its threshold, skipping
   (load_id, feed_id) pairs already written, then mark the load done.

A run claims the load first, so a retry that starts while the first run still works fails
instead of appending twice. The claim is given back when the run ends, also by an error; one
left by a process that died is taken over on request.

A load may be split into parts (fetch days, single payloads) that are applied in
order, each with the mark left by the parts before it. Because a part's new rows
are all later than its mark, the mark after a part is the running maximum of the
latest complete winner times, so every part's mark is known before any append.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seisflow.config import EVENT_COLUMNS, LoadSettings
from seisflow.functions.conform import conformed
from seisflow.operators.alerts import alert_digest, alert_lines, alert_message, alerting_rows
from seisflow.operators.filters import newer_than
from seisflow.operators.sizing import broadcast_if_small
from seisflow.plans.feed import checked_winners, sorted_out
from seisflow.session import prepare_session
from seisflow.sinks.event_table import EventTable
from seisflow.sinks.load_log import APPENDING, DONE, FAILED, STAGED, LoadLog, safe_name
from seisflow.sinks.outbox import Outbox
from seisflow.sources.payloads import classify_payloads, envelope_keys

WHOLE_LOAD = "all"
BATCH = "batch"


class LoadRejected(ValueError):
    """A new row would not fit the stored table; nothing was appended."""


@dataclass(frozen=True)
class Part:
    """How a load is split: ``column`` names the group, ``order`` sorts the groups."""

    column: str
    order: Column
    label: Column


# Groups of a load whose running marks one task works out in order.
GROUPS_PER_SPAN = 4096


def marks_before(groups: DataFrame, mark_micros: int | None) -> DataFrame:
    """``groups`` with ``_mark``: the greatest ``_latest`` of the groups before each in
    ``_part_order``, or the given mark if that is greater.

    Groups are taken in spans of their order: first the running maximum over whole
    spans, then over the groups within each span, so no task orders all groups.
    """
    groups = groups.withColumn("_span", F.floor(F.col("_part_order") / F.lit(GROUPS_PER_SPAN)))
    earlier = Window.orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    spans = (groups.groupBy("_span").agg(F.max("_latest").alias("_top"))
                   .select("_span", F.max("_top").over(earlier).alias("_earlier")))
    within = Window.partitionBy("_span").orderBy("_part_order").rowsBetween(Window.unboundedPreceding, -1)
    return (groups.withColumn("_within", F.max("_latest").over(within)).join(spans, "_span")
                  .withColumn("_mark", F.greatest(F.lit(mark_micros).cast("bigint"), F.unix_micros("_earlier"),
                                                  F.unix_micros("_within"))))


def new_rows(winners: DataFrame, mark_micros: int | None, part: Part | None = None,
             max_groups_broadcast: int = 1_000_000) -> DataFrame:
    """Complete winners newer than their mark, converted to stored types.

    Output: the stored columns, ``error``, and ``feed_id, payload_id, pos,
    magnitude_raw, threshold, _part, _part_order, _mark`` for ordering, alerting
    and recovery.
    """
    complete = winners.where(F.col("complete")).withColumn("magnitude_raw", F.col("magnitude"))
    if part is None:
        fresh = (complete.where(newer_than(F.col("utc_time"), mark_micros))
                         .withColumn("_part", F.lit(WHOLE_LOAD))
                         .withColumn("_part_order", F.lit(0).cast("bigint"))
                         .withColumn("_mark", F.lit(mark_micros).cast("bigint")))
    else:
        per_group = (complete.groupBy(part.column)
                             .agg(F.max("utc_time").alias("_latest"))
                             .withColumn("_part_order", part.order))
        marks = broadcast_if_small(marks_before(per_group, mark_micros).select(part.column, "_part_order", "_mark"),
                                   max_groups_broadcast)
        fresh = (complete.join(marks, part.column, "inner")
                         .where(F.col("_mark").isNull()
                                | (F.col("utc_time") > F.timestamp_micros(F.col("_mark"))))
                         .withColumn("_part", part.label))
    keep = ("feed_id", "payload_id", "pos", "magnitude_raw", "threshold", "_part", "_part_order", "_mark")
    if part is not None and part.column not in keep:
        keep = keep + (part.column,)
    return conformed(fresh, keep=keep)


def quarantine_rows(payloads: DataFrame, feeds: DataFrame) -> DataFrame:
    """Rejected payloads, one row per payload_id: payload_id, feed_id, status, reason."""
    c = classify_payloads(payloads, feeds, envelope_keys(feeds))
    # The filter comes last: pushed below the parse it would parse every body twice.
    return (c.select("payload_id", "feed_id", "status", "reason")
             .dropDuplicates(["payload_id"]).where(F.col("reason").isNotNull()))


def alert_messages(rows: DataFrame, feeds: DataFrame, by_part: bool = False) -> DataFrame:
    """Per feed with alerting rows (per part and feed with ``by_part``): alert_message's
    columns, plus ``_part`` with ``by_part``."""
    cols = ["id", "feed_id", "payload_id", "pos", "utc_time", "reference",
            F.col("magnitude_raw").alias("magnitude")]
    if by_part:
        cols.append("_part")
    alerting = alerting_rows(rows.select(*cols), feeds)
    if by_part:
        digest = alert_digest(alert_lines(alerting, extra=("_part",)), ("_part", "feed_id"))
    else:
        digest = alert_digest(alert_lines(alerting))
    return alert_message(digest, feeds)


class Loader:
    """Runs loads of landed payloads into one event table and one outbox."""

    def __init__(self, spark: SparkSession, table: EventTable, outbox: Outbox, feeds: DataFrame,
                 settings: LoadSettings = LoadSettings()):
        self.spark = prepare_session(spark)
        self.table = table
        self.outbox = outbox
        self.feeds = feeds
        self.settings = settings
        self.log = LoadLog(spark, table.state_dir)

        self._held: dict[str, int] = {}

    @contextmanager
    def _claimed(self, load_id: str, take_over: bool) -> Iterator[None]:
        """Hold the load's claim; an outer call of this loader may hold it already."""
        if load_id in self._held:
            yield
            return
        self._held[load_id] = self.log.claim(load_id, take_over)
        try:
            yield
        finally:
            self.log.release(load_id, self._held.pop(load_id))

    def _load_dir(self, load_id: str) -> str:
        return f"{self.table.state_dir}/loads/{safe_name(load_id)}"

    def staged(self, load_id: str) -> DataFrame:
        details = self.log.details(load_id, WHOLE_LOAD, STAGED)
        reader = self.spark.read
        if details.get("schema"):
            # Parts staged as folders: the schema keeps the part label a string.
            reader = reader.schema(T.StructType.fromJson(json.loads(details["schema"])))
        return reader.parquet(f"{self._load_dir(load_id)}/{details['rows']}")

    def stage(self, load_id: str, payloads: DataFrame, part: Part | None = None,
              keep: tuple[str, ...] = ("fetched_at", "time_pattern", "threshold"),
              by_part: bool = False) -> DataFrame:
        """Work out and write the load's new rows; fail before any append if one is invalid.

        With ``by_part`` the rows are stored one folder per part, so appending a
        part reads only that part's rows.
        """
        mark = self.table.mark_micros()
        group_cols = [part.column] if part is not None else []
        # Every attempt stages into its own folder; the marker names the one that counts.
        d = self._load_dir(load_id)
        attempt = uuid.uuid4().hex[:12]
        # Written once: the quarantine, the marks of the parts and the new rows all follow from it.
        sorted_out(payloads, self.feeds, group_cols, keep).write.parquet(f"{d}/sorted-{attempt}")
        found = self.spark.read.parquet(f"{d}/sorted-{attempt}")
        (found.where(F.col("reason").isNotNull()).select("payload_id", "feed_id", "status", "reason")
              .write.parquet(f"{d}/quarantine-{attempt}"))
        rows = new_rows(found.where(F.col("reason").isNull()), mark, part)
        if by_part:
            # Contiguous runs of parts per task: few files per part, and a
            # large part still spread over several tasks.
            rows = rows.repartitionByRange("_part_order", "payload_id", "pos")
            rows.write.partitionBy("_part").parquet(f"{d}/rows-{attempt}")
        else:
            rows.write.parquet(f"{d}/rows-{attempt}")
        schema = T.StructType([f for f in rows.schema.fields if f.name != "_part"]
                              + [T.StructField("_part", T.StringType())]) if by_part else None
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        staged = reader.parquet(f"{d}/rows-{attempt}")
        bad = staged.where(F.col("error").isNotNull()).select("id", "error").first()
        if bad is not None:
            self.log.record(load_id, WHOLE_LOAD, FAILED, mark, rows=f"rows-{attempt}")
            raise LoadRejected(f"load {load_id}: event {bad['id']} fails the stored types: {bad['error']}")
        self.log.record(load_id, WHOLE_LOAD, STAGED, mark, rows=f"rows-{attempt}",
                        quarantine=f"quarantine-{attempt}",
                        schema=json.dumps(schema.jsonValue()) if schema is not None else "")
        return staged

    def finish(self, load_id: str, one_write: bool = False, take_over: bool = False) -> DataFrame:
        """Append and alert every part of a staged load not yet done, in part order.

        With ``one_write`` all remaining parts go to the table in a single append
        and their messages in a single outbox write (a micro-batch is one unit);
        otherwise each part is appended, alerted and marked done before the next.
        Returns the rows this call appended. ``take_over`` as in ``run``.
        """
        with self._claimed(load_id, take_over):
            return self._finish(load_id, one_write)

    def _finish(self, load_id: str, one_write: bool) -> DataFrame:
        staged = self.staged(load_id)
        steps = self.log.steps(load_id)
        if DONE in steps.get(WHOLE_LOAD, set()):
            return staged.limit(0)
        if one_write:
            # All parts go in as one unit, recorded under one marker; only the
            # earliest mark is needed, so no list of parts reaches the driver.
            first = staged.agg(F.count(F.lit(1)).alias("n"), F.count("_mark").alias("marked"),
                               F.min("_mark").alias("mark")).first()
            first_mark = first["mark"] if first["n"] == first["marked"] else None
            resuming = APPENDING in steps.get(BATCH, set())
            appended = []
            if first["n"] > 0:
                self.log.record(load_id, BATCH, APPENDING, first_mark)
                appended.append(self._append(load_id, BATCH, staged, first_mark, resuming))
                self._alert(load_id, staged, resuming)
            self.log.record(load_id, BATCH, DONE, first_mark)
        else:
            # One row per part (fetch day) reaches the driver, in part order.
            parts = (staged.groupBy("_part", "_part_order")
                           .agg(F.min("_mark").alias("_mark"))
                           .orderBy("_part_order").collect())
            todo = [p for p in parts if DONE not in steps.get(safe_name(p["_part"]), set())]
            # Every part's messages are built in one job; each part then copies its own.
            messages = self._messages(load_id, staged)
            alerting_parts = {r[0] for r in messages.select("_part").distinct().collect()}
            appended = []
            for p in todo:
                name = p["_part"]
                rows = staged.where(F.col("_part") == F.lit(name))
                resuming = APPENDING in steps.get(safe_name(name), set())
                self.log.record(load_id, name, APPENDING, p["_mark"])
                appended.append(self._append(load_id, name, rows, p["_mark"], resuming))
                if name in alerting_parts:
                    self.outbox.write_once(messages.where(F.col("_part") == F.lit(name)),
                                           check_written=resuming)
                self.log.record(load_id, name, DONE, p["_mark"])
        self.log.record(load_id, WHOLE_LOAD, DONE, None)
        if not appended:
            return staged.limit(0)
        out = appended[0]
        for more in appended[1:]:
            out = out.unionByName(more)
        return out

    def _append(self, load_id: str, name: str, rows: DataFrame, mark: int | None,
                resuming: bool) -> DataFrame:
        if resuming:
            # A previous attempt stopped during this append: add only what is missing.
            present = self.table.newer_rows(mark).select("id", "utc_time")
            path = f"{self._load_dir(load_id)}/resumed-{safe_name(name)}-{uuid.uuid4().hex[:12]}"
            rows.join(present, ["id", "utc_time"], "left_anti").write.parquet(path)
            rows = self.spark.read.parquet(path)
        self.log.check_claim(load_id, self._held[load_id])
        self.table.append(rows)
        return rows

    def _messages(self, load_id: str, rows: DataFrame) -> DataFrame:
        """The load's alert messages, one per part and feed, staged beside its rows."""
        msgs = alert_messages(rows, self.feeds, by_part=True).withColumn("load_id", self._outbox_id_col(load_id))
        path = f"{self._load_dir(load_id)}/messages-{uuid.uuid4().hex[:12]}"
        msgs.write.parquet(path)
        return self.spark.read.parquet(path)

    def _alert(self, load_id: str, rows: DataFrame, resuming: bool) -> None:
        msgs = alert_messages(rows, self.feeds, by_part=True)
        msgs = msgs.withColumn("load_id", self._outbox_id_col(load_id))
        # Only a part that was started before can already have outbox rows.
        self.outbox.write_once(msgs, check_written=resuming)

    @staticmethod
    def _outbox_id_col(load_id: str) -> Column:
        return F.when(F.col("_part") == F.lit(WHOLE_LOAD), F.lit(load_id)).otherwise(
            F.concat(F.lit(load_id + "/"), F.col("_part")))

    def run(self, load_id: str, payloads: DataFrame, part: Part | None = None,
            keep: tuple[str, ...] = ("fetched_at", "time_pattern", "threshold"),
            one_write: bool = False, take_over: bool = False) -> DataFrame:
        """Stage (unless already staged) and finish a load; returns all its staged rows.

        A load that was rejected appended nothing, so it may run again once its input is mended.
        While another run works on the same load, this one fails with LoadClaimed. With
        ``take_over`` it goes on where a run stopped that is known to be dead.
        """
        with self._claimed(load_id, take_over):
            steps = self.log.steps(load_id).get(WHOLE_LOAD, set())
            if STAGED not in steps:
                self.stage(load_id, payloads, part, keep, by_part=part is not None and not one_write)
            if DONE not in steps:
                self.finish(load_id, one_write=one_write)
            return self.staged(load_id)


def load_and_alert(spark: SparkSession, payloads: DataFrame, feeds: DataFrame, table: EventTable,
                   outbox: Outbox, load_id: str, settings: LoadSettings = LoadSettings(), take_over: bool = False) -> DataFrame:
    """One load of landed payloads: returns its new rows in the stored names and types.

    Rejected payloads are quarantined; invalid new rows fail the load before any
    append; alerts are written after the append; a rerun of the same load_id
    appends and alerts nothing twice, and a new load over the same payloads finds
    nothing newer than the mark. ``take_over`` goes on with a load whose process died.
    """
    staged = Loader(spark, table, outbox, feeds, settings).run(load_id, payloads, take_over=take_over)
    return staged.select(*EVENT_COLUMNS)


def daily_backfill(spark: SparkSession, payloads: DataFrame, feeds: DataFrame, table: EventTable,
                   outbox: Outbox, run_id: str, settings: LoadSettings = LoadSettings()) -> DataFrame:
    """One load per UTC fetch day, in day order, each with the previous day's mark.

    Returns every appended row with ``load_day``. Restarting with the same
    ``run_id`` resumes at the first day not fully loaded.
    """
    days = payloads.withColumn("load_day", F.to_date("fetched_at"))
    part = Part("load_day", F.unix_date(F.col("load_day")).cast("bigint"),
                F.col("load_day").cast("string"))
    loader = Loader(spark, table, outbox, feeds, settings)
    staged = loader.run(run_id, days, part, keep=("fetched_at", "time_pattern", "threshold", "load_day"))
    return staged.select(*EVENT_COLUMNS, "load_day")


def reload_event_table(spark: SparkSession, payloads: DataFrame, feeds: DataFrame, table: EventTable,
                       settings: LoadSettings = LoadSettings()) -> DataFrame:
    """Replace the table with every clean, first-seen event of the landing zone.

    There is no mark. Rejected payloads are quarantined beside the staged rows.
    An invalid row fails the job and the old contents stay. Returns the table's
    contents afterwards. The landing zone is read twice (rows, then quarantine)
    rather than held parsed between the two.
    """
    prepare_session(spark)
    winners = checked_winners(payloads, feeds)
    rows = new_rows(winners, None)
    stage_dir = f"{table.state_dir}/reloads/{uuid.uuid4().hex[:12]}"
    rows.write.parquet(f"{stage_dir}/rows")
    quarantine_rows(payloads, feeds).write.parquet(f"{stage_dir}/quarantine")
    staged = spark.read.parquet(f"{stage_dir}/rows")
    bad = staged.where(F.col("error").isNotNull()).select("id", "error").first()
    if bad is not None:
        raise LoadRejected(f"reload: event {bad['id']} fails the stored types: {bad['error']}")
    table.replace(staged)
    return table.rows()
