"""Events as the feeds revised them: the history of each, and alerts that a revision undid."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seisflow.config import DOUBLE_FIELDS, FEED_FIELDS, FLAT_RECORD_FIELDS
from seisflow.operators.filters import above, holds_all, newer_than
from seisflow.operators.mark import mark_micros
from seisflow.plans.feed import landed_records, with_event_time
from seisflow.session import prepare_session
from seisflow.sources.payloads import time_patterns
from seisflow.sources.tables import read_feeds, read_table

# One delivered record: where it came from, its fields and whether it is complete.
RECORD_COLUMNS = ("payload_id", "pos", "feed_id", "id", "state", "utc_time_text", "reference", "magnitude", "scale",
                  "latitude", "longitude", "depth", "unreadable", "complete", "time_pattern", "threshold")

# A history puts the records of about so many bytes of bodies in order per task.
ORDERED_BODY_BYTES = 64 << 20


def payload_versions(payloads: DataFrame, feeds: DataFrame) -> DataFrame:
    """Every record of the accepted payloads, with its poll time; copies of a payload repeat."""
    return landed_records(payloads, feeds).select(*RECORD_COLUMNS, "fetched_at")


def flat_versions(records: DataFrame, feeds: DataFrame) -> DataFrame:
    """Every flat record, in the columns of ``payload_versions`` without the poll time."""
    return (records.withColumn("complete", holds_all(FLAT_RECORD_FIELDS, DOUBLE_FIELDS))
                   .withColumnRenamed("utc_time", "utc_time_text")
                   .withColumns({"unreadable": F.lit(None).cast("string"), "time_pattern": F.lit(None).cast("string")})
                   .join(feeds.select("feed_id", "threshold"), "feed_id", "left").select(*RECORD_COLUMNS))


def all_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed polls of the latest events and of the strong events."""
    return read_table(spark, base_dir, "feed_payloads").unionByName(read_table(spark, base_dir, "strong_payloads"))


def ordering_tasks(payloads: DataFrame) -> int:
    """Tasks that put the records of ``payloads`` in order, so that each holds a small part of them.

    Records of overlapping polls compress so well that the size of a shuffle says little
    about the memory that they take once read. There are no more tasks than a shuffle can
    write to directly: for more, every parsing task would first gather all its records in memory.
    """
    context = payloads.sparkSession.sparkContext
    direct = int(context.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    size = payloads.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    return max(context.defaultParallelism, min(direct, math.ceil(size / ORDERED_BODY_BYTES)))


def version_history(payloads: DataFrame, feeds: DataFrame) -> DataFrame:
    """Per event, each version the feeds delivered, from when until when it held.

    Consecutive polls that agree in all nine fields form one version. A record is
    ignored once a poll has delivered a higher state of its event. Copies of a payload
    count once, incomplete records and records without an id not at all, and a time
    that cannot be read is null.

    An event polled all the time is first condensed day by day, in separate tasks; only
    the few versions of each day are then put in order per event. The number of tasks
    follows the size of the bodies (see ``ordering_tasks``), not that of the compressed shuffle.
    """
    tasks = ordering_tasks(payloads)
    recs = payload_versions(payloads, feeds).where(F.col("complete") & F.col("id").isNotNull())
    recs = (with_event_time(recs, time_patterns(feeds), strict=False)
            .select("fetched_at", "payload_id", "pos", F.to_date("fetched_at").alias("day"), "id",
                    F.struct(*FEED_FIELDS).alias("event")))
    polled = F.struct("fetched_at", "payload_id", "pos")
    day = Window.partitionBy("id", "day")
    in_order = day.orderBy("fetched_at", "payload_id", "pos")
    so_far = day.orderBy("fetched_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    recs = recs.repartition(tasks, "id", "day").sortWithinPartitions("id", "day", "fetched_at", "payload_id", "pos")
    daily = (recs.withColumn("top", F.max("event.state").over(so_far)).where("NOT coalesce(event.state < top, false)")
                 .withColumn("polled", polled)
                 .withColumn("copy", F.col("polled").eqNullSafe(F.lag("polled").over(in_order)))
                 .withColumn("same", F.col("event").eqNullSafe(F.lag("event").over(in_order)))
                 .withColumn("run", F.count_if(~F.col("same")).over(in_order))
                 .groupBy("id", "day", "run")
                 .agg(F.min("polled").alias("polled"), F.min_by("event", "polled").alias("event"),
                      F.count_if(~F.col("copy")).alias("n_records")))
    event = Window.partitionBy("id").orderBy("polled")
    versions = (daily.repartition(tasks, "id").withColumn("top", F.max("event.state").over(event)).where("NOT coalesce(event.state < top, false)")
                     .withColumn("same", F.col("event").eqNullSafe(F.lag("event").over(event)))
                     .withColumn("version", F.count_if(~F.col("same")).over(event).cast("int"))
                     .groupBy("id", "version")
                     .agg(F.min_by("event", "polled").alias("event"), F.min("polled.fetched_at").alias("valid_from"),
                          F.sum("n_records").alias("n_records")))
    following = F.lead("valid_from").over(Window.partitionBy("id").orderBy("version"))
    return versions.select("id", "version", *[f"event.{f}" for f in FEED_FIELDS if f != "id"],
                           "valid_from", following.alias("valid_to"), "n_records")


def event_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """What was known of every event at any time, condensed from the overlapping polls."""
    prepare_session(spark)
    return version_history(all_payloads(spark, base_dir), read_feeds(spark, base_dir))


def crossings(versions: DataFrame, patterns: list[str], mark: int | None) -> DataFrame:
    """Newly loaded events whose final magnitude lies on the other side of the threshold.

    The loaded record is the event's first one, if complete and after the mark; the
    final one is the last complete record of the highest state. Both come from one
    aggregate with a map-side step.
    """
    loaded = F.min(F.struct("payload_id", "pos", "feed_id", "threshold", "magnitude", "complete", "utc_time_text", "time_pattern"))
    final = F.max(F.when(F.col("complete"), F.struct("state", "payload_id", "pos", "magnitude")))
    events = (versions.where(F.col("id").isNotNull()).groupBy("id").agg(loaded.alias("loaded"), final.alias("final"))
                      .where("loaded.complete").select("id", "loaded.*", F.col("final.magnitude").alias("final_magnitude")))
    new = with_event_time(events, patterns).where(newer_than(F.col("utc_time"), mark))
    alerted = above(F.col("magnitude"), F.col("threshold"))
    return (new.where(alerted != above(F.col("final_magnitude"), F.col("threshold")))
               .select("feed_id", "id", "threshold", F.col("magnitude").alias("loaded_magnitude"), "final_magnitude",
                       alerted.alias("alerted")))


def threshold_crossing_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts sent on preliminary magnitudes, or missed because of them, per feed."""
    prepare_session(spark)
    feeds = read_feeds(spark, base_dir)
    mark = mark_micros(read_table(spark, base_dir, "earthquake"))
    polled = payload_versions(all_payloads(spark, base_dir), feeds)
    lines = flat_versions(read_table(spark, base_dir, "feed_records"), feeds)
    patterns = time_patterns(feeds)
    return crossings(polled, patterns, mark).unionByName(crossings(lines, patterns, mark))
