"""Monitoring of the landing zone: how polls land, redeliveries, lag and estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seisflow.operators.sizing import broadcast_if_small
from seisflow.plans.feed import first_seen, landed_records, with_event_time
from seisflow.session import new_work_dir, prepare_session
from seisflow.sources.payloads import classify_payloads, envelope_keys, time_patterns, whole_number
from seisflow.sources.tables import read_feeds, read_table

# Duplicated payload ids up to this count are broadcast to pick out their rows.
REDELIVERED_BROADCAST_ROWS = 1_000_000


def _landing(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    prepare_session(spark)
    return read_table(spark, base_dir, "feed_payloads"), read_feeds(spark, base_dir)


def _record_ids(classified: DataFrame) -> DataFrame:
    """(payload_id, feed_id, id) per record of an accepted payload; copies repeat."""
    ids = F.transform(F.col("records"), lambda r: whole_number(F.element_at(r, F.lit("id"))))
    return classified.select("payload_id", "feed_id", F.explode(ids).alias("id"))


def landing_stats(classified: DataFrame) -> DataFrame:
    """Per feed: payloads, rejected, empty, records, distinct ids, latest poll.

    Each landed row becomes one slim row for the payload and one per distinct event id
    in it. Equal ones are merged before and after the shuffle, so copies of a payload
    and events delivered again count once, and plain sums remain.
    """
    ids = F.array_distinct(F.transform("records", lambda r: whole_number(F.element_at(r, F.lit("id")))))
    items = F.concat(
        F.array(F.struct(F.col("payload_id").alias("payload"), F.lit(None).cast("bigint").alias("event"))),
        F.coalesce(F.transform(F.array_compact(ids), lambda i: F.struct(F.lit(None).cast("bigint").alias("payload"), i.alias("event"))),
                   F.array().cast("array<struct<payload:bigint,event:bigint>>")))
    # The number of records is null for a rejected payload.
    rows = classified.select("feed_id", "fetched_at", F.when(F.col("reason").isNull(), F.size("records")).alias("n"),
                             F.explode(items).alias("item"))
    once = (rows.groupBy("feed_id", "item.payload", "item.event")
                .agg(F.max("n").alias("n"), F.max("fetched_at").alias("fetched_at")))
    is_payload = F.col("payload").isNotNull()
    return once.groupBy("feed_id").agg(
        F.count("payload").alias("n_payloads"),
        F.count_if(is_payload & F.col("n").isNull()).alias("n_rejected"),
        F.count_if(is_payload & (F.col("n") == 0)).alias("n_empty"),
        F.sum(F.when(is_payload, F.col("n"))).alias("n_records"),
        F.count("event").alias("n_distinct_ids"),
        F.max("fetched_at").alias("last_fetched_at"))


def health(payloads: DataFrame, feeds: DataFrame) -> DataFrame:
    c = classify_payloads(payloads, feeds, envelope_keys(feeds))
    stats = landing_stats(c)
    zero = F.lit(0).cast("bigint")
    return (feeds.select("feed_id").join(stats, "feed_id", "left")
                 .select("feed_id",
                         *[F.coalesce(F.col(n).cast("bigint"), zero).alias(n)
                           for n in ("n_payloads", "n_rejected", "n_empty", "n_records",
                                     "n_distinct_ids")],
                         "last_fetched_at"))


def feed_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed: how its polls landed, records delivered and the latest poll."""
    return health(*_landing(spark, base_dir))


def redeliveries(payloads: DataFrame) -> DataFrame:
    """Payload ids landed more than once: n_copies, and whether all copies are equal.

    Only the rows of repeated ids are compared in full; the ids are found first
    from the id column alone.
    """
    counts = (payloads.groupBy("payload_id").agg(F.count(F.lit(1)).alias("n_copies"))
                      .where(F.col("n_copies") > 1))
    dup_ids = broadcast_if_small(counts.select("payload_id"), REDELIVERED_BROADCAST_ROWS)
    rows = payloads.join(dup_ids, "payload_id", "left_semi")
    variants = rows.groupBy("payload_id").agg(
        F.count_distinct(F.struct(*[F.col(c) for c in payloads.columns])).alias("_variants"))
    return (counts.join(variants, "payload_id", "inner")
                  .select("payload_id", F.col("n_copies").cast("bigint"),
                          (F.col("_variants") == 1).alias("identical")))


def redelivered_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payloads landed more than once, and whether their copies are identical."""
    prepare_session(spark)
    return redeliveries(read_table(spark, base_dir, "feed_payloads"))


def polls_without_news(payloads: DataFrame, feeds: DataFrame) -> DataFrame:
    """Accepted payloads with records, every one already delivered by an earlier poll
    of the same feed. Records without an id count as new.

    The first poll of each (feed, id) is a minimum aggregate with a map-side step;
    the join back to the records is a sort-merge join whose hot keys adaptive
    execution splits.
    """
    c = classify_payloads(payloads, feeds, envelope_keys(feeds))
    pos_ids = F.transform(F.col("records"), lambda r, i: F.struct(
        i.cast("int").alias("pos"), whole_number(F.element_at(r, F.lit("id"))).alias("id")))
    # The slim records feed both the first-poll aggregate and the join back to
    # it; they are written once to the shared folder so bodies parse once.
    path = new_work_dir(payloads.sparkSession, "polled-ids")
    (c.select("payload_id", "feed_id", F.explode(pos_ids).alias("r"))
      .select("payload_id", "feed_id", "r.pos", "r.id").write.parquet(path))
    recs = payloads.sparkSession.read.parquet(path)
    first = (recs.where(F.col("id").isNotNull()).groupBy("feed_id", "id")
                 .agg(F.min("payload_id").alias("first_payload_id")))
    flagged = (recs.join(first, ["feed_id", "id"], "left")
                   .select("payload_id", "feed_id", "pos",
                           F.coalesce(F.col("first_payload_id") < F.col("payload_id"), F.lit(False))
                           .alias("seen_before")))
    return (flagged.groupBy("payload_id", "feed_id")
                   .agg(F.bool_and("seen_before").alias("all_seen"),
                        F.countDistinct("pos").alias("n_records"))
                   .where(F.col("all_seen") & (F.col("n_records") > 0))
                   .select("payload_id", "feed_id", "n_records"))


def unchanged_polls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Polls that brought nothing new, to tune polling frequency."""
    return polls_without_news(*_landing(spark, base_dir))


def lag_by_feed(payloads: DataFrame, feeds: DataFrame) -> DataFrame:
    """Per feed of first delivery: events, median, p99 and max lag, lags over a day.

    Lag is whole seconds from an event's time (as first delivered) to the fetch
    of the first payload holding it. Percentiles are exact: the smallest lag with
    at least that share of the feed's lags at or below it.
    """
    recs = landed_records(payloads, feeds, keep=("fetched_at", "time_pattern")).where(F.col("id").isNotNull())
    win = with_event_time(first_seen(recs), time_patterns(feeds), strict=False)
    lags = (win.where(F.col("utc_time").isNotNull())
               .select("feed_id", (F.unix_seconds("fetched_at") - F.unix_seconds("utc_time")).alias("lag")))
    return lags.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY lag)").cast("bigint").alias("p50_lag_seconds"),
        F.expr("percentile_disc(0.99) WITHIN GROUP (ORDER BY lag)").cast("bigint").alias("p99_lag_seconds"),
        F.max("lag").cast("bigint").alias("max_lag_seconds"),
        F.count_if(F.col("lag") > 86400).cast("bigint").alias("n_over_1_day"))


def arrival_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long events take to reach the landing zone, per feed."""
    return lag_by_feed(*_landing(spark, base_dir))


# Sketch size of the distinct-id estimate: 2^14 buckets, about 0.8% standard error.
HLL_LG_K = 14


def distinct_ids_estimate(payloads: DataFrame, feeds: DataFrame) -> DataFrame:
    """Per feed: an estimate of its distinct record ids from mergeable HLL sketches.

    Each task builds a sketch per feed; only sketches are shuffled. Small sets are
    kept as exact lists inside the sketch, so small counts come out exact.
    """
    c = classify_payloads(payloads, feeds, envelope_keys(feeds))
    ids = _record_ids(c).where(F.col("id").isNotNull())
    return (ids.groupBy("feed_id")
               .agg(F.hll_sketch_estimate(F.hll_sketch_agg("id", HLL_LG_K)).cast("double")
                    .alias("n_ids_estimate")))


def approx_distinct_events_per_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """A cheap estimate of each feed's distinct event ids, for monitoring large landing zones."""
    return distinct_ids_estimate(*_landing(spark, base_dir))


# Rank accuracy of the quantile summaries: 1/10000 of each feed's values.
QUANTILE_ACCURACY = 10_000


def magnitude_quantiles(payloads: DataFrame, feeds: DataFrame) -> DataFrame:
    """Per feed: approximate p50, p90 and p99 of first-seen complete magnitudes."""
    win = first_seen(landed_records(payloads, feeds, keep=()))
    vals = win.where(F.col("complete") & F.col("magnitude").isNotNull())
    q = F.percentile_approx("magnitude", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (vals.groupBy("feed_id").agg(q.alias("q"))
                .select("feed_id", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                        F.col("q")[2].alias("p99")))


def approx_magnitude_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile magnitudes per feed, to calibrate thresholds."""
    return magnitude_quantiles(*_landing(spark, base_dir))


def flat_landing_stats(records: DataFrame, feeds: DataFrame) -> DataFrame:
    """Per line-delivered feed: polls, distinct records, rows landed twice, distinct ids.

    A landed record is identified by (payload_id, pos); rows equal in those are
    copies. Every count is an aggregate with a map-side step.
    """
    per_row = (records.groupBy("feed_id", "payload_id", "pos")
                      .agg(F.count(F.lit(1)).alias("copies"), F.first("id").alias("id")))
    stats = per_row.groupBy("feed_id").agg(
        F.countDistinct("payload_id").alias("n_payloads"),
        F.count(F.lit(1)).alias("n_records"),
        F.sum(F.col("copies") - 1).alias("n_repeated_rows"),
        F.countDistinct("id").alias("n_distinct_ids"))
    lines = feeds.where(F.col("delivery") == F.lit("lines")).select("feed_id")
    zero = F.lit(0).cast("bigint")
    return (lines.join(stats, "feed_id", "left")
                 .select("feed_id", *[F.coalesce(F.col(c).cast("bigint"), zero).alias(c)
                                      for c in ("n_payloads", "n_records", "n_repeated_rows",
                                                "n_distinct_ids")]))


def lines_feed_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the line-delivered feeds landed: the flat counterpart of feed_health."""
    prepare_session(spark)
    return flat_landing_stats(read_table(spark, base_dir, "feed_records"), read_feeds(spark, base_dir))


LINES_FEED_HEALTH_SQL = """
WITH per_row AS (SELECT feed_id, payload_id, pos, count(*) AS copies, any_value(id) AS id
                 FROM feed_records GROUP BY feed_id, payload_id, pos),
s AS (SELECT feed_id, count(DISTINCT payload_id) AS n_payloads, count(*) AS n_records,
             sum(copies - 1) AS n_repeated_rows, count(DISTINCT id) AS n_distinct_ids
      FROM per_row GROUP BY feed_id)
SELECT f.feed_id, coalesce(s.n_payloads, 0)::BIGINT AS n_payloads, coalesce(s.n_records, 0)::BIGINT AS n_records,
       coalesce(s.n_repeated_rows, 0)::BIGINT AS n_repeated_rows,
       coalesce(s.n_distinct_ids, 0)::BIGINT AS n_distinct_ids
FROM feeds f LEFT JOIN s USING (feed_id) WHERE f.delivery = 'lines'
"""


def feed_silence(payloads: DataFrame, feeds: DataFrame, max_age_hours: float = 24.0) -> DataFrame:
    """Per feeds row: its latest accepted poll, hours from it to the latest poll of
    the whole landing zone, and ``silent`` when that exceeds ``max_age_hours`` or
    the feed has no accepted poll at all.

    One pass over the payloads gives the per-feed latest times; the zone's end is
    a window maximum over those rows, one per feed.
    """
    c = classify_payloads(payloads, feeds, envelope_keys(feeds))
    per = (c.groupBy("feed_id")
            .agg(F.max(F.when(F.col("reason").isNull(), F.col("fetched_at"))).alias("last_accepted_at"),
                 F.max("fetched_at").alias("last_fetched_at"))
            .withColumn("zone_end", F.max("last_fetched_at").over(Window.partitionBy())))
    hours = (F.unix_seconds(F.col("zone_end")) - F.unix_seconds(F.col("last_accepted_at"))) / 3600.0
    return (feeds.select("feed_id").join(per, "feed_id", "left")
                 .select("feed_id", "last_accepted_at", hours.alias("hours_since_accepted"),
                         (F.col("last_accepted_at").isNull() | (hours > F.lit(max_age_hours))).alias("silent")))


def silent_feeds(spark: SparkSession, base_dir: str, max_age_hours: float = 24.0) -> DataFrame:
    """Feeds that stopped delivering usable polls, to page on silent feeds."""
    return feed_silence(*_landing(spark, base_dir), max_age_hours)


def messages_by_day(outbox: DataFrame) -> DataFrame:
    """Per feed and UTC day of writing: alert messages, the events they reported, and
    rows left over by retried writes.

    A message is one (load_id, feed_id); its copies are merged before anything is added up.
    """
    messages = outbox.groupBy("load_id", "feed_id").agg(
        F.min(F.struct("written_at", "n_alerts")).alias("m"), F.count(F.lit(1)).alias("n_rows"))
    return (messages.groupBy("feed_id", F.to_date("m.written_at").alias("day"))
                    .agg(F.count(F.lit(1)).alias("n_messages"), F.sum("m.n_alerts").alias("n_events"),
                         F.sum(F.col("n_rows") - 1).alias("n_copies")))


def outbox_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """What was sent, per feed and day, for audits."""
    prepare_session(spark)
    return messages_by_day(read_table(spark, base_dir, "alert_outbox"))


OUTBOX_HISTORY_SQL = """
WITH m AS (SELECT feed_id, min(written_at) AS written_at, any_value(n_alerts) AS n, count(*) - 1 AS copies
           FROM alert_outbox GROUP BY load_id, feed_id)
SELECT feed_id, CAST(timezone('UTC', written_at) AS DATE) AS day, count(*)::BIGINT AS n_messages,
       sum(n)::BIGINT AS n_events, sum(copies)::BIGINT AS n_copies
FROM m GROUP BY ALL
"""
