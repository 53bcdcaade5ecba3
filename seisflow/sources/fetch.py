"""Polling the feeds: every address is fetched from a Spark task, in parallel.

Each address gets its payload id before it is polled, so the ids do not depend on the
order in which responses arrive, and each response is written where it was fetched. A
failed request lands with its status, if it has one, and the error text, so one
unreachable feed never stops the others.
"""

from __future__ import annotations

import urllib.error
import urllib.request
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seisflow.session import new_work_dir, prepare_session
from seisflow.sinks import files
from seisflow.sinks.load_log import safe_name
from seisflow.sources.tables import read_table

RESPONSE_SCHEMA = ("payload_id long, feed_id long, url string, status int, fetched_at timestamp, "
                   "body string, error string")

# Responses are handed to Spark as soon as their texts hold so many characters, however many are due.
BATCH_CHARS = 1_000_000


def answer(url: str | None, timeout_s: float) -> tuple[int | None, str, str | None]:
    """Status, body and error text of one request; a failed one has an empty body unless the server sent one."""
    try:
        with urllib.request.urlopen(url, timeout=timeout_s) as resp:
            return getattr(resp, "status", None), resp.read().decode("utf-8", errors="replace"), None
    except urllib.error.HTTPError as e:
        return e.code, e.read().decode("utf-8", errors="replace"), None
    except (OSError, ValueError, AttributeError) as e:
        return None, "", f"{type(e).__name__}: {e}"


def _responses(rows: list[tuple]) -> pd.DataFrame:
    found = pd.DataFrame(rows, columns=["payload_id", "feed_id", "url", "status", "fetched_at", "body", "error"])
    return found.astype({"status": "Int32", "error": "string"})


def _poller(timeout_s: float):
    def poll(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for addresses in batches:
            rows, chars = [], 0
            for payload_id, feed_id, url in zip(addresses["payload_id"], addresses["feed_id"], addresses["url"]):
                fetched = pd.Timestamp.now(tz="UTC")
                status, body, error = answer(url, timeout_s)
                rows.append((payload_id, feed_id, url, status, fetched, body, error))
                chars += len(url or "") + len(body)
                if chars >= BATCH_CHARS:
                    yield _responses(rows)
                    rows, chars = [], 0
            if rows:
                yield _responses(rows)
    return poll


def numbered(addresses: DataFrame, first_payload_id: int) -> DataFrame:
    """payload_id, feed_id and url per address, numbered without gaps in ``position`` order.

    The addresses are laid out in ranges of their order, one sorted file each; a row's place
    in its file numbers it, from where the ranges before it end. Addresses can be long, so
    they are moved and written once. There are enough files to poll them in parallel.
    """
    spark = addresses.sparkSession
    path = new_work_dir(spark, "addresses")
    ranges = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    # Written once: another run of the same range partitioning may cut elsewhere.
    (addresses.select("feed_id", "url", "position").repartitionByRange(ranges, "position")
              .withColumn("_range", F.spark_partition_id()).sortWithinPartitions("position", "feed_id", "url")
              .write.option("maxRecordsPerFile", 0).parquet(path))
    placed = spark.read.parquet(path)
    # One row per range.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("_range").agg(F.count(F.lit(1)).alias("n"))
                    .select("_range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start")))
    return (placed.withColumn("_place", F.col("_metadata.row_index")).join(F.broadcast(starts), "_range")
                  .select((F.lit(first_payload_id) + F.col("_start") + F.col("_place")).cast("bigint").alias("payload_id"),
                          "feed_id", "url"))


def fetch_responses(addresses: DataFrame, timeout_s: float = 10.0, tasks: int | None = None) -> DataFrame:
    """One landed payload row, with ``error``, per numbered address; dealt to ``tasks`` tasks first, if given."""
    return (addresses.repartition(tasks) if tasks else addresses).mapInPandas(_poller(timeout_s), RESPONSE_SCHEMA)


def poll(addresses: DataFrame, landing_dir: str, run_id: str, timeout_s: float = 10.0) -> DataFrame:
    """Poll every address (feed_id, url, position) once and land the responses.

    Their payload ids follow the greatest one landed so far. The responses of a run
    appear in the landing folder all at once; running it again polls nothing and
    returns what it landed.
    """
    spark = prepare_session(addresses.sparkSession)
    target = f"{landing_dir}/poll={safe_name(run_id)}"
    if not files.exists(spark, target):
        landed = [n for n in files.list_names(spark, landing_dir) if n[0] not in "_."]
        last = spark.read.parquet(landing_dir).agg(F.max("payload_id")).first()[0] if landed else None
        # Readers of the landing folder pass over names with a leading underscore.
        attempt = f"{landing_dir}/_polling-{uuid.uuid4().hex[:12]}"
        fetch_responses(numbered(addresses, (last or 0) + 1), timeout_s).write.parquet(attempt)
        files.rename(spark, attempt, target)
    return spark.read.parquet(target)


def fetch_feeds(spark: SparkSession, base_dir: str, timeout_s: float = 10.0,
                first_payload_id: int = 1) -> DataFrame:
    """Poll every feed's URL in parallel; returns one payload row per feed, not landed."""
    prepare_session(spark)
    feeds = read_table(spark, base_dir, "feeds").select("feed_id", "url", F.col("feed_id").alias("position"))
    return fetch_responses(numbered(feeds, first_payload_id), timeout_s)
