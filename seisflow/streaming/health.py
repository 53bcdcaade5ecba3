"""Per-feed landing statistics maintained by Structured Streaming.

Two stateful streaming queries read the same landed payloads:

* payloads: ``dropDuplicates(payload_id)`` (a payload landed again is counted
  once), then per feed the counts of payloads, rejected and empty ones, records
  and the latest poll;
* ids: the record ids of accepted payloads, ``dropDuplicates(feed_id, id)``, then
  the count per feed.

Both keep their state in their checkpoints, so a restart resumes without double
counting, and both aggregates are sums over deduplicated input, so the result
does not depend on how the input is cut into micro-batches. Each writes its
complete result to a table after every batch; the statistics are their join.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seisflow.session import prepare_session
from seisflow.sinks import files
from seisflow.sources.payloads import classify_payloads, envelope_keys, whole_number
from seisflow.streaming.load import landed_stream


def _snapshot(path: str):
    """Write each batch's complete result to its own folder; the last one is current."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(f"{path}/batch={batch_id:012d}-{uuid.uuid4().hex[:8]}")
    return write


def _latest(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The newest complete snapshot; an attempt that stopped half-way has no success marker.
    Before anything has landed there is none, and no rows."""
    for name in sorted(files.list_names(spark, path), reverse=True):
        if name.startswith("batch=") and files.exists(spark, f"{path}/{name}/_SUCCESS"):
            return spark.read.parquet(f"{path}/{name}")
    return spark.createDataFrame([], schema)


def stream_feed_health(spark: SparkSession, landing_dir: str, feeds: DataFrame, state_dir: str,
                       glob: str = "*.parquet", files_per_batch: int | None = 1) -> DataFrame:
    """Run both statistics streams over what has landed, then stop; returns per feed
    with payloads: n_payloads, n_rejected, n_empty, n_records, n_distinct_ids,
    last_fetched_at."""
    prepare_session(spark)
    stream = landed_stream(spark, landing_dir, glob, files_per_batch)
    c = classify_payloads(stream, feeds, envelope_keys(feeds))

    payload_stats = (c.select("payload_id", "feed_id", "reason", "fetched_at",
                              F.size("records").alias("n"))
                      .dropDuplicates(["payload_id"])
                      .groupBy("feed_id")
                      .agg(F.count(F.lit(1)).alias("n_payloads"),
                           F.sum(F.when(F.col("reason").isNotNull(), 1).otherwise(0)).alias("n_rejected"),
                           F.sum(F.when(F.col("reason").isNull() & (F.col("n") == 0), 1).otherwise(0))
                           .alias("n_empty"),
                           F.sum(F.when(F.col("reason").isNull(), F.col("n")).otherwise(0)).alias("n_records"),
                           F.max("fetched_at").alias("last_fetched_at")))
    ids = F.transform(F.col("records"), lambda r: whole_number(F.element_at(r, F.lit("id"))))
    id_stats = (c.where(F.col("reason").isNull())
                 .select("feed_id", F.explode(ids).alias("id"))
                 .where(F.col("id").isNotNull())
                 .dropDuplicates(["feed_id", "id"])
                 .groupBy("feed_id").agg(F.count(F.lit(1)).alias("n_distinct_ids")))

    out_payloads = f"{state_dir}/payload_stats"
    out_ids = f"{state_dir}/id_stats"
    running = []
    for name, agg, out in (("payloads", payload_stats, out_payloads), ("ids", id_stats, out_ids)):
        running.append(agg.writeStream.outputMode("complete")
                          .foreachBatch(_snapshot(out))
                          .option("checkpointLocation", f"{state_dir}/checkpoint-{name}")
                          .trigger(availableNow=True)
                          .start())
    for q in running:
        q.awaitTermination()

    p = _latest(spark, out_payloads, payload_stats.schema)
    i = _latest(spark, out_ids, id_stats.schema)
    zero = F.lit(0).cast("bigint")
    return (p.join(i, "feed_id", "left")
             .select("feed_id", *[F.coalesce(F.col(n).cast("bigint"), zero).alias(n)
                                  for n in ("n_payloads", "n_rejected", "n_empty", "n_records",
                                            "n_distinct_ids")],
                     "last_fetched_at"))
