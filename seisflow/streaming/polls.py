"""Polling as a stream: round after round, only answers that changed are landed.

An answer is compared with the same feed's previous one by a hash of its whole body. As
an unchanged answer is not landed, the previous answer is always the last landed one, and
one row a feed is all that a micro-batch needs to know of the rounds before it.

Each micro-batch lands in a folder of its own, which appears in one step. A batch that runs
again after a stop finds its folder and polls nothing; the checkpoint tells which rounds
come next.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seisflow.session import prepare_session
from seisflow.sinks import files
from seisflow.sources.polled import ANSWER_SCHEMA, PolledFeeds

LAST_SCHEMA = "feed_id long, round int, digest binary"


class ChangedAnswers:
    """foreachBatch handler that lands the changed answers of one or more rounds."""

    def __init__(self, spark: SparkSession, landing_dir: str):
        self.spark = spark
        self.landing_dir = landing_dir.rstrip("/")

    def _write_once(self, rows: DataFrame, target: str) -> None:
        """Write ``rows`` as a folder that appears in one step, unless it is there."""
        if not files.exists(self.spark, target):
            # Readers of the landing folder pass over names with a leading underscore.
            attempt = f"{self.landing_dir}/_writing-{uuid.uuid4().hex[:12]}"
            rows.write.parquet(attempt)
            files.make_dirs(self.spark, target.rsplit("/", 1)[0])
            files.rename(self.spark, attempt, target)

    def _last(self, batch_id: int) -> DataFrame:
        """The last landed answer of every feed before a batch: feed_id, round and digest."""
        path = f"{self.landing_dir}/_last/{batch_id - 1}"
        return self.spark.read.schema(LAST_SCHEMA).parquet(path) if files.exists(self.spark, path) else self.spark.createDataFrame([], LAST_SCHEMA)

    def __call__(self, answers: DataFrame, batch_id: int) -> None:
        target, last = f"{self.landing_dir}/batch={batch_id}", self._last(batch_id)
        in_order = Window.partitionBy("feed_id").orderBy("round")
        polled = answers.withColumn("digest", F.sha2("body", 256).cast("binary")).unionByName(last, allowMissingColumns=True)
        changed = (polled.withColumn("_before", F.lag("digest").over(in_order))
                   .where(F.col("body").isNotNull() & ~F.col("_before").eqNullSafe(F.col("digest"))).drop("_before"))
        self._write_once(changed, target)
        known = self.spark.read.parquet(target).select("feed_id", "round", "digest").unionByName(last)
        self._write_once(known.groupBy("feed_id").agg(F.max("round").alias("round"), F.max_by("digest", "round").alias("digest")),
                         f"{self.landing_dir}/_last/{batch_id}")


def poll_stream(spark: SparkSession, addresses_dir: str, landing_dir: str, checkpoint_dir: str, **options: str) -> DataFrame:
    """Poll the rounds that are due, land the answers that changed, then stop; returns all landed answers.

    Run it on a schedule: with the same checkpoint it goes on with the next round. ``options``
    are those of the ``polled_feeds`` source, such as interval_s or last_round. Failed requests
    count as empty answers.
    """
    prepare_session(spark)
    spark.dataSource.register(PolledFeeds)
    stream = spark.readStream.format("polled_feeds").options(addresses=addresses_dir, **options).load()
    before = None
    while True:
        query = (stream.writeStream.foreachBatch(ChangedAnswers(spark, landing_dir)).option("checkpointLocation", checkpoint_dir)
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        # A run takes one micro-batch, and after a stop that is the unfinished one: go on until no round is new.
        batches = files.list_names(spark, f"{checkpoint_dir}/commits")
        if batches == before:
            break
        before = batches
    landed = [n for n in files.list_names(spark, landing_dir) if n.startswith("batch=")]
    rows = spark.read.schema(ANSWER_SCHEMA)
    return rows.parquet(landing_dir).drop("batch") if landed else spark.createDataFrame([], ANSWER_SCHEMA)
