"""The load as a stream: landed payload files are consumed as they arrive.

Each micro-batch is one load (see ``plans.load``) whose parts are its payloads in
payload_id order: every payload is taken alone, with the mark left by the
payloads before it, and the batch's rows are appended in one write before the
next batch starts. The stream keeps no keyed state: the mark follows the stored
table, not the input, so it is read inside each batch. A payload_id seen in an
earlier batch is skipped by a log of processed ids, which is partitioned by spans of ids:
a batch opens only the spans its own ids fall into.

Restarts: the checkpoint records which files each batch read; the load log
records how far each batch's load got, so a replayed batch finishes its own load
instead of loading again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seisflow.config import EVENT_COLUMNS, LoadSettings
from seisflow.operators.sizing import broadcast_if_small
from seisflow.plans.load import WHOLE_LOAD, Loader, Part, safe_name
from seisflow.sinks.load_log import STAGED
from seisflow.session import prepare_session
from seisflow.sinks import files
from seisflow.sinks.event_table import EventTable
from seisflow.sinks.outbox import Outbox

# A micro-batch's payload ids up to this count are broadcast for the redelivery check.
BATCH_IDS_BROADCAST_ROWS = 1_000_000

# Payload ids in one partition of the log of processed ids.
SPAN_IDS = 1_000_000

PAYLOAD_SCHEMA = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("feed_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])


def _span() -> Column:
    return F.floor(F.col("payload_id") / SPAN_IDS)


def payload_part() -> Part:
    """Split a micro-batch's load by payload, in payload_id order."""
    return Part("payload_id", F.col("payload_id"), F.col("payload_id").cast("string"))


def landed_stream(spark: SparkSession, landing_dir: str, glob: str = "*.parquet",
                  files_per_batch: int | None = 1) -> DataFrame:
    """Landed payload files as a stream, oldest file first, ``files_per_batch`` at a time (None: all).

    ``landing_dir`` may also be a pattern of files and folders. ``glob`` matches names of files only.
    """
    reader = spark.readStream.schema(PAYLOAD_SCHEMA).option("pathGlobFilter", glob)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


class StreamLoad:
    """foreachBatch handler applying one load per micro-batch."""

    def __init__(self, spark: SparkSession, table: EventTable, outbox: Outbox, feeds: DataFrame,
                 name: str, settings: LoadSettings = LoadSettings()):
        self.spark = spark
        self.loader = Loader(spark, table, outbox, feeds, settings)
        self.name = name
        self.processed_dir = f"{table.state_dir}/streams/{safe_name(name)}/processed"

    def load_id(self, batch_id: int) -> str:
        return f"{self.name}-batch-{batch_id:09d}"

    def processed(self, batch: DataFrame) -> DataFrame | None:
        """The log's entries (payload_id, batch_id) in the spans that the ids of ``batch`` fall into."""
        spans = {f"span={r[0]}" for r in batch.select(_span()).distinct().collect()}
        found = sorted(spans.intersection(files.list_names(self.spark, self.processed_dir)))
        return self.spark.read.schema("payload_id bigint, batch_id bigint").parquet(*(f"{self.processed_dir}/{name}" for name in found)) if found else None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        seen = self.processed(batch)
        fresh = batch
        if seen is not None:
            # Look up only this batch's ids in the log, then drop the ones found:
            # both joins have a side bounded by the batch, not by the log.
            ids = broadcast_if_small(batch.select("payload_id").distinct(), BATCH_IDS_BROADCAST_ROWS)
            earlier = (seen.where(F.col("batch_id") < F.lit(batch_id))
                           .join(ids, "payload_id", "left_semi").select("payload_id").distinct())
            fresh = batch.join(broadcast_if_small(earlier, BATCH_IDS_BROADCAST_ROWS), "payload_id", "left_anti")
        # A batch that runs again was left by a dead process: a checkpoint has one stream at a time.
        self.loader.run(self.load_id(batch_id), fresh, payload_part(), one_write=True, take_over=True)
        (fresh.select("payload_id", _span().alias("span")).distinct().withColumn("batch_id", F.lit(batch_id).cast("bigint"))
              .write.mode("append").partitionBy("span").parquet(self.processed_dir))

    def appended(self) -> DataFrame:
        """Every row the stream's loads appended, with the payload that brought it."""
        prefix = f"{safe_name(self.name)}-batch-"
        paths = []
        for name in files.list_names(self.spark, f"{self.loader.table.state_dir}/loads"):
            if name.startswith(prefix) and STAGED in self.loader.log.steps(name).get(WHOLE_LOAD, set()):
                rows = self.loader.log.details(name, WHOLE_LOAD)["rows"]
                paths.append(f"{self.loader.table.state_dir}/loads/{name}/{rows}")
        if not paths:
            return self.spark.createDataFrame([], self.loader.table.read().schema).select(
                *EVENT_COLUMNS, F.lit(None).cast("bigint").alias("payload_id"))
        return self.spark.read.parquet(*paths).select(*EVENT_COLUMNS, "payload_id")


def stream_load(spark: SparkSession, landing_dir: str, table: EventTable, outbox: Outbox,
                feeds: DataFrame, checkpoint_dir: str, name: str = "landing",
                glob: str = "*.parquet", files_per_batch: int | None = 1,
                source: DataFrame | None = None) -> DataFrame:
    """Process what has landed, then stop; returns every row appended by the stream.

    The landing folder holds Parquet payload files unless ``source`` gives
    another payload stream (such as ``sources.files.stream_landed_files``). Payloads are
    taken in payload_id order within a micro-batch: where files hold them in any order,
    take all files in one (``files_per_batch`` None).
    Restarting with the same ``checkpoint_dir`` and ``name`` resumes where it stopped.
    """
    prepare_session(spark)
    handler = StreamLoad(spark, table, outbox, feeds, name)
    stream = source if source is not None else landed_stream(spark, landing_dir, glob, files_per_batch)
    query = (stream.writeStream
             .foreachBatch(handler)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return handler.appended()
