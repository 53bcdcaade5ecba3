"""The alert outbox: one row per (load_id, feed_id) message, written exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seisflow.sinks import files

OUTBOX_SCHEMA = T.StructType([
    T.StructField("load_id", T.StringType()),
    T.StructField("feed_id", T.LongType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("n_alerts", T.LongType()),
    T.StructField("subject", T.StringType()),
    T.StructField("sender", T.StringType()),
    T.StructField("recipients", T.StringType()),
    T.StructField("body", T.StringType()),
])
STORED_SCHEMA = T.StructType(OUTBOX_SCHEMA.fields + [T.StructField("written_at", T.TimestampType())])


class Outbox:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def read(self) -> DataFrame:
        if not files.exists(self.spark, self.path):
            return self.spark.createDataFrame([], STORED_SCHEMA)
        return self.spark.read.schema(STORED_SCHEMA).parquet(self.path)

    def for_load(self, load_id: str) -> DataFrame:
        """The messages of one load, as they were handed in."""
        return self.read().where(F.col("load_id") == F.lit(load_id)).select(*OUTBOX_SCHEMA.names)

    def write_once(self, messages: DataFrame, load_id: str | None = None, check_written: bool = True) -> None:
        """Append the messages whose (load_id, feed_id) is not in the outbox yet.

        ``messages`` holds alert_message's columns, and ``load_id`` unless given.
        Rewriting a load, in full or after a partial write, adds only what is
        missing; rows of other loads are untouched. ``check_written=False`` skips
        the lookup when the caller knows the load has written nothing yet.
        """
        if load_id is not None:
            messages = messages.withColumn("load_id", F.lit(load_id))
        msgs = messages.select(*[F.col(f.name).cast(f.dataType) for f in OUTBOX_SCHEMA.fields])
        if check_written and files.exists(self.spark, self.path):
            load_ids = msgs.select("load_id").distinct()
            written = self.read().join(load_ids, "load_id", "left_semi").select("load_id", "feed_id")
            msgs = msgs.join(written, ["load_id", "feed_id"], "left_anti")
        msgs.withColumn("written_at", F.current_timestamp()).write.mode("append").parquet(self.path)
