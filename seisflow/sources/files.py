"""Landed responses kept as raw files: ``<landing>/feed_id=<n>/<payload_id>.json``.

Each file is one response body. The payload id is the file name, the feed comes
from the folder, the fetch time is the file's modification time, and the status
is unknown (null), which a load accepts like a 2xx. Bodies are read whole, one
row per file, so a file is never split across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FILE_GLOB = "*.json"
_FILE_SCHEMA = T.StructType([T.StructField("value", T.StringType()),
                             T.StructField("feed_id", T.LongType())])


def _as_payloads(files: DataFrame) -> DataFrame:
    name = F.col("_metadata.file_name")
    return files.select(
        F.regexp_extract(name, r"^(\d+)\.json$", 1).try_cast("bigint").alias("payload_id"),
        F.col("feed_id").cast("bigint").alias("feed_id"),
        F.col("_metadata.file_path").alias("url"),
        F.lit(None).cast("int").alias("status"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.col("value").alias("body"))


def read_landed_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed response files as payload rows (payload_id, feed_id, url, status, fetched_at, body)."""
    files = (spark.read.schema(_FILE_SCHEMA).option("wholetext", "true")
                  .option("pathGlobFilter", FILE_GLOB).text(landing_dir))
    return _as_payloads(files)


def stream_landed_files(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """The same rows as a stream, oldest files first, ``files_per_batch`` per micro-batch."""
    files = (spark.readStream.schema(_FILE_SCHEMA).option("wholetext", "true")
                  .option("pathGlobFilter", FILE_GLOB)
                  .option("maxFilesPerTrigger", files_per_batch).text(landing_dir))
    return _as_payloads(files)
