"""The stored event table: nine typed columns, partitioned by event date and kept
in time order within each partition.

Its rows lie in a Parquet folder ``<path>/data-<n>/event_date=YYYY-MM-DD/``. Which of
these folders is the table's is told by the last entry of ``<path>/_snapshots``, whose
name holds a running number and the folder. Appends are one Spark write to that folder,
so a failed append commits no file. A full replacement is written to a folder of its own
and becomes the table by one more entry, created in a single step: a job that stops
anywhere leaves either the old rows or the new ones. Replaced folders stay for the
operator to archive or remove. Read the table through this class, not by its path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seisflow.config import EVENT_COLUMNS, EVENT_SCHEMA
from seisflow.sinks import files

PARTITION_COLUMN = "event_date"
TABLE_SCHEMA = T.StructType(EVENT_SCHEMA.fields + [T.StructField(PARTITION_COLUMN, T.DateType())])


class EventTable:
    def __init__(self, spark: SparkSession, path: str, layout_partitions: int | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.layout_partitions = layout_partitions

    @property
    def state_dir(self) -> str:
        """Folder beside the table for staged loads and their log."""
        return self.path + "_loads"

    def _snapshots(self) -> list[str]:
        return sorted(files.list_names(self.spark, f"{self.path}/_snapshots"))

    def _unnumbered(self) -> bool:
        """Whether the rows lie directly under ``path``, as in tables from before there were snapshots."""
        return any(n.startswith(f"{PARTITION_COLUMN}=") for n in files.list_names(self.spark, self.path))

    def data_path(self) -> str:
        """The folder that holds the table's rows now."""
        found = self._snapshots()
        return f"{self.path}/{found[-1].partition('.')[2]}" if found else self.path

    def exists(self) -> bool:
        return bool(self._snapshots()) or self._unnumbered()

    def create(self) -> bool:
        """Create the table, empty, if it is absent. Returns whether it was created.

        An existing table is neither altered nor emptied.
        """
        if self.exists():
            return False
        # An empty folder is an empty table: reads always pass the fixed schema. All who
        # create the table at once name the same folder.
        files.make_dirs(self.spark, f"{self.path}/data-0")
        return files.create_text(self.spark, f"{self.path}/_snapshots/{0:08d}.data-0", "")

    def read(self) -> DataFrame:
        """All columns, including ``event_date``, of the rows that are the table's now."""
        return self.spark.read.schema(TABLE_SCHEMA).parquet(self.data_path())

    def rows(self) -> DataFrame:
        """The nine stored columns."""
        return self.read().select(*EVENT_COLUMNS)

    def laid_out(self, df: DataFrame) -> DataFrame:
        """Rows with ``event_date``, range-partitioned and sorted by time.

        Range partitioning on (event_date, utc_time) spreads a busy day over
        several writers and keeps every file a narrow time slice, which is what
        lets a time filter skip files and row groups. Adaptive execution merges the
        ranges of a small append.
        """
        rows = df.select(*EVENT_COLUMNS).withColumn(PARTITION_COLUMN, F.to_date("utc_time"))
        keys = [F.col(PARTITION_COLUMN), F.col("utc_time")]
        if self.layout_partitions:
            rows = rows.repartitionByRange(self.layout_partitions, *keys)
        else:
            rows = rows.repartitionByRange(*keys)
        return rows.sortWithinPartitions(*keys)

    def append(self, df: DataFrame) -> None:
        """Append rows (matched to the stored columns by name) in one write."""
        (self.laid_out(df).write.mode("append")
             .partitionBy(PARTITION_COLUMN).parquet(self.data_path()))

    def replace(self, df: DataFrame) -> None:
        """Replace the whole contents in one step; ``df`` may read this table.

        Rows appended while the new contents are written are not in them, so no load may
        run meanwhile. Of two replacements at once, the one that ends up unused fails.
        """
        folder = f"data-{uuid.uuid4().hex[:12]}"
        self.laid_out(df).write.mode("errorifexists").partitionBy(PARTITION_COLUMN).parquet(f"{self.path}/{folder}")
        found = self._snapshots()
        number = int(found[-1].partition(".")[0]) + 1 if found else 0
        files.create_text(self.spark, f"{self.path}/_snapshots/{number:08d}.{folder}", "")
        if self.data_path() != f"{self.path}/{folder}":
            raise RuntimeError(f"{self.path} was replaced by another job at the same time")

    def mark_micros(self) -> int | None:
        """Latest stored utc_time as epoch micros, reading only the newest day.

        The days come from the names of the partition folders. A day left without
        rows by a stopped write is passed over.
        """
        prefix = f"{PARTITION_COLUMN}="
        days = [n.removeprefix(prefix) for n in files.list_names(self.spark, self.data_path()) if n.startswith(prefix)]
        for day in sorted((d for d in days if d[0].isdigit()), reverse=True):
            latest = (self.read().where(F.col(PARTITION_COLUMN) == F.lit(day).cast("date"))
                          .agg(F.unix_micros(F.max("utc_time"))).first()[0])
            if latest is not None:
                return latest
        return None

    def newer_rows(self, mark_micros: int | None) -> DataFrame:
        """Stored rows strictly after the mark, pruned to the partitions that can hold them."""
        t = self.read()
        if mark_micros is None:
            return t.where(F.col("utc_time").isNotNull())
        mark = F.timestamp_micros(F.lit(mark_micros))
        return t.where((F.col(PARTITION_COLUMN) >= F.to_date(mark)) & (F.col("utc_time") > mark))
