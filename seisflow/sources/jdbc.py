"""The stored table in an external SQL warehouse, over JDBC.

The mark is read with one aggregate query run by the warehouse, so only one
value crosses the wire; new rows are appended with Spark's JDBC writer in
batches, with the warehouse's column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seisflow.config import EVENT_COLUMNS, WAREHOUSE_COLUMN_TYPES


class WarehouseTable:
    def __init__(self, spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
                 batch_size: int = 10_000):
        self.spark = spark
        self.url = url
        self.table = table
        self.properties = dict(properties or {})
        self.batch_size = batch_size

    def _reader(self):
        r = self.spark.read.format("jdbc").option("url", self.url)
        for k, v in self.properties.items():
            r = r.option(k, v)
        return r

    def read(self) -> DataFrame:
        return self._reader().option("dbtable", self.table).load().select(*EVENT_COLUMNS)

    def mark_micros(self) -> int | None:
        """Latest non-null utc_time, computed by the warehouse."""
        row = (self._reader()
               .option("query", f"SELECT MAX(utc_time) AS mark FROM {self.table}")
               .load().select(F.unix_micros(F.col("mark").cast("timestamp"))).first())
        return None if row is None else row[0]

    def append(self, rows: DataFrame) -> None:
        """Append rows in batches; the table is created with the stored types if absent."""
        (rows.select(*EVENT_COLUMNS).write.format("jdbc")
             .option("url", self.url).option("dbtable", self.table)
             .option("batchsize", self.batch_size)
             .option("createTableColumnTypes", WAREHOUSE_COLUMN_TYPES)
             .options(**self.properties)
             .mode("append").save())
