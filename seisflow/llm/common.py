"""Helpers shared by the corpus operators: staged tables and text columns in Arrow batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seisflow.session import new_work_dir

# Texts can be long, so batches handed to Python hold few rows.
ROWS_PER_BATCH = 1000


def prepare_batches(spark: SparkSession) -> None:
    """Keep the Arrow batches of this session's text jobs small enough for long texts."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    prepare_batches(spark)
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Later steps then read the rows instead of computing them again, values that
    differ from run to run (row numbers) stay fixed, and a lost executor costs
    only its running tasks.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_hash() -> Column:
    """Tells rows that share a doc_id apart by their text."""
    return F.xxhash64(F.col("text").cast("string"))


def decided_rows(documents: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``documents`` that ``kept`` names by (doc_id, text_hash), each once, with all columns.

    The match and the removal of repeats have the same plain keys, so one shuffle of
    the documents serves both.
    """
    keys = ["unnamed", "id", "hash"]

    def keyed(doc_id: Column, hashed: Column) -> list[Column]:
        return [doc_id.isNull().alias("unnamed"), F.coalesce(doc_id.cast("long"), F.lit(0)).alias("id"), hashed.alias("hash")]

    rows = documents.select(F.struct("*").alias("row"), *keyed(F.col("doc_id"), text_hash()))
    named = kept.select(*keyed(F.col("doc_id"), F.col("text_hash")))
    return rows.join(named, keys, "left_semi").dropDuplicates(keys).select("row.*")


def encoded(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow string column as UTF-8, nulls as empty."""
    return [b"" if x is None else x.encode() for x in column.to_pylist()]


def joined_bytes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and the offset at which each starts (and the last ends)."""
    ends = np.cumsum([0, *map(len, texts)], dtype=np.int64)
    return np.frombuffer(b"".join(texts), np.uint8), ends
