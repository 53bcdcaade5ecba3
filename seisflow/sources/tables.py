"""Reading the landed and stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seisflow.config import LoadSettings
from seisflow.operators.sizing import broadcast_if_small


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_feeds(spark: SparkSession, base_dir: str, settings: LoadSettings = LoadSettings()) -> DataFrame:
    """The feed configuration, marked for broadcast when its size allows."""
    return feeds_for_join(read_table(spark, base_dir, "feeds"), settings)


def feeds_for_join(feeds: DataFrame, settings: LoadSettings = LoadSettings()) -> DataFrame:
    """The feed configuration for joins: broadcast and cached when its size allows,
    since one job reads it several times (envelope keys, time patterns, joins)."""
    return broadcast_if_small(feeds, settings.feeds_broadcast_rows, cache=True)
