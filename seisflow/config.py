"""Fixed vocabulary of the seismic feed job: field names, stored schema and message texts.

Everything a load needs to know about a feed that is not in the ``feeds``
configuration table lives here, so the earthquake job is one preset of the
generic operators rather than code paths of its own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The nine record fields a load stores, in the order of the stored table.
FEED_FIELDS = (
    "id",
    "state",
    "utc_time",
    "reference",
    "magnitude",
    "scale",
    "latitude",
    "longitude",
    "depth",
)

# Feed field -> stored column, for the three fields whose names change on insert.
STORED_NAMES = {
    "state": "state_earthquake",
    "scale": "scale_earthquake",
    "depth": "depth_earthquake",
}

# Feed fields read as numbers; quoted numbers in the JSON count as numbers.
INTEGER_FIELDS = ("id", "state")
DOUBLE_FIELDS = ("magnitude", "latitude", "longitude", "depth")
TEXT_FIELDS = ("utc_time", "reference", "scale")

# Columns of one flat landed record (the ``lines`` delivery), id through local_time.
FLAT_RECORD_FIELDS = FEED_FIELDS + ("local_time",)

# The stored event table, as declared by the warehouse DDL.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("state_earthquake", T.IntegerType()),
        T.StructField("utc_time", T.TimestampType()),
        T.StructField("reference", T.StringType()),
        T.StructField("magnitude", T.DecimalType(5, 2)),
        T.StructField("scale_earthquake", T.StringType()),
        T.StructField("latitude", T.DecimalType(8, 4)),
        T.StructField("longitude", T.DecimalType(8, 4)),
        T.StructField("depth_earthquake", T.DecimalType(8, 2)),
    ]
)
EVENT_COLUMNS = tuple(f.name for f in EVENT_SCHEMA.fields)

# Byte limits of the stored VARCHAR columns.
VARCHAR_LIMITS = {"reference_bytes": 255, "scale_bytes": 5}

# Warehouse column types, in stored column order, for JDBC table creation.
WAREHOUSE_COLUMN_TYPES = (
    "id INTEGER, state_earthquake INTEGER, utc_time TIMESTAMP, "
    "reference VARCHAR(255), magnitude DECIMAL(5,2), scale_earthquake VARCHAR(5), "
    "latitude DECIMAL(8,4), longitude DECIMAL(8,4), depth_earthquake DECIMAL(8,2)"
)

# Default pattern of the event time text sent by the feeds.
DEFAULT_TIME_PATTERN = "yyyy/MM/dd HH:mm:ss"

# Alert texts. These must read exactly as the mails the job has always sent:
# one line per event, and a subject naming the threshold.
ALERT_LINE_PARTS = ("Fecha: ", " UTC, Lugar: ", ", Magnitud: ", " grados escala richter")
ALERT_SUBJECT_PARTS = ("Últimos sismos - Magnitudes mayores a ", " escala richter")

# Default alert threshold on magnitude.
DEFAULT_THRESHOLD = 5.0


@dataclass(frozen=True)
class LoadSettings:
    """Knobs of one load that are not per-feed configuration.

    ``feeds_broadcast_rows`` bounds the feed configuration that is broadcast to
    every task; a larger configuration is joined by a shuffle.
    """

    feeds_broadcast_rows: int = 100_000
