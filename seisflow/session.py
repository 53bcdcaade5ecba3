"""Session settings the jobs rely on, and the shared folder they write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job needs: event times are UTC wall times, and stored timestamps
# are written as INT64 micros so that Parquet row-group statistics can skip data.
# The JVM never compiles methods of more than 8,000 bytes: where the code for a whole
# stage has one, as when records are typed and filtered at once, operators get code of their own.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the session settings the jobs depend on and return the session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for staged rows and job state.

    It is the folder named by ``spark.checkpoint.dir`` (or the checkpoint folder set
    on the SparkContext). Every executor and a restarted driver must see it, so a
    machine-local folder will not do on a cluster. Where none is configured, it is a
    folder under the session's warehouse, which all executors share too.
    """
    found = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return found.rstrip("/") if found else f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_shared"


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run."""
    return f"{shared_dir(spark)}/seisflow/{purpose}-{uuid.uuid4().hex[:12]}"
