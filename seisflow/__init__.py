"""seisflow: incremental loading of event feeds, with threshold alerts, on Spark.

Landed feed responses (JSON payloads or flat records) are unnested, deduplicated
by first appearance, cleaned of incomplete records, cut at the stored table's
high-water mark, conformed to the stored types and appended; events above a
feed's threshold become one alert message per feed in an outbox table.
"""

from seisflow.session import prepare_session

__all__ = ["prepare_session"]
