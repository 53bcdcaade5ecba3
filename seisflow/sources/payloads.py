"""Landed JSON payloads: acceptance, quarantine and unnesting into records.

A payload is one polled response: ``payload_id, feed_id, url, status, fetched_at,
body``. A good body is a JSON object whose feed's envelope key holds an array of
records, newest first. Every landed row is parsed where it lies. Copies of a payload,
landed twice, are dropped before the parse (``landed_once``), or collapsed later on slim
columns or by the first-seen rule, which makes identical copies tie.
"""

from __future__ import annotations

import weakref

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seisflow.config import DOUBLE_FIELDS, FEED_FIELDS, INTEGER_FIELDS
from seisflow.operators.sizing import broadcast_if_small

# Reasons a payload is set aside, in the order they are tested.
REASON_BAD_STATUS = "bad status"
REASON_NOT_JSON = "not json"
REASON_NO_ENVELOPE = "no envelope"

# Non-finite numbers come out of the JSON reader quoted; they mean these values.
_QUOTED_NON_FINITE = {'"NaN"': "NaN", '"Infinity"': "Infinity", '"-Infinity"': "-Infinity"}

RECORD_TYPE = T.MapType(T.StringType(), T.StringType())


# Envelope keys and time patterns per feed-configuration DataFrame, read once.
_FEED_VALUES: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()


def _feed_values(feeds: DataFrame) -> tuple[list[str], list[str]]:
    """Distinct envelope keys and time patterns of the feed configuration.

    Both are a handful of names; one small aggregate reads them, and the result
    is kept for as long as the configuration DataFrame lives.
    """
    found = _FEED_VALUES.get(feeds)
    if found is None:
        row = feeds.agg(F.collect_set("envelope_key"), F.collect_set("time_pattern")).first()
        found = (sorted(row[0]), sorted(row[1]))
        _FEED_VALUES[feeds] = found
    return found


def envelope_keys(feeds: DataFrame) -> list[str]:
    """Distinct envelope keys of the feed configuration."""
    return _feed_values(feeds)[0]


def time_patterns(feeds: DataFrame) -> list[str]:
    """Distinct event time patterns of the feed configuration."""
    return _feed_values(feeds)[1]


def value_text(v: Column) -> Column:
    """A record value as text, with NaN and infinities unquoted.

    Parsed maps keep non-finite numbers as the reader wrote them ('"NaN"');
    rebuilding every map to fix that costs more than the parse, so values are
    fixed where they are read.
    """
    expr = None
    for quoted, plain in _QUOTED_NON_FINITE.items():
        expr = (F.when(v == F.lit(quoted), F.lit(plain)) if expr is None
                else expr.when(v == F.lit(quoted), F.lit(plain)))
    return expr.otherwise(v)


def record_value(record: Column, key: str | Column) -> Column:
    """The text of ``key`` in a parsed record (null when absent or JSON null)."""
    k = F.lit(key) if isinstance(key, str) else key
    return value_text(F.element_at(record, k))


def is_missing_value(raw: Column, key: Column) -> Column:
    """Null, absent or NaN, from the raw parsed value of ``key``.

    Outside the numeric fields NaN written as text is text like any other. An ordinary
    value is settled by the first condition, which looks it up once.
    """
    numeric = key.isin(*INTEGER_FIELDS, *DOUBLE_FIELDS)
    return F.coalesce(raw.isin('"NaN"', "NaN"), F.lit(True)) & (~raw.eqNullSafe("NaN") | numeric)


def normalised_record(record: Column) -> Column:
    """The record map with every value as ``value_text`` gives it."""
    return F.transform_values(record, lambda k, v: value_text(v))


# Up to this many payload ids that landed more than once are sent to every task.
REPEATED_BROADCAST_ROWS = 1_000_000


def landed_once(payloads: DataFrame) -> DataFrame:
    """``payloads`` without the copies of payloads that landed more than once.

    Copies are found from the ids alone. Where the rows come straight from files, one copy is
    picked by its file and position, so no body is moved; other rows are joined with the
    repeated ids, and only those that have copies are shuffled.
    """
    try:
        place = payloads.select("payload_id", F.struct("_metadata.file_path", "_metadata.row_index").alias("_place"))
        placed = payloads.select("*", F.struct("_metadata.file_path", "_metadata.row_index").alias("_place"))
    except AnalysisException:  # no rows of a file
        ids = payloads.groupBy("payload_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("payload_id")
        repeated = broadcast_if_small(ids, REPEATED_BROADCAST_ROWS)
        copies = payloads.join(repeated, "payload_id", "left_semi").dropDuplicates(["payload_id"])
        return payloads.join(repeated, "payload_id", "left_anti").unionByName(copies)
    kept = place.groupBy("payload_id").agg(F.min("_place").alias("_kept"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    return (placed.join(broadcast_if_small(kept, REPEATED_BROADCAST_ROWS), "payload_id", "left")
            .where(F.col("_kept").isNull() | (F.col("_place") == F.col("_kept"))).select(*payloads.columns))


def classify_payloads(payloads: DataFrame, feeds: DataFrame, keys: list[str] | None = None,
                      parse_partitions: int | None = None) -> DataFrame:
    """Parse every landed row and decide whether the load accepts it.

    Output: the payload columns except ``body``, plus the feed's ``envelope_key``,
    ``time_pattern`` and ``threshold``, ``reason`` (null when accepted, else
    'bad status', 'not json' or 'no envelope', the first that applies) and
    ``records``, the envelope array as ``array<map<string,string>>`` (null unless
    accepted). Values are text: strings decoded, numbers as decimal text, JSON
    null as a null value; absent keys are absent from the map. Read values with
    ``record_value``, which also unquotes NaN and infinities.

    Bodies are parsed where they land. ``parse_partitions`` deals the rows to so many
    partitions first, for a landing zone of few, large files.
    """
    keys = envelope_keys(feeds) if keys is None else keys
    # As the only element of an array, a body followed by more text, or by another
    # object, does not parse to exactly one object.
    body = T.StructType([T.StructField(k, T.ArrayType(RECORD_TYPE)) for k in keys] or [T.StructField("_", T.StringType())])
    parsed = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), T.ArrayType(body), {"allowNonNumericNumbers": "true"})
    cfg = feeds.select("feed_id", "envelope_key", "time_pattern", "threshold")
    if parse_partitions:
        payloads = payloads.repartition(parse_partitions)
    joined = payloads.join(cfg, "feed_id", "left").withColumn("_parsed", parsed)

    envelope = F.lit(None).cast(T.ArrayType(RECORD_TYPE))
    for k in keys:
        envelope = F.when(F.col("envelope_key") == F.lit(k), F.get("_parsed", F.lit(0)).getField(k)).otherwise(envelope)
    status_ok = F.col("status").isNull() | F.col("status").between(200, 299)
    is_object = F.coalesce((F.size("_parsed") == 1) & F.get("_parsed", F.lit(0)).isNotNull(), F.lit(False))
    reason = (F.when(~status_ok, F.lit(REASON_BAD_STATUS))
               .when(~is_object, F.lit(REASON_NOT_JSON))
               .when(F.col("_envelope").isNull(), F.lit(REASON_NO_ENVELOPE)))
    return (joined.withColumn("_envelope", envelope)
                  .withColumn("reason", reason)
                  .withColumn("records", F.when(F.col("reason").isNull(), F.col("_envelope")))
                  .drop("_parsed", "_envelope", "body"))


def payload_keys(records: Column) -> Column:
    """Union of the keys of all records of one payload."""
    return F.array_distinct(F.flatten(F.transform(
        records, lambda r: F.coalesce(F.map_keys(r), F.array().cast("array<string>")))))


def missing_keys(record: Column, keys: Column) -> Column:
    """Keys of the payload's union that ``record`` lacks or holds as null or NaN,
    plus utc_time when it is the empty string; sorted by byte order.

    Records mostly hold a value for each of their payload's keys, in the same order. These
    are told by comparing the two lists of keys; only the others have every key looked up.
    """
    none = F.array().cast("array<string>")
    event_time = F.element_at(record, F.lit("utc_time"))
    holds_all = (F.map_keys(record) == keys) & ~F.arrays_overlap(F.map_values(record), F.array(F.lit('"NaN"'), F.lit("NaN")))
    absent = F.filter(keys, lambda k: is_missing_value(F.element_at(record, k), k))
    empty_time = F.when(event_time == F.lit(""), F.array(F.lit("utc_time"))).otherwise(none)
    return F.when(holds_all & (event_time != F.lit("")), none).otherwise(F.array_sort(F.array_union(absent, empty_time)))


def explode_records(classified: DataFrame, keep: tuple[str, ...] = ("fetched_at", "time_pattern", "threshold"),
                    with_keys: bool = False, with_rejected: bool = False) -> DataFrame:
    """One row per record of an accepted payload: payload_id, feed_id, pos, record,
    ``missing`` (see ``missing_keys``) and the ``keep`` payload columns.

    ``missing`` is worked out inside each payload's array, before the explode, so
    the payload's key union never travels with every record. ``with_keys`` also
    keeps the union as ``payload_keys``; ``with_rejected`` adds one row without a
    position for each rejected payload.
    """
    # Rejected payloads have no records and go after the explode: a filter on the
    # reason would move below the parse and have every body parsed twice.
    acc = classified.withColumn("_keys", payload_keys(F.col("records")))
    items = F.transform(F.col("records"), lambda r: F.struct(r.alias("record"),
                                                               missing_keys(r, F.col("_keys")).alias("missing")))
    cols = ["payload_id", "feed_id", *keep] + (["_keys"] if with_keys else [])
    out = (acc.select(*cols, F.posexplode_outer(items).alias("pos", "_item"))
              .where("pos IS NOT NULL OR reason IS NOT NULL" if with_rejected else "pos IS NOT NULL")
              .select(*cols, F.col("pos").cast("int").alias("pos"),
                      F.col("_item.record").alias("record"), F.col("_item.missing").alias("missing")))
    return out.withColumnRenamed("_keys", "payload_keys") if with_keys else out


def whole_number(text: Column) -> Column:
    """A whole number of 64 bits, also when written with a fraction of zero; else null."""
    exact = text.try_cast("decimal(38,10)")
    return F.when(exact == F.floor(exact), exact).try_cast("bigint")


def typed_field(name: str, text: Column) -> Column:
    """The text of one of the nine known fields as its type.

    Integers and doubles accept quoted numbers; NaN and non-numeric text are null.
    Text fields are kept exactly as sent.
    """
    if name in INTEGER_FIELDS:
        return whole_number(text)
    if name in DOUBLE_FIELDS:
        number = text.try_cast("double")
        return F.when(~F.isnan(number), number)
    return text


def typed_fields(record: Column) -> dict[str, Column]:
    """The nine known fields of a record map, typed."""
    return {f: typed_field(f, record_value(record, f)) for f in FEED_FIELDS}


def with_typed_fields(records: DataFrame, record_col: str = "record") -> DataFrame:
    """``records`` with the typed fields, and ``unreadable`` for a load to fail on: the first
    numeric field that holds a value which is no number of its type, or null.

    ``unread_id`` is the text of an id that is no number, so that records with different
    unreadable ids, or with none, are not taken for one event.

    Each step refers to the columns of the one before, so every value is looked up and
    converted once, however often it is needed.
    """
    text = {f: F.col(f"_{f}") for f in FEED_FIELDS}
    raw = records.withColumns({f"_raw_{f}": F.element_at(record_col, F.lit(f)) for f in FEED_FIELDS})
    texts = raw.withColumns({f"_{f}": value_text(F.col(f"_raw_{f}")) for f in FEED_FIELDS})
    typed = texts.withColumns({"utc_time_text" if f == "utc_time" else f: typed_field(f, text[f]) for f in FEED_FIELDS})
    unreadable = [F.when(F.col(f).isNull() & (text[f] != "NaN"), F.lit(f)) for f in (*INTEGER_FIELDS, *DOUBLE_FIELDS)]
    return (typed.withColumns({"unreadable": F.coalesce(*unreadable),
                               "unread_id": F.when(F.col("id").isNull(), F.nullif(text["id"], F.lit("NaN")))})
                 .drop(*(c for f in FEED_FIELDS for c in (f"_raw_{f}", f"_{f}"))))
