"""Conversion of clean feed rows to the stored table's types, with validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seisflow.config import STORED_NAMES, VARCHAR_LIMITS


def decimal_from_text(value: Column, precision: int, scale: int) -> Column:
    """Round a double half up from its shortest decimal text (1.005 -> 1.01).

    Null when the rounded value does not fit the precision.
    """
    return _try_decimal(value.cast("double").cast("string"), precision, scale)


def _try_decimal(text: Column, precision: int, scale: int) -> Column:
    return text.try_cast(f"decimal({precision},{scale})")


def conform_columns(df: DataFrame) -> DataFrame:
    """Add the stored columns (typed) and ``error``, the first check a row fails.

    Input columns: id, state, utc_time (timestamp), reference, magnitude, scale,
    latitude, longitude, depth under their feed names. Failing values are null in
    the typed columns. Checks, in order: the field named in an ``unreadable`` column, id and state within 32 bits, rounded
    magnitude, latitude, longitude and depth within their decimals, reference and
    scale within their byte limits.
    """
    id_int = F.col("id").try_cast("int")
    state_int = F.col("state").try_cast("int")
    mag = decimal_from_text(F.col("magnitude"), 5, 2)
    lat = decimal_from_text(F.col("latitude"), 8, 4)
    lon = decimal_from_text(F.col("longitude"), 8, 4)
    dep = decimal_from_text(F.col("depth"), 8, 2)
    ref_long = F.octet_length("reference") > VARCHAR_LIMITS["reference_bytes"]
    scale_long = F.octet_length("scale") > VARCHAR_LIMITS["scale_bytes"]
    checks = [
        (id_int.isNull(), "id out of range"),
        (F.col("state").isNotNull() & state_int.isNull(), "state out of range"),
        (F.col("magnitude").isNotNull() & mag.isNull(), "magnitude overflow"),
        (F.col("latitude").isNotNull() & lat.isNull(), "latitude overflow"),
        (F.col("longitude").isNotNull() & lon.isNull(), "longitude overflow"),
        (F.col("depth").isNotNull() & dep.isNull(), "depth overflow"),
        (F.coalesce(ref_long, F.lit(False)), "reference too long"),
        (F.coalesce(scale_long, F.lit(False)), "scale too long"),
    ]
    error = None
    if "unreadable" in df.columns:
        error = F.when(F.col("unreadable").isNotNull(), F.concat(F.lit("unreadable "), F.col("unreadable")))
    for cond, msg in checks:
        error = F.when(cond, F.lit(msg)) if error is None else error.when(cond, F.lit(msg))
    return df.withColumns({
        "_id": id_int,
        STORED_NAMES["state"]: state_int,
        "_magnitude": mag,
        "_latitude": lat,
        "_longitude": lon,
        STORED_NAMES["depth"]: dep,
        STORED_NAMES["scale"]: F.when(~F.coalesce(scale_long, F.lit(False)), F.col("scale")),
        "_reference": F.when(~F.coalesce(ref_long, F.lit(False)), F.col("reference")),
        "error": error,
    })


def conformed(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows in the stored names and types plus ``error``, and any ``keep`` columns.

    ``keep`` may name input columns (such as the unrounded magnitude or the feed
    order columns) to carry along under their input names.
    """
    kept = [F.col(k).alias(f"_keep_{k}") for k in keep]
    out = conform_columns(df.select("*", *kept))
    return out.select(
        F.col("_id").alias("id"),
        "state_earthquake",
        "utc_time",
        F.col("_reference").alias("reference"),
        F.col("_magnitude").alias("magnitude"),
        "scale_earthquake",
        F.col("_latitude").alias("latitude"),
        F.col("_longitude").alias("longitude"),
        "depth_earthquake",
        "error",
        *[F.col(f"_keep_{k}").alias(k) for k in keep],
    )


