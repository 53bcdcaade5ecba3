"""Mainshocks, and the foreshocks and aftershocks that belong to them.

An event reaches others up to a distance and a time that grow with its magnitude. An
event that no greater mainshock reaches is a mainshock itself; any other belongs to the
greatest mainshock that reaches it.

Dense swarms reach each other in too many pairs to list, so events are never compared
pair by pair. They are laid on grids of space and time, one per step of magnitude, with
cells so wide that an event reaches into 16 of them at most. Each round finds the
greatest open event of every cell. An event that is the greatest wherever it could be
reached from is a mainshock, and what it reaches is settled. Mainshocks of like
magnitude keep a distance, so a cell holds few of them however many events it has.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seisflow.operators.stored import latest_rows
from seisflow.session import new_work_dir, prepare_session
from seisflow.sources.tables import read_table

EARTH_RADIUS_KM = 6371.0
DAY_MICROS = 86_400_000_000
GREAT_MAGNITUDE = 6.5  # the reach in time grows more slowly from here on
LEAST_STEP = -3  # weaker events share the grid of this magnitude
CELL = ["step", "cell_x", "cell_y", "cell_z", "cell_t"]


def _power(exponent: Column) -> Column:
    return F.pow(F.lit(10.0), exponent)


def reach_km(magnitude: Column) -> Column:
    return _power(0.1238 * magnitude + 0.983)


def _reach_days_below(magnitude: Column) -> Column:
    return _power(0.5409 * magnitude - 0.547)


def _reach_days_from(magnitude: Column) -> Column:
    return _power(0.032 * magnitude + 2.7389)


def reach_days(magnitude: Column) -> Column:
    return F.when(magnitude < GREAT_MAGNITUDE, _reach_days_below(magnitude)).otherwise(_reach_days_from(magnitude))


def placed_events(table: DataFrame) -> DataFrame:
    """The latest version of every event with a time, a magnitude and a valid place.

    ``rank`` orders events by greatness: magnitude, then the earlier time, then the smaller id.
    """
    known = latest_rows(table).where("utc_time IS NOT NULL AND magnitude IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180")
    rows = known.select(
        "id", F.col("magnitude").cast("double").alias("size"), F.unix_micros("utc_time").alias("at"),
        F.radians(F.col("latitude").cast("double")).alias("lat"), F.radians(F.col("longitude").cast("double")).alias("lon"))
    return rows.select(
        "*", F.struct("size", (-F.col("at")).alias("earlier"), (-F.col("id").cast("long")).alias("smaller")).alias("rank"),
        F.greatest(F.floor("size"), F.lit(LEAST_STEP)).cast("int").alias("own_step"),
        (EARTH_RADIUS_KM * F.cos("lat") * F.cos("lon")).alias("x"), (EARTH_RADIUS_KM * F.cos("lat") * F.sin("lon")).alias("y"),
        (EARTH_RADIUS_KM * F.sin("lat")).alias("z"))


def _widths(step: Column) -> dict[str, Column]:
    """Width of a grid's cells along each axis: twice the farthest reach of its events."""
    above = step + F.lit(1.0)
    space = 2 * reach_km(above)
    days = F.greatest(_reach_days_below(F.least(above, F.lit(GREAT_MAGNITUDE))), F.when(above > GREAT_MAGNITUDE, _reach_days_from(above)))
    return {"x": space, "y": space, "z": space, "at": 2 * DAY_MICROS * days}


def cells_reached(events: DataFrame) -> DataFrame:
    """``events`` once for every cell of their own grid that they may reach into."""
    # A straight line is never longer than the way along the surface, so a box of the reach holds all that is reached.
    space, time = reach_km(F.col("size")) * (1 + 1e-9), reach_days(F.col("size")) * (DAY_MICROS * (1 + 1e-9))
    out = events.withColumn("step", F.col("own_step"))
    for (axis, width), cell in zip(_widths(F.col("step")).items(), CELL[1:]):
        reach = time if axis == "at" else space
        out = out.withColumn(cell, F.explode(F.sequence(F.floor((F.col(axis) - reach) / width), F.floor((F.col(axis) + reach) / width))))
    return out


def cells_within(events: DataFrame, steps: list[int]) -> DataFrame:
    """``events`` once for every grid whose events could be greater, with the cell they lie in."""
    grids = F.filter(F.array(*map(F.lit, steps)), lambda step: step >= F.col("own_step"))
    out = events.withColumn("step", F.explode(grids))
    return out.withColumns({cell: F.floor(F.col(axis) / width) for (axis, width), cell in zip(_widths(F.col("step")).items(), CELL[1:])})


def reached_by(events: DataFrame, mainshocks: DataFrame, steps: list[int]) -> DataFrame:
    """(id, mainshock): the rank of the greatest of the greater ``mainshocks`` that reach each event, where any does."""
    sources = cells_reached(mainshocks).select(*CELL, *(F.col(c).alias(f"main_{c}") for c in ("rank", "size", "at", "lat", "lon")))
    half = F.pow(F.sin((F.col("lat") - F.col("main_lat")) / 2), 2) + F.cos("lat") * F.cos("main_lat") * F.pow(F.sin((F.col("lon") - F.col("main_lon")) / 2), 2)
    distance = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))
    near = (distance <= reach_km(F.col("main_size"))) & (F.abs(F.col("at") - F.col("main_at")) <= reach_days(F.col("main_size")) * DAY_MICROS)
    return (cells_within(events, steps).join(sources, CELL).where((F.col("main_rank") > F.col("rank")) & near)
            .groupBy("id").agg(F.max("main_rank").alias("mainshock")))


def _written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` from the shared folder, so that no round computes the ones before it again."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sequences(table: DataFrame) -> DataFrame:
    """id, mainshock_id, role and n_events (of the mainshock's whole sequence) of every placed event.

    Events without a time, a magnitude or a valid place take no part; an empty table gives an
    empty result. Rounds go on until every event is settled, and each settles at least the
    greatest open event of every region. They are few unless strength falls steadily from
    neighbour to neighbour over long chains.
    """
    events = _written(placed_events(table), "placed-events")
    steps = sorted(r["own_step"] for r in events.select("own_step").distinct().collect())  # whole magnitudes: a handful
    left, found = events, []
    while not left.isEmpty():
        greatest = cells_reached(left).groupBy(*CELL).agg(F.max("rank").alias("greatest"))
        rivals = cells_within(left, steps).join(greatest, CELL).groupBy("id").agg(F.max("greatest").alias("greatest"))
        found.append(_written(left.join(rivals, "id").where(F.col("rank") == F.col("greatest")).drop("greatest"), "mainshocks"))
        settled = found[-1].select("id").unionByName(reached_by(left, found[-1], steps).select("id"))
        left = _written(left.join(settled, "id", "left_anti"), "open-events")
    mainshocks = reduce(DataFrame.unionByName, found, events.limit(0))
    owned = events.join(reached_by(events, mainshocks, steps), "id", "left").withColumn("mainshock", F.coalesce("mainshock", "rank"))
    role = (F.when(F.col("mainshock") == F.col("rank"), "mainshock").when(F.col("at") < -F.col("mainshock.earlier"), "foreshock").otherwise("aftershock"))
    rows = _written(owned.select("id", (-F.col("mainshock.smaller")).cast("int").alias("mainshock_id"), role.alias("role")), "sequences")
    return rows.join(rows.groupBy("mainshock_id").agg(F.count("*").alias("n_events")), "mainshock_id").select("id", "mainshock_id", "role", "n_events")


def event_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored earthquakes as mainshocks, foreshocks and aftershocks, for studies of activity rates."""
    prepare_session(spark)
    return sequences(read_table(spark, base_dir, "earthquake"))
