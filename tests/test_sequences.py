"""Event sequences against a plain walk over all events, greatest first."""

import datetime as dt
import math
import random
from collections import Counter
from decimal import Decimal

from seisflow.operators.sequences import event_sequences, sequences
from seisflow.operators.stored import latest_rows
from seisflow.sources.tables import read_table

SCHEMA = ("id int, state_earthquake int, utc_time timestamp, reference string, magnitude decimal(5,2), scale_earthquake string, "
          "latitude decimal(8,4), longitude decimal(8,4), depth_earthquake decimal(8,2)")


def _plain(rows):
    """(id, mainshock_id, role, n_events) by the definition."""
    events = [(float(r["magnitude"]), -r["utc_time"].timestamp(), -r["id"], math.radians(r["latitude"]), math.radians(r["longitude"]))
              for r in rows if None not in (r["utc_time"], r["magnitude"], r["latitude"], r["longitude"])
              and abs(r["latitude"]) <= 90 and abs(r["longitude"]) <= 180]
    mains, out = [], []
    for event in sorted(events, reverse=True):
        owner = event
        for main in mains:  # the greatest comes first
            m, t, _, lat, lon = main
            h = math.sin((lat - event[3]) / 2) ** 2 + math.cos(lat) * math.cos(event[3]) * math.sin((lon - event[4]) / 2) ** 2
            days = 10 ** (0.5409 * m - 0.547) if m < 6.5 else 10 ** (0.032 * m + 2.7389)
            if 2 * 6371 * math.asin(math.sqrt(min(1, h))) <= 10 ** (0.1238 * m + 0.983) and abs(t - event[1]) <= 86400 * days:
                owner = main
                break
        else:
            mains.append(event)
        out.append((-event[2], -owner[2], "mainshock" if owner is event else "foreshock" if event[1] > owner[1] else "aftershock"))
    sizes = Counter(main for _, main, _ in out)
    return sorted((*row, sizes[row[1]]) for row in out)


def test_sequences_match_the_definition(spark):
    rng = random.Random(11)
    start = dt.datetime(2024, 1, 1)
    # Swarms on both sides of the date line, at a pole and elsewhere; magnitudes tie often.
    centres = [(-20, 179.95), (-20, -179.95), (89.9, 0), (-33, -71), (-33.5, -71.5)]
    rows = []
    for i in range(700):
        lat, lon = rng.choice(centres)
        lat, lon = min(90, lat + rng.gauss(0, 0.3)), (lon + rng.gauss(0, 0.3) + 180) % 360 - 180
        if lat > 89:
            lon = rng.uniform(-180, 180)
        size = rng.choice([-4.5, 0, 6.49, 6.5, 7.9]) if i % 50 == 0 else round(rng.expovariate(1) + 1, 1)
        rows.append((i - 5, 1, start + dt.timedelta(hours=rng.randrange(3000)), None, Decimal(str(size)), "Ml", Decimal(f"{lat:.4f}"), Decimal(f"{lon:.4f}"), None))
    odd = [(1000, 1, None, None, Decimal(5), "Ml", Decimal(1), Decimal(1), None), (1001, 1, start, None, None, "Ml", Decimal(1), Decimal(1), None),
           (1002, 1, start, None, Decimal(5), "Ml", Decimal(91), Decimal(1), None), (1003, 1, start, None, Decimal(5), "Ml", Decimal(1), None, None)]
    table = spark.createDataFrame([*rows, *odd, rows[0]], SCHEMA)
    got = sorted(tuple(r) for r in sequences(table).collect())
    assert got == _plain(latest_rows(table).collect())
    assert {r[2] for r in got} == {"mainshock", "foreshock", "aftershock"} and len(got) == 700
    assert sequences(table.where("false")).count() == 0


def test_stored_events(spark, sf001):
    want = _plain(latest_rows(read_table(spark, sf001, "earthquake")).collect())
    assert sorted(tuple(r) for r in event_sequences(spark, sf001).collect()) == want
