"""A plain-Python model of the load rules, used as a brute-force reference.

It reads the landed tables with pyarrow, parses bodies with the standard json
module and applies the rules record by record, with no Spark involved. It is
meant for small inputs only.
"""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

KNOWN = ("id", "state", "utc_time", "reference", "magnitude", "scale", "latitude", "longitude", "depth")
UTC = dt.timezone.utc


def read(sf_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{sf_dir}/{name}.parquet").to_pylist()


def naive_utc(ts):
    if ts is None:
        return None
    return ts.astimezone(UTC).replace(tzinfo=None) if ts.tzinfo else ts


def text_of(v):
    """A JSON value as text: strings kept, numbers as their text, NaN as 'NaN'."""
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (int, float, str)):
        return str(v) if not isinstance(v, float) else repr(v)
    return json.dumps(v)


def classify(row: dict, feed: dict | None):
    status = row["status"]
    if status is not None and not 200 <= status <= 299:
        return "bad status", None
    try:
        obj = json.loads(row["body"])
    except (ValueError, TypeError):
        return "not json", None
    if not isinstance(obj, dict):
        return "not json", None
    key = feed["envelope_key"] if feed else None
    arr = obj.get(key) if key is not None else None
    if not isinstance(arr, list) or any(e is not None and not isinstance(e, dict) for e in arr):
        return "no envelope", None
    return None, arr


def is_missing(v) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v)) or v == "NaN"


def to_int(v):
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    try:
        return int(str(v))
    except ValueError:
        return None


def to_float(v):
    if v is None or isinstance(v, bool):
        return None
    try:
        f = float(v)
    except (TypeError, ValueError):
        return None
    return None if math.isnan(f) else f


def parse_time(text):
    if text is None or text == "":
        return None
    return dt.datetime.strptime(text, "%Y/%m/%d %H:%M:%S")


def dec(x, scale):
    if x is None:
        return None
    try:
        return Decimal(repr(float(x))).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None


class Landing:
    """Accepted records of the landing zone, one per (payload_id, pos)."""

    def __init__(self, sf_dir: str | None = None, tables: dict | None = None):
        def table(name):
            return tables[name] if tables is not None else read(sf_dir, name)
        self.feeds = {f["feed_id"]: f for f in table("feeds")}
        self.stored = table("earthquake")
        self.payloads = {}
        self.copies = defaultdict(int)
        for p in table("feed_payloads"):
            self.copies[p["payload_id"]] += 1
            self.payloads.setdefault(p["payload_id"], p)
        self.reason = {}
        self.records = []  # dicts: payload_id, feed_id, pos, rec, keys
        for pid in sorted(self.payloads):
            p = self.payloads[pid]
            reason, arr = classify(p, self.feeds.get(p["feed_id"]))
            self.reason[pid] = reason
            if reason is not None:
                continue
            keys = set()
            for e in arr:
                keys |= set(e or {})
            for pos, e in enumerate(arr):
                self.records.append({"payload_id": pid, "feed_id": p["feed_id"], "pos": pos,
                                     "rec": e or {}, "keys": keys, "fetched_at": p["fetched_at"]})
        for r in self.records:
            rec = r["rec"]
            r["id"] = to_int(rec.get("id"))
            r["missing"] = sorted({k for k in r["keys"] if is_missing(rec.get(k))}
                                  | ({"utc_time"} if rec.get("utc_time") == "" else set()))
            r["complete"] = not r["missing"]

    def mark(self):
        times = [naive_utc(r["utc_time"]) for r in self.stored if r["utc_time"] is not None]
        return max(times) if times else None

    def winners(self, records=None):
        out = {}
        for r in records if records is not None else self.records:
            out.setdefault(r["id"], r)
        return out

    def typed(self, r):
        rec = r["rec"]
        return {"id": r["id"], "state": to_int(rec.get("state")), "utc_time": parse_time(rec.get("utc_time")),
                "reference": rec.get("reference"), "magnitude": to_float(rec.get("magnitude")),
                "scale": rec.get("scale"), "latitude": to_float(rec.get("latitude")),
                "longitude": to_float(rec.get("longitude")), "depth": to_float(rec.get("depth"))}

    def stored_row(self, t):
        return (t["id"], t["state"], t["utc_time"], t["reference"], dec(t["magnitude"], 2), t["scale"],
                dec(t["latitude"], 4), dec(t["longitude"], 4), dec(t["depth"], 2))

    def new_rows(self, records=None, mark=None):
        rows = []
        for r in self.winners(records).values():
            if not r["complete"]:
                continue
            t = self.typed(r)
            if mark is None or t["utc_time"] > mark:
                rows.append((r, t))
        return rows

    def load(self):
        return [self.stored_row(t) for _, t in self.new_rows(mark=self.mark())]

    def grouped_load(self, group_of):
        """Loads per group in group order, each with the mark left by the groups before."""
        mark = self.mark()
        groups = defaultdict(list)
        for r in self.records:
            groups[group_of(r)].append(r)
        out = []
        for g in sorted(groups):
            rows = self.new_rows(groups[g], mark)
            for _, t in rows:
                out.append((g, self.stored_row(t)))
                mark = t["utc_time"] if mark is None else max(mark, t["utc_time"])
        return out

    def outcomes(self):
        mark = self.mark()
        seen = set()
        out = {}
        for r in self.records:
            key = (r["payload_id"], r["pos"])
            if r["id"] in seen:
                outcome = "duplicate"
            elif not r["complete"]:
                outcome = "incomplete"
            else:
                t = self.typed(r)
                outcome = "new" if mark is None or t["utc_time"] > mark else "old"
            seen.add(r["id"])
            thr = self.feeds[r["feed_id"]]["threshold"]
            mag = to_float(r["rec"].get("magnitude"))
            out[key] = (r["id"], outcome, outcome == "new" and mag is not None and mag > thr)
        return out

    def alert_bodies(self, rows_with_records):
        bodies = defaultdict(str)
        counts = defaultdict(int)
        for r, t in sorted(rows_with_records, key=lambda x: (x[0]["payload_id"], x[0]["pos"])):
            thr = self.feeds[r["feed_id"]]["threshold"]
            if t["magnitude"] is not None and t["magnitude"] > thr:
                bodies[r["feed_id"]] += (f"Fecha: {t['utc_time']:%Y-%m-%d %H:%M:%S} UTC, Lugar: {t['reference']}, "
                                         f"Magnitud: {t['magnitude']!r} grados escala richter\n")
                counts[r["feed_id"]] += 1
        return {f: (counts[f], b) for f, b in bodies.items()}
