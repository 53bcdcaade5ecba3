"""Per-load progress markers, so a stopped load can be finished exactly once.

A load is claimed before it appends, so that of two runs with the same id one goes on and
the other fails. Claims are numbered, and the latest counts: a run that takes over from a
dead one adds the next number, and should the old run wake up, it finds itself replaced.

Each step of a load writes one small marker file ``<state>/log/<load>/<part>.<step>``
holding the mark the load used and, for a staged load, the folder of its staged
rows. Creating a file is atomic, and markers are only ever added, never rewritten.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import SparkSession

from seisflow.sinks import files

STAGED = "staged"
APPENDING = "appending"
DONE = "done"
FAILED = "failed"

CLAIM = "claim"
RELEASED = "released"

_UNSAFE = re.compile(r"[^A-Za-z0-9_.=-]")


class LoadClaimed(RuntimeError):
    """Another run works on the same load, or has taken it over."""


def safe_name(text: str) -> str:
    """A load or part id as a file name: readable, and different for different ids."""
    return _UNSAFE.sub(lambda found: "".join(f"~{byte:02x}" for byte in found[0].encode()), text)


class LoadLog:
    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.root = f"{state_dir}/log"

    def _dir(self, load_id: str) -> str:
        return f"{self.root}/{safe_name(load_id)}"

    def record(self, load_id: str, part: str, step: str, mark_micros: int | None,
               **details: str) -> None:
        files.create_text(self.spark, f"{self._dir(load_id)}/{safe_name(part)}.{step}",
                          json.dumps({"mark": mark_micros, **details}))

    def steps(self, load_id: str) -> dict[str, set[str]]:
        """part -> steps recorded for it."""
        out: dict[str, set[str]] = {}
        for name in files.list_names(self.spark, self._dir(load_id)):
            part, _, step = name.rpartition(".")
            out.setdefault(part, set()).add(step)
        return out

    def details(self, load_id: str, part: str, step: str = STAGED) -> dict:
        return json.loads(files.read_text(self.spark, f"{self._dir(load_id)}/{safe_name(part)}.{step}"))

    def mark(self, load_id: str, part: str, step: str = STAGED) -> int | None:
        return self.details(load_id, part, step)["mark"]

    def _claims(self, load_id: str) -> tuple[int, bool]:
        """The number of the latest claim (0 if there is none), and whether it was given back."""
        names = [n.split(".") for n in files.list_names(self.spark, f"{self._dir(load_id)}.claims")]
        last = max((int(number) for number, _ in names), default=0)
        return last, [str(last), RELEASED] in names

    def claim(self, load_id: str, take_over: bool = False) -> int:
        """Claim a load for this run; the number of the claim.

        Fails while another run holds it, unless that one is known to be dead and
        ``take_over`` is set.
        """
        last, released = self._claims(load_id)
        if last and not released and not take_over:
            raise LoadClaimed(f"load {load_id} is claimed by another run; if that run is dead, take the load over")
        if not files.create_text(self.spark, f"{self._dir(load_id)}.claims/{last + 1}.{CLAIM}", ""):
            raise LoadClaimed(f"load {load_id} was claimed by another run at the same time")
        return last + 1

    def check_claim(self, load_id: str, number: int) -> None:
        """Fail if another run has taken the load over."""
        if self._claims(load_id)[0] != number:
            raise LoadClaimed(f"load {load_id} was taken over by another run")

    def release(self, load_id: str, number: int) -> None:
        files.create_text(self.spark, f"{self._dir(load_id)}.claims/{number}.{RELEASED}", "")
