"""Polled feeds as a Spark data source, for single polls and for streams.

    spark.dataSource.register(PolledFeeds)
    spark.read.format("polled_feeds").option("addresses", folder).load()
    spark.readStream.format("polled_feeds").option("addresses", folder).load()

``addresses`` names a folder of Parquet files (see ``write_addresses``). Each file is one
partition: its addresses are polled by one task, and no list of addresses passes through
the Spark driver.

Polls are numbered in rounds. A single poll takes the round given as ``round`` (default 1). In
a stream a round begins every ``interval_s`` seconds (default 60) after the time ``since`` (UNIX
seconds, default 0); ``last_round`` ends it. The number of the last round read is the
stream's offset, so a restarted stream goes on with the next one. An address without a round
of its own is asked once per micro-batch, for its latest round: what it would have answered
in rounds missed during a stop is unknown. An address with a round is asked in that one.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from seisflow.sources.fetch import answer

ANSWER_SCHEMA = "feed_id long, round int, url string, status int, fetched_at timestamp, body string, error string"
_ARROW_SCHEMA = pa.schema([("feed_id", pa.int64()), ("round", pa.int32()), ("url", pa.string()), ("status", pa.int32()),
                           ("fetched_at", pa.timestamp("us", "UTC")), ("body", pa.string()), ("error", pa.string())])

# Answers are handed to Spark as soon as their texts hold so many characters, however many are due.
BATCH_CHARS = 4_000_000
# Addresses are read so many at a time, through a buffer of so many bytes.
ADDRESSES_READ, BUFFER_BYTES = 100, 1_000_000


def write_addresses(addresses: DataFrame, folder: str, groups: int) -> None:
    """Write addresses (feed_id, url and, for those with a round of their own, round) as ``groups`` files."""
    own_round = F.col("round") if "round" in addresses.columns else F.lit(None)
    addresses.select(F.col("feed_id").cast("long"), "url", own_round.cast("int").alias("round")).repartition(groups).write.parquet(folder)


def _opened(uri: str) -> tuple[fs.FileSystem, str]:
    """The store and the path in it of a URI, or of an absolute local path."""
    return fs.FileSystem.from_uri(uri.removeprefix("file:") if uri.startswith("file:/") and not uri.startswith("file://") else uri)


class _Group(InputPartition):
    def __init__(self, file: str, after: int, upto: int):
        self.file, self.after, self.upto = file, after, upto


class _Polls:
    """What single polls and streams share: the groups of addresses, and how one is polled."""

    def __init__(self, options: dict[str, str]):
        self.folder = options["addresses"]
        self.timeout_s = float(options.get("timeout_s", "10"))

    def groups(self, after: int, upto: int) -> list[_Group]:
        store, path = _opened(self.folder)
        found = store.get_file_info(fs.FileSelector(path))
        return [_Group(file.path, after, upto) for file in found if file.base_name.endswith(".parquet")]

    def read(self, group: _Group) -> Iterator[pa.RecordBatch]:
        rows, chars = [], 0
        for row in self._answers(group):
            rows.append(row)
            chars += len(row[2] or "") + len(row[5])
            if chars >= BATCH_CHARS:
                yield _batch(rows)
                rows, chars = [], 0
        if rows:
            yield _batch(rows)

    def _answers(self, group: _Group) -> Iterator[tuple]:
        store, _ = _opened(self.folder)
        addresses = pq.ParquetFile(store.open_input_file(group.file), buffer_size=BUFFER_BYTES)
        for batch in addresses.iter_batches(ADDRESSES_READ):
            for feed_id, url, own_round in zip(*(batch[name].to_pylist() for name in ("feed_id", "url", "round"))):
                if own_round is None or group.after < own_round <= group.upto:
                    fetched = dt.datetime.now(dt.timezone.utc)
                    yield feed_id, own_round or group.upto, url, *_placed(answer(url, self.timeout_s), fetched)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(zip(*rows), _ARROW_SCHEMA)], schema=_ARROW_SCHEMA)


def _placed(found: tuple, fetched: dt.datetime) -> tuple:
    status, body, error = found
    return status, fetched, body, error


class _Single(_Polls, DataSourceReader):
    def __init__(self, options: dict[str, str]):
        super().__init__(options)
        self.round = int(options.get("round", "1"))

    def partitions(self) -> list[_Group]:
        return self.groups(self.round - 1, self.round)


class _Rounds(_Polls, DataSourceStreamReader):
    def __init__(self, options: dict[str, str]):
        super().__init__(options)
        self.interval_s, self.since = float(options.get("interval_s", "60")), float(options.get("since", "0"))
        self.last = int(options["last_round"]) if "last_round" in options else None

    def initialOffset(self) -> dict:
        return {"round": 0}

    def latestOffset(self) -> dict:
        begun = int((time.time() - self.since) // self.interval_s) + 1
        return {"round": begun if self.last is None else min(begun, self.last)}

    def partitions(self, start: dict, end: dict) -> list[_Group]:
        return self.groups(start["round"], end["round"]) if start["round"] < end["round"] else []


class PolledFeeds(DataSource):
    @classmethod
    def name(cls) -> str:
        return "polled_feeds"

    def schema(self) -> str:
        return ANSWER_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return _Single(self.options)

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _Rounds(self.options)
