"""Token ids in binary files of patched frame-of-reference blocks.

A file holds the ids of many documents, one after the other, cut into blocks of
BLOCK_IDS. A block stores its smallest id and, for every id, how far it lies above
that, in as many bits as the FITTING_SHARE percentile needs. The few ids that need
more are patched in from a list of exceptions. The footer says where every block
starts, so any range of ids can be read without decoding what lies before it.

Layout, little-endian: MAGIC; per block its smallest id (4 bytes), width in bits and
number of exceptions (1 byte each), the packed differences, the exceptions' positions
(1 byte each) and differences (4 bytes each); in the footer the block starts (8 bytes
each, and the end of the last block), per document its id, number of ids and whether it
has an id at all (8, 8 and 1 bytes), and TRAILER.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seisflow.llm.common import prepare_batches, read_documents, staged, text_hash
from seisflow.llm.packing import END_ID, tokenizer_of
from seisflow.session import new_work_dir

MAGIC = b"TOKENS01"
BLOCK_IDS = 256
FITTING_SHARE = 0.9  # of a block's ids fit its width; the others are exceptions
HEAD_BYTES = 6
TRAILER = struct.Struct("<QQQ8s")  # documents, ids, start of the footer, MAGIC
BLOCKS_AT_ONCE = 4096  # decoded together when a file is read from end to end


def encode_blocks(ids: np.ndarray) -> list[bytes]:
    """Full blocks, one of each row of ``ids`` (BLOCK_IDS unsigned 32-bit numbers)."""
    least = ids.min(1)
    above = (ids - least[:, None]).astype("<u4")
    fitting = int(np.ceil(FITTING_SHARE * BLOCK_IDS)) - 1
    widths = np.frexp(np.partition(above, fitting, axis=1)[:, fitting].astype(np.float64))[1].astype(np.int64)
    bits = np.unpackbits(above.view(np.uint8).reshape(-1, BLOCK_IDS, 4), axis=2, bitorder="little")
    packed = [b""] * len(ids)
    for width in np.unique(widths[widths > 0]).tolist():
        rows = np.flatnonzero(widths == width)
        for row, found in zip(rows.tolist(), np.packbits(bits[rows, :, :width].reshape(len(rows), -1), axis=1, bitorder="little")):
            packed[row] = found.tobytes()
    block, place = np.nonzero(above.astype(np.int64) >> widths[:, None])
    counts = np.bincount(block, minlength=len(ids))
    places, patches = place.astype(np.uint8).tobytes(), above[block, place].tobytes()
    out, at = [], 0
    for low, width, n, body in zip(least.tolist(), widths.tolist(), counts.tolist(), packed):
        out.append(struct.pack("<IBB", low, width, n) + body + places[at:at + n] + patches[4 * at:4 * (at + n)])
        at += n
    return out


def decode_blocks(data: bytes, starts: np.ndarray) -> np.ndarray:
    """The ids of the blocks that start at ``starts`` in ``data``, one row a block."""
    raw = np.frombuffer(data, np.uint8)
    head = raw[starts[:, None] + np.arange(HEAD_BYTES)]
    widths, counts = head[:, 4].astype(np.int64), head[:, 5].astype(np.int64)
    above = np.zeros((len(starts), BLOCK_IDS), "<u4")
    for width in np.unique(widths[widths > 0]).tolist():
        rows = np.flatnonzero(widths == width)
        packed = raw[starts[rows][:, None] + HEAD_BYTES + np.arange(BLOCK_IDS * width // 8)]
        bits = np.zeros((len(rows), BLOCK_IDS, 32), np.uint8)
        bits[:, :, :width] = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(rows), BLOCK_IDS, width)
        above[rows] = np.packbits(bits, axis=2, bitorder="little").view("<u4")[:, :, 0]
    block = np.repeat(np.arange(len(starts)), counts)
    nth = np.arange(len(block)) - np.repeat(np.cumsum(counts) - counts, counts)
    lists = starts + HEAD_BYTES + BLOCK_IDS * widths // 8
    values = (lists + counts)[block] + 4 * nth
    above[block, raw[lists[block] + nth]] = raw[values[:, None] + np.arange(4)].view("<u4")[:, 0]
    return above + head[:, :4].copy().view("<u4")


def opened(uri: str) -> tuple[fs.FileSystem, str]:
    """The store and the path in it of a URI, or of an absolute local path."""
    return fs.FileSystem.from_uri(uri.replace("file:/", "/", 1) if uri.startswith("file:/") and not uri.startswith("file://") else uri)


class TokenWriter:
    """Writes documents to one file, holding no more than a block of ids and the footer."""

    def __init__(self, uri: str):
        store, path = opened(uri)
        store.create_dir(path.rsplit("/", 1)[0], recursive=True)
        self.out = store.open_output_stream(path)
        self.out.write(MAGIC)
        self.at, self.starts = len(MAGIC), []
        self.documents: list[int | None] = []
        self.lengths: list[int] = []
        self.rest = np.empty(0, np.uint32)

    def _write(self, ids: np.ndarray) -> None:
        for block in encode_blocks(ids.reshape(-1, BLOCK_IDS)):
            self.starts.append(self.at)
            self.at += self.out.write(block)

    def add(self, documents: list[int | None], ids: list[np.ndarray]) -> None:
        self.documents += documents
        self.lengths += map(len, ids)
        held = np.concatenate([self.rest, *ids])
        full = len(held) - len(held) % BLOCK_IDS
        for at in range(0, full, BLOCKS_AT_ONCE * BLOCK_IDS):
            self._write(held[at:min(full, at + BLOCKS_AT_ONCE * BLOCK_IDS)])
        self.rest = held[full:].copy()

    def close(self) -> int:
        """Write what is left and the footer; the number of ids in the file."""
        if len(self.rest):
            self._write(np.pad(self.rest, (0, BLOCK_IDS - len(self.rest)), mode="edge"))
        total = sum(self.lengths)
        self.out.write(np.array([*self.starts, self.at], "<i8").tobytes())
        self.out.write(np.array([x or 0 for x in self.documents], "<i8").tobytes())
        self.out.write(np.array(self.lengths, "<i8").tobytes())
        self.out.write(bytes(x is not None for x in self.documents))
        self.out.write(TRAILER.pack(len(self.documents), total, self.at, MAGIC))
        self.out.close()
        return total


class TokenFile:
    """Reads a file of token ids: any range of it, or all documents in order."""

    def __init__(self, uri: str):
        store, path = opened(uri)
        self.data = store.open_input_file(path)
        size = self.data.size()
        trailer = self._read(size - TRAILER.size, TRAILER.size) if size > TRAILER.size else b""
        if not trailer.endswith(MAGIC):
            raise ValueError(f"{uri} is no file of token ids, or not a whole one")
        n, self.n_ids, footer, _ = TRAILER.unpack(trailer)
        blocks = -(-self.n_ids // BLOCK_IDS)
        raw = self._read(footer, size - TRAILER.size - footer)
        self.starts = np.frombuffer(raw, "<i8", blocks + 1)
        ids, self.lengths = np.frombuffer(raw, "<i8", 2 * n, 8 * (blocks + 1)).reshape(2, n)
        self.documents = [x if known else None for x, known in zip(ids.tolist(), raw[len(raw) - n:])]

    def _read(self, at: int, n: int) -> bytes:
        self.data.seek(at)
        return self.data.read(n)

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids from ``start`` to ``end`` (exclusive), decoding only the blocks that hold them."""
        if not 0 <= start <= end <= self.n_ids:
            raise IndexError(f"ids {start} to {end} of {self.n_ids}")
        first, last = start // BLOCK_IDS, -(-end // BLOCK_IDS)
        if first >= last:
            return np.empty(0, np.uint32)
        base, stop = int(self.starts[first]), int(self.starts[last])
        found = decode_blocks(self._read(base, stop - base), self.starts[first:last] - base).reshape(-1)
        return found[start - first * BLOCK_IDS:end - first * BLOCK_IDS]

    def checksums(self) -> Iterator[tuple[int | None, int, int, int]]:
        """(document, start, number of ids, crc32 of them as unsigned 32-bit numbers) in file order."""
        step = BLOCKS_AT_ONCE * BLOCK_IDS
        window, base, start = np.empty(0, "<u4"), 0, 0
        for document, length in zip(self.documents, self.lengths.tolist()):
            crc, at, end = 0, start, start + length
            while at < end:
                if at >= base + len(window):
                    base = at - at % step
                    window = self.ids(base, min(self.n_ids, base + step)).astype("<u4", copy=False)
                upto = min(end, base + len(window))
                crc = zlib.crc32(window[at - base:upto - base].tobytes(), crc)
                at = upto
            yield document, start, length, crc
            start = end


class Written(NamedTuple):
    """Files of token ids: their folder, and one row a file (file, part, n_documents, n_ids)."""

    path: str
    files: DataFrame


def write_tokens(documents: DataFrame, tokenizer_path: str, path: str, end_id: int = END_ID) -> Written:
    """Encode every text of ``documents`` and write the ids to files under ``path``, in doc_id order.

    A document is its token ids and then ``end_id``; a null or blank text is that one id.
    Rows without a doc_id come first, and rows that share one lie next to each other. Other
    columns are ignored; an empty table writes no file. ``path`` must be in a store that all
    executors reach. A repeated task writes a file of its own, and only the files in the
    returned list count.
    """
    prepare_batches(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), text_hash().alias("text_hash"))
    ordered = texts.repartitionByRange("doc_id", "text_hash").sortWithinPartitions("doc_id", "text_hash").select("doc_id", "text")

    def written(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, writer = tokenizer_of(tokenizer_path), None
        part = TaskContext.get().partitionId()
        file = f"part-{part:06d}-{uuid.uuid4().hex[:12]}.tokens"
        for batch in batches:
            if not len(batch):
                continue
            writer = writer or TokenWriter(f"{path}/{file}")
            writer.add(batch.column(0).to_pylist(), [np.append(ids, np.uint32(end_id)) for ids in tokenizer.encode(batch.column(1))])
        if writer:
            total = writer.close()
            yield pa.RecordBatch.from_pydict({"file": [file], "part": [part], "n_documents": [len(writer.documents)], "n_ids": [total]})

    return Written(path, staged(ordered.mapInArrow(written, "file string, part long, n_documents long, n_ids long"), "token-files"))


def stored_tokens(written: Written) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of every document, read back from the files.

    ``start`` counts the ids of all documents before it, over all files.
    """
    # One row a file: few enough to be put in order by a single task.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = written.files.select("file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("first"))
    path = written.path

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, first in zip(*(c.to_pylist() for c in batch.columns)):
                found = [(document, first + start, n, crc) for document, start, n, crc in TokenFile(f"{path}/{file}").checksums()]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = files.repartition(max(1, written.files.count()), "file")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def stored_document_tokens(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of all documents to binary files, and list what the files hold."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return stored_tokens(write_tokens(read_documents(spark, sf_dir), f"{folder}/word_bpe_49k.json", new_work_dir(spark, "tokens")))
