"""Exact deduplication by recipes of content-defined chunks.

Every text is cut where a rolling hash of its own bytes says so, which makes equal
texts fall into equal chunks. A chunk's identifier is a 128-bit hash; one pass over
the distinct chunks proves that no two different chunks share an identifier (else
all are numbered anew with another seed). From then on a text is its recipe, the
ordered list of its chunk identifiers: equal recipes mean equal texts, and only
recipes are grouped and joined, never the long texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seisflow.llm.common import encoded, joined_bytes, prepare_batches, read_documents, staged, text_hash

WINDOW = 32  # bytes that decide whether a chunk ends
MIN_CHUNK, MAX_CHUNK = 256, 16384
CUT_BITS = 10  # a cut every 1024 bytes or so
IDENTIFIER_BYTES = 16

_GEAR = np.random.default_rng(1).integers(0, 2**32, 256, dtype=np.uint32)


def cut_points(data: np.ndarray) -> np.ndarray:
    """Positions after which a rolling hash of the last WINDOW bytes allows a cut."""
    h = _GEAR[data]
    width = 1
    while width < WINDOW:
        wider = h.copy()
        wider[width:] += h[:-width] << np.uint32(width)
        h, width = wider, 2 * width
    return np.flatnonzero(h >> np.uint32(32 - CUT_BITS) == 0) + 1


def chunk_ends(start: int, end: int, allowed: np.ndarray) -> list[int]:
    """Where the chunks of the text at start..end end: the first allowed cut MIN_CHUNK
    or more after the last one, or MAX_CHUNK after it."""
    out, last = [], start
    for cut in allowed[np.searchsorted(allowed, start + MIN_CHUNK):np.searchsorted(allowed, end)].tolist():
        while cut - last > MAX_CHUNK:
            last += MAX_CHUNK
            out.append(last)
        if cut - last >= MIN_CHUNK:
            out.append(cut)
            last = cut
    while end - last > MAX_CHUNK:
        last += MAX_CHUNK
        out.append(last)
    return [*out, end]


def chunked(texts: list[bytes]) -> Iterator[list[bytes]]:
    """The chunks of each text; an empty text is one empty chunk."""
    data, offsets = joined_bytes(texts)
    allowed = cut_points(data) if len(data) else np.empty(0, np.int64)
    for text, start, end in zip(texts, offsets[:-1].tolist(), offsets[1:].tolist()):
        last, out = start, []
        for cut in chunk_ends(start, end, allowed):
            out.append(text[last - start:cut - start])
            last = cut
        yield out


def identifier(chunk: bytes, seed: int, size: int) -> bytes:
    return xxhash.xxh3_128_digest(chunk, seed)[:size]


def _normalised(texts: pa.Array) -> list[bytes]:
    """UTF-8 with A-Z in lower case (bytes.lower leaves all other letters alone)."""
    return [x.lower() for x in encoded(texts)]


def chunk_table(texts: DataFrame, seed: int = 0, size: int = IDENTIFIER_BYTES) -> DataFrame:
    """(identifier, chunk) of every chunk of the one column of ``texts``."""
    def chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {chunk for text in chunked(_normalised(batch.column(0))) for chunk in text}
            yield pa.RecordBatch.from_arrays(
                [pa.array([identifier(c, seed, size) for c in found], pa.binary()), pa.array(list(found), pa.binary())],
                ["identifier", "chunk"])

    return texts.mapInArrow(chunks, "identifier binary, chunk binary")


def verified_seed(texts: DataFrame, size: int = IDENTIFIER_BYTES) -> int:
    """The first seed under which no two different chunks share an identifier."""
    seed = 0
    while True:
        distinct = chunk_table(texts, seed, size).groupBy("identifier", "chunk").agg(F.count("*").alias("n"))
        shared = distinct.groupBy("identifier").agg(F.count("*").alias("chunks")).where("chunks > 1")
        if shared.isEmpty():
            return seed
        seed += 1


def recipes(documents: DataFrame, seed: int, size: int = IDENTIFIER_BYTES) -> DataFrame:
    """doc_id, text_hash, text_sha256 and recipe of every row of (doc_id, text_hash, text)."""
    def listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = _normalised(batch.column(2))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([hashlib.sha256(x).hexdigest() for x in texts], pa.string()),
                 pa.array([b"".join(identifier(c, seed, size) for c in chunks) for chunks in chunked(texts)], pa.binary())],
                ["doc_id", "text_hash", "text_sha256", "recipe"])

    return documents.mapInArrow(listed, "doc_id long, text_hash long, text_sha256 string, recipe binary")


def exact_duplicates(documents: DataFrame, identifier_bytes: int = IDENTIFIER_BYTES) -> DataFrame:
    """One row per row of ``documents``: which texts are equal and which row stays.

    Texts are equal when identical after lower-casing A-Z; a null text counts as
    empty. Of equal texts the row with the largest doc_id stays (a null doc_id comes
    last), and of rows that repeat that doc_id exactly one. Columns: doc_id, keep_id,
    group_size, kept, text_sha256, text_hash. Other columns of ``documents`` are ignored; an
    empty table gives an empty result.
    """
    prepare_batches(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long"), text_hash().alias("text_hash"), F.col("text").cast("string"))
    seed = verified_seed(texts.select("text"), identifier_bytes)
    rows = staged(recipes(texts, seed, identifier_bytes).withColumn("row", F.monotonically_increasing_id()), "recipes")
    groups = rows.groupBy("recipe").agg(F.max(F.struct("doc_id", "row")).alias("stays"), F.count("*").alias("group_size"))
    return rows.join(groups, "recipe").select(
        "doc_id", F.col("stays.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("stays.row")).alias("kept"), "text_sha256", "text_hash")


def exact_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents repeat another's text, and which one of each group stays."""
    return exact_duplicates(read_documents(spark, sf_dir))
