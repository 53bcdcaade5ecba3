"""Near-duplicates by SimHash fingerprints and a byte-position inverted index.

A 64-bit fingerprint is eight bytes at eight positions. Two fingerprints with at
most ``max_bits`` differing bits differ in at most that many bytes, so they share at
least ``8 - max_bits`` positional bytes. Counting shared bytes pair by pair would
walk posting lists that hold a 256th of all fingerprints each, so the index is keyed
by whole sets of that many positional bytes: a pair meets in a posting exactly if its
count reaches the minimum. What reaches it is verified bit by bit. A posting holds
at most 2^(8 * max_bits) different fingerprints, however many documents there are,
and yields one link per member instead of all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seisflow.llm.common import encoded, prepare_batches, read_documents, staged, text_hash
from seisflow.llm.components import component_roots

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash over word shingles, each as often as it occurs, as a signed 64-bit number.

    bytes.lower and bytes.split know ASCII letters and ASCII white space only.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) > shingle_words else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.dtype(">u8"))
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        counts += np.unpackbits(hashes[at:at + 65536].view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, text_hash and fingerprint of every row of (doc_id, text_hash, text)."""
    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([fingerprint(x, shingle_words) for x in encoded(batch.column(2))], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), found], ["doc_id", "text_hash", "fingerprint"])

    return documents.mapInArrow(hashed, "doc_id long, text_hash long, fingerprint long")


def _labels(members: np.ndarray, max_bits: int) -> np.ndarray:
    """For each member of a posting, the position of the first member it is linked with, directly or not."""
    near = np.bitwise_count(members[:, None] ^ members[None, :]) <= max_bits
    labels = np.arange(len(members))
    while True:
        least = np.where(near, labels[None, :], len(members)).min(1)
        if (least == labels).all():
            return labels
        labels = least


def _dense_labels(members: np.ndarray, free: list[int], max_bits: int) -> np.ndarray:
    """As ``_labels`` for a posting with many members: spread labels over the cube of its
    free bits, one bit flip at a time, instead of comparing pairs."""
    at = np.zeros(len(members), np.int64)
    for k, bit in enumerate(free):
        at |= (((members >> np.uint64(bit)) & np.uint64(1)) << np.uint64(k)).astype(np.int64)
    labels = np.arange(len(members))
    while True:
        cube = np.full(1 << len(free), len(members))
        cube[at] = labels
        for _ in range(max_bits):
            reached = cube.copy()
            for k in range(len(free)):
                flipped = cube.reshape(-1, 2, 1 << k)[:, ::-1].reshape(-1)
                np.minimum(reached, flipped, out=reached)
            cube = reached
        if (cube[at] == labels).all():
            return labels
        labels = cube[at]


def posting_links(members: np.ndarray, free: list[int], max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that hold the near fingerprints of one posting together: one per member at most."""
    members = np.unique(members)
    dense = len(members) > 512 and len(free) <= 20
    labels = _dense_labels(members, free, max_bits) if dense else _labels(members, max_bits)
    linked = np.flatnonzero(labels != np.arange(len(members)))
    signed = members.view(np.int64)
    return zip(signed[linked].tolist(), signed[labels[linked]].tolist())


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all of the distinct fingerprints within ``max_bits`` bits of each other."""
    differing = list(combinations(range(8), max_bits))
    masks = [~sum(0xFF << 8 * i for i in bytes_) & (1 << 64) - 1 for bytes_ in differing]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    # Every fingerprint becomes many postings, so they are dealt to all tasks first. Spark keeps a set
    # number of tasks, and skips a shuffle only if the one before it had the same key.
    tasks = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = distinct.repartition(tasks, F.xxhash64("fingerprint"))
    postings = (
        dealt.select("fingerprint", F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed))).alias("positions", "shared"))
        .groupBy("positions", "shared").agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1)
        .select("positions", "members"))

    def linked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: set[tuple[int, int]] = set()
            for positions, members in zip(batch.column(0).to_pylist(), batch.column(1)):
                values = members.values.to_numpy(zero_copy_only=False)
                if len(values) == 2:
                    a, b = values.tolist()
                    if ((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits:
                        found.add((a, b))
                else:
                    free = [8 * i + k for i in differing[positions] for k in range(8)]
                    found.update(posting_links(values.view(np.uint64), free, max_bits))
            a, b = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return postings.mapInArrow(linked, "a long, b long")


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of ``documents``: its fingerprint and its group of near-duplicates.

    Fingerprints within ``max_bits`` bits are linked; a group is all that links reach.
    component_id is the group's smallest doc_id (null if all are null), and ``kept``
    marks one row of each group: one with that doc_id. Null and blank texts have the
    fingerprint zero and are linked like any other. Columns: doc_id, fingerprint (16
    hexadecimal digits), component_id, kept, text_hash. Other columns of
    ``documents`` are ignored; an empty table gives an empty result.
    """
    prepare_batches(documents.sparkSession)
    rows = staged(fingerprints(documents.select(F.col("doc_id").cast("long"), text_hash().alias("text_hash"), F.col("text").cast("string")), shingle_words)
                  .withColumn("row", F.monotonically_increasing_id()), "fingerprints")
    # Rows without a doc_id sort last, so they stand for a group only where it has no other.
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    distinct = rows.groupBy("fingerprint").agg(F.min(order).alias("first"))
    roots = component_roots(near_links(distinct.select("fingerprint"), max_bits))
    placed = (distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
              .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    groups = placed.groupBy("root").agg(F.min("first").alias("stays"))
    component = placed.join(groups, "root").select("fingerprint", "stays")
    return rows.join(component, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("stays.doc_id").alias("component_id"), (F.col("row") == F.col("stays.row")).alias("kept"), "text_hash")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose wording is nearly the same, and which one of each group stays."""
    return near_duplicates(read_documents(spark, sf_dir))
