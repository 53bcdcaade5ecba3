"""Packing documents into fixed-length token sequences along a space-filling curve.

Every text becomes a hashed vector of its byte trigrams, projected to a few
dimensions by a fixed random matrix. The documents are range-sorted by the position
of that point on a Hilbert curve, so neighbours in the order have similar wording,
and each partition is then cut into sequences in curve order. Ranges hold about as many
bytes each, however long the texts crowd. Texts are shuffled once and tokenised once,
after the sort.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import filterfalse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seisflow.llm.common import encoded, joined_bytes, prepare_batches, read_documents, staged

SEQUENCE_TOKENS = 2048
END_ID = 1  # closes every document
DIMENSIONS, BITS = 3, 16
VECTOR_BUCKETS = 1 << 14
TIE_BITS = 15  # for places of documents with the same key
LEAST_RANGE_BYTES = 1 << 21
PARTS_OF_RANGE = 64  # that a range's texts are weighed in

_PROJECTION = np.random.default_rng(2).standard_normal((DIMENSIONS, VECTOR_BUCKETS)).astype(np.float32)


def project(texts: list[bytes]) -> np.ndarray:
    """A point of DIMENSIONS whole numbers below 2**BITS for each text."""
    data, offsets = joined_bytes(texts)
    lengths = np.maximum(np.diff(offsets) - 2, 0)
    sums = np.zeros((len(texts), DIMENSIONS))
    full = np.flatnonzero(lengths)
    if len(full):
        wide = data.astype(np.uint32)
        bucket = ((wide[:-2] * np.uint32(0x9E3779B1) + wide[1:-1] * np.uint32(0x85EBCA77) + wide[2:] * np.uint32(0xC2B2AE3D))
                  >> np.uint32(18)).astype(np.int32)
        # Sums over the trigrams inside each text: those that reach into the next text are left out.
        bounds = np.stack([offsets[full], offsets[full] + lengths[full]], 1).reshape(-1)
        for k in range(DIMENSIONS):
            weights = np.append(_PROJECTION[k][bucket], np.float32(0))
            sums[full, k] = np.add.reduceat(weights, bounds, dtype=np.float64)[::2]
    # A mean, so that a text and its repetition have the same wording.
    unit = sums / np.maximum(lengths, 1)[:, None]
    # Squash to 0..1; documents of one language crowd together, which 16 bits still tell apart.
    return (0.5 * (1 + unit / (0.1 + np.abs(unit))) * ((1 << BITS) - 1)).astype(np.int64)


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Positions along the Hilbert curve of points with coordinates below 2**bits (Skilling's transform)."""
    x = points.T.astype(np.int64).copy()
    n = len(x)
    q = 1 << (bits - 1)
    while q > 1:
        low = q - 1
        for i in range(n):
            high = (x[i] & q) > 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        flip ^= np.where((x[n - 1] & q) > 0, q - 1, 0)
        q >>= 1
    x ^= flip
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[i] >> bit & 1)
    return key


def places(keys: np.ndarray, doc_ids: pa.Array) -> np.ndarray:
    """Places in the order of ``keys``, in which documents with the same key are spread by their doc_id."""
    ids = doc_ids.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.uint64)
    return keys << TIE_BITS | ((ids + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - TIE_BITS)).astype(np.int64)


def range_bounds(documents: DataFrame) -> list[int]:
    """Places on the curve that cut (doc_id, text) into ranges of about as many bytes each.

    There are as many ranges as shuffle partitions, or fewer where those would hold less than
    LEAST_RANGE_BYTES.
    """
    def sized(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = encoded(batch.column(1))
            found = places(hilbert_keys(project(texts)), batch.column(0))
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array([len(x) + 1 for x in texts], pa.int64())], ["place", "size"])

    sizes = staged(documents.mapInArrow(sized, "place long, size long"), "curve-places")
    total = sizes.agg(F.sum("size")).first()[0] or 0
    n = min(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // LEAST_RANGE_BYTES + 1)
    if n == 1:
        return []
    # A place counts once for every part of a range that its text fills; what is left over counts by chance.
    parts = F.floor(F.col("size") * (PARTS_OF_RANGE * n / total) + F.pmod(F.xxhash64("place"), F.lit(1 << 20)) / (1 << 20)).cast("int")
    weighed = sizes.withColumn("parts", parts).where("parts > 0").select("place", F.explode(F.sequence(F.lit(1), "parts")))
    return weighed.agg(F.percentile_approx("place", [i / n for i in range(1, n)], 20 * n)).first()[0] or []


def along_curve(documents: DataFrame) -> DataFrame:
    """(doc_id, text) with the text's ``curve_key``, range-sorted by it."""
    bounds = np.array(range_bounds(documents), np.int64)

    def keyed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = hilbert_keys(project(encoded(batch.column(1))))
            ranges = np.searchsorted(bounds, places(keys, batch.column(0))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.int64()), pa.array(ranges)], ["doc_id", "text", "curve_key", "range"])

    ranged = documents.mapInArrow(keyed, "doc_id long, text string, curve_key long, range int").repartitionById(len(bounds) + 1, "range")
    return ranged.drop("range").sortWithinPartitions("curve_key", "doc_id")


def plain(word: str) -> bool:
    """Whether a word is letters alone, or letters and one more ASCII character."""
    return word.isalpha() or word[:-1].isalpha() and word[-1] < "\x80"


class WordTokenizer:
    """Token ids of whole texts from those of their words.

    The vocabulary never joins characters across white space, so the ids of a text
    are those of its words in order, and a word that occurs again is looked up.
    """

    MOST_WORDS = 700_000  # kept in memory; beyond that the table starts afresh

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # control tokens spelt out in a text are plain text
        vocabulary = self.tokenizer.get_vocab()
        self.closing = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closing[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}  # words by number
        self.ids = np.empty(0, np.uint32)  # of all known words, one after the other
        self.ends = np.zeros(1, np.int64)  # where the ids of each word start, and of the last end

    def _encoded(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a list of words, and how many belong to each."""
        found = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        return np.array(found.ids, np.uint32), np.bincount(np.array(found.word_ids, np.int64), minlength=len(words))

    def _encoded_plain(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As ``_encoded`` for plain words, which takes less time as one text.

        Letters end where a token does that closes a word, and so does the sign after them.
        A few letters turn into something else in lower case; then there are more ends.
        """
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, np.uint32)
        ends = np.flatnonzero(self.closing[ids]) + 1
        last = np.cumsum([1 if word.isalpha() else 2 for word in words])
        return (ids, np.diff(ends[last - 1], prepend=0)) if len(ends) == last[-1] else self._encoded(words)

    def _learn(self, words: list[str]) -> None:
        found = []
        for encoded, part in ((self._encoded_plain, list(filter(plain, words))), (self._encoded, list(filterfalse(plain, words)))):
            found += [encoded(part[at:at + 4096]) for at in range(0, len(part), 4096)]
            self.known.update(zip(part, range(len(self.known), len(self.known) + len(part))))
        ids, counts = zip(*found)
        self.ids = np.concatenate([self.ids, *ids])
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(np.concatenate(counts)))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        words = pc.ascii_split_whitespace(texts.fill_null(""))
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > self.MOST_WORDS:
            self._forget()
        new = list(filterfalse(self.known.__contains__, distinct))
        if new:
            self._learn(new)
        number = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy(zero_copy_only=False)]
        starts = self.ends[number]
        each = self.ends[number + 1] - starts
        ends = np.cumsum(each)
        tokens = self.ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - each), each)]
        word_ends = np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False))
        bounds = np.append(0, ends)[np.append(0, word_ends)].tolist()
        return [tokens[a:b] for a, b in zip(bounds, bounds[1:])]


@lru_cache(maxsize=1)
def tokenizer_of(path: str) -> WordTokenizer:
    """One tokenizer per Python worker, so words met by one task are known to the next."""
    return WordTokenizer(path)


@dataclass
class Packer:
    """Cuts a run of documents into full sequences; only the last one may stay shorter."""

    first_sequence: int
    limit: int

    def __post_init__(self):
        self.sequence, self.filled = self.first_sequence, 0

    def place(self, tokens: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """(start, length, crc32, sequence, offset) of the document's pieces."""
        at = 0
        while at < len(tokens):
            length = min(self.limit - self.filled, len(tokens) - at)
            yield at, length, zlib.crc32(tokens[at:at + length].astype("<u4").tobytes()), self.sequence, self.filled
            at += length
            self.filled += length
            if self.filled == self.limit:
                self.sequence, self.filled = self.sequence + 1, 0


def pack(documents: DataFrame, tokenizer_path: str, limit: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Pieces of all documents in sequences of at most ``limit`` tokens.

    A document is its token ids and then ``end_id``; a null or blank text is that one
    id. Documents are cut wherever a sequence is full, so only the last sequence of a
    partition is shorter. Columns, one row per piece: doc_id, start, length,
    ids_crc32, doc_tokens, sequence_id, offset, curve_key. Rows that repeat a doc_id
    are packed as documents of their own. Other columns of ``documents`` are ignored;
    an empty table gives an empty result.
    """
    prepare_batches(documents.sparkSession)
    ordered = along_curve(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")))
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "curve_key"]

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_of(tokenizer_path)
        packer = Packer(TaskContext.get().partitionId() << 40, limit)
        for batch in batches:
            rows = []
            for doc_id, key, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), tokenizer.encode(batch.column(1))):
                tokens = np.append(ids, np.uint32(end_id))
                rows += [(doc_id, start, length, crc, len(tokens), sequence, offset, key)
                         for start, length, crc, sequence, offset in packer.place(tokens)]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)], names)

    return ordered.mapInArrow(packed, ", ".join(f"{name} long" for name in names))


def packed_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed for training, similar ones next to each other."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack(read_documents(spark, sf_dir), f"{folder}/word_bpe_49k.json")
