"""What document filters remove, alone and in every order they can be applied.

One pass over the UTF-8 bytes of each text measures all that the filters ask for. Its
table gives every byte a class, and from the state before the byte (inside or outside a
word) and its class follow what to count and where words start and end. The word spans
go into a hash table that compares them byte by byte where their hashes are equal, so the
number of distinct words is exact.

A document then is no more than the set of filters it fails. Documents are counted by
those sets, and the counts answer for all orders, so nothing runs once per order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import permutations
from math import factorial
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seisflow.llm.common import encoded, prepare_batches, read_documents, staged

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 2

# What a text that fails is like. One more filter looks at all documents: it fails those whose text an earlier one has.
RULES = {
    "A": f"n_words < {MIN_WORDS}",
    "B": f"100 * n_distinct < {MIN_DISTINCT_PERCENT} * n_words",
    "C": f"100 * n_capitals > {MAX_CAPITALS_PERCENT} * n_chars",
    "D": "n_symbols > 0",
}
REPEATED = "E"
BITS = {name: 1 << i for i, name in enumerate([*RULES, REPEATED])}

# Classes of bytes. INNER ones continue a code point.
SPACE, CAPITAL, INNER, SYMBOL = range(1, 5)
CLASSES = np.zeros(256, np.uint8)
CLASSES[[0x20, *range(0x09, 0x0E)]] = SPACE
CLASSES[ord("A"):ord("Z") + 1] = CAPITAL
CLASSES[0x80:0xC0] = INNER
CLASSES[list(b"#$%&*|")] = SYMBOL
# What a byte does to words, by the state before it (0 outside a word, 1 inside) and its class.
STARTS, ENDS = 1, 2
ACTIONS = np.array([[STARTS, 0, STARTS, STARTS, STARTS], [0, ENDS, 0, 0, 0]], np.uint8)

GROUP_BYTES = 1 << 21  # texts measured together; a longer one is measured alone
LONG_WORD = 64  # bytes; longer words are hashed and compared one by one
_WEIGHTS = np.random.default_rng(3).integers(0, 1 << 63, LONG_WORD + 2, np.uint64) * np.uint64(2) + np.uint64(1)


class Words:
    """Spans of ``data``, each a word of a document."""

    def __init__(self, data: bytes, document: np.ndarray, start: np.ndarray, length: np.ndarray):
        self.data, self.document, self.start, self.length = data, document, start, length
        padded = np.frombuffer(data + bytes(8), np.uint8)
        # The eight bytes from every position on, as one number.
        self.eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
        short = np.minimum(length, LONG_WORD)
        ends = np.cumsum(short)
        place = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - short, short)
        values = (padded[place + np.repeat(start, short)] + np.uint64(1)) * _WEIGHTS[place]
        self.hash = np.add.reduceat(values, ends - short) if len(ends) else np.empty(0, np.uint64)
        for i in np.flatnonzero(length > LONG_WORD).tolist():
            self.hash[i] = xxhash.xxh3_64_intdigest(data[start[i]:start[i] + length[i]])
        self.hash = (self.hash ^ document.astype(np.uint64) * _WEIGHTS[-1]) * _WEIGHTS[-2]
        self.hash ^= self.hash >> np.uint64(32)

    def equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the spans at ``a`` and ``b`` are the same word of the same document, pair by pair."""
        same = (self.hash[a] == self.hash[b]) & (self.document[a] == self.document[b]) & (self.length[a] == self.length[b])
        for at in range(0, LONG_WORD, 8):
            left = np.flatnonzero(same & (self.length[a] > at))
            if not len(left):
                return same
            x, y = a[left], b[left]
            beyond = 64 - 8 * np.minimum(8, self.length[x] - at)  # bits of what follows the word
            same[left] = (self.eights[self.start[x] + at] ^ self.eights[self.start[y] + at]) << beyond.astype(np.uint64) == 0
        for i in np.flatnonzero(same & (self.length[a] > LONG_WORD)).tolist():
            x, y, n = self.start[a[i]], self.start[b[i]], self.length[a[i]]
            same[i] = self.data[x:x + n] == self.data[y:y + n]
        return same

    def distinct(self) -> np.ndarray:
        """One span of every distinct word of every document.

        A table of slots with open addressing: all spans probe at once, a free slot goes
        to one of those that reach it, and spans unequal to the owner move on to the next.
        """
        mask = (1 << (2 * len(self.start)).bit_length()) - 1
        slots = np.full(mask + 1, -1, np.int64)
        spans, slot, owners = np.arange(len(self.start)), (self.hash & np.uint64(mask)).astype(np.int64), []
        while len(spans):
            free = slots[slot] < 0
            slots[slot[free]] = spans[free]
            owner = slots[slot]
            owners.append(spans[owner == spans])
            on = np.flatnonzero(owner != spans)
            on = on[~self.equal(spans[on], owner[on])]
            spans, slot = spans[on], slot[on] + 1 & mask
        return np.concatenate(owners) if owners else spans


def measures(texts: list[bytes]) -> np.ndarray:
    """Words, distinct words, capitals A-Z, code points and symbols of each text, one row a text."""
    # A space behind every text ends its last word.
    data = b"".join(text + b" " for text in texts)
    ends = np.cumsum([len(text) + 1 for text in texts])
    classes = CLASSES[np.frombuffer(data, np.uint8)]
    inside = np.zeros(len(data), np.uint8)
    inside[1:] = classes[:-1] != SPACE
    actions = ACTIONS[inside, classes]
    start, end = np.flatnonzero(actions == STARTS), np.flatnonzero(actions == ENDS)
    document = np.searchsorted(ends, start, side="right")
    words = Words(data, document, start, end - start)

    def counted(found: np.ndarray) -> np.ndarray:
        return np.add.reduceat(found, np.append(0, ends[:-1]), dtype=np.int64)

    return np.stack([np.bincount(document, minlength=len(texts)), np.bincount(document[words.distinct()], minlength=len(texts)),
                     counted(classes == CAPITAL), counted(classes != INNER) - 1, counted(classes == SYMBOL)], 1)


def groups(texts: list[bytes]) -> Iterator[list[bytes]]:
    """Runs of texts of about GROUP_BYTES."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > GROUP_BYTES:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


MEASURES = ("n_words", "n_distinct", "n_capitals", "n_chars", "n_symbols")


def measured(documents: DataFrame) -> DataFrame:
    """doc_id, part, text_sha256 and MEASURES of every row of (doc_id, part, text)."""
    def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = encoded(batch.column(2))
            if texts:
                columns = np.concatenate([measures(group) for group in groups(texts)]).T
                digests = pa.array([hashlib.sha256(text).digest() for text in texts], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), digests, *map(pa.array, columns)],
                                                 ["doc_id", "part", "text_sha256", *MEASURES])

    return documents.mapInArrow(found, "doc_id long, part string, text_sha256 binary, " + ", ".join(f"{name} long" for name in MEASURES))


def failures(documents: DataFrame, labels: DataFrame, part_col: str = "source") -> DataFrame:
    """(part, fails, n, good, toxic): documents by the set of filters they fail, as a sum of BITS.

    Every step adds up counts, so neither a text that a third of all documents share nor a
    large part meets in one task.
    """
    prepare_batches(documents.sparkSession)
    part = F.coalesce(F.col(part_col).cast("string"), F.lit("")) if part_col in documents.columns else F.lit("")
    rows = measured(documents.select(F.col("doc_id").cast("long"), part.alias("part"), F.col("text").cast("string")))
    fails = reduce(add, (F.when(F.expr(rule), BITS[name]).otherwise(0) for name, rule in RULES.items()))
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    counts = [F.sum(name).alias(name) for name in ("n", "good", "toxic")]
    # Read twice below. Rows that agree in all that counts are one row from here on.
    each = staged(rows.select("doc_id", "part", "text_sha256", fails.alias("fails")).join(known, "doc_id", "left")
                  .groupBy("text_sha256", "doc_id", "part", "fails")
                  .agg(F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")), "filter-failures")
    # Of each text, the rows with the smallest doc_id repeat no earlier one.
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "rows")
    first = (each.groupBy("text_sha256", "doc_id").agg(F.collect_list(F.struct("part", "fails", "n", "good", "toxic")).alias("rows"))
             .groupBy("text_sha256").agg(F.min(order)["rows"].alias("rows")).select(F.inline("rows")))
    repeated = F.lit(BITS[REPEATED])
    moved = first.select("part", F.explode(F.array(
        F.struct("fails", "n", "good", "toxic"),
        F.struct((F.col("fails") + repeated).alias("fails"), *((-F.col(name)).alias(name) for name in ("n", "good", "toxic"))))).alias("row"))
    return (each.select("part", (F.col("fails") + repeated).alias("fails"), "n", "good", "toxic").unionByName(moved.select("part", "row.*"))
            .groupBy("part", "fails").agg(*counts))


def every_order(failed: DataFrame) -> DataFrame:
    """What each filter removes from each part of ``failures`` at each step of every order of the filters."""
    steps = [("".join(order), i + 1, BITS[name], sum(BITS[x] for x in order[:i])) for order in permutations(BITS) for i, name in enumerate(order)]
    names = ("filter_order", "step", "own", "earlier")
    parts = failed.groupBy("part").agg(F.collect_list(F.struct("fails", "n", "good", "toxic")).alias("sets"))
    rows = parts.select("part", "sets", F.inline(F.arrays_zip(*(F.lit(list(column)).alias(name) for name, column in zip(names, zip(*steps))))))

    def total(where: Callable[[Column], Column], of: Callable[[Column], Column] = lambda x: x["n"]) -> Column:
        return F.aggregate(F.filter("sets", where), F.lit(0).cast("long"), lambda total, x: total + of(x))

    own, earlier = F.col("own"), F.col("earlier")
    n_orders = factorial(len(BITS))

    def has(x: Column, filters: Column) -> Column:
        return x["fails"].bitwiseAND(filters) != 0

    def removed(x: Column) -> Column:
        return has(x, own) & ~has(x, earlier)

    return rows.select(
        "part", "filter_order", F.col("step").cast("int").alias("step"),
        total(lambda x: ~has(x, own.bitwiseOR(earlier))).alias("kept"), total(removed).alias("removed"),
        total(lambda x: has(x, own) & has(x, earlier)).alias("redundant"), total(lambda x: x["fails"] == own).alias("unique_fails"),
        total(removed, lambda x: x["good"]).alias("good_lost"), total(removed, lambda x: x["toxic"]).alias("toxic_lost"),
        # Each of the filters that a document fails comes first among them in the same number of orders.
        total(lambda x: has(x, own), lambda x: (x["n"] * n_orders / F.bit_count(x["fails"])).cast("long")).alias("shapley"))


def filter_interactions(documents: DataFrame, labels: DataFrame, part_col: str = "source") -> DataFrame:
    """For every part, order of the filters and step: what the step's filter removes there.

    Columns: part, filter_order, step (from 1), and numbers of documents of the part: kept
    after the step, removed by it, redundant (failing it, but removed before), unique_fails
    (failing no other filter), good_lost and toxic_lost (removed here, and labelled so), and
    shapley, what the filter removes summed over all orders.

    A null or missing part is the empty string, and a null text is empty. Documents without a
    label are neither good nor toxic; of several labels of a doc_id, any one counts. A
    document repeats an earlier one if its text is equal and its doc_id greater; rows that
    share a doc_id do not repeat each other, and a null doc_id comes last. Other columns are
    ignored; an empty table gives an empty result.
    """
    return every_order(failures(documents, labels, part_col))


FILTER_INTERACTIONS_SQL = r"""
WITH words AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS w FROM documents),
failed AS (
    SELECT d.part, coalesce(l.quality = 1, false) AS good, coalesce(l.toxic = 1, false) AS toxic,
           {'A': len(w) < 200, 'B': 100 * len(list_distinct(w)) < 50 * len(w),
            'C': 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 2 * length(text),
            'D': regexp_matches(text, '[#$%&*|]'),
            'E': d.doc_id > min(d.doc_id) OVER (PARTITION BY text)} AS f
    FROM words d LEFT JOIN labels l USING (doc_id)),
fails AS (
    SELECT part, good, toxic, n, list_filter(['A', 'B', 'C', 'D', 'E'], lambda x: CASE x
           WHEN 'A' THEN f.A WHEN 'B' THEN f.B WHEN 'C' THEN f.C WHEN 'D' THEN f.D ELSE f.E END) AS fails
    FROM (SELECT part, good, toxic, f, count(*) AS n FROM failed GROUP BY ALL)),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
orders AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5),
steps AS (
    SELECT filter_order, step::INT AS step, filter_order[step] AS own, string_split(filter_order[1:step - 1], '') AS earlier
    FROM orders, range(1, 6) r(step)),
counted AS (
    SELECT part, filter_order, step, own,
           sum(n) FILTER (NOT list_has_any(fails, list_append(earlier, own))) AS kept,
           sum(n) FILTER (list_contains(fails, own) AND NOT list_has_any(fails, earlier)) AS removed,
           sum(n) FILTER (list_contains(fails, own) AND list_has_any(fails, earlier)) AS redundant,
           sum(n) FILTER (fails = [own]) AS unique_fails,
           sum(n) FILTER (good AND list_contains(fails, own) AND NOT list_has_any(fails, earlier)) AS good_lost,
           sum(n) FILTER (toxic AND list_contains(fails, own) AND NOT list_has_any(fails, earlier)) AS toxic_lost
    FROM fails, steps GROUP BY ALL)
SELECT part, filter_order, step, coalesce(kept, 0)::BIGINT AS kept, coalesce(removed, 0)::BIGINT AS removed,
       coalesce(redundant, 0)::BIGINT AS redundant, coalesce(unique_fails, 0)::BIGINT AS unique_fails,
       coalesce(good_lost, 0)::BIGINT AS good_lost, coalesce(toxic_lost, 0)::BIGINT AS toxic_lost,
       coalesce(sum(removed) OVER (PARTITION BY part, own), 0)::BIGINT AS shapley
FROM counted
"""


def document_filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the filters overlap on the documents of every source."""
    return filter_interactions(read_documents(spark, sf_dir), spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet"))
