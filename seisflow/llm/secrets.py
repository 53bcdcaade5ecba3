"""Credentials in documents: a broad search, and a random forest that drops false findings.

Long runs of key characters with a digit, and values assigned to credential names,
are findings. A random forest then judges each by its length, its character
transitions, how much of it dictionary words cover, the path it was found at and the
words next to it. Letter transitions come from every word of the corpus. The dictionary
holds the words that a share of all documents use, whatever the corpus size; it is
matched with the findings by a join, so it is never gathered in one place.

The forest learns from labelled findings. Where none are given, evidence that it does not
see serves: how a value is assigned, and check digits. What has no such evidence, like a
key in the middle of a sentence, is left to the forest.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seisflow.llm.common import encoded, joined_bytes, prepare_batches, read_documents, staged, text_hash

DICTIONARY_SHARE = 0.001  # of all documents, and two at least, use a dictionary word
WORD_LETTERS = range(4, 33)  # shorter words cover a random key by chance
TRAINING_FINDINGS = 20_000  # about so many labelled findings train the forest
CONTEXT = 40  # characters before and after a finding that count as next to it
MASK = "[secret]"

_NAME = r"(?:api[_-]?key|access[_-]?key|auth\w*|credentials?|passw(?:or)?d|private[_-]?key|pwd|secret(?:[_-]?key)?|token)"
_ASSIGNED = rf"(?i:{_NAME}[\"']? ?[:=] ?[\"']?)"
# A run may follow "=", as in NAME=value, but the name of a credential is no finding itself, and "=" ends a run only as padding.
FINDING = re.compile(
    rf"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*[0-9])(?![A-Za-z0-9_-]*?(?<![A-Za-z0-9]){_ASSIGNED}[^\s\"',;<>=])"
    r"[A-Za-z0-9_+/-]{16,}+(?:={1,2}(?![A-Za-z0-9_+/=-]))?"
    rf"|(?<![A-Za-z0-9]){_ASSIGNED}(?P<value>[^\s\"',;<>]{{8,}})")
NAMED = re.compile(rf"{_NAME}[\"']?\s*[:=]\s*[\"']?$", re.I)
CHECKSUM = re.compile(r"(?:checksum|commit|digest|etag|hash|md5|revision|sha\d*|uuid|guid|version)\W*$", re.I)
SAMPLE_PATH = re.compile(r"test|example|sample|fixture|mock|docs?\b", re.I)
LETTERS = re.compile(r"[^\W\d_]+")
FEATURES = ("length", "digits", "capitals", "class_changes", "entropy", "transitions", "dictionary", "sample_path", "word_before", "word_after")


def corpus_words(texts: DataFrame) -> DataFrame:
    """(word, n): the number of documents with each word, a run of letters of any script in lower case."""
    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[str] = Counter()
            for text in batch.column(0).to_pylist():
                found.update(set(LETTERS.findall((text or "").lower())))
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    return texts.mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


OTHER = 26  # the class of a letter that is none of a-z


def letter_pairs(words: DataFrame) -> np.ndarray:
    """How often each letter follows each other one in (word, n); all letters beyond a-z count as one."""
    letter = np.full(256, OTHER + 1)
    letter[ord("a"):ord("z") + 1] = range(26)
    letter[0xC0:] = OTHER  # the first byte of a code point stands for it

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((OTHER + 2) ** 2, np.int64)
        for batch in batches:
            data, offsets = joined_bytes([x + b" " for x in encoded(batch.column(0))])
            first = (data < 0x80) | (data >= 0xC0)
            classes, n = letter[data[first]], np.repeat(batch.column(1).to_numpy(), np.diff(offsets))[first]
            total += np.bincount(classes[:-1] * (OTHER + 2) + classes[1:], n[:-1], len(total)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["pair", "n"])

    out = np.zeros((OTHER + 2) ** 2)
    for pair, n in words.select("word", "n").mapInArrow(counted, "pair long, n long").groupBy("pair").agg(F.sum("n")).collect():
        out[pair] = n
    return out.reshape(OTHER + 2, -1)[:OTHER + 1, :OTHER + 1]


class Transitions:
    """How usual each letter is after another one in the corpus."""

    def __init__(self, pairs: np.ndarray):
        chance = np.log(np.maximum(pairs, 1e-9) / np.maximum(pairs.sum(1, keepdims=True), 1e-9))
        self.chance = np.maximum(chance, -8.0).tolist()

    def mean(self, value: str) -> float:
        """Mean log chance of the value's transitions; those to or from other characters than letters count as -8."""
        places = [ord(c) - 97 if "a" <= c <= "z" else OTHER if c.isalpha() else None for c in value.lower()]
        found = [-8.0 if a is None or b is None else self.chance[a][b] for a, b in zip(places, places[1:])]
        return sum(found) / max(1, len(found))


def coverage(value: str, words: set[str]) -> float:
    """Part of the value that ``words`` cover, the longest word first at each place."""
    low, at, covered = value.lower(), 0, 0
    lengths = sorted({len(w) for w in words}, reverse=True)
    while at < len(low):
        step = next((n for n in lengths if low[at:at + n] in words), 0)
        covered += step
        at += step or 1
    return covered / max(1, len(low))


def neighbours(before: str, after: str) -> tuple[str, str]:
    """The words next to a finding, in lower case."""
    left, right = LETTERS.findall(before.lower()), LETTERS.findall(after.lower())
    return left[-1] if left else "", right[0] if right else ""


def possible_words(value: str, before: str, after: str) -> set[str]:
    """What may be a dictionary word in and around a finding."""
    runs = LETTERS.findall(value.lower())
    parts = {run[at:at + n] for run in runs for n in WORD_LETTERS for at in range(len(run) - n + 1)}
    return parts | set(neighbours(before, after)) - {""}


def features(value: str, before: str, after: str, path: str, words: set[str], transitions: Transitions) -> list[float]:
    """The numbers behind a verdict, in the order of FEATURES. ``words`` are the dictionary words in and around the finding."""
    n = max(1, len(value))
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "s" for c in value]
    left, right = neighbours(before, after)
    return [
        float(len(value)), kinds.count("d") / n, kinds.count("u") / n, sum(a != b for a, b in zip(kinds, kinds[1:])) / n,
        -sum(k / n * math.log2(k / n) for k in Counter(value).values()), transitions.mean(value),
        coverage(value, {w for w in words if len(w) in WORD_LETTERS}), float(bool(SAMPLE_PATH.search(path))), float(left in words), float(right in words)]


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as in card numbers."""
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(x // 10 + x % 10 for x in doubled) % 10 == 0


def evidence(value: str, before: str) -> float | None:
    """1 for a value assigned to a credential name, 0 for card numbers and named checksums, None where neither speaks."""
    if value.isdecimal() and value.isascii():
        return 0.0 if luhn(value) else None
    if CHECKSUM.search(before):
        return 0.0
    mixed = any(c.isdigit() for c in value) and any(c.isalpha() for c in value)
    return 1.0 if mixed and NAMED.search(before) else None


def findings(documents: DataFrame) -> DataFrame:
    """Every finding in (doc_id, text_hash, text, path), placed in code points, with its surroundings and evidence."""
    names = ["doc_id", "text_hash", "start", "end", "value", "before", "after", "path", "label"]

    def searched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text_hash, text, path in zip(*(c.to_pylist() for c in batch.columns)):
                for found in FINDING.finditer(text or ""):
                    start, end = found.span("value") if found["value"] else found.span()
                    value, before, after = text[start:end], text[max(0, start - CONTEXT):start], text[end:end + CONTEXT]
                    rows.append((doc_id, text_hash, start, end, value, before, after, path or "", evidence(value, before)))
            columns = zip(*rows) if rows else [()] * len(names)
            kinds = [pa.int64()] * 4 + [pa.string()] * 4 + [pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return documents.select("doc_id", "text_hash", "text", "path").mapInArrow(
        searched, "doc_id long, text_hash long, start long, end long, value string, before string, after string, path string, label double")


def with_features(found: DataFrame, dictionary: DataFrame, transitions: Transitions) -> DataFrame:
    """``found`` (with a unique ``finding``) with its features; ``dictionary`` holds each word once."""
    def parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(finding, word) for finding, *around in zip(*(c.to_pylist() for c in batch.columns)) for word in possible_words(*around)]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string())], ["finding", "word"])

    def measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = [features(value, before, after, path, set(words or ()), transitions)
                       for value, before, after, path, words in zip(*(batch[name].to_pylist() for name in ("value", "before", "after", "path", "words")))]
            kept = ["doc_id", "text_hash", "start", "end", "label"]
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in kept), pa.array(numbers, pa.list_(pa.float64()))], [*kept, "features"])

    words = (found.select("finding", "value", "before", "after").mapInArrow(parts, "finding long, word string")
             .join(dictionary.select("word"), "word").groupBy(F.col("finding").alias("found_in")).agg(F.collect_list("word").alias("words")))
    return found.join(words, F.col("finding") == F.col("found_in"), "left").mapInArrow(
        measured, "doc_id long, text_hash long, start long, end long, label double, features array<double>")


def _judged(found: DataFrame, labelled: DataFrame) -> DataFrame:
    """``found`` with the forest's probability that each finding is a credential."""
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(counts) < 2:  # nothing to tell apart: all that was labelled is of one kind
        return found.withColumn("score", F.lit(float(next(iter(counts), 1.0))))
    share = {label: TRAINING_FINDINGS / 2 / n for label, n in counts.items()}
    # An even share by the hash of the features, so a rerun trains on the same rows.
    chosen = labelled.where(F.pmod(F.xxhash64("features"), F.lit(1_000_000)) < 1_000_000 * F.when(F.col("label") == 1, share[1.0]).otherwise(share[0.0]))
    forest = RandomForestClassifier(numTrees=20, maxDepth=5, seed=1, featuresCol="vector", labelCol="label")
    model = forest.fit(chosen.select(array_to_vector("features").alias("vector"), "label"))
    judged = model.transform(found.withColumn("vector", array_to_vector("features")))
    return judged.withColumn("score", vector_to_array("probability")[1])


def secret_findings(documents: DataFrame, labelled: DataFrame | None = None, path_col: str = "source") -> DataFrame:
    """Every finding in every whole text of ``documents``, with the forest's verdict.

    Columns: doc_id, text_hash (tells rows with the same doc_id apart), start, end (code
    points, end exclusive), score, ``secret`` (score of 0.5 or more) and features. ``labelled``
    holds checked findings as (features, label), with label 1 for a credential and 0 for none;
    by default findings with evidence are used (see ``evidence``), and where those are all of
    one kind, every finding gets their label (without any, every finding counts as a secret).
    Null and empty texts have no findings, a null path counts as empty, repeated rows repeat
    their findings, and an empty table gives an empty result.
    """
    prepare_batches(documents.sparkSession)
    path = F.col(path_col).cast("string") if path_col in documents.columns else F.lit("")
    texts = documents.select(F.col("doc_id").cast("long"), text_hash().alias("text_hash"),
                             F.col("text").cast("string"), path.alias("path"))
    words = staged(corpus_words(texts.select("text")), "words")
    fewest = max(2, math.ceil(DICTIONARY_SHARE * texts.count()))
    # Written first, so the join knows its size.
    dictionary = staged(words.where(F.col("n") >= fewest).select("word"), "dictionary")
    found = staged(findings(texts).withColumn("finding", F.monotonically_increasing_id()), "secret-findings")
    measured = staged(with_features(found, dictionary, Transitions(letter_pairs(words))), "secret-features")
    judged = _judged(measured, labelled if labelled is not None else measured.where("label IS NOT NULL").select("features", "label"))
    return judged.select("doc_id", "text_hash", "start", "end", "score", (F.col("score") >= 0.5).alias("secret"), "features")


def redacted(documents: DataFrame, found: DataFrame) -> DataFrame:
    """``documents`` with every secret of ``found`` replaced by MASK, all columns kept.

    A column n_chars is brought up to date in the texts that change.
    """
    spans = (found.where("secret").groupBy(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash"))
             .agg(F.sort_array(F.collect_set(F.struct("start", "end")), asc=False).alias("spans")))
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), text_hash().alias("hash"))
    matched = rows.join(spans, F.col("id").eqNullSafe(F.col("found_id")) & (F.col("hash") == F.col("found_hash")), "left")
    masked = F.aggregate("spans", F.col("row.text"), lambda text, s: F.concat(
        F.substring(text, F.lit(1), s["start"].cast("int")), F.lit(MASK), F.substring(text, s["end"].cast("int") + 1, F.length(text))))
    changed = {"text": F.coalesce(masked, F.col("row.text"))}
    if "n_chars" in documents.columns:
        changed["n_chars"] = F.when(F.col("spans").isNotNull(), F.length(masked).cast("long")).otherwise(F.col("row.n_chars"))
    return matched.select(*(changed.get(name, F.col("row")[name]).alias(name) for name in documents.columns))


def secrets_in_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in the documents, and look-alikes that were judged harmless."""
    return secret_findings(read_documents(spark, sf_dir))
