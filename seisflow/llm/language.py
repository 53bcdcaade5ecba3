"""Language identification with error-correcting output codes.

Every language has a codeword of bits. For each bit one binary classifier, a linear
model over hashed character n-grams, tells the languages with a 1 there from those
with a 0. A text's predicted bits are compared with all codewords; a wrong bit costs
by its margin and by how well its classifier knows that language, so a few wrong
classifiers are outvoted. When the second-best codeword costs about as little as the
best, the text is flagged as ambiguous.

All classifiers come from one distributed count of n-grams per language over every
labelled text; the driver sees that table only: languages times BUCKETS numbers.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seisflow.llm.common import encoded, joined_bytes, prepare_batches, read_documents

BUCKETS = 1 << 15
UNKNOWN = "und"
AMBIGUOUS_BELOW = 0.02  # difference in loss between the two best languages
HELD_OUT_ONE_IN = 5

# Bytes as the n-grams see them: ASCII that is no letter is a space.
_FOLDED = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint8)


def ngram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all character n-grams (three bytes) of a batch in a row, and where
    each text's begin (and the last text's end). Runs of spaces have the bucket 0."""
    data, offsets = joined_bytes([b" " + x + b"  " for x in encoded(pc.utf8_lower(texts))])
    wide = _FOLDED[data].astype(np.uint32)
    key = wide[:-2] << np.uint32(16) | wide[1:-1] << np.uint32(8) | wide[2:]
    buckets = 1 + (key * np.uint32(0x9E3779B1) >> np.uint32(8)) % np.uint32(BUCKETS - 1)
    buckets[key == 0x202020] = 0
    return np.append(buckets, np.zeros(2, np.uint32)).astype(np.int32), offsets


def ngram_counts(labelled: DataFrame) -> DataFrame:
    """(lang, bucket, n) over the whole texts of ``labelled`` (lang, text)."""
    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            buckets, offsets = ngram_buckets(batch.column(1))
            langs = batch.column(0).to_pylist()
            for lang in set(langs):
                parts = [buckets[offsets[i]:offsets[i + 1]] for i, x in enumerate(langs) if x == lang]
                totals[lang] = totals.get(lang, 0) + np.bincount(np.concatenate(parts), minlength=BUCKETS)
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(seen), pa.string()), pa.array(seen, pa.int32()), pa.array(total[seen], pa.int64())],
                ["lang", "bucket", "n"])

    return labelled.mapInArrow(counted, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


def codewords(languages: int) -> np.ndarray:
    """One row of +1 and -1 per language: every way to split up to six languages in two,
    and for more languages a fixed random choice of splits."""
    if languages <= 6:
        columns = np.arange(1, 1 << max(languages - 1, 0))
        return np.where(columns[None, :] >> np.arange(languages)[:, None] & 1, 1, -1)
    rng = np.random.default_rng(3)
    code = np.where(rng.random((languages, int(15 * np.log2(languages)))) < 0.5, 1, -1)
    return code[:, np.abs(code.sum(0)) < languages]


@dataclass
class LanguageModel:
    """Languages, their codewords, one weight per bit and n-gram, and how far each bit's
    classifier can be relied on for each language."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    reliance: np.ndarray

    @classmethod
    def fit(cls, labelled: DataFrame) -> LanguageModel:
        """Learn from all rows of ``labelled`` (lang, text); null labels are left out."""
        counts = ngram_counts(labelled.where("lang IS NOT NULL")).toPandas()
        languages = sorted(counts["lang"].unique())
        table = np.zeros((len(languages), BUCKETS))
        table[counts["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(int), counts["bucket"].to_numpy(int)] = counts["n"]
        table[:, 0] = 0
        shares = (table + 0.1) / (table + 0.1).sum(1, keepdims=True)
        code = codewords(len(languages))
        weights = np.stack([np.log(shares[bit > 0].mean(0)) - np.log(shares[bit < 0].mean(0)) for bit in code.T]) \
            if code.size else np.zeros((0, BUCKETS))
        weights[:, 0] = 0
        expected = np.maximum(code * (shares @ weights.T), 1e-6)
        return cls(languages, code, weights.astype(np.float32), expected / expected.sum(1, keepdims=True))

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score and ambiguity of each text."""
        n = len(texts)
        letters = pc.match_substring_regex(texts.fill_null(""), r"\p{L}").to_numpy(zero_copy_only=False)
        if not n or not self.languages:
            return [UNKNOWN] * n, np.zeros(n), np.zeros(n, bool)
        buckets, offsets = ngram_buckets(texts)
        length = np.sqrt(np.diff(offsets))
        margins = np.stack([np.add.reduceat(w[buckets], offsets[:-1], dtype=np.float64) / length for w in self.weights], 1) \
            if len(self.weights) else np.zeros((n, 0))
        losses = (self.reliance[None] * np.logaddexp(0, -self.code[None] * margins[:, None, :])).sum(2)
        best = losses.argmin(1)
        ranked = np.sort(losses, 1)
        closeness = np.exp(ranked[:, :1] - losses)
        ambiguous = letters & (ranked[:, 1] - ranked[:, 0] < AMBIGUOUS_BELOW) if len(self.languages) > 1 else np.zeros(n, bool)
        names = [self.languages[i] if known else UNKNOWN for i, known in zip(best, letters)]
        return names, np.where(letters, 1 / closeness.sum(1), 0.0), ambiguous


def identified(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """(row, text) with the text replaced by lang_pred, score and ambiguous."""
    def predicted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores, ambiguous = model.predict(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                                              pa.array(ambiguous, pa.bool_())], ["row", "lang_pred", "score", "ambiguous"])

    row = documents.select("row").schema
    return documents.mapInArrow(predicted, row.add("lang_pred", "string").add("score", "double").add("ambiguous", "boolean"))


def held_out() -> Column:
    """Whether a document is kept from training, by its doc_id alone (false for a null doc_id)."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_ONE_IN == 0, F.lit(False))


def fitted(documents: DataFrame) -> LanguageModel:
    """The model learnt from all documents with a label that are not held out."""
    prepare_batches(documents.sparkSession)
    return LanguageModel.fit(documents.where(~held_out() & F.col("doc_id").isNotNull()).select(F.col("lang").cast("string"), F.col("text").cast("string")))


def recognised(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose language is certain, with all columns: neither
    without letters nor ambiguous between two languages."""
    rows = identified(documents.select(F.struct("*").alias("row"), F.col("text").cast("string")), fitted(documents))
    return rows.where((F.col("lang_pred") != UNKNOWN) & ~F.col("ambiguous")).select("row.*")


def document_languages(documents: DataFrame) -> DataFrame:
    """The predicted language of every row of ``documents``.

    Learns from the rows with a label that are not held out (one in five is, by
    doc_id); the prediction itself sees only the text. A null text, or one without a
    letter, is ``und`` with score 0, and so is every text when there are no labels.
    Columns: doc_id, held_out, lang_pred, score (0 to 1), ambiguous. Other columns are
    ignored, repeated rows are all returned, an empty table gives an empty result.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("row"), F.col("text").cast("string"))
    return identified(texts, fitted(documents)).withColumnRenamed("row", "doc_id").select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")


def languages_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language each document is written in, with a score and a flag for doubtful cases."""
    return document_languages(read_documents(spark, sf_dir))
