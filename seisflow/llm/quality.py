"""Quality rules for documents: a threshold table compiled into one Spark projection.

Words are runs of anything but space and the control characters tab to carriage
return. All measures are built-in functions of the whole text, so a document never
leaves its row: no shuffle, no user functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seisflow.llm.common import read_documents

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# The commonest function words of the corpus languages: English, French, German, Spanish.
STOP_WORDS = (
    "the be to of and that have with is in it for was on are as by this at or from an",
    "le la les de des du et en un une que qui dans pour par sur au est pas avec",
    "der die das und ist nicht mit von den ein eine zu im auf für sich des als",
    "el la los las de del y que en un una por con no se es para como al lo",
)


@dataclass(frozen=True)
class Rule:
    """A document passes when ``measure`` (SQL over the measured columns) lies between low and high."""

    name: str
    measure: str
    low: float
    high: float


RULES = (
    Rule("word length", "try_divide(word_chars, n_words)", 2.5, 12.0),
    Rule("symbols per word", "try_divide(n_symbols, n_words)", 0.0, 0.3),
    Rule("stop words per word", "try_divide(n_stop_words, n_words)", 0.01, 1.0),
    Rule("repeated lines", "try_divide(n_dup_lines, n_lines)", 0.0, 0.5),
    Rule("longest word", "longest_word", 1.0, 1000.0),
)


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def measured(documents: DataFrame) -> DataFrame:
    """doc_id and the measures of every whole text; a null text has no words."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda x: _without(x, WHITE_SPACE) != "")
    stop_words = sorted({w for line in STOP_WORDS for w in line.split()})
    split = documents.select("doc_id", text.alias("text")).select(
        "doc_id", "text", lines.alias("lines"),
        F.array_remove(F.split(F.translate("text", WHITE_SPACE, " " * len(WHITE_SPACE)), " "), "").alias("words"))
    counted = split.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(_without(F.col("text"), WHITE_SPACE)).cast("long").alias("word_chars"),
        (F.length("text") - F.length(_without(F.col("text"), SYMBOLS))).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(stop_words))).cast("long").alias("n_stop_words"),
        F.coalesce(F.array_max(F.transform("words", F.length)), F.lit(0)).alias("longest_word"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    # Windows are compared by a 64-bit hash of their words' hashes.
    starts = F.when(F.size("hashes") >= WINDOW_WORDS, F.sequence(F.lit(1), F.size("hashes") - (WINDOW_WORDS - 1)))
    windows = counted.withColumn("windows", F.coalesce(
        F.transform(starts, lambda i: F.xxhash64(F.slice("hashes", i, WINDOW_WORDS))), F.array().cast("array<bigint>"))).drop("hashes")
    ordered = windows.withColumn("ordered", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))))).drop("windows")
    repeated = ordered.withColumn("starts", _repeated_starts("ordered")).drop("ordered")
    covered = F.transform("starts", lambda at, k: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get("starts", k + 1) - at, F.lit(WINDOW_WORDS))))
    return repeated.withColumn(
        "n_repeat_words", F.coalesce(F.aggregate(covered, F.lit(0), lambda total, x: total + x), F.lit(0)).cast("long")).drop("starts")


def _repeated_starts(ordered: str) -> Column:
    """First words of the windows found twice or more, in text order. ``ordered`` holds
    every window's (hash, at) in hash order, where equal windows are neighbours."""
    rows = F.col(ordered)
    same = F.filter(rows, lambda x, k: (x["hash"] == F.get(rows, k + 1)["hash"])
                    | F.when(k > 0, x["hash"] == F.get(rows, k - 1)["hash"]).otherwise(False))
    return F.array_sort(F.transform(same, lambda x: x["at"]))


def rule_report(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per row of ``documents``: its measures, the rules it breaks and whether it is kept.

    base_failed marks documents with under MIN_WORDS words or over
    MAX_REPEATED_PERCENT percent of their words in repeated windows; those are not
    kept whatever the rules say. A null or blank text has no words and so fails.
    Other columns of ``documents`` are ignored; an empty table gives an empty result.
    """
    broken = F.array_compact(F.array(*(
        F.when(F.expr(f"NOT coalesce({r.measure} BETWEEN {r.low} AND {r.high}, false)"), F.lit(r.name)) for r in rules)))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return measured(documents).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (F.size(broken) == 0)).alias("kept"), broken.alias("broken_rules"), "n_stop_words", "longest_word")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents are good enough to train on, with the measures behind the verdict."""
    return rule_report(read_documents(spark, sf_dir))
