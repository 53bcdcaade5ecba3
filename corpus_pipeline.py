"""From raw documents to packed training sequences.

Documents whose language cannot be told go, then all but one of every group of equal
texts and of near-duplicates; credentials in what is left are masked, and the rest is
packed. Every stage is a function of (spark, documents, folder of the input tables);
what it returns is written to the shared folder and read back as the next one's input,
so a lost executor never costs more than the running stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from seisflow.llm.common import decided_rows, read_documents, staged
from seisflow.llm.exact_dedup import exact_duplicates
from seisflow.llm.language import recognised
from seisflow.llm.packing import pack
from seisflow.llm.secrets import redacted, secret_findings
from seisflow.llm.simhash_dedup import near_duplicates


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that is certain."""
    return recognised(docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of equal texts."""
    return decided_rows(docs, exact_duplicates(docs).where("kept"))


def distinct_wordings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return decided_rows(docs, near_duplicates(docs).where("kept"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials masked."""
    return redacted(docs, secret_findings(docs))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents as pieces of fixed-length token sequences."""
    return pack(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


STAGES = [
    ("language", known_language),
    ("exact_dedup", distinct_texts),
    ("near_dedup", distinct_wordings),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
