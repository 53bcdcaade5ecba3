"""Each stage takes effect on what the one before it kept, and leaves clean documents as they are."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

WORDS = {"en": "the and of that with this from have when they", "de": "der und nicht eine für über schön zwischen wenn sie",
         "fr": "les des être où très avec même été quand ils"}
# A credential made up for the test.
SECRET = "x7Kq2LmN8pRs4TuV6wYzA1bC3dE5fG7h"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents 0-119 are clean; then a copy, a near copy, one with a credential, ones without words, and a repeated row."""
    rng = random.Random(8)
    texts = [(" ".join(rng.choices(WORDS[lang].split(), k=200)), lang) for lang in list(WORDS) * 40]
    near = texts[3][0].split()
    near[100] = "altogether"
    texts += [(texts[0][0].upper(), "en"), (" ".join(near), "en"), (texts[6][0][:300] + f' token = "{SECRET}" ' + texts[9][0][:300], "en"),
              (None, None), ("1234 5678", None)]
    rows = [(i, text, lang, "web", len(text or "")) for i, (text, lang) in enumerate(texts)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([*rows, rows[12]], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    return path


def test_stages_in_order(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.staged(stage(spark, docs, folder), f"test-{name}")
        assert after.schema == docs.schema
        kept[name], docs = sorted(r["doc_id"] for r in after.select("doc_id").collect()), after
    clean = set(range(120))
    assert kept["language"] == sorted([*range(123), 12])
    assert kept["exact_dedup"] == sorted(clean - {0} | {120, 121, 122})  # of equal texts the last stays, of repeated rows one
    near = set(kept["exact_dedup"]) - set(kept["near_dedup"])
    assert near <= {3, 121} and kept["secrets"] == kept["near_dedup"]
    masked = docs.where("doc_id = 122").first()
    assert SECRET not in masked["text"] and "[secret]" in masked["text"] and masked["n_chars"] == len(masked["text"])
    before = spark.read.parquet(f"{folder}/documents.parquet")
    assert docs.where("doc_id <> 122").exceptAll(before).count() == 0
    packed = corpus_pipeline.packed(spark, docs, folder)
    whole = packed.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("want")).collect()
    assert sorted(r["doc_id"] for r in whole) == kept["secrets"] and all(r["n"] == r["want"] for r in whole)


def test_near_copies_leave_one_document(spark):
    rng = random.Random(9)
    words = [f"w{rng.randrange(5000)}" for _ in range(3000)]
    rows = []
    for i in range(6):
        changed = list(words)
        changed[500 * i] = "new"
        rows.append((i, " ".join(changed), i))
    rows += [(10 + i, " ".join(f"v{rng.randrange(5000)}" for _ in range(300)), i) for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, hash long")
    kept = corpus_pipeline.distinct_wordings(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 10, 11, 12, 13, 14]


def test_documents_are_shuffled_once(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b")], "doc_id long, text string")
    kept = docs.select("doc_id", F.xxhash64("text").alias("text_hash")).hint("merge")
    rows = corpus_pipeline.decided_rows(docs, kept)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # the documents, and the short list of those kept
    assert sorted(rows.collect(), key=str) == sorted(docs.distinct().collect(), key=str)
