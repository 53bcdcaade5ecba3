"""The forest behind the secret scan: what it learns from, and what it is left to decide."""

import random

from pyspark.sql import functions as F

from seisflow.llm import secrets

SCHEMA = "doc_id long, text string, source string"


def key(rng, n=40):
    """A random key, made up for the test."""
    return "a1" + "".join(rng.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=n - 2))


def test_every_word_counts_in_whatever_script(spark):
    texts = spark.createDataFrame([("Été, été! 漢字; (encyclopaedia)",), ("été_2 x",), (None,)], "text string")
    words = secrets.corpus_words(texts)
    assert {r["word"]: r["n"] for r in words.collect()} == {"été": 2, "漢字": 1, "encyclopaedia": 1, "x": 1}
    pairs = secrets.letter_pairs(words)
    other, t = secrets.OTHER, ord("t") - 97
    assert pairs[other, t] == pairs[t, other] == 2 and pairs[other, other] == 1 and pairs.sum() == 4 + 1 + 12


def test_dictionary_words_cover_a_value():
    words = {"correct", "horse", "rect", "été"}
    assert secrets.coverage("correct-horse1", words) == 12 / 14
    assert secrets.possible_words("a1été_horse", "the Name = ", " After that") == {"hors", "orse", "horse", "name", "after"}


def test_keys_without_evidence_are_left_to_the_forest(spark):
    rng = random.Random(1)
    plain = "the release notes describe every parameter of the running service"
    def compound(i):
        return f"{i:04d}-" + "-".join(rng.choices(["internal", "release", "notes", "service", "running", "parameter"], k=rng.randint(2, 6)))

    rows = [(i, f'{plain} token = "{key(rng, rng.randint(20, 50))}" and more', "src") for i in range(60)]
    rows += [(100 + i, f"{plain} commit {compound(i)} and more", "src") for i in range(60)]
    # No name before them says what these are.
    rows += [(200 + i, f"{plain} {key(rng, rng.randint(20, 50))} and more", "src") for i in range(10)]
    rows += [(300 + i, f"{plain} {compound(i)} and more", "src") for i in range(10)]
    assert all(secrets.evidence(row[1].split()[10], row[1][:len(plain) + 1]) is None for row in rows[120:])
    found = {r["doc_id"]: r["secret"] for r in secrets.secret_findings(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {row[0]: row[0] < 100 or 200 <= row[0] < 300 for row in rows}


def test_the_forest_learns_from_labelled_findings(spark):
    rng = random.Random(2)
    rows = spark.createDataFrame([(i, f'token = "{key(rng, 20 if i % 2 else 60)}"', "src") for i in range(80)], SCHEMA)
    found = secrets.secret_findings(rows)
    assert found.where("secret").count() == 80
    # Whoever labelled these findings holds short keys for harmless.
    labelled = found.where("doc_id < 40").select("features", (F.col("doc_id") % 2 == 0).cast("double").alias("label"))
    again = secrets.secret_findings(rows, labelled)
    assert {r["doc_id"]: r["secret"] for r in again.collect()} == {i: i % 2 == 0 for i in range(80)}


def test_a_name_far_into_a_run_is_seen():
    value = "x9" * 10
    found = next(secrets.FINDING.finditer(f"{'long-prefix-2-' * 10}api_key={value}"))
    assert found["value"] == value
