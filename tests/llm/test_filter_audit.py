"""Filters in every order, against applying them one after the other."""

import re
from collections import Counter
from itertools import permutations

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from seisflow.llm import filter_audit as f

LABELS = [(1, 1, 0), (2, 0, 1), (5, 1, 1), (5, 0, 0), (9, 1, None), (None, 1, 1), (77, 1, 1)]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab Aé😀#|\n\x0b\x85\x00"), max_size=200), min_size=1, max_size=8))
def test_measures_match_plain_counts(texts):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        return [len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(text), len(re.findall(r"[#$%&*|]", text))]

    assert f.measures([x.encode() for x in texts]).tolist() == [plain(x) for x in texts]


def test_long_words_are_told_apart():
    words = ["x" * 300 + c + "y" * 300 for c in "abcab"] + ["x" * 64, "x" * 63, "x" * 64]
    assert f.measures([" ".join(words).encode()])[0, 1] == 5


def test_equal_hashes_are_verified(monkeypatch):
    monkeypatch.setattr(f, "_WEIGHTS", f._WEIGHTS * 0)  # every word has the same hash
    text = " ".join(str(i % 40) for i in range(200))
    assert f.measures([text.encode(), text.encode()])[:, 1].tolist() == [40, 40]


def applied(rows):
    """The report for rows of (doc_id, text, source), by applying the filters in every order."""
    labels = {i: (any(x[1] == 1 for x in LABELS if x[0] == i), any(x[2] == 1 for x in LABELS if x[0] == i)) for i in {x[0] for x in LABELS} - {None}}
    smallest = {}
    for i, text, _ in rows:
        smallest[text or ""] = min(smallest.get(text or "", 1 << 62), 1 << 62 if i is None else i)
    documents = []
    for i, text, source in rows:
        text = text or ""
        n_words, n_distinct, capitals, chars, symbols = f.measures([text.encode()])[0].tolist()
        fails = {"A": n_words < 200, "B": 100 * n_distinct < 50 * n_words, "C": 100 * capitals > 2 * chars, "D": symbols > 0,
                 "E": (1 << 62 if i is None else i) > smallest[text]}
        documents.append((source or "", {x for x, failed in fails.items() if failed}, labels.get(i, (False, False))))
    out, removed_by = {}, Counter()
    for order in permutations("ABCDE"):
        left = documents
        for step, own in enumerate(order, 1):
            gone = [d for d in left if own in d[1]]
            left = [d for d in left if own not in d[1]]
            for part in {d[0] for d in documents}:
                here, mine = [d for d in gone if d[0] == part], [d for d in documents if d[0] == part]
                removed_by[part, own] += len(here)
                out[part, "".join(order), step] = (
                    sum(d[0] == part for d in left), len(here), sum(own in d[1] for d in mine) - len(here), sum(d[1] == {own} for d in mine),
                    sum(d[2][0] for d in here), sum(d[2][1] for d in here))
    return sorted((*key, *values, removed_by[key[0], key[1][key[2] - 1]]) for key, values in out.items())


def test_every_order_matches_applying_the_filters(spark, odd_documents):
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    long = " ".join(f"w{i}" for i in range(250))
    made = [(20, long, None), (21, long, "b"), (22, long + " #", "b"), (22, long + " #", "b"), (23, long.upper(), "b"), (24, "a " * 300, ""), (None, long, "b"), (None, "z", "b"), (None, "z", "b")]
    rows = [(r["doc_id"], r["text"], r["source"]) for r in odd_documents.collect()] + made
    table = odd_documents.unionByName(spark.createDataFrame(made, "doc_id long, text string, source string"), allowMissingColumns=True)
    assert sorted(map(tuple, f.filter_interactions(table, labels).collect())) == applied(rows)


def test_no_documents(spark, no_documents):
    assert f.filter_interactions(no_documents, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, folder):
    con = duckdb.connect()
    for table in ("documents", "labels"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{data_root}/{folder}/{table}.parquet'")
    found = f.document_filter_interactions(spark, f"{data_root}/{folder}")
    assert sorted(map(tuple, found.collect())) == sorted(con.execute(f.FILTER_INTERACTIONS_SQL).fetchall())
