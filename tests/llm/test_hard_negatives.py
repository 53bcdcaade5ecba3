"""Hard negatives against plain comparisons of all rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from seisflow.llm import hard_negatives as h

SCHEMA = "vec_id long, embedding array<double>, label int, row long, score int, band string"


def score(a, b):
    return sum(math.floor(256 * x) * math.floor(256 * y) for x, y in zip(a, b))


def expected(rows, positives, negatives):
    """Made from the definition; ``rows`` as (vec_id, embedding, label), anchors by even ids."""
    usable = [r for r in rows if r[2] is not None and r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    last = float("inf")
    out = []
    for i, (anchor, a, label) in enumerate(usable):
        if anchor is None or anchor % 2:
            continue
        others = sorted((-score(a, v), last if vec is None else vec, str(vec), j, vec, lab) for j, (vec, v, lab) in enumerate(usable) if j != i)
        for positive in [x for x in others if x[5] == label][:positives]:
            near = [x for x in others if x[5] != label and 30 * -positive[0] <= 100 * -x[0] <= 90 * -positive[0]][:negatives]
            out += [(anchor, positive[4], n, x[4], -positive[0], -x[0]) for n, x in enumerate(near, 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("largest", [1, 3, 200, 10**6, 2**30, 2**40])
def test_packed_products_are_exact(largest):
    rng = np.random.default_rng(largest)
    a, c = (rng.integers(-largest, largest + 1, (n, 9)).astype(float) for n in (4, 11))
    want = [[max(-h.SCORE_LIMIT, min(h.SCORE_LIMIT, sum(int(x) * int(y) for x, y in zip(i, j)))) for j in c] for i in a]
    assert h.inner_products(a, c).tolist() == want


def test_several_candidates_share_a_number(monkeypatch):
    shapes = []
    ldexp = np.ldexp
    monkeypatch.setattr(np, "ldexp", lambda x, k: shapes.append((len(x), k)) or ldexp(x, k))
    h.inner_products(np.full((2, 64), 100.0), np.tile([100.0, -100.0], (6, 32)))
    assert [n for n, _ in shapes] == [3, 3] and shapes[1][1] > 0


def test_matches_plain_comparisons(spark, monkeypatch):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(3, 6))
    rows = [(i, [float(x) for x in centres[i % 3] + rng.normal(size=6) / 2], int(i % 3 if i % 5 else (i + 1) % 3)) for i in range(150)]
    # Odd rows: no label, no vector, parts missing or infinite, shorter vectors, equal scores, no id.
    odd = [(200, None, 1), (202, [1.0, None], 1), (204, [math.inf], 1), (206, [math.nan], 0), (208, [0.5], None), (210, [], 1), (212, [1.0, 0.5], 0),
           (None, rows[3][1], 0), (301, rows[3][1], 0), (303, rows[3][1], 1)]
    rows += odd
    # Small blocks, so that several of them meet.
    for name, size in (("ANCHOR_BLOCK", 20), ("CANDIDATE_BLOCK", 40), ("ANCHOR_STRIP", 7), ("CANDIDATE_STRIP", 70)):
        monkeypatch.setattr(h, name, size)
    table = spark.createDataFrame([(*r, 1, 2, "x") for r in rows], SCHEMA)
    found = h.hard_negatives(table, F.col("vec_id") % 2 == 0, positives=3, negatives=4)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows, 3, 4)


def test_repeated_rows_are_rows_of_their_own(spark):
    rows = [(2, [1.0], 0), (2, [1.0], 0), (3, [0.5], 1), (3, [0.5], 1)]
    found = h.hard_negatives(spark.createDataFrame([(*r, 1, 2, "x") for r in rows], SCHEMA), F.col("vec_id") == 2)
    assert sorted(map(tuple, found.collect())) == [(2, 2, n, 3, 65536, 32768) for n in (1, 1, 2, 2)]


def test_nothing_in_nothing_out(spark):
    assert h.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 2).count() == 0
    alone = spark.createDataFrame([(2, [1.0], 0, 1, 2, "x")], SCHEMA)
    assert h.hard_negatives(alone, F.col("vec_id") == 2).count() == 0
