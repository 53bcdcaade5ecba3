import hashlib
import random
from collections import defaultdict

import pytest
import xxhash

from seisflow.llm.common import decided_rows
from seisflow.llm.exact_dedup import MAX_CHUNK, chunked, exact_duplicates, verified_seed
from seisflow.llm.simhash_dedup import _dense_labels, _labels, fingerprint, near_duplicates


def test_equal_texts_form_a_group(odd_documents):
    rows = exact_duplicates(odd_documents).collect()
    assert len(rows) == 12
    by_id = {r["doc_id"]: r for r in rows}
    assert (by_id[1]["keep_id"], by_id[2]["kept"], by_id[2]["group_size"]) == (2, True, 2)
    assert (by_id[4]["keep_id"], by_id[4]["kept"], by_id[5]["kept"]) == (5, False, True)
    assert by_id[6]["kept"] and by_id[7]["kept"]  # only A-Z are folded
    assert sorted(r["kept"] for r in rows if r["doc_id"] in (9, None)) == [False, False, True]


def test_equal_texts_match_comparing_all_of_them(spark):
    rng = random.Random(7)
    long = ["".join(rng.choices("abcd efgh\n", k=40_000)) for _ in range(3)]
    # Texts that differ in one character at either end, in case, or not at all.
    pool = [None, "", " ", "É", "é", *long, *(t.upper() for t in long), *(t + "x" for t in long), *("y" + t[1:] for t in long)]
    rows = [(i, rng.choice(pool)) for i in rng.sample(range(-100, 300), 150)]
    folded = {i: "".join(c.lower() if c.isascii() else c for c in text or "") for i, text in rows}
    want = {}
    for i, text in folded.items():
        same = [j for j, other in folded.items() if other == text]
        want[i] = (max(same), len(same), i == max(same), hashlib.sha256(text.encode()).hexdigest())
    got = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in got} == want and len(got) == 150


def test_near_duplicates_of_odd_rows(odd_documents):
    rows = near_duplicates(odd_documents).collect()
    assert len(rows) == 12
    by_id = {r["doc_id"]: r for r in rows}
    blank = {by_id[i]["component_id"] for i in (1, 2, 3)}
    assert blank == {1} and by_id[1]["fingerprint"] == "0" * 16 and by_id[5]["component_id"] == 4
    assert by_id[None]["component_id"] == 9  # a row without doc_id joins the group of its text
    assert sorted(r["kept"] for r in rows if r["component_id"] == 9) == [False, False, True]


def test_kept_rows_come_back_whole_and_once(odd_documents):
    kept = decided_rows(odd_documents, exact_duplicates(odd_documents).where("kept"))
    assert kept.columns == odd_documents.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 3, 5, 6, 7, 8, 9, 10]


def test_identifiers_that_collide_are_numbered_anew(spark):
    texts = spark.createDataFrame([(str(i),) for i in range(12)], "text string")
    seed = verified_seed(texts, size=1)
    assert len({xxhash.xxh3_128_digest(str(i).encode(), seed)[:1] for i in range(12)}) == 12


def test_chunks_depend_on_their_own_text_only():
    rng = random.Random(1)
    text = bytes(rng.choices(b"abcdef ", k=50_000))
    alone, = chunked([text])
    assert b"".join(alone) == text and max(map(len, alone)) <= MAX_CHUNK and len(alone) > 20
    assert list(chunked([b"before", text, b""]))[1:] == [alone, [b""]]


@pytest.mark.parametrize("operator", [exact_duplicates, near_duplicates])
def test_no_documents_give_no_rows(no_documents, operator):
    assert operator(no_documents).count() == 0


def _simhash(text: str) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text).split()
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_comparing_all_pairs(spark):
    rng = random.Random(2)
    base = [" ".join(rng.choice("abcdefgh") * rng.randint(1, 4) for _ in range(150)) for _ in range(12)]
    texts = [None, "", "one", "one two"]
    for text in base:
        words = text.split()
        for _ in range(12):
            words[rng.randrange(len(words))] = "new"
            texts.append(" ".join(words))
    marks = [_simhash(t or "") for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (marks[i] ^ marks[j]).bit_count() <= 2) for i in range(len(texts))]
    rows = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"]) for r in rows} == {i: (marks[i], group[i]) for i in range(len(texts))}
    kept = defaultdict(int)
    for r in rows:
        kept[r["component_id"]] += r["kept"]
    assert set(kept.values()) == {1} and len(kept) < len(texts) - 12


def test_posting_links_agree_for_few_and_many_members():
    import numpy as np

    members = np.unique(np.random.default_rng(1).integers(0, 1 << 16, 1500).astype(np.uint64))
    assert (_labels(members, 2) == _dense_labels(members, list(range(16)), 2)).all()


def test_short_texts_hash_their_whole_wording():
    assert fingerprint(b"") == 0
    assert fingerprint(b"A b") & (1 << 64) - 1 == xxhash.xxh64_intdigest(b"a b", 42)
