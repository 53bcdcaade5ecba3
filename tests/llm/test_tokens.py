import os
import random
import zlib
from collections import defaultdict

import numpy as np
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seisflow.llm.bpe import Decoder, Encoder, decode_documents, encode_documents, read_ranks, token_digests
from seisflow.llm.packing import hilbert_keys, pack

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS, WORDS = f"{FOLDER}/byte_bpe_50k.tiktoken", f"{FOLDER}/word_bpe_49k.json"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def test_encoder_gives_the_tokens_of_merging_by_rank():
    ranks = read_ranks(RANKS)
    expected = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder, rng = Encoder(ranks), random.Random(1)
    encoder.MOST_STATES, encoder.MOST_PARTS = 500, 500  # tables are emptied on the way
    letters = "ab eEtThionsing  \n\t'sdllvre 0129.,-_=<>/éüßñçø漢字😀\x1c\x85\xa0　́"
    for _ in range(3000):
        text = "".join(rng.choices(letters, k=rng.randint(0, 60))) + rng.choice("-= #*\n") * rng.choice((0, 1, 200))
        ids = encoder.encode(text)
        assert ids == expected.encode_ordinary(text)
        assert "".join(Decoder(encoder.tokens).stream(ids)) == text


def test_characters_split_over_blocks_are_decoded_whole():
    encoder = Encoder(read_ranks(RANKS))
    decoder = Decoder(encoder.tokens)
    decoder.BLOCK = 1
    assert "".join(decoder.stream(encoder.encode("漢字😀 é"))) == "漢字😀 é"


def test_documents_survive_the_round_trip(odd_documents, no_documents):
    decoded = decode_documents(encode_documents(odd_documents, RANKS), RANKS).collect()
    want = sorted((r["text"] or "", r["doc_id"] or 0) for r in odd_documents.collect())
    assert sorted((r["text"], r["doc_id"] or 0) for r in decoded) == want
    assert token_digests(odd_documents, RANKS).count() == 12 and token_digests(no_documents, RANKS).count() == 0


def test_every_token_is_packed_once(odd_documents, no_documents):
    tokenizer = Tokenizer.from_file(WORDS)
    rows = pack(odd_documents, WORDS, limit=64).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        documents[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
    for row in odd_documents.where("doc_id <> 9").collect():
        ids = np.array([*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 1], "<u4")
        pieces = sorted(documents[row["doc_id"]], key=lambda r: r["start"])
        assert [p["start"] for p in pieces] == [sum(p["length"] for p in pieces[:i]) for i in range(len(pieces))]
        assert sum(p["length"] for p in pieces) == len(ids) == pieces[0]["doc_tokens"]
        assert all(p["ids_crc32"] == zlib.crc32(ids[p["start"]:p["start"] + p["length"]].tobytes()) for p in pieces)
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r["offset"])
        assert [p["offset"] for p in pieces] == [sum(p["length"] for p in pieces[:i]) for i in range(len(pieces))]
        assert sum(p["length"] for p in pieces) <= 64
    assert pack(no_documents, WORDS).count() == 0


def test_curve_visits_every_cell_by_single_steps():
    cells = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    keys = hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_word_tokenizer_matches_the_library_on_odd_texts():
    import random

    import pyarrow as pa

    from seisflow.llm.packing import WordTokenizer

    # Made up: letters that change in lower case, composed and split accents, signs, digits and white space of all kinds.
    characters = "aAbé İıßéﬁ가漢😀.,'s!?;12;\x85  \n\t \x00²Ǆ𝒜ªʰ"
    rng = random.Random(3)
    texts = ["".join(rng.choices(characters, k=rng.randint(0, 60))) for _ in range(3000)]
    tokenizer, whole = WordTokenizer(WORDS), Tokenizer.from_file(WORDS)
    whole.encode_special_tokens = True
    want = [x.ids for x in whole.encode_batch(texts, add_special_tokens=False)]
    assert [x.tolist() for x in tokenizer.encode(pa.array(texts))] == want
    # In small batches most words are met apart from those that change.
    tokenizer = WordTokenizer(WORDS)
    assert [x.tolist() for at in range(0, 3000, 3) for x in tokenizer.encode(pa.array(texts[at:at + 3]))] == want


def test_length_does_not_decide_the_place_on_the_curve():
    from seisflow.llm.packing import project

    rng = random.Random(4)
    wordings = [" ".join("".join(rng.choices(letters, k=5)) for _ in range(80)).encode() for letters in ("aeionrt ", "kwzjöü ", "0123456789")]
    points = [project([text * n for n in (1, 10, 200)]) for text in wordings]
    for mine, other in zip(points, points[1:]):
        assert np.abs(mine - mine[0]).max() * 20 < np.abs(mine[0] - other[0]).max()


def test_ranges_hold_as_many_bytes_each(spark, monkeypatch):
    from seisflow.llm import packing

    monkeypatch.setattr(packing, "LEAST_RANGE_BYTES", 20_000)
    rng = random.Random(5)
    rows = [(i, "the same text " * 30) for i in range(400)]  # a third of all bytes at one point of the curve
    rows += [(1000 + i, " ".join("".join(rng.choices("aeionrtdlks", k=6)) for _ in range(rng.choice((3, 30, 900))))) for i in range(150)]
    ordered = packing.along_curve(spark.createDataFrame(rows, "doc_id long, text string"))
    sizes = [r[0] for r in ordered.groupBy(F.spark_partition_id()).agg(F.sum(F.length("text"))).select("sum(length(text))").collect()]
    assert len(sizes) == 8 and max(sizes) < 2 * sum(sizes) / 8
    bounds = [(r[1], r[2]) for r in ordered.groupBy(F.spark_partition_id().alias("p")).agg(F.min("curve_key"), F.max("curve_key")).orderBy("p").collect()]
    assert all(end <= start for (_, end), (start, _) in zip(bounds, bounds[1:]))
