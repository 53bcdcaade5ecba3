"""Token ids survive their way through binary files."""

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from seisflow.llm.token_files import BLOCK_IDS, TokenFile, TokenWriter, decode_blocks, encode_blocks, stored_tokens, write_tokens


@settings(max_examples=60, deadline=None)
@given(st.integers(0, 2**32 - 1), st.integers(0, 32), st.integers(0, BLOCK_IDS), st.integers(0, 2**32))
def test_blocks_come_back_as_they_were(base, bits, n_outliers, seed):
    rng = np.random.default_rng(seed)
    ids = (base + rng.integers(0, 1 << bits, (3, BLOCK_IDS))) % 2**32
    ids[1, :n_outliers] = rng.integers(0, 2**32, n_outliers)
    blocks = encode_blocks(ids.astype(np.uint32))
    starts = np.cumsum([0, *map(len, blocks)])[:-1]
    assert (decode_blocks(b"".join(blocks), starts) == ids).all()


def test_outliers_do_not_widen_a_block():
    ids = np.full((1, BLOCK_IDS), 7, np.uint32)
    ids[0, ::100] = 2**31
    assert len(encode_blocks(ids)[0]) < 30


def test_any_range_of_a_file_can_be_read(tmp_path):
    rng = np.random.default_rng(0)
    documents = [rng.integers(0, 50_000, n).astype(np.uint32) for n in (0, 1, 255, 256, 5000, 3)]
    writer = TokenWriter(str(tmp_path / "a.tokens"))
    writer.add([5, None, 7], documents[:3])
    writer.add([8, 9, 0], documents[3:])
    everything = np.concatenate(documents)
    assert writer.close() == len(everything)
    file = TokenFile(f"file:{tmp_path}/a.tokens")
    for start, end in ((0, 0), (0, 1), (200, 600), (256, 512), (0, len(everything)), (5510, 5515)):
        assert (file.ids(start, end) == everything[start:end]).all()
    with pytest.raises(IndexError):
        file.ids(0, len(everything) + 1)
    found = list(file.checksums())
    assert [x[0] for x in found] == [5, None, 7, 8, 9, 0]
    assert [x[3] for x in found] == [zlib.crc32(x.astype("<u4").tobytes()) for x in documents]


def test_a_file_cut_short_is_not_read(tmp_path):
    writer = TokenWriter(str(tmp_path / "a.tokens"))
    writer.add([1], [np.arange(1000, dtype=np.uint32)])
    writer.close()
    (tmp_path / "b.tokens").write_bytes((tmp_path / "a.tokens").read_bytes()[:500])
    with pytest.raises(ValueError):
        TokenFile(str(tmp_path / "b.tokens"))


def test_files_hold_every_document_in_order(odd_documents, tmp_path):
    from tokenizers import Tokenizer

    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    want = []
    for row in odd_documents.collect():
        ids = np.array([*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 1], "<u4")
        want.append((row["doc_id"], len(ids), zlib.crc32(ids.tobytes())))
    found = sorted(map(tuple, stored_tokens(write_tokens(odd_documents, path, str(tmp_path / "tokens"))).collect()), key=lambda x: x[1])
    assert sorted(((x[0], *x[2:]) for x in found), key=str) == sorted(want, key=str)
    assert [x[0] for x in found] == [None, *sorted(x[0] for x in want if x[0] is not None)]
    assert [x[1] for x in found] == [0, *np.cumsum([x[2] for x in found])[:-1].tolist()]


def test_no_documents_no_files(no_documents, tmp_path):
    written = write_tokens(no_documents, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", str(tmp_path / "tokens"))
    assert stored_tokens(written).count() == 0
