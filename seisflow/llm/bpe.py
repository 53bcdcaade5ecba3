"""Byte-level BPE encoding by a lazily determinised transducer, and streaming decoding.

Merging by rank gives each piece of text exactly one token sequence, and it is the
only one in which every two neighbouring tokens would also come out of merging
their own bytes. That makes encoding a finite-state job: read bytes, keep every
way to be inside a token after a valid beginning, and drop those that die. The
transducer's states (sets of such ways) are built when first reached. Each beginning of
a piece has one sequence too, so a state emits the last token of what has been read, and
the tokens of a piece are found from its end backwards.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seisflow.llm.common import prepare_batches, read_documents

# Unicode white space, as the split pattern of the vocabulary understands it.
_SPACE = r"\t-\r \x85\xa0  -     　"
PIECES = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
# No piece goes on from a word into the white space after it, so these parts split on their own.
PARTS = re.compile(rf"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")

Way = tuple[int, int]  # token before, trie node inside the open token


class State:
    """The ways to be inside a token after the bytes so far, and the steps already worked out from it.

    The last way is to begin a token here, after ``last``, the token that ends here.
    """

    __slots__ = ("last", "steps", "ways")

    def __init__(self, ways: tuple[Way, ...]):
        self.ways, self.last, self.steps = ways, ways[-1][0], {}


class Encoder:
    """Token ids of texts under a table of ranks. Tables that grow with the text are
    emptied when full, so memory stays bounded."""

    MOST_STATES, MOST_PARTS = 200_000, 600_000

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.trie: list[dict[int, int]] = [{}]
        self.token_at: dict[int, int] = {}
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                if byte not in self.trie[node]:
                    self.trie[node][byte] = len(self.trie)
                    self.trie.append({})
                node = self.trie[node][byte]
            self.token_at[node] = rank
        self.pairs: dict[tuple[int, int], bool] = {}
        self.parts: dict[str, tuple[int, ...]] = {}
        self._restart()

    def _restart(self) -> None:
        self.start = State(((-1, 0),))
        self.states = {self.start.ways: self.start}

    def merged(self, text: bytes) -> list[int]:
        """Tokens by merging the lowest-ranked neighbours first; for a token or two at a time."""
        parts, none = [text[i:i + 1] for i in range(len(text))], len(self.ranks)
        joined = [self.ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
        while joined and (rank := min(joined)) < none:
            at = joined.index(rank)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del joined[at]
            if at:
                joined[at - 1] = self.ranks.get(parts[at - 1] + parts[at], none)
            if at < len(joined):
                joined[at] = self.ranks.get(parts[at] + parts[at + 1], none)
        return [self.ranks[p] for p in parts]

    def follows(self, before: int, token: int) -> bool:
        """Whether ``token`` can stand after ``before`` (-1: at the start)."""
        known = self.pairs.get((before, token))
        if known is None:
            expected = [token] if before < 0 else [before, token]
            known = self.pairs[before, token] = self.merged(b"".join(self.tokens[t] for t in expected)) == expected
        return known

    def step(self, state: State, byte: int) -> State:
        """The state after ``byte``."""
        ways: list[Way] = []
        last = None
        for before, node in state.ways:
            inside = self.trie[node].get(byte)
            if inside is None:
                continue
            if self.trie[inside]:
                ways.append((before, inside))
            # Only one token can end here, and the longest ones, which come first, are the likeliest.
            if last is None:
                token = self.token_at.get(inside)
                if token is not None and self.follows(before, token):
                    last = token
        key = (*ways, (last, 0))
        after = self.states.get(key)
        if after is None:
            after = self.states[key] = State(key)
        state.steps[byte] = after
        return after

    def piece(self, piece: bytes) -> list[int]:
        if piece in self.ranks:
            return [self.ranks[piece]]
        if len(self.states) > self.MOST_STATES:
            self._restart()
            self.pairs.clear()
        state, lasts = self.start, []
        for byte in piece:
            state = state.steps.get(byte) or self.step(state, byte)
            lasts.append(state.last)
        out, end = [], len(lasts)
        while end:
            out.append(lasts[end - 1])
            end -= len(self.tokens[out[-1]])
        return out[::-1]

    def _part(self, part: str) -> tuple[int, ...]:
        if len(self.parts) > self.MOST_PARTS:
            self.parts.clear()
        ids: list[int] = []
        for piece in PIECES.findall(part):
            # Words come back with other punctuation, so pieces are remembered as well.
            known = self.parts.get(piece)
            if known is None:
                known = tuple(self.piece(piece.encode()))
                if len(piece) < 64:
                    self.parts[piece] = known
            ids += known
        if len(part) < 64:
            self.parts[part] = tuple(ids)
        return tuple(ids)

    def encode(self, text: str) -> list[int]:
        known = self.parts.get
        out: list[int] = []
        for part in PARTS.findall(text):
            out += known(part) or self._part(part)
        return out


class Decoder:
    """Text from token ids in a stream: bytes of an unfinished character wait for the next tokens."""

    BLOCK = 4096

    def __init__(self, tokens: dict[int, bytes]):
        self.tokens = tokens

    def stream(self, ids: list[int]) -> Iterator[str]:
        characters = codecs.getincrementaldecoder("utf-8")("replace")
        for at in range(0, len(ids), self.BLOCK):
            yield characters.decode(b"".join(map(self.tokens.__getitem__, ids[at:at + self.BLOCK])))
        yield characters.decode(b"", True)


@lru_cache(maxsize=1)
def encoder_of(ranks_path: str) -> Encoder:
    """One encoder per Python worker, so what one task has worked out serves the next."""
    return Encoder(read_ranks(ranks_path))


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one token in base64 and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encode_documents(documents: DataFrame, ranks_path: str) -> DataFrame:
    """doc_id and token ids (array) of every whole text; a null text has none."""
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(ranks_path)
        for batch in batches:
            ids = pa.array([encoder.encode(x or "") for x in batch.column(1).to_pylist()], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["doc_id", "ids"])

    return _texts(documents).mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """doc_id and text of every row of (doc_id, ids); null ids give an empty text."""
    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder({rank: token for token, rank in read_ranks(ranks_path).items()})
        for batch in batches:
            texts = pa.array(["".join(decoder.stream(x or [])) for x in batch.column(1).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), texts], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")


def token_digests(documents: DataFrame, ranks_path: str) -> DataFrame:
    """What encoding and decoding each text gives, as digests to compare runs by.

    Columns: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by a space) and
    decoded_sha256 (of the UTF-8 text decoded from the ids). A null text counts as
    empty and has no tokens. Repeated rows are all returned; other columns of
    ``documents`` are ignored; an empty table gives an empty result.
    """
    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(ranks_path)
        decoder = Decoder(encoder.tokens)
        decimal = {rank: str(rank) for rank in encoder.tokens}
        for batch in batches:
            counts, ids_digests, text_digests = [], [], []
            for text in batch.column(1).to_pylist():
                ids = encoder.encode(text or "")
                decoded = hashlib.sha256()
                for part in decoder.stream(ids):
                    decoded.update(part.encode())
                counts.append(len(ids))
                ids_digests.append(hashlib.sha256(" ".join(map(decimal.__getitem__, ids)).encode()).hexdigest())
                text_digests.append(decoded.hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(text_digests, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return _texts(documents).mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _texts(documents: DataFrame) -> DataFrame:
    prepare_batches(documents.sparkSession)
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def document_tokens(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded and decoded again, as digests."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_digests(read_documents(spark, sf_dir), f"{folder}/byte_bpe_50k.tiktoken")
