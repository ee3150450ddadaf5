"""Byte-level BPE: encode texts in linear time, decode the ids again.

The longest tokens that start at each byte are found by an Aho-Corasick
automaton, whose keys are the tokens' bytes read as Latin-1. Encoding takes the
longest token that is compatible with the one before it and goes back a token
where none is. Two tokens are compatible if merging their joined bytes by rank
gives the two again; that is remembered for each pair. The result is exactly
that of merging by rank, without its cost on long pieces.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tabfit.llm.words import blocks, text_buffers

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Pieces that are encoded separately: words with their leading space, numbers, signs, white space.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encoded pieces, and encoded words with their signs, that a worker remembers.
REMEMBERED = 300_000
TWO_SPACES = re.compile(r"\s\s")
#: Longer pieces aren't remembered.
REMEMBERED_CHARS = 40


class BytePairs:
    """A vocabulary of byte sequences, the number of each being its rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.token = [b""] * (max(ranks.values()) + 1)
        self.keys = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.token[rank] = token
            self.keys.add_word(token.decode("latin-1"), rank)
        self.keys.make_automaton()
        self.sizes = [len(token) for token in self.token]
        self.most = max(self.sizes)
        self.longest: dict[str, int] = {}
        self.compatible: dict[tuple[int, int], bool] = {}
        self.edges: dict[int, tuple[list[int], list[int]] | None] = {}
        self.shorter: dict[int, int | None] = {}
        self.packed: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}
        self.pieces = regex.compile(PIECES)

    def _edges(self, token: int) -> tuple[list[int], list[int]] | None:
        """The ranks of the parts that stand at a token's left and right edge while it is merged; None if merging gives another result."""
        if token not in self.edges:
            parts = [bytes([b]) for b in self.token[token]]
            left, right = [self.ranks[parts[0]]], [self.ranks[parts[-1]]]
            while len(parts) > 1:
                rank, at = min((self.ranks.get(a + b, len(self.token)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == len(self.token):
                    break
                if at == 0:
                    left.append(rank)
                if at == len(parts) - 2:
                    right.append(rank)
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            self.edges[token] = (left, right) if len(parts) == 1 else None
        return self.edges[token]

    def _fits(self, first: int, second: int) -> bool:
        """Whether no merge across the border comes before the merges that make the two tokens; -1 stands for the piece's start."""
        known = self.compatible.get((first, second))
        if known is None:
            own, other = ([-1], [-1]) if first < 0 else self._edges(first), self._edges(second)
            known = own is not None and other is not None
            if known and first >= 0:
                right, left, i, j, end = own[1], other[0], 0, 0, len(self.token)
                while True:
                    next_right = right[i + 1] if i + 1 < len(right) else end
                    next_left = left[j + 1] if j + 1 < len(left) else end
                    across = self.ranks.get(self.token[right[i]] + self.token[left[j]], end)
                    if across < end and across < next_right and across <= next_left:
                        known = False
                        break
                    if next_right == next_left == end:
                        break
                    if next_right <= next_left:
                        i += 1
                    else:
                        j += 1
            if len(self.compatible) > 2_000_000:
                self.compatible.clear()
            self.compatible[first, second] = known
        return known

    def _next_shorter(self, token: int) -> int | None:
        """The longest token that begins this one."""
        if token not in self.shorter:
            text = self.token[token]
            self.shorter[token] = next((self.ranks[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self.ranks), None)
        return self.shorter[token]

    def _longest(self, text: str) -> int:
        """The longest token that begins the text."""
        begin = text[:self.keys.longest_prefix(text)]
        token = self.longest.get(begin)
        if token is None:
            token = self.longest[begin] = next(self.keys.get(begin[:n]) for n in range(len(begin), 0, -1) if begin[:n] in self.keys)
        return token

    def encode_piece(self, piece: bytes) -> tuple[int, ...] | list[int]:
        if (whole := self.ranks.get(piece)) is not None:
            return (whole,)
        text, size, most = piece.decode("latin-1"), len(piece), self.most
        sizes, compatible, longest = self.sizes, self.compatible, self._longest
        out, at, dead = [], 0, set()
        token: int | None = longest(text[:most])
        last = -1
        while True:
            end = at + sizes[token]
            fits = compatible.get((last, token))
            if end not in dead and (self._fits(last, token) if fits is None else fits):
                out.append(token)
                if end == size:
                    return out
                at, last = end, token
                token = longest(text[at:at + most])
            elif (token := self._next_shorter(token)) is None:
                dead.add(at)
                token = out.pop()
                at -= sizes[token]
                last = out[-1] if out else -1

    def _ids(self, text: str) -> bytes:
        return b"".join(self.packed.get(piece) or self._remember(self.packed, piece, np.array(self.encode_piece(piece.encode()), np.int32).tobytes())
                        for piece in self.pieces.findall(text))

    @staticmethod
    def _remember(known: dict[str, bytes], text: str, ids: bytes) -> bytes:
        if len(text) <= REMEMBERED_CHARS:
            if len(known) >= REMEMBERED:
                for old in list(islice(known, REMEMBERED // 4)):
                    del known[old]
            known[text] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, its pieces encoded one by one."""
        if TWO_SPACES.search(text):
            return np.frombuffer(self._ids(text), np.int32)
        # Where no white space follows another, a piece begins at each space, so what lies between two spaces can be encoded at once.
        first, *words = text.split(" ")
        known = self.words
        found = list(map(known.get, words))
        for i in [i for i, ids in enumerate(found) if ids is None]:
            found[i] = known.get(words[i]) or self._remember(known, words[i], self._ids(" " + words[i]))
        return np.frombuffer(self._ids(first) + b"".join(found), np.int32)

    def forget(self) -> None:
        """Let go of the pieces and words encoded so far."""
        self.packed.clear()
        self.words.clear()

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.token.__getitem__, ids))


@lru_cache(maxsize=2)
def byte_pairs(rank_file: bytes) -> BytePairs:
    """The vocabulary that a file's lines of base64 and rank give; a worker builds it once."""
    return BytePairs({base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines()) })


def read_ranks(folder: str | None = None) -> bytes:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def _appended(batch: pa.RecordBatch, column: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns[:-1], column], batch.schema.names)


def encode_texts(docs: DataFrame, ranks: bytes) -> DataFrame:
    """The rows with ``token_ids``, the ids of their whole ``text``, in place of any column of that name.

    A null or empty text has no ids. Strings that look like special tokens are
    ordinary text.
    """
    out = docs.drop("token_ids").selectExpr("*", "cast(array() as array<int>) as token_ids")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = byte_pairs(ranks)
        try:
            yield from encoded(own, batches)
        finally:  # the worker may wait for other work, with what it holds
            own.forget()

    def encoded(own: BytePairs, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, stop in blocks(text_buffers(batch.column("text"))[1]):
                part = batch[first:stop]
                ids = [own.encode(text) if text else np.empty(0, np.int32) for text in part.column("text").to_pylist()]
                ends = np.concatenate(([0], np.cumsum([len(x) for x in ids])))
                yield _appended(part, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids))))
    return out.mapInArrow(encode, out.schema)


def decode_tokens(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """The rows with ``decoded``, the bytes that their ``token_ids`` stand for; null and no ids give no bytes."""
    out = encoded.drop("decoded").selectExpr("*", "cast('' as binary) as decoded")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = byte_pairs(ranks)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch[first:first + 500]
                ids = part.column("token_ids").fill_null([])
                flat, ends = ids.flatten().to_numpy().tolist(), np.concatenate(([0], np.cumsum(ids.value_lengths().to_numpy()))).tolist()
                yield _appended(part, pa.array([own.decode(flat[a:b]) for a, b in zip(ends, ends[1:])], pa.binary()))
    return out.mapInArrow(decode, out.schema)


#: Pairs of tokens that a worker remembers while it also does other work.
REMEMBERED_PAIRS = 200_000


def encode_exactly(docs: DataFrame, ranks: bytes) -> DataFrame:
    """The rows with ``token_ids``, as ``encode_texts`` gives them, and ``is_exact``: whether they decode to the text again.

    One step does both, so that a task holds the vocabulary once, and what it
    remembers is bounded and let go of with its last row.
    """
    out = docs.drop("token_ids", "is_exact").selectExpr("*", "cast(array() as array<int>) as token_ids", "true as is_exact")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = byte_pairs(ranks)
        try:
            for batch in batches:
                for first, stop in blocks(text_buffers(batch.column("text"))[1]):
                    part, ids, exact = batch[first:stop], [], []
                    for text in part.column("text").to_pylist():
                        ids.append(own.encode(text) if text else np.empty(0, np.int32))
                        exact.append(own.decode(ids[-1].tolist()) == (text or "").encode())
                    if len(own.compatible) > REMEMBERED_PAIRS:
                        own.compatible.clear()
                    ends = np.concatenate(([0], np.cumsum([len(x) for x in ids])))
                    found = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))
                    yield pa.RecordBatch.from_arrays([*part.columns[:-2], found, pa.array(exact)], batch.schema.names)
        finally:
            own.forget()
            own.compatible.clear()
    return out.mapInArrow(encode, out.schema)
