"""A compact FM-index of word numbers, for phrases up to a fixed depth.

Suffixes are sorted by their first ``depth`` symbols only. That keeps sorting
cheap, and every phrase up to that length still has its own interval of rows.
Bits of the wavelet matrix are packed, with one count for each 64 of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


class PackedBits:
    """Bits with the number of ones before any position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits.astype(bool), bitorder="little")
        self.words = np.concatenate((packed, np.zeros(16 - len(packed) % 8, np.uint8))).view(np.uint64)
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)))[:-1].astype(np.uint32)

    def ones(self, position: np.ndarray) -> np.ndarray:
        word = position >> 6
        below = (np.uint64(1) << (position & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word].astype(np.int64) + np.bitwise_count(self.words[word] & below)

    def all_ones(self) -> np.ndarray:
        """The answers for all positions, for questions about many of them."""
        bits = np.unpackbits(self.words.view(np.uint8), bitorder="little")
        ones = np.zeros(len(bits) + 1, np.int32)
        np.cumsum(bits, dtype=np.int32, out=ones[1:])
        return ones


class WaveletMatrix:
    """Symbols by their bits, the highest first; all questions are asked for many positions at once."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        symbols = symbols.astype(np.int32)
        for bit in reversed(range(max(1, int(symbols.max(initial=0)).bit_length()))):
            one = (symbols >> bit) & 1 == 1
            left, right = np.flatnonzero(~one), np.flatnonzero(one)
            self.levels.append((bit, PackedBits(one), len(left)))
            symbols = np.concatenate((symbols[left], symbols[right]))
        starts = np.flatnonzero(np.concatenate(([True], symbols[1:] != symbols[:-1]))) if len(symbols) else np.zeros(0, np.int64)
        #: Where each symbol's places begin on the last level.
        self.base = np.zeros(int(symbols.max(initial=0)) + 2, np.int64)
        self.base[symbols[starts]] = starts

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        """How often each symbol stands before its position."""
        for bit, bits, zeros in self.levels:
            ones = bits.ones(position)
            position = np.where((symbol >> bit) & 1 == 1, zeros + ones, position - ones)
        return position - self.base[symbol]

    def distinct(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """The symbols in each range, sorted: the range's number, the symbol, and how often it stands before the range and before its end."""
        owner, symbol = np.arange(len(low), dtype=np.int32), np.zeros(len(low), np.int32)
        low, high = low.astype(np.int32), high.astype(np.int32)
        for _, bits, zeros in self.levels:
            ones = bits.all_ones()
            ones_low, ones_high = ones[low], ones[high]
            # Both halves of a range stay side by side, which keeps ranges and symbols sorted.
            low = np.stack((low - ones_low, ones_low + zeros), 1).ravel()
            high = np.stack((high - ones_high, ones_high + zeros), 1).ravel()
            some = np.flatnonzero(low < high)
            low, high, half = low[some], high[some], some >> 1
            owner, symbol = owner[half], symbol[half] << 1 | (some & 1).astype(np.int32)
        return owner, symbol, low - self.base[symbol], high - self.base[symbol]


def stable_order(keys: np.ndarray) -> np.ndarray:
    """The places of the keys, 0 or more, in the keys' order; equal keys keep theirs.

    Key and place are sorted as one number where they fit in 64 bits, which takes a fraction of the time.
    """
    bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + bits > 64:
        return np.argsort(keys, kind="stable")
    both = keys.astype(np.uint64) << np.uint64(bits) | np.arange(len(keys), dtype=np.uint64)
    both.sort()
    return (both & np.uint64((1 << bits) - 1)).astype(np.int64)


class PhraseIndex:
    """The rows of a text's suffixes, sorted by ``depth`` symbols; the text ends with a separator, 0."""

    def __init__(self, text: np.ndarray, depth: int):
        rank, span = text.astype(np.int64), 1
        order = stable_order(rank) if depth == 1 else rank
        while span < depth:
            step = min(span, depth - span)
            after = np.concatenate((rank[step:] + 1, np.zeros(min(step, len(rank)), np.int64)))[:len(rank)]
            pair = rank * (int(after.max(initial=0)) + 1) + after
            order = stable_order(pair)
            rank[order] = np.cumsum(np.concatenate(([0], np.diff(pair[order]) != 0)))
            span += step
        self.text, self.order = text, order
        #: Where each symbol's rows begin.
        self.first = np.concatenate(([0], np.cumsum(np.bincount(text))))
        self.starts = np.flatnonzero(np.concatenate(([True], np.diff(rank[order]) != 0)))
        #: For each row, the phrase of full depth that it begins with, numbered in order.
        self.phrase = rank[order].astype(np.int32) if depth > 1 else np.repeat(np.arange(len(self.starts), dtype=np.int32), np.diff(np.append(self.starts, len(text))))
        self.tree = WaveletMatrix(text[order - 1])

    def before(self, row: np.ndarray) -> np.ndarray:
        """The symbol before each row's suffix."""
        return self.text[self.order[row] - 1]

    def extend_left(self, symbol: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The first row of each phrase with a symbol put before it, from the phrase's first row."""
        return self.first[symbol] + self.tree.rank(symbol, low)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of whole groups, each about as large as a batch, from rows sorted by the key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if held and (cut or held[-1].column(key)[-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*held, batch[:cut]])
            held = []
        elif cut:
            yield pa.Table.from_batches([batch[:cut]])
        held.append(batch[cut:])
    if held:
        yield pa.Table.from_batches(held)
