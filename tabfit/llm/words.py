"""Words of many texts at once, as 64-bit hashes in numpy arrays.

The texts of an Arrow array are read as UTF-8 bytes. A table of 256 entries
maps each byte to 0 (between words) or to its letter, so that the words of a
whole block of texts are found and hashed without a Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that are worked on together; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def byte_table(separators: bytes) -> np.ndarray:
    """A byte's letter plus one, A-Z lower-cased; 0 for the separators."""
    table = np.arange(1, 257, dtype=np.uint16).astype(np.uint8)
    table[65:91] += 32
    table[list(separators)] = 0
    return table


#: Words of letters and digits: every ASCII sign parts them, other scripts' characters don't.
LETTERS = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))
#: Words between white space.
SPACED = byte_table(b" \t\n\v\f\r")


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each number's bits over all 64."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes, one after the other, and where each begins and ends; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if not len(texts) or data is None or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(offsets: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows, each of about ``size`` bytes and one row at least."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        stop = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, stop
        first = stop


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((BASE, INVERSE)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def _piece_hashes(letters: np.ndarray, edge: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    inside = letters != 0
    starts = np.flatnonzero(inside & (np.concatenate(([True], ~inside[:-1])) | edge[:-1]))
    ends = np.flatnonzero(inside & (np.concatenate((~inside[1:], [True])) | edge[1:])) + 1
    up, down = _power_tables(len(letters) + 1)
    sums = np.zeros(len(letters) + 1, np.uint64)
    np.cumsum(letters * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts]), starts, ends


def located_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, ...]:
    """The hash of each word, in order, its first byte and the one after it; and for each text where its words begin and end among them."""
    letters = table[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    found, at = [(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))], 0
    while at < len(data):  # a long text is taken in pieces that end between words
        end = at + 2 * BLOCK_BYTES
        if end < len(data):
            gaps = np.flatnonzero(letters[at:end] == 0)
            while not len(gaps) and end < len(data):
                gaps = np.flatnonzero(letters[end:end + BLOCK_BYTES] == 0) + (end - at)
                end += BLOCK_BYTES
            end = at + int(gaps[-1]) + 1 if len(gaps) else len(data)
        end = min(end, len(data))
        hashes, starts, stops = _piece_hashes(letters[at:end], edge[at:end + 1])
        found.append((hashes, starts + at, stops + at))
        at = end
    hashes, starts, stops = map(np.concatenate, zip(*found))
    return hashes, starts, stops, np.searchsorted(starts, offsets)


def text_words(texts: pa.Array, table: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For block after block: its rows' range, its word hashes and where each text's words begin and end."""
    data, offsets = text_buffers(texts)
    for first, stop in blocks(offsets):
        part = offsets[first:stop + 1]
        hashes, _, _, ends = located_words(data[part[0]:part[-1]], part - part[0], table)
        yield first, stop, hashes, ends
