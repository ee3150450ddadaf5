"""Find benchmark texts inside documents with an FM-index of each training shard.

A shard is what one task reads at a time. Only its runs of words that occur in
the benchmark can hold a benchmark phrase, so the index covers those runs,
parted by separators. All phrases are searched backwards at once by ranks in a
wavelet matrix; their places come from sampled suffix positions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfit.llm.words import LETTERS, blocks, located_words, text_buffers

WINDOW_WORDS = 13
#: Bytes of benchmark text that are searched for in one pass over the documents.
BENCHMARK_BYTES = 16 << 20
#: Every so many positions of a shard keep their place in the text.
SAMPLE_EVERY = 8

HITS = "n_words long, spans array<struct<start:long,stop:long,words:long>>, items array<string>"


@dataclass
class Phrases:
    """Distinct phrases of one length: their words' numbers, and the items that hold each."""

    words: np.ndarray
    items: np.ndarray
    begin: np.ndarray


class WaveletMatrix:
    """Counts of a symbol before a position, for many symbols and positions at once."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for bit in reversed(range(max(1, int(symbols.max(initial=0)).bit_length()))):
            ones = (symbols >> bit) & 1
            before = np.concatenate(([0], np.cumsum(ones, dtype=np.int64)))
            self.levels.append((bit, before, len(symbols) - int(before[-1])))
            symbols = np.concatenate((symbols[ones == 0], symbols[ones == 1]))

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        low = np.zeros_like(position)
        for bit, before, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            low = np.where(one, zeros + before[low], low - before[low])
            position = np.where(one, zeros + before[position], position - before[position])
        return position - low


class ShardIndex:
    """An FM-index of a sequence of symbols in which 0 parts the runs."""

    def __init__(self, text: np.ndarray):
        n = len(text)
        gaps = np.cumsum(text == 0)
        rank = np.where(text == 0, gaps - 1, text + (gaps[-1] if n else 0))  # each separator differs, so no order depends on what follows it
        order, step = np.argsort(rank, kind="stable"), 1
        while True:
            follow = np.concatenate((rank[step:], np.full(min(step, n), -1)))[:n]
            order = np.lexsort((follow, rank))
            new = np.empty(n, np.int64)
            change = (np.diff(rank[order]) != 0) | (np.diff(follow[order]) != 0)
            new[order] = np.concatenate(([0], np.cumsum(change))) if n else 0
            rank, step = new, step * 2
            if not n or rank.max() == n - 1:
                break
        before = text[order - 1]  # of the first position: the last symbol, a separator
        self.first = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=1))))
        self.last, self.tree = before, WaveletMatrix(before)
        self.kept = (order % SAMPLE_EVERY == 0) | (before == 0)
        self.place = order[self.kept]
        self.kept_before = np.concatenate(([0], np.cumsum(self.kept)))
        self.size = n

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each row of phrases occurs: pairs of its number and a position."""
        which = np.flatnonzero((phrases < len(self.first) - 1).all(axis=1))
        low, high = np.zeros(len(which), np.int64), np.full(len(which), self.size)
        for column in reversed(range(phrases.shape[1])):
            symbol = phrases[which, column]
            low = self.first[symbol] + self.tree.rank(symbol, low)
            high = self.first[symbol] + self.tree.rank(symbol, high)
            left = low < high
            which, low, high = which[left], low[left], high[left]
        count = high - low
        row = np.repeat(low - np.concatenate(([0], np.cumsum(count)))[:-1], count) + np.arange(count.sum())
        return np.repeat(which, count), self._locate(row)

    def _locate(self, row: np.ndarray) -> np.ndarray:
        out, steps, open_ = np.empty(len(row), np.int64), 0, np.arange(len(row))
        while len(open_):
            done = self.kept[row]
            out[open_[done]] = self.place[self.kept_before[row[done]]] + steps
            open_, row = open_[~done], row[~done]
            symbol = self.last[row]
            row, steps = self.first[symbol] + self.tree.rank(symbol, row), steps + 1
        return out


def benchmark_phrases(items: list[str | None], texts: pa.Array) -> tuple[np.ndarray, list[Phrases]]:
    """The benchmark's distinct words, sorted, and its distinct phrases by length."""
    hashes, _, _, ends = located_words(*text_buffers(texts), LETTERS)
    vocabulary, symbols = np.unique(hashes, return_inverse=True)
    by_length: dict[int, tuple[list, list]] = {}
    for i, (a, b) in enumerate(zip(ends[:-1], ends[1:])):
        if k := min(int(b - a), WINDOW_WORDS):
            windows, owners = by_length.setdefault(k, ([], []))
            windows.append(np.lib.stride_tricks.sliding_window_view(symbols[a:b] + 1, k))
            owners.append(np.full(b - a - k + 1, i))
    out = []
    for windows, owners in by_length.values():
        words, which = np.unique(np.concatenate(windows), axis=0, return_inverse=True)
        order = np.argsort(which.reshape(-1), kind="stable")
        out.append(Phrases(words, np.concatenate(owners)[order], np.concatenate(([0], np.cumsum(np.bincount(which.reshape(-1)))))))
    return vocabulary, out


def _found_in_shard(texts: pa.Array, vocabulary: np.ndarray, phrases: list[Phrases]) -> tuple[np.ndarray, ...]:
    """Each text's words; the first and last byte of each word that is hit; and pairs of a text and an item in it."""
    data, offsets = text_buffers(texts)
    shortest = min((p.words.shape[1] for p in phrases), default=1)
    n_words, runs, byte, text_of = [np.empty(0, np.int64)], [], [], []
    for first, stop in blocks(offsets):
        part = offsets[first:stop + 1]
        hashes, starts, stops, ends = located_words(data[part[0]:part[-1]], part - part[0], LETTERS)
        n_words.append(np.diff(ends))
        at = np.minimum(np.searchsorted(vocabulary, hashes), max(0, len(vocabulary) - 1))
        known = vocabulary[at] == hashes if len(vocabulary) else np.zeros(len(hashes), bool)
        owner = np.repeat(np.arange(first, stop), np.diff(ends))
        breaks = np.flatnonzero(np.concatenate(([True], (known[1:] != known[:-1]) | (owner[1:] != owner[:-1]), [True])))
        long = np.diff(breaks) >= shortest if len(hashes) else np.zeros(0, bool)
        long = np.repeat(long, np.diff(breaks)) & known if len(hashes) else known
        keep = np.flatnonzero(long)
        apart = np.flatnonzero(np.concatenate(([True], (np.diff(keep) != 1) | (owner[keep[1:]] != owner[keep[:-1]])))) if len(keep) else keep
        runs.append(np.insert(at[keep] + 1, apart, 0))
        byte.append(np.insert(np.stack((starts[keep], stops[keep]), 1) + part[0], apart, 0, axis=0))
        text_of.append(np.insert(owner[keep], apart, -1))
    text = np.concatenate([*runs, [0]]).astype(np.int64) if runs else np.zeros(1, np.int64)
    hit, pairs = np.zeros(len(text) + 1, np.int64), [np.empty((0, 2), np.int64)]
    if len(text) > 1:
        used = np.unique(text)  # the shard's own words, numbered anew, keep the ranks short
        number = np.full(len(vocabulary) + 1, len(used))
        number[used] = np.arange(len(used))
        index, text_of = ShardIndex(number[text]), np.concatenate(text_of)
        for p in phrases:
            which, at = index.search(number[p.words])
            np.add.at(hit, at, 1)
            np.add.at(hit, at + p.words.shape[1], -1)
            seen = np.unique(np.stack((text_of[at], which), 1), axis=0)
            count = p.begin[seen[:, 1] + 1] - p.begin[seen[:, 1]]
            item = np.repeat(p.begin[seen[:, 1]] - np.concatenate(([0], np.cumsum(count)))[:-1], count) + np.arange(count.sum())
            pairs.append(np.stack((np.repeat(seen[:, 0], count), p.items[item]), 1))
    hit = np.flatnonzero(np.cumsum(hit)[:-1])
    where = np.concatenate(byte)[hit] if len(hit) else np.empty((0, 2), np.int64)
    return np.concatenate(n_words), where, text_of[hit] if len(hit) else hit, np.unique(np.concatenate(pairs), axis=0), data, offsets


def _merged(text: np.ndarray, where: np.ndarray, earlier: list[dict] | None) -> list[dict]:
    """Spans of neighbouring hit words, in code points; ``earlier``: those that other benchmark blocks gave."""
    chars = np.concatenate(([0], np.cumsum((text & 0xC0) != 0x80)))
    words = {(int(chars[a]), int(chars[b])) for a, b in where}
    between = np.concatenate(([0], np.cumsum(LETTERS[text] != 0)))
    byte_at = np.flatnonzero((text & 0xC0) != 0x80)
    for span in earlier or ():
        a, b = byte_at[span["start"]], int(np.searchsorted(chars, span["stop"]))
        _, starts, stops, _ = located_words(text[a:b], np.array([0, b - a]), LETTERS)
        words |= {(int(chars[x + a]), int(chars[y + a])) for x, y in zip(starts, stops)}
    out: list[dict] = []
    for start, stop in sorted(words):
        if out and between[byte_at[start]] == between[byte_at[out[-1]["stop"]] if out[-1]["stop"] < len(byte_at) else len(text)]:
            out[-1]["stop"], out[-1]["words"] = stop, out[-1]["words"] + 1
        else:
            out.append({"start": start, "stop": stop, "words": 1})
    return out


def _searcher(items: list[str | None], texts: pa.Array) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    vocabulary, phrases = benchmark_phrases(items, texts)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, where, owner, pairs, data, offsets = _found_in_shard(batch.column("text"), vocabulary, phrases)
            spans, found = batch.column("spans").to_pylist(), batch.column("items").to_pylist()
            for i in np.unique(owner).tolist():
                spans[i] = _merged(data[offsets[i]:offsets[i + 1]], where[owner == i] - offsets[i], spans[i])
            for i, item in pairs.tolist():
                if items[item] is not None:
                    found[i] = [*found[i], items[item]]
            done = {"n_words": pa.array(n_words, pa.int64()), "spans": pa.array(spans, batch.schema.field("spans").type),
                    "items": pa.array([sorted(set(x)) for x in found], pa.list_(pa.string()))}
            yield pa.RecordBatch.from_arrays([done.get(name, batch.column(name)) for name in batch.schema.names], batch.schema.names)
    return search


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents with what the benchmark has in common with each of them.

    docs: a column ``text`` and any others; benchmark: ``item_id`` and ``text``.
    Adds, in place of columns of these names: ``n_words``; ``spans``, the
    stretches of text to remove, each with its first code point, the one after
    its last, and its words; and ``items``, the sorted ids, as text, of the
    benchmark rows that have a phrase in the document. A phrase is 13 words in a
    row, or a whole shorter text. A null or empty text has no words and no
    phrases. Benchmark rows without an id give spans, but no item; rows with the
    same id are one item.

    The benchmark is searched for in blocks of ``BENCHMARK_BYTES``, each in one
    pass over the documents' rows, without a shuffle.
    """
    benchmark = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text")).filter("text is not null")
    size = benchmark.agg(F.sum(F.octet_length("text") + 32)).first()[0] or 0
    parts = -(-size // BENCHMARK_BYTES)
    out = docs.drop("n_words", "spans", "items").withColumns({
        "n_words": F.lit(0).cast("long"), "spans": F.array().cast("array<struct<start:long,stop:long,words:long>>"),
        "items": F.array().cast("array<string>")})
    for part in range(max(1, parts)):
        rows = benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, parts))) == part).toArrow()
        out = out.mapInArrow(_searcher(rows.column("item_id").to_pylist(), rows.column("text")), out.schema)
    return out


def is_contaminated(n_hit: str, n_words: str):
    """Benchmark phrases cover a twentieth of the words or more."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, n_items, items_sha256, contaminated."""
    hits = benchmark_hits(docs.select("doc_id", "text"), benchmark)
    return hits.select(
        "doc_id", "n_words", F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["words"]).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
    ).withColumn("contaminated", is_contaminated("n_hit", "n_words"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, as they are, that the benchmark doesn't contaminate."""
    hits = benchmark_hits(docs.withColumn("document", F.struct("*")).select("document", "text"), benchmark)
    hits = hits.withColumn("n_hit", F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["words"]))
    return hits.filter(~is_contaminated("n_hit", "n_words")).select("document.*")
