"""Remove passages that stand earlier in the corpus, found with an FM-index per shard.

A shard holds what can be equal: each window of ``WINDOW_WORDS`` words goes to
the shard that its least word sequence of ``ANCHOR_WORDS`` names, together with
its neighbours of the same choice, so equal windows always meet. Only choices
that occur more than once are sent at all. In its shard, every stretch of text
is searched backwards through the index, a word at a time, which gives the rows
of the index that begin with each window, and so the place where it first stood.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabfit.llm.fm_index import PhraseIndex, whole_groups
from tabfit.llm.words import mix, text_words

WINDOW_WORDS, ANCHOR_WORDS = 20, 5
#: Windows in a row that travel together, at most.
STRETCH_WINDOWS = 64
#: Stretches of one choice in a shard, about; a more frequent choice is dealt to several shards first.
SHARD_STRETCHES = 4096
#: Bytes of a word's hash that are sent: two windows that differ in one word are taken for equal once in 2^40 such pairs.
WORD_BYTES = 5
#: Stands for a missing doc_id, so that such documents come last.
LAST_ID = (1 << 63) - 1

#: Words between white space, as they are written.
WRITTEN = np.arange(1, 257, dtype=np.uint16).astype(np.uint8)
WRITTEN[list(b" \t\n\v\f\r")] = 0
WRITTEN[255] = 255  # never a byte of UTF-8


def _extreme(values: np.ndarray, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of each so many values in a row as a window has sequences."""
    span, width = 1, WINDOW_WORDS - ANCHOR_WORDS + 1
    while span < width:
        step = min(span, width - span)
        values = pick(values[:-step], values[step:])
        span += step
    return values


def _stretches(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with the same choice: text, first window (by word), one after the last, and the choice.

    Last come choices that stand more than once in a row, so that one run may hold equal windows.
    """
    n = len(words) - WINDOW_WORDS + 1
    if n < 1:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    m = len(words) - ANCHOR_WORDS + 1
    sequence = np.zeros(m, np.uint64)
    for j in range(ANCHOR_WORDS):
        sequence = mix(sequence + words[j:m + j])
    least = _extreme(sequence, np.minimum)
    around = np.zeros(WINDOW_WORDS - ANCHOR_WORDS, np.uint64)
    chosen = sequence[_extreme(np.concatenate((around, least, around)), np.maximum) == sequence]
    text = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    inside = text[:n] == text[WINDOW_WORDS - 1:]
    new = np.concatenate(([True], (least[1:] != least[:-1]) | (text[1:n] != text[:n - 1]) | (inside[1:] != inside[:-1])))
    since = np.arange(n) - np.flatnonzero(new)[np.cumsum(new) - 1]
    first = np.flatnonzero(since % STRETCH_WINDOWS == 0)
    stop, whole = np.append(first[1:], n), inside[first]
    first, stop = first[whole], stop[whole]
    return text[first], first, stop, least[first].view(np.int64), chosen[1:][chosen[1:] == chosen[:-1]].view(np.int64)


def _choices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, _, words, ends in text_words(batch.column("text"), WRITTEN):
            text, start, _, choice, twice = _stretches(words, ends)
            # A choice that one run holds twice counts once more, at no place.
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(pa.array(np.concatenate((text + first, np.full(len(twice), first))))), pa.array(np.concatenate((choice, twice))),
                pa.array(np.concatenate((start - ends[text], np.full(len(twice), -1))).astype(np.int32))], ["id", "choice", "at"])


#: A run of windows; its words, or null where it is known to stand earlier; whether it has met only a part of what it may equal.
STRETCH = "shard long, id long, text_hash long, start int, windows int, words binary, again boolean"
STRETCH_COLUMNS = [column.split()[0] for column in STRETCH.split(", ")]


def _packed(words: np.ndarray, first: np.ndarray, size: np.ndarray) -> pa.Array:
    """For each first word and number of words, their shortened hashes as one binary value."""
    ends = np.concatenate(([0], np.cumsum(size)))
    at = np.repeat(first - ends[:-1], size) + np.arange(ends[-1])
    data = np.ascontiguousarray(words[at].view(np.uint8).reshape(-1, 8)[:, :WORD_BYTES])
    return pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer((ends * WORD_BYTES).astype(np.int32)), pa.py_buffer(data)])


def _sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches that may stand elsewhere too, with their words and shards."""
    for batch in batches:
        known = batch.column("repeated")
        for begin, stop, words, ends in text_words(batch.column("text"), WRITTEN):
            text, first, last, choice, _ = _stretches(words, ends)
            part = known[begin:stop]
            marked, parts = part.flatten().field("at").to_numpy(), part.flatten().field("parts").to_numpy()
            owner = np.repeat(np.arange(stop - begin), part.value_lengths().fill_null(0).to_numpy())
            order = np.argsort(place := owner << 32 | marked)
            own = text << 32 | first - ends[text]
            at = np.minimum(np.searchsorted(place[order], own), max(0, len(place) - 1))
            hit = np.flatnonzero(place[order][at] == own) if len(place) else np.empty(0, np.int64)
            text, first, last, choice, parts = text[hit], first[hit], last[hit], choice[hit], parts[order][at[hit]] if len(hit) else hit
            row = pa.array(text + begin)
            salt = mix(first.astype(np.uint64) + mix(batch.column("text_hash").take(row).to_numpy().view(np.uint64))) % np.maximum(parts, 1).astype(np.uint64)
            shard = np.where(parts > 1, mix(choice.view(np.uint64) + mix(salt + np.uint64(1))).view(np.int64), choice)
            yield pa.RecordBatch.from_arrays([
                pa.array(shard), batch.column("id").take(row), batch.column("text_hash").take(row), pa.array((first - ends[text]).astype(np.int32)),
                pa.array((last - first).astype(np.int32)), _packed(words, first, last - first + WINDOW_WORDS - 1), pa.array(parts > 1)], STRETCH_COLUMNS)


def first_places(index: PhraseIndex, ends: np.ndarray, place: np.ndarray) -> np.ndarray:
    """For each word at which a window begins, the least place of an equal window; -1 for the others.

    ``ends``: each stretch's separator in the text; ``place``: of each word.
    All stretches are searched backwards together, from their last words.
    """
    least = np.minimum.reduceat(place[index.order], index.starts)
    sizes = np.diff(np.concatenate(([-1], ends))) - 1
    out = np.full(len(place), -1, np.int64)
    order = np.argsort(-sizes, kind="stable")
    ends, sizes = ends[order], sizes[order]
    low = np.zeros(len(ends), np.int64)
    for step in range(1, int(sizes.max(initial=0)) + 1):
        open_ = int(np.searchsorted(-sizes, -step, "right"))
        at = ends[:open_] - step
        low = index.extend_left(index.text[at], low[:open_])
        if step >= WINDOW_WORDS:
            # The match is now a word longer than a window: its last word is let go.
            phrase = index.phrase[low]
            low = index.starts[phrase]
            out[at] = least[phrase]
    return out


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of windows (start, stop) that stood earlier in the shard; and for stretches marked ``again`` the other windows, one by one, for a second dealing."""
    for table in whole_groups(batches, "shard"):
        done = table.filter(pa.compute.is_null(table.column("words")))
        if done.num_rows:
            yield from done.to_batches()
            table = table.filter(pa.compute.is_valid(table.column("words")))
        if table.num_rows:
            yield _repeats_in_shard(table)


def _repeats_in_shard(table: pa.Table) -> pa.RecordBatch:
    ids, hashes, starts = (table.column(c).to_numpy() for c in ("id", "text_hash", "start"))
    order = np.lexsort((starts, hashes, ids))
    table = table.take(pa.array(order))
    ids, hashes, starts = ids[order], hashes[order], starts[order]
    rank = np.cumsum(np.concatenate(([0], (np.diff(ids) != 0) | (np.diff(hashes) != 0) | (np.diff(starts) != 0))))  # repeated rows share a rank
    coded = table.column("words").combine_chunks()
    coded = (coded.chunk(0) if isinstance(coded, pa.ChunkedArray) else coded).dictionary_encode()
    which, texts = coded.indices.to_numpy(), coded.dictionary
    first = np.unique(which, return_index=True)[1]  # of equal stretches, the earliest is searched
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[:len(texts) + 1].astype(np.int64) // WORD_BYTES
    words = np.zeros((offsets[-1], 8), np.uint8)
    words[:, :WORD_BYTES] = np.frombuffer(texts.buffers()[2], np.uint8)[:offsets[-1] * WORD_BYTES].reshape(-1, WORD_BYTES)
    symbols = np.unique(hashes_of := words.view(np.uint64).reshape(-1), return_inverse=True)[1] + 1
    text = np.insert(symbols, offsets[1:], 0)
    sizes = np.diff(offsets)
    ends = np.cumsum(sizes + 1) - 1
    within = np.arange(len(text)) - np.repeat(ends - sizes, sizes + 1)
    place = np.repeat(rank[first], sizes + 1) << 32 | within
    found = first_places(PhraseIndex(text, WINDOW_WORDS), ends, place)
    windows = sizes - WINDOW_WORDS + 1
    begin = np.concatenate(([0], np.cumsum(windows)))
    is_window = within < np.repeat(windows, sizes + 1)
    earlier = (found < place)[is_window]
    # Windows of every row: of the earliest equal stretch as found, of the later ones all.
    count = windows[which]
    row = np.repeat(np.arange(len(which)), count)
    at = np.arange(len(row)) - np.repeat(np.concatenate(([0], np.cumsum(count)))[:-1], count)
    gone = earlier[begin[which[row]] + at] | (rank > rank[first][which])[row]
    edge = np.concatenate(([True], (gone[1:] != gone[:-1]) | (row[1:] != row[:-1]), [True]))
    run = np.flatnonzero(edge)
    run, stop = run[:-1][gone[run[:-1]]], run[1:][gone[run[:-1]]]
    again = table.column("again").to_numpy()
    left = np.flatnonzero(~gone & again[row])
    word = offsets[which[row[left]]] + at[left]
    key = np.zeros(len(left), np.uint64)
    for j in range(WINDOW_WORDS if len(left) else 0):
        key = mix(key + hashes_of[word + j])
    rows = np.concatenate((row[run], row[left]))
    packed = _packed(hashes_of, word, np.full(len(left), WINDOW_WORDS))
    return pa.RecordBatch.from_arrays([
        pa.array(np.concatenate((ids[row[run]], key.view(np.int64)))), pa.array(ids[rows]), pa.array(hashes[rows]),
        pa.array((starts[rows] + at[np.concatenate((run, left))]).astype(np.int32)),
        pa.array(np.concatenate((stop - run, np.ones(len(left), np.int64))).astype(np.int32)),
        pa.concat_arrays([pa.nulls(len(run), pa.binary()), packed]), pa.array(np.zeros(len(rows), bool))], STRETCH_COLUMNS)


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        gone = batch.column("gone")
        own = pa.compute.is_valid(gone).to_numpy(zero_copy_only=False)
        counts, removed, kept = [], [], []
        for i, (text, is_copy, text_hash) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("text", "is_copy", "text_hash")))):
            words = (text or "").encode().split()
            left = words
            if is_copy and len(words) >= WINDOW_WORDS:
                left = []
            elif own[i]:
                hit = np.zeros(len(words) + 1, np.int64)
                for run in gone[i].as_py():
                    if run["text_hash"] == text_hash:
                        hit[run["start"]] += 1
                        hit[run["start"] + run["windows"] + WINDOW_WORDS - 1] -= 1
                left = [words[j] for j in np.flatnonzero(np.cumsum(hit)[:-1] == 0)]
            counts.append(len(words))
            removed.append(len(words) - len(left))
            kept.append(b" ".join(left).decode())
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                                         ["id", "n_words", "n_removed", "kept_text"])


def _later_copies(texts: DataFrame) -> DataFrame:
    """For each id, the hashes of its texts that a smaller id has as well."""
    keys = texts.filter("text is not null").select("id", F.xxhash64("text").alias("text_hash"), F.octet_length("text").alias("size"))
    first = keys.groupBy("text_hash", "size").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    return keys.join(first, ["text_hash", "size"]).filter("id > first").groupBy("id").agg(F.collect_set("text_hash").alias("copies"))


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """Each document without the words of any ``WINDOW_WORDS`` words in a row that also begin earlier in the corpus.

    Takes doc_id (a whole number) and text, and returns one row for each row
    given: doc_id, n_words, n_removed, and kept_text, the words that stay, joined
    by a space. Earlier is a smaller doc_id, or the same document further up.
    Words are the runs between white space, unchanged. A null or empty text has
    no words; a text shorter than a window keeps all. Rows that agree in doc_id
    and text count as one document, different texts with one doc_id come in the
    order of their hashes, and documents without an id come last.

    Whole copies of a text are told by their hash and not searched for. A choice
    of windows that more than ``SHARD_STRETCHES`` stretches share is dealt to
    several shards; what none of them has seen before meets once more, window by
    window, so no shard grows with the number of its copies.
    """
    kind = docs.schema["doc_id"].dataType
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("id"), F.col("text").cast("string").alias("text"))
    is_copy: Column = F.coalesce(F.array_contains("copies", F.xxhash64("text")), F.lit(False))
    # The texts are joined by id three times; Spark shuffles them once and reads that again.
    known = texts.join(_later_copies(texts), "id", "left").select("id", "text", is_copy.alias("is_copy"), F.xxhash64("text").alias("text_hash"))
    own = known.filter(~F.col("is_copy"))
    choices = own.select("id", "text").mapInArrow(_choices, "id long, choice long, at int")
    counts = choices.groupBy("choice").agg(F.ceil(F.count("*") / SHARD_STRETCHES).cast("int").alias("parts"), F.count("*").alias("n")).filter("n > 1").drop("n")
    # Spark splits a choice that very many stretches share only if both sides of the join are shuffled for it alone, not for the counting.
    counts = counts.repartition(F.xxhash64("choice"))
    repeated = choices.join(counts, "choice").groupBy("id").agg(F.collect_list(F.struct("at", "parts")).alias("repeated"))
    dealt = own.join(repeated, "id").select("id", "text", "text_hash", "repeated").mapInArrow(_sent, STRETCH)
    for _ in range(2):
        dealt = dealt.repartition("shard").sortWithinPartitions("shard").mapInArrow(_repeats, STRETCH)
    gone = dealt.filter("words is null").groupBy("id").agg(F.collect_list(F.struct("text_hash", "start", "windows")).alias("gone"))
    out = known.join(gone, "id", "left").mapInArrow(_kept, "id long, n_words long, n_removed long, kept_text string")
    return out.select(F.when(F.col("id") != LAST_ID, F.col("id")).cast(kind).alias("doc_id"), "n_words", "n_removed", "kept_text")
