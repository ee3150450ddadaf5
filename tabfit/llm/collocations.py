"""Find words that belong together: phrases more frequent than their parts explain.

Each shard of a few million words gets an FM-index of its text and one of the
text reversed. From a word's interval in both, phrases grow by a word to the
right or left, each step giving all extensions with their counts. The shards'
counts are summed in Spark.

Phrases travel as the codes of their words, 42 bits each. A pair's count rides
on the first phrase of three words that it begins, so one shuffle sums both.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabfit.llm.fm_index import PhraseIndex, stable_order
from tabfit.llm.scratch import checkpointed
from tabfit.llm.words import blocks, byte_table, located_words, mix, text_buffers

#: Phrases of two or three words count from this frequency on.
LEAST_COUNT = 10
#: A phrase is part of a longer one if that makes up so much of its occurrences.
PART_PERCENT = 50
#: Words that a shard's index holds, about.
SHARD_WORDS = 1_500_000
#: Phrases of a shard that are extended, or handed on, together.
PART_ROWS = 1 << 18
#: Words that make up this share of all or more: 2,000 at most. Pairs of them are dealt to SPREAD places.
FREQUENT_SHARE, SPREAD = 1 / 2000, 64
#: A word's code: 41 bits of its hash and a leading one; words that would share a code with a frequent one are numbered instead.
CODE_BITS = 42

MARKS = b".,;:!?\n\v\f\r"
WORDS = byte_table(b" \t" + MARKS)
IS_MARK = np.zeros(256, np.int64)
IS_MARK[list(MARKS)] = 1


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """For shard after shard: each word's hash, which tells languages apart, its piece, language (by number), and letters (bytes and where they begin and end); and the languages."""
    held: list[tuple[np.ndarray, ...]] = []
    languages: dict[str, int] = {}
    size = pieces = 0
    for batch in batches:
        data, offsets = text_buffers(batch.column("text"))
        numbers = np.array([languages.setdefault(x, len(languages)) for x in batch.column("lang").to_pylist()], np.int64)
        salts = mix(batch.column("lang_hash").to_numpy().view(np.uint64))
        for first, stop in blocks(offsets):
            part = offsets[first:stop + 1]
            own = data[part[0]:part[-1]]
            hashes, starts, stops, ends = located_words(own, part - part[0], WORDS)
            if not len(hashes):
                continue
            text = np.repeat(np.arange(first, stop), np.diff(ends))
            mark = np.cumsum(IS_MARK[own])[starts]
            piece = np.cumsum(np.concatenate(([1], (np.diff(mark) != 0) | (np.diff(text) != 0)))) + pieces
            held.append((mix(hashes + salts[text]), piece, numbers[text], own, starts, stops))
            size, pieces = size + len(hashes), int(piece[-1])
            if size >= SHARD_WORDS:
                yield held, list(languages)
                held, size = [], 0
    if held:
        yield held, list(languages)


def _letters(own: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    ends = np.concatenate(([0], np.cumsum(stops - starts)))
    at = np.repeat(starts - ends[:-1], stops - starts) + np.arange(ends[-1])
    return pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer((WORDS[own[at]] - 1).astype(np.uint8))])


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of each shard with their counts; and each language's number of words, for the word null."""
    names = ["lang", "word", "hash", "n"]
    for held, languages in _shards(batches):
        hashes = np.concatenate([part[0] for part in held])
        distinct, first, count = np.unique(hashes, return_index=True, return_counts=True)
        begin = np.cumsum([0, *(len(part[0]) for part in held)])
        names_of = pa.array(languages)
        for k, (_, _, language, own, starts, stops) in enumerate(held):
            here = np.flatnonzero((first >= begin[k]) & (first < begin[k + 1]))
            at = first[here] - begin[k]
            yield pa.RecordBatch.from_arrays([names_of.take(pa.array(language[at])), _letters(own, starts[at], stops[at]),
                                              pa.array(distinct[here].view(np.int64)), pa.array(count[here])], names)
        total = np.bincount(np.concatenate([part[2] for part in held]), minlength=len(languages))
        yield pa.RecordBatch.from_arrays([names_of, pa.nulls(len(languages), pa.string()), pa.array(np.zeros(len(languages), np.int64)), pa.array(total)], names)


def extensions(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All phrases of two and of three words in a text of word numbers that ends with 0, which parts its pieces.

    Returns rows of words and count, and for each phrase of three words the row
    of the pair that it begins with; those of one pair stand together. Each
    index is dropped as soon as it has answered, and the pairs are extended a
    part at a time, so that little is held at once.
    """
    forward = PhraseIndex(text, 1)
    first, tree = forward.first, forward.tree
    del forward
    word, left, low, high = tree.distinct(first[1:-1], first[2:])
    del tree
    count = high - low
    # Read backwards, the words before a word follow it, and part its interval in their order.
    begin = first[1] + np.cumsum(count) - count
    whole = np.flatnonzero(left)
    whole = whole[stable_order(left[whole].astype(np.int64) * len(first) + word[whole])]
    pairs, begin = np.stack((left[whole], word[whole] + 1, count[whole]), 1).astype(np.int32), begin[whole]
    del word, left, low, high, count, whole
    back = PhraseIndex(np.append(text[-2::-1], 0), 2)
    once, more = np.flatnonzero(pairs[:, 2] == 1), np.flatnonzero(pairs[:, 2] > 1)
    found = [(once, back.before(begin[once]), np.ones(len(once), np.int32))]  # one row, one word
    tree = back.tree
    del back
    for at in range(0, len(more), PART_ROWS):
        some = more[at:at + PART_ROWS]
        owner, right, low, high = tree.distinct(begin[some], begin[some] + pairs[some, 2])
        found.append((some[owner], right, high - low))
    del tree, begin
    pair, right, count = (np.concatenate(column).astype(np.int32) for column in zip(*found))
    found.clear()
    whole = np.flatnonzero(right)
    pair = pair[whole]
    return pairs, np.stack((pairs[pair, 0], pairs[pair, 1], right[whole], count[whole]), 1), pair


#: ``counts``: of the three words in the upper half, of the pair that goes with them in the lower.
PHRASES = "a long, b long, place int, counts long"


def _phrase_counter(numbered: np.ndarray, frequent: np.ndarray):
    """Counts phrases by shard; ``numbered``: sorted hashes of words with a number for a code; ``frequent``: of the most frequent words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held, _ in _shards(batches):
            yield from _shard_phrases(held, numbered, frequent)  # a call for each, so that nothing of one shard is held during the next
    return count


def _shard_phrases(held: list[tuple[np.ndarray, ...]], numbered: np.ndarray, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    hashes, piece = (np.concatenate([part[k] for part in held]) for k in (0, 1))
    held.clear()
    distinct, symbols, count = np.unique(hashes, return_inverse=True, return_counts=True)
    del hashes
    # Frequent words get the low numbers: their upper bits are the same, so that the index parts them late.
    order = np.argsort(-count, kind="stable")
    distinct, symbols = distinct[order], np.argsort(order)[symbols]
    text = np.append(np.insert(symbols + 1, np.flatnonzero(np.diff(piece)) + 1, 0), 0)
    del symbols, piece
    pairs, triples, pair_of = extensions(text)
    del text
    code = np.concatenate(([0], codes(distinct, numbered)))
    often = np.concatenate(([False], np.isin(distinct, frequent)))
    # Each pair's count goes with the first triple that it begins, or with a triple without a third word.
    begins = np.flatnonzero(np.diff(pair_of, prepend=-1))
    carried = np.zeros(len(triples), np.int32)
    carried[begins] = pairs[pair_of[begins], 2]
    alone = np.delete(pairs, pair_of[begins], axis=0)
    del pair_of, begins, pairs

    def rows(one: np.ndarray, two: np.ndarray, three: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        place = np.where(often[one] & often[two], 1 + mix(code[three].astype(np.uint64)).astype(np.int64) % SPREAD, 0)
        one, two, three = code[one], code[two], code[three]
        return pa.RecordBatch.from_arrays([pa.array(one << 22 | two >> 20), pa.array((two & 0xFFFFF) << 42 | three), pa.array(place.astype(np.int32)), pa.array(counts)],
                                          ["a", "b", "place", "counts"])
    for at in range(0, len(triples), PART_ROWS):
        one, two, three, count = triples[at:at + PART_ROWS].T
        yield rows(one, two, three, count.astype(np.int64) << 32 | carried[at:at + PART_ROWS])
    for at in range(0, len(alone), PART_ROWS):
        one, two, count = alone[at:at + PART_ROWS].T
        yield rows(one, two, np.zeros_like(one), count.astype(np.int64))


def codes(hashes: np.ndarray, numbered: np.ndarray) -> np.ndarray:
    code = (hashes >> np.uint64(23) | np.uint64(1 << 41)).astype(np.int64)
    if len(numbered):
        at = np.minimum(np.searchsorted(numbered, hashes), len(numbered) - 1)
        code = np.where(numbered[at] == hashes, at + 1, code)
    return code


def _known_words(rows: DataFrame) -> DataFrame:
    """Words that occur ``LEAST_COUNT`` times or more, and those that share 41 bits of the hash with one: lang, word, hash, n, shares. A language's total has no word."""
    words = rows.mapInArrow(_words, "lang string, word string, hash long, n long").groupBy("lang", "word", "hash").agg(F.sum("n").alias("n"))
    same = Window.partitionBy(F.shiftrightunsigned("hash", 23), F.when(F.col("word").isNull(), F.col("lang")))
    words = words.withColumns({"most": F.max("n").over(same), "shares": F.count("*").over(same) > 1})
    return checkpointed(words.filter(F.col("most") >= LEAST_COUNT).drop("most"))


def mine_phrases(docs: DataFrame) -> DataFrame:
    """Phrases of two and three words that occur ``LEAST_COUNT`` times or more in a language.

    Takes text and lang, and returns lang, phrase (its words joined by a space),
    a, l and r (how often the phrase, its first part and the rest occur), n (the
    language's words), score, and ``longest``: how often the most frequent
    phrase occurs that extends it to the left or right, if any. The score is
    1,000,000 a a / (l r), rounded down, for the cut with the lowest score; of
    equal ones, the first cut.

    Words are lower-cased (A-Z) runs between spaces and tabs; line ends and the
    marks .,;:!? end a piece, which no phrase crosses. A null lang counts as
    ``und``. A null text has no words. Equal rows count as often as they occur.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    rows = docs.select(F.col("text").cast("string").alias("text"), lang.alias("lang"), F.xxhash64(lang).alias("lang_hash"))
    known = _known_words(rows)
    totals = known.filter("word is null").select("lang", F.col("n").alias("total"))
    all_words = totals.agg(F.sum("total")).first()[0] or 0
    # Words that share their bits with a frequent one: none among millions of words, a few among billions.
    numbered = np.sort(np.array([r.hash for r in known.filter("shares and word is not null").select("hash").collect()], np.int64).view(np.uint64))
    frequent = known.filter((F.col("n") >= all_words * FREQUENT_SHARE) & F.col("word").isNotNull()).select("hash").collect()
    frequent = np.array([r.hash for r in frequent], np.int64).view(np.uint64)
    number = {int(h): i + 1 for i, h in enumerate(numbered.view(np.int64))}
    code: Column = F.shiftrightunsigned("hash", 23).bitwiseOR(F.lit(1 << 41))
    if number:
        code = F.coalesce(F.create_map(*[F.lit(x).cast("long") for pair in number.items() for x in pair])[F.col("hash")], code)
    words = known.filter(F.col("word").isNotNull() & (F.col("n") >= LEAST_COUNT)).select(code.alias("code"), "lang", "word", "n")

    counted = rows.mapInArrow(_phrase_counter(numbered, frequent), PHRASES).repartition("a", "place")
    # Both sums read the same columns, so that Spark counts and shuffles once.
    triples = counted.groupBy("a", "place", "b").agg(F.sum(F.shiftright("counts", 32)).alias("n")).filter(F.col("n") >= LEAST_COUNT).select("a", "b", "n")
    second = F.shiftright("b", 42).alias("b")
    pairs = counted.groupBy("a", "place", second).agg(F.sum(F.col("counts").bitwiseAND(F.lit(0xFFFFFFFF))).alias("n")).filter((F.col("place") > 0) | (F.col("n") >= LEAST_COUNT))
    pairs = pairs.groupBy("a", "b").agg(F.sum("n").alias("n")).filter(F.col("n") >= LEAST_COUNT)
    found = checkpointed(triples.union(pairs.select("a", F.shiftleft("b", 42).alias("b"), "n")))
    low = F.lit((1 << 42) - 1)
    found = found.select(F.shiftrightunsigned("a", 22).alias("one"), F.shiftleft(F.col("a").bitwiseAND(F.lit((1 << 22) - 1)), 20).bitwiseOR(F.shiftright("b", 42)).alias("two"),
                         F.col("b").bitwiseAND(low).alias("three"), "n")
    pairs, triples = found.filter("three = 0").drop("three"), found.filter("three > 0")

    def word(at: str) -> DataFrame:
        return words.select(F.col("code").alias(at), F.col("word").alias(f"{at}_word"), F.col("n").alias(f"{at}_n"), F.col("lang").alias(f"{at}_lang"))
    longer = triples.select("one", "two", "n").union(triples.select("two", "three", "n")).groupBy("one", "two").agg(F.max("n").alias("longest"))
    pairs_known = pairs.join(word("one"), "one").join(word("two"), "two")
    two = pairs_known.join(longer, ["one", "two"], "left").select(
        F.col("one_lang").alias("lang"), F.concat_ws(" ", "one_word", "two_word").alias("phrase"), F.col("n").alias("a"),
        F.array(_cut(F.col("one_n"), F.col("two_n"), F.lit(1))).alias("cuts"), "longest")
    head = pairs.select("one", "two", F.col("n").alias("head_n"))
    tail = pairs.select(F.col("one").alias("two"), F.col("two").alias("three"), F.col("n").alias("tail_n"))
    three = triples.join(head, ["one", "two"]).join(tail, ["two", "three"]).join(word("one"), "one").join(word("two"), "two").join(word("three"), "three").select(
        F.col("one_lang").alias("lang"), F.concat_ws(" ", "one_word", "two_word", "three_word").alias("phrase"), F.col("n").alias("a"),
        F.array(_cut(F.col("one_n"), F.col("tail_n"), F.lit(1)), _cut(F.col("head_n"), F.col("three_n"), F.lit(2))).alias("cuts"), F.lit(None).cast("long").alias("longest"))
    scored = two.union(three).withColumn("cut", F.array_min(F.transform("cuts", lambda c: F.struct(_score(F.col("a"), c).alias("score"), c["k"].alias("k"), c["l"].alias("l"), c["r"].alias("r")))))
    return scored.join(totals, "lang").select("lang", "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score", "longest")


def _cut(left: Column, right: Column, k: Column) -> Column:
    return F.struct(left.alias("l"), right.alias("r"), k.alias("k"))


def _score(a: Column, cut: Column) -> Column:
    """Exact to 38 digits."""
    a, l, r = (x.cast("decimal(19,0)") for x in (a, cut["l"], cut["r"]))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), l * r)


def top_phrases(docs: DataFrame, k: int = 2000) -> DataFrame:
    """Each language's k phrases of highest score that are no mere part of a longer one; of equal scores the more frequent, then the first by letters."""
    is_part = F.coalesce(100 * F.col("longest") >= PART_PERCENT * F.col("a"), F.lit(False))
    phrases = mine_phrases(docs).filter(~is_part).drop("longest").withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(SPREAD)))
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    for keys in (["lang", "part"], ["lang"]):  # most fall out before a language's phrases meet
        phrases = phrases.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*best))).filter(F.col("rank") <= k)
    return phrases.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
