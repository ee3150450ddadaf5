"""Language identification by character models with interpolated Kneser-Ney smoothing.

Each language's model predicts the letters of a word from those before them.
It is learned from all texts that name the language: their n-grams are counted
where the texts are, and only the counts are gathered.
All models share arrays of n-gram hashes, sorted, beside which stand each
language's probabilities. A text has the language under which its letters have
the lowest cross-entropy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfit.llm.words import LETTERS, blocks, located_words, mix, text_buffers

ORDER = 5
DISCOUNT = 0.75
#: One text in so many tells how badly a language's own texts may fit, by models that the others teach.
TESTED = 10
#: Of a language's own texts, so many in a thousand may be rejected.
REJECTED_PER_MILLE = 2
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _distinct_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct words' letters, a 0 before each and at the end, with each letter's word; and each word's text and number."""
    hashes, starts, stops, ends = located_words(data, offsets, LETTERS)
    _, first, word = np.unique(hashes, return_index=True, return_inverse=True)
    size = stops[first] - starts[first] + 1
    begin = np.cumsum(size) - size
    letters = data[np.maximum(np.arange(size.sum()) + np.repeat(starts[first] - 1 - begin, size), 0)]
    letters[begin] = 0
    codes = np.frombuffer((letters.tobytes() + b"\0").decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    return (np.where(_is_letter()[codes], codes, 0), np.cumsum(codes == 0) - 1,
            np.repeat(np.arange(len(offsets) - 1), np.diff(ends)), word)


def _places(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places to predict, and how many letters an n-gram that ends there may hold.

    A letter or the end of a word is predicted from the letters before it in the word, and the word's beginning."""
    inside = codes != 0
    at = np.flatnonzero(inside[1:] | inside[:-1]) + 1
    since = np.arange(len(codes)) - np.maximum.accumulate(np.where(inside, -1, np.arange(len(codes))))
    return at, np.minimum(np.where(inside[at], since[at] + 1, since[at - 1] + 2), ORDER)


def _grams(codes: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    """For each order the n-grams that end at each place."""
    keys, total = [], np.zeros(len(at), np.uint64)
    for k in range(ORDER):
        total = mix(total * np.uint64(0x10001) + codes[np.maximum(at - k, 0)].astype(np.uint64) + np.uint64(k + 1))
        keys.append(total)
    return keys


def _contexts(codes: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    """For each order the letters before each place."""
    out, total = [np.zeros(len(at), np.uint64)], np.full(len(at), 99, np.uint64)
    for k in range(1, ORDER):
        total = mix(total * np.uint64(0x10001) + codes[np.maximum(at - k, 0)].astype(np.uint64) + np.uint64(k + 1))
        out.append(total)
    return out


@dataclass
class LanguageModels:
    """By order: sorted n-gram hashes with log probabilities by language, and sorted contexts with log weights of the shorter model."""

    languages: list[str]
    grams: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]
    worst: np.ndarray

    def log_likelihood(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places predicted, and the log probability of each under each language."""
        at, room = _places(codes)
        keys, contexts = _grams(codes, at), _contexts(codes, at)
        out = np.zeros((len(at), len(self.languages)), np.float32)
        open_ = np.ones(len(at), bool)
        for k in reversed(range(ORDER)):
            try_ = np.flatnonzero(open_ & (room > k))
            known, values = self.grams[k]
            place = np.minimum(np.searchsorted(known, keys[k][try_]), len(known) - 1)
            hit = known[place] == keys[k][try_]
            out[try_[hit]] += values[place[hit]]
            open_[try_[hit]] = False
            miss = try_[~hit]
            known, values = self.contexts[k]
            place = np.minimum(np.searchsorted(known, contexts[k][miss]), len(known) - 1)
            seen = known[place] == contexts[k][miss]
            out[miss[seen]] += values[place[seen]]
        out[open_] += np.float32(np.log(1e-5))  # a letter that no language has
        return at, out

    def losses(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each text its mean log loss a letter under each language, and how many letters it has."""
        codes, owner, text, word = _distinct_words(data, offsets)
        n, words = len(offsets) - 1, int(owner[-1])
        at, scores = self.log_likelihood(codes)
        places = np.bincount(owner[at - 1], minlength=words)
        letters = np.bincount(owner[codes != 0], minlength=words)
        total = np.maximum(np.bincount(text, places[word], n), 1)
        by_word = [np.bincount(owner[at - 1], column, words) for column in scores.T]
        return -np.stack([np.bincount(text, column[word], n) for column in by_word], 1) / total[:, None], np.bincount(text, letters[word], n)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The longest n-gram at each place of the texts, ``ORDER`` letters with spaces for what is no letter, counted by language."""
    for batch in batches:
        data, offsets = text_buffers(pc.utf8_lower(batch.column("text")))
        named = batch.column("lang").dictionary_encode()
        group = named.indices.to_numpy() * 2 + batch.column("tested").to_numpy(zero_copy_only=False)
        for first, stop in blocks(offsets):
            part = offsets[first:stop + 1]
            codes, owner, text, word = _distinct_words(data[part[0]:part[-1]], part - part[0])
            at, room = _places(codes)
            _, one, gram = np.unique(np.choose(room - 1, _grams(codes, at)), return_index=True, return_inverse=True)
            back = np.arange(ORDER - 1, -1, -1)
            letters = np.where(back < room[one, None], codes[np.maximum(at[one, None] - back, 0)], 0)
            letters = pa.array(np.where(letters == 0, ord(" "), letters).astype("<u4").view(f"<U{ORDER}").ravel(), pa.string())
            of = group[first:stop][text]
            for own in np.unique(of).tolist():
                uses = np.bincount(word[of == own], minlength=int(owner[-1]))
                count = np.bincount(gram, uses[owner[at - 1]], len(one)).astype(np.int64)
                seen = np.flatnonzero(count)
                yield pa.RecordBatch.from_arrays([
                    letters.take(pa.array(seen)), pa.array([named.dictionary[own // 2].as_py()] * len(seen), pa.string()),
                    pa.array(np.full(len(seen), own % 2 == 1)), pa.array(count[seen])], ["gram", "lang", "tested", "n"])


def fit_language_models(names: list[str], letters: np.ndarray, uses: np.ndarray) -> LanguageModels:
    """Fit a model of each language to the longest n-grams, rows of ``ORDER`` letters, and how often each language uses them."""
    codes, at = letters.ravel(), np.arange(len(letters)) * ORDER + ORDER - 1
    room = np.minimum(np.cumprod(letters[:, -2::-1] != 0, axis=1).sum(axis=1) + 2, ORDER)
    keys, before = _grams(codes, at), _contexts(codes, at)
    valid = [np.flatnonzero(room > k) for k in range(ORDER)]
    found = [np.unique(keys[k][valid[k]], return_index=True, return_inverse=True) for k in range(ORDER)]
    place = [valid[k][found[k][1]] for k in range(ORDER)]
    raw = [np.stack([np.bincount(found[k][2], column, len(place[k])) for column in uses[valid[k]].T], 1) for k in range(ORDER)]
    shorter = [np.searchsorted(found[k - 1][0], keys[k - 1][place[k]]) if k else None for k in range(ORDER)]
    grams, contexts = [], []
    p = np.full((1, len(names)), 1e-4)
    for k in range(ORDER):
        count = raw[k]
        if k < ORDER - 1:  # of a shorter n-gram it counts after how many letters it is seen, unless it begins the word
            count = np.where((room[place[k]] == k + 1)[:, None], count,
                             np.stack([np.bincount(shorter[k + 1], column > 0, len(place[k])) for column in raw[k + 1].T], 1))
        known, context = np.unique(before[k][place[k]], return_inverse=True)
        total = np.stack([np.bincount(context, column, len(known)) for column in count.T], 1)
        kinds = np.stack([np.bincount(context, column > 0, len(known)) for column in count.T], 1)
        rest = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        own = np.maximum(count - DISCOUNT, 0) / np.maximum(total, 1)[context]
        p = own + rest[context] * (p[shorter[k]] if k else p)
        grams.append((found[k][0], np.log(p).astype(np.float32)))
        contexts.append((known, np.log(np.maximum(rest, 1e-9)).astype(np.float32)))
    return LanguageModels(names, grams, contexts, np.full(len(names), np.inf))


def _worst_losses(tested: DataFrame, models: LanguageModels) -> dict[str, float]:
    """For each language the loss that nearly all of its own texts stay below."""
    def own_loss(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(pc.utf8_lower(batch.column("text")))
            own = pc.index_in(batch.column("lang"), pa.array(models.languages)).fill_null(0).to_numpy(zero_copy_only=False)
            for first, stop in blocks(offsets):
                part = offsets[first:stop + 1]
                loss, letters = models.losses(data[part[0]:part[-1]], part - part[0])
                rows = np.flatnonzero(letters >= 20)
                yield pa.RecordBatch.from_arrays([batch.column("lang")[first:stop].take(pa.array(rows)), pa.array(
                    loss[rows, own[first:stop][rows]].astype(float))], ["lang", "loss"])
    # Rounded losses have few values, so that their exact quantile needs little memory.
    limit = F.percentile(F.round("loss", 3), 1 - REJECTED_PER_MILLE / 1000)
    return {r.lang: r.limit * 1.1 for r in tested.mapInArrow(own_loss, "lang string, loss double").groupBy("lang").agg(limit.alias("limit")).collect()}


def train_language_models(labelled: DataFrame) -> LanguageModels | None:
    """Fit on all rows (text, lang); None without any letter."""
    rows = labelled.filter("lang is not null and text is not null").select(
        F.col("lang").cast("string").alias("lang"), "text", (F.pmod(F.xxhash64("text"), F.lit(TESTED)) == 0).alias("tested"))
    counts = rows.mapInArrow(_count_grams, "gram string, lang string, tested boolean, n long").groupBy("gram", "lang").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("tested"), 0).otherwise(F.col("n"))).alias("others")).toArrow()
    if not len(counts):
        return None
    gram, lang = (counts.column(c).combine_chunks().dictionary_encode() for c in ("gram", "lang"))
    letters = np.frombuffer("".join(gram.dictionary.to_pylist()).encode("utf-32-le"), np.uint32).reshape(-1, ORDER)
    letters = np.where(letters == ord(" "), 0, letters)
    names = sorted(lang.dictionary.to_pylist())
    column = np.array([names.index(x) for x in lang.dictionary.to_pylist()])[lang.indices.to_numpy()]

    def fitted(count: str) -> LanguageModels:
        uses = np.zeros((len(letters), len(names)))
        uses[gram.indices.to_numpy(), column] = counts.column(count).to_numpy()
        used = uses.any(axis=1)
        return fit_language_models(names, letters[used], uses[used])

    taught = np.bincount(column, counts.column("others").to_numpy(), len(names)) > 0
    worst = _worst_losses(rows.filter("tested"), fitted("others")) if taught.any() else {}
    models = fitted("n")
    models.worst[:] = [worst.get(name, np.inf) if known else np.inf for name, known in zip(names, taught)]
    return models


def identify_language(docs: DataFrame, models: LanguageModels | None) -> DataFrame:
    """The rows with ``language``, ``score`` and ``rejected``, in place of columns of these names.

    ``language`` is that of the lowest cross-entropy; ``und`` if the text is
    null or has no letter, or nothing was learned. ``score`` is its probability
    against the other languages, 0 for ``und``. ``rejected`` marks texts that fit
    even this language worse than nearly all of its own texts do, and ``und``.
    """
    out = docs.drop("language", "score", "rejected").withColumns({"language": F.lit(UNDETERMINED), "score": F.lit(0.0), "rejected": F.lit(True)})
    if models is None:
        return out

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*models.languages, UNDETERMINED], object)
        for batch in batches:
            data, offsets = text_buffers(pc.utf8_lower(batch.column("text")))
            for first, stop in blocks(offsets):
                part = offsets[first:stop + 1]
                loss, letters = models.losses(data[part[0]:part[-1]], part - part[0])
                best = loss.argmin(axis=1)
                lowest = loss[np.arange(len(best)), best]
                score = 1 / np.exp(-(loss - lowest[:, None]) * np.minimum(letters, 100)[:, None]).sum(axis=1)
                none = letters == 0
                rows = batch[first:stop]
                yield pa.RecordBatch.from_arrays([
                    *rows.columns[:-3], pa.array(names[np.where(none, len(names) - 1, best)], pa.string()),
                    pa.array(np.where(none, 0.0, score)), pa.array(none | (lowest > models.worst[best]))], batch.schema.names)
    return out.mapInArrow(identify, out.schema)
