"""Toxic documents by multiple-instance learning.

Only documents are labelled, but it is sentences that offend. A sentence's
score is a logistic model of its words; a document is toxic unless none of its
sentences is (noisy-or). Fitting the documents' labels through that teaches the
sentence model, which then also says where a document offends. A sentence
without a word that the model knows doesn't offend, so length alone makes no
document toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfit.llm.samples import hashed_sample
from tabfit.llm.words import LETTERS, blocks, located_words, text_buffers

#: Labelled documents of each label that a model is fitted on, at most.
TRAIN_ROWS = 3000
#: Words have a weight if so many training documents hold them, and toxic ones more often than chance would by so many standard errors.
LEAST_DOCUMENTS, LEAST_EXCESS = 3, 4.0
STEPS, RATE, SHRINK = 150, 0.1, 1e-5
#: A sentence that is less likely toxic than this adds nothing to its document, however many such sentences it has.
LEAST_PROBABILITY = 0.03

ENDS = np.zeros(256, np.int64)
ENDS[list(b".!?\n")] = 1


@dataclass
class SentenceModel:
    """Weights of words by their sorted hashes, and of a sentence that holds any."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def probabilities(self, words: np.ndarray, sentence: np.ndarray, n: int) -> np.ndarray:
        if not len(self.words) or not len(words):
            return np.zeros(n)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        known = np.flatnonzero(self.words[at] == words)
        total = self.bias + np.bincount(sentence[known], self.weights[at[known]], n)
        likely = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
        return np.where((np.bincount(sentence[known], minlength=n) > 0) & (likely >= LEAST_PROBABILITY), likely, 0.0)


def _sentences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Word hashes, each one's sentence, and each sentence's text, first byte and the one after its last word."""
    hashes, starts, stops, ends = located_words(data, offsets, LETTERS)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(ends))
    mark = np.cumsum(ENDS[data])[starts] if len(starts) else starts
    new = np.concatenate(([True], (np.diff(mark) != 0) | (np.diff(text) != 0)))[:len(text)]
    first = np.flatnonzero(new)
    return hashes, np.cumsum(new) - 1, text[first], starts[first], stops[np.concatenate((first[1:], [len(text)])) - 1] if len(text) else stops


def fit_sentence_model(texts: pa.Array, toxic: np.ndarray, toxic_share: float | None = None) -> SentenceModel:
    """Fit by gradient steps on the likelihood of the documents' labels; without a label of each kind, no word counts.

    ``toxic_share``: of all labelled documents, where the texts are a sample with another share.
    """
    data, offsets = text_buffers(texts)
    parts, base = [], 0
    for first, stop in blocks(offsets):
        part = offsets[first:stop + 1]
        hashes, sentence, text, _, _ = _sentences(data[part[0]:part[-1]], part - part[0])
        parts.append((hashes, sentence + base, text + first))
        base += len(text)
    share = float(np.clip(toxic.mean() if len(toxic) else 0.01, 1e-3, 1 - 1e-3))
    if not base or toxic.min() == toxic.max():
        return SentenceModel(np.empty(0, np.uint64), np.empty(0), float(np.log(share / (1 - share))) if base else -4.0)
    hashes, sentence, text = map(np.concatenate, zip(*parts))
    del parts
    words, word = np.unique(hashes, return_inverse=True)
    del hashes
    once = np.unique(word * len(toxic) + text[sentence])
    held = np.bincount(once // len(toxic), minlength=len(words))
    bad = np.bincount(once // len(toxic), toxic[once % len(toxic)], len(words))
    del once
    kept = (held >= LEAST_DOCUMENTS) & (bad - held * share >= LEAST_EXCESS * np.sqrt(held * share * (1 - share)))
    odds = np.log((bad + 0.5) / (held - bad + 0.5))[kept] - np.log(share / (1 - share))
    number = np.cumsum(kept) - 1
    use = kept[word]
    word, sentence, words = number[word[use]], sentence[use], words[kept]
    # Sentences without a known word offend nobody and fall out here.
    held, sentence = np.unique(sentence, return_inverse=True)
    text, base = text[held], len(held)
    is_toxic = toxic[text] == 1
    real = share if toxic_share is None else float(np.clip(toxic_share, 1e-6, 1 - 1e-6))
    counts_for = np.where(is_toxic, real / share, (1 - real) / (1 - share)) / len(toxic)
    weight = np.concatenate((odds, [-5.0]))
    mean, square = np.zeros_like(weight), np.zeros_like(weight)
    for step in range(1, STEPS + 1):
        score = np.clip(weight[-1] + np.bincount(sentence, weight[word], base), -30, 30)
        p = 1 / (1 + np.exp(-score))
        none = np.exp(np.bincount(text, np.log1p(-p), len(toxic)))[text]  # no sentence of the document offends
        slope = np.where(is_toxic, -p * none / np.maximum(1 - none, 1e-9), p) * counts_for
        slope = np.concatenate((np.bincount(word, slope[sentence], len(words)) + SHRINK * (weight[:-1] - odds), [slope.sum()]))
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weight -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-5)
    heavy = np.abs(weight[:-1]) > 0.01
    return SentenceModel(words[heavy], weight[:-1][heavy], float(weight[-1]))


def train_sentence_model(labelled: DataFrame, toxic_share: float | None = None) -> SentenceModel:
    """Fit on a sample of rows (doc_id, text, toxic) of at most about ``TRAIN_ROWS`` for each label.

    ``toxic_share``: of all labelled documents, so that the sample's own share doesn't matter.
    """
    rows = labelled.filter("toxic in (0, 1)").select("doc_id", "text", "toxic")
    sample = hashed_sample(rows, "doc_id", "toxic", TRAIN_ROWS).limit(3 * TRAIN_ROWS).select("text", F.col("toxic").cast("long")).toArrow()
    return fit_sentence_model(sample.column("text").cast(pa.string()), sample.column("toxic").to_numpy(), toxic_share)


def score_toxicity(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """The rows with ``score``, from 0 to 1, and ``offending``, in place of columns of these names.

    ``offending`` holds each sentence that is more likely toxic than not: its
    first code point, the one after its last word, and its score. A text that
    is null or has no words has the score 0 and no such sentence.
    """
    out = docs.drop("score", "offending").withColumns({
        "score": F.lit(0.0), "offending": F.array().cast("array<struct<start:long,stop:long,score:double>>")})

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch.column("text"))
            for first, stop in blocks(offsets):
                part = offsets[first:stop + 1]
                own = data[part[0]:part[-1]]
                hashes, sentence, text, start, end = _sentences(own, part - part[0])
                p = model.probabilities(hashes, sentence, len(text))
                none = np.exp(np.bincount(text, np.log1p(-p), stop - first))
                found: list[list[dict]] = [[] for _ in range(stop - first)]
                for i in np.flatnonzero(p >= 0.5).tolist():
                    begin = part[text[i]] - part[0]
                    before = int(np.count_nonzero((own[begin:start[i]] & 0xC0) != 0x80))
                    size = int(np.count_nonzero((own[start[i]:end[i]] & 0xC0) != 0x80))
                    found[text[i]].append({"start": before, "stop": before + size, "score": float(p[i])})
                rows = batch[first:stop]
                yield pa.RecordBatch.from_arrays([*rows.columns[:-2], pa.array(1 - none), pa.array(found, batch.schema.types[-1])], batch.schema.names)
    return out.mapInArrow(score, out.schema)
