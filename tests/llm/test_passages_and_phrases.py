"""Repeated passages, phrases and whitened vectors against brute force. All texts and vectors are made up."""

from __future__ import annotations

import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tabfit.llm import collocations, repeated_passages, whitening
from tabfit.llm.fm_index import PhraseIndex, WaveletMatrix, stable_order

DOCS = "doc_id long, text string, lang string"


def kept_words(rows, window=20):
    seen, out = set(), []
    for number, text in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        words = re.findall("[^\x20\x09-\x0D]+", text or "")
        hit = [False] * len(words)
        for i in range(len(words) - window + 1):
            key = tuple(words[i:i + window])
            if key in seen:
                hit[i:i + window] = [True] * window
            seen.add(key)
        out.append((number, len(words), sum(hit), " ".join(w for w, h in zip(words, hit) if not h)))
    return out


def mixed_texts():
    rng = np.random.default_rng(4)
    def prose(n, words=400):
        return " ".join(f"w{i}" for i in rng.integers(0, words, n))
    passage, line = prose(70), prose(20)
    texts = [prose(30) + f" {passage} " + prose(25) for _ in range(40)]  # one passage that many share
    texts += [prose(200), None, "", " \t ", "one two", line, line + " end", "start " + line, line[:-1], prose(19)]
    texts += ["la " * 150, "a b c " * 30, "Ä é " * 25, "x y " * 22, passage.upper(), passage.replace(" ", "\n\t")]
    texts += [texts[0]] * 3 + [prose(300, 3)]
    return texts


@pytest.mark.parametrize("stretches", [4096, 2])
def test_passages_go_where_they_stand_a_second_time(spark, monkeypatch, stretches):
    monkeypatch.setattr(repeated_passages, "SHARD_STRETCHES", stretches)  # 2: nearly all passages are dealt twice
    texts = mixed_texts()
    rows = [((7 * i) % 101, text) for i, text in enumerate(texts)] + [(None, texts[0])]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = [tuple(r) for r in repeated_passages.without_repeated_passages(df).collect()]
    assert sorted(got, key=str) == sorted(kept_words(rows), key=str)


def test_equal_rows_count_as_one_document_and_an_empty_table_has_none(spark):
    text = " ".join(f"w{i}" for i in range(40))
    df = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string")
    assert sorted((r.doc_id, r.n_removed) for r in repeated_passages.without_repeated_passages(df).collect()) == [(1, 0), (1, 0), (2, 40)]
    assert repeated_passages.without_repeated_passages(df.limit(0)).collect() == []


def phrases(rows, least, k):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            for n in (1, 2, 3):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        parts = {q for p, a in found.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * f[q]}
        scored = []
        for p, a in found.items():
            score, _, left, right = min((1_000_000 * a * a // (f[p[:i]] * f[p[i:]]), i, f[p[:i]], f[p[i:]]) for i in range(1, len(p)))
            if p not in parts:
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:k])]
    return sorted(out)


@pytest.mark.parametrize("shard_words, share", [(1_500_000, 1 / 2000), (300, 0.01)])
def test_phrases_are_those_that_counting_finds(spark, monkeypatch, shard_words, share):
    monkeypatch.setattr(collocations, "SHARD_WORDS", shard_words)
    monkeypatch.setattr(collocations, "FREQUENT_SHARE", share)
    rng = np.random.default_rng(6)
    weights = 1 / np.arange(1, 60)
    rows = []
    for i in range(120):
        words = [f"W{j}" for j in rng.choice(59, 60, p=weights / weights.sum())]
        for at in sorted(rng.integers(0, 60, 6), reverse=True):
            words.insert(at, ["New York City", "ad hoc", "Élan vital", "so, so."][at % 4])
        rows.append((rng.choice([" ", "\t ", "  "]).join(words) + rng.choice([".", "\n", ""]), ["en", "fr", None, "und"][i % 4]))
    rows += [(None, "en"), ("", "de"), ("!?.", None), ("alone", "it")]
    df = spark.createDataFrame(rows, "text string, lang string").repartition(3)
    assert sorted(map(tuple, collocations.top_phrases(df, 25).collect())) == phrases(rows, 10, 25)
    assert collocations.top_phrases(df.limit(0)).collect() == []


def test_a_shard_is_let_go_before_the_next():
    words = np.random.default_rng(3).integers(0, 20_000, (3, 300, 1000))
    batches = (pa.RecordBatch.from_pydict({"text": [" ".join(f"w{j}" for j in text) for text in shard], "lang": ["en"] * 300, "lang_hash": np.ones(300, np.int64)}) for shard in words)
    none = np.empty(0, np.uint64)
    tracemalloc.start()
    try:
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(collocations, "SHARD_WORDS", 250_000)
            counted = sum(batch.num_rows for batch in collocations._phrase_counter(none, none)(batches))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert counted > 850_000 and peak < 400 * 300_000, "bytes held for each word of a shard"


def test_only_repeated_pairs_are_searched_for_their_next_words(monkeypatch):
    text = np.random.default_rng(12).integers(0, 60, 2000)
    text[-1] = 0
    searched = []
    distinct = WaveletMatrix.distinct

    def counted(tree, low, high):
        searched.append(high - low)
        return distinct(tree, low, high)
    monkeypatch.setattr(WaveletMatrix, "distinct", counted)
    found = collocations.extensions(text)
    for n, rows in zip((2, 3), found):
        runs = Counter(zip(*(text[i:len(text) - n + 1 + i].tolist() for i in range(n))))
        assert sorted(map(tuple, rows.tolist())) == sorted((*run, count) for run, count in runs.items() if all(run))
    words, *pairs = searched
    assert len(words) <= 60 and pairs and np.concatenate(pairs).min() > 1
    assert sum(map(len, pairs)) == (found[0][:, 2] > 1).sum()


def test_equal_keys_keep_their_order_at_any_size():
    keys = np.random.default_rng(13).integers(0, 50, 1000)
    for factor in (1, 1 << 56):  # the second leaves no room for the place
        assert stable_order(keys * factor).tolist() == np.argsort(keys, kind="stable").tolist()
    assert stable_order(keys[:0]).tolist() == []


def test_words_that_would_share_a_code_are_numbered():
    hashes = np.array([5 << 23, (5 << 23) + 1, 9 << 23], np.uint64)
    assert len(set(collocations.codes(hashes, np.empty(0, np.uint64)).tolist())) == 2
    assert len(set(collocations.codes(hashes, hashes[:2]).tolist())) == 3


def test_wavelet_matrix_counts_and_lists_symbols():
    rng = np.random.default_rng(9)
    text = rng.integers(0, 37, 900)
    tree = WaveletMatrix(text)
    symbol, at = rng.integers(0, 37, 200), rng.integers(0, 901, 200)
    assert tree.rank(symbol, at).tolist() == [(text[:a] == s).sum() for s, a in zip(symbol, at)]
    low, high = np.array([0, 5, 40]), np.array([900, 5, 43])
    owner, found, before, until = tree.distinct(low, high)
    assert list(zip(owner, found, until - before)) == [(i, s, n) for i in range(3) for s, n in sorted(Counter(text[low[i]:high[i]].tolist()).items())]


def test_phrases_keep_their_interval_at_full_depth():
    text = np.append(np.random.default_rng(1).integers(1, 4, 300), 0)
    index = PhraseIndex(text, 5)
    first = np.array([0])
    for symbol in text[40:45][::-1]:
        first = index.extend_left(np.array([symbol]), first)
    same = [i for i in range(300) if text[i:i + 5].tolist() == text[40:45].tolist()]
    assert sorted(index.order[first[0]:first[0] + len(same)].tolist()) == same


def test_whitening_matches_a_direct_solution(spark):
    rng = np.random.default_rng(11)
    x = rng.standard_normal((400, 12)) @ rng.standard_normal((12, 12))
    x[:, 11] = x[:, 0]  # an axis without variance
    rows = [(i, v) for i, v in enumerate(x.tolist())] + [(900, None), (901, [1.0] * 11 + [None]), (902, [float("nan")] * 12), (903, [float("inf")] * 12), (904, [])]
    usable = whitening.usable_vectors(spark.createDataFrame(rows, "deviation long, embedding array<double>").withColumnRenamed("deviation", "vec_id"))
    fit = whitening.fit_whitening(usable, components=32)
    whole = np.floor(64 * x).astype(int) + 1_000_000
    centred = whole - whole.mean(axis=0)
    values = np.linalg.eigvalsh(centred.T @ centred / 400)[::-1]
    assert fit.n == 400 and len(fit.values) == 11
    assert fit.values == pytest.approx(values[:11], rel=1e-9) and fit.explained == pytest.approx(values[:11] / values.sum(), rel=1e-9)
    assert whitening.identity_error(usable, fit) < 1e-9
    got = {r.vec_id: r for r in whitening.whiten(usable, fit).collect()}
    sums = whole.sum(axis=0)
    assert {i: r.deviation for i, r in got.items()} == {i: int(((400 * v - sums) ** 2).sum()) for i, v in enumerate(whole)}
    assert np.allclose(np.array([got[i].whitened for i in range(400)]), centred @ fit.axes / np.sqrt(fit.values))


def test_whitening_of_nothing_and_of_equal_vectors(spark):
    same = spark.createDataFrame([(1, [0.5, 0.25])] * 3, "vec_id long, embedding array<float>")
    fit = whitening.fit_whitening(same)
    assert [(r.deviation, r.whitened) for r in whitening.whiten(same, fit).collect()] == [(0, [])] * 3
    assert whitening.fit_whitening(same.limit(0)) is None and whitening.whiten(same.limit(0), None).collect() == []


def test_leading_components_of_clustered_eigenvalues():
    q, _ = np.linalg.qr(np.random.default_rng(2).standard_normal((40, 40)))
    values = np.repeat([9.0, 5.0, 5.0 - 1e-9, 1.0], 10)
    matrix = (q * values) @ q.T
    found, axes = whitening.leading_components((matrix + matrix.T) / 2, 32)
    assert found == pytest.approx(np.sort(values)[::-1][:32], rel=1e-12)
    assert np.abs(axes.T @ axes - np.eye(32)).max() < 1e-12 and np.abs(matrix @ axes - axes * found).max() < 1e-10
