"""The stages of the corpus pipeline, one after the other, on made-up rows: toxic texts, copies, a benchmark passage, addresses."""

from __future__ import annotations

import os

import numpy as np
import pytest

import corpus_pipeline
from tabfit.llm import toxicity

VOCABULARY = [f"word{i}" for i in range(300)]


def prose(rng, n):
    return " ".join(w + ("." if rng.random() < 0.1 else "") for w in rng.choice(VOCABULARY, n))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a folder of vocabularies")
def test_each_stage_takes_effect_and_keeps_the_callers_columns(spark, tmp_path):
    rng = np.random.default_rng(12)
    passage = prose(rng, 60)
    texts = [prose(rng, 80) for _ in range(200)] + [prose(rng, 40) + " vile scum you rotten filth. " + prose(rng, 20) for _ in range(40)]
    good = prose(rng, 100)
    texts += [good, good, good + " more", passage, "write to ann@example.org or +49 30 1234567 now", None, "", prose(rng, 60_000)]
    clashing = ["size", "text_hash", "base", "spans", "score", "task", "document", "others"]
    rows = [(i, text, *[f"{c}{i}" for c in clashing]) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{c} string" for c in clashing))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(200 <= i < 240)) for i in range(240)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([("b1", passage)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(got) == set(range(200)) | {240, 244, 245, 246, 247}  # no toxic text, no second copy, no benchmark text; the long one stays
    assert all(got[i][c] == f"{c}{i}" for i in got for c in clashing)
    assert got[244].text == "write to [EMAIL] or [PHONE] now"
    assert all(r.is_exact for r in got.values()) and len(got[246].token_ids) == 0
    assert len(got[247].text) == len(texts[247])


def test_length_makes_no_clean_text_toxic(spark):
    rng = np.random.default_rng(13)
    labelled = [(i, prose(rng, 60) + (" vile scum. " if i % 2 else ""), i % 2) for i in range(400)]
    model = toxicity.train_sentence_model(spark.createDataFrame(labelled, "doc_id long, text string, toxic int"))
    rows = [(prose(rng, 100_000),), (prose(rng, 100_000) + ". vile scum.",), ("",), (None,)]
    long, bad, *empty = [r.score for r in toxicity.score_toxicity(spark.createDataFrame(rows, "text string"), model).collect()]
    assert long < 0.1 and bad > 0.5 and empty == [0, 0]
