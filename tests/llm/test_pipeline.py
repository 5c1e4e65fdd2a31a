"""The corpus pipeline on a small corpus with one case for every stage. All texts are made up for the test."""

from __future__ import annotations

import random

import numpy as np

import corpus_pipeline
from kartta.llm import mixing

WORDS = ("amber basket candle dragon ember falcon garden harbour island jungle kettle lantern meadow needle orchard "
         "pepper quarry ribbon saddle timber umbrella velvet willow yellow zephyr").split()


def test_every_stage_takes_effect(spark, tmp_path):
    dice = random.Random(8)
    text = lambda: " ".join(dice.choices(WORDS, k=80))
    shared, passage = "A line that stands at the end of three documents", text()
    clean = [text() for _ in range(5)]
    docs = [(0, clean[0], "en"), (1, clean[0], "en"), (2, "123 456 !?", "en"), (3, f"{clean[1]}\n{shared}", "en"),
            (4, f"{clean[2]}\n{shared}", "en"), (5, f"{clean[3]}\n{shared}", "en"), (6, f"{text()} {passage}", "en"),
            (7, clean[4], None), (8, None, "en")]
    spark.createDataFrame([(i, t, lang, "web", len(t or "")) for i, t, lang in docs],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert {i: r.text for i, r in got.items()} == {
        0: clean[0], 3: clean[1], 4: clean[2], 5: f"{clean[3]}\n{shared}", 7: clean[4]}
    assert {r.lang for r in got.values()} == {"en"} and all(r.n_chars == len(r.text) for r in got.values())


def test_stages_keep_the_columns_of_documents(spark, data_root):
    base = f"{data_root}/sf0.001"
    first = docs = spark.read.parquet(f"{base}/documents.parquet")
    for _, step in corpus_pipeline.STAGES[:-1]:
        docs = step(spark, docs, base)
        assert docs.dtypes == first.dtypes
    assert 0 < docs.count() <= first.count()


def test_documents_stay_when_no_language_is_known(spark, tmp_path):
    texts = ["the river and the mill", "123 456 !?", "река", None, ""]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    got = corpus_pipeline.identify_language(spark, docs, str(tmp_path)).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(0, texts[0], None), (2, texts[2], None)]


def test_only_toxic_documents_go_whatever_the_mixture(spark, tmp_path):
    dice = random.Random(4)
    words = {"good": WORDS[:8], "junk": WORDS[8:16], "toxic": WORDS[16:]}
    kinds = ["junk"] * 170 + ["good"] * 20 + ["toxic"] * 10
    spark.createDataFrame([(i, int(k == "good"), int(k == "toxic")) for i, k in enumerate(kinds)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame([(i, " ".join(dice.choices(words[k], k=40))) for i, k in enumerate(kinds)],
                                 "doc_id long, text string")
    got = {r.doc_id for r in corpus_pipeline.mix_domains(spark, docs, str(tmp_path)).collect()}
    assert got == {i for i, k in enumerate(kinds) if k != "toxic"}


def test_rates_of_a_corpus_with_little_toxic_text_are_fitted_to_the_end(spark):
    dice = np.random.default_rng(7)
    p = dice.dirichlet([4, 1, 0.05], 500)
    rows = spark.createDataFrame([(100, list(map(float, x))) for x in p], "n_tokens long, posterior array<double>")
    got = np.array([r.rate for r in rows.select(mixing.fit_rates(rows).alias("rate")).collect()])
    share, prices = p.mean(0), np.zeros(3)
    for _ in range(5000):
        used = (np.maximum(0, 1 - p @ prices)[:, None] * p).mean(0)
        prices = (prices + (used - [mixing.TARGETS[d] for d in mixing.DOMAINS]) / np.maximum(share, 1e-3)) / 1.05
    assert np.abs(got - np.maximum(0, 1 - p @ prices)).max() < 0.02


def test_other_columns_pass_through(spark, data_root):
    base = f"{data_root}/sf0.001"
    names = ("score", "n_words", "n_lines", "fp", "held_out", "keep_runs", "line", "pos")
    docs = spark.read.parquet(f"{base}/documents.parquet").selectExpr(
        "*", *(f"concat('{n} ', doc_id) as {n}" for n in names), "'old' as rate", "'old' as n_tokens")
    for _ in range(2):  # the second time on its own output
        for _, step in corpus_pipeline.STAGES:
            docs = step(spark, docs, base)
        docs = spark.createDataFrame(docs.collect(), docs.schema)
        rows = docs.collect()
        assert rows and all(r[n] == f"{n} {r.doc_id}" for r in rows for n in names)
        assert len(set(docs.columns)) == len(docs.columns) and docs.schema["rate"].dataType.typeName() == "double"
