"""Quality scores: gradients against differences, chunks that cover the text, held-out accuracy, odd rows."""

from __future__ import annotations

import os

import numpy as np

from coinframe.llm import byte_network as network
from coinframe.llm.quality import document_quality, fit_quality_model, score_quality


def test_chunks_cover_every_text_and_overlap():
    lengths = [0, 1, 255, 256, 257, 496, 497, 5000]
    offsets = np.cumsum([0, *lengths])
    start, text = network.chunks_of(offsets)
    for i, n in enumerate(lengths):
        begins = start[text == i] - offsets[i]
        assert begins[0] == 0 and (np.diff(begins) == network.STEP).all()
        assert begins[-1] + network.CHUNK >= n and (len(begins) == 1 or begins[-1] + network.CHUNK - network.STEP < n)


def test_gradients_equal_differences():
    rng = np.random.default_rng(0)
    net = {k: v.astype(np.float64) for k, v in network.new_network().items()}
    net["weights"], net["offsets"] = rng.normal(size=len(net["weights"])) / 9, rng.normal(size=len(net["offsets"])) / 9
    chunks, first = rng.integers(0, 257, (5, network.CHUNK)), np.array([0, 2, 3])
    given = (chunks, first, np.array([1, 0, 1]), np.array([0.2, 0.5, 0.3]))
    _, grads = network.loss_and_gradients(net, *given)
    for name, value in net.items():
        for at in {tuple(rng.integers(0, n) for n in value.shape) for _ in range(6)}:
            kept = value[at]
            value[at] = kept + 1e-6
            high, _ = network.loss_and_gradients(net, *given)
            value[at] = kept - 1e-6
            low, _ = network.loss_and_gradients(net, *given)
            value[at] = kept
            assert abs((high - low) / 2e-6 - grads[name][at]) < 1e-6, (name, at)


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    rows = document_quality(spark, folder)
    assert rows.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    got = rows.where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").select("quality", "predicted", "score").collect()
    for quality, least in ((0, 0.9), (1, 0.97)):
        right = [r.predicted == quality for r in got if r.quality == quality]
        assert len(right) > 100 and np.mean(right) > least
    assert all(0 <= r.score <= 1 for r in got)


def test_odd_rows(spark):
    good, bad = "Some words that make a sentence. ", "BUY!! NOW!! "
    docs = spark.createDataFrame([(i, (bad if i % 2 else good) * (1 + i % 7), "x") for i in range(60)], "doc_id long, text string, kept string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(60)] + [(3, None), (None, 1), (999, 0)], "doc_id long, quality int")
    model = fit_quality_model(docs, labels)
    rows = [(1, None), (2, ""), (3, good * 20_000), (3, good * 20_000), (4, bad * 20_000), (None, "😀")]
    got = score_quality(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, score string"), model, ["doc_id"]).collect()
    assert [r.doc_id for r in got] == [1, 2, 3, 3, 4, None] and got[0].score == got[1].score
    assert [r.predicted for r in got[2:5]] == [1, 1, 0]
    assert fit_quality_model(docs, labels.where("quality = 1")) == 1.0
    assert fit_quality_model(docs, labels.where("quality is null")) == 0.5
    assert {r.score for r in score_quality(docs, 0.5, ["doc_id"]).collect()} == {0.5}
    assert score_quality(docs.limit(0), model, ["doc_id"]).count() == 0
