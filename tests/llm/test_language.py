"""Language prediction: gradients against differences, held-out accuracy, odd rows."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from coinframe.llm import gru
from coinframe.llm.language import LanguageModel, document_languages, predict_language


def test_gradients_equal_differences():
    rng = np.random.default_rng(0)
    net = {k: v.astype(np.float64) for k, v in gru.new_network(3, hidden=4).items()}
    steps, lengths, labels = rng.integers(0, 5, (6, 7)), rng.integers(1, 7, 7), rng.integers(0, 3, 7)
    _, grads = gru.loss_and_gradients(net, steps, lengths, labels)
    for name, value in net.items():
        at = tuple(rng.integers(0, min(n, 5)) for n in value.shape)
        kept = value[at]
        value[at] = kept + 1e-5
        high, _ = gru.loss_and_gradients(net, steps, lengths, labels)
        value[at] = kept - 1e-5
        low, _ = gru.loss_and_gradients(net, steps, lengths, labels)
        value[at] = kept
        assert abs((high - low) / 2e-5 - grads[name][at]) < 1e-6, name


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, folder).join(truth, "doc_id").where("held_out and lang is not null")
    right = rows.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert rows.count() > 200 and right > 0.97


def test_odd_rows(spark):
    model = LanguageModel.fit(["the and with that " * 9, "der und nicht mit " * 9], ["en", "de"])
    rows = [(1, None), (2, ""), (3, "12 34 !?"), (4, "😀"), (5, "the"), (5, "the"), (None, "und nicht"), (6, "the and with " * 30_000), (7, "語" * 500)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, score string")
    got = [(r.doc_id, r.lang_pred) for r in predict_language(docs, model, ["doc_id"]).collect()]
    assert got[:9] == [(1, "und"), (2, "und"), (3, "und"), (4, "und"), (5, "en"), (5, "en"), (None, "de"), (6, "en"), got[8]]
    assert got[8][1] in ("en", "de")
    assert {r.lang_pred for r in predict_language(docs, LanguageModel.fit([], []), ["doc_id"]).collect()} == {"und"}
