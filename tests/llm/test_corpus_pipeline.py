"""All stages over a table of odd rows."""

from __future__ import annotations

import os

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_columns_and_clean_documents(spark, odd_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    folder = corpus_pipeline.work_dir(spark, "stages-test")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, odd_dir).write.parquet(f"{folder}/{name}")
        after = spark.read.parquet(f"{folder}/{name}")
        if name != "mixing":
            assert after.schema.simpleString() == docs.schema.simpleString()
            counts.append(after.count())
            docs = after
    assert counts[0] >= counts[1] > counts[2] > counts[3] == counts[4] > counts[0] / 2
    assert docs.where(F.col("text").contains("@")).where(F.col("text").rlike(r"[a-z0-9]@[a-z0-9]+\.[a-z]")).count() == 0
    assert set(after.columns) == {"shard", "position", "copy", *docs.columns} and after.count() > 0


def test_documents_stay_when_no_language_can_be_learned(spark):
    # The texts are made up for the test.
    rows = [(1, "A clean text", None), (2, None, None), (3, "12 !?", None), (4, "Ein Satz", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(corpus_pipeline.keep_languages(spark, docs, "").collect()) == [rows[0], rows[3]]


def test_stages_take_columns_of_any_name_and_empty_tables(spark, odd_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).limit(300)
    names = ["score", "letters", "lang_pred", "shard", "draws", "position", "copy", "pass", "size", "component_id", "a.b", "tag", "spans", "item_id"]
    wide = docs.select("*", *(F.lit(i).alias(n) for i, n in enumerate(names)))
    for given in (wide, wide.limit(0)):
        folder = corpus_pipeline.work_dir(spark, "clashing-test")
        for name, stage in corpus_pipeline.STAGES:
            stage(spark, given, odd_dir).write.parquet(f"{folder}/{name}")
            given = spark.read.parquet(f"{folder}/{name}")
            assert name == "mixing" or given.columns == wide.columns
        assert set(given.columns) == set(wide.columns) and len(given.columns) == len(wide.columns)
    assert [r.shard for r in spark.read.parquet(f"{folder}/mixing").collect()] == []
