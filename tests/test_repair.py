"""First build, roll-back, split assets and the change feed: against reference SQL and on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

import oracle
from coinframe.operators import repair as operators
from coinframe.operators import staging
from coinframe.plans import layers, repair
from coinframe.plans import repair_reference as ref
from coinframe.schemas import MART_VOLATILITY, RAW_PRICES
from coinframe.sources import sinks, tables

CASES = {
    "bootstrap_mart": (repair.bootstrap_mart, ref.BOOTSTRAP_MART, 4),
    "roll_back_batch": (repair.roll_back_batch, ref.ROLL_BACK_BATCH, 4),
    "merge_split_assets": (repair.merge_split_assets, ref.MERGE_SPLIT_ASSETS, 2),
    "publish_mart_changes": (repair.publish_mart_changes, ref.PUBLISH_MART_CHANGES, 4),
}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, request, folder, name):
    job, sql, width = CASES[name]
    data_dir = request.getfixturevalue(folder)
    oracle.assert_same(oracle.spark_rows(job(spark, data_dir)), oracle.duck(data_dir, sql), sort_on=width)


def test_first_build_can_be_repeated(spark, small_dir, scratch):
    first = oracle.spark_rows(repair.bootstrap_mart(spark, small_dir, out_dir=scratch))
    raw = sinks.read_raw(spark, os.path.join(scratch, "raw_prices"), RAW_PRICES).count()
    oracle.assert_same(oracle.spark_rows(repair.bootstrap_mart(spark, small_dir, out_dir=scratch)), first, sort_on=4)
    assert sinks.read_raw(spark, os.path.join(scratch, "raw_prices"), RAW_PRICES).count() == raw > 0


def test_quarantine_holds_what_was_taken_out(spark, small_dir, scratch):
    raw = tables.raw_prices(spark, small_dir)
    batch = raw.filter("_batch_id like 'scheduled%'").groupBy("_batch_id").count().orderBy(F.desc("count"), "_batch_id").first()
    repair.roll_back_batch(spark, small_dir, batch._batch_id, scratch)
    kept = sinks.read_latest(spark, os.path.join(scratch, "quarantine", "raw_prices"))
    oracle.assert_same(oracle.spark_rows(kept), oracle.spark_rows(raw.filter(F.col("_batch_id") == batch._batch_id)), sort_on=14)
    nothing = repair.roll_back_batch(spark, small_dir, "no such batch", os.path.join(scratch, "none"))
    oracle.assert_same(oracle.spark_rows(nothing), oracle.spark_rows(layers.build_mart_volatility(spark, small_dir)), sort_on=4)


def test_the_newest_row_of_any_spelling_wins(spark):
    def row(asset, n, close, hour):
        return (asset, "A", "Asset", dt.date(2024, 5, n), close, close, close, close, 1.0, 1.0, dt.datetime(2024, 5, 9, hour), "src", "run", 0)

    raw = spark.createDataFrame([row(" Ab c", 1, 1.0, 1), row("ab c\t", 1, 2.0, 2), row(" ab c", 2, 3.0, 1), row("ab c", 3, 4.0, 1)] * 2, RAW_PRICES)
    got = {r.date.day: (r.asset_id, r.spellings, r.close, r.close_before) for r in operators.reunited_prices(raw).collect()}
    assert got == {1: ("ab c", ["ab c", "ab c\t"], 2.0, 1.0), 2: ("ab c", [" ab c"], 3.0, None), 3: ("ab c", ["ab c"], 4.0, 4.0)}
    assert staging.stage_prices(raw).select("asset_id").distinct().count() == 3


def test_changes_name_the_columns_that_differ(spark):
    def row(n, close, sentiment, volatility, name="Asset"):
        return ("a", "A", name, dt.date(2024, 5, n), close, None, sentiment, volatility, None, None, None)

    old = spark.createDataFrame([row(1, 1.0, 5, 0.5), row(2, 1.0, None, 0.5), row(3, 1.0, 5, None), row(4, 1.0, 5, 0.5)], MART_VOLATILITY)
    new = spark.createDataFrame([row(1, 1.0, 5, 0.5 + 1e-12), row(2, 1.0, 5, 0.6), row(3, 1.0 + 1e-12, 5, 0.5), row(4, 1.0, 5, 0.5, "New"), row(5, 1.0, 5, 0.5)], MART_VOLATILITY)
    got = {r.date.day: (r.change, r.changed_columns) for r in operators.mart_changes(old, new).collect()}
    assert got == {2: ("update", ["fear_greed", "volatility_7d"]), 3: ("update", ["close", "volatility_7d"]), 4: ("update", ["name"]), 5: ("insert", None)}
