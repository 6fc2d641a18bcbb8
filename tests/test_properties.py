"""Properties: staging equals a brute-force dedup on generated rows full of ties,
and results do not depend on row order or partitioning."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import oracle
from coinframe.operators import features, staging
from coinframe.plans import layers
from coinframe.schemas import RAW_PRICES
from coinframe.sources import tables

DAYS = [dt.date(2024, 1, d) for d in (1, 2, 3)]
TIMES = [dt.datetime(2024, 1, 5, h) for h in (6, 7)]

row = st.tuples(
    st.sampled_from(["btc", " BTC", "eth", "eth\t", None, ""]),
    st.sampled_from(["btc", None, " x "]),
    st.sampled_from(["Bitcoin", None]),
    st.sampled_from(DAYS + [None]),
    st.sampled_from([1.0, 2.0, 0.0, -1.0, None, float("nan")]),
    st.sampled_from([5.0, None, float("nan")]),
    st.sampled_from(TIMES),
    st.sampled_from(["a", "b"]),
    st.integers(0, 2),
)


def to_raw(values):
    asset, symbol, name, day, close, volume, at, batch, seq = values
    return (asset, symbol, name, day, close, close, close, close, volume, 1.0, at, "s", batch, seq)


def brute_force(rows):
    """Python statement of the staging rules: normalise, validate, greatest version per key."""
    def clean(x):
        return None if x is None or (isinstance(x, float) and math.isnan(x)) else x

    def desc_key(r):
        # greatest first; NULL lowest: (present, value) pairs compare correctly
        fields = [r[10], r[13], r[7], r[1], r[2], r[4], r[5], r[6], r[8], r[9], r[11], r[12]]
        return tuple((f is not None, f if f is not None else 0) for f in fields)

    best = {}
    for raw in rows:
        r = list(raw)
        r[0] = None if r[0] is None else r[0].lower().strip(" ")
        r[1] = None if r[1] is None else r[1].upper().strip(" ")
        r[2] = None if r[2] is None else r[2].strip(" ")
        for i in range(4, 10):
            r[i] = clean(r[i])
        if r[0] is None or r[3] is None or r[7] is None or r[7] <= 0:
            continue
        key = (r[0], r[3])
        if key not in best or desc_key(r) > desc_key(best[key]):
            best[key] = r
    return [tuple(r[:10]) + (r[12],) for r in best.values()]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=0, max_size=25))
def test_staging_matches_brute_force(spark, rows):
    raw = [to_raw(v) for v in rows]
    df = spark.createDataFrame(raw, RAW_PRICES)
    got = oracle.spark_rows(staging.stage_prices(df).drop("_processed_at"))
    want = oracle.rows_of(brute_force(raw))
    oracle.assert_same(got, want, sort_on=4)


def test_row_order_and_partitioning_do_not_matter(spark, odd_dir):
    raw_p, raw_s = tables.raw_prices(spark, odd_dir), tables.raw_sentiment(spark, odd_dir)
    base = oracle.spark_rows(features.mart_volatility(staging.stage_prices(raw_p), staging.stage_sentiment(raw_s)))
    shuffled_p = raw_p.orderBy(raw_p["_seq"].desc(), "close").repartition(7)
    shuffled_s = raw_s.repartition(3, "value")
    again = oracle.spark_rows(features.mart_volatility(staging.stage_prices(shuffled_p),
                                                       staging.stage_sentiment(shuffled_s)))
    oracle.assert_same(again, base, sort_on=4)


def test_mart_and_feature_table_agree_on_shared_columns(spark, odd_dir):
    mart = layers.build_mart_volatility(spark, odd_dir)
    feats = layers.compute_market_features(spark, odd_dir)
    shared = [c for c in mart.columns if c in feats.columns]
    oracle.assert_same(oracle.spark_rows(mart.select(*shared)), oracle.spark_rows(feats.select(*shared)),
                       sort_on=2)
