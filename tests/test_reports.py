"""Dashboard views on small hand-made mart rows (made up for the test)."""

from __future__ import annotations

import datetime as dt

import pytest

from coinframe.operators import reports
from coinframe.schemas import MART_VOLATILITY

D1, D2, D3 = dt.date(2024, 5, 1), dt.date(2024, 5, 2), dt.date(2024, 5, 3)


def mart(spark, rows):
    return spark.createDataFrame(rows, MART_VOLATILITY)


def row(asset, symbol, day, close, fear_greed, vol30, regime, ret=0.01, dd=-0.1):
    return (asset, symbol, f"{asset} name", day, close, ret, fear_greed, 0.01, vol30, dd, regime)


def test_snapshot_takes_each_columns_last_non_null_value(spark):
    df = mart(spark, [
        row("a", "AAA", D1, 10.0, 40, 0.03, "NORMAL"),
        row("a", "AAA", D2, 11.0, 45, 0.09, "EXTREME"),
        row("a", "AAA", D3, 12.0, None, None, None),
    ])
    snap = reports.latest_snapshot(df).collect()[0]
    assert (snap.date, snap.close, snap.fear_greed, snap.volatility_30d, snap.volatility_regime) == (
        D3, 12.0, 45, 0.09, "EXTREME")


def test_assets_sharing_a_symbol_merge_and_ties_take_the_greatest_asset(spark):
    df = mart(spark, [row("a", "SAME", D2, 10.0, 40, 0.03, "NORMAL"), row("b", "SAME", D2, 20.0, 40, 0.03, "LOW")])
    snap = reports.latest_snapshot(df).collect()
    assert len(snap) == 1 and (snap[0].asset_id, snap[0].close) == ("b", 20.0)


def test_kpis(spark):
    df = mart(spark, [row("a", "BBB", D1, 10.0, 40, 0.09, "EXTREME", ret=0.5),
                      row("b", "AAA", D1, 10.0, 60, 0.01, "LOW", ret=-0.2)])
    k = reports.market_kpis(reports.latest_snapshot(df)).collect()[0]
    assert (k.first_symbol, k.first_return, k.extreme_assets) == ("AAA", -0.2, 1)
    assert k.avg_volatility_30d == pytest.approx(0.05) and k.avg_fear_greed == pytest.approx(50.0)


def test_kpis_of_an_empty_snapshot_have_no_row(spark):
    assert reports.market_kpis(reports.latest_snapshot(mart(spark, []))).count() == 0


def test_filter_by_symbols_and_inclusive_dates(spark):
    df = mart(spark, [row("a", "AAA", d, 1.0, 1, 0.01, "LOW") for d in (D1, D2, D3)]
              + [row("b", "aaa", D2, 1.0, 1, 0.01, "LOW")])
    got = reports.filter_mart(df, ["AAA"], D2, D3).collect()
    assert sorted(r.date for r in got) == [D2, D3] and {r.symbol for r in got} == {"AAA"}


def test_default_selection_is_the_first_three_symbols_in_byte_order(spark):
    df = mart(spark, [row(s.lower(), s, D1, 1.0, 1, 0.01, "LOW") for s in ["b", "A", "a", "C", "B"]]
              + [row("n", None, D1, 1.0, 1, 0.01, "LOW")])
    assert sorted({r.symbol for r in reports.filter_mart(df).collect()}) == ["A", "B", "C"]
    domain = reports.filter_domain(df).collect()[0]
    assert domain.symbols == ["A", "B", "C", "a", "b"] and domain.min_date == D1


def test_detail_table_newest_first_then_symbol(spark):
    df = mart(spark, [row("a", "B", D1, 1.0, 1, 0.01, "LOW"), row("b", "A", D1, 1.0, 1, 0.01, "LOW"),
                      row("c", "C", D2, 1.0, 1, 0.01, "LOW")])
    assert [(r.date, r.symbol) for r in reports.detail_table(df).collect()] == [(D2, "C"), (D1, "A"), (D1, "B")]


def test_top_k_reports_break_ties_on_asset(spark):
    df = mart(spark, [row(a, a.upper(), D3, 1.0, 1, 0.01, "LOW") for a in "edcba"]
              + [row("z", "Z", D3, 1.0, 1, None, None), row("y", "Y", D1, 1.0, 1, 0.01, "LOW")])
    assert [r.asset_id for r in reports.latest_classified(df).collect()] == ["a", "b", "c", "d", "e"]
