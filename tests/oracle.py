"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = [
    "raw_prices", "raw_sentiment", "price_payloads", "asset_payloads",
    "sentiment_payloads", "asset_dim_current", "tracked_assets", "sentiment_bands",
]


def duck(data_dir: str, sql: str) -> list[tuple]:
    """Rows of ``sql`` run by DuckDB with the tables of ``data_dir`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return rows_of(con.execute(sql).fetchall())


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(records) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in records]


def spark_rows(df) -> list[tuple]:
    return rows_of(tuple(r) for r in df.collect())


def _key(row):
    return tuple((x is None, "" if x is None else str(x) if not isinstance(x, float) else f"{x:.12e}") for x in row)


def close(a, b, rel=1e-9, abs_=1e-12) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "date") and hasattr(b, "date") and type(a) is not type(b):
        return str(a)[:10] == str(b)[:10]
    return a == b


def assert_same(actual: list[tuple], expected: list[tuple], ordered: bool = False,
                sort_on: int | None = None) -> None:
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} vs {len(expected)}"
    if not ordered:
        width = sort_on or (len(actual[0]) if actual else 0)

        def keyf(row):
            return _key(row[:width])

        actual = sorted(actual, key=keyf)
        expected = sorted(expected, key=keyf)
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e), f"row {i}: widths differ"
        for j, (x, y) in enumerate(zip(a, e)):
            assert close(x, y), f"row {i} col {j}: {x!r} != {y!r}\n{a}\n{e}"
