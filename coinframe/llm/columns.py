"""Word columns in DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column | str) -> Column:
    """All runs of characters other than ASCII white space."""
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def with_window_hashes(df: DataFrame, words: str, name: str, size: int) -> DataFrame:
    """Add ``name``: a hash for every run of ``size`` neighbouring words; none if there are fewer.

    Hashes of runs are joined to those of the runs behind them, doubling their
    length, so the time is linear in the text. Each step is a column of its own,
    as it is used twice.
    """
    runs, length = {1: f"_{name}_1"}, 1
    df = df.withColumn(runs[1], F.transform(words, lambda w: F.xxhash64(w)))

    def join(df: DataFrame, first: int, second: int) -> DataFrame:
        runs[first + second] = f"_{name}_{first + second}"
        behind = F.slice(runs[second], first + 1, F.greatest(F.size(runs[second]) - first, F.lit(0)))
        return df.withColumn(runs[first + second], F.zip_with(runs[first], behind, lambda a, b: F.xxhash64(a, b)))

    while 2 * length <= size:
        df, length = join(df, length, length), 2 * length
    for step in sorted(runs, reverse=True):
        if length + step <= size:
            df, length = join(df, length, step), length + step
    return df.withColumn(name, F.slice(runs[size], 1, F.greatest(F.size(words) - size + 1, F.lit(0)))).drop(*runs.values())
