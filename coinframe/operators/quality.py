"""Data-quality checks. Each returns a small DataFrame of violations or a status row.

Checks are aggregates or filters over whole tables; none collects rows to
the driver. Time-dependent checks take ``as_of`` (a timestamp) or
``as_of_date`` explicitly instead of reading the clock, so reruns agree.
:func:`gate` turns a failure count into a pass marker or a job failure.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinframe.functions.cleaning import strip_spaces
from coinframe.functions.timefmt import (
    DateLike, TimeLike, date_lit, hours_before, parse_date, parse_ts,
)
from coinframe.schemas import PRICE_MEASURES

DEFAULT_AS_OF = "2026-07-01 12:00:00"
DEFAULT_AS_OF_DATE = "2026-06-30"


def recent_rows(raw: DataFrame, as_of: TimeLike = DEFAULT_AS_OF, hours: float = 24) -> DataFrame:
    """Rows ingested at or after ``as_of - hours``; there is no upper bound."""
    return raw.filter(F.col("_ingested_at") >= hours_before(as_of, hours))


def _null_count(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    any_null = None
    for c in columns:
        cond = F.col(c).isNull()
        any_null = cond if any_null is None else (any_null | cond)
    return df.agg(F.count_if(any_null).alias("null_count")).select(
        F.col("null_count").cast("bigint").alias("null_count"),
        (F.col("null_count") == 0).alias("passed"),
    )


def recent_price_nulls(raw_prices: DataFrame, as_of: TimeLike = DEFAULT_AS_OF,
                       hours: float = 24) -> DataFrame:
    """Recently ingested raw price rows missing asset id, date or close (NaN is not NULL)."""
    return _null_count(recent_rows(raw_prices, as_of, hours), ["asset_id", "date", "close"])


def recent_sentiment_nulls(raw_sentiment: DataFrame, as_of: TimeLike = DEFAULT_AS_OF,
                           hours: float = 2) -> DataFrame:
    """Recently ingested raw sentiment rows missing date or value."""
    return _null_count(recent_rows(raw_sentiment, as_of, hours), ["date", "value"])


def duplicate_keys(df: DataFrame, keys: Sequence[str] = ("asset_id", "date")) -> DataFrame:
    """Keys (all non-NULL) occurring in more than one row, with their row count ``cnt``."""
    present = None
    for k in keys:
        cond = F.col(k).isNotNull()
        present = cond if present is None else (present & cond)
    return (
        df.filter(present)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("cnt"))
        .filter(F.col("cnt") > 1)
    )


def freshness(raw_prices: DataFrame, as_of: TimeLike = DEFAULT_AS_OF, hours: float = 48) -> DataFrame:
    """``STALE`` when the newest ingest is older than ``as_of - hours``; an empty table is ``FRESH``."""
    latest = F.max("_ingested_at")
    return raw_prices.agg(latest.alias("latest_ingest")).select(
        "latest_ingest",
        F.when(F.col("latest_ingest") < hours_before(as_of, hours), "STALE")
        .otherwise("FRESH").alias("freshness_status"),
        F.col("latest_ingest").isNull().alias("no_data"),
    )


def daily_ingest_counts(raw_prices: DataFrame, as_of: TimeLike = DEFAULT_AS_OF,
                        days: int = 8) -> DataFrame:
    """Rows per UTC ingest day since ``as_of - days``; days without rows are absent."""
    return (
        recent_rows(raw_prices, as_of, hours=24 * days)
        .groupBy(F.to_date("_ingested_at").alias("ingest_date"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def volume_anomaly(raw_prices: DataFrame, as_of: TimeLike = DEFAULT_AS_OF,
                   low: float = 0.5, high: float = 1.5, days: int = 8) -> DataFrame:
    """Today's row count against the mean of the recent ingest days (today included)."""
    today = date_lit(parse_ts(as_of).date())
    counts = daily_ingest_counts(raw_prices, as_of, days)
    summary = counts.agg(
        F.max(F.when(F.col("ingest_date") == today, F.col("row_count"))).alias("today_count"),
        F.avg(F.col("row_count").cast("double")).alias("avg_count"),
    )
    return summary.select(
        F.col("today_count").cast("bigint").alias("today_count"),
        "avg_count",
        F.when(F.col("today_count") < F.lit(low) * F.col("avg_count"), "LOW_VOLUME")
        .when(F.col("today_count") > F.lit(high) * F.col("avg_count"), "HIGH_VOLUME")
        .otherwise("NORMAL").alias("volume_status"),
        F.col("today_count").isNull().alias("no_data"),
    )


def date_spine(spark: SparkSession, as_of_date: DateLike = DEFAULT_AS_OF_DATE, days: int = 7) -> DataFrame:
    """``as_of_date`` and the ``days - 1`` days before it, as ``expected_date``."""
    end = parse_date(as_of_date)
    return spark.range(days).select(
        F.date_sub(date_lit(end), F.col("id").cast("int")).alias("expected_date")
    )


def missing_sentiment_dates(raw_sentiment: DataFrame, as_of_date: DateLike = DEFAULT_AS_OF_DATE,
                            days: int = 7) -> DataFrame:
    """Days of the trailing window with no raw sentiment row at all (any value counts)."""
    spark = raw_sentiment.sparkSession
    end = parse_date(as_of_date)
    start = end - dt.timedelta(days=days - 1)
    present = (
        raw_sentiment.filter(F.col("date").between(date_lit(start), date_lit(end)))
        .select(F.col("date").alias("expected_date"))
        .distinct()
    )
    return date_spine(spark, end, days).join(present, "expected_date", "left_anti")


def sentiment_coverage(raw_sentiment: DataFrame, as_of_date: DateLike = DEFAULT_AS_OF_DATE,
                       days: int = 7, max_missing: int = 3) -> DataFrame:
    """Number of missing days in the trailing window; passes up to ``max_missing``."""
    missing = missing_sentiment_dates(raw_sentiment, as_of_date, days)
    return missing.agg(F.count(F.lit(1)).alias("missing_days")).select(
        F.col("missing_days").cast("bigint").alias("missing_days"),
        (F.col("missing_days") <= max_missing).alias("passed"),
    )


def sentiment_out_of_range(sentiment: DataFrame, value_col: str = "value") -> DataFrame:
    """Rows whose index value lies outside 0..100 (NULL passes)."""
    v = F.col(value_col)
    return sentiment.filter((v < 0) | (v > 100)).select(
        "date", v.cast("int").alias("fear_greed_value")
    )


def negative_measures(fact: DataFrame) -> DataFrame:
    """Fact rows with a negative price, volume or market cap, or a close not above zero."""
    return fact.filter(is_negative()).select("asset_id", "date", *PRICE_MEASURES)


def swapped_high_low(prices: DataFrame) -> DataFrame:
    """Rows whose high is below their low, as delivered by a source that swapped them."""
    return prices.filter(F.col("high") < F.col("low")).select("asset_id", "date", "high", "low")


def future_dates(fact: DataFrame, sentiment_view: DataFrame,
                 as_of_date: DateLike = DEFAULT_AS_OF_DATE) -> DataFrame:
    """Fact and staged sentiment rows dated after ``as_of_date``, tagged with their model."""
    limit = date_lit(parse_date(as_of_date))
    facts = fact.filter(F.col("date") > limit).select(
        F.lit("fact_market_daily").alias("source_model"), "asset_id", "date"
    )
    days = sentiment_view.filter(F.col("date") > limit).select(
        F.lit("stg_market_sentiment").alias("source_model"),
        F.lit(None).cast("string").alias("asset_id"),
        "date",
    )
    return facts.unionByName(days)


def not_null_failures(model: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: NULL count in ``df`` as ``failures``, in a single pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("failures"))
            for c in columns
        ])).alias("t")
    )
    return stacked.select(
        F.lit(model).alias("model"), "t.column_name", "t.failures",
        (F.col("t.failures") == 0).alias("passed"),
    )


def count_rules(df: DataFrame, rules: Sequence[tuple[str, str, str, Column]]) -> DataFrame:
    """Rows that break each rule (test type, model, column, what breaks it), all counted in one pass over ``df``."""
    counts = df.agg(*[F.count_if(broken).alias(f"_{i}") for i, (*_, broken) in enumerate(rules)])
    rows = [F.struct(F.lit(t).alias("test_type"), F.lit(m).alias("model"), F.lit(c).alias("column_name"), F.col(f"_{i}").alias("failures"))
            for i, (t, m, c, _) in enumerate(rules)]
    return counts.select(F.inline(F.array(*rows)))


def is_negative() -> Column:
    """A negative price, volume or market cap, or a close not above zero."""
    return reduce(Column.__or__, [F.col(c) < 0 for c in ["open", "high", "low", "volume", "market_cap"]], F.col("close") <= 0)


def unique_failures(model: str, df: DataFrame, column: str) -> DataFrame:
    """Number of distinct non-NULL values of ``column`` that occur more than once."""
    repeated = (
        df.filter(F.col(column).isNotNull())
        .groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
    )
    return repeated.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
        F.lit(model).alias("model"), F.lit(column).alias("column_name"), "failures",
        (F.col("failures") == 0).alias("passed"),
    )


def rejected_values(model: str, df: DataFrame, column: str, accepted: Sequence[str]) -> DataFrame:
    """Values of ``column`` outside ``accepted`` (exact match, NULL ignored) with their row counts."""
    c = F.col(column)
    return (
        df.filter(c.isNotNull() & ~c.isin(list(accepted)))
        .groupBy(c.alias("value"))
        .agg(F.count(F.lit(1)).alias("failures"))
        .select(F.lit(model).alias("model"), F.lit(column).alias("column_name"), "value", "failures")
    )


def orphan_keys(child: DataFrame, parent: DataFrame, column: str = "asset_id") -> DataFrame:
    """Distinct non-NULL child keys missing from the parent, with the child rows carrying each."""
    keys = parent.select(column).filter(F.col(column).isNotNull()).distinct()
    return (
        child.filter(F.col(column).isNotNull())
        .join(keys, column, "left_anti")
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("failures"))
    )


def gate(check_name: str, failures: DataFrame, count_col: str, tolerance: int = 0) -> DataFrame:
    """A pass marker ``(check_name, ok=1)``, or a job failure naming the check and its count.

    The comparison runs inside the plan (``raise_error``), so the failure
    surfaces when the result is computed, without collecting anything first.
    """
    total = failures.agg(F.coalesce(F.sum(count_col), F.lit(0)).cast("bigint").alias("_n"))
    message = F.concat(
        F.lit(f"quality check {check_name} failed: "), F.col("_n").cast("string"),
        F.lit(f" failures, tolerance {tolerance}"),
    )
    return total.select(
        F.lit(check_name).alias("check_name"),
        F.when(F.col("_n") > tolerance, F.raise_error(message)).otherwise(F.lit(1))
        .cast("int").alias("ok"),
    )


def enforce(report: DataFrame, what: str = "quality checks") -> DataFrame:
    """Fail when any row of a report with ``passed`` has ``passed = false``; else return the report.

    The report is small (one row per check). Counting failed rows is one
    aggregate; the exception is raised on the driver with the failed checks.
    """
    failed = report.filter(~F.col("passed"))
    bad = failed.collect()
    if bad:
        raise RuntimeError(f"{what} failed: {[row.asDict() for row in bad]}")
    return report


def sentiment_label_conflicts(staged_sentiment: DataFrame, bands: DataFrame) -> DataFrame:
    """Staged days whose label is not that of the published band their value falls in.

    ``bands`` come in dated editions; a day is judged by the newest edition begun by
    then. An edition lists the lowest value of each label's band. Days without a
    label, before the first edition or below its lowest value are not judged. Labels
    are compared without regard to case and surrounding spaces.
    """
    edition = bands.groupBy("valid_from").agg(F.collect_set(F.struct("min_value", "classification")).alias("_bands"))
    until = F.lead("valid_from").over(Window.orderBy("valid_from"))  # few rows: one for each edition
    editions = edition.select(F.col("valid_from").alias("_from"), until.alias("_until"), "_bands")
    judged = staged_sentiment.join(
        editions, (F.col("date") >= F.col("_from")) & (F.col("_until").isNull() | (F.col("date") < F.col("_until"))))
    band = F.array_max(F.filter("_bands", lambda b: b["min_value"] <= F.col("fear_greed_value")))
    expected = strip_spaces(band["classification"])
    return judged.select("date", "fear_greed_value", "classification", expected.alias("expected_classification")).filter(
        F.lower(strip_spaces("classification")) != F.lower("expected_classification"))
