"""Data-quality jobs over the raw, staged and curated layers of one data folder.

The declared data tests (not-null, unique, accepted values, relationships)
and the four SQL tests are evaluated as DataFrames; :func:`data_test_report`
gathers all of them into one report, and :func:`daily_quality_checks` is the
scheduled run with its tolerances. The staged tables behind several tests
are computed once per job into the shared checkpoint folder, and every
model and test reads them from there.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinframe.functions.timefmt import DateLike, TimeLike, date_lit, parse_ts
from coinframe.operators import dimension, features, ingest, quality, staging
from coinframe.schemas import PRICE_MEASURES, SENTIMENT_LABELS, VOLATILITY_REGIMES
from coinframe.session import materialize
from coinframe.sources import sinks, tables

AS_OF = quality.DEFAULT_AS_OF
AS_OF_DATE = quality.DEFAULT_AS_OF_DATE


class Models:
    """The staged and curated models of one data folder, shared by several tests.

    The staged tables are computed once into the shared checkpoint folder;
    every model and test of the job reads them from there.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.raw_prices = tables.raw_prices(spark, data_dir)
        self.raw_sentiment = tables.raw_sentiment(spark, data_dir)
        self.stg_prices = materialize(staging.stage_prices(self.raw_prices))
        self.stg_sentiment = materialize(staging.stage_sentiment(self.raw_sentiment))
        self.stg_market_prices = staging.market_price_view(self.stg_prices)
        self.stg_market_sentiment = staging.market_sentiment_view(self.stg_sentiment)
        self.dim_asset = dimension.dim_asset_by_label(self.stg_prices)

    @cached_property
    def curated(self) -> DataFrame:
        """Fact and mart columns in one frame: both models share its shuffle and windows."""
        return features.curated_wide(self.stg_prices, self.stg_sentiment)

    @property
    def fact(self) -> DataFrame:
        return self.curated.select(*features.FACT_COLUMNS, "_updated_at")

    @property
    def mart(self) -> DataFrame:
        return self.curated.select(*features.MART_COLUMNS)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def recent_ingests(spark: SparkSession, data_dir: str, as_of: TimeLike = AS_OF,
                   hours: float = 24) -> DataFrame:
    """Raw price rows ingested at or after ``as_of - hours`` (no upper bound)."""
    return quality.recent_rows(tables.raw_prices(spark, data_dir), as_of, hours)


def daily_ingest_counts(spark: SparkSession, data_dir: str, as_of: TimeLike = AS_OF) -> DataFrame:
    """Raw price rows per UTC ingest day over the trailing eight days."""
    return quality.daily_ingest_counts(tables.raw_prices(spark, data_dir), as_of)


def check_recent_price_nulls(spark: SparkSession, data_dir: str, as_of: TimeLike = AS_OF,
                             hours: float = 24) -> DataFrame:
    """Recent raw price rows missing asset id, date or close."""
    return quality.recent_price_nulls(tables.raw_prices(spark, data_dir), as_of, hours)


def check_recent_sentiment_nulls(spark: SparkSession, data_dir: str, as_of: TimeLike = AS_OF,
                                 hours: float = 2) -> DataFrame:
    """Recent raw sentiment rows missing date or value."""
    return quality.recent_sentiment_nulls(tables.raw_sentiment(spark, data_dir), as_of, hours)


def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """(asset_id, date) keys stored more than once in the raw price log, as stored."""
    return quality.duplicate_keys(tables.raw_prices(spark, data_dir))


def check_freshness(spark: SparkSession, data_dir: str, as_of: TimeLike = AS_OF,
                    hours: float = 48) -> DataFrame:
    """STALE when the newest raw price ingest is more than ``hours`` old."""
    return quality.freshness(tables.raw_prices(spark, data_dir), as_of, hours)


def check_volume_anomaly(spark: SparkSession, data_dir: str, as_of: TimeLike = AS_OF,
                         low: float = 0.5, high: float = 1.5) -> DataFrame:
    """Today's raw price row count against the recent daily mean."""
    return quality.volume_anomaly(tables.raw_prices(spark, data_dir), as_of, low, high)


def check_sentiment_coverage(spark: SparkSession, data_dir: str, as_of_date: DateLike = AS_OF_DATE,
                             days: int = 7, max_missing: int = 3) -> DataFrame:
    """Days of the last week without any raw sentiment row; more than three fails."""
    return quality.sentiment_coverage(tables.raw_sentiment(spark, data_dir), as_of_date, days, max_missing)


def missing_sentiment_dates(spark: SparkSession, data_dir: str, as_of_date: DateLike = AS_OF_DATE,
                            days: int = 7) -> DataFrame:
    """The days of the trailing window that have no raw sentiment row."""
    return quality.missing_sentiment_dates(tables.raw_sentiment(spark, data_dir), as_of_date, days)


NOT_NULL_TESTS = [
    ("stg_prices", ["asset_id", "date"]),
    ("stg_sentiment", ["date", "fear_greed_value"]),
    ("stg_market_prices", ["asset_id", "date", "close"]),
    ("stg_market_sentiment", ["date", "fear_greed_value"]),
    ("dim_asset", ["asset_id", "symbol", "first_seen_date", "last_seen_date"]),
    ("fact_market_daily", ["asset_id", "date", "close"]),
]
UNIQUE_TESTS = [
    ("stg_sentiment", "date"),
    ("stg_market_sentiment", "date"),
    ("dim_asset", "asset_id"),
]


MODEL_ATTRIBUTES = {
    "stg_prices": "stg_prices",
    "stg_sentiment": "stg_sentiment",
    "stg_market_prices": "stg_market_prices",
    "stg_market_sentiment": "stg_market_sentiment",
    "dim_asset": "dim_asset",
    "fact_market_daily": "fact",
    "mart_volatility": "mart",
}


def _model(models: Models, name: str) -> DataFrame:
    return getattr(models, MODEL_ATTRIBUTES[name])


def _not_null(models: Models) -> DataFrame:
    return _union([
        quality.not_null_failures(name, _model(models, name), cols) for name, cols in NOT_NULL_TESTS
    ])


def _unique(models: Models) -> DataFrame:
    return _union([
        quality.unique_failures(name, _model(models, name), col) for name, col in UNIQUE_TESTS
    ])


ACCEPTED_TESTS = [
    ("stg_market_sentiment", "classification", SENTIMENT_LABELS),
    ("mart_volatility", "volatility_regime", VOLATILITY_REGIMES),
]


def _accepted(models: Models) -> DataFrame:
    return _union([
        quality.rejected_values(model, _model(models, model), column, values)
        for model, column, values in ACCEPTED_TESTS
    ])


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sixteen declared not-null tests on staged and curated models."""
    return _not_null(Models(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three declared uniqueness tests on staged and curated models."""
    return _unique(Models(spark, data_dir))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment labels and volatility regimes outside their closed sets, with row counts."""
    return _accepted(Models(spark, data_dir))


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact asset ids with no row in the asset dimension."""
    models = Models(spark, data_dir)
    return quality.orphan_keys(models.fact, models.dim_asset)


def check_sentiment_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sentiment rows whose value lies outside 0..100."""
    return quality.sentiment_out_of_range(tables.raw_sentiment(spark, data_dir))


def sentiment_label_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged sentiment days whose label disagrees with the published band of their value."""
    staged = staging.stage_sentiment(tables.raw_sentiment(spark, data_dir))
    return quality.sentiment_label_conflicts(staged, tables.read_table(spark, data_dir, "sentiment_bands"))


def failed_price_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracked assets that a price load skipped, with the reason, to fetch again."""
    return ingest.failed_price_fetches(
        tables.read_table(spark, data_dir, "price_payloads"), tables.read_table(spark, data_dir, "tracked_assets"))


def check_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows with a negative measure or a close not above zero."""
    return quality.negative_measures(Models(spark, data_dir).fact)


def check_high_low_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged price rows whose high is below their low, which the intraday range would turn negative."""
    return quality.swapped_high_low(staging.stage_prices(tables.raw_prices(spark, data_dir)))


def check_no_future_dates(spark: SparkSession, data_dir: str,
                          as_of_date: DateLike = AS_OF_DATE) -> DataFrame:
    """Fact and staged sentiment rows dated after ``as_of_date``."""
    models = Models(spark, data_dir)
    return quality.future_dates(models.fact, models.stg_market_sentiment, as_of_date)


def quality_gate(spark: SparkSession, data_dir: str, as_of: TimeLike = AS_OF, hours: float = 24,
                 tolerance: int = 0) -> DataFrame:
    """Pass marker for the recent raw price null check, or a failure naming its count."""
    check = check_recent_price_nulls(spark, data_dir, as_of, hours)
    return quality.gate("check_recent_price_nulls", check, "null_count", tolerance)


def daily_quality_checks(spark: SparkSession, data_dir: str, as_of: TimeLike = AS_OF,
                         staged_prices_dir: str | None = None) -> DataFrame:
    """The daily check run: one row per check with failures, tolerance and passed.

    Every check is evaluated independently; use :func:`run_daily_quality_checks`
    to fail the run when any of them does not pass. ``staged_prices_dir``
    points the duplicate check at a stored (versioned) staged table; without
    it the staged table is derived from the raw log.
    """
    raw_prices = tables.raw_prices(spark, data_dir)
    raw_sentiment = tables.raw_sentiment(spark, data_dir)
    staged = (
        sinks.read_latest(spark, staged_prices_dir) if staged_prices_dir
        else staging.stage_prices(raw_prices)
    )
    day = parse_ts(as_of).date()

    def row(name: str, df: DataFrame, failures, tolerance: int) -> DataFrame:
        return df.select(
            F.lit(name).alias("check"),
            F.col(failures).cast("bigint").alias("failures") if isinstance(failures, str)
            else failures.cast("bigint").alias("failures"),
            F.lit(tolerance).cast("bigint").alias("tolerance"),
        )

    nulls = quality.recent_price_nulls(raw_prices, as_of, 24)
    dupes = quality.duplicate_keys(staged).agg(F.count(F.lit(1)).alias("n"))
    fresh = quality.freshness(raw_prices, as_of, 48)
    coverage = quality.sentiment_coverage(raw_sentiment, day, 7, 3)
    report = _union([
        row("raw_price_nulls", nulls, "null_count", 0),
        row("staged_duplicates", dupes, "n", 0),
        row("freshness", fresh, F.when(F.col("freshness_status") == "STALE", 1).otherwise(0), 0),
        row("sentiment_coverage", coverage, "missing_days", 3),
    ])
    return report.withColumn("passed", F.col("failures") <= F.col("tolerance"))


def run_daily_quality_checks(spark: SparkSession, data_dir: str, as_of: TimeLike = AS_OF,
                             staged_prices_dir: str | None = None) -> DataFrame:
    """:func:`daily_quality_checks`, failing the run if any check does not pass."""
    report = daily_quality_checks(spark, data_dir, as_of, staged_prices_dir)
    return quality.enforce(report, "daily quality checks")


def _row_rules(as_of_date: DateLike) -> dict[str, list]:
    """What breaks each test that looks at single rows, by the table that its model is read from."""
    future = F.col("date") > date_lit(as_of_date)
    priced = F.col("close") > 0  # rows of the published price view
    value = F.col("fear_greed_value")
    rules: dict[str, list] = {"stg_prices": [], "stg_sentiment": [], "dim_asset": [], "curated": []}
    read_from = {"stg_market_prices": "stg_prices", "stg_market_sentiment": "stg_sentiment", "fact_market_daily": "curated", "mart_volatility": "curated"}
    for model, columns in NOT_NULL_TESTS:
        seen = priced if model == "stg_market_prices" else F.lit(True)
        rules[read_from.get(model, model)] += [("not_null", model, c, seen & F.col(c).isNull()) for c in columns]
    for model, column, values in ACCEPTED_TESTS:
        rules[read_from[model]].append(("accepted_values", model, column, ~F.col(column).isin(values)))
    rules["stg_sentiment"] += [("sql", "stg_market_sentiment", "fear_greed_range", (value < 0) | (value > 100)), ("sql", "fact_market_daily", "no_future_dates", future)]
    rules["curated"] += [("sql", "fact_market_daily", "non_negative", quality.is_negative()), ("sql", "fact_market_daily", "no_future_dates", future)]
    return rules


def data_test_report(spark: SparkSession, data_dir: str, as_of_date: DateLike = AS_OF_DATE) -> DataFrame:
    """All declared data tests and SQL tests as one report: test_type, model, column, failures, passed.

    All tests on single rows of a model are counted in one pass over it; only tests
    of keys read it again.
    """
    models = Models(spark, data_dir)
    columns = {"asset_id", "date", *PRICE_MEASURES, "volatility_regime"}
    curated = materialize(models.curated.select(*columns))
    frames = {"stg_prices": models.stg_prices, "stg_sentiment": models.stg_sentiment, "dim_asset": models.dim_asset, "curated": curated}

    def counted(test_type: str, column: str, df: DataFrame, failures=F.count(F.lit(1))) -> DataFrame:
        return df.agg(F.coalesce(failures, F.lit(0)).cast("bigint").alias("failures")).select(
            F.lit(test_type).alias("test_type"), F.lit("fact_market_daily").alias("model"), F.lit(column).alias("column_name"), "failures")

    report = _union([
        *[quality.count_rules(frames[name], rules) for name, rules in _row_rules(as_of_date).items()],
        _unique(models).select(F.lit("unique").alias("test_type"), "model", "column_name", "failures"),
        counted("relationships", "asset_id", quality.orphan_keys(curated, models.dim_asset), F.sum("failures")),
        counted("sql", "unique_key", quality.duplicate_keys(curated)),
    ])
    totals = report.groupBy("test_type", "model", "column_name").agg(F.sum("failures").alias("failures"))
    return totals.withColumn("passed", F.col("failures") == 0)
