"""Time stamps, epoch conversions and audit columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from coinframe.functions.cleaning import as_col

TimeLike = str | dt.datetime
DateLike = str | dt.date


def ts_ntz(value: TimeLike) -> Column:
    """A TIMESTAMP_NTZ literal from ``'YYYY-MM-DD HH:MM:SS'`` or a naive datetime."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


def date_lit(value: DateLike) -> Column:
    """A DATE literal from ``YYYY-MM-DD``, a date or a datetime."""
    if isinstance(value, dt.datetime):
        value = value.date()
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(value).cast("date")


def parse_ts(value: TimeLike) -> dt.datetime:
    """A naive datetime from ``YYYY-MM-DD HH:MM:SS`` or a datetime."""
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(value)


def parse_date(value: DateLike) -> dt.date:
    """A date from ``YYYY-MM-DD``, a date or a datetime."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


# Epoch seconds of 0001-01-01 and 9999-12-31 23:59:59 UTC: the range a timestamp can hold.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799


def epoch_ms_to_date(c) -> Column:
    """UTC day of an epoch in milliseconds (a double, as JSON numbers decode).

    NULL when unreadable or outside the representable range, so a corrupt
    number never fails the job.
    """
    ms = as_col(c).try_cast("bigint")
    in_range = ms.between(MIN_EPOCH_SECONDS * 1000, MAX_EPOCH_SECONDS * 1000)
    return F.to_date(F.when(in_range, F.timestamp_millis(ms)))


def epoch_s_to_date(c) -> Column:
    """UTC day of an epoch in seconds given as a string; NULL when unreadable or out of range."""
    seconds = as_col(c).try_cast("bigint")
    in_range = seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
    return F.to_date(F.when(in_range, F.timestamp_seconds(seconds)))


def hours_before(as_of: TimeLike, hours: float) -> Column:
    """``as_of - hours`` as a TIMESTAMP_NTZ literal (the inclusive lower bound of a window)."""
    return ts_ntz(parse_ts(as_of) - dt.timedelta(hours=hours))


def manual_batch_id(run_at: TimeLike) -> str:
    """Batch id of a hand-started load: ``manual_`` plus the UTC start as yyyyMMdd_HHmmss."""
    return "manual_" + parse_ts(run_at).strftime("%Y%m%d_%H%M%S")
