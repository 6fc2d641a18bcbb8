"""Text and number cleaning expressions shared by the staging steps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and other blanks stay."""
    return F.btrim(as_col(c), F.lit(" "))


def normalize_key(c) -> Column:
    """Asset id as matched everywhere: lower-cased, spaces stripped."""
    return strip_spaces(F.lower(as_col(c)))


def nan_to_null(c) -> Column:
    """A NaN double becomes NULL, so it can neither pass ``> 0`` nor reach a regime."""
    c = as_col(c)
    return F.when(~F.isnan(c), c)


def title_letters(c) -> Column:
    """Upper-case each letter that follows no letter and lower-case all others: ``1inch-network`` -> ``1Inch-Network``."""
    runs = F.regexp_extract_all(as_col(c), F.lit(r"\p{L}+|\P{L}+"), F.lit(0))
    return F.array_join(F.transform(runs, lambda run: F.concat(F.upper(F.substring(run, 1, 1)), F.lower(F.substring(run, 2, 2**31 - 1)))), "")
