"""Upserts of curated tables, written as joins and unions over whole tables.

Parquet tables have no ``MERGE``; an upsert produces the complete merged
table, which the caller writes as a new version. Duplicate source keys are
rejected before merging by a grouped count (combined map-side, so even a key
repeated millions of times is counted without gathering its rows in one
task); the job fails naming one offending key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinframe.functions.timefmt import TimeLike, ts_ntz
from coinframe.operators.features import DEFAULT_UPDATED_AT, FACT_COLUMNS

DIM_COLUMNS = ["asset_id", "symbol", "name", "first_seen_date", "last_seen_date"]


def reject_duplicate_keys(source: DataFrame, keys: Sequence[str], what: str) -> DataFrame:
    """``source`` unchanged after checking that no key occurs twice; raises otherwise."""
    repeated = (
        source.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
        .filter(F.col("_rows") > 1).limit(1).collect()
    )
    if repeated:
        key = {k: repeated[0][k] for k in keys}
        raise ValueError(f"duplicate source key in {what}: {key} occurs {repeated[0]['_rows']} times")
    return source


def merge_dim_asset(target: DataFrame, source: DataFrame,
                    updated_at: TimeLike = DEFAULT_UPDATED_AT) -> DataFrame:
    """Upsert asset labels and dates on exact asset_id.

    Matched: symbol, name and last_seen_date from the source (even NULL),
    first_seen_date kept from the target, stamped ``updated_at``. New assets
    are inserted with the source's values; target-only rows stay as they are.
    A marker column, not ``coalesce``, decides which side a value comes from.
    """
    src = reject_duplicate_keys(source.select(*DIM_COLUMNS), ["asset_id"], "merge_dim_asset")
    s = src.select(*[F.col(c).alias(f"s_{c}") for c in DIM_COLUMNS], F.lit(True).alias("_in_src"))
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in [*DIM_COLUMNS, "_updated_at"]],
                      F.lit(True).alias("_in_tgt"))
    joined = t.join(s, F.col("t_asset_id") == F.col("s_asset_id"), "full_outer")
    in_src = F.coalesce(F.col("_in_src"), F.lit(False))
    in_tgt = F.coalesce(F.col("_in_tgt"), F.lit(False))

    def pick(c: str):
        return F.when(in_src, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}")).alias(c)

    return joined.select(
        F.when(in_src, F.col("s_asset_id")).otherwise(F.col("t_asset_id")).alias("asset_id"),
        pick("symbol"),
        pick("name"),
        F.when(in_tgt, F.col("t_first_seen_date")).otherwise(F.col("s_first_seen_date")).alias("first_seen_date"),
        pick("last_seen_date"),
        F.when(in_src, ts_ntz(updated_at)).otherwise(F.col("t__updated_at")).alias("_updated_at"),
    )


def merge_by_key(target: DataFrame, source: DataFrame, keys: Sequence[str],
                 columns: Sequence[str], what: str) -> DataFrame:
    """Replace target rows whose key is in the source by the source rows; keep the rest.

    Every source value wins, NULL included. Never deletes.
    """
    src = reject_duplicate_keys(source.select(*columns), keys, what)
    kept = target.select(*columns).join(src.select(*keys), list(keys), "left_anti")
    return kept.unionByName(src)


def merge_fact_daily(target: DataFrame, source: DataFrame,
                     updated_at: TimeLike = DEFAULT_UPDATED_AT) -> DataFrame:
    """Upsert a fact on (asset_id, date), overwriting every measure, stamped ``updated_at``."""
    stamped = source.select(*FACT_COLUMNS, ts_ntz(updated_at).alias("_updated_at"))
    return merge_by_key(target, stamped, ["asset_id", "date"], [*FACT_COLUMNS, "_updated_at"],
                        "merge_fact_daily")
