"""Tables kept in parts, so that an update writes only the parts it touches.

A dataset is a folder of tables. Every write of a table goes to a new folder with a
subfolder for each part it holds. A manifest, written last, names the current folder
of every part; readers use the newest complete one. So an update leaves the files of
all other parts as they are, a write that fails is never seen, and all tables of a
dataset change at once. One writer at a time is assumed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinframe.sources import fs, sinks

PART = "_part"
MANIFESTS = "_manifests"

Parts = dict[tuple[str, str], str]  # (table, part) -> folder below the dataset's


def bucket(key: str, count: int) -> Column:
    """The part of a row that is dealt by a key to one of ``count`` buckets, such as ``5-of-64``."""
    return F.concat(F.pmod(F.xxhash64(key), F.lit(count)).cast("string"), F.lit(f"-of-{count}"))


def bucket_count(parts: Parts, table: str, default: int) -> int:
    """The number of buckets that a table began with."""
    return next((int(part.split("-of-")[1]) for name, part in parts if name == table), default)


def current_parts(spark: SparkSession, root: str) -> Parts:
    """Where the current version of each part lies; nothing before the first commit."""
    path = sinks.latest_version(spark, f"{root}/{MANIFESTS}")
    return {(r.table, r.part): r.folder for r in spark.read.parquet(path).collect()} if path else {}


def write_parts(df: DataFrame, root: str, table: str, part: Column, sort_within: Iterable[str] = ()) -> Parts:
    """Write the parts that ``df`` holds, each whole; they count once they are committed.

    ``part`` gives each row's part. Rows are dealt by it, and large parts are split
    over several tasks.
    """
    folder = sinks.new_version_dir(table)
    dealt = df.withColumn(PART, part.cast("string")).hint("rebalance", PART)
    dealt.sortWithinPartitions(PART, *sort_within).write.partitionBy(PART).parquet(f"{root}/{folder}")
    names = fs.list_dirs(df.sparkSession, f"{root}/{folder}")
    return {(table, n.removeprefix(f"{PART}=")): f"{folder}/{n}" for n in names if n.startswith(f"{PART}=")}


def commit_parts(spark: SparkSession, root: str, changed: Parts, replaced: Iterable[tuple[str, str]] = ()) -> None:
    """Make written parts current. All others stay, but for those ``replaced`` by the new ones; no file is removed."""
    gone = set(replaced)
    stay = {key: folder for key, folder in current_parts(spark, root).items() if key not in gone}
    rows = [(*key, folder) for key, folder in sorted({**stay, **changed}.items())]
    sinks.write_version(spark.createDataFrame(rows, "table string, part string, folder string").coalesce(1), f"{root}/{MANIFESTS}")


def read_parts(spark: SparkSession, root: str, parts: Parts, table: str, only: Iterable[str] | None = None) -> DataFrame | None:
    """A table's rows, or those of some of its parts; None if there are no such parts."""
    wanted = None if only is None else set(only)
    paths = [f"{root}/{folder}" for (name, part), folder in sorted(parts.items()) if name == table and (wanted is None or part in wanted)]
    return spark.read.parquet(*paths) if paths else None
