"""Session settings and shared storage locations.

Every job calls :func:`configure` so that dates and timestamps are read as
UTC days whatever session it is handed. Jobs that write (exports, versions,
streams) place their output under the cluster's shared checkpoint folder,
read from the session; a folder of our own is only chosen when the session
runs in local mode and names none.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC days, ANSI casts (bad input goes through
# try_* functions, never silently through a failing cast), and adaptive
# execution so shuffles are coalesced, skewed partitions split and small join
# sides broadcast only after their runtime size is known.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`SESSION_SETTINGS` to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(
    app_name: str = "coinframe",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's settings.

    On a cluster leave ``master`` unset so the launcher decides; size
    ``shuffle_partitions`` so one partition of the largest shuffle fits in an
    executor's memory (AQE coalesces the small ones).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the session names none and runs in local mode (tests, a laptop), a
    fresh temporary folder is registered as the checkpoint folder. On a
    cluster a missing setting is an error: a machine-local folder would not
    survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(HDFS, object store) before running jobs that write"
            )
        root = tempfile.mkdtemp(prefix="coinframe-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under :func:`checkpoint_root` for one run."""
    return f"{checkpoint_root(spark)}/coinframe/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and continue from there.

    Used where several branches of one job read the same intermediate table
    (for example the staged models behind the data-quality report): the raw
    log is scanned once instead of once per branch, and the lineage is cut so
    a lost executor does not force the whole chain to be recomputed.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
