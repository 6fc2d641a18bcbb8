"""Session settings and shared folders."""

from __future__ import annotations

from coinframe.session import SESSION_SETTINGS, checkpoint_root, configure, materialize, work_dir


def test_configure_pins_utc_and_adaptive_execution(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    configure(spark)
    for key, value in SESSION_SETTINGS.items():
        assert spark.conf.get(key) == value


def test_work_dirs_are_new_folders_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = work_dir(spark, "x"), work_dir(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_materialize_keeps_rows_and_cuts_lineage(spark):
    df = spark.range(100).selectExpr("id", "id * 2 AS twice").filter("twice > 50")
    kept = materialize(df)
    assert sorted(tuple(r) for r in kept.collect()) == sorted(tuple(r) for r in df.collect())
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert "Filter" not in plan


def test_command_line_runner_resolves_jobs_and_parameters():
    from coinframe.plans import layers
    from coinframe.run import parse_value, resolve

    assert resolve("plans.layers.build_mart_volatility") is layers.build_mart_volatility
    assert (parse_value("24"), parse_value("0.5"), parse_value("2026-06-30")) == (24, 0.5, "2026-06-30")


def test_command_line_runner_writes_a_version(spark, small_dir, scratch, capsys):
    from coinframe.run import main
    from coinframe.sources import sinks

    main(["plans.checks.check_freshness", small_dir, "--param", "hours=48", "--output", f"{scratch}/fresh"])
    written = capsys.readouterr().out.strip()
    assert written == sinks.latest_version(spark, f"{scratch}/fresh")
    assert spark.read.parquet(written).count() == 1
