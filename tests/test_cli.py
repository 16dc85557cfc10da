"""Tests for running each job type through the CLI."""

import pytest

from eventlake.cli import main
from eventlake.sources.snapshots import SnapshotTable


def test_list_prints_queries_jobs_and_streams(capsys):
    main(["list"])
    assert {line.split()[0] for line in capsys.readouterr().out.splitlines()} == {
        "query",
        "job",
        "stream",
    }


def test_query_accepts_parameters_and_writes_parquet(spark, small_dir, output_dir):
    path_args = ["--data", small_dir, "--output", output_dir]
    main(["query", "pressure_threshold_sweep", *path_args, "--set", "thresholds=[1.5]"])
    assert [row.threshold for row in spark.read.parquet(output_dir).collect()] == [1.5]


def test_load_accepts_date_parameter_and_show_prints_table(
    spark, small_dir, output_dir, capsys
):
    main(
        [
            "job",
            "archive",
            "--data",
            small_dir,
            "--output",
            output_dir,
            "--set",
            "last_day=2025-03-10",
        ]
    )
    days = (
        SnapshotTable(spark, f"{output_dir}/archive")
        .read()
        .select("enqueue_date")
        .distinct()
        .collect()
    )
    assert [str(day) for (day,) in days] == ["2025-03-10"]
    main(["show", f"{output_dir}/archive"])
    assert "|2025-03-10" in capsys.readouterr().out


def test_job_writes_output_tables(spark, small_dir, output_dir):
    main(["job", "labels", "--data", small_dir, "--output", output_dir])
    assert not SnapshotTable(spark, f"{output_dir}/label_lookup").read().isEmpty()


def test_backfill_prints_ledger_for_requested_date_range(
    spark, small_dir, output_dir, capsys
):
    main(
        [
            "backfill",
            "--data",
            small_dir,
            "--output",
            output_dir,
            "--jobs",
            "storage",
            "--last-day",
            "2025-03-10",
        ]
    )
    stdout = capsys.readouterr().out
    assert "2025-03-10" in stdout and "2025-03-11" not in stdout


def test_stream_once_processes_available_data_and_stops(spark, small_dir, output_dir):
    main(
        [
            "stream",
            "fuel-stats",
            "--data",
            small_dir,
            "--output",
            output_dir,
            "--run-id",
            "nightly",
            "--once",
        ]
    )
    assert not spark.read.parquet(f"{output_dir}/nightly/main").isEmpty()


def test_rejects_unknown_query_name(capsys):
    with pytest.raises(SystemExit):
        main(["query", "nothing", "--data", "anywhere"])
    assert "invalid choice" in capsys.readouterr().err
