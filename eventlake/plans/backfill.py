"""Daily backfill of the fleet, storage and classification jobs, with a ledger of input counts by outcome."""

import datetime
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.time import is_on_day
from eventlake.operators.fleet import alarms
from eventlake.operators.fleet.telemetry import ENRICHED_FIELDS
from eventlake.operators.storage import notifications
from eventlake.plans.daily import Load, split_by_day
from eventlake.plans.fleet.alarm_job import load_weather_history
from eventlake.plans.images.classify_job import event_classifier
from eventlake.session import (
    materialize,
    new_work_dir,
    run_concurrently,
    create_small_dataframe,
)
from eventlake.sources.snapshots import SnapshotTable
from eventlake.sources.tables import scan_table

LEDGER_SCHEMA = "job_name string, run_date date, outcome string, inputs bigint"

# Transforms one day's input into the job's output: one row per input row, with its ``outcome``.
Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class DailyJob:
    """A daily job definition. Set ``all_at_once`` to transform pending days in one batch when they share work."""

    table: str
    time_column: str
    prepare: Callable[[SparkSession, str], Transform]
    all_at_once: bool = False


def _prepare_fleet(spark: SparkSession, data_dir: str) -> Transform:
    weather_history = load_weather_history(spark, data_dir)
    return lambda messages: alarms.decode_and_enrich(
        messages,
        weather_history,
        alarms.build_reading_sampler(messages, weather_history),
    ).select(
        "message_id",
        "enqueued_at",
        "outcome",
        *ENRICHED_FIELDS.values(),
        F.when(alarms.is_low_pressure(), alarms.LOW_PRESSURE).alias("alarm_type"),
    )


def _prepare_storage(spark: SparkSession, data_dir: str) -> Transform:
    return lambda requests: notifications.with_first_record(
        notifications.decode_requests(requests)
    ).select(
        "request_id",
        "outcome",
        "topic_arn",
        "subscribe_url",
        "bucket",
        "object_key",
        "size_bytes",
    )


JOBS = {
    "fleet": DailyJob("fleet_messages", "landed_at", _prepare_fleet),
    "storage": DailyJob("storage_notifications", "received_at", _prepare_storage),
    "classify": DailyJob(
        "cloud_events", "event_time", event_classifier, all_at_once=True
    ),
}


def run_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    jobs: Sequence[str] = tuple(JOBS),
    first_day: datetime.date | None = None,
    last_day: datetime.date | None = None,
    rerun: bool = False,
    max_concurrent_runs: int = 4,
) -> DataFrame:
    """Run ``jobs`` for each UTC day of input in the date range and return the full ledger.

    Each job writes to the table ``<output_dir>/<job>``, partitioned by ``run_date``. A day is recorded in the
    ledger only after its output is committed. Later runs skip it unless it has new input rows or ``rerun`` is
    set, in which case only that day's partition is overwritten. If no range is given, rows with a null
    timestamp are processed in one additional run.
    """
    if unknown_jobs := set(jobs) - set(JOBS):
        raise ValueError(
            f"Unknown jobs {sorted(unknown_jobs)}; choose from {sorted(JOBS)}"
        )
    ledger = SnapshotTable(spark, f"{output_dir}/ledger", "run")

    def should_run(job_name: str, load: Load) -> bool:
        day = load.day
        in_range = (
            (first_day or day) <= day <= (last_day or day)
            if day
            else not (first_day or last_day)
        )
        return in_range and (rerun or not ledger.has_load(f"{job_name}-{load.id}"))

    def run_load(
        job_name: str, load: Load, transform: Transform, output_table: SnapshotTable
    ) -> None:
        run_date = F.lit(load.day).cast("date")
        output_table.replace_partitions(
            transform(load.rows).withColumn("run_date", run_date)
        )
        written_rows = (
            output_table.read()
            .where(F.col("run_date").eqNullSafe(run_date))
            .withColumn("job_name", F.lit(job_name))
        )
        outcome_counts = written_rows.groupBy("job_name", "run_date", "outcome").agg(
            F.count("*").alias("inputs")
        )
        ledger.replace_partitions(
            outcome_counts.withColumn("run", F.lit(f"{job_name}-{load.day}")),
            f"{job_name}-{load.id}",
        )

    def plan_runs(job_name: str) -> list[Callable[[], None]]:
        job = JOBS[job_name]
        output_table = SnapshotTable(spark, f"{output_dir}/{job_name}", "run_date")
        daily_loads = split_by_day(
            scan_table(spark, data_dir, job.table), job.time_column
        )
        if not (
            pending_loads := [
                load for load in daily_loads if should_run(job_name, load)
            ]
        ):
            return []
        transform = job.prepare(spark, data_dir)
        if not job.all_at_once:
            return [
                partial(run_load, job_name, load, transform, output_table)
                for load in pending_loads
            ]
        results = materialize(
            transform(reduce(DataFrame.union, (load.rows for load in pending_loads)))
        )
        transformed_loads = [
            load._replace(rows=results.where(is_on_day(job.time_column, load.day)))
            for load in pending_loads
        ]
        return [
            partial(run_load, job_name, load, lambda df: df, output_table)
            for load in transformed_loads
        ]

    runs_per_job = run_concurrently(
        spark, [partial(plan_runs, job_name) for job_name in dict.fromkeys(jobs)]
    )
    run_concurrently(
        spark,
        [run for job_runs in runs_per_job for run in job_runs],
        max_concurrent_runs,
    )
    return (
        ledger.read().drop("run")
        if ledger.exists()
        else create_small_dataframe(spark, [], LEDGER_SCHEMA)
    )


def daily_run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full backfill of all three jobs and return input counts by job, day and outcome."""
    return run_backfill(spark, data_dir, new_work_dir(spark, "backfill"))
