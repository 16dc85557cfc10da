"""Run the fuel statistics stream as a daily scheduled job that processes the backlog and then stops."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.time import period_start
from eventlake.operators.fleet import fuel, telemetry
from eventlake.session import create_small_dataframe
from eventlake.sources.snapshots import SnapshotTable
from eventlake.streaming.fuel import stream_fuel_stats, with_watermark
from eventlake.streaming.runtime import StreamRun

REPORT_SCHEMA = (
    "run_date date, readings bigint, dropped_as_late bigint, watermark_seconds bigint"
)


def get_run_report_table(spark: SparkSession, run: StreamRun) -> SnapshotTable:
    """Return the run's report table, which has one ``REPORT_SCHEMA`` row per scheduled execution."""
    return SnapshotTable(spark, f"{run.folder}/reports")


def resume_fuel_stats(
    messages: DataFrame, run: StreamRun, run_date: datetime.date
) -> DataFrame:
    """Process the messages that arrived since the run last stopped, and return all windows emitted so far.

    Open windows and the watermark are restored from the run's checkpoint, so a reading whose window was
    already emitted is dropped. Spark's built-in metric counts late readings only after partial aggregation,
    so they are counted here instead, using the watermark from the previous report.
    """
    if run.interval or run.max_input_files:
        raise ValueError(
            "A catch-up takes all new input as one batch; use a run without interval or cap"
        )
    spark = messages.sparkSession
    reports = get_run_report_table(spark, run)
    previous_watermark = (
        reports.read().agg(F.max("watermark_seconds")).first()[0]
        if reports.exists()
        else 0
    )
    window_end = (
        F.unix_seconds(period_start("enqueued_at", fuel.WINDOW_SECONDS))
        + fuel.WINDOW_SECONDS
    )
    observed_df = with_watermark(messages).observe(
        "late", F.count_if(window_end <= previous_watermark).alias("readings")
    )
    stats = stream_fuel_stats(telemetry.parse_readings(observed_df))
    job = run.write_parquet(stats.withColumn("run_date", F.lit(run_date).cast("date")))
    emitted_windows = job.finish()

    batches = job.queries[0].recentProgress
    late_count = sum(
        batch.observedMetrics["late"]["readings"]
        for batch in batches
        if "late" in batch.observedMetrics
    )
    watermarks = [
        _epoch_seconds(batch.eventTime["watermark"])
        for batch in batches
        if "watermark" in batch.eventTime
    ]
    report = (
        run_date,
        sum(batch.numInputRows for batch in batches),
        late_count,
        max([previous_watermark, *watermarks]),
    )
    reports.append(create_small_dataframe(spark, [report], REPORT_SCHEMA))
    return emitted_windows


def _epoch_seconds(iso_timestamp: str) -> int:
    return int(datetime.datetime.fromisoformat(iso_timestamp).timestamp())
