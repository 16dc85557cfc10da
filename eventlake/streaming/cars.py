"""Streaming monitors for individual cars and map cells. Readings may be out of order or duplicated."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState
from pyspark.sql.types import StructType

from eventlake.functions.time import MINUTE, period_start, add_seconds
from eventlake.operators.fleet import telemetry
from eventlake.operators.fleet.alarms import is_low_pressure
from eventlake.operators.fleet.weather import CELL_COLUMNS
from eventlake.operators.lookup import Lookup
from eventlake.sources.files import Folder
from eventlake.sources.topics import publish_files
from eventlake.streaming.bundles import (
    bundle_messages,
    foreach_closed_bundles,
    stream_finalized_messages,
)
from eventlake.streaming.runtime import (
    LATENESS_SECONDS,
    BatchHandler,
    RunningJob,
    StreamRun,
    with_period_watermark,
)

WARNING_SCHEMA = (
    "message_id bigint, car_id string, enqueued_at timestamp, tire_pressure float, recent_peak float, "
    "already_low boolean"
)


def _stream_pressure_readings(
    spark: SparkSession, data_dir: str, run: StreamRun
) -> DataFrame:
    return telemetry.get_pressure_readings(
        run.read_timed(spark, data_dir, "fleet_messages")
    )


def stream_silent_cars(
    readings: DataFrame,
    session_gap_seconds: int = 5 * MINUTE,
    lateness_seconds: int = LATENESS_SECONDS,
) -> DataFrame:
    """Emit one row per car session after the inactivity gap elapses, which also evicts the session's state.

    Sessions are merged within each task before the shuffle, so a high-volume car shuffles few rows.
    """
    watermarked = readings.withWatermark("enqueued_at", f"{lateness_seconds} seconds")
    sessions = stream_finalized_messages(
        watermarked, ["car_id", "tire_pressure"]
    ).groupBy(
        "car_id", F.session_window("enqueued_at", f"{session_gap_seconds} seconds")
    )
    closed_sessions = sessions.agg(
        F.max(F.struct("enqueued_at", "message_id", "tire_pressure")).alias("last"),
        F.min("enqueued_at").alias("active_since"),
        F.count("*").alias("readings"),
    )
    return closed_sessions.withColumn(
        "tire_pressure", F.col("last.tire_pressure")
    ).select(
        "car_id",
        F.col("last.enqueued_at").alias("last_seen_at"),
        "active_since",
        "readings",
        F.col("tire_pressure").alias("last_pressure"),
        is_low_pressure().alias("left_low"),
    )


def start_silent_cars(spark: SparkSession, data_dir: str, run: StreamRun) -> RunningJob:
    """Append a row to Parquet each time a car stops reporting."""
    return run.write_parquet(
        stream_silent_cars(_stream_pressure_readings(spark, data_dir, run))
    )


def silent_car_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each time a car stopped reporting for five minutes, with its last reported pressure."""
    return start_silent_cars(
        spark, data_dir, StreamRun.backlog(spark, "silent-cars")
    ).finish()


def stream_cell_alarm_rates(
    messages: DataFrame,
    window_minutes: int = 5,
    lateness_seconds: int = LATENESS_SECONDS,
) -> DataFrame:
    """Compute the low-pressure rate per map cell over a window of ``window_minutes`` that slides every minute.

    Readings are pre-aggregated per minute, so only counts are replicated across the overlapping windows.
    """
    located = telemetry.with_position(
        telemetry.well_formed(messages).where("pressure_sent")
    ).dropna(subset=CELL_COLUMNS)
    watermarked = located.withColumn("is_low", is_low_pressure()).withWatermark(
        "enqueued_at", f"{lateness_seconds} seconds"
    )
    per_minute = bundle_messages(
        watermarked, [F.window("enqueued_at", "1 minute"), *CELL_COLUMNS], ["is_low"]
    ).withColumns(
        {
            "readings": F.size("members"),
            "alarms": F.size(F.array_remove("members.is_low", False)),
        }
    )
    counts = per_minute.groupBy(
        F.window("window", f"{window_minutes} minutes", "1 minute"), *CELL_COLUMNS
    ).agg(F.sum("readings").alias("readings"), F.sum("alarms").alias("alarms"))
    alarm_share = (F.col("alarms") / F.col("readings")).alias("alarm_share")
    return counts.select(
        F.col("window.start").alias("window_start"),
        *CELL_COLUMNS,
        "readings",
        "alarms",
        alarm_share,
    )


def start_cell_alarm_rates(
    spark: SparkSession, data_dir: str, run: StreamRun
) -> RunningJob:
    """Append each cell's closed windows to Parquet."""
    return run.write_parquet(
        stream_cell_alarm_rates(run.read_timed(spark, data_dir, "fleet_messages"))
    )


def cell_alarm_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the low-pressure rate per one-degree cell over a five-minute window that slides every minute."""
    return start_cell_alarm_rates(
        spark, data_dir, StreamRun.backlog(spark, "cell-alarm-rates")
    ).finish()


def stream_pressure_losses(
    readings: DataFrame,
    run: StreamRun,
    batch_handler: BatchHandler,
    drop_threshold: float = 0.5,
    lookback_seconds: int = 30,
    lateness_seconds: int | None = LATENESS_SECONDS,
) -> StreamingQuery:
    """Call ``batch_handler`` with readings more than ``drop_threshold`` below their car's ``recent_peak``.

    To avoid a self-join, each reading is buffered in bundles for its own period of ``lookback_seconds`` and the next.
    When a period closes, one row per car holds the rolling maximum before each second, and readings look up theirs.
    """
    pressure = F.col("tire_pressure")
    offset_seconds = F.col("enqueued_time") - F.unix_seconds("period")
    peaks = [
        F.max(F.when(offset_seconds.between(i - lookback_seconds, i - 1), pressure))
        for i in range(lookback_seconds)
    ]

    def detect_pressure_losses(closed_bundles: DataFrame, batch_name: str) -> None:
        candidate_periods = (
            closed_bundles.select("car_id", "period", F.inline("members"))
            .groupBy("car_id", "period")
            .agg(
                F.array(*peaks).alias("peaks"),
                F.min(F.when(offset_seconds >= 0, pressure)).alias("lowest"),
            )
            .where(
                F.array_max("peaks").cast("double") - F.col("lowest") > drop_threshold
            )
        )
        warnings = (
            Lookup(candidate_periods, ["car_id", "period"])
            .join(closed_bundles)
            .select("car_id", "period", "peaks", F.inline("members"))
            .withColumns(
                {
                    "recent_peak": F.get("peaks", offset_seconds.cast("int")),
                    "already_low": is_low_pressure(),
                }
            )
            .where(F.col("recent_peak").cast("double") - pressure > drop_threshold)
        )
        batch_handler(
            telemetry.decode_envelope(warnings).select(
                *StructType.fromDDL(WARNING_SCHEMA).names
            ),
            batch_name,
        )

    current_period = period_start("enqueued_at", lookback_seconds)
    with_periods = readings.withColumn(
        "period",
        F.explode(
            F.array(current_period, add_seconds(current_period, lookback_seconds))
        ),
    )
    watermarked = with_period_watermark(
        with_periods, "period", lookback_seconds, lateness_seconds, periods_ahead=1
    )
    return foreach_closed_bundles(
        bundle_messages(
            watermarked, ["car_id", "period"], ["enqueued_time", "tire_pressure"]
        ),
        run,
        detect_pressure_losses,
    )


def start_pressure_losses(
    spark: SparkSession,
    data_dir: str,
    run: StreamRun,
    lateness_seconds: int | None = LATENESS_SECONDS,
) -> RunningJob:
    """Append puncture warnings to Parquet."""

    def write_batch(warnings: DataFrame, batch_name: str) -> None:
        publish_files(warnings, f"{run.folder}/main", "parquet", batch_name)

    Folder(spark, run.folder).make("main")
    query = stream_pressure_losses(
        _stream_pressure_readings(spark, data_dir, run),
        run,
        write_batch,
        lateness_seconds=lateness_seconds,
    )
    return RunningJob(
        run,
        (query,),
        lambda: spark.read.schema(WARNING_SCHEMA).parquet(f"{run.folder}/main"),
    )


def rapid_pressure_loss_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely punctures: pressure drops of more than 0.5 within 30 seconds, even above the alarm threshold."""
    run = StreamRun.backlog(spark, "pressure-losses")
    return start_pressure_losses(spark, data_dir, run, lateness_seconds=None).finish()


def stream_alarm_seconds(
    readings: DataFrame, lateness_seconds: int | None = LATENESS_SECONDS
) -> DataFrame:
    """Emit the alarm count and first alarm per car and second, once the watermark closes that second."""
    low_pressure = with_period_watermark(
        readings, "enqueued_at", 1, lateness_seconds
    ).where(is_low_pressure())
    per_second = (
        stream_finalized_messages(low_pressure, ["car_id", "tire_pressure"])
        .groupBy("car_id", "enqueued_at")
        .agg(
            F.count("*").alias("alarms"),
            F.min(F.struct("message_id", "tire_pressure")).alias("first"),
        )
    )
    return per_second.select(
        "car_id",
        F.unix_seconds("enqueued_at").alias("enqueued_time"),
        "alarms",
        "first.*",
    )


def stream_sent_alarms(
    alarm_seconds: DataFrame, cooldown_seconds: int = 5 * MINUTE
) -> DataFrame:
    """Throttle each car's alarms to at least ``cooldown_seconds`` apart, counting suppressed ones in ``held_before``.

    Each decision depends on the previous one, so each car is processed by a single task. It receives at most one row
    per second from ``stream_alarm_seconds``, whose batches are in time order, and keeps two integers as state.
    """

    def throttle_alarms(
        key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        per_second = pd.concat(chunks).sort_values("enqueued_time")
        times = per_second["enqueued_time"].to_numpy()
        next_allowed, suppressed_count = state.get if state.exists else (times[0], 0)
        alarms_before = suppressed_count + np.concatenate(
            [[0], per_second["alarms"].cumsum()]
        )
        sent_indices = []
        suppressed_before = []
        reported_count = 0
        while (index := times.searchsorted(next_allowed)) < len(times):
            sent_indices.append(index)
            suppressed_before.append(alarms_before[index] - reported_count)
            next_allowed = times[index] + cooldown_seconds
            reported_count = alarms_before[index] + 1
        state.update((int(next_allowed), int(alarms_before[-1] - reported_count)))
        yield per_second.iloc[sent_indices].drop(columns="alarms").assign(
            held_before=np.array(suppressed_before, np.int64)
        )

    if cooldown_seconds < 1:
        raise ValueError(f"quiet_seconds must be at least 1, got {cooldown_seconds}")
    sent_alarms = alarm_seconds.groupBy("car_id").applyInPandasWithState(
        throttle_alarms,
        "car_id string, enqueued_time bigint, message_id bigint, tire_pressure float, held_before bigint",
        "next_allowed bigint, held bigint",
        "append",
        "NoTimeout",
    )
    return telemetry.decode_envelope(sent_alarms).select(
        "message_id", "car_id", "enqueued_at", "tire_pressure", "held_before"
    )


def start_alarm_suppression(
    spark: SparkSession,
    data_dir: str,
    run: StreamRun,
    lateness_seconds: int | None = LATENESS_SECONDS,
) -> RunningJob:
    """Append unsuppressed alarms to Parquet. Spark requires a separate query for arbitrary stateful processing."""
    alarm_seconds = stream_alarm_seconds(
        _stream_pressure_readings(spark, data_dir, run), lateness_seconds
    )
    (count_query,) = run.write_parquet(alarm_seconds, "seconds").queries

    def start_suppression_stage() -> RunningJob:
        staged_counts = spark.readStream.schema(alarm_seconds.schema).parquet(
            f"{run.folder}/seconds"
        )
        return run.write_parquet(stream_sent_alarms(staged_counts))

    return run.chain(count_query, start_suppression_stage)


def alarm_suppression_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return at most one low-pressure alarm per car every five minutes, with the number suppressed before it."""
    run = StreamRun.backlog(spark, "alarm-suppression")
    return start_alarm_suppression(spark, data_dir, run, lateness_seconds=None).finish()
