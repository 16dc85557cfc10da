"""Audits of lost, late or invalid telemetry caused by publishers, rate limits, watermarks or missing weather."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.time import MINUTE, period_start, add_seconds
from eventlake.operators.as_of import as_of_join
from eventlake.operators.fleet import telemetry, weather
from eventlake.operators.fleet.fuel import WINDOW_SECONDS
from eventlake.operators.ordered import (
    prepare_ordered_rows,
    previous_non_null,
    running_max,
    running_sum,
)
from eventlake.plans.fleet.alarm_job import load_readings_with_weather
from eventlake.sources.tables import read_table, scan_table

AUDITED_DELAYS = (0, 10, 30, 60, 120, 300, 3600)
AUDITED_RATE_CAPS = (10, 25, 50, 100, 200, 400, 1000)

# Exclusive upper bounds of the valid sensor ranges, which start at 0.
PRESSURE_LIMIT = 5
EFFICIENCY_LIMIT = 100


def _is_out_of_range(column: str, upper_bound: int) -> Column:
    return (F.col(column) < 0) | (F.col(column) >= upper_bound)


def publisher_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, rejected, late, incomplete and out-of-range messages per publisher."""
    readings = telemetry.with_position(
        telemetry.decode_telemetry(read_table(spark, data_dir, "fleet_messages"))
    )
    quality_flags = {
        "rejected": F.col("error").isNotNull(),
        "late": F.col("landed_at") > add_seconds("enqueued_at", MINUTE),
        "no_id": F.col("car_id") == "",
        "no_pressure": ~F.col("pressure_sent"),
        "no_position": F.col("error").isNull() & F.col("position").isNull(),
        "out_of_range": _is_out_of_range("tire_pressure", PRESSURE_LIMIT)
        | _is_out_of_range("fuel_efficiency", EFFICIENCY_LIMIT),
    }
    messages = (
        readings.withColumns(quality_flags)
        .groupBy("message_id", "publisher", *quality_flags)
        .count()
    )
    return messages.groupBy("publisher").agg(
        F.sum("count").alias("deliveries"),
        F.count("*").alias("messages"),
        *(F.count_if(flag).alias(flag) for flag in quality_flags),
        (F.count_if("rejected") / F.count("*")).alias("reject_share"),
    )


def watermark_delay_audit(
    spark: SparkSession, data_dir: str, delays: Sequence[int] = AUDITED_DELAYS
) -> DataFrame:
    """Count the readings per partition that the fuel stream would drop under each watermark delay.

    A reading is dropped if its window ended at or before ``front - delay``, where ``front`` is the maximum
    enqueue time seen so far. Readings that land together are ordered by enqueue time, so none of them
    can advance the watermark past another's window.
    """
    arrivals = (
        scan_table(spark, data_dir, "enriched_messages")
        .groupBy("landed_at", "enqueued_time", "partition_no")
        .agg(F.count("*").alias("messages"))
        .withColumn("stream", F.lit(0))
    )
    with_max_event_time = prepare_ordered_rows(
        arrivals, ["stream"], ["landed_at", "enqueued_time", "partition_no"]
    ).scan(front=running_max(F.col("enqueued_time")))
    window_end = (
        F.col("enqueued_time")
        - F.pmod("enqueued_time", F.lit(WINDOW_SECONDS))
        + WINDOW_SECONDS
    )
    loss_metrics = [
        F.struct(
            F.lit(delay).alias("delay_seconds"),
            F.sum("messages").alias("messages"),
            F.sum(
                F.when(
                    window_end <= F.col("front") - delay, F.col("messages")
                ).otherwise(0)
            ).alias("lost"),
        )
        for delay in delays
    ]
    partition_metrics = with_max_event_time.rows.groupBy("partition_no").agg(
        F.array(*loss_metrics).alias("losses")
    )
    return partition_metrics.select("partition_no", F.inline("losses")).withColumn(
        "lost_share", F.col("lost") / F.col("messages")
    )


def rate_cap_backlog(
    spark: SparkSession,
    data_dir: str,
    caps: Sequence[int] = AUDITED_RATE_CAPS,
    trigger_seconds: int = 10,
) -> DataFrame:
    """Compute the fuel stream's peak backlog under each rate cap (messages per partition per trigger).

    The backlog after a trigger is the maximum excess of arrivals over capacity across all intervals ending
    at that trigger. This reduces to a running sum plus a running maximum, so no queue simulation is needed.
    """
    trigger_no = F.floor(F.unix_seconds("landed_at") / trigger_seconds).alias(
        "trigger_no"
    )
    arrivals = (
        scan_table(spark, data_dir, "enriched_messages")
        .groupBy("partition_no", trigger_no)
        .count()
    )
    running_totals = (
        prepare_ordered_rows(arrivals, ["partition_no"], ["trigger_no"])
        .scan(so_far=running_sum(F.col("count")))
        .settled()
    )

    def cumulative_excess(cap: int) -> Column:
        return F.col("so_far") - cap * F.col("trigger_no")

    def build_backlog_metrics(cap: int) -> Column:
        peak_backlog = F.greatest(
            F.max(cumulative_excess(cap) + F.col(f"slack_{cap}") - cap), F.lit(0)
        )
        return F.struct(
            F.lit(cap).alias("rate_cap"),
            F.sum("count").alias("messages"),
            peak_backlog.alias("peak_backlog"),
            (F.ceil(peak_backlog / cap) * trigger_seconds).alias(
                "longest_wait_seconds"
            ),
        )

    triggers = running_totals.scan(
        **{
            f"slack_{cap}": running_max(F.col("count") - cumulative_excess(cap))
            for cap in caps
        }
    ).rows
    partition_metrics = triggers.groupBy("partition_no").agg(
        F.array(*map(build_backlog_metrics, caps)).alias("figures")
    )
    return partition_metrics.select("partition_no", F.inline("figures"))


def resent_messages(
    spark: SparkSession, data_dir: str, within_seconds: int = MINUTE
) -> DataFrame:
    """Find enriched messages that duplicate a recent message's body under a new id.

    ``counts_in_mean`` is true for duplicates with a fuel efficiency, which are double-counted in the fuel means.
    """
    messages = read_table(spark, data_dir, "enriched_messages").where(
        F.octet_length("body") > 0
    )
    digests = telemetry.parse_readings(
        messages.withColumn("digest", F.unhex(F.sha2("body", 256)))
    ).select(
        "message_id",
        "enqueued_at",
        "digest",
        F.col("fuel_efficiency").isNotNull().alias("counts_in_mean"),
    )
    with_previous = prepare_ordered_rows(
        digests, ["digest"], ["enqueued_at", "message_id"]
    ).scan(
        repeats_message_id=previous_non_null(F.col("message_id")),
        sent_before=previous_non_null(F.col("enqueued_at")),
    )
    in_same_window = period_start("enqueued_at", WINDOW_SECONDS) == period_start(
        "sent_before", WINDOW_SECONDS
    )
    return with_previous.rows.select(
        "message_id",
        "enqueued_at",
        "repeats_message_id",
        (F.unix_seconds("enqueued_at") - F.unix_seconds("sent_before")).alias(
            "seconds_later"
        ),
        in_same_window.alias("in_same_window"),
        "counts_in_mean",
    ).where(F.col("seconds_later") <= within_seconds)


def weather_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize readings dropped for lack of recent weather, by grid cell and last observation before the gap."""
    unmatched = load_readings_with_weather(spark, data_dir).where(
        "status = 'no_weather'"
    )
    deduplicated = telemetry.deduplicate_messages(
        unmatched, *weather.CELL_COLUMNS, "car_id", "enqueued_at"
    )
    reports = weather.deduplicate_cell_reports(
        scan_table(spark, data_dir, "weather_observations")
    ).drop(*weather.REPORT_COLUMNS)
    return (
        as_of_join(
            deduplicated, reports, weather.CELL_COLUMNS, "enqueued_at", "observed_at"
        )
        .groupBy(*weather.CELL_COLUMNS, F.col("observed_at").alias("last_observed_at"))
        .agg(
            F.count("*").alias("readings"),
            F.count_distinct(F.nullif("car_id", F.lit(""))).alias("cars"),
            F.min("enqueued_at").alias("first_missed_at"),
            F.max("enqueued_at").alias("last_missed_at"),
        )
    )
