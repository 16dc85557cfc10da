"""Reports on errors in the live fleet job caused by late-arriving weather observations and driver assignments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.time import add_seconds, utc_date
from eventlake.operators.as_of import resolve_by_arrival_time, as_of_join
from eventlake.operators.fleet import drivers, telemetry, weather
from eventlake.operators.fleet.alarms import is_low_pressure
from eventlake.plans.fleet.alarm_job import load_readings_with_weather
from eventlake.sources.tables import read_table, scan_table


def late_weather_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per day by the weather condition known at enqueue time and the one a rerun would assign.

    Null means no weather was matched. Days with many mismatched conditions are candidates for a backfill.
    """
    observations = weather.filter_valid_observations(
        scan_table(spark, data_dir, "weather_observations")
    )
    known_weather = resolve_by_arrival_time(
        observations,
        weather.CELL_COLUMNS,
        "observed_at",
        "received_at",
        "observation_id",
        "weather_condition",
    )
    located_readings = load_readings_with_weather(spark, data_dir).dropna(
        subset=weather.CELL_COLUMNS
    )
    readings = telemetry.deduplicate_messages(
        located_readings, *weather.CELL_COLUMNS, "enqueued_at", "weather_condition"
    )
    was_fresh = F.col("enqueued_at") < add_seconds(
        "known.observed_at", weather.MAX_AGE_SECONDS
    )
    return (
        as_of_join(
            readings, known_weather, weather.CELL_COLUMNS, "enqueued_at", "known_from"
        )
        .groupBy(
            utc_date("enqueued_at").alias("enqueue_date"),
            F.when(was_fresh, F.col("known.weather_condition")).alias("live_condition"),
            F.col("weather_condition").alias("final_condition"),
        )
        .agg(F.count("*").alias("readings"))
    )


def misattributed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings attributed to the wrong driver, or to no driver, because an assignment was recorded late.

    ``alarmed`` indicates whether the reading raised a pressure alarm. A missing pressure also raises one.
    """
    assignments = scan_table(spark, data_dir, "driver_assignments")
    known_assignments = resolve_by_arrival_time(
        assignments,
        ["car_id"],
        "assigned_at",
        "recorded_at",
        "assignment_id",
        "driver_id",
    )
    valid_readings = telemetry.well_formed(
        read_table(spark, data_dir, "fleet_messages")
    )
    readings = telemetry.deduplicate_messages(
        valid_readings, "car_id", "enqueued_at", is_low_pressure().alias("alarmed")
    )
    return (
        as_of_join(
            drivers.enrich_driver(readings, assignments),
            known_assignments,
            ["car_id"],
            "enqueued_at",
            "known_from",
        )
        .where(~F.col("known.driver_id").eqNullSafe(F.col("driver_id")))
        .select(
            *readings.columns,
            F.col("known.driver_id").alias("assumed_driver_id"),
            "driver_id"
        )
    )
