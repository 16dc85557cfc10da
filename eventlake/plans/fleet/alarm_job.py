"""The fleet batch job over stored telemetry, with each stage also exposed as a standalone query."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators.fleet import alarms, drivers, telemetry, weather
from eventlake.operators.fleet.fuel import WINDOW_SECONDS, materialize_comparable
from eventlake.operators.remote import JsonClient
from eventlake.session import materialize, new_work_dir
from eventlake.sources.snapshots import SnapshotTable, replace_tables
from eventlake.sources.tables import read_table, scan_table


@dataclass(frozen=True)
class FleetOutputs:
    alarms: DataFrame
    enriched: DataFrame
    rejects: DataFrame


def load_weather_history(spark: SparkSession, data_dir: str) -> weather.WeatherHistory:
    """Load the stored weather observations for use with ``enrich_weather``."""
    return weather.WeatherHistory(scan_table(spark, data_dir, "weather_observations"))


def load_readings_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid readings, including redeliveries, with their weather ``status`` and matching report, if any."""
    readings = telemetry.well_formed(read_table(spark, data_dir, "fleet_messages"))
    return weather.enrich_weather(readings, load_weather_history(spark, data_dir))


def build_fleet_outputs(
    messages: DataFrame,
    weather_history: weather.WeatherHistory,
    assignments: DataFrame,
    threshold: float = alarms.PRESSURE_THRESHOLD,
    window_seconds: int = WINDOW_SECONDS,
) -> FleetOutputs:
    """Transform raw telemetry into the alarm feed, enriched readings with drivers, and rejected messages.

    Messages are decoded once and readings materialized once, whether or not the lookups can be broadcast.
    """
    sampler = alarms.build_reading_sampler(messages, weather_history)
    # Keep the raw body only for rejected messages.
    decoded = alarms.decode_and_enrich(messages, weather_history, sampler).select(
        "message_id",
        "enqueued_at",
        *telemetry.ENRICHED_FIELDS.values(),
        "outcome",
        F.when(~weather.has_weather(), F.col("body")).alias("body"),
    )
    with_driver = drivers.enrich_driver(
        decoded.fillna({"car_id": ""}), assignments, sampler
    )
    readings = materialize(with_driver.drop("assigned_at", "assignment_id"))
    is_enriched = F.col("outcome") == "enriched"
    enriched = readings.where(is_enriched).drop("outcome", "body")
    all_alarms = alarms.union_alarms(
        alarms.low_pressure_alarms(readings, threshold),
        alarms.low_fuel_alarms(enriched, window_seconds),
    )
    return FleetOutputs(
        all_alarms.select(
            "message_id",
            "alarm_type",
            "car_id",
            "driver_id",
            "enqueued_at",
            "weather_condition",
            "measured",
        ),
        enriched,
        readings.where(~is_enriched).select(
            "message_id", "enqueued_at", F.col("outcome").alias("reason"), "body"
        ),
    )


def run_fleet_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    threshold: float = alarms.PRESSURE_THRESHOLD,
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Overwrite the ``rejects``, ``enriched`` and ``alarms`` tables under ``output_dir`` and return ``alarms``."""
    outputs = build_fleet_outputs(
        read_table(spark, data_dir, "fleet_messages"),
        load_weather_history(spark, data_dir),
        scan_table(spark, data_dir, "driver_assignments"),
        threshold,
        window_seconds,
    )
    return replace_tables(spark, output_dir, **vars(outputs))["alarms"]


def fleet_alarm_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pressure and fuel alarms in the stored telemetry, with the driver and weather at the time."""
    return run_fleet_job(spark, data_dir, new_work_dir(spark, "fleet-job"))


def telemetry_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each delivery into a typed reading, or report why its body was rejected."""
    decoded = telemetry.decode_telemetry(read_table(spark, data_dir, "fleet_messages"))
    return decoded.select(
        "message_id", "enqueued_at", *telemetry.SENSOR_FIELDS.values(), "error"
    )


def low_pressure_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one alarm per low-pressure reading. ``pressure_sent`` is false if the value was missing."""
    pressure_alarms = alarms.low_pressure_alarms(
        telemetry.well_formed(read_table(spark, data_dir, "fleet_messages"))
    )
    detail_columns = [
        "message_id",
        "car_id",
        "enqueued_at",
        "tire_pressure",
        "pressure_sent",
    ]
    messages = telemetry.encode_messages(pressure_alarms, alarms.alarm_json()).select(
        *detail_columns, "body"
    )
    stored_alarms = SnapshotTable.in_work_folder(spark, "alarms").replace(messages)
    return stored_alarms.select(
        *detail_columns, F.col("body").cast("string").alias("alarm_body")
    )


def weather_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each message with the latest weather report for its one-degree cell, if under two hours old."""
    enriched = load_readings_with_weather(spark, data_dir)
    return telemetry.deduplicate_messages(
        enriched, "car_id", "enqueued_at", "status", *weather.REPORT_COLUMNS
    )


def weather_service_calls(
    spark: SparkSession,
    data_dir: str,
    make_client: Callable[[], JsonClient] | None = None,
) -> DataFrame:
    """Enrich each message with the status and response from a weather service.

    Defaults to an offline service. To use a real one, have ``make_client`` return a ``json_poster`` for its URL.
    """
    if make_client is None:
        make_client = weather.OfflineWeatherService(
            scan_table(spark, data_dir, "weather_observations")
        ).client
    readings = telemetry.well_formed(read_table(spark, data_dir, "fleet_messages"))
    deduplicated = telemetry.deduplicate_messages(
        readings, *telemetry.SENSOR_FIELDS.values()
    )
    responses = weather.call_weather_service(deduplicated, make_client)
    return responses.select(
        "message_id", "car_id", "status", "temperature", "weather_condition"
    )


def driver_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each message with its car's driver assignment as of the enqueue time."""
    readings = telemetry.well_formed(read_table(spark, data_dir, "fleet_messages"))
    deduplicated = telemetry.deduplicate_messages(readings, "car_id", "enqueued_at")
    return drivers.enrich_driver(
        deduplicated, scan_table(spark, data_dir, "driver_assignments")
    ).drop("assigned_at")


def alarm_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union pressure alarms from the raw stream with fuel alarms from the enriched stream."""
    raw_readings = telemetry.well_formed(read_table(spark, data_dir, "fleet_messages"))
    enriched_readings = telemetry.parse_readings(
        read_table(spark, data_dir, "enriched_messages")
    )
    fuel_alarms = alarms.low_fuel_alarms(
        materialize_comparable(enriched_readings, "car_id")
    )
    all_alarms = alarms.union_alarms(
        alarms.low_pressure_alarms(raw_readings), fuel_alarms
    )
    return all_alarms.select(
        "message_id", "alarm_type", "car_id", "measured", "enqueued_at"
    )
