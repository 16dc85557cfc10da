"""Pressure and fuel alarms, and routing of raw telemetry to output topics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.json import json_object
from eventlake.operators.fleet.fuel import WINDOW_SECONDS, filter_fuel_outliers
from eventlake.operators.fleet.telemetry import (
    ENRICHED_FIELDS,
    decode_telemetry,
    message_text,
)
from eventlake.operators.fleet.weather import (
    WeatherHistory,
    enrich_weather,
    has_weather,
)
from eventlake.operators.skew import Sampler, make_source_sampler

PRESSURE_THRESHOLD = 2.0

# Alarm types. Consumers depend on the misspelling in the first value.
LOW_PRESSURE = "LowTirePressue"
LOW_FUEL = "LowFuelEfficiency"

ALARMS = "alarms"
ENRICHED = "enriched"
REJECTS = "rejects"
ROUTED_SCHEMA = (
    "message_id bigint, enqueued_time bigint, body binary, alarm_type string, reason string, car_id string, "
    "tire_pressure float, fuel_efficiency float, temperature int, weather_condition string"
)


def is_low_pressure(threshold: Column | float = PRESSURE_THRESHOLD) -> Column:
    """Return whether the pressure is strictly below the threshold, compared as 32-bit floats."""
    return F.col("tire_pressure") < F.lit(threshold).cast("float")


def alarm_json() -> Column:
    """Serialize an alarm message to JSON."""
    return json_object(ID=F.col("car_id").cast("string"), Type=F.col("alarm_type"))


def label_as_alarms(
    readings: DataFrame, alarm_type: str, measurement_column: str
) -> DataFrame:
    """Label readings as alarms: add ``alarm_type`` and ``measured``, and cast ``car_id`` to string."""
    return readings.withColumns(
        {
            "alarm_type": F.lit(alarm_type),
            "measured": F.col(measurement_column),
            "car_id": F.col("car_id").cast("string"),
        }
    )


def low_pressure_alarms(
    readings: DataFrame, threshold: float = PRESSURE_THRESHOLD
) -> DataFrame:
    """Return one alarm per reading below the threshold, without suppressing repeated alarms."""
    return label_as_alarms(
        readings.where(is_low_pressure(threshold)), LOW_PRESSURE, "tire_pressure"
    )


def low_fuel_alarms(
    readings: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
    time_column: str = "enqueued_at",
) -> DataFrame:
    """Return one alarm per reading below the mean efficiency for its window and weather condition."""
    return label_as_alarms(
        filter_fuel_outliers(readings, window_seconds, "below", time_column),
        LOW_FUEL,
        "fuel_efficiency",
    )


def union_alarms(pressure_alarms: DataFrame, fuel_alarms: DataFrame) -> DataFrame:
    """Union pressure and fuel alarms on their common columns, keeping duplicates."""
    common_columns = [
        column for column in pressure_alarms.columns if column in fuel_alarms.columns
    ]
    return pressure_alarms.select(*common_columns).unionByName(
        fuel_alarms.select(*common_columns)
    )


def build_reading_sampler(messages: DataFrame, weather: WeatherHistory) -> Sampler:
    """Build a sampler that detects hot car and cell keys by decoding only a sample of the stored messages."""
    return make_source_sampler(
        messages,
        lambda sample: weather.with_keys(
            decode_telemetry(sample).fillna({"car_id": ""})
        ),
    )


def decode_and_enrich(
    messages: DataFrame, weather: WeatherHistory, sampler: Sampler | None = None
) -> DataFrame:
    """Decode and enrich each message. ``outcome`` is ``'bad_body'`` if decoding fails, otherwise the weather status."""
    readings = enrich_weather(decode_telemetry(messages), weather, sampler)
    outcome = F.when(F.col("error").isNotNull(), "bad_body").otherwise(F.col("status"))
    return readings.withColumn("outcome", outcome).drop("status")


def route_telemetry(
    messages: DataFrame, weather: WeatherHistory, threshold: float = PRESSURE_THRESHOLD
) -> DataFrame:
    """Convert raw telemetry to outgoing messages, each with its ``topic``, in one pass without a shuffle.

    Every input is routed to ``enriched``, or to ``rejects`` with its original body and a ``reason``. A
    low-pressure reading also emits a message to ``alarms``, whether or not the weather lookup matched.
    """
    topics = F.array(
        F.when(is_low_pressure(threshold), ALARMS),
        F.when(has_weather(), ENRICHED).otherwise(REJECTS),
    )
    routed = (
        decode_and_enrich(messages, weather)
        .withColumn("topic", F.explode(topics))
        .where(F.col("topic").isNotNull())
    )
    is_alarm = F.col("topic") == ALARMS
    is_enriched = F.col("topic") == ENRICHED
    payload = F.when(is_alarm, alarm_json()).when(
        is_enriched, message_text(ENRICHED_FIELDS)
    )
    return routed.withColumn("alarm_type", F.when(is_alarm, LOW_PRESSURE)).select(
        "topic",
        "message_id",
        "enqueued_time",
        F.coalesce(payload.cast("binary"), "body").alias("body"),
        "alarm_type",
        F.when(F.col("topic") == REJECTS, F.col("outcome")).alias("reason"),
        "car_id",
        "tire_pressure",
        "fuel_efficiency",
        F.when(is_enriched, F.col("temperature")).alias("temperature"),
        F.when(is_enriched, F.col("weather_condition")).alias("weather_condition"),
    )
