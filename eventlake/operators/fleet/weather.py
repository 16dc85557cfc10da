"""Enrich vehicle readings with weather observations by location and time."""

import json
import math
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions.geo import grid_index, is_valid_position
from eventlake.functions.time import HOUR, period_start, periods_between, add_seconds
from eventlake.operators.fleet.telemetry import (
    SENSOR_FIELDS,
    WEATHER_FIELDS,
    message_text,
    with_position,
)
from eventlake.operators.lookup import Lookup
from eventlake.operators.remote import STATUS_OK, JsonClient, enrich_with_function
from eventlake.operators.skew import Sampler

MAX_AGE_SECONDS = 2 * HOUR
CELL_COLUMNS = ("cell_lat", "cell_lon")
REPORT_COLUMNS = ("observation_id", "temperature", "weather_condition")

_TIME_BUCKET_SECONDS = HOUR


def filter_valid_observations(
    observations: DataFrame, cells_per_degree: int = 1
) -> DataFrame:
    """Return the grid cell, timestamps and report columns of complete observations with valid coordinates."""
    non_null_df = observations.dropna(subset=["observed_at", *REPORT_COLUMNS])
    return non_null_df.where(
        is_valid_position(F.col("latitude"), F.col("longitude"))
    ).select(
        grid_index(F.col("latitude"), cells_per_degree).alias("cell_lat"),
        grid_index(F.col("longitude"), cells_per_degree).alias("cell_lon"),
        "observed_at",
        "received_at",
        *REPORT_COLUMNS,
    )


def deduplicate_cell_reports(
    observations: DataFrame, cells_per_degree: int = 1
) -> DataFrame:
    """Keep the report with the highest id per cell and timestamp, so corrections replace the original."""
    return (
        filter_valid_observations(observations, cells_per_degree)
        .groupBy(*CELL_COLUMNS, "observed_at")
        .agg(F.max(F.struct(*REPORT_COLUMNS)).alias("report"))
        .select(*CELL_COLUMNS, "observed_at", "report.*")
    )


class WeatherHistory:
    """Historical observations, bucketed by time so that a point-in-time lookup is an equi-join.

    A report is valid until the cell's next report, or until it is ``max_age_seconds`` old. It is replicated to
    every hourly bucket that this interval overlaps, so a reading joins only the few reports for its cell and hour.
    """

    def __init__(
        self,
        observations: DataFrame,
        cells_per_degree: int = 1,
        max_age_seconds: int = MAX_AGE_SECONDS,
    ):
        self.cells_per_degree = cells_per_degree
        expires_at = add_seconds("observed_at", max_age_seconds)
        time_buckets = F.explode(
            periods_between("observed_at", expires_at, _TIME_BUCKET_SECONDS)
        )
        superseded_at = F.lead("observed_at").over(
            Window.partitionBy(*CELL_COLUMNS, "_slot").orderBy("observed_at")
        )
        validity_periods = (
            deduplicate_cell_reports(observations, cells_per_degree)
            .withColumn("_slot", time_buckets)
            .withColumn("_valid_until", F.least(superseded_at, expires_at))
            .where(F.col("_valid_until") > F.timestamp_seconds("_slot"))
        )
        self.periods = Lookup(validity_periods, [*CELL_COLUMNS, "_slot"])

    def with_keys(self, readings: DataFrame) -> DataFrame:
        """Add the position and the join keys (grid cell and hourly bucket) to each reading."""
        position_df = with_position(readings, self.cells_per_degree)
        return position_df.withColumn(
            "_slot", F.unix_seconds(period_start("enqueued_at", _TIME_BUCKET_SECONDS))
        )


def enrich_weather(
    readings: DataFrame, weather: WeatherHistory, sampler: Sampler | None = None
) -> DataFrame:
    """Add the position, the report valid at the reading's time and a ``status``. No row is dropped or duplicated.

    The status is ``'enriched'``, ``'no_position'`` or ``'no_weather'``.
    If given, ``sampler`` must return readings with the join keys added by ``weather.with_keys``.
    """
    is_current = (F.col("observed_at") <= F.col("enqueued_at")) & (
        F.col("enqueued_at") < F.col("_valid_until")
    )
    status = (
        F.when(F.col("observation_id").isNotNull(), "enriched")
        .when(F.col("cell_lat").isNull(), "no_position")
        .otherwise("no_weather")
    )
    joined_df = weather.periods.join(
        weather.with_keys(readings.drop(*REPORT_COLUMNS)), "left", is_current, sampler
    )
    return joined_df.withColumn("status", status).drop("_slot", "_valid_until")


def has_weather() -> Column:
    """Return whether ``enrich_weather`` matched a report to the row."""
    return F.col("observation_id").isNotNull()


def call_weather_service(
    readings: DataFrame,
    client_factory: Callable[[], JsonClient],
    only: Column | None = None,
) -> DataFrame:
    """Add ``status`` and weather columns by calling a service for each reading, or for those matching ``only``."""
    request = message_text(SENSOR_FIELDS)
    enriched_df = enrich_with_function(
        readings.drop(*WEATHER_FIELDS.values()),
        request if only is None else F.when(only, request),
        client_factory,
        "temperature int, weatherCondition string",
    )
    return enriched_df.withColumnsRenamed(WEATHER_FIELDS)


class OfflineWeatherService:
    """An in-memory weather service that returns the latest stored report for the vehicle's grid cell.

    Memory use is bounded: it holds one small response per one-degree cell, of which there are at most 181 x 361.
    """

    _PLAIN_DECIMAL = re.compile(r"-?[0-9]+(\.[0-9]+)?")

    def __init__(self, observations: DataFrame):
        latest_report = F.max_by(
            message_text(WEATHER_FIELDS), F.struct("observed_at", "observation_id")
        )
        responses = (
            filter_valid_observations(observations)
            .groupBy(*CELL_COLUMNS)
            .agg(latest_report)
        )
        self._answers = {
            (lat, lon): response for lat, lon, response in responses.collect()
        }

    def client(self) -> JsonClient:
        return self._answer

    def _answer(self, request: str) -> tuple[int, str]:
        reading = json.loads(request)
        cell = self._cell_index(reading["latitude"], 90), self._cell_index(
            reading["longitude"], 180
        )
        if None in cell:
            return 400, '{"error":"no valid position"}'
        if cell not in self._answers:
            return 404, '{"error":"no observation"}'
        return STATUS_OK, self._answers[cell]

    def _cell_index(self, text: str | None, max_degrees: int) -> int | None:
        if (
            text
            and self._PLAIN_DECIMAL.fullmatch(text)
            and abs(degrees := float(text)) <= max_degrees
        ):
            return math.floor(degrees)
        return None
