"""Streaming sensor enrichment: raise alarms, then add the driver and weather from a caller-provided service."""

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators.fleet import alarms, drivers, telemetry, weather
from eventlake.operators.fleet.alarms import ALARMS, ENRICHED, REJECTS
from eventlake.operators.remote import STATUS_OK, JsonClient
from eventlake.operators.skew import Sampler, make_source_sampler
from eventlake.sources.tables import scan_table
from eventlake.sources.topics import TopicLog
from eventlake.sources.web import json_poster
from eventlake.streaming.runtime import RunningJob, StreamRun

# Every message also has ``enqueued_time`` and ``body``. For rejects, ``route`` holds the rejection reason.
ROUTE_SCHEMA = (
    "message_id bigint, route string, status int, car_id string, driver_id bigint, tire_pressure float, "
    "fuel_efficiency float, temperature int, weather_condition string"
)

_READING_COLUMNS = (
    "message_id",
    "enqueued_time",
    "car_id",
    "tire_pressure",
    "fuel_efficiency",
)


def _with_car_join_key(readings: DataFrame) -> DataFrame:
    """Fill null car ids so that a spike of malformed messages gets the same skew handling as any hot key."""
    return readings.fillna({"car_id": ""})


def build_alarm_messages(readings: DataFrame, threshold: float) -> DataFrame:
    """Build one message for the ``alarms`` topic per decoded low-pressure reading."""
    alarm_messages = telemetry.encode_messages(
        alarms.low_pressure_alarms(readings, threshold), alarms.alarm_json()
    )
    return alarm_messages.select(
        F.lit(ALARMS).alias("topic"),
        F.lit("alarm").alias("route"),
        *_READING_COLUMNS,
        "body",
    )


def enriched_messages(
    readings: DataFrame,
    make_client: Callable[[], JsonClient],
    assignments: DataFrame,
    sampler: Sampler | None = None,
) -> DataFrame:
    """Route each decoded row to ``enriched`` with weather and driver, or to ``rejects`` with its original body.

    The service is called once per well-formed reading, as the last step, so that no shuffle can repeat a call.
    Passing a ``sampler`` avoids materializing the readings to detect hot keys.
    """
    is_valid = F.col("error").isNull()
    is_enriched = F.col("status") == STATUS_OK

    def null_unless_enriched(column_name: str) -> Column:
        return F.when(is_enriched, F.col(column_name)).alias(column_name)

    with_driver = drivers.enrich_driver(
        _with_car_join_key(readings), assignments, sampler
    )
    with_weather = weather.call_weather_service(with_driver, make_client, only=is_valid)
    enriched_body = telemetry.message_text(
        telemetry.ENRICHED_FIELDS | {"driverId": "driver_id"}
    )
    return with_weather.withColumn("car_id", F.when(is_valid, F.col("car_id"))).select(
        F.when(is_enriched, ENRICHED).otherwise(REJECTS).alias("topic"),
        F.when(is_enriched, "enriched")
        .when(is_valid, "call_failed")
        .otherwise("bad_body")
        .alias("route"),
        *_READING_COLUMNS,
        F.when(is_enriched, enriched_body.cast("binary"))
        .otherwise(F.col("body"))
        .alias("body"),
        "status",
        *map(null_unless_enriched, ("driver_id", *telemetry.WEATHER_FIELDS.values())),
    )


def start_live_enrichment(
    spark: SparkSession,
    data_dir: str,
    run: StreamRun,
    make_client: Callable[[], JsonClient] | None = None,
    weather_url: str | None = None,
    threshold: float = alarms.PRESSURE_THRESHOLD,
) -> RunningJob:
    """Enrich every delivery with weather and driver, publishing to ``alarms``, ``enriched`` and ``rejects``.

    The weather client comes from ``make_client``, falling back to ``weather_url`` and then an offline stub. A batch's
    alarms are published before its first service call, so a slow service can't delay them. Driver assignments are
    reloaded for each batch.
    """
    if make_client is None and weather_url:
        make_client = functools.partial(json_poster, weather_url)
    if make_client is None:
        make_client = weather.OfflineWeatherService(
            scan_table(spark, data_dir, "weather_observations")
        ).client
    topic_log = TopicLog(spark, run.folder, compression="zstd")

    def publish_batch(messages: DataFrame, batch_name: str) -> None:
        if topic_log.finish_batch(batch_name):
            return
        # Each output decodes the batch from its source. A materialized copy would be many times the input size.
        readings = telemetry.decode_telemetry(messages)
        topic_log.publish(
            build_alarm_messages(readings, threshold), f"{batch_name}-alarms"
        )
        assignments = scan_table(messages.sparkSession, data_dir, "driver_assignments")
        sampler = make_source_sampler(
            messages,
            lambda sample: _with_car_join_key(telemetry.decode_telemetry(sample)),
        )
        topic_log.publish(
            enriched_messages(readings, make_client, assignments, sampler), batch_name
        )

    def read_routes() -> DataFrame:
        return functools.reduce(
            DataFrame.union,
            (topic_log.read(t, ROUTE_SCHEMA) for t in (ALARMS, ENRICHED, REJECTS)),
        )

    raw_messages = run.read(spark, data_dir, "fleet_messages").select(
        "message_id", "enqueued_time", "body"
    )
    return RunningJob(
        run, (run.for_each_batch(raw_messages, publish_batch),), read_routes
    )


def live_enrichment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw message's routes after enrichment from the weather service and the driver assignment log."""
    return start_live_enrichment(
        spark, data_dir, StreamRun.backlog(spark, "live-enrichment")
    ).finish()
